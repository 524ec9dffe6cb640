"""Streaming job that tracks each country's latest civic space rating from downloaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from aidloom.operators.dictionary import Dictionary
from aidloom.plans.ratings import (
    clean_ratings,
    get_latest_valid_ratings,
    filter_rating_pages,
    rating_rows,
)
from aidloom.storage.scratch import materialize
from aidloom.storage.tables import KeyedTable
from aidloom.streaming.feeds import StreamJob, create_foreach_batch_job

# Store each rating's file ID and row number as tiebreakers against pages that arrive later.
_STORED_SCHEMA = (
    "iso3 string, fetched_at timestamp_ntz, rating string, rating_rank int, score double, "
    "file_id bigint, row_no int"
)


def latest_ratings(files: DataFrame, places: Dictionary, folder: str) -> StreamJob:
    """Maintain the latest valid rating per country. Error pages and late-arriving older pages never overwrite it."""
    schema = StructType.fromDDL(_STORED_SCHEMA)
    table = KeyedTable(files.sparkSession, f"{folder}/table", ["iso3"]).create(schema)

    def merge_batch(pages_df: DataFrame, batch_id: int) -> None:
        incoming_df = clean_ratings(rating_rows(pages_df).rows, places).select(
            schema.names
        )
        table.merge(
            materialize(incoming_df),
            lambda df: get_latest_valid_ratings(df, ["iso3"]),
            batch_id,
        )

    return create_foreach_batch_job(
        filter_rating_pages(files),
        folder,
        merge_batch,
        lambda: table.read().drop("file_id", "row_no"),
    )
