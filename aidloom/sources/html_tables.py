"""Extraction of HTML tables from stored web pages into DataFrame rows."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.operators.sizing import spread
from aidloom.sources import html_cells
from aidloom.sources.headers import cell_at, header_positions
from aidloom.sources.html_cells import extract_table_cells

# Pickle the helper module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(html_cells)


def extract_page_tables(pages: DataFrame, container_id: str, div_no: int) -> DataFrame:
    """Replace each page's ``body`` with ``table``, an array of rows of cell text, or null if no table is found.

    Extracts the first table directly inside the ``div_no``-th div of the element with id ``container_id``.
    """

    @F.arrow_udf("array<array<string>>")
    def extract(bodies: pa.Array) -> pa.Array:
        tables = [
            extract_table_cells(body.as_py(), container_id, div_no) for body in bodies
        ]
        return pa.array(tables, pa.list_(pa.list_(pa.string())))

    return spread(pages, "file_id").withColumn("table", extract("body")).drop("body")


def explode_table_rows(
    tables: DataFrame, column_headers: Mapping[str, str]
) -> DataFrame:
    """Explode tables into data rows, with a 1-based ``row_no`` and one column per entry in ``column_headers``."""
    page_columns = [name for name in tables.columns if name != "table"]
    with_positions = tables.withColumn(
        "positions", header_positions(F.get("table", 0), column_headers)
    )
    rows = with_positions.select(
        *page_columns, "positions", F.posexplode_outer("table").alias("row_no", "cells")
    )
    cells = (
        cell_at("cells", F.col("positions")[name]).alias(name)
        for name in column_headers
    )
    return rows.filter(F.col("row_no") > 0).select(*page_columns, "row_no", *cells)
