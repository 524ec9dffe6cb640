"""Incrementally refresh the aid fact table, so cost scales with new data rather than table size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidloom import __version__
from aidloom.functions.categories import is_in_null_safe
from aidloom.operators.dictionary import Dictionary
from aidloom.operators.grouping import summarize
from aidloom.plans import aid
from aidloom.sources.csv_files import read_csv
from aidloom.sources.schemas import SCHEMAS, get_schema_ddl
from aidloom.sources.tables import inline_table
from aidloom.storage.files import literal_path
from aidloom.storage.results import Result, read_extras, read_result
from aidloom.storage.scratch import materialize
from aidloom.storage.versions import VersionLog

# Rebuild the table after this many incremental refreshes to limit the number of directories a read scans.
MAX_REFRESHES = 32

_RECIPIENT_MAPPING_COLUMNS = ["de_recipientcode", "gwcode"]
_UNKEYED_COLUMNS = [name for name in aid.FLOW_COLUMNS if name != "recipient_gwcode"]


class ReportFiles(NamedTuple):
    """A snapshot of aid report file URIs, with a function that reads any subset of them."""

    uris: list[str]
    read: Callable[[list[str]], DataFrame]


def list_parquet_reports(reports: DataFrame) -> ReportFiles:
    """List the input files of ``reports``, which must be read directly from a file source."""
    uris = reports.inputFiles()
    file_path = F.col("_metadata.file_path")
    return ReportFiles(
        uris,
        lambda subset: (
            reports if subset == uris else reports.filter(file_path.isin(subset))
        ),
    )


def list_csv_reports(spark: SparkSession, path: str) -> ReportFiles:
    """List the CSV files under ``path``. Files are opened only when requested."""
    schema = SCHEMAS["aid_activities"]
    empty_df = inline_table(spark, [], get_schema_ddl("aid_activities"))
    uris = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    return ReportFiles(
        uris,
        lambda subset: (
            read_csv(spark, _uris_to_paths(subset), schema) if subset else empty_df
        ),
    )


def refresh_flows(
    reports: ReportFiles,
    states: DataFrame,
    places: Dictionary,
    out_dir: str,
    table_name: str,
) -> Result:
    """Build the next version of the fact table at ``out_dir/table_name``.

    Each version also stores a manifest of its source files and their digest. If files have only been added,
    only the new ones are read. New recipient names or dictionary changes can remap a recipient code to
    another state; in that case, the stored rows for every year containing that code are rekeyed.
    """
    spark = states.sparkSession
    new_files = reports.uris
    manifest_df = materialize(_build_file_manifest(spark, reports.uris))
    previous_extras = _load_incremental_base(manifest_df, out_dir, table_name)
    if previous_extras:
        new_files = [
            row.file_path
            for row in manifest_df.subtract(previous_extras["source_files"]).collect()
        ]
    flows_df = aid.flows(reports.read(new_files))
    affected_years = None
    digest_df = materialize(
        aid.flow_digest(flows_df, states, places, earlier=previous_extras.get("digest"))
    )
    if previous_extras:
        new_mappings_df = digest_df.select(_RECIPIENT_MAPPING_COLUMNS).subtract(
            previous_extras["digest"].select(_RECIPIENT_MAPPING_COLUMNS)
        )
        affected_df = previous_extras["digest"].join(
            new_mappings_df, "de_recipientcode", "left_semi"
        )
        affected_years = [
            row.year for row in affected_df.select("year").distinct().collect()
        ]
        stored_flows_df = read_result(spark, out_dir, table_name).filter(
            is_in_null_safe("year", affected_years)
        )
        flows_df = flows_df.select(_UNKEYED_COLUMNS).union(
            stored_flows_df.select(_UNKEYED_COLUMNS)
        )
        flows_df = flows_df.withColumn("de_recipientcode", F.col("recipient_iso3"))
    result = aid.flows_tidy(
        flows_df, summarize(digest_df, _RECIPIENT_MAPPING_COLUMNS, ["n_rows"], F.sum)
    )
    return replace(
        result,
        extras={"source_files": manifest_df, "digest": digest_df},
        replaces=affected_years,
    )


def _uris_to_paths(uris: list[str]) -> list[str]:
    return [literal_path(unquote(uri)) for uri in uris]


def _build_file_manifest(spark: SparkSession, uris: list[str]) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(_uris_to_paths(uris))
    return files_df.select(
        "_metadata.file_path",
        "length",
        "modificationTime",
        F.lit(__version__).alias("read_by"),
    )


def _load_incremental_base(
    manifest_df: DataFrame, out_dir: str, table_name: str
) -> dict[str, DataFrame]:
    """Load the latest version's auxiliary tables, or return an empty dict if a full refresh is required."""
    spark = manifest_df.sparkSession
    version_metadata = VersionLog(spark, f"{out_dir}/{table_name}").latest()
    if (
        "digest" not in version_metadata.get("schemas", {})
        or len(version_metadata["carried"]) >= MAX_REFRESHES
    ):
        return {}
    extras = read_extras(spark, out_dir, table_name)
    return extras if extras["source_files"].subtract(manifest_df).isEmpty() else {}
