"""Atomic publishing of a job's output table together with its reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aidloom.functions.categories import is_in_null_safe
from aidloom.operators.checks import observe_duplicate_keys
from aidloom.session import limit_codegen_method_size, run_concurrently
from aidloom.storage.files import read_table, write_table
from aidloom.storage.scratch import resolve_output_folder
from aidloom.storage.versions import VersionLog, new_version_folder_name

logger = logging.getLogger(__name__)

MAIN_TABLE = "rows"
MODEL = "model"


@dataclass(frozen=True)
class Result:
    """An output table with its side outputs and write options.

    ``extras`` maps names to reports, quarantine tables and side tables. An extra derived solely from ``rows``
    is given as a function, which is applied to the stored rows to avoid recomputing them.
    ``check`` validates the stored copy of this result and raises to prevent publishing.
    ``model`` is the MLlib model that produced the rows. If ``replaces`` is set, the rows are appended to the
    previous version, excluding its listed partitions; no data is copied. ``key`` lists the columns of a
    unique key, which is checked for duplicates during the write.
    """

    rows: DataFrame
    extras: Mapping[str, DataFrame | Callable[[DataFrame], DataFrame]] = field(
        default_factory=dict
    )
    check: Callable[[Result], None] | None = None
    partition_by: str | None = None
    model: PipelineModel | None = None
    rebalance: bool = True
    replaces: Sequence[int | None] | None = None
    key: Sequence[str] = ()


def store_result(
    result: Result,
    name: str,
    out_dir: str | None = None,
    fingerprint: str | None = None,
) -> DataFrame:
    """Write, validate and publish a result under ``out_dir/name``, and return its stored rows."""
    spark = result.rows.sparkSession
    version_log = VersionLog(spark, f"{resolve_output_folder(spark, out_dir)}/{name}")
    previous_manifest = version_log.latest()
    subfolder = new_version_folder_name(previous_manifest)
    folder = f"{version_log.folder}/{subfolder}"

    def write_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        def write(table: str) -> DataFrame:
            partition_by = result.partition_by if table == MAIN_TABLE else None
            return write_table(
                tables[table], f"{folder}/{table}", partition_by, result.rebalance
            )

        with limit_codegen_method_size(spark):
            return dict(zip(tables, run_concurrently(spark, write, tables)))

    extra_dfs = {
        table: extra
        for table, extra in result.extras.items()
        if isinstance(extra, DataFrame)
    }
    observed_df, require_unique_keys = (
        observe_duplicate_keys(result.rows, result.key)
        if result.key
        else (result.rows, None)
    )
    stored_tables = write_all({MAIN_TABLE: observed_df, **extra_dfs})
    if require_unique_keys:
        require_unique_keys()
    carried_over = {}
    if result.replaces is not None:
        previous_exclusions = previous_manifest["carried"] | {
            previous_manifest["subfolder"]: []
        }
        carried_over = {
            name: list({*excluded, *result.replaces})
            for name, excluded in previous_exclusions.items()
        }
    layout = {
        "subfolder": subfolder,
        "carried": carried_over,
        "partition_by": result.partition_by,
    }
    main_df = _with_carried_over_rows(
        stored_tables[MAIN_TABLE], version_log.folder, layout
    )
    stored_tables |= write_all(
        {
            table: derive(main_df)
            for table, derive in result.extras.items()
            if table not in extra_dfs
        }
    )
    if result.model:
        result.model.save(f"{folder}/{MODEL}")
    if result.check:
        result.check(Result(main_df, stored_tables))
    schemas = {table: df.schema.jsonValue() for table, df in stored_tables.items()}
    version_log.publish(
        previous_manifest, **layout, schemas=schemas, fingerprint=fingerprint
    )
    logger.info("stored %s in %s", ", ".join(stored_tables), folder)
    return main_df


def read_result(
    spark: SparkSession, out_dir: str, name: str, table: str = MAIN_TABLE
) -> DataFrame:
    """Read the latest published version of a result, or one of its extra tables."""
    version_log = VersionLog(spark, f"{out_dir}/{name}")
    manifest = version_log.required()
    schema = StructType.fromJson(manifest["schemas"][table])
    df = read_table(
        spark, schema, f"{version_log.folder}/{manifest['subfolder']}/{table}"
    )
    return (
        _with_carried_over_rows(df, version_log.folder, manifest)
        if table == MAIN_TABLE
        else df
    )


def read_extras(spark: SparkSession, out_dir: str, name: str) -> dict[str, DataFrame]:
    """Read all reports and side tables from a result's latest published version, keyed by name."""
    tables = VersionLog(spark, f"{out_dir}/{name}").required()["schemas"]
    return {
        table: read_result(spark, out_dir, name, table)
        for table in tables
        if table != MAIN_TABLE
    }


def read_model(spark: SparkSession, out_dir: str, name: str) -> PipelineModel:
    """Load the model from a result's latest published version."""
    version_log = VersionLog(spark, f"{out_dir}/{name}")
    return PipelineModel.load(
        f"{version_log.folder}/{version_log.required()['subfolder']}/{MODEL}"
    )


def read_fingerprint(spark: SparkSession, out_dir: str, name: str) -> str | None:
    """Return the fingerprint of a result's latest published version, if any."""
    return VersionLog(spark, f"{out_dir}/{name}").latest().get("fingerprint")


def _with_carried_over_rows(df: DataFrame, folder: str, layout: dict) -> DataFrame:
    for subfolder, excluded_partitions in layout.get("carried", {}).items():
        previous_df = read_table(
            df.sparkSession, df.schema, f"{folder}/{subfolder}/{MAIN_TABLE}"
        )
        df = df.union(
            previous_df.filter(
                ~is_in_null_safe(layout["partition_by"], excluded_partitions)
            )
        )
    return df
