"""Build the study incrementally into an output directory, computing only missing or stale stages."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidloom import __version__
from aidloom.operators.columns import stack
from aidloom.operators.dictionary import Dictionary
from aidloom.plans.refresh import list_csv_reports, list_parquet_reports, refresh_flows
from aidloom.plans.study import Step, Study
from aidloom.session import limit_codegen_method_size, run_concurrently
from aidloom.sources.schemas import SCHEMAS
from aidloom.storage.results import (
    Result,
    read_extras,
    read_result,
    store_result,
    read_fingerprint,
)

logger = logging.getLogger(__name__)

# Steps that a build persists. All others are computed on demand from these and the sources.
STAGES = (
    "exclusion_list",
    "code_lists",
    "survey_keys",
    "panel_spine",
    "flows_tidy",
    "composite_index",
    "governance_indicators",
    "regime_classes",
    "development_indicators",
    "demography",
    "real_gdp",
    "conflict_flags",
    "disaster_totals",
    "map_features",
    "ratings_clean",
    "map_ratings",
    "assemble_panel",
    "analysis_panel",
)


class Build(Study):
    """A study run that persists its stages to ``out_dir``, where they are read back for later use.

    Each stage is published with a fingerprint of its source files and options. A stage is reused if its
    fingerprint still matches. Otherwise it is rebuilt, while its previous version stays readable, so an
    interrupted run loses only the stages in progress. The aid fact table is updated incrementally from
    new files instead of being rebuilt.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        paths: Mapping[str, str] | None = None,
        options: Mapping[str, Mapping[str, Any]] | None = None,
        downloads: str | None = None,
    ):
        super().__init__(spark, data_dir, paths, options, downloads)
        self.out_dir = str(out_dir)
        self.steps = {
            **self.steps,
            "flows_tidy": Step(
                self._refreshed_flows, ("states", "places"), opens=("aid_activities",)
            ),
            "flow_digest": Step(
                lambda _: read_result(spark, self.out_dir, "flows_tidy", "digest"),
                ("flows_tidy",),
            ),
        }
        self.reused: dict[str, bool] = {}
        self._fingerprints: dict[str, str] = {}

    def run(self, stages: Iterable[str] = STAGES) -> Build:
        """Bring the given stages and their dependencies up to date. Independent stages run concurrently."""
        required = {name for stage in stages for name in self._upstream_of(stage)}
        with limit_codegen_method_size(self.spark):
            # Open Parquet sources first to fail fast on a schema mismatch, before any long-running job.
            run_concurrently(
                self.spark,
                self._inspect_source,
                [name for name in SCHEMAS if name in required],
            )
            self.prepare(*(stage for stage in STAGES if stage in required))
        return self

    def summary(self) -> DataFrame:
        """Return one row per stage in this run, with its stored ``row_count`` and a ``reused`` flag."""
        counts = (
            self[stage].agg(
                F.lit(stage).alias("stage"),
                F.count("*").alias("row_count"),
                F.lit(reused).alias("reused"),
            )
            for stage, reused in sorted(
                self.reused.items(), key=lambda item: STAGES.index(item[0])
            )
        )
        return stack(*counts)

    def report_sizes(self) -> dict[str, int]:
        """Return the row count of each report and auxiliary table in this run, keyed by ``stage/report``."""
        tables = {
            f"{stage}/{name}": table
            for stage in sorted(self.reused)
            for name, table in read_extras(self.spark, self.out_dir, stage).items()
        }
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, lambda table: table.count(), tables.values()
                ),
            )
        )

    def fingerprint(self, name: str) -> str:
        """Return a hash of a table's upstream file metadata and options, and the library version."""
        if name not in self._fingerprints:
            if name in SCHEMAS:
                parts = self._file_summary(name)
            else:
                options = sorted(self.options.get(name, {}).items())
                parts = [options, *map(self.fingerprint, self.steps[name].dependencies)]
            self._fingerprints[name] = hashlib.sha256(
                repr([__version__, name, *parts]).encode()
            ).hexdigest()
        return self._fingerprints[name]

    def _make(self, name: str):
        if name not in STAGES:
            return super()._make(name)
        fingerprint = self.fingerprint(name)
        is_up_to_date = read_fingerprint(self.spark, self.out_dir, name) == fingerprint
        logger.info("%s %s", "reusing" if is_up_to_date else "building", name)
        if is_up_to_date:
            df = read_result(self.spark, self.out_dir, name)
        else:
            df = store_result(
                self._as_result(name, super()._make(name)),
                name,
                self.out_dir,
                fingerprint,
            )
        self.reused[name] = is_up_to_date
        return df

    def _inspect_source(self, name: str) -> None:
        # Fingerprint before opening: a file arriving in between causes an extra rebuild, never a missed one.
        self.fingerprint(name)
        # Opening a CSV source triggers a read, so defer it until a stage needs it.
        if not str(self.paths[name]).endswith(".csv"):
            self.prepare(name)

    def _refreshed_flows(self, states: DataFrame, places: Dictionary) -> Result:
        path = str(self.paths["aid_activities"])
        reports = (
            list_csv_reports(self.spark, path)
            if path.endswith(".csv")
            else list_parquet_reports(self["aid_activities"])
        )
        return refresh_flows(reports, states, places, self.out_dir, "flows_tidy")

    def _file_summary(self, name: str) -> list:
        """Return a source's file count and a hash of the paths, sizes and mtimes, without reading content."""
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.paths[name])
        )
        metadata_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return list(files.agg(F.count("*"), metadata_hash).first())
