"""The dependency graph of the study's tables, with on-demand evaluation."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from aidloom.operators.dictionary import open_dictionary
from aidloom.plans import (
    aid,
    code_lists,
    demography,
    gdp,
    governance,
    indicators,
    laws,
    panel,
    ratings,
    shocks,
    spine,
)
from aidloom.session import run_concurrently
from aidloom.sources import csv_files
from aidloom.sources.downloads import read_downloads
from aidloom.sources.schemas import SCHEMAS
from aidloom.sources.tables import read_with_schema, read_survey, source_path
from aidloom.storage.files import literal_path
from aidloom.storage.results import Result, store_result


class Step(NamedTuple):
    """A pipeline step: a function and the sources or upstream steps whose outputs it takes as arguments."""

    make: Callable[..., Any]
    inputs: tuple[str, ...]
    # An input whose reports are stored along with this step's own.
    reports_of: str | None = None
    # Sources that the function opens directly, so it can read a subset of their files.
    opens: tuple[str, ...] = ()

    @property
    def dependencies(self) -> tuple[str, ...]:
        """The sources and steps that this step directly depends on."""
        return (*self.opens, *self.inputs)


# Maps each panel column group to the step that produces it, in `assemble_panel` argument order.
PANEL_SOURCES = {
    "gdp": "real_gdp",
    "demography": "demography",
    "laws": "composite_index",
    "aid": "aid_totals",
    "governance": "governance_indicators",
    "conflicts": "conflict_flags",
    "disasters": "disaster_totals",
}

STEPS = {
    "places": Step(open_dictionary, ("crosswalk", "corrections")),
    "exclusion_list": Step(spine.exclusion_list, ("places",)),
    "survey_keys": Step(laws.survey_keys, ("law_survey", "places")),
    "panel_spine": Step(
        spine.panel_spine, ("states", "survey_keys", "exclusion_list", "places")
    ),
    "spine_lookup": Step(spine.spine_lookup, ("panel_spine",)),
    "law_scores": Step(laws.law_scores, ("survey_keys",)),
    "law_items_long": Step(laws.law_items_long, ("law_scores",)),
    "composite_index": Step(laws.composite_index, ("law_scores",)),
    "list_files": Step(code_lists.list_files, ("stored_files",)),
    "list_lines": Step(code_lists.list_lines, ("list_files",)),
    "code_lists": Step(code_lists.code_lists, ("list_files", "list_lines")),
    "flows": Step(aid.flows, ("aid_activities",)),
    "recipient_states": Step(aid.recipient_states, ("flows", "states", "places")),
    "flows_tidy": Step(aid.flows_tidy, ("flows", "recipient_states")),
    "flow_digest": Step(aid.flow_digest, ("flows", "states", "places")),
    "donor_digest": Step(
        partial(aid.flow_digest, by=["donor_iso3"]), ("flows", "states", "places")
    ),
    "aid_totals": Step(aid.totals_of_digest, ("flow_digest",)),
    "keyed_governance": Step(governance.keyed_governance, ("governance", "places")),
    "governance_indicators": Step(
        governance.governance_indicators, ("keyed_governance",)
    ),
    "regime_classes": Step(
        governance.regime_classes, ("spine_lookup", "governance_indicators")
    ),
    "indicator_extract": Step(indicators.indicator_extract, ("indicators_long",)),
    "development_indicators": Step(
        indicators.development_indicators,
        ("indicator_extract", "panel_spine", "places"),
    ),
    "population_estimates": Step(demography.population_estimates, ("sheet_rows",)),
    "keyed_estimates": Step(
        demography.keyed_estimates, ("population_estimates", "panel_spine", "places")
    ),
    "demography": Step(
        demography.from_sources,
        ("keyed_estimates", "indicators_long", "panel_spine", "places"),
    ),
    "national_accounts": Step(gdp.national_accounts, ("stored_files",)),
    "accounts_of_heirs": Step(gdp.accounts_of_heirs, ("national_accounts", "places")),
    "real_gdp": Step(
        gdp.real_gdp,
        ("accounts_of_heirs", "panel_spine", "places"),
        "national_accounts",
    ),
    "conflict_flags": Step(shocks.conflict_flags, ("conflicts",), "conflicts"),
    "disaster_totals": Step(
        shocks.disaster_totals, ("disasters", "panel_spine", "places")
    ),
    "rating_rows": Step(ratings.rating_rows, ("stored_files",)),
    "ratings_clean": Step(ratings.current_ratings, ("stored_files", "places")),
    "map_features": Step(ratings.map_features, ("features", "corrections")),
    "map_ratings": Step(ratings.map_ratings, ("map_features", "ratings_clean")),
    "assemble_panel": Step(
        panel.assemble_panel, ("panel_spine", *PANEL_SOURCES.values())
    ),
    "analysis_panel": Step(panel.analysis_panel, ("assemble_panel",)),
}

# Materialize one shared index when at least this many steps in a table's lineage look up codes or names.
_LOOKUP_STEPS_THRESHOLD = 8


class Study:
    """Access the raw sources in a directory and all derived tables by name: ``study["real_gdp"]``.

    Each table is built once, on first access, and only its upstream sources are opened.

    ``paths`` overrides the paths of individual sources; a path ending in ``.csv`` is read as CSV. ``options``
    passes keyword arguments to individual steps, as in ``{"real_gdp": {"price_year": 2020}}``. ``downloads`` is
    a directory of raw downloads. It replaces ``stored_files``, and each ``NAME.csv`` directly inside it
    replaces the source ``NAME``.
    """

    steps: Mapping[str, Step] = STEPS

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        paths: Mapping[str, str] | None = None,
        options: Mapping[str, Mapping[str, Any]] | None = None,
        downloads: str | None = None,
    ):
        self.spark = spark
        self.downloads = downloads and str(downloads)
        self.paths = {name: source_path(data_dir, name) for name in SCHEMAS}
        if self.downloads:
            download_paths = csv_files.list_csv_files(spark, self.downloads) | {
                "stored_files": self.downloads
            }
            self.paths |= {
                name: literal_path(path)
                for name, path in download_paths.items()
                if name in SCHEMAS
            }
        self.paths |= paths or {}
        self.options = dict(options or {})
        unknown = (self.paths.keys() - SCHEMAS.keys()) | (
            self.options.keys() - self.steps.keys()
        )
        if unknown:
            raise KeyError(f"no such source or step: {', '.join(sorted(unknown))}")
        self._outputs: dict[str, Any] = {}
        self._locks = {name: threading.Lock() for name in (*SCHEMAS, *self.steps)}

    def __getitem__(self, name: str):
        output = self._output(name)
        return output.rows if isinstance(output, Result) else output

    def prepare(self, *names: str) -> Study:
        """Build several tables, running any eager computations concurrently."""
        run_concurrently(
            self.spark,
            self._output,
            [name for name in names if name not in self._outputs],
        )
        return self

    def get(self, *names: str) -> list:
        """Build the named tables concurrently and return them in order."""
        self.prepare(*names)
        return [self[name] for name in names]

    def panel(self, *groups: str) -> DataFrame:
        """Return the panel for all spine years with only the given column groups (see ``PANEL_SOURCES``)."""
        spine_df, *tables = self.get(
            "panel_spine", *(PANEL_SOURCES[group] for group in groups)
        )
        options = self.options.get("assemble_panel", {})
        return panel.assemble_panel(
            spine_df, **dict(zip(groups, tables)), **options
        ).rows

    def result(self, name: str) -> Result:
        """Return a table with its reports and validation check."""
        return self._as_result(name, self._output(name))

    def store(self, name: str, out_dir: str | None = None) -> DataFrame:
        """Validate a table, write it and its reports under ``out_dir/name``, and return the stored rows."""
        return store_result(self.result(name), name, out_dir)

    def _output(self, name: str):
        with self._locks[name]:
            if name not in self._outputs:
                self._outputs[name] = self._make(name)
            return self._outputs[name]

    def _make(self, name: str):
        if name in SCHEMAS:
            return self._open(name, str(self.paths[name]))
        step = self.steps[name]
        upstream_steps = (
            self.steps[dep] for dep in self._upstream_of(name) if dep in self.steps
        )
        if (
            sum("places" in upstream.inputs for upstream in upstream_steps)
            >= _LOOKUP_STEPS_THRESHOLD
        ):
            self["places"].store_index()
        return step.make(*self.get(*step.inputs), **self.options.get(name, {}))

    def _open(self, source: str, path: str) -> Result | DataFrame:
        if self.downloads and path == literal_path(self.downloads):
            return read_downloads(self.spark, self.downloads)
        if path.endswith(".csv"):
            read_args = (
                self.spark,
                path,
                SCHEMAS[source],
                csv_files.get_null_values(source),
            )
            # Quarantine malformed records if a step reports them; otherwise fail the read.
            if all(step.reports_of != source for step in self.steps.values()):
                return csv_files.read_csv(*read_args)
            records = csv_files.read_csv_records(*read_args)
            return Result(
                csv_files.select_valid_records(records),
                {"malformed_records": csv_files.malformed_records(records)},
            )
        if source == "law_survey":
            return read_survey(self.spark, path)
        return read_with_schema(self.spark, path, SCHEMAS[source])

    def _as_result(self, name: str, output: Result | DataFrame) -> Result:
        result = output if isinstance(output, Result) else Result(output)
        upstream = name in self.steps and self.steps[name].reports_of
        return (
            replace(result, extras={**self.result(upstream).extras, **result.extras})
            if upstream
            else result
        )

    def _upstream_of(self, name: str) -> set[str]:
        """Return ``name`` and the names of all steps and sources that it transitively depends on."""
        dependencies = () if name in SCHEMAS else self.steps[name].dependencies
        return {name}.union(*map(self._upstream_of, dependencies))
