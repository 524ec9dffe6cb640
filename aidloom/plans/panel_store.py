"""Store the panel's parts with identical bucketing so any subset can be joined without a shuffle.

Analysts often rebuild the panel with different column groups or after a source is corrected. Bucketing on the
join key incurs the shuffle only once per part, at write time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from aidloom.plans import panel
from aidloom.plans.spine import STATE_YEAR_KEY
from aidloom.plans.study import PANEL_SOURCES, Study
from aidloom.session import run_concurrently
from aidloom.storage.buckets import read_bucketed, write_bucketed
from aidloom.storage.results import Result

GROUPS = ("gdp", "demography", "laws", "aid", "governance", "shocks")
PARTS = ("spine", *GROUPS)


def store_parts(
    study: Study, base_dir: str, n_buckets: int, parts: Iterable[str] = PARTS
) -> None:
    """Write the selected panel parts as bucketed tables. Use the same ``n_buckets`` throughout ``base_dir``."""

    def write_part(part: str) -> None:
        if part == "shocks":
            # Rolling windows need each state's years in one partition, so compute them before bucketing.
            df = panel.build_shock_history(
                *study.get("panel_spine", "conflict_flags", "disaster_totals")
            )
        else:
            df = study[(PANEL_SOURCES | {"spine": "panel_spine"})[part]]
        write_bucketed(df, f"{base_dir}/{part}", STATE_YEAR_KEY, n_buckets)

    run_concurrently(study.spark, write_part, parts)


def load_panel_from_parts(
    spark: SparkSession,
    base_dir: str,
    groups: Iterable[str] = GROUPS,
    rules: panel.PanelRules | None = None,
) -> Result:
    """Assemble the panel from the stored spine and the selected column groups."""
    parts = {
        part: read_bucketed(spark, f"{base_dir}/{part}") for part in ("spine", *groups)
    }
    return panel.assemble_panel(**parts, rules=rules)
