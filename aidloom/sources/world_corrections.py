"""Seed table of the study's correction rules for sources that use real country names and codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidloom.sources.schemas import get_schema_ddl
from aidloom.sources.tables import inline_table

# Established democracies excluded from the study. Microstates are excluded regardless of this list.
ESTABLISHED_DEMOCRACIES = (
    "Australia",
    "Austria",
    "Bahamas",
    "Barbados",
    "Belgium",
    "Canada",
    "Denmark",
    "Finland",
    "France",
    "Germany",
    "Greece",
    "Iceland",
    "Ireland",
    "Italy",
    "Japan",
    "Luxembourg",
    "Malta",
    "Netherlands",
    "New Zealand",
    "Norway",
    "Spain",
    "Sweden",
    "Switzerland",
    "United Kingdom",
    "United States of America",
)

# Rule name -> values to drop.
DROP_RULES = {
    "excluded_name": ESTABLISHED_DEMOCRACIES,
    "gdp_drop": (
        "Former USSR",
        "Former Netherlands Antilles",
        "Yemen: Former Democratic Yemen",
        "United Republic of Tanzania: Zanzibar",
    ),
    "map_drop": ("ATA",),
    "rating_drop": ("Greenland",),
}

# Rule name -> {matched value: replacement value}.
REPLACEMENT_RULES = {
    "survey_code": {"South Sudan": "626", "Sudan": "625"},
    "gwn_to_cown": {"816": "816", "340": "345"},
    "cown_to_name": {"345": "Serbia", "678": "Yemen"},
    "cown_to_iso2c": {"345": "RS", "347": "XK", "678": "YE"},
    "cown_to_iso3c": {"345": "SRB", "347": "XKK", "678": "YEM"},
    "cown_to_un": {"345": "688", "347": "999", "678": "887"},
    "cown_to_un_region": {"345": "Europe", "347": "Europe", "678": "Asia"},
    "cown_to_un_subregion": {
        "345": "Eastern Europe",
        "347": "Eastern Europe",
        "678": "Western Asia",
    },
    "name_to_gwn": {"Yemen": "678"},
    "iso2c_to_gwn": {"YE": "678", "XK": "347", "VN": "816", "RS": "345"},
    "un_to_gwn": {"688": "345", "887": "678", "704": "816"},
    "iso3c_to_gwn": {"YEM": "678"},
    "name_to_iso3c": {"Kosovo": "XKK", "Micronesia": "FSM", "Somaliland": "RSL"},
    "gdp_rename": {
        "Former Sudan": "Sudan",
        "Yemen: Former Yemen Arab Republic": "Yemen",
        "Former Czechoslovakia": "Czechia",
        "Former Yugoslavia": "Serbia",
    },
    "map_code": {"GRL": "DNK"},
    "map_name": {"Kosovo": "XKK"},
}

# Corrections limited to a year range: (rule_name, match_value, from_year, to_year, new_value).
DATED_RULES = (
    ("survey_code", "Ethiopia", 2023, 2023, "530"),
    ("survey_code", "Zambia", 2023, 2023, "551"),
    ("survey_code", "Zimbabwe", 2023, 2023, "552"),
    ("gdp_drop", "Yemen: Former Yemen Arab Republic", 1989, None, None),
    ("gdp_drop", "Former Czechoslovakia", 1990, None, None),
    ("gdp_drop", "Former Yugoslavia", 1990, None, None),
    ("gdp_drop", "Former Ethiopia", 1990, None, None),
)


def build_world_corrections(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of these rules with the ``corrections`` schema. Write it to that source and extend as needed."""
    drop_rows = [
        (rule, value, None, None, None)
        for rule, values in DROP_RULES.items()
        for value in values
    ]
    replacement_rows = [
        (rule, old, None, None, new)
        for rule, values in REPLACEMENT_RULES.items()
        for old, new in values.items()
    ]
    rows = [
        (correction_id, *row)
        for correction_id, row in enumerate(
            [*DATED_RULES, *drop_rows, *replacement_rows], 1
        )
    ]
    return inline_table(spark, rows, get_schema_ddl("corrections"))
