"""Schema definitions for all raw sources."""

from __future__ import annotations

ANSWER_COLUMNS = (
    "q2a",
    "q2b",
    "q2c",
    "q2d",
    "q3a",
    "q3b",
    "q3c",
    "q3d",
    "q3e",
    "q3f",
    "q4a",
    "q4c",
)

# Expert ratings of civil society, corruption, rule of law, liberties, democracy and equality.
MEASURE_COLUMNS = (
    "v2cseeorgs",
    "v2csreprss",
    "v2cscnsult",
    "v2csprtcpt",
    "v2csgender",
    "v2csantimv",
    "v2xcs_ccsi",
    "v2x_corr",
    "v2x_rule",
    "v2x_civlib",
    "v2x_clphy",
    "v2x_clpriv",
    "v2x_clpol",
    "v2x_polyarchy",
    "v2x_regime_amb",
    "v2peedueq",
    "v2pehealth",
)

IMPACT_COLUMNS = (
    "total_deaths",
    "no_injured",
    "no_affected",
    "no_homeless",
    "total_affected",
    "total_damage",
)

SCHEMAS: dict[str, dict[str, str]] = {
    "aid_activities": {
        "activity_id": "bigint",
        "reported_at": "timestamp_ntz",
        "year": "int",
        "de_donorcode": "string",
        "donor_name": "string",
        "de_recipientcode": "string",
        "recipient_name": "string",
        "category": "int",
        "bi_multi": "int",
        "initial_report": "int",
        "aid_t": "string",
        "purpose_code": "int",
        "sector_code": "int",
        "channel_code": "int",
        "channel_name": "string",
        "usd_commitment_defl": "double",
        "project_title": "string",
        "long_description": "string",
    },
    "law_survey": {
        "row_no": "bigint",
        "ccode": "bigint",
        "country": "string",
        "year": "int",
        **dict.fromkeys(ANSWER_COLUMNS, "double"),
        "notes": "string",
    },
    "governance": {
        "country_id": "bigint",
        "country_name": "string",
        "year": "int",
        "cowcode": "bigint",
        **dict.fromkeys(MEASURE_COLUMNS, "double"),
    },
    "indicators_long": {
        "iso2c": "string",
        "country": "string",
        "region": "string",
        "income": "string",
        "indicator_code": "string",
        "year": "int",
        "obs_value": "double",
        "fetched_at": "timestamp_ntz",
    },
    "sheet_rows": {
        "file_name": "string",
        "sheet": "string",
        "row_no": "bigint",
        "cells": "array<string>",
    },
    "stored_files": {
        "file_id": "bigint",
        "file_path": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "conflicts": {
        "conflict_id": "bigint",
        "year": "int",
        "type_of_conflict": "int",
        "gwno_a": "string",
        "gwno_b": "string",
        "location_name": "string",
        "intensity_level": "int",
    },
    "disasters": {
        "dis_no": "string",
        "iso": "string",
        "country": "string",
        "disaster_group": "string",
        "disaster_subgroup": "string",
        "disaster_type": "string",
        **dict.fromkeys(IMPACT_COLUMNS, "double"),
        "entered_at": "timestamp_ntz",
    },
    "features": {
        "feature_id": "bigint",
        "iso_a3": "string",
        "iso_a3_eh": "string",
        "name": "string",
        "geometry_wkb": "binary",
    },
    "states": {
        "gwcode": "bigint",
        "country_name": "string",
        "start_date": "date",
        "end_date": "date",
        "microstate": "boolean",
        "continued_as": "bigint",
    },
    "crosswalk": {
        "name": "string",
        "name_words": "array<string>",
        "gwn": "bigint",
        "cown": "bigint",
        "un": "bigint",
        "iso2c": "string",
        "iso3c": "string",
        "region": "string",
        "un_region": "string",
        "un_subregion": "string",
    },
    "corrections": {
        "correction_id": "bigint",
        "rule_name": "string",
        "match_value": "string",
        "from_year": "int",
        "to_year": "int",
        "new_value": "string",
    },
}


def get_schema_ddl(source: str) -> str:
    """Return a source's schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[source].items())


def is_question_column(column: str) -> bool:
    """Return whether a law survey column holds the answers to a question."""
    return column.startswith("q")
