"""Data quality audits for unresolved codes and names, and for discrepancies between sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.functions.categories import first_match, is_in
from aidloom.functions.text import words
from aidloom.operators.columns import union_with_tag
from aidloom.operators.dictionary import Dictionary
from aidloom.operators.grouping import count_by, first_per_key
from aidloom.operators.joins import join_lookup, semi_join
from aidloom.operators.spelling import find_single_edit_matches
from aidloom.plans.demography import SUBSTITUTED_STATES
from aidloom.plans.spine import SPINE_YEARS, STATE_YEAR_KEY
from aidloom.storage.scratch import materialize

# Shorter words have too many matches at edit distance 1 to give useful suggestions.
MIN_MISSPELT_LENGTH = 5


def audit_code_mappings(
    codes_by_scheme: Mapping[str, DataFrame], country_lookup: Dictionary
) -> DataFrame:
    """Return the GW code and match status for each distinct code. Each input must have a single code column."""
    audits = {}
    for scheme, codes in codes_by_scheme.items():
        counts = count_by(codes.toDF("code").dropna(), "code")
        resolved = country_lookup.by_code(
            counts, "code", scheme, {"gwn": "gwcode"}, status="status"
        )
        audits[scheme] = resolved.select(
            F.col("code").cast("string"), "gwcode", "status", "n_rows"
        )
    return union_with_tag(audits, "scheme")


def audit_name_mappings(
    df: DataFrame, column: str, country_lookup: Dictionary
) -> DataFrame:
    """Return the GW code and match status for each distinct name in a column."""
    counts = count_by(df.dropna(subset=[column]), column)
    resolved = country_lookup.resolve_names(
        counts, column, {"gwn": "gwcode"}, status="status"
    )
    return resolved.select(column, "gwcode", "status", "n_rows")


def suggest_spellings(df: DataFrame, column: str, crosswalk: DataFrame) -> DataFrame:
    """For names with no exact token match, suggest crosswalk entries that have a token at edit distance 1."""
    names = count_by(df.dropna(subset=[column]), column)
    name_tokens = materialize(
        names.withColumn("word", F.explode(F.array_distinct(words(column))))
    )
    entries = crosswalk.select(
        F.col("name").alias("suggestion"), "gwn", F.explode("name_words").alias("entry")
    )
    matched = semi_join(name_tokens, entries, {"word": "entry"}, match_nulls=False)
    unmatched = name_tokens.join(matched, column, "left_anti").filter(
        F.length("word") >= MIN_MISSPELT_LENGTH
    )
    fuzzy_matches = find_single_edit_matches(unmatched, "word", entries, "entry").join(
        entries, "entry"
    )
    suggestions = join_lookup(
        unmatched, fuzzy_matches.select("word", "suggestion", "gwn"), ["word"], "inner"
    )
    return suggestions.select(column, "suggestion", "gwn", "n_rows").distinct()


def compare_populations(
    demography: DataFrame, indicators: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Check whether the two sources agree on each state-year's population within a relative tolerance."""
    is_comparable = (
        F.col("population").isNotNull()
        & F.col("gwcode").isNotNull()
        & ~is_in("gwcode", SUBSTITUTED_STATES)
        & F.col("year").between(*SPINE_YEARS)
    )
    population = F.col("population")
    workbook_df = demography.filter(is_comparable).select(
        *STATE_YEAR_KEY, population.alias("workbook_population")
    )
    indicator_df = indicators.filter(is_comparable).select(
        *STATE_YEAR_KEY, "iso2c", population.alias("indicator_population")
    )
    deduped_indicator_df = first_per_key(indicator_df, STATE_YEAR_KEY, ["iso2c"]).drop(
        "iso2c"
    )
    workbook_pop = F.col("workbook_population")
    indicator_pop = F.col("indicator_population")
    status_rules = [
        (indicator_pop.isNull(), "only_workbook"),
        (workbook_pop.isNull(), "only_indicator"),
        (
            F.abs(indicator_pop - workbook_pop) <= tolerance * F.abs(workbook_pop),
            "agree",
        ),
    ]
    return workbook_df.join(
        deduped_indicator_df, list(STATE_YEAR_KEY), "full"
    ).withColumns(
        {
            "population_ratio": F.try_divide(indicator_pop, workbook_pop),
            "status": first_match(status_rules, "differ"),
        }
    )
