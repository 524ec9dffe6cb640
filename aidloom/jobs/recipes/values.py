"""Jobs that derive, clean and classify values with row-level transformations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidloom.functions.categories import level_or_null, level_rank, recode
from aidloom.functions.numeric import log, log1p, ratio, rounds_to_at_most, share
from aidloom.functions.text import extract_group, to_integer, to_number
from aidloom.operators.columns import match_columns, map_columns
from aidloom.plans import aid
from aidloom.plans.governance import HIGHEST_AUTOCRACY_SCORE
from aidloom.plans.laws import scale_to_strictness
from aidloom.plans.panel import FIRST_YEAR_AFTER_COLD_WAR, PanelRules
from aidloom.plans.ratings import RATING_LEVELS, SCORE_PATTERN
from aidloom.plans.shocks import disaster_year
from aidloom.plans.spine import SUCCESSOR_CODES, STATE_YEAR_KEY
from aidloom.plans.study import Study
from aidloom.sources.schemas import ANSWER_COLUMNS, IMPACT_COLUMNS
from aidloom.sources.tables import read_source


def income_per_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GDP per capita and its logarithm from the downloaded GDP and population."""
    indicators = Study(spark, data_dir)["indicator_extract"]
    per_capita_df = indicators.select(
        "iso2c", "year", ratio("gdp", "population").alias("gdpcap")
    )
    return per_capita_df.withColumn("gdpcap_log", log("gdpcap"))


def log_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each disaster's total impacts, with a log1p-transformed copy of each column."""
    disasters = read_source(spark, data_dir, "disasters")
    total_cols = match_columns(disasters, "total_*")
    return map_columns(
        disasters.select("dis_no", *total_cols), total_cols, log1p, "_log"
    )


def zero_filled_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each disaster's impacts, filling nulls with 0."""
    return (
        read_source(spark, data_dir, "disasters")
        .select("dis_no", *IMPACT_COLUMNS)
        .fillna(0.0)
    )


def disaster_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year prefix from each disaster ID."""
    return _derive_disaster_columns(spark, data_dir, year=disaster_year())


def disaster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each disaster's group and type into a label such as ``natural_flood``."""
    return _derive_disaster_columns(
        spark,
        data_dir,
        label=F.lower(F.concat_ws("_", "disaster_group", "disaster_type")),
    )


def disaster_lethality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deaths per person affected for each disaster; infinite or undefined if nobody was affected."""
    return _derive_disaster_columns(
        spark, data_dir, deaths_per_affected=ratio("total_deaths", "total_affected")
    )


def homeless_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of affected people left homeless by each disaster; 0 if both counts are zero."""
    return _derive_disaster_columns(
        spark, data_dir, homeless_share=share("no_homeless", "total_affected")
    )


def report_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw aid report by contentiousness and NGO channel."""
    classified_df = aid.classify_reports(read_source(spark, data_dir, "aid_activities"))
    return classified_df.select(
        "activity_id", "reported_at", "contentious", "cso_flow", "cso_channels"
    )


def report_code_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reports whose codes indicate aid to a group of countries or spending in the donor country."""
    return _derive_report_columns(
        spark,
        data_dir,
        to_group=aid.has_group_code(),
        in_donor=aid.is_spent_in_donor_country(),
    )


def report_name_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reports whose recipient name indicates a regional or unspecified recipient (case-insensitive)."""
    return _derive_report_columns(
        spark,
        data_dir,
        recipient_name=F.col("recipient_name"),
        to_group=aid.has_group_name(),
    )


def commitments_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each report's commitment from millions of dollars to dollars."""
    return _derive_report_columns(spark, data_dir, commitment=aid.commitment())


def log_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log and log1p of each commitment, showing how each handles zero and negative amounts."""
    return _derive_report_columns(
        spark,
        data_dir,
        commitment_log=log(aid.commitment()),
        commitment_log1p=log1p(aid.commitment()),
    )


def repaired_survey_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each law survey row with its original and corrected state code."""
    survey, places = Study(spark, data_dir).get("law_survey", "places")
    raw_codes = survey.select(
        "row_no", "country", "year", F.col("ccode").alias("entered_ccode"), "ccode"
    )
    return places.corrections.replace(
        raw_codes, "survey_code", "country", target="ccode", period="year"
    )


def answers_as_strictness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the law survey's answers to a 0-1 strictness scale, without imputing missing values."""
    return scale_to_strictness(
        read_source(spark, data_dir, "law_survey").select("row_no", *ANSWER_COLUMNS)
    )


def continuous_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each period of statehood to the state code used in the panel."""
    states = read_source(spark, data_dir, "states")
    return states.select(
        "gwcode", "start_date", recode("gwcode", SUCCESSOR_CODES).alias("panel_gwcode")
    )


def year_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spine row's centered year, with law coverage and post-Cold War flags."""
    spine = Study(spark, data_dir)["panel_spine"].select(*STATE_YEAR_KEY, "year_c")
    return spine.withColumns(
        {
            "laws": PanelRules().has_law_coverage(),
            "post_1989": F.col("year") >= FIRST_YEAR_AFTER_COLD_WAR,
        }
    )


def autocratic_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag country-years whose rounded regime score is at or below the autocracy threshold."""
    scores = read_source(spark, data_dir, "governance").select(
        "country_id", "year", "v2x_regime_amb"
    )
    return scores.withColumn(
        "autocracy", rounds_to_at_most("v2x_regime_amb", HIGHEST_AUTOCRACY_SCORE)
    )


def ranked_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each rating text from the stored pages to its level and rank; both are null for invalid ratings."""
    ratings = Study(spark, data_dir)["rating_rows"].select(
        "file_id", "row_no", "rating_text"
    )
    return ratings.withColumns(
        {
            "rating": level_or_null("rating_text", RATING_LEVELS),
            "rating_rank": level_rank("rating_text", RATING_LEVELS),
        }
    )


def score_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the digits before the slash, if any, from each score text in the stored pages."""
    scores = Study(spark, data_dir)["rating_rows"].select(
        "file_id", "row_no", "score_text"
    )
    return scores.withColumn("digits", extract_group("score_text", SCORE_PATTERN))


def workbook_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-null workbook cell as a number and as an integer; null where parsing fails."""
    sheet_rows = read_source(spark, data_dir, "sheet_rows")
    cells = sheet_rows.select(
        "file_name", "sheet", "row_no", F.posexplode("cells").alias("column_no", "cell")
    )
    return cells.dropna(subset=["cell"]).withColumns(
        {
            "column_no": F.col("column_no") + 1,
            "as_number": to_number("cell"),
            "as_integer": to_integer("cell"),
        }
    )


def _derive_disaster_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return (
        read_source(spark, data_dir, "disasters")
        .withColumns(columns)
        .select("dis_no", *columns)
    )


def _derive_report_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    reports = read_source(spark, data_dir, "aid_activities")
    return reports.withColumns(columns).select("activity_id", "reported_at", *columns)
