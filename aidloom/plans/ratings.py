"""Extract civic space ratings from stored web pages and join them to world map features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.functions.categories import level_or_null, level_rank
from aidloom.functions.text import extract_group
from aidloom.operators.corrections import Corrections
from aidloom.operators.dictionary import Dictionary
from aidloom.operators.grouping import last_per_key
from aidloom.operators.joins import join_lookup
from aidloom.plans.spine import count_unmatched_values
from aidloom.sources.downloads import get_latest_downloads
from aidloom.sources.html_tables import extract_page_tables, explode_table_rows
from aidloom.storage.results import Result
from aidloom.storage.scratch import materialize

PAGES_FOLDER = "ratings/"
# The ratings table is in the second div of the element with this id.
CONTAINER_ID = "countries-list-container"
DIV_NO = 2
COLUMN_HEADERS = {
    "country": "Country",
    "rating_text": "Current rating",
    "score_text": "Score",
}
# Ordered from the most to the least restricted civic space.
RATING_LEVELS = ("Closed", "Repressed", "Obstructed", "Narrowed", "Open")
# Scores are formatted like "42/100".
SCORE_PATTERN = r"\A([0-9]+)/"


def filter_rating_pages(stored_files: DataFrame) -> DataFrame:
    """Filter downloads to ratings pages. Supports batch and streaming DataFrames."""
    return stored_files.filter(F.col("file_path").startswith(PAGES_FOLDER))


def rating_rows(stored_files: DataFrame) -> Result:
    """Extract each page's ratings table as text. Tables are materialized so pages are parsed only once."""
    tables_df = materialize(
        extract_page_tables(filter_rating_pages(stored_files), CONTAINER_ID, DIV_NO)
    )
    missing_table_df = tables_df.filter(F.col("table").isNull()).drop("table")
    return Result(
        explode_table_rows(tables_df, COLUMN_HEADERS),
        {"pages_without_table": missing_table_df},
    )


def clean_ratings(df: DataFrame, places: Dictionary) -> DataFrame:
    """Add ``iso3``, a numeric ``score``, and a validated ``rating`` with its rank to the parsed rows."""
    filtered_df = places.corrections.drop(
        df.dropna(subset=["country"]), "rating_drop", "country"
    )
    return places.by_name(filtered_df, "country", {"iso3c": "iso3"}).withColumns(
        {
            "score": extract_group("score_text", SCORE_PATTERN).cast("double"),
            "rating": level_or_null("rating_text", RATING_LEVELS),
            "rating_rank": level_rank("rating_text", RATING_LEVELS),
        }
    )


def get_latest_valid_ratings(ratings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently fetched valid rating per key, taking the first if a page has several."""
    valid_df = ratings.dropna(subset=["iso3", "rating"])
    return last_per_key(valid_df, keys, ["fetched_at", "file_id", -F.col("row_no")])


def current_ratings(stored_files: DataFrame, places: Dictionary) -> Result:
    """Return the cleaned ratings from the latest download of each ratings page."""
    parse_result = rating_rows(get_latest_downloads(filter_rating_pages(stored_files)))
    ratings_df = clean_ratings(parse_result.rows, places)
    ratings_df = ratings_df.select(
        "file_id", "row_no", "country", "iso3", "score", "rating", "rating_rank"
    )
    reports = {
        **parse_result.extras,
        "unresolved_names": lambda df: count_unmatched_values(
            df, "country", target="iso3"
        ),
    }
    return Result(ratings_df, reports)


def map_features(features: DataFrame, corrections: DataFrame) -> Result:
    """Add the ``iso3`` key that joins map features to ratings. Geometry is passed through unparsed."""
    correction_rules = Corrections(corrections)
    shapes = correction_rules.drop(
        features.dropna(subset=["iso_a3"]), "map_drop", "iso_a3"
    )
    shapes = correction_rules.replace(
        shapes.withColumn("iso3", F.col("iso_a3_eh")), "map_name", "name", target="iso3"
    )
    # Applied last so corrections by code take precedence over corrections by name.
    shapes = correction_rules.replace(shapes, "map_code", "iso_a3_eh", target="iso3")
    return Result(shapes.select("feature_id", "iso_a3", "iso3", "name", "geometry_wkb"))


def map_ratings(shapes: DataFrame, ratings: DataFrame) -> Result:
    """Left join shapes to ratings on ``iso3``, giving one row per match, or one with nulls if unmatched."""
    shapes = shapes.select("feature_id", "name", "iso3", "geometry_wkb")
    ratings = ratings.select(
        "iso3", "country", "score", "rating", "rating_rank"
    ).dropna(subset=["iso3"])
    return Result(join_lookup(shapes, ratings, ["iso3"]))
