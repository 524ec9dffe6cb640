"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidloom.sources.tables import inline_table, source_path
from tests.support import data_dir, physical_plan

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "doc_key",
    "text_key",
    "row",
    "words",
    "size",
    "start",
    "spans",
    "node",
    "score",
    "kept",
    "a.b",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_text(seed: int, n_words: int) -> str:
    """Generate random words, some containing multibyte characters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé中", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with nulls, blanks, duplicate rows and IDs, unusual characters and a long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (None, random_text(900, 90)),
        (None, None),
        (903, random_text(903, 90)),
        (903, random_text(903, 90)),
        (903, random_text(904, 90)),
        (-5, "Ünï cödé 😀 \x00 ΑΣ x \x1c y"),
        (905, random_text(905, 30_000)),
    ]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    df = inline_table(spark, rows, schema).coalesce(3)
    return df.select("*", *(F.lit("extra").alias(name) for name in COLLIDING_COLUMNS))


def sample(table_name: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(
        source_path(data_dir(scale), table_name), columns=list(columns)
    )
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def has_no_python_udfs(df: DataFrame) -> bool:
    return not re.search("Python|Arrow|Pandas", physical_plan(df))
