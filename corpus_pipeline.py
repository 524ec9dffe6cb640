"""Build token files from raw documents: filter toxic text, remove near-duplicates, decontaminate, mix and tokenize.

    spark-submit corpus_pipeline.py DATA OUT

``DATA`` contains the ``documents``, ``labels`` and ``benchmark`` tables; the token files are written to ``OUT``.
Every stage processes texts without truncation, returns empty output for empty input, and accepts extra
columns with any name. All stages except the last preserve those columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from aidloom.llm.decontamination import drop_contaminated
from aidloom.llm.mixing import (
    assign_mix_order,
    select_mixed_documents,
    plan_mix,
    weight_round_robin,
)
from aidloom.llm.near_dedup import drop_near_duplicates
from aidloom.llm.queries import (
    SOURCE_WEIGHTS,
    read_corpus_table,
    token_digests,
    training_labels,
)
from aidloom.llm.steps import corpus_settings
from aidloom.llm.token_files import Placement
from aidloom.llm.toxicity import drop_toxic, train_toxicity
from aidloom.session import get_session
from aidloom.sources.tables import source_path
from aidloom.storage.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and drop the documents it flags.

    Null and empty texts are kept. Rows are classified independently, even if their IDs are null or duplicated.
    """
    return drop_toxic(docs, train_toxicity(docs, training_labels(spark, sf_dir)))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8.

    The lowest ID is kept (nulls last), and duplicate rows are kept once. Texts with no words never match.
    """
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Null texts and texts with no words are kept. Rows are checked independently, even with null or duplicate IDs.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count.

    Null is treated as its own source. Null texts and texts with no words are dropped. Rows count regardless of ID.
    """
    return select_mixed_documents(
        docs, plan_mix(docs, weight_round_robin(SOURCE_WEIGHTS))
    )


def encoded(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one token file per shard of the mix, then read back and return each document's location and checksum.

    Every row is written; null or empty text yields only the EOS token. Copies of a document are one epoch apart.
    """
    ordered_docs, n_shards = assign_mix_order(docs)
    texts = ordered_docs.select("row.doc_id", "row.text", "shard", "rank")
    return token_digests(texts, out_dir, place=Placement("shard", "rank", n_shards))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed),
    ("token_files", encoded),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet."""
    docs = spark.read.parquet(source_path(sf_dir, "documents"))
    *filter_stages, (_, final_stage) = STAGES
    with corpus_settings(spark):
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir, out_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder of input tables")
    parser.add_argument("out", help="a new folder for the token files")
    arguments = parser.parse_args()
    written = run(get_session(), arguments.data, arguments.out)
    written.selectExpr("count(*) AS n_docs", "sum(n_tokens) AS n_tokens").show()
