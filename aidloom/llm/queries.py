"""Queries that run the operators on a directory of corpus tables, given a SparkSession and that directory.

Text and token id outputs are reduced to counts and digests, so that two runs can be compared without
transferring the corpus.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidloom.llm import chat, quality
from aidloom.llm.decontamination import detect_contamination
from aidloom.llm.digests import compute_id_list_digests
from aidloom.llm.line_quality import score_quality, train_line_quality
from aidloom.llm.main_text import extract_main_text
from aidloom.llm.mixing import plan_mix, weight_round_robin
from aidloom.llm.near_dedup import LSHForestConfig, cluster_near_duplicates
from aidloom.llm.periodic_runs import collapse_runs
from aidloom.llm.prefix_trie import build_prefix_trie
from aidloom.llm.steps import shuffle_join, stored_step
from aidloom.llm.substring_dedup import remove_seen_passages
from aidloom.llm.suffix_dedup import remove_repeated_bytes
from aidloom.llm.token_files import Placement, read_token_files, write_token_files
from aidloom.llm.toxicity import score_toxicity, train_toxicity
from aidloom.sources.tables import read_with_schema, source_path
from aidloom.storage.scratch import new_scratch_path

TABLES = {
    "documents": {"doc_id": "bigint", "text": "string", "source": "string"},
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES``, selecting the columns that the operators use."""
    return read_with_schema(spark, source_path(data_dir, name), TABLES[name])


def get_reference_sql() -> dict[str, str]:
    """Return the reference DuckDB SQL keyed by query name. The statements read views named after the tables."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*.sql")
    }


def chat_digests(turns: DataFrame) -> DataFrame:
    """Round-trip conversations through chat windows, then hash the turns and the text selected by the loss mask.

    Single-section conversations are hashed before the shuffle. SHA-256 digests cannot be merged,
    so the sections of a longer conversation are first collected into one row.
    """

    def hash_if(condition: Column, text: Column) -> Column:
        return F.when(condition, F.sha2(text, 256)).otherwise(text)

    is_split = F.col("is_split")
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    texts = {"turns": F.concat_ws("", lines), "loss": F.col("loss_text")}
    section = F.struct(
        "section",
        *(hash_if(~is_split, text).alias(name) for name, text in texts.items()),
    )
    conversations = (
        chat.reconstruct_sections(chat.build_chat_windows(turns))
        .groupBy("conv_id", is_split)
        .agg(
            F.sort_array(F.collect_list(section)).alias("parts"),
            F.sum(F.size("turns")).alias("n_turns"),
            F.sum(F.length("loss_text")).alias("loss_chars"),
            *(F.sum(name).alias(name) for name in ("formatted_chars", "n_windows")),
        )
    )
    digests = {
        f"{name}_sha256": hash_if(is_split, F.concat_ws("", f"parts.{name}"))
        for name in texts
    }
    return conversations.withColumns(digests).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
        "n_windows",
    )


def token_digests(
    docs: DataFrame,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
    place: Placement | None = None,
) -> DataFrame:
    """Write documents as token files, read them back, and return each document's offset, length and checksum.

    Without ``out_dir``, the files are temporary and last until the application ends. ``tokenizer_dir`` defaults to
    the ``TOKENIZER_DIR`` environment variable. ``place`` is passed to ``write_token_files``.
    """
    output_path = out_dir or new_scratch_path(docs.sparkSession)
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    write_token_files(docs, output_path, tokenizer_file, END_OF_DOCUMENT, place=place)
    tokens_df = read_token_files(docs.sparkSession, output_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and digests of its runs and collapsed text.

    Ties for the longest run are broken by earliest start, then shortest period. Its fields are null if there is no run.
    """
    runs = F.col("runs")
    run_fields = ("start", "length", "period")
    longest_run = F.get(
        runs,
        F.array_position(runs["length"], F.array_max(runs["length"])).cast("int") - 1,
    )
    lines = F.transform(
        runs,
        lambda run: F.concat(
            F.concat_ws(",", *(run[name] for name in run_fields)), F.lit("\n")
        ),
    )
    return (
        collapse_runs(docs)
        .withColumn("longest", longest_run)
        .select(
            "doc_id",
            _count("runs").alias("n_runs"),
            "longest.*",
            F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
            F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
            F.sha2("text", 256).alias("collapsed_sha256"),
            "n_words",
            "n_dropped",
        )
    )


@stored_step
def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return the prefix trie's nodes, each with a digest of the ids of the conversations that end at it."""
    trie = build_prefix_trie(turns, conversations)
    digests = compute_id_list_digests(trie.ends.toDF("id", "key")).toDF(
        "node", "ends_sha256"
    )
    node_cols = (
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    ends_digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return shuffle_join(trie.nodes, digests, "node", "left").select(
        *node_cols, ends_digest
    )


def is_held_out(n_folds: int = 5, fold: int = 0) -> Column:
    """Return a boolean column that is true when ``doc_id`` is in the fold held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the held-out fold."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.8 over sets of four-word shingles.

    This matches more documents than the five-word shingles used for deduplication, because an edit changes fewer
    shingles when they are shorter.
    """
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        LSHForestConfig(shingle_words=4),
    )


def token_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the whole corpus as token files and return each document's position in them."""
    return token_digests(read_corpus_table(spark, data_dir, "documents"), out_dir)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and number of offending sentences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, train_toxicity(docs, training_labels(spark, data_dir))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        _count("offending").alias("n_offending"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality and number of low-quality lines. A third of the labels is held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(n_folds=3, fold=1)
    labels = read_with_schema(
        spark, source_path(data_dir, "labels"), {"doc_id": "bigint", "quality": "int"}
    )
    return score_quality(
        docs, train_line_quality(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        _count("lines").alias("n_lines"),
        _count(F.filter("lines", lambda line: line["p_good"] < 0.5)).alias(
            "n_bad_lines"
        ),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once."""
    deduped_df = remove_repeated_bytes(read_corpus_table(spark, data_dir, "documents"))
    summary_cols = _count("spans").alias("n_spans"), F.sha2("kept", 256).alias(
        "kept_sha256"
    )
    return deduped_df.select("doc_id", "n_bytes", "n_removed", *summary_cols)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a data mix the size of the corpus."""
    mix = plan_mix(
        read_corpus_table(spark, data_dir, "documents"),
        weight_round_robin(SOURCE_WEIGHTS),
    )
    return mix.documents.select("doc_id", "size", "source_size", "target", "taken")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.concat_ws(",", F.sort_array(F.col("item_ids").cast("array<string>")))
    summary_cols = _count("item_ids").alias("n_items"), F.sha2(item_ids, 256).alias(
        "items_sha256"
    )
    return detect_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", *summary_cols, "contaminated"
    )


def seen_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word passages that occur in an earlier document."""
    deduped_df = remove_seen_passages(read_corpus_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, its failed rules and whether it passes the default policy."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = quality.fails_policy(quality.BASE_RULES).alias("base_failed")
    return quality.apply_policy(_build_rule_ledger(spark, data_dir)).select(
        "doc_id", *metric_cols, base_failed, "kept", "failed_bits"
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact of removing each rule from, or adding it to, the default policy."""
    return quality.compute_rule_ablations(_build_rule_ledger(spark, data_dir))


def _build_rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_step(quality.rule_ledger)(
        read_corpus_table(spark, data_dir, "documents")
    )


def _count(array: Column | str) -> Column:
    return F.size(array).cast("bigint")
