"""The main text of web pages, by two passes of rules over their blocks.

The first pass judges each block alone, by its length, its share of link text and its share of stop words.
That leaves short and middling blocks undecided, and in the second pass they take their label from the
nearest decided blocks (after Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora", 2011).

Markup only moves the thresholds, so pages without any are read nearly as well. The exception is reader comments:
they are prose like the article, and no measure tells them apart.

Python only reads the markup and counts words; the rules are expressions on a page's array of blocks.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from aidloom.llm.documents import bind, null_to_empty
from aidloom.llm.kernels.batches import split_batches
from aidloom.llm.kernels.page_blocks import (
    COMMENTS,
    CONTENT,
    FURNITURE,
    HEAD,
    UNMARKED,
    extract_page_blocks,
)
from aidloom.llm.stop_words import STOP_WORDS

GOOD = "good"
BAD = "bad"
LIKELY = "likely"
SHORT = "short"

# Elements that say nothing about the kind of text inside them.
_PLAIN_TAGS = ("", "html", "body", "div", "center", "form")
_SENTENCE_END_PATTERN = r"[.!?…。！？؟।]\p{P}*\z"
_COPYRIGHT_PATTERN = r"(?i)\A(copyright )?©"

_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "tag": pa.string(),
            "parent": pa.int32(),
            "zone": pa.string(),
            "length": pa.int32(),
            "link_density": pa.float64(),
            "stop_density": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds of the first pass. Lengths are in characters; densities are shares of characters or words.

    The length of a block that the markup speaks against counts only by ``suspect_weight``. That holds for
    furniture, and for what lies outside the content that a page marks, if that content has the title or is
    ``min_content_ratio`` times as long as the rest: some pages mark nothing but a teaser.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.3
    max_link_density_in_content: float = 0.6
    suspect_weight: float = 0.05
    min_content_ratio: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``url`` and ``text``, the article's blocks joined by spaces.

    Character references are decoded and white space becomes one space. A null or empty ``html``, or a
    page without an article, gives an empty text. Broken markup is read as far as it goes, pages of any
    length are read whole, and ids and URLs pass through, null or repeated. Nothing is shuffled.
    """
    good = F.filter("blocks", lambda block: block["is_main"])
    return classify_blocks(pages, rules).select(
        "page_id", "url", F.concat_ws(" ", good["text"]).alias("text")
    )


def classify_blocks(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """``page_id``, ``url`` and all ``blocks``, with their measures, first-pass ``label`` and ``is_main``."""
    pages = pages.select(
        "page_id", "url", F.make_valid_utf8(null_to_empty("html")).alias("html")
    )
    schema = StructType(pages.schema.fields[:2]).add(
        "blocks", from_arrow_type(_BLOCKS_TYPE)
    )
    measured = pages.mapInArrow(
        partial(_extract_block_features, stop_words=rules.stop_words), schema
    )
    return measured.withColumn(
        "blocks",
        bind(_assign_initial_labels(F.col("blocks"), rules), _resolve_undecided_blocks),
    )


def _extract_block_features(
    batches: Iterator[pa.RecordBatch], stop_words: frozenset[str]
) -> Iterator[pa.RecordBatch]:
    def measure(block: dict) -> dict:
        length = len(block["text"])
        words = block["text"].lower().split()
        n_stop_words = sum(
            [word.strip(string.punctuation) in stop_words for word in words]
        )
        densities = {
            "link_density": block["link_chars"] / length,
            "stop_density": n_stop_words / len(words),
        }
        return block | densities | {"length": length}

    for batch in split_batches(batches, "html"):
        blocks = [
            [measure(block) for block in extract_page_blocks(html)]
            for html in batch["html"].to_pylist()
        ]
        yield batch.drop_columns("html").append_column(
            "blocks", pa.array(blocks, _BLOCKS_TYPE)
        )


def _assign_initial_labels(blocks: Column, rules: BlockRules) -> Column:
    """Number and label the blocks, and note which of them the markup speaks against (``is_suspect``)."""

    def in_content(block: Column) -> Column:
        return block["zone"].isin(CONTENT, HEAD)

    def is_links(block: Column) -> Column:
        most = F.when(in_content(block), rules.max_link_density_in_content).otherwise(
            rules.max_link_density
        )
        # An article's title often links to the article itself.
        return (block["link_density"] > most) & ~(
            in_content(block) & (block["tag"] == "h1")
        )

    def judged(block: Column, at: Column, page: Column) -> Column:
        text = block["text"]
        zone = block["zone"]
        tag = block["tag"]
        is_outside = (
            (zone == UNMARKED)
            & page["has_content"]
            & ((tag != "h1") | page["has_title"])
        )
        is_byline = (
            (zone == HEAD)
            & (block["length"] < rules.short_length)
            & ~tag.rlike("^(p|h[1-6])$")
        )
        is_suspect = (zone == FURNITURE) | is_outside | is_byline
        length = block["length"] * F.when(is_suspect, rules.suspect_weight).otherwise(
            1.0
        )
        # In a language whose stop words are not known, the end of a sentence stands in for them.
        is_foreign = ~page["has_stop_words"] | (
            F.octet_length(text) > 1.5 * block["length"]
        )
        stops = F.when(is_foreign & text.rlike(_SENTENCE_END_PATTERN), 1.0).otherwise(
            block["stop_density"]
        )
        is_notice = (
            text.contains("©")
            & ~in_content(block)
            & ((length < rules.long_length) | text.rlike(_COPYRIGHT_PATTERN))
        )
        # The name of a site is also a first-rank heading, but a menu follows it.
        is_title = (tag == "h1") & (
            in_content(block) | ~is_links(F.get(blocks, at + 1)).eqNullSafe(True)
        )
        is_terse_sentence = (
            in_content(block) & (stops > 0) & text.rlike(_SENTENCE_END_PATTERN)
        )
        label = (
            F.when(is_links(block) | is_notice | (zone == COMMENTS), BAD)
            .when(is_title & ~is_suspect, GOOD)
            .when(length < rules.short_length, SHORT)
            .when(
                (length >= rules.long_length) & (stops >= rules.high_stop_density), GOOD
            )
            .when(stops >= rules.low_stop_density, LIKELY)
            .when(tag.isin(*_PLAIN_TAGS) & ~is_terse_sentence, BAD)
            .otherwise(SHORT)
        )
        return (
            block.withField("at", at)
            .withField("is_suspect", is_suspect)
            .withField("label", label)
        )

    def chars(test: Callable[[Column], Column]) -> Column:
        counted = F.filter(blocks, lambda block: test(block) & ~is_links(block))
        return F.aggregate(
            counted["length"], F.lit(0.0), lambda total, length: total + length
        )

    def is_known_prose(block: Column) -> Column:
        is_prose = (block["length"] >= rules.short_length) & (
            block["stop_density"] >= rules.high_stop_density
        )
        return is_prose & ~block["zone"].isin(FURNITURE, COMMENTS)

    has_title = chars(lambda block: in_content(block) & (block["tag"] == "h1")) > 0
    is_ample = chars(in_content) > rules.min_content_ratio * chars(
        lambda block: block["zone"] == UNMARKED
    )
    facts = {
        "has_title": has_title,
        "has_content": has_title | is_ample,
        "has_stop_words": chars(is_known_prose) > 0,
    }
    of_page = F.struct(*(fact.alias(name) for name, fact in facts.items()))
    return bind(
        of_page,
        lambda page: F.transform(blocks, lambda block, at: judged(block, at, page)),
    )


def _resolve_undecided_blocks(blocks: Column) -> Column:
    """Settle each run of undecided blocks between the two decided ones around it."""

    def settle(bounds: Column, has_good: Column) -> Column:
        def run_up_to(index: Column) -> Column:
            before, after = bounds[index - 1], bounds[index]
            run = F.filter(
                F.sequence(before + 1, after), lambda at: at < F.size(blocks)
            )
            is_main = partial(
                _is_main_in_context,
                before=F.get(blocks, before),
                after=F.get(blocks, after),
                has_good=has_good,
            )
            return F.transform(
                run, lambda at: blocks[at].withField("is_main", is_main(blocks[at]))
            )

        return F.flatten(
            F.transform(F.sequence(F.lit(1), F.size(bounds) - 1), run_up_to)
        )

    decided = F.filter(blocks, lambda block: block["label"].isin(GOOD, BAD))["at"]
    bounds = F.concat(F.array(F.lit(-1)), decided, F.array(F.size(blocks)))
    has_good = F.array_contains(blocks["label"], GOOD)
    return bind(bounds, lambda bounds: bind(has_good, partial(settle, bounds)))


def _is_main_in_context(
    block: Column, before: Column, after: Column, has_good: Column
) -> Column:
    """Whether a block is main text, given its nearest decided neighbours; null ones are the page's ends.

    A suspect block inherits nothing, and the title passes nothing to what stands above it. Inside marked content,
    only a short block between two bad ones is lost. Elsewhere a likely block needs one good neighbour. A short one
    needs two, or one that it is the heading of, or a sibling whose text it goes on with. On a page without any
    good block, likely blocks and paragraphs stand.
    """
    good_before, good_after = (
        side["label"].eqNullSafe(GOOD) for side in (before, after)
    )
    good_after &= after["tag"] != "h1"
    bad_before, bad_after = (
        side["zone"].eqNullSafe(CONTENT) & (side["label"] == BAD)
        for side in (before, after)
    )

    def goes_with(side: Column) -> Column:
        return (side["parent"] == block["parent"]) & (
            ~block["tag"].isin(*_PLAIN_TAGS) | (side["tag"] == block["tag"])
        )

    leads = good_after & (goes_with(after) | block["tag"].rlike("^h[1-6]$"))
    return (
        F.when(
            block["label"].isin(GOOD, BAD) | block["is_suspect"], block["label"] == GOOD
        )
        .when(
            block["zone"].isin(CONTENT, HEAD),
            (block["label"] == LIKELY) | ~(bad_before & bad_after),
        )
        .when(block["label"] == LIKELY, good_before | good_after | ~has_good)
        .when(has_good, (good_before & (good_after | goes_with(before))) | leads)
        .otherwise(block["tag"] == "p")
    )
