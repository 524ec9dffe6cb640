"""Map codes and free-text names between coding schemes."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from aidloom.functions.categories import recode
from aidloom.functions.text import to_type, words
from aidloom.operators.columns import stack
from aidloom.operators.corrections import Corrections
from aidloom.operators.joins import join_lookup
from aidloom.operators.patterns import find_pattern_matches
from aidloom.operators.phrases import normalise_phrase, find_longest_matches
from aidloom.operators.sizing import fits_broadcast
from aidloom.sources.tables import read_with_schema
from aidloom.storage.scratch import materialize

# Distinguishes whole-name keys from single-word keys, which contain only letters.
_WHOLE_NAME_PREFIX = "="
_NAME_WORDS_COLUMN = "name_words"
_CORRECTION_STRUCT = "struct(correction_id, new_value)"
PHRASE_COLUMNS = {"phrase": "string", "gwn": "bigint", "iso3c": "string"}
PATTERN_COLUMNS = {"pattern": "string", "gwn": "bigint", "iso3c": "string"}


class Dictionary:
    """A crosswalk with one column per scheme plus ``name_words``, overridden by ``A_to_B`` corrections.

    A value maps to its correction if it has one (status ``override``), otherwise to the single
    distinct non-null target among the matching crosswalk rows (``matched``). With multiple targets
    (``ambiguous``) or none (``unmatched``), it maps to null. Mappings are not applied transitively
    and never add or drop rows.

    The lookup methods take ``targets``, a mapping from scheme to output column name, and
    ``status``, the name of an optional column holding the match status of the first target.

    Given ``phrases``, a table of ``phrase`` and the target schemes, names are matched on their longest
    phrases instead of single words, which distinguishes "South Sudan" from "Sudan". Given ``patterns``, an
    equivalent table with a ``pattern`` column, names are matched on every regular expression found in the
    lower-cased name, which supports stems, optional parts and exclusions.
    """

    def __init__(
        self,
        crosswalk: DataFrame,
        corrections: DataFrame,
        phrases: DataFrame | None = None,
        patterns: DataFrame | None = None,
    ):
        if phrases is not None and patterns is not None:
            raise ValueError("names are matched by phrases or by patterns, not by both")
        self.crosswalk = crosswalk
        self.corrections = Corrections(corrections)
        self.phrases = phrases
        self.patterns = patterns
        self._lock = threading.Lock()
        self._stored_index: DataFrame | None = None

    def store_index(self) -> None:
        """Materialize the mappings between all schemes in one pass, for reuse across many lookups.

        Otherwise each lookup computes its own mappings, reading only the columns it needs.
        """
        with self._lock:
            if self._stored_index is None:
                schemes = [
                    name
                    for name in self.crosswalk.columns
                    if name != _NAME_WORDS_COLUMN
                ]
                self._stored_index = materialize(
                    self._translations(self.crosswalk.columns, schemes)
                )

    def by_code(
        self,
        df: DataFrame,
        column: str,
        scheme: str,
        targets: Mapping[str, str],
        fixed: Mapping | None = None,
        status: str | None = None,
    ) -> DataFrame:
        """Map a code column from one scheme to all target schemes in a single join.

        ``fixed`` holds source-specific mappings, which take precedence for the first target.
        """
        index = self._index([scheme], list(targets))
        code = F.col("_key")
        if (dtype := self.crosswalk.schema[scheme].dataType) != StringType():
            # A correction matches a numeric code only in its canonical string form.
            code = code.try_cast(dtype)
            index = index.filter(code.cast("string") == F.col("_key"))
        lookup = index.select(code.alias("_key"), *self._verdicts(targets, status))
        mapped = join_lookup(df, lookup, {column: "_key"})
        if status:
            mapped = mapped.fillna("unmatched", [status])
        if fixed:
            first_target = next(iter(targets.values()))
            mapped = mapped.withColumn(
                first_target, recode(column, fixed, F.col(first_target))
            )
        return mapped

    def by_name(
        self, df: DataFrame, column: str, targets: Mapping[str, str]
    ) -> DataFrame:
        """Map a name column to the target schemes. Each distinct name is resolved once and joined back."""
        return join_lookup(
            df,
            self.resolve_names(df.select(column).distinct(), column, targets),
            [column],
        )

    def resolve_names(
        self,
        names: DataFrame,
        column: str,
        targets: Mapping[str, str],
        status: str | None = None,
        phrase: str | None = None,
        n_matches: str | None = None,
    ) -> DataFrame:
        """Resolve the names in a DataFrame with no duplicate rows, such as counts per name.

        A crosswalk row matches if the name contains one of its ``name_words`` as a whole word. This allows
        an equi-join on words instead of comparing every name with every pattern. With phrase matching,
        ``phrase`` names an optional column for the longest match, with ties going to the lowest phrase. With
        pattern matching, ``n_matches`` names one for the distinct count of matched values of the first target.
        """
        is_word = (F.col("_origin") == _NAME_WORDS_COLUMN) & ~F.col("_key").startswith(
            _WHOLE_NAME_PREFIX
        )
        ranges = (
            F.when(is_word, F.col(name)).alias(name)
            for name in _parts(targets, "low", "high")
        )
        index = self._index([_NAME_WORDS_COLUMN, "name"], list(targets)).filter(
            is_word | (F.col("_origin") == "name")
        )
        key = (
            F.when(is_word, F.col("_key"))
            .otherwise(_whole_name_key("_key"))
            .alias("_key")
        )
        index = index.select(key, *ranges, *_parts(targets, "fix"))
        match_by_words = self.phrases is None and self.patterns is None
        if not match_by_words or not fits_broadcast(index):
            # The names are read twice in this case, and are usually aggregated from a large scan.
            names = materialize(names)
        word_keys = F.array_distinct(words(column)) if match_by_words else F.array()
        keys = F.concat(word_keys, F.array(_whole_name_key(column)))
        matches = join_lookup(
            names.withColumn("_key", F.explode_outer(keys)), index, ["_key"]
        )
        if self.phrases is not None:
            matches = stack(
                matches,
                find_longest_matches(
                    names, column, self._phrase_index(targets), "_phrase"
                ),
            )
        if self.patterns is not None:
            matches = stack(matches, self._pattern_hits(names, column, list(targets)))
        extras = {}
        if phrase:
            extras[phrase] = F.min(
                F.when(F.isnotnull("_phrase"), F.struct(-F.col("n_tokens"), "_phrase"))
            )["_phrase"]
        if n_matches:
            extras[n_matches] = F.count_distinct(_parts(targets, "low")[0])
        extra_aggs = (expr.alias(name) for name, expr in extras.items())
        candidates = matches.groupBy(*names.columns).agg(
            *_min_max_aggregates(targets), *extra_aggs
        )
        return candidates.select(
            *names.columns, *self._verdicts(targets, status), *extras
        )

    def _index(self, origins: Sequence[str], schemes: Sequence[str]) -> DataFrame:
        if self._stored_index is None:
            return self._translations(origins, schemes)
        return self._stored_index.filter(F.col("_origin").isin(*origins))

    def _translations(
        self, origins: Sequence[str], schemes: Sequence[str]
    ) -> DataFrame:
        """Compute each scheme's min value, max value and correction per ``_origin`` and string ``_key``."""
        keys = {name: f"array(string(`{name}`))" for name in origins} | {
            _NAME_WORDS_COLUMN: f"coalesce({_NAME_WORDS_COLUMN}, array())"
        }
        tagged = (
            f"transform({keys[name]}, key -> struct('{name}' AS _origin, key AS _key))"
            for name in origins
        )
        entries = self.crosswalk.selectExpr(
            f"inline(concat({', '.join(tagged)}))", *_initial_range_exprs(schemes)
        )
        overrides = self.corrections.of_rule(
            *(f"{origin}_to_{name}" for origin in origins for name in schemes)
        )
        overrides = overrides.selectExpr(
            "substring_index(rule_name, '_to_', 1) AS _origin",
            "match_value AS _key",
            *(
                f"IF(rule_name = _origin || '_to_{name}', {_CORRECTION_STRUCT}, NULL) AS `_fix_{name}`"
                for name in schemes
            ),
        )
        combined = stack(entries, overrides)
        # Data small enough to broadcast can be aggregated in a single partition, avoiding a shuffle.
        return (
            (combined.coalesce(1) if self._is_small else combined)
            .groupBy("_origin", "_key")
            .agg(*_min_max_aggregates(schemes))
        )

    @cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(self.crosswalk) and fits_broadcast(self.corrections.rows)

    def _pattern_hits(
        self, names: DataFrame, column: str, schemes: Sequence[str]
    ) -> DataFrame:
        lowercased = names.withColumn("_lowered", F.lower(column))
        entries = materialize(
            self.patterns.selectExpr(
                "pattern", *_initial_range_exprs(schemes)
            ).distinct()
        )
        matches = join_lookup(
            find_pattern_matches(lowercased, "_lowered", entries, "pattern"),
            entries,
            ["pattern"],
            "inner",
        )
        return join_lookup(matches.drop("pattern"), lowercased, ["_lowered"], "inner")

    def _phrase_index(self, schemes: Iterable[str]) -> DataFrame:
        entries = self.phrases.select(
            normalise_phrase("phrase").alias("_phrase"),
            *map(F.expr, _initial_range_exprs(schemes)),
        )
        by_phrase = entries.dropna(subset=["_phrase"]).groupBy("_phrase")
        return materialize(by_phrase.agg(*_min_max_aggregates(schemes, "low", "high")))

    def _verdicts(self, targets: Mapping[str, str], status: str | None) -> list[Column]:
        values, statuses = [], []
        for scheme, name in targets.items():
            low, high, correction = map(F.col, _parts([scheme], "low", "high", "fix"))
            corrected = to_type(
                correction["new_value"], self.crosswalk.schema[scheme].dataType
            )
            values.append(
                F.when(correction.isNotNull(), corrected)
                .when(low == high, low)
                .alias(name)
            )
            if status and not statuses:
                label = F.when(correction.isNotNull(), "override").when(
                    low == high, "matched"
                )
                statuses.append(
                    label.when(low != high, "ambiguous")
                    .otherwise("unmatched")
                    .alias(status)
                )
        return values + statuses


def open_dictionary(
    crosswalk: DataFrame,
    corrections: DataFrame,
    phrases: str | None = None,
    patterns: str | None = None,
) -> Dictionary:
    """Build a ``Dictionary``, optionally matching names on a Parquet table of ``PHRASE_COLUMNS`` or ``PATTERN_COLUMNS``."""
    tables = (
        read_with_schema(crosswalk.sparkSession, path, columns) if path else None
        for path, columns in ((phrases, PHRASE_COLUMNS), (patterns, PATTERN_COLUMNS))
    )
    return Dictionary(crosswalk, corrections, *tables)


def _whole_name_key(column: str) -> Column:
    return F.concat(F.lit(_WHOLE_NAME_PREFIX), column)


def _parts(schemes: Iterable[str], *prefixes: str) -> list[str]:
    return [f"_{prefix}_{scheme}" for scheme in schemes for prefix in prefixes]


def _initial_range_exprs(schemes: Iterable[str]) -> list[str]:
    return [
        f"`{scheme}` AS `_{bound}_{scheme}`"
        for scheme in schemes
        for bound in ("low", "high")
    ]


def _min_max_aggregates(schemes: Iterable[str], *prefixes: str) -> list[Column]:
    names = _parts(schemes, *(prefixes or ("low", "high", "fix")))
    return [
        F.expr(f"{'max' if name.startswith('_high') else 'min'}(`{name}`) AS `{name}`")
        for name in names
    ]
