"""Test indexed regex matching against brute-force matching. Place names are fictional."""

import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aidloom.operators.dictionary import open_dictionary
from aidloom.operators.literals import required_literals
from aidloom.operators.patterns import find_candidate_pairs, find_pattern_matches
from aidloom.plans.study import Study
from aidloom.sources.tables import inline_table
from tests.support import assert_rows, corrections, data_dir, physical_plan, source

SHORT_TEXTS = [
    "".join(chars) for size in range(6) for chars in product("ab.", repeat=size)
]

quantifiers = st.sampled_from(["", "", "", "?", "*", "+", "{0,2}", "{2}", "+?", "*+"])
letters = st.sampled_from(
    [
        "a",
        "a",
        "b",
        "b",
        ".",
        r"\.",
        "[ab]",
        "[^a]",
        "[a-b.]",
        r"\w",
        r"\x61",
        r"\u002e",
    ]
)
atoms = st.builds(str.__add__, letters, quantifiers)
groups = st.sampled_from(["(", "(?:", "(?i:", "(?=", "(?!"])
expressions = st.recursive(
    st.lists(atoms | st.sampled_from(["^", "$", r"\b", "|"]), max_size=4).map("".join),
    lambda inner: st.builds(
        "{}{}{}){}{}".format, inner, groups, inner, quantifiers, inner
    ),
    max_leaves=5,
)


@settings(max_examples=600, deadline=None, database=None)
@given(expressions)
def test_every_match_contains_required_literals_of_some_branch(pattern):
    branches = required_literals(pattern)
    for text in filter(re.compile(pattern).search, SHORT_TEXTS):
        assert any(all(literal in text for literal in branch) for branch in branches)


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        (r"^(?!.*republic).*bor.?ia", [["bor", "ia"]]),
        (r"^(?=.*dem).*\bcestans?", [["dem", "cestan"]]),
        (
            r"st\. arl|arl.*(isles|free state)",
            [["st. arl"], ["arl", "isles"], ["arl", "free state"]],
        ),
        (r"[cç]es+tan(ia)?", [["c", "es", "tan"], ["ç", "es", "tan"]]),
        (r"[1-3]{2}", [["1"], ["2"], ["3"]]),
        ("(?i)ARL(?-i:and)", [["ARL", "and"]]),
        (r"\x61r\u006c\x{1F600}\ud83d\ude00?s", [["arl😀", "s"]]),
        (r"\Qa|b\E?c\\Q.\Q(d", [["a|", r"c\Q", "(d"]]),
        (r"[a[b]]c\pL(?<x>ar)\1\k<x>l", [["c", "ar", "l"]]),
        *(
            (pattern, [[""]])
            for pattern in ("", r"\w+", "(?x) a", "[a[b[c]]]d", "[]a]b")
        ),
    ],
)
def test_required_literals(pattern, expected):
    assert required_literals(pattern) == expected


def test_indexed_matching_agrees_with_brute_force(spark, join_strategy, written_plans):
    rng = random.Random(0)
    tokens = ["arland", "borvia", "ar", "a", "é", "😀", " ", "republic", "12", "\n"]
    texts = [
        None,
        "",
        "ARLAND",
        "]",
        *("".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(300)),
    ]
    syntax = [
        *tokens,
        ".",
        ".*",
        "a?",
        "^",
        "$",
        "|",
        "(?!.*rep)",
        "(?<=r)",
        "(bor|é)+",
        "[0-9]{2}",
        r"\b",
        r"\p{L}",
    ]
    patterns = [
        None,
        "(?i)ArLaNd",
        r"\x61rl",
        "[a-z&&[^a]]or",
        "[]x]",
        r"\Q12\E",
        "(?x) bor via",
    ]
    patterns += ["".join(rng.choices(syntax, k=rng.randint(1, 4))) for _ in range(200)]
    syntax += 3 * [
        "(?i)AR",
        "(?iu)É",
        "(?i:BOR)",
        r"\Q.\E?",
        r"\u00e9",
        r"\x{1F600}",
        r"\ud83d\ude00?",
        "[a[é]]",
    ]
    patterns += ["".join(rng.choices(syntax, k=rng.randint(1, 4))) for _ in range(200)]
    names_df = inline_table(spark, list(zip(texts)), "name string")
    rules_df = inline_table(spark, list(zip(patterns)), "rule string")
    matches_df = find_pattern_matches(names_df, "name", rules_df, "rule")
    all_pairs_df = names_df.distinct().withColumn(
        "rule", F.explode(F.array_distinct(F.lit(patterns)))
    )
    assert_rows(
        matches_df, all_pairs_df.filter("regexp_like(name, '(?s)' || rule)").collect()
    )
    assert not re.search(
        "NestedLoop|Cartesian", " ".join([*written_plans, physical_plan(matches_df)])
    )


@pytest.mark.parametrize(
    "form", ["republic of.*%1$s|^%1$s", r"(?i)REPUBLIC OF.*\Q%S\E"]
)
def test_candidate_pairs_are_filtered_by_rarest_ngram(spark, form):
    df = spark.range(3000).select(
        F.translate(
            F.left(F.md5(F.col("id").cast("string")), F.lit(10)), "0123", "wxyz"
        )
    )
    names_df = df.toDF("place").selectExpr("'the republic of ' || place AS text")
    patterns_df = df.toDF("place").select(
        F.format_string(form, "place").alias("pattern")
    )
    assert 3000 <= find_candidate_pairs(names_df, patterns_df).distinct().count() < 3100


def test_case_insensitive_matching_follows_java_case_folding(spark):
    cased_letters = [
        letter
        for letter in map(chr, range(0x20000))
        if letter.lower() != letter.upper()
    ]
    # Sigma lowercases differently at the end of a word. Here it is word-final in the pattern but not in the text.
    names_df = inline_table(
        spark, [(f"a{letter}a",) for letter in cased_letters], "name string"
    )
    rules_df = inline_table(
        spark, [(f"(?iu)^a{letter}",) for letter in cased_letters], "rule string"
    )
    lines = F.lit("\n".join(f"a{letter}a" for letter in cased_letters))
    expected_df = rules_df.select(
        F.explode(F.regexp_extract_all(lines, F.format_string("(?m)%sa", "rule"), 0)),
        "rule",
    )
    assert_rows(
        find_pattern_matches(names_df, "name", rules_df, "rule"), expected_df.collect()
    )


def test_invalid_pattern_raises_even_without_candidates(spark):
    names_df = inline_table(spark, [("arland",)], "name string")
    assert find_pattern_matches(
        names_df, "name", inline_table(spark, [], "rule string"), "rule"
    ).isEmpty()
    with pytest.raises(Exception, match="Unclosed group"):
        find_pattern_matches(
            names_df, "name", inline_table(spark, [("borvia(",)], "rule string"), "rule"
        )


def test_resolves_names_with_stems_alternation_and_negative_lookahead(spark, tmp_path):
    patterns = [
        ("^(?!.*south).*borvi", 2),
        (r"s(outh|\.) ?borvi", 3),
        ("arl.?nd", 1),
        ("^arl", 1),
        ("lake", None),
    ]
    rows = [(*row, None) for row in patterns]
    inline_table(spark, rows, "pattern string, gwn long, iso3c string").write.parquet(
        f"{tmp_path}/p"
    )
    expected = [
        ("BORVIAN Republic", 2, "matched", 1),
        ("Borvian Republic", 2, "matched", 1),
        ("South Borvia", 3, "matched", 1),
        ("S. Borvia", None, "ambiguous", 2),
        ("Borvia\n(south)", None, "unmatched", 0),
        ("Arlnd Lake", 1, "matched", 1),
        ("Arland and Borvia", 7, "override", 2),
        ("Cestan", None, "unmatched", 0),
        (None, None, "unmatched", 0),
    ]
    crosswalk_df = source(spark, "crosswalk", [{"name_words": ["cestan"], "gwn": 4}])
    overrides = corrections(spark, ("name_to_gwn", "Arland and Borvia", "7"))
    places = open_dictionary(crosswalk_df, overrides, patterns=f"{tmp_path}/p")
    names_df = inline_table(spark, [row[:1] for row in expected], "name string")
    assert_rows(
        places.resolve_names(
            names_df, "name", {"gwn": "gwcode"}, "status", n_matches="n_states"
        ),
        expected,
    )


def test_study_resolves_same_states_with_word_and_regex_matching(spark, tmp_path):
    word_study = Study(spark, data_dir("sf0.01"))
    words_df = word_study["crosswalk"].select(
        F.explode("name_words").alias("word"), "gwn", "iso3c"
    )
    words_df.withColumn(
        "pattern", F.format_string(r"(?<!\p{L})%s(?!\p{L})", "word")
    ).write.parquet(f"{tmp_path}/p")
    regex_study = Study(
        spark, data_dir("sf0.01"), options={"places": {"patterns": f"{tmp_path}/p"}}
    )
    assert_rows(
        regex_study["recipient_states"], word_study["recipient_states"].collect()
    )
