"""Tests for code and name lookups, corrections, and spelling suggestions. All place names are fictional."""

import random

from aidloom.analysis.audits import suggest_spellings
from aidloom.operators.corrections import Corrections
from aidloom.operators.dictionary import open_dictionary
from aidloom.operators.spelling import find_single_edit_matches
from aidloom.sources.tables import inline_table
from tests.support import assert_rows, corrections, dictionary, source

ENTRIES = [
    {
        "name": "Arland",
        "name_words": ["arland", "árland"],
        "gwn": 1,
        "cown": 10,
        "iso2c": "NA",
    },
    {
        "name": "Old Arland",
        "name_words": ["arland", None],
        "gwn": None,
        "cown": 10,
        "iso2c": "OA",
    },
    {"name": "Borvia", "name_words": ["borvia"], "gwn": 2, "cown": 20, "iso2c": "BO"},
    {"name": "Upper Borvia", "name_words": None, "gwn": 3, "cown": 20, "iso2c": "BO"},
    {
        "name": "Cestan",
        "name_words": ["cestan", "=Nowhere"],
        "gwn": 4,
        "cown": 30,
        "iso2c": "CE",
    },
]


def test_codes_map_to_unique_match_or_override(spark, join_strategy):
    rules = [
        ("cown_to_gwn", "40", "7"),
        ("cown_to_gwn", "40", "8"),
        ("cown_to_gwn", "30"),
        ("cown_to_gwn", "010", "9"),
    ]
    codes = inline_table(
        spark, [(10,), (10,), (20,), (30,), (40,), (50,), (None,)], "code bigint"
    )
    targets = {"gwn": "gwcode", "iso2c": "iso2"}
    mapped = dictionary(spark, ENTRIES, *rules).by_code(
        codes, "code", "cown", targets, status="status"
    )
    expected = [
        (10, 1, None, "matched"),
        (10, 1, None, "matched"),
        (20, None, "BO", "ambiguous"),
        (30, None, "CE", "override"),
        (40, 7, None, "override"),
        (50, None, None, "unmatched"),
        (None, None, None, "unmatched"),
    ]
    assert_rows(mapped, expected)


def test_source_specific_mappings_take_precedence_over_corrections(spark):
    codes = inline_table(spark, [(10,), (30,)], "code bigint")
    places = dictionary(spark, ENTRIES, ("cown_to_gwn", "10", "7"))
    assert_rows(
        places.by_code(codes, "code", "cown", {"gwn": "gwcode"}, fixed={10: 30}),
        [(10, 30), (30, 4)],
    )


def test_names_match_by_whole_words(spark, join_strategy):
    expected = [
        ("  Republic of ARLAND ", 1, "matched"),
        ("Árland (Arland)", 1, "matched"),
        ("Arland and Borvia", None, "ambiguous"),
        ("Arlandia", None, "unmatched"),
        ("Bórvia", None, "unmatched"),
        ("Borvia", 99, "override"),
        ("borvia", 2, "matched"),
        ("42", 42, "override"),
        ("Nowhere", None, "unmatched"),
        ("", None, "unmatched"),
        (None, None, "unmatched"),
    ]
    places = dictionary(
        spark, ENTRIES, ("name_to_gwn", "Borvia", "99"), ("name_to_gwn", "42", " 42.0 ")
    )
    names = inline_table(spark, [row[:1] for row in expected], "given string")
    assert_rows(
        places.resolve_names(names, "given", {"gwn": "gwcode"}, status="status"),
        expected,
    )
    assert_rows(
        places.by_name(names.union(names), "given", {"gwn": "gwcode"}),
        [row[:2] for row in expected] * 2,
    )


def test_corrections_apply_within_year_range_without_duplicating_rows(spark):
    rules = Corrections(
        corrections(
            spark,
            ("fix", "A", "1", 2000, 2001),
            ("fix", "A", "2", 2001),
            ("fix", "B"),
            ("other", "C", "3"),
        )
    )
    inputs = [
        ("A", 1999),
        ("A", 2001),
        ("A", 2002),
        ("A", None),
        ("B", None),
        ("C", 2000),
        (None, 2000),
    ]
    df = inline_table(
        spark, [(*row, 0) for row in inputs], "name string, year int, code bigint"
    )
    replaced = rules.replace(df, "fix", "name", target="code", period="year")
    assert_rows(
        replaced, [(*row, code) for row, code in zip(inputs, [0, 1, 2, 0, None, 0, 0])]
    )
    remaining_rows = [("A", 1999, 0), ("A", None, 0), ("C", 2000, 0), (None, 2000, 0)]
    assert_rows(rules.drop(df, "fix", "name", period="year"), remaining_rows)
    assert_rows(rules.drop(df, "fix", "name"), remaining_rows[2:])
    assert rules.drop(df, "unused", "name").count() == len(inputs)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def test_single_edit_pairs_match_brute_force(spark):
    rng = random.Random(2)
    alphabet = "abé\N{DESERET SMALL LETTER LONG I}"
    words, entries = (
        ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(150)]
        for _ in range(2)
    )
    actual = find_single_edit_matches(
        inline_table(
            spark, [(word,) for word in [*words, None, "a" * 5000]], "word string"
        ),
        "word",
        inline_table(spark, [(entry,) for entry in [*entries, None]], "entry string"),
        "entry",
    )
    assert_rows(
        actual,
        {
            (word, entry)
            for word in words
            for entry in entries
            if edit_distance(word, entry) == 1
        },
    )


def test_suggests_spellings_only_for_names_without_known_words(spark):
    names = ["BORVIO", "BORVIO", "Borvio and Cestan", "Arlnd", "Zzzzzz", None]
    reports = inline_table(spark, [(name,) for name in names], "given string")
    expected = [
        ("BORVIO", "Borvia", 2, 2),
        ("Arlnd", "Arland", 1, 1),
        ("Arlnd", "Old Arland", None, 1),
    ]
    assert_rows(
        suggest_spellings(reports, "given", source(spark, "crosswalk", ENTRIES)),
        expected,
    )


def test_nested_names_resolve_to_longest_matching_phrase(spark, tmp_path):
    phrases = [
        ("Borvia", 2),
        ("South Borvia", 3),
        ("south-borvia", None),
        ("Borvia 2", 4),
        ("Lake Borvia", None),
    ]
    rows = [(*row, None) for row in (*phrases, ("?", 9))]
    inline_table(spark, rows, "phrase string, gwn long, iso3c string").write.parquet(
        f"{tmp_path}/p"
    )
    rules = corrections(spark, ("name_to_gwn", "Borvia (old)", "7"))
    expected = [
        ("Rep. of BORVIA", 2, "matched", "borvia"),
        ("South  Borvia, Rep.", 3, "matched", "south borvia"),
        ("Borvia, South", 2, "matched", "borvia"),
        ("Borvia and South Borvia", None, "ambiguous", "south borvia"),
        ("South Borvia 2", None, "ambiguous", "borvia 2"),
        ("Lake Borvia", None, "unmatched", "lake borvia"),
        ("Borvia (old)", 7, "override", "borvia"),
        ("Arland", None, "unmatched", None),
        ("?", None, "unmatched", None),
        (None, None, "unmatched", None),
    ]
    names = inline_table(spark, [row[:1] for row in expected], "name string")
    places = open_dictionary(
        source(spark, "crosswalk", ENTRIES), rules, f"{tmp_path}/p"
    )
    assert_rows(
        places.resolve_names(names, "name", {"gwn": "gwcode"}, "status", "phrase"),
        expected,
    )
