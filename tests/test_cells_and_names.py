"""Tests for cell parsing and name normalization, using hand-written examples."""

from __future__ import annotations

import itertools
from datetime import date

import pytest

from caseline.functions import cells
from caseline.functions.literals import literal
from caseline.functions.names import STANDARD_RULES, STATE_RULES, NameRule
from caseline.operators.harmonize import apply_rules, aggregate_by_key, harmonize_names
from caseline.operators.matching import match_within_one_edit
from caseline.sources.tables import read_name_rules
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_rows

BAD = "bad"
DAY = date(2020, 3, 8)


@pytest.mark.parametrize(
    ("read", "examples"),
    [
        (cells.as_text, {" NA": " NA", "None": "None", "na": "na"}),
        (
            cells.as_count,
            {"28.0": 28, "-007": -7, "3.5": BAD, "28.": BAD, " 4": BAD, "4\n": BAD},
        ),
        (
            cells.as_count,
            {"9" * 12: 10**12 - 1, "9" * 13: BAD, "1e3": BAD, "+1": BAD, "٤": BAD},
        ),
        (
            cells.as_coordinate,
            {"-86.6": -86.6, "179": 179.0, "1000": BAD, ".5": BAD, "inf": BAD},
        ),
        (
            cells.as_day_of_time,
            {
                "2020-03-08T23:59:59": DAY,
                "2020-03-08 02:30:00": DAY,
                "3/8/2020 0:05": DAY,
                "03/08/20 10:00": DAY,
                "1/2/99 1:00": date(2099, 1, 2),
                "2/29/21 1:00": BAD,
                "2020-03-08 24:00:00": BAD,
                "2020-03-08": BAD,
                "3/8/020 1:00": BAD,
            },
        ),
        (cells.as_day_header, {"3/8/20": DAY, "3/8/2020": BAD, "13/8/20": BAD}),
    ],
)
def test_cells_parse_as_valid_missing_or_malformed(spark, read, examples):
    expected = examples | dict.fromkeys([None, *cells.MISSING_TOKENS])
    parsed_df = make_df(
        spark, "cell string", [(cell,) for cell in expected]
    ).selectExpr("cell", read("cell"), cells.is_malformed("cell", read("cell")))
    assert {
        cell: BAD if is_malformed else value
        for cell, value, is_malformed in parsed_df.collect()
    } == expected


def test_sql_literal_round_trips_special_characters(spark):
    texts = [
        "it's",
        'a "b"',
        "back\\slash\\",
        "\\u0041",
        "${spark.app.name}",
        "two\nlines",
        "😀%_",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_location_names_are_harmonized(spark):
    expected = [
        ("UK", "NONE", "United Kingdom", None),
        ("US", "Recovered", "United States", None),
        ("us", "recovered", "us", "recovered"),
        ("Australia", None, "Australia", None),
        ("Ukraine", None, "Ukraine", None),
        ("Russian Federation", None, "Russia", None),
        ("Viet Nam", None, "Vietnam", None),
        ("Dominica", None, "Dominican Republic", None),
        ("Taiwan, Province of China", None, "China", None),
        ("Other", "Hong Kong via Taiwan", "Taiwan", "Hong Kong via Taiwan"),
        ("Other", "hong kong", "Other", "hong kong"),
        ("Other", "Nonesuch", "Other", "Nonesuch"),
        (None, "Macau", "China", "Macau"),
        ("none", None, None, None),
        ("😀" * 150, "x" * 120 + "Macau", "China", "x" * 99),
        ("😀" * 100, "x" * 99, "😀" * 99, "x" * 99),
    ]
    schema = "raw_country string, raw_province string, country string, province string"
    df = make_df(spark, schema, [case[:2] * 2 for case in expected])
    assert_same_rows(collect_rows(harmonize_names(df, STANDARD_RULES)), expected)


def test_state_names_are_translated_on_exact_match(spark):
    expected = [
        ("Sachsen", "Saxony"),
        ("Sachsen-Anhalt", "Saxony-Anhalt"),
        ("Thüringen", "Thuringia"),
        ("Baden-Württemberg", "Baden-Württemberg"),
        (None, None),
    ]
    df = make_df(
        spark, "raw string, federal_state string", [(raw, raw) for raw, _ in expected]
    )
    assert_same_rows(
        collect_rows(apply_rules(df, STANDARD_RULES, STATE_RULES)), expected
    )
    assert_same_rows(collect_rows(apply_rules(df, [], STATE_RULES)), collect_rows(df))


def test_unknown_match_mode_raises(spark):
    df = make_df(spark, "federal_state string", [("Bayern",)])
    with pytest.raises(ValueError, match="unknown mode"):
        apply_rules(
            df, [NameRule(1, "state", "sounds_like", "Bayern", "Bavaria")], STATE_RULES
        )


def test_standard_rules_match_sample_rule_table(spark, sample_dir):
    assert sorted(read_name_rules(spark, sample_dir)) == list(STANDARD_RULES)


def test_aggregate_by_key_sums_counts_and_takes_max_of_each_coordinate(spark):
    schema = "province string, lat double, lon double, infections bigint, deaths bigint"
    df = make_df(spark, schema, [(None, 1.0, 4.0, 2, None), (None, 3.0, 2.0, 5, None)])
    assert collect_rows(aggregate_by_key(df, ["province"], "lines")) == [
        (None, 3.0, 4.0, 7, 0, 2)
    ]


def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left) + len(right)
    return min(
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
        edit_distance(left[1:], right[1:]) + (left[0] != right[0]),
    )


def test_fuzzy_matching_agrees_with_brute_force(spark):
    names = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product("aB😀", repeat=n)
    ]
    known_names = ["ab", "AB", "b😀b", "😀😀aa", "aaaaa", "Ba😀", "😀"]
    expected = []
    for name in names:
        distance, best_match = min(
            (edit_distance(name.lower(), known.lower()), known) for known in known_names
        )
        if distance <= 1:
            expected.append((name, best_match, distance))
    dfs = (
        make_df(spark, "name string", [(name,) for name in name_list])
        for name_list in (names, known_names)
    )
    assert_same_rows(collect_rows(match_within_one_edit(*dfs)), expected)
