"""Check shared column expressions against exact arithmetic and Python reference implementations."""

import math
from datetime import date
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col, transform

from firstrung.functions.csv_cells import cell_text, passes_fast_validation, split_cells
from firstrung.functions.dates import date_of_millis
from firstrung.functions.numbers import rounded_ratio, whole_number
from firstrung.functions.text import digest
from firstrung.functions.title_rule import (
    EXCLUDE,
    INCLUDE,
    Keyword,
    TitleRule,
    with_lowered_title,
)
from firstrung.sources.default_rule import DEFAULT_KEYWORDS
from firstrung.sources.tables import read_title_rule
from tests.results import collect_sorted_rows
from tests.tables import to_epoch_millis


def evaluate_expression(spark, expression, data_type, values):
    """Evaluate a column expression on each value and return the results in input order."""
    df = spark.createDataFrame(enumerate(values), f"number int, value {data_type}")
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("number", expression(col("value")))
        )
    ]


def round_half_away_from_zero(value: Fraction) -> int:
    return math.floor(abs(value) + Fraction(1, 2)) * (1 if value > 0 else -1)


def test_doubles_round_exactly_near_midpoints(spark):
    midpoints = [
        sign * (integer + 0.5)
        for sign in (1, -1)
        for integer in (0, 1, 2, 49, 2**51, 2**52 + 1)
    ]
    values = [
        math.nextafter(midpoint, target)
        for midpoint in midpoints
        for target in (0, midpoint, 2 * midpoint)
    ]
    expected = [round_half_away_from_zero(Fraction(value)) for value in values]
    assert evaluate_expression(spark, whole_number, "double", values) == expected


def test_doubles_outside_bigint_range_become_null(spark):
    values = [None, math.nan, math.inf, -math.inf, 2.0**63, -(2.0**63)]
    assert evaluate_expression(spark, whole_number, "double", values) == [None] * 5 + [
        -(2**63)
    ]


@pytest.mark.parametrize("decimals", [1, 4])
def test_rounded_ratio_matches_exact_arithmetic(spark, decimals):
    just_below_midpoint = (5 * 10**16 - 1, 10**18)
    pairs = [*product(range(-30, 31), (1, 3, 20, 40, 160, 20_000)), just_below_midpoint]
    scale_factor = 10**decimals
    expected = [
        round_half_away_from_zero(Fraction(*pair) * scale_factor) / scale_factor
        for pair in pairs
    ]

    def compute_ratio(pair):
        return rounded_ratio(pair[0], pair[1], decimals)

    assert evaluate_expression(
        spark, compute_ratio, "array<bigint>", [*pairs, (1, 0)]
    ) == [*expected, None]


def test_dates_use_utc_and_are_null_when_out_of_range(spark):
    dates = {
        to_epoch_millis("2024-04-18T00:26:40"): date(2024, 4, 18),
        to_epoch_millis("2024-04-18") - 0.5: date(2024, 4, 18),
        to_epoch_millis("2024-04-18") - 0.6: date(2024, 4, 17),
        -0.5: date(1969, 12, 31),
        to_epoch_millis("0001-01-01"): date.min,
        to_epoch_millis("0001-01-01") - 0.5: None,
        to_epoch_millis("9999-12-31T23:59:59.999"): date.max,
        to_epoch_millis("9999-12-31T23:59:59.999") + 0.5: None,
    }
    assert evaluate_expression(spark, date_of_millis, "double", dates) == list(
        dates.values()
    )


def test_distinct_inputs_have_distinct_digests(spark):
    pairs = list(product([None, "", ":", "a", "1:a", "-1", "0:"], repeat=2))
    digests = evaluate_expression(
        spark, lambda pair: digest(pair[0], pair[1]), "array<string>", pairs
    )
    assert len(set(digests)) == len(pairs)


def cells_by_hand(record: str) -> list[str] | None:
    """Parse a CSV record character by character. Return None if its quoting is malformed."""
    cells, state = [""], "start"
    for character in record:
        if state == "quoted":
            state, emitted = (
                ("closed", "") if character == '"' else ("quoted", character)
            )
        elif character == ",":
            state, emitted = "start", ""
            cells.append("")
        elif character == '"' and state != "bare":
            state, emitted = "quoted", '"' if state == "closed" else ""
        elif character in '"\r\n' or state == "closed":
            return None
        else:
            state, emitted = "bare", character
        cells[-1] += emitted
    return None if state == "quoted" else cells


SHORT_RECORDS = [
    "".join(chars) for length in range(7) for chars in product('1a,"\n', repeat=length)
]


def test_split_cells_matches_reference_parser(spark):
    def parse_cells(record):
        return transform(split_cells(record), cell_text)

    assert evaluate_expression(spark, parse_cells, "string", SHORT_RECORDS) == list(
        map(cells_by_hand, SHORT_RECORDS)
    )


def test_fast_validation_accepts_only_loadable_records(spark):
    def is_valid(record):
        return passes_fast_validation(record, ["bigint", "string"])

    results = evaluate_expression(spark, is_valid, "string", SHORT_RECORDS)
    valid_rows = [
        cells_by_hand(record)
        for record, passed in zip(SHORT_RECORDS, results)
        if passed
    ]
    assert ["1", "\n"] in valid_rows
    assert all(set(numeric_cell) <= {"1"} for numeric_cell, _ in valid_rows)


def evaluate_title_rule(spark, keywords, titles):
    rule = TitleRule(tuple(keywords))
    titles_df = with_lowered_title(spark.createDataFrame(zip(titles), "title string"))
    return dict(collect_sorted_rows(titles_df.select("title", rule.verdict())))


def test_default_rule_matches_sample_rule(spark, sample_dir):
    assert sorted(DEFAULT_KEYWORDS) == list(read_title_rule(spark, sample_dir).keywords)


def test_title_rule_matches_reference_for_keywords_and_fragments(spark):
    keywords = [entry.keyword for entry in DEFAULT_KEYWORDS]
    titles = {
        title
        for keyword in keywords
        for title in (keyword.upper(), keyword[1:], f"React{keyword}")
    }

    def classify_title(title):
        effects = {
            entry.effect for entry in DEFAULT_KEYWORDS if entry.keyword in title.lower()
        }
        if INCLUDE not in effects:
            return "no_match"
        return "excluded" if EXCLUDE in effects else "tech"

    expected = {title: classify_title(title) for title in titles}
    assert evaluate_title_rule(spark, DEFAULT_KEYWORDS, titles) == expected


def test_keywords_match_as_literal_substrings(spark):
    expected = {
        "JavaScript Developer": "tech",
        "Senior JavaScript Developer": "excluded",
        "Salesforce Developer": "excluded",
        "Nurse - Bellevue": "tech",
        "xNET Developer": "no_match",
    }
    assert evaluate_title_rule(spark, DEFAULT_KEYWORDS, expected) == expected


def test_keywords_support_special_characters(spark):
    keywords = ["it's", "back\\slash", "${x}", "100%", "事務"]
    labels = evaluate_title_rule(
        spark,
        [Keyword(keyword, INCLUDE, "") for keyword in keywords],
        [*keywords, "1000"],
    )
    assert labels == dict.fromkeys(keywords, "tech") | {"1000": "no_match"}
