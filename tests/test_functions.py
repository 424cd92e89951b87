"""Edge-case tests for column expressions."""

from __future__ import annotations

import math
from datetime import date

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starfit.functions.catalogue import genre_names, extract_release_year
from starfit.functions.parsing import parse_finite_double, format_decimal, parse_long
from starfit.functions.ratings import clip_prediction
from starfit.functions.seeded import seeded_hash
from starfit.functions.sql_text import double
from starfit.functions.statistics import (
    round_for_report,
    regularized_mean,
    standard_error,
)
from starfit.functions.times import nearest_month, utc_day, utc_week_start, utc_year
from starfit.runtime import inline_table
from tests.support import settings


def evaluate(spark, expression, sql_type, inputs):
    """Evaluate an expression on column ``x`` and return a mapping from each input to its result."""
    df = inline_table(spark, [(value,) for value in inputs], f"x {sql_type}")
    return {x: value for x, value in df.select("x", expression).collect()}


def test_release_year_is_first_parenthesized_four_digit_number(spark):
    cases = {
        "2001: Trip (1968)": 1968,
        "A (a.k.a. B) (2001)": 2001,
        "Twin (1984) (1956)": 1984,
        "Zero (0007)": 7,
        "No Year": None,
        "Span (2007-2009)": None,
        "Padded ( 1999 )": None,
        "Five (19999)": None,
        "Wide (１９９９)": None,
        None: None,
    }
    assert evaluate(spark, extract_release_year("x"), "string", cases) == cases


def test_genre_names_lowercases_only_ascii_and_drops_blanks_and_duplicates(spark):
    cases = {
        "Drama| drama |Sci-Fi|": ["drama", "sci-fi"],
        "ÄRGER|\tX": ["Ärger", "\tx"],
        " | ": [],
        None: None,
    }
    assert evaluate(spark, genre_names("x"), "string", cases) == cases


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/St_Johns"])
def test_date_functions_use_utc_regardless_of_session_time_zone(spark, zone):
    months = {
        979_646_399: date(2001, 1, 1),
        979_646_400: date(2001, 2, 1),  # Midpoint of a 31-day month
        982_195_200: date(2001, 3, 1),  # Midpoint of a 28-day month
        950_572_800: date(2000, 2, 1),  # Same day in a leap year
        978_307_199: date(2001, 1, 1),
        983_404_800: date(2001, 3, 1),
        0: date(1970, 1, 1),
        4_102_444_799: date(2100, 1, 1),
        4_102_444_800: None,
        -1: None,
        None: None,
    }
    days = {-1: date(1969, 12, 31), 86_399: date(1970, 1, 1), 86_400: date(1970, 1, 2)}
    weeks = {1_704_067_199: date(2023, 12, 25), 1_704_067_200: date(2024, 1, 1)}
    years = {1_704_067_199: 2023, 1_704_067_200: 2024, 2**63 - 1: None}
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        for function, cases in (
            (nearest_month, months),
            (utc_day, days),
            (utc_week_start, weeks),
            (utc_year, years),
        ):
            assert evaluate(spark, function(F.col("x")), "bigint", cases) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_are_parsed_strictly(spark, ansi):
    long_cases = {"7": 7, " +007\t": 7, "-0": 0, str(-(2**63)): -(2**63)}
    long_cases |= dict.fromkeys(
        ["", "x", "3.7", "3.", "1e3", "1 2", "７", "7\x00", str(2**63), None]
    )
    double_cases = {"4": 4.0, " 3.70 ": 3.7, ".5": 0.5, "4.": 4.0, "-35E-1": -3.5}
    double_cases |= dict.fromkeys(
        ["", ".", "4,5", "NaN", "Infinity", "1e999", "4d", "0x1p2", "４", "1e", None]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse_long("x"), "string", long_cases) == long_cases
        assert (
            evaluate(spark, parse_finite_double("x"), "string", double_cases)
            == double_cases
        )


@examples(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.text("0123456789+-.eE \t,", max_size=6), min_size=100, max_size=200))
def test_parsing_matches_python_on_random_text(spark, texts):
    def try_parse(parser, text):
        try:
            return parser(text) if math.isfinite(parser(text)) else None
        except ValueError:
            return None

    assert evaluate(spark, parse_long("x"), "string", texts) == {
        text: try_parse(int, text) for text in texts
    }
    assert evaluate(spark, parse_finite_double("x"), "string", texts) == {
        text: try_parse(float, text) for text in texts
    }


def test_format_decimal_strips_trailing_zeros(spark):
    cases = {0.0: "0", 0.25: "0.25", 4.5: "4.5", 10.0: "10", None: None}
    assert evaluate(spark, format_decimal("x"), "double", cases) == cases


def test_round_for_report_keeps_nine_decimals_and_normalizes_negative_zero(spark):
    cases = {
        1 / 3: 0.333333333,
        -2 / 3: -0.666666667,
        2**-10: 0.000976563,
        -(2**-10): -0.000976563,
        1e300: 1e300,
    }
    assert evaluate(spark, round_for_report("x"), "double", cases) == cases
    assert (
        str(evaluate(spark, round_for_report("x"), "double", [-1e-12])[-1e-12]) == "0.0"
    )


def test_clip_prediction_preserves_null(spark):
    cases = {-1.0: 0.5, 3.3: 3.3, 9.0: 5.0, None: None}
    assert evaluate(spark, clip_prediction(F.col("x")), "double", cases) == cases


def test_standard_error_and_regularized_mean(spark):
    df = inline_table(
        spark, [("one", 2.0), ("two", 1.0), ("two", 3.0)], "key string, x double"
    )
    result = (
        df.groupBy("key")
        .agg(standard_error("x"), regularized_mean("x", 2))
        .orderBy("key")
        .collect()
    )
    assert [tuple(row) for row in result] == [
        ("one", None, pytest.approx(2 / 3)),
        ("two", pytest.approx(1), 1),
    ]


def test_seeded_hash_distinguishes_null_positions(spark):
    df = inline_table(
        spark, [(None, 1), (1, None), (None, None), (1, 1)], "a bigint, b bigint"
    )
    assert len({row[0] for row in df.select(seeded_hash(["a", "b"], 1)).collect()}) == 4


def test_double_literals_round_trip_exactly(spark):
    values = [0.1 + 0.2, -1e-300, 1e22, None]
    assert list(spark.sql(f"SELECT {', '.join(map(double, values))}").first()) == values
