"""Tests for column expressions against pure Python reference implementations."""

import math
import re
from datetime import UTC, datetime, timedelta
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from snaptally.functions import clock, numbers, text
from snaptally.period import Period
from tests.builders import at, make_df

LONGS = st.integers(-(2**63) + 1, 2**63 - 1)
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def values(df, column) -> list:
    return df.select(column).toArrow().column(0).to_pylist()


@few_examples
@given(st.lists(st.tuples(LONGS, LONGS), min_size=50, max_size=100))
@example([(5, 2), (-5, 2), (1, 2), (-1, 3), (0, 7), (7, 0), (7, -1), (2**63 - 1, 2)])
def test_rounded_ratio_is_exact_and_rounds_half_away_from_zero(spark, pairs):
    def reference_ratio(numerator, denominator):
        if denominator <= 0:
            return None
        magnitude = math.floor(Fraction(abs(numerator), denominator) + Fraction(1, 2))
        return -magnitude if numerator < 0 else magnitude

    numerators, denominators = zip(*pairs)
    actual = values(
        make_df(spark, a=numerators, b=denominators), numbers.rounded_ratio("a", "b")
    )
    assert actual == [reference_ratio(*pair) for pair in pairs]


def test_decimal_sum_does_not_overflow(spark):
    assert values(make_df(spark, x=[2**63 - 1] * 3), numbers.decimal_sum("x")) == [
        3 * (2**63 - 1)
    ]


def test_bucketize_includes_lower_bound(spark):
    rates_df = make_df(spark, x=[49, 50, 199, 200, 1000, None])
    assert values(rates_df, numbers.bucketize("x", [50, 200, 1000])) == [
        0,
        1,
        1,
        2,
        3,
        None,
    ]


@pytest.mark.parametrize(
    "zone, local, utc",
    [
        ("Europe/Zurich", datetime(2024, 3, 31, 2, 30), datetime(2024, 3, 31, 1, 30)),
        ("Europe/Zurich", datetime(2023, 10, 29, 2, 30), datetime(2023, 10, 29, 0, 30)),
        ("Asia/Kolkata", datetime(2024, 3, 10, 8), datetime(2024, 3, 10, 2, 30)),
    ],
    ids=["skipped", "repeated", "skipped in the session's zone"],
)
def test_to_utc_uses_offset_before_dst_transition(spark, zone, local, utc):
    assert values(make_df(spark, t=[local], time_zone=[zone]), clock.to_utc("t")) == [
        utc
    ]


def test_time_arithmetic_ignores_session_time_zone(spark):
    start = datetime(2024, 3, 10, 2, 30)
    end = datetime(2024, 3, 10, 8, 30)
    times_df = make_df(spark, a=[start], b=[end])

    assert values(times_df, clock.interval_between("a", "b")) == [timedelta(hours=6)]
    assert values(times_df, clock.seconds_between("b", "a")) == [-21_600]
    assert values(times_df, clock.days_between("a", "b")) == [0.25]
    assert values(times_df, clock.from_epoch_seconds(clock.epoch_seconds("a"))) == [
        start
    ]


def test_business_hours_include_start_and_exclude_end(spark):
    times_df = make_df(spark, t=[at(7.99), at(8), at(17.99), at(18)])
    assert values(times_df, clock.in_business_hours("t")) == [False, True, True, False]


def test_period_bounds_are_inclusive(spark):
    times_df = make_df(spark, time=[at(0.99), at(1), at(2), at(2.01)])
    assert values(times_df, Period(at(1), at(2)).contains()) == [
        False,
        True,
        True,
        False,
    ]


@pytest.mark.parametrize(
    "start, end", [(at(2), at(1)), (at(1), at(2).replace(tzinfo=UTC))]
)
def test_period_rejects_invalid_bounds(start, end):
    with pytest.raises(ValueError):
        Period(start, end)


def reference_statement_pattern(statement: str) -> str:
    """Normalize a SQL statement using a character-by-character scan."""
    output_chars, position = [], 0
    while position < len(statement):
        if statement[position] == "'":
            position += 1
            while position < len(statement):
                if statement[position : position + 2] == "''":
                    position += 1
                elif statement[position] == "'":
                    break
                position += 1
            output_chars.append("?")
        else:
            output_chars.append(statement[position])
        position += 1

    def normalize_token(token: re.Match) -> str:
        return "?" if token[0][0].isdigit() else token[0].lower()

    normalized = re.sub(r"[A-Za-z0-9_.]+", normalize_token, "".join(output_chars))
    return re.sub("[ \t\r\n]+", " ", normalized).strip(" ")


@few_examples
@given(
    st.lists(st.text("'''aZÉİ1._ \n\t\u00a0-", max_size=20), min_size=100, max_size=200)
)
@example(
    [
        "SELECT t1.a2, 1.5E3 FROM t WHERE x = 'it''s' AND y = 'open\n",
        "'" + "ab''" * 100_000,
    ]
)
def test_normalize_sql_text_matches_reference(spark, statements):
    actual = values(make_df(spark, s=statements), text.normalize_sql_text("s"))
    assert actual == [
        reference_statement_pattern(statement) for statement in statements
    ]


def test_prefix_matching_is_literal_and_case_sensitive(spark):
    classes_df = make_df(spark, c=["CPU queue", "cpu", "User I/O", "Commit"])
    actual = values(classes_df, text.starts_with_any("c", ["CPU", "User I/", "C.m"]))
    assert actual == [True, False, True, False]
