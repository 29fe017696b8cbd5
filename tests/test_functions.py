"""Tests for exact rounding and fiscal calendar functions against pure Python reference results."""

import math
from datetime import date, timedelta
from fractions import Fraction

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from waitscope.functions import fiscal
from waitscope.functions.rounding import (
    rounded_ratio,
    rounded_sqrt_ratio,
    to_wide_decimal,
)

FEW_EXAMPLES = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def triples(*strategies):
    return st.lists(st.tuples(*strategies), min_size=30, max_size=60)


def evaluate_column(spark, rows, column):
    table = pa.table(dict(zip("abc", map(list, zip(*rows)))))
    return [
        record[0] for record in spark.createDataFrame(table).select(column).collect()
    ]


def round_half_away_from_zero(value: Fraction) -> int:
    return math.floor(abs(value) + Fraction(1, 2)) * (-1 if value < 0 else 1)


@FEW_EXAMPLES
@given(
    triples(st.integers(-(10**9), 10**9), st.integers(-99, 99), st.integers(-12, 12))
)
@example(
    [
        (10**18 + 1, 201, 2 * 10**18 + 2),
        (10**18, 201, 2 * 10**18 + 1),
        (-5, 1, 2),
        (1, 1, 0),
    ]
)
def test_rounded_ratio_is_exact(spark, rows):
    ratio = rounded_ratio(to_wide_decimal(F.col("a")) * F.col("b"), F.col("c"))
    expected = [
        round_half_away_from_zero(Fraction(a * b, c)) if c else None for a, b, c in rows
    ]
    assert evaluate_column(spark, rows, ratio) == expected


@FEW_EXAMPLES
@given(triples(st.integers(0, 10**9), st.integers(0, 99), st.integers(0, 16)))
@example(
    [
        (10**18 + 1, 25, 4 * 10**18 + 4),
        (10**18, 25, 4 * 10**18 + 1),
        (9, 1, 4),
        (1, 1, 0),
    ]
)
def test_rounded_sqrt_ratio_is_exact(spark, rows):
    sqrt_ratio = rounded_sqrt_ratio([F.col("a"), F.col("b")], [F.col("c")])
    expected = [
        (math.isqrt(4 * a * b // c) + 1) // 2 if c else None for a, b, c in rows
    ]
    assert evaluate_column(spark, rows, sqrt_ratio) == expected


def test_dates_map_to_april_to_march_fiscal_years(spark):
    expected = {
        date(2023, 4, 1): ("2023/24", "Q1", 20231, date(2023, 6, 30)),
        date(2023, 12, 31): ("2023/24", "Q3", 20233, date(2023, 12, 31)),
        date(2024, 2, 29): ("2023/24", "Q4", 20234, date(2024, 3, 31)),
        date(2000, 3, 31): ("1999/00", "Q4", 19994, date(2000, 3, 31)),
        None: (None, None, None, None),
    }
    index = fiscal.date_to_quarter_index(F.col("a"))
    converters = (fiscal.year_label, fiscal.quarter_label, fiscal.period_of_index)
    period_struct = F.struct(
        *(convert(index) for convert in converters), fiscal.quarter_end_date(index)
    )
    actual = evaluate_column(spark, [(day,) for day in expected], period_struct)
    assert list(map(tuple, actual)) == list(expected.values())


def test_quarter_index_round_trips_through_period_key(spark):
    date_rows = [(date(2019, 1, 1) + timedelta(days=40 * step),) for step in range(30)]
    index = fiscal.date_to_quarter_index(F.col("a"))
    round_trip_index = fiscal.period_to_quarter_index(fiscal.period_of_index(index))
    assert all(evaluate_column(spark, date_rows, round_trip_index == index))


def test_fiscal_year_start_month_is_configurable(spark):
    period = fiscal.period_of_index(
        fiscal.date_to_quarter_index(F.col("a"), first_month=7)
    )
    assert evaluate_column(
        spark, [(date(2023, 6, 30),), (date(2023, 7, 1),)], period
    ) == [20224, 20231]
