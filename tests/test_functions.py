"""Tests for exact rounding and date arithmetic."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from arrbook.functions.months import (
    month_label,
    month_number,
    date_to_month_number,
    utc_date,
)
from arrbook.functions.numbers import rounded_integer_ratio, rounded_ratio


def _round_half_away_from_zero(value: Fraction, places: int) -> Decimal:
    unscaled = int(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-places)


@pytest.mark.parametrize("places", [2, 4])
def test_rounded_ratio_matches_exact_fractions(spark, places):
    rng = random.Random(places)
    ties = [
        (2900, 800),
        (3804185, 200),
        (201, 200),
        (-201, 200),
        (201, -200),
        (1, 20_000),
    ]
    near_ties = [(5 * 10**12 - 1, 10**17), (5 * 10**14 - 1, 10**17)]
    random_pairs = [
        (rng.randint(-(10**9), 10**9), rng.choice([-64, 3, 8, 40, 20_000]))
        for _ in range(300)
    ]
    cent_pairs = ties + near_ties + random_pairs
    pairs = [
        (Decimal(numerator) / 100, Decimal(denominator) / 100)
        for numerator, denominator in cent_pairs
    ]
    df = spark.createDataFrame(pairs, "top decimal(28,2), bottom decimal(28,2)")
    for numerator, denominator, rounded in df.withColumn(
        "rounded", rounded_ratio("top", "bottom", places)
    ).collect():
        assert rounded == _round_half_away_from_zero(
            Fraction(numerator) / Fraction(denominator), places
        )


def test_rounded_integer_ratio_is_exact_across_bigint_range(spark):
    boundary = (2**63 - 1) // 10**5
    values = [
        1,
        -1,
        3,
        32,
        8_999,
        20_000,
        boundary,
        boundary + 1,
        -boundary - 1,
        2**63 - 1,
        -(2**63),
    ]
    df = spark.createDataFrame(
        product([0, *values], values), "top bigint, bottom bigint"
    )
    for numerator, denominator, rounded in df.select(
        "*", rounded_integer_ratio("top", "bottom", 4)
    ).collect():
        assert rounded == _round_half_away_from_zero(
            Fraction(numerator, denominator), 4
        )


def test_rounded_ratio_is_null_for_null_operand_or_zero_denominator(spark):
    df = spark.createDataFrame(
        [(1, 0), (1, None), (None, 1)], "top bigint, bottom bigint"
    )
    assert {
        row[0] for row in df.select(rounded_ratio("top", "bottom", 4)).collect()
    } == {None}


def test_month_numbers_span_years_and_ignore_days(spark):
    december = month_number(F.lit("2023-12"))
    offset = date_to_month_number(F.lit(date(2024, 2, 29))) - december
    row = (
        spark.range(1)
        .select(month_label(december), month_label(december + 1), offset)
        .first()
    )
    assert tuple(row) == ("2023-12", "2024-01", 2)


@pytest.mark.parametrize(
    ("instant", "day"),
    [
        ("2025-11-01T00:00:00Z", date(2025, 11, 1)),
        ("2025-10-31T23:59:59.999999Z", date(2025, 10, 31)),
        ("1969-12-31T23:59:59.5Z", date(1969, 12, 31)),
    ],
)
def test_utc_date_ignores_session_time_zone(spark, instant, day):
    assert (
        spark.range(1).select(utc_date(F.lit(instant).cast("timestamp"))).first()[0]
        == day
    )
