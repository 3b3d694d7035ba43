"""Tests that compare decimal arithmetic against exact fractions."""

import math
import random
from decimal import Decimal
from fractions import Fraction
from functools import partial

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions import money

MAX_DECIMAL = "9999999999999999.9999"
EDGE_CASES = [
    ("49", "400"),
    ("-49", "400"),
    ("49", "-400"),
    ("1224999999", "10000000000"),
    ("0.0051", "0.9803"),
    ("0.0707", "0.0707"),
    ("0.0001", "49.9999"),
    ("0.5", "0.01"),
    ("0", "5"),
    ("5", "0"),
    (MAX_DECIMAL, "0.0001"),
    (MAX_DECIMAL, MAX_DECIMAL),
]


def round_half_up(value: Fraction, places: int) -> Fraction:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(units if value >= 0 else -units, 10**places)


@pytest.mark.parametrize(
    ("function", "exact"),
    [
        (
            money.achievement_pct,
            lambda a, b: round_half_up(100 * a / b, 1) if b else None,
        ),
        (
            partial(money.percentage, places=4),
            lambda a, b: round_half_up(100 * a / b, 4) if b else None,
        ),
        (money.extended_price, lambda a, b: round_half_up(a * b, 2)),
        (money.variance_abs, lambda a, b: round_half_up(a - b, 2)),
    ],
    ids=["achievement_pct", "percentage", "extended_price", "variance_abs"],
)
def test_avoids_double_rounding(spark, function, exact):
    rng = random.Random(1)

    def generate_amount() -> Decimal:
        bound = 10 ** rng.randint(1, 19)
        return Decimal(rng.randint(-bound, bound)).scaleb(-4)

    pairs = [tuple(map(Decimal, edge_case)) for edge_case in EDGE_CASES]
    pairs += [(generate_amount(), generate_amount()) for _ in range(2000)]
    df = spark.createDataFrame(pairs, f"a {money.AMOUNT}, b {money.AMOUNT}")
    for a, b, result in df.withColumn("result", function(col("a"), col("b"))).collect():
        assert result == exact(Fraction(a), Fraction(b)), (a, b)


def test_null_target_yields_variance_and_null_achievement(spark):
    pairs = [(Decimal(150), None), (None, Decimal(200))]
    df = spark.createDataFrame(pairs, f"actual {money.TOTAL}, target {money.AMOUNT}")
    columns = (df.actual, df.target)
    result_df = df.select(money.variance_abs(*columns), money.achievement_pct(*columns))
    assert result_df.collect() == [(150, None), (None, None)]
