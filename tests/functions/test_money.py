import math
import random
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.errors import PySparkException

from ordermill.functions.money import (
    exact_sum,
    finite,
    is_positive,
    is_valid_rate,
    to_usd,
    total_to_usd,
)
from ordermill.sources.literals import create_small_dataframe

HIGH_PRECISION_CONTEXT = Context(prec=60, rounding=ROUND_HALF_UP)


def round_half_up(number, decimals):
    return HIGH_PRECISION_CONTEXT.quantize(
        Decimal(str(number)), Decimal(10) ** -decimals
    )


def convert(spark, pairs):
    df = create_small_dataframe(spark, pairs, "amount double, rate double").repartition(
        2
    )
    return df.select("amount", "rate", to_usd(finite("amount"), "rate")).collect()


def random_number(rng, max_exponent, scales):
    return round(
        rng.uniform(-1, 1) * 10 ** rng.randint(-3, max_exponent), rng.choice(scales)
    )


def test_conversion_matches_decimal_arithmetic(spark):
    rng = random.Random(1)
    amounts = [random_number(rng, 13, [0, 1, 2, 3, 7, 12]) for _ in range(40_000)]
    pairs = [(amount, random_number(rng, 4, [1, 2, 11, 15])) for amount in amounts]
    for amount, rate, usd in convert(spark, pairs):
        assert usd == float(
            round_half_up(
                HIGH_PRECISION_CONTEXT.multiply(
                    round_half_up(amount, 6), round_half_up(rate, 10)
                ),
                2,
            )
        ), (amount, rate)


def test_half_cents_round_away_from_zero(spark):
    expected = {1.005: 1.01, 2.675: 2.68, 0.125: 0.13, -0.125: -0.13, 0.0049996: 0.01}
    assert {
        amount: usd
        for amount, _, usd in convert(spark, [(amount, 1.0) for amount in expected])
    } == expected


def test_amount_is_not_rounded_when_rate_is_missing(spark):
    assert [
        usd for *_, usd in convert(spark, [(1.2345, None), (1.2345, math.nan)])
    ] == [1.2345, 1.2345]


def test_conversion_propagates_null_and_nan_and_avoids_negative_zero(spark):
    results = convert(spark, [(None, 1.1), (math.nan, 1.1), (-0.001, 1.1)])
    assert {str(usd) for *_, usd in results} == {"None", "nan", "0.0"}


@pytest.mark.parametrize(
    "pair", [(math.inf, None), (-math.inf, 1.1), (1e15, 1.1), (1.0, math.inf)]
)
def test_conversion_raises_on_infinity_or_decimal_overflow(spark, pair):
    with pytest.raises(PySparkException, match="finite"):
        convert(spark, [pair])


def test_exact_sum_matches_decimal_arithmetic(spark):
    rng = random.Random(2)
    groups = {
        group: [random_number(rng, 16, [0, 2, 6, 7, 12]) for _ in range(20)]
        for group in range(2000)
    }
    groups |= {-1: [0.1] * 10, -2: [0.0000005, 2.5000005], -3: [None]}
    df = create_small_dataframe(
        spark,
        [(group, x) for group, amounts in groups.items() for x in amounts],
        "g int, x double",
    )
    for group, total in df.groupBy("g").agg(exact_sum("x")).collect():
        assert total == sum(round_half_up(amount or 0, 6) for amount in groups[group])


@pytest.mark.parametrize("amount", [math.inf, math.nan, 1e19])
def test_exact_sum_raises_on_non_finite_value_or_decimal_overflow(spark, amount):
    with pytest.raises(PySparkException):
        create_small_dataframe(spark, [(1.0,), (amount,)], "x double").agg(
            exact_sum("x")
        ).collect()


def test_large_total_is_converted_without_intermediate_rounding(spark):
    total = Decimal("123456789012345678.004999")
    rate = 1.0000999999
    df = create_small_dataframe(
        spark, [(total, rate)], "total decimal(28, 6), rate double"
    )
    expected = round_half_up(
        HIGH_PRECISION_CONTEXT.multiply(total, round_half_up(rate, 10)), 2
    )
    assert df.select(total_to_usd("total", "rate")).first()[0] == expected


def test_nan_and_null_are_not_positive(spark):
    df = create_small_dataframe(
        spark, [(x,) for x in (0.5, math.inf, 0.0, -1.0, math.nan, None)], "x double"
    )
    results = [
        tuple(row) for row in df.select(is_positive("x"), is_valid_rate("x")).collect()
    ]
    assert results == [(True, True), (True, False), *[(False, False)] * 4]
