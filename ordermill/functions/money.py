"""Exact money arithmetic.

Amounts are stored as doubles, but every product and sum matches decimal arithmetic with half-up
rounding. Results therefore do not depend on the order in which partitions are summed. High-precision
decimals are slow, so they are used only for rows where floating-point error could change the rounding.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ordermill.functions.text import as_column

# amount * rate needs exactly Spark's maximum precision of 38. The integer part of a total fits in 64 bits.
AMOUNT_TYPE = DecimalType(20, 6)
RATE_TYPE = DecimalType(17, 10)
TOTAL_TYPE = DecimalType(24, 6)

_SCALE_FACTOR = 10**TOTAL_TYPE.scale


def is_number(value: Column | str) -> Column:
    """Return true unless the value is null or NaN."""
    return F.isnotnull(value) & ~F.isnan(value)


def is_positive(value: Column | str = "total_amount") -> Column:
    """Return true for numbers above 0, and never null. Excludes NaN, which Spark orders above 0."""
    return is_number(value) & (as_column(value) > 0)


def is_valid_rate(rate: Column | str = "rate_to_usd") -> Column:
    """Return true for finite, positive rates."""
    return is_positive(rate) & (as_column(rate) < math.inf)


def to_decimal(value: Column | str, decimal_type: DecimalType = TOTAL_TYPE) -> Column:
    """Cast to a decimal, failing the job on overflow or non-finite values instead of returning null."""
    value = as_column(value)
    cast_error = F.raise_error(
        f"An amount or rate is not finite, or too large for {decimal_type.simpleString()}"
    )
    return F.coalesce(
        value.try_cast(decimal_type), F.when(value.isNotNull(), cast_error)
    )


def _rounds_safely(value: Column, error_bound: Column) -> Column:
    """Check whether all numbers within ``error_bound`` of the value round to the same integer."""
    return F.abs(value - F.rint(value)) + error_bound < 0.5


def exact_sum(amount: Column | str) -> Column:
    """Aggregate doubles into an exact decimal sum, or 0 if there are no values.

    Whole units and millionths are summed as two integers; only each group's result is converted to a decimal.
    """
    amount = as_column(amount)
    units = F.rint(amount).cast("long")
    remainder = (amount - F.rint(amount)) * _SCALE_FACTOR
    # A double matches the decimal it represents to at least 15 significant digits.
    is_safe = _rounds_safely(remainder, F.abs(amount) * (1e-15 * _SCALE_FACTOR))
    decimal_remainder = (to_decimal(amount) - units) * _SCALE_FACTOR
    micros = F.when(is_safe, F.rint(remainder).cast("long")).otherwise(
        decimal_remainder.cast("long")
    )
    return coalesce_zero(F.sum(units) + F.sum(micros) * (1 / Decimal(_SCALE_FACTOR)))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def round_to_cents(total: Column | str) -> Column:
    """Round a decimal half up to cents and cast it to a double."""
    return F.round(total, 2).cast("double")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def finite(amount: Column | str) -> Column:
    """Return the amount, failing the job if it is infinite, as that would corrupt every total that includes it."""
    amount = as_column(amount)
    return F.when(
        F.abs(amount) == math.inf,
        F.raise_error("An order has an infinite total_amount"),
    ).otherwise(amount)


def to_usd(amount: Column | str, rate: Column | str) -> Column:
    """Convert an amount to USD, rounded to cents. Without a rate it is treated as USD and left unrounded."""
    amount, rate = as_column(amount), as_column(rate)
    cents = amount * rate * 100
    # Twice the maximum change in the product from casting the amount and the rate to decimals.
    error_bound = F.abs(rate) * (100 / 10**AMOUNT_TYPE.scale) + F.abs(amount) * (
        100 / 10**RATE_TYPE.scale
    )
    return (
        F.when(~is_number(rate) | F.isnan(amount), amount)
        .when(F.abs(amount) == math.inf, amount * rate)
        .when(_rounds_safely(cents, error_bound), F.rint(cents).cast("long") / 100)
        .otherwise(
            round_to_cents(
                to_decimal(amount, AMOUNT_TYPE) * to_decimal(rate, RATE_TYPE)
            )
        )
    )


def total_to_usd(total: Column | str, rate: Column | str) -> Column:
    """Convert a positive decimal total to a USD decimal, rounding once to cents.

    The full product could exceed 38 digits of precision, in which case Spark would round it before the
    rounding to cents. The integer and fractional parts are therefore converted separately.
    """
    total = as_column(total)
    rate = to_decimal(rate, RATE_TYPE)
    integer_usd = F.floor(total).cast(DecimalType(20, 0)) * rate
    fraction_usd = F.floor(
        (total % 1).cast(DecimalType(6, 6)) * rate, F.lit(RATE_TYPE.scale)
    )
    return F.round(integer_usd.cast(DecimalType(36, RATE_TYPE.scale)) + fraction_usd, 2)
