"""Exchange rate cleaning and currency conversion at the last known rate."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import real_date
from ordermill.functions.money import is_valid_rate, to_usd
from ordermill.functions.text import USD, currency_code
from ordermill.operators.joins import join_lookup
from ordermill.operators.ranking import first_per_group
from ordermill.sources.scratch import materialize

# Join key for rates: the currency code and the unparsed source date.
RATE_KEY = ["currency_code", "rate_date"]
# Quotes valid for longer are not exploded into daily rows, so an outlier date cannot inflate the lookup table.
MAX_CARRIED_DAYS = 366


def add_rate_key_to_rates(rates: DataFrame) -> DataFrame:
    """Add ``currency_code`` and drop rates with a null join key, which no order could match."""
    return rates.withColumn("currency_code", currency_code()).dropna(subset=RATE_KEY)


def add_rate_key_to_orders(orders: DataFrame) -> DataFrame:
    """Add the ``RATE_KEY`` columns used to join orders to rates."""
    return orders.withColumns(
        {"currency_code": currency_code(), "rate_date": F.col("order_date")}
    )


def filter_usable_rates(rates: DataFrame) -> DataFrame:
    """Return the finite, positive, non-USD rates from :func:`add_rate_key_to_rates`."""
    return add_rate_key_to_rates(rates).filter(
        is_valid_rate() & (F.col("currency_code") != USD)
    )


def quotes(rates: DataFrame) -> DataFrame:
    """Return the lowest usable rate per currency and valid date as (currency_code, quote_date, rate_to_usd)."""
    return (
        filter_usable_rates(rates)
        .groupBy("currency_code", real_date("rate_date").alias("quote_date"))
        .agg(F.min("rate_to_usd").alias("rate_to_usd"))
        .filter(F.isnotnull("quote_date"))
    )


def day_before_next_quote() -> Column:
    """Return the last effective date of a :func:`quotes` row, or null for a currency's latest quote."""
    return F.date_sub(
        F.lead("quote_date").over(
            Window.partitionBy("currency_code").orderBy("quote_date")
        ),
        1,
    )


def _forward_fill_quotes(
    daily_quotes: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Explode each quote into one row per ``rate_day`` from ``start`` through ``end``."""
    intervals = daily_quotes.withColumns({"start": start, "end": end}).filter(
        F.col("start") <= F.col("end")
    )
    rate_day = F.explode(F.sequence("start", "end")).alias("rate_day")
    return intervals.select("currency_code", rate_day, "rate_to_usd", "quote_date")


def rate_calendar(rates: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the last known quote and its ``age_days`` for each currency and day in the date range."""
    start = F.greatest("quote_date", F.lit(start_date))
    end = F.least(day_before_next_quote(), F.lit(end_date))
    return _forward_fill_quotes(quotes(rates), start, end).withColumn(
        "age_days", F.datediff("rate_day", "quote_date")
    )


def convert_at_last_known_rate(
    orders: DataFrame, rates: DataFrame, day: Column | None = None
) -> DataFrame:
    """Add ``usd_amount``, ``rate_used`` and ``quote_date`` from the latest quote on or before the order date.

    Returns exactly one row per order; ``day`` overrides the parsed order date. Quotes are forward-filled,
    which turns the as-of join into lookups that need no sort and do not grow with order volume. The few
    quotes with long validity intervals, such as each currency's latest, use a range join instead.
    """
    end = F.coalesce(day_before_next_quote(), F.lit(date.max))
    is_short_interval = F.datediff("end", "quote_date") <= MAX_CARRIED_DAYS
    rate_day = F.explode_outer(
        F.when(is_short_interval, F.sequence("quote_date", "end"))
    )
    intervals = materialize(
        quotes(rates).withColumn("end", end).withColumn("day", rate_day)
    )
    daily_rates = (
        intervals.filter(F.isnotnull("day"))
        .drop("end")
        .toDF("_om_code", "_om_quoted", "_om_rate", "_om_day")
    )
    range_rates = (
        intervals.filter(F.isnull("day"))
        .drop("day")
        .toDF("_om_code", "_om_start", "_om_long_rate", "_om_end")
    )

    day = real_date("order_date") if day is None else day
    keyed_orders = orders.withColumns({"_om_code": currency_code(), "_om_day": day})
    joined = join_lookup(keyed_orders, daily_rates, ["_om_code", "_om_day"], "left")
    in_range = F.col("_om_day").between(F.col("_om_start"), F.col("_om_end"))
    joined = join_lookup(joined, range_rates, ["_om_code"], "left", where=in_range)
    rate = F.coalesce("_om_rate", "_om_long_rate")
    quote_date = F.coalesce("_om_quoted", "_om_start")
    conversion_cols = {
        "usd_amount": to_usd("total_amount", rate),
        "rate_used": rate,
        "quote_date": quote_date,
    }
    return joined.withColumns(conversion_cols).drop(
        *daily_rates.columns, *range_rates.columns
    )


def get_latest_feed_rates(rate_feed: DataFrame) -> DataFrame:
    """Return the most recently received usable rate per key as (currency_code, rate_date, new_rate)."""
    latest = first_per_group(
        filter_usable_rates(rate_feed),
        RATE_KEY,
        [F.desc("received_at"), F.desc("message_id")],
    )
    return latest.select(*RATE_KEY, F.col("rate_to_usd").alias("new_rate"))


def to_raw_rate_schema(updates: DataFrame) -> DataFrame:
    """Convert the output of :func:`get_latest_feed_rates` to the raw rates schema."""
    return updates.select(
        F.col("currency_code").alias("currency"),
        F.col("new_rate").alias("rate_to_usd"),
        "rate_date",
    )


def upsert_rates(rates: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``rates``, replacing all existing rows for a key with its single new rate."""
    unchanged = join_lookup(
        rates.withColumn("currency_code", currency_code()),
        updates,
        RATE_KEY,
        "left_anti",
    )
    return unchanged.drop("currency_code").unionByName(
        to_raw_rate_schema(updates), allowMissingColumns=True
    )
