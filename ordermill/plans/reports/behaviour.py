"""Reports on customer purchase frequency and recency.

They cover every non-null customer id in the fact table, including orphan ids, and only orders with a valid date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import (
    FIRST_DAY,
    LAST_DAY,
    month_label,
    date_to_month_index,
)
from ordermill.functions.money import round_to_cents, coalesce_zero
from ordermill.operators.lifetime_value import compute_rfm_measures
from ordermill.operators.orders import customer_days, customer_months
from ordermill.operators.ranking import (
    covers_position,
    cumulative_window,
    top_n_per_group,
    compute_value_positions,
)
from ordermill.plans.cleaned import read_facts
from ordermill.sources.scratch import materialize

MAX_RFM_SCORE = 5


def rfm_scores(spark: SparkSession, source: str, as_of: date = LAST_DAY) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value.

    A score is 1 plus the number of full quintiles of buyers who rank strictly lower, so ties get
    the same score. Only the twelve exact quintile thresholds are collected to the driver.
    """
    measures = materialize(compute_rfm_measures(read_facts(spark, source), as_of))
    metric_exprs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary_usd"),
    }
    unpivoted_metrics = measures.select(
        *(expr.alias(name) for name, expr in metric_exprs.items())
    ).unpivot([], list(metric_exprs), "score", "merit")
    thresholds = (
        compute_value_positions(unpivoted_metrics, "merit", by=["score"])
        .withColumn("fifths", F.explode(F.sequence(F.lit(1), F.lit(MAX_RFM_SCORE - 1))))
        .filter(
            covers_position(F.ceil(F.col("total") * F.col("fifths") / MAX_RFM_SCORE))
        )
        .collect()
    )
    scores = dict.fromkeys(metric_exprs, F.lit(1))
    for threshold in thresholds:
        scores[threshold.score] += (
            metric_exprs[threshold.score] > threshold.merit
        ).cast("int")
    return measures.withColumns(scores)


def customer_value_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's cumulative order count and lifetime value for every day with an order."""
    customer_window = Window.partitionBy("customer_id").orderBy("order_day")
    return customer_days(read_facts(spark, source)).select(
        "customer_id",
        "order_day",
        "num_orders",
        round_to_cents("usd").alias("day_usd"),
        F.sum("num_orders")
        .over(cumulative_window(customer_window))
        .alias("orders_to_date"),
        round_to_cents(F.sum("usd").over(cumulative_window(customer_window))).alias(
            "value_to_date_usd"
        ),
        F.datediff("order_day", F.lag("order_day").over(customer_window)).alias(
            "days_since_previous"
        ),
    )


def monthly_customer_movements(
    spark: SparkSession, source: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Count each month's new, retained and reactivated customers, and those who lapsed since the previous month.

    Orders before ``first`` are included in the purchase history used to classify customers.
    """
    month = F.col("month")
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    active_months = customer_months(read_facts(spark, source), last).select(
        month,
        (month - F.lag(month).over(customer_window)).alias("since"),
        (F.lead(month).over(customer_window) - month).alias("until"),
    )
    count_exprs = {
        "active_customers": F.count("*"),
        "new_customers": F.count_if(F.isnull("since")),
        "retained_customers": F.count_if(F.col("since") == 1),
        "reactivated_customers": F.count_if(F.col("since") > 1),
    }
    lapsing_count = F.count_if(~F.col("until").eqNullSafe(1)).alias("leaving")
    movements = active_months.groupBy(month).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()), lapsing_count
    )

    month_spine = spark.range(
        date_to_month_index(first) - 1, date_to_month_index(last) + 1, numPartitions=1
    ).toDF("month")
    return (
        month_spine.join(movements, "month", "left")
        .withColumn("lapsed_customers", F.lag("leaving").over(Window.orderBy(month)))
        .filter(month >= date_to_month_index(first))
        .select(
            month_label(month).alias("order_month"),
            *(
                coalesce_zero(name).alias(name)
                for name in (*count_exprs, "lapsed_customers")
            ),
        )
    )


def repeat_purchase_survival(
    spark: SparkSession, source: str, as_of: date = LAST_DAY
) -> DataFrame:
    """Estimate the share of buyers without a repeat purchase, by first-order year and days since the first order.

    Uses the Kaplan-Meier estimator: customers with no repeat purchase by ``as_of`` are right-censored
    at that date. Multiple orders on the same day count as one purchase.
    """
    order_days = customer_days(read_facts(spark, source), as_of)
    first_two_purchases = (
        top_n_per_group(order_days, ["customer_id"], [F.col("order_day")], 2, "visit")
        .groupBy("customer_id")
        .agg(
            F.min("order_day").alias("first"),
            F.max(F.when(F.col("visit") == 2, F.col("order_day"))).alias("second"),
        )
    )
    durations = first_two_purchases.groupBy(
        F.year("first").alias("first_year"),
        F.datediff(F.coalesce("second", F.lit(as_of)), "first").alias("duration_days"),
    ).agg(F.count("*").alias("customers"), F.count("second").alias("num_repeaters"))

    cohort_window = Window.partitionBy("first_year")
    survival_probability = F.product(
        1 - F.col("num_repeaters") / F.col("at_risk")
    ).over(cumulative_window(cohort_window.orderBy("duration_days")))
    return (
        durations.withColumn(
            "at_risk",
            F.sum("customers").over(
                cumulative_window(cohort_window.orderBy(F.desc("duration_days")))
            ),
        )
        .filter(F.col("num_repeaters") > 0)
        .select(
            "first_year",
            "duration_days",
            "at_risk",
            "num_repeaters",
            survival_probability.alias("share_waiting"),
        )
    )
