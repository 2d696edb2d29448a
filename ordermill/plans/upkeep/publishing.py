"""Publish the cleaned tables at fixed paths for SQL-only consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.text import quote_identifier
from ordermill.plans.cleaned import DIM_CUSTOMERS, FCT_ORDERS
from ordermill.plans.load.refresh import run_refresh
from ordermill.sources import files
from ordermill.sources.scratch import materialize, create_temporary_folder

# The lifetime-value report as an analyst would write it, in Spark SQL and without this library.
LIFETIME_VALUE_QUERY = r"""
SELECT customer_id, full_name, coalesce(orders, 0) AS total_orders_placed,
       CAST(round(coalesce(usd, 0), 2) AS DOUBLE) AS lifetime_value_usd,
       CASE WHEN signup_date RLIKE r'\A(?!0000)\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?\z'
             AND try_cast(left(signup_date, 10) AS DATE) IS NOT NULL THEN left(signup_date, 7) END AS customer_cohort
FROM (SELECT customer_id, full_name, signup_date FROM dim_customers)
LEFT JOIN (
    SELECT customer_id, count(order_id) AS orders, sum(CAST(usd_amount AS DECIMAL(24, 6))) AS usd
    FROM fct_orders GROUP BY customer_id
) USING (customer_id)
"""


def _query_by_path(spark: SparkSession, target: str) -> DataFrame:
    paths = {
        name: quote_identifier(files.qualify_path(spark, f"{target}/{name}"))
        for name in (DIM_CUSTOMERS, FCT_ORDERS)
    }
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM parquet.{path})" for name, path in paths.items()
    )
    return spark.sql(f"WITH {ctes} {LIFETIME_VALUE_QUERY}")


def publish_tables_for_sql(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    fallback: str | None = None,
) -> DataFrame:
    """Refresh the plain Parquet tables twice, and return the lifetime values queried with SQL after each run.

    Run 1 uses the extract's rates, and run 2 applies the rate feed's corrections. Each run replaces
    ``<target>/dim_customers`` and ``<target>/fct_orders``, standard Parquet folders that external tools can
    read. For a single refresh, use ``etl_full_refresh`` with ``plain``. If the target is not
    writable, the tables are saved to ``fallback`` and the job fails, since consumers would see stale data.
    """
    target = target or create_temporary_folder(spark).path
    reports = []
    for run_number, use_corrected_rates in enumerate((False, True), 1):
        result = run_refresh(
            spark,
            source,
            target,
            fallback,
            plain=True,
            corrected_rates=use_corrected_rates,
        )
        if result.used_fallback:
            raise ValueError(
                f"Cannot publish in {target}; the tables were saved as CSV in {result.location}"
            )
        reports.append(
            materialize(
                _query_by_path(spark, target).select(
                    F.lit(run_number).alias("run_number"), "*"
                )
            )
        )
    return reports[0].union(reports[1])
