"""DuckDB reference queries that the tests use to verify each report with its default options."""

from ordermill.functions.sql import round_to_cents, day, to_decimal, status
from ordermill.plans.load.sql import (
    CLEAN_CUSTOMERS_SQL,
    CLEAN_ORDERS_SQL,
    FACTS_SQL,
    INGEST_ORDER_EXPORTS_SQL,
    build_clean_orders_sql,
)

CALENDAR_SQL = "SELECT DATE '2022-01-01' + range::INT AS day FROM range(DATE '2025-01-01' - DATE '2022-01-01')"
PURCHASES_SQL = f"SELECT * FROM ({FACTS_SQL}) WHERE customer_id IS NOT NULL AND order_day <= DATE '2024-12-31'"

_EXACT_LIFETIME_VALUE_SQL = to_decimal("lifetime_value_usd")


def build_lifetime_values_sql(customers: str, facts: str) -> str:
    """Build the lifetime value query from the given customer and fact subqueries."""
    return rf"""
SELECT customer_id, full_name, coalesce(orders, 0) AS total_orders_placed, {round_to_cents("usd")} AS lifetime_value_usd,
       CASE WHEN regexp_full_match(signup_date[11:], '([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?')
             AND {day("signup_date[:10]")} IS NOT NULL THEN signup_date[:7] END AS customer_cohort
FROM ({customers}) LEFT JOIN (
    SELECT customer_id, count(order_id) AS orders, sum({to_decimal("usd_amount")}) AS usd FROM ({facts}) GROUP BY ALL
) USING (customer_id)
"""


CLV_REPORT_SQL = build_lifetime_values_sql(CLEAN_CUSTOMERS_SQL, CLEAN_ORDERS_SQL)

CLV_BY_ORDER_STATUS_SQL = f"""
SELECT customer_id, {round_to_cents("sum(usd)")} AS gross_usd,
       {round_to_cents("sum(usd) FILTER (state = 'cancelled')")} AS cancelled_usd,
       {round_to_cents("sum(usd) FILTER (state = 'refunded')")} AS refunded_usd,
       {round_to_cents("sum(usd) FILTER (coalesce(state, '') NOT IN ('cancelled', 'refunded'))")} AS net_usd
FROM ({CLEAN_CUSTOMERS_SQL}) LEFT JOIN (SELECT *, {status()} AS state FROM ({FACTS_SQL})) USING (customer_id)
GROUP BY customer_id
"""

_STORE_ORDERS_SQL = f"""(
    SELECT DISTINCT * EXCLUDE (line_id, file_name)
    FROM ({INGEST_ORDER_EXPORTS_SQL}) ANTI JOIN raw_orders USING (order_id) WHERE reject_reason IS NULL
)"""

CLV_WITH_STORE_ORDERS_SQL = f"""
SELECT booked.*, store.total_orders_placed AS store_orders, store.lifetime_value_usd AS store_value_usd,
       ({to_decimal("booked.lifetime_value_usd")} + {to_decimal("store_value_usd")})::DOUBLE AS combined_value_usd
FROM ({CLV_REPORT_SQL}) booked JOIN ({build_lifetime_values_sql(CLEAN_CUSTOMERS_SQL, build_clean_orders_sql(_STORE_ORDERS_SQL))}) store
    ON booked.customer_id IS NOT DISTINCT FROM store.customer_id
"""

CLV_DECILES_SQL = f"""
SELECT decile, count(*) AS num_customers, min(lifetime_value_usd) AS min_value_usd,
       max(lifetime_value_usd) AS max_value_usd, sum(usd)::DOUBLE AS total_value_usd,
       (sum(sum(usd)) OVER (ORDER BY decile))::DOUBLE / nullif(sum(sum(usd)) OVER (), 0)::DOUBLE AS cumulative_share
FROM (
    SELECT *, {_EXACT_LIFETIME_VALUE_SQL} AS usd,
           (1 + 10 * (row_number() OVER (ORDER BY lifetime_value_usd DESC) - 1) // count(*) OVER ())::INT AS decile
    FROM ({CLV_REPORT_SQL})
) GROUP BY decile
"""

COHORT_VALUE_SUMMARY_SQL = f"""
SELECT customer_cohort, count(*) AS num_customers, count(*) FILTER (total_orders_placed > 0) AS num_buyers,
       sum(total_orders_placed)::BIGINT AS num_orders, sum({_EXACT_LIFETIME_VALUE_SQL})::DOUBLE AS total_value_usd,
       total_value_usd / count(*) AS mean_value_usd, median({_EXACT_LIFETIME_VALUE_SQL})::DOUBLE AS median_value_usd
FROM ({CLV_REPORT_SQL}) GROUP BY customer_cohort
"""

TOP_CUSTOMERS_PER_COHORT_SQL = f"""
SELECT customer_cohort,
       (row_number() OVER (cohort ORDER BY lifetime_value_usd DESC, customer_id))::INT AS position,
       customer_id, full_name, lifetime_value_usd,
       lifetime_value_usd / (sum({_EXACT_LIFETIME_VALUE_SQL}) OVER cohort)::DOUBLE AS cohort_share
FROM ({CLV_REPORT_SQL}) WHERE lifetime_value_usd > 0
WINDOW cohort AS (PARTITION BY customer_cohort) QUALIFY position <= 10
"""

COHORT_RETENTION_CURVE_SQL = f"""
WITH members AS (
    SELECT customer_id, customer_cohort, (customer_cohort || '-01')::DATE AS start FROM ({CLV_REPORT_SQL})
    WHERE customer_id IS NOT NULL AND customer_cohort <= '2024-12'
), ages AS (
    SELECT customer_cohort, unnest(generate_series(0, datediff('month', start, DATE '2024-12-01')))::INT AS age_months,
           cohort_size
    FROM (SELECT customer_cohort, start, count(*) AS cohort_size FROM members GROUP BY ALL)
), aged AS (
    SELECT customer_cohort, greatest(datediff('month', start, order_day), 0) AS age_months, customer_id, usd
    FROM members JOIN ({PURCHASES_SQL}) USING (customer_id)
)
SELECT customer_cohort, age_months, cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, coalesce(sum(usd), 0)::DOUBLE AS revenue_usd,
       coalesce(sum(sum(usd)) OVER (PARTITION BY customer_cohort ORDER BY age_months), 0)::DOUBLE / cohort_size
           AS cumulative_usd_per_customer
FROM ages LEFT JOIN aged USING (customer_cohort, age_months) GROUP BY customer_cohort, age_months, cohort_size
"""

RFM_SCORES_SQL = f"""
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary_usd) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id, (DATE '2024-12-31' - max(order_day))::INT AS recency_days, count(*) AS frequency,
           {round_to_cents("sum(usd)")} AS monetary_usd
    FROM ({PURCHASES_SQL}) GROUP BY customer_id
)
"""

CUSTOMER_VALUE_TIMELINE_SQL = f"""
SELECT customer_id, order_day, count(*) AS num_orders, {round_to_cents("sum(usd)")} AS day_usd,
       (sum(count(*)) OVER days)::BIGINT AS orders_to_date, {round_to_cents("sum(sum(usd)) OVER days")} AS value_to_date_usd,
       (order_day - lag(order_day) OVER days)::INT AS days_since_previous
FROM ({FACTS_SQL}) WHERE customer_id IS NOT NULL AND order_day IS NOT NULL GROUP BY customer_id, order_day
WINDOW days AS (PARTITION BY customer_id ORDER BY order_day)
"""

MONTHLY_CUSTOMER_MOVEMENTS_SQL = f"""
WITH months AS (SELECT DISTINCT date_trunc('month', day) AS month FROM ({CALENDAR_SQL})), standings AS (
    SELECT month, customer_id, bool_or(ago = 0) AS now, bool_or(ago = 1) AS before, bool_or(ago > 0) AS ever
    FROM (
        SELECT *, datediff('month', active, month) AS ago FROM months LEFT JOIN (
            SELECT DISTINCT customer_id, date_trunc('month', order_day) AS active FROM ({PURCHASES_SQL})
        ) ON active <= month
    ) GROUP BY ALL
)
SELECT strftime(month, '%Y-%m') AS order_month, count(*) FILTER (now) AS active_customers,
       count(*) FILTER (now AND NOT ever) AS new_customers, count(*) FILTER (now AND before) AS retained_customers,
       count(*) FILTER (now AND ever AND NOT before) AS reactivated_customers,
       count(*) FILTER (before AND NOT now) AS lapsed_customers
FROM standings GROUP BY month
"""

REPEAT_PURCHASE_SURVIVAL_SQL = f"""
WITH waits AS (
    SELECT year(days[1])::INT AS first_year, (coalesce(days[2], DATE '2024-12-31') - days[1])::INT AS duration_days,
           len(days) > 1 AS repeats
    FROM (SELECT list_sort(list(DISTINCT order_day)) AS days FROM ({PURCHASES_SQL}) GROUP BY customer_id)
), steps AS (
    SELECT first_year, duration_days, at_risk, count(*) AS num_repeaters
    FROM (SELECT *, count(*) OVER (PARTITION BY first_year ORDER BY duration_days DESC) AS at_risk FROM waits)
    WHERE repeats GROUP BY ALL
)
SELECT *, product(1 - num_repeaters / at_risk) OVER (PARTITION BY first_year ORDER BY duration_days) AS share_waiting
FROM steps
"""

REVENUE_ROLLUP_SQL = f"""
SELECT grouping(order_month) = 0 AS by_month, grouping(currency_code) = 0 AS by_currency,
       grouping(state) = 0 AS by_status, order_month, currency_code, state AS status, count(*) AS num_orders,
       count(DISTINCT customer_id) AS num_customers, {round_to_cents("sum(usd)")} AS revenue_usd
FROM (SELECT *, strftime(order_day, '%Y-%m') AS order_month, {status()} AS state FROM ({FACTS_SQL}))
GROUP BY CUBE (order_month, currency_code, state) HAVING num_orders > 0
"""

ROLLING_DAILY_REVENUE_SQL = f"""
SELECT day AS order_day, count(*) FILTER (ago = 0) AS num_orders, {round_to_cents("sum(usd) FILTER (ago = 0)")} AS revenue_usd,
       {round_to_cents("sum(usd) FILTER (ago < 7)")} AS revenue_7d_usd, {round_to_cents("sum(usd)")} AS revenue_28d_usd,
       count(DISTINCT customer_id) AS active_customers_28d
FROM ({CALENDAR_SQL}) LEFT JOIN (SELECT customer_id, order_day, usd, unnest(range(28))::INT AS ago FROM ({FACTS_SQL}))
    ON day = order_day + ago
GROUP BY day
"""
