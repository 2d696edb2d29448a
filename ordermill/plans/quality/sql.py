"""DuckDB reference queries used by the tests to verify the quality jobs with their default options."""

from ordermill.functions.sql import (
    is_blank,
    round_to_cents,
    code,
    day,
    to_decimal,
    is_positive,
    strip,
)
from ordermill.plans.load.sql import (
    CLEAN_CUSTOMERS_SQL,
    CONVERT_ORDERS_TO_USD_SQL,
    FACTS_SQL,
    VALID_ORDERS_SQL,
)
from ordermill.sources.schemas import EXTRACT_TABLES, SCHEMAS

IS_KNOWN_CUSTOMER = (
    "coalesce(customer_id IN (SELECT customer_id FROM raw_customers), false)"
)

DQ_DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT customer_id, num_records FROM (SELECT customer_id, count(*) AS num_records FROM raw_customers GROUP BY ALL)
WHERE num_records > 1
"""
DQ_DUPLICATE_CUSTOMER_ROWS_SQL = """
SELECT * FROM raw_customers QUALIFY count(customer_id) OVER (PARTITION BY customer_id) > 1
"""
DQ_MISSING_EMAILS_SQL = f"SELECT * FROM raw_customers WHERE {is_blank('email')}"
DQ_BAD_PHONES_SQL = f"""
SELECT customer_id, full_name, phone FROM raw_customers WHERE {is_blank("phone")} OR regexp_matches(phone, '[A-Za-z]')
"""
DQ_NONPOSITIVE_AMOUNTS_SQL = "SELECT * FROM raw_orders WHERE total_amount <= 0"
DQ_MISSING_CURRENCY_SQL = f"SELECT * FROM raw_orders WHERE {is_blank('currency')}"
DQ_MISSING_ORDER_DATES_SQL = f"SELECT * FROM raw_orders WHERE {is_blank('order_date')}"
DQ_ORPHAN_ORDERS_SQL = f"SELECT * FROM raw_orders WHERE NOT {IS_KNOWN_CUSTOMER}"
DQ_UNRATED_ORDERS_SQL = """
SELECT order_id, order_date, currency, total_amount
FROM raw_orders LEFT JOIN (SELECT *, rate_date AS order_date FROM exchange_rates) USING (currency, order_date)
WHERE currency <> 'USD' AND coalesce(isnan(rate_to_usd), true)
"""
DQ_STATUS_COUNTS_SQL = (
    "SELECT status, count(*) AS num_orders FROM raw_orders GROUP BY ALL"
)
DQ_RATE_COVERAGE_SQL = """
SELECT currency, min(rate_date) AS earliest_rate_date, max(rate_date) AS latest_rate_date, count(*) AS num_days
FROM exchange_rates GROUP BY ALL
"""

DATA_QUALITY_REPORT_SQL = f"""
SELECT 'dq_duplicate_customer_ids' AS check_name, count(*) AS result_rows FROM ({DQ_DUPLICATE_CUSTOMER_IDS_SQL})
UNION ALL SELECT 'dq_duplicate_customer_rows', count(*) FROM ({DQ_DUPLICATE_CUSTOMER_ROWS_SQL})
UNION ALL SELECT 'dq_missing_emails', count(*) FROM ({DQ_MISSING_EMAILS_SQL})
UNION ALL SELECT 'dq_bad_phones', count(*) FROM ({DQ_BAD_PHONES_SQL})
UNION ALL SELECT 'dq_nonpositive_amounts', count(*) FROM ({DQ_NONPOSITIVE_AMOUNTS_SQL})
UNION ALL SELECT 'dq_missing_currency', count(*) FROM ({DQ_MISSING_CURRENCY_SQL})
UNION ALL SELECT 'dq_missing_order_dates', count(*) FROM ({DQ_MISSING_ORDER_DATES_SQL})
UNION ALL SELECT 'dq_orphan_orders', count(*) FROM ({DQ_ORPHAN_ORDERS_SQL})
UNION ALL SELECT 'dq_unrated_orders', count(*) FROM ({DQ_UNRATED_ORDERS_SQL})
UNION ALL SELECT 'dq_status_counts', count(*) FROM ({DQ_STATUS_COUNTS_SQL})
UNION ALL SELECT 'dq_rate_coverage', count(*) FROM ({DQ_RATE_COVERAGE_SQL})
"""


def _column_profile_sql(table: str, column: str, is_string: bool) -> str:
    value_expr = (
        column if is_string else f"CASE WHEN NOT isnan({column}) THEN {column} END"
    )
    blank_count_expr = (
        f"count(*) FILTER ({strip(column)} = '')" if is_string else "NULL"
    )
    max_length_expr = f"max(length({column}))" if is_string else "NULL"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS num_rows, count(*) - count({value_expr}) AS num_null,
       count(DISTINCT {value_expr}) AS num_distinct, ({blank_count_expr})::BIGINT AS num_blank, {max_length_expr}::INT AS max_length
FROM {table}
"""


SOURCE_COLUMN_PROFILE_SQL = "UNION ALL".join(
    _column_profile_sql(table, field.name, field.dataType.typeName() == "string")
    for table in EXTRACT_TABLES
    for field in SCHEMAS[table]
)

PHONE_FORMAT_PROFILE_SQL = r"""
SELECT regexp_replace(regexp_replace(phone, '\p{Nd}', '9', 'g'), '\p{L}+', 'A', 'g') AS shape,
       count(*) AS num_records, count(DISTINCT customer_id) AS num_customers,
       count(*) / (SELECT count(*) FROM raw_customers) AS share
FROM raw_customers GROUP BY shape
"""

DUPLICATE_ORDER_IDS_SQL = """
SELECT order_id, count(*) AS num_records, count(DISTINCT o) AS num_versions,
       count(DISTINCT [total_amount]) > 1 AS amount_differs, count(DISTINCT [status]) > 1 AS status_differs,
       count(DISTINCT [customer_id]) > 1 AS customer_differs
FROM raw_orders o WHERE order_id IS NOT NULL GROUP BY order_id HAVING num_records > 1
"""

ORDER_AMOUNT_OUTLIERS_SQL = f"""
WITH valid AS ({VALID_ORDERS_SQL}), medians AS (
    SELECT customer_id, currency_code, list_sort(list(total_amount))[(count(*) + 1) // 2] AS median_amount
    FROM valid GROUP BY ALL HAVING count(*) >= 5
)
SELECT order_id, customer_id, order_date, currency_code, total_amount, median_amount
FROM valid JOIN medians USING (customer_id, currency_code)
WHERE {to_decimal("total_amount")} > 20 * {to_decimal("median_amount")}
"""

ORDERS_BEFORE_SIGNUP_SQL = f"""
WITH signups AS (SELECT customer_id, {day("signup_date")} AS signup FROM ({CLEAN_CUSTOMERS_SQL}))
SELECT customer_id, signup AS signup_date, min(order_day) AS first_order_date,
       (signup - min(order_day))::INT AS days_early, count(*) AS early_orders, {round_to_cents("sum(usd)")} AS early_usd
FROM signups JOIN ({FACTS_SQL}) USING (customer_id) WHERE order_day < signup GROUP BY customer_id, signup
"""

QUALITY_GATED_LOAD_SQL = f"""
WITH judged AS (
    SELECT {day("order_date")} AS order_day, NOT {is_positive()} AS invalid, {code()} AS currency_code,
           NOT {IS_KNOWN_CUSTOMER} AS orphan,
           EXISTS (SELECT 1 FROM exchange_rates r
                   WHERE {code("r.currency")} = {code("o.currency")} AND r.rate_date = o.order_date
                     AND NOT isnan(r.rate_to_usd)) AS rated
    FROM raw_orders o
), days AS (
    SELECT order_day, count(*) AS num_orders, count(*) FILTER (invalid) AS invalid_amounts,
           count(*) FILTER (currency_code IS NULL) AS missing_currency, count(*) FILTER (orphan) AS orphans,
           count(*) FILTER (currency_code <> 'USD' AND NOT rated) AS unrated
    FROM judged GROUP BY order_day
)
SELECT days.*,
       order_day IS NOT NULL AND 10 * greatest(invalid_amounts, missing_currency, orphans, unrated) <= num_orders
           AS passed,
       if(passed, facts, 0) AS published_rows
FROM days LEFT JOIN (SELECT order_day, count(*) AS facts FROM ({FACTS_SQL}) GROUP BY ALL) USING (order_day)
"""

RECONCILE_RAW_TO_FACTS_SQL = f"""
WITH entries AS (
    SELECT {code()} AS currency_code, 'raw' AS kind, NOT {is_positive()} AS dropped FROM raw_orders
    UNION ALL BY NAME
    SELECT {code()} AS currency_code, 'fact' AS kind, outcome, {to_decimal("usd_amount")} AS usd,
           {IS_KNOWN_CUSTOMER} AS known
    FROM ({CONVERT_ORDERS_TO_USD_SQL}) WHERE {is_positive()}
)
SELECT currency_code, count(*) FILTER (kind = 'raw') AS raw_rows, count(*) FILTER (dropped) AS dropped_rows,
       count(usd) - count(*) FILTER (NOT dropped) AS added_rows, count(usd) AS fact_rows,
       count(*) FILTER (outcome = 'converted') AS converted_rows, coalesce(sum(usd), 0)::DOUBLE AS fact_usd,
       coalesce(sum(usd) FILTER (known), 0)::DOUBLE AS reported_usd,
       coalesce(sum(usd) FILTER (NOT known), 0)::DOUBLE AS orphan_usd
FROM entries GROUP BY currency_code
"""

DETECT_ORDER_DRIFT_SQL = f"""
WITH baseline AS (
    SELECT {code()} AS currency_code, total_amount FROM raw_orders WHERE total_amount > 0 AND isfinite(total_amount)
), batches AS (
    SELECT DISTINCT message_id, (received_at AT TIME ZONE 'UTC')::DATE AS batch_day, {code()} AS currency_code,
           total_amount
    FROM order_feed WHERE total_amount > 0 AND isfinite(total_amount)
), both_sides AS (
    SELECT batch_day, currency_code, total_amount, 0 AS old, 1 AS new FROM batches
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT batch_day) FROM batches)), currency_code, total_amount, 1, 0 FROM baseline
), gaps AS (
    SELECT *, abs(sum(new) OVER up_to / nullif(sum(new) OVER whole, 0)
                  - sum(old) OVER up_to / nullif(sum(old) OVER whole, 0)) AS gap
    FROM both_sides
    WINDOW whole AS (PARTITION BY batch_day, currency_code),
           up_to AS (PARTITION BY batch_day, currency_code ORDER BY total_amount)
), distances AS (
    SELECT batch_day, currency_code, sum(old)::BIGINT AS baseline_rows, sum(new)::BIGINT AS batch_rows,
           max(gap) AS amount_distance
    FROM gaps GROUP BY ALL
)
SELECT * EXCLUDE (amount_distance), baseline_rows / nullif(sum(baseline_rows) OVER day, 0) AS baseline_share,
       batch_rows / sum(batch_rows) OVER day AS batch_share, amount_distance,
       baseline_rows = 0
           OR coalesce(amount_distance > 1.95 * sqrt(1 / baseline_rows + 1 / batch_rows), false) AS drifted
FROM distances WINDOW day AS (PARTITION BY batch_day)
"""
