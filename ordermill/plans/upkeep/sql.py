"""DuckDB reference queries that compute the upkeep jobs' expected results from complete feeds, for use in tests."""

from ordermill.functions.sql import round_to_cents, code, day, to_decimal
from ordermill.plans.load.sql import (
    CLEAN_CONTACT_COLUMNS_SQL,
    CLEAN_CUSTOMERS_SQL,
    CLEAN_ORDERS_SQL,
    FACTS_SQL,
    build_clean_orders_sql,
)
from ordermill.plans.quality.sql import IS_KNOWN_CUSTOMER
from ordermill.plans.rates.sql import IS_USABLE_RATE
from ordermill.plans.reports.sql import build_lifetime_values_sql

MERGE_CUSTOMER_FEED_SQL = f"""
SELECT customer_id, full_name, {CLEAN_CONTACT_COLUMNS_SQL}, signup_date, message_id
FROM (SELECT * FROM raw_customers UNION ALL BY NAME SELECT * FROM customer_feed)
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY {day("signup_date")} DESC NULLS FIRST, received_at DESC NULLS LAST, message_id DESC, row_seq DESC
)
"""

CUSTOMER_DIMENSION_DIFF_SQL = f"""
SELECT new.* EXCLUDE (message_id), if(old.row_seq IS NULL, 'inserted', 'updated') AS change_type,
       CASE WHEN change_type = 'updated' THEN concat_ws(',',
           CASE WHEN new.full_name IS DISTINCT FROM old.full_name THEN 'full_name' END,
           CASE WHEN new.email IS DISTINCT FROM old.email THEN 'email' END,
           CASE WHEN new.phone IS DISTINCT FROM old.phone THEN 'phone' END,
           CASE WHEN new.signup_date IS DISTINCT FROM old.signup_date THEN 'signup_date' END
       ) END AS changed_columns
FROM ({MERGE_CUSTOMER_FEED_SQL}) new
LEFT JOIN ({CLEAN_CUSTOMERS_SQL}) old ON new.customer_id IS NOT DISTINCT FROM old.customer_id
WHERE changed_columns IS DISTINCT FROM ''
"""

RESOLVE_ORPHAN_ORDERS_SQL = f"""
SELECT *, CASE WHEN customer_id IS NULL THEN 'no_id' WHEN arrived_at IS NOT NULL THEN 'arrived' ELSE 'missing' END
              AS resolution
FROM (
    SELECT customer_id, count(*) AS num_orders, {round_to_cents("sum(usd)")} AS usd_total
    FROM ({FACTS_SQL}) WHERE NOT {IS_KNOWN_CUSTOMER} GROUP BY customer_id
) LEFT JOIN (
    SELECT customer_id, min(received_at) AT TIME ZONE 'UTC' AS arrived_at FROM customer_feed GROUP BY customer_id
) USING (customer_id)
"""

CURRENT_ORDER_VERSIONS_SQL = """
SELECT * EXCLUDE (received_at, changed_at) FROM order_feed WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, message_id DESC) = 1
"""
FEED_FACTS_SQL = build_clean_orders_sql(f"({CURRENT_ORDER_VERSIONS_SQL})")

MERGE_ORDER_FEED_SQL = f"""
SELECT * FROM ({CLEAN_ORDERS_SQL}) ANTI JOIN order_feed USING (order_id)
UNION ALL BY NAME
{FEED_FACTS_SQL}
"""

REFRESH_CLV_INCREMENTALLY_SQL = build_lifetime_values_sql(
    MERGE_CUSTOMER_FEED_SQL, MERGE_ORDER_FEED_SQL
)

NEW_RATES_SQL = f"""
SELECT {code()} AS currency_code, rate_date, last(rate_to_usd ORDER BY received_at, message_id) AS new_rate
FROM rate_feed WHERE {IS_USABLE_RATE} GROUP BY ALL
"""
AMENDED_RATES_SQL = f"""
SELECT currency, rate_to_usd, rate_date
FROM (SELECT *, {code()} AS currency_code FROM exchange_rates)
ANTI JOIN ({NEW_RATES_SQL}) USING (currency_code, rate_date)
UNION ALL SELECT currency_code, new_rate, rate_date FROM ({NEW_RATES_SQL})
"""
RESTATED_FACTS_SQL = build_clean_orders_sql("raw_orders", f"({AMENDED_RATES_SQL})")


def _totals_by_rate_key_sql(facts_sql: str, prefix: str) -> str:
    return f"""
SELECT {code()} AS currency_code, order_date AS rate_date, count(*) AS {prefix}_rows,
       {round_to_cents(f"sum({to_decimal('usd_amount')})")} AS {prefix}_usd
FROM ({facts_sql}) GROUP BY ALL
"""


RESTATE_ORDERS_FOR_NEW_RATES_SQL = f"""
SELECT currency_code, rate_date, new_rate, old_rows, new_rows, old_usd, new_usd
FROM ({NEW_RATES_SQL})
JOIN ({_totals_by_rate_key_sql(CLEAN_ORDERS_SQL, "old")}) USING (currency_code, rate_date)
JOIN ({_totals_by_rate_key_sql(RESTATED_FACTS_SQL, "new")}) USING (currency_code, rate_date)
"""

BACKFILL_ORDER_MONTHS_SQL = f"""
SELECT coalesce(strftime({day("order_date")}, '%Y-%m'), 'undated') AS order_month, count(*) AS num_rows,
       {round_to_cents(f"sum({to_decimal('usd_amount')})")} AS usd_total, reloaded
FROM (SELECT *, false AS reloaded FROM ({CLEAN_ORDERS_SQL}) UNION ALL SELECT *, true FROM ({RESTATED_FACTS_SQL}))
WHERE reloaded = (order_month IN ('2024-11', '2024-12')) GROUP BY order_month, reloaded
"""

PUBLISH_TABLES_FOR_SQL_SQL = f"""
SELECT 1 AS run_number, * FROM ({build_lifetime_values_sql(CLEAN_CUSTOMERS_SQL, CLEAN_ORDERS_SQL)})
UNION ALL
SELECT 2, * FROM ({build_lifetime_values_sql(CLEAN_CUSTOMERS_SQL, RESTATED_FACTS_SQL)})
"""

# The latest version of each order as of each day on which a message for it was received.
DAILY_ORDER_VERSIONS_SQL = """
SELECT * FROM (SELECT DISTINCT order_id, (received_at AT TIME ZONE 'UTC')::DATE AS posting_day FROM order_feed)
JOIN order_feed USING (order_id) WHERE (received_at AT TIME ZONE 'UTC')::DATE <= posting_day
QUALIFY row_number() OVER (PARTITION BY order_id, posting_day ORDER BY changed_at DESC, message_id DESC) = 1
"""

POST_REVENUE_JOURNAL_SQL = f"""
WITH versions AS ({DAILY_ORDER_VERSIONS_SQL}), balances AS (
    SELECT posting_day, order_id, customer_id,
           coalesce(strftime({day("order_date")}, '%Y-%m'), 'undated') AS order_month,
           round(sum({to_decimal("usd_amount")}), 2) AS balance
    FROM (SELECT DATE '-infinity' AS posting_day, * FROM ({CLEAN_ORDERS_SQL}) UNION ALL BY NAME {build_clean_orders_sql("versions")})
    GROUP BY ALL
), every_day AS (
    SELECT posting_day, order_id, customer_id, order_month, sum(balance) AS balance
    FROM (
        SELECT * FROM balances
        UNION ALL
        SELECT versions.posting_day, order_id, balances.customer_id, order_month, 0
        FROM balances JOIN versions USING (order_id)
    ) GROUP BY ALL
)
SELECT * EXCLUDE (balance), (balance - lag(balance, 1, 0) OVER days)::DOUBLE AS delta_usd,
       balance::DOUBLE AS balance_usd
FROM every_day WINDOW days AS (PARTITION BY order_id, customer_id, order_month ORDER BY posting_day)
QUALIFY isfinite(posting_day) AND delta_usd <> 0
"""

ERASE_DORMANT_CUSTOMERS_SQL = f"""
WITH activity AS (
    SELECT customer_id, max({day("text")}) AS last_active
    FROM (SELECT customer_id, signup_date AS text FROM raw_customers
          UNION ALL SELECT customer_id, order_date FROM raw_orders)
    GROUP BY customer_id
), totals AS (
    SELECT customer_id, count(*) AS facts, count(note) AS notes, sum(usd) AS usd FROM ({FACTS_SQL}) GROUP BY customer_id
), judged AS (
    SELECT *, coalesce(last_active < DATE '2023-01-01', false) AS erased
    FROM ({CLEAN_CUSTOMERS_SQL}) LEFT JOIN activity USING (customer_id) LEFT JOIN totals USING (customer_id)
)
SELECT customer_id, if(erased, NULL, full_name) AS full_name, if(erased, 'unknown@domain.com', email) AS email,
       if(erased, NULL, phone) AS phone, last_active, erased, coalesce(facts, 0) AS num_facts,
       if(erased, 0, coalesce(notes, 0)) AS num_notes, {round_to_cents("usd")} AS usd_total
FROM judged
"""
