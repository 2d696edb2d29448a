"""DuckDB reference queries that compute each stream's expected result over the full feeds, for use in tests."""

from ordermill.functions.sql import (
    is_blank,
    round_to_cents,
    code,
    to_decimal,
    is_positive,
    convert_amount,
    status,
)
from ordermill.plans.load.sql import build_clean_orders_sql
from ordermill.plans.quality.sql import IS_KNOWN_CUSTOMER
from ordermill.plans.rates.sql import IS_USABLE_RATE
from ordermill.plans.upkeep.sql import FEED_FACTS_SQL, MERGE_CUSTOMER_FEED_SQL

ORDER_MESSAGES_SQL = "SELECT DISTINCT * FROM order_feed"

_HOUR = "date_trunc('hour', changed_at AT TIME ZONE 'UTC')"

STREAM_CLEAN_ORDERS_SQL = f"""
SELECT * EXCLUDE (received_at) REPLACE (changed_at AT TIME ZONE 'UTC' AS changed_at)
FROM ({build_clean_orders_sql(f"({ORDER_MESSAGES_SQL})")})
"""

STREAM_CUSTOMER_SPEND_SQL = f"""
SELECT customer_id, count(*) AS num_orders, {round_to_cents(f"sum({to_decimal('usd_amount')})")} AS spend_usd
FROM ({FEED_FACTS_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

STREAM_CUSTOMER_DIMENSION_SQL = f"""
SELECT d.* EXCLUDE (message_id), num_messages,
       NOT EXISTS (SELECT 1 FROM raw_customers r WHERE r.customer_id IS NOT DISTINCT FROM d.customer_id) AS is_new
FROM ({MERGE_CUSTOMER_FEED_SQL}) d
JOIN (SELECT customer_id, count(DISTINCT message_id) AS num_messages FROM customer_feed GROUP BY ALL) m
    ON m.customer_id IS NOT DISTINCT FROM d.customer_id
"""

STREAM_HOURLY_QUALITY_SQL = f"""
SELECT {_HOUR} AS hour_start, count(*) AS num_deliveries, count(DISTINCT message_id) AS num_messages,
       count(DISTINCT message_id) FILTER (total_amount <= 0) AS nonpositive_amounts,
       count(DISTINCT message_id) FILTER ({is_blank("currency")}) AS missing_currency,
       count(DISTINCT message_id) FILTER ({is_blank("order_date")}) AS missing_date,
       count(DISTINCT message_id) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_messages
FROM order_feed GROUP BY hour_start
"""

STREAM_COMPLETED_REVENUE_SQL = f"""
SELECT {_HOUR} - to_hours(back) AS window_start, coalesce({code()}, 'USD') AS currency_code,
       count(*) AS num_messages, sum({to_decimal("total_amount")})::DOUBLE AS local_amount
FROM (SELECT *, unnest(range(24)) AS back FROM ({ORDER_MESSAGES_SQL}) WHERE {is_positive()} AND {status()} = 'completed')
GROUP BY ALL
"""

STREAM_STATUS_TRANSITIONS_SQL = f"""
SELECT from_status, to_status, count(*) AS num_transitions, avg(micros) / 1e6 AS mean_seconds
FROM (
    SELECT lag(state) OVER versions AS from_status, state AS to_status,
           epoch_us(changed_at) - epoch_us(lag(changed_at) OVER versions) AS micros
    FROM (SELECT *, {status()} AS state FROM ({ORDER_MESSAGES_SQL})) WHERE order_id IS NOT NULL AND state IS NOT NULL
    WINDOW versions AS (PARTITION BY order_id ORDER BY changed_at, message_id)
) WHERE from_status <> to_status GROUP BY ALL
"""

STREAM_ORDERS_AWAIT_RATES_SQL = f"""
WITH unrated AS (
    SELECT * FROM (SELECT *, {code()} AS currency_code, order_date AS rate_date FROM ({ORDER_MESSAGES_SQL}))
    ANTI JOIN (SELECT {code()} AS currency_code, rate_date FROM exchange_rates WHERE {IS_USABLE_RATE})
        USING (currency_code, rate_date)
    WHERE {is_positive()} AND currency_code <> 'USD'
)
SELECT o.message_id, order_id, o.currency_code, total_amount, r.message_id AS rate_message_id, rate_to_usd AS rate_used,
       coalesce({convert_amount("total_amount", "rate_to_usd")}, total_amount) AS usd_amount
FROM unrated o LEFT JOIN (SELECT *, {code()} AS currency_code FROM rate_feed WHERE {IS_USABLE_RATE}) r
    ON r.currency_code = o.currency_code AND r.rate_date = o.rate_date
    AND r.received_at <= o.received_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY o.message_id ORDER BY r.received_at, r.message_id) = 1
"""

STREAM_ORPHAN_ALERTS_SQL = f"""
SELECT message_id, order_id, customer_id, received_at AT TIME ZONE 'UTC' AS received_at FROM ({ORDER_MESSAGES_SQL}) o
WHERE NOT {IS_KNOWN_CUSTOMER} AND NOT EXISTS (
    SELECT 1 FROM customer_feed c
    WHERE c.customer_id = o.customer_id AND c.received_at <= o.received_at + INTERVAL 24 HOUR
)
"""
