"""DuckDB reference queries used by the tests to verify the rate jobs with their default options."""

from ordermill.functions.sql import (
    round_to_cents,
    code,
    day,
    to_decimal,
    convert_amount,
    strip,
)
from ordermill.plans.load.sql import VALID_ORDERS_SQL
from ordermill.plans.reports.sql import CALENDAR_SQL, CLV_REPORT_SQL

IS_USABLE_RATE = f"rate_to_usd > 0 AND isfinite(rate_to_usd) AND {code()} <> 'USD' AND rate_date IS NOT NULL"

QUOTES_SQL = f"""
SELECT {code()} AS currency_code, {day("rate_date")} AS quote_date, min(rate_to_usd) AS rate_to_usd
FROM exchange_rates WHERE {IS_USABLE_RATE} AND quote_date IS NOT NULL GROUP BY ALL
"""

DAILY_RATE_CALENDAR_SQL = f"""
SELECT currency_code, day AS rate_day, arg_max(rate_to_usd, quote_date) AS rate_to_usd, max(quote_date) AS quote_date,
       (day - max(quote_date))::INT AS age_days
FROM ({CALENDAR_SQL}) JOIN ({QUOTES_SQL}) ON quote_date <= day GROUP BY currency_code, day
"""

CONVERT_ORDERS_LAST_KNOWN_RATE_SQL = f"""
SELECT o.* EXCLUDE (currency_code, order_day),
       coalesce({convert_amount("total_amount", "rate_to_usd")}, total_amount) AS usd_amount,
       rate_to_usd AS rate_used, quote_date
FROM ({VALID_ORDERS_SQL}) o
ASOF LEFT JOIN ({QUOTES_SQL}) q ON o.currency_code = q.currency_code AND order_day >= quote_date
"""

_DATE_FORMATS = [
    date + time
    for date in ("%Y-%m-%d", "%d/%m/%Y")
    for time in ("", " %H:%M", "T%H:%M", " %H:%M:%S", "T%H:%M:%S")
]

RECOVER_ORDER_DATES_SQL = f"""
SELECT o.* EXCLUDE (currency_code, order_day),
       coalesce({convert_amount("total_amount", "rate_to_usd")}, total_amount) AS usd_amount,
       rate_to_usd AS rate_used, quote_date
FROM (
    SELECT *, try_strptime({strip("order_date")}, {_DATE_FORMATS})::DATE AS recovered_date
    FROM ({VALID_ORDERS_SQL}) WHERE order_day IS NULL AND recovered_date IS NOT NULL
) o ASOF LEFT JOIN ({QUOTES_SQL}) q ON o.currency_code = q.currency_code AND recovered_date >= quote_date
"""

CLV_RATE_GAP_IMPACT_SQL = f"""
SELECT customer_id, lifetime_value_usd AS reported_usd, {round_to_cents("usd")} AS repriced_usd,
       ({to_decimal("reported_usd")} - {to_decimal("repriced_usd")})::DOUBLE AS difference_usd,
       rank() OVER (ORDER BY reported_usd DESC) AS reported_rank,
       rank() OVER (ORDER BY repriced_usd DESC) AS repriced_rank
FROM ({CLV_REPORT_SQL}) LEFT JOIN (
    SELECT customer_id, sum({to_decimal("usd_amount")}) AS usd FROM ({CONVERT_ORDERS_LAST_KNOWN_RATE_SQL}) GROUP BY ALL
) USING (customer_id)
"""

CONSTANT_CURRENCY_REVENUE_SQL = f"""
SELECT order_month, currency_code, amount::DOUBLE AS local_amount, usd::DOUBLE AS actual_usd,
       {convert_amount("amount", "rate_to_usd")} AS constant_usd, (usd - {to_decimal("constant_usd")})::DOUBLE AS rate_effect_usd
FROM (
    SELECT order_date[:7] AS order_month, {code()} AS currency_code, sum({to_decimal("total_amount")}) AS amount,
           sum({to_decimal("usd_amount")}) AS usd
    FROM ({CONVERT_ORDERS_LAST_KNOWN_RATE_SQL}) WHERE rate_used IS NOT NULL GROUP BY ALL
) LEFT JOIN (SELECT * FROM ({DAILY_RATE_CALENDAR_SQL}) WHERE rate_day = DATE '2024-01-01') USING (currency_code)
"""

RATE_GAPS_SQL = f"""
WITH valid AS ({VALID_ORDERS_SQL}), unquoted AS (
    SELECT currency_code, unnest((SELECT list(day) FROM ({CALENDAR_SQL}))) AS order_day
    FROM (SELECT DISTINCT currency_code FROM valid WHERE currency_code <> 'USD')
    EXCEPT SELECT currency_code, quote_date FROM ({QUOTES_SQL})
), runs AS (
    SELECT *, order_day - (row_number() OVER (PARTITION BY currency_code ORDER BY order_day))::INT AS run FROM unquoted
)
SELECT currency_code, min(order_day) AS gap_start, max(order_day) AS gap_end,
       count(DISTINCT order_day)::INT AS num_days, count(total_amount) AS num_orders,
       coalesce(sum({to_decimal("total_amount")}), 0)::DOUBLE AS local_amount
FROM runs LEFT JOIN valid USING (currency_code, order_day) GROUP BY currency_code, run
"""

RATE_CONFLICTS_SQL = f"""
WITH conflicts AS (
    SELECT {code()} AS currency_code, rate_date, count(*) AS num_rates,
           min(rate_to_usd) FILTER (NOT isnan(rate_to_usd)) AS min_rate,
           max(rate_to_usd) FILTER (NOT isnan(rate_to_usd)) AS max_rate
    FROM exchange_rates WHERE currency_code IS NOT NULL AND rate_date IS NOT NULL GROUP BY ALL HAVING num_rates > 1
)
SELECT c.*, count(total_amount) AS num_orders, num_orders * (num_rates - 1) AS surplus_rows
FROM conflicts c LEFT JOIN ({VALID_ORDERS_SQL}) o ON o.currency_code = c.currency_code AND order_date = rate_date
GROUP BY c.currency_code, rate_date, num_rates, min_rate, max_rate
"""

RATE_SPIKES_SQL = f"""
WITH spikes AS (
    SELECT *, median(rate_to_usd) OVER before AS baseline_rate FROM ({QUOTES_SQL})
    WINDOW before AS (PARTITION BY currency_code ORDER BY quote_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER before = 7 AND (rate_to_usd > 2 * baseline_rate OR 2 * rate_to_usd < baseline_rate)
)
SELECT s.*, count(total_amount) AS num_orders
FROM spikes s LEFT JOIN ({VALID_ORDERS_SQL}) o ON o.currency_code = s.currency_code AND order_day = quote_date
GROUP BY ALL
"""
