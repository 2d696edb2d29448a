"""DuckDB reference queries that tests compare against the load jobs run with default options."""

from ordermill.functions.sql import (
    code,
    day,
    extract_digits,
    to_decimal,
    is_positive,
    convert_amount,
    normalize_email,
    strip,
)

EXTRACT_CUSTOMERS_SQL = "SELECT * FROM raw_customers"
EXTRACT_ORDERS_SQL = "SELECT * FROM raw_orders"
EXTRACT_EXCHANGE_RATES_SQL = "SELECT * FROM exchange_rates"

CLEAN_CONTACT_COLUMNS_SQL = f"coalesce({normalize_email()}, 'unknown@domain.com') AS email, {extract_digits()} AS phone"

DEDUPLICATE_CUSTOMERS_SQL = f"""
SELECT * FROM raw_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {day("signup_date")} DESC NULLS FIRST, row_seq DESC) = 1
"""

CLEAN_CUSTOMERS_SQL = (
    f"SELECT * REPLACE ({CLEAN_CONTACT_COLUMNS_SQL}) FROM ({DEDUPLICATE_CUSTOMERS_SQL})"
)

DEDUPLICATE_CUSTOMERS_DATED_FIRST_SQL = f"""
SELECT *, row_seq NOT IN (SELECT row_seq FROM ({DEDUPLICATE_CUSTOMERS_SQL})) AS differs_from_default
FROM raw_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {day("signup_date")} DESC NULLS LAST, row_seq DESC) = 1
"""

STANDARDIZE_CONTACTS_SQL = f"""
SELECT row_seq, customer_id, {extract_digits()} AS phone, coalesce(stated, 'missing@shop.invalid') AS email,
       stated IS NULL AS email_filled
FROM (SELECT *, {normalize_email()} AS stated FROM raw_customers)
"""

CUSTOMER_GOLDEN_RECORD_SQL = f"""
WITH ranked AS (
    SELECT customer_id, nullif({strip("full_name")}, '') AS name, {normalize_email()} AS address, {extract_digits()} AS number,
           {day("signup_date")} AS signup,
           row_number() OVER (PARTITION BY customer_id ORDER BY signup DESC NULLS LAST, row_seq DESC) AS place
    FROM raw_customers WHERE customer_id IS NOT NULL
)
SELECT customer_id,
       first(name ORDER BY place) FILTER (name IS NOT NULL) AS full_name,
       first(address ORDER BY place) FILTER (address IS NOT NULL) AS email,
       first(number ORDER BY place) FILTER (number IS NOT NULL) AS phone,
       min(signup) AS first_signup_date, count(*) AS num_records
FROM ranked GROUP BY customer_id
"""

CUSTOMER_VERSION_HISTORY_SQL = f"""
WITH daily AS (
    SELECT customer_id, full_name, {CLEAN_CONTACT_COLUMNS_SQL}, {day("signup_date")} AS valid_from
    FROM raw_customers WHERE customer_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY row_seq DESC) = 1
), starts AS (
    SELECT * FROM daily
    QUALIFY [full_name, email, phone]
        IS DISTINCT FROM lag([full_name, email, phone]) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, (row_number() OVER dates)::INT AS version, full_name, email, phone, valid_from,
       lead(valid_from) OVER dates AS valid_to
FROM starts WINDOW dates AS (PARTITION BY customer_id ORDER BY valid_from)
"""


def converted(orders: str, rates: str = "exchange_rates") -> str:
    """Build a query that joins ``orders`` to ``rates`` and adds ``usd_amount``, ``rate_used`` and ``outcome``."""
    return f"""
SELECT * EXCLUDE (rate, outcome),
       CASE WHEN outcome = 'converted' AND NOT isnan(total_amount) THEN {convert_amount("total_amount", "rate")}
            ELSE total_amount END AS usd_amount,
       CASE WHEN outcome = 'converted' THEN rate END AS rate_used, outcome
FROM (
    SELECT o.*, r.rate_to_usd AS rate,
           CASE WHEN {code("o.currency")} IS NULL THEN 'no_currency' WHEN {code("o.currency")} = 'USD' THEN 'usd'
                WHEN r.rate_to_usd IS NULL OR isnan(r.rate_to_usd) THEN 'no_rate' ELSE 'converted' END AS outcome
    FROM {orders} o LEFT JOIN {rates} r ON {code("o.currency")} = {code("r.currency")} AND o.order_date = r.rate_date
)
"""


def build_clean_orders_sql(orders: str, rates: str = "exchange_rates") -> str:
    """Build a query for the cleaned order facts from the given ``orders`` and ``rates`` relations."""
    return f"SELECT * EXCLUDE (rate_used, outcome) FROM ({converted(orders, rates)}) WHERE {is_positive()}"


FILTER_INVALID_ORDERS_SQL = f"SELECT * FROM raw_orders WHERE {is_positive()}"
CONVERT_ORDERS_TO_USD_SQL = converted("raw_orders")
CLEAN_ORDERS_SQL = build_clean_orders_sql("raw_orders")

# Valid orders and facts, with derived columns shared by many queries.
VALID_ORDERS_SQL = f"""
SELECT *, {code()} AS currency_code, {day("order_date")} AS order_day FROM ({FILTER_INVALID_ORDERS_SQL})
"""
FACTS_SQL = f"""
SELECT *, {code()} AS currency_code, {day("order_date")} AS order_day, {to_decimal("usd_amount")} AS usd
FROM ({CLEAN_ORDERS_SQL})
"""

# Expected star schema output, excluding the surrogate ``customer_key`` because its values are arbitrary.
ORDERS_WITH_CUSTOMER_VERSIONS_SQL = f"""
SELECT order_id, facts.customer_id, order_date, usd_amount,
       CASE WHEN version IS NULL THEN 'unknown' WHEN order_day IS NULL THEN 'undated'
            WHEN order_day < valid_from THEN 'early' ELSE 'in_period' END AS link_type,
       version, full_name, email, phone
FROM ({FACTS_SQL}) facts LEFT JOIN ({CUSTOMER_VERSION_HISTORY_SQL}) history
    ON facts.customer_id = history.customer_id
    AND coalesce(order_day, DATE '9999-12-31') >= if(version = 1, DATE '0001-01-01', valid_from)
    AND coalesce(order_day, DATE '9999-12-31') < coalesce(valid_to, DATE 'infinity')
"""

QUARANTINE_INVALID_ORDERS_SQL = f"""
SELECT *, CASE WHEN total_amount < 0 THEN 'negative_amount' WHEN total_amount = 0 THEN 'zero_amount'
               ELSE 'missing_amount' END AS reason
FROM raw_orders WHERE NOT {is_positive()}
"""

ETL_FULL_REFRESH_SQL = f"""
SELECT 'dim_customers' AS target, * FROM ({CLEAN_CUSTOMERS_SQL})
UNION ALL BY NAME
SELECT 'fct_orders' AS target, * FROM ({CLEAN_ORDERS_SQL})
"""

ETL_CSV_FALLBACK_SQL = f"""
SELECT if(target = 'dim_customers', 'clean_customers', 'clean_orders') AS output,
       * EXCLUDE (target) REPLACE (
           nullif(full_name, '') AS full_name, nullif(signup_date, '') AS signup_date,
           nullif(order_date, '') AS order_date, nullif(currency, '') AS currency,
           nullif(status, '') AS status, nullif(note, '') AS note)
FROM ({ETL_FULL_REFRESH_SQL})
"""

ETL_RUN_COUNTS_SQL = f"""
WITH sizes AS (
    SELECT (SELECT count(*) FROM raw_customers) AS customers, (SELECT count(*) FROM raw_orders) AS orders,
           (SELECT count(*) FROM exchange_rates) AS rates,
           (SELECT count(*) FROM ({CLEAN_CUSTOMERS_SQL})) AS dimension,
           (SELECT count(*) FROM ({CLEAN_ORDERS_SQL})) AS facts
)
SELECT 'extract_customers' AS step, customers AS rows_in, customers AS rows_out FROM sizes
UNION ALL SELECT 'extract_orders', orders, orders FROM sizes
UNION ALL SELECT 'extract_exchange_rates', rates, rates FROM sizes
UNION ALL SELECT 'clean_customers', customers, dimension FROM sizes
UNION ALL SELECT 'clean_orders', orders, facts FROM sizes
UNION ALL SELECT 'load_dim_customers', dimension, dimension FROM sizes
UNION ALL SELECT 'load_fct_orders', facts, facts FROM sizes
"""

INGEST_ORDER_EXPORTS_SQL = r"""
WITH fields AS (
    SELECT *, [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
               FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS field
    FROM order_export_lines WHERE line NOT IN ('', 'order_id,customer_id,order_date,total_amount,currency,status')
), judged AS (
    SELECT *,
           CASE WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){6}') THEN 'bad_shape'
                WHEN NOT regexp_full_match(field[1], '\d{1,18}') OR NOT regexp_full_match(field[2], '\d{1,18}')
                    THEN 'bad_id'
                WHEN NOT regexp_full_match(field[4], '-?\d+(\.\d+)?') THEN 'bad_amount' END AS reject_reason,
           CASE WHEN reject_reason IS NULL THEN field END AS kept
    FROM fields
)
SELECT line_id, file_name, kept[1]::BIGINT AS order_id, kept[2]::BIGINT AS customer_id, kept[3] AS order_date,
       kept[4]::DOUBLE AS total_amount, kept[5] AS currency, kept[6] AS status, reject_reason
FROM judged
"""

_JSON_TEXT_FIELDS_SQL = ", ".join(
    f"CASE WHEN json_type(kept, '$.{name}') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN kept ->> '{name}' END AS {name}"
    for name in ("full_name", "email", "phone", "signup_date")
)

INGEST_CUSTOMER_EXPORTS_SQL = rf"""
WITH objects AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{{') THEN line::JSON END AS object
    FROM customer_export_lines WHERE line <> ''
), judged AS (
    SELECT *,
           CASE WHEN object IS NULL THEN 'bad_json'
                WHEN NOT regexp_full_match(object ->> 'customer_id', '\d{{1,18}}') THEN 'bad_id' END AS reject_reason,
           CASE WHEN reject_reason IS NULL THEN object END AS kept
    FROM objects
)
SELECT line_id, file_name, (kept ->> 'customer_id')::BIGINT AS customer_id, {_JSON_TEXT_FIELDS_SQL},
       CASE WHEN kept IS NOT NULL THEN coalesce(array_to_string(list_sort([
           name FOR name IN json_keys(kept) IF name NOT IN ('customer_id', 'full_name', 'email', 'phone', 'signup_date')
       ]), ','), '') END AS extra_fields,
       reject_reason
FROM judged
"""
