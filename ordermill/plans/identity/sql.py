"""Reference DuckDB queries that the tests use to verify the identity jobs with their default options."""

from ordermill.functions.sql import extract_digits, to_decimal, strip
from ordermill.plans.reports.sql import CLV_REPORT_SQL

CUSTOMER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE accounts AS (SELECT * FROM raw_customers WHERE customer_id IS NOT NULL), contacts AS (
    SELECT * FROM (
        SELECT customer_id, lower({strip("email")}) AS contact FROM accounts WHERE contact LIKE '%@%'
        UNION SELECT customer_id, {extract_digits()} AS contact FROM accounts WHERE length(contact) >= 10
    ) QUALIFY count(*) OVER (PARTITION BY contact) <= 20
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM contacts a JOIN contacts b USING (contact)
), reachable AS (
    SELECT customer_id, customer_id AS reached FROM accounts
    UNION SELECT customer_id, other FROM reachable JOIN links ON reached = one
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT customer_id, min(reached) AS cluster_id FROM reachable GROUP BY customer_id)
"""

CLV_BY_IDENTITY_SQL = f"""
SELECT cluster_id, count(*) AS num_accounts, sum(total_orders_placed)::BIGINT AS total_orders_placed,
       sum({to_decimal("lifetime_value_usd")})::DOUBLE AS lifetime_value_usd, min(customer_cohort) AS first_cohort,
       first(customer_id ORDER BY lifetime_value_usd DESC, customer_id) AS main_customer_id
FROM ({CUSTOMER_IDENTITY_CLUSTERS_SQL}) JOIN ({CLV_REPORT_SQL}) USING (customer_id) GROUP BY cluster_id
"""
