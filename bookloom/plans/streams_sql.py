"""DuckDB reference queries for the expected output of the streaming jobs once all input has been processed."""

from bookloom.plans.loads_sql import LATEST_VALID_ROWS
from bookloom.plans.sales_sql import CURRENT_BOOKINGS, MONTH

LATEST_VERSIONS = f"""
SELECT booking_id, batch_id, source_file, sheet, row_no, package_id, session_date, total_price, status
FROM ({LATEST_VALID_ROWS})
"""

PACKAGE_SALES = f"""
SELECT {MONTH} AS month, package_id, count(*) AS n_bookings, sum(total_price)::DECIMAL(28,2) AS revenue
FROM ({CURRENT_BOOKINGS}) WHERE package_id IS NOT NULL GROUP BY ALL
"""

PAIRINGS = """
SELECT package_id, addon_id, count(*) AS n_sales, count(DISTINCT booking_id) AS n_bookings,
       sum(quantity)::BIGINT AS quantity, max(session_date) AS last_date
FROM booking_addons JOIN bookings USING (booking_id) WHERE package_id IS NOT NULL GROUP BY ALL
"""

ACTIVITY_PERIODS = """
WITH gaps AS (
    SELECT *, session_date - lag(session_date) OVER (PARTITION BY customer_id ORDER BY session_date) AS gap
    FROM bookings
), numbered AS (
    SELECT *, count(*) FILTER (gap >= 180) OVER (PARTITION BY customer_id ORDER BY session_date) AS spell FROM gaps
)
SELECT customer_id, min(session_date) AS first_date, max(session_date) AS last_date, count(*) AS n_bookings,
       sum(total_price)::DECIMAL(28,2) AS spend,
       (SELECT max(b.session_date) FROM bookings b) - max(session_date) >= 180 AS lapsed
FROM numbered GROUP BY customer_id, spell
"""
