"""DuckDB reference queries for the reports and audits with exact results."""

from bookloom.plans.spreadsheets_sql import strip_whitespace

PACKAGE_OVERVIEW = """
SELECT package_id, category, price, count(booking_id) AS n_bookings, count(DISTINCT customer_id) AS n_customers,
       coalesce(sum(total_price), 0)::DECIMAL(28,2) AS revenue
FROM packages LEFT JOIN bookings USING (package_id) GROUP BY ALL
"""

ADDON_OVERVIEW = """
SELECT addon_id, price, count(DISTINCT booking_id) AS n_bookings, count(DISTINCT customer_id) AS n_customers,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(coalesce(amount, quantity * price)), 0)::DECIMAL(28,2) AS revenue,
       count(DISTINCT booking_id) / (SELECT nullif(count(*), 0) FROM bookings) AS attach_rate
FROM addons LEFT JOIN (booking_addons JOIN bookings USING (booking_id)) USING (addon_id) GROUP BY addon_id, price
"""

_KPI_AGGREGATES = """
count(*) AS n_bookings, count(DISTINCT customer_id) AS n_customers,
coalesce(sum(total_price), 0)::DECIMAL(28,2) AS revenue, sum(total_price)::DOUBLE / count(*) AS mean_value
"""

KPIS = f"""
SELECT 'month' AS level, strftime(session_date, '%Y-%m') AS period, {_KPI_AGGREGATES} FROM bookings GROUP BY 2
UNION ALL SELECT 'year', strftime(session_date, '%Y'), {_KPI_AGGREGATES} FROM bookings GROUP BY 2
UNION ALL SELECT 'all', 'all', {_KPI_AGGREGATES} FROM bookings
"""

DAILY_TRENDS = """
WITH calendar AS (
    SELECT min(session_date) AS first_day,
           unnest(generate_series(min(session_date), max(session_date), INTERVAL 1 DAY))::DATE AS day
    FROM bookings
)
SELECT day, count(*) FILTER (session_date = day) AS n_bookings,
       coalesce(sum(total_price) FILTER (session_date = day), 0)::DECIMAL(28,2) AS revenue,
       coalesce(sum(total_price) FILTER (session_date >= day - 6), 0)::DECIMAL(28,2) AS revenue_7d,
       count(DISTINCT customer_id) AS customers_30d,
       CASE WHEN day - 364 >= first_day
            THEN (SELECT coalesce(sum(total_price), 0) FROM bookings WHERE session_date = day - 364)
       END::DECIMAL(28,2) AS revenue_last_year
FROM calendar LEFT JOIN bookings ON session_date BETWEEN day - 29 AND day
GROUP BY day, first_day
"""

COHORT_RETENTION = """
WITH starts AS (SELECT customer_id, date_trunc('month', min(session_date)) AS start FROM bookings GROUP BY 1),
grid AS (
    SELECT start, count(*) AS cohort_size,
           unnest(generate_series(0, date_diff('month', start, (SELECT max(session_date) FROM bookings))))
               AS months_since
    FROM starts GROUP BY start
), activity AS (
    SELECT start, date_diff('month', start, session_date) AS months_since,
           count(DISTINCT customer_id) AS n, sum(total_price) AS spent
    FROM bookings JOIN starts USING (customer_id) GROUP BY ALL
)
SELECT strftime(start, '%Y-%m') AS cohort, months_since, cohort_size, coalesce(n, 0) AS n_active,
       n_active / cohort_size AS retention, coalesce(spent, 0)::DECIMAL(28,2) AS revenue,
       (sum(spent) OVER (PARTITION BY start ORDER BY months_since))::DECIMAL(28,2) AS cumulative_revenue
FROM grid LEFT JOIN activity USING (start, months_since)
"""

TIME_TO_REBOOK = """
WITH visits AS (SELECT customer_id, list_sort(list(DISTINCT session_date)) AS dates FROM bookings GROUP BY 1),
durations AS (
    SELECT coalesce(segment, 'unknown') AS segment, len(dates) > 1 AS rebooked,
           coalesce(dates[2], (SELECT max(session_date) FROM bookings)) - dates[1] AS days
    FROM visits LEFT JOIN customers USING (customer_id)
), steps AS (
    SELECT segment, days,
           (SELECT count(*) FROM durations o WHERE o.segment = d.segment AND o.days >= d.days) AS n_at_risk,
           count(*) AS n_rebooked
    FROM durations d WHERE rebooked GROUP BY segment, days
)
SELECT *, product(1 - n_rebooked / n_at_risk) OVER (PARTITION BY segment ORDER BY days) AS survival FROM steps
"""

INTEGRITY_RULES = """
WITH rules AS (
    SELECT unnest(['unknown_customer', 'unknown_package', 'negative_price']) AS rule, count(*) AS n_rows,
           unnest([count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM customers)),
                   count(package_id) FILTER (package_id NOT IN (SELECT package_id FROM packages)),
                   count(*) FILTER (total_price < 0)]) AS n_failed
    FROM bookings
    UNION ALL
    SELECT unnest(['unknown_booking', 'unknown_addon', 'bad_quantity', 'repeated_addon']), count(*),
           unnest([count(*) FILTER (booking_id NOT IN (SELECT booking_id FROM bookings)),
                   count(*) FILTER (addon_id NOT IN (SELECT addon_id FROM addons)),
                   count(*) FILTER (quantity < 1),
                   count(*) - count(DISTINCT (booking_id, addon_id))])
    FROM booking_addons
)
SELECT *, n_failed = 0 AS passed FROM rules
"""

TOTAL_DIFFERENCES = """
WITH extras AS (
    SELECT booking_id, sum(coalesce(amount, quantity * price)) AS value,
           bool_or(amount IS NULL AND price IS NULL) AS unvalued
    FROM booking_addons LEFT JOIN addons USING (addon_id) GROUP BY booking_id
)
SELECT booking_id, total_price,
       CASE WHEN unvalued IS NOT TRUE THEN price + coalesce(value, 0) END::DECIMAL(28,2) AS expected_price,
       (total_price - expected_price)::DECIMAL(28,2) AS difference,
       CASE WHEN difference IS NULL THEN 'unpriced' WHEN difference > 0 THEN 'over' ELSE 'under' END AS verdict
FROM bookings LEFT JOIN packages USING (package_id) LEFT JOIN extras USING (booking_id)
WHERE expected_price IS DISTINCT FROM total_price
"""

PERIOD_SALES = f"""
WITH used AS (
    SELECT package_id, coalesce(category, 'unknown') AS category, customer_id, total_price,
           year(session_date) = 2025 AS is_now,
           coalesce(lower({strip_whitespace("status")}) IN ('cancelled', 'no show'), false) AS is_lost
    FROM bookings LEFT JOIN packages USING (package_id)
    WHERE year(session_date) IN (2024, 2025) AND strftime(session_date, '%m-%d') BETWEEN '03-15' AND '09-14'
)
SELECT CASE grouping(category, package_id) WHEN 0 THEN 'package' WHEN 1 THEN 'category' ELSE 'all' END AS level,
       category, package_id, count(*) FILTER (is_now AND NOT is_lost) AS n_sold,
       count(DISTINCT customer_id) FILTER (is_now AND NOT is_lost) AS n_customers,
       coalesce(sum(total_price) FILTER (is_now AND NOT is_lost), 0)::DECIMAL(28, 2) AS revenue,
       count(*) FILTER (is_now AND is_lost) AS n_lost,
       coalesce(sum(total_price) FILTER (is_now AND is_lost), 0)::DECIMAL(28, 2) AS lost_revenue,
       coalesce(sum(total_price) FILTER (NOT is_now AND NOT is_lost), 0)::DECIMAL(28, 2) AS revenue_before,
       (revenue - revenue_before)::DOUBLE / nullif(revenue_before, 0)::DOUBLE AS growth
FROM used GROUP BY ROLLUP (category, package_id)
"""
