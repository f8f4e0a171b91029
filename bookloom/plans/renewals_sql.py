"""DuckDB reference queries for the renewal jobs with exact results, using their default dates."""

CUTOFF = "DATE '2025-07-01'"


def features(bookings_table: str, sales_table: str, cutoff: str = CUTOFF) -> str:
    return f"""
    SELECT customer_id, count(*) AS n_bookings,
           {cutoff} - max(session_date) AS recency_days, {cutoff} - min(session_date) AS tenure_days,
           sum(total_price)::DOUBLE AS total_spend, sum(total_price)::DOUBLE / count(*) AS avg_spend,
           avg(gap) AS mean_gap_days, count(DISTINCT package_id) AS n_packages,
           avg((booking_id IN (SELECT booking_id FROM {sales_table}))::INTEGER) AS addon_rate,
           last(package_id ORDER BY session_date, booking_id) FILTER (package_id IS NOT NULL) AS last_package
    FROM (SELECT *, session_date - lag(session_date) OVER (PARTITION BY customer_id ORDER BY session_date) AS gap
          FROM {bookings_table} WHERE session_date < {cutoff})
    GROUP BY customer_id
    """


def labels(bookings_table: str) -> str:
    return f"""
    SELECT customer_id, (renewal_date IS NOT NULL)::BIGINT AS label, renewal_date
    FROM (SELECT customer_id,
                 min(session_date) FILTER (session_date BETWEEN {CUTOFF} AND DATE '2025-12-27') AS renewal_date
          FROM {bookings_table} GROUP BY customer_id HAVING min(session_date) < {CUTOFF})
    """


FEATURES = features("bookings", "booking_addons")
LABELS = labels("bookings")
LABELLED = f"SELECT * FROM ({FEATURES}) JOIN ({LABELS}) USING (customer_id)"

THRESHOLD_METRICS = f"""
WITH judged AS (
    SELECT threshold_pct, label, 100 * n_bookings >= threshold_pct * (n_bookings + 8) AS predicted
    FROM range(10, 100, 10) t(threshold_pct) LEFT JOIN ({LABELLED}) ON true
)
SELECT threshold_pct,
       count(*) FILTER (predicted AND label = 1) AS tp, count(*) FILTER (predicted AND label = 0) AS fp,
       count(*) FILTER (NOT predicted AND label = 1) AS fn, count(*) FILTER (NOT predicted AND label = 0) AS tn,
       (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy, tp / nullif(tp + fp, 0) AS "precision",
       tp / nullif(tp + fn, 0) AS recall, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM judged GROUP BY threshold_pct
"""

# Derive the AUC from the Mann-Whitney U statistic, using the mid-ranks of the positive examples.
BASELINE_AUC = f"""
WITH scores AS (
    SELECT label, unnest(['frequency', 'recency', 'spend']) AS scorer,
           unnest([n_bookings, -recency_days, total_spend]) AS score
    FROM ({LABELLED})
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY scorer ORDER BY score)
              + (count(*) OVER (PARTITION BY scorer, score) - 1) / 2 AS mid_rank
    FROM scores
)
SELECT scorer, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (VALUES ('frequency'), ('recency'), ('spend')) s(scorer) LEFT JOIN ranked USING (scorer) GROUP BY scorer
"""

MONTHLY_SNAPSHOTS = """
WITH seen AS (
    SELECT b.*, day::DATE AS cutoff, session_date < cutoff AND recorded_at < day AS known
    FROM bookings b
    JOIN generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH) c(day)
      ON session_date <= day::DATE + 179
)
SELECT cutoff, customer_id, count(*) FILTER (known) AS n_bookings,
       count(*) FILTER (known AND cutoff - session_date <= 90) AS n_last_90_days,
       cutoff - max(session_date) FILTER (known) AS recency_days,
       cutoff - min(session_date) FILTER (known) AS tenure_days,
       (sum(total_price) FILTER (known))::DECIMAL(28,2) AS total_spend,
       bool_or(session_date >= cutoff)::BIGINT AS label
FROM seen GROUP BY cutoff, customer_id HAVING bool_or(known)
"""

RATE_BY_SEGMENT = f"""
WITH later AS (
    SELECT customer_id, sum(total_price) AS revenue FROM bookings
    WHERE session_date BETWEEN {CUTOFF} AND DATE '2025-12-27' GROUP BY customer_id
)
SELECT coalesce(segment, 'unknown') AS segment, coalesce(category, 'unknown') AS category,
       count(*) AS n_customers, sum(label)::BIGINT AS n_renewed, n_renewed / n_customers AS renewal_rate,
       coalesce(sum(revenue), 0)::DECIMAL(28,2) AS renewal_revenue
FROM ({LABELLED})
LEFT JOIN later USING (customer_id) LEFT JOIN customers USING (customer_id)
LEFT JOIN packages ON package_id = last_package
GROUP BY 1, 2
"""

FEATURE_DRIFT = f"""
WITH inputs AS (
    SELECT *, false AS is_current FROM ({FEATURES})
    UNION ALL SELECT *, true FROM ({features("bookings", "booking_addons", "DATE '2026-01-01'")})
), amounts AS (
    UNPIVOT (SELECT * REPLACE (coalesce(mean_gap_days, tenure_days) AS mean_gap_days) FROM inputs)
    ON n_bookings, recency_days, tenure_days, total_spend, avg_spend, mean_gap_days, n_packages
    INTO NAME feature VALUE amount
), banded AS (
    SELECT is_current, feature, floor(log2(floor(greatest(amount, 0)) + 1))::VARCHAR AS band FROM amounts
    UNION ALL SELECT is_current, 'addon_rate', floor(addon_rate * 5)::VARCHAR FROM inputs
    UNION ALL SELECT is_current, 'last_package', coalesce(last_package, 'unknown') FROM inputs
    UNION ALL SELECT is_current, 'single_booking', (n_bookings = 1)::VARCHAR FROM inputs
), counts AS (
    SELECT feature, (count(*) FILTER (NOT is_current) + 0.5)::DOUBLE AS before,
           (count(*) FILTER (is_current) + 0.5)::DOUBLE AS after
    FROM banded GROUP BY feature, band
), shares AS (
    SELECT feature, before / sum(before) OVER w AS p, after / sum(after) OVER w AS q
    FROM counts WINDOW w AS (PARTITION BY feature)
)
SELECT feature, count(*) AS n_bands, sum((q - p) * ln(q / p)) AS psi,
       CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'shifting' ELSE 'drifted' END AS verdict
FROM shares GROUP BY feature
"""
