"""DuckDB reference queries for the customer jobs with exact results, using their default options."""

from bookloom.plans.spreadsheets_sql import (
    clean_text,
    extract_digits,
    strip_whitespace,
    to_title_case,
)

CUSTOMER_OVERVIEW = """
SELECT customer_id, full_name, segment, count(booking_id) AS n_bookings,
       coalesce(sum(total_price), 0)::DECIMAL(28,2) AS spend,
       min(session_date) AS first_date, max(session_date) AS last_date
FROM customers LEFT JOIN bookings USING (customer_id) GROUP BY ALL
"""

SEARCH_PAGE = f"""
SELECT row_number() OVER (ORDER BY spend DESC, customer_id) AS position, customer_id, full_name, n_bookings, spend,
       count(*) OVER () AS n_matches
FROM ({CUSTOMER_OVERVIEW}) WHERE contains(lower(full_name), 'an') QUALIFY position BETWEEN 21 AND 40
"""

LATEST_PACKAGES = """
SELECT customer_id, package_id, session_date, booking_id
FROM customers LEFT JOIN (SELECT * FROM bookings WHERE package_id IS NOT NULL) USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY session_date DESC, booking_id DESC) = 1
"""

BOOKING_HISTORY = """
SELECT booking_id, customer_id, session_date, row_number() OVER w AS seq_no,
       session_date - lag(session_date) OVER w AS gap_days,
       (sum(total_price) OVER w)::DECIMAL(28,2) AS running_spend
FROM bookings WINDOW w AS (PARTITION BY customer_id ORDER BY session_date, booking_id)
"""

PACKAGE_TRANSITIONS = """
WITH steps AS (
    SELECT customer_id, lag(package_id) OVER w AS from_package, package_id AS to_package,
           session_date - lag(session_date) OVER w AS gap
    FROM bookings WHERE package_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY session_date, booking_id)
)
SELECT from_package, to_package, count(*) AS n_transitions, count(DISTINCT customer_id) AS n_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_package) AS share, avg(gap) AS mean_gap_days
FROM steps WHERE from_package IS NOT NULL GROUP BY from_package, to_package
"""

NORMALIZED_CONTACTS = f"""
WITH normalized AS (
    SELECT customer_id, {to_title_case(clean_text("full_name"))} AS full_name, lower({clean_text("email")}) AS email,
           {extract_digits("phone")} AS phone
    FROM customers
)
SELECT n.*, n.full_name IS DISTINCT FROM c.full_name OR n.email IS DISTINCT FROM c.email
            OR n.phone IS DISTINCT FROM c.phone AS changed
FROM normalized n JOIN customers c USING (customer_id)
"""

ACCOUNT_GROUPS = f"""
WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email' AS kind, nullif(lower({strip_whitespace("email")}), '') AS value FROM customers
    UNION ALL SELECT customer_id, 'phone', {extract_digits("phone")} FROM customers
), links AS (
    SELECT a.customer_id AS here, b.customer_id AS there FROM contacts a JOIN contacts b USING (kind, value)
), reached AS (
    SELECT customer_id, customer_id AS other FROM customers
    UNION SELECT customer_id, there FROM reached JOIN links ON here = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
"""

MERGED_ACCOUNTS = """
WITH RECURSIVE standing AS (
    FROM account_reviews
    WHERE customer_id != other_id AND customer_id IN (SELECT customer_id FROM customers)
      AND other_id IN (SELECT customer_id FROM customers)
    QUALIFY row_number() OVER (PARTITION BY least(customer_id, other_id), greatest(customer_id, other_id)
                               ORDER BY reviewed_at DESC, review_id DESC) = 1
), links AS (
    SELECT unnest([customer_id, other_id]) AS here, unnest([other_id, customer_id]) AS there
    FROM standing WHERE decision = 'merge'
), ids AS (
    SELECT customer_id FROM customers UNION SELECT customer_id FROM bookings
), reached AS (
    SELECT customer_id, customer_id AS other FROM ids
    UNION SELECT customer_id, there FROM reached JOIN links ON here = other
), kept AS (
    SELECT customer_id, min(other) AS kept_id FROM reached GROUP BY 1
), held AS (
    SELECT kept_id AS customer_id, count(*) AS n, sum(total_price) AS total
    FROM bookings JOIN kept USING (customer_id) GROUP BY 1
)
SELECT customer_id, kept_id, if(customer_id = kept_id, 0, coalesce(n_given, 0)) AS n_moved,
       customer_id = kept_id AND customer_id IN (SELECT customer_id FROM customers) AS is_listed,
       coalesce(n, 0) AS n_bookings, coalesce(total, 0)::DECIMAL(28, 2) AS spend
FROM kept LEFT JOIN held USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS n_given FROM bookings GROUP BY 1) USING (customer_id)
"""
