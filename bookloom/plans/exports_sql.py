"""DuckDB reference queries for the export and extract jobs."""

from bookloom.plans import renewals_sql, sales_sql

MERGED_BOOKINGS = """
SELECT booking_id, customer_id, package_id, session_date, total_price, status, full_name, segment, category,
       addon_id, sum(quantity)::BIGINT AS quantity, sum(amount)::DECIMAL(28,2) AS amount
FROM bookings
LEFT JOIN customers USING (customer_id) LEFT JOIN packages USING (package_id)
LEFT JOIN booking_addons USING (booking_id)
GROUP BY ALL
"""

MONTHLY_CONTROL_TOTALS = f"""
SELECT {sales_sql.MONTH} AS month, count(*) AS n_bookings, count(DISTINCT customer_id) AS n_customers,
       count(*) - count(package_id) AS n_without_package, sum(total_price)::DECIMAL(28,2) AS revenue,
       min(booking_id) AS min_booking_id, max(booking_id) AS max_booking_id,
       coalesce(sum(length(notes)), 0)::BIGINT AS note_chars
FROM bookings GROUP BY month
"""

_INTEGER = r"-?\d+"
_DECIMAL = r"-?\d+(?:\.\d\d?)?"
_DATE = r"\d{4}-\d\d-\d\d"

# Extract schema as (name, SQL type, regex pattern, required). A pattern of None accepts any text.
_FIELDS = [
    ("booking_id", "BIGINT", _INTEGER, True),
    ("customer_id", "BIGINT", _INTEGER, True),
    ("package_id", "VARCHAR", None, False),
    ("session_date", "DATE", _DATE, True),
    ("total_price", "DECIMAL(18,2)", _DECIMAL, True),
    ("status", "VARCHAR", None, False),
    ("full_name", "VARCHAR", None, False),
    ("segment", "VARCHAR", None, False),
    ("category", "VARCHAR", None, False),
    ("addon_id", "VARCHAR", None, False),
    ("quantity", "BIGINT", _INTEGER, False),
    ("amount", "DECIMAL(18,2)", _DECIMAL, False),
]
_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(_FIELDS))
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(if(f.{name} LIKE '"%', replace(f.{name}[2:-2], '""', '"'), f.{name}), '') AS {name}"""
    for name, *_ in _FIELDS
)
_FIELDS_VALID = " AND ".join(
    f"coalesce(regexp_full_match({name}, '{pattern}') AND ({name} IS NULL OR try_cast({name} AS {sql_type}) IS NOT NULL), "
    f"{not required})"
    for name, sql_type, pattern, required in _FIELDS
    if pattern
)

PARSED_LINES = f"""
WITH split AS (
    SELECT *, regexp_extract(line_text, '^{_LINE_PATTERN}$', {[name for name, *_ in _FIELDS]}) AS f
    FROM extract_lines WHERE line_text != '' AND NOT starts_with(line_text, 'booking_id,')
), judged AS (SELECT *, {_FIELDS_VALID} AS good FROM (SELECT source_file, line_no, line_text, {_UNQUOTED_FIELDS} FROM split))
SELECT source_file, line_no,
       {", ".join(f"CASE WHEN good THEN try_cast({name} AS {sql_type}) END AS {name}" for name, sql_type, *_ in _FIELDS)},
       CASE WHEN NOT good THEN line_text END AS bad_line
FROM judged
"""

_EXTRACT_CTES = f"""
lines AS (SELECT * FROM ({PARSED_LINES}) WHERE bad_line IS NULL),
sessions AS (
    SELECT booking_id, customer_id, package_id, session_date, total_price FROM lines
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY source_file DESC, line_no DESC) = 1
), sales AS (
    SELECT booking_id, addon_id, coalesce(quantity, 0) AS quantity FROM lines WHERE addon_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY booking_id, addon_id ORDER BY source_file DESC, line_no DESC) = 1
)
"""

POPULARITY_ARTIFACTS = f"""
WITH {_EXTRACT_CTES}
SELECT artifact, month, customer_id, package_id, addon_id, n_bookings, share, quantity, attach_rate,
       n_packages, addon_quantity, spend
FROM (
    SELECT 'month_package_popularity' AS artifact, * FROM ({sales_sql.package_popularity("sessions")})
    UNION ALL BY NAME
    SELECT 'month_addon_popularity' AS artifact, * FROM ({sales_sql.addon_popularity("sessions", "sales")})
    UNION ALL BY NAME
    SELECT 'month_package_addon_cooccurrence' AS artifact, * FROM ({sales_sql.cooccurrence("sessions", "sales")})
    UNION ALL BY NAME
    SELECT 'user_monthly_summary' AS artifact, * FROM ({sales_sql.user_summary("sessions", "sales")})
)
"""

EXTRACT_RATINGS = f"""
WITH {_EXTRACT_CTES}, items AS (
    SELECT customer_id AS user_id, 'package' AS item_type, package_id AS item_id FROM sessions
    UNION ALL SELECT customer_id, 'addon', addon_id FROM sessions JOIN sales USING (booking_id)
)
SELECT *, least(count(*), 5)::DOUBLE AS rating FROM items WHERE item_id IS NOT NULL GROUP BY ALL
"""

RENEWAL_TABLE = f"""
WITH {_EXTRACT_CTES}
SELECT f.* REPLACE (coalesce(mean_gap_days, tenure_days) AS mean_gap_days,
                    coalesce(last_package, 'unknown') AS last_package),
       n_bookings = 1 AS single_booking, label
FROM ({renewals_sql.features("sessions", "sales")}) f JOIN ({renewals_sql.labels("sessions")}) USING (customer_id)
"""
