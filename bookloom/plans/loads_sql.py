"""DuckDB reference queries for the load jobs."""

from bookloom.plans.spreadsheets_sql import (
    POSITION_COLUMNS,
    extract_digits,
    normalize_whitespace,
)

STAGED_ROWS = "SELECT DISTINCT * EXCLUDE (received_at) FROM staging_bookings"

VALID_ROWS = f"""
SELECT * FROM ({STAGED_ROWS})
WHERE booking_id IS NOT NULL AND session_date IS NOT NULL AND total_price >= 0
  AND (full_name IS NOT NULL OR email IS NOT NULL OR phone IS NOT NULL)
"""

LATEST_FIRST_ORDER = "batch_id DESC, source_file DESC, sheet DESC, row_no DESC"

LATEST_VALID_ROWS = f"""
SELECT booking_id, {POSITION_COLUMNS}, full_name, email, phone, session_date, package_id, addons_text, total_price, status,
       count(*) OVER (PARTITION BY booking_id) - 1 AS n_superseded
FROM ({VALID_ROWS})
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY {LATEST_FIRST_ORDER}) = 1
"""

ROW_ERRORS = f"""
SELECT {POSITION_COLUMNS}, booking_id,
       [error FOR error IN [
           CASE WHEN booking_id IS NULL THEN 'no_id' END,
           CASE WHEN full_name IS NULL AND email IS NULL AND phone IS NULL THEN 'no_customer' END,
           CASE WHEN session_date IS NULL THEN 'bad_date' END,
           CASE WHEN total_price IS NULL OR total_price < 0 THEN 'bad_price' END
       ] IF error IS NOT NULL] AS errors,
       len(errors) = 0 AS is_valid
FROM ({STAGED_ROWS})
"""

PARSED_ADDONS = rf"""
WITH pieces AS (SELECT {POSITION_COLUMNS}, unnest(string_split(addons_text, ';')) AS typed FROM ({STAGED_ROWS})),
named AS (
    SELECT *, lower({normalize_whitespace("typed")}) AS piece,
           regexp_extract(piece, '^(.*) x(\d{{1,9}})$', ['name', 'times']) AS parts
    FROM pieces WHERE piece NOT IN ('', 'n/a', 'none')
)
SELECT {POSITION_COLUMNS}, if(parts.times = '', piece, parts.name) AS addon_id,
       sum(coalesce(try_cast(parts.times AS BIGINT), 1))::BIGINT AS quantity
FROM named GROUP BY ALL
"""

LATEST_ADDONS = f"""
SELECT booking_id, addon_id, quantity FROM ({PARSED_ADDONS}) JOIN ({LATEST_VALID_ROWS}) USING ({POSITION_COLUMNS})
"""

_MATCH_KEY = f"""
CASE WHEN {normalize_whitespace("email")} != '' THEN 'email' WHEN {extract_digits("phone")} IS NOT NULL THEN 'phone' ELSE 'name' END
    AS key_type,
CASE key_type WHEN 'email' THEN lower({normalize_whitespace("email")})
              WHEN 'phone' THEN {extract_digits("phone")}
              ELSE coalesce(lower({normalize_whitespace("full_name")}), '') END AS match_key
"""


def _resolve_customers_sql(existing_ids_sql: str) -> str:
    return f"""
    WITH known AS (
        SELECT key_type, match_key, min(customer_id) AS known_customer_id
        FROM (SELECT customer_id, {_MATCH_KEY} FROM customers) GROUP BY ALL
    )
    SELECT booking_id, key_type, match_key, known_customer_id,
           coalesce(known_customer_id,
                    (SELECT coalesce(max(customer_id), 0) FROM ({existing_ids_sql}))
                    + dense_rank() OVER (PARTITION BY known_customer_id IS NULL ORDER BY key_type, match_key)
           ) AS customer_id
    FROM (SELECT booking_id, {_MATCH_KEY} FROM ({LATEST_VALID_ROWS})) LEFT JOIN known USING (key_type, match_key)
    """


RESOLVED_CUSTOMERS = _resolve_customers_sql("SELECT customer_id FROM customers")

BOOKINGS_AFTER_LOAD = f"""
WITH winners AS ({LATEST_VALID_ROWS}),
resolved AS ({_resolve_customers_sql("SELECT customer_id FROM customers UNION ALL SELECT customer_id FROM bookings")})
SELECT booking_id, customer_id, known_customer_id, package_id, session_date, total_price, status,
       if(booking_id IN (SELECT booking_id FROM bookings), 'updated', 'inserted') AS action
FROM winners JOIN resolved USING (booking_id)
UNION ALL
SELECT booking_id, customer_id, customer_id, package_id, session_date, total_price, status, 'kept'
FROM bookings ANTI JOIN winners USING (booking_id)
"""

BATCH_LOG = f"""
WITH batches AS (SELECT DISTINCT batch_id AS upto FROM staging_bookings),
versions AS (
    SELECT booking_id, total_price, {POSITION_COLUMNS} FROM ({VALID_ROWS})
    UNION ALL SELECT booking_id, total_price, NULL, NULL, NULL, NULL FROM bookings
), states AS (
    SELECT upto, booking_id, first(total_price ORDER BY {LATEST_FIRST_ORDER}) AS total_price,
           count(*) FILTER (batch_id = upto) > 0 AS sent,
           count(*) FILTER (batch_id IS DISTINCT FROM upto) > 0 AS existed
    FROM batches JOIN versions ON batch_id IS NULL OR batch_id <= upto GROUP BY upto, booking_id
)
SELECT upto AS batch_id, count(*) FILTER (sent AND NOT existed) AS n_inserted,
       count(*) FILTER (sent AND existed) AS n_updated, count(booking_id) AS n_bookings,
       coalesce(sum(total_price), 0)::DECIMAL(28,2) AS revenue
FROM batches LEFT JOIN states USING (upto) GROUP BY upto
"""

CATALOG_ITEMS = """
SELECT 'package' AS item_type, package_id AS item_id, category, price FROM packages
UNION ALL SELECT 'addon', addon_id, NULL, price FROM addons
"""

EXTENDED_CATALOGS = f"""
WITH named AS (
    SELECT 'package' AS item_type, package_id AS item_id FROM ({LATEST_VALID_ROWS}) WHERE package_id IS NOT NULL
    UNION SELECT 'addon', addon_id FROM ({LATEST_ADDONS})
)
SELECT *, false AS is_new FROM ({CATALOG_ITEMS})
UNION ALL SELECT *, NULL, NULL, true FROM named ANTI JOIN ({CATALOG_ITEMS}) USING (item_type, item_id)
"""

ADDONS_AFTER_LOAD = f"""
SELECT booking_id, addon_id, sum(quantity)::BIGINT AS quantity, sum(amount)::DECIMAL(28,2) AS amount,
       'stored' AS origin
FROM booking_addons ANTI JOIN ({LATEST_VALID_ROWS}) USING (booking_id) GROUP BY booking_id, addon_id
UNION ALL SELECT *, NULL, 'incoming' FROM ({LATEST_ADDONS})
"""

BOOKING_VERSIONS = f"""
WITH entries AS (
    SELECT booking_id, package_id, session_date, total_price, status, {POSITION_COLUMNS} FROM ({VALID_ROWS})
    UNION ALL
    SELECT booking_id, package_id, session_date, total_price, status, NULL, NULL, NULL, NULL
    FROM bookings SEMI JOIN ({VALID_ROWS}) USING (booking_id)
), lined_up AS (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY batch_id NULLS FIRST, source_file, sheet, row_no) AS n
    FROM entries
), changes AS (
    SELECT * FROM lined_up e WHERE NOT EXISTS (
        SELECT 1 FROM lined_up p
        WHERE p.booking_id = e.booking_id AND p.n = e.n - 1
          AND p.session_date = e.session_date AND p.total_price = e.total_price
          AND p.package_id IS NOT DISTINCT FROM e.package_id AND p.status IS NOT DISTINCT FROM e.status
    )
)
SELECT booking_id, row_number() OVER w AS version, package_id, session_date, total_price, status,
       batch_id AS from_batch, lead(batch_id) OVER w AS to_batch, lead(n) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY booking_id ORDER BY n)
"""

# DuckDB computes Levenshtein distance on bytes, so each pair is first mapped to single-byte characters.
SPELLING_SUGGESTIONS = f"""
WITH catalog AS ({CATALOG_ITEMS}),
names AS (
    SELECT 'package' AS item_type, package_id AS item_id FROM ({STAGED_ROWS}) WHERE package_id IS NOT NULL
    UNION ALL SELECT 'addon', addon_id FROM ({PARSED_ADDONS})
), unknown AS (
    SELECT item_type, item_id AS typed_name, count(*) AS n_rows
    FROM names ANTI JOIN catalog USING (item_type, item_id) GROUP BY ALL
), distances AS (
    SELECT item_type, typed_name, item_id,
           array_to_string(list_sort(list_distinct(regexp_extract_all(typed_name || item_id, '(?s).'))), '') AS letters,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes,
           levenshtein(translate(typed_name, letters, bytes), translate(item_id, letters, bytes)) AS distance
    FROM unknown JOIN catalog USING (item_type)
), closest AS (
    SELECT item_type, typed_name, first(item_id ORDER BY distance, item_id) AS suggestion, min(distance) AS distance
    FROM distances WHERE distance <= 2 GROUP BY item_type, typed_name
)
SELECT * FROM unknown LEFT JOIN closest USING (item_type, typed_name)
"""
