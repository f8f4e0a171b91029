"""DuckDB reference queries for the spreadsheet jobs."""

WHITESPACE_PATTERN = r"[\s\x0B\x{85}\p{Z}]"
POSITION_COLUMNS = "batch_id, source_file, sheet, row_no"

FIELD_NAMES = "booking_id full_name email phone session_date package_id addons_text total_price status".split()


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_whitespace(expr: str) -> str:
    return f"trim(regexp_replace({expr}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def clean_text(expr: str) -> str:
    return f"CASE WHEN lower({normalize_whitespace(expr)}) NOT IN ('', 'n/a', 'none') THEN {normalize_whitespace(expr)} END"


def to_title_case(expr: str) -> str:
    return f"array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split({expr}, ' ')], ' ')"


def extract_digits(expr: str) -> str:
    return f"nullif(regexp_replace({expr}, '[^0-9]', '', 'g'), '')"


SHEET_CELLS = f"""
SELECT {POSITION_COLUMNS}, generate_subscripts(cells, 1) AS col_no, unnest(cells, recursive := true)
FROM (SELECT DISTINCT {POSITION_COLUMNS}, cells FROM sheet_rows)
"""

_FIELD_AGGREGATES = ", ".join(
    f"first(cell_text ORDER BY priority, col_no) FILTER (field_name = '{field}') AS {field}"
    for field in FIELD_NAMES
)

MAPPED_ROWS = f"""
WITH matched AS (
    SELECT c.*, a.field_name, a.priority
    FROM ({SHEET_CELLS}) c
    JOIN column_aliases a ON lower({strip_whitespace("c.heading")}) = lower({strip_whitespace("a.heading")})
    WHERE cell_text IS NOT NULL
)
SELECT {POSITION_COLUMNS}, {_FIELD_AGGREGATES}
FROM (SELECT DISTINCT {POSITION_COLUMNS} FROM sheet_rows) LEFT JOIN matched USING ({POSITION_COLUMNS})
GROUP BY {POSITION_COLUMNS}
"""

CLEANED_ROWS = f"""
SELECT {POSITION_COLUMNS}, {", ".join(f"{clean_text(field)} AS {field}" for field in FIELD_NAMES)} FROM ({MAPPED_ROWS})
"""

TYPED_ROWS = rf"""
SELECT {POSITION_COLUMNS},
       CASE WHEN regexp_full_match(booking_id, '[0-9]{{1,18}}') THEN booking_id::BIGINT END AS booking_id,
       {to_title_case("full_name")} AS full_name,
       lower(email) AS email,
       {extract_digits("phone")} AS phone,
       CASE WHEN regexp_full_match(session_date, '\d{{4}}-\d\d-\d\d') THEN try_cast(session_date AS DATE)
            WHEN regexp_full_match(session_date, '\d\d?/\d\d?/\d{{4}}')
                THEN try_strptime(session_date, '%m/%d/%Y')::DATE
            WHEN regexp_full_match(session_date, '\d{{5}}') THEN DATE '1899-12-30' + session_date::INTEGER
       END AS session_date,
       lower(package_id) AS package_id,
       addons_text,
       CASE WHEN regexp_full_match(price, '-?\d+(\.\d+)?') THEN try_cast(price AS DECIMAL(18,2)) END AS total_price,
       status
FROM (SELECT *, regexp_replace(total_price, '[ ,\p{{Sc}}]', '', 'g') AS price FROM ({CLEANED_ROWS}))
"""

STAGED_BATCH_COUNTS = f"""
SELECT batch_id, count(DISTINCT source_file) AS n_files, count(*) AS n_rows,
       count(*) FILTER (booking_id IS NOT NULL AND session_date IS NOT NULL AND total_price >= 0
                        AND coalesce(full_name, email, phone) IS NOT NULL) AS n_valid,
       count(*) FILTER (booking_id IS NULL) AS n_no_id,
       count(*) FILTER (coalesce(full_name, email, phone) IS NULL) AS n_no_customer,
       count(*) FILTER (session_date IS NULL) AS n_bad_date,
       count(*) FILTER (total_price IS NULL OR total_price < 0) AS n_bad_price
FROM ({TYPED_ROWS})
GROUP BY batch_id
"""

HEADING_USAGE = f"""
WITH used AS (
    SELECT coalesce(lower({strip_whitespace("heading")}), '') AS typed,
           count(DISTINCT (batch_id, source_file, sheet)) AS n_sheets,
           count(*) AS n_cells, count(*) FILTER ({strip_whitespace("cell_text")} != '') AS n_filled,
           min(batch_id) AS first_batch, max(batch_id) AS last_batch
    FROM ({SHEET_CELLS}) GROUP BY 1
), accepted AS (
    SELECT lower({strip_whitespace("heading")}) AS typed, first(field_name ORDER BY priority, field_name) AS field_name
    FROM column_aliases GROUP BY 1
)
SELECT typed AS heading, field_name, n_sheets, n_cells, n_filled, first_batch, last_batch
FROM used LEFT JOIN accepted USING (typed)
"""

UNPARSEABLE_VALUES = f"""
WITH attempts AS (
    SELECT source_file, unnest(['booking_id', 'session_date', 'total_price']) AS field_name,
           unnest([c.booking_id, c.session_date, c.total_price]) AS typed_text,
           unnest([t.booking_id IS NULL, t.session_date IS NULL, t.total_price IS NULL]) AS failed
    FROM ({CLEANED_ROWS}) c JOIN ({TYPED_ROWS}) t USING ({POSITION_COLUMNS})
)
SELECT field_name, typed_text, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       min(source_file) AS first_file
FROM attempts WHERE failed AND typed_text IS NOT NULL
GROUP BY field_name, typed_text
"""
