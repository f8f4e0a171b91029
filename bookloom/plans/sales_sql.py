"""DuckDB reference queries for the sales jobs."""

from bookloom.plans.loads_sql import LATEST_VALID_ROWS

MONTH = "strftime(session_date, '%Y-%m')"


def package_popularity(bookings_table: str) -> str:
    return f"""
    SELECT *, n_bookings / sum(n_bookings) OVER (PARTITION BY month) AS share
    FROM (SELECT {MONTH} AS month, package_id, count(*) AS n_bookings
          FROM {bookings_table} WHERE package_id IS NOT NULL GROUP BY ALL)
    """


def addon_popularity(bookings_table: str, sales_table: str) -> str:
    return f"""
    SELECT {MONTH} AS month, addon_id, count(DISTINCT booking_id) AS n_bookings, sum(quantity)::BIGINT AS quantity
    FROM {bookings_table} JOIN {sales_table} USING (booking_id) GROUP BY ALL
    """


def cooccurrence(bookings_table: str, sales_table: str) -> str:
    return f"""
    SELECT t.*, t.n_bookings / p.n_bookings AS attach_rate
    FROM (SELECT {MONTH} AS month, package_id, addon_id, count(DISTINCT booking_id) AS n_bookings
          FROM {bookings_table} JOIN {sales_table} USING (booking_id) GROUP BY ALL) t
    JOIN ({package_popularity(bookings_table)}) p USING (month, package_id)
    """


def user_summary(bookings_table: str, sales_table: str) -> str:
    return f"""
    SELECT customer_id, {MONTH} AS month, count(*) AS n_bookings, count(DISTINCT package_id) AS n_packages,
           coalesce(sum(units), 0)::BIGINT AS addon_quantity, sum(total_price)::DECIMAL(28,2) AS spend
    FROM {bookings_table} LEFT JOIN (SELECT booking_id, sum(quantity) AS units FROM {sales_table} GROUP BY 1) USING (booking_id)
    GROUP BY ALL
    """


PACKAGE_POPULARITY = package_popularity("bookings")
ADDON_POPULARITY = addon_popularity("bookings", "booking_addons")
COOCCURRENCE = cooccurrence("bookings", "booking_addons")
USER_SUMMARY = user_summary("bookings", "booking_addons")

TOP_PACKAGES = f"""
SELECT month, row_number() OVER (PARTITION BY month ORDER BY n_bookings DESC, package_id) AS rank,
       package_id, n_bookings
FROM ({PACKAGE_POPULARITY}) QUALIFY rank <= 3
"""

TOP_ADDONS = f"""
SELECT month, package_id,
       row_number() OVER (PARTITION BY month, package_id ORDER BY n_bookings DESC, addon_id) AS rank,
       addon_id, n_bookings
FROM ({COOCCURRENCE}) QUALIFY rank <= 2
"""

SEASONALITY = """
WITH used AS (SELECT package_id, month(session_date) AS month_of_year FROM bookings WHERE package_id IS NOT NULL)
SELECT package_id, month_of_year, coalesce(n, 0) AS n_bookings, n_bookings / of_month AS share,
       share / (of_package / (SELECT count(*) FROM used)) AS season_index
FROM (SELECT package_id, count(*) AS of_package, unnest(range(1, 13)) AS month_of_year FROM used GROUP BY package_id)
LEFT JOIN (SELECT package_id, month_of_year, count(*) AS n FROM used GROUP BY ALL) USING (package_id, month_of_year)
LEFT JOIN (SELECT month_of_year, count(*) AS of_month FROM used GROUP BY ALL) USING (month_of_year)
"""

POPULARITY_BACKTEST = f"""
WITH lists AS (SELECT month, list(package_id) AS names FROM ({TOP_PACKAGES}) GROUP BY month)
SELECT own.month, avg(list_contains(own.names, package_id)::INTEGER) AS best_possible,
       avg(list_contains(recent.names, package_id)::INTEGER) AS last_month,
       avg(list_contains(seasonal.names, package_id)::INTEGER) AS last_year
FROM bookings JOIN lists own ON own.month = {MONTH}
LEFT JOIN lists recent ON recent.month = strftime(session_date - INTERVAL 1 MONTH, '%Y-%m')
LEFT JOIN lists seasonal ON seasonal.month = strftime(session_date - INTERVAL 1 YEAR, '%Y-%m')
WHERE package_id IS NOT NULL GROUP BY own.month
"""

FREQUENT_ADDON_SETS = """
WITH RECURSIVE items AS (SELECT DISTINCT booking_id, addon_id FROM booking_addons),
baskets AS (SELECT count(DISTINCT booking_id) AS n FROM items),
held AS (
    SELECT booking_id, [addon_id] AS addons FROM items
    UNION ALL
    SELECT held.booking_id, list_append(addons, addon_id)
    FROM held JOIN items ON items.booking_id = held.booking_id AND addon_id > addons[-1]
    QUALIFY count(*) OVER (PARTITION BY addons, addon_id) >= (SELECT greatest(5, n / 200) FROM baskets)
), sets AS (
    SELECT addons, len(addons) AS set_size, count(*) AS n_bookings, count(*) / (SELECT n FROM baskets) AS support
    FROM held GROUP BY addons
)
SELECT s.*, s.support / product(single.support) AS lift
FROM sets s JOIN sets single ON single.set_size = 1 AND list_contains(s.addons, single.addons[1])
WHERE s.set_size > 1 GROUP BY s.addons, s.set_size, s.n_bookings, s.support
"""

CURRENT_BOOKINGS = f"""
SELECT booking_id, package_id, session_date, total_price FROM ({LATEST_VALID_ROWS})
UNION ALL
SELECT booking_id, package_id, session_date, total_price FROM bookings ANTI JOIN ({LATEST_VALID_ROWS}) USING (booking_id)
"""

REFRESHED_POPULARITY = f"""
WITH touched AS (
    SELECT {MONTH} FROM ({LATEST_VALID_ROWS})
    UNION SELECT {MONTH} FROM bookings SEMI JOIN ({LATEST_VALID_ROWS}) USING (booking_id)
)
SELECT *, month IN (FROM touched) AS refreshed FROM ({package_popularity(f"({CURRENT_BOOKINGS})")})
"""
