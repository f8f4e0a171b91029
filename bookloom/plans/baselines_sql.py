"""What the exact recommenders return with their default options, stated plainly in DuckDB SQL.

These statements score every user against every item. That is the definition, which the jobs avoid computing.
"""


def _ratings_sql(condition: str) -> str:
    return f"""
    SELECT customer_id AS user_id, package_id AS item_id, least(count(*), 5)::DOUBLE AS rating
    FROM bookings WHERE package_id IS NOT NULL AND {condition} GROUP BY ALL
    """


ALL_RATINGS = _ratings_sql("true")
TRAIN_RATINGS = _ratings_sql("session_date < DATE '2025-01-01'")
TEST_RATINGS = _ratings_sql("session_date >= DATE '2025-01-01'")

_SPLIT_CTES = f"train AS MATERIALIZED ({TRAIN_RATINGS}), test AS ({TEST_RATINGS})"

_BASELINE_CTES = f"""
{_SPLIT_CTES}, centred AS (SELECT *, avg(rating) OVER () AS mu FROM train),
items AS (
    SELECT item_id, count(*) AS n, (sum(rating) - count(*) * min(mu)) / (10 + count(*)) AS item_bias
    FROM centred GROUP BY item_id
), users AS (
    SELECT user_id, min(mu) AS mu, count(*) AS n, sum(rating - mu - item_bias) / (15 + count(*)) AS user_bias
    FROM centred JOIN items USING (item_id) GROUP BY user_id
)
"""

DIAGNOSTICS = f"""
WITH {_SPLIT_CTES}
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items, count(*) AS n_ratings,
       n_ratings / nullif(n_users * n_items, 0) AS density, avg(rating) AS mean_rating,
       (SELECT count(*) FROM test) AS n_test_ratings,
       (SELECT count(DISTINCT user_id) FROM test ANTI JOIN train USING (user_id)) AS n_cold_users,
       (SELECT count(DISTINCT item_id) FROM test ANTI JOIN train USING (item_id)) AS n_cold_items,
       (SELECT count(*) FROM test JOIN train USING (user_id, item_id)) AS n_shared_pairs
FROM train
"""

BIAS_TERMS = f"""
WITH {_BASELINE_CTES}
SELECT 'global' AS kind, 'all' AS id, count(*) AS n_ratings, avg(rating) AS value FROM train HAVING count(*) > 0
UNION ALL SELECT 'item', item_id, n, item_bias FROM items
UNION ALL SELECT 'user', user_id::VARCHAR, n, user_bias FROM users
"""

_BIAS_ITERATION_CTES = "".join(f""", items_{n} AS MATERIALIZED (
        SELECT item_id, count(*) AS n_ratings, sum(residual - bias) / (10 + count(*)) AS bias
        FROM centred JOIN users_{n - 1} USING (user_id) GROUP BY item_id
    ), users_{n} AS MATERIALIZED (
        SELECT user_id, count(*) AS n_ratings, sum(residual - bias) / (15 + count(*)) AS bias
        FROM centred JOIN items_{n} USING (item_id) GROUP BY user_id
    )""" for n in range(1, 11))

REFINED_BIASES = f"""
WITH centred AS MATERIALIZED (SELECT *, rating - avg(rating) OVER () AS residual FROM ({ALL_RATINGS})),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM centred) {_BIAS_ITERATION_CTES}
SELECT 'item' AS kind, item_id AS id, n_ratings, bias FROM items_10
UNION ALL SELECT 'user', user_id::VARCHAR, n_ratings, bias FROM users_10
"""

SCORED_PAIRS = f"""
WITH {_BASELINE_CTES}
SELECT user_id, item_id, rating,
       (SELECT coalesce(avg(rating), 0) FROM train) + coalesce(user_bias, 0) + coalesce(item_bias, 0) AS score,
       user_bias IS NOT NULL AS known_user, item_bias IS NOT NULL AS known_item
FROM test LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
"""

_TOP_THREE = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS rank,
       item_id, score
FROM scored ANTI JOIN train USING (user_id, item_id) QUALIFY rank <= 3
"""

BASELINE_RECOMMENDATIONS = f"""
WITH {_BASELINE_CTES}, scored AS (SELECT user_id, item_id, mu + user_bias + item_bias AS score FROM users, items)
{_TOP_THREE}
"""

RECOMMENDATIONS_WITH_FALLBACK = f"""
WITH counts AS (
    SELECT package_id, count(*) AS overall, count(*) FILTER (session_date >= DATE '2024-12-01') AS in_month
    FROM bookings WHERE package_id IS NOT NULL AND session_date < DATE '2025-01-01' GROUP BY package_id
), offered AS (
    SELECT customer_id, item_id AS package_id, 'model' AS source, 1 AS tier, rank AS place
    FROM customers JOIN ({BASELINE_RECOMMENDATIONS}) ON user_id = customer_id
    UNION ALL SELECT customer_id, package_id, 'month', 2, -in_month FROM customers, counts WHERE in_month > 0
    UNION ALL SELECT customer_id, package_id, 'overall', 3, -overall FROM customers, counts
), once AS (
    SELECT * FROM offered QUALIFY row_number() OVER (PARTITION BY customer_id, package_id ORDER BY tier) = 1
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY tier, place, package_id) AS rank,
       package_id, source
FROM once QUALIFY rank <= 3
"""

BUNDLES = f"""
WITH lists AS (SELECT user_id, rank, item_id AS package_id FROM ({BASELINE_RECOMMENDATIONS})),
sold AS (
    SELECT DISTINCT booking_id, package_id, addon_id FROM bookings JOIN booking_addons USING (booking_id)
    WHERE strftime(session_date, '%Y-%m') = '2024-12'
), per_package AS (SELECT package_id, addon_id, count(*) AS n_bookings FROM sold GROUP BY ALL),
per_month AS (SELECT addon_id, count(*) AS n_bookings FROM sold GROUP BY ALL),
offered AS (
    SELECT lists.*, addon_id, n_bookings, 'package' AS source FROM lists JOIN per_package USING (package_id)
    UNION ALL SELECT *, 'month' FROM (FROM lists ANTI JOIN per_package USING (package_id)), per_month
)
SELECT user_id, rank, row_number() OVER (PARTITION BY user_id, rank ORDER BY n_bookings DESC, addon_id) AS addon_rank,
       package_id, addon_id, n_bookings, source
FROM offered QUALIFY addon_rank <= 2
"""

SIMILAR_PACKAGES = f"""
WITH rated AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM ({TRAIN_RATINGS})),
pairs AS (
    SELECT a.item_id AS package_id, b.item_id AS similar_id, count(*) AS n_shared,
           count(*) / sqrt(min(a.n) * min(b.n)) AS similarity
    FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.item_id != b.item_id GROUP BY 1, 2
)
SELECT package_id,
       row_number() OVER (PARTITION BY package_id ORDER BY round(similarity, 9) DESC, similar_id) AS rank,
       similar_id, n_shared, similarity
FROM pairs QUALIFY rank <= 10
"""

ITEM_KNN_RECOMMENDATIONS = f"""
WITH {_SPLIT_CTES}, scored AS (
    SELECT user_id, similar_id AS item_id, sum(rating * similarity) AS score
    FROM train JOIN ({SIMILAR_PACKAGES}) ON package_id = train.item_id GROUP BY 1, 2
)
{_TOP_THREE}
"""

UNSEEN_TEST_PAIRS = f"SELECT user_id, item_id FROM ({TEST_RATINGS}) ANTI JOIN ({TRAIN_RATINGS}) USING (user_id, item_id)"

POPULARITY_RECOMMENDATIONS = f"""
WITH {_SPLIT_CTES}, scored AS (
    FROM (SELECT DISTINCT user_id FROM ({UNSEEN_TEST_PAIRS})), (SELECT item_id, count(*) AS score FROM train GROUP BY 1)
)
{_TOP_THREE}
"""


def ranking_metrics(lists: str, relevant: str = UNSEEN_TEST_PAIRS) -> str:
    return f"""
    SELECT user_id, count(*) AS n_relevant, count(rank) AS n_hits, (n_hits > 0)::BIGINT AS hit,
           n_hits / 3 AS "precision", n_hits / n_relevant AS recall,
           coalesce(sum(1 / log2(rank + 1)), 0)
               / [1, 1 + 1 / log2(3), 1.5 + 1 / log2(3)][least(3, count(*))] AS ndcg
    FROM ({relevant}) LEFT JOIN ({lists}) USING (user_id, item_id) GROUP BY user_id
    """


def _metrics_summary_sql(name: str, lists: str) -> str:
    return f"""
    SELECT * FROM (
        WITH served AS MATERIALIZED (FROM ({lists}) SEMI JOIN ({UNSEEN_TEST_PAIRS}) USING (user_id))
        SELECT '{name}' AS recommender, count(*) AS n_users, (SELECT count(DISTINCT user_id) FROM served) AS n_served,
               avg(hit) AS hit_rate, avg("precision") AS "precision", avg(recall) AS recall, avg(ndcg) AS ndcg,
               (SELECT avg((package_id IN (SELECT item_id FROM served))::INTEGER) FROM packages) AS coverage
        FROM ({ranking_metrics("FROM served")})
    )
    """


POPULARITY_METRICS = ranking_metrics(POPULARITY_RECOMMENDATIONS)

RECOMMENDER_COMPARISON = " UNION ALL ".join(
    [
        _metrics_summary_sql("popularity", POPULARITY_RECOMMENDATIONS),
        _metrics_summary_sql("biases", BASELINE_RECOMMENDATIONS),
        _metrics_summary_sql("neighbours", ITEM_KNN_RECOMMENDATIONS),
    ]
)
