"""Tests that compare approximate and heuristic results with exact ones. All customer data is synthetic."""

from itertools import permutations

import numpy as np
import pytest

from bookloom.plans import accounts, baselines, reports
from tests.support import (
    make_booking_row,
    connect_duckdb,
    collect_sorted_rows,
    write_tables,
)

parametrize_datasets = pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])


@parametrize_datasets
def test_approx_reach_is_close_to_exact_count(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts = connect_duckdb(data_dir).sql(
        """SELECT period, package_id, count(*), count(DISTINCT customer_id)
           FROM (SELECT *, unnest([strftime(session_date, '%Y-%m'), strftime(session_date, '%Y'), 'all']) AS period
                 FROM bookings WHERE package_id IS NOT NULL)
           GROUP BY period, ROLLUP (package_id)"""
    )
    actual = collect_sorted_rows(reports.approx_customer_reach(spark, data_dir))
    for approx_row, exact_row in zip(
        actual, collect_sorted_rows(exact_counts.to_arrow_table()), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert abs(approx_row[3] - exact_row[3]) <= max(2, 0.05 * exact_row[3])


@parametrize_datasets
def test_approx_quantiles_are_observed_prices_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    groups = connect_duckdb(data_dir).sql(
        """SELECT coalesce(category, 'unknown'), year(session_date), list(total_price)
           FROM bookings LEFT JOIN packages USING (package_id) GROUP BY ALL ORDER BY 1, 2"""
    )
    actual = collect_sorted_rows(reports.approx_price_quantiles(spark, data_dir))
    for (*group, n, p50, p90, p99), (*expected_group, prices) in zip(
        actual, groups.fetchall(), strict=True
    ):
        assert (group, n) == (expected_group, len(prices))
        for quantile, estimate in [(0.5, p50), (0.9, p90), (0.99, p99)]:
            assert estimate in prices
            assert (
                sum(price < estimate for price in prices) <= (quantile + 0.002) * n + 1
            )
            assert (
                sum(price <= estimate for price in prices) >= (quantile - 0.002) * n - 1
            )


def test_approx_similar_customers_are_usually_close_to_exact_nearest_neighbours(
    spark, sample_dir
):
    package_sets_sql = """SELECT customer_id, list(DISTINCT package_id) AS names FROM bookings WHERE package_id IS NOT NULL
                  GROUP BY 1 HAVING len(names) >= 5 ORDER BY 1"""
    package_sets = dict(connect_duckdb(sample_dir).sql(package_sets_sql).fetchall())
    index = {customer: i for i, customer in enumerate(package_sets)}
    package_ids = sorted(set().union(*package_sets.values()))
    membership = np.array(
        [
            [package in packages for package in package_ids]
            for packages in package_sets.values()
        ],
        dtype=float,
    )
    intersections = membership @ membership.T
    sizes = membership.sum(axis=1)
    jaccard = intersections / (sizes[:, None] + sizes - intersections)
    np.fill_diagonal(jaccard, -1)

    actual = collect_sorted_rows(baselines.approx_similar_customers(spark, sample_dir))

    assert [row[:2] for row in actual] == list(zip(package_sets, sizes))
    assert all(
        neighbour is None or jaccard[index[customer], index[neighbour]] == score > 0
        for customer, _, neighbour, score in actual
    )
    best_scores = jaccard.max(axis=1)
    actual_scores = np.array([row[3] or 0 for row in actual])
    assert np.mean((actual_scores < best_scores - 0.1)[best_scores >= 0.5]) < 0.05


def test_identical_package_sets_match_and_disjoint_set_has_no_neighbour(
    spark, tmp_path
):
    package_sets = dict.fromkeys(range(1, 200), "abcde") | {
        200: "abcdef",
        201: "vwxyz",
        202: "abcd",
    }
    pairs = [
        (customer, package)
        for customer, packages in package_sets.items()
        for package in [*packages, packages[0], None]
    ]
    data_dir = write_tables(
        tmp_path,
        bookings=[
            make_booking_row(n, *pair, "2025-01-01") for n, pair in enumerate(pairs)
        ],
    )
    exact_matches = [(1, 5, 199, 1.0)] + [
        (customer, 5, 1, 1.0) for customer in range(2, 200)
    ]
    assert collect_sorted_rows(baselines.approx_similar_customers(spark, data_dir)) == [
        *exact_matches,
        (200, 6, 1, 5 / 6),
        (201, 5, None, None),
    ]


def test_segments_are_compact_and_numbered_by_descending_spend(spark, sample_dir):
    actual = collect_sorted_rows(accounts.segment_customers(spark, sample_dir))
    rfm_sql = """SELECT customer_id, DATE '2026-01-01' - max(session_date), count(*), sum(total_price)
                   FROM bookings GROUP BY 1 ORDER BY 1"""
    assert [row[:4] for row in actual] == connect_duckdb(sample_dir).sql(
        rfm_sql
    ).fetchall()
    rfm = np.array([row[1:4] for row in actual], dtype=float)
    clusters = np.array([row[4] - 1 for row in actual])
    points = np.log1p(np.maximum(rfm, 0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == clusters) >= 0.95
    assert (
        squared_distances[np.arange(len(points)), clusters].sum()
        <= 0.4 * (points**2).sum()
    )
    mean_spend = [rfm[clusters == cluster, 2].mean() for cluster in range(5)]
    assert mean_spend == sorted(mean_spend, reverse=True)


@pytest.mark.parametrize(
    "prices, clusters", [(["7"] * 3, [1, 1, 1]), (["-7", "900", "0"], [2, 1, 2])]
)
def test_fewer_distinct_customers_than_segments(spark, tmp_path, prices, clusters):
    data_dir = write_tables(
        tmp_path,
        bookings=[
            make_booking_row(n, n, None, "2025-01-01", price)
            for n, price in enumerate(prices)
        ],
    )
    assert [
        row[4]
        for row in collect_sorted_rows(accounts.segment_customers(spark, data_dir))
    ] == clusters


def test_fuzzy_match_requires_similar_name_and_low_frequency_contact(spark, tmp_path):
    shared_phone = "999-000-0000"
    customers = [
        (1, "Amara Okonkwo", "amara@example.org", None, None),
        (2, " amara  OKNOKWO", " Amara@Example.org", "(999) 111", None),
        (3, "Amara Oknokwoo", None, "999111", None),
        (4, "Tobias Okonkwo", "amara@example.org", None, None),
        (5, "Amara Okonkwo", "stranger@example.org", None, None),
        (6, "Head Of Family", "home@example.org", None, None),
        (7, "Linnéa Svedberg", "home@example.org", None, None),
        (8, "Linnea Svedberg", "home@example.org", None, None),
        (9, "Al", None, "999222", None),
        (10, "Bo", None, "999222", None),
        (11, "", None, "999333", None),
        (12, "", None, "999333", None),
        *(
            (
                100 + n,
                "Sam Common" if n < 2 else f"Guest Number {n}",
                "",
                shared_phone,
                None,
            )
            for n in range(200)
        ),
    ]
    data_dir = write_tables(
        tmp_path,
        customers=customers,
        bookings=[make_booking_row(1, 3, None, "2025-01-01")],
    )
    merges_df = accounts.match_customers_fuzzy(spark, data_dir)
    assert collect_sorted_rows(merges_df.select("customer_id", "merge_into")) == [
        (1, 3),
        (2, 3),
        (8, 7),
    ]


def test_fuzzy_match_ignores_other_name_on_shared_contact_in_any_id_order(
    spark, tmp_path
):
    households = list(
        permutations(["Linnea Svedberg", "Lynnea Svedburg", "Tobias Okonkwo"])
    )
    customers = [
        (10 * n + i, name, f"home{n}@example.org", None, None)
        for n, names in enumerate(households)
        for i, name in enumerate(names)
    ]
    merges_df = accounts.match_customers_fuzzy(
        spark, write_tables(tmp_path, customers=customers)
    )
    expected = [
        tuple(10 * n + i for i, name in enumerate(names) if "Sved" in name)
        for n, names in enumerate(households)
    ]
    assert (
        collect_sorted_rows(merges_df.select("merge_into", "customer_id")) == expected
    )


def test_fuzzy_match_agrees_with_brute_force_comparison(spark, sample_dir):
    conn = connect_duckdb(
        sample_dir, merges=accounts.match_customers_fuzzy(spark, sample_dir)
    )
    n_similar, n_similar_merged, n_dissimilar_merged = conn.sql(
        r"""WITH held AS (
                SELECT customer_id, coalesce(merge_into, customer_id) AS person,
                       strip_accents(lower(trim(regexp_replace(full_name, '\s+', ' ', 'g')))) AS name,
                       unnest([lower(trim(email)), regexp_replace(phone, '\D', '', 'g')]) AS contact
                FROM customers LEFT JOIN merges USING (customer_id)
            ), rare AS (FROM held WHERE contact != '' QUALIFY count(*) OVER (PARTITION BY contact) <= 3)
            SELECT count(*) FILTER (edits <= 2), count(*) FILTER (edits <= 2 AND merged),
                   count(*) FILTER (edits > 6 AND merged)
            FROM (SELECT levenshtein(a.name, b.name) AS edits, a.person = b.person AS merged
                  FROM rare a JOIN rare b ON a.contact = b.contact AND a.customer_id < b.customer_id)"""
    ).fetchall()[0]
    assert n_similar_merged == n_similar > 0
    assert n_dissimilar_merged == 0
