"""Tests that compare the skew-resistant operators with plain windows, plain joins and brute-force solutions."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, lead, row_number, spark_partition_id

from bookloom.operators import components, joins, ordering
from bookloom.operators.matrices import fit_ridge, build_normal_equations, solve_ridge
from tests.support import (
    assert_same_rows,
    create_df,
    get_query_plan,
    collect_sorted_rows,
    session_settings,
)

NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_max_task_share(df, column):
    """Return the largest fraction of rows handled by one task in the final stage, which must compute `column`."""
    partition_sizes = (
        df.groupBy(spark_partition_id())
        .agg(count("*").alias("n"), F.max(column))
        .collect()
    )
    return max(row.n for row in partition_sizes) / sum(row.n for row in partition_sizes)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame with half its rows on one key, plus null keys, null values and keys needing JSON escaping."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, "", 'a"\\\n', "é", "\N{CAMERA}", "z"]
    values = [None, Decimal("-1.50"), Decimal("2.25")]
    rows = [
        (rng.choice(keys), rng.choice([None, 0.5, -1e300, 7.0]), n, rng.choice(values))
        for n in range(900)
    ]
    return create_df(
        spark, rows, "key string, weight double, id bigint, value decimal(18,2)"
    )


@pytest.mark.parametrize("groups", [["key"], []])
@pytest.mark.parametrize("slice_rows", [10, 10_000])
def test_with_window_columns_matches_plain_window(
    lopsided, monkeypatch, groups, slice_rows
):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", slice_rows)
    order_cols = ["weight", "id"]
    actual_df = ordering.with_window_columns(
        lopsided,
        groups,
        order_cols,
        number="n",
        totals={"sum": "value"},
        previous={"a": "value"},
        following={"b": "value"},
    )
    window = Window.partitionBy(*groups).orderBy(*order_cols)
    window_exprs = [row_number(), lag("value"), lead("value")]
    assert_same_rows(
        actual_df,
        lopsided.select(
            "*", F.sum("value").over(window), *(f.over(window) for f in window_exprs)
        ),
    )


def test_with_window_columns_distributes_hot_key_across_tasks(spark):
    skewed_df = spark.range(80_000).selectExpr("if(id % 3 = 0, id, -1) AS key", "id")
    with session_settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        assert (
            get_max_task_share(
                ordering.with_window_columns(skewed_df, ["key"], ["id"], number="n"),
                "n",
            )
            < 0.3
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, lopsided, monkeypatch, how):
    monkeypatch.setattr(joins, "MIN_HOT_KEY_ROWS", 1)
    assert max(
        joins.estimate_hot_key_shares(lopsided, ["key"]).values()
    ) == pytest.approx(0.5, abs=0.1)
    dim_df = create_df(
        spark,
        [("hot", 1), ("hot", 2), ("é", 3), (None, 4), ("unused", 5)],
        "key string, label int",
    )
    assert_same_rows(
        joins.salted_join(lopsided, dim_df, ["key"], ["id"], how),
        lopsided.join(dim_df, "key", how),
    )


def test_salted_join_distributes_hot_key_with_mismatched_integer_types(spark):
    fact_df = spark.range(80_000).selectExpr("if(id % 3 = 0, id, 1) AS key", "id")
    dim_df = spark.range(80_000).selectExpr("int(id) AS key", "id AS label")
    with session_settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        joined_df = joins.salted_join(fact_df, dim_df, ["key"], ["id"])
        assert joined_df.count() == 80_000
        assert get_max_task_share(joined_df, "label") < 0.3


@pytest.mark.parametrize(
    "profile",
    [
        lambda df: joins.estimate_hot_key_shares(df, ["key"]),
        lambda df: ordering.with_window_columns(df, ["key"], ["id"], number="n"),
    ],
    ids=["hot keys", "cuts"],
)
def test_skew_profiling_scans_input_once(spark, profile):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    skewed_df = spark.range(80_000).selectExpr("if(id % 3 = 0, id, -1) AS key", "id")
    profile(skewed_df.mapInArrow(count_rows, skewed_df.schema))
    assert rows_read.value == 80_000


def test_salted_join_rejects_full_outer_join(lopsided):
    with pytest.raises(ValueError, match="full"):
        joins.salted_join(lopsided, lopsided, ["key"], ["id"], "full")


def test_dimension_is_broadcast_only_within_row_limit(spark, lopsided, monkeypatch):
    dimension = joins.Dimension.of(lopsided.groupBy("key").count())
    with session_settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        broadcast_join_df = dimension.join_to(lopsided, "key", spread_by="id")
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
        shuffle_join_df = dimension.join_to(lopsided, "key", spread_by="id")
        assert "Broadcast" in get_query_plan(
            broadcast_join_df
        ) and "Broadcast" not in get_query_plan(shuffle_join_df)
        assert_same_rows(shuffle_join_df, broadcast_join_df)


def test_connected_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(components, "MIN_EDGES_PER_TASK", 1)
    rng = random.Random(2)
    path_nodes = rng.sample(range(2**40, 2**40 + 600), 600)
    edges = list(zip(path_nodes, path_nodes[1:])) + [(n, n + 1) for n in range(-300, 0)]
    edges += [(9_999, n) for n in range(5_000, 5_500)] + [(77_777, 77_777)]
    edges += [
        (rng.randrange(1_000, 2_000), rng.randrange(1_000, 2_000)) for _ in range(500)
    ]
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    with session_settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        actual = collect_sorted_rows(
            components.connected_components(
                create_df(spark, edges, "a bigint, b bigint"), "a", "b"
            )
        )
    assert actual == sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )


def test_grouped_ridge_matches_per_group_solution():
    rng = np.random.default_rng(3)
    groups = np.concatenate([np.arange(7), rng.integers(0, 5, 60)])
    features = rng.normal(size=(67, 3))
    targets = rng.normal(size=67)
    weights = rng.uniform(1, 5, 67)
    penalties = np.array([4.0, 1.0, 0.5])
    coefficients = solve_ridge(
        build_normal_equations(groups, features, np.arange(67), targets, weights),
        penalties,
    )
    for group in range(7):
        x = features[groups == group]
        y = targets[groups == group]
        w = np.diag(weights[groups == group])
        assert np.allclose(
            coefficients[group],
            np.linalg.solve(x.T @ w @ x + np.diag(penalties), x.T @ w @ y),
        )


@pytest.mark.parametrize("last_penalty", [0.5, 0.0])
def test_fit_ridge_matches_normal_equations_for_small_groups(last_penalty):
    rng = np.random.default_rng(4)
    groups = rng.permutation(
        np.repeat(np.arange(20_000), rng.choice([1, 3, 4, 9], 20_000))
    )
    features = rng.normal(size=(30, 4))
    row_indices = rng.integers(0, 30, len(groups))
    examples = (
        groups,
        features,
        row_indices,
        rng.normal(size=len(groups)),
        rng.uniform(1, 5, len(groups)),
    )
    penalties = np.array([4.0, 1.0, 2.0, last_penalty])
    assert np.allclose(
        fit_ridge(*examples, penalties),
        solve_ridge(build_normal_equations(*examples), penalties),
    )
