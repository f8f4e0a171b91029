"""Tests for train/test splits, negative sampling, matrix factorization and top-k recommendations."""

import numpy as np
import pytest
from pyspark.sql.functions import desc

from bookloom.operators import joins
from bookloom.plans import baselines, baselines_sql, exports, recommendations
from bookloom.plans.baselines_sql import (
    ALL_RATINGS,
    UNSEEN_TEST_PAIRS,
    TRAIN_RATINGS,
    ranking_metrics,
)
from bookloom.recommender import cells, factors, rankings, ratings, retrieval
from bookloom.recommender.model import RatingModel
from bookloom.sources.store import Store
from bookloom.sources.tables import read_table
from tests.support import (
    copy_with_replaced_tables,
    assert_same_rows,
    make_booking_row,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
    write_tables,
)

RATINGS_SCHEMA = "user_id bigint, item_id string, rating double"
KNOWN_USERS_NEW_PAIRS = (
    f"FROM ({UNSEEN_TEST_PAIRS}) SEMI JOIN ({TRAIN_RATINGS}) USING (user_id)"
)


def fetch_scalar(conn, sql):
    return conn.sql(sql).fetchall()[0][0]


def build_popularity_baseline_sql(train_sql):
    return f"""
    SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, item_id) AS rank
    FROM (FROM (SELECT DISTINCT user_id FROM ({train_sql})), (SELECT item_id, count(*) AS n FROM ({train_sql}) GROUP BY 1))
    ANTI JOIN ({train_sql}) USING (user_id, item_id) QUALIFY rank <= 3
    """


def brute_force_recommendations(model, k):
    items = [item for item in model.items.rows.collect() if item.n_ratings]
    biases = np.array([item.bias for item in items])
    item_factors = np.array([item.factors for item in items])
    for user in model.users.collect():
        scores = model.mean + user.bias + biases + item_factors @ user.factors
        ranked = sorted(
            (-score, item.item_id)
            for score, item in zip(scores, items)
            if item.item_id not in user.rated
        )
        yield from (
            (user.user_id, rank, item, -score)
            for rank, (score, item) in enumerate(ranked[:k], start=1)
        )


@pytest.fixture(scope="module")
def trained(spark, sample_dir):
    """Train and save a model, returning its store root and recommendations."""
    root = Store(spark).root
    return root, recommendations.train_recommender(spark, sample_dir, out=root)


@pytest.fixture(scope="module")
def small_ratings(spark):
    rng = np.random.default_rng(6)
    rows = [
        (2**40 + u, f"i{i}", float(rng.integers(1, 6)))
        for u in range(40)
        for i in range(12)
        if rng.random() < 0.3
    ]
    return create_df(
        spark, rows + [(-1, f"i{i}", 5.0) for i in range(12)], RATINGS_SCHEMA
    )


def test_split_holds_out_unbiased_20_percent_and_ignores_row_order(
    spark, sample_dir, store
):
    split_df = baselines.split_ratings(spark, sample_dir, out=store.root)
    conn = connect_duckdb(sample_dir, split=split_df)
    assert_same_rows(split_df.drop("split"), conn.sql(ALL_RATINGS).to_arrow_table())
    user_counts_sql = """SELECT *, count(*) OVER u AS n, count(*) FILTER (split = 'test') OVER u AS n_test
                  FROM split WINDOW u AS (PARTITION BY user_id)"""
    assert fetch_scalar(
        conn,
        f"SELECT bool_and(n_test = least(n - 1, floor(0.2 * n + 0.5))) FROM ({user_counts_sql})",
    )
    for group_col in ("item_id", "rating"):
        z_scores_sql = f"""SELECT abs(count(*) FILTER (split = 'test') - sum(n_test / n)) / sqrt(sum(n_test / n) + 1) AS z
                      FROM ({user_counts_sql}) GROUP BY {group_col}"""
        assert fetch_scalar(conn, f"SELECT max(z) FROM ({z_scores_sql})") < 4
    assert_same_rows(
        ratings.split_per_user(split_df.drop("split").orderBy(desc("item_id"))),
        split_df,
    )
    assert_same_rows(
        Store(spark, store.root).read("test_ratings"),
        split_df.where("split = 'test'").drop("split"),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_negative_sampling_draws_expected_count_uniformly_from_unrated_items(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    augmented = baselines.augment_negatives(spark, data_dir)
    conn = connect_duckdb(data_dir, augmented=augmented)
    assert_same_rows(
        augmented.where("rating > 0").drop("item_no"),
        conn.sql(TRAIN_RATINGS).to_arrow_table(),
    )
    conn.sql(
        f"""CREATE TABLE unseen AS
            SELECT *, count(*) OVER (PARTITION BY user_id) AS n_unseen, least(4 * p, n_unseen) AS due
            FROM (FROM (SELECT user_id, count(*) AS p FROM ({TRAIN_RATINGS}) GROUP BY 1),
                       (SELECT package_id AS item_id FROM packages))
            ANTI JOIN ({TRAIN_RATINGS}) USING (user_id, item_id) LEFT JOIN augmented USING (user_id, item_id)"""
    )
    assert (
        fetch_scalar(conn, "SELECT count(rating) FROM unseen")
        == augmented.where("rating = 0").count()
    )
    count_check_sql = """SELECT count(DISTINCT item_id) FILTER (rating = 0) = min(due) AND count(rating) = min(due) AS ok
                  FROM unseen GROUP BY user_id"""
    assert fetch_scalar(conn, f"SELECT bool_and(ok) FROM ({count_check_sql})")
    z_scores_sql = """SELECT abs(count(rating) - sum(due / n_unseen)) / sqrt(sum(due / n_unseen)) AS z
                 FROM unseen GROUP BY item_id"""
    assert fetch_scalar(conn, f"SELECT max(z) FROM ({z_scores_sql})") < 4
    row_number_check_sql = """SELECT item_no = row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) AS ok
                   FROM augmented"""
    assert fetch_scalar(conn, f"SELECT bool_and(ok) FROM ({row_number_check_sql})")


def test_factors_converge_to_stationary_point_of_regularized_loss(small_ratings):
    settings = factors.FactorSettings(
        n_factors=2, n_passes=25, user_penalty=3.0, item_penalty=0.1
    )
    model = factors.fit_rating_predictor(small_ratings, settings)
    users = {row.user_id: row for row in model.users.collect()}
    items = {row.item_id: row for row in model.items.rows.collect()}
    scored = model.score(small_ratings).collect()
    cases = [
        (users, items, 0, 15, 3.0, 1e-9),
        (items, users, 1, 10, 0.1 * len(users), 0.2),
    ]
    for (
        params_by_id,
        fixed_params_by_id,
        key_idx,
        bias_reg,
        factor_reg,
        tolerance,
    ) in cases:
        for key, params in params_by_id.items():
            weighted_residual_sum = sum(
                (r.rating - r.score)
                * np.array([1, *fixed_params_by_id[r[1 - key_idx]].factors])
                for r in scored
                if r[key_idx] == key
            )
            assert (
                np.abs(
                    weighted_residual_sum
                    - [bias_reg * params.bias, *(factor_reg * np.array(params.factors))]
                ).max()
                < tolerance
            )
    assert max(abs(value) for item in items.values() for value in item.factors) > 0.3


def test_catalog_too_large_to_broadcast_gives_same_model_and_recommendations(
    spark, small_ratings, monkeypatch
):
    catalog = create_df(spark, [(f"i{i}",) for i in range(2, 30)], "item_id string")
    settings = factors.FactorSettings(n_factors=3, n_passes=2)
    broadcast_model = factors.fit_ranker(small_ratings, catalog, settings)
    expected_recs = retrieval.retrieve_top_items(broadcast_model).toArrow()
    monkeypatch.setattr(factors, "MAX_BROADCAST_ITEMS", 1)
    monkeypatch.setattr(factors, "MAX_EXAMPLES_PER_BLOCK", 200)
    monkeypatch.setattr(retrieval, "MAX_BROADCAST_ITEMS", 1)
    monkeypatch.setattr(retrieval, "MAX_USERS_PER_GROUP", 15)
    monkeypatch.setattr(cells, "MIN_CELL_ITEMS", 4)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    shuffle_model = factors.fit_ranker(small_ratings, catalog, settings)
    assert_same_rows(shuffle_model.items.rows, broadcast_model.items.rows)
    assert_same_rows(retrieval.retrieve_top_items(shuffle_model), expected_recs)


def test_large_catalog_training_reuses_user_shuffle_across_iterations(
    small_ratings, monkeypatch
):
    plans = []
    original_materialize = factors.materialize

    def materialize_and_record_plan(df):
        result = original_materialize(df)
        plans.append(
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )
        return result

    monkeypatch.setattr(factors, "MAX_BROADCAST_ITEMS", 1)
    monkeypatch.setattr(factors, "materialize", materialize_and_record_plan)
    factors.fit_rating_predictor(
        small_ratings, factors.FactorSettings(n_factors=2, n_passes=3)
    )
    shuffles = [
        line
        for line in plans[-1].splitlines()
        if "Exchange hashpartitioning(block" in line
    ]
    assert sorted("ReusedExchange" in line for line in shuffles) == [False, True, True]


def test_reloaded_model_matches_fitted_model_scores(spark, small_ratings, store):
    fitted = factors.fit_rating_predictor(
        small_ratings, factors.FactorSettings(n_factors=2, n_passes=1)
    )
    pairs = small_ratings.union(
        create_df(
            spark, [(0, "i1", 1.0), (-1, "new", 1.0), (0, "new", 1.0)], RATINGS_SCHEMA
        )
    )
    fitted.save(store)
    scored = RatingModel.load(Store(spark, store.root)).score(pairs)
    assert_same_rows(scored, fitted.score(pairs))
    assert collect_sorted_rows(
        scored.where("NOT known_user AND NOT known_item").select("score")
    ) == [(fitted.mean,)]


def test_recommendations_match_brute_force_with_and_without_index(
    spark, sample_dir, trained
):
    root, recs = trained
    expected = create_df(
        spark,
        brute_force_recommendations(RatingModel.load(Store(spark, root)), 3),
        recs.schema.toDDL(),
    )
    assert_same_rows(recs, expected)
    assert_same_rows(
        recommendations.approx_top_packages(spark, sample_dir, model=root), expected
    )
    approx_recs = recommendations.approx_top_packages(
        spark, sample_dir, model=root, tolerance=0.1
    )
    score_gaps = [
        exact[3] - approx[3]
        for exact, approx in zip(
            collect_sorted_rows(expected), collect_sorted_rows(approx_recs), strict=True
        )
    ]
    assert -1e-9 < min(score_gaps) and max(score_gaps) <= 0.1


def test_large_catalog_index_returns_top_scores(spark, sample_dir):
    recs = (
        recommendations.recommend_market_packages(spark, sample_dir)
        .toPandas()
        .sort_values("rank")
    )
    scores_by_customer = recs.groupby("customer_id").score.agg(list)
    conn = connect_duckdb(sample_dir)
    packages = (
        conn.sql("FROM market_packages WHERE factors IS NOT NULL")
        .df()
        .set_index("package_id")
    )
    item_factors = np.stack(packages.factors)
    customers = conn.sql(
        """SELECT customer_id, bias, factors, list(package_id) FROM market_customers
           LEFT JOIN market_bookings USING (customer_id) GROUP BY ALL"""
    ).fetchall()
    assert len(scores_by_customer) == len(customers)
    for customer_id, bias, user_factors, booked_ids in customers:
        scores = (
            (bias or 0)
            + packages.bias.to_numpy()
            + item_factors @ (user_factors or np.zeros(16))
        )
        booked_idx = packages.index.get_indexer(booked_ids)
        scores[booked_idx[booked_idx >= 0]] = -np.inf
        assert scores_by_customer[customer_id] == pytest.approx(
            -np.sort(np.partition(-scores, 3)[:3])
        )


def test_incremental_update_changes_only_users_with_new_bookings_and_is_idempotent(
    spark, sample_dir, trained, store
):
    root, original_recs = trained
    updated_recs = recommendations.update_recommender_users(
        spark, sample_dir, model=root, out=store.root
    )
    conn = connect_duckdb(sample_dir, lists=updated_recs, before=original_recs)
    current_ratings_sql = f"""SELECT customer_id AS user_id, package_id AS item_id, least(count(*), 5) AS rating FROM bookings
                  WHERE session_date < '2025-07-01' AND package_id IN (SELECT item_id FROM ({TRAIN_RATINGS}))
                  GROUP BY ALL"""
    user_states_sql = f"""SELECT user_id, CASE count(t.rating) WHEN 0 THEN 'new'
                        ELSE if(bool_and(p.rating IS NOT DISTINCT FROM t.rating), 'kept', 'changed') END AS state
                 FROM ({current_ratings_sql}) p LEFT JOIN ({TRAIN_RATINGS}) t USING (user_id, item_id) GROUP BY 1"""
    assert (
        fetch_scalar(
            conn,
            f"SELECT count(*) FROM lists ANTI JOIN ({user_states_sql}) USING (user_id, state)",
        )
        == 0
    )
    assert (
        fetch_scalar(
            conn,
            f"SELECT count(*) FROM lists JOIN ({current_ratings_sql}) USING (user_id, item_id)",
        )
        == 0
    )
    unchanged_recs = updated_recs.where("state = 'kept'").drop("state")
    assert_same_rows(
        unchanged_recs, original_recs.join(unchanged_recs, "user_id", "left_semi")
    )

    future_pairs_sql = f"""SELECT customer_id AS user_id, package_id AS item_id FROM bookings
                WHERE customer_id IN (SELECT user_id FROM ({user_states_sql}) WHERE state = 'new') AND package_id IS NOT NULL
                GROUP BY ALL HAVING min(session_date) >= '2025-07-01'"""
    model_hits, baseline_hits = (
        fetch_scalar(
            conn,
            f"SELECT sum(hit) FROM ({ranking_metrics(recs_sql, future_pairs_sql)})",
        )
        for recs_sql in (
            "FROM lists",
            build_popularity_baseline_sql(current_ratings_sql),
        )
    )
    assert model_hits > 2 * baseline_hits
    rerun_recs = recommendations.update_recommender_users(
        spark, sample_dir, model=store.root, out=store.root
    )
    assert_same_rows(
        rerun_recs.where("state = 'kept'").drop("state"), updated_recs.drop("state")
    )


def test_training_uses_exactly_the_augmented_ratings(spark, awkward_dir, monkeypatch):
    captured_examples, original_fit = [], factors._fit
    monkeypatch.setattr(
        factors,
        "_fit",
        lambda examples, *args: captured_examples.append(examples)
        or original_fit(examples, *args),
    )
    recommendations.train_recommender(spark, awkward_dir)
    examples = captured_examples[0].selectExpr("user_id", "item_id", "target * weight")
    assert_same_rows(
        examples, baselines.augment_negatives(spark, awkward_dir).drop("item_no")
    )


def test_model_beats_popularity_baseline_on_future_bookings(sample_dir, trained):
    conn = connect_duckdb(sample_dir, lists=trained[1])
    model_hit_rate, baseline_hit_rate = (
        fetch_scalar(
            conn,
            f"SELECT avg(hit) FROM ({ranking_metrics(recs_sql, KNOWN_USERS_NEW_PAIRS)})",
        )
        for recs_sql in ("FROM lists", build_popularity_baseline_sql(TRAIN_RATINGS))
    )
    assert model_hit_rate > 3 * baseline_hit_rate


def test_rare_package_outside_catalog_is_not_over_recommended(sample_dir, trained):
    conn = connect_duckdb(sample_dir, lists=trained[1])
    assert (
        fetch_scalar(
            conn,
            f"SELECT count(*) FROM ({TRAIN_RATINGS}) ANTI JOIN packages ON package_id = item_id",
        )
        > 0
    )
    assert (
        fetch_scalar(
            conn,
            "SELECT avg((item_id NOT IN (SELECT package_id FROM packages))::INTEGER) FROM lists",
        )
        < 0.02
    )


def test_model_is_independent_of_future_bookings_and_row_order(
    spark, sample_dir, trained, tmp_path
):
    truncated_dir = copy_with_replaced_tables(
        sample_dir,
        tmp_path,
        bookings="FROM bookings WHERE year(session_date) < 2025 ORDER BY total_price",
    )
    assert_same_rows(
        recommendations.train_recommender(spark, truncated_dir), trained[1]
    )


def test_evaluation_metrics_match_reference_sql_and_beat_popularity_baseline(
    spark, sample_dir, store
):
    results = recommendations.evaluate_recommender(spark, sample_dir, out=store.root)
    conn = connect_duckdb(sample_dir, results=results)
    test_sql = "SELECT user_id, unnest(held_out) AS item_id FROM results"
    train_sql = f"FROM ({ALL_RATINGS}) ANTI JOIN ({test_sql}) USING (user_id, item_id)"
    recs_sql = "SELECT user_id, unnest(recommended) AS item_id, generate_subscripts(recommended, 1) AS rank FROM results"
    expected = conn.sql(
        f"SELECT * EXCLUDE (n_hits) FROM ({ranking_metrics(recs_sql, test_sql)})"
    ).to_arrow_table()
    assert_same_rows(results.drop("held_out", "recommended"), expected)
    assert (
        fetch_scalar(
            conn,
            f"SELECT count(*) FROM ({recs_sql}) JOIN ({train_sql}) USING (user_id, item_id)",
        )
        == 0
    )
    mean_metrics = Store(spark, store.root).read("mean_results").first()
    assert mean_metrics.ndcg == pytest.approx(
        fetch_scalar(conn, "SELECT avg(ndcg) FROM results")
    )
    assert mean_metrics.ndcg > 2 * fetch_scalar(
        conn,
        f"SELECT avg(ndcg) FROM ({ranking_metrics(build_popularity_baseline_sql(train_sql), test_sql)})",
    )


def test_rating_model_rmse_and_mae(spark, sample_dir):
    errors = {
        row.predictor: row[1:]
        for row in recommendations.evaluate_rating_model(spark, sample_dir).collect()
    }
    for predictor, score_expr in {
        "mean": f"(SELECT avg(rating) FROM ({TRAIN_RATINGS}))",
        "biases": "score",
    }.items():
        sql = f"""SELECT count(*), sqrt(avg(e * e)), avg(abs(e))
                  FROM (SELECT rating - {score_expr} AS e FROM ({baselines_sql.SCORED_PAIRS}))"""
        assert errors[predictor] == pytest.approx(
            connect_duckdb(sample_dir).sql(sql).fetchall()[0]
        )
    assert errors["factors"][0] == errors["biases"][0]
    assert errors["factors"][1] <= 1.2 * errors["biases"][1]


def test_tuning_saves_model_with_best_ndcg(spark, sample_dir, store):
    trials = recommendations.tune_recommender(
        spark, sample_dir, out=store.root
    ).collect()
    [best_trial] = [trial for trial in trials if trial.is_best]
    assert len(trials) == 4 and best_trial.ndcg == max(trial.ndcg for trial in trials)
    saved_model = RatingModel.load(Store(spark, store.root))
    assert (
        saved_model.settings["n_factors"],
        saved_model.settings["negatives"],
    ) == best_trial[:2]
    conn = connect_duckdb(sample_dir, lists=retrieval.retrieve_top_items(saved_model))
    mean_metrics_sql = f"SELECT count(*), avg(hit), avg(ndcg) FROM ({ranking_metrics('FROM lists', KNOWN_USERS_NEW_PAIRS)})"
    assert best_trial[2:5] == pytest.approx(conn.sql(mean_metrics_sql).fetchall()[0])


def test_tuning_samples_negatives_once_per_ratio(spark, awkward_dir, monkeypatch):
    sampled_ratios = []
    original_with_negatives = factors.with_negatives
    monkeypatch.setattr(
        factors,
        "with_negatives",
        lambda *args: sampled_ratios.append(args[2]) or original_with_negatives(*args),
    )
    assert recommendations.tune_recommender(spark, awkward_dir).count() == 4
    assert sorted(sampled_ratios) == [1, 4]


def test_models_sharing_training_data_match_individually_fitted_models(small_ratings):
    param_grid = [
        factors.FactorSettings(n_factors=n_factors, negatives=n, n_passes=1)
        for n_factors, n in [(2, 2), (2, 1), (3, 2)]
    ]
    for settings, grid_model in zip(
        param_grid, factors.fit_rankers(small_ratings, None, param_grid), strict=True
    ):
        standalone_model = factors.fit_ranker(small_ratings, None, settings)
        assert_same_rows(grid_model.items.rows, standalone_model.items.rows)
        assert_same_rows(grid_model.users, standalone_model.users)


def test_addon_recommendations_recover_synthetic_preferences(spark, tmp_path):
    rng = np.random.default_rng(7)
    sales = [
        (n, f"taste {n % 4} no {i}", 1, None)
        for n in range(1_200)
        for i in range(9)
        if (n // 4 + i) % 9 < 5
    ]
    bookings = [
        make_booking_row(
            n, n % 4 + 4 * (n // 4 % 9) + 36 * int(rng.integers(8)), None, "2024-05-01"
        )
        for n in range(1_200)
    ]
    data_dir = write_tables(tmp_path, bookings=bookings, booking_addons=sales)
    recs = recommendations.recommend_personal_addons(spark, data_dir).collect()
    purchased_pairs = {(bookings[n][1], addon) for n, addon, *_ in sales}
    assert len(recs) == 3 * len({row[1] for row in bookings})
    assert not any((row.customer_id, row.addon_id) in purchased_pairs for row in recs)
    assert (
        np.mean(
            [row.addon_id.startswith(f"taste {row.customer_id % 4}") for row in recs]
        )
        > 0.9
    )


def test_addon_recommendations_beat_popularity_baseline_on_future_bookings(
    spark, sample_dir
):
    recs = recommendations.recommend_personal_addons(spark, sample_dir)
    conn = connect_duckdb(
        sample_dir, lists=recs.toDF("user_id", "rank", "item_id", "score")
    )
    purchases_sql = """SELECT customer_id AS user_id, addon_id AS item_id FROM bookings JOIN booking_addons USING (booking_id)
                GROUP BY ALL HAVING year(min(session_date))"""
    model_hits, baseline_hits = (
        fetch_scalar(
            conn,
            f"SELECT sum(hit) FROM ({ranking_metrics(recs_sql, f'{purchases_sql} >= 2025')})",
        )
        for recs_sql in (
            "FROM lists",
            build_popularity_baseline_sql(f"{purchases_sql} < 2025"),
        )
    )
    assert model_hits > baseline_hits


def test_serving_falls_back_to_popular_packages_and_attaches_addons(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        customers=[(n, "Made Up", None, None, None) for n in (1, 2, 3)],
        packages=[(name, None, None) for name in ("solo", "duo", "trio", "unsold")],
        bookings=[
            *(
                make_booking_row(n, 1, name, "2024-01-01")
                for n, name in enumerate(["solo", "duo", "trio", "trio", "trio"])
            ),
            make_booking_row(5, 2, "duo", "2024-01-01"),
            make_booking_row(6, 2, "solo", "2025-12-31"),
            make_booking_row(7, 99, None, "2025-12-01"),
        ],
        booking_addons=[
            (6, "print", 1, None),
            (7, "frame", 1, None),
            (7, "album", 0, None),
            (7, "print", 1, None),
        ],
    )
    default_addons = ["print", "album"]
    fallback_recs = [
        (1, "solo", "month", ["print"]),
        (2, "trio", "overall", default_addons),
        (3, "duo", "overall", default_addons),
    ]
    personalized_recs = [
        (1, "trio", "model", default_addons),
        (2, "solo", "month", ["print"]),
        (3, "duo", "overall", default_addons),
    ]
    expected = [
        (customer_id, *rec)
        for customer_id, recs in enumerate(
            [fallback_recs, personalized_recs, fallback_recs], 1
        )
        for rec in recs
    ]
    assert (
        collect_sorted_rows(recommendations.serve_recommendations(spark, data_dir))
        == expected
    )


def test_serving_from_saved_model_does_not_retrain(
    spark, sample_dir, trained, store, monkeypatch
):
    root, recs = trained
    exports.build_popularity_artifacts(spark, sample_dir, out=store.root)
    monkeypatch.delattr(factors, "fit_ranker")
    served = recommendations.serve_recommendations(
        spark, sample_dir, model=root, monthly=store.root
    )
    customers = read_table(spark, sample_dir, "customers").selectExpr(
        "customer_id AS user_id"
    )
    assert served.count() == 3 * customers.count()
    assert_same_rows(
        served.where("source = 'model'").drop("source", "addons"),
        recs.join(customers, "user_id").drop("score"),
    )


def test_nearly_equal_biases_tie_for_some_users_only(spark):
    items = create_df(
        spark,
        [("z", 1, 3e-10), ("y", 1, 3e-10), ("a", 1, 0.0), ("b", 1, -1.0)],
        "item_id string, n_ratings bigint, bias double",
    )
    users = create_df(
        spark,
        [(1, 1, 0.0), (2, 1, 4e-10)],
        "user_id bigint, n_ratings bigint, bias double",
    )
    model = RatingModel(1.0, users, joins.Dimension.of(items))
    recs = rankings.recommend_by_biases(
        model, create_df(spark, [(1, "b", 1.0), (2, "b", 1.0)], RATINGS_SCHEMA), k=1
    )
    assert collect_sorted_rows(recs.drop("score")) == [(1, 1, "a"), (2, 1, "y")]


def test_empty_ratings_produce_no_recommendations(spark, empty_dir):
    assert recommendations.train_recommender(spark, empty_dir).isEmpty()
