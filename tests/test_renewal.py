"""Tests for the renewal model: data leakage, holdout metrics, persistence, explanations and win-back offers."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import avg, count, expr, lit

from bookloom.plans import models, renewals, renewals_sql
from bookloom.plans.dates import RENEWAL_CUTOFF, TODAY
from bookloom.renewal import features, metrics, reasons
from bookloom.renewal.model import RenewalModel, fit_renewal_model
from bookloom.sources.store import Store
from tests.support import (
    copy_with_replaced_tables,
    assert_same_rows,
    make_booking_row,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
    write_tables,
)


def compute_pairwise_auc(scores_and_labels):
    positives, negatives = (
        np.array([score for score, label in scores_and_labels if label == target])
        for target in (1, 0)
    )
    return float(
        np.mean(
            [
                np.mean(score > negatives) + np.mean(score == negatives) / 2
                for score in positives
            ]
        )
    )


@pytest.fixture(scope="module")
def trained(spark, sample_dir):
    """Train and save a model, returning its store root and its scores at the training cutoff."""
    root = Store(spark).root
    return root, renewals.train_renewal_model(spark, sample_dir, out=root)


@pytest.fixture
def stored_model(trained, monkeypatch):
    """Return the saved model's store root, removing the fit function so that retraining fails."""
    monkeypatch.delattr(models, "fit_renewal_model")
    return trained[0]


def test_features_and_labels_at_horizon_boundaries(spark):
    bookings = [
        make_booking_row(101, 1, "solo", "2024-01-05", "400"),
        make_booking_row(102, 1, "duo", "2024-01-31", "670"),
        make_booking_row(106, 1, "solo", "2024-03-01", "300"),
        make_booking_row(104, 2, None, "2024-02-29", "900"),
        make_booking_row(108, 2, "duo", "2024-03-31", "500"),
        make_booking_row(109, 3, "duo", "2024-03-02", "500"),
    ]
    addons = create_df(
        spark,
        [(101, "print", 0, None)] * 2 + [(108, "print", 1, None)],
        "booking_addons",
    )
    flagged_df = features.with_addon_flag(
        create_df(spark, bookings, "bookings"), addons
    )
    assert collect_sorted_rows(
        features.build_labelled_features(flagged_df, date(2024, 3, 1), horizon_days=30)
    ) == [
        (1, 2, 30, 56, 1070.0, 535.0, 26.0, 2, 0.5, "duo", False, 1),
        (2, 1, 1, 1, 900.0, 900.0, 1.0, 0, 0.0, "unknown", True, 0),
    ]


def test_labels_warn_only_if_data_ends_within_horizon(spark, tmp_path, recwarn):
    data_dir = write_tables(
        tmp_path, bookings=[make_booking_row(1, 1, None, "2025-12-27")]
    )
    renewals.renewal_labels(spark, data_dir)
    assert not [
        warning
        for warning in recwarn
        if warning.category is features.IncompleteHorizonWarning
    ]
    with pytest.warns(features.IncompleteHorizonWarning, match="2025-12-28"):
        renewals.renewal_labels(spark, data_dir, horizon_days=181)


def test_split_holds_out_20_percent_per_label_and_is_stable_across_cutoffs(
    spark, sample_dir, trained
):
    split_df = renewals.split_renewal_customers(spark, sample_dir)
    for _, n, n_test in (
        split_df.rollup("label")
        .agg(count("*"), expr("count_if(split = 'test')"))
        .collect()
    ):
        assert abs(n_test - 0.2 * n) <= 2 * math.sqrt(n) + 1
    earlier_split_df = renewals.split_renewal_customers(
        spark, sample_dir, cutoff=date(2023, 1, 1)
    )
    assert earlier_split_df.drop("label").exceptAll(split_df.drop("label")).isEmpty()
    assert_same_rows(trained[1].drop("probability"), split_df)
    labels = (
        connect_duckdb(sample_dir)
        .sql(f"SELECT customer_id, label FROM ({renewals_sql.LABELS})")
        .to_arrow_table()
    )
    assert_same_rows(split_df.drop("split"), labels)


def test_roc_auc_matches_pairwise_reference(spark):
    rng = random.Random(8)
    scores_and_labels = [
        (rng.choice([0.0, -0.0, 0.5, rng.random(), rng.random()]), n % 3 // 2)
        for n in range(12_000)
    ]
    auc_row = metrics.compute_roc_auc(
        create_df(spark, scores_and_labels, "value double, label bigint"), ["value"]
    ).first()
    assert tuple(auc_row) == pytest.approx(
        (4_000, 8_000, compute_pairwise_auc(scores_and_labels))
    )
    single_class_auc = metrics.compute_roc_auc(
        create_df(spark, [(0.5, 1)], "value double, label bigint"), ["value"]
    )
    assert collect_sorted_rows(single_class_auc) == [(1, 0, None)]


def test_summary_matches_scores_and_auc_is_competitive_with_recency_baseline(
    spark, sample_dir, trained, stored_model
):
    summary = renewals.evaluate_renewal_model(
        spark, sample_dir, model=stored_model
    ).first()
    conn = connect_duckdb(sample_dir, scored=trained[1])
    test_rows = conn.sql(
        f"SELECT probability, -recency_days, label FROM scored JOIN ({renewals_sql.FEATURES}) USING (customer_id) "
        "WHERE split = 'test'"
    ).fetchall()
    outcomes = [(probability >= 0.5, label) for probability, _, label in test_rows]
    assert summary[:3] == (
        *conn.sql("SELECT count(*), sum(label) FROM scored").fetchall()[0],
        len(test_rows),
    )
    assert summary[3:7] == tuple(
        outcomes.count(outcome)
        for outcome in [(True, 1), (True, 0), (False, 1), (False, 0)]
    )
    assert summary.auc == pytest.approx(
        compute_pairwise_auc([(row[0], row[2]) for row in test_rows])
    )
    assert summary.recency_auc == pytest.approx(
        compute_pairwise_auc([row[1:] for row in test_rows])
    )
    assert summary.auc >= summary.recency_auc - 0.02


def test_calibration_bins_match_holdout_scores(
    spark, sample_dir, trained, stored_model
):
    bins_df = renewals.renewal_calibration(spark, sample_dir, model=stored_model)
    expected_sql = """SELECT least(floor(probability * 10), 9)::BIGINT + 1, count(*), avg(probability), avg(label)
                  FROM scored WHERE split = 'test' GROUP BY 1"""
    assert_same_rows(
        bins_df,
        connect_duckdb(sample_dir, scored=trained[1])
        .sql(expected_sql)
        .to_arrow_table(),
    )
    calibration_error = bins_df.selectExpr(
        "sum(n_customers * abs(mean_probability - renewal_rate)) / sum(n_customers)"
    ).first()[0]
    assert calibration_error < 0.06


def test_model_is_independent_of_holdout_labels_and_row_order(
    spark, sample_dir, trained, tmp_path
):
    holdout_ids = [
        row.customer_id for row in trained[1].filter("split = 'test'").collect()
    ]
    without_holdout_renewals_sql = f"""
        FROM bookings WHERE session_date < '2025-07-01' OR customer_id NOT IN (SELECT unnest({holdout_ids}))
        ORDER BY total_price"""
    retrained_scores = renewals.train_renewal_model(
        spark,
        copy_with_replaced_tables(
            sample_dir, tmp_path, bookings=without_holdout_renewals_sql
        ),
    )
    assert_same_rows(retrained_scores.drop("label"), trained[1].drop("label"))


def test_reloaded_model_matches_fitted_model_and_validates_input_schema(
    spark, sample_dir, store
):
    examples = models.build_renewal_examples(spark, sample_dir, RENEWAL_CUTOFF)
    fitted = fit_renewal_model(examples)
    fitted.save(store)
    reloaded = RenewalModel.load(Store(spark, store.root))
    input_df = examples.withColumn(
        "last_package", expr("if(split = 'test', 'never seen', last_package)")
    )
    assert_same_rows(reloaded.predict(input_df), fitted.predict(input_df))
    assert (
        reloaded.predict(input_df).filter("probability BETWEEN 0 AND 1").count()
        == examples.count()
    )
    for invalid_df in (
        input_df.drop("addon_rate"),
        input_df.withColumn("addon_rate", lit("high")),
    ):
        with pytest.raises(ValueError, match="addon_rate"):
            reloaded.predict(invalid_df)


def test_recent_customers_have_higher_renewal_probability(
    spark, sample_dir, stored_model
):
    predictions = renewals.predict_renewals(spark, sample_dir, model=stored_model)
    history_sql = "SELECT customer_id, count(*), DATE '2026-01-01' - max(session_date) FROM bookings GROUP BY 1"
    assert_same_rows(
        predictions.drop("probability", "prediction"),
        connect_duckdb(sample_dir).sql(history_sql).to_arrow_table(),
    )
    assert predictions.filter("prediction != int(probability >= 0.5)").isEmpty()
    recent_probability, lapsed_probability = (
        predictions.filter(c).agg(avg("probability")).first()[0]
        for c in ("recency_days <= 90", "recency_days > 365")
    )
    assert recent_probability > 2 * lapsed_probability


def test_recency_is_among_the_most_important_features(spark, sample_dir, stored_model):
    ranked = (
        renewals.renewal_feature_importance(spark, sample_dir, model=stored_model)
        .orderBy("rank")
        .collect()
    )
    assert sorted(row.feature for row in ranked) == sorted(features.FEATURES)
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert "recency_days" in [row.feature for row in ranked[:3]]


def test_feature_contributions_reconstruct_predicted_probability(
    spark, sample_dir, stored_model
):
    model = RenewalModel.load(Store(spark, stored_model))
    input_df = features.build_current_features(
        models.read_flagged_bookings(spark, sample_dir), TODAY
    )
    contributions = {
        row.customer_id: row
        for row in reasons.with_feature_contributions(model, input_df).collect()
    }
    for row in contributions.values():
        assert 1 / (1 + math.exp(-row.baseline - sum(row.effects))) == pytest.approx(
            row.probability
        )
    top_contributions = renewals.explain_renewal_scores(
        spark, sample_dir, model=stored_model
    ).collect()
    assert len(top_contributions) == 3 * len(contributions)
    for row in top_contributions:
        assert (
            abs(row.log_odds_effect)
            == sorted(map(abs, contributions[row.customer_id].effects))[-row.rank]
        )
    lapsed_directions = [
        row.direction
        for row in top_contributions
        if row.feature == "recency_days" and int(row.feature_value) > 730
    ]
    assert lapsed_directions and set(lapsed_directions) == {"lowers"}


def test_backtest_auc_is_competitive_with_recency_baseline_at_every_cutoff(
    spark, sample_dir
):
    results = renewals.backtest_renewal_model(spark, sample_dir).collect()
    assert sorted(str(row.cutoff) for row in results) == [
        "2024-07-01",
        "2025-01-01",
        "2025-07-01",
    ]
    for row in results:
        cutoff_literal = f"DATE '{row.cutoff}'"
        baseline_sql = f"""
            SELECT max(session_date) FILTER (session_date < {cutoff_literal}) - {cutoff_literal} AS score,
                   bool_or(session_date BETWEEN {cutoff_literal} AND {cutoff_literal} + 179)
            FROM bookings GROUP BY customer_id HAVING score IS NOT NULL"""
        scored = connect_duckdb(sample_dir).sql(baseline_sql).fetchall()
        assert row[1:4] == pytest.approx(
            (
                len(scored),
                sum(label for _, label in scored),
                compute_pairwise_auc(scored),
            )
        )
        assert row.auc >= row.recency_auc - 0.02
        assert abs(row.mean_probability - row.n_renewed / row.n_customers) < 0.1


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_winback_offers_are_ranked_by_revenue_at_risk_and_exclude_booked_packages(
    spark, request, stored_model, tables
):
    data_dir = request.getfixturevalue(tables)
    offers = renewals.winback_offers(spark, data_dir, model=stored_model)
    conn = connect_duckdb(
        data_dir,
        offers=offers,
        predicted=renewals.predict_renewals(spark, data_dir, model=stored_model),
    )
    ranking_sql = """
        SELECT customer_id, avg_spend, probability, (1 - probability) * avg_spend AS at_risk,
               row_number() OVER (ORDER BY at_risk DESC, customer_id)
        FROM (SELECT customer_id, sum(total_price)::DOUBLE / count(*) AS avg_spend FROM bookings GROUP BY 1
              HAVING year(max(session_date)) = 2025)
        JOIN predicted USING (customer_id) SEMI JOIN customers USING (customer_id)"""
    assert_same_rows(
        offers.drop("offer_package"), conn.sql(ranking_sql).to_arrow_table()
    )
    popularity_sql = "SELECT package_id FROM bookings WHERE package_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1"
    ranked_packages = [name for (name,) in conn.sql(popularity_sql).fetchall()]
    offers_with_history_sql = """SELECT offer_package, list(package_id) FROM offers JOIN bookings USING (customer_id)
              GROUP BY customer_id, offer_package"""
    for offer, booked in conn.sql(offers_with_history_sql).fetchall():
        assert offer in (
            ranked_packages[:1]
            if set(booked) == {None}
            else set(ranked_packages) - set(booked) or {None}
        )


def test_evaluation_returns_summary_row_for_empty_input(spark, empty_dir):
    assert collect_sorted_rows(renewals.evaluate_renewal_model(spark, empty_dir)) == [
        (0,) * 7 + (None,) * 6
    ]
