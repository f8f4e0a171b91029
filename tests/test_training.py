"""End-to-end tests for training the recommender and renewal models from the extract via intermediate files."""

from datetime import date

import pytest

from bookloom.plans import exports_sql, models, renewals, training
from bookloom.plans.baselines_sql import ranking_metrics
from bookloom.renewal.model import RenewalModel
from bookloom.sources.store import Store
from tests.support import assert_same_rows, connect_duckdb
from tests.test_recommender import fetch_scalar, build_popularity_baseline_sql


def test_recommender_depends_only_on_training_file_and_beats_popularity_baseline(
    spark, sample_dir, store
):
    result_df = training.train_recommender_from_extract(
        spark, sample_dir, out=store.root
    )
    conn = connect_duckdb(sample_dir, result=result_df)
    conn.sql(
        f"CREATE TABLE rated AS FROM ({exports_sql.EXTRACT_RATINGS}) WHERE item_type = 'package'"
    )
    expected_counts_sql = """SELECT user_id, count(*) - least(count(*) - 1, floor(0.2 * count(*) + 0.5))::BIGINT AS n_train,
                       count(*) - n_train, sum(rating) FROM rated GROUP BY 1"""
    actual_counts = conn.sql(
        "SELECT user_id, n_train, n_test, rating_sum FROM result"
    ).to_arrow_table()
    assert_same_rows(actual_counts, conn.sql(expected_counts_sql).to_arrow_table())
    assert fetch_scalar(
        conn,
        "SELECT bool_and(n_negatives = 4 * n_train) FROM result WHERE n_train < 25",
    )

    holdout_sql = "SELECT user_id, unnest(held_out) AS item_id FROM result"
    recommendations_sql = "SELECT user_id, generate_subscripts(recommended, 1) AS rank, unnest(recommended) AS item_id FROM result"
    baseline_sql = build_popularity_baseline_sql(
        f"FROM rated ANTI JOIN ({holdout_sql}) USING (user_id, item_id)"
    )
    hits = [
        fetch_scalar(
            conn, f"SELECT sum(hit) FROM ({ranking_metrics(ranking_sql, holdout_sql)})"
        )
        for ranking_sql in (recommendations_sql, baseline_sql)
    ]
    assert hits[0] > 1.5 * hits[1]

    isolated_store = Store(spark)
    isolated_store.save(
        training.NEGATIVES_FILE,
        Store(spark, store.root).read(training.NEGATIVES_FILE),
        file_format="csv",
    )
    retrained_df = training.train_recommender_from_file(
        spark, isolated_store.root
    ).drop("score")
    assert_same_rows(retrained_df, conn.sql(recommendations_sql).to_arrow_table())


def test_renewal_model_trains_on_prepared_file_and_persists_cutoff(
    spark, sample_dir, store
):
    conn = connect_duckdb(
        sample_dir,
        result=training.train_renewal_from_extract(spark, sample_dir, out=store.root),
    )
    actual_labels = conn.sql(
        "SELECT customer_id, label FROM result WHERE probability IS NOT NULL"
    ).to_arrow_table()
    expected_labels = conn.sql(
        f"SELECT customer_id, label FROM ({exports_sql.RENEWAL_TABLE})"
    ).to_arrow_table()
    assert_same_rows(actual_labels, expected_labels)
    assert fetch_scalar(
        conn,
        "SELECT count(*) = count(*) FILTER (next_probability BETWEEN 0 AND 1) FROM result",
    )
    assert fetch_scalar(conn, "SELECT count(*) > count(label) FROM result")

    output_store = Store(spark, store.root)
    assert output_store.read("renewal_metrics").first().auc > 0.75
    assert RenewalModel.load(output_store).cutoff == date(2025, 7, 1)
    with pytest.warns(models.LeakageWarning):
        renewals.renewal_calibration(
            spark, sample_dir, model=store.root, cutoff=date(2025, 1, 1)
        )


@pytest.mark.filterwarnings("ignore:The bookings end")
@pytest.mark.parametrize(
    "job",
    [training.train_recommender_from_extract, training.train_renewal_from_extract],
)
def test_empty_extract_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
