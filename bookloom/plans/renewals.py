"""Renewal prediction jobs: features, baselines, the gradient-boosted tree model and win-back offers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bookloom.functions.measures import month_start, session_before
from bookloom.plans import models
from bookloom.plans.dates import FIRST_SNAPSHOT, RENEWAL_CUTOFF, TODAY
from bookloom.recommender.retrieval import retrieve_top_items
from bookloom.renewal import campaigns, drift, features, metrics, reasons
from bookloom.renewal.model import RenewalModel
from bookloom.runtime import run_concurrently, create_local_df, materialize
from bookloom.sources.store import Replace, Store
from bookloom.sources.tables import read_table, read_tables

# The frequency baseline scores a customer with n bookings as n / (n + BASELINE_HALF_SATURATION).
BASELINE_HALF_SATURATION = 8


def renewal_features(
    spark: SparkSession, data_dir: str, *, cutoff: date = RENEWAL_CUTOFF
) -> DataFrame:
    """Build each customer's renewal model features from their bookings before the cutoff."""
    histories = features.build_customer_histories(
        models.read_flagged_bookings(spark, data_dir), cutoff, horizon_days=0
    )
    return histories.select("customer_id", *features.FEATURES).drop("single_booking")


def renewal_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = RENEWAL_CUTOFF,
    horizon_days: int = features.HORIZON_DAYS,
) -> DataFrame:
    """Return each existing customer's renewal label and date. Warns if the data does not cover the full horizon."""
    bookings = read_table(spark, data_dir, "bookings")
    features.warn_if_horizon_incomplete(bookings, cutoff, horizon_days)
    return features.build_customer_histories(bookings, cutoff, horizon_days).select(
        "customer_id", "label", "renewal_date"
    )


def split_renewal_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = RENEWAL_CUTOFF,
    out: str | None = None,
) -> DataFrame:
    """Write a deterministic 80/20 split of the labelled customers into disjoint train and test sets."""
    histories = features.build_customer_histories(
        read_table(spark, data_dir, "bookings"), cutoff
    )
    split_df = materialize(
        features.with_split(histories.select("customer_id", "label"))
    )
    tables = {
        f"{split}_customers": split_df.filter(col("split") == split).drop("split")
        for split in ("train", "test")
    }
    Store(spark, out).publish(*(Replace(name, df) for name, df in tables.items()))
    return split_df


def renewal_monthly_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = FIRST_SNAPSHOT,
    last: date = RENEWAL_CUTOFF,
    out: str | None = None,
) -> DataFrame:
    """Write point-in-time renewal features and their labels as of the start of each month."""
    snapshots = features.build_monthly_snapshots(
        read_table(spark, data_dir, "bookings"), first, last
    )
    return Store(spark, out).save("renewal_snapshots", snapshots, partition_by="cutoff")


def renewal_rate_by_segment(
    spark: SparkSession, data_dir: str, *, cutoff: date = RENEWAL_CUTOFF
) -> DataFrame:
    """Compute the renewal rate by customer segment and category of the last booked package."""
    bookings, customers, packages = read_tables(
        spark, data_dir, "bookings", "customers", "packages"
    )
    return features.compute_rate_by_segment(
        features.build_customer_histories(bookings, cutoff), customers, packages
    )


def renewal_threshold_metrics(
    spark: SparkSession, data_dir: str, *, cutoff: date = RENEWAL_CUTOFF
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 of the frequency baseline at nine thresholds."""
    # Cross-multiply to avoid rounding error, so a score equal to the threshold is predicted positive.
    predicates = {
        pct: f"100 * n_bookings >= {pct} * (n_bookings + {BASELINE_HALF_SATURATION})"
        for pct in range(10, 100, 10)
    }
    histories = features.build_customer_histories(
        read_table(spark, data_dir, "bookings"), cutoff
    )
    return metrics.compute_confusion_metrics(histories, predicates, key="threshold_pct")


def renewal_auc(
    spark: SparkSession, data_dir: str, *, cutoff: date = RENEWAL_CUTOFF
) -> DataFrame:
    """Compute the exact ROC AUC of the frequency, recency and spend baselines that a model should outperform."""
    scores = features.build_customer_histories(
        read_table(spark, data_dir, "bookings"), cutoff
    ).selectExpr(
        "label",
        "n_bookings AS frequency",
        "-recency_days AS recency",
        "exact_spend AS spend",
    )
    score_cols = scores.columns[1:]
    auc_df = metrics.compute_roc_auc(scores, score_cols).unpivot(
        ["n_positive", "n_negative"], score_cols, "scorer", "auc"
    )
    return auc_df.select("scorer", "n_positive", "n_negative", "auc")


def train_renewal_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = RENEWAL_CUTOFF,
    out: str | None = None,
) -> DataFrame:
    """Train and save the renewal model, then score the train and test sets with the reloaded model."""
    features.warn_if_horizon_incomplete(read_table(spark, data_dir, "bookings"), cutoff)
    examples = models.build_renewal_examples(spark, data_dir, cutoff)
    scored = models.train_renewal_model(examples, cutoff, Store(spark, out)).predict(
        examples
    )
    return scored.select("customer_id", "label", "split", "probability")


def evaluate_renewal_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    cutoff: date = RENEWAL_CUTOFF,
    out: str | None = None,
) -> DataFrame:
    """Evaluate the saved renewal model on the test set and write its summary metrics as CSV."""
    examples = models.build_renewal_examples(spark, data_dir, cutoff)
    summary = metrics.summarize_test_metrics(
        examples, _score_test_set(examples, cutoff, model)
    )
    return Store(spark, out).save("renewal_metrics", summary, file_format="csv")


def renewal_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    cutoff: date = RENEWAL_CUTOFF,
    n_bands: int = 10,
) -> DataFrame:
    """Compare predicted and observed renewal rates on the test set, since spend at risk assumes a calibrated model."""
    examples = models.build_renewal_examples(spark, data_dir, cutoff)
    return metrics.compute_calibration(
        _score_test_set(examples, cutoff, model), n_bands
    )


def renewal_feature_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = RENEWAL_CUTOFF,
    today: date = TODAY,
) -> DataFrame:
    """Measure the drift of each renewal feature since the training cutoff, to decide when to retrain."""
    flagged_bookings = models.read_flagged_bookings(spark, data_dir)
    return drift.compute_feature_drift(
        features.build_current_features(flagged_bookings, cutoff),
        features.build_current_features(flagged_bookings, today),
    )


def predict_renewals(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    today: date = TODAY,
    out: str | None = None,
) -> DataFrame:
    """Score current customers with the saved model and write their probability of renewing within 180 days."""
    scored = _load_or_train_model(spark, data_dir, model, today).predict(
        _build_current_features(spark, data_dir, today)
    )
    predictions = scored.select(
        "customer_id", "n_bookings", "recency_days", "probability", "prediction"
    )
    return Store(spark, out).save("renewal_predictions", predictions)


def explain_renewal_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    today: date = TODAY,
    n_reasons: int = 3,
) -> DataFrame:
    """Return the top reasons for each customer's renewal probability, so staff can see why they are at risk."""
    return reasons.get_top_reasons(
        _load_or_train_model(spark, data_dir, model, today),
        _build_current_features(spark, data_dir, today),
        n_reasons,
    )


def renewal_feature_importance(
    spark: SparkSession, data_dir: str, *, model: str | None = None
) -> DataFrame:
    """Rank the renewal model's features by importance, measured as their share of the total split gain."""
    importances = models.renewal_model(
        spark, data_dir, model, RENEWAL_CUTOFF
    ).importances()
    ranked_features = sorted(
        importances, key=lambda feature: (-importances[feature], feature)
    )
    rows = [
        (feature, importances[feature], rank)
        for rank, feature in enumerate(ranked_features, start=1)
    ]
    return create_local_df(
        spark, rows, "feature string, importance double, rank bigint"
    )


def backtest_renewal_model(
    spark: SparkSession,
    data_dir: str,
    *,
    last: date = RENEWAL_CUTOFF,
    n_cutoffs: int = 3,
) -> DataFrame:
    """Run a walk-forward backtest: train at one cutoff and predict at the next, six months later."""
    cutoffs = [
        month_start(last, -campaigns.MONTHS_BETWEEN_CUTOFFS * offset)
        for offset in reversed(range(n_cutoffs))
    ]
    return campaigns.backtest(models.read_flagged_bookings(spark, data_dir), cutoffs)


def winback_offers(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    recommender: str | None = None,
    today: date = TODAY,
    active_days: int = 365,
    out: str | None = None,
) -> DataFrame:
    """Write recently active customers ranked by spend at risk from churn, each with a recommended package."""
    customers, bookings = read_tables(spark, data_dir, "customers", "bookings")
    active_features = _build_current_features(spark, data_dir, today).filter(
        col("recency_days") <= active_days
    )
    renewal_model, recommender_model, features_df = run_concurrently(
        spark,
        lambda: _load_or_train_model(spark, data_dir, model, today),
        lambda: models.recommender(spark, data_dir, recommender, today),
        lambda: materialize(
            active_features.join(customers, "customer_id", "left_semi")
        ),
    )
    offers = campaigns.build_winback_list(
        renewal_model.predict(features_df),
        retrieve_top_items(recommender_model, k=1),
        bookings.filter(session_before(today)),
    )
    return Store(spark, out).save("winback_offers", offers)


def _load_or_train_model(
    spark: SparkSession, data_dir: str, root: str | None, today: date
) -> RenewalModel:
    """Load the model at `root`, or train one at the latest cutoff whose labels are complete by `today`."""
    return models.renewal_model(
        spark, data_dir, root, month_start(today, -campaigns.MONTHS_BETWEEN_CUTOFFS)
    )


def _build_current_features(
    spark: SparkSession, data_dir: str, today: date
) -> DataFrame:
    return features.build_current_features(
        models.read_flagged_bookings(spark, data_dir), today
    )


def _score_test_set(examples: DataFrame, cutoff: date, root: str | None) -> DataFrame:
    """Score the test set with the model saved at `root`, or with a new model fitted on the training set."""
    store = Store(examples.sparkSession, root)
    model = (
        RenewalModel.load(store)
        if root
        else models.train_renewal_model(examples, cutoff, store)
    )
    models.warn_if_trained_later(model, cutoff)
    return model.predict(examples.filter("split = 'test'"))
