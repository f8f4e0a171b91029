"""Training pipelines for the recommender and renewal models, starting from the branch extract.

Intermediate files can be inspected and replaced. Jobs ending in `_file` run a single stage: their `data_dir`
is the store written by the previous stage, and they write their output to the same store.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from bookloom.operators.joins import union_all
from bookloom.plans import exports, inputs, models
from bookloom.plans.dates import RENEWAL_CUTOFF, TODAY
from bookloom.recommender import factors, ratings, retrieval
from bookloom.renewal import features, metrics
from bookloom.renewal.model import RenewalModel
from bookloom.runtime import materialize
from bookloom.sources.store import Replace, Store

TRAIN_FILE = "train_ratings"
TEST_FILE = "test_ratings"
NEGATIVES_FILE = "train_ratings_with_negatives"


def train_recommender_from_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Build ratings from the extract, split them, sample negatives, then train and save the recommender.

    Returns one row per user, with a summary of their rows in each file and their top three items from the
    reloaded model.
    """
    store_root = inputs.seeded_store(spark, data_dir, out, ["packages"]).root
    exports.build_ratings_file(spark, data_dir, files=files, out=store_root)
    split_ratings = split_ratings_file(spark, store_root)
    negatives = (
        add_negatives_file(spark, store_root)
        .filter("rating = 0")
        .withColumn("split", lit("negative"))
    )
    recommendations = train_recommender_from_file(spark, store_root)
    return (
        union_all([split_ratings, negatives, recommendations])
        .groupBy("user_id")
        .agg(
            expr("count_if(split = 'train') AS n_train"),
            expr("count_if(split = 'test') AS n_test"),
            expr("sum(rating) AS rating_sum"),
            expr("count_if(split = 'negative') AS n_negatives"),
            expr(
                "sort_array(collect_list(item_id) FILTER (WHERE split = 'test')) AS held_out"
            ),
            expr(
                "sort_array(collect_list((rank, item_id)) FILTER (WHERE rank > 0)).item_id AS recommended"
            ),
        )
    )


def split_ratings_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the package ratings in the store's ratings file 80/20 into train and test files, and read them back."""
    store = Store(spark, data_dir)
    split_files = {"train": TRAIN_FILE, "test": TEST_FILE}
    split_ratings = materialize(
        ratings.split_per_user(
            store.read("ratings").filter("item_type = 'package'").drop("item_type")
        )
    )
    outputs = {
        name: split_ratings.filter(col("split") == split).drop("split")
        for split, name in split_files.items()
    }
    store.publish(
        *(Replace(name, df, file_format="csv") for name, df in outputs.items())
    )
    return union_all(
        store.read(name).withColumn("split", lit(split))
        for split, name in split_files.items()
    )


def add_negatives_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training ratings plus negatives sampled from the store's packages to a new file, and read it back."""
    store = Store(spark, data_dir)
    examples = ratings.with_negatives(
        store.read(TRAIN_FILE), ratings.to_item_catalog(store.read("packages"))
    )
    return store.save(NEGATIVES_FILE, examples, file_format="csv")


def train_recommender_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the recommender on exactly the rows in `NEGATIVES_FILE`, and return each user's top three items."""
    store = Store(spark, data_dir)
    return retrieval.retrieve_top_items(
        factors.fit_implicit_model(store.read(NEGATIVES_FILE)).save(store)
    )


def train_renewal_from_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = RENEWAL_CUTOFF,
    today: date = TODAY,
    files: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Prepare the customer file from the extract, then train and save the renewal model, metrics and predictions.

    Returns one row per customer as of `today`, with their probability of booking again from `today` onward.
    Customers in the prepared file also get that row's label, split and probability.
    """
    store_root = Store(spark, out).root
    bookings = models.prepare_renewal_file(
        inputs.parsed_extract(spark, data_dir, files), cutoff, Store(spark, store_root)
    )
    scored_examples = train_renewal_from_file(spark, store_root)
    store = Store(spark, store_root)
    scored = RenewalModel.load(store).predict(
        features.build_current_features(bookings, today)
    )
    predictions = store.save(
        "renewal_predictions",
        scored.select(
            "customer_id", "n_bookings", "recency_days", "probability", "prediction"
        ),
    )
    predictions = predictions.selectExpr(
        "customer_id", "n_bookings", "recency_days", "probability AS next_probability"
    )
    return scored_examples.join(predictions, "customer_id", "right")


def train_renewal_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the renewal model using only the prepared file, write its test metrics, and score the file's rows."""
    store = Store(spark, data_dir)
    examples = materialize(features.with_split(store.read(models.RENEWAL_FILE)))
    cutoff = date.fromisoformat(store.notes[models.RENEWAL_FILE]["cutoff"])
    scored = models.train_renewal_model(examples, cutoff, store).predict(examples)
    store.save(
        "renewal_metrics",
        metrics.summarize_test_metrics(examples, scored.filter("split = 'test'")),
        file_format="csv",
    )
    return scored.select("customer_id", "label", "split", "probability")
