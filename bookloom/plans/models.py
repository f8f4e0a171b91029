"""Load the models and tables used by scoring jobs, building them first if no store path is given."""

from __future__ import annotations

import warnings
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bookloom.analytics import popularity
from bookloom.functions.measures import last_month_before_cutoff
from bookloom.recommender import factors, ratings
from bookloom.recommender.model import RatingModel
from bookloom.renewal import features
from bookloom.renewal.model import RenewalModel, fit_renewal_model
from bookloom.runtime import materialize
from bookloom.sources import extract
from bookloom.sources.store import Replace, Store
from bookloom.sources.tables import read_tables

RENEWAL_FILE = "renewal_table"


class LeakageWarning(UserWarning):
    """Warns of data leakage when a saved model is used with an as-of date earlier than its training cutoff."""


def train_recommender(
    spark: SparkSession, data_dir: str, cutoff: date | None, store: Store
) -> RatingModel:
    """Fit the package recommender on sessions before `cutoff` (all sessions if None) and return the saved model."""
    bookings, packages = read_tables(spark, data_dir, "bookings", "packages")
    model = factors.fit_ranker(
        ratings.build_training_ratings(bookings, cutoff),
        ratings.to_item_catalog(packages),
    )
    return replace(model, cutoff=cutoff).save(store)


def recommender(
    spark: SparkSession, data_dir: str, root: str | None, cutoff: date | None
) -> RatingModel:
    store = Store(spark, root)
    model = (
        RatingModel.load(store)
        if root
        else train_recommender(spark, data_dir, cutoff, store)
    )
    warn_if_trained_later(model, cutoff)
    return model


def warn_if_trained_later(model: RatingModel | RenewalModel, day: date | None) -> None:
    if model.cutoff and day and model.cutoff > day:
        message = f"The model was trained at {model.cutoff}, so its results as of {day} are too good."
        warnings.warn(message, LeakageWarning, stacklevel=3)


def load_or_build_monthly_tables(
    spark: SparkSession, data_dir: str, root: str | None, today: date
) -> Store:
    """Return a store with the monthly tables. Without `root`, build only the rows needed for serving on `today`."""
    store = Store(spark, root)
    if not root:
        bookings, booking_addons = read_tables(
            spark, data_dir, "bookings", "booking_addons"
        )
        last_month_dfs = popularity.filter_to_month(
            bookings, booking_addons, last_month_before_cutoff(today)
        )
        store.publish(
            Replace(
                popularity.PACKAGE_POPULARITY_TABLE,
                popularity.compute_package_popularity(bookings),
            ),
            Replace(
                popularity.ADDON_POPULARITY_TABLE,
                popularity.compute_addon_popularity(*last_month_dfs),
            ),
            Replace(
                popularity.COOCCURRENCE_TABLE,
                popularity.compute_cooccurrence(*last_month_dfs),
            ),
        )
    return store


def read_flagged_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_addon_flag(
        *read_tables(spark, data_dir, "bookings", "booking_addons")
    )


def build_renewal_examples(
    spark: SparkSession, data_dir: str, cutoff: date
) -> DataFrame:
    """Return each customer's features, label and split assignment as of `cutoff`."""
    return materialize(
        features.with_split(
            features.build_labelled_features(
                read_flagged_bookings(spark, data_dir), cutoff
            )
        )
    )


def prepare_renewal_file(parsed: DataFrame, cutoff: date, store: Store) -> DataFrame:
    """Write labelled customer features as CSV, with the cutoff as metadata, and return the extract's bookings."""
    bookings = materialize(extract.extract_bookings(parsed))
    features.warn_if_horizon_incomplete(bookings, cutoff)
    features_write = Replace(
        RENEWAL_FILE,
        features.build_labelled_features(bookings, cutoff),
        file_format="csv",
    )
    store.publish(
        extract.quarantine(parsed),
        features_write,
        notes={RENEWAL_FILE: {"cutoff": cutoff.isoformat()}},
    )
    return bookings


def train_renewal_model(
    examples: DataFrame, cutoff: date, store: Store
) -> RenewalModel:
    """Fit the renewal model on the training split for `cutoff` and return the saved model."""
    return replace(
        fit_renewal_model(examples.filter("split = 'train'")), cutoff=cutoff
    ).save(store)


def renewal_model(
    spark: SparkSession, data_dir: str, root: str | None, cutoff: date
) -> RenewalModel:
    store = Store(spark, root)
    if root:
        return RenewalModel.load(store)
    return train_renewal_model(
        build_renewal_examples(spark, data_dir, cutoff), cutoff, store
    )
