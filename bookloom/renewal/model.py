"""Gradient-boosted tree model that predicts each customer's renewal probability."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from bookloom.functions.draws import SEED
from bookloom.operators.joins import Dimension
from bookloom.renewal.features import FEATURES
from bookloom.runtime import run_concurrently, materialize, choose_partition_count
from bookloom.sources.store import Replace, Store

MODEL_NAME = "renewal_model"
RATES_TABLE = "renewal_package_rates"

GBT_PARAMS = {
    "maxIter": 12,
    "maxDepth": 3,
    "stepSize": 0.25,
    "minInstancesPerNode": 20,
    "maxBins": 64,
}
MIN_CUSTOMERS_PER_TASK = 10_000
THRESHOLD = 0.5


@dataclass(frozen=True)
class RenewalModel:
    """A fitted GBT classifier with its target encoding, feature schema and training `cutoff`.

    `last_package` is target-encoded as the package's smoothed renewal rate in the training data, so it is
    a single feature for any catalog size; unseen packages get the `base_rate`. If the training set was
    empty, `trees` is None and every customer gets the base rate.
    """

    trees: GBTClassificationModel | None
    package_rates: Dimension
    base_rate: float
    features: dict[str, str] = field(default_factory=lambda: dict(FEATURES))
    trees_folder: str | None = None
    cutoff: date | None = None

    def save(self, store: Store) -> RenewalModel:
        """Commit the trees and encoding atomically, so readers never mix two fits, and return the reloaded model."""
        folder = store.new_folder("renewal_trees") if self.trees else None
        prepared, _ = run_concurrently(
            store.spark,
            lambda: store.prepare(Replace(RATES_TABLE, self.package_rates.rows)),
            lambda: self.trees.save(folder) if folder else None,
        )
        metadata = {
            "trees": folder.removeprefix(store.root) if folder else None,
            "n_packages": self.package_rates.n_rows,
            "base_rate": self.base_rate,
            "features": self.features,
            "cutoff": self.cutoff and self.cutoff.isoformat(),
        }
        store.commit(prepared, notes={MODEL_NAME: metadata})
        return self.load(store)

    @classmethod
    def load(cls, store: Store) -> RenewalModel:
        rates = store.read(RATES_TABLE)
        metadata = store.notes[MODEL_NAME]
        folder = store.root + metadata["trees"] if metadata["trees"] else None
        trees = GBTClassificationModel.load(folder) if folder else None
        cutoff = (
            date.fromisoformat(metadata["cutoff"]) if metadata.get("cutoff") else None
        )
        return cls(
            trees,
            Dimension(rates, metadata["n_packages"]),
            metadata["base_rate"],
            metadata["features"],
            folder,
            cutoff,
        )

    def encode(self, inputs: DataFrame) -> DataFrame:
        """Add the `features` vector. Raises `ValueError` if the inputs don't match the model's feature schema."""
        input_types = dict(inputs.dtypes)
        if mismatched := {
            name: dtype
            for name, dtype in self.features.items()
            if input_types.get(name) != dtype
        }:
            raise ValueError(
                f"The model needs these inputs, which are missing or of another type: {mismatched}"
            )
        with_rates = self.package_rates.join_to(
            inputs, "last_package", spread_by="customer_id", how="left"
        )
        rate_sql = f"coalesce(package_rate, {self.base_rate!r}D)"
        features_sql = ", ".join(
            rate_sql if name == "last_package" else f"double({name})"
            for name in self.features
        )
        return with_rates.select(
            *inputs.columns,
            array_to_vector(expr(f"array({features_sql})")).alias("features"),
        )

    def predict(self, inputs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add the renewal `probability` and a `prediction` that is 1 if the probability is at least `threshold`."""
        encoded = self.encode(inputs)
        if self.trees:
            scored = self.trees.transform(encoded)
            probability = vector_to_array("probability")[1]
        else:
            scored = encoded
            probability = lit(self.base_rate)
        with_probability = scored.select(
            *inputs.columns, probability.alias("probability")
        )
        return with_probability.withColumn(
            "prediction", (col("probability") >= threshold).cast("bigint")
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its share of the total split gain."""
        scores = (
            self.trees.featureImportances.toArray()
            if self.trees
            else [0.0] * len(self.features)
        )
        return {name: float(score) for name, score in zip(self.features, scores)}


def fit_renewal_model(
    train: DataFrame, package_smoothing: float = 100.0, seed: int = SEED
) -> RenewalModel:
    """Fit the target encoding and the GBT classifier on labelled customers. `train` should be materialized."""
    package_stats = materialize(
        train.groupBy("last_package").agg(
            count("*").alias("n"), F.sum("label").alias("renewed")
        )
    )
    n_packages, n_customers, base_rate = package_stats.selectExpr(
        "count(*)", "coalesce(sum(n), 0)", "coalesce(sum(renewed) / sum(n), 0.5D)"
    ).first()
    smoothed_rate = (col("renewed") + package_smoothing * base_rate) / (
        col("n") + package_smoothing
    )
    encoder = RenewalModel(
        None,
        Dimension(
            package_stats.select("last_package", smoothed_rate.alias("package_rate")),
            n_packages,
        ),
        base_rate,
    )
    if n_customers == 0:
        return encoder
    # Split candidates come from a seeded sample, so fixed partitioning and row order make the fit reproducible.
    n_partitions = choose_partition_count(
        train.sparkSession, n_customers, MIN_CUSTOMERS_PER_TASK
    )
    partitioned = (
        encoder.encode(train)
        .repartition(n_partitions, "customer_id")
        .sortWithinPartitions("customer_id")
    )
    return RenewalModel(
        GBTClassifier(seed=seed, **GBT_PARAMS).fit(partitioned),
        encoder.package_rates,
        base_rate,
    )
