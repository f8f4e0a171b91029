"""Feature drift detection between the renewal model's training data and current customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from bookloom.renewal.features import FEATURES

# Counts, durations and amounts use log2 bins by default. These features have custom binning.
BIN_EXPRESSIONS = {
    "addon_rate": "floor(addon_rate * 5)",
    "last_package": "last_package",
    "single_booking": "single_booking",
}

# Conventional thresholds for the population stability index (PSI).
SHIFTING, DRIFTED = 0.1, 0.25


def compute_feature_drift(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (`psi`) between two customer sets, with a `verdict`.

    Every bin count is smoothed by adding 0.5 in both sets, so that empty bins keep the index finite.
    """
    bins_sql = ", ".join(
        f"'{name}', string({BIN_EXPRESSIONS.get(name, f'length(bin(floor(greatest({name}, 0)) + 1))')})"
        for name in FEATURES
    )
    combined = reference.selectExpr(*FEATURES, "false AS is_current").union(
        current.selectExpr(*FEATURES, "true")
    )
    bin_counts = (
        combined.selectExpr(
            "is_current", f"stack({len(FEATURES)}, {bins_sql}) AS (feature, band)"
        )
        .groupBy("feature", "band")
        .agg(
            expr("count_if(NOT is_current) + 0.5D AS before"),
            expr("count_if(is_current) + 0.5D AS after"),
        )
    )
    feature_window = Window.partitionBy("feature")
    proportions = bin_counts.withColumns(
        {
            column: col(column) / F.sum(column).over(feature_window)
            for column in ("before", "after")
        }
    )
    feature_psi = proportions.groupBy("feature").agg(
        count("*").alias("n_bands"),
        expr("sum((after - before) * ln(after / before)) AS psi"),
    )
    verdict_sql = f"CASE WHEN psi >= {DRIFTED} THEN 'drifted' WHEN psi >= {SHIFTING} THEN 'shifting' ELSE 'stable' END"
    return feature_psi.withColumn("verdict", expr(verdict_sql))
