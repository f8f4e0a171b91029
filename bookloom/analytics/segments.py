"""Customer segmentation by recency, frequency and monetary value (RFM), for targeting."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    rint,
    stddev_pop,
    struct,
)

from bookloom.functions.draws import SEED
from bookloom.functions.measures import money_sum, session_before
from bookloom.runtime import materialize, choose_partition_count

RFM_COLUMNS = ("recency_days", "n_bookings", "total_spend")

# Grid cell width, in standard deviations. Customers in the same cell are clustered as one weighted point.
GRID_STEP = 0.02
MIN_POINTS_PER_TASK = 5_000


def segment_customers(
    bookings: DataFrame, as_of_date: date, n_clusters: int = 5, seed: int = SEED
) -> DataFrame:
    """Cluster customers with k-means on standardised log RFM features; cluster 1 has the highest mean spend.

    The model is fitted on a fine grid of weighted points, whose size levels off as the customer count grows, so
    the iterations never rescan the customers. Each customer is then assigned to the nearest centroid.
    """
    customers = materialize(
        bookings.filter(session_before(as_of_date))
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of_date), F.max("session_date"))
            .cast("bigint")
            .alias("recency_days"),
            count("*").alias("n_bookings"),
            money_sum("total_price").alias("total_spend"),
        )
    )
    features = _standardise_features(customers)
    grid = materialize(
        customers.groupBy(
            array(
                *(rint(feature / GRID_STEP) * GRID_STEP for feature in features)
            ).alias("cell")
        ).count()
    )
    n_cells = grid.count()
    if n_cells < 2:
        return customers.withColumn("cluster", lit(1).cast("bigint"))

    # Partition and sort deterministically, so the seeded initialisation and the resulting clusters don't depend
    # on how the bookings are stored.
    repartitioned = grid.repartition(
        choose_partition_count(grid.sparkSession, n_cells, MIN_POINTS_PER_TASK), "cell"
    )
    weighted_points = repartitioned.sortWithinPartitions("cell").withColumn(
        "features", array_to_vector("cell")
    )
    k_means = KMeans(
        k=min(n_clusters, n_cells),
        seed=seed,
        weightCol="count",
        maxIter=50,
        tol=GRID_STEP / 4,
    )
    model = k_means.fit(weighted_points)
    predictions = model.transform(
        customers.withColumn("features", array_to_vector(array(*features)))
    )

    cluster_spend = (
        predictions.groupBy("prediction")
        .agg(avg("total_spend").alias("mean"))
        .collect()
    )
    clusters_by_spend = [
        row.prediction
        for row in sorted(cluster_spend, key=lambda row: (-row.mean, row.prediction))
    ]
    return predictions.select(
        *customers.columns,
        array_position(lit(clusters_by_spend), col("prediction")).alias("cluster"),
    )


def _standardise_features(customers: DataFrame) -> list[Column]:
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_COLUMNS
    ]
    stats = customers.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    ]
