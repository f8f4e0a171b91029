"""Connected components by alternating star contractions (Kiveris et al., SoCC 2014).

Edges always point from the larger id to the smaller one. The number of iterations is logarithmic in the
longest path, and no step collects all neighbours of a high-degree node in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from bookloom.operators.joins import salted_join
from bookloom.runtime import materialize, new_run_folder, choose_partition_count

EDGE_SCHEMA = "node bigint, root bigint"
MIN_EDGES_PER_TASK = 10_000


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return `(node, root)` for every non-root node, where `root` is the smallest id in its component."""
    spark = df.sparkSession
    edges = df.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = materialize(edges.filter("node != root"))
    n_partitions = choose_partition_count(spark, edges.count(), MIN_EDGES_PER_TASK)
    while True:
        # Contract before the shuffle so that each task emits at most one edge per node, regardless of its degree.
        edges_by_node = edges.mapInArrow(contract, EDGE_SCHEMA).repartition(
            n_partitions, "node"
        )
        # Unlike a checkpoint, writing to Parquet also resets the size estimates that self-joins inflate.
        path = new_run_folder(spark)
        edges_by_node.mapInArrow(contract, EDGE_SCHEMA).write.parquet(path)
        edges = spark.read.schema(EDGE_SCHEMA).parquet(path)

        adjacency = edges.selectExpr(
            "stack(2, node, root, root, node) AS (id, neighbour)"
        )
        neighbour_bounds = adjacency.groupBy("id").agg(
            F.min("neighbour").alias("lowest"), F.max("neighbour").alias("highest")
        )
        if neighbour_bounds.filter("lowest < id AND lowest != highest").isEmpty():
            return edges.distinct()
        new_roots = neighbour_bounds.selectExpr(
            "id AS root", "least(id, lowest) AS lowest"
        )
        edges = salted_join(edges, new_roots, ["root"], spread_by=["node"]).selectExpr(
            "node", "lowest AS root"
        )


def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each non-root node to the smallest id in its local component."""
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    ids, endpoints = np.unique(np.concatenate(edge_arrays, axis=1), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(ids))
    yield pa.record_batch({"node": ids[is_non_root], "root": ids[parent[is_non_root]]})
