"""Join helpers for skewed keys and for inputs whose size is only known at runtime."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from bookloom.runtime import materialize, get_shuffle_partitions

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_KEYS = 3_000_000
MIN_HOT_KEY_ROWS = 20_000
SAMPLES_PER_HOT_KEY = 50
MAX_KEY_RANGES = 32


@dataclass(frozen=True)
class Dimension:
    """A derived lookup table and its row count, which determines the join strategy."""

    rows: DataFrame
    n_rows: int

    @classmethod
    def of(cls, df: DataFrame) -> Dimension:
        materialized = materialize(df)
        return cls(materialized, materialized.count())

    def select(self, *expressions: str) -> Dimension:
        return Dimension(self.rows.selectExpr(*expressions), self.n_rows)

    def join_to(
        self, facts: DataFrame, key: str, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join to `facts` with a broadcast join if this table is small enough, or a salted join otherwise."""
        if self.n_rows <= MAX_BROADCAST_ROWS:
            return facts.join(broadcast(self.rows), key, how)
        return salted_join(facts, self.rows, [key], [spread_by], how)

    def join_partitioned(
        self, facts: DataFrame, key: str, partition_col: str, n_partitions: int
    ) -> DataFrame:
        """Inner join into `n_partitions` by `partition_col`. A broadcast table is joined after that shuffle."""
        if self.n_rows <= MAX_BROADCAST_ROWS:
            return self.join_to(
                facts.repartition(n_partitions, partition_col),
                key,
                spread_by=partition_col,
            )
        return self.join_to(facts, key, spread_by=partition_col).repartition(
            n_partitions, partition_col
        )


def key_hash_in(keys: Sequence[str], hashes: Collection[int]) -> Column:
    """Return a predicate that checks whether the `xxhash64` of the key columns is in `hashes`."""
    return expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def estimate_hot_key_shares(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map the hash of each hot key to its estimated share of rows. A hot key fills over half an average partition.

    A single pass over a small sample computes the per-key counts and the total. There can be at most two hot keys
    per partition, which bounds the rows collected. Estimation errors only affect load balance.
    """
    max_hot_keys = 2 * get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / MIN_HOT_KEY_ROWS)
    counts = (
        df.select(xxhash64(*keys).alias("key"))
        .sample(fraction, seed=0)
        .rollup("key")
        .count()
    )
    frequent_keys = counts.filter(col("count") > MIN_HOT_KEY_ROWS * fraction)
    counts_by_hash = dict(
        frequent_keys.orderBy(desc("count")).limit(max_hot_keys + 1).collect()
    )
    n_sampled = counts_by_hash.pop(None, 0)
    return {
        key: count / n_sampled
        for key, count in counts_by_hash.items()
        if count * max_hot_keys > n_sampled
    }


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `facts` to a `dimension` with few rows per key, salting hot keys to spread them across tasks.

    Fact rows with a hot key are salted by a hash of `spread_by`, and only those keys' dimension rows are
    replicated. Unlike AQE skew join handling, this also works when the dimension is an aggregate or when the
    join's partitioning is reused. `facts` is read twice, so it should be stored or materialized.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A salted join repeats dimension rows, so it can't be a {how} join."
        )
    hot_key_shares = estimate_hot_key_shares(facts, keys)
    if not hot_key_shares:
        return facts.join(dimension, list(keys), how)
    n_salts = math.ceil(
        4 * get_shuffle_partitions(facts.sparkSession) * max(hot_key_shares.values())
    )
    salts_per_key = when(key_hash_in(keys, hot_key_shares), n_salts).otherwise(1)
    key_casts = {key: col(key).cast(facts.schema[key].dataType) for key in keys}
    salted_facts = facts.withColumn("_salt", pmod(F.hash(*spread_by), salts_per_key))
    replicated_dimension = dimension.withColumns(key_casts).withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_facts.join(replicated_dimension, [*keys, "_salt"], how).drop("_salt")


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate of a few ranges that cover every value of the integer column `key` in `df`.

    A semi-join alone still scans all of a large table. This predicate is pushed down to the scan, enabling data
    skipping on tables roughly sorted by key. `df` is read twice, so it should be stored or cached.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    bucket = expr(f"{key} DIV {(max_key - min_key) // MAX_KEY_RANGES + 1}L")
    ranges = sorted(df.groupBy(bucket).agg(F.min(key), F.max(key)).dropna().collect())
    return expr(
        " OR ".join(
            f"{key} >= {lower}L AND {key} <= {upper}L" for _, lower, upper in ranges
        )
    )


def build_key_set(keys: DataFrame) -> DataFrame:
    """Deduplicate a single integer column and broadcast it if small enough, so filtering by it avoids a shuffle."""
    distinct_keys = Dimension.of(keys.distinct())
    return (
        broadcast(distinct_keys.rows)
        if distinct_keys.n_rows <= MAX_BROADCAST_KEYS
        else distinct_keys.rows
    )


def upsert_by_key(
    existing: DataFrame, incoming: DataFrame, key: str, keys: DataFrame | None = None
) -> DataFrame:
    """Upsert `incoming` into `existing`, replacing all rows with a matching key.

    Pass `keys` to also delete keys that have no incoming row; it must then include all incoming keys too.
    """
    replaced_keys = (incoming if keys is None else keys).select(key)
    return (
        existing.join(replaced_keys, key, "left_anti")
        .unionByName(incoming)
        .select(existing.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
