"""Mixing sources to target weights by repeating and thinning their documents. Only built-in functions are used.

Sizes are summed per source before any shuffle, and each document then decides its own number of copies, so a
source that holds a third of the corpus is no harder than any other. There may be any number of sources.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnull,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from bookloom.llm.corpus import (
    WORD_PATTERN,
    materialize_dimension,
    stored,
    text_or_empty,
)
from bookloom.operators.ordering import with_window_columns

RANDOM_BITS = 53


def compute_sampling_rates(
    docs: DataFrame,
    weights: Sequence[float] | Mapping[str | None, float],
    budget: float,
    max_rate: float,
) -> DataFrame:
    """Per `source`: `source_size` in words, `weight`, `target` size, and `rate`, the copies due per document.

    `weights` maps sources to weights, with 0 for any other; or it is a pattern that repeats over the sources in
    order of their names. Null is a source of its own and comes last. Sources share `budget` times the size of
    the corpus by weight. No target exceeds `max_rate` times its source's size; the excess goes to the others,
    as far as they have room. A source without words gets a rate of 0.
    """
    sources = stored(
        docs.groupBy("source").agg(F.sum(_word_count()).alias("source_size"))
    )
    sources = _with_source_weights(sources, weights).withColumn(
        "limit", col("source_size") * float(max_rate)
    )
    sources = stored(sources.withColumn("full_at", try_divide("limit", "weight")))

    # Targets rise together as a level times their weight, and stop at their limits in the order of `full_at`.
    # Supposing that all sources before one are full never overstates the level, and one such guess is right.
    size, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    filling = with_window_columns(
        sources.filter("weight > 0").withColumn("key", _source_sort_key()),
        [],
        ["full_at", "key"],
        totals={"limits": "limit", "weights": "weight"},
    )
    left_over = budget * (size or 0) - expr("limits - limit")
    level = filling.agg(
        F.max(try_divide(left_over, (weight or 0) - expr("weights - weight")))
    ).first()[0]
    target = least("limit", col("weight") * (level or 0.0))
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.select(
        "source", "source_size", "weight", target.alias("target"), rate.alias("rate")
    )


def plan_mix(docs: DataFrame, rates: DataFrame, seed: int = 42) -> DataFrame:
    """For each row: `doc_id`, `size`, its source's `source_size` and `target`, the words `taken`, and `n_copies`.

    A document gets the whole part of its source's rate in copies, and one more with the probability of the
    fraction. The draw is a hash of the seed and the id, or the text if the id is null, so reruns agree and so do
    repeated rows. A null text has size 0. A source that `rates` lacks gets no copies. Other columns are ignored.
    """
    rows = _with_copy_counts(
        docs, rates, seed, col("doc_id"), _word_count().alias("size")
    )
    return rows.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * n_copies AS taken",
        "n_copies",
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 42) -> DataFrame:
    """Each row of `docs`, with all its columns, as many times as `plan_mix` says."""
    rows = _with_copy_counts(docs, rates, seed, struct("*").alias("row"))
    return rows.select(
        "row", explode(array_repeat(lit(0), col("n_copies").cast("int")))
    ).select("row.*")


def _with_copy_counts(
    docs: DataFrame, rates: DataFrame, seed: int, *columns: Column
) -> DataFrame:
    bits = xxhash64(
        lit(seed), col("doc_id").cast("bigint"), when(isnull("doc_id"), col("text"))
    )
    draw = shiftrightunsigned(bits, 64 - RANDOM_BITS) / float(1 << RANDOM_BITS)
    rows = docs.select(*columns, _source_sort_key().alias("key"), draw.alias("draw"))
    by_key = materialize_dimension(
        rates.select(_source_sort_key().alias("key"), "source_size", "target", "rate")
    )
    n_copies = expr("coalesce(floor(rate) + int(draw < rate - floor(rate)), 0)")
    return by_key.join_to(rows, "key", "draw", "left").withColumn("n_copies", n_copies)


def _with_source_weights(
    sources: DataFrame, weights: Sequence[float] | Mapping[str | None, float]
) -> DataFrame:
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("Give at least one weight, and no negative ones.")
    if isinstance(weights, Mapping):
        choices = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*choices, lit(0.0)))
    ranked = with_window_columns(
        sources.withColumn("key", _source_sort_key()), [], ["key"], number="number"
    )
    weight = lit([float(weight) for weight in weights])[
        ((col("number") - 1) % len(weights)).cast("int")
    ]
    return ranked.select(*sources.columns, weight.alias("weight"))


def _word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")


def _source_sort_key() -> Column:
    """A key that is never null, and sorts like the source with null last."""
    return coalesce(concat(lit("0"), "source"), lit("1"))
