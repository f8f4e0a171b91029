"""Ranks, running totals and lag/lead values over groups of any size.

A window function sends each group to a single task. That is fine for groups bounded by a catalog or the
calendar, but not for the bookings of the walk-in account or a ranking of all customers. `with_window_columns`
range-partitions the rows into equal-sized buckets, evaluates the window within each bucket, and corrects the
results across bucket boundaries using a carry-over table with at most two rows per bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    get,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from bookloom.operators.joins import key_hash_in
from bookloom.runtime import cached, get_shuffle_partitions

MIN_SLICE_ROWS = 2_000
MAX_RANGE_BUCKETS = 20_000
SAMPLES_PER_BUCKET = 20

# Scores equal to this many decimal places are ties, so that floating-point summation order never decides a rank.
SCORE_DECIMALS = 9


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group with their rank. Spark applies the group limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return (
        df.withColumn(rank, row_number)
        .filter(col(rank) <= k)
        .withColumn(rank, col(rank).cast("bigint"))
    )


def order_by_score_desc(score_col: str, tie_break_col: str) -> list[Column]:
    """Return sort expressions for descending score, ordering near-equal scores by `tie_break_col`."""
    return [F.round(score_col, SCORE_DECIMALS).desc(), col(tie_break_col)]


def with_window_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    number: str | None = None,
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns per group, or globally if `group_cols` is empty, without creating skewed partitions.

    `order_cols` sort ascending and must uniquely identify a row within its group. `number` names a 1-based row
    number column. The mappings go from output column to source column: `totals` adds running sums that include
    the current row, and `previous` and `following` add lag and lead values. `df` is read several times, so it
    should be stored or materialized.
    """
    outputs: list[_RunningTotal | _OffsetValue] = [
        _RunningTotal(name, col(source)) for name, source in (totals or {}).items()
    ]
    if number:
        outputs.append(_RunningTotal(number, lit(1)))
    if previous:
        outputs.append(_OffsetValue("_previous", previous, offset=1))
    if following:
        outputs.append(_OffsetValue("_following", following, offset=-1))

    bounds = _sample_range_bounds(df, group_cols, order_cols)
    is_split_group = (
        key_hash_in(group_cols, {bound.group for bound in bounds})
        if group_cols and bounds
        else lit(True)
    )
    bucketed = _with_range_bucket(
        df, when(is_split_group, struct(*group_cols, *order_cols)), bounds
    )
    window = Window.partitionBy(*group_cols, "_slice").orderBy(*order_cols)
    result = bucketed.withColumns(
        {output.name: output.within_piece(window) for output in outputs}
    )

    if bounds:
        # A piece is a split group's rows in one bucket. Each bound creates at most two, so the carry-over is small.
        piece_aggregates = (
            bucketed.filter(is_split_group)
            .groupBy(*group_cols, "_slice")
            .agg(*(output.of_piece(order_cols) for output in outputs))
        )
        cross_bucket_window = Window.partitionBy(*group_cols).orderBy("_slice")
        piece_key = struct(*group_cols, "_slice")
        carry_values = struct(
            *(output.from_other_pieces(cross_bucket_window) for output in outputs)
        )
        carry_over = piece_aggregates.select(
            piece_key.alias("_piece"), carry_values.alias("_seam")
        )
        corrected_cols = {
            output.name: output.patched().cast(result.schema[output.name].dataType)
            for output in outputs
        }
        result = result.join(
            broadcast(carry_over), piece_key == col("_piece"), "left"
        ).withColumns(corrected_cols)
    return result.select(*df.columns, *(output.selection for output in outputs))


class _RunningTotal:
    """A running sum, computed within each piece and offset by the totals of the group's preceding pieces."""

    def __init__(self, name: str, value: Column):
        self.name = self.selection = name
        self.value = value

    def within_piece(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def of_piece(self, order_cols: Sequence[str]) -> Column:
        return F.sum(self.value).alias(self.name)

    def from_other_pieces(self, window: WindowSpec) -> Column:
        return (
            F.sum(self.name)
            .over(window.rowsBetween(Window.unboundedPreceding, -1))
            .alias(self.name)
        )

    def patched(self) -> Column:
        return expr(
            f"coalesce({self.name} + _seam.{self.name}, {self.name}, _seam.{self.name})"
        )


class _OffsetValue:
    """Values lagged by `offset` rows. At a piece boundary, they come from the nearest row of the adjacent piece.

    The values are wrapped in a struct to distinguish a missing row from a row with null values.
    """

    def __init__(self, name: str, fields: Mapping[str, str], offset: int):
        self.name = name
        self.selection = f"{name}.*"
        self.offset = offset
        self.values = struct(
            *(col(source).alias(field) for field, source in fields.items())
        )

    def within_piece(self, window: WindowSpec) -> Column:
        return lag(self.values, self.offset).over(window)

    def of_piece(self, order_cols: Sequence[str]) -> Column:
        boundary_agg = max_by if self.offset > 0 else min_by
        return boundary_agg(self.values, struct(*order_cols)).alias(self.name)

    def from_other_pieces(self, window: WindowSpec) -> Column:
        return lag(self.name, self.offset).over(window).alias(self.name)

    def patched(self) -> Column:
        return coalesce(self.name, f"_seam.{self.name}")


def _sample_range_bounds(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> list[Row]:
    """Sample evenly spaced range bounds in the sort order. They only affect load balance, never the result.

    `df` is read once, at a sampling rate sufficient for the smallest buckets. The size of that sample determines
    how far it is downsampled.
    """
    sort_keys = df.select(struct(*group_cols, *order_cols).alias("place"))
    with cached(
        sort_keys.sample(min(1.0, SAMPLES_PER_BUCKET / MIN_SLICE_ROWS), seed=0)
    ) as sample:
        n_sampled = sample.count()
        n_buckets = min(
            n_sampled // SAMPLES_PER_BUCKET,
            4 * get_shuffle_partitions(df.sparkSession),
            MAX_RANGE_BUCKETS,
        )
        if n_buckets < 2:
            return []
        subsample = sample.sample(n_buckets * SAMPLES_PER_BUCKET / n_sampled, seed=1)
        sorted_keys = subsample.agg(array_sort(collect_list("place")).alias("all"))
        bounds = sorted_keys.select(posexplode("all").alias("n", "place")).filter(
            f"(n + 1) % {SAMPLES_PER_BUCKET} = 0"
        )
        group_hash = (
            xxhash64(*(f"place.{name}" for name in group_cols))
            if group_cols
            else lit(0)
        )
        return bounds.select(
            to_json("place").alias("place"), group_hash.alias("group")
        ).collect()


def _with_range_bucket(
    df: DataFrame, place: Column, bounds: Sequence[Row]
) -> DataFrame:
    """Add `_slice`, the number of bounds at or before the sort key `place`, by binary search. Null keys get 0."""
    bucketed = df.withColumns({"_place": place, "_slice": lit(0)})
    bounds_array = from_json(
        lit(f"[{','.join(bound.place for bound in bounds)}]"),
        ArrayType(bucketed.schema["_place"].dataType),
    )
    for bit in reversed(range(max(1, len(bounds).bit_length()))):
        candidate_bucket = expr(f"_slice + {1 << bit}")
        is_bound_reached = get(bounds_array, candidate_bucket - 1) <= col("_place")
        bucketed = bucketed.withColumn(
            "_slice", when(is_bound_reached, candidate_bucket).otherwise(col("_slice"))
        )
    return bucketed.drop("_place")
