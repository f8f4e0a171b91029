"""Matrix factorization with biases, fitted by weighted alternating least squares (Koren, Bell and Volinsky, 2009).

MLlib's ALS has no biases or weights, requires 32-bit ids, and collects all ratings of an item in one task,
which doesn't scale to a small catalog with billions of customers. This implementation groups the ratings by
user once. In each pass, a task solves for its own users and computes their partial sums of each item's normal
equations, so only one small vector per item and task is shuffled. If the catalog is too large to broadcast,
item parameters are shuffled to the users in the same way, once per item and user block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bool_or,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from bookloom.functions.draws import SEED, uniform
from bookloom.operators.joins import Dimension, upsert_by_key
from bookloom.operators.matrices import (
    matrix_to_lists,
    lists_to_matrix,
    fit_ridge,
    build_normal_equations,
    solve_ridge,
)
from bookloom.recommender.model import ITEM_DAMPING, USER_DAMPING, RatingModel
from bookloom.recommender.ratings import USER_ITEM_KEY, with_negatives
from bookloom.runtime import (
    choose_bounded_partition_count,
    run_concurrently,
    materialize,
)

# Up to this many items, item parameters are broadcast in each pass. Above it, each user block gets only those it needs.
MAX_BROADCAST_ITEMS = 200_000
MAX_EXAMPLES_PER_BLOCK = 200_000
MIN_EXAMPLES_PER_TASK = 20_000
MAX_EXAMPLES_PER_TASK = 3_000_000
INIT_SCALE = 0.35

ITEM_PARAMS_SCHEMA = "item_id string, terms array<double>"
ITEM_EQUATIONS_SCHEMA = "item_id string, sums array<double>, has_negatives boolean"
USER_PARAMS_SCHEMA = (
    "user_id bigint, terms array<double>, rated array<string>, weights array<double>"
)


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters. `item_penalty` is scaled by the user count, so the same values suit any number of users."""

    n_factors: int = 16
    negatives: int = 4
    n_passes: int = 5
    user_penalty: float = 2.0
    item_penalty: float = 0.003
    seed: int = SEED

    @property
    def user_penalties(self) -> np.ndarray:
        return np.array([USER_DAMPING] + [self.user_penalty] * self.n_factors)


PACKAGE_SETTINGS = FactorSettings()

# Preferences vary less for add-ons than for packages, so add-on factors are regularized more strongly.
ADDON_SETTINGS = FactorSettings(n_factors=8, item_penalty=0.028)


def fit_ranker(
    ratings: DataFrame,
    catalog: DataFrame | None = None,
    settings: FactorSettings = PACKAGE_SETTINGS,
) -> RatingModel:
    """Fit a model as in `fit_implicit_model`, on `ratings` plus negatives sampled from `catalog`.

    `ratings` should be materialized. Without a catalog, negatives are sampled from the rated items.
    """
    return fit_rankers(ratings, catalog, [settings])[0]


def fit_rankers(
    ratings: DataFrame, catalog: DataFrame | None, grid: Sequence[FactorSettings]
) -> list[RatingModel]:
    """Fit one `fit_ranker` model per entry in `grid`. Entries with the same `negatives` and `seed` share examples."""
    items = (
        materialize(ratings.select("item_id").distinct())
        if catalog is None
        else catalog
    )
    n_ratings = ratings.count()

    def fit_sampling_group(
        negatives: int, seed: int
    ) -> list[tuple[FactorSettings, RatingModel]]:
        subgrid = [
            settings
            for settings in grid
            if (settings.negatives, settings.seed) == (negatives, seed)
        ]
        examples = _to_preferences(with_negatives(ratings, items, negatives, seed))
        return list(zip(subgrid, _fit(examples, n_ratings * (1 + negatives), subgrid)))

    sampling_configs = sorted(
        {(settings.negatives, settings.seed) for settings in grid}
    )
    results = run_concurrently(
        ratings.sparkSession,
        *(partial(fit_sampling_group, *config) for config in sampling_configs),
    )
    models_by_settings = dict(pair for pairs in results for pair in pairs)
    return [models_by_settings[settings] for settings in grid]


def fit_implicit_model(
    examples: DataFrame, settings: FactorSettings = PACKAGE_SETTINGS
) -> RatingModel:
    """Fit an implicit-feedback model on stored ratings and negative samples, which have a rating of 0.

    The target is 1 for a rated item and 0 for a negative, and the rating is the confidence weight (Hu, Koren
    and Volinsky, 2008), which ranks much better than predicting the counts. An item with no negatives, such
    as one removed from the catalog, would score highly for every user. Its parameters therefore get a prior
    toward a score of 0, weighted by the average number of negatives of the other items.
    """
    return _fit(_to_preferences(examples), examples.count(), [settings])[0]


def update_users(
    model: RatingModel, ratings: DataFrame, catalog: DataFrame
) -> tuple[RatingModel, DataFrame]:
    """Fold in new and changed users from their current `ratings`, leaving all other parameters fixed.

    Only items rated in training are used. Also returns the `state` of each user with such ratings:
    `new`, `changed` or `kept`.
    """
    settings = FactorSettings(**model.settings)
    items = model.items.rows
    trained_items = Dimension(
        items.filter("n_ratings > 0").select("item_id"), model.items.n_rows
    )
    ratings = materialize(
        trained_items.join_to(ratings, "item_id", spread_by="user_id")
    )
    current_ratings = ratings.groupBy("user_id").agg(
        sort_array(collect_list(struct("item_id", "rating"))).alias("now")
    )
    state_expr = "CASE WHEN rated IS NULL THEN 'new' WHEN rated = now.item_id AND weights = now.rating THEN 'kept' END"
    user_states = current_ratings.join(model.users, "user_id", "left")
    user_states = materialize(
        user_states.selectExpr("user_id", f"coalesce({state_expr}, 'changed') AS state")
    )

    ratings_to_refit = ratings.join(
        user_states.filter("state != 'kept'"), "user_id", "left_semi"
    )
    known_catalog = materialize(catalog.join(items, "item_id", "left_semi"))
    examples = _to_preferences(
        with_negatives(
            ratings_to_refit, known_catalog, settings.negatives, settings.seed
        )
    )
    user_blocks = _UserBlocks(examples, ratings.count() * (1 + settings.negatives))
    item_params = items.selectExpr("item_id", "array_prepend(factors, bias) AS terms")
    solve_users = partial(
        _solve_user_params, _UserSolver(model.mean, settings.user_penalties)
    )
    user_params = user_blocks.apply(
        solve_users, item_params, model.items.n_rows, USER_PARAMS_SCHEMA
    )
    users = upsert_by_key(
        model.users, materialize(_unpack_user_params(user_params, settings)), "user_id"
    )
    return replace(model, users=users), user_states


def fit_rating_predictor(
    ratings: DataFrame, settings: FactorSettings = PACKAGE_SETTINGS
) -> RatingModel:
    """Fit an explicit-feedback model that predicts ratings. Negatives are omitted, as they would bias it downward."""
    examples = ratings.selectExpr(*USER_ITEM_KEY, "rating AS target", "1D AS weight")
    return _fit(examples, ratings.count(), [replace(settings, negatives=0)])[0]


def _fit(
    examples: DataFrame, n_examples: int, grid: Sequence[FactorSettings]
) -> list[RatingModel]:
    """Fit one model per entry in `grid`. Throughout, `terms` is a user's or item's parameters: bias, then factors."""
    user_blocks = _UserBlocks(examples, n_examples)
    totals = materialize(_aggregate_item_totals(user_blocks.profiles))
    n_items, n_users, mean, avg_negatives = totals.selectExpr(
        "count(*)",
        "coalesce(sum(n_users), 0)",
        "coalesce(sum(total) / sum(weight), 0)",
        "coalesce(avg(nullif(n_negatives, 0)), 0)",
    ).first()
    user_blocks.prepare_passes(n_items)

    def fit_model(settings: FactorSettings) -> RatingModel:
        item_penalties = np.array(
            [ITEM_DAMPING] + [settings.item_penalty * n_users] * settings.n_factors
        )

        solver = _UserSolver(mean, settings.user_penalties)
        items = _init_item_params(totals, mean, settings)
        for _ in range(settings.n_passes if n_items else 0):
            partial_sums = user_blocks.apply(
                partial(_build_item_equations, solver),
                items,
                n_items,
                ITEM_EQUATIONS_SCHEMA,
            )
            equations = partial_sums.groupBy("item_id").agg(
                vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"),
                when(bool_or("has_negatives"), 0.0)
                .otherwise(avg_negatives)
                .alias("prior"),
            )
            items = equations.mapInArrow(
                partial(_solve_items, item_penalties, mean), ITEM_PARAMS_SCHEMA
            )

        items = materialize(items)
        return RatingModel(
            mean,
            _unpack_user_params(
                user_blocks.apply(
                    partial(_solve_user_params, solver),
                    items,
                    n_items,
                    USER_PARAMS_SCHEMA,
                ),
                settings,
            ),
            Dimension(
                items.join(totals, "item_id").selectExpr(
                    "item_id", "n_ratings", *_bias_and_factor_exprs(settings)
                ),
                n_items,
            ),
            asdict(settings),
        )

    return run_concurrently(
        examples.sparkSession, *(partial(fit_model, settings) for settings in grid)
    )


def _to_preferences(examples: DataFrame) -> DataFrame:
    return examples.selectExpr(
        *USER_ITEM_KEY, "sign(rating) AS target", "greatest(rating, 1D) AS weight"
    )


def _bias_and_factor_exprs(settings: FactorSettings) -> list[str]:
    return ["terms[0] AS bias", f"slice(terms, 2, {settings.n_factors}) AS factors"]


def _unpack_user_params(users: DataFrame, settings: FactorSettings) -> DataFrame:
    return users.selectExpr(
        "user_id",
        "bigint(size(rated)) AS n_ratings",
        *_bias_and_factor_exprs(settings),
        "rated",
        "weights",
    )


class _UserBlocks:
    """Training examples grouped by user, with item parameters supplied by broadcast or cogroup."""

    def __init__(self, examples: DataFrame, n_examples: int):
        spark = examples.sparkSession
        n_partitions = choose_bounded_partition_count(
            spark, n_examples, MIN_EXAMPLES_PER_TASK, MAX_EXAMPLES_PER_TASK
        )
        example_struct = struct(
            *(name for name in examples.columns if name != "user_id")
        )
        by_user = examples.repartition(n_partitions, "user_id").groupBy("user_id")
        self.profiles = materialize(
            by_user.agg(sort_array(collect_list(example_struct)).alias("examples"))
        )
        self._block = pmod(
            F.hash("user_id"),
            lit(max(n_partitions, n_examples // MAX_EXAMPLES_PER_BLOCK + 1)),
        )
        self._packed: DataFrame | None = None
        # Work per example is so small that task startup would dominate, so use few tasks, in multiples of the core count.
        n_cores = spark.sparkContext.defaultParallelism
        self._tasks_per_pass = n_cores * (
            n_examples // (n_cores * MAX_EXAMPLES_PER_TASK) + 1
        )

    def prepare_passes(self, n_items: int) -> None:
        """Serialize each user batch to one binary value, so Spark doesn't convert every example to Arrow on each pass."""
        if n_items <= MAX_BROADCAST_ITEMS:
            self._packed = materialize(
                self.profiles.coalesce(self._tasks_per_pass).mapInArrow(
                    _serialize_batches, "users binary"
                )
            )

    def apply(
        self,
        batch_fn: Callable[[pa.Table, pa.RecordBatch], pa.RecordBatch],
        items: DataFrame,
        n_items: int,
        schema: str,
    ) -> DataFrame:
        """Apply `batch_fn` to each batch of users, passing the `terms` of at least the items that batch references."""
        if n_items <= MAX_BROADCAST_ITEMS:
            broadcast_items = items.sparkSession.sparkContext.broadcast(items.toArrow())
            source, read_batches = (
                (self.profiles, iter)
                if self._packed is None
                else (self._packed, _deserialize_batches)
            )
            return source.mapInArrow(
                lambda batches: (
                    batch_fn(broadcast_items.value, batch)
                    for batch in read_batches(batches)
                ),
                schema,
            )

        def process_block(users: pa.Table, terms: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [
                    batch_fn(terms, batch)
                    for batch in users.combine_chunks().to_batches()
                ]
            )

        # All passes of a fit are part of one query plan, so they reuse the same shuffle of the users.
        blocks = self.profiles.withColumn("block", self._block).groupBy("block")
        return blocks.cogroup(
            self._requests.join(items, "item_id").groupBy("for_block")
        ).applyInArrow(process_block, schema)

    @cached_property
    def _requests(self) -> DataFrame:
        """Distinct (block, item) pairs for routing item parameters. Even a hot item appears only once per block."""
        block_items = self.profiles.select(
            self._block.alias("for_block"), explode("examples.item_id").alias("item_id")
        )
        return materialize(block_items.distinct())


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch of profiles to a compressed Arrow IPC stream with dictionary-encoded item ids."""
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    for profiles in batches:
        examples, user_indices = _flatten_examples(profiles)
        fields = [
            examples.field("item_id").dictionary_encode(),
            examples.field("target"),
            examples.field("weight"),
        ]
        encoded = pa.StructArray.from_arrays(fields, ["item_id", "target", "weight"])
        user_batch = pa.record_batch(
            {
                "user_id": profiles["user_id"],
                "examples": _group_by_user(encoded, user_indices, len(profiles)),
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, user_batch.schema, options=options) as writer:
            writer.write_batch(user_batch)
        yield pa.record_batch({"users": [sink.getvalue().to_pybytes()]})


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["users"]:
            yield from pa.ipc.open_stream(
                payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
            )


def _aggregate_item_totals(profiles: DataFrame) -> DataFrame:
    """Aggregate examples per item. `n_users` counts each user on their first item only, so it sums to the user count."""
    return (
        profiles.selectExpr("posexplode(examples) AS (at, example)")
        .groupBy("example.item_id")
        .agg(
            expr("count_if(example.target > 0) AS n_ratings"),
            expr("count_if(example.target = 0) AS n_negatives"),
            expr("count_if(at = 0) AS n_users"),
            expr("sum(example.weight) AS weight"),
            expr("sum(example.weight * example.target) AS total"),
        )
    )


def _init_item_params(
    totals: DataFrame, mean: float, settings: FactorSettings
) -> DataFrame:
    """Initialize each item's bias to its damped mean residual, and its factors to small random values."""
    bias = (col("total") - col("weight") * mean) / (col("weight") + ITEM_DAMPING)
    random_factors = transform(
        sequence(lit(1), lit(settings.n_factors)),
        lambda factor_index: INIT_SCALE
        * (uniform("factors", "item_id", factor_index, seed=settings.seed) - 0.5),
    )
    return totals.select("item_id", array_prepend(random_factors, bias).alias("terms"))


@dataclass(frozen=True)
class _UserSolver:
    """Solves for the parameters of a batch of users, holding the item parameters fixed."""

    mean: float
    penalties: np.ndarray

    def solve(self, items: pa.Table, profiles: pa.RecordBatch) -> np.ndarray:
        examples, user_indices = _flatten_examples(profiles)
        item_ids = examples.field("item_id").dictionary_encode()
        item_indices = pc.index_in(item_ids.dictionary, items["item_id"]).to_numpy()[
            item_ids.indices.to_numpy()
        ]
        item_params = lists_to_matrix(items["terms"], len(self.penalties))
        return fit_ridge(
            user_indices,
            *self.regression(examples, item_params, item_indices),
            self.penalties,
        )

    def regression(
        self,
        examples: pa.StructArray,
        fixed_params: np.ndarray,
        row_indices: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Build the regression inputs: subtract the fixed side's bias from the target and replace it with an intercept."""
        targets = (
            examples.field("target").to_numpy()
            - self.mean
            - fixed_params[row_indices, 0]
        )
        design_matrix = np.column_stack(
            [np.ones(len(fixed_params)), fixed_params[:, 1:]]
        )
        return design_matrix, row_indices, targets, examples.field("weight").to_numpy()


def _flatten_examples(profiles: pa.RecordBatch) -> tuple[pa.StructArray, np.ndarray]:
    """Return the flattened examples of a batch, and the row index of each example's user."""
    return (
        profiles["examples"].flatten(),
        pc.list_parent_indices(profiles["examples"]).to_numpy(),
    )


def _group_by_user(
    values: pa.Array, user_indices: np.ndarray, n_users: int
) -> pa.ListArray:
    """Group flat values into one list per user. This is the inverse of `_flatten_examples`."""
    return pa.ListArray.from_arrays(
        np.searchsorted(user_indices, np.arange(n_users + 1)).astype(np.int32), values
    )


def _build_item_equations(
    step: _UserSolver, terms: pa.Table, profiles: pa.RecordBatch
) -> pa.RecordBatch:
    examples, user_indices = _flatten_examples(profiles)
    item_ids = examples.field("item_id").dictionary_encode()
    sums = build_normal_equations(
        item_ids.indices.to_numpy(),
        *step.regression(examples, step.solve(terms, profiles), user_indices),
    )
    has_negatives = (
        np.bincount(
            item_ids.indices.to_numpy(), examples.field("target").to_numpy() == 0
        )
        > 0
    )
    return pa.record_batch(
        {
            "item_id": item_ids.dictionary,
            "sums": matrix_to_lists(sums),
            "has_negatives": has_negatives,
        }
    )


def _solve_items(
    penalties: np.ndarray, mean: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Normal equations for one pseudo-observation in which the item's factors are zero and its bias cancels the mean.
    prior_equations = np.eye(len(penalties), len(penalties) + 1)
    prior_equations[0, -1] = -mean
    for batch in batches:
        sums = lists_to_matrix(batch["sums"], prior_equations.size) + np.outer(
            batch["prior"].to_numpy(), prior_equations
        )
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "terms": matrix_to_lists(solve_ridge(sums, penalties)),
            }
        )


def _solve_user_params(
    step: _UserSolver, terms: pa.Table, profiles: pa.RecordBatch
) -> pa.RecordBatch:
    examples, user_indices = _flatten_examples(profiles)
    is_rated = examples.field("target").to_numpy() > 0
    rated_examples = examples.filter(is_rated)
    rated_user_indices = user_indices[is_rated]
    return pa.record_batch(
        {
            "user_id": profiles["user_id"],
            "terms": matrix_to_lists(step.solve(terms, profiles)),
            "rated": _group_by_user(
                rated_examples.field("item_id").cast(terms["item_id"].type),
                rated_user_indices,
                len(profiles),
            ),
            "weights": _group_by_user(
                rated_examples.field("weight"), rated_user_indices, len(profiles)
            ),
        }
    )
