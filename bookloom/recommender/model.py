"""A fitted rating model: `score = mean + user bias + item bias + user factors . item factors`."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, zeroifnull

from bookloom.operators.joins import Dimension
from bookloom.recommender.cells import build_cells
from bookloom.sources.store import Replace, Store

# Number of pseudo-ratings at the mean, which shrink the bias of items and users with few ratings (Koren, TKDD 2010).
ITEM_DAMPING = 10.0
USER_DAMPING = 15.0

MODEL_NAME = "recommender"


@dataclass(frozen=True)
class RatingModel:
    """Model parameters as tables keyed by the original ids, so neither table needs id indexing or has to fit in memory.

    `users` has `user_id`, `n_ratings` and `bias`; `items` has the same columns keyed by `item_id`. A latent
    factor model adds `factors` to both, adds the `rated` items and their `weights` to `users`, and is saved
    with `cells`, its item index. `cutoff` is the exclusive end date of the training ratings, if any.
    """

    mean: float
    users: DataFrame
    items: Dimension
    settings: dict[str, Any] = field(default_factory=dict)
    cutoff: date | None = None
    cells: DataFrame | None = None

    @property
    def n_factors(self) -> int:
        return self.settings.get("n_factors", 0)

    def index(self) -> DataFrame:
        """Return the stored item index, or build one from the items with at least one rating."""
        if self.cells is not None:
            return self.cells
        return build_cells(self.items.rows.filter("n_ratings > 0"), self.items.n_rows)

    def save(self, store: Store, name: str = MODEL_NAME) -> RatingModel:
        """Publish the tables and settings atomically, so readers never mix two fits, and return the reloaded model."""
        tables = {"users": self.users, "items": self.items.rows} | (
            {"cells": self.index()} if self.n_factors else {}
        )
        metadata = {
            "mean": self.mean,
            "n_items": self.items.n_rows,
            "settings": self.settings,
        }
        metadata["cutoff"] = self.cutoff and self.cutoff.isoformat()
        store.publish(
            *(Replace(f"{name}_{suffix}", df) for suffix, df in tables.items()),
            notes={name: metadata},
        )
        return self.load(store, name)

    @classmethod
    def load(cls, store: Store, name: str = MODEL_NAME) -> RatingModel:
        users = store.read(f"{name}_users")
        items = store.read(f"{name}_items")
        metadata = store.notes[name]
        cutoff = (
            date.fromisoformat(metadata["cutoff"]) if metadata.get("cutoff") else None
        )
        cells = store.read(f"{name}_cells") if f"{name}_cells" in store else None
        return cls(
            metadata["mean"],
            users,
            Dimension(items, metadata["n_items"]),
            metadata["settings"],
            cutoff,
            cells,
        )

    @classmethod
    def from_terms(
        cls, users: DataFrame, items: DataFrame, ratings: DataFrame
    ) -> RatingModel:
        """Build a model from externally trained `bias` and `factors`, keyed by `user_id` and `item_id`.

        Items with null parameters are dropped. Null user parameters are filled with zeros, so those users rank
        items by bias. Every remaining item is a candidate, whether or not it appears in `ratings`.
        """
        items = items.dropna(subset=["bias", "factors"]).selectExpr(
            "item_id", "1L AS n_ratings", "bias", "factors"
        )
        n_items, n_factors = items.selectExpr(
            "count(*)", "coalesce(max(size(factors)), 1)"
        ).first()
        rated_items = ratings.groupBy("user_id").agg(
            collect_set("item_id").alias("rated")
        )
        users = users.join(rated_items, "user_id", "left").selectExpr(
            "user_id",
            "coalesce(bias, 0) AS bias",
            f"coalesce(slice(factors, 1, {n_factors}), array_repeat(0D, {n_factors})) AS factors",
            "coalesce(rated, array()) AS rated",
        )
        return cls(0.0, users, Dimension(items, n_items), {"n_factors": n_factors})

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add `score`, `known_user` and `known_item` to distinct user-item pairs. Parameters of unknown ids default to 0."""

        def build_param_exprs(entity: str) -> list[str]:
            return [
                f"{entity}_id",
                f"bias AS {entity}_bias",
                *([f"factors AS {entity}_factors"] if self.n_factors else []),
            ]

        with_user_params = pairs.join(
            self.users.selectExpr(*build_param_exprs("user")), "user_id", "left"
        )
        with_all_params = self.items.select(*build_param_exprs("item")).join_to(
            with_user_params, "item_id", spread_by="user_id", how="left"
        )
        affinity = dot_product("user_factors", "item_factors", self.n_factors)
        return with_all_params.select(
            *pairs.columns,
            (
                self.mean
                + zeroifnull("user_bias")
                + zeroifnull("item_bias")
                + zeroifnull(affinity)
            ).alias("score"),
            col("user_bias").isNotNull().alias("known_user"),
            col("item_bias").isNotNull().alias("known_item"),
        )


def dot_product(left: str, right: str, length: int) -> Column:
    """Return the dot product of two array columns, unrolled so that it stays in whole-stage codegen."""
    return expr(
        " + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(length)) or "0D"
    )
