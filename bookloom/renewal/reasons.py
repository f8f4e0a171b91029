"""Feature contributions that explain each customer's predicted probability."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, lit, log, zip_with

from bookloom.functions.constants import constant
from bookloom.renewal.model import RenewalModel


def with_feature_contributions(
    model: RenewalModel, features_df: DataFrame
) -> DataFrame:
    """Add `probability`, `baseline` and `effects` (one contribution per feature) using a saved model.

    Each split on a customer's decision path changes the expected prediction, and that change is attributed to
    the split's feature (Saabas, 2014). The baseline and the contributions sum to the predicted log-odds.
    """
    zero_contributions = constant([0.0] * len(model.features), "array<double>")
    if model.trees is None:
        scored_df = model.predict(features_df).drop("prediction")
        log_odds = log(col("probability") / (1 - col("probability")))
        return scored_df.withColumns(
            {"baseline": log_odds, "effects": zero_contributions}
        )
    baseline, leaf_contributions = _compute_leaf_contributions(model, features_df)
    predictions_df = (
        model.trees.copy().setLeafCol("leaves").transform(model.encode(features_df))
    )
    leaf_lookup = constant(leaf_contributions, "array<array<array<double>>>")
    tree_contributions = zip_with(
        leaf_lookup,
        vector_to_array("leaves"),
        lambda tree, leaf: tree[leaf.cast("int")],
    )
    contributions = aggregate(
        tree_contributions,
        zero_contributions,
        lambda acc, x: zip_with(acc, x, lambda a, b: a + b),
    )
    probability = vector_to_array("probability")[1].alias("probability")
    return predictions_df.select(
        *features_df.columns,
        probability,
        lit(baseline).alias("baseline"),
        contributions.alias("effects"),
    )


def get_top_reasons(
    model: RenewalModel, features_df: DataFrame, n_reasons: int = 3
) -> DataFrame:
    """Return each customer's top `n_reasons` features by absolute contribution, with value and direction."""
    reason_structs = ", ".join(
        f"struct(-abs(effects[{i}]) AS order, '{name}' AS feature, string({name}) AS value, effects[{i}] AS effect)"
        for i, name in enumerate(model.features)
    )
    top_reasons_expr = f"posexplode(slice(sort_array(array({reason_structs})), 1, {n_reasons})) AS (index, reason)"
    return (
        with_feature_contributions(model, features_df)
        .selectExpr("customer_id", "probability", top_reasons_expr)
        .selectExpr(
            "customer_id",
            "probability",
            "index + 1L AS rank",
            "reason.feature",
            "reason.value AS feature_value",
            "reason.effect AS log_odds_effect",
            "CASE WHEN reason.effect > 0 THEN 'raises' WHEN reason.effect < 0 THEN 'lowers' ELSE 'none' END AS direction",
        )
    )


def _compute_leaf_contributions(
    model: RenewalModel, features_df: DataFrame
) -> tuple[float, list[list[list[float]]]]:
    """Return the baseline and the contributions indexed by tree, leaf and feature.

    The tree hyperparameters bound the number of nodes collected to the driver.
    """
    if model.trees_folder is None:
        raise ValueError(
            "Reasons are read from the stored trees, so save and load the model first."
        )
    node_rows = (
        features_df.sparkSession.read.parquet(f"{model.trees_folder}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes = {(node.treeID, node.id): node for node in node_rows}
    # The weighted sum of the tree predictions is half the log-odds.
    scales = [2 * weight for weight in model.trees.treeWeights]

    def traverse(
        tree_id: int, node_id: int, contributions: list[float]
    ) -> list[list[float]]:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return [contributions]
        leaf_contributions = []
        for child_id in (node.leftChild, node.rightChild):
            child_contributions = list(contributions)
            child_contributions[node.split.featureIndex] += scales[tree_id] * (
                nodes[tree_id, child_id].prediction - node.prediction
            )
            leaf_contributions += traverse(tree_id, child_id, child_contributions)
        return leaf_contributions

    baseline = sum(
        scale * nodes[tree_id, 0].prediction for tree_id, scale in enumerate(scales)
    )
    return baseline, [
        traverse(tree_id, 0, [0.0] * len(model.features))
        for tree_id in range(len(scales))
    ]
