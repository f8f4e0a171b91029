"""Binary classification metrics for renewal prediction, where `label` 1 means the customer renewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, floor, least, lit

from bookloom.operators.ordering import with_window_columns
from bookloom.runtime import materialize


def compute_confusion_metrics(
    labelled: DataFrame, rules: Mapping[int, str], key: str
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 for each rule in a single pass.

    `rules` maps a value of the `key` column to the SQL condition under which renewal is predicted.
    """
    counts_sql = ", ".join(
        f"""struct({value}L AS {key},
                   count_if(({rule}) AND label = 1) AS tp, count_if(({rule}) AND label = 0) AS fp,
                   count_if(NOT ({rule}) AND label = 1) AS fn, count_if(NOT ({rule}) AND label = 0) AS tn)"""
        for value, rule in rules.items()
    )
    return labelled.selectExpr(f"inline(array({counts_sql}))").selectExpr(
        "*",
        "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, tp + fn) AS recall",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
    )


def compute_roc_auc(labelled: DataFrame, score_columns: Sequence[str]) -> DataFrame:
    """Return one row with `n_positive`, `n_negative` and each score column's exact ROC AUC under its own name.

    Ties count as one half, and the AUC is null if only one class is present. Customers are counted per
    distinct score, and each positive contributes the running count of lower-scored negatives, which avoids
    both a pairwise join and binning. The score columns must have a common numeric type.
    """
    score_counts = materialize(
        labelled.unpivot("label", list(score_columns), "scorer", "score")
        .groupBy("scorer", "score")
        .agg(
            expr("count_if(label = 1) AS positives"),
            expr("count_if(label = 0) AS negatives"),
        )
    )
    cumulative_counts = with_window_columns(
        score_counts, ["scorer"], ["score"], totals={"negatives_so_far": "negatives"}
    )
    # Twice the number of concordant pairs, as a decimal because it overflows 64 bits at a few billion customers.
    concordant_pairs_sql = "CAST(positives AS decimal(18,0)) * CAST(2 * negatives_so_far - negatives AS decimal(19,0))"
    return cumulative_counts.selectExpr(
        f"coalesce(sum(positives), 0) DIV {len(score_columns)} AS n_positive",
        f"coalesce(sum(negatives), 0) DIV {len(score_columns)} AS n_negative",
        *(
            f"try_divide(double(sum({concordant_pairs_sql}) FILTER (WHERE scorer = '{name}')), 2D * n_positive * n_negative) AS {name}"
            for name in score_columns
        ),
    )


def compute_model_and_recency_auc(scored: DataFrame) -> DataFrame:
    """Compute the ROC AUC of the model's probability (`auc`) and of the recency baseline (`recency_auc`)."""
    scores = scored.selectExpr(
        "label", "probability AS auc", "double(-recency_days) AS recency_auc"
    )
    return compute_roc_auc(scores, ["auc", "recency_auc"])


def summarize_test_metrics(
    all_customers: DataFrame, scored_test: DataFrame
) -> DataFrame:
    """Return one row with renewal counts for `all_customers`, plus confusion metrics and AUCs for the test set."""
    test = materialize(
        scored_test.select("label", "prediction", "probability", "recency_days")
    )
    population = all_customers.selectExpr(
        "struct(count(*) AS n_customers, count_if(label = 1) AS n_renewed)"
    )
    auc_metrics = compute_model_and_recency_auc(test).selectExpr(
        "struct(auc, recency_auc)"
    )
    confusion = compute_confusion_metrics(test, {1: "prediction = 1"}, key="rule").drop(
        "rule"
    )
    return confusion.withColumns(
        {"population": population.scalar(), "areas": auc_metrics.scalar()}
    ).selectExpr(
        "population.*", "tp + fp + fn + tn AS n_test", *confusion.columns, "areas.*"
    )


def compute_calibration(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the mean predicted probability and the observed renewal rate per probability bin."""
    probability_bin = least(floor(col("probability") * n_bins) + 1, lit(n_bins)).alias(
        "band"
    )
    return scored.groupBy(probability_bin).agg(
        count("*").alias("n_customers"),
        avg("probability").alias("mean_probability"),
        avg("label").alias("renewal_rate"),
    )
