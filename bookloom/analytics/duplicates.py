"""Entity resolution: find customer accounts that may belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    min_by,
    negative,
    nullif,
    struct,
)

from bookloom.functions import text
from bookloom.operators.components import connected_components
from bookloom.operators.joins import salted_join
from bookloom.runtime import materialize

# Match weights, in log-odds, for two accounts that share a contact. Relatives share contacts too, so even a
# private contact needs a similar name. Each additional account with the same contact or name lowers the score.
PRIOR_LOG_ODDS = -8.0
PRIVATE_CONTACT_WEIGHT = 6.0
UNIQUE_NAME_WEIGHT = 6.0
NAME_EDIT_WEIGHT = -0.75
LOG_CONTACT_FREQUENCY_WEIGHT = -1.5
LOG_NAME_FREQUENCY_WEIGHT = -0.5
MAX_NAME_EDIT_DISTANCE = 3
SCORE_FLOOR = 0.01


def extract_normalized_contacts(customers: DataFrame) -> DataFrame:
    """Return one row per account and non-empty contact, normalized to `email:...` or `phone:...`."""
    email = concat(lit("email:"), nullif(lower(text.strip("email")), lit("")))
    phone = concat(lit("phone:"), text.digits("phone"))
    return customers.withColumn("contact", explode(array(email, phone))).filter(
        "contact IS NOT NULL"
    )


def link_accounts(customers: DataFrame) -> DataFrame:
    """Group accounts transitively connected by shared emails or phones, using their smallest id as the group id.

    Each account is linked only to the smallest id with the same contact, so the edge count stays linear rather
    than quadratic for widely shared contacts such as the front desk's phone number.
    """
    contacts = materialize(
        extract_normalized_contacts(customers).select("customer_id", "contact")
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("first_id"), count("*").alias("n_holders"))
        .filter("n_holders > 1")
    )
    edges = salted_join(
        contacts, shared_contacts, ["contact"], spread_by=["customer_id"]
    )
    components = connected_components(edges, "customer_id", "first_id")
    group_sizes = components.groupBy("root").agg((count("*") + 1).alias("group_size"))
    roots = group_sizes.withColumn("node", col("root"))
    grouped = salted_join(
        components, group_sizes, ["root"], spread_by=["node"]
    ).unionByName(roots)
    return customers.join(
        grouped, col("customer_id") == col("node"), "left"
    ).selectExpr(
        "customer_id",
        "coalesce(root, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def propose_merges(
    customers: DataFrame, bookings: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Return one row per account to merge, with the surviving account and the highest-scoring match.

    Accounts connected by matches scoring at least `min_score` are treated as one person. The account with the
    most bookings survives, with ties going to the oldest (smallest id).
    """
    matches = materialize(score_matches(customers, min_score))
    components = connected_components(matches, "customer_id", "matched_id")
    evidence_columns = ["score", "name_edits", "shared_contact", "n_holders"]
    symmetric_pairs_sql = "stack(2, customer_id, matched_id, matched_id, customer_id) AS (node, matched_id)"
    best_match_expr = min_by(
        struct("matched_id", *evidence_columns), struct(negative("score"), "matched_id")
    )
    best_matches = (
        matches.selectExpr(symmetric_pairs_sql, *evidence_columns)
        .groupBy("node")
        .agg(best_match_expr.alias("best"))
    )
    booking_counts = bookings.groupBy(col("customer_id").alias("node")).count()
    accounts = materialize(
        best_matches.join(components, "node", "left")
        .join(booking_counts, "node", "left")
        .selectExpr(
            "node AS customer_id",
            "coalesce(root, node) AS person",
            "coalesce(count, 0) AS n_bookings",
            "best.*",
        )
    )
    merge_targets = accounts.groupBy("person").agg(
        min_by("customer_id", struct(negative("n_bookings"), "customer_id")).alias(
            "merge_into"
        )
    )
    proposals = salted_join(
        accounts, merge_targets, ["person"], spread_by=["customer_id"]
    ).filter("customer_id != merge_into")
    return proposals.select(
        "customer_id", "merge_into", "n_bookings", "matched_id", *evidence_columns
    )


def score_matches(customers: DataFrame, min_score: float) -> DataFrame:
    """Return account pairs that share a contact and have a match `score` (0 to 1) of at least `min_score`."""
    pairs = _generate_candidate_pairs(customers, min_score)
    compared = pairs.selectExpr(
        "*", "rarest.*", "bigint(levenshtein(name, other.name)) AS name_edits"
    )
    is_similar_sql = f"name_edits <= {MAX_NAME_EDIT_DISTANCE} AND 3 * name_edits < least(length(name), length(other.name))"
    frequency_penalty_sql = f"{LOG_NAME_FREQUENCY_WEIGHT} * ln(greatest(n_namesakes, other.n_namesakes, 2) - 1)"
    score_sql = _build_score_sql(
        f"if({is_similar_sql}, {UNIQUE_NAME_WEIGHT} + {NAME_EDIT_WEIGHT} * name_edits + {frequency_penalty_sql}, 0)"
    )
    scored = compared.selectExpr(
        "customer_id",
        "other.customer_id AS matched_id",
        f"{score_sql} AS score",
        "name_edits",
        "contact AS shared_contact",
        "n_holders",
    )
    return scored.filter(col("score") >= min_score)


def _generate_candidate_pairs(customers: DataFrame, min_score: float) -> DataFrame:
    """Pair each account with every `other` candidate account, along with their `rarest` shared contact.

    The contact is the blocking key, and all pairs in a block are compared, so no match is missed. `min_score`
    bounds the block size regardless of the data: 15 at 0.5, 63 at 0.1 and about 300 at 0.01.
    """
    if min_score < SCORE_FLOOR:
        raise ValueError(
            f"Below a score of {SCORE_FLOOR}, strangers with a common contact would match."
        )
    normalized = customers.withColumn("name", lower(text.squeeze("full_name")))
    contacts = materialize(
        extract_normalized_contacts(normalized).select("customer_id", "name", "contact")
    )
    # Skip contacts shared by so many accounts that even identical, unique names could not reach `min_score`.
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(count("*").alias("n_holders"))
        .filter(
            f"n_holders > 1 AND {_build_score_sql(UNIQUE_NAME_WEIGHT)} >= {min_score}"
        )
    )
    candidates = materialize(
        salted_join(contacts, shared_contacts, ["contact"], spread_by=["customer_id"])
    )
    name_counts = normalized.groupBy("name").agg(count("*").alias("n_namesakes"))
    candidates = materialize(
        salted_join(candidates, name_counts, ["name"], spread_by=["customer_id"])
    )
    other_candidates = candidates.select(
        "contact", struct("customer_id", "name", "n_namesakes").alias("other")
    )
    return (
        candidates.join(other_candidates, "contact")
        .filter("other.customer_id < customer_id")
        .groupBy("customer_id", "name", "n_namesakes", "other")
        .agg(F.min(struct("n_holders", "contact")).alias("rarest"))
    )


def _build_score_sql(name_log_odds: str | float) -> str:
    contact_log_odds = (
        f"{PRIVATE_CONTACT_WEIGHT} + {LOG_CONTACT_FREQUENCY_WEIGHT} * ln(n_holders - 1)"
    )
    return f"1 / (1 + exp(-({PRIOR_LOG_ODDS} + {contact_log_odds} + {name_log_odds})))"
