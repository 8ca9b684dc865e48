"""Entity resolution for misspelled debtor IDs, people who share debt IDs, and creditor name variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    length,
    lit,
    struct,
    when,
)

from evenkeel.functions.finance import sum_money
from evenkeel.functions.text import id_number, alphanumeric_name_key
from evenkeel.operators.components import connected_components
from evenkeel.operators.joins import salted_join
from evenkeel.operators.near_matches import single_edit_edges, short_key
from evenkeel.storage.scratch import materialize

# Shorter names that differ in one character are more likely different creditors than typos.
MIN_LENGTH_FOR_TYPOS = 8


def suggest_person_matches(
    staged_forms: DataFrame, admitted_debts: DataFrame
) -> DataFrame:
    """Match each debtor without a form to a person with a valid form, using the numeric part of the ID.

    A match is suggested only when there is exactly one candidate.
    """
    filers = materialize(
        staged_forms.groupBy("person_id").agg(
            bool_or("is_valid").alias("has_valid_form")
        )
    )
    debtors = admitted_debts.groupBy("person_id").agg(
        count("*").alias("debts"), sum_money("balance").alias("total_balance")
    )
    unmatched = materialize(
        debtors.join(filers, "person_id", "left_anti").withColumn(
            "number", id_number("person_id")
        )
    )
    candidates_by_number = (
        filers.filter("has_valid_form")
        .groupBy(id_number("person_id").alias("number"))
        .agg(count("*").alias("candidates"), F.min("person_id").alias("candidate"))
    )
    return salted_join(unmatched, candidates_by_number, ["number"], "left").select(
        "person_id",
        "debts",
        "total_balance",
        coalesce("candidates", lit(0)).alias("candidates"),
        when(col("candidates") == 1, col("candidate")).alias("suggested_person_id"),
    )


def identity_conflict_clusters(debts: DataFrame) -> DataFrame:
    """Cluster the people in cleaned debts who are linked, directly or transitively, by shared debt IDs.

    Each claimant is linked only to the minimum ``person_id`` for that debt ID, so a placeholder ID with a million
    claimants produces a million edges instead of one per pair.
    """
    claims = debts.select("debt_id", "person_id").dropna()
    contested_ids = (
        claims.groupBy("debt_id")
        .agg(
            F.min("person_id").alias("first_claimant"),
            F.max("person_id").alias("last_claimant"),
        )
        .filter("first_claimant != last_claimant")
        .drop("last_claimant")
    )
    contested_claims = materialize(
        salted_join(claims, contested_ids, ["debt_id"]).distinct()
    )
    edges = contested_claims.selectExpr("person_id as a", "first_claimant as b").filter(
        "a != b"
    )
    members = connected_components(edges).withColumnRenamed("node", "person_id")
    clusters = members.groupBy("component").agg(
        F.min("person_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    contested_counts = contested_claims.groupBy("person_id").agg(
        count("*").alias("contested_debts")
    )
    return (
        salted_join(members, clusters, ["component"])
        .drop("component")
        .join(contested_counts, "person_id")
    )


def creditor_name_clusters(
    debts: DataFrame, min_length: int = MIN_LENGTH_FOR_TYPOS
) -> DataFrame:
    """Map each creditor name in cleaned debts to its canonical name, the most frequent variant in its cluster.

    Two names match when their alphanumeric keys are equal, or are one edit apart and at least
    ``min_length`` characters long. Matches are clustered transitively.
    """
    name_counts = debts.groupBy("creditor").agg(count("*").alias("row_count"))
    names = materialize(
        name_counts.withColumn("text", alphanumeric_name_key("creditor"))
    ).filter("text != ''")
    fuzzy_candidates = (
        names.filter(length("text") >= min_length).select("text").distinct()
    )
    components = connected_components(single_edit_edges(fuzzy_candidates))

    nodes = names.select("creditor", "row_count", short_key(col("text")).alias("node"))
    members = salted_join(nodes, components, ["node"], "left")
    members = materialize(
        members.select(
            "creditor", "row_count", coalesce("component", "node").alias("cluster")
        )
    )
    most_frequent = F.min(struct(-col("row_count"), "creditor"))["creditor"]
    clusters = members.groupBy("cluster").agg(
        most_frequent.alias("canonical_name"), count("*").alias("cluster_size")
    )
    return salted_join(members, clusters, ["cluster"]).drop("cluster")


def with_canonical_creditors(debts: DataFrame) -> DataFrame:
    """Replace each creditor name in cleaned debts with its canonical name, if it has one."""
    mapping = (
        creditor_name_clusters(debts)
        .filter("creditor != canonical_name")
        .select("creditor", "canonical_name")
    )
    joined = salted_join(debts, materialize(mapping), ["creditor"], "left")
    return joined.withColumn("creditor", coalesce("canonical_name", "creditor")).drop(
        "canonical_name"
    )
