"""Detect duplicate debts reported under the same ID or under different IDs."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, upper, when

from evenkeel.functions.text import is_non_empty
from evenkeel.operators.ordered import with_previous_row


def duplicate_conflicts(staged_debts: DataFrame) -> DataFrame:
    """Return one row per duplicate debt ID, classifying its records as identical or conflicting."""

    def has_conflict(*columns: str) -> Column:
        return F.min(struct(*columns)) != F.max(struct(*columns))

    person_count = count_distinct("person_id")
    conflict_kind = (
        when(person_count > 1, "different_people")
        .when(has_conflict("balance", "installment"), "different_amounts")
        .when(
            has_conflict("person_id", "creditor", "creditor_type", "installment_count"),
            "different_details",
        )
        .otherwise("identical")
    )
    duplicates = staged_debts.filter("debt_id is not null and id_occurrences > 1")
    return duplicates.groupBy("debt_id").agg(
        count("*").alias("occurrences"),
        person_count.alias("people"),
        count_distinct("batch").alias("batches"),
        F.min("balance").alias("min_balance"),
        F.max("balance").alias("max_balance"),
        conflict_kind.alias("conflict_kind"),
    )


def double_billing(
    admitted_debts: DataFrame, tolerance_pct: Decimal | int = 1
) -> DataFrame:
    """Find likely duplicate debts with different IDs but the same person, creditor and installment.

    Each debt is compared only with the previous one in its group, ordered by balance, and matches if its balance is
    at most ``tolerance_pct`` percent higher. This keeps the number of comparisons linear in the group size.
    """
    candidates = admitted_debts.filter(
        is_non_empty("creditor") & (col("installment") > 0)
    ).select(
        "debt_id",
        "person_id",
        "creditor",
        "installment",
        "balance",
        upper("creditor").alias("creditor_key"),
    )
    partition_by = ["person_id", "installment", "creditor_key"]
    order_by = ["balance", "debt_id"]
    paired = with_previous_row(candidates, partition_by, order_by, columns=order_by)
    matches = paired.filter(
        col("balance") * 100 <= col("previous.balance") * lit(100 + tolerance_pct)
    )
    match_columns = {
        "twin_debt_id": col("previous.debt_id"),
        "twin_balance": col("previous.balance"),
    }
    return matches.withColumns(match_columns).drop("creditor_key", "previous")
