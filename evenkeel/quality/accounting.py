"""Reconciliation reports on processing outcomes by record, person and source file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from evenkeel.functions.finance import sum_money
from evenkeel.operators.joins import equi_join
from evenkeel.operators.stacking import union_with_label
from evenkeel.plans.staging import (
    debt_quarantine_reason,
    form_quarantine_reason,
    is_admitted,
)
from evenkeel.schema import DEBTS, FORMS
from evenkeel.storage.scratch import materialize


def debt_disposition(staged_forms: DataFrame, staged_debts: DataFrame) -> DataFrame:
    """Aggregate debt counts and balances by batch and disposition: reported, quarantined or missing a usable form.

    Each debt is counted once. Debts excluded for a missing form are in neither the fact table nor the quarantine,
    so they appear only in this report.
    """
    is_valid = col("is_valid")
    form_status = (
        when(bool_or(is_valid & col("department").isNotNull()), "reported")
        .when(bool_or(is_valid), "no_department")
        .otherwise("no_valid_form")
    )
    person_statuses = staged_forms.groupBy("person_id").agg(
        form_status.alias("standing")
    )
    debt_totals = staged_debts.groupBy(
        "person_id", "batch", debt_quarantine_reason().alias("reason")
    ).agg(F.count("*").alias("debts"), F.sum("balance").alias("balance"))
    return (
        equi_join(debt_totals, person_statuses, ["person_id"], "left")
        .groupBy(
            "batch", coalesce("reason", "standing", lit("no_form")).alias("disposition")
        )
        .agg(F.sum("debts").alias("debts"), sum_money("balance").alias("total_balance"))
    )


def coverage_gaps(staged_forms: DataFrame, staged_debts: DataFrame) -> DataFrame:
    """Return people in the source data who have no indicators, with the first missing prerequisite for each."""
    records = union_with_label(
        "dataset",
        {
            FORMS: staged_forms.select("person_id", col("is_valid").alias("usable")),
            DEBTS: staged_debts.select(
                "person_id", is_admitted().alias("usable"), "balance"
            ),
        },
    )
    is_form = col("dataset") == FORMS
    is_usable = col("usable")
    counts = {
        "forms": count_if(is_form),
        "valid_forms": count_if(is_form & is_usable),
        "debts": count_if(~is_form),
        "admitted_debts": count_if(~is_form & is_usable),
    }
    gap_labels = ("no_form", "no_valid_form", "no_debt", "no_admitted_debt")
    first_gap = coalesce(
        *(when(count == 0, name) for name, count in zip(gap_labels, counts.values()))
    )
    return (
        records.filter(col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            first_gap.alias("gap"),
            *(count.alias(name) for name, count in counts.items()),
            sum_money(when(is_usable, col("balance"))).alias("admitted_balance"),
        )
        .filter(col("gap").isNotNull())
    )


def source_scorecard(staged_forms: DataFrame, staged_debts: DataFrame) -> DataFrame:
    """Return each source file's rejection rate, its ratio to the dataset's rate, and the top rejection reason."""
    records = union_with_label(
        "dataset",
        {
            FORMS: staged_forms.select(
                "source_file", form_quarantine_reason().alias("reason")
            ),
            DEBTS: staged_debts.select(
                "source_file", debt_quarantine_reason().alias("reason")
            ),
        },
    )
    is_rejected = col("reason").isNotNull()
    count = col("count")
    file_stats = materialize(
        records.groupBy("dataset", "source_file", "reason")
        .count()
        .groupBy("dataset", "source_file")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(is_rejected, count).otherwise(0)).alias("rejected_rows"),
            F.min(when(is_rejected, struct(-count, "reason")))["reason"].alias(
                "top_reason"
            ),
        )
    )
    # Safe to broadcast: one row for each of the two datasets.
    overall_df = file_stats.groupBy("dataset").agg(
        (F.sum("rejected_rows") / F.sum("row_count")).alias("overall_rate")
    )
    reject_rate = col("rejected_rows") / col("row_count")
    return file_stats.join(broadcast(overall_df), "dataset").select(
        "dataset",
        "source_file",
        "row_count",
        "rejected_rows",
        reject_rate.alias("reject_rate"),
        try_divide(reject_rate, "overall_rate").alias("relative_rate"),
        "top_reason",
    )
