"""Transformations that derive the indicator and consumption layers from their upstream layers."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from evenkeel.functions import finance
from evenkeel.functions.finance import sum_money
from evenkeel.operators.joins import KeyCounts, salted_join, many_to_many_join
from evenkeel.policy import CREDITOR_TYPES, REPORT_MONTH, SUBSISTENCE_FLOOR
from evenkeel.schema import (
    CASE_KEY,
    DEBT_AMOUNTS,
    FORM_AMOUNTS,
    FORM_FIELDS,
    SUMMARY_KEY,
)

FACT_COLUMNS = (
    "debt_id",
    *CASE_KEY,
    "creditor",
    "creditor_type",
    *DEBT_AMOUNTS,
    *FORM_AMOUNTS,
)
CASE_INDICATORS = ("total_debt", "capacity", "burden_pct", "band")
SHARE_COLUMNS = (
    "person_id",
    *SUMMARY_KEY,
    "debt_rows",
    *DEBT_AMOUNTS,
    "allocated_installment",
    "burden_pct",
)


def debt_fact(
    valid_forms: DataFrame,
    admitted_debts: DataFrame,
    debt_key_counts: KeyCounts | None = None,
) -> DataFrame:
    """Join admitted debts to valid forms on ``person_id`` only, since debts have no reference month.

    Forms are not deduplicated, so that the uniqueness checks can detect duplicate submissions.
    """
    forms = valid_forms.select(*FORM_FIELDS)
    key_distributions = (debt_key_counts or admitted_debts, forms)
    return many_to_many_join(
        admitted_debts, forms, ["person_id"], like=key_distributions
    ).select(*FACT_COLUMNS)


def declared_amounts() -> list[Column]:
    """Return aggregates for a case's income and expense, using ``max`` because the values repeat across its rows."""
    return [F.max(name).alias(name) for name in FORM_AMOUNTS]


def consolidate_cases(fact: DataFrame) -> DataFrame:
    """Aggregate the fact table to one row per case, with its declared amounts and debt totals."""
    return fact.groupBy(*CASE_KEY).agg(
        *declared_amounts(),
        sum_money("balance").alias("total_debt"),
        sum_money("installment").alias("current_installment"),
    )


def with_indicators(cases: DataFrame, floor: Decimal = SUBSISTENCE_FLOOR) -> DataFrame:
    """Add protected income, payment capacity, burden and band to consolidated cases."""
    return cases.withColumns(
        {
            "protected_income": finance.protected_income(floor),
            "capacity": finance.payment_capacity(floor),
            "burden_pct": finance.income_burden(),
            "band": finance.burden_band(),
        }
    )


def person_month(fact: DataFrame, floor: Decimal = SUBSISTENCE_FLOOR) -> DataFrame:
    """Compute the indicators for every case in the fact table."""
    return with_indicators(consolidate_cases(fact), floor)


def attach_indicators(
    df: DataFrame, cases: DataFrame, case_key_counts: KeyCounts | None = None
) -> DataFrame:
    """Join the case indicators onto each row. Rows with a null department never match and are dropped."""
    return salted_join(
        df, cases.select(*CASE_KEY, *CASE_INDICATORS), CASE_KEY, like=case_key_counts
    )


def allocate_installments(df: DataFrame) -> DataFrame:
    """Allocate each case's proposed installment to its rows in proportion to their balance."""
    return df.withColumn("allocated_installment", finance.allocation())


def debt_proposal(
    fact: DataFrame, cases: DataFrame, case_key_counts: KeyCounts | None = None
) -> DataFrame:
    """Compute the proposed monthly installment for every fact row with a non-null department."""
    return allocate_installments(attach_indicators(fact, cases, case_key_counts))


def totals_by_type(condition: Column | bool = True) -> Column:
    """Aggregate the rows matching ``condition`` into an array of row counts and totals per ``creditor_type``."""

    def aggregate_type(creditor_type: str) -> Column:
        is_match = (col("creditor_type") == creditor_type) & condition
        amounts = (
            sum_money(when(is_match, col(name))).alias(name) for name in DEBT_AMOUNTS
        )
        return struct(
            lit(creditor_type).alias("creditor_type"),
            count_if(is_match).alias("debt_rows"),
            *amounts,
        )

    return array(*map(aggregate_type, CREDITOR_TYPES))


def type_shares(proposal: DataFrame) -> DataFrame:
    """Aggregate proposal rows to one share per case and creditor type, with the row count in ``debt_rows``.

    The allocation is recomputed from the exact balance rather than summed, so the result is deterministic.
    """
    # Shuffle one row per case, then explode to one row per creditor type.
    cases = proposal.groupBy(*CASE_KEY, "band").agg(
        totals_by_type().alias("types"),
        *(F.max(name).alias(name) for name in ("total_debt", "capacity", "burden_pct")),
    )
    return allocate_installments(
        cases.select("*", inline("types")).drop("types").filter("debt_rows > 0")
    )


def summary_measures() -> list[Column]:
    """Return the summary aggregates over shares. The mean burden is weighted by the number of debts."""
    return [
        sum_money("balance").alias("total_debt"),
        sum_money("installment").alias("current_installment"),
        F.sum("allocated_installment").alias("proposed_installment"),
        (F.sum(col("burden_pct") * col("debt_rows")) / F.sum("debt_rows")).alias(
            "avg_burden_pct"
        ),
    ]


def summarize(shares: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Build the settlement summary. Each person has one share per group, so the row count is the number of people."""
    return shares.groupBy(*group_columns, *SUMMARY_KEY).agg(
        count("*").alias("people"), *summary_measures()
    )


def monthly_report(summary: DataFrame, month: date = REPORT_MONTH) -> DataFrame:
    """Return the summary rows whose ``ref_month`` equals ``month`` exactly, sorted for the report."""
    return summary.filter(col("ref_month") == month).orderBy(
        "department", "band", "creditor_type"
    )
