"""The stored settlement summary and the running totals used to update it incrementally.

When a person's debts change, their old shares are subtracted and their new shares are added. The two double measures
are summed as high-precision decimals, so subtraction exactly reverses addition and no rounding error accumulates.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, negative, positive

from evenkeel.operators.stacking import union_all
from evenkeel.schema import MONEY_TOTAL, SUMMARY_KEY
from evenkeel.storage.store import Transaction

SUMMARY = "settlement_summary"
SUMMARY_TOTALS = "summary_totals"

# Maps each total to the SQL expression for one share's contribution and the total's data type.
_TOTALS = {
    "people": ("1", "bigint"),
    "debt_rows": ("debt_rows", "bigint"),
    "total_debt": ("balance", MONEY_TOTAL),
    "current_installment": ("installment", MONEY_TOTAL),
    "proposed_installment": ("allocated_installment", "decimal(38,10)"),
    "burden": ("burden_pct * debt_rows", "decimal(38,10)"),
}


def replace_summary(transaction: Transaction, shares: DataFrame) -> None:
    """Overwrite the summary and its running totals with the aggregates of ``shares``."""
    transaction.overwrite(SUMMARY_TOTALS, _aggregate_totals(_signed_terms(shares)))
    transaction.overwrite(SUMMARY, _summary_from_totals(transaction[SUMMARY_TOTALS]))


def adjust_summary(
    transaction: Transaction, removed: DataFrame, added: DataFrame
) -> None:
    """Upsert or delete the summary rows affected by ``removed`` and ``added``, without reading other shares."""
    previous_totals = (
        transaction[SUMMARY_TOTALS]
        .filter("people > 0")
        .withColumn("changed", lit(False))
    )
    transaction.overwrite(
        SUMMARY_TOTALS,
        _aggregate_totals(
            union_all(
                [
                    previous_totals,
                    _signed_terms(removed, negative),
                    _signed_terms(added),
                ]
            )
        ),
    )
    changed_totals = transaction[SUMMARY_TOTALS].filter("changed")
    transaction.merge(
        SUMMARY,
        _summary_from_totals(changed_totals),
        changed_totals.select(*SUMMARY_KEY),
    )


def _signed_terms(
    shares: DataFrame, sign: Callable[[Column], Column] = positive
) -> DataFrame:
    terms = (
        sign(F.expr(expr)).cast(data_type).alias(name)
        for name, (expr, data_type) in _TOTALS.items()
    )
    return shares.select(*SUMMARY_KEY, *terms, lit(True).alias("changed"))


def _aggregate_totals(terms: DataFrame) -> DataFrame:
    totals = (
        F.sum(name).cast(data_type).alias(name)
        for name, (_, data_type) in _TOTALS.items()
    )
    return terms.groupBy(*SUMMARY_KEY).agg(*totals, F.max("changed").alias("changed"))


def _summary_from_totals(totals: DataFrame) -> DataFrame:
    return totals.filter("people > 0").select(
        *SUMMARY_KEY,
        "people",
        "total_debt",
        "current_installment",
        col("proposed_installment").cast("double"),
        (col("burden").cast("double") / col("debt_rows")).alias("avg_burden_pct"),
    )
