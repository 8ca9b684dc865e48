"""Data quality rules. Each returns its violations, so an empty result means the rule passed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from evenkeel.operators.joins import salted_join, many_to_many_join
from evenkeel.operators.sieve import may_match
from evenkeel.operators.sizing import is_broadcastable
from evenkeel.policy import CAPACITY_TOLERANCE
from evenkeel.storage.scratch import materialize


def missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, with the affected column in ``column_name``."""
    null_columns = array(*(when(col(name).isNull(), name) for name in columns))
    return df.withColumn("column_name", explode(null_columns)).filter(
        col("column_name").isNotNull()
    )


def _count_values(df: DataFrame, column: str) -> DataFrame:
    counts = df.groupBy(col(column).alias("value")).agg(count("*").alias("occurrences"))
    return counts.select(lit(column).alias("column_name"), "value", "occurrences")


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null ``value`` with its ``occurrences``."""
    return _count_values(df.filter(col(column).isNotNull()), column).filter(
        "occurrences > 1"
    )


def unaccepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Return each non-null ``value`` that is not in ``accepted``, with its ``occurrences``."""
    return _count_values(df.filter(~col(column).isin(*accepted)), column)


def orphaned_rows(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str | None = None
) -> DataFrame:
    """Return the rows whose non-null foreign key ``column`` has no match in ``parent_df``."""
    parent_keys = parent_df.select(
        col(parent_column or column).alias(column)
    ).distinct()
    return salted_join(
        df.filter(col(column).isNotNull()), parent_keys, [column], "left_anti"
    )


def capacity_violations(
    proposal: DataFrame, tolerance: float = CAPACITY_TOLERANCE
) -> DataFrame:
    """Return people whose total monthly allocation across departments is negative or exceeds their capacity."""
    totals = proposal.groupBy("person_id", "ref_month").agg(
        F.sum("allocated_installment").alias("allocated_total"),
        F.max("capacity").alias("capacity"),
    )
    allocated = col("allocated_total")
    return totals.filter(
        (allocated > col("capacity").cast("double") + tolerance) | (allocated < 0)
    )


def quarantine_leaks(fact_df: DataFrame, quarantined_debts: DataFrame) -> DataFrame:
    """Join fact rows to the ``reason`` of every quarantined record with the same debt ID."""
    reasons = quarantined_debts.select("debt_id", "reason")
    if not (is_broadcastable(fact_df) or is_broadcastable(reasons)):
        # Materialize the few candidate rows so that hot key detection does not rescan the whole fact table.
        fact_df = materialize(fact_df.filter(may_match(reasons.select("debt_id"))))
    return many_to_many_join(fact_df, reasons, ["debt_id"])
