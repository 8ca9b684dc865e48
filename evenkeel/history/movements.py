"""Change tracking for admitted debts and the settlement summary across captures.

All versions are processed together, with the version as an additional grouping key, so the history is scanned
and cleaned once regardless of the number of captures.
"""

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, get, lit, row_number, when

from evenkeel.functions.finance import sum_money
from evenkeel.plans import staging
from evenkeel.plans.portfolio import Portfolio
from evenkeel.policy import SUBSISTENCE_FLOOR
from evenkeel.session import create_small_dataframe
from evenkeel.storage.versions import APPEND, History

TRACKED_COLUMNS = ("person_id", "creditor_type", "balance", "installment")


def get_complete_capture_versions(debts: History) -> list[int]:
    """Return the versions at which a capture was fully written, oldest first."""
    return sorted(
        {commit.version_no for commit in debts.commits if commit.write_mode == APPEND}
    )


def _get_admitted_debts_at_versions(
    debts: History, label_column: str, versions: dict[int, int]
) -> DataFrame:
    """Return the admitted debts of multiple snapshots, checking for duplicate IDs within each snapshot."""
    cleaned = replace(debts, rows=staging.clean_debts(debts.rows))
    return staging.admit_debts(
        cleaned.snapshots(label_column, versions), within=[label_column]
    )


def _capture_version(capture_versions: Sequence[int], capture_no: Column) -> Column:
    """Look up the version at index ``capture_no``, returning null if it is out of range."""
    return get(
        lit(list(capture_versions)).cast("array<bigint>"), capture_no.cast("int")
    )


def build_change_history(debts: History) -> DataFrame:
    """Build an SCD Type 2 table: one row per admitted debt and range of consecutive complete captures with equal terms.

    ``to_version`` is the first capture after the range (exclusive), or null if the row is still current.
    """
    capture_versions = get_complete_capture_versions(debts)
    admitted = _get_admitted_debts_at_versions(
        debts, "capture_no", dict(enumerate(capture_versions))
    )
    # Gaps and islands: a debt has at most one row per capture, so capture_no - row_number is constant per island.
    terms_window = Window.partitionBy("debt_id", *TRACKED_COLUMNS).orderBy("capture_no")
    intervals = (
        admitted.withColumn("run", col("capture_no") - row_number().over(terms_window))
        .groupBy("debt_id", *TRACKED_COLUMNS, "run")
        .agg(
            F.min("capture_no").alias("first_no"),
            count("*").cast("int").alias("captures"),
        )
    )
    return intervals.select(
        "debt_id",
        _capture_version(capture_versions, col("first_no")).alias("from_version"),
        _capture_version(capture_versions, col("first_no") + col("captures")).alias(
            "to_version"
        ),
        "captures",
        *TRACKED_COLUMNS,
    )


def build_balance_roll_forward(debts: History) -> DataFrame:
    """Reconcile each capture's opening balance to its closing balance, per creditor type.

    A debt that changes type counts as ``departed`` for the old type and ``entered`` for the new one.
    """
    capture_versions = get_complete_capture_versions(debts)
    admitted = _get_admitted_debts_at_versions(
        debts, "capture_no", dict(enumerate(capture_versions))
    )
    # Each capture's closing balance is also the opening balance of the next capture.
    period_balances = admitted.withColumn(
        "period", explode(array("capture_no", col("capture_no") + 1))
    )
    is_closing = col("period") == col("capture_no")
    per_debt = (
        period_balances.filter(col("period").between(1, len(capture_versions) - 1))
        .groupBy("period", "creditor_type", "debt_id")
        .agg(
            F.max(when(~is_closing, col("balance"))).alias("before"),
            F.max(when(is_closing, col("balance"))).alias("after"),
        )
    )
    before, after = col("before"), col("after")
    return per_debt.groupBy(
        _capture_version(capture_versions, col("period")).alias("version_no"),
        "creditor_type",
    ).agg(
        sum_money(before).alias("opening"),
        sum_money(when(before.isNull(), after)).alias("entered"),
        sum_money(when(after > before, after - before)).alias("grown"),
        sum_money(when(after < before, before - after)).alias("reduced"),
        sum_money(when(after.isNull(), before)).alias("departed"),
        sum_money(after).alias("closing"),
    )


def summary_by_version(
    forms: History, debts: History, floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Compute the settlement summary for each debts version, using the forms as of its commit time."""
    forms_version_map = {}
    for commit in debts.commits:
        if available_versions := [
            c.version_no for c in forms.commits if c.committed_at <= commit.committed_at
        ]:
            forms_version_map[commit.version_no] = max(available_versions)
    valid_forms = replace(
        forms, rows=staging.admit_forms(staging.stage_forms(forms.rows))
    )
    portfolio = Portfolio(
        valid_forms.snapshots("debts_version", forms_version_map),
        _get_admitted_debts_at_versions(
            debts, "debts_version", {v: v for v in forms_version_map}
        ),
        floor,
        within=("debts_version",),
    )
    version_pairs = create_small_dataframe(
        debts.rows.sparkSession,
        forms_version_map.items(),
        "debts_version bigint, forms_version bigint",
    )
    return version_pairs.join(portfolio.settlement_summary(), "debts_version")
