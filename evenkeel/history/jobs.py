"""Jobs that query the capture history of a data directory without modifying it."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from evenkeel.history import movements, snapshots
from evenkeel.operators.stacking import union_with_label
from evenkeel.policy import AUDITED_DEBTS_VERSION, MARKER_DEBT_ID, SUBSISTENCE_FLOOR
from evenkeel.schema import DEBTS
from evenkeel.sources.tables import read_histories, read_history
from evenkeel.storage.store import Store


def read_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset: str = DEBTS,
    version: int | None = None
) -> DataFrame:
    """Read a raw dataset as of ``version`` (default: latest). An unknown version returns no rows."""
    return snapshots.get_snapshot_or_empty(
        read_history(spark, data_dir, dataset), version
    )


def read_audited_debts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw debts as of the version used for audits."""
    return read_snapshot(spark, data_dir, dataset=DEBTS, version=AUDITED_DEBTS_VERSION)


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of both raw datasets with its write mode, row counts and ``is_current`` flag."""
    return union_with_label(
        "dataset",
        {
            h.dataset: snapshots.list_versions(h)
            for h in read_histories(spark, data_dir)
        },
    )


def compare_snapshots(
    spark: SparkSession, data_dir: str, *, marker: str = MARKER_DEBT_ID
) -> DataFrame:
    """Compare total and marker row counts in the debt snapshots before and after the latest write."""
    return snapshots.compare_latest_snapshots(
        read_history(spark, data_dir, DEBTS), marker
    )


def reconcile_snapshots(
    spark: SparkSession, data_dir: str, *, dataset: str = DEBTS
) -> DataFrame:
    """Return the raw records that differ between the last two captures, accounting for duplicates."""
    return snapshots.reconcile_captures(read_history(spark, data_dir, dataset))


def interrupted_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incomplete captures and their row counts. Their rows should not be used for reporting."""
    return union_with_label(
        "dataset",
        {
            h.dataset: snapshots.find_interrupted_captures(h)
            for h in read_histories(spark, data_dir)
        },
    )


def debt_change_history(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each debt, with the version range in which each set of terms was valid."""
    change_history = movements.build_change_history(
        read_history(spark, data_dir, DEBTS)
    )
    return Store(spark, store_dir).overwrite("debt_change_history", change_history)


def balance_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in admitted debt between captures into additions, increases, decreases and removals."""
    return movements.build_balance_roll_forward(read_history(spark, data_dir, DEBTS))


def summary_by_version(
    spark: SparkSession, data_dir: str, *, floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Compute the settlement summary as of each version of the debts dataset."""
    return movements.summary_by_version(*read_histories(spark, data_dir), floor)
