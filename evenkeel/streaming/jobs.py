"""Streaming jobs that read from a data directory.

Each job processes all available data in its input tables and returns the stored result. Rerunning it with the same
``store_dir`` resumes from the checkpoint and processes only new files.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from evenkeel.plans.summary import SUMMARY
from evenkeel.policy import SUBSISTENCE_FLOOR
from evenkeel.sources.tables import read_table, stream_table
from evenkeel.storage.store import Store
from evenkeel.streaming import admission, indicators, intake

# Deduplication shuffles all copies of a message to one task, so cap the size of correction micro-batches.
_CORRECTION_BYTES = 2**30


def stream_capture_files(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Ingest each delivered debt file exactly once and return per-file ingestion statistics."""
    flow = intake.capture_files(stream_table(spark, data_dir, "debt_files"))
    return intake.captured_files(flow.catch_up(Store(spark, store_dir)))


def stream_route_forms(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Route incoming forms to the valid or quarantine table and return counts for both."""
    flow = intake.route_forms(stream_table(spark, data_dir, "raw_forms"))
    return intake.routed_forms(flow.catch_up(Store(spark, store_dir)))


def stream_intake_windows(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Compute volume and data quality metrics for incoming debts over sliding one-day capture-time windows."""
    flow = intake.intake_windows(stream_table(spark, data_dir, "raw_debts"))
    return flow.catch_up(Store(spark, store_dir))[intake.INTAKE_WINDOWS]


def stream_admit_debts(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Update and return the admitted debts, retracting a debt as soon as its ID is duplicated."""
    flow = admission.admit_debts(stream_table(spark, data_dir, "raw_debts"))
    admitted = flow.catch_up(Store(spark, store_dir))[admission.ADMITTED_DEBTS]
    return admitted.select(
        "debt_id", "person_id", "creditor_type", "balance", "installment", "batch"
    )


def stream_corrections(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Return the latest correction for each corrected debt, regardless of arrival order."""
    flow = admission.track_corrections(
        stream_table(spark, data_dir, "debt_corrections", _CORRECTION_BYTES)
    )
    return flow.catch_up(Store(spark, store_dir))[admission.CORRECTION_STATE]


def stream_settlement_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Return the settlement summary, incrementally updated with new forms and debts."""
    forms = stream_table(spark, data_dir, "raw_forms")
    debts = stream_table(spark, data_dir, "raw_debts")
    return indicators.settlement_summary(forms, debts, floor).catch_up(
        Store(spark, store_dir)
    )[SUMMARY]


def stream_capacity_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Return an alert for each person whose reported instalments exceed their capacity to pay."""
    forms = read_table(spark, data_dir, "raw_forms")
    debts = stream_table(spark, data_dir, "raw_debts")
    flow = indicators.capacity_alerts(forms, debts, floor)
    return flow.catch_up(Store(spark, store_dir))[indicators.CAPACITY_ALERTS]


def stream_missing_forms(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Return debts whose debtor has filed no valid form by one week after their capture time."""
    forms = stream_table(spark, data_dir, "raw_forms")
    debts = stream_table(spark, data_dir, "raw_debts")
    return indicators.missing_forms(forms, debts).catch_up(Store(spark, store_dir))[
        indicators.UNCOVERED_DEBTS
    ]
