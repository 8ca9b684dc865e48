"""Individual pipeline steps exposed as jobs, for tracing how a value was calculated.

Each job shows the inputs and outputs of one rule, using the same code that builds the layers.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from evenkeel.history.snapshots import list_versions
from evenkeel.operators.stacking import union_with_label
from evenkeel.plans import jobs, staging
from evenkeel.policy import FIRST_BATCH, SUBSISTENCE_FLOOR
from evenkeel.schema import CASE_KEY, DEBTS, FORM_AMOUNTS, FORMS, PROVENANCE
from evenkeel.sources.jobs import scan_csv_raw, scan_json_raw
from evenkeel.sources.tables import read_table
from evenkeel.storage.store import Store


def stamp_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provenance metadata added at ingestion and the row count for each source file."""
    records = union_with_label(
        "dataset",
        {FORMS: scan_csv_raw(spark, data_dir), DEBTS: scan_json_raw(spark, data_dir)},
    )
    return records.groupBy("dataset", *PROVENANCE).agg(count("*").alias("row_count"))


def capture_overwrite(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write the first batch of raw debts as a new snapshot and list the stored versions."""
    store = Store(spark, store_dir)
    store.overwrite(
        DEBTS,
        read_table(spark, data_dir, "raw_debts").filter(col("batch") == FIRST_BATCH),
    )
    return list_versions(store.history(DEBTS)).drop("committed_at")


def capture_append(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Append the remaining batches of raw debts to the latest snapshot and list the stored versions.

    If the store has no snapshot, it is initialized with the first batch.
    """
    store = Store(spark, store_dir)
    if DEBTS not in store:
        capture_overwrite(spark, data_dir, store_dir=store.root)
    store.append(
        DEBTS,
        read_table(spark, data_dir, "raw_debts").filter(col("batch") != FIRST_BATCH),
    )
    return list_versions(store.history(DEBTS)).drop("committed_at")


def validate_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failing and quarantined forms for each validation rule."""
    return staging.count_validation_failures(
        jobs.stage_forms(spark, data_dir), staging.form_requirements()
    )


def validate_debts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failing and quarantined debt records for each validation rule."""
    return staging.count_validation_failures(
        jobs.stage_debts(spark, data_dir), staging.debt_requirements()
    )


def count_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each debt record's source file, batch and ID occurrence count across all batches."""
    return jobs.stage_debts(spark, data_dir).select(
        "debt_id", "source_file", "batch", "id_occurrences"
    )


def consolidate_person_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared amounts and debt totals used to calculate each case's indicators."""
    cases = jobs.person_month(spark, data_dir)
    return cases.select(*CASE_KEY, *FORM_AMOUNTS, "total_debt", "current_installment")


def protected_income(
    spark: SparkSession, data_dir: str, *, floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Return each case's declared expense and the income protected from creditors."""
    cases = jobs.person_month(spark, data_dir, floor=floor)
    return cases.select(*CASE_KEY, "basic_expense", "protected_income")


def payment_capacity(
    spark: SparkSession, data_dir: str, *, floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Return each case's net income, protected income and remaining payment capacity."""
    cases = jobs.person_month(spark, data_dir, floor=floor)
    return cases.select(*CASE_KEY, "net_income", "protected_income", "capacity")


def income_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's net income, current installments and burden as a percentage of income."""
    cases = jobs.person_month(spark, data_dir)
    return cases.select(*CASE_KEY, "net_income", "current_installment", "burden_pct")


def burden_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's burden percentage and band."""
    return jobs.person_month(spark, data_dir).select(*CASE_KEY, "burden_pct", "band")


def attach_indicators(
    spark: SparkSession, data_dir: str, *, floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Return the fact rows with their case indicators, before installments are allocated."""
    return jobs.debt_proposal(spark, data_dir, floor=floor).drop(
        "allocated_installment"
    )


def allocate_proposal(
    spark: SparkSession, data_dir: str, *, floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Return each debt's proposed installment with its inputs: balance, total debt and capacity."""
    proposal = jobs.debt_proposal(spark, data_dir, floor=floor)
    return proposal.select(
        "debt_id",
        *CASE_KEY,
        "balance",
        "total_debt",
        "capacity",
        "allocated_installment"
    )
