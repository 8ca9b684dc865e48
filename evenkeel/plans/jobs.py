"""Job entry points that run the main pipeline on a data directory.

Jobs that write take a target ``store_dir``; if it is omitted, they create a store in the checkpoint directory.
"""

import logging
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from evenkeel.history.snapshots import list_files
from evenkeel.operators.stacking import union_with_label
from evenkeel.plans import incremental, indicators, layers, run, staging
from evenkeel.plans.ingest import (
    PUBLISHED_TABLES,
    Delivery,
    ingest,
    published_version,
    unknown_fields,
)
from evenkeel.plans.portfolio import Portfolio
from evenkeel.policy import DEPARTMENTS, FIRST_BATCH, REPORT_MONTH, SUBSISTENCE_FLOOR
from evenkeel.resolution.forms import select_current_forms
from evenkeel.schema import DEBT_FIELDS, FORM_FIELDS, PROVENANCE
from evenkeel.sources.tables import read_histories, read_raw, read_table
from evenkeel.storage.store import Store

log = logging.getLogger(__name__)


def stage_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast all income forms, adding a validity flag."""
    return staging.stage_forms(read_table(spark, data_dir, "raw_forms"))


def stage_debts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast all debt records, adding a validity flag and the record count per debt ID."""
    return staging.stage_debts(read_table(spark, data_dir, "raw_debts"))


def quarantine_forms(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write rejected forms to quarantine, each with its first rejection reason."""
    return Store(spark, store_dir).overwrite(
        "quarantine_forms", staging.quarantine_forms(stage_forms(spark, data_dir))
    )


def quarantine_debts(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write invalid debts and all records with a duplicate ID to quarantine, each with its first rejection reason."""
    return Store(spark, store_dir).overwrite(
        "quarantine_debts", staging.quarantine_debts(stage_debts(spark, data_dir))
    )


def admit_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid forms, including duplicates and forms from people with no debts."""
    return staging.admit_forms(stage_forms(spark, data_dir))


def admit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debt records that are valid and have a unique ID."""
    return staging.admit_debts(
        staging.clean_debts(read_table(spark, data_dir, "raw_debts"))
    )


def debt_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each admitted debt to every valid form of its debtor."""
    return Portfolio.read(spark, data_dir).debt_fact()


def person_month(
    spark: SparkSession, data_dir: str, *, floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Compute total debt, protected income, payment capacity, burden and band per person, month and department."""
    return Portfolio.read(spark, data_dir, floor).person_month()


def debt_proposal(
    spark: SparkSession, data_dir: str, *, floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Propose a monthly installment for each debt, allocating what the debtor can pay in proportion to balance."""
    return Portfolio.read(spark, data_dir, floor).debt_proposal()


def settlement_summary(
    spark: SparkSession, data_dir: str, *, floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Aggregate people, debt, installments and mean burden by month, department, band and creditor type."""
    return Portfolio.read(spark, data_dir, floor).settlement_summary()


def monthly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = REPORT_MONTH,
    floor: Decimal = SUBSISTENCE_FLOOR,
) -> DataFrame:
    """Return the settlement summary for one month, sorted for the management report."""
    return indicators.monthly_report(
        settlement_summary(spark, data_dir, floor=floor), month
    )


def ingest_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Capture and publish the source files, and list the files in each stored snapshot."""
    store = Store(spark, store_dir)
    ingest(store, Delivery.read(spark, data_dir), strict=strict)

    def list_snapshot_files(dataset: str) -> DataFrame:
        is_published = col("version_no") == published_version(store, dataset)
        return list_files(store.history(dataset)).withColumn(
            "is_published", is_published
        )

    return union_with_label(
        "dataset",
        {dataset: list_snapshot_files(dataset) for dataset in PUBLISHED_TABLES},
    )


def capture_unknown_fields(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Capture the source files, then read back from the store every field that is not in the schema."""
    store = Store(spark, store_dir)
    ingest(store, Delivery.read(spark, data_dir))
    return union_with_label(
        "dataset",
        {
            dataset: unknown_fields(store[table])
            for dataset, table in PUBLISHED_TABLES.items()
        },
    )


def replay_raw(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Restore the published raw tables from the version history and return their union."""
    store = Store(spark, store_dir)
    histories = read_histories(spark, data_dir)
    ingest(store, histories)
    published = {
        history.dataset: df.withColumn("version_no", lit(history.latest).cast("long"))
        for history, df in zip(histories, run.published_tables(store))
    }
    fields = dict.fromkeys(FORM_FIELDS + DEBT_FIELDS)
    return union_with_label("dataset", published).select(
        "dataset", "version_no", *fields, *PROVENANCE
    )


def replay_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    floor: Decimal = SUBSISTENCE_FLOOR,
) -> DataFrame:
    """Rebuild every table using only the version history, and return the rebuilt summary."""
    return run.recover(Store(spark, store_dir), read_histories(spark, data_dir), floor)


def materialize_layers(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    floor: Decimal = SUBSISTENCE_FLOOR,
) -> DataFrame:
    """Rebuild and store all eight layers, and return their control totals."""
    store = Store(spark, store_dir)
    layers.build_layers(store, *read_raw(spark, data_dir), floor)
    return layers.control_totals(store)


def gated_build(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    floor: Decimal = SUBSISTENCE_FLOOR,
) -> DataFrame:
    """Run two builds gated by data quality checks, and return each layer's outcome per build.

    The baseline build uses one current form per person, in approved departments only. Its summary is the
    fallback if the second build, which uses every form, fails a check.
    """
    store = Store(spark, store_dir)
    forms = stage_forms(spark, data_dir)
    baseline_forms = (
        select_current_forms(forms)
        .filter(col("department").isin(*DEPARTMENTS))
        .drop("valid_forms")
    )
    debts = staging.stage_debts(read_table(spark, data_dir, "raw_debts"))
    baseline_outcomes = layers.describe_build(
        store, layers.gated_build(store, baseline_forms, debts, floor)
    )
    full_outcomes = layers.describe_build(
        store, layers.gated_build(store, forms, store["stage_debts"], floor)
    )
    return union_with_label("build_no", {1: baseline_outcomes, 2: full_outcomes})


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    floor: Decimal = SUBSISTENCE_FLOOR,
) -> DataFrame:
    """Build the layers from the first batch, merge in the later debts, and return the cases that changed."""
    store, (raw_forms, raw_debts) = Store(spark, store_dir), read_raw(spark, data_dir)
    is_first_batch = col("batch").eqNullSafe(FIRST_BATCH)
    layers.build_layers(store, raw_forms, raw_debts.filter(is_first_batch), floor)
    return incremental.merge_debts(store, raw_debts.filter(~is_first_batch))


def run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    month: date = REPORT_MONTH,
    floor: Decimal = SUBSISTENCE_FLOOR,
) -> DataFrame:
    """Run the pipeline from source files to the monthly report. Return an empty DataFrame if a check fails."""
    store = Store(spark, store_dir)
    try:
        return run.run_all(store, Delivery.read(spark, data_dir), month, floor)
    except run.ChecksFailedError as error:
        log.error("the report is withheld: %s", error)
        return store["settlement_summary"].limit(0)
