"""Data quality jobs that run on a data directory. A check passes if it returns no rows."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from evenkeel.operators.stacking import union_with_label, union_all
from evenkeel.plans import layers, staging
from evenkeel.plans.jobs import stage_debts, stage_forms
from evenkeel.plans.portfolio import Portfolio
from evenkeel.policy import (
    BANDS,
    CREDITOR_TYPES,
    DEPARTMENTS,
    FIRST_BATCH,
    SUBSISTENCE_FLOOR,
)
from evenkeel.quality import accounting, conversions, profiling, returns, rules
from evenkeel.quality.conversions import normalization_mapping
from evenkeel.quality.suite import run_checks
from evenkeel.schema import DEBT_AMOUNTS, DEBTS, FORM_AMOUNTS, FORM_FIELDS, FORMS
from evenkeel.sources.tables import read_files, read_raw, read_table
from evenkeel.storage.scratch import materialize_all
from evenkeel.storage.store import Store

REQUIRED_DEBT_FIELDS = (
    "debt_id",
    "person_id",
    "creditor_type",
    "balance",
    "installment",
)


def quality_suite(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Build the layers and return the violation count for each of the suite's sixteen checks."""
    store = Store(spark, store_dir)
    layers.build_layers(store, *read_raw(spark, data_dir), floor)
    return run_checks(spark, store)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each required field that is null in a staged record."""
    raw_forms, raw_debts = read_raw(spark, data_dir)
    violations = {
        "stage_forms": rules.missing_values(
            staging.stage_forms(raw_forms), FORM_FIELDS
        ),
        "stage_debts": rules.missing_values(
            staging.clean_debts(raw_debts), REQUIRED_DEBT_FIELDS
        ),
    }
    return union_with_label("layer_name", violations).select(
        "layer_name", "column_name", "debt_id", "person_id", "source_file"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate IDs in layers where they should be unique."""
    raw_forms, raw_debts = read_raw(spark, data_dir)
    portfolio = Portfolio.from_raw(raw_forms, raw_debts).materialized(
        "debt_id", "creditor", "creditor_type"
    )
    violations = {
        "stage_forms": rules.duplicate_values(
            staging.stage_forms(raw_forms), "person_id"
        ),
        "stage_debts": rules.duplicate_values(
            staging.clean_debts(raw_debts), "debt_id"
        ),
        "debt_fact": rules.duplicate_values(portfolio.debt_fact(), "debt_id"),
        "person_month": rules.duplicate_values(portfolio.person_month(), "person_id"),
    }
    return union_with_label("layer_name", violations).withColumnRenamed(
        "value", "id_value"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creditor types, departments and bands that are not among the accepted values."""
    raw_forms, raw_debts = read_raw(spark, data_dir)
    portfolio = Portfolio.from_raw(raw_forms, raw_debts).materialized("creditor_type")
    violations = {
        "stage_debts": rules.unaccepted_values(
            staging.clean_debts(raw_debts), "creditor_type", CREDITOR_TYPES
        ),
        "stage_forms": rules.unaccepted_values(
            staging.stage_forms(raw_forms), "department", DEPARTMENTS
        ),
        "settlement_summary": rules.unaccepted_values(
            portfolio.settlement_summary(), "department", DEPARTMENTS
        ),
        "person_month": rules.unaccepted_values(
            portfolio.person_month(), "band", BANDS
        ),
    }
    return union_with_label("layer_name", violations).withColumnRenamed(
        "value", "bad_value"
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debts whose ``person_id`` has no matching form, valid or invalid."""
    raw_forms, raw_debts = read_raw(spark, data_dir)
    debts = staging.clean_debts(raw_debts).select(
        "debt_id", "person_id", "creditor", "balance", "source_file"
    )
    return rules.orphaned_rows(debts, "person_id", staging.stage_forms(raw_forms))


def check_within_capacity(
    spark: SparkSession, data_dir: str, *, floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Return people whose total proposed installment for a month is negative or exceeds their capacity."""
    return rules.capacity_violations(
        Portfolio.read(spark, data_dir, floor).type_shares()
    )


def check_quarantine_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined debts found in the current fact table or in a stale one built from the first batch."""
    raw_forms, raw_debts = read_raw(spark, data_dir)
    debts_by_state = {
        "current": raw_debts,
        "stale": raw_debts.filter(col("batch") == FIRST_BATCH),
    }
    facts_by_state = {
        state: Portfolio.from_raw(raw_forms, df).debt_fact()
        for state, df in debts_by_state.items()
    }
    fact_df = union_with_label("fact_state", facts_by_state).select(
        "fact_state", "debt_id", "person_id", "ref_month"
    )
    quarantined_df = staging.quarantine_debts(staging.stage_debts(raw_debts)).select(
        "debt_id", "reason"
    )
    return rules.quarantine_leaks(*materialize_all(fact_df, quarantined_df))


def check_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the conversion regression cases, then count raw values by outcome, such as unparseable or truncated."""
    conversions.assert_fixed_cases_pass(spark)
    return conversions.conversion_outcomes(*read_raw(spark, data_dir))


def normalize_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw amount to its parsed decimal value."""
    tables = zip(read_raw(spark, data_dir), (FORM_AMOUNTS, DEBT_AMOUNTS))
    return union_all(
        normalization_mapping(df, columns, "amount") for df, columns in tables
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw reference month to its parsed date."""
    return normalization_mapping(
        read_table(spark, data_dir, "raw_forms"), ["ref_month"], "parsed_date"
    ).drop("column_name")


def normalize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw person or debt ID to its normalized value."""
    raw_forms, raw_debts = read_raw(spark, data_dir)
    id_mappings = {
        "raw_forms": normalization_mapping(raw_forms, ["person_id"], "clean_id"),
        "raw_debts": normalization_mapping(
            raw_debts, ["debt_id", "person_id"], "clean_id"
        ),
    }
    return union_with_label("table_name", id_mappings)


def normalize_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw department to the normalized name used in reports."""
    return normalization_mapping(
        read_table(spark, data_dir, "raw_forms"), ["department"], "department"
    ).drop("column_name")


def normalize_creditor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw creditor name or type to its normalized value."""
    return normalization_mapping(
        read_table(spark, data_dir, "raw_debts"),
        ["creditor", "creditor_type"],
        "clean_value",
    )


def normalize_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw installment count to its parsed integer."""
    raw_debts = read_table(spark, data_dir, "raw_debts")
    return normalization_mapping(
        raw_debts, ["installment_count"], "installment_count"
    ).drop("column_name")


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null, blank, padded and distinct counts, and the most frequent value."""
    tables = {
        name: read_table(spark, data_dir, name) for name in ("raw_forms", "raw_debts")
    }
    return union_with_label(
        "table_name",
        {name: profiling.profile_columns(df) for name, df in tables.items()},
    )


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit source files before ingestion, flagging malformed, empty or duplicate files and schema drift."""
    return profiling.audit_files(
        read_files(spark, data_dir, FORMS), read_files(spark, data_dir, DEBTS)
    )


def debt_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw debt counts and balances by disposition: reported, quarantined or missing a usable form."""
    return accounting.debt_disposition(
        stage_forms(spark, data_dir), stage_debts(spark, data_dir)
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people in the source data who have no indicators, with the first missing prerequisite for each."""
    return accounting.coverage_gaps(
        stage_forms(spark, data_dir), stage_debts(spark, data_dir)
    )


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source file's rejection rate and top rejection reason."""
    return accounting.source_scorecard(
        stage_forms(spark, data_dir), stage_debts(spark, data_dir)
    )


def export_quarantine_files(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Export rejected records for their senders, partitioned by reason, and return export statistics."""
    store = Store(spark, store_dir)
    returns.export_rejected(store, *read_raw(spark, data_dir))
    return returns.measure_export(store)
