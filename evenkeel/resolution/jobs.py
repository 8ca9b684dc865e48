"""Jobs for reviewing and resolving the quarantined records in a data directory."""

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from evenkeel.analytics.reports import creditor_statement
from evenkeel.plans.jobs import admit_records, stage_debts, stage_forms
from evenkeel.plans.portfolio import Portfolio
from evenkeel.plans.staging import admit_debts, clean_debts
from evenkeel.policy import SUBSISTENCE_FLOOR
from evenkeel.resolution import corrections, duplicates, forms, identities
from evenkeel.schema import DEBT_FIELDS
from evenkeel.sources.tables import read_table
from evenkeel.storage.store import Store


def apply_corrections(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Merge the latest creditor correction for each debt into the raw debts and store the result."""
    raw_debts = read_table(spark, data_dir, "raw_debts")
    feed = read_table(spark, data_dir, "debt_corrections")
    corrected = corrections.apply_corrections(Store(spark, store_dir), raw_debts, feed)
    return corrected.select(*DEBT_FIELDS, "correction_id")


def corrected_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Apply the creditor corrections and return the resulting settlement summary."""
    corrected = apply_corrections(spark, data_dir, store_dir=store_dir)
    return Portfolio.from_raw(
        read_table(spark, data_dir, "raw_forms"), corrected, floor
    ).settlement_summary()


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debts whose quarantine status changes when the corrections are applied."""
    raw_debts = read_table(spark, data_dir, "raw_debts")
    feed = read_table(spark, data_dir, "debt_corrections")
    return corrections.quarantine_release(raw_debts, feed)


def current_forms(
    spark: SparkSession, data_dir: str, *, floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Return each person's current valid form and payment capacity."""
    return forms.current_forms(stage_forms(spark, data_dir), floor)


def current_summary(
    spark: SparkSession, data_dir: str, *, floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Build the settlement summary from current forms only, so that each debt is counted at most once."""
    portfolio = Portfolio.read(spark, data_dir, floor)
    return replace(
        portfolio, forms=forms.current_forms(portfolio.forms, floor)
    ).settlement_summary()


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the records of each duplicate debt ID as identical or conflicting."""
    return duplicates.duplicate_conflicts(stage_debts(spark, data_dir))


def double_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find debts that were probably reported twice under different IDs."""
    return duplicates.double_billing(admit_records(spark, data_dir))


def suggest_person_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a likely person for each debtor ID that matches no form and may be misspelled."""
    return identities.suggest_person_matches(
        stage_forms(spark, data_dir), admit_records(spark, data_dir)
    )


def identity_conflict_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster people linked by shared debt IDs, so that each cluster can be reviewed as a unit."""
    return identities.identity_conflict_clusters(
        clean_debts(read_table(spark, data_dir, "raw_debts"))
    )


def creditor_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant or typo of a creditor name to its canonical name."""
    return identities.creditor_name_clusters(
        clean_debts(read_table(spark, data_dir, "raw_debts"))
    )


def canonical_creditor_statement(
    spark: SparkSession, data_dir: str, *, floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Build the creditor statement using canonical names, so that each creditor gets a single statement."""
    debts = identities.with_canonical_creditors(
        clean_debts(read_table(spark, data_dir, "raw_debts"))
    )
    return creditor_statement(
        replace(Portfolio.read(spark, data_dir, floor), debts=admit_debts(debts))
    )
