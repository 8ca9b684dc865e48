"""Job entry points that run the analytics on a data directory."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from evenkeel.analytics import allocation, debts, hearings, lineage, reports, scenarios
from evenkeel.plans.jobs import admit_records
from evenkeel.plans.portfolio import Portfolio
from evenkeel.policy import SUBSISTENCE_FLOOR
from evenkeel.sources.tables import read_table
from evenkeel.storage.store import Store


def allocate_cents(
    spark: SparkSession, data_dir: str, *, floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Allocate whole-cent instalments that sum exactly to each person's proposal."""
    return allocation.allocate_cents(Portfolio.read(spark, data_dir, floor))


def capped_allocation(
    spark: SparkSession, data_dir: str, *, floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Allocate each person's capacity pro rata by balance without exceeding any current instalment."""
    return allocation.capped_allocation(Portfolio.read(spark, data_dir, floor))


def summary_lineage(
    spark: SparkSession, data_dir: str, *, floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Trace each summary row to its source form and debt files, with per-file amounts for auditing."""
    return lineage.summary_lineage(Portfolio.read(spark, data_dir, floor))


def summary_subtotals(
    spark: SparkSession, data_dir: str, *, floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Compute all summary subtotals, with exact distinct person counts."""
    return reports.summary_subtotals(Portfolio.read(spark, data_dir, floor))


def creditor_statement(
    spark: SparkSession, data_dir: str, *, floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Report the outstanding debt, current instalments and proposed instalments for each creditor."""
    return reports.creditor_statement(Portfolio.read(spark, data_dir, floor))


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people moving between burden bands from one month to the next."""
    return reports.count_band_transitions(Portfolio.read(spark, data_dir).cases())


def priority_cases(
    spark: SparkSession, data_dir: str, *, floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Return the 100 people per month and department whose instalments most exceed their capacity."""
    return reports.priority_cases(Portfolio.read(spark, data_dir, floor).cases())


def income_deciles(
    spark: SparkSession, data_dir: str, *, floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Report debt, burden and zero-capacity case counts by income decile."""
    return reports.income_deciles(Portfolio.read(spark, data_dir, floor).cases())


def case_files(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Write one JSON document per case for the settlement hearing and return the stored documents."""
    store = Store(spark, store_dir)
    hearings.write_case_files(
        store, hearings.build_case_documents(Portfolio.read(spark, data_dir, floor))
    )
    return store[hearings.CASE_FILES]


def floor_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    floors: Sequence[Decimal] = scenarios.CANDIDATE_FLOORS
) -> DataFrame:
    """Measure how the subsistence floor affects the proposals and the number of people with zero capacity."""
    return scenarios.floor_sensitivity(
        Portfolio.read(spark, data_dir).proposed_cases(), floors
    )


def break_even_floor(
    spark: SparkSession, data_dir: str, *, floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Find the highest floor at which creditors retain 50, 75 or 90 per cent of the current proposals."""
    return scenarios.compute_break_even_floor(
        Portfolio.read(spark, data_dir, floor).proposed_cases()
    )


def repayment_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    floor: Decimal = SUBSISTENCE_FLOOR,
    months: int = 60
) -> DataFrame:
    """Project monthly collections and remaining debt, assuming everyone pays the proposed instalment."""
    return scenarios.repayment_projection(
        Portfolio.read(spark, data_dir, floor).proposed_cases(), months
    )


def burden_runoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the months until a person's burden falls to each band limit without a settlement."""
    return scenarios.burden_runoff(Portfolio.read(spark, data_dir))


def amount_outliers(
    spark: SparkSession, data_dir: str, *, factor: int = 50
) -> DataFrame:
    """Find admitted balances far from the median for their creditor type, e.g. due to a misparsed separator."""
    return debts.find_amount_outliers(read_table(spark, data_dir, "raw_debts"), factor)


def implied_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly interest implied by each debt's balance, instalment and term."""
    return debts.compute_implied_interest(admit_records(spark, data_dir))


def creditor_overlap(
    spark: SparkSession, data_dir: str, *, min_shared: int = 5
) -> DataFrame:
    """Find creditor pairs that share many debtors, as candidates for joint negotiation."""
    return debts.compute_creditor_overlap(admit_records(spark, data_dir), min_shared)
