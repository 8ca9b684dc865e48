"""Estimation and sampling jobs that run on a data directory."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from evenkeel.plans.jobs import stage_debts
from evenkeel.plans.portfolio import Portfolio
from evenkeel.plans.staging import clean_debts
from evenkeel.policy import SUBSISTENCE_FLOOR
from evenkeel.sketches import estimates, screening
from evenkeel.sources.jobs import scan_json_raw
from evenkeel.sources.tables import read_table
from evenkeel.storage.store import Store


def approx_distinct_people(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Store a sketch of person IDs per summary key, and use them to estimate distinct counts for each rollup."""
    sketches = estimates.people_sketches(Portfolio.read(spark, data_dir).type_shares())
    return estimates.estimate_people(
        Store(spark, store_dir).overwrite("people_sketches", sketches)
    )


def approx_burden_quantiles(
    spark: SparkSession, data_dir: str, *, floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Estimate percentiles of burden, capacity and debt per month and department."""
    return estimates.estimate_percentiles(
        Portfolio.read(spark, data_dir, floor).cases()
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters in the debt records, such as placeholder IDs and dominant creditors."""
    debts = clean_debts(read_table(spark, data_dir, "raw_debts"))
    return estimates.find_heavy_hitters(
        debts, ["debt_id", "person_id", "creditor"], share
    )


def screen_known_ids(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Store a Bloom filter of the captured debt IDs, and check the delivered files against it."""
    bloom_filter = screening.known_id_digest(read_table(spark, data_dir, "raw_debts"))
    stored_filter = Store(spark, store_dir).overwrite("known_id_digest", bloom_filter)
    return screening.screen_ids(scan_json_raw(spark, data_dir), stored_filter)


def audit_sample(
    spark: SparkSession, data_dir: str, *, per_stratum: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible stratified sample of debts from each quarantine reason and from the admitted debts."""
    return screening.audit_sample(stage_debts(spark, data_dir), per_stratum, seed)
