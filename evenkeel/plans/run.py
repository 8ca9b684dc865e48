"""End-to-end pipeline orchestration, from source files or version history to the report."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from evenkeel.history.snapshots import compare_latest_snapshots
from evenkeel.plans import layers, staging
from evenkeel.plans.incremental import merge_debts
from evenkeel.plans.indicators import monthly_report
from evenkeel.plans.ingest import PUBLISHED_TABLES, Delivery, capture_late_batch, ingest
from evenkeel.policy import REPORT_MONTH, SUBSISTENCE_FLOOR
from evenkeel.schema import EXTRA_COLUMNS, DEBTS
from evenkeel.session import create_small_dataframe
from evenkeel.sources.tables import TABLE_SCHEMAS
from evenkeel.storage.store import Store
from evenkeel.storage.versions import History, UnknownVersionError

log = logging.getLogger(__name__)

SNAPSHOT_COMPARISON = "snapshot_comparison"


class ChecksFailedError(RuntimeError):
    """Raised when the built layers fail data quality checks and must not be used for reporting."""

    def __init__(self, violations: Mapping[str, int]) -> None:
        super().__init__(
            f"checks failed with these numbers of violations: {dict(violations)}"
        )
        self.violations = violations


def published_tables(store: Store) -> list[DataFrame]:
    """Return the published raw forms and debts with known fields only. Unpublished tables are returned empty."""
    return [
        (
            store[table].drop(*EXTRA_COLUMNS)
            if table in store
            else create_small_dataframe(store.spark, [], TABLE_SCHEMAS[table])
        )
        for table in PUBLISHED_TABLES.values()
    ]


def check_and_approve(store: Store) -> dict[str, int]:
    """Run all checks, approve the summary if they pass, and return the violation count per failed check."""
    violations = layers.record_checks(store)
    if not violations:
        layers.approve_summary(store)
    return violations


def build_and_check(store: Store, floor: Decimal = SUBSISTENCE_FLOOR) -> dict[str, int]:
    """Rebuild the layers from the published raw tables, then run ``check_and_approve``."""
    layers.build_layers(store, *published_tables(store), floor)
    return check_and_approve(store)


def build_behind_checks(
    store: Store, floor: Decimal = SUBSISTENCE_FLOOR
) -> dict[str, int]:
    """Rebuild from the published raw tables, stopping at the first layer that fails a check; return its violations."""
    raw_forms, raw_debts = published_tables(store)
    return layers.gated_build(
        store, staging.stage_forms(raw_forms), staging.stage_debts(raw_debts), floor
    ).violations


def run_all(
    store: Store,
    delivery: Delivery,
    month: date = REPORT_MONTH,
    floor: Decimal = SUBSISTENCE_FLOOR,
    *,
    strict: bool = False,
) -> DataFrame:
    """Ingest a delivery, build and check the layers, compare the last two debt snapshots, and return the report.

    Fails fast: if a stage raises, the remaining stages do not run.
    """
    ingest(store, delivery, strict=strict)
    if violations := build_and_check(store, floor):
        raise ChecksFailedError(violations)
    store.overwrite(SNAPSHOT_COMPARISON, compare_latest_snapshots(store.history(DEBTS)))
    log.info("the run is complete; its tables are in %s", store.root)
    return monthly_report(store[layers.APPROVED_SUMMARY], month)


def add_late_batch(
    store: Store, debt_files: DataFrame, field_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Ingest late-arriving debt files, merge them into the layers, and return the cases that changed.

    Each stage is idempotent, so an interrupted run is safe to retry.
    """
    if DEBTS not in store:
        raise UnknownVersionError("there is no capture to add to")
    changed_cases = merge_debts(store, capture_late_batch(store, debt_files, field_map))
    if violations := check_and_approve(store):
        raise ChecksFailedError(violations)
    return changed_cases


def recover(
    store: Store,
    histories: Sequence[History] | None = None,
    floor: Decimal = SUBSISTENCE_FLOOR,
) -> DataFrame:
    """Rebuild every table using only stored snapshots, and return the summary even if checks fail."""
    ingest(store, histories)
    build_and_check(store, floor)
    return store["settlement_summary"]
