"""Full builds of the eight stored layers, optionally gated by data quality checks."""

import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from evenkeel.functions.finance import sum_money
from evenkeel.operators.stacking import union_with_label
from evenkeel.plans import indicators, staging
from evenkeel.plans.summary import SUMMARY, replace_summary
from evenkeel.policy import SUBSISTENCE_FLOOR
from evenkeel.quality.suite import SUITE, Check, run_checks
from evenkeel.session import run_concurrently, create_small_dataframe
from evenkeel.storage.store import MERGE, Store, Tables, Transaction, Write
from evenkeel.storage.versions import UnknownVersionError

log = logging.getLogger(__name__)

STAGING_LAYERS = ("stage_forms", "stage_debts")
QUARANTINE_LAYERS = ("quarantine_forms", "quarantine_debts")
CHECKED_LAYERS = ("debt_fact", "person_month", "debt_proposal", SUMMARY)
LAYERS = STAGING_LAYERS + QUARANTINE_LAYERS + CHECKED_LAYERS
# Layers that depend only on the debts.
_DEBT_LAYERS = ("stage_debts", "quarantine_debts")

# The full history of check results. Builds and merges share one sequence of numbers, starting at 1.
CHECK_RESULTS = "check_results"
_CHECK_RESULTS_SCHEMA = (
    "build_no int, check_name string, violations bigint, passed boolean"
)
# The latest summary that passed all its checks. Reports read from this table.
APPROVED_SUMMARY = "approved_summary"

# The column that is summed as each layer's control total.
_CONTROL_AMOUNTS = {
    "stage_forms": "net_income",
    "stage_debts": "balance",
    "quarantine_forms": "net_income",
    "quarantine_debts": "balance",
    "debt_fact": "balance",
    "person_month": "total_debt",
    "debt_proposal": "balance",
    "settlement_summary": "total_debt",
}

_BUILD_LABEL = "build with floor "

LayerBuilder = Callable[[Tables], DataFrame]


@dataclass(frozen=True)
class BuildReport:
    """Each layer's outcome (``passed``, ``failed`` or ``skipped``) and the violation count per failed check."""

    outcomes: dict[str, str]
    violations: dict[str, int]

    @property
    def succeeded(self) -> bool:
        return not self.violations


class _SummaryCheckError(Exception):
    """Raised to roll back the transaction when the summary fails a check."""


def _layer_builders(
    staged_forms: DataFrame, staged_debts: DataFrame, floor: Decimal
) -> dict[str, LayerBuilder]:
    """Map each layer up to ``debt_proposal`` to a function that builds it from the stored upstream layers."""
    return {
        "stage_forms": lambda tables: staged_forms,
        "stage_debts": lambda tables: staged_debts,
        "quarantine_forms": lambda tables: staging.quarantine_forms(
            tables["stage_forms"]
        ),
        "quarantine_debts": lambda tables: staging.quarantine_debts(
            tables["stage_debts"]
        ),
        "debt_fact": lambda tables: indicators.debt_fact(
            tables["stage_forms"].filter("is_valid"),
            tables["stage_debts"].filter(staging.is_admitted()),
        ),
        "person_month": lambda tables: indicators.person_month(
            tables["debt_fact"], floor
        ),
        "debt_proposal": lambda tables: indicators.debt_proposal(
            tables["debt_fact"], tables["person_month"]
        ),
    }


def _write_layers_concurrently(
    transaction: Transaction, builders: dict[str, LayerBuilder], layers: Sequence[str]
) -> None:
    def write_layer(layer: str) -> None:
        if layer == SUMMARY:
            replace_summary(
                transaction, indicators.type_shares(transaction["debt_proposal"])
            )
        else:
            transaction.overwrite_counted(layer, builders[layer](transaction))

    run_concurrently(
        transaction.spark, *(partial(write_layer, layer) for layer in layers)
    )


def build_layers(
    store: Store,
    raw_forms: DataFrame,
    raw_debts: DataFrame,
    floor: Decimal = SUBSISTENCE_FLOOR,
) -> None:
    """Overwrite all eight layers in one transaction and register them as temp views, without running checks."""
    builders = _layer_builders(
        staging.stage_forms(raw_forms), staging.stage_debts(raw_debts), floor
    )
    fact_layer, *downstream_layers = CHECKED_LAYERS
    with store.transaction(f"{_BUILD_LABEL}{floor}") as transaction:
        _write_layers_concurrently(transaction, builders, STAGING_LAYERS)
        _write_layers_concurrently(
            transaction, builders, (*QUARANTINE_LAYERS, fact_layer)
        )
        for layer in downstream_layers:
            _write_layers_concurrently(transaction, builders, [layer])
    register_views(store)


def gated_build(
    store: Store,
    staged_forms: DataFrame,
    staged_debts: DataFrame,
    floor: Decimal = SUBSISTENCE_FLOOR,
) -> BuildReport:
    """Write and check the layers in order, stopping at the first one that fails.

    The stored summary is replaced only if it and every upstream layer pass. Any other failing layer is still
    committed so that it can be inspected, and downstream layers keep their previous contents. If ``staged_debts``
    is the table stored by the last build, the new versions of both debt layers reuse that build's files.
    """
    builders = _layer_builders(staged_forms, staged_debts, floor)
    label = f"{_BUILD_LABEL}{floor}"
    with store.transaction(label) as transaction:
        reused_layers = (
            _DEBT_LAYERS if _was_built_from(transaction, staged_debts) else ()
        )
        for layer in reused_layers:
            transaction.keep(layer)
        for group in (STAGING_LAYERS, QUARANTINE_LAYERS):
            _write_layers_concurrently(
                transaction,
                builders,
                [layer for layer in group if layer not in reused_layers],
            )

    outcomes = {
        layer: "skipped" if layer in CHECKED_LAYERS else "passed" for layer in LAYERS
    }
    for layer in CHECKED_LAYERS:
        with suppress(_SummaryCheckError), store.transaction(label) as transaction:
            _write_layers_concurrently(transaction, builders, [layer])
            results = run_checks(
                store.spark,
                transaction,
                [check for check in SUITE if check.layer == layer],
            ).collect()
            if layer == SUMMARY and not all(result.passed for result in results):
                raise _SummaryCheckError
        violations = _save_check_results(store, results)
        outcomes[layer] = "failed" if violations else "passed"
        if violations:
            return BuildReport(outcomes, violations)
    approve_summary(store)
    return BuildReport(outcomes, {})


def _was_built_from(tables: Tables, staged_debts: DataFrame) -> bool:
    """Return whether ``staged_debts`` is the stored layer and both debt layers were last written by a full build."""
    unchanged = all(
        layer in tables and tables.writes(layer)[-1] in list_builds(tables, layer)
        for layer in _DEBT_LAYERS
    )
    return unchanged and staged_debts.sameSemantics(tables["stage_debts"])


def list_builds(tables: Tables, layer: str) -> list[Write]:
    """Return the versions of a layer written by full builds, oldest first."""
    return [
        write
        for write in tables.writes(layer)
        if (write.label or "").startswith(_BUILD_LABEL)
    ]


def get_build_floor(store: Store) -> Decimal:
    """Return the subsistence floor used to build the stored layers, which must all come from the same build."""
    started = list_builds(store, LAYERS[0])
    completed = list_builds(store, SUMMARY)
    if not completed or completed[-1].commit_id < started[-1].commit_id:
        raise UnknownVersionError(
            "the layers were never built, or a check stopped their last build"
        )
    return Decimal(completed[-1].label.removeprefix(_BUILD_LABEL))


def stored_layers(tables: Tables, *, salted: bool = True) -> dict[str, DataFrame]:
    """Return the layers that have been written, keyed by name."""
    return {
        layer: tables.read(layer, salted=salted) for layer in LAYERS if layer in tables
    }


def register_views(store: Store, *, salted: bool = True) -> None:
    """Register each stored layer as a temp view of the same name. No rows are read unless ``salted`` is true."""
    for layer, df in stored_layers(store, salted=salted).items():
        df.createOrReplaceTempView(layer)


def record_checks(store: Store, checks: Sequence[Check] = SUITE) -> dict[str, int]:
    """Run checks on the stored layers, save all results, and return the violation count per failed check."""
    return _save_check_results(store, run_checks(store.spark, store, checks).collect())


def _save_check_results(store: Store, results: Sequence[Row]) -> dict[str, int]:
    build_no = len(list_builds(store, "stage_debts")) + sum(
        write.mode == MERGE for write in store.writes("stage_debts")
    )
    rows = [(build_no, *result) for result in results]
    store.append(
        CHECK_RESULTS,
        create_small_dataframe(store.spark, rows, _CHECK_RESULTS_SCHEMA).coalesce(1),
    )
    violations = {
        result.check_name: result.violations for result in results if not result.passed
    }
    if violations:
        log.warning("checks failed with these numbers of violations: %s", violations)
    return violations


def approve_summary(store: Store) -> None:
    """Publish the current settlement summary as the approved version for reporting."""
    with store.transaction() as transaction:
        transaction.link(APPROVED_SUMMARY, SUMMARY)


def control_totals(store: Store) -> DataFrame:
    """Return each stored layer's row count, person count and total amount, for reconciliation between layers."""

    def compute_totals(layer: str, df: DataFrame) -> DataFrame:
        has_person_id = "person_id" in df.columns
        person_count = (
            count_distinct("person_id")
            if has_person_id
            else coalesce(F.sum("people"), lit(0))
        )
        amount = sum_money(_CONTROL_AMOUNTS[layer])
        return df.agg(
            count("*").alias("row_count"),
            person_count.alias("people"),
            amount.alias("amount"),
        )

    return union_with_label(
        "layer_name",
        {
            layer: compute_totals(layer, df)
            for layer, df in stored_layers(store).items()
        },
    )


def describe_build(store: Store, report: BuildReport) -> DataFrame:
    """Return each layer's outcome and current row count, which is 0 if the layer was never written."""

    def count_rows(layer: str, df: DataFrame) -> DataFrame:
        stored_count = store.writes(layer)[-1].row_count
        return (
            df.groupBy().count()
            if stored_count is None
            else create_small_dataframe(store.spark, [(stored_count,)], "count bigint")
        )

    counts = union_with_label(
        "layer_name",
        {layer: count_rows(layer, df) for layer, df in stored_layers(store).items()},
    )
    outcomes = create_small_dataframe(
        store.spark, report.outcomes.items(), "layer_name string, outcome string"
    )
    row_count = coalesce("count", lit(0)).alias("row_count")
    return outcomes.join(counts, "layer_name", "left").select(
        "layer_name", "outcome", row_count
    )
