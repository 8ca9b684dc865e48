"""Streaming flows that combine forms and debts: the settlement summary, capacity alerts and missing forms.

A late record can retract an earlier result, which stream-stream joins and chained streaming aggregations
cannot express. Instead, each micro-batch recomputes results for only the affected people.
"""

from datetime import timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, unix_micros

from evenkeel.functions.conversions import parse_instant
from evenkeel.operators.joins import salted_join, semi_join
from evenkeel.operators.ordered import running_totals
from evenkeel.operators.stacking import union_all
from evenkeel.plans import staging
from evenkeel.plans.indicators import SHARE_COLUMNS
from evenkeel.plans.portfolio import Portfolio
from evenkeel.plans.summary import adjust_summary, replace_summary
from evenkeel.policy import SUBSISTENCE_FLOOR
from evenkeel.resolution.forms import current_forms
from evenkeel.schema import MONEY, MONEY_TOTAL
from evenkeel.session import run_concurrently
from evenkeel.storage.scratch import materialize
from evenkeel.storage.store import Transaction
from evenkeel.streaming.admission import ADMITTED_DEBTS, admission_streams, admit
from evenkeel.streaming.intake import VALID_FORMS, route
from evenkeel.streaming.sink import Flow

TYPE_SHARES = "type_shares"
CAPACITY_ALERTS = "capacity_alerts"
UNCOVERED_DEBTS = "uncovered_debts"

FORM_GRACE = timedelta(hours=168)


def settlement_summary(
    raw_forms: DataFrame, raw_debts: DataFrame, floor: Decimal = SUBSISTENCE_FLOOR
) -> Flow:
    """Build a flow that incrementally maintains the summary of all forms and debts received so far."""

    def step(
        transaction: Transaction, forms: DataFrame, debts: DataFrame, repeats: DataFrame
    ) -> None:
        valid_forms, debtor_ids = run_concurrently(
            transaction.spark,
            partial(route, transaction, forms),
            partial(admit, transaction, debts, repeats),
        )
        _refresh_summary(
            transaction,
            materialize(debtor_ids.union(valid_forms.select("person_id")).distinct()),
            floor,
        )

    return Flow(
        "settlement_summary",
        {"forms": staging.stage_forms(raw_forms), **admission_streams(raw_debts)},
        step,
    )


def _refresh_summary(
    transaction: Transaction, person_ids: DataFrame, floor: Decimal
) -> None:
    """Recompute the shares for ``person_ids`` and apply the delta to the summary."""
    forms, debts = (
        transaction.read(table, keys=person_ids)
        for table in (VALID_FORMS, ADMITTED_DEBTS)
    )
    shares = Portfolio(forms, debts, floor).type_shares().select(*SHARE_COLUMNS)
    if TYPE_SHARES in transaction:
        previous_shares = transaction.read(TYPE_SHARES, keys=person_ids)
        adjust_summary(
            transaction,
            previous_shares,
            transaction.merge(TYPE_SHARES, shares, person_ids),
        )
    else:
        replace_summary(transaction, transaction.append(TYPE_SHARES, shares))


def first_breaches(admitted_debts: DataFrame, capacities: DataFrame) -> DataFrame:
    """Return the first breach, by capture time, for each person whose cumulative instalments exceed their capacity."""
    # Union each capacity in as an extra row for its person, so that a single shuffle both sorts and compares the debts.
    debts = admitted_debts.select(
        "person_id", "captured_at", "installment", lit(1).alias("debts")
    )
    capacity_rows = capacities.select(
        "person_id", col("capacity").alias("declared"), lit(1).alias("forms")
    )
    # Break ties by input partition ID, so that a hot debtor key can be split even within a single capture time.
    cumulative = running_totals(
        union_all([debts, capacity_rows])
        .fillna(0)
        .withColumn("part", spark_partition_id()),
        ["person_id"],
        ["captured_at", "part"],
        running={
            "installment_so_far": col("installment"),
            "debts_so_far": col("debts"),
        },
        overall={"capacity": col("declared"), "capacities": col("forms")},
    )
    # Instalments are non-negative, so running totals never decrease. For debts tied on capture time, use the last row.
    first_breach = F.min(
        struct(
            "captured_at", -col("debts_so_far"), "debts_so_far", "installment_so_far"
        )
    )
    over_capacity = cumulative.filter(
        "capacities > 0 and installment_so_far > capacity"
    )
    return (
        materialize(
            over_capacity.select(
                "person_id",
                "capacity",
                "captured_at",
                "installment_so_far",
                "debts_so_far",
            )
        )
        .groupBy("person_id")
        .agg(
            F.max("capacity").cast(MONEY).alias("capacity"),
            F.min("captured_at").alias("breached_at"),
            first_breach["installment_so_far"]
            .cast(MONEY_TOTAL)
            .alias("installment_at_breach"),
            first_breach["debts_so_far"].alias("debts_at_breach"),
            F.max("installment_so_far").cast(MONEY_TOTAL).alias("current_installment"),
        )
    )


def capacity_alerts(
    raw_forms: DataFrame, raw_debts: DataFrame, floor: Decimal = SUBSISTENCE_FLOOR
) -> Flow:
    """Build a flow that raises, updates and retracts alerts as debts arrive, using capacities from static forms."""
    capacities = materialize(
        current_forms(staging.stage_forms(raw_forms), floor).select(
            "person_id", "capacity"
        )
    )

    def step(transaction: Transaction, debts: DataFrame, repeats: DataFrame) -> None:
        person_ids = materialize(admit(transaction, debts, repeats).distinct())
        admitted_debts = transaction.read(ADMITTED_DEBTS, keys=person_ids, exact=False)
        alerts = first_breaches(admitted_debts, semi_join(capacities, person_ids))
        transaction.merge(CAPACITY_ALERTS, alerts, person_ids)

    return Flow("capacity_alerts", admission_streams(raw_debts), step)


def missing_forms(
    raw_forms: DataFrame, raw_debts: DataFrame, grace: timedelta = FORM_GRACE
) -> Flow:
    """Build a flow that tracks valid debts whose debtor had filed no valid form by their capture time plus ``grace``.

    A person's first form timestamp can only decrease, so a covered debt stays covered and need not be stored.
    """

    def select_valid_events(
        records: DataFrame, time_column: str, *columns: str
    ) -> DataFrame:
        valid = staging.valid_records(records).select(
            *columns, parse_instant("captured_at").alias(time_column)
        )
        return valid.dropna(subset=time_column)

    forms = select_valid_events(
        staging.stage_forms(raw_forms), "first_form_at", "person_id"
    )
    debts = select_valid_events(
        staging.clean_debts(raw_debts), "debt_at", "debt_id", "person_id", "balance"
    )
    # Union debts in with a null form timestamp. The minimum is unaffected, but Spark also emits each debtor's state.
    person_events = forms.unionByName(
        debts.select("person_id"), allowMissingColumns=True
    )
    first_forms = person_events.groupBy("person_id").agg(
        F.min("first_form_at").alias("first_form_at")
    )
    streams = {"forms": forms, "debts": debts, "first_forms": first_forms}
    return Flow("missing_forms", streams, partial(_refresh_uncovered, grace=grace))


def _refresh_uncovered(
    transaction: Transaction,
    forms: DataFrame,
    debts: DataFrame,
    first_forms: DataFrame,
    grace: timedelta,
) -> None:
    """Check form coverage for new ``debts``, and recheck the uncovered debts of people who filed new ``forms``."""
    filer_ids = forms.select("person_id").distinct()
    if UNCOVERED_DEBTS in transaction:
        debts = debts.unionByName(
            transaction.read(UNCOVERED_DEBTS, keys=filer_ids).drop("first_form_at")
        )
    joined = salted_join(debts, first_forms, ["person_id"], "left")
    is_covered = unix_micros("first_form_at") - unix_micros(
        "debt_at"
    ) <= grace // timedelta(microseconds=1)
    transaction.merge(
        UNCOVERED_DEBTS, joined.filter(~is_covered.eqNullSafe(True)), filer_ids
    )
