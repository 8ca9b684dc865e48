"""Select the latest creditor correction for each debt, apply corrections, and report their impact."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from evenkeel.functions.text import clean_id
from evenkeel.operators.comparing import fingerprint
from evenkeel.plans import staging
from evenkeel.policy import DUPLICATE_DEBT_ID
from evenkeel.schema import DEBT_FIELDS, MONEY, PROVENANCE
from evenkeel.session import run_concurrently
from evenkeel.storage.scratch import materialize
from evenkeel.storage.store import Store

REPLACE = "replace"
WITHDRAW = "withdraw"

CORRECTED_DEBTS = "corrected_debts"
UNUSABLE_CORRECTIONS = "unusable_corrections"


def is_usable() -> Column:
    """Return whether a correction has a supported ``change_kind`` and a debt ID. Never null."""
    return (
        col("change_kind").isin(REPLACE, WITHDRAW).eqNullSafe(True)
        & clean_id("debt_id").isNotNull()
    )


def latest_correction() -> Column:
    """Aggregate to a struct of the latest correction by ``sent_at``, breaking ties by highest correction ID."""
    return F.max(struct("sent_at", "correction_id", "change_kind", *DEBT_FIELDS))


def latest_corrections_per_debt(corrections: DataFrame) -> DataFrame:
    """Return the latest usable correction for each ``target_id`` (the cleaned debt ID)."""
    by_debt = corrections.filter(is_usable()).groupBy(
        clean_id("debt_id").alias("target_id")
    )
    return by_debt.agg(latest_correction().alias("winner")).select(
        "target_id", "winner.*"
    )


def apply_corrections(
    store: Store, raw_debts: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Merge corrections into ``raw_debts``, store the result as one new version, and return it.

    The uncorrected debts are first stored as a base version, unless they are unchanged since the previous call.
    The latest correction for a debt deletes every record with that ID. A replacement also inserts its own record,
    with a ``correction_id`` and null provenance columns. Unusable corrections are written to a separate table.
    ``corrections`` is the full feed to date, so the operation is idempotent.
    """
    label = f"corrections of {fingerprint(raw_debts, raw_debts.columns)}"
    with store.transaction(label) as transaction:
        actions = [
            partial(materialize, latest_corrections_per_debt(corrections)),
            partial(
                transaction.overwrite,
                UNUSABLE_CORRECTIONS,
                corrections.filter(~is_usable()),
            ),
        ]
        if (
            CORRECTED_DEBTS not in transaction
            or transaction.writes(CORRECTED_DEBTS)[-1].label != label
        ):
            merge_columns = {
                "correction_id": lit(None).cast("long"),
                "target_id": clean_id("debt_id"),
            }
            actions.append(
                partial(
                    transaction.overwrite,
                    CORRECTED_DEBTS,
                    raw_debts.withColumns(merge_columns),
                )
            )
        latest_corrections, *_ = run_concurrently(store.spark, *actions)
        replacements = latest_corrections.filter(col("change_kind") == REPLACE).drop(
            "change_kind", "sent_at"
        )
        null_provenance = dict.fromkeys(PROVENANCE, lit(None).cast("string"))
        transaction.merge(
            CORRECTED_DEBTS,
            replacements.withColumns(null_provenance),
            latest_corrections.select("target_id"),
        )
    return store[CORRECTED_DEBTS].drop("target_id")


def quarantine_release(raw_debts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the debt IDs whose status changes after correction, with the change in admitted balance.

    A corrected ID has at most one record, from its latest correction, so the corrected table need not be built.
    """

    def select_status(debts: DataFrame, suffix: str, is_absent: Column) -> DataFrame:
        status_override = when(is_absent, "absent").when(
            col("id_occurrences") > 1, DUPLICATE_DEBT_ID
        )
        return debts.select(
            "debt_id",
            coalesce(
                status_override, staging.debt_quarantine_reason(), lit("admitted")
            ).alias(f"status_{suffix}"),
            when(~is_absent & staging.is_admitted(), col("balance")).alias(
                f"admitted_{suffix}"
            ),
        )

    before = select_status(
        staging.deduplicate_by_id(staging.clean_debts(raw_debts)), "before", lit(False)
    )
    latest_corrections = staging.clean_debts(
        latest_corrections_per_debt(corrections)
    ).withColumn("id_occurrences", lit(1))
    after = select_status(latest_corrections, "after", col("change_kind") == WITHDRAW)
    balance_delta = coalesce("admitted_after", lit(0)) - coalesce(
        "admitted_before", lit(0)
    )
    return (
        after.join(before, "debt_id", "left")
        .fillna({"status_before": "absent"})
        .filter("status_before != status_after")
        .select(
            "debt_id",
            "status_before",
            "status_after",
            balance_delta.cast(MONEY).alias("admitted_balance_change"),
        )
    )
