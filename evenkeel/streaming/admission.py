"""Streaming flows that maintain admitted debts, quarantined debts and the latest correction for each debt."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    spark_partition_id,
    unix_micros,
    when,
)

from evenkeel.operators.joins import equi_join
from evenkeel.operators.sieve import sparse_join
from evenkeel.operators.stacking import union_all
from evenkeel.plans import staging
from evenkeel.resolution.corrections import (
    REPLACE,
    UNUSABLE_CORRECTIONS,
    is_usable,
    latest_correction,
)
from evenkeel.schema import DEBT_AMOUNTS
from evenkeel.session import run_concurrently
from evenkeel.storage.scratch import materialize
from evenkeel.storage.store import Transaction
from evenkeel.streaming.sink import Flow

ADMITTED_DEBTS = "admitted_debts"
QUARANTINED_DEBTS = "quarantine_debts"
CORRECTION_STATE = "correction_state"


def admission_streams(raw_debts: DataFrame) -> dict[str, DataFrame]:
    """Build the input streams for ``admit``: cleaned records (``debts``) and duplicate ID counts (``repeats``).

    Spark's state store tracks the count and first micro-batch timestamp of every ID, and emits them whenever
    the ID recurs. The records themselves are neither shuffled nor kept in state. There is no watermark,
    because duplicates must be detected no matter how late they arrive.
    """
    debts = staging.clean_debts(raw_debts)
    id_counts = (
        debts.filter("debt_id is not null")
        .withColumn("arrival", _micro_batch_time())
        .groupBy("debt_id")
        .agg(count("*").alias("id_occurrences"), F.min("arrival").alias("first_seen"))
    )
    return {"debts": debts, "repeats": id_counts.filter("id_occurrences > 1")}


def _micro_batch_time() -> Column:
    return unix_micros(current_timestamp())


def _find_newly_duplicated_records(
    transaction: Transaction, staged: DataFrame
) -> DataFrame:
    """Return stored records whose ID was unique until this micro-batch, with their updated ``id_occurrences``.

    The lookup reads the writes made since the earliest ``first_seen`` of these IDs. It falls back to older writes
    if a record is missing, which can only happen if the clock was set back.
    """
    batch_counts = (
        staged.filter("id_occurrences > 1")
        .groupBy("debt_id", "id_occurrences", "first_seen")
        .count()
    )
    duplicate_ids = materialize(
        batch_counts.filter("id_occurrences = count + 1").drop("count")
    )
    expected_count, first_seen = duplicate_ids.agg(
        count("*"), F.min("first_seen")
    ).first()
    if not expected_count:
        return staged.limit(0)

    def read_matches_since(since_micros: int | None) -> DataFrame:
        read = partial(
            transaction.read,
            keys=duplicate_ids.select("debt_id"),
            exact=False,
            since_micros=since_micros,
        )
        stored_debts = union_all(map(read, (ADMITTED_DEBTS, QUARANTINED_DEBTS))).drop(
            "reason"
        )
        return materialize(equi_join(stored_debts, duplicate_ids, ["debt_id"]))

    matches = read_matches_since(first_seen)
    return matches if matches.count() == expected_count else read_matches_since(None)


def admit(transaction: Transaction, debts: DataFrame, repeats: DataFrame) -> DataFrame:
    """Process one micro-batch and return the ``person_id`` of every debt that it admits or retracts.

    A stored record is revalidated when its ID is first duplicated: an admitted record moves to quarantine,
    and an already quarantined record may get a different rejection reason.
    """
    staged = sparse_join(debts, repeats, ["debt_id"]).fillna({"id_occurrences": 1})
    newly_duplicated = _find_newly_duplicated_records(transaction, staged)
    retracted = newly_duplicated.filter("is_valid")
    requarantined = newly_duplicated.filter("not is_valid")

    accepted = staged.filter(staging.is_admitted()).drop("id_occurrences", "first_seen")
    rejected = staging.quarantine_debts(staged.unionByName(newly_duplicated)).drop(
        "id_occurrences", "first_seen"
    )
    admitted, _ = run_concurrently(
        transaction.spark,
        partial(
            transaction.merge, ADMITTED_DEBTS, accepted, retracted.select("debt_id")
        ),
        partial(
            transaction.merge,
            QUARANTINED_DEBTS,
            rejected,
            requarantined.select("debt_id"),
        ),
    )
    return admitted.select("person_id").union(retracted.select("person_id"))


def admit_debts(raw_debts: DataFrame) -> Flow:
    """Build a flow that admits each valid debt on arrival and permanently retracts it if its ID is duplicated."""
    return Flow("admit_debts", admission_streams(raw_debts), admit)


def track_corrections(corrections: DataFrame) -> Flow:
    """Build a flow that tracks the latest correction per debt, handling late, out-of-order and duplicate messages.

    Spark's state store holds the seen IDs and the latest corrections, so cost scales with micro-batch size. There is
    no watermark, because corrections apply no matter how late they arrive. Messages are first deduplicated per
    input partition, so that a heavily duplicated message does not overload a single task.
    """
    usable = staging.normalize(corrections.filter(is_usable()), staging.DEBT_CLEANERS)
    latest_by_debt = (
        usable.withColumn("_salt", spark_partition_id())
        .dropDuplicates(["correction_id", "_salt"])
        .dropDuplicates(["correction_id"])
        .groupBy("debt_id")
        .agg(latest_correction().alias("winner"), count("*").alias("corrections"))
    )
    is_replacement = col("winner.change_kind") == REPLACE
    latest = latest_by_debt.select(
        "debt_id",
        "winner.correction_id",
        "winner.change_kind",
        "winner.sent_at",
        *(
            when(is_replacement, col("winner")[name]).alias(name)
            for name in ("person_id", *DEBT_AMOUNTS)
        ),
        "corrections",
    )

    def process_batch(
        transaction: Transaction, latest: DataFrame, unusable: DataFrame
    ) -> None:
        transaction.upsert(CORRECTION_STATE, latest, ["debt_id"])
        transaction.append(UNUSABLE_CORRECTIONS, unusable)

    return Flow(
        "track_corrections",
        {"latest": latest, "unusable": corrections.filter(~is_usable())},
        process_batch,
    )
