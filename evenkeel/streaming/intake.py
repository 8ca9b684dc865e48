"""Streaming ingestion flows: file ingestion, form routing and volume monitoring."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, window

from evenkeel.functions.conversions import parse_instant
from evenkeel.functions.finance import sum_money
from evenkeel.functions.text import total_text_length
from evenkeel.operators.stacking import union_all
from evenkeel.plans import staging
from evenkeel.schema import DEBT_FIELDS
from evenkeel.session import run_concurrently
from evenkeel.sources.deliveries import (
    is_accepted_json,
    parse_json,
    stream_folder,
    unread_files,
)
from evenkeel.storage.store import Store, Transaction
from evenkeel.streaming.sink import Flow

CAPTURED_DEBTS = "raw_debts"
RECEIVED_FILES = "received_files"
VALID_FORMS = "valid_forms"
QUARANTINED_FORMS = "quarantine_forms"
INTAKE_WINDOWS = "intake_windows"


def capture_files(debt_files: DataFrame) -> Flow:
    """Build a flow that appends records from incoming JSON files to the raw debts and logs each file's outcome."""

    def process_batch(transaction: Transaction, files: DataFrame) -> None:
        outcome = when(is_accepted_json(), "captured").otherwise("refused")
        run_concurrently(
            transaction.spark,
            partial(
                transaction.append, CAPTURED_DEBTS, parse_json(files, keep_unknown=True)
            ),
            partial(
                transaction.append,
                RECEIVED_FILES,
                files.select("file_name", "batch", outcome.alias("outcome")),
            ),
        )

    return Flow("capture_files", {"files": debt_files}, process_batch)


def capture_folder(store: Store, path: str, batch: str) -> Store:
    """Ingest new files from a directory, and log files skipped by the streaming source as refused."""
    flow = capture_files(stream_folder(store.spark, path, batch))
    flow.catch_up(store)
    skipped_files = unread_files(store.spark, path, batch)
    if RECEIVED_FILES in store:
        skipped_files = skipped_files.join(
            store[RECEIVED_FILES], ["file_name", "batch"], "left_anti"
        )
    with store.transaction() as transaction:
        flow.step(transaction, skipped_files)
    return store


def captured_files(store: Store) -> DataFrame:
    """Return every received file with its outcome and its stored row and character counts."""
    file_stats = (
        store[CAPTURED_DEBTS]
        .groupBy(col("source_file").alias("file_name"))
        .agg(
            count("*").alias("row_count"),
            F.sum(total_text_length(DEBT_FIELDS)).alias("text_chars"),
        )
    )
    return store[RECEIVED_FILES].join(file_stats, "file_name", "left").fillna(0)


def route(transaction: Transaction, staged_forms: DataFrame) -> DataFrame:
    """Append each staged form to the valid or quarantine table, and return the valid forms."""
    valid_forms, _ = run_concurrently(
        transaction.spark,
        partial(transaction.append, VALID_FORMS, staged_forms.filter("is_valid")),
        partial(
            transaction.append,
            QUARANTINED_FORMS,
            staging.quarantine_forms(staged_forms),
        ),
    )
    return valid_forms


def route_forms(raw_forms: DataFrame) -> Flow:
    """Build a flow that validates incoming forms and routes each to either the valid or the quarantine table."""
    return Flow("route_forms", {"staged_forms": staging.stage_forms(raw_forms)}, route)


def routed_forms(store: Store) -> DataFrame:
    """Return the count and total income of valid and quarantined forms by outcome, month and department."""
    forms = union_all([store[VALID_FORMS], store[QUARANTINED_FORMS]])
    return forms.groupBy(
        coalesce("reason", lit("valid")).alias("outcome"), "ref_month", "department"
    ).agg(count("*").alias("forms"), sum_money("net_income").alias("total_income"))


def intake_windows(
    raw_debts: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> Flow:
    """Build a flow that tracks debt volume and data quality metrics per batch and sliding capture-time window.

    There is no watermark, so late rows are always counted. The state is one small row per window and batch.
    """
    debts = staging.clean_debts(raw_debts).withColumn(
        "captured", parse_instant("captured_at")
    )
    metrics = debts.groupBy(
        window("captured", window_duration, slide_duration), "batch"
    ).agg(
        count("*").alias("row_count"),
        count_if(~col("is_valid")).alias("invalid_rows"),
        sum_money(when(col("is_valid"), col("balance"))).alias("valid_balance"),
    )
    updates = metrics.select(
        col("window.start").alias("window_start"), *metrics.drop("window").columns
    )

    def process_batch(transaction: Transaction, changed: DataFrame) -> None:
        transaction.upsert(INTAKE_WINDOWS, changed, ["window_start", "batch"])

    return Flow("intake_windows", {"changed": updates}, process_batch)
