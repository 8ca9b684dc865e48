"""Raw layer ingestion: store deliveries as versions and publish the tables that the build reads.

A store keeps the versions of each dataset under its name (``forms``, ``debts``) and publishes one of them
as ``raw_forms`` and ``raw_debts``. Nothing is cleaned, cast or deduplicated here, and fields that are not
in the schema are kept with their records.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from evenkeel.operators.comparing import fingerprint
from evenkeel.policy import FIRST_BATCH
from evenkeel.schema import EXTRA_COLUMNS, DEBTS, FORMS
from evenkeel.session import run_concurrently
from evenkeel.sources.deliveries import parse_csv, parse_json, refused_json
from evenkeel.sources.tables import read_files
from evenkeel.storage.store import Store, Write
from evenkeel.storage.versions import History

log = logging.getLogger(__name__)

PUBLISHED_TABLES = {FORMS: "raw_forms", DEBTS: "raw_debts"}
REFUSED_FILES = "refused_files"
_RUN_LABEL = "capture "


class RefusedFilesError(ValueError):
    """Raised when a capture in strict mode finds files that cannot be read in full."""


@dataclass(frozen=True)
class Delivery:
    """The source files for one capture, with an optional mapping for non-standard field names."""

    form_files: DataFrame
    debt_files: DataFrame
    names: Mapping[str, str] | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Delivery":
        """Load a delivery from the file tables in ``data_dir``."""
        return cls(
            read_files(spark, data_dir, FORMS), read_files(spark, data_dir, DEBTS)
        )


def ingest(
    store: Store,
    source: Delivery | Sequence[History] | None = None,
    *,
    strict: bool = False,
) -> None:
    """Refresh the published raw tables.

    If ``source`` is a delivery, capture it first. Otherwise replay: publish the latest snapshots from the
    given histories, or from the store's own, without reading source files or adding a version.
    """
    if isinstance(source, Delivery):
        capture(store, source, strict=strict)
        publish_latest(store)
    elif source is None:
        publish_latest(store)
    else:
        snapshots = {
            PUBLISHED_TABLES[h.dataset]: h.snapshot().drop("written_version")
            for h in source
            if h.commits
        }
        publish(store, snapshots)


def capture(store: Store, delivery: Delivery, *, strict: bool = False) -> None:
    """Write a delivery as one new version of the forms and two of the debts, and record the rejected files.

    The first batch of debts overwrites the snapshot and the other batches are appended. An interrupted
    capture is therefore safe to retry: no rows are duplicated, and the versions it wrote stay readable.

    Raises:
        RefusedFilesError: if any file is unreadable in ``strict`` mode. Nothing is written.
    """
    unreadable_forms = delivery.form_files.filter("body is null").select(
        "file_name", "batch"
    )
    rejected_files = refused_json(delivery.debt_files).union(unreadable_forms)
    if strict and (examples := rejected_files.take(5)):
        raise RefusedFilesError(
            f"unreadable files, among them {[row.file_name for row in examples]}"
        )

    label = f"{_RUN_LABEL}{len(store.writes(FORMS)) + 1}"
    options = {
        "names": delivery.names,
        "captured_at": datetime.now(UTC),
        "keep_unknown": True,
    }
    is_first_batch = col("batch") == FIRST_BATCH
    with store.transaction(label) as transaction:
        run_concurrently(
            store.spark,
            partial(
                transaction.overwrite, FORMS, parse_csv(delivery.form_files, **options)
            ),
            partial(transaction.overwrite, REFUSED_FILES, rejected_files),
        )
    store.overwrite(
        DEBTS, parse_json(delivery.debt_files.filter(is_first_batch), **options), label
    )
    store.append(
        DEBTS, parse_json(delivery.debt_files.filter(~is_first_batch), **options), label
    )
    log.info(
        "%s is complete; refused files are listed in %s",
        label,
        store.location(REFUSED_FILES),
    )


def capture_late_batch(
    store: Store, debt_files: DataFrame, field_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Append late-arriving debt files to the latest capture, publish it, and return their stored records.

    This is idempotent: an identical set of files is appended only once per capture.
    """
    label = f"{_RUN_LABEL}{len(store.writes(FORMS))} with {fingerprint(debt_files, ['file_name', 'batch', 'body'])}"
    if not store.has_committed(label):
        with store.transaction(label) as transaction:
            records = parse_json(debt_files, names=field_map, keep_unknown=True)
            transaction.append(DEBTS, records.select(transaction.schema(DEBTS).names))
            transaction.append(REFUSED_FILES, refused_json(debt_files))
            transaction.link(PUBLISHED_TABLES[DEBTS], DEBTS)
    history = store.history(DEBTS)
    batch_commits = [
        commit
        for commit, write in zip(history.commits, store.writes(DEBTS))
        if write.label == label
    ]
    return history.rows_of(batch_commits).drop("written_version", *EXTRA_COLUMNS)


def unknown_fields(raw_df: DataFrame) -> DataFrame:
    """Explode the captured fields that are not in the schema into one row per record and field."""
    return raw_df.select(
        "source_file", "record_no", inline("unknown_fields"), "person_id"
    )


def run_number(write: Write) -> int:
    """Return the 1-based number of the capture that wrote this version of the forms or debts."""
    return int(write.label.removeprefix(_RUN_LABEL).split()[0])


def published_version(store: Store, dataset: str) -> int | None:
    """Return the dataset version that its published table links to, or ``None`` if there is no link."""
    writes = store.writes(PUBLISHED_TABLES[dataset])
    return writes[-1].shows[1] if writes and writes[-1].shows else None


def publish_latest(store: Store) -> None:
    """Atomically publish the latest version of both captured datasets, without copying data."""
    with store.transaction() as transaction:
        for dataset, table in PUBLISHED_TABLES.items():
            if dataset in transaction:
                _require_string_columns(table, transaction[dataset])
                transaction.link(table, dataset)


def publish(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Atomically overwrite the published raw tables. A failed load raises and leaves no files behind.

    Raises:
        TypeError: if a column is not a string. Nothing is written.
    """
    for table, df in tables.items():
        _require_string_columns(table, df)
    with store.transaction() as transaction:
        write_tasks = [
            partial(transaction.overwrite, table, _cast_null_columns(df))
            for table, df in tables.items()
        ]
        run_concurrently(store.spark, *write_tasks)


def _require_string_columns(table: str, df: DataFrame) -> None:
    invalid_dtypes = {
        name: dtype
        for name, dtype in df.drop(*EXTRA_COLUMNS).dtypes
        if dtype not in ("string", "void")
    }
    if invalid_dtypes:
        raise TypeError(
            f"{table} holds raw text only, but was offered {invalid_dtypes}"
        )


def _cast_null_columns(df: DataFrame) -> DataFrame:
    """Cast ``void`` (``NullType``) columns to string."""
    return df.withColumns(
        {name: col(name).cast("string") for name, dtype in df.dtypes if dtype == "void"}
    )
