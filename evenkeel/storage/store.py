"""Named, versioned tables with atomic transactions.

A plain overwrite leaves a table empty if it fails and discards its history if it succeeds. Instead, Spark
writes every change to a new directory, and a small commit marker, created last, atomically publishes all
the directories of a transaction::

    ROOT/TABLE/rows/commit_id=N/       data files of one write
    ROOT/TABLE/replaced/commit_id=N/   delete keys of a merge, which supersede earlier matching rows
    ROOT/_commits/00000007.json        commit marker listing the writes of one transaction

Committed files are never modified or deleted. A store supports one writer at a time and any number of readers.
"""

import json
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import count
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from evenkeel.operators.joins import salted_join, semi_join
from evenkeel.operators.sieve import BloomPredicate, may_match, bloom_prefilter
from evenkeel.operators.skipping import push_down_key_filter
from evenkeel.session import run_concurrently
from evenkeel.storage.folder import ClaimedFolder, Folder
from evenkeel.storage.scratch import PARQUET_OPTIONS, get_checkpoint_folder
from evenkeel.storage.versions import (
    APPEND,
    OVERWRITE,
    Commit,
    History,
    UnknownVersionError,
    micros_to_datetime,
)

MERGE = "merge"

# Merges write delete keys that must be applied on read, so tables are compacted periodically. Between these bounds,
# compaction runs once the merged bytes reach the size of the base version, which keeps write amplification constant.
MIN_MERGES_BEFORE_REWRITE = 16
MAX_MERGES_BEFORE_REWRITE = 1000

# Reader and writer options that let any string round-trip unchanged.
_FORMAT_OPTIONS = {
    "parquet": PARQUET_OPTIONS,
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "multiLine": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


@dataclass(frozen=True)
class Write:
    """Metadata for one version of a table.

    Attributes:
        key: the merge key for a merge, or the sort key for an overwrite.
        shows: for a link, the source table and version it points to.
        label: the label of its transaction.
        row_count: the number of rows written, if recorded by ``overwrite_counted``.
    """

    table: str
    commit_id: int
    mode: str
    schema: dict
    file_format: str = "parquet"
    key: Sequence[str] = ()
    shows: tuple[str, int] | None = None
    label: str | None = None
    size_bytes: int = 0
    committed_micros: int = 0
    row_count: int | None = None


def _now_micros() -> int:
    return time.time_ns() // 1000


class Tables:
    """Read access to a store's tables as of a list of writes. Versions start at 0 for each table."""

    def __init__(
        self, spark: SparkSession, folder: Folder, writes: list[Write]
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._writes = writes

    def __contains__(self, table: str) -> bool:
        return bool(self.writes(table))

    def __getitem__(self, table: str) -> DataFrame:
        return self.read(table)

    def writes(self, table: str) -> list[Write]:
        """Return the versions of ``table``, oldest first."""
        return [write for write in self._writes if write.table == table]

    def read(
        self,
        table: str,
        version: int | None = None,
        keys: DataFrame | None = None,
        *,
        exact: bool = True,
        sieve: BloomPredicate | None = may_match,
        since_micros: int | None = None,
        salted: bool = True,
    ) -> DataFrame:
        """Read a snapshot of the table at ``version`` (default: latest). Later writes do not affect the result.

        If ``keys`` is given, it must be distinct, and only matching rows are returned. The filter runs before merges
        are applied, so looking up a few keys never shuffles the whole table or fully scans a sorted one.

        Args:
            exact: if false, allow false positives in the key filter, which saves a shuffle when a join follows anyway.
            sieve: the predicate passed to ``bloom_prefilter`` when ``exact`` is false.
            since_micros: skip data written by transactions that began before this time.
            salted: if false, skip the eager hot-key scan of a merged table and let adaptive query execution handle
                skew when the result is evaluated.
        """
        live = self._live_writes(table, version)
        if live[0].shows:
            return self.read(
                *live[0].shows,
                keys,
                exact=exact,
                sieve=sieve,
                since_micros=since_micros,
                salted=salted,
            )
        rows = self._scan(live, "rows", StructType.fromJson(live[0].schema))
        if since_micros is not None:
            rows = rows.filter(col("commit_id") >= since_micros)
        if keys is not None:
            if live[0].key and live[0].key[0] in keys.columns:
                rows = push_down_key_filter(rows, keys, live[0].key[0])
            rows = (
                semi_join(rows, keys) if exact else bloom_prefilter(rows, keys, sieve)
            )
        if merges := [write for write in live if write.mode == MERGE]:
            merge_key = merges[0].key
            delete_keys = self._scan(merges, "replaced", rows.select(*merge_key).schema)
            rows = _drop_superseded_rows(rows, delete_keys, merge_key, salted)
        return rows.drop("commit_id")

    def schema(self, table: str) -> StructType:
        """Return the schema of the table's latest version."""
        return StructType.fromJson(self._live_writes(table, None)[0].schema)

    def history(self, table: str) -> History:
        """Return the version history of a table. Only valid for tables written by overwrites and appends."""
        writes = self.writes(table)
        commits = (
            Commit(w.commit_id, i, w.mode, micros_to_datetime(w.committed_micros))
            for i, w in enumerate(writes)
        )
        return History(
            table, self._scan(writes, "rows", self.schema(table)), tuple(commits)
        )

    def location(self, table: str) -> str:
        """Return the directory of the latest write, so that other programs can read exported files."""
        return self.folder.path(
            _folder_name(self._live_writes(table, None)[-1], "rows")
        )

    def _live_writes(self, table: str, version: int | None) -> list[Write]:
        writes = self.writes(table)
        target_version = len(writes) - 1 if version is None else version
        if not 0 <= target_version < len(writes):
            raise UnknownVersionError(
                f"{table} has no version {version}"
                if writes
                else f"{table} was never written"
            )
        base_version = max(
            (i for i in range(target_version + 1) if writes[i].mode == OVERWRITE),
            default=0,
        )
        return writes[base_version : target_version + 1]

    def _scan(self, writes: list[Write], kind: str, schema: StructType) -> DataFrame:
        first_write = writes[0]
        columns = [*schema.names, "commit_id"]
        rows = self.spark.read.load(
            [self.folder.path(_folder_name(write, kind)) for write in writes],
            first_write.file_format,
            StructType(list(schema)).add("commit_id", "long"),
            basePath=self.folder.path(f"{first_write.table}/{kind}"),
            **_FORMAT_OPTIONS[first_write.file_format],
        )
        return rows.select(*columns)


def _drop_superseded_rows(
    rows: DataFrame, delete_keys: DataFrame, key: Sequence[str], salted: bool
) -> DataFrame:
    """Drop rows whose key appears in ``delete_keys`` with a later commit ID, using null-safe equality."""
    if salted:
        latest_deletes = delete_keys.groupBy(*key).agg(
            F.max("commit_id").alias("_replaced_by")
        )
        joined = salted_join(rows, latest_deletes, key, "left", null_safe=True)
        return joined.filter("_replaced_by is null or commit_id >= _replaced_by").drop(
            "_replaced_by"
        )
    # Spark's skew join optimization only applies if neither side is aggregated.
    key_conditions = [rows[name].eqNullSafe(delete_keys[name]) for name in key]
    return rows.join(
        delete_keys,
        [*key_conditions, rows["commit_id"] < delete_keys["commit_id"]],
        "left_anti",
    )


def _folder_name(write: Write, kind: str) -> str:
    return f"{write.table}/{kind}/commit_id={write.commit_id}"


class Transaction(Tables):
    """Writes that commit atomically. A transaction reads its own writes; threads may write to different tables."""

    def __init__(
        self, spark: SparkSession, folder: Folder, committed: list[Write]
    ) -> None:
        super().__init__(spark, folder, list(committed))
        self._committed = len(committed)
        self._claimed: list[ClaimedFolder] = []
        # Timestamp-based commit IDs avoid collisions with orphaned directories left by a killed writer.
        self._ids = count(
            max([_now_micros(), *(write.commit_id + 1 for write in committed)])
        )

    @property
    def pending(self) -> list[Write]:
        return self._writes[self._committed :]

    def overwrite(
        self,
        table: str,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write a new version that contains only ``rows``."""
        self._record(
            Write(
                table, next(self._ids), OVERWRITE, rows.schema.jsonValue(), file_format
            ),
            rows,
            partition_by,
        )

    def overwrite_counted(self, table: str, rows: DataFrame) -> None:
        """Overwrite the table and record the ``row_count`` observed during the write."""
        observation = Observation()
        self.overwrite(table, rows.observe(observation, F.count("*").alias("rows")))
        write = self.writes(table)[-1]
        self._writes[self._writes.index(write)] = replace(
            write, row_count=observation.get["rows"]
        )

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append ``rows``, which must match the table's schema, and return them read back from storage."""
        return self._extend(
            Write(table, next(self._ids), APPEND, rows.schema.jsonValue()), rows
        )

    def merge(self, table: str, rows: DataFrame, delete_keys: DataFrame) -> DataFrame:
        """Delete existing rows that match ``delete_keys``, then insert ``rows`` and return them read back from storage.

        The cost of inserts, updates and deletes scales with the size of the change rather than the table. The columns
        of ``delete_keys`` form the merge key, which must be the same in every merge. Key comparison is null-safe.
        """
        return self._merge(table, rows, delete_keys.columns, delete_keys)

    def upsert(self, table: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Merge ``rows`` into the table, replacing existing rows that have the same ``key``."""
        return self._merge(table, rows, list(key), None)

    def rewrite(self, table: str, key: Sequence[str] = ()) -> None:
        """Compact the table into one new version, optionally sorted by ``key`` to enable data skipping on lookups.

        Compactions triggered by merges preserve this sort order.
        """
        rows = self[table]
        if key:
            # Range partitioning on an extra salt column lets a hot key span many files.
            salted_rows = rows.withColumn(
                "_spread", F.hash(spark_partition_id(), *rows.columns)
            )
            rows = (
                salted_rows.repartitionByRange(*key, "_spread")
                .drop("_spread")
                .sortWithinPartitions(*key)
            )
        self._record(
            Write(table, next(self._ids), OVERWRITE, rows.schema.jsonValue(), key=key),
            rows,
        )

    def link(self, table: str, source: str) -> None:
        """Point ``table`` at the current version of ``source`` without copying data."""
        schema = self.schema(source).jsonValue()
        source_ref = (source, len(self.writes(source)) - 1)
        self._writes.append(
            Write(table, next(self._ids), OVERWRITE, schema, shows=source_ref)
        )

    def keep(self, table: str) -> None:
        """Create a version that reuses the latest version's files. Unlike a link, it supports appends and merges."""
        latest_write = self._live_writes(table, None)[-1]
        if latest_write.mode != OVERWRITE:
            raise ValueError(
                f"{table} has been extended since it was last written as a whole"
            )
        self._writes.append(latest_write)

    def abandon(self) -> None:
        """Roll back the transaction by deleting the directories it wrote."""
        for folder in self._claimed:
            folder.discard()

    def _merge(
        self, table: str, rows: DataFrame, key: list[str], delete_keys: DataFrame | None
    ) -> DataFrame:
        if table not in self:
            return self.append(table, rows)
        base, *deltas = self._live_writes(table, None)
        if any(write.mode == MERGE and write.key != key for write in deltas):
            raise ValueError(f"{table} has been merged by other columns than {key}")
        has_doubled = sum(write.size_bytes for write in deltas) >= base.size_bytes
        if len(deltas) >= MAX_MERGES_BEFORE_REWRITE or (
            has_doubled and len(deltas) >= MIN_MERGES_BEFORE_REWRITE
        ):
            self.rewrite(table, base.key)
        write = Write(table, next(self._ids), MERGE, rows.schema.jsonValue(), key=key)
        write_rows = partial(self._extend, write, rows)
        write_delete_keys = partial(self._save, write, "replaced")
        if delete_keys is not None:
            return run_concurrently(
                self.spark, write_rows, partial(write_delete_keys, delete_keys)
            )[0]
        written_rows = write_rows()
        write_delete_keys(written_rows.select(*key))
        return written_rows

    def _extend(self, write: Write, rows: DataFrame) -> DataFrame:
        self._require_same_columns(write.table, rows)
        self._record(write, rows)
        return self._scan([write], "rows", rows.schema).drop("commit_id")

    def _record(
        self, write: Write, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        self._save(write, "rows", rows, partition_by)
        self._writes.append(
            replace(write, size_bytes=self.folder.size(_folder_name(write, "rows")))
        )

    def _save(
        self, write: Write, kind: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        folder = self.folder.claim(_folder_name(write, kind))
        self._claimed.append(folder)
        options = _FORMAT_OPTIONS[write.file_format]
        rows.write.save(
            folder.path,
            write.file_format,
            partitionBy=list(partition_by) or None,
            **options,
        )

    def _require_same_columns(self, table: str, rows: DataFrame) -> None:
        if table not in self:
            return
        base = self._live_writes(table, None)[0]
        if base.shows or base.file_format != "parquet":
            raise ValueError(
                f"{table} is a link or an export and can only be replaced as a whole"
            )
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in self.schema(table)
        }
        if expected_dtypes != dict(rows.dtypes):
            raise ValueError(
                f"{table} has the columns {expected_dtypes}, not {dict(rows.dtypes)}"
            )


class Store(Tables):
    """The committed tables under one shared storage directory, as of when the store was opened or last refreshed."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open the store at ``root``, or create an empty one in the cluster's checkpoint directory."""
        self.root = root or get_checkpoint_folder(spark).path(f"store-{uuid4().hex}")
        super().__init__(spark, Folder(spark, self.root), [])
        self._transactions = 0
        self._refreshing = Lock()
        self.refresh()

    def refresh(self) -> None:
        """Load the transactions committed since the last refresh."""
        with self._refreshing:
            while self.folder.exists(marker := self._next_marker()):
                self._writes += [
                    Write(**entry)
                    for entry in json.loads(self.folder.read_text(marker))
                ]
                self._transactions += 1

    def has_committed(self, label: str) -> bool:
        """Return whether a transaction with this label has committed, so that callers can make retries idempotent."""
        self.refresh()
        return any(write.label == label for write in self._writes)

    @contextmanager
    def transaction(self, label: str | None = None) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits, or rolls back if it raises."""
        self.refresh()
        marker = self._next_marker()
        transaction = Transaction(self.spark, self.folder, self._writes)
        try:
            yield transaction
        except BaseException:
            transaction.abandon()
            raise
        writes = [
            replace(write, label=label, committed_micros=_now_micros())
            for write in transaction.pending
        ]
        try:
            self.folder.create_text(
                marker, json.dumps([asdict(write) for write in writes])
            )
        except FileExistsError as conflict:
            transaction.abandon()
            raise RuntimeError(
                f"another writer committed to {self.root} first"
            ) from conflict
        self.refresh()

    def overwrite(
        self, table: str, rows: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Run ``Transaction.overwrite`` in its own transaction and return the stored table."""
        with self.transaction(label) as transaction:
            transaction.overwrite(table, rows)
        return self[table]

    def append(self, table: str, rows: DataFrame, label: str | None = None) -> None:
        """Run ``Transaction.append`` in its own transaction."""
        with self.transaction(label) as transaction:
            transaction.append(table, rows)

    def _next_marker(self) -> str:
        return f"_commits/{self._transactions:08d}.json"
