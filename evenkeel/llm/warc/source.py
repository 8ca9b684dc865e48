"""The ``warc`` Spark data source.

The reader bin-packs whole files into partitions by size. Predicates on the header columns are pushed down: a record's
headers are parsed first, and its block is read only if they match. Each write task stages its own files, which are
committed only after the whole job succeeds.
"""

import operator
import os
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.llm.warc.records import (
    format_record,
    gzip_member,
    iter_records,
    split_http_message,
)

HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
RECORD_SCHEMA = pa.schema(
    [
        *((column, pa.string()) for column in HEADER_COLUMNS),
        ("content_length", pa.int64()),
        ("other_headers", pa.map_(pa.string(), pa.string())),
        ("http_head", pa.string()),
        ("payload", pa.binary()),
        ("file", pa.string()),
    ]
)

_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 4096
_COMPARISON_OPERATORS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format and enable predicate pushdown for Python data sources in this session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    *,
    payloads: bool = True,
) -> DataFrame:
    """Read the records matching ``where`` from a file, or the ``.warc`` and ``.warc.gz`` files under a directory.

    The result follows ``RECORD_SCHEMA``, with null for missing headers. HTTP messages are split into ``http_head``
    and ``payload``; for other records the payload is the whole block. A directory without archives gives no rows, and
    a corrupt archive fails the job with an error naming the file.

    Args:
        path: a path or URI that Arrow's file systems can open from every executor.
        where: the predicate to push down. Filters that are added to the result later are applied by Spark.
        payloads: if false, blocks are skipped and both ``http_head`` and ``payload`` are null.
    """
    register_warc(spark)
    records = spark.read.format("warc").load(
        path, payloads=payloads, partitions=spark.sparkContext.defaultParallelism
    )
    filtered = records if where is None else records.where(where)
    # Spark 4.1 keeps one set of pushed predicates per load, so filters from one use of a DataFrame would leak into its
    # other uses. This non-deterministic predicate blocks pushdown of any later ones.
    return filtered.where(spark_partition_id() >= 0)


def write_warc(
    records: DataFrame,
    path: str,
    *,
    gzip_level: int | None = 1,
    file_bytes: int = 1 << 30,
) -> None:
    """Append ``records``, which may have any subset of the ``RECORD_SCHEMA`` columns, to a directory as new archives.

    Null headers are omitted and null payloads are written as empty. Existing files are never modified, and a job
    whose tasks fail commits no archives.

    Args:
        gzip_level: the compression level for each record, or None for uncompressed files.
        file_bytes: the size at which a task rolls over to a new file.
    """
    register_warc(records.sparkSession)
    options = {"fileBytes": file_bytes} | (
        {} if gzip_level is None else {"gzipLevel": gzip_level}
    )
    records.write.format("warc").mode("append").save(path, **options)


class WarcDataSource(ds.DataSource):
    """Read options: ``payloads``, ``partitions`` and ``partitionBytes``. See ``write_warc`` for write options."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(RECORD_SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever added to; use mode 'append'")
        return WarcWriter(self.options)


@dataclass
class FileGroup(ds.InputPartition, ds.WriterCommitMessage):
    """The files of one task, used as both an input partition and a commit message."""

    paths: list[str]


class WarcReader(ds.DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self._path = _to_absolute_path(options["path"])
        self._payloads = options.get("payloads", "true").lower() == "true"
        self._least_partitions = int(options.get("partitions", 1))
        self._partition_bytes = int(options.get("partitionBytes", 128 << 20))
        self._filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self._filters = [
            predicate for predicate in filters if _is_header_predicate(predicate)
        ]
        return [
            predicate for predicate in filters if not _is_header_predicate(predicate)
        ]

    def partitions(self) -> list[FileGroup]:
        filesystem, root = _resolve_filesystem(self._path)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.path.endswith((".warc", ".warc.gz"))
            ]
        target_bytes = min(
            self._partition_bytes,
            sum(file.size for file in files) / self._least_partitions,
        )
        groups, group_bytes = [FileGroup([])], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if group_bytes and group_bytes + file.size > target_bytes:
                groups.append(FileGroup([]))
                group_bytes = 0
            groups[-1].paths.append(file.path)
            group_bytes += file.size
        return groups

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in chain.from_iterable(map(self._rows, partition.paths)):
            rows.append(row)
            size += len(row.get("payload", b""))
            if size >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    def _rows(self, path: str) -> Iterator[dict]:
        filesystem, _ = _resolve_filesystem(self._path)
        try:
            with filesystem.open_input_file(path) as file:
                for headers, read_block in iter_records(file):
                    row = {
                        column: headers.pop(name.lower(), None)
                        for column, name in HEADER_COLUMNS.items()
                    }
                    row.update(
                        content_length=int(headers.pop("content-length")),
                        other_headers=headers,
                        file=path,
                    )
                    if not all(
                        _evaluate_predicate(predicate, row)
                        for predicate in self._filters
                    ):
                        continue
                    if self._payloads and (
                        row["content_type"] or ""
                    ).lower().startswith("application/http"):
                        row["http_head"], row["payload"] = split_http_message(
                            read_block()
                        )
                    elif self._payloads:
                        row["payload"] = read_block()
                    yield row
        except (ValueError, zlib.error) as error:
            raise ValueError(f"{path} is not a sound archive: {error}") from error


class WarcWriter(ds.DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]) -> None:
        self._path = _to_absolute_path(options["path"])
        self._gzip_level = int(options["gzipLevel"]) if "gzipLevel" in options else None
        self._file_bytes = int(options.get("fileBytes", 1 << 30))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> FileGroup:
        """Write staging files. A failed task attempt deletes its files; those of a lost attempt are never committed."""
        filesystem, root = _resolve_filesystem(self._path)
        filesystem.create_dir(root)
        records = (self._encode(row) for batch in iterator for row in _iter_rows(batch))
        staged_files = FileGroup([])
        try:
            for first_record in records:
                path = f"{root}/{uuid4().hex}.warc{'' if self._gzip_level is None else '.gz'}.open"
                with filesystem.open_output_stream(
                    path, compression=None, buffer_size=1 << 20
                ) as file:
                    staged_files.paths.append(path)
                    size = file.write(first_record)
                    while size < self._file_bytes and (record := next(records, None)):
                        size += file.write(record)
        except BaseException:
            self.abort([staged_files])
            raise
        return staged_files

    def commit(self, messages: list[FileGroup]) -> None:
        filesystem, root = _resolve_filesystem(self._path)
        filesystem.create_dir(root)
        for staged_path in (path for message in messages for path in message.paths):
            filesystem.move(staged_path, staged_path.removesuffix(".open"))

    def abort(self, messages: list[FileGroup | None]) -> None:
        """Delete the staging files reported by this job's tasks. Unfinished tasks have no commit message."""
        filesystem, _ = _resolve_filesystem(self._path)
        for staged_path in (
            path for message in messages if message for path in message.paths
        ):
            with suppress(FileNotFoundError):
                filesystem.delete_file(staged_path)

    def _encode(self, row: dict) -> bytes:
        headers = [(name, row.get(column)) for column, name in HEADER_COLUMNS.items()]
        headers += row.get("other_headers") or []
        block = row.get("payload") or b""
        if row.get("http_head"):
            block = row["http_head"].encode("latin-1") + b"\r\n\r\n" + block
        record = format_record(
            [(name, value) for name, value in headers if value is not None], block
        )
        return (
            record
            if self._gzip_level is None
            else gzip_member(record, self._gzip_level)
        )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, batch.num_rows, 256):
        yield from batch.slice(start, 256).to_pylist()


def _to_absolute_path(path: str) -> str:
    return path if ":/" in path else os.path.abspath(path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow file system and the path within it."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _is_header_predicate(predicate: ds.Filter) -> bool:
    if isinstance(predicate, ds.Not):
        return _is_header_predicate(predicate.child)
    is_supported = isinstance(
        predicate,
        (*_COMPARISON_OPERATORS, ds.IsNull, ds.IsNotNull, ds.EqualNullSafe, ds.In),
    )
    return is_supported and predicate.attribute[0] in (
        *HEADER_COLUMNS,
        "content_length",
    )


def _evaluate_predicate(predicate: ds.Filter, row: dict) -> bool | None:
    """Evaluate a pushed-down predicate using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(predicate, ds.IsNull)
    if isinstance(predicate, ds.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, ds.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISON_OPERATORS[type(predicate)](value, predicate.value)
