"""Parse delivered files into raw string records with provenance columns.

A delivery is a DataFrame with one row per file: ``file_name``, ``batch`` and the full text as ``body``,
which is null for a file that cannot be read.

Files are parsed in parallel, one task each, using built-in functions that also support streaming. Spark's CSV and
JSON readers are not used because they do not preserve the source data: the CSV reader maps columns
by position and conflates empty and missing fields, and the JSON reader coerces numbers to strings and returns
partial results for a malformed file.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    is_valid_utf8,
    isnotnull,
    length,
    lit,
    map_entries,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    struct,
    substring,
    transform,
    url_decode,
    when,
)

from evenkeel.schema import DEBT_FIELDS, FORM_FIELDS
from evenkeel.session import create_small_dataframe
from evenkeel.storage.folder import Folder

# File names that Spark's readers skip, and the maximum size in bytes of a single Spark value.
_HIDDEN_FILE_GLOB = "{.*,_*,*._COPYING_}"
_LARGEST_FILE = 2**31 - 2**20
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_NO_LENGTH_LIMIT = {"maxStringLen": str(2**31 - 1)}

# The patterns below use possessive quantifiers, so matching takes linear time and cannot overflow the stack.
_CSV_QUOTED = r'"(?:[^"]++|"")*+"'
_CSV_FIELD = rf"(?:{_CSV_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_CSV_RECORD = rf"(?:\A\x{{FEFF}})?+(?:\r?\n)*+({_CSV_FIELD}(?:,{_CSV_FIELD})*+)"

_JSON_SPACE = r"[ \t\r\n]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_MEMBER = (
    rf"{_JSON_STRING}{_JSON_SPACE}:{_JSON_SPACE}(?:{_JSON_STRING}|null){_JSON_SPACE}"
)
_JSON_OBJECT = rf"\{{{_JSON_SPACE}(?:{_JSON_MEMBER}(?:,{_JSON_SPACE}{_JSON_MEMBER})*+)?+\}}{_JSON_SPACE}"
_JSON_ARRAY = (
    rf"\[{_JSON_SPACE}(?:{_JSON_OBJECT}(?:,{_JSON_SPACE}{_JSON_OBJECT})*+)?+\]"
)
_JSON_FILE = rf"\A{_JSON_SPACE}{_JSON_ARRAY}{_JSON_SPACE}\z"


def read_folder(spark: SparkSession, path: str, batch: str) -> DataFrame:
    """Read all UTF-8 files at ``path`` (a directory, file or glob) as a delivery, including ``unread_files``."""
    return _select_file_contents(spark.read.load(path, "binaryFile"), batch).union(
        unread_files(spark, path, batch)
    )


def stream_folder(spark: SparkSession, path: str, batch: str) -> DataFrame:
    """Stream the UTF-8 files arriving in the directory ``path`` as a delivery, excluding ``unread_files``."""
    return _select_file_contents(
        spark.readStream.load(path, "binaryFile", _BINARY_FILE_SCHEMA), batch
    )


def unread_files(spark: SparkSession, path: str, batch: str) -> DataFrame:
    """List the files at ``path`` for which Spark returns no content, so that none is silently dropped.

    Empty files have the body ``''``. Hidden files, such as ``_a.json``, and files over the 2 GB limit have a null body.
    """
    visible = spark.read.load(path, "binaryFile")
    file_sizes = visible.select(_decode_file_name(col("_metadata.file_name")), "length")
    listing = create_small_dataframe(
        spark,
        [(uri.rpartition("/")[2],) for uri in visible.inputFiles()],
        "name string",
    )
    empty = (
        listing.select(_decode_file_name(col("name")))
        .exceptAll(file_sizes.select("file_name"))
        .withColumn("body", lit(""))
    )

    parent, _, basename = path.rstrip("/").rpartition("/")
    parent_matches = [
        name
        for name in Folder(spark, parent or ".").files_matching(_HIDDEN_FILE_GLOB)
        if fnmatchcase(name, basename)
    ]
    hidden_names = sorted(
        {*parent_matches, *Folder(spark, path).files_matching(_HIDDEN_FILE_GLOB)}
    )
    hidden = create_small_dataframe(
        spark, zip(hidden_names), "file_name string"
    ).exceptAll(listing.select(_decode_file_name(col("name"))))
    unreadable = hidden.union(
        file_sizes.filter(col("length") > _LARGEST_FILE).select("file_name")
    )
    skipped = empty.unionByName(unreadable, allowMissingColumns=True)
    return skipped.select("file_name", lit(batch).alias("batch"), "body")


def _select_file_contents(files: DataFrame, batch: str) -> DataFrame:
    return files.filter(col("length") <= _LARGEST_FILE).select(
        _decode_file_name(col("_metadata.file_name")),
        lit(batch).alias("batch"),
        expr("string(content) as body"),
    )


def _decode_file_name(name: Column) -> Column:
    # Spark percent-encodes file names but not plus signs, which url_decode would turn into spaces.
    return url_decode(replace(name, lit("+"), lit("%2B"))).alias("file_name")


def _extra_columns(unknown_fields: Column) -> list[Column]:
    """Return the 1-based ``record_no``, derived from ``pos``, and ``unknown_fields`` as name-value structs."""
    field_structs = unknown_fields.cast(
        "array<struct<field_name: string, field_value: string>>"
    )
    return [
        (col("pos").cast("long") + 1).alias("record_no"),
        field_structs.alias("unknown_fields"),
    ]


def provenance(captured_at: datetime | None = None) -> list[Column]:
    """Return the provenance columns. ``captured_at`` defaults to now and stays constant across task retries."""
    timestamp = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .isoformat(timespec="microseconds")
    )
    return [
        col("file_name").alias("source_file"),
        col("batch"),
        lit(timestamp).alias("captured_at"),
    ]


def csv_records() -> Column:
    """Split a CSV ``body`` into raw records, header first, dropping empty lines and any byte-order mark."""
    return array_remove(regexp_extract_all("body", lit(_CSV_RECORD)), "")


def _csv_cells(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_CSV_FIELD}),"))


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), unquoted).otherwise(cell)


def csv_header(records: Column | str) -> Column:
    """Parse the field names from the first element of ``csv_records``. Null if the file has no records."""
    return transform(_csv_cells(get(records, 0)), _unquote)


def parse_csv(
    files: DataFrame,
    fields: Sequence[str] = FORM_FIELDS,
    names: Mapping[str, str] | None = None,
    captured_at: datetime | None = None,
    *,
    keep_unknown: bool = False,
) -> DataFrame:
    """Return one row per CSV record, resolving ``fields`` by name against each file's header.

    Empty fields are ``''``; fields missing from the header or from a short record are null. ``names`` maps
    fields to their source header names where these differ. ``keep_unknown`` adds the record number and any
    header fields not listed in ``fields``.
    """
    source_names = [(names or {}).get(name, name) for name in fields]
    with_records = files.select("file_name", "batch", csv_records().alias("records"))
    with_header = with_records.withColumn("header", csv_header("records"))
    positions = array(
        *(array_position("header", name).cast("int") - 1 for name in source_names)
    )
    header_columns = transform(
        "header", lambda name, i: struct(name.alias("name"), i.alias("at"))
    )
    unknown_columns = F.filter(
        header_columns, lambda column: ~column["name"].isin(source_names)
    )
    with_positions = with_header.select(
        "file_name",
        "batch",
        "records",
        positions.alias("positions"),
        unknown_columns.alias("others"),
    )
    records = with_positions.select(
        "*", posexplode(F.slice("records", 2, size("records"))).alias("pos", "record")
    )
    with_cells = records.withColumn("cells", _csv_cells(col("record")))
    values = [
        _unquote(get("cells", col("positions")[i])).alias(name)
        for i, name in enumerate(fields)
    ]
    unknown = transform(
        "others",
        lambda column: struct(column["name"], _unquote(get("cells", column["at"]))),
    )
    return with_cells.select(
        *values,
        *provenance(captured_at),
        *(_extra_columns(unknown) if keep_unknown else []),
    )


def is_accepted_json() -> Column:
    """Return whether ``body`` is a single well-formed JSON array of objects with only string or null values."""
    return isnotnull("body") & is_valid_utf8("body") & col("body").rlike(_JSON_FILE)


def json_objects() -> Column:
    """Parse a JSON ``body`` into an array of maps. Null if and only if the file is rejected."""
    parsed = from_json("body", "array<map<string,string>>", _NO_LENGTH_LIMIT)
    fallback = transform(
        regexp_extract_all("body", lit(_JSON_OBJECT), 0), _object_from_tokens
    )
    return when(is_accepted_json(), coalesce(parsed, fallback))


def _object_from_tokens(text: Column) -> Column:
    """Parse a JSON object by decoding its keys as values, because Spark's parser fails on very long keys."""
    tokens = array_join(regexp_extract_all(text, lit(f"{_JSON_STRING}|null"), 0), ",")
    options = {**_NO_LENGTH_LIMIT, "mode": "FAILFAST"}
    decoded = from_json(
        concat(lit("[["), tokens, lit("]]")), "array<array<string>>", options
    )

    def to_map(parts: Column) -> Column:
        names = F.filter(parts, lambda _, i: i % 2 == 0)
        values = transform(
            array_distinct(names),
            lambda name: parts[2 * array_position(names, name) - 1],
        )
        return map_from_arrays(array_distinct(names), values)

    return transform(decoded, to_map)[0]


def parse_json(
    files: DataFrame,
    fields: Sequence[str] = DEBT_FIELDS,
    names: Mapping[str, str] | None = None,
    captured_at: datetime | None = None,
    *,
    keep_unknown: bool = False,
) -> DataFrame:
    """Return one row per object in each accepted JSON file. Rejected files produce no rows.

    Null or missing fields are null. ``names`` maps fields to their source keys where these differ.
    ``keep_unknown`` adds the record number and any fields not listed in ``fields``.
    """
    source_names = [(names or {}).get(name, name) for name in fields]
    objects = files.select(
        "file_name", "batch", posexplode(json_objects()).alias("pos", "object")
    )
    values = [
        col("object")[source_name].alias(name)
        for source_name, name in zip(source_names, fields)
    ]
    unknown = F.filter(
        map_entries("object"), lambda entry: ~entry["key"].isin(source_names)
    )
    return objects.select(
        *values,
        *provenance(captured_at),
        *(_extra_columns(unknown) if keep_unknown else []),
    )


def refused_json(files: DataFrame) -> DataFrame:
    """Return the name and batch of every JSON file that ``parse_json`` rejects."""
    return files.filter(~is_accepted_json()).select("file_name", "batch")
