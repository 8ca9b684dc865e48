"""Helpers for building input tables and comparing results."""

import csv
import io
import json
import math
import os
import re
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from evenkeel.schema import DEBT_FIELDS, FORM_FIELDS
from evenkeel.session import create_small_dataframe
from evenkeel.sources.tables import TABLE_SCHEMAS
from evenkeel.specs import sql_spec

AUGUST = date(2026, 8, 1)
CAPTURED_AT = "2026-08-03T11:22:33.000000+00:00"
DELIVERED_AT = datetime(2026, 9, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def form(
    person_id,
    income="3000",
    expense="1000",
    month="2026-08-01",
    department="Saúde",
    captured=CAPTURED_AT,
):
    return (
        person_id,
        month,
        department,
        income,
        expense,
        "forms.csv",
        "lote_01",
        captured,
    )


def debt(
    debt_id,
    person_id,
    balance="1000",
    installment="100",
    kind="banco",
    creditor="Banco Azul",
    count="12",
    batch="lote_01",
    captured=CAPTURED_AT,
):
    return (
        debt_id,
        person_id,
        creditor,
        kind,
        balance,
        installment,
        count,
        f"{batch}.json",
        batch,
        captured,
    )


def make_file_row(file_name, body, batch="lote_01"):
    return (file_name, batch, DELIVERED_AT, body)


def table(spark, table_name, rows) -> DataFrame:
    """Create an in-memory DataFrame with the schema of the given input table."""
    return create_small_dataframe(spark, rows, TABLE_SCHEMAS[table_name])


def add_parquet_file(data_dir, table_name, rows) -> None:
    """Append ``rows`` to an input table in ``data_dir`` as a new Parquet file."""
    columns = [column.split() for column in TABLE_SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def run_sql(data_dir, query) -> pa.Table:
    """Run a DuckDB query over the input tables in ``data_dir``, failing rather than spilling to disk."""
    with duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": ""}
    ) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def run_sql_spec(data_dir, spec_name) -> pa.Table:
    return run_sql(data_dir, sql_spec(spec_name))


def records(result) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def rows(result) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as sorted tuples, with timestamps in naive UTC."""

    def to_naive_utc(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    def sort_key(row):
        exact_values = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    raw_rows = (
        result
        if isinstance(result, list)
        else [record.values() for record in records(result)]
    )
    return sorted((tuple(map(to_naive_utc, row)) for row in raw_rows), key=sort_key)


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match in any order, within float tolerance. Also compare schemas if ``expected`` is an Arrow table."""
    if isinstance(expected, pa.Table):
        actual = actual.toArrow()
        assert _get_normalized_schema(actual) == _get_normalized_schema(
            expected
        ), f"{_get_normalized_schema(actual)} are not {_get_normalized_schema(expected)}"
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def _get_normalized_schema(result: pa.Table) -> list[tuple[str, str]]:
    """Return (column name, type) pairs, ignoring type widths and time zones, which differ between engines."""

    def normalize_type(column_type: pa.DataType) -> str:
        if pa.types.is_decimal(column_type) and column_type.scale:
            return f"{column_type.scale} decimals"
        if pa.types.is_decimal(column_type) or pa.types.is_integer(column_type):
            return "whole number"
        return re.match("[a-z]+", str(column_type))[0]

    return [(column.name, normalize_type(column.type)) for column in result.schema]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


@contextmanager
def settings(spark, changed):
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def spilling_sorts(spark, most_rows):
    """Force every sort in a local session to spill to disk after ``most_rows`` rows."""
    key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.conf().set(key, str(most_rows))
    try:
        yield
    finally:
        spark_env.conf().remove(key)


def csv_objects(body) -> list[dict]:
    """Parse CSV text into records using the standard library parser."""
    csv.field_size_limit(len(body) + 1)
    reader = csv.reader(io.StringIO(body.removeprefix("\N{BOM}"), newline=""))
    header, *lines = [line for line in reader if line] or [[]]
    return [dict(zip(header, line + [None] * len(header))) for line in lines]


def json_objects(body) -> list[dict] | None:
    """Parse JSON text with the standard library. Return None unless it is an array of objects with string or null values."""
    try:
        parsed = json.loads(body)
    except ValueError:
        return None
    is_valid = isinstance(parsed, list) and all(
        isinstance(item, dict)
        and all(isinstance(value, str | None) for value in item.values())
        for item in parsed
    )
    return parsed if is_valid else None


def parse_files(files, dataset) -> list[tuple]:
    """Parse ``files`` with the standard library and return each record's source fields, file name and batch."""
    parse, fields = (
        (csv_objects, FORM_FIELDS)
        if dataset == "forms"
        else (json_objects, DEBT_FIELDS)
    )
    return [
        (*map(record.get, fields), name, batch)
        for name, batch, _, body in files
        for record in parse(body) or []
    ]


def read_delivered_files(data_dir, dataset) -> list[tuple]:
    return rows(run_sql(data_dir, f"SELECT * FROM {dataset.removesuffix('s')}_files"))


def find_connected_components(edges) -> list[list]:
    """Return the sorted connected components of a small graph."""
    component_by_node = {}
    for a, b in edges:
        if component_by_node.setdefault(a, {a}) is not component_by_node.setdefault(
            b, {b}
        ):
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        sorted(members)
        for node, members in component_by_node.items()
        if node == min(members)
    )


def within_one_edit(a, b) -> bool:
    prefix_len = len(os.path.commonprefix([a, b]))
    return (
        a[prefix_len + 1 :] in (b[prefix_len:], b[prefix_len + 1 :])
        or a[prefix_len:] == b[prefix_len + 1 :]
    )
