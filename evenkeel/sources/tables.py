"""Read the input tables in a data directory. Each is stored as ``NAME.parquet``, a single file or a directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from evenkeel.schema import DEBT_FIELDS, DEBTS, FORM_FIELDS, FORMS, PROVENANCE
from evenkeel.storage.versions import History


def _string_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in columns)


_RAW_FORMS_SCHEMA = _string_schema(FORM_FIELDS + PROVENANCE)
_RAW_DEBTS_SCHEMA = _string_schema(DEBT_FIELDS + PROVENANCE)
_FILES_SCHEMA = "file_name string, batch string, delivered_at timestamp, body string"

TABLE_SCHEMAS = {
    "raw_forms": _RAW_FORMS_SCHEMA,
    "raw_debts": _RAW_DEBTS_SCHEMA,
    "form_files": _FILES_SCHEMA,
    "debt_files": _FILES_SCHEMA,
    "form_history": f"commit_id bigint, {_RAW_FORMS_SCHEMA}",
    "debt_history": f"commit_id bigint, {_RAW_DEBTS_SCHEMA}",
    "capture_commits": (
        "commit_id bigint, dataset string, version_no bigint, write_mode string, committed_at timestamp"
    ),
    "debt_corrections": (
        f"correction_id bigint, change_kind string, sent_at timestamp, {_string_schema(DEBT_FIELDS)}"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the published raw forms and raw debts."""
    return read_table(spark, data_dir, "raw_forms"), read_table(
        spark, data_dir, "raw_debts"
    )


def read_files(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read the delivered files for ``forms`` or ``debts``, one row per file."""
    table_name = {FORMS: "form_files", DEBTS: "debt_files"}[dataset]
    return read_table(spark, data_dir, table_name)


def read_history(spark: SparkSession, data_dir: str, dataset: str) -> History:
    """Read the capture history of ``forms`` or ``debts``."""
    history_df = read_table(
        spark, data_dir, {FORMS: "form_history", DEBTS: "debt_history"}[dataset]
    )
    return History.from_log(
        dataset, history_df, read_table(spark, data_dir, "capture_commits")
    )


def read_histories(spark: SparkSession, data_dir: str) -> tuple[History, History]:
    """Read the capture histories of both forms and debts."""
    return read_history(spark, data_dir, FORMS), read_history(spark, data_dir, DEBTS)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table as a stream that also picks up newly added files.

    Each micro-batch reads all available files, or as many as fit within ``bytes_per_trigger``.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    # The streaming file source rejects a plain path to a single file, but a glob can match a file or a directory.
    return reader.parquet(f"{data_dir}/{{{table_name}}}.parquet")
