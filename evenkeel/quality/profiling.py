"""Profiling of raw input before cleaning and validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    count,
    flatten,
    greatest,
    length,
    lit,
    map_keys,
    nullif,
    sha2,
    size,
    struct,
    transform,
    trim,
    when,
)

from evenkeel.operators.joins import salted_join
from evenkeel.operators.stacking import union_with_label, union_all, value_counts
from evenkeel.schema import DEBT_FIELDS, DEBTS, FORM_FIELDS, FORMS
from evenkeel.session import create_small_dataframe
from evenkeel.sources.deliveries import csv_header, csv_records, json_objects
from evenkeel.storage.scratch import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact statistics for every string column in a single scan.

    Includes null, blank, padded and distinct counts, the maximum length and the most frequent value.
    """
    value = col("raw_value")
    occurrences = col("occurrences")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, occurrences).otherwise(0))

    is_blank = trim(value) == ""
    frequency_sort_key = struct((-occurrences).alias("negated_count"), value)
    most_frequent = F.min(when(value.isNotNull(), frequency_sort_key))
    # Add a zero count for each column so that it appears in the profile even if the table is empty.
    zero_counts = [(name, 0) for name in df.columns]
    zero_counts_df = create_small_dataframe(
        df.sparkSession, zero_counts, "column_name string, occurrences bigint"
    )
    return (
        union_all([value_counts(df, df.columns), zero_counts_df])
        .groupBy("column_name")
        .agg(
            F.sum(occurrences).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_values"),
            count_rows_where(is_blank).alias("blank_values"),
            count_rows_where(~is_blank & (trim(value) != value)).alias("padded_values"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            most_frequent["raw_value"].alias("top_value"),
            coalesce(-most_frequent["negated_count"], lit(0)).alias("top_count"),
        )
    )


def audit_files(form_files: DataFrame, debt_files: DataFrame) -> DataFrame:
    """Audit source files before ingestion, flagging malformed, empty or duplicate files and schema drift.

    Each file is parsed once. Duplicates are detected by SHA-256 digest, so file contents are never shuffled.
    """
    records = col("records")
    objects = col("objects")
    forms = form_files.withColumn("records", csv_records()).withColumns(
        {
            "refused": lit(False),
            "rows": array_size(records) - 1,
            "names": csv_header(records),
        }
    )
    json_field_names = flatten(transform(objects, map_keys))
    debts = debt_files.withColumn("objects", json_objects()).withColumns(
        {
            "refused": objects.isNull(),
            "rows": array_size(objects),
            "names": json_field_names,
        }
    )
    files = materialize(
        union_with_label(
            "dataset",
            {FORMS: _judge(forms, FORM_FIELDS), DEBTS: _judge(debts, DEBT_FIELDS)},
        )
    )
    originals = files.groupBy("dataset", "digest").agg(
        F.min("file_name").alias("original")
    )
    joined_df = salted_join(files, originals, ["dataset", "digest"])
    return joined_df.withColumn("copy_of", nullif("original", "file_name")).drop(
        "digest", "original"
    )


def _judge(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    has_rows = col("rows") > 0
    expected_fields = lit(list(fields))
    missing_count = when(has_rows, size(array_except(expected_fields, "names")))
    extra_count = when(has_rows, size(array_except("names", expected_fields)))
    outcome = (
        when(col("refused"), "refused")
        .when(~has_rows, "no_records")
        .when(missing_count + extra_count > 0, "schema_drift")
        .otherwise("ok")
    )
    return files.select(
        "file_name",
        outcome.alias("outcome"),
        greatest("rows", lit(0)).cast("long").alias("row_count"),
        missing_count.alias("missing_fields"),
        extra_count.alias("extra_fields"),
        sha2("body", 256).alias("digest"),
    )
