"""Export of rejected records for their senders."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from evenkeel.functions.text import total_text_length
from evenkeel.operators.stacking import union_with_label
from evenkeel.plans import staging
from evenkeel.schema import (
    DEBT_FIELDS,
    DEBTS,
    FORM_FIELDS,
    FORMS,
    PROVENANCE,
    SOURCE_FIELDS,
)
from evenkeel.session import run_concurrently
from evenkeel.storage.store import Store

EXPORT_TABLES = {FORMS: "returned_forms", DEBTS: "returned_debts"}


def export_rejected(store: Store, raw_forms: DataFrame, raw_debts: DataFrame) -> None:
    """Write quarantined records with their raw values and in their source format, partitioned by reason.

    Forms are written as CSV and debts as JSON Lines. Each export fully replaces the previous one. Use
    ``store.location`` to get the directory of the latest export.
    """

    def preserve_raw_values(raw_df: DataFrame, fields: Sequence[str]) -> DataFrame:
        return raw_df.withColumn("original", struct(*fields))

    rejected = {
        FORMS: staging.quarantine_forms(
            staging.stage_forms(preserve_raw_values(raw_forms, FORM_FIELDS))
        ),
        DEBTS: staging.quarantine_debts(
            staging.stage_debts(preserve_raw_values(raw_debts, DEBT_FIELDS))
        ),
    }
    with store.transaction() as transaction:

        def export(dataset: str, file_format: str) -> None:
            records = rejected[dataset].select("original.*", *PROVENANCE, "reason")
            transaction.overwrite(
                EXPORT_TABLES[dataset], records, file_format, ["reason"]
            )

        run_concurrently(
            store.spark, partial(export, FORMS, "csv"), partial(export, DEBTS, "json")
        )


def measure_export(store: Store) -> DataFrame:
    """Read back the latest export and count its rows and characters by dataset, reason and source file."""
    lengths = {
        dataset: store[table].select(
            "reason",
            "source_file",
            total_text_length(SOURCE_FIELDS[dataset]).alias("chars"),
        )
        for dataset, table in EXPORT_TABLES.items()
    }
    return (
        union_with_label("dataset", lengths)
        .fillna({"source_file": ""})
        .groupBy("dataset", "reason", "source_file")
        .agg(count("*").alias("row_count"), F.sum("chars").alias("text_chars"))
    )
