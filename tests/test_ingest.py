from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from evenkeel.history.snapshots import (
    compare_latest_snapshots,
    find_interrupted_captures,
    get_snapshot_or_empty,
)
from evenkeel.plans import jobs, run, steps
from evenkeel.plans.ingest import (
    REFUSED_FILES,
    Delivery,
    RefusedFilesError,
    ingest,
    publish,
    run_number,
)
from evenkeel.schema import EXTRA_COLUMNS
from evenkeel.storage.store import Store, Transaction
from tests import golden
from tests.support import (
    add_parquet_file,
    assert_rows_equal,
    make_file_row,
    read_delivered_files,
    form,
    parse_files,
    rows,
    table,
)

# Intentionally truncated JSON.
MALFORMED_FILE = make_file_row("broken.json", '[{"debt_id": "D1"', "lote_02")


def make_delivery(spark, form_files=golden.FORM_FILES, debt_files=golden.DEBT_FILES):
    return Delivery(
        table(spark, "form_files", form_files), table(spark, "debt_files", debt_files)
    )


def assert_stored_rows(stored_df, expected):
    assert_rows_equal(
        stored_df.drop("captured_at", *EXTRA_COLUMNS), [row[:-1] for row in expected]
    )


def test_interrupted_ingest_can_be_retried_without_loss_or_duplicates(
    spark, store, monkeypatch
):
    delivery = make_delivery(spark, debt_files=[*golden.DEBT_FILES, MALFORMED_FILE])
    ingest(store, delivery)
    assert rows(store[REFUSED_FILES]) == [MALFORMED_FILE[:2]]

    def append_and_interrupt(self, name, new_rows, original_append=Transaction.append):
        original_append(self, name, new_rows)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Transaction, "append", append_and_interrupt)
        patch.setattr(Transaction, "abandon", lambda self: None)
        ingest(store, delivery)
    store = Store(spark, store.root)
    assert_stored_rows(store["raw_debts"], golden.DEBTS)
    assert ("missing_append", 2) in rows(
        find_interrupted_captures(store.history("debts")).select(
            "problem", "version_no"
        )
    )

    ingest(store, delivery)
    assert [run_number(write) for write in store.writes("debts")] == [1, 1, 2, 3, 3]
    for version in range(5):
        assert_stored_rows(
            store.read("debts", version),
            golden.DEBTS if version in (1, 4) else golden.FIRST_BATCH,
        )
    assert_stored_rows(store["raw_forms"], golden.FORMS)


def test_strict_ingest_fails_before_any_write(spark, store):
    with pytest.raises(RefusedFilesError, match="broken.json"):
        ingest(
            store,
            make_delivery(spark, debt_files=[*golden.DEBT_FILES, MALFORMED_FILE]),
            strict=True,
        )
    assert not Path(store.root).exists()


def test_publish_is_atomic_and_requires_string_columns(spark, store):
    debts_df = table(spark, "raw_debts", golden.DEBTS)
    with pytest.raises(TypeError, match="balance"):
        publish(store, {"raw_debts": debts_df.withColumn("balance", lit(1))})
    assert not Path(store.root).exists()

    publish(
        store,
        {"raw_debts": debts_df, "untyped": debts_df.withColumn("balance", lit(None))},
    )
    failing_expr = when(col("debt_id") == "D9", raise_error("made to fail")).otherwise(
        "x"
    )
    with pytest.raises(Exception, match="made to fail"):
        publish(store, {"raw_debts": debts_df.withColumn("debt_id", failing_expr)})
    assert_rows_equal(Store(spark, store.root)["raw_debts"], golden.DEBTS)


def test_pipeline_supports_rerun_and_recovery(spark, store):
    for _ in range(2):
        assert_rows_equal(
            run.run_all(store, make_delivery(spark)), golden.EXPECTED_REPORT
        )
    assert rows(store[run.SNAPSHOT_COMPARISON]) == [
        ("current", 3, 15, 1),
        ("previous", 2, 8, 0),
    ]
    assert_rows_equal(run.recover(Store(spark, store.root)), golden.EXPECTED_REPORT)
    store.refresh()
    assert len(store.writes("debts")) == 4


def test_failed_check_blocks_report(spark, store, tmp_path):
    add_parquet_file(
        tmp_path,
        "form_files",
        [*golden.FORM_FILES, make_file_row("again.csv", golden.as_csv([form("P1")]))],
    )
    add_parquet_file(tmp_path, "debt_files", golden.DEBT_FILES)
    assert rows(jobs.run_end_to_end(spark, str(tmp_path), store_dir=store.root)) == []
    store.refresh()
    assert "settlement_summary" in store
    assert "approved_summary" not in store and run.SNAPSHOT_COMPARISON not in store


def test_missing_versions_are_logged_and_return_no_rows(spark, store, caplog):
    store.overwrite("debts", table(spark, "raw_debts", golden.DEBTS))
    assert rows(compare_latest_snapshots(store.history("debts"))) == []
    assert rows(get_snapshot_or_empty(store.history("debts"), 6)) == []
    assert "fewer than two versions" in caplog.text and "no version 6" in caplog.text


def test_ingest_sources_lists_files_per_snapshot(spark, awkward_dir):
    forms, debts = (
        parse_files(read_delivered_files(awkward_dir, dataset), dataset)
        for dataset in ("forms", "debts")
    )
    snapshots = [
        ("forms", 0, "overwrite", True, forms),
        (
            "debts",
            0,
            "overwrite",
            False,
            [row for row in debts if row[-1] == "lote_01"],
        ),
        ("debts", 1, "append", True, debts),
    ]
    expected = []
    for dataset, version, mode, is_published, records in snapshots:
        for (name, batch), count in Counter(row[-2:] for row in records).items():
            values = [value for row in records if row[-2] == name for value in row[:-2]]
            missing_counts = values.count(None), values.count("")
            expected.append(
                (
                    dataset,
                    version,
                    name,
                    mode,
                    batch,
                    count,
                    *missing_counts,
                    is_published,
                )
            )
    assert_rows_equal(jobs.ingest_sources(spark, awkward_dir), expected)

    provenance_df = steps.stamp_provenance(spark, awkward_dir).drop("captured_at")
    assert_rows_equal(
        provenance_df, [(row[0], row[2], row[4], row[5]) for row in expected if row[-1]]
    )
