"""Check that streaming jobs, restarted between incremental loads, match batch results over the same rows."""

from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from evenkeel.schema import EXTRA_COLUMNS
from evenkeel.sources.tables import stream_table
from evenkeel.storage.store import Store
from evenkeel.streaming import admission, intake, jobs
from tests import golden
from tests.support import (
    AUGUST,
    CAPTURED_AT,
    add_parquet_file,
    assert_rows_equal,
    debt,
    form,
    json_objects,
    parse_files,
    run_sql,
    records,
    rows,
    settings,
    run_sql_spec,
    spilling_sorts,
)


@pytest.fixture
def in_portions(spark, awkward_dir, tmp_path, store):
    """Return a helper that loads tables in three increments, runs a job after each and yields its result."""

    def run_incrementally(job, *tables):
        for batch_index in range(3):
            for name in tables:
                all_rows = [
                    tuple(row.values())
                    for row in records(run_sql(awkward_dir, f"SELECT * FROM {name}"))
                ]
                add_parquet_file(tmp_path, name, all_rows[batch_index::3])
            yield job(spark, str(tmp_path), store_dir=store.root)
        store.refresh()

    return run_incrementally


def test_incremental_admission_and_quarantine_match_batch(in_portions, store, tmp_path):
    for admitted_df in in_portions(jobs.stream_admit_debts, "raw_debts"):
        assert_rows_equal(admitted_df, run_sql_spec(tmp_path, "stream_admit_debts"))
    expected_quarantine = run_sql_spec(tmp_path, "quarantine_debts").drop_columns(
        "id_occurrences"
    )
    assert_rows_equal(store[admission.QUARANTINED_DEBTS], expected_quarantine)


def test_single_run_processes_multiple_micro_batches(
    spark, as_if_large, store, awkward_dir
):
    admission.admit_debts(
        stream_table(spark, awkward_dir, "raw_debts", bytes_per_trigger=1)
    ).catch_up(store)
    assert len(store.writes(admission.ADMITTED_DEBTS)) == 3
    assert_rows_equal(
        store[admission.ADMITTED_DEBTS].drop("is_valid"),
        run_sql_spec(awkward_dir, "admit_records"),
    )
    expected_quarantine = run_sql_spec(awkward_dir, "quarantine_debts").drop_columns(
        "id_occurrences"
    )
    assert_rows_equal(store[admission.QUARANTINED_DEBTS], expected_quarantine)


@pytest.mark.parametrize(
    ("job", "clock", "expected"),
    [
        (jobs.stream_admit_debts, 1, [("kept", "P0", "banco", 1000, 2400, "lote_01")]),
        (jobs.stream_admit_debts, -1, [("kept", "P0", "banco", 1000, 2400, "lote_01")]),
        (
            jobs.stream_settlement_summary,
            1,
            [(AUGUST, "SAUDE", "acima de 60%", "banco", 1, 1000, 2400, 1000, 80)],
        ),
        (jobs.stream_capacity_alerts, 1, [("P0", 1800, CAPTURED_AT, 2400, 1, 2400)]),
    ],
)
def test_duplicates_are_retracted_despite_sort_spills_or_clock_rollback(
    spark, store, tmp_path, monkeypatch, job, clock, expected
):
    original_batch_time = admission._micro_batch_time
    monkeypatch.setattr(
        admission, "_micro_batch_time", lambda: original_batch_time() * clock
    )
    add_parquet_file(tmp_path, "raw_forms", [form(f"P{i}") for i in range(2000)])
    batches = [
        [
            debt("kept", "P0", installment="2400"),
            *(debt(f"D{i}", f"P{i}", installment="2400") for i in range(2000)),
        ],
        [debt(f"D{i}", f"A{i}", balance="invalid") for i in range(1500)],
        [debt(f"D{i}", f"Z{i}", balance="invalid") for i in range(1000, 2000)],
    ]
    with spilling_sorts(spark, 101), settings(
        spark, {"spark.sql.shuffle.partitions": "2"}
    ):
        for batch in batches:
            add_parquet_file(tmp_path, "raw_debts", batch)
            result_df = job(spark, str(tmp_path), store_dir=store.root)
    assert_rows_equal(result_df, expected)
    store.refresh()
    expected_quarantine = [
        (*row[:2], "divida_id_duplicado")
        for batch in batches
        for row in batch
        if row[0] != "kept"
    ]
    assert_rows_equal(
        store[admission.QUARANTINED_DEBTS].select("debt_id", "person_id", "reason"),
        expected_quarantine,
    )


def test_settlement_summary_matches_batch_after_each_increment(
    in_portions, store, tmp_path
):
    for summary_df in in_portions(
        jobs.stream_settlement_summary, "raw_forms", "raw_debts"
    ):
        assert_rows_equal(summary_df, run_sql_spec(tmp_path, "settlement_summary"))
    assert_rows_equal(
        store[intake.QUARANTINED_FORMS], run_sql_spec(tmp_path, "quarantine_forms")
    )


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (jobs.stream_route_forms, ["raw_forms"]),
        (jobs.stream_intake_windows, ["raw_debts"]),
        (jobs.stream_missing_forms, ["raw_forms", "raw_debts"]),
    ],
)
def test_job_matches_batch_after_each_increment(in_portions, tmp_path, job, tables):
    for result_df in in_portions(job, *tables):
        assert_rows_equal(result_df, run_sql_spec(tmp_path, job.__name__))


def test_tracks_valid_corrections_and_quarantines_invalid_ones(
    in_portions, store, tmp_path
):
    for state_df in in_portions(jobs.stream_corrections, "debt_corrections"):
        assert_rows_equal(state_df, run_sql_spec(tmp_path, "stream_corrections"))
    is_invalid = (
        "(change_kind IN ('replace', 'withdraw') AND trim(debt_id) <> '') IS NOT TRUE"
    )
    assert_rows_equal(
        store["unusable_corrections"],
        run_sql(tmp_path, f"SELECT * FROM debt_corrections WHERE {is_invalid}"),
    )


def test_corrections_are_deduplicated_per_partition_then_globally(
    spark, store, tmp_path
):
    correction = (1, "withdraw", datetime(2026, 9, 1, tzinfo=UTC), "D1", *[None] * 6)
    for _ in range(2):
        for _ in range(4):
            add_parquet_file(tmp_path, "debt_corrections", [correction] * 500)
        query = admission.track_corrections(
            stream_table(spark, str(tmp_path), "debt_corrections")
        ).start(store)
        query.awaitTermination()
        assert rows(
            store[admission.CORRECTION_STATE].select("debt_id", "corrections")
        ) == [("D1", 1)]
        _, global_metrics, partition_metrics = (
            op.customMetrics for op in query.recentProgress[0].stateOperators
        )
        assert (
            global_metrics["numDroppedDuplicateRows"] <= 4
            and partition_metrics["numDroppedDuplicateRows"] >= 1996
        )


def test_capacity_alert_is_raised_updated_and_retracted(spark, store, tmp_path):
    def ingest_and_get_alerts(*debts):
        add_parquet_file(tmp_path, "raw_debts", debts)
        return rows(
            jobs.stream_capacity_alerts(spark, str(tmp_path), store_dir=store.root)
        )

    add_parquet_file(tmp_path, "raw_forms", [form("P", income="1400")])
    debt_a = debt("A", "P", installment="200", captured="day 2")
    debt_b = debt("B", "P", captured="day 3")
    assert ingest_and_get_alerts(debt_a, debt_b) == [("P", 200, "day 3", 300, 2, 300)]
    assert ingest_and_get_alerts(debt("C", "P", captured="day 1")) == [
        ("P", 200, "day 2", 300, 2, 400)
    ]
    assert ingest_and_get_alerts(debt("A", "someone else", balance="invalid")) == []


def test_each_file_is_ingested_once(in_portions, tmp_path):
    *_, result_df = in_portions(jobs.stream_capture_files, "debt_files")
    expected = []
    for file in rows(run_sql(tmp_path, "SELECT * FROM debt_files")):
        parsed_rows = parse_files([file], "debts")
        char_count = sum(len(value or "") for row in parsed_rows for value in row[:-2])
        outcome = "refused" if json_objects(file[3]) is None else "captured"
        expected.append((*file[:2], outcome, len(parsed_rows), char_count))
    assert_rows_equal(result_df, expected)


def test_files_are_ingested_from_directory(spark, store, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "empty.json").write_text("")
    (input_dir / "_hidden.json").write_text("[]")
    for name, _, _, body in golden.DEBT_FILES:
        (input_dir / name).write_text(body)
        intake.capture_folder(store, str(input_dir), "lote_01")
    ingested_df = store[intake.CAPTURED_DEBTS].drop(
        "batch", "captured_at", *EXTRA_COLUMNS
    )
    assert_rows_equal(ingested_df, [row[:-2] for row in golden.DEBTS])
    rejected_df = store[intake.RECEIVED_FILES].filter("outcome = 'refused'")
    assert rows(rejected_df.select("file_name")) == [("_hidden.json",), ("empty.json",)]


def test_writes_exactly_once_despite_crash_before_or_after_commit(
    spark, store, tmp_path
):
    add_parquet_file(tmp_path, "raw_debts", golden.DEBTS)
    pipeline = admission.admit_debts(stream_table(spark, str(tmp_path), "raw_debts"))

    def write_and_crash(transaction, **batch_dfs):
        pipeline.step(transaction, **batch_dfs)
        raise OSError("crash made up for the test")

    with pytest.raises(StreamingQueryException):
        replace(pipeline, step=write_and_crash).catch_up(store)
    assert admission.ADMITTED_DEBTS not in Store(spark, store.root)

    pipeline.catch_up(store)
    # Without its checkpoint commit file, Spark treats the micro-batch as incomplete and replays it.
    for commit_file in Path(store.root).glob("_progress/*/commits/*"):
        commit_file.unlink()
    add_parquet_file(tmp_path, "raw_debts", [debt("D1", "P2")])
    recovered_store = pipeline.catch_up(Store(spark, store.root))
    assert_rows_equal(
        recovered_store[admission.ADMITTED_DEBTS].drop("is_valid"),
        run_sql_spec(tmp_path, "admit_records"),
    )
    assert recovered_store[admission.QUARANTINED_DEBTS].count() == 9
