"""Compare the file parsers against Python's standard library parsers. The malformed files are synthetic."""

import json
from datetime import UTC, datetime

import pytest

from evenkeel.plans.ingest import ingest, unknown_fields
from evenkeel.plans.jobs import capture_unknown_fields
from evenkeel.quality.jobs import source_file_audit
from evenkeel.schema import SOURCE_FIELDS
from evenkeel.sources import deliveries, jobs
from evenkeel.sources.deliveries import parse_csv, parse_json, read_folder, refused_json
from evenkeel.storage.store import Store
from tests.support import (
    assert_rows_equal,
    csv_objects,
    make_file_row,
    read_delivered_files,
    json_objects,
    parse_files,
    rows,
    table,
)

CSV_BODIES = [
    "",
    "\N{BOM}",
    "person_id,ref_month",
    '\N{BOM}"person_id",note\r\n"a ""b"", c\r\nd",x\r\n',
    "department,person_id\n\n\r\n a ,\n,\n \nshort\nx,y,surplus",
    'person_id\n""\n""""\n',
    "\n\nperson_id\nafter empty lines\n",
    "person_id;ref_month\na;b\n",
    'person_id,department\n5" disk,next\nback\\slash,"😀\\"\n',
    " person_id,Department\na,b\n",
]

JSON_BODIES = [
    "[]",
    " [ { } ] \n",
    '[{"debt_id": "", "person_id": null, "other": "x"}, {"debt_id": ""}]',
    r'[{"debt_id": "😀 \"q\" \\ \/ \n", "Balance": "5", "creditor": "[{\"a\": 1}]"}]',
    "",
    "null",
    "[null]",
    "[[]]",
    '["text"]',
    '{"debt_id": "a"}',
    '[{"debt_id": "a"}',
    '[{"debt_id": "a"},]',
    '[{"debt_id": "a",}]',
    '[{"debt_id": "a"}] []',
    "[{'debt_id': 'a'}]",
    '[{"debt_id": "line\nbreak"}]',
    r'[{"debt_id": "\x41"}]',
    '[{"debt_id": "a"}, {"other": 1}]',
    '[{"debt_id": true}]',
    '[{"debt_id": {"nested": "a"}}]',
]


def make_file_rows(bodies):
    return [make_file_row(f"file {i}", body) for i, body in enumerate(bodies)]


def test_parse_csv_preserves_raw_values(spark):
    files = make_file_rows(CSV_BODIES)
    assert_rows_equal(
        parse_csv(table(spark, "form_files", files)).drop("captured_at"),
        parse_files(files, "forms"),
    )


def test_json_files_are_fully_parsed_or_rejected(spark):
    files = make_file_rows(JSON_BODIES)
    files_df = table(spark, "debt_files", files)
    assert_rows_equal(
        parse_json(files_df).drop("captured_at"), parse_files(files, "debts")
    )
    assert_rows_equal(refused_json(files_df), [file[:2] for file in files[4:]])


def test_large_files_and_fields_are_not_truncated(spark):
    long_value = 'a"b,\n' * 100_000
    escaped = long_value.replace('"', '""')
    forms = make_file_rows(
        [f'person_id,department\n"{escaped}",x\n' + "p,d\n" * 50_000]
    )
    debts = make_file_rows(
        [json.dumps([{"creditor": long_value}] + [{"debt_id": "d"}] * 50_000)]
    )
    assert_rows_equal(
        parse_csv(table(spark, "form_files", forms)).drop("captured_at"),
        parse_files(forms, "forms"),
    )
    assert_rows_equal(
        parse_json(table(spark, "debt_files", debts)).drop("captured_at"),
        parse_files(debts, "debts"),
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_raw_scan_jobs_match_reference_parsers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    for dataset, job in (("forms", jobs.scan_csv_raw), ("debts", jobs.scan_json_raw)):
        scanned_df = job(spark, data_dir)
        assert_rows_equal(
            scanned_df.drop("captured_at"),
            parse_files(read_delivered_files(data_dir, dataset), dataset),
        )
        [(captured_at,)] = rows(scanned_df.select("captured_at").distinct())
        assert datetime.fromisoformat(captured_at).tzinfo == UTC


def test_read_folder_matches_file_table(spark, tmp_path):
    files = [
        make_file_row(f"março +{i} 100%.csv", body) for i, body in enumerate(CSV_BODIES)
    ]
    for name, _, _, body in files:
        (tmp_path / name).write_bytes(body.encode())
    files_df = read_folder(spark, str(tmp_path), "lote_01")
    assert_rows_equal(
        parse_csv(files_df).drop("captured_at"), parse_files(files, "forms")
    )


def test_empty_and_non_utf8_files_are_rejected(spark, tmp_path):
    (tmp_path / "empty.json").write_bytes(b"")
    (tmp_path / "latin.json").write_bytes('[{"creditor": "Ótica"}]'.encode("latin-1"))
    (tmp_path / "good.json").write_bytes('[{"creditor": "Ótica"}]'.encode())
    files_df = read_folder(spark, str(tmp_path), "lote_02")
    assert rows(refused_json(files_df)) == [
        ("empty.json", "lote_02"),
        ("latin.json", "lote_02"),
    ]
    assert rows(parse_json(files_df).select("creditor", "source_file")) == [
        ("Ótica", "good.json")
    ]


def test_hidden_and_oversized_files_are_rejected_not_skipped(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "_LARGEST_FILE", 10)
    for name, body in {
        "good.json": "[{}]",
        "_a.json": "[{}]",
        ".b.json": "[{}]",
        "large.json": "[]" + " " * 9,
    }.items():
        (tmp_path / name).write_text(body)
    for path in (str(tmp_path), f"{tmp_path}/*.json"):
        files_df = read_folder(spark, path, "lote_01")
        assert rows(refused_json(files_df).select("file_name")) == [
            (".b.json",),
            ("_a.json",),
            ("large.json",),
        ]
        assert rows(parse_json(files_df).select("source_file")) == [("good.json",)]
    assert rows(read_folder(spark, f"{tmp_path}/_a.json", "lote_01")) == [
        ("_a.json", "lote_01", None)
    ]
    assert rows(read_folder(spark, f"{tmp_path}/good.json", "lote_01")) == [
        ("good.json", "lote_01", "[{}]")
    ]


def test_parse_json_handles_very_long_keys_and_values(spark):
    edge_case = {"debt_id": 'null "}{,:\\ é', "creditor": None, "balance": ""}
    payloads = [
        [edge_case, {}, {"n" * 60_000: "x", **edge_case}, edge_case],
        [{"creditor": "v" * 20_000_001}],
    ]
    files = [
        make_file_row(f"{i}.json", json.dumps(objects))
        for i, objects in enumerate(payloads)
    ]
    assert_rows_equal(
        parse_json(table(spark, "debt_files", files)).drop("captured_at"),
        parse_files(files, "debts"),
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_unknown_fields_are_captured_and_replayed(spark, store, request, folder):
    data_dir, expected = request.getfixturevalue(folder), []
    for dataset, parse in (("forms", csv_objects), ("debts", json_objects)):
        for name, _, _, body in read_delivered_files(data_dir, dataset):
            for record_no, record in enumerate(parse(body) or [], start=1):
                unknown = record.keys() - set(SOURCE_FIELDS[dataset])
                expected += [
                    (
                        dataset,
                        name,
                        record_no,
                        field,
                        record[field],
                        record.get("person_id"),
                    )
                    for field in unknown
                ]
    assert expected
    assert_rows_equal(
        capture_unknown_fields(spark, data_dir, store_dir=store.root), expected
    )
    replay_store = Store(spark)
    ingest(replay_store, [Store(spark, store.root).history("debts")])
    assert_rows_equal(
        unknown_fields(replay_store["raw_debts"]),
        [row[1:] for row in expected if row[0] == "debts"],
    )


def test_source_field_does_not_overwrite_provenance_column(spark):
    files_df = table(
        spark, "debt_files", [make_file_row("a.json", '[{"batch": "mine"}]')]
    )
    [record] = parse_json(files_df, keep_unknown=True).collect()
    assert (record.batch, record.unknown_fields) == ("lote_01", [("batch", "mine")])


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_file_audit(spark, as_if_large, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for dataset, parse in (("forms", csv_objects), ("debts", json_objects)):
        files, expected_fields = read_delivered_files(data_dir, dataset), set(
            SOURCE_FIELDS[dataset]
        )
        for name, _, _, body in files:
            objects = parse(body)
            actual_fields = {field for item in objects or [] for field in item}
            drift = (
                (
                    len(expected_fields - actual_fields),
                    len(actual_fields - expected_fields),
                )
                if objects
                else (None, None)
            )
            conditions = {
                "refused": objects is None,
                "no_records": not objects,
                "schema_drift": any(drift),
                "ok": True,
            }
            outcome = next(status for status, applies in conditions.items() if applies)
            original = min(other[0] for other in files if other[3] == body)
            duplicate_of = None if original == name else original
            expected.append(
                (dataset, name, outcome, len(objects or []), *drift, duplicate_of)
            )
    assert_rows_equal(source_file_audit(spark, data_dir), expected)
