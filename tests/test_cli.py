from decimal import Decimal

from evenkeel.cli import main
from evenkeel.plans.ingest import publish
from evenkeel.plans.portfolio import Portfolio
from evenkeel.schema import EXTRA_COLUMNS, DEBT_FIELDS, FORM_FIELDS, PORTUGUESE_NAMES
from tests import golden
from tests.support import assert_rows_equal, debt, form, rows, table


def test_end_to_end_with_portuguese_field_names(spark, tmp_path, capsys):
    form_names, debt_names = (
        [PORTUGUESE_NAMES[name] for name in fields]
        for fields in (FORM_FIELDS, DEBT_FIELDS)
    )
    forms_path, first_path, second_path = (
        tmp_path / name for name in ("forms.csv", "first.json", "second.json")
    )
    forms_path.write_text(golden.as_csv(golden.FORMS, form_names), encoding="utf-8")
    first_path.write_text(golden.as_json(golden.FIRST_BATCH, debt_names))
    second_path.write_text(golden.as_json(golden.SECOND_BATCH, debt_names))
    store_args = ["--store", str(tmp_path / "store")]
    report_path = str(tmp_path / "report")

    assert main(["report", *store_args]) == 1
    assert (
        main(
            [
                "run",
                *store_args,
                "--portuguese",
                "--forms",
                str(forms_path),
                "--debts",
                str(first_path),
                str(second_path),
            ]
        )
        == 0
    )
    assert main(["report", *store_args, "--output", report_path]) == 0
    assert_rows_equal(spark.read.parquet(report_path), golden.EXPECTED_REPORT)

    assert (
        main(
            [
                "sql",
                *store_args,
                "select reason from quarantine_debts where debt_id = 'D9'",
            ]
        )
        == 0
    )
    assert "saldo_invalido" in capsys.readouterr().out


def test_adding_late_batch_is_idempotent_and_uses_build_floor(spark, store, tmp_path):
    for name, _, _, body in golden.FORM_FILES + golden.DEBT_FILES:
        (tmp_path / name).write_text(body, encoding="utf-8")

    def run_command(name, *options):
        assert main([name, "--store", store.root, *map(str, options)]) == 0

    run_command(
        "ingest",
        "--forms",
        tmp_path / "forms.csv",
        "--debts",
        tmp_path / "lote_01.json",
    )
    run_command("build", "--floor", "1800")
    for _ in range(2):
        run_command("arrange")
        run_command("add", "--debts", tmp_path / "lote_02.json", "--batch", "lote_02")
    run_command("replay")
    run_command("compare")

    store.refresh()
    assert_rows_equal(
        store["raw_debts"].drop("captured_at", *EXTRA_COLUMNS),
        [row[:-1] for row in golden.DEBTS],
    )
    full_refresh = Portfolio.from_raw(
        store["raw_forms"], store["raw_debts"], Decimal("1800")
    )
    assert_rows_equal(store["approved_summary"], full_refresh.settlement_summary())
    assert rows(store["check_results"].select("build_no").distinct()) == [(1,), (2,)]


def test_failed_check_keeps_previous_summary_unless_gate_is_disabled(spark, store):
    def build(forms, *options):
        publish(store, {"raw_forms": table(spark, "raw_forms", forms)})
        exit_code = main(["build", "--store", store.root, *options])
        store.refresh()
        return exit_code, rows(store["settlement_summary"].select("department"))

    publish(store, {"raw_debts": table(spark, "raw_debts", [debt("A", "P")])})
    assert build([form("P")]) == (0, [("SAUDE",)])
    assert build([form("P", department="Obras")]) == (1, [("SAUDE",)])
    assert build([form("P", department="Obras")], "--no-gate") == (1, [("OBRAS",)])


def test_job_accepts_kwargs_as_cli_options(spark, small_dir, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(
            [
                "job",
                "floor_sensitivity",
                "--data",
                small_dir,
                "--floors",
                "0,1518",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(output).select("floor_amount").distinct()) == [
        (0,),
        (1518,),
    ]
