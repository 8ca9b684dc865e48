"""Check job results and column types against small, hand-calculated examples."""

from datetime import UTC, datetime

import pytest

from evenkeel.catalog import discover_jobs
from tests.support import AUGUST, add_parquet_file, assert_rows_equal, debt, form, rows

JOBS = discover_jobs()
CASE = (AUGUST, "SAUDE")
TYPE_NAMES = {"decimal(18,2)": "money", "decimal(28,2)": "total"}


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that appends rows to the input tables, runs a job and checks its output column types."""

    def run_job(job, expected_types, store_dir=None, **tables):
        for name, new_rows in tables.items():
            add_parquet_file(tmp_path, name, new_rows)
        result_df = JOBS[job](
            spark, str(tmp_path), **({"store_dir": store_dir} if store_dir else {})
        )
        assert (
            " ".join(TYPE_NAMES.get(dtype, dtype) for _, dtype in result_df.dtypes)
            == expected_types
        )
        return result_df

    return run_job


def make_correction(correction_id, change_kind, day, record):
    return (correction_id, change_kind, datetime(2026, 9, day, tzinfo=UTC), *record[:7])


def captures(*snapshots):
    """Build history tables with complete snapshots at versions 1, 3, 5, etc., plus one row from a failed write."""
    commits = [
        (
            10 + i,
            "debts",
            i,
            "append" if i % 2 else "overwrite",
            datetime(2026, 5, 1 + i, tzinfo=UTC),
        )
        for i in range(2 * len(snapshots))
    ]
    committed_rows = [
        (10 + 2 * i + j % 2, *row)
        for i, snapshot in enumerate(snapshots)
        for j, row in enumerate(snapshot)
    ]
    return {
        "capture_commits": commits,
        "debt_history": [*committed_rows, (99, *debt("A", "P"))],
    }


HISTORY = captures(
    [debt("A", "P", "1000"), debt("B", "P", "500"), debt("C", "P", "70")],
    [
        debt("A", "P", "R$ 1.000,00"),
        debt("B", "P", "500"),
        debt("B", "Q"),
        debt("C", "P", "90"),
    ],
    [debt("A", "P", "800"), debt("B", "P", "500"), debt("C", "P", "90", kind="varejo")],
)


def test_capped_allocation_applies_caps_and_prorates_remainder_by_balance(run):
    forms = [form("P", "1800"), form("rich", "9000"), form("poor", "1200")]
    debts = [
        debt("A", "P", "1000", "100"),
        debt("B", "P", "1000", "900"),
        debt("C", "P", "3000", "900"),
    ]
    debts += [
        debt("D", "P", "500", "0"),
        debt("E", "rich", "50", "80"),
        debt("F", "poor"),
    ]
    result_df = run(
        "capped_allocation",
        "string string date string money double",
        raw_forms=forms,
        raw_debts=debts,
    )
    # P can pay 600. A is capped at 100, leaving 500 to prorate over B and C's combined balance of 4000.
    expected = [
        ("A", 100, 100),
        ("B", 900, 125),
        ("C", 900, 375),
        ("D", 0, 0),
        ("E", 50, 50),
        ("F", 100, 0),
    ]
    assert_rows_equal(
        result_df.select("debt_id", "cap", "capped_installment"), expected
    )


def test_burden_runoff_reports_months_to_reach_each_threshold(run):
    forms = [form("P", "1000"), form("Q", "1000")]
    terms = [
        ("A", "P", "100", "3"),
        ("B", "P", "200", "10"),
        ("C", "P", "150", "24"),
        ("D", "P", "250", "0"),
    ]
    debts = [
        debt(debt_id, person, installment=due, count=n)
        for debt_id, person, due, n in [*terms, ("E", "Q", "200", None)]
    ]
    result_df = run(
        "burden_runoff",
        "string date string string int int int",
        raw_forms=forms,
        raw_debts=debts,
    )
    assert_rows_equal(
        result_df,
        [("P", *CASE, "acima de 60%", 3, 10, None), ("Q", *CASE, "0-20%", 0, 0, 0)],
    )


def test_repayment_projection_collects_until_each_debt_is_paid_off(run):
    forms = [form("P", "1600"), form("Q", "1210"), form("R", "1200")]
    expected_types = "date string int total bigint total bigint"
    result_df = run(
        "repayment_projection",
        expected_types,
        raw_forms=forms,
        raw_debts=[debt(name, name) for name in "PQR"],
    )
    # Each person owes 1000. P pays 400 a month, Q pays 10 and R pays nothing.
    expected = [(1, 410, 2, 2590, 0), (2, 410, 2, 2180, 0), (3, 210, 2, 1970, 1)]
    expected += [(month, 10, 1, 2000 - 10 * month, 1) for month in range(4, 61)]
    assert_rows_equal(result_df, [(*CASE, *month) for month in expected])


def test_summary_subtotals_count_distinct_people_at_every_level(run):
    forms = [form("P", "2000"), form("Q", "2000", department="Finanças")]
    debts = [
        debt("A", "P", "3000", "100"),
        debt("B", "P", "1000", "100", kind="cartao"),
        debt("C", "Q", "500", "800"),
    ]
    expected_types = "date string string string bigint total total double double double"
    result_df = run(
        "summary_subtotals", expected_types, raw_forms=forms, raw_debts=debts
    )
    assert result_df.count() == 1 + 2 + 2 + 2 + 2 + 3 + 3 + 3
    totals_df = result_df.filter("department is null and band is null").drop(
        "ref_month", "department", "band"
    )
    expected_totals = [
        (None, 2, 4500, 1000, 1300, 20, 25),
        ("banco", 2, 3500, 900, 1100, 25, 25),
    ]
    assert_rows_equal(
        totals_df, [*expected_totals, ("cartao", 1, 1000, 100, 200, 10, 10)]
    )


def test_summary_lineage_attributes_each_row_to_both_source_files(run):
    resubmitted_form = (*form("P")[:5], "again.csv", *form("P")[6:])
    forms = [form("P"), form("P"), resubmitted_form, form("Q", department=None)]
    debts = [
        debt("A", "P", "1000"),
        debt("B", "P", "3000", batch="lote_02"),
        debt("C", "Q"),
    ]
    expected_types = (
        "date string string string string string bigint bigint total total double"
    )
    result_df = run("summary_lineage", expected_types, raw_forms=forms, raw_debts=debts)
    # Joining to three forms fans each debt out to three rows. P can pay 1800 in total.
    file_totals = [
        ("debts", "lote_01.json", 3, 1, 3000, 300, 450),
        ("debts", "lote_02.json", 3, 1, 9000, 300, 1350),
    ]
    file_totals += [
        ("forms", "forms.csv", 4, 2, 8000, 400, 1200),
        ("forms", "again.csv", 2, 1, 4000, 200, 600),
    ]
    assert_rows_equal(
        result_df, [(*CASE, "0-20%", "banco", *row) for row in file_totals]
    )


def test_income_deciles_break_ties_by_person(run):
    incomes = dict(zip("ABCDEFGHIJK", ["1000", "2000", "2000", *["4000"] * 8]))
    forms = [form(*entry) for entry in incomes.items()]
    debts = [debt(person, person) for person in incomes]
    result_df = run(
        "income_deciles",
        "date int bigint money money total bigint double",
        raw_forms=forms,
        raw_debts=debts,
    )
    deciles = [(1, 2, 1000, 2000, 2000, 1, 7.5), (2, 1, 2000, 2000, 1000, 0, 5)]
    deciles += [(decile, 1, 4000, 4000, 1000, 0, 2.5) for decile in range(3, 11)]
    assert_rows_equal(result_df, [(AUGUST, *decile) for decile in deciles])


def test_balance_roll_forward_reconciles_opening_and_closing_balances(run):
    result_df = run("balance_roll_forward", "bigint string" + " total" * 6, **HISTORY)
    bank_rows = [
        (3, "banco", 1570, 0, 20, 0, 500, 1090),
        (5, "banco", 1090, 500, 0, 200, 90, 1300),
    ]
    assert_rows_equal(result_df, [*bank_rows, (5, "varejo", 0, 90, 0, 0, 0, 90)])


def test_debt_change_history_splits_intervals_on_changes_and_gaps_but_not_formatting(
    run,
):
    result_df = run(
        "debt_change_history",
        "string bigint bigint int string string money money",
        **HISTORY
    )
    intervals = [
        ("A", 1, 5, 2, 1000),
        ("A", 5, None, 1, 800),
        ("B", 1, 3, 1, 500),
        ("B", 5, None, 1, 500),
    ]
    intervals += [("C", 1, 3, 1, 70), ("C", 3, 5, 1, 90), ("C", 5, None, 1, 90)]
    assert_rows_equal(
        result_df.drop("person_id", "creditor_type", "installment"), intervals
    )


def test_quarantine_release_lists_only_status_changes(run):
    debts = [
        debt("A", "P"),
        debt("A", "Q"),
        debt("B", "P", "invalid"),
        debt("C", "P"),
        debt("D", "P"),
    ]
    corrections = [
        make_correction(1, "replace", 2, debt("A", "P", "700")),
        make_correction(2, "withdraw", 1, debt("A", None)),
        make_correction(3, "replace", 1, debt("B", "P", kind="other")),
        make_correction(4, "withdraw", 1, debt("C", None)),
        make_correction(5, "replace", 1, debt("D", "P", "5")),
        make_correction(6, "withdraw", 1, debt("unknown", None)),
    ]
    result_df = run(
        "quarantine_release",
        "string string string money",
        raw_debts=debts,
        debt_corrections=corrections,
    )
    changes = [
        ("A", "divida_id_duplicado", "admitted", 700),
        ("B", "saldo_invalido", "tipo_credor_invalido", 0),
    ]
    assert_rows_equal(result_df, [*changes, ("C", "admitted", "absent", -1000)])


def test_double_billing_compares_each_debt_with_previous_by_balance(run):
    balances = {"A": "1000", "B": "1000", "C": "1010", "D": "1020.11"}
    debts = [
        debt(debt_id, "P", balance, creditor="AZUL" if debt_id == "B" else "Azul")
        for debt_id, balance in balances.items()
    ]
    debts += [
        debt("E", "P", creditor="Azúl"),
        debt("F", "P", installment="99", creditor="Azul"),
    ]
    result_df = run(
        "double_billing",
        "string string string money money string money",
        raw_debts=debts,
    )
    assert_rows_equal(
        result_df,
        [
            ("B", "P", "AZUL", 100, 1000, "A", 1000),
            ("C", "P", "Azul", 100, 1010, "B", 1000),
        ],
    )


def test_apply_corrections_uses_current_raw_debts_on_each_run(run, store):
    def get_corrected_balances(**tables):
        corrected_df = run(
            "apply_corrections", "string " * 7 + "bigint", store.root, **tables
        )
        return rows(corrected_df.select("debt_id", "balance"))

    replacement = make_correction(1, "replace", 1, debt("A", "P", "700"))
    assert get_corrected_balances(
        raw_debts=[debt("A", "P")], debt_corrections=[replacement]
    ) == [("A", "700")]
    assert (
        get_corrected_balances(raw_debts=[debt("B", "P")])
        == get_corrected_balances()
        == [("A", "700"), ("B", "1000")]
    )
    store.refresh()
    assert [write.mode for write in store.writes("corrected_debts")] == [
        "overwrite",
        "merge",
    ] * 2 + ["merge"]
