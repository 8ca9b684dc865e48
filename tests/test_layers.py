from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from evenkeel.plans import layers, staging
from evenkeel.plans.incremental import merge_debts
from evenkeel.plans.indicators import monthly_report
from evenkeel.plans.portfolio import Portfolio
from evenkeel.quality.suite import SUITE, run_checks
from evenkeel.sources.tables import read_raw
from evenkeel.storage.store import Store, Tables, Transaction
from evenkeel.storage.versions import UnknownVersionError
from tests import golden
from tests.support import assert_rows_equal, debt, form, rows, run_sql_spec, table


def make_raw_tables(spark, forms=golden.FORMS, debts=golden.DEBTS):
    return table(spark, "raw_forms", forms), table(spark, "raw_debts", debts)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("built")))
    layers.build_layers(store, *make_raw_tables(spark))
    return store


def test_report_matches_golden_rows_and_order(spark, built):
    for summary_df in (
        Portfolio.from_raw(*make_raw_tables(spark)).settlement_summary(),
        built["settlement_summary"],
    ):
        report = [tuple(row) for row in monthly_report(summary_df).collect()]
        assert_rows_equal(report, golden.EXPECTED_REPORT)
        assert [row[:4] for row in report] == [
            row[:4] for row in golden.EXPECTED_REPORT
        ]


def test_quarantined_records_have_first_rejection_reason(spark, built):
    layers.register_views(built)
    assert rows(spark.sql("select person_id, reason from quarantine_forms")) == [
        (None, "servidor_id_ausente"),
        ("P5", "mes_referencia_invalido"),
        ("P6", "renda_invalida"),
        ("P7", "despesa_basica_invalida"),
    ]
    assert rows(
        spark.sql("select debt_id, is_valid, reason from quarantine_debts")
    ) == [
        (None, False, "divida_id_ausente"),
        ("D10", False, "parcela_invalida"),
        ("D11", False, "tipo_credor_invalido"),
        ("D12", False, "servidor_id_ausente"),
        ("D7", False, "divida_id_duplicado"),
        ("D7", True, "divida_id_duplicado"),
        ("D9", False, "saldo_invalido"),
    ]


def test_floor_is_configurable(spark):
    person_month_df = Portfolio.from_raw(
        *make_raw_tables(spark), floor=Decimal("1800")
    ).person_month()
    assert dict(rows(person_month_df.select("person_id", "capacity"))) == {
        "P1": 3200,
        "P2": 200,
        "P3": 0,
        "P4": 1000,
        "P8": 0,
    }


def test_max_amounts_sum_without_precision_loss(spark):
    max_amount = "9999999999999999.99"
    debts = [debt(f"D{i}", "P", max_amount, max_amount) for i in range(30)]
    summary_df = Portfolio.from_raw(
        *make_raw_tables(spark, [form("P", max_amount)] * 2, debts)
    ).settlement_summary()
    assert rows(summary_df.select("band", "total_debt")) == [
        ("acima de 60%", Decimal(max_amount) * 60)
    ]


def test_valid_build_passes_all_checks(spark, built):
    assert [
        row[1:] for row in rows(run_checks(spark, layers.stored_layers(built)))
    ] == [(0, True)] * 16


def test_every_layer_check_detects_violations(spark, built):
    def add_invalid_row(layer, **overrides):
        first_row_df = built[layer].orderBy(built[layer].columns).limit(1)
        return built[layer].unionByName(
            first_row_df.withColumns(
                {name: lit(value) for name, value in overrides.items()}
            )
        )

    def count_violations(**invalid_layers):
        results_df = run_checks(
            spark, {**layers.stored_layers(built), **invalid_layers}
        )
        return {name: count for name, count, passed in rows(results_df) if not passed}

    value_violations = count_violations(
        debt_fact=add_invalid_row(
            "debt_fact", debt_id=None, person_id=None, ref_month=None, creditor_type=""
        ),
        person_month=add_invalid_row(
            "person_month", person_id=None, capacity=None, band="none"
        ),
        settlement_summary=add_invalid_row(
            "settlement_summary", ref_month=None, proposed_installment=None
        ),
    )
    integrity_violations = count_violations(
        debt_fact=add_invalid_row("debt_fact", person_id="stranger"),
        person_month=add_invalid_row("person_month", department="SAUDE"),
        debt_proposal=add_invalid_row("debt_proposal", allocated_installment=1800.02),
        settlement_summary=add_invalid_row("settlement_summary", department="OBRAS"),
        quarantine_debts=add_invalid_row("quarantine_debts", debt_id="D2"),
    )
    assert {**value_violations, **integrity_violations} == {
        check.name: 1 for check in SUITE if check.layer
    }


def test_failed_check_blocks_invalid_data_from_reports(spark, store):
    def build(forms):
        raw_forms, raw_debts = make_raw_tables(spark, forms)
        return layers.gated_build(
            store, staging.stage_forms(raw_forms), staging.stage_debts(raw_debts)
        )

    assert build(golden.FORMS).succeeded

    duplicate_form_result = build([*golden.FORMS, form("P1")])
    assert duplicate_form_result.violations == {"debt_fact.debt_id.unique": 2}
    assert [
        duplicate_form_result.outcomes[layer] for layer in layers.CHECKED_LAYERS
    ] == ["failed"] + ["skipped"] * 3
    assert_rows_equal(store["settlement_summary"], golden.EXPECTED_REPORT)

    assert (
        build([form("P1", department="Obras")]).outcomes["settlement_summary"]
        == "failed"
    )
    assert_rows_equal(store["settlement_summary"], golden.EXPECTED_REPORT)
    assert_rows_equal(store[layers.APPROVED_SUMMARY], golden.EXPECTED_REPORT)
    with pytest.raises(UnknownVersionError, match="a check stopped"):
        merge_debts(store, make_raw_tables(spark)[1])
    assert rows(store[layers.CHECK_RESULTS].groupBy("build_no").count()) == [
        (1, 15),
        (2, 7),
        (3, 15),
    ]


def test_incremental_merge_matches_full_refresh(spark, store, awkward_dir):
    raw_forms, raw_debts = read_raw(spark, awkward_dir)
    first_batch, second_batch, third_batch = (
        raw_debts.filter(col("batch") == f"lote_0{i}") for i in (1, 2, 3)
    )
    layers.build_layers(store, raw_forms, first_batch)
    merge_debts(store, second_batch)
    merge_debts(store, third_batch)
    assert (
        rows(merge_debts(Store(spark, store.root), second_batch.repartition(3))) == []
    )
    store.refresh()
    for layer in layers.LAYERS:
        assert_rows_equal(store[layer], run_sql_spec(awkward_dir, layer))


def test_merge_reads_no_stored_indicators_and_retracts_large_debt_exactly(
    spark, store, monkeypatch
):
    layers.build_layers(
        store,
        *make_raw_tables(
            spark,
            [form("P"), form("giant", "9" * 16)],
            [debt("A", "P", "1000.01", "33.33")],
        ),
    )
    summary_before = rows(store["settlement_summary"])
    original_read = Tables.read
    tables_read = set()

    def spy_read(tables, name, *args, **kwargs):
        tables_read.add(name)
        return original_read(tables, name, *args, **kwargs)

    monkeypatch.setattr(Transaction, "read", spy_read)
    for balance in ("7" * 15, "invalid"):
        merge_debts(store, table(spark, "raw_debts", [debt("B", "giant", balance)]))
    assert tables_read == {"stage_forms", "stage_debts", "debt_fact", "summary_totals"}
    assert rows(store["settlement_summary"]) == summary_before
