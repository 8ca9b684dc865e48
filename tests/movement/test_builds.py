import pytest

from evenkeel.plans import layers, staging
from evenkeel.plans.jobs import gated_build
from evenkeel.sources.tables import read_raw
from evenkeel.storage.store import Store
from tests.support import (
    add_parquet_file,
    assert_rows_equal,
    debt,
    form,
    rows,
    run_sql_spec,
)


def test_rebuild_scans_unchanged_debts_only_for_fact_table(
    spark, store, tmp_path, scanned
):
    # Synthetic data: a duplicate form, missing and duplicate IDs, and an unparseable balance.
    add_parquet_file(tmp_path, "raw_forms", [form("P"), form("P"), form(None)])
    debts = [
        debt("A", "P"),
        debt("B", "P"),
        debt("B", "P"),
        debt(None, "P"),
        debt("C", None),
        debt("D", "P", ""),
    ]
    add_parquet_file(tmp_path, "raw_debts", debts)
    raw_forms_df, raw_debts_df = read_raw(spark, str(tmp_path))
    forms_df = staging.stage_forms(raw_forms_df)
    first_report = layers.gated_build(
        store, forms_df, staging.stage_debts(raw_debts_df)
    )

    second_report, scan_counts = scanned(
        lambda: layers.gated_build(store, forms_df, store["stage_debts"])
    )
    assert second_report == first_report
    assert scan_counts["stage_debts"] == 1
    assert rows(store[layers.CHECK_RESULTS].groupBy("build_no").count()) == [
        (1, 7),
        (2, 7),
    ]
    for layer in layers.LAYERS[:5]:
        assert_rows_equal(store[layer], run_sql_spec(tmp_path, layer))

    summary_rows, scan_counts = scanned(
        lambda: layers.describe_build(Store(spark, store.root), second_report).collect()
    )
    assert not scan_counts
    assert {row.layer_name: row.row_count for row in summary_rows} == dict(
        zip(layers.LAYERS, [3, 6, 1, 5, 2, 0, 0, 0])
    )

    layers.gated_build(store, forms_df, store["stage_debts"].filter("debt_id < 'C'"))
    assert rows(store["quarantine_debts"].select("debt_id")) == [("B",), ("B",)]


def test_build_reports_zero_rows_for_empty_tables(spark, empty_dir):
    assert_rows_equal(
        gated_build(spark, empty_dir), run_sql_spec(empty_dir, "gated_build")
    )


def test_upsert_into_retained_version_refreshes_row_count(spark, store):
    def get_row_count():
        return (
            layers.describe_build(
                store, layers.BuildReport({"stage_debts": "passed"}, {})
            )
            .first()
            .row_count
        )

    with store.transaction() as transaction:
        transaction.overwrite_counted("stage_debts", spark.range(3))
    with pytest.raises(KeyError), store.transaction() as transaction:
        transaction.keep("stage_debts")
        raise KeyError
    with store.transaction() as transaction:
        transaction.keep("stage_debts")
    assert get_row_count() == 3

    with store.transaction() as transaction:
        transaction.upsert("stage_debts", spark.range(2, 5), ["id"])
        with pytest.raises(ValueError, match="extended"):
            transaction.keep("stage_debts")
    assert get_row_count() == 5
    assert [store.read("stage_debts", version).count() for version in range(3)] == [
        3,
        3,
        5,
    ]
