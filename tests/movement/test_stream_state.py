from evenkeel.sources.tables import stream_table
from evenkeel.streaming import indicators
from tests import golden
from tests.support import add_parquet_file, assert_rows_equal


def test_stateful_admission_does_not_sort_records(spark, store, tmp_path, capsys):
    add_parquet_file(tmp_path, "raw_forms", golden.FORMS)
    add_parquet_file(tmp_path, "raw_debts", golden.DEBTS)
    forms_df, debts_df = (
        stream_table(spark, str(tmp_path), name) for name in ("raw_forms", "raw_debts")
    )
    query = indicators.settlement_summary(forms_df, debts_df).start(store)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Sort" not in plan
    assert_rows_equal(store["settlement_summary"], golden.EXPECTED_REPORT)
