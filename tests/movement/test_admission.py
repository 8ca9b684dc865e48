from evenkeel.streaming.jobs import stream_admit_debts
from tests.support import add_parquet_file, assert_rows_equal, debt, run_sql_spec


def test_admission_shuffles_only_records_with_duplicate_ids(
    spark, store, tmp_path, shuffled
):
    add_parquet_file(
        tmp_path, "raw_debts", [debt(f"D{i % 2000}", f"P{i}") for i in range(2040)]
    )
    admitted_df, shuffle_counts = shuffled(
        lambda: stream_admit_debts(spark, str(tmp_path), store_dir=store.root)
    )
    assert_rows_equal(admitted_df, run_sql_spec(tmp_path, "stream_admit_debts"))
    assert shuffle_counts["balance"] < 500
