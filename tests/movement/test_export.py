from evenkeel.quality.jobs import export_quarantine_files
from tests.support import add_parquet_file, assert_rows_equal, debt, form, run_sql_spec


def test_export_shuffles_only_records_with_duplicate_ids(
    spark, store, tmp_path, shuffled
):
    add_parquet_file(tmp_path, "raw_forms", [form("P", "invalid")])
    add_parquet_file(
        tmp_path, "raw_debts", [debt(f"D{i % 2000}", "P") for i in range(2040)]
    )
    add_parquet_file(
        tmp_path,
        "raw_debts",
        [debt(None, "P"), debt(" ", "P"), debt("alone", "P", "invalid")],
    )
    exported_df, shuffle_counts = shuffled(
        lambda: export_quarantine_files(spark, str(tmp_path), store_dir=store.root)
    )
    assert_rows_equal(exported_df, run_sql_spec(tmp_path, "export_quarantine_files"))
    assert shuffle_counts["captured_at"] < 300
