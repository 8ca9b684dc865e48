import pyarrow.parquet as pq

from evenkeel.storage.scratch import materialize


def test_stored_and_scratch_tables_are_written_with_zstd(spark, store):
    numbers_df = spark.range(1000, numPartitions=1)
    for written_df in (store.overwrite("numbers", numbers_df), materialize(numbers_df)):
        (path,) = written_df.inputFiles()
        assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"
