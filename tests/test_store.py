from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, input_file_name, lit, raise_error

from evenkeel.operators.joins import HOT_KEY_ROWS
from evenkeel.session import create_small_dataframe
from evenkeel.storage import store as store_module
from evenkeel.storage.scratch import materialize, scratch_scope, get_checkpoint_folder
from evenkeel.storage.store import Store
from evenkeel.storage.versions import UnknownVersionError
from tests.support import rows, settings


@pytest.fixture
def pairs(spark):
    return lambda *values: create_small_dataframe(
        spark, values, "key string, value string"
    )


def list_data_files(store):
    return sorted(Path(store.root).rglob("*.parquet"))


def test_all_versions_are_readable_after_reopening(spark, store, pairs):
    store.overwrite("t", pairs(("a", None)))
    store.append("t", pairs(("a", "")).select("value", "key"))
    store.overwrite("t", pairs(("b", " ")))

    reopened_store = Store(spark, store.root)
    expected = [[("a", None)], [("a", None), ("a", "")], [("b", " ")]]
    assert [rows(reopened_store.read("t", version)) for version in range(3)] == expected
    assert rows(reopened_store.history("t").snapshot(1)) == [
        (0, "a", None),
        (1, "a", ""),
    ]
    for table, version in (("t", 3), ("t", -1), ("other", None)):
        with pytest.raises(UnknownVersionError):
            reopened_store.read(table, version)


def test_append_rejects_schema_mismatch(store, pairs):
    store.overwrite("t", pairs(("a", "1")))
    for mismatched_df in (pairs().drop("value"), pairs().withColumn("value", lit(1))):
        with pytest.raises(ValueError, match="has the columns"):
            store.append("t", mismatched_df)
    assert len(store.writes("t")) == 1


def test_failed_transaction_rolls_back_without_orphan_files(store, pairs):
    store.overwrite("t", pairs(("a", "old")))
    original_files = list_data_files(store)
    with pytest.raises(
        Exception, match="made to fail"
    ), store.transaction() as transaction:
        transaction.overwrite("t", pairs(("a", "new")))
        assert rows(transaction["t"]) == [("a", "new")]
        transaction.overwrite(
            "u",
            pairs(("b", "x")).withColumn(
                "key", raise_error("made to fail").cast("string")
            ),
        )
    store.refresh()
    assert rows(store["t"]) == [("a", "old")]
    assert "u" not in store
    assert list_data_files(store) == original_files


def test_concurrent_write_conflict_rejects_second_commit(spark, store, pairs):
    with pytest.raises(
        RuntimeError, match="another writer"
    ), store.transaction() as transaction:
        transaction.overwrite("t", pairs(("a", "slow")))
        Store(spark, store.root).overwrite("t", pairs(("a", "quick")))
    assert rows(Store(spark, store.root)["t"]) == [("a", "quick")]


def test_merges_insert_update_and_delete_across_rewrites(store, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_MERGES_BEFORE_REWRITE", 2)
    store.overwrite(
        "t", pairs(("a", "1"), ("a", "2"), ("b", "1"), (None, "1"), ("kept", "1"))
    )
    with store.transaction() as transaction:
        transaction.merge(
            "t",
            pairs(("a", "3"), ("c", "1")),
            pairs(("a", ""), ("b", "")).select("key"),
        )
        transaction.upsert("t", pairs((None, "2"), ("b", "back")), ["key"])
    with store.transaction() as transaction:
        transaction.merge("t", pairs(), pairs(("c", "")).select("key"))
    assert rows(store["t"]) == [(None, "2"), ("a", "3"), ("b", "back"), ("kept", "1")]
    assert [write.mode for write in store.writes("t")] == [
        "overwrite",
        "merge",
        "merge",
        "overwrite",
        "merge",
    ]


def test_table_is_rewritten_only_after_merges_double_its_size(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MIN_MERGES_BEFORE_REWRITE", 1)
    store.overwrite("t", spark.range(100_000))
    with store.transaction() as transaction:
        for row_count in (1, 1, 200_000, 1):
            transaction.upsert("t", spark.range(row_count), ["id"])
    assert [write.mode for write in store.writes("t")] == [
        "overwrite",
        *["merge"] * 3,
        "overwrite",
        "merge",
    ]
    assert store["t"].count() == 200_000


def test_link_stays_pinned_to_source_version(store, pairs):
    store.overwrite("t", pairs(("a", "1")))
    with store.transaction() as transaction:
        transaction.link("shown", "t")
    store.append("t", pairs(("b", "2")))
    assert rows(store["shown"]) == [("a", "1")]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_export_round_trips_special_characters(store, pairs, file_format):
    values = [
        ("k", text)
        for text in (
            " a ",
            '"',
            'x,"y"\r\nz\n',
            "back\\",
            '\\"',
            "\r",
            "#",
            "é😀",
            "\t",
        )
    ]
    with store.transaction() as transaction:
        transaction.overwrite("t", pairs(*values), file_format, ["key"])
    assert rows(store["t"]) == rows(values)
    assert list(Path(store.location("t")).glob(f"key=k/*.{file_format}"))


def test_checkpoint_dir_is_required_on_cluster():
    session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)


def test_scratch_tables_are_deleted_on_scope_exit(pairs):
    with scratch_scope():
        [file_uri] = materialize(pairs(("a", "1"))).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert path.exists()
    assert not path.parent.exists()


def test_key_lookup_on_sorted_table_uses_data_skipping(
    spark, as_if_large, store, monkeypatch
):
    def count_scanned_rows(*keys):
        with settings(
            spark, {"spark.sql.adaptive.enabled": "false", HOT_KEY_ROWS: "1000000"}
        ):
            result_df = store.read(
                "t", keys=create_small_dataframe(spark, zip(keys), "key string")
            )
            assert {row.key for row in result_df.collect()} == set(keys)
        return (
            result_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .longMetric("numOutputRows")
            .value()
        )

    key = expr(
        "case when id % 3 = 0 then 'hot' when id > 1 then string(id * 7919 % 60000) end"
    )
    store.overwrite("t", spark.range(60_000).withColumn("key", key))
    assert count_scanned_rows("2", "50000", None) == 60_000
    monkeypatch.setattr(store_module, "MAX_MERGES_BEFORE_REWRITE", 1)
    with settings(
        spark, {"spark.sql.shuffle.partitions": "30"}
    ), store.transaction() as transaction:
        transaction.rewrite("t", ["key"])
        for new_key in ("new", "newer"):
            transaction.upsert(
                "t",
                create_small_dataframe(spark, [(-1, new_key)], "id long, key string"),
                ["key"],
            )
    assert [write.mode for write in store.writes("t")][-2:] == ["overwrite", "merge"]
    assert store["t"].count() == 60_002
    assert count_scanned_rows("2", "50000", None, "new", "newer") < 12_000
    assert (
        store.read("t", 1)
        .groupBy(input_file_name())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 4000
    )
