import pytest
from pyspark.sql.functions import col, lit, nullif

from evenkeel.operators import sieve
from evenkeel.operators.joins import KeyCounts, equi_join, find_hot_keys
from evenkeel.plans import layers
from evenkeel.plans.incremental import merge_debts
from evenkeel.session import create_small_dataframe
from evenkeel.sources.tables import read_raw, read_table
from tests.support import (
    add_parquet_file,
    assert_rows_equal,
    debt,
    form,
    rows,
    run_sql_spec,
    table,
)


@pytest.mark.parametrize(
    ("most_words", "null_safe"), [(1, True), (1000, True), (1000, False)]
)
def test_sparse_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, as_if_large, monkeypatch, most_words, null_safe
):
    monkeypatch.setattr(sieve, "_MOST_WORDS", most_words)
    large_df = spark.range(900).select(
        "id", nullif(col("id") % 300, lit(0)).alias("key")
    )
    small_df = spark.range(0, 400, 7).selectExpr(
        "cast(nullif(id, 0) as int) as key", "id as found"
    )
    expected_df = equi_join(large_df, small_df, ["key"], "left", null_safe=null_safe)
    assert_rows_equal(
        sieve.sparse_join(large_df, small_df, ["key"], null_safe=null_safe),
        rows(expected_df),
    )


def test_merge_shuffles_amounts_only_for_affected_people(
    spark, store, tmp_path, shuffled
):
    add_parquet_file(
        tmp_path,
        "raw_forms",
        [form(f"P{i}") for i in range(1001)] + [form("P1", department=None)],
    )
    add_parquet_file(
        tmp_path, "raw_debts", [debt(f"D{i}", f"P{i // 2}") for i in range(2000)]
    )
    layers.build_layers(store, *read_raw(spark, str(tmp_path)))
    batch = [
        debt("D0", "P9"),
        debt("D1", "P0", "invalid"),
        debt("new", "P1", "77.77"),
        debt("first", "P1000"),
    ]
    changes_df, shuffle_counts = shuffled(
        lambda: merge_debts(store, table(spark, "raw_debts", batch))
    )

    assert shuffle_counts["balance"] < 1000
    expected_changes = [
        ("P0", "delete"),
        ("P1", "update"),
        ("P1", "update"),
        ("P1000", "insert"),
    ]
    assert_rows_equal(changes_df.select("person_id", "change_kind"), expected_changes)
    add_parquet_file(tmp_path, "raw_debts", batch)
    for layer in layers.LAYERS:
        assert_rows_equal(store[layer], run_sql_spec(tmp_path, layer))


def test_merge_avoids_redundant_table_scans(
    spark, store, tmp_path, scanned, monkeypatch
):
    # Synthetic data: missing, blank and duplicate IDs, unparseable amounts, and a hot-key debtor.
    invalid_debts = [
        debt(None, "P1"),
        debt(" ", None),
        debt("twice", "P2"),
        debt("twice", "P2"),
        debt("bad", "P3", None),
    ]
    batch = [
        *invalid_debts,
        debt("D0", "P9"),
        *[debt("copied", "P4")] * 9,
        *(debt(f"N{i}", "P1") for i in range(20)),
    ]
    add_parquet_file(
        tmp_path,
        "raw_forms",
        [form(f"P{i % 5}") for i in range(7)]
        + [form("P1", department=None), form(None)],
    )
    add_parquet_file(
        tmp_path,
        "raw_debts",
        invalid_debts
        + [debt(f"D{i % 39}", f"P{i % 6}") for i in range(41)]
        + [debt("one", "P4")],
    )
    layers.build_layers(store, *read_raw(spark, str(tmp_path)))
    for data_dir in (tmp_path, tmp_path / "late"):
        add_parquet_file(data_dir, "raw_debts", [*batch, debt("one", None)])
    collected_filters = []
    original_to_arrow = type(spark.range(0)).toArrow

    def spy_to_arrow(filter_df):
        collected_filters.append(filter_df)
        return original_to_arrow(filter_df)

    monkeypatch.setattr(type(spark.range(0)), "toArrow", spy_to_arrow)
    _, scan_counts = scanned(
        lambda: merge_debts(
            store, read_table(spark, str(tmp_path / "late"), "raw_debts")
        )
    )

    assert scan_counts["raw_debts"] == 4
    assert scan_counts["stage_debts"] == 5
    assert scan_counts["person_month"] == 1 and scan_counts["debt_proposal"] == 0
    # One Bloom filter each for stored IDs, duplicate IDs, affected people and retracted debts.
    assert len(collected_filters) == 4
    for layer in layers.LAYERS:
        assert_rows_equal(spark.table(layer), run_sql_spec(tmp_path, layer))


def test_hot_keys_from_key_counts_match_hot_keys_from_rows(spark, as_if_large):
    keys_df = spark.range(100).selectExpr(
        "case when id < 40 then null when id < 48 then 0 else id div 7 end as key"
    )
    hot_keys = find_hot_keys(KeyCounts(keys_df.groupBy("key").count()), ["key"])
    assert hot_keys == find_hot_keys(keys_df, ["key"])
    assert sorted(num_salts for _, num_salts in hot_keys.salts) == [4, 256]


def test_unsalted_read_returns_same_rows_without_eager_scans(spark, store, scanned):
    def make_df(*pairs):
        return create_small_dataframe(spark, pairs, "key string, value int")

    store.overwrite(
        "values", make_df((None, 0), ("a", 0), ("a", 0), ("b", 0), ("c", 0), ("c", 0))
    )
    with store.transaction() as transaction:
        transaction.upsert("values", make_df((None, 1), ("a", 1), ("a", 1)), ["key"])
        transaction.merge(
            "values", make_df((None, 2)), make_df((None, 2), ("b", 2)).select("key")
        )
        transaction.upsert("values", make_df(), ["key"])
    values_df, scan_counts = scanned(lambda: store.read("values", salted=False))
    assert not scan_counts
    assert rows(values_df) == rows(store["values"])
    assert_rows_equal(values_df, [(None, 2), ("a", 1), ("a", 1), ("c", 0), ("c", 0)])
