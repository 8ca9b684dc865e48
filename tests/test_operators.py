"""Compare the skew-safe operators with standard windows, standard joins and brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
)

from evenkeel.operators import joins, near_matches, overlap
from evenkeel.operators.bloom import build_bloom_filter, probe_bloom_filter
from evenkeel.operators.components import connected_components
from evenkeel.operators.joins import salted_join, equi_join, many_to_many_join
from evenkeel.operators.ordered import (
    exact_medians,
    running_totals,
    top_k,
    with_previous_row,
)
from evenkeel.operators.sampling import stratified_sample
from evenkeel.operators.skipping import push_down_key_filter
from evenkeel.session import create_small_dataframe
from tests.support import (
    assert_rows_equal,
    find_connected_components,
    rows,
    settings,
    within_one_edit,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share a hot key, a sixth have a null key and the rest form small groups."""
    row_id = col("id")
    key = when(row_id % 2 == 0, "hot").when(
        row_id % 3 != 0, (row_id % 400).cast("string")
    )
    return spark.range(0, 1200, numPartitions=20).select(
        key.alias("key"), row_id, (row_id * 7 % 5).alias("value")
    )


def max_partition_size(df) -> int:
    return max(Counter(rows(df.select(spark_partition_id()))).values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_equi_join(spark, skewed, how, null_safe):
    right_df = create_small_dataframe(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("5", 4), ("absent", 5)],
        "key string, n int",
    )
    joined_df = salted_join(skewed, right_df, ["key"], how, null_safe=null_safe)
    assert_rows_equal(
        joined_df, equi_join(skewed, right_df, ["key"], how, null_safe=null_safe)
    )


def test_skew_joins_spread_duplicate_rows_across_partitions(spark, skewed):
    keys_df = skewed.select("key")
    counts_df = skewed.groupBy("key").count()
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        assert max_partition_size(equi_join(keys_df, counts_df, ["key"])) >= 600
        assert max_partition_size(salted_join(keys_df, counts_df, ["key"])) < 200
        assert max_partition_size(many_to_many_join(counts_df, keys_df, ["key"])) < 200


def test_salted_join_splits_hot_keys_beyond_list_limit(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "_MOST_LISTED_KEYS", 1)
    counts_df = skewed.groupBy("key").count()
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        joined_df = salted_join(skewed, counts_df, ["key"], null_safe=True)
        assert max_partition_size(joined_df) < 150
        assert_rows_equal(
            joined_df, equi_join(skewed, counts_df, ["key"], null_safe=True)
        )


@pytest.mark.parametrize("most_listed", [1, 1000])
def test_salted_join_preserves_columns_colliding_with_internal_names(
    spark, skewed, monkeypatch, most_listed
):
    monkeypatch.setattr(joins, "_MOST_LISTED_KEYS", most_listed)
    left_df = skewed.select(
        *(col("value").alias(name) for name in ("a.b", "_salt", "_SALTS", "_key_hash")),
        "key",
    )
    counts_df = skewed.groupBy("key").count()
    assert_rows_equal(
        salted_join(left_df, counts_df, ["key"]), equi_join(left_df, counts_df, ["key"])
    )


@pytest.mark.parametrize("count", [0, 3, 256, 257])
def test_key_filter_pushdown_preserves_matches_for_any_key_count(spark, skewed, count):
    keys_df = create_small_dataframe(
        spark, zip([None, "hot", *map(str, range(400))][:count]), "key string"
    )
    assert_rows_equal(
        joins.semi_join(push_down_key_filter(skewed, keys_df, "key"), keys_df),
        joins.semi_join(skewed, keys_df),
    )


def test_key_filter_pushdown_matches_invalid_utf8_key(spark):
    # Synthetic bytes; the first two keys are not valid UTF-8.
    df = spark.sql(
        "select string(col1) as key from values (x'41e7'), (x'41e8'), (x'41')"
    )
    assert ("41E7",) in rows(
        push_down_key_filter(df, df.filter("hex(key) = '41E7'"), "key").select(
            F.hex("key")
        )
    )


def test_salted_join_samples_table_once_per_join_key(store, skewed):
    store.overwrite("skewed", skewed)
    initial_misses = joins._collect_hot_keys.cache_info().misses
    for key in ("key", "value", "key", "value"):
        salted_join(store["skewed"], skewed.groupBy(key).count(), [key])
    assert joins._collect_hot_keys.cache_info().misses == initial_misses + 2


def test_salted_join_splits_hot_key_from_single_partition(spark, skewed):
    colocated_df = skewed.repartition(2, "key")
    counts_df = skewed.groupBy("key").count()
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        assert max_partition_size(salted_join(colocated_df, counts_df, ["key"])) < 200


def test_salted_join_matches_keys_of_different_types(spark, skewed):
    right_df = create_small_dataframe(
        spark, [(value,) for value in range(5)], "value int"
    )
    assert salted_join(skewed, right_df, ["value"]).count() == 1200


def test_salted_join_matches_struct_key_after_storage_round_trip(store, skewed):
    keys_df = skewed.select(struct(F.hash("value").alias("hashed")).alias("key"))
    assert (
        salted_join(
            keys_df, store.overwrite("keys", keys_df.distinct()), ["key"]
        ).count()
        == 1200
    )


def test_many_to_many_join_handles_skew_on_both_sides(skewed):
    right_df = skewed.filter("id % 50 < 2").selectExpr("key", "id as other_id")
    assert_rows_equal(
        many_to_many_join(skewed, right_df, ["key"]),
        equi_join(skewed, right_df, ["key"]),
    )


@pytest.mark.parametrize("group", [["key"], []])
def test_running_totals_match_window_sums(skewed, group):
    order_by = [desc("value"), "id"]
    value = col("value")
    window = Window.partitionBy(*group)
    expected_df = skewed.select(
        "*", F.sum(value).over(window.orderBy(*order_by)), F.sum(value).over(window)
    )
    assert_rows_equal(
        running_totals(skewed, group, order_by, {"so_far": value}, {"all": value}),
        expected_df,
    )


def test_running_totals_spread_hot_key_across_partitions(spark, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        numbered_df = running_totals(skewed, ["key"], ["id"], {"row_no": lit(1)})
        assert max_partition_size(numbered_df.filter("row_no > 0")) < 200


def test_with_previous_row_matches_lag_across_partitions(skewed):
    previous_id = lag("id").over(Window.partitionBy("key").orderBy("value", "id"))
    result_df = with_previous_row(skewed, ["key"], ["value", "id"], ["id"])
    assert_rows_equal(
        result_df.select("id", col("previous.id").alias("before")),
        skewed.select("id", previous_id),
    )


def test_medians_are_exact(skewed):
    groups = {}
    for key, value in rows(skewed.select("key", "value")):
        groups.setdefault(key, []).append(value)
    expected = [
        (key, values[(len(values) - 1) // 2], values[len(values) // 2])
        for key, values in groups.items()
    ]
    assert_rows_equal(exact_medians(skewed, ["key"], "value"), expected)


def test_top_k_returns_same_rows_without_window_group_limit(spark, skewed):
    pruned_rows = rows(top_k(skewed, ["key"], [desc("id")], 3))
    assert [row[1] for row in pruned_rows if row[0] == "hot"] == [1194, 1196, 1198]
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        assert_rows_equal(top_k(skewed, ["key"], [desc("id")], 3), pruned_rows)


def test_connected_components_handles_long_chains_and_hubs(spark):
    nodes = [f"n{i}" for i in range(900)]
    random.Random(3).shuffle(nodes)
    edges = [
        *zip(nodes[:599], nodes[1:600]),
        *((nodes[600], leaf) for leaf in nodes[600:800]),
    ]
    edges += [*zip(nodes[800:850], nodes[850:]), *edges[:5]]
    nodes_by_component = {}
    for node, component in rows(
        connected_components(create_small_dataframe(spark, edges, "a string, b string"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == find_connected_components(edges)


@pytest.mark.parametrize("block", [3, 512])
def test_single_edit_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, block
):
    monkeypatch.setattr(near_matches, "_BLOCK", block)
    rng = random.Random(5)
    texts = {"".join(rng.choices("AB:1", k=rng.randint(5, 8))) for _ in range(400)}
    long_text = "".join(rng.choices("ABC", k=1100))
    texts |= {
        long_text,
        long_text[:512] + long_text[513:],
        long_text[:-1] + "X",
        "X" + long_text,
        "YY" + long_text[2:],
    }
    expected_edges = [pair for pair in combinations(texts, 2) if within_one_edit(*pair)]

    df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    text_by_key = dict(rows(df.select(near_matches.short_key(col("text")), "text")))
    edges = [
        (text_by_key[a], text_by_key[b])
        for a, b in rows(near_matches.single_edit_edges(df))
    ]
    assert all(within_one_edit(*edge) for edge in edges)
    assert find_connected_components(edges) == find_connected_components(expected_edges)


@pytest.mark.parametrize("min_shared", [2, 5])
def test_overlapping_sets_are_exact_with_high_frequency_members(
    spark, monkeypatch, min_shared
):
    monkeypatch.setattr(overlap, "_SETS_PER_TASK", 4)
    rng = random.Random(7)
    sets = {
        set_id: {member for member in range(40) if rng.random() < 2 / (member + 1)}
        for set_id in range(40)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= min_shared
    ]
    memberships = [
        (set_id, member) for set_id, members in sets.items() for member in members
    ] * 2
    df = create_small_dataframe(spark, memberships, "set_id int, member int")
    assert_rows_equal(overlap.overlapping_sets(df, min_shared), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).select("id", concat(lit("D-"), "id").alias("key"))
    bloom_df = build_bloom_filter(keys_df.filter("id < 20000"), "key")
    positives_df = probe_bloom_filter(keys_df, "key", bloom_df, "maybe").filter("maybe")
    counts = dict(rows(positives_df.groupBy(col("id") < 20_000).count()))
    assert counts[True] == 20_000 and counts[False] < 200
    assert bloom_df.count() * 64 < 2 * 20_000


def test_stratified_sample_is_deterministic_and_samples_duplicates_independently(spark):
    row_id = col("id")
    stratum = when(row_id < 7, None).otherwise("large").alias("stratum")
    df = spark.range(6000).select(
        stratum, when(row_id % 3 == 0, -1).otherwise(row_id).alias("value")
    )
    sample = rows(stratified_sample(df, "stratum", 300))
    assert sample == rows(stratified_sample(df.repartition(3), "stratum", 300))
    assert sample != rows(stratified_sample(df, "stratum", 300, seed=1))
    assert [row[1:] for row in sample[:7]] == [
        (value, 7) for value in (-1, -1, -1, 1, 2, 4, 5)
    ]
    assert len(sample) == 307 and 70 < sample.count(("large", -1, 5993)) < 130
