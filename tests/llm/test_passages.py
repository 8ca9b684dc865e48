import random
from hashlib import sha256

import pytest

from evenkeel.llm import jobs
from evenkeel.llm.dedup import passages
from evenkeel.llm.dedup.passages import remove_repeated_passages
from tests.llm.support import (
    apply_random_edits,
    generate_text,
    run_sql,
    table,
    with_conflicting_columns,
    remove_repeated_substrings,
)
from tests.support import assert_rows_equal, rows, settings


def test_job_matches_brute_force(spark, small_dir):
    docs = rows(run_sql(small_dir, "SELECT doc_id, text FROM documents"))
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_ranges),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, removed_ranges, retained_bytes in remove_repeated_substrings(
            docs, 100
        )
    ]
    result_df = jobs.passage_dedup(spark, small_dir)
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 4 + ["string"]
    assert_rows_equal(result_df, expected)


def test_removes_repeated_passages_after_first_occurrence(spark):
    docs = [
        (1, "abcdef"),
        (2, "xbcdey"),
        (3, "bcd"),
        (4, "aaaaaa"),
        (5, "efxb"),
        (6, "abcdcdey"),
    ]
    result_df = remove_repeated_passages(table(spark, docs), 4).selectExpr(
        "doc_id", "string(kept)", "size(removed)"
    )
    assert_rows_equal(
        result_df,
        [
            (1, "abcdef", 0),
            (2, "xy", 1),
            (3, "bcd", 0),
            (4, "a", 1),
            (5, "efxb", 0),
            (6, "", 1),
        ],
    )


@pytest.mark.parametrize(("length", "crowded"), [(1, 5), (9, 1000), (30, 4), (100, 20)])
def test_result_is_independent_of_partitioning_and_batching(
    spark, as_if_large, monkeypatch, length, crowded
):
    for name, limit in {
        "_BLOCK_WINDOWS": 500,
        "_CROWDED_IN_SLICE": 6,
        "_SORTED_BYTES": 3000,
    }.items():
        monkeypatch.setattr(passages, name, limit)
    rng = random.Random(length)
    hot_passage = generate_text(rng, 30)
    texts = [generate_text(rng, 60), "é" * 51, "ab" * 400, "abcde" * 21]
    while len(texts) < 120:
        texts.append(
            rng.choice(
                [
                    generate_text(rng, 5) + hot_passage + generate_text(rng, 5),
                    apply_random_edits(rng, rng.choice(texts) + " x", 1),
                ]
            )
        )
    docs = list(zip(rng.sample(range(-100, 100), len(texts)), texts))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        result_df = remove_repeated_passages(
            table(spark, docs), length, crowded=crowded
        )
        assert_rows_equal(result_df, remove_repeated_substrings(docs, length))


def test_handles_edge_case_documents(spark):
    long_text = generate_text(random.Random(0), 100_000)
    docs = [
        (1, None),
        (2, ""),
        (None, long_text[:100]),
        (3, long_text),
        (4, long_text[-99:]),
        (5, long_text[-100:]),
        (6, "z" * 200_000),
    ]
    assert_rows_equal(
        remove_repeated_passages(with_conflicting_columns(table(spark, docs))),
        remove_repeated_substrings(docs, 100),
    )


def test_duplicate_rows_count_as_one_document_and_shared_id_keeps_one_occurrence(spark):
    docs = table(spark, [(1, "abcd"), (1, "abcd"), (2, "wxyz1"), (2, "wxyz2")])
    result_df = remove_repeated_passages(docs, 4).selectExpr(
        "doc_id", "octet_length(kept)"
    )
    assert_rows_equal(result_df, [(1, 4), (1, 4), (2, 1), (2, 5)])


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_passages(table(spark, []))) == []
