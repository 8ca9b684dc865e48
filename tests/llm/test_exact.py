import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit, substring

from evenkeel.llm import jobs
from evenkeel.llm.dedup import exact
from evenkeel.llm.dedup.exact import drop_exact_duplicates, find_exact_duplicates
from evenkeel.llm.statements import EXACT_DEDUP_SQL
from tests.llm.support import run_sql, table, with_conflicting_columns
from tests.support import assert_rows_equal, rows

LONG_TEXT = "Long text. " * 200_000
EDGE_CASE_DOCS = [
    (1, "Ärger"),
    (2, "ÄRGER"),
    (3, "ärger"),
    (4, None),
    (5, ""),
    (None, "ärger"),
    (None, "nameless"),
    (6, "twice"),
    (6, "twice"),
    (6, "another"),
    (7, LONG_TEXT),
    (8, LONG_TEXT + "!"),
]


def test_job_matches_reference_sql(spark, medium_dir):
    result_df = jobs.exact_dedup(spark, medium_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
        "string",
    ]
    assert_rows_equal(result_df, run_sql(medium_dir, EXACT_DEDUP_SQL))


@pytest.mark.parametrize(("keep", "fan_in"), [("smallest", 2), ("largest", 4)])
def test_deep_tree_aggregation_keeps_correct_row_with_hot_key(
    spark, as_if_large, keep, fan_in
):
    rng = random.Random(0)
    docs = [
        (doc_id, rng.choice(["Hot", "hOT", f"text {rng.randrange(150)}"]))
        for doc_id in range(-50, 550)
    ]
    expected = []
    for doc_id, text in docs:
        group_ids = [
            other_id
            for other_id, other_text in docs
            if other_text.lower() == text.lower()
        ]
        keep_id = min(group_ids) if keep == "smallest" else max(group_ids)
        expected.append(
            (
                doc_id,
                keep_id,
                len(group_ids),
                doc_id == keep_id,
                sha256(text.lower().encode()).hexdigest(),
            )
        )
    assert_rows_equal(
        find_exact_duplicates(
            table(spark, docs).repartition(7), keep=keep, fan_in=fan_in
        ),
        expected,
    )


def test_handles_edge_case_documents(spark):
    result_df = find_exact_duplicates(
        with_conflicting_columns(table(spark, EDGE_CASE_DOCS))
    ).drop("text_sha256")
    groups = [
        (1, 2),
        (1, 2),
        (3, 2),
        (4, 2),
        (4, 2),
        (3, 2),
        (None, 1),
        (6, 2),
        (6, 2),
        (6, 1),
        (7, 1),
        (8, 1),
    ]
    assert_rows_equal(
        result_df,
        [
            (doc_id, keep_id, size, doc_id == keep_id)
            for (doc_id, _), (keep_id, size) in zip(EDGE_CASE_DOCS, groups)
        ],
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs = with_conflicting_columns(table(spark, EDGE_CASE_DOCS))
    deduplicated_df = drop_exact_duplicates(docs, keep="largest")
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [EDGE_CASE_DOCS[i] for i in (1, 2, 4, 6, 7, 9, 10, 11)],
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(find_exact_duplicates(table(spark, []))) == []


def test_digest_collision_does_not_merge_distinct_texts(spark, monkeypatch):
    original_identity = exact._identity
    monkeypatch.setattr(
        exact,
        "_identity",
        lambda text: original_identity(text).withField("digest", lit(bytes(32))),
    )
    result_df = find_exact_duplicates(
        table(spark, [(1, "one"), (2, "two"), (3, "ONE")])
    )
    assert_rows_equal(result_df.select("doc_id", "keep_id"), [(1, 1), (2, 2), (3, 1)])


def test_collision_of_all_hashes_raises_instead_of_dropping_document(
    spark, monkeypatch
):
    original_identity = exact._identity
    monkeypatch.setattr(
        exact, "_identity", lambda text: original_identity(substring(text, 1, 1))
    )
    with pytest.raises(RuntimeError, match="1 documents differ"):
        find_exact_duplicates(table(spark, [(1, "two"), (2, "TWO"), (3, "ten")]))
