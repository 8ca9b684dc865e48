import random
from fractions import Fraction

import numpy as np
import pytest

from evenkeel.llm import jobs
from evenkeel.llm.dedup import jaccard
from evenkeel.llm.dedup.jaccard import drop_near_duplicates, find_near_duplicates
from evenkeel.llm.dedup.prefixes import choose_required_matches, build_prefixed_sets
from evenkeel.llm.statements import JACCARD_JOIN_SQL
from tests.llm.support import (
    apply_random_edits,
    jaccard_components,
    generate_text,
    run_sql,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, records, rows


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


LONG_TEXT = generate_text(random.Random(0), 150_000)
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "Two words"),
    (5, "two\tWORDS "),
    (None, "two words"),
    (6, "two"),
    (6, "two"),
    (6, "É"),
    (7, "é"),
    # Sets of 8, 10 and 13 shingles: Jaccard similarity is exactly 0.8 for the first two, just under for the last two.
    (8, make_numbered_words(0, 12)),
    (9, make_numbered_words(0, 14)),
    (10, make_numbered_words(0, 17)),
    (11, LONG_TEXT),
    (12, "A new start. " + LONG_TEXT),
]


def generate_near_duplicates(rng):
    """Generate chains of edited documents with similarities on both sides of any threshold; some share boilerplate."""
    texts = [
        generate_text(rng, rng.randint(20, 90))
        + " all rights are reserved by us" * (i % 2)
        for i in range(8)
    ]
    while len(texts) < 300:
        texts.append(
            apply_random_edits(
                rng, rng.choice([texts[0], rng.choice(texts)]), rng.randint(0, 3)
            )
        )
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_job_matches_reference_sql(spark, medium_dir):
    result_df = jobs.jaccard_join(spark, medium_dir)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert_rows_equal(result_df, run_sql(medium_dir, JACCARD_JOIN_SQL))


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (2, 0.9)])
def test_near_duplicate_components_match_brute_force(
    spark, as_if_large, monkeypatch, width, threshold
):
    monkeypatch.setattr(jaccard, "_TEXTS_PER_SALT", 20)
    docs = generate_near_duplicates(random.Random(width))
    assert_rows_equal(
        find_near_duplicates(table(spark, docs), width, threshold),
        jaccard_components(docs, width, threshold),
    )


def test_finds_edges_missed_by_pivots(spark):
    rng = random.Random(3)
    docs = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(1, 9))))
        for doc_id in range(300)
    ]
    assert_rows_equal(
        find_near_duplicates(table(spark, docs), 1, 0.7),
        jaccard_components(docs, 1, 0.7),
    )


def test_handles_edge_case_documents(spark):
    expected = jaccard_components(EDGE_CASE_DOCS, 5, 0.8)
    assert [component for _, _, component in expected] == [
        1,
        2,
        3,
        4,
        4,
        4,
        6,
        6,
        6,
        7,
        8,
        8,
        10,
        11,
        11,
    ]
    assert_rows_equal(
        find_near_duplicates(with_conflicting_columns(table(spark, EDGE_CASE_DOCS))),
        expected,
    )


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    docs = with_conflicting_columns(table(spark, EDGE_CASE_DOCS))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [EDGE_CASE_DOCS[i] for i in (0, 1, 2, 3, 6, 8, 9, 10, 12, 13)],
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicates(table(spark, []))) == []


def test_prefix_is_extended_only_while_savings_exceed_cost():
    lookups = np.array(
        [[40, 41, 42, 43], [40, 41, 90_000, 99_000], [1, 2, 3, 4], [40, 41, 42, 43]]
    )
    assert choose_required_matches(
        lookups, np.full(4, 500), np.array([9, 9, 9, 3])
    ).tolist() == [4, 2, 1, 3]


def test_prefix_grows_with_required_matches_and_excludes_frequent_shingles(spark):
    texts = [
        make_numbered_words(0, 100),
        make_numbered_words(0, 99),
        *(
            f"{make_numbered_words(0, 30)} {make_numbered_words(n, n + 50)}"
            for n in (200, 300)
        ),
    ]
    sets_df = build_prefixed_sets(
        table(spark, enumerate(texts)).select("text"), 1, 1, Fraction(4, 5)
    )
    by_size = {row["size"]: row for row in records(sets_df)}
    assert by_size[100]["matches"] > 1
    assert by_size[100]["frequencies"] == [2] * (
        100 - 80 + by_size[100]["matches"] - by_size[100]["unshared"]
    )
    assert by_size[80]["shared"] == []
