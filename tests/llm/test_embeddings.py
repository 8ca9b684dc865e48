import math
from itertools import combinations

import numpy as np
import pytest

from evenkeel.llm import jobs
from evenkeel.llm.dedup import quantised
from evenkeel.llm.dedup.embeddings import find_similar_vectors
from evenkeel.llm.dedup.quantised import cosine_upper_bounds, quantise
from evenkeel.llm.statements import EMBEDDING_DEDUP_SQL
from tests.llm.support import (
    run_sql,
    min_id_per_component,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, topic int"


def test_job_matches_reference_sql(spark, medium_dir):
    result_df = jobs.embedding_dedup(spark, medium_dir)
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 3 + ["boolean"]
    assert_rows_equal(result_df, run_sql(medium_dir, EMBEDDING_DEDUP_SQL))


@pytest.mark.parametrize("dimensions", [1, 3, 64, 1500])
def test_cosine_upper_bound_is_valid_and_tight(dimensions):
    vectors = np.random.default_rng(0).normal(size=(300, dimensions))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    margin = (
        cosine_upper_bounds(quantise(vectors * 1e200), quantise(vectors * 1e-200))
        - unit_vectors @ unit_vectors.T
    )
    assert 0 <= margin.min() and margin.max() < 0.03


def test_tiled_search_matches_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(quantised, "_STRIP_PAIRS", 100)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))[np.minimum(rng.integers(0, 18, 300), 11)]
    vectors = centres + rng.normal(size=centres.shape) * rng.choice(
        [0, 0.25, 0.35], (300, 1)
    )
    ids = rng.permutation(300).tolist()
    topics = rng.choice([0, 0, 0, 1], 300).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if topics[a] == topics[b] and unit_vectors[a] @ unit_vectors[b] >= 0.93
    ]
    degrees = np.bincount(np.ravel(edges), minlength=300).tolist()
    expected = [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(
            ids, degrees, min_id_per_component(ids, edges)
        )
    ]
    input_df = table(spark, zip(ids, vectors.tolist(), topics), VECTOR_SCHEMA)
    assert_rows_equal(
        find_similar_vectors(input_df, group_col="topic", tile_size=25), expected
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    cases = [
        ((100 + i, vector, 0), (0, 100 + i, True))
        for i, vector in enumerate(invalid_vectors * 2)
    ]
    cases += [
        # The cosine of the first two equals the threshold; the third misses it by less than int8 resolution.
        ((1, [1.0, 0.0], 0), (1, 1, True)),
        ((2, [4.0, 3.0], 0), (1, 1, False)),
        ((3, [4.0, -3.000001], 0), (0, 3, True)),
        ((4, [1.0, 0.0, 0.0], 0), (0, 4, True)),
        ((5, [1.0, 0.0], None), (0, 5, True)),
        ((6, [1.0, 0.0], None), (0, 6, True)),
        ((7, [1e300, 1e300], 1), (2, 7, True)),
        ((7, [1e300, 1e300], 1), (2, 7, True)),
        ((None, [1e-300, 1e-300], 1), (2, 7, False)),
    ]
    input_df = with_conflicting_columns(
        table(spark, [row for row, _ in cases], VECTOR_SCHEMA)
    )
    assert_rows_equal(
        find_similar_vectors(input_df, 0.8, group_col="topic"),
        [(row[0], *expected) for row, expected in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(find_similar_vectors(table(spark, [], VECTOR_SCHEMA))) == []
