import random
from itertools import combinations

import pytest

from evenkeel.operators import overlap
from evenkeel.session import create_small_dataframe
from tests.support import assert_rows_equal


def make_membership_df(spark, sets):
    return create_small_dataframe(
        spark,
        [(set_id, member) for set_id in sets for member in sets[set_id]],
        "set_id int, member int",
    )


def compute_expected_overlaps(sets, min_shared):
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(sets, 2)
    )
    return [pair for pair in pairs if pair[2] >= min_shared]


def test_prunes_pairs_that_cannot_reach_min_overlap(spark, shuffled):
    rng = random.Random(3)
    sets = {set_id: {-1, *rng.sample(range(300), 12)} for set_id in range(120)}
    overlaps_df, shuffle_counts = shuffled(
        lambda: overlap.overlapping_sets(make_membership_df(spark, sets), 5)
    )
    assert_rows_equal(overlaps_df, compute_expected_overlaps(sets, 5))
    assert 0 < shuffle_counts["size_a"] < 200


@pytest.mark.parametrize(("ordinary_reach", "min_shared"), [(1, 3), (6, 2), (12, 5)])
def test_overlaps_are_exact_regardless_of_frequent_member_threshold(
    spark, monkeypatch, ordinary_reach, min_shared
):
    monkeypatch.setattr(overlap, "_SETS_PER_TASK", 4)
    monkeypatch.setattr(overlap, "_ORDINARY_REACH", ordinary_reach)
    rng = random.Random(7)
    sets = {
        set_id: {member for member in range(40) if rng.random() < 2 / (member + 1)}
        for set_id in range(40)
    }
    assert_rows_equal(
        overlap.overlapping_sets(make_membership_df(spark, sets), min_shared),
        compute_expected_overlaps(sets, min_shared),
    )
