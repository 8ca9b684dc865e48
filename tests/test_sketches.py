"""Compare approximate results with exact results, within each job's error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from evenkeel.schema import SUMMARY_KEY
from evenkeel.sketches import jobs
from evenkeel.sketches.estimates import PERCENTILES, ROLL_UPS
from tests.support import read_delivered_files, parse_files, records, rows, run_sql_spec


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_people_is_within_tolerance(spark, data_dir):
    people_by_group = defaultdict(set)
    for row in records(run_sql_spec(data_dir, "debt_proposal")):
        for roll_up in ROLL_UPS:
            people_by_group[
                tuple(row[name] if name in roll_up else None for name in SUMMARY_KEY)
            ].add(row["person_id"])
    estimates = {
        row[:-1]: row[-1] for row in rows(jobs.approx_distinct_people(spark, data_dir))
    }
    assert estimates == pytest.approx(
        {group: len(ids) for group, ids in people_by_group.items()}, rel=0.04, abs=1
    )


def test_approx_burden_quantiles_are_within_rank_error(spark, data_dir):
    values_by_group = defaultdict(list)
    for row in records(run_sql_spec(data_dir, "person_month")):
        for measure in ("burden_pct", "capacity", "total_debt"):
            values_by_group[row["ref_month"], row["department"], measure].append(
                float(row[measure])
            )
    estimates = rows(jobs.approx_burden_quantiles(spark, data_dir))
    assert len(estimates) == len(values_by_group) * len(PERCENTILES)
    for *group, pct, row_count, estimate in estimates:
        values = sorted(values_by_group[tuple(group)])
        tolerance = 0.005 * row_count + 1
        min_rank = bisect_left(values, estimate * (1 - 1e-12)) + 1
        max_rank = bisect_right(values, estimate * (1 + 1e-12))
        assert row_count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= pct * row_count / 100 <= max_rank + tolerance


def test_approx_heavy_keys_finds_heavy_hitters_within_tolerance(
    spark, as_if_large, data_dir
):
    debts = records(run_sql_spec(data_dir, "clean_debts"))
    exact_counts = Counter(
        (name, row[name])
        for row in debts
        for name in ("debt_id", "person_id", "creditor")
        if row[name]
    )
    estimates = {
        row[:2]: row[2] for row in rows(jobs.approx_heavy_keys(spark, data_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(debts)
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[key]) <= 0.005 * len(debts) <= exact_counts[key]
        )


def test_screen_known_ids_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    known_ids = {
        row["debt_id"] for row in records(run_sql_spec(data_dir, "clean_debts"))
    }
    input_counts = Counter(
        (row[0] or "").strip(" ")
        for row in parse_files(read_delivered_files(data_dir, "debts"), "debts")
    )
    del input_counts[""]
    screened_rows = rows(jobs.screen_known_ids(spark, data_dir))
    flagged_ids = {debt_id for debt_id, _, maybe_known in screened_rows if maybe_known}
    assert {debt_id: count for debt_id, count, _ in screened_rows} == input_counts
    assert input_counts.keys() & known_ids <= flagged_ids
    assert (
        len(flagged_ids - known_ids) <= 0.02 * len(input_counts.keys() - known_ids) + 3
    )


def test_audit_sample_is_representative_of_each_stratum(spark, data_dir):
    columns = ("debt_id", "person_id", "balance", "source_file")
    strata = defaultdict(list)
    for row in records(run_sql_spec(data_dir, "judged_debts")):
        strata[row["reason"] or "admitted"].append(tuple(row[name] for name in columns))
    sample = rows(jobs.audit_sample(spark, data_dir))
    for stratum, population in strata.items():
        sampled, sample_size = [row for row in sample if row[0] == stratum], min(
            len(population), 100
        )
        assert [row[1:3] for row in sampled] == [
            (len(population), len(population) / sample_size)
        ] * sample_size
        assert Counter(row[3:] for row in sampled) <= Counter(population)
        for cutoff in {record[-1] for record in population}:
            share, sample_share = (
                sum(row[-1] > cutoff for row in group) / len(group)
                for group in (population, sampled)
            )
            assert abs(share - sample_share) <= 0.25
