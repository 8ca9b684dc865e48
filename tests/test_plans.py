"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from evenkeel.catalog import discover_jobs
from evenkeel.history.movements import build_change_history
from evenkeel.session import create_small_dataframe
from evenkeel.sources.tables import read_history
from tests.support import settings

JOBS = discover_jobs()


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with settings(
            spark,
            {
                "spark.sql.maxMetadataStringLength": "1000",
                "spark.sql.debug.maxToStringFields": "200",
            },
        ):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_monthly_report_scans_each_table_and_parses_each_amount_once(
    spark, small_dir, plan_of
):
    plan = plan_of(JOBS["monthly_report"](spark, small_dir))
    assert sorted(
        re.sub(":string", "", columns)
        for columns in re.findall("ReadSchema: struct<(.*)>", plan)
    ) == [
        "debt_id,person_id,creditor_type,balance,installment",
        "person_id,ref_month,department,net_income,basic_expense",
    ]
    assert plan.count("regexp_extract(") == 4


@pytest.mark.parametrize(
    "job", ["stage_debts", "debt_proposal", "current_forms", "coverage_gaps"]
)
def test_jobs_with_hot_keys_avoid_windows_and_forced_broadcasts(
    spark, as_if_large, small_dir, plan_of, job
):
    assert not re.search(
        "Window|Broadcast|Cartesian|SinglePartition|Python",
        plan_of(JOBS[job](spark, small_dir)),
    )


@pytest.mark.parametrize("job", ["priority_cases", "audit_sample"])
def test_top_k_limit_is_applied_before_shuffle(spark, small_dir, plan_of, job):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(JOBS[job](spark, small_dir))
    )


@pytest.mark.parametrize(
    "job", ["read_snapshot", "balance_roll_forward", "summary_by_version"]
)
def test_snapshot_filter_is_pushed_down(spark, small_dir, plan_of, job):
    scans = re.findall("PushedFilters: .*", plan_of(JOBS[job](spark, small_dir)))
    assert scans and all("In(commit_id" in scan for scan in scans)


def test_change_history_reads_only_complete_snapshots(spark, small_dir, plan_of):
    assert "In(commit_id" in plan_of(
        build_change_history(read_history(spark, small_dir, "debts"))
    )


@pytest.mark.parametrize("job", ["stage_forms", "stage_debts", "admit_forms"])
def test_batch_filter_is_pushed_down(spark, small_dir, plan_of, job):
    assert "EqualTo(batch,lote_01)" in plan_of(
        JOBS[job](spark, small_dir).filter("batch = 'lote_01'")
    )


def test_each_file_is_parsed_once(spark, small_dir, plan_of):
    assert (
        plan_of(JOBS["scan_csv_raw"](spark, small_dir)).count("regexp_extract_all(body")
        == 1
    )
    plan = plan_of(JOBS["scan_json_raw"](spark, small_dir))
    # The second from_json is a fallback that runs only on files the first fails to parse.
    assert plan.count("coalesce(from_json(") == 1 and plan.count("from_json(") == 2


def test_small_key_lookup_does_not_shuffle_table(spark, store, plan_of):
    store.overwrite("numbers", spark.range(100_000))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        result_df = store.read(
            "numbers", keys=create_small_dataframe(spark, [(7,)], "id bigint")
        )
        assert "hashpartitioning" not in plan_of(result_df)
