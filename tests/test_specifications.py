"""Check that every job with a SQL specification returns the same rows as that specification."""

import pytest

from evenkeel.catalog import discover_jobs
from evenkeel.plans import steps
from evenkeel.plans.layers import LAYERS
from evenkeel.specs import spec_names
from tests.support import (
    CAPTURED_AT,
    add_parquet_file,
    assert_rows_equal,
    read_delivered_files,
    parse_files,
    run_sql_spec,
)

JOBS = discover_jobs()
SPEC_BY_JOB = {name: name for name in JOBS if name in spec_names()}
SPEC_BY_JOB["stream_settlement_summary"] = "settlement_summary"

# Single-step jobs only expose parts of the layers, which are already tested on the edge-case data.
STEPS = [name for name in SPEC_BY_JOB if JOBS[name].__module__ == steps.__name__]


@pytest.mark.parametrize("job", [*LAYERS, "monthly_report", *STEPS])
def test_job_matches_spec_on_sample_data(spark, small_dir, job):
    assert_rows_equal(JOBS[job](spark, small_dir), run_sql_spec(small_dir, job))


@pytest.mark.parametrize("job", [name for name in SPEC_BY_JOB if name not in STEPS])
def test_job_matches_spec_on_edge_cases_with_salting(
    spark, as_if_large, awkward_dir, job
):
    expected = run_sql_spec(awkward_dir, SPEC_BY_JOB[job])
    assert expected.num_rows > 0
    assert_rows_equal(JOBS[job](spark, awkward_dir), expected)


def test_end_to_end_run_matches_report_spec_on_parsed_files(spark, small_dir, tmp_path):
    for dataset in ("forms", "debts"):
        parsed_rows = parse_files(read_delivered_files(small_dir, dataset), dataset)
        add_parquet_file(
            tmp_path, f"raw_{dataset}", [(*row, CAPTURED_AT) for row in parsed_rows]
        )
    assert_rows_equal(
        JOBS["run_end_to_end"](spark, small_dir),
        run_sql_spec(tmp_path, "monthly_report"),
    )
