"""Tests for the query plan and task properties that affect operator scalability and fault tolerance."""

import re
import subprocess
import sys
from functools import partial
from threading import Event, Thread

import pytest
from pyspark import cloudpickle
from pyspark.sql.readwriter import DataFrameWriter

from evenkeel.llm import jobs
from evenkeel.llm.__main__ import main
from evenkeel.llm.dedup import passages
from evenkeel.llm.warc.source import WarcDataSource
from tests.support import assert_rows_equal, rows


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        jobs.sentence_pieces,
        jobs.token_counts,
        jobs.quality_scores,
        jobs.toxicity_grades,
        jobs.source_mixing,
    ],
)
def test_job_runs_in_one_python_pass_without_shuffle(spark, small_dir, job):
    plan = get_executed_plan(job(spark, small_dir))
    assert (
        "Exchange" not in plan and len(re.findall("EvalPython|MapInArrow", plan)) == 1
    )


def test_exact_dedup_avoids_python_udfs_and_merges_digests_without_text(
    spark, small_dir, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    plans.append(get_executed_plan(jobs.exact_dedup(spark, small_dir)))
    assert not any(re.search("Python|Pandas|Arrow|ExistingRDD", plan) for plan in plans)
    [merge_plan] = [plan for plan in plans if "collect_list" in plan]
    assert "documents.parquet" not in merge_plan and "SinglePartition" not in merge_plan


def test_tasks_unpickle_without_package_installed(tmp_path):
    pickled_tasks = cloudpickle.dumps(
        [WarcDataSource, partial(passages._find_repeats, 100)]
    )
    load_script = "import pickle, sys; sys.modules['evenkeel'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script],
        input=pickled_tasks,
        cwd=tmp_path,
        check=True,
    )


@pytest.mark.parametrize(
    "job", [jobs.exact_dedup, jobs.jaccard_join, jobs.passage_dedup]
)
def test_lost_shuffle_output_is_recomputed_with_same_result(
    spark, as_if_large, medium_dir, job
):
    expected = rows(job(spark, medium_dir))
    done = Event()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def drop_shuffle_output():
        for _ in range(3):
            done.wait(0.5)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        assert_rows_equal(job(spark, medium_dir), expected)
    finally:
        done.set()
        fault_injector.join()


def test_job_runs_from_cli(spark, small_dir, tmp_path):
    main(["token_counts", "--data", small_dir, "--output", f"{tmp_path}/counts"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/counts"), jobs.token_counts(spark, small_dir)
    )
