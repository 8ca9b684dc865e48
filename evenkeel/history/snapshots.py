"""Listing, comparing and auditing the versions of the raw datasets."""

import logging
from dataclasses import replace
from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from evenkeel.functions.text import count_empty_fields, count_null_fields
from evenkeel.operators.comparing import multiset_difference
from evenkeel.operators.joins import equi_join
from evenkeel.policy import MARKER_DEBT_ID
from evenkeel.schema import DEBTS, SOURCE_FIELDS
from evenkeel.session import create_small_dataframe
from evenkeel.storage.versions import OVERWRITE, Commit, History, UnknownVersionError

log = logging.getLogger(__name__)


def get_snapshot_or_empty(history: History, version: int | None = None) -> DataFrame:
    """Return the snapshot at ``version`` (default: latest). An unknown version logs a warning and returns no rows."""
    try:
        return history.snapshot(version)
    except UnknownVersionError as exc:
        log.warning("%s", exc)
        return history.rows_of([])


def list_commits(history: History) -> DataFrame:
    """Return one row per commit, with its base version and ``is_current`` flag."""
    latest_version = history.latest
    rows = [
        (
            c.commit_id,
            c.version_no,
            c.write_mode,
            c.committed_at,
            history.base_of(c.version_no),
        )
        for c in history.commits
    ]
    schema = "commit_id bigint, version_no bigint, write_mode string, committed_at timestamp, base_version bigint"
    return create_small_dataframe(history.rows.sparkSession, rows, schema).withColumn(
        "is_current", col("version_no") == lit(latest_version)
    )


def list_versions(history: History) -> DataFrame:
    """List every version with its write mode, number of rows written and snapshot row count."""
    commit_counts = list_commits(history).join(
        history.rows.groupBy("commit_id").count(), "commit_id", "left"
    )
    rows_written = coalesce("count", lit(0))
    cumulative_window = Window.partitionBy("base_version").orderBy("version_no")
    return commit_counts.select(
        "version_no",
        "write_mode",
        "committed_at",
        "base_version",
        rows_written.alias("rows_written"),
        F.sum(rows_written).over(cumulative_window).alias("snapshot_rows"),
        "is_current",
    )


def list_files(history: History) -> DataFrame:
    """List the source files in every snapshot with their row, null and empty-string counts."""
    fields = SOURCE_FIELDS[history.dataset]
    file_stats = history.rows.groupBy("commit_id", "source_file", "batch").agg(
        count("*").alias("row_count"),
        F.sum(count_null_fields(fields)).alias("null_values"),
        F.sum(count_empty_fields(fields)).alias("empty_values"),
    )
    files = replace(history, rows=file_stats).snapshots(
        "version_no", {v: v for v in history.versions}
    )
    return files.join(list_commits(history), "version_no").select(
        "version_no",
        "source_file",
        "write_mode",
        "batch",
        "row_count",
        "null_values",
        "empty_values",
    )


def compare_latest_snapshots(debts: History, marker: str = MARKER_DEBT_ID) -> DataFrame:
    """Count all rows, and those whose raw ID is ``marker``, in the previous and current snapshots.

    Logs a warning and returns an empty DataFrame if there are fewer than two versions.
    """
    for commit in debts.commits:
        log.info(
            "%s version %d: %s", debts.dataset, commit.version_no, commit.write_mode
        )
    versions = debts.versions[-2:]
    if len(versions) < 2:
        log.warning(
            "%s has fewer than two versions, so there is nothing to compare",
            debts.dataset,
        )
        versions = []
    roles = zip(("previous", "current"), versions)
    roles_df = create_small_dataframe(
        debts.rows.sparkSession, roles, "snapshot_role string, version_no bigint"
    )
    counts = (
        debts.snapshots("version_no", {v: v for v in versions})
        .groupBy("version_no")
        .agg(
            count("*").alias("row_count"),
            count_if(col("debt_id") == marker).alias("marker_rows"),
        )
    )
    return equi_join(roles_df, counts, ["version_no"], "left").fillna(0)


def reconcile_captures(history: History) -> DataFrame:
    """Return the raw records that differ between the last two captures, ignoring lineage columns."""
    previous = current = history.rows_of([])
    if history.commits:
        current = history.snapshot()
        base_version = history.base_of(history.latest)
        if older_versions := [
            version for version in history.versions if version < base_version
        ]:
            previous = history.snapshot(older_versions[-1])
    return multiset_difference(previous, current, SOURCE_FIELDS[history.dataset])


def find_interrupted_captures(history: History) -> DataFrame:
    """Find incomplete captures: uncommitted writes, and debt overwrites that were not followed by an append."""

    def is_missing_append(commit: Commit, next_commit: Commit | None) -> bool:
        is_capture_start = history.dataset == DEBTS and commit.write_mode == OVERWRITE
        return is_capture_start and (
            next_commit is None or next_commit.write_mode == OVERWRITE
        )

    commit_pairs = zip_longest(history.commits, history.commits[1:])
    commits = create_small_dataframe(
        history.rows.sparkSession,
        [
            (c.commit_id, c.version_no, is_missing_append(c, next_commit))
            for c, next_commit in commit_pairs
        ],
        "commit_id bigint, version_no bigint, lacks_append boolean",
    )
    write_stats = history.rows.groupBy("commit_id").agg(
        count("*").alias("row_count"),
        count_distinct("source_file").alias("source_files"),
    )
    problem = when(col("version_no").isNull(), "uncommitted_write").when(
        col("lacks_append"), "missing_append"
    )
    return (
        write_stats.join(commits, "commit_id", "full")
        .select(
            "commit_id",
            problem.alias("problem"),
            "version_no",
            "row_count",
            "source_files",
        )
        .filter(col("problem").isNotNull())
        .fillna(0, ["row_count", "source_files"])
    )
