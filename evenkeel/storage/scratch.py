"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from evenkeel.session import run_concurrently
from evenkeel.storage.folder import ClaimedFolder, Folder

# Files are about a third smaller with zstd than with Spark's default codec.
PARQUET_OPTIONS = {"compression": "zstd"}

_scope: ContextVar[list[ClaimedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint directory. It must be configured, except in local mode, which defaults to a temp dir."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="evenkeel-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so that it is computed only once.

    This truncates the lineage, survives executor loss, and gives downstream steps column pruning and accurate size
    statistics. The table is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    spark = rows.sparkSession
    folder = get_checkpoint_folder(spark).claim(f"scratch-{uuid4().hex}")
    try:
        rows.write.options(**PARQUET_OPTIONS).parquet(folder.path)
    finally:
        if (scope := _scope.get()) is None:
            folder.discard_on_exit()
        else:
            scope.append(folder)
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created within the block on exit. Required for long-running streams."""
    created_folders: list[ClaimedFolder] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.discard()
