"""SparkSession defaults and utilities that work with any session."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Recommended settings. They do not affect results.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE detect and split any remaining skewed partitions, even with thousands of partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Rows compress well and are expensive to process, so even a few megabytes benefit from multiple tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "1m",
    # A build runs many short queries, so planning and code generation overhead is significant.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def open_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the library's defaults, overridden by ``settings``."""
    config = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("evenkeel").config(map=config).getOrCreate()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, with exact size statistics for the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
