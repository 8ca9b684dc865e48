"""Shared DataFrame helpers for corpus operators."""

from collections.abc import Callable
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    xxhash64,
)

from evenkeel.llm.common.arrays import slice_by_text_bytes
from evenkeel.operators.components import connected_components
from evenkeel.operators.joins import salted_join
from evenkeel.storage.scratch import materialize

# Bytes of text a task processes at a time, regardless of Spark's Arrow batch size.
SLICE_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(text_col: str) -> Column:
    """Cast ``text_col`` to string and replace nulls with the empty string."""
    return coalesce(col(text_col).cast("string"), lit(""))


def map_text_batches(
    batch_fn: Callable[[pa.Array], pa.Array],
    text_col: str,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``batch_fn`` in an Arrow UDF to batches of whole texts, which are always non-null, valid UTF-8."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch_fn(texts[row_slice])
                for row_slice in slice_by_text_bytes(texts, slice_bytes)
            ]
        )

    return arrow_udf(apply_in_slices, result_type)(
        make_valid_utf8(text_or_empty(text_col))
    )


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Call ``materialize`` on ``df`` and delete its shuffle files so disk usage does not accumulate across phases."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def document_key(id_col: str, text_col: str) -> Column:
    """Return a join key ``(id, text_hash)`` that distinguishes documents even when IDs are null or duplicated."""
    return struct(
        col(id_col).alias("id"), xxhash64(text_or_empty(text_col)).alias("text_hash")
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def filter_documents_by_key(
    docs: DataFrame, keys: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one full row of ``docs`` for each ``document_key`` in the single-column DataFrame ``keys``."""
    key_col = temp_column_name()
    rank_col = temp_column_name()
    keyed_df = docs.withColumns(
        {
            key_col: document_key(id_col, text_col),
            rank_col: xxhash64(struct("*").cast("string")),
        }
    )
    # Spark also applies the one-row-per-key limit before the shuffle, and the join reuses that shuffle.
    ranked_df = keyed_df.withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return (
        ranked_df.filter(col(rank_col) == 1)
        .join(keys.toDF(key_col), key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def with_component_min(nodes: DataFrame, edges: DataFrame, value_col: str) -> DataFrame:
    """Add ``smallest``, the minimum ``value_col`` in each ``node``'s connected component, given edges ``(a, b)``."""
    components = connected_components(edges)
    component_mins = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min(value_col).alias("smallest"))
    )
    node_mins = salted_join(components, component_mins, ["component"]).select(
        "node", "smallest"
    )
    return nodes.join(node_mins, "node", "left").withColumn(
        "smallest", coalesce("smallest", value_col)
    )
