"""Connected components by iterative graph contraction.

Each task contracts the nodes connected by its own partition of the edges. This leaves a much smaller graph
of local roots, which is contracted in turn until no edges remain. Roots are chosen in a new pseudo-random
order on each iteration, so even a long chain converges in a logarithmic number of iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, inline, lit, struct, xxhash64

from evenkeel.operators.joins import salted_join
from evenkeel.storage.scratch import materialize

# Arrow batches a task processes per chunk: two million edges at Spark's default batch size.
_BATCHES_IN_MEMORY = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with the representative node of its ``component``."""
    levels = []
    while not levels or not edges.isEmpty():
        roots = _local_roots(edges, seed=len(levels)).repartition("node").distinct()
        # Window partitions stay small: a node has at most one root per task that processed it.
        roots = materialize(
            roots.withColumn(
                "component", F.min("root").over(Window.partitionBy("node"))
            )
        )
        levels.append(roots.filter("root = component").select("node", "component"))
        edges = (
            roots.filter("root != component")
            .selectExpr("root as a", "component as b")
            .distinct()
        )

    labels = levels.pop()
    for level in reversed(levels):
        parent_labels = labels.selectExpr(
            "node as component", "component as merged_into"
        )
        labels = salted_join(level, parent_labels, ["component"], "left")
        labels = labels.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return materialize(labels) if levels else labels


def _local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's local ``root`` for every chunk of edges it appears in."""
    batches_in_memory = _BATCHES_IN_MEMORY

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered := list(islice(batches, batches_in_memory)):
            chunk = pa.Table.from_batches(buffered)
            endpoints = pa.concat_arrays(
                chunk["a"].chunks + chunk["b"].chunks
            ).dictionary_encode()
            codes = endpoints.indices.to_numpy()
            priority = np.empty(len(endpoints.dictionary), np.int64)
            priority[codes] = np.concatenate(
                [chunk["a_priority"].to_numpy(), chunk["b_priority"].to_numpy()]
            )
            priority_order = np.argsort(priority)
            a, b = np.split(np.argsort(priority_order)[codes], 2)

            root = np.arange(len(priority_order))
            while (unmerged := a != b).any():
                a, b = a[unmerged], b[unmerged]
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while (root != root[root]).any():
                    root = root[root]
                a, b = root[a], root[b]
            nodes = endpoints.dictionary.take(priority_order)
            yield pa.record_batch([nodes, nodes.take(root)], ["node", "root"])

    symmetric_edges = edges.select(
        inline(array(struct("a", "b"), expr("struct(b as a, a as b)")))
    )
    # Range partitioning keeps a typical node's edges in one task and spreads a high-degree node's over many.
    # The full sort makes retries deterministic: a rerun task sees the same batches and returns the same roots.
    partitioned = symmetric_edges.repartitionByRange("a", "b").sortWithinPartitions(
        "a", "b"
    )
    prioritized = partitioned.withColumns(
        {f"{side}_priority": xxhash64(side, lit(seed)) for side in "ab"}
    )
    node_type = dict(edges.dtypes)["a"]
    return prioritized.mapInArrow(find_roots, f"node {node_type}, root {node_type}")
