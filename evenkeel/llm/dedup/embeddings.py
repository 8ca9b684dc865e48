"""Near-duplicate vector detection using tiled int8 matrix multiplication.

Identical vectors are deduplicated into one node. Each group's nodes are hash-partitioned into tiles of bounded size,
regardless of group size, and each tile pair is one unit of work. Only int8 codes are shuffled to every tile pair.
Full-precision vectors are joined in only where the error bounds (see ``quantised``) allow a match, and only those
candidates are recomputed. Each tile pair emits per-node link counts and a spanning forest instead of all its edges.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    exists,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from evenkeel.llm.common.arrays import flatten_lists
from evenkeel.llm.common.frames import materialize_and_clean_shuffle, with_component_min
from evenkeel.llm.dedup.quantised import (
    QuantisedVectors,
    iter_candidate_pairs,
    quantise,
    rescale_vectors,
)
from evenkeel.operators.joins import salted_join

_MAX_VERIFY_VALUES = 1 << 18
_SMALL_TILE_SIZE = 256
_TILE_PAIRS_PER_TASK = 64

_TILE_SCHEMA = "space binary, tile long, tiles long, packed struct<nodes binary, codes binary, scales binary, errors binary>"
_CANDIDATE_SCHEMA = "left_tile long, right_tile long, is_left boolean, node long"


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    *,
    group_col: str | None = None,
    tile_size: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors if and only if their double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row: its ID, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the smallest ID in its connected component) and ``kept`` (whether its ID equals ``component_id``). Vectors that
    are null, empty or zero, or contain a null or non-finite value, are never linked, and vectors of different lengths
    are not compared. Duplicate rows count as separate vectors and link to each other. ``component_id`` is null only
    if every ID in the component is null. Other columns are ignored, and empty input gives an empty result.

    Args:
        group_col: if set, only rows with the same non-null value in this column are compared.
        tile_size: upper bound on the average number of distinct vectors per tile. Does not affect the result.
    """
    if not -1 <= threshold <= 1 or tile_size < 1:
        raise ValueError(
            "threshold must lie between -1 and 1, and tile_size be at least 1"
        )
    rows = _with_vector_keys(embeddings, group_col, id_col, vector_col)
    by_vector = rows.filter("key is not null").groupBy("key", "space", "vector")
    nodes = by_vector.agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
    nodes = materialize_and_clean_shuffle(
        nodes.withColumn("node", monotonically_increasing_id())
    )

    candidates = materialize_and_clean_shuffle(
        _build_tile_pairs(nodes, tile_size).mapInArrow(
            partial(_find_candidates, threshold), _CANDIDATE_SCHEMA
        )
    )
    candidate_vectors = salted_join(
        candidates, nodes.select("node", "vector", "copies"), ["node"]
    )
    verified = candidate_vectors.groupBy("left_tile", "right_tile").applyInArrow(
        lambda tile_pair: _verify_candidates(threshold, tile_pair),
        "node long, root long, links long",
    )
    verified = materialize_and_clean_shuffle(
        verified.groupBy("node", "root").agg(F.sum("links").alias("links"))
    )

    edges = verified.filter("node != root").selectExpr("node as a", "root as b")
    labelled = with_component_min(
        nodes.select("key", "node", "copies", "first_id"), edges, "first_id"
    )
    labelled = labelled.join(
        verified.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    component_id = coalesce("smallest", "id")
    return salted_join(rows.select("id", "key"), labelled, ["key"], "left").select(
        col("id").alias(id_col),
        (coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )


def _with_vector_keys(
    embeddings: DataFrame, group_col: str | None, id_col: str, vector_col: str
) -> DataFrame:
    """Add a blocking key (``space``) to each row, and a 128-bit deduplication ``key`` if the row is valid."""
    group = col(group_col) if group_col else lit(0)
    rows = embeddings.select(
        col(id_col).alias("id"),
        group.alias("label"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, so the largest magnitude is enough to detect zero, infinite and NaN vectors.
    magnitude = greatest(array_max("vector"), -array_min("vector"))
    is_valid = (
        isnotnull("label")
        & (magnitude > 0)
        & (magnitude < float("inf"))
        & ~exists("vector", isnull)
    )
    space = unhex(sha2(to_json(struct("label", size("vector"))), 256))
    key = struct(
        *(
            xxhash64(lit(half), "label", "vector").alias(half)
            for half in ("upper", "lower")
        )
    )
    return rows.select(
        "id", "vector", space.alias("space"), when(is_valid, key).alias("key")
    )


def _build_tile_pairs(nodes: DataFrame, tile_size: int) -> DataFrame:
    """Return the packed ``left`` and ``right`` codes for every tile pair in each space, including self-pairs."""
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Larger tiles mean less replication, but each space should have enough tile pairs to keep every task busy.
    min_tiles = least(
        ceil(F.count("*") / _SMALL_TILE_SIZE), lit(math.isqrt(2 * n_partitions))
    )
    n_tiles = greatest(ceil(F.count("*") / tile_size), min_tiles)
    spaces = materialize_and_clean_shuffle(
        nodes.groupBy("space").agg(n_tiles.alias("tiles"))
    )
    with_tile_counts = salted_join(
        nodes.select("node", "space", "vector"), spaces, ["space"]
    )
    tiles = with_tile_counts.withColumn(
        "tile", pmod(xxhash64("node"), "tiles")
    ).groupBy("space", "tile")
    tiles = materialize_and_clean_shuffle(tiles.applyInArrow(_pack_tile, _TILE_SCHEMA))

    left = tiles.selectExpr(
        "space",
        "tile as i",
        "explode(sequence(tile, tiles - 1)) as j",
        "packed as left",
    )
    right = tiles.selectExpr(
        "space", "explode(sequence(0, tile)) as i", "tile as j", "packed as right"
    )
    n_pairs = spaces.selectExpr("sum(tiles * (tiles - 1) div 2)").first()[0] or 0
    n_tasks = max(n_pairs // _TILE_PAIRS_PER_TASK, n_partitions)
    join_keys = ["space", "i", "j"]
    return (
        left.repartition(n_tasks, *join_keys)
        .join(right.repartition(n_tasks, *join_keys), join_keys)
        .select("left", "right")
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return flatten_lists(table["vector"])[0].reshape(table.num_rows, -1)


def _pack_tile(tile: pa.Table) -> pa.Table:
    fields = {"nodes": tile["node"].to_numpy(), **quantise(_to_matrix(tile))._asdict()}
    packed = pa.StructArray.from_arrays(
        [pa.array([field.tobytes()]) for field in fields.values()], list(fields)
    )
    return (
        tile.select(["space", "tile", "tiles"])
        .slice(0, 1)
        .append_column("packed", packed)
    )


def _unpack_tile(packed: dict[str, bytes]) -> tuple[np.ndarray, QuantisedVectors]:
    nodes = np.frombuffer(packed["nodes"], np.int64)
    codes = np.frombuffer(packed["codes"], np.int8).reshape(len(nodes), -1)
    return nodes, QuantisedVectors(
        codes,
        *(np.frombuffer(packed[name], np.float32) for name in ("scales", "errors")),
    )


def _find_candidates(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the nodes that may have a match within each tile pair. A tile is identified by its first node."""
    for batch in batches:
        for tile_pair in zip(batch["left"], batch["right"]):
            (left_nodes, left), (right_nodes, right) = (
                _unpack_tile(tile.as_py()) for tile in tile_pair
            )
            left_mask = np.zeros(len(left_nodes), bool)
            right_mask = np.zeros(len(right_nodes), bool)
            for i, j in iter_candidate_pairs(left, right, threshold):
                is_distinct = left_nodes[i] != right_nodes[j]
                left_mask[i[is_distinct]] = right_mask[j[is_distinct]] = True
            candidates_by_side = left_nodes[left_mask], right_nodes[right_mask]
            if count := sum(map(len, candidates_by_side)):
                yield pa.record_batch(
                    {
                        "left_tile": np.full(count, left_nodes[0]),
                        "right_tile": np.full(count, right_nodes[0]),
                        "is_left": np.arange(count) < len(candidates_by_side[0]),
                        "node": np.concatenate(candidates_by_side),
                    }
                )


def _verify_candidates(threshold: float, tile_pair: pa.Table) -> pa.Table:
    """Verify a tile pair in full precision and return each linked node's link count and union-find root."""
    vectors = rescale_vectors(_to_matrix(tile_pair))
    nodes, node_indices = np.unique(tile_pair["node"].to_numpy(), return_inverse=True)
    is_left = tile_pair["is_left"].to_numpy()
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left)
    is_self_pair = tile_pair["left_tile"][0] == tile_pair["right_tile"][0]
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    copies = tile_pair["copies"].to_numpy()

    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for i, j in iter_candidate_pairs(
        quantise(vectors[left]), quantise(vectors[right]), threshold
    ):
        a, b = left[i], right[j]
        if is_self_pair:
            a, b = (endpoint[node_indices[a] < node_indices[b]] for endpoint in (a, b))
        is_similar = (
            _dot_products(vectors, a, b) / np.sqrt(squared_norms[a] * squared_norms[b])
            >= threshold
        )
        a, b = a[is_similar], b[is_similar]
        np.add.at(link_counts, node_indices[np.append(a, b)], copies[np.append(b, a)])
        roots = _union_components(roots, node_indices[a], node_indices[b])
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _dot_products(vectors: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    products = np.empty(len(a))
    chunk_size = max(_MAX_VERIFY_VALUES // vectors.shape[1], 1)
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(a), chunk_size)
    ):
        products[chunk] = np.einsum("ij,ij->i", vectors[a[chunk]], vectors[b[chunk]])
    return products


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add the edges ``(a, b)`` to the union-find forest ``roots`` and return the root of each node."""
    a, b = roots[a], roots[b]
    while (roots_differ := a != b).any():
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        a, b = roots[a], roots[b]
    return roots
