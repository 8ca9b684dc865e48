"""Exact Jaccard similarity self-join on word shingles, using adaptive multi-match prefix filtering.

Two texts are a candidate pair when their prefix overlap (see ``prefixes``) reaches the lower of their required match
counts. Candidates are then verified on their full shingle sets. Identical texts are deduplicated into one node. To
avoid all-pairs comparison within a large cluster of variants (a ``family``), the join runs in two passes:

1. For each shingle, pair every text with only the most typical one. This links most of a cluster to its original.
2. Compare all remaining pairs, except those already linked to the same text. This preserves connectivity.
"""

from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    least,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    struct,
    when,
)

from evenkeel.llm.common.frames import (
    document_key,
    filter_documents_by_key,
    materialize_and_clean_shuffle,
    text_or_empty,
    with_component_min,
)
from evenkeel.llm.dedup.prefixes import SKETCH_COLUMNS, build_prefixed_sets
from evenkeel.operators.joins import salted_join
from evenkeel.storage.scratch import materialize

# Target number of texts per salt bucket when joining on a shingle.
_TEXTS_PER_SALT = 1000


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity of at least ``threshold``.

    Each document is represented by the distinct ``width``-word shingles of its full text, without truncation. Words
    are split on ASCII whitespace with A-Z lower-cased, a text with fewer than ``width`` words yields one shingle, and
    shingles are compared by 64-bit hash. The threshold is inclusive.

    Returns one row per input row: its ID, ``n_shingles``, and ``component_id``, the smallest ID in its component.
    Null, empty or blank texts have no shingles and are never linked. ``component_id`` is null only if every ID in
    the component is null, and rows that share an ID are each evaluated on their own text. Other columns are ignored,
    and empty input gives an empty result.
    """
    return _find_connected_components(docs, width, threshold, id_col, text_col).select(
        col("document.id").alias(id_col),
        col("size").alias("n_shingles"),
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one full row, the one with the smallest ID, for each component found by ``find_near_duplicates``."""
    survivors = (
        _find_connected_components(docs, width, threshold, id_col, text_col)
        .filter("document = first")
        .select("document")
    )
    return filter_documents_by_key(docs, survivors, id_col, text_col)


def _find_connected_components(
    docs: DataFrame, width: int, threshold: float, id_col: str, text_col: str
) -> DataFrame:
    """Return each ``document`` with its shingle set ``size`` and the ``first`` document of its component."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        document_key(id_col, text_col).alias("document"),
        text_or_empty(text_col).alias("text"),
    )
    doc_digests = materialize(
        texts.selectExpr(
            "document", "unhex(sha2(text, 256)) as digest", "octet_length(text) as n"
        )
    )
    total_bytes = doc_digests.agg(F.sum("n")).first()[0] or 0
    shingle_sets = build_prefixed_sets(texts.select("text"), total_bytes, width, ratio)
    shingle_sets = materialize_and_clean_shuffle(
        shingle_sets.withColumn("node", monotonically_increasing_id())
    )

    precedence = struct(isnull("document.id").alias("unnamed"), "document")
    nodes = shingle_sets.select("digest", "node", "size").join(
        doc_digests.groupBy("digest").agg(F.min(precedence).alias("precedence")),
        "digest",
    )
    labelled = with_component_min(
        nodes, _build_similarity_edges(shingle_sets, ratio), "precedence"
    )
    first_doc = when(col("size") > 0, col("smallest.document")).otherwise(
        col("document")
    )
    return salted_join(doc_digests, labelled, ["digest"]).select(
        "document", "size", first_doc.alias("first")
    )


def _build_similarity_edges(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return verified edges ``(a, b)`` that give the same connected components as the full similarity graph."""
    postings = _build_postings(shingle_sets)
    pivots = postings.groupBy("shingle", "salts").agg(F.max("text").alias("text"))
    seed_edges = _verify_candidates(
        _select_candidate_pairs(
            _skew_join_on_shingle(postings, pivots).filter("x.node != y.node"),
            threshold,
        ),
        shingle_sets,
        threshold,
    )

    clusters = seed_edges.groupBy(col("a").alias("member")).agg(
        F.max(struct("typicality", "b"))["b"].alias("family")
    )
    labelled = postings.join(
        clusters, col("text.node") == col("member"), "left"
    ).select(
        "shingle",
        "salts",
        col("text").withField("family", coalesce("family", "text.node")).alias("text"),
    )
    cluster_stats = labelled.groupBy("shingle", "salts", "text.family").agg(
        count("*").alias("texts"), F.min("text.size").alias("size")
    )
    shingle_stats = struct(
        F.max(struct("texts", "family"))["family"].alias("family"),
        F.min("size").alias("size"),
    )
    with_stats = _skew_join_on_shingle(
        labelled,
        cluster_stats.groupBy("shingle", "salts").agg(shingle_stats.alias("text")),
    )
    # Keep a posting only if its text could still meet the threshold against the shingle's smallest set.
    max_overlap = expr("least(x.remaining + x.matches - 1, x.size - x.unshared)")
    eligible = with_stats.filter(
        _meets_jaccard_threshold(max_overlap, col("x.size") + col("y.size"), threshold)
    )
    # Every cross-cluster pair has a text outside the shingle's largest cluster, so only those texts need to probe.
    with_probe_flag = col("x").withField("looks", col("x.family") != col("y.family"))
    flagged = materialize_and_clean_shuffle(
        eligible.select("shingle", "salts", with_probe_flag.alias("text"))
    )
    shingle_matches = _skew_join_on_shingle(
        flagged, flagged.filter("text.looks")
    ).filter("x.family != y.family and (not x.looks or x.node < y.node)")
    return seed_edges.union(
        _verify_candidates(
            _select_candidate_pairs(shingle_matches, threshold), shingle_sets, threshold
        )
    ).select("a", "b")


def _build_postings(shingle_sets: DataFrame) -> DataFrame:
    """Build an inverted index with one row per prefix ``shingle`` and the ``text`` metadata used for filtering."""
    metadata_cols = [
        "typicality",
        "node",
        "size",
        "unshared",
        "matches",
        *SKETCH_COLUMNS,
    ]
    prefix = arrays_zip(
        F.slice("shared", 1, size("frequencies")).alias("shingle"), "frequencies"
    )
    return shingle_sets.select(*metadata_cols, posexplode(prefix)).select(
        "col.shingle",
        ceil(col("col.frequencies") / _TEXTS_PER_SALT).alias("salts"),
        struct(*metadata_cols, expr("size - unshared - pos").alias("remaining")).alias(
            "text"
        ),
    )


def _skew_join_on_shingle(
    salted_side: DataFrame, replicated_side: DataFrame
) -> DataFrame:
    """Join on shingle, aliasing each side's ``text`` as ``x`` and ``y``. Salting spreads hot keys across tasks."""
    left = salted_side.selectExpr(
        "shingle", "salts", "pmod(xxhash64(text.node), salts) as salt", "text as x"
    )
    right = replicated_side.selectExpr(
        "shingle", "explode(sequence(0, salts - 1)) as salt", "text as y"
    )
    return left.join(right, ["shingle", "salt"])


def _select_candidate_pairs(
    shingle_matches: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs that pass the positional, sketch and match count filters. ``b`` is the more typical text."""
    required_matches = least("x.matches", "y.matches")
    total_size = col("x.size") + col("y.size")
    position_bound = least(
        least("x.remaining", "y.remaining") + required_matches - 1, "x.size", "y.size"
    )
    hamming_distance = reduce(
        add, (expr(f"bit_count(x.{column} ^ y.{column})") for column in SKETCH_COLUMNS)
    )
    sketch_bound = shiftright(
        total_size - col("x.unshared") - col("y.unshared") - hamming_distance, 1
    )
    eligible = shingle_matches.filter(
        _meets_jaccard_threshold(position_bound, total_size, threshold)
        & _meets_jaccard_threshold(sketch_bound, total_size, threshold)
    )

    lesser = least("x", "y")
    greater = greatest("x", "y")
    pairs = eligible.groupBy(
        lesser.node.alias("a"),
        greater.node.alias("b"),
        greater.typicality.alias("typicality"),
    )
    return (
        pairs.agg((count("*") >= F.max(required_matches)).alias("enough"))
        .filter("enough")
        .drop("enough")
    )


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep candidates whose full sets meet the threshold. Shingles unique to a text count only towards its size."""
    joined = candidates = materialize_and_clean_shuffle(candidates)
    for endpoint in "ab":
        endpoint_sets = shingle_sets.filter(size("shared") > 0).selectExpr(
            f"node as {endpoint}", f"struct(size, shared) as set_{endpoint}"
        )
        joined = salted_join(joined, endpoint_sets, [endpoint], like=candidates)
    overlap = size(array_intersect("set_a.shared", "set_b.shared")).cast("long")
    similar = joined.filter(
        _meets_jaccard_threshold(
            overlap, col("set_a.size") + col("set_b.size"), threshold
        )
    )
    return materialize_and_clean_shuffle(similar.select(candidates.columns))


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )
