"""Exact set similarity join with a minimum overlap threshold.

A self-join on member would blow up for a member that appears in nearly every set. However, two sets with ``k``
common members still share one after each excludes its ``k - 1`` most frequent members (its suffix). So only the
remaining members (the prefix) generate candidate pairs, and suffix members are looked up for those candidates
only (prefix filtering: Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins", 2006).
Only high-frequency members go in the suffix, so most pairs need no lookup and are decided by their count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from evenkeel.operators.joins import salted_join
from evenkeel.operators.ordered import top_k
from evenkeel.storage.scratch import materialize

# A prefix member that appears in more sets than this is salted across several tasks.
_SETS_PER_TASK = 500
# A member that appears in at most this many sets is cheaper to self-join than to look up.
_ORDINARY_REACH = 100


def overlapping_sets(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Return the pairs of sets with at least ``min_shared`` members in common.

    Args:
        memberships: non-null ``set_id`` and ``member`` columns; duplicates count once.

    Returns:
        Pairs with ``set_a`` < ``set_b``, their ``shared`` member count, and the set sizes ``size_a`` and ``size_b``.
    """
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2; with 1, every two sets of a member would be a pair"
        )
    links = materialize(memberships.select("set_id", "member").distinct())
    member_frequencies = (
        links.groupBy("member").agg(count("*").alias("reach")).filter("reach > 1")
    )
    shared_links = materialize(salted_join(links, member_frequencies, ["member"]))

    sizes = (
        links.groupBy("set_id")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_shared)
    )
    frequent_links = shared_links.filter(col("reach") > _ORDINARY_REACH)
    suffixes = top_k(
        frequent_links, ["set_id"], [desc("reach"), "member"], min_shared - 1
    )
    sets = sizes.join(
        suffixes.groupBy("set_id").agg(collect_list("member").alias("aside")),
        "set_id",
        "left",
    )
    # Pairs far outnumber sets, so count them by compact surrogate keys. Materializing keeps those keys stable.
    set_cols = {
        "aside": coalesce("aside", array()),
        "set_no": monotonically_increasing_id(),
    }
    sets = materialize(sets.withColumns(set_cols))

    prefixes = salted_join(shared_links, sets, ["set_id"]).filter(
        ~array_contains("aside", col("member"))
    )
    prefixes = materialize(
        prefixes.select("member", "reach", "set_no", size("aside").alias("set_aside"))
    )
    pairs = enriched = materialize(
        _count_candidate_pairs(prefixes).filter(
            col("proposers") + col("unseen") >= min_shared
        )
    )
    for side in "ab":
        columns = (
            f"set_no as no_{side}",
            f"set_id as set_{side}",
            f"size as size_{side}",
            f"aside as aside_{side}",
        )
        enriched = salted_join(
            enriched, sets.selectExpr(*columns), [f"no_{side}"], like=pairs
        )
    matches = _add_suffix_overlap(enriched, frequent_links).filter(
        col("shared") >= min_shared
    )
    sides = [
        struct(col(f"set_{side}").alias("id"), col(f"size_{side}").alias("size"))
        for side in "ab"
    ]
    first = least(*sides)
    second = greatest(*sides)
    return matches.withColumns(
        {
            "set_a": first.id,
            "set_b": second.id,
            "size_a": first.size,
            "size_b": second.size,
        }
    )


def _count_candidate_pairs(links: DataFrame) -> DataFrame:
    """Return candidate pairs with their prefix overlap (``proposers``) and maximum remaining overlap (``unseen``).

    All sets choose their suffix in the same order, so the uncounted common members all lie in one set's suffix.
    They are also frequent members of the other set, whose suffix is either as long or holds all its frequent members.
    """
    n_salts = ceil(col("reach") / _SETS_PER_TASK)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    row_salt = pmod(xxhash64("set_no"), n_salts)
    left = links.withColumn("part", all_salts).selectExpr(
        "member", "part", "set_no as no_a", "set_aside as aside_a"
    )
    right = links.withColumn("part", row_salt).selectExpr(
        "member", "part", "set_no as no_b", "set_aside as aside_b"
    )
    pairs = left.join(right, ["member", "part"]).filter("no_a < no_b")
    max_suffix_overlap = F.max(least("aside_a", "aside_b")).alias("unseen")
    return pairs.groupBy("no_a", "no_b").agg(
        count("*").alias("proposers"), max_suffix_overlap
    )


def _add_suffix_overlap(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Complete each pair's overlap count with the common members that are in one or both suffixes."""

    def build_lookup_keys(side: str, other: str) -> Column:
        suffix_diff = array_except(f"aside_{side}", f"aside_{other}")
        return transform(
            suffix_diff,
            lambda m: struct(col(f"set_{other}").alias("set_id"), m.alias("member")),
        )

    known_overlap = col("proposers") + size(array_intersect("aside_a", "aside_b"))
    lookups = pairs.select(
        "set_a",
        "set_b",
        "size_a",
        "size_b",
        known_overlap.alias("known"),
        inline_outer(concat(build_lookup_keys("a", "b"), build_lookup_keys("b", "a"))),
    )
    return (
        salted_join(materialize(lookups), links, ["set_id", "member"], "left")
        .groupBy("set_a", "set_b")
        .agg(
            (F.max("known") + count("reach")).alias("shared"),
            F.max("size_a").alias("size_a"),
            F.max("size_b").alias("size_b"),
        )
    )
