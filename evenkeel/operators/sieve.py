"""Selective joins that use a Bloom filter to avoid shuffling unmatched rows.

The join keys are built into a Bloom filter of bounded size, which each task applies at scan time. There are no
false negatives and an exact join follows, so a saturated filter affects performance but not results.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    expr,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from evenkeel.operators.joins import KeyCounts, salted_join, semi_join
from evenkeel.operators.sizing import is_broadcastable
from evenkeel.storage.scratch import materialize

# Each key sets three bits in one 64-bit word. At this density the false positive rate is about 1%.
_KEYS_PER_WORD = 4
_HASH_SHIFTS = (46, 52, 58)
# The filter size is clamped between 8 KB and 16 MB, regardless of the key count.
_MIN_WORDS = 2**10
_MOST_WORDS = 2**21

BloomPredicate = Callable[[DataFrame], Column]


def may_match(keys: DataFrame) -> Column:
    """Build a Bloom filter predicate that is true for every row matching ``keys``, with few false positives.

    Matching is null-safe, and key columns must have the same types on both sides. ``keys`` is eagerly read twice.
    """
    n_words = min(max(keys.count() // _KEYS_PER_WORD + 1, _MIN_WORDS), _MOST_WORDS)
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(key_hash, lit(n_words)).cast("int")
    positions = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _HASH_SHIFTS
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), pos) for pos in positions),
    )

    nonzero_words = (
        keys.groupBy(word_index.alias("word_no"))
        .agg(bit_or(mask).alias("word"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word_no"].to_numpy()] = nonzero_words["word"].to_numpy()
    unset_bits = keys.sparkSession.createDataFrame(
        pa.table({"unset": pa.ListArray.from_arrays([0, n_words], ~words)})
    )
    return get(unset_bits.scalar(), word_index).bitwiseAND(mask) == 0


def bloom_prefilter(
    rows: DataFrame, keys: DataFrame, sieve: BloomPredicate | None = may_match
) -> DataFrame:
    """Approximate a ``semi_join`` of ``rows`` to the distinct ``keys`` without a shuffle, allowing false positives.

    Pass the same ``cache(may_match)`` as ``sieve`` to reuse one Bloom filter for tables filtered by the same keys.
    If ``sieve`` is None, all rows are returned unless either side is broadcastable.
    """
    if is_broadcastable(rows) or is_broadcastable(keys):
        return semi_join(rows, keys)
    return rows.filter(sieve(keys)) if sieve else rows


def sparse_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    *,
    null_safe: bool = False,
    counted: bool = False,
) -> DataFrame:
    """Run a left ``salted_join`` optimized for when few ``rows`` match ``other``. ``rows`` is read twice.

    Args:
        counted: whether ``other`` has the row ``count`` of every duplicated key, which avoids sampling ``rows``.
    """
    if (
        is_broadcastable(rows)
        or is_broadcastable(other)
        or is_broadcastable(other := materialize(other))
    ):
        return salted_join(rows, other, on, "left", null_safe=null_safe)
    is_candidate = may_match(
        other.select(
            *(col(key).try_cast(rows.schema[key].dataType).alias(key) for key in on)
        )
    )
    key_distribution = KeyCounts(other) if counted else rows
    joined = salted_join(
        rows.filter(is_candidate),
        other,
        on,
        "left",
        null_safe=null_safe,
        like=key_distribution,
    )
    return joined.unionByName(rows.filter(~is_candidate), allowMissingColumns=True)
