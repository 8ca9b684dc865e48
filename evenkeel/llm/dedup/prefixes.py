"""Build the shingle set of each distinct text, sorted by ascending frequency, for adaptive prefix filtering.

If two sets meet the similarity threshold, their ``m``-th common shingle lies within the first
``size - ceil(threshold * size) + m`` shingles of each. A larger ``m`` costs more lookups but yields fewer candidates,
so each text uses the ``m`` with the lowest estimated cost (see Wang, Li and Feng, "Can we beat the
prefix filtering?", 2012).

Corpus-wide frequencies are computed without exploding to one row per shingle. Texts are hash-partitioned into blocks
and shingles into buckets, both of bounded size. Each block sends each bucket one packed list with a four-byte key per
distinct shingle, and receives the totals for the keys that occur in more than one text. Shingles with colliding keys
are counted together, which can inflate a frequency but keeps the sort order consistent across texts.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from evenkeel.llm.common.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    index_in,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    expand_ranges,
    segmented_sum,
)
from evenkeel.llm.common.words import segmented_unique, build_shingles, split_words

SKETCH_COLUMNS = [f"sketch_{i}" for i in range(4)]

_BLOCK_BYTES = 4 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20
_MAX_REQUIRED_MATCHES = 8
# Approximate cost of one match in the prefix join, measured in shingle comparisons.
_LOOKUP_COST = 8

_SHINGLE_SET_SCHEMA = (
    "digest binary, size long, unshared long, matches long, typicality double, "
    + "".join(f"{name} long, " for name in SKETCH_COLUMNS)
    + "frequencies array<long>, shared array<long>"
)


def build_prefixed_sets(
    texts: DataFrame, total_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return the shingle set and prefix of each distinct ``text``, keyed by its SHA-256 ``digest``.

    - ``size``: the number of distinct shingles, of which ``unshared`` occur in no other text.
    - ``shared``: the remaining shingles, rarest first; empty if there are too few to reach the threshold.
    - ``frequencies``: the frequency of each ``shared`` shingle in the prefix.
    - ``matches``: the minimum number of shingles that a similar text must share with the prefix.
    - ``typicality``: the mean log frequency, which is highest for the original in a group of near-duplicates.
    - ``SKETCH_COLUMNS``: an XOR bitmap in which each ``shared`` shingle flips one bit.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = max(math.ceil(total_bytes / _BLOCK_BYTES), num_partitions)
    shingler = _Shingler(
        width,
        threshold,
        max(math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET), num_partitions),
    )
    # Deduplicate within batches before the shuffle and globally after it. Both passes reuse the same shuffle.
    batch_deduped_df = texts.mapInArrow(_deduplicate_within_batches, "text string")
    blocks_df = (
        batch_deduped_df.withColumn("block", pmod(xxhash64("text"), lit(num_blocks)))
        .repartition("block")
        .distinct()
    )
    packed_schema = "block long, bucket long, keys binary, counts binary"
    counts_df = blocks_df.groupBy("block").applyInArrow(
        lambda block: shingler.count(block), packed_schema
    )
    totals_df = counts_df.groupBy("bucket").applyInArrow(
        _aggregate_bucket_counts, packed_schema
    )
    cogrouped = blocks_df.groupBy("block").cogroup(totals_df.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, totals: shingler.describe(block, totals), _SHINGLE_SET_SCHEMA
    )


def choose_required_matches(
    lookups: np.ndarray, sizes: np.ndarray, max_matches: np.ndarray
) -> np.ndarray:
    """Return the lowest-cost number of required matches for each text, from 1 to ``max_matches``.

    ``lookups[i, m - 1]`` counts how often the prefix shingles of text ``i`` occur in other texts when ``m`` matches
    are required. At most ``lookups[i, m - 1] // m`` candidates can reach ``m`` matches and need verification.
    """
    matches = np.arange(1, lookups.shape[1] + 1)
    candidates = np.minimum.accumulate(lookups // matches, axis=1)
    cost = _LOOKUP_COST * lookups + candidates * sizes[:, None].astype(float)
    return np.where(matches <= max_matches[:, None], cost, np.inf).argmin(axis=1) + 1


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"text": batch["text"].unique()})


def _pack_counts(
    block: np.ndarray,
    bucket: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    """Pack each non-empty list into one row, using four bytes per key and per count."""
    arrays = {"keys": keys, "counts": np.minimum(counts, 2**32 - 1)}
    blobs = {
        name: to_binary_array(values.astype("<u4").view(np.uint8), 4 * offsets)
        for name, values in arrays.items()
    }
    packed = pa.table(
        {"block": block, "bucket": bucket}
        | {name: b.cast(pa.binary()) for name, b in blobs.items()}
    )
    return packed.filter(np.diff(offsets) > 0)


def _unpack_counts(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the keys (with the bucket ID in the upper 32 bits), the counts and the list offsets."""
    keys, offsets = flatten_bytes(packed["keys"].combine_chunks())
    counts, _ = flatten_bytes(packed["counts"].combine_chunks())
    buckets = np.repeat(packed["bucket"].to_numpy(), np.diff(offsets) // 4)
    return (
        buckets << 32 | keys.view("<u4"),
        counts.view("<u4").astype(np.int64),
        offsets // 4,
    )


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Return the corpus-wide counts of each block's keys, omitting keys that occur only once."""
    keys, counts, offsets = _unpack_counts(bucket)
    _, inverse = np.unique(keys, return_inverse=True)
    totals = np.bincount(inverse, counts)[inverse]
    is_shared = totals > 1
    group_keys = bucket["block"].to_numpy(), bucket["bucket"].to_numpy()
    return _pack_counts(
        *group_keys,
        keys[is_shared],
        totals[is_shared],
        lengths_to_offsets(segmented_sum(is_shared, offsets)),
    )


@dataclass(frozen=True)
class _Shingler:
    width: int
    threshold: Fraction
    buckets: int

    def count(self, block: pa.Table) -> pa.Table:
        """Count the block's texts that contain each key, returning one packed row per bucket."""
        shingles, _ = self._sets(block)
        keys, counts = np.unique(self._keys(shingles), return_counts=True)
        offsets = run_offsets(keys >> 32)
        buckets = keys[offsets[:-1]] >> 32
        return _pack_counts(
            np.full(len(buckets), block["block"][0].as_py()),
            buckets,
            keys,
            counts,
            offsets,
        )

    def describe(self, block: pa.Table, totals: pa.Table) -> pa.Table:
        shingles, offsets = self._sets(block)
        sizes = np.diff(offsets)
        frequencies = self._frequencies(shingles, totals)
        shared_sizes = segmented_sum(frequencies > 1, offsets)
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        can_match = shared_sizes >= min_overlap

        text_indices = parent_indices(offsets)
        selected = np.flatnonzero((frequencies > 1) & can_match[text_indices])
        # The sort is stable and each set is already sorted by hash, so ties break consistently across texts.
        selected = selected[np.lexsort((frequencies[selected], text_indices[selected]))]
        shingles = shingles[selected]
        frequencies = frequencies[selected]
        text_indices = text_indices[selected]
        offsets = lengths_to_offsets(shared_sizes * can_match)

        max_misses = shared_sizes - min_overlap
        length_options = np.clip(
            max_misses[:, None] + np.arange(1, _MAX_REQUIRED_MATCHES + 1),
            0,
            np.diff(offsets)[:, None],
        )
        cum_lookups = lengths_to_offsets(frequencies - 1)
        starts = offsets[:-1, None]
        matches = choose_required_matches(
            cum_lookups[starts + length_options] - cum_lookups[starts],
            sizes,
            min_overlap,
        )
        prefix_lengths = length_options[np.arange(len(sizes)), matches - 1]

        sketch = np.zeros((len(SKETCH_COLUMNS), len(sizes)), np.int64)
        bit = (shingles % np.uint64(64 * len(SKETCH_COLUMNS))).astype(np.int64)
        np.bitwise_xor.at(sketch, (bit // 64, text_indices), 1 << bit % 64)
        return pa.table(
            {
                "digest": [
                    hashlib.sha256(text).digest()
                    for text in block["text"].cast(pa.binary()).to_pylist()
                ],
                "size": sizes,
                "unshared": sizes - shared_sizes,
                "matches": matches,
                "typicality": segmented_sum(np.log(frequencies), offsets)
                / np.maximum(sizes, 1),
                **dict(zip(SKETCH_COLUMNS, sketch)),
                "frequencies": to_list_array(
                    frequencies[expand_ranges(offsets[:-1], prefix_lengths)],
                    lengths_to_offsets(prefix_lengths),
                ),
                "shared": to_list_array(shingles.view(np.int64), offsets),
            }
        )

    def _sets(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return segmented_unique(
            *build_shingles(split_words(block["text"].combine_chunks()), self.width)
        )[:2]

    def _keys(self, shingles: np.ndarray) -> np.ndarray:
        """Replace the upper 32 bits of each hash with its bucket ID."""
        signed = shingles.view(np.int64)
        return (signed >> 32) % self.buckets << 32 | signed & 0xFFFFFFFF

    def _frequencies(self, shingles: np.ndarray, totals: pa.Table) -> np.ndarray:
        keys, counts, _ = _unpack_counts(totals)
        return np.append(counts, 1)[index_in(self._keys(shingles), keys)]
