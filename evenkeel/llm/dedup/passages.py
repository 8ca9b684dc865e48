"""Remove repeated passages using suffix arrays built by prefix-free parsing.

A window is a substring of ``length`` bytes. Identical windows are adjacent in the suffix order of the corpus, and
all but the first occurrence are removed. The suffix order is built in independent partitions:

1. A window's anchor is its minimum rolling hash (its minimizer), so identical windows have identical anchors.
   Consecutive windows with the same anchor form a segment.
2. The first shuffle moves only anchors. A segment whose anchor occurs only once cannot contain a repeat.
3. The remaining segments are extracted and sorted by anchor, producing highly repetitive text. Each chunk of it is
   suffix-sorted by prefix-free parsing, and adjacent windows are compared byte for byte.

Hashes determine only partitioning, never equality. A hot anchor, such as one within boilerplate, is split to
avoid skew: each of its windows is partitioned by a hash of all its bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from evenkeel.llm.common.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    slice_by_size,
    run_start_mask,
    extract_byte_ranges,
    lengths_to_offsets,
    parent_indices_at,
    parent_indices,
    run_offsets,
    expand_ranges,
    segmented_sum,
    slice_by_text_bytes,
    rolling_hashes,
    rolling_min,
    windows,
)
from evenkeel.llm.common.frames import materialize_and_clean_shuffle, text_or_empty
from evenkeel.llm.dedup.prefix_free import argsort_suffixes

_SLICE_BYTES = 4 << 20
# Windows hashed per block, sized to fit in the CPU cache. Also the maximum number of windows in a segment.
_BLOCK_WINDOWS = 1 << 15
# An anchor with this many segments in one slice of a task's input is treated as hot without further counting.
_CROWDED_IN_SLICE = 128
_SORTED_BYTES = 1 << 19
_MAX_ID_SENTINEL = 2**63 - 1

_ANCHOR_SCHEMA = "anchor long, doc long, start int, windows int, occurrences int"
_SEGMENT_SCHEMA = "anchor int, id long, doc long, start int, windows int, bytes binary"
_REPEAT_SCHEMA = "id long, doc long, start int, windows int"


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 100,
    *,
    crowded: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller integer ID, or at a lower offset in the same document. Matches may
    overlap, never cross document boundaries, and are computed on the full input texts, without truncation.

    Returns one row per input row: its ID, ``n_bytes``, ``removed`` (the maximal removed ranges, as byte offsets
    ``start`` and ``stop``) and ``kept`` (the remaining bytes; removal may split a multi-byte character). Null text is
    treated as empty. Null IDs sort last. Different texts with the same ID are ordered by hash, while rows with the
    same ID and text count as one document and get the same result. Other columns are ignored, and empty input
    gives an empty result.

    Args:
        crowded: minimum number of occurrences for an anchor to be split as a hot key. Does not affect the result.
    """
    if length < 1 or crowded < 2:
        raise ValueError("length must be at least 1, and crowded at least 2")
    texts = docs.select(
        col(id_col).alias("given_id"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )
    texts = texts.withColumn(
        "id", coalesce(col("given_id").cast("long"), lit(_MAX_ID_SENTINEL))
    )
    texts = texts.withColumn("doc", xxhash64("id", "text"))

    # Sort so that a retried task produces the same segments regardless of input row order.
    sorted_texts = texts.select("doc", "text").sortWithinPartitions("doc")
    anchors = sorted_texts.mapInArrow(
        partial(_list_anchors, length, crowded), _ANCHOR_SCHEMA
    )
    repeated_anchors = anchors.withColumn(
        "total", F.sum("occurrences").over(Window.partitionBy("anchor"))
    ).filter("total > 1")
    # From here on the anchor is only used to co-locate segments, so a 32-bit hash is sufficient.
    location = struct(
        when(col("total") < crowded, F.hash("anchor")).alias("anchor"),
        "start",
        "windows",
    )
    locations = materialize_and_clean_shuffle(
        repeated_anchors.repartition("doc")
        .groupBy("doc")
        .agg(collect_set(location).alias("places"))
    )

    segments = (
        texts.drop("given_id")
        .join(locations, "doc")
        .mapInArrow(partial(_extract_segments, length), _SEGMENT_SCHEMA)
    )
    partition_key = when(isnull("bytes"), F.hash("doc", "start")).otherwise(
        coalesce("anchor", F.hash("bytes"))
    )
    partitioned = (
        segments.withColumn("anchor", partition_key)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    repeat_runs = partitioned.mapInArrow(
        partial(_find_repeats, length), _REPEAT_SCHEMA
    ).repartition("doc")
    repeats = materialize_and_clean_shuffle(
        repeat_runs.groupBy("doc").agg(
            collect_list(struct("id", "start", "windows")).alias("repeats")
        )
    )

    id_type = texts.schema["given_id"].dataType.simpleString()
    output_schema = f"given_id {id_type}, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
    cleaned = texts.join(repeats, "doc", "left").mapInArrow(
        partial(_remove_repeats, length), output_schema
    )
    return cleaned.withColumnRenamed("given_id", id_col)


def _list_anchors(
    length: int, crowded: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per segment. For a locally hot anchor, one row marks it as hot and the rest are rekeyed."""
    for batch in batches:
        for chunk in slice_by_text_bytes(batch["text"], _SLICE_BYTES):
            data, offsets = flatten_bytes(batch["text"][chunk])
            if len(data) < length:
                continue
            blocks = [
                _find_segments(data, offsets, block_start, length)
                for block_start in range(0, len(data) - length + 1, _BLOCK_WINDOWS)
            ]
            anchor, start, count, occurrences = map(np.concatenate, zip(*blocks))

            unique_anchors, segment_counts = np.unique(anchor, return_counts=True)
            hot_indices = np.flatnonzero(
                np.isin(anchor, unique_anchors[segment_counts >= _CROWDED_IN_SLICE])
            )
            occurrences[hot_indices] = crowded
            rekey_indices = np.delete(
                hot_indices, np.unique(anchor[hot_indices], return_index=True)[1]
            )
            row = parent_indices_at(start, offsets)
            doc = batch["doc"][chunk].to_numpy()[row]
            start = start - offsets[row]
            anchor[rekey_indices] = doc[rekey_indices] + start[rekey_indices]
            int32_cols = {"start": start, "windows": count, "occurrences": occurrences}
            yield pa.record_batch(
                {"anchor": anchor, "doc": doc}
                | {k: v.astype(np.int32) for k, v in int32_cols.items()}
            )


def _find_segments(
    data: np.ndarray, offsets: np.ndarray, block_start: int, length: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, start offset, window count and anchor occurrence count for each segment in a block."""
    hash_width = (length + 2) // 3
    hashes = rolling_hashes(
        data[block_start : block_start + _BLOCK_WINDOWS + length - 1], hash_width
    ).view(np.int64)
    anchors = rolling_min(hashes, length - hash_width + 1)
    is_start = run_start_mask(anchors)
    doc_bounds = np.concatenate([offsets, offsets - length + 1]) - block_start
    is_start[doc_bounds[(doc_bounds >= 0) & (doc_bounds < len(anchors))]] = True
    starts = np.flatnonzero(is_start)
    counts = np.diff(starts, append=len(anchors))
    # If the minimum hash leaves the window but the anchor is unchanged, that hash must occur again.
    recurrences = np.flatnonzero(
        (hashes[: len(anchors) - 1] == anchors[1:]) & ~is_start[1:]
    )
    occurrences = (
        np.bincount(parent_indices_at(recurrences, starts), minlength=len(starts)) + 1
    )
    in_bounds = (
        block_start + starts + length
        <= offsets[parent_indices_at(block_start + starts, offsets) + 1]
    )
    return (
        anchors[starts[in_bounds]],
        block_start + starts[in_bounds],
        counts[in_bounds],
        occurrences[in_bounds],
    )


def _extract_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes at each document's ``places``, splitting segments with a hot anchor into single windows."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        row = pc.list_parent_indices(batch["places"]).to_numpy()
        anchor, start, count = batch["places"].flatten().flatten()
        start = start.to_numpy()
        count = count.to_numpy()
        is_hot = anchor.is_null().to_numpy(zero_copy_only=False)
        # Documents with colliding hashes receive each other's locations, which is harmless if they are in bounds.
        in_bounds = offsets[row] + start + count + length - 1 <= offsets[row + 1]
        n_splits = np.where(is_hot, count, 1) * in_bounds
        split_windows = np.where(is_hot, 1, count)
        for chunk in slice_by_size(
            n_splits * (split_windows + length - 1), _SLICE_BYTES
        ):
            location = chunk.start + parent_indices(lengths_to_offsets(n_splits[chunk]))
            split_starts = expand_ranges(start[chunk], n_splits[chunk])
            segments = {
                "anchor": anchor.take(location),
                "id": batch["id"].take(row[location]),
                "doc": batch["doc"].take(row[location]),
                "start": split_starts.astype(np.int32),
                "windows": split_windows[location],
                "bytes": extract_byte_ranges(
                    data,
                    offsets[row[location]] + split_starts,
                    split_windows[location] + length - 1,
                ),
            }
            yield _deduplicate_batch_segments(pa.record_batch(segments))


def _deduplicate_batch_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Replace later duplicates within the batch with runs that have null ``bytes``, to avoid shuffling hot passages."""
    codes = segments["bytes"].dictionary_encode().indices.to_numpy()
    order = np.argsort(codes)
    positions = _corpus_positions(segments)
    is_repeat = _is_after_first_occurrence(positions, order, run_offsets(codes[order]))

    repeat_indices = np.flatnonzero(is_repeat)
    first_indices, lengths = _merge_ranges(
        positions[repeat_indices], segments["windows"].to_numpy()[repeat_indices]
    )
    runs = segments.take(repeat_indices[first_indices]).drop_columns(
        ["windows", "bytes"]
    )
    runs = runs.append_column("windows", pa.array(lengths, pa.int32()))
    runs = runs.append_column("bytes", pa.nulls(len(lengths), pa.binary()))
    return pa.concat_batches([segments.filter(~is_repeat).cast(runs.schema), runs])


def _merge_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges. Return the index of each union's first range, and the union's length."""
    order = np.argsort(starts)
    starts, max_stops = starts[order], np.maximum.accumulate((starts + lengths)[order])
    is_start = np.ones(len(order), bool)
    is_start[1:] = starts[1:] > max_stops[:-1]
    return order[is_start], max_stops[np.roll(is_start, -1)] - starts[is_start]


def _find_repeats(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that also occur earlier in the corpus. Input segments must be sorted by anchor.

    If an anchor spans a chunk boundary, its segments that contain a first occurrence carry over to the next chunk.
    """
    carryover = []
    for batch in batches:
        yield batch.filter(batch["bytes"].is_null()).select(
            ["id", "doc", "start", "windows"]
        )
        batch = batch.filter(batch["bytes"].is_valid())
        for chunk in slice_by_text_bytes(batch["bytes"], _SORTED_BYTES):
            segments = pa.concat_batches([*carryover, batch[chunk]])
            counts = segments["windows"].to_numpy()
            anchors = segments["anchor"].to_numpy()
            data, offsets = flatten_bytes(segments["bytes"])
            starts = expand_ranges(offsets[:-1], counts)
            order = argsort_suffixes(data, offsets, starts)
            group_offsets = run_offsets(windows(data, length)[starts[order]])
            is_repeat = _is_after_first_occurrence(
                expand_ranges(_corpus_positions(segments), counts), order, group_offsets
            )
            yield _encode_repeat_runs(segments, is_repeat)
            carryover = [
                segments.filter(
                    (anchors == anchors[-1])
                    & (segmented_sum(is_repeat, lengths_to_offsets(counts)) < counts)
                )
            ]


def _corpus_positions(segments: pa.RecordBatch) -> np.ndarray:
    """Return sort keys that put segment starts in corpus order. Identical locations get identical keys."""
    ids = segments["id"].to_numpy()
    docs = segments["doc"].to_numpy()
    order = np.lexsort((docs, ids))
    doc_ranks = np.empty(len(order), np.int64)
    doc_ranks[order] = np.cumsum(
        run_start_mask(ids[order]) | run_start_mask(docs[order])
    )
    return (doc_ranks << 32) + segments["start"].to_numpy()


def _is_after_first_occurrence(
    positions: np.ndarray, order: np.ndarray, group_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of positions greater than their group's minimum. ``group_offsets`` index into ``order``."""
    ordered = positions[order]
    is_repeat = np.empty(len(order), bool)
    is_repeat[order] = ordered > np.repeat(
        np.minimum.reduceat(ordered, group_offsets[:-1]), np.diff(group_offsets)
    )
    return is_repeat


def _encode_repeat_runs(
    segments: pa.RecordBatch, is_repeat: np.ndarray
) -> pa.RecordBatch:
    """Run-length encode ``is_repeat``, returning one row per run of repeated windows within a segment."""
    offsets = lengths_to_offsets(segments["windows"].to_numpy())
    bounds = np.union1d(run_offsets(is_repeat), offsets)
    is_repeat_run = is_repeat[bounds[:-1]]
    run_starts = bounds[:-1][is_repeat_run]
    counts = np.diff(bounds)[is_repeat_run]
    segment = parent_indices_at(run_starts, offsets)
    start = segments["start"].to_numpy()[segment] + run_starts - offsets[segment]
    runs = (
        segments.select(["id", "doc"])
        .take(segment)
        .append_column("start", pa.array(start, pa.int32()))
    )
    return runs.append_column("windows", pa.array(counts, pa.int32()))


def _remove_repeats(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs in (
            batch[chunk] for chunk in slice_by_text_bytes(batch["text"], _SLICE_BYTES)
        ):
            data, offsets = flatten_bytes(docs["text"])
            row, start, stop = _covered_ranges(docs, offsets, length)
            bounds = np.concatenate(
                [[0], np.column_stack([start, stop]).ravel(), [len(data)]]
            )
            keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
            range_offsets = np.searchsorted(row, np.arange(len(offsets)))
            removed = pa.StructArray.from_arrays(
                [start - offsets[row], stop - offsets[row]], ["start", "stop"]
            )
            kept_bytes = to_binary_array(
                data[keep_mask],
                offsets - lengths_to_offsets(stop - start)[range_offsets],
            ).cast(pa.binary())
            columns = [
                docs["given_id"],
                pa.array(np.diff(offsets)),
                to_list_array(removed, range_offsets),
                kept_bytes,
            ]
            yield pa.record_batch(columns, ["given_id", "n_bytes", "removed", "kept"])


def _covered_ranges(
    docs: pa.RecordBatch, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start and stop of each maximal byte range covered by repeated windows."""
    row = pc.list_parent_indices(docs["repeats"]).to_numpy()
    ids, start, count = (
        field.to_numpy() for field in docs["repeats"].flatten().flatten()
    )
    id_matches = ids == docs["id"].to_numpy()[row]
    row, start = row[id_matches], start[id_matches]
    first_indices, lengths = _merge_ranges(
        (row << 32) + start, count[id_matches] + length - 1
    )
    row, start = row[first_indices], offsets[row[first_indices]] + start[first_indices]
    return row, start, start + lengths
