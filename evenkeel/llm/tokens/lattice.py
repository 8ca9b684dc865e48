"""SentencePiece encoding by suffix-array matching.

No piece spans two words, so the distinct words of a batch are concatenated and indexed with a suffix array.
Two binary searches give the range of all occurrences of a piece, and each occurrence is a lattice edge from its
start to its end. Edges are relaxed in position order, vectorised across words: a piece is recorded at its end
position if it can follow the piece recorded at its start. Backtracking from the end of a word gives its encoding.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenkeel.llm.common.arrays import (
    HASH_BASE,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    slice_by_text_bytes,
    windows,
)
from evenkeel.llm.common.suffixes import build_suffix_array
from evenkeel.llm.tokens.vocabulary import SPACE_MARK, Vocabulary

_INDEX_BATCH_BYTES = 1 << 19
# Few words extend beyond this position, so their remaining edges are relaxed sequentially.
_PARALLEL_POSITIONS = 255
_PAIR_CACHE_BITS = 20


class LatticeEncoder:
    """Batch text encoder that caches piece-pair compatibility. Each task creates its own instance."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._verdicts = np.full(1 << _PAIR_CACHE_BITS, -1)
        self._lengths = (
            pc.binary_length(vocabulary.surfaces).to_numpy().astype(np.int32)
        )
        # Add 1 to each byte, reserving 0 as the word terminator and 255 to sort after any continuation.
        data, offsets = flatten_bytes(vocabulary.surfaces.take(vocabulary.matchable))
        self._width = int(np.diff(offsets).max())
        lower_bounds = np.zeros((len(vocabulary.matchable), self._width), np.uint8)
        lower_bounds[np.arange(self._width) < np.diff(offsets)[:, None]] = data + 1
        self._lowest = lower_bounds.view(f"S{self._width}").ravel()
        self._highest = (
            np.where(lower_bounds, lower_bounds, 255).view(f"S{self._width}").ravel()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of piece IDs for each text. Texts must be valid UTF-8."""
        data, offsets = flatten_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + lengths_to_offsets(non_empty)

        is_space = data == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[offsets] = True
        bounds = np.flatnonzero(is_word_start)
        words = to_binary_array(data, bounds).dictionary_encode()
        slices = list(slice_by_text_bytes(words.dictionary, _INDEX_BATCH_BYTES)) or [
            slice(0, 0)
        ]
        encoded = pa.concat_arrays(
            [self._encode_words(words.dictionary[part]) for part in slices]
        ).take(words.indices)
        return to_list_array(
            encoded.values, encoded.offsets.to_numpy()[np.searchsorted(bounds, offsets)]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        text = np.insert(data + 1, offsets[1:], 0)
        offsets = offsets + np.arange(len(offsets))
        last_piece = self._relax(*self._match(text, offsets), offsets)

        # Backtrack from the end of each word using pointer doubling.
        backpointers = np.arange(len(text)) - np.where(
            last_piece < 0, 0, self._lengths[last_piece]
        )
        ends = offsets[1:] - 1
        while len(prev_ends := backpointers[ends][last_piece[backpointers[ends]] >= 0]):
            ends = np.concatenate([ends, prev_ends])
            backpointers = backpointers[backpointers]
        ends.sort()
        return to_list_array(last_piece[ends], np.searchsorted(ends, offsets))

    def _match(
        self, text: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and piece ID of every edge. Out-of-vocabulary characters get one edge per byte."""
        suffix_array, _ = build_suffix_array(text, offsets, self._width)
        suffixes = windows(
            np.append(text, np.zeros(self._width, np.uint8)), self._width
        )[suffix_array]
        first_match = np.searchsorted(suffixes, self._lowest)
        counts = np.searchsorted(suffixes, self._highest, "right") - first_match
        starts = suffix_array.astype(np.int32)[expand_ranges(first_match, counts)]

        matched = text == 0
        matched[starts] = True
        char_starts = np.flatnonzero((text - 1) >> 6 != 0b10)
        unknown = np.flatnonzero(
            np.repeat(~matched[char_starts], np.diff(char_starts, append=len(text)))
        )
        pieces = (
            np.repeat(self._vocabulary.matchable, counts),
            self._vocabulary.byte_pieces[text[unknown] - 1],
        )
        return np.concatenate([starts, unknown.astype(np.int32)]), np.concatenate(
            pieces
        )

    def _relax(
        self, starts: np.ndarray, pieces: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the last piece of the encoded word prefix ending at each position, or -1 at word starts."""
        offset_in_word = np.arange(offsets[-1]) - np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        position = np.minimum(offset_in_word, _PARALLEL_POSITIONS).astype(np.uint8)[
            starts
        ]
        by_position = np.argsort(position, kind="stable")
        bounds = lengths_to_offsets(
            np.bincount(position, minlength=_PARALLEL_POSITIONS + 1)
        )
        *levels, tail = np.split(by_position, bounds[1:-1])

        last_piece = np.full(offsets[-1], -1, np.int32)
        for level, edges in enumerate(filter(len, levels)):
            start, piece = starts[edges], pieces[edges]
            if level:
                valid = np.flatnonzero(self._can_follow(last_piece[start], piece))
                start, piece = start[valid], piece[valid]
            last_piece[start + self._lengths[piece]] = piece

        can_follow = cache(
            lambda left, right: self._can_follow(np.array([left]), np.array([right]))[0]
        )
        tail = tail[np.argsort(starts[tail])]
        for start, end, piece in zip(
            starts[tail], starts[tail] + self._lengths[pieces[tail]], pieces[tail]
        ):
            if last_piece[end] < 0 and can_follow(last_piece[start], piece):
                last_piece[end] = piece
        return last_piece

    def _can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Evaluate ``Vocabulary.stay_apart``, caching the results for recent pairs in a fixed-size hash table."""
        keys = left.astype(np.int64) << 31 | right
        slots = (
            keys.view(np.uint64) * np.uint64(HASH_BASE)
            >> np.uint64(64 - _PAIR_CACHE_BITS)
        ).view(np.int64)
        entries = self._verdicts[slots]
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            new_entries = new_keys << 1 | self._vocabulary.stay_apart(
                new_keys >> 31, new_keys & (2**31 - 1)
            )
            self._verdicts[slots[misses]] = entries[misses] = new_entries[inverse]
        return entries & 1 == 1
