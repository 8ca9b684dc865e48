"""Tokenisation of text batches into words and word shingles, represented as 64-bit hashes."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from evenkeel.llm.common.arrays import (
    to_binary_array,
    flatten_bytes,
    run_start_mask,
    lengths_to_offsets,
    expand_ranges,
    segmented_sum,
    rolling_hashes,
    windows,
)

WHITESPACE = b" \t\n\v\f\r"
_WHITESPACE_AND_PUNCTUATION = WHITESPACE + string.punctuation.encode()
# Unicode ranges for Latin-1, general and CJK punctuation.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_STEM_BYTES = (4, 6, 8)


class Words(NamedTuple):
    """A tokenised batch: each word's hash and byte length, and the offsets delimiting each text's words."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Split texts on any byte in ``separators``, lowercase ASCII letters, and hash the non-empty words."""
    words, lengths, offsets = _find_words(texts, separators)
    return Words(
        _hash_words(words.dictionary)[words.indices.to_numpy()], lengths, offsets
    )


def build_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles, with offsets.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[expand_ranges(padded_offsets[:-1], word_counts)] = words.hashes
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return rolling_hashes(padded, width)[
        expand_ranges(padded_offsets[:-1], shingle_counts)
    ], lengths_to_offsets(shingle_counts)


def segmented_unique(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each sequence's distinct values in ascending order, with their offsets and occurrence counts."""
    values = values.copy()
    for sequence in np.split(values, offsets[1:-1]):
        sequence.sort()
    is_run_start = run_start_mask(values)
    is_run_start[offsets[offsets < len(values)]] = True
    return (
        values[is_run_start],
        lengths_to_offsets(segmented_sum(is_run_start, offsets)),
        np.diff(np.flatnonzero(is_run_start), append=len(values)),
    )


def extract_term_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct terms as signed integers, with offsets. Case and punctuation are ignored.

    A term is a word or a stem. Stems are fixed-length byte prefixes of longer words, shared by their inflected forms.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
    )
    words, _, offsets = _find_words(normalized, _WHITESPACE_AND_PUNCTUATION)
    data, byte_offsets = flatten_bytes(words.dictionary)
    word_hashes = _hash_words(words.dictionary)
    prefixes = windows(np.append(data, np.zeros(8, np.uint8)), 8)[
        byte_offsets[:-1]
    ].view("<u8")
    stems = [
        np.where(
            np.diff(byte_offsets) > size,
            prefixes << np.uint64(64 - 8 * size),
            word_hashes,
        )
        for size in _STEM_BYTES
    ]
    terms = np.column_stack([word_hashes, *stems]).view(np.int64)[
        words.indices.to_numpy()
    ]
    return segmented_unique(terms.ravel(), offsets * terms.shape[1])[:2]


def _find_words(
    texts: pa.Array, separators: bytes
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return the dictionary-encoded words, their byte lengths, and the offsets delimiting each text's words."""
    data, offsets = flatten_bytes(texts)
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + separators[:1] * len(separators),
    )
    normalized = data.tobytes().translate(translation_table)
    is_word_byte = np.frombuffer(normalized, np.uint8) != separators[0]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
    lengths = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1 - starts

    word_bytes = np.frombuffer(normalized.translate(None, separators[:1]), np.uint8)
    return (
        to_binary_array(word_bytes, lengths_to_offsets(lengths)).dictionary_encode(),
        lengths,
        np.searchsorted(starts, offsets),
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )
