"""Language-agnostic, document-level features that distinguish prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from evenkeel.llm.common.arrays import flatten_bytes, parent_indices, segmented_sum
from evenkeel.llm.common.words import segmented_unique, build_shingles, split_words

_SENTENCE_PUNCTUATION = b".,;:?'\"()-"
_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "lower_share": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "digit_share": string.digits.encode(),
    "space_share": b" \t",
    "line_break_share": b"\n",
    "punctuation_share": _SENTENCE_PUNCTUATION,
    "exclamation_share": b"!",
    "symbol_share": string.punctuation.encode().translate(
        None, _SENTENCE_PUNCTUATION + b"!"
    ),
}
FEATURES = (
    *_BYTE_CLASSES,
    "words",
    "word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "line_length",
    "distinct_line_share",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Ratios with a zero denominator are 0."""
    data, offsets = flatten_bytes(texts)
    raw_bytes = data.tobytes()
    features = {}
    for name, class_bytes in _BYTE_CLASSES.items():
        class_mask = np.frombuffer(
            raw_bytes.translate(bytes(byte in class_bytes for byte in range(256))), bool
        )
        features[name] = _divide_by_length(segmented_sum(class_mask, offsets), offsets)

    words = split_words(texts)
    _, distinct_offsets, word_counts = segmented_unique(words.hashes, words.offsets)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, parent_indices(distinct_offsets), word_counts)
    trigrams, trigram_offsets = build_shingles(words, 3)
    lines = split_words(texts, b"\n")
    features |= {
        "words": np.diff(words.offsets),
        "word_length": _divide_by_length(
            segmented_sum(words.lengths, words.offsets), words.offsets
        ),
        "short_word_share": _divide_by_length(
            segmented_sum(words.lengths <= 3, words.offsets), words.offsets
        ),
        "long_word_share": _divide_by_length(
            segmented_sum(words.lengths > 20, words.offsets), words.offsets
        ),
        "distinct_word_share": _divide_by_length(
            np.diff(distinct_offsets), words.offsets
        ),
        "top_word_share": _divide_by_length(top_word_counts, words.offsets),
        "distinct_trigram_share": _divide_by_length(
            np.diff(segmented_unique(trigrams, trigram_offsets)[1]), trigram_offsets
        ),
        "line_length": _divide_by_length(
            segmented_sum(lines.lengths, lines.offsets), lines.offsets
        ),
        "distinct_line_share": _divide_by_length(
            np.diff(segmented_unique(lines.hashes, lines.offsets)[1]), lines.offsets
        ),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _divide_by_length(totals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return totals / np.maximum(np.diff(offsets), 1)
