import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.llm.common.arrays import (
    HASH_BASE,
    flatten_bytes,
    slice_by_size,
    rolling_hashes,
    rolling_min,
)
from evenkeel.llm.common.suffixes import build_suffix_array
from evenkeel.llm.common.words import split_words, extract_term_sets
from evenkeel.llm.dedup.prefix_free import argsort_suffixes

# Build texts from a few blocks so that they contain long repeated substrings.
repetitive_texts = st.lists(
    st.text("abc\0é", max_size=40), min_size=1, max_size=4
).flatmap(
    lambda blocks: st.lists(
        st.lists(st.sampled_from(blocks), max_size=8).map("".join), max_size=5
    )
)


def get_byte_suffixes(texts):
    return [text.encode()[i:] for text in texts for i in range(len(text.encode()))]


@settings(deadline=None)
@given(repetitive_texts)
def test_suffix_array_sorts_suffixes_and_gives_ties_equal_rank(texts):
    suffixes = get_byte_suffixes(texts)
    order, ranks = build_suffix_array(*flatten_bytes(pa.array(texts, pa.string())))
    sorted_suffixes = sorted(suffixes)
    assert [suffixes[i] for i in order] == sorted_suffixes
    assert ranks.tolist() == [sorted_suffixes.index(suffix) + 1 for suffix in suffixes]


@settings(deadline=None)
@given(repetitive_texts)
def test_prefix_free_parsing_sorts_all_suffixes(texts):
    suffixes = get_byte_suffixes(texts)
    order = argsort_suffixes(
        *flatten_bytes(pa.array(texts, pa.string())), np.arange(len(suffixes))
    )
    assert [suffixes[i] for i in order] == sorted(suffixes)


@settings(deadline=None)
@given(st.binary(max_size=60), st.integers(1, 40))
def test_rolling_hashes_and_min_match_brute_force(data, width):
    windows = [data[i : i + width] for i in range(len(data) - width + 1)]
    hashes = [
        sum(byte * HASH_BASE ** (width - i) for i, byte in enumerate(window)) % 2**64
        for window in windows
    ]
    assert rolling_hashes(np.frombuffer(data, np.uint8), width).tolist() == hashes
    assert rolling_min(np.frombuffer(data, np.uint8), width).tolist() == list(
        map(min, windows)
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=12), max_size=6))
def test_splits_words_on_ascii_whitespace_and_text_boundaries(texts):
    expected = [(text or "").encode().lower().split() for text in texts]
    words = split_words(pa.array(["skipped", *texts])[1:])
    flat_words = [word for text in expected for word in text]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    assert words.lengths.tolist() == list(map(len, flat_words))
    assert (
        len(set(zip(flat_words, words.hashes)))
        == len(set(flat_words))
        == len(set(words.hashes))
    )


def test_terms_are_words_and_stems_ignoring_case_punctuation_and_duplicates():
    terms, offsets = extract_term_sets(
        pa.array(["¡ÜBER, “alles”... über!", "alles über"])
    )
    assert offsets.tolist() == [0, 4, 8] and terms[:4].tolist() == terms[4:].tolist()


def test_slice_by_size_bounds_slices_without_splitting_items():
    sizes = np.array([2, 2, 9, 0, 3, 1, 1])
    assert [sizes[chunk].tolist() for chunk in slice_by_size(sizes, 4)] == [
        [2, 2],
        [9],
        [0, 3, 1],
        [1],
    ]
