"""Suffix sorting of repetitive text by prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

A trigger is a short window whose rolling hash is below a threshold. A phrase spans from one trigger to the end of
the next. No phrase suffix longer than a trigger is a proper prefix of another, so text suffixes can be ordered by
their phrase suffixes, with ties broken by the phrases that follow. Suffix arrays are therefore needed only for
the distinct phrases (the dictionary) and the sequence of their ranks (the parse).
"""

import numpy as np

from evenkeel.llm.common.arrays import (
    flatten_bytes,
    extract_byte_ranges,
    parent_indices_at,
    rolling_hashes,
)
from evenkeel.llm.common.suffixes import build_suffix_array

_TRIGGER_BYTES = 4
_BYTES_PER_TRIGGER = 24


def argsort_suffixes(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the indices that sort ``positions`` by suffix, where each suffix stops at the end of its own text."""
    starts = _find_phrase_starts(data, offsets)
    stops = np.append(starts, len(data))[1:]
    is_last_phrase = stops == offsets[parent_indices_at(starts, offsets) + 1]
    phrases = extract_byte_ranges(
        data, starts, stops - starts + np.where(is_last_phrase, 0, _TRIGGER_BYTES)
    ).dictionary_encode()

    dictionary, entry_offsets = flatten_bytes(phrases.dictionary)
    _, dictionary_ranks = build_suffix_array(dictionary, entry_offsets)
    entry_starts = entry_offsets[phrases.indices.to_numpy()]
    _, parse_ranks = build_suffix_array(
        dictionary_ranks[entry_starts], np.searchsorted(starts, offsets)
    )
    next_parse_ranks = np.where(is_last_phrase, 0, np.roll(parse_ranks, -1))

    phrase_indices = parent_indices_at(positions, starts)
    phrase_suffix_ranks = dictionary_ranks[
        (entry_starts - starts)[phrase_indices] + positions
    ]
    return np.argsort(
        phrase_suffix_ranks * (len(starts) + 1) + next_parse_ranks[phrase_indices]
    )


def _find_phrase_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start offsets of all texts and of all triggers that do not cross a text boundary."""
    triggers = np.flatnonzero(
        rolling_hashes(data, _TRIGGER_BYTES) < 2**64 // _BYTES_PER_TRIGGER
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[triggers] = (
        triggers + _TRIGGER_BYTES <= offsets[parent_indices_at(triggers, offsets) + 1]
    )
    is_start[offsets] = True
    return np.flatnonzero(is_start[:-1])
