"""Suffix sorting by prefix doubling (Manber and Myers, 1993)."""

import math

import numpy as np

from evenkeel.llm.common.arrays import run_start_mask


def build_suffix_array(
    symbols: np.ndarray, offsets: np.ndarray, depth: float = math.inf
) -> tuple[np.ndarray, np.ndarray]:
    """Build a generalised suffix array over several sequences. Suffixes end at their sequence boundary.

    Returns the positions in suffix order and a 1-based rank for each position. Equal suffixes share a rank.
    Suffixes with the same first ``depth`` symbols may be left tied.
    """
    size = len(symbols)
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
    keys, prefix_len = _pack_leading_symbols(symbols, suffix_lengths)
    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_order = np.argsort(keys)
        suffix_array[slots] = suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        ranks[suffixes] = np.maximum.accumulate(is_run_start * slots) + 1
        if prefix_len >= depth:
            break
        tied_indices = np.flatnonzero(
            ~(is_run_start & np.append(is_run_start[1:], True))
            & (suffix_lengths >= prefix_len)[suffixes]
        )
        slots = slots[tied_indices]
        suffixes = suffixes[tied_indices]
        keys = ranks[suffixes] * (size + 1) + (
            suffix_lengths[suffixes] > prefix_len
        ) * ranks.take(suffixes + prefix_len, mode="clip")
        prefix_len *= 2
    return suffix_array, ranks


def _pack_leading_symbols(
    symbols: np.ndarray, suffix_lengths: np.ndarray
) -> tuple[np.ndarray, int]:
    """Pack each suffix's prefix into an order-preserving integer key. Return the keys and the prefix length."""
    keys = symbols.astype(np.uint64) + np.uint64(1)
    bits_per_symbol = int(keys.max(initial=1)).bit_length()
    prefix_len = 1
    while 2 * prefix_len * bits_per_symbol <= 64:
        next_keys = keys[prefix_len:] * (suffix_lengths[:-prefix_len] > prefix_len)
        keys <<= np.uint64(prefix_len * bits_per_symbol)
        keys[:-prefix_len] |= next_keys
        prefix_len *= 2
    return keys, prefix_len
