"""Token counting for byte-level BPE tokenizers, with a fast path for single-token strings.

A vocabulary entry does not always encode to itself, because the merge order may split it differently. When the
tokenizer is loaded, the merges are applied to every entry, and those that encode to a single token are cached.
Pre-tokens found in that cache count as 1 without merging. The rest are deduplicated and merged once per batch,
and the encoded token ID sequences are never materialised.
"""

import json
import re
from dataclasses import dataclass, replace
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from evenkeel.llm.common.arrays import (
    to_binary_array,
    flatten_bytes,
    index_in,
    lengths_to_offsets,
    expand_ranges,
    segmented_sum,
)
from evenkeel.llm.common.frames import map_text_batches
from evenkeel.llm.tokens.merging import Merges, iter_merge_steps

_COUNT_BATCH_BYTES = 8 << 20
# Pre-tokens up to this many bytes use vectorised merging; longer ones are merged one at a time.
_SHORT_WORD_BYTES = 32
# A run of Latin-1 letters with an optional leading space is already a single pre-token.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Bytes that map to themselves in a byte-level vocabulary. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of each full text as the ``tokenizers`` library would encode it.

    No special tokens are inserted and no truncation or padding is applied. A special token within a text counts as
    one token. Null or empty texts have 0 tokens. Rows are processed independently, without a shuffle, so duplicate
    rows are preserved and empty input produces empty output.

    Args:
        tokenizer_path: path to the ``.json`` file of a byte-level BPE tokenizer without a normaliser.
    """
    counter = load_counter(tokenizer_path)
    return docs.withColumn(
        "n_tokens",
        map_text_batches(counter.count, text_col, "long", _COUNT_BATCH_BYTES),
    )


@dataclass(frozen=True)
class TokenCounter:
    """A BPE token counter backed by precomputed lookup tables.

    Attributes:
        byte_tokens: the token ID of each byte.
        pairs, merged: the packed pair key and resulting token ID of each merge, ordered by rank.
        specials: the added token strings, longest first.
        whole: the byte strings verified to encode to a single token.
    """

    byte_tokens: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    specials: tuple[str, ...]
    whole: pa.Array

    def count(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        pre_tokens, word_offsets = self._pre_tokenize(
            words.dictionary.cast(pa.large_string())
        )

        pre_tokens = pre_tokens.dictionary_encode()
        counts = np.ones(len(pre_tokens.dictionary), np.int64)
        needs_merge = pc.invert(pc.is_in(pre_tokens.dictionary, self.whole)).to_numpy(
            zero_copy_only=False
        )
        counts[needs_merge] = self.merged_lengths(
            pre_tokens.dictionary.filter(needs_merge)
        )
        tokens_per_word = segmented_sum(
            counts[pre_tokens.indices.to_numpy()], word_offsets
        )
        return pa.array(
            segmented_sum(
                tokens_per_word[words.indices.to_numpy()],
                np.searchsorted(boundaries, offsets),
            )
        )

    def merged_lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token after applying all possible merges.

        Pre-tokens of equal length are batched into a matrix. Applying one merge per row reduces its width by one,
        so it can be combined with the next shorter batch.
        """
        data, offsets = flatten_bytes(pre_tokens)
        lengths = np.diff(offsets)
        counts = np.minimum(lengths, 1)
        for row in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            word = self.byte_tokens[data[offsets[row] : offsets[row + 1]]].tolist()
            counts[row] = len(word) - sum(
                1 for _ in iter_merge_steps(word, self._merges)
            )

        rows = np.empty(0, np.int64)
        tokens = np.empty(0, np.int64)
        for length in range(min(lengths.max(initial=0), _SHORT_WORD_BYTES), 1, -1):
            new_rows = np.flatnonzero(lengths == length)
            rows = np.append(rows, new_rows)
            tokens = np.append(
                tokens,
                self.byte_tokens[
                    data[expand_ranges(offsets[new_rows], lengths[new_rows])]
                ],
            )
            tokens = tokens.reshape(-1, length)
            ranks = index_in(tokens[:, :-1] << 32 | tokens[:, 1:], self.pairs)
            best_positions = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(rows)), best_positions]
            can_merge = best_ranks < len(self.pairs)
            counts[rows[~can_merge]] = length
            rows = rows[can_merge]
            tokens = tokens[can_merge].ravel()
            left_indices = np.arange(len(rows)) * length + best_positions[can_merge]
            tokens[left_indices] = self.merged[best_ranks[can_merge]]
            tokens = np.delete(tokens, left_indices + 1)
        return counts

    @cached_property
    def _merges(self) -> Merges:
        ranked_merges = enumerate(zip(self.pairs.tolist(), self.merged.tolist()))
        return {
            divmod(pair, 1 << 32): (rank, merged_id)
            for rank, (pair, merged_id) in ranked_merges
        }

    def _pre_tokenize(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of ``words`` and their offsets. Plain words bypass the ``ByteLevel`` pre-tokenizer."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        split_on_specials = re.compile(
            f"({'|'.join(map(re.escape, self.specials)) or '(?!)'})"
        ).split
        data, offsets = flatten_bytes(words)
        split_indices = pc.indices_nonzero(
            pc.invert(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
        ).to_numpy()
        lengths = []
        for word in words.take(split_indices).to_numpy(zero_copy_only=False):
            for i, part in enumerate(split_on_specials(word)):
                lengths += (
                    [len(part.encode())]
                    if i % 2
                    else [len(token) for token, _ in pre_tokenize(part)]
                )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[
            expand_ranges(offsets[split_indices], np.diff(offsets)[split_indices])[
                lengths_to_offsets(np.array(lengths, int))[:-1]
            ]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets that no pre-token spans.

    Splits fall between texts, and before each space or line feed that is known not to follow whitespace.
    """
    candidates = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    may_follow_whitespace = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = ~may_follow_whitespace
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


@cache
def load_counter(tokenizer_path: str) -> TokenCounter:
    """Load a tokenizer and precompute which vocabulary entries encode to a single token."""
    tokenizer = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    _validate_tokenizer(tokenizer)
    vocab = tokenizer["model"]["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in tokenizer["model"]["merges"]
    ]
    byte_to_char = {byte: chr(byte) for byte in _PRINTABLE_BYTES}
    byte_to_char |= {
        byte: chr(0x100 + i)
        for i, byte in enumerate(sorted(set(range(256)) - byte_to_char.keys()))
    }
    codepoint_to_byte = {ord(char): byte for byte, char in byte_to_char.items()}

    specials = sorted(
        (token["content"] for token in tokenizer["added_tokens"]), key=len, reverse=True
    )
    counter = TokenCounter(
        byte_tokens=np.array([vocab[byte_to_char[byte]] for byte in range(256)]),
        pairs=np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        ),
        merged=np.array([vocab[left + right] for left, right in merges], np.int64),
        specials=tuple(specials),
        whole=pa.array(specials, pa.large_binary()),
    )
    vocab_bytes = [
        token.translate(codepoint_to_byte).encode("latin-1")
        for token in vocab
        if token not in specials
    ]
    vocab_array = pa.array(vocab_bytes, pa.large_binary())
    single_tokens = vocab_array.filter(counter.merged_lengths(vocab_array) == 1)
    return replace(counter, whole=pa.concat_arrays([counter.whole, single_tokens]))


def _validate_tokenizer(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    requirements = {
        "plain byte-pair merges": model["type"] == "BPE"
        and not any(map(model.get, unsupported_options)),
        "no normaliser": tokenizer["normalizer"] is None,
        "byte-level splitting": pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True),
        "no prefix space": not pre_tokenizer.get("add_prefix_space"),
        "added tokens that match literally and hold no white space": not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or re.search(r"\s", token["content"])
            for token in tokenizer["added_tokens"]
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the tokenizer must have {', '.join(unmet)}")
