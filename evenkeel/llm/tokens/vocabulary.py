"""The vocabulary of a SentencePiece BPE model, with a compatibility check for adjacent pieces.

A sequence of pieces is the byte-pair encoding of its text if and only if every adjacent pair is the encoding of its
own text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). This reduces encoding to a search for
the unique valid path through the lattice of matching pieces.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from evenkeel.llm.tokens.merging import Merges, iter_merge_steps

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_UNKNOWN_SURFACE = " \N{DOUBLE QUESTION MARK} "
_NO_MERGE_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables over piece IDs, with the space mark treated as a space.

    Attributes:
        surfaces: the bytes that each piece decodes to.
        marked: whether a piece starts with the space mark.
        matchable: the pieces that merging can produce, sorted by surface.
        byte_pieces: the fallback piece for each byte, used for out-of-vocabulary characters.
        pairs, pair_ranks: the sorted keys of the mergeable pairs, and the rank of each.
        ranks, firsts, lasts: the merge history of each piece's own text. Each step holds the rank of the next
            merge and the first and last symbols before that merge.
    """

    surfaces: pa.Array
    marked: np.ndarray
    matchable: np.ndarray
    byte_pieces: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    ranks: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair's text encodes to that same pair, i.e. no cross-boundary merge takes priority."""
        compatible = np.zeros(len(left), bool)
        active = np.arange(len(left))
        left_step = right_step = np.zeros(len(left), np.int64)
        while len(active):
            keys = (
                self.lasts[left, left_step].astype(np.int64) << 32
                | self.firsts[right, right_step]
            )
            pair_idx = np.searchsorted(self.pairs[:-1], keys)
            cross_rank = np.where(
                self.pairs[pair_idx] == keys, self.pair_ranks[pair_idx], _NO_MERGE_RANK
            )
            left_rank = self.ranks[left, left_step]
            right_rank = self.ranks[right, right_step]
            unmerged = (left_rank <= cross_rank) | (right_rank < cross_rank)
            complete = np.minimum(left_rank, right_rank) == _NO_MERGE_RANK
            compatible[active[unmerged & complete]] = True
            state = (
                active,
                left,
                right,
                left_step + (left_rank <= right_rank),
                right_step + (right_rank < left_rank),
            )
            active, left, right, left_step, right_step = (
                values[unmerged & ~complete] for values in state
            )
        return compatible


@cache
def load_vocabulary(model_path: str) -> Vocabulary:
    """Load a BPE ``.model`` file. The model must use byte fallback, a leading space mark and no normalisation."""
    model = SentencePieceProcessor(model_file=model_path)
    vocab_size = model.get_piece_size()
    normal_ids = [
        i
        for i in range(vocab_size)
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    ]
    piece_to_id = {model.id_to_piece(i).replace(SPACE_MARK, " "): i for i in normal_ids}
    _validate_model(model, piece_to_id)

    _, ranks = np.unique([-model.get_score(i) for i in normal_ids], return_inverse=True)
    merges = {
        (piece_to_id[piece[:split]], piece_to_id[piece[split:]]): (rank, merged_id)
        for (piece, merged_id), rank in zip(piece_to_id.items(), ranks.tolist())
        for split in range(1, len(piece))
        if piece[:split] in piece_to_id and piece[split:] in piece_to_id
    }
    pairs = sorted(merges)
    step_ranks, firsts, lasts, matchable = _build_merge_histories(
        piece_to_id, merges, vocab_size
    )
    return Vocabulary(
        surfaces=pa.array(
            [_get_surface_bytes(model, i) for i in range(vocab_size)], pa.large_binary()
        ),
        marked=np.array(
            [model.id_to_piece(i).startswith(SPACE_MARK) for i in range(vocab_size)]
        ),
        matchable=matchable,
        byte_pieces=np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        ),
        pairs=np.array([left << 32 | right for left, right in pairs]),
        pair_ranks=np.array([merges[pair][0] for pair in pairs], np.int32),
        ranks=step_ranks,
        firsts=firsts,
        lasts=lasts,
    )


def _validate_model(model: SentencePieceProcessor, piece_to_id: dict[str, int]) -> None:
    probe = " A  \N{LATIN SMALL LIGATURE FI}\t"
    requirements = {
        "byte fallback": model.is_byte(model.piece_to_id("<0x00>")),
        "merge ranks as scores": all(
            float(model.get_score(i)).is_integer() for i in piece_to_id.values()
        ),
        "no normalisation": model.normalize(probe)
        == f" {probe}".replace(" ", SPACE_MARK),
        "no piece that spans words": not any(
            " " in piece.lstrip(" ") for piece in piece_to_id
        ),
        "a piece for each character of a piece": set("".join(piece_to_id))
        <= piece_to_id.keys(),
        "no unused pieces": not any(model.is_unused(i) for i in piece_to_id.values()),
        "no user-defined pieces": sum(
            model.get_score(i) == 0 for i in piece_to_id.values()
        )
        <= 1,
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model must have {', '.join(unmet)}")


def _get_surface_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes.fromhex(piece[3:-1])
    if model.is_control(piece_id):
        return b""
    return (
        _UNKNOWN_SURFACE
        if model.is_unknown(piece_id)
        else piece.replace(SPACE_MARK, " ")
    ).encode()


def _build_merge_histories(
    piece_to_id: dict[str, int], merges: Merges, vocab_size: int
) -> tuple[np.ndarray, ...]:
    """Build the ``ranks``, ``firsts``, ``lasts`` and ``matchable`` arrays of a ``Vocabulary``."""
    histories = np.full(
        (3, vocab_size, max(map(len, piece_to_id))), _NO_MERGE_RANK, np.int32
    )
    matchable = []
    for piece, piece_id in sorted(piece_to_id.items()):
        word = [piece_to_id[character] for character in piece]
        ranks, firsts, lasts = [], word[:1], word[-1:]
        for rank, symbol, start, stop in iter_merge_steps(word, merges):
            ranks.append(rank)
            firsts.append(symbol if start == 0 else firsts[-1])
            lasts.append(symbol if stop == len(word) else lasts[-1])
        if firsts[-1] == piece_id:
            histories[:, piece_id, : len(word)] = (
                [*ranks, _NO_MERGE_RANK],
                firsts,
                lasts,
            )
            matchable.append(piece_id)
    return *histories, np.array(matchable, np.int32)
