"""Int8 quantisation of unit vectors, with error bounds for candidate filtering without false negatives.

Write a unit vector as ``u = q + r``, with ``q`` its quantised form and ``e`` the norm of the residual ``r``. Then
``u.v - q_u.q_v = r_u.v + q_u.r_v``, which is at most ``e_u + (1 + e_u) e_v`` by the Cauchy-Schwarz inequality.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEVELS = 127
# Up to this many dimensions, dot products of codes are exact in float32.
_MAX_EXACT_FLOAT32_DIMS = 2**24 // _LEVELS**2
# Safety margin, well above the float32 rounding error for a bound near 1.
_ROUNDING_TOLERANCE = 1e-5
_STRIP_PAIRS = 1 << 19


class QuantisedVectors(NamedTuple):
    """Quantised unit vectors, where vector ``i`` lies within ``errors[i]`` of ``codes[i] * scales[i]``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which preserves precision, so that squaring cannot overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1))
    return np.ldexp(vectors, -exponents[:, None])


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Normalise finite, nonzero vectors and quantise them to int8."""
    unit_vectors = rescale_vectors(vectors)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    scales = (np.abs(unit_vectors).max(axis=1) / _LEVELS).astype(np.float32)
    codes = np.rint(unit_vectors / scales[:, None])
    errors = (
        np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        + _ROUNDING_TOLERANCE
    )
    return QuantisedVectors(codes.astype(np.int8), scales, errors.astype(np.float32))


def cosine_upper_bounds(left: QuantisedVectors, right: QuantisedVectors) -> np.ndarray:
    """Return an upper bound on the cosine similarity of each pair of left and right vectors."""
    exact_dtype = (
        np.float32 if left.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
    )
    bounds = left.codes.astype(exact_dtype) @ right.codes.astype(exact_dtype).T
    bounds *= left.scales[:, None]
    bounds *= right.scales
    bounds += left.errors[:, None]
    bounds += np.outer(1 + left.errors, right.errors)
    return bounds


def iter_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right indices of pairs whose cosine similarity may reach ``threshold``, in bounded batches."""
    batch_size = max(_STRIP_PAIRS // len(right.codes), 1)
    for start in range(0, len(left.codes), batch_size):
        batch = QuantisedVectors(*(field[start : start + batch_size] for field in left))
        rows, columns = np.divmod(
            np.flatnonzero(cosine_upper_bounds(batch, right) >= threshold),
            len(right.codes),
        )
        yield start + rows, columns
