"""Hilbert curve sort keys that cluster documents with similar vocabulary."""

import numpy as np

from fleetlens.llm.batches import offsets_to_parent_indices

_KEY_BITS = 63
_HASH_BITS = 10


def compute_hilbert_keys(
    token_ids: np.ndarray, offsets: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Return a Hilbert key for each document, where ``offsets`` delimits the documents in ``token_ids``.

    Tokens are feature-hashed into a unit vector of square-root counts, which is randomly projected to ``dimensions``
    coordinates. The coordinates are approximately normal, so a logistic function spreads them over the grid.
    """
    num_docs = len(offsets) - 1
    num_buckets = 2**_HASH_BITS
    buckets = token_ids.astype(np.uint32) * np.uint32(0x9E3779B1) >> (32 - _HASH_BITS)
    counts = np.bincount(
        offsets_to_parent_indices(offsets).astype(np.int64) * num_buckets + buckets,
        minlength=num_docs * num_buckets,
    )
    vectors = np.sqrt(
        counts.reshape(num_docs, num_buckets) / np.maximum(np.diff(offsets), 1)[:, None]
    )
    directions = np.random.default_rng(seed).normal(size=(dimensions, num_buckets))
    # Unlike a matrix product, this sums each row in the same order regardless of the other rows in the batch.
    coordinates = np.stack(
        [(vectors * direction).sum(axis=1) for direction in directions]
    )
    bits = min(_KEY_BITS // dimensions, 16)
    return hilbert_index(
        ((2**bits - 1) / (1 + np.exp(-1.7 * coordinates))).astype(np.int64), bits
    )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of grid coordinates below ``2 ** bits``, using Skilling's transform."""
    axes = cells.copy()
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask
    index = np.zeros(cells.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            # Decode the Gray code: each output bit is the running XOR of the input bits.
            index = index << 1 | (index ^ axis >> bit) & 1
    return index
