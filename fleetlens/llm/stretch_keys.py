"""Minimizer-based blocking keys for matching long lines that share an unedited span of text.

Probing a shuffled index with every substring of a long line is too expensive, and ten-character segments would cause
chance matches throughout a large corpus. Instead, each span of a few segments is keyed by its minimizer, the smallest
hash among its substrings. Adjacent spans usually share a minimizer, so a few keys are enough to index and probe all
spans of a line at every offset.

A label packs a key (the minimizer hash and the line's length class) with two one-byte measures: the line's length and
the substring's offset from the line's centre. For similar lines, neither measure differs by more than the edit budget.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from fleetlens.llm.batches import sizes_to_offsets, flatten_bytes

# Mask for a label's two measures. A label with these bits unset is a wildcard that matches all labels with its key.
MEASURES_MASK = np.uint64(2**16 - 1)
# Measures are quantised in units of 1 / _PARTS of the minimum length in their class.
_PARTS = 40
# Maximum number of characters hashed per batch, so that the hashes stay in the CPU cache.
_HASH_BATCH_SIZE = 2**18
_MIXER_32 = 0x9E3779B1
_MIXER_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinimizerConfig:
    """Minimizer settings: a span covers up to ``window`` substrings of up to ``key_width`` bytes, less in short lines.

    By default a span is 15 bytes for lines of 32 to 63 characters, and 24, 40, 66 and at most 79 for longer classes.
    Narrower keys tolerate denser edits, but boilerplate phrases then produce many false positives.
    """

    key_width: int = 40
    window: int = 40

    def __post_init__(self) -> None:
        if self.key_width < 2 or self.window < 1:
            raise ValueError("key_width must be at least 2, and window at least 1")

    def shape(self, length_class: int) -> tuple[int, int]:
        """Return the key width and window size for lines whose length has a bit length of ``length_class``."""
        min_length = 2 ** (length_class - 1)
        return min(isqrt(5 * min_length), self.key_width, min_length), min(
            max(min_length // 8, 1), self.window
        )

    def size(self, length: int) -> int:
        """Return the span length that a line of ``length`` must share with a longer one to get compatible labels."""
        return sum(self.shape(length.bit_length())) - 1


def compute_minimizer_labels(
    lines: pa.Array,
    lengths: np.ndarray,
    stretches: MinimizerConfig,
    characters_per_edit: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the labels for all spans in ``lines``, and the line index of each label.

    A line that could match one in the next lower length class gets labels for both classes.
    """
    line_classes = np.frexp(lengths)[1]
    min_classes = np.frexp(lengths - lengths // (characters_per_edit + 1))[1]
    labels, line_indices = [], []
    for length_class in np.union1d(line_classes, min_classes).tolist():
        rows = np.flatnonzero(
            (line_classes == length_class) | (min_classes == length_class)
        )
        for batch in np.array_split(
            rows, min((len(rows) << length_class) // _HASH_BATCH_SIZE + 1, len(rows))
        ):
            keys, local_indices, offsets = _find_minimizers(
                lines.take(batch), lengths[batch], *stretches.shape(length_class)
            )
            length = lengths[batch][local_indices]
            length_bins, offset_bins = (
                measure * _PARTS >> length_class - 1
                for measure in (length, 2 * offsets - length)
            )
            low_bits = (length_class << 16 | length_bins << 8 | offset_bins + 128).view(
                np.uint64
            )
            labels.append((keys ^ keys >> 29) * _MIXER_64 >> 21 << 21 | low_bits)
            line_indices.append(batch[local_indices])
    return np.concatenate(labels), np.concatenate(line_indices)


def class_lengths(labels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each label's length class."""
    return 3 << (labels >> 16 & 31).astype(np.int64) >> 2


def find_compatible_runs(
    labels: np.ndarray, characters_per_edit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the sorted ``labels`` that share a key, grouped into runs, and each run's start offset.

    A key's labels are split only where a gap in a measure exceeds the edit budget, so compatible labels stay together.
    """
    same_key = np.concatenate([[False], labels[1:] ^ labels[:-1] <= MEASURES_MASK])
    shared_indices = np.flatnonzero(same_key | np.roll(same_key, -1))
    continues_run = same_key[shared_indices]
    length_bins, offset_bins = np.divmod(
        (labels[shared_indices] & MEASURES_MASK).astype(np.int64), 256
    )
    has_wildcard = (length_bins[~continues_run] == 0)[np.cumsum(~continues_run) - 1]

    def is_within_budget(measures: np.ndarray, length: np.ndarray) -> np.ndarray:
        return has_wildcard | (
            np.diff(measures, prepend=0) <= length // characters_per_edit + 1
        )

    continues_run &= is_within_budget(length_bins, np.roll(length_bins, 1))
    run_ids = np.cumsum(~continues_run) - 1
    order = np.argsort(run_ids << 8 | offset_bins, kind="stable")
    continues_run &= is_within_budget(
        offset_bins[order], length_bins[~np.roll(continues_run, -1)][run_ids]
    )
    return shared_indices[order], np.flatnonzero(~continues_run)


def _find_minimizers(
    lines: pa.Array, lengths: np.ndarray, width: int, window: int
) -> tuple[np.ndarray, ...]:
    """Return the 64-bit key, line index and character offset of each substring with the minimum hash in a window."""
    data, byte_offsets = flatten_bytes(lines)
    hashes = data * np.uint32(_MIXER_32)
    for step in _doubling_steps(width):
        partial_hashes = hashes
        hashes = hashes[:-step] * np.uint32(pow(_MIXER_32, step, 2**32))
        hashes += partial_hashes[step:]
    minima = hashes
    for shift in _doubling_steps(window):
        minima = np.minimum(minima[:-shift], minima[shift:])
    # Mask out windows that cross a line boundary.
    minima = np.concatenate(
        [
            np.zeros(window - 1, np.uint32),
            minima,
            np.zeros(window + width - 2, np.uint32),
        ]
    )
    sliding_window_view(minima, window + width - 2, writeable=True)[
        byte_offsets[1:] + 1 - width
    ] = 0
    for shift in _doubling_steps(window):
        minima = np.maximum(minima[:-shift], minima[shift:])
    starts = np.flatnonzero(hashes == minima[: len(hashes)])
    line_indices = np.repeat(
        np.arange(len(lines)), np.diff(np.searchsorted(starts, byte_offsets))
    )
    continuation_bytes = np.flatnonzero(data.view(np.int8) < -64)
    char_offsets = (
        starts
        - np.searchsorted(continuation_bytes, starts)
        - sizes_to_offsets(lengths)[line_indices]
    )
    return (
        partial_hashes[starts].astype(np.uint64) << 32 | partial_hashes[starts + step],
        line_indices,
        char_offsets,
    )


def _doubling_steps(size: int) -> Iterator[int]:
    """Yield increments that grow a span from 1 to ``size``, at most doubling it each time."""
    span = 1
    while step := min(span, size - span):
        yield step
        span += step
