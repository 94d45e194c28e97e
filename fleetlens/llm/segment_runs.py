"""Index runs of adjacent segments across many lines, and probe the index with substrings of other lines.

A segment can only shift slightly, so each run is matched against one strip of the probe lines, using tables that fit
in the CPU cache. One lookup in the first table rejects nearly all substrings: each segment's slot is a Bloom filter
of the half-segments that follow it. Keys and tables use only the low byte of each character.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from fleetlens.llm.batches import sizes_to_offsets, to_code_points

# Approximate number of characters, candidates or sketch bytes processed per chunk.
CHUNK_SIZE = 2**18
# Approximate number of segments or keys indexed per batch.
_INDEX_BATCH_SIZE = 2**16
# Target total segments per run. Strips overlap, so a run also has a minimum count and fraction of each line's segments.
_RUN_SEGMENTS = 2**18
_LEAST_SEGMENTS = 10
_LEAST_SHARE = 0.3
# Sentinel start position for a substring that occurs more than once in a line.
ANY_POSITION = -1
_MIXER_32 = np.uint32(0x9E3779B1)
_MIXER_64 = np.uint64(0x9E3779B97F4A7C15)

# Parallel arrays of equal length.
Columns = tuple[np.ndarray, ...]


class PaddedLineBuffer:
    """Concatenated lines, each padded because the key of its last segment may read past the end of the line."""

    def __init__(
        self,
        lines: np.ndarray,
        lengths: np.ndarray,
        groups: np.ndarray,
        characters_per_edit: int,
    ) -> None:
        padding = "\n" * ((characters_per_edit + 1) // 2)
        self.lengths = lengths
        self.groups = groups
        self.starts = sizes_to_offsets(lengths + len(padding))
        self.allowances = lengths // characters_per_edit
        # Over-allocate, since reads of strips and following segments ignore line boundaries.
        self.octets = np.zeros(
            self.starts[-1] + lengths.max() + 8 * (characters_per_edit + 1), np.uint8
        )
        for rows in split_into_chunks(np.arange(len(lines)), lengths):
            code_points = to_code_points(padding.join([*lines[rows], ""]))
            self.octets[self.starts[rows[0]] :][: len(code_points)] = code_points
        # Sliding-window views that read the 4 or 8 bytes at each offset as one integer.
        self.quads, self.windows = (
            np.ndarray(len(self.octets) - 7, dtype, self.octets, strides=(1,))
            for dtype in ("<u4", "<u8")
        )

    def strip(self, rows: np.ndarray, start: int, size: int) -> np.ndarray:
        """Return the ``quads`` at ``size`` consecutive offsets from ``start``, with one column per line in ``rows``."""
        spans = np.ndarray(
            len(self.octets) - size - 2, f"V{size + 3}", self.octets, strides=(1,)
        )
        return np.ndarray(
            (size, len(rows)),
            "<u4",
            spans[self.starts[rows] + start],
            strides=(1, size + 3),
        ).copy()


class SegmentRun:
    """Index of the equal-width segments at ``segment_indices``, with two keys per segment.

    Keys are written to ``keys`` in place, sorted by hash, then segment index, then line.
    """

    def __init__(
        self,
        text: PaddedLineBuffer,
        cuts: np.ndarray,
        segment_indices: np.ndarray,
        keys: np.ndarray,
    ) -> None:
        self.numbers = segment_indices
        self.cuts = cuts[segment_indices]
        self.keys = keys
        self.width = int(cuts[segment_indices[0] + 1] - cuts[segment_indices[0]])
        self.line_bits, self.low_bits = key_bits(text)
        # Offsets of the next segment's first half, its second half, and its second half after a deletion or insertion.
        midpoint = (self.width + 1) // 2
        self.piece = self.width // 2
        self.offsets = self.width + np.array([0, midpoint, midpoint - 1, midpoint + 1])
        counts = run_sizes(text, segment_indices)
        lines = np.flatnonzero(counts)
        self.shortest = int(text.lengths[lines].min())
        self.longest = int(text.lengths[lines].max())
        self.lacking = np.full(1 << (len(keys) // 2).bit_length(), 2**32 - 1, np.uint32)
        bounds = sizes_to_offsets(counts)
        for rows in split_into_chunks(lines, counts, _INDEX_BATCH_SIZE):
            line, index_in_run = repeat_indices(counts[rows])
            line = rows[line]
            positions = text.starts[line] + self.cuts[index_in_run]
            segments = self._segment_hashes(text.quads, positions, text.groups[line])
            halves = [
                _hash_substrings(text.quads[offset:], positions, self.piece)
                for offset in self.offsets[:2]
            ]
            _clear_flags(
                self.lacking,
                self._slots(segments),
                _bloom_masks(halves[0]) | _bloom_masks(halves[1]),
            )
            entries = (segment_indices[index_in_run] << self.line_bits | line).view(
                np.uint64
            )
            for kind, key_slice in enumerate(
                keys[2 * bounds[rows[0]] : 2 * bounds[rows[-1] + 1]].reshape(2, -1)
            ):
                np.bitwise_or(
                    self._key_hashes(segments, halves[kind], kind),
                    entries,
                    out=key_slice,
                )
        keys.sort()
        self._survey(counts)

    def _survey(self, counts: np.ndarray) -> None:
        """Build the ``known`` key bitmap, and flag in ``alone`` the segments whose key hashes are both unique."""
        self.known = np.zeros(2 << len(self.keys).bit_length(), np.uint8)
        # The last row is a sentinel for all unindexed lines.
        self.alone = np.arange(len(self.numbers)) < np.append(counts, 0)[:, None]
        for start in range(0, len(self.keys), _INDEX_BATCH_SIZE):
            keys = self.keys[start : start + _INDEX_BATCH_SIZE + 1]
            bits = self._known_bits(keys)
            bitmap_slice = self.known[bits[0] >> 3 : (bits[-1] >> 3) + 1]
            is_set = np.zeros(8 * len(bitmap_slice), bool)
            is_set[bits - (bits[0] & ~7)] = True
            bitmap_slice |= np.packbits(is_set, bitorder="little")
            shared = np.flatnonzero((keys[1:] ^ keys[:-1]) >> self.low_bits == 0)
            line, segment_index = unpack_keys(
                keys[np.concatenate([shared, shared + 1])],
                self.line_bits,
                self.low_bits,
            )
            self.alone[line, segment_index - self.numbers[0]] = False

    def probes(
        self, text: PaddedLineBuffer, by_length: np.ndarray, row_to_line: np.ndarray
    ) -> Iterator[Columns]:
        """Yield each matching substring's row and start, and the range of matching keys within its shift limit.

        ``row_to_line`` maps each row to its line in the index, or to -1 if it is not indexed.
        """
        for keys, row, positions in coalesce_chunks(
            self._sifted(text, by_length, row_to_line)
        ):
            # Lookups are several times faster on nearly sorted keys, and ``sort`` is much faster than ``argsort``.
            index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
            order = (
                np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64))
                & index_mask
            ).view(np.int64)
            keys, positions = keys[order], positions[order]
            low, high = (
                keys | (idx << self.line_bits).view(np.uint64)
                for idx in self._numbers_in_reach(positions)
            )
            first = np.searchsorted(self.keys, low)
            hits = np.flatnonzero(
                (first < len(self.keys)) & (self.keys.take(first, mode="clip") < high)
            )
            first, high = first[hits], high[hits]
            end = first + 1
            has_multiple = self.keys.take(first + 1, mode="clip") < high
            end[has_multiple] = np.searchsorted(self.keys, high[has_multiple])
            yield row[order[hits]], positions[hits], first, end

    def _numbers_in_reach(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each position, the range of segments whose shift would not exceed their index."""
        stop = self.numbers[-1] + 1
        # Start of each substring if all segments before the run had this run's width.
        normalized = positions + (self.numbers[0] * self.width - self.cuts[0])
        low = -(-normalized // (self.width + 1))
        high = normalized // (self.width - 1) + 1 if self.width > 1 else stop
        has_position = positions != ANY_POSITION
        return np.minimum(low, stop) * has_position, np.where(
            has_position, np.minimum(high, stop), stop
        )

    def _sifted(
        self, text: PaddedLineBuffer, by_length: np.ndarray, row_to_line: np.ndarray
    ) -> Iterator[Columns]:
        """Yield the key, row and start of substrings that pass both the Bloom filter and the key bitmap."""
        sizes = np.minimum(
            text.lengths, len(self.numbers) * self.width + text.allowances
        )
        eligible_rows = by_length[
            text.lengths[by_length] >= self.cuts[0] - self.numbers[0] + self.width
        ]
        for rows in split_into_chunks(eligible_rows, sizes):
            start, size = self._reach(text, rows)
            if not size:
                continue
            halves_end = size + int(self.offsets[-1])
            candidates = []
            quads = text.strip(rows, start, halves_end + max(self.piece - 4, 0))
            segments = self._segment_hashes(quads, slice(size), text.groups[rows])
            halves = _hash_substrings(quads, slice(self.width, halves_end), self.piece)
            absent_bits = self.lacking.take(self._slots(segments), mode="clip")
            flags = _bloom_masks(halves)
            in_strip = np.flatnonzero((self.cuts >= start) & (self.cuts < start + size))
            is_shared = ~self.alone.take(row_to_line[rows], axis=0).T[in_strip]
            for kind, offset in enumerate((self.offsets - self.width).tolist()):
                is_hit = flags[offset : offset + size] & absent_bits == 0
                if kind < 2:
                    # An indexed line always matches its own keys, so only look up the ones it shares.
                    is_hit[self.cuts[in_strip] - start] &= is_shared
                hits = np.flatnonzero(is_hit)
                keys = self._key_hashes(
                    segments.take(hits, mode="clip"),
                    halves[offset:].take(hits, mode="clip"),
                    kind,
                )
                bits = self._known_bits(keys)
                known = np.flatnonzero(
                    self.known.take(bits >> 3, mode="clip")
                    >> (bits.astype(np.uint8) & 7)
                    & 1
                    != 0
                )
                candidates.append((keys.take(known), hits.take(known)))
            keys, hits = map(np.concatenate, zip(*candidates, strict=True))
            positions = hits // len(rows)
            yield _deduplicate_probes(
                keys, rows.take(hits - positions * len(rows)), start + positions
            )

    def _reach(self, text: PaddedLineBuffer, rows: np.ndarray) -> tuple[int, int]:
        """Return the start and size of the search window for an unedited segment in ``rows``, sorted by length.

        That segment has as many edits as segments before it, and at most the remaining edit budget after it.
        """
        min_len, max_len = text.lengths[rows[[0, -1]]]
        budget = text.allowances[rows[-1]] - self.numbers
        lower = self.cuts + np.maximum(-self.numbers, min_len - self.longest - budget)
        upper = np.minimum(
            self.cuts + np.minimum(self.numbers, max_len - self.shortest + budget),
            max_len - self.width,
        )
        is_feasible = (budget >= 0) & (lower <= upper)
        if not is_feasible.any():
            return 0, 0
        start = int(lower[is_feasible].min())
        return start, int(upper[is_feasible].max()) + 1 - start

    def _segment_hashes(
        self, quads: np.ndarray, positions: np.ndarray | slice, groups: np.ndarray
    ) -> np.ndarray:
        hashes = _hash_substrings(quads, positions, self.width)
        if groups.any():
            hashes += groups.astype(np.uint32) * _MIXER_32
        return hashes

    def _key_hashes(
        self, segments: np.ndarray, halves: np.ndarray, kind: int
    ) -> np.ndarray:
        """Combine segment hashes with the half-segment hashes at one of the ``offsets``, leaving the low bits zero."""
        keys = (~segments if kind else segments).astype(np.uint64)
        keys <<= 32
        keys |= halves ^ segments
        keys *= _MIXER_64
        keys &= 2**64 - 2**self.low_bits
        return keys

    def _slots(self, segments: np.ndarray) -> np.ndarray:
        return (segments >> 33 - len(self.lacking).bit_length()).astype(np.intp)

    def _known_bits(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> max(62 - len(self.known).bit_length(), self.low_bits)).view(
            np.int64
        )


def segment_cuts(text: PaddedLineBuffer, characters_per_edit: int) -> np.ndarray:
    """Return the segment boundaries shared by all lines: every start offset, then the final end offset.

    A line has one more segment than its edit budget, so some must be narrower than ``characters_per_edit``. Narrow
    segments produce more false positives, so they go first, where the possible shift is smallest.
    """
    min_width = (text.lengths // (text.allowances + 1)).min()
    indices = np.arange(text.allowances.max() + 2)
    n_narrow = -(-characters_per_edit // (characters_per_edit - min_width))
    return indices * characters_per_edit - np.minimum(indices, n_narrow) * (
        characters_per_edit - min_width
    )


def iter_run_segment_indices(cuts: np.ndarray, n_lines: int) -> Iterator[np.ndarray]:
    """Yield the segment indices of each run."""
    n_segments = len(cuts) - 1
    max_run_size = max(
        _RUN_SEGMENTS // n_lines, _LEAST_SEGMENTS, int(n_segments * _LEAST_SHARE)
    )
    for start, end in pairwise([0, *np.flatnonzero(np.diff(cuts, 2)) + 1, n_segments]):
        yield from np.array_split(
            np.arange(start, end), -((start - end) // max_run_size)
        )


def run_sizes(text: PaddedLineBuffer, segment_indices: np.ndarray) -> np.ndarray:
    """Return the number of segments each line has in the run."""
    return np.clip(text.allowances + 1 - segment_indices[0], 0, len(segment_indices))


def key_bits(text: PaddedLineBuffer) -> tuple[int, int]:
    """Return the number of low key bits used for the line, and for the line and segment index together."""
    line_bits = len(text.lengths).bit_length()
    return line_bits, line_bits + int(text.allowances.max() + 1).bit_length()


def unpack_keys(
    keys: np.ndarray, line_bits: int, low_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extract the line and segment index from each key."""
    entries = keys.view(np.int64) & 2**low_bits - 1
    return entries & 2**line_bits - 1, entries >> line_bits


def split_into_chunks(
    rows: np.ndarray, lengths: np.ndarray, size: int = CHUNK_SIZE
) -> list[np.ndarray]:
    """Split ``rows`` into consecutive chunks whose ``lengths`` sum to roughly ``size``."""
    return (
        np.split(rows, np.flatnonzero(np.diff(np.cumsum(lengths[rows]) // size)) + 1)
        if len(rows)
        else []
    )


def coalesce_chunks(chunks: Iterable[Columns]) -> Iterator[Columns]:
    """Concatenate consecutive chunks until they reach ``CHUNK_SIZE`` rows. The last result may be smaller."""
    pending, size = [], 0
    for chunk in chunks:
        pending.append(chunk)
        size += len(chunk[0])
        if size >= CHUNK_SIZE:
            yield tuple(map(np.concatenate, zip(*pending, strict=True)))
            pending, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*pending, strict=True)))


def mask(characters: int) -> np.uint64:
    """Return a bitmask that selects the first ``characters`` bytes of an 8-byte window."""
    return np.uint64(256 ** min(characters, 8) - 1)


def repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and the zero-based ordinal of each repeat."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - np.repeat(
        sizes_to_offsets(counts)[:-1], counts
    )


def _deduplicate_probes(
    keys: np.ndarray, row: np.ndarray, positions: np.ndarray
) -> Columns:
    """Collapse probes with the same row and key into one at ``ANY_POSITION``. A few duplicates may remain."""
    slot_bits = len(keys).bit_length() + 1
    indices = np.arange(len(keys))
    slots = ((keys + row.view(np.uint64) * _MIXER_64) >> 64 - slot_bits).view(np.int64)
    hash_table = np.empty(2**slot_bits, np.int64)
    hash_table[slots] = indices
    canonical = hash_table.take(slots)
    is_duplicate = (
        (canonical != indices)
        & (keys.take(canonical) == keys)
        & (row.take(canonical) == row)
    )
    positions[canonical[is_duplicate]] = ANY_POSITION
    keep_indices = np.flatnonzero(~is_duplicate)
    return keys[keep_indices], row[keep_indices], positions[keep_indices]


def _clear_flags(table: np.ndarray, slots: np.ndarray, flags: np.ndarray) -> None:
    """Clear ``flags`` at ``slots``. Fancy-index assignment keeps one write per slot, so lost updates are reapplied."""
    table[slots] = table.take(slots) & ~flags
    lost_updates = np.flatnonzero(table.take(slots) & flags != 0)
    np.bitwise_and.at(table, slots[lost_updates], ~flags[lost_updates])


def _hash_substrings(
    quads: np.ndarray, positions: np.ndarray | slice, width: int
) -> np.ndarray:
    """Compute 32-bit hashes of the substrings of length ``width``. The high bits are the best mixed."""
    hashes = (
        quads[positions] if width >= 4 else quads[positions] & np.uint32(mask(width))
    ) * _MIXER_32
    for offset in range(4, width, 4):
        hashes += quads[min(offset, width - 4) :][positions]
        hashes *= _MIXER_32
    return hashes


def _bloom_masks(hashes: np.ndarray) -> np.ndarray:
    """Return a 32-bit Bloom filter mask for each hash, with up to two bits set."""
    first_bit, second_bit = hashes >> 27, hashes >> 22
    second_bit &= 31
    flags = np.left_shift(np.uint32(1), first_bit, out=first_bit)
    flags |= np.left_shift(np.uint32(1), second_bit, out=second_bit)
    return flags
