"""In-memory segment index over one task's block of long lines.

A line with an edit threshold of ``k`` is split into ``k + 1`` segments. Given a near duplicate, take the last segment
preceded by at least as many edits as segments. Those two counts are equal, the segment is unedited, and the ``m``
segments after it contain at most ``m`` edits. One half of the next segment is therefore also unedited, and a key that
combines the two produces few false positives.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np

from fleetlens.llm.batches import sizes_to_offsets, to_code_points
from fleetlens.llm.edit_distance import lines_up, pairs_within_edits
from fleetlens.llm.segment_runs import (
    ANY_POSITION,
    CHUNK_SIZE,
    Columns,
    PaddedLineBuffer,
    SegmentRun,
    split_into_chunks,
    coalesce_chunks,
    key_bits,
    mask,
    iter_run_segment_indices,
    run_sizes,
    segment_cuts,
    repeat_indices,
    unpack_keys,
)

# Approximate number of characters per batch of query lines.
_PROBE_BATCH_SIZE = 2**23
# Verification is quadratic in line length and becomes slower than sketching at around this length.
_ALWAYS_SKETCH_THRESHOLD = 2**10
# Number of segments to check after a matching segment before comparing the full lines.
_FOLLOWING = 3

# Parallel arrays of row indices: (later, earlier).
_Pairs = tuple[np.ndarray, np.ndarray]


class LineBlock:
    """Index over lines sorted by corpus position. A query only matches lines in the group it searches."""

    def __init__(
        self, lines: np.ndarray, characters_per_edit: int, groups: np.ndarray | int = 0
    ) -> None:
        lengths, groups = _lengths(lines), np.broadcast_to(groups, len(lines))
        classes = np.log(lengths / lengths.min()).astype(int)
        self._lines, self._groups = lines, groups
        self._rows = [
            np.flatnonzero(classes == length_class)
            for length_class in np.unique(classes)
        ]
        self._indexes = [
            _SegmentIndex(lines[rows], groups[rows], characters_per_edit)
            for rows in self._rows
        ]

    def own_copies(self) -> np.ndarray:
        """Return a mask of indexed lines that are near duplicates of an earlier line in the same group."""
        return self.search(self._lines, np.arange(len(self._lines)), self._groups)

    def search(
        self,
        lines: np.ndarray,
        before: np.ndarray,
        groups: np.ndarray | int = 0,
        copies: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return a mask of query lines that are near duplicates of an earlier indexed line.

        ``before`` holds the number of indexed lines preceding each query line. If ``copies`` is given, it is updated
        in place to flag indexed lines that are near duplicates of an earlier query line.
        """
        lengths = _lengths(lines)
        groups = np.broadcast_to(groups, len(lines))
        matched = np.zeros(len(lines), bool)
        for index_rows, index in zip(self._rows, self._indexes, strict=True):
            ranks = np.searchsorted(index_rows, before)
            index.matched[: len(index_rows)] = (
                True if copies is None else copies[index_rows]
            )
            eligible_rows = np.flatnonzero(
                (lengths >= index.shortest) & (lengths <= index.longest)
            )
            for rows in split_into_chunks(eligible_rows, lengths, _PROBE_BATCH_SIZE):
                matched[rows] |= index.later_copies(
                    lines[rows], ranks[rows], groups[rows]
                )
            if copies is not None:
                copies[index_rows] = index.matched[: len(index_rows)]
        return matched


class _SegmentIndex:
    """Segment keys for ``size`` lines of similar length, stored as consecutive segment runs.

    Query lines occupy the rows after the indexed lines. Keys and filters use only the last byte of each character.
    """

    def __init__(
        self, lines: np.ndarray, groups: np.ndarray, characters_per_edit: int
    ) -> None:
        lengths = _lengths(lines)
        segment_counts = lengths // characters_per_edit + 1
        self.size = len(lines)
        self.characters_per_edit = characters_per_edit
        self.shortest = int(lengths.min() - lengths.min() // (characters_per_edit + 1))
        self.longest = int(lengths.max() + segment_counts.max() - 1)
        padding = (0, _PROBE_BATCH_SIZE // self.shortest + 1)
        self.lines, self.lengths, self.groups = (
            np.pad(values, padding) for values in (lines, lengths, groups)
        )
        self.before, self.matched = np.zeros_like(self.lengths), np.zeros(
            len(self.lines), bool
        )
        self.unsure = np.empty((2, 0), np.int64)
        # Longer lines share more short n-grams by chance, so their sketches use longer n-grams.
        self.sketch_width = min(
            round(np.log(lengths.max()) / np.log(3)), 3 * characters_per_edit // 4
        )
        self.sketch_bits = min(max(int(lengths.max() * 6).bit_length(), 6), 28)
        self.sketches = np.empty(
            (len(self.lines), 2**self.sketch_bits // 64), np.uint64
        )
        self.bits_set = np.zeros(len(self.lines), np.int32)
        self.text = PaddedLineBuffer(lines, lengths, groups, characters_per_edit)
        self.cuts, self.key_bits = segment_cuts(
            self.text, characters_per_edit
        ), key_bits(self.text)
        run_segments = list(iter_run_segment_indices(self.cuts, self.size))
        self.run_starts = sizes_to_offsets(
            [2 * run_sizes(self.text, run).sum() for run in run_segments]
        )[:-1]
        self.keys = np.empty(2 * segment_counts.sum(), np.uint64)
        runs_with_keys = zip(
            run_segments, np.split(self.keys, self.run_starts[1:]), strict=True
        )
        self.runs = [
            SegmentRun(self.text, self.cuts, run, keys) for run, keys in runs_with_keys
        ]

    def later_copies(
        self, lines: np.ndarray, before: np.ndarray, groups: np.ndarray
    ) -> np.ndarray:
        """Flag the later line of each near-duplicate pair in ``matched`` and return the query lines' flags."""
        rows = self.size + np.arange(len(lines))
        seen_pairs = np.empty(0, np.int64)
        self.lines[rows], self.lengths[rows] = lines, _lengths(lines)
        (
            self.before[rows],
            self.groups[rows],
            self.matched[rows],
            self.bits_set[rows],
        ) = (before, groups, False, 0)
        for candidates in self._candidates(rows):
            pairs = np.setdiff1d(
                self._plausible(*candidates), seen_pairs, assume_unique=True
            )
            seen_pairs = np.concatenate([seen_pairs, pairs])[-CHUNK_SIZE:]
            later, earlier = np.divmod(pairs, len(self.lines))
            # Exclude self-matches, since a line may be indexed in several groups.
            is_distinct = self.lines[later] != self.lines[earlier]
            later = later[is_distinct]
            earlier = earlier[is_distinct]
            pairs_per_row = 1
            while len(later):
                in_batch = (
                    np.arange(len(later)) - np.searchsorted(later, later)
                    < pairs_per_row
                )
                self._line_up(later[in_batch], earlier[in_batch])
                pending = ~in_batch & ~self.matched[later]
                later = later[pending]
                earlier = earlier[pending]
                pairs_per_row = 8 * pairs_per_row
        self._verify()
        return self.matched[rows]

    def _line_up(self, later: np.ndarray, earlier: np.ndarray) -> None:
        """Flag the later line of pairs that pass the fast alignment check; queue the rest for batch verification."""
        max_edits = self._allowed(later, earlier).tolist()
        self.matched[
            later[
                np.fromiter(
                    map(lines_up, self.lines[later], self.lines[earlier], max_edits),
                    bool,
                )
            ]
        ] = True
        self.unsure = np.hstack(
            [self.unsure, np.stack([later, earlier])[:, ~self.matched[later]]]
        )
        if self.lengths[self.unsure[0]].sum() >= CHUNK_SIZE:
            self._verify()

    def _verify(self) -> None:
        """Drain the ``unsure`` queue, flagging the later line of each pair within the edit threshold."""
        (later, earlier), self.unsure = (
            self.unsure[:, ~self.matched[self.unsure[0]]],
            self.unsure[:, :0],
        )
        for chunk in split_into_chunks(
            np.argsort(self.lengths[later]), self.lengths[later], 2 * CHUNK_SIZE
        ):
            first, second = later[chunk], earlier[chunk]
            is_match = pairs_within_edits(
                self.lines[first], self.lines[second], self._allowed(first, second)
            )
            self.matched[first[is_match]] = True

    def _allowed(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (
            np.minimum(self.lengths[first], self.lengths[second])
            // self.characters_per_edit
        )

    def _candidates(self, rows: np.ndarray) -> Iterator[_Pairs]:
        """Yield candidate batches covering every near-duplicate pair whose later line is still unmatched."""
        text = PaddedLineBuffer(
            self.lines[rows],
            self.lengths[rows],
            self.groups[rows],
            self.characters_per_edit,
        )
        cost = np.zeros(len(rows))
        done = np.zeros(len(self.lines), bool)
        # The first run finds most duplicates, which can then skip the remaining runs.
        stages = (
            coalesce_chunks(self._probes(rows, text, runs, done))
            for runs in (slice(1), slice(1, None))
        )
        for row, position, first, end in chain.from_iterable(stages):
            # Likewise, the first entry of each probe finds most duplicates, so check those in a single batch.
            yield self._fitting(text, row, position, first)
            first = first + 1
            # A repetitive line hits the same candidates many times, so a single full scan is cheaper.
            cost += np.bincount(row - self.size, end - first, len(rows)) / (
                1 + text.lengths // _ALWAYS_SKETCH_THRESHOLD
            )
            unmatched = np.flatnonzero(~self.matched[: self.size])
            for is_matched, index_rows in (
                (True, unmatched),
                (False, np.arange(self.size)),
            ):
                full_scan_rows = rows[
                    (self.matched[rows] == is_matched)
                    & (cost > len(index_rows))
                    & ~done[rows]
                ]
                done[full_scan_rows] = True
                yield from self._all_pairs(full_scan_rows, index_rows)
            while (pending := (first < end) & self._is_open(row, done)).any():
                row = row[pending]
                position = position[pending]
                first = first[pending]
                end = end[pending]
                entry_counts = np.minimum(end - first, max(CHUNK_SIZE // len(row), 1))
                probe, offset = repeat_indices(entry_counts)
                yield self._fitting(
                    text, row[probe], position[probe], first[probe] + offset
                )
                first = first + entry_counts

    def _is_open(self, rows: np.ndarray, done: np.ndarray) -> np.ndarray:
        """Return a mask of query rows that could still be flagged or cause an indexed line to be flagged."""
        return ~(done[rows] | self.matched[rows] & self.matched[: self.size].all())

    def _all_pairs(self, rows: np.ndarray, index_rows: np.ndarray) -> Iterator[_Pairs]:
        for chunk in split_into_chunks(
            rows, np.broadcast_to(len(index_rows), len(self.lines))
        ):
            row, line = np.nonzero(self.groups[chunk, None] == self.groups[index_rows])
            row, line = chunk[row], index_rows[line]
            is_candidate = np.abs(
                self.lengths[row] - self.lengths[line]
            ) <= self._allowed(row, line)
            is_candidate &= ~self.matched[self._in_order(row, line)[0]]
            yield self._in_order(row[is_candidate], line[is_candidate])

    def _in_order(self, row: np.ndarray, line: np.ndarray) -> _Pairs:
        later = np.where(line < self.before[row], row, line)
        return later, row + line - later

    def _fitting(
        self,
        text: PaddedLineBuffer,
        row: np.ndarray,
        position: np.ndarray,
        entries: np.ndarray,
    ) -> _Pairs:
        """Return unresolved pairs whose match position and following text are consistent with the unedited segment."""
        line, segment = unpack_keys(self.keys[entries], *self.key_bits)
        suffix_len = self.lengths[line] - self.cuts[segment]
        has_position = position != ANY_POSITION
        len_diff = self.lengths[row] - self.lengths[line]
        min_edits = np.where(
            has_position,
            segment + np.abs(self.lengths[row] - position - suffix_len),
            np.abs(len_diff),
        )
        hits = np.flatnonzero(min_edits <= self._allowed(row, line))
        later, earlier = self._in_order(row[hits], line[hits])
        hits = hits[~self.matched[later] & (self.groups[later] == self.groups[earlier])]
        index_pos = self.text.starts[line[hits]] + self.cuts[segment[hits]]
        query_pos = text.starts[row[hits] - self.size] + position[hits]
        width = int(self.cuts[1])
        # If the following text also matches, the hit is not a chance collision.
        skip_filter = ~has_position[hits] | (
            self.text.windows[index_pos + 2 * width]
            == text.windows[query_pos + 2 * width]
        )
        accepted = hits[skip_filter]
        hits = hits[~skip_filter]
        index_pos = index_pos[~skip_filter]
        query_pos = query_pos[~skip_filter]
        # Each n-gram of the following segments with no match within the allowed shift implies an edit. No segment is
        # narrower than the first, so using its width never underestimates the edit threshold.
        ngram_size = max(width // 3, 1)
        edits = np.zeros(len(hits), np.int8)
        for offset in range(
            width, (_FOLLOWING + 1) * width - ngram_size + 1, ngram_size
        ):
            max_edits = (offset + ngram_size - 1) // width
            expected = self.text.windows[index_pos + offset]
            differences = (
                text.windows[
                    query_pos + offset + np.arange(-max_edits, max_edits + 1)[:, None]
                ]
                ^ expected
            )
            edits += (differences & mask(ngram_size)).all(axis=0) & (
                offset + ngram_size <= suffix_len[hits]
            )
            if not (keep := edits <= max_edits).all():
                hits = hits[keep]
                index_pos = index_pos[keep]
                query_pos = query_pos[keep]
                edits = edits[keep]
        hits = np.concatenate([hits, accepted])
        return self._in_order(row[hits], line[hits])

    def _probes(
        self, rows: np.ndarray, text: PaddedLineBuffer, runs: slice, done: np.ndarray
    ) -> Iterator[Columns]:
        """Yield the row, start position and index entry range of each substring that matches an indexed key."""
        own_rows = np.minimum(self.before[rows], self.size - 1)
        is_indexed = (self.lines[own_rows] == self.lines[rows]) & (
            self.groups[own_rows] == self.groups[rows]
        )
        length_order = np.argsort(text.lengths)
        index_rows = np.where(is_indexed, own_rows, -1)
        for run, start in zip(self.runs[runs], self.run_starts[runs], strict=True):
            length_order = length_order[self._is_open(rows[length_order], done)]
            for row, position, first, end in run.probes(text, length_order, index_rows):
                yield rows[row], position, start + first, start + end

    def _plausible(self, later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct pairs that pass the sketch filter, each encoded as one integer.

        If a line is below ``_ALWAYS_SKETCH_THRESHOLD`` and has a single candidate, their n-grams are compared
        directly, which is faster than building sketches.
        """
        pairs = np.sort(later * len(self.lines) + earlier)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        later = pairs // len(self.lines)
        is_first = np.diff(later, prepend=-1) > 0
        skip_sketch = (
            is_first
            & np.roll(is_first, -1)
            & (self.lengths[later] < _ALWAYS_SKETCH_THRESHOLD)
        )
        later, earlier = np.divmod(pairs[~skip_sketch], len(self.lines))
        needs_sketch = np.zeros(len(self.lines), bool)
        needs_sketch[later] = needs_sketch[earlier] = True
        for rows in split_into_chunks(
            np.flatnonzero(needs_sketch & (self.bits_set == 0)), self.lengths
        ):
            code_points = to_code_points("".join(self.lines[rows]))
            self.sketches[rows] = _compute_sketches(
                code_points, self.lengths[rows], self.sketch_width, self.sketch_bits
            )
            self.bits_set[rows] = np.bitwise_count(self.sketches[rows]).sum(axis=1)
        missing_bits = np.maximum(self.bits_set[later], self.bits_set[earlier])
        step = max(CHUNK_SIZE // self.sketches[0].nbytes, 1)
        for chunk in (
            slice(start, start + step) for start in range(0, len(later), step)
        ):
            shared = self.sketches.take(later[chunk], axis=0) & self.sketches.take(
                earlier[chunk], axis=0
            )
            missing_bits[chunk] -= np.bitwise_count(shared).sum(axis=1, dtype=np.int32)
        is_candidate = np.ones(len(pairs), bool)
        is_candidate[~skip_sketch] = missing_bits <= self.sketch_width * self._allowed(
            later, earlier
        )
        later, earlier = np.divmod(pairs, len(self.lines))
        for chunk in split_into_chunks(
            np.flatnonzero(skip_sketch), self.lengths[later], CHUNK_SIZE // 4
        ):
            is_candidate[chunk] = self._share_substrings(later[chunk], earlier[chunk])
        return pairs[is_candidate]

    def _share_substrings(self, later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Return a mask of pairs where the allowed edits can account for the n-grams found only in the later line."""

        def compute_slots(rows: np.ndarray) -> np.ndarray:
            code_points = to_code_points(
                "".join(self.lines[rows]) + "\n" * (self.sketch_width - 1)
            )
            return _slots(
                code_points, self.lengths[rows], self.sketch_width, self.sketch_bits
            ).astype(np.intp)

        seen = np.zeros(len(later) << self.sketch_bits, bool)
        lengths = self.lengths[later]
        seen[compute_slots(earlier)] = True
        shared_counts = np.add.reduceat(
            seen.take(compute_slots(later)),
            sizes_to_offsets(lengths)[:-1],
            dtype=np.int32,
        )
        return (
            lengths - self.sketch_width + 1 - shared_counts
            <= self.sketch_width * self._allowed(later, earlier)
        )


def _lengths(lines: np.ndarray) -> np.ndarray:
    return np.fromiter(map(len, lines), np.int64, len(lines))


def _slots(
    code_points: np.ndarray, lengths: np.ndarray, width: int, bits: int
) -> np.ndarray:
    """Return each n-gram's slot: the index of the line it starts in, followed by ``bits`` bits of its hash."""
    hashes = np.zeros(len(code_points) - width + 1, np.uint32)
    for offset in range(width):
        hashes ^= code_points[offset : offset + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    return (
        np.repeat(np.arange(len(lengths), dtype=np.uint32) << bits, lengths)[
            : len(hashes)
        ]
        | hashes >> 32 - bits
    )


def _salts(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint32) * np.uint32(0x85EBCA6B)


def _compute_sketches(
    code_points: np.ndarray, lengths: np.ndarray, width: int, bits: int
) -> np.ndarray:
    """Build an n-gram bitmap of size ``2**bits`` for each line. One edit clears at most ``width`` bits.

    Each occurrence of a repeated n-gram gets its own bit; otherwise all repetitive lines would look alike.
    """
    cross_line_starts = (np.cumsum(lengths)[:-1, None] - np.arange(1, width)).ravel()
    slots = np.sort(
        np.delete(_slots(code_points, lengths, width, bits), cross_line_starts)
    )
    seen = np.zeros(len(lengths) << bits, bool)
    seen[slots] = True
    repeats = np.flatnonzero(slots[1:] == slots[:-1])
    occurrence = (
        repeats
        + 1
        - np.maximum.accumulate(np.where(np.diff(repeats, prepend=-2) > 1, repeats, 0))
    )
    seen[
        slots[repeats]
        ^ _salts(_salts(occurrence) * (2 * (slots[repeats] & 2**bits - 1) + 1))
        >> 32 - bits
    ] = True
    return np.packbits(seen).view(np.uint64).reshape(len(lengths), -1)
