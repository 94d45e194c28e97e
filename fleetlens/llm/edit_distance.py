"""Bounded Levenshtein distance checks for pairs of strings."""

from collections.abc import Iterator, Sequence
from itertools import starmap

import numpy as np

from fleetlens.llm.batches import sizes_to_offsets, to_code_points

# A single edit removes at most two bigrams and adds at most two.
SKETCH_BITS_PER_EDIT = 4
# Below this many pairs, checking them individually is faster than vectorizing.
_SMALL_BATCH_PAIRS = 16
# Columns processed per block before resolved pairs are dropped from the batch. Must fit in a one-byte counter.
_STRETCH = 64
# Greedy alignment sizes in characters: the anchor length, and the step used to extend a match.
_PIECE, _LEAP = 8, 48


def lines_up(first: str, second: str, limit: int) -> bool:
    """Return whether a greedy substring alignment proves that the edit distance is at most ``limit``.

    This fast path accepts most near-duplicates. False is inconclusive: the strings may still be within the limit.
    """
    pos = first_end = second_end = 0
    gaps = []
    while pos + _PIECE <= len(first):
        match_pos = second.find(
            first[pos : pos + _PIECE],
            second_end,
            second_end + 2 * (pos - first_end) + 3 * _PIECE,
        )
        if match_pos >= 0:
            if pos > first_end or match_pos > second_end:
                gaps.append((first[first_end:pos], second[second_end:match_pos]))
            first_end = pos + _PIECE
            second_end = match_pos + _PIECE
            while (chunk := first[first_end : first_end + _LEAP]) and second.startswith(
                chunk, second_end
            ):
                first_end = first_end + len(chunk)
                second_end = second_end + len(chunk)
        elif pos - first_end > limit + 2 * _PIECE:
            return False
        pos = max(pos + _PIECE, first_end)
    gaps.append((first[first_end:], second[second_end:]))
    # Each end of a gap likely has a match shorter than one anchor, so trimming can tighten the bound.
    max_edits = sum(max(map(len, gap)) for gap in gaps)
    if limit < max_edits <= limit + 2 * _PIECE * len(gaps):
        max_edits = sum(starmap(_differing_length, gaps))
    return max_edits <= limit


def within_edits(first: str, second: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between the strings, in code points, is at most ``limit``.

    Uses Hyyrö's banded variant of Myers' bit-vector algorithm. Bit ``b`` represents diagonal ``b - upper_band`` of the
    distance matrix, so the vectors shift down one row per column. ``vp``/``vn`` and ``hp``/``hn`` mark the positive
    and negative vertical and horizontal deltas, and ``d0`` marks the zero diagonal deltas.
    """
    length_diff = len(first) - len(second)
    if abs(length_diff) > limit:
        return False
    first, second = _strip_common_prefix(first, second)
    first, second = _strip_common_prefix(first[::-1], second[::-1])
    if max(len(first), len(second)) <= limit:
        return True
    upper_band = _diagonals_above(limit, length_diff)
    band_mask = (1 << (limit + 1)) - 1
    final_mask = 1 << (upper_band + length_diff)
    # Virtual rows above the matrix decrease towards the origin, so no path through them is cheaper than the boundary.
    vn = (1 << upper_band) - 1
    vp = band_mask & ~vn
    distance = abs(length_diff)
    for matches in _matches_in_band(first, second, upper_band, limit - upper_band):
        d0 = ((((matches & vp) + vp) ^ vp) | matches | vn) & band_mask
        distance += not d0 & final_mask
        if distance > limit:
            return False
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp = (hn | ~(d0 >> 1 | hp)) & band_mask
        vn = d0 >> 1 & hp
    return True


def pairs_within_edits(
    first_texts: Sequence[str], second_texts: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Vectorized ``within_edits``. Packs the bands of all pairs into one integer, separated by padding bits."""
    if len(limits) < _SMALL_BATCH_PAIRS:
        return np.fromiter(
            map(within_edits, first_texts, second_texts, limits.tolist()),
            bool,
            len(limits),
        )
    code_points = to_code_points("".join([*first_texts, *second_texts, "\n"]))
    code_points = code_points.astype(np.min_scalar_type(code_points.max()))
    bounds = sizes_to_offsets(
        np.fromiter(map(len, [*first_texts, *second_texts]), np.int64)
    )
    starts, ends = _trim_common_affixes(
        code_points, bounds[:-1].reshape(2, -1), bounds[1:].reshape(2, -1)
    )
    heights, widths = ends - starts
    limit = int(limits.max())
    length_diff = heights - widths
    upper_band = _diagonals_above(limit, length_diff)[:, None]
    lane = np.arange((limit + 16) // 8 * 8)
    final_bit = upper_band + length_diff[:, None]

    def read_code_points(side: int, offsets: np.ndarray) -> np.ndarray:
        """Read one side of each active pair, padded with line feeds. A common suffix does not change the distance."""
        indices = starts[side, active_pairs, None] + offsets
        return code_points.take(
            np.where(
                indices < ends[side, active_pairs, None], indices, len(code_points)
            ),
            mode="clip",
        )

    def unpack_bits(packed: int) -> np.ndarray:
        packed_bytes = np.frombuffer(
            packed.to_bytes(len(active_pairs) * len(lane) // 8, "little"), np.uint8
        )
        return np.unpackbits(packed_bytes, bitorder="little").reshape(-1, len(lane))

    distances, block_start = np.abs(length_diff), 0
    active_pairs = np.flatnonzero(
        (distances <= limits) & (np.maximum(heights, widths) > limits)
    )
    in_band = np.tile(lane <= limit, (len(active_pairs), 1))
    in_upper_band = lane < upper_band[active_pairs]
    state = [
        in_band,
        lane == final_bit[active_pairs],
        in_band & ~in_upper_band,
        in_upper_band,
    ]
    while len(active_pairs):
        rows = read_code_points(
            0, block_start - upper_band[active_pairs] + np.arange(_STRETCH + len(lane))
        )
        columns = read_code_points(1, block_start + np.arange(_STRETCH))
        band_mask, final_mask, vp, vn = map(_pack_bits, state)
        zero_cost_steps = 0
        for column in range(_STRETCH):
            matches = _pack_bits(
                rows[:, column : column + len(lane)] == columns[:, column, None]
            )
            d0 = ((((matches & vp) + vp) ^ vp) | matches | vn) & band_mask
            zero_cost_steps += d0 & final_mask
            hp = vn | band_mask ^ (d0 | vp)
            hn = d0 & vp
            d0_shifted = d0 >> 1 & band_mask
            vp, vn = hn | band_mask ^ (d0_shifted | hp), d0_shifted & hp
        counters = np.take_along_axis(
            unpack_bits(zero_cost_steps), final_bit[active_pairs] + np.arange(8), axis=1
        )
        distances[active_pairs] += _STRETCH - np.packbits(counters, bitorder="little")
        block_start += _STRETCH
        still_active = (distances[active_pairs] <= limits[active_pairs]) & (
            widths[active_pairs] > block_start
        )
        state = [
            bits[still_active]
            for bits in (*state[:2], unpack_bits(vp), unpack_bits(vn))
        ]
        active_pairs = active_pairs[still_active]
    return distances <= limits


def bigram_sketches(strings: Sequence[str]) -> np.ndarray:
    """Return a 64-bit parity sketch of each non-empty string's hashed bigrams. Similar strings get similar sketches."""
    code_points = to_code_points("\n" + "\n".join(strings) + "\n").astype(np.uint64)
    buckets = (code_points[:-1] << 21 | code_points[1:]) * np.uint64(
        0x9E3779B97F4A7C15
    ) >> 58
    starts = sizes_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings)) + 1
    )[:-1]
    return np.bitwise_xor.reduceat(np.uint64(1) << buckets, starts)


def _diagonals_above(limit: int, length_diff: int | np.ndarray) -> int | np.ndarray:
    """Return the upper bandwidth.

    An alignment within the limit stays on ``limit + 1`` diagonals, centred between the main and final diagonals.
    """
    return (limit - length_diff) // 2


def _trim_common_affixes(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each string pair, excluding its common prefix and suffix."""

    def common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
        return ((first != second).tobytes() + b"\1").index(1)

    affix_lengths = []
    for first, second, first_end, second_end in np.vstack([starts, ends]).T.tolist():
        size = min(first_end - first, second_end - second)
        prefix_length = common_prefix_length(
            code_points[first : first + size], code_points[second : second + size]
        )
        size -= prefix_length
        tails = (
            code_points[first_end - size : first_end][::-1],
            code_points[second_end - size : second_end][::-1],
        )
        affix_lengths.append((prefix_length, common_prefix_length(*tails)))
    prefix_lengths, suffix_lengths = np.transpose(affix_lengths)
    return starts + prefix_lengths, ends - suffix_lengths


def _pack_bits(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _matches_in_band(
    first: str, second: str, upper_band: int, lower_band: int
) -> Iterator[int]:
    """For each character of ``second``, yield a mask of the diagonals where ``first`` matches. Masks shift lazily."""
    masks = {}
    default_entry = (0, -lower_band)
    bottom_row_bit = 1 << upper_band + lower_band
    for column in range(-lower_band, len(second)):
        if column + lower_band < len(first):
            mask, last_updated = masks.get(first[column + lower_band], default_entry)
            masks[first[column + lower_band]] = (
                mask >> column - last_updated | bottom_row_bit,
                column,
            )
        if column >= 0:
            mask, last_updated = masks.get(second[column], default_entry)
            yield mask >> column - last_updated


def _differing_length(first: str, second: str) -> int:
    """Return an upper bound on the edit distance: the longer length after stripping the common prefix and suffix."""
    first, second = _strip_common_prefix(first, second)
    return max(map(len, _strip_common_prefix(first[::-1], second[::-1])))


def _strip_common_prefix(first: str, second: str) -> tuple[str, str]:
    low, high = 0, min(len(first), len(second))
    while low < high:
        mid = (low + high + 1) // 2
        if first[low:mid] == second[low:mid]:
            low = mid
        else:
            high = mid - 1
    return first[low:], second[low:]
