import random
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.llm import edit_distance, line_block, long_lines, segment_runs
from fleetlens.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    bigram_sketches,
    pairs_within_edits,
    within_edits,
)
from fleetlens.llm.line_block import LineBlock
from fleetlens.llm.line_dedup import deduplicate_lines
from fleetlens.llm.segment_index import (
    EditLimits,
    bucket_members,
    segment_keys,
    split_skewed_buckets,
)
from fleetlens.sources.scratch import materialize
from tests.llm.support import (
    LONG_TEXT,
    assert_ignores_conflicting_columns,
    documents,
    edge_case_rows,
    prose,
)


def plain_distance(first, second):
    row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, second_char in enumerate(second):
            row.append(
                min(
                    prev_row[j] + (first_char != second_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_dedup(texts, limits):
    def is_duplicate(first, second):
        threshold = min(
            limits.max_edits, min(len(first), len(second)) // limits.characters_per_edit
        )
        return (
            abs(len(first) - len(second)) <= threshold
            and plain_distance(first, second) <= threshold
        )

    seen = set()
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or not any(
                is_duplicate(line, seen_line) for seen_line in seen
            ):
                retained_lines.append(line)
            seen.add(line)
        yield "\n".join(retained_lines)


def add_typos(line, edits, rng):
    """Return the line with up to `edits` random insertions, deletions or substitutions."""
    for _ in range(edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "é", "🙂"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def run_line_dedup(spark, texts, **options):
    result = deduplicate_lines(documents(spark, list(enumerate(texts))), **options)
    return [row.text for row in result.orderBy("doc_id").collect()]


@settings(max_examples=3000, deadline=None)
@given(st.text("ab🙂", max_size=12), st.text("ab🙂", max_size=12), st.integers(0, 6))
def test_banded_edit_distance_matches_reference(first, second, limit):
    assert within_edits(first, second, limit) == (
        plain_distance(first, second) <= limit
    )


def test_batched_edit_distance_matches_reference():
    rng = random.Random(3)
    originals = ["".join(rng.choices("ab\n🙂", k=length)) for length in range(200)]
    variants = [add_typos(line, rng.randint(0, 60), rng) for line in originals]
    distances = np.array(list(map(plain_distance, originals, variants)))
    for limits in (
        distances,
        np.maximum(distances - 1, 0),
        *(np.full(200, limit) for limit in (0, 3, 4, 15)),
    ):
        assert (
            pairs_within_edits(originals, variants, limits).tolist()
            == (distances <= limits).tolist()
        )


@given(st.text("abcdef", min_size=1), st.text("abcdef", min_size=1))
def test_sketch_filter_has_no_false_negatives(first, second):
    sketches = bigram_sketches([first, second])
    assert np.bitwise_count(
        sketches[0] ^ sketches[1]
    ) <= SKETCH_BITS_PER_EDIT * plain_distance(first, second)


@pytest.mark.parametrize(
    ("limits", "block_lines"),
    [
        (EditLimits(), 4096),
        (EditLimits(), 3),
        (EditLimits(1, 4), 4096),
        (EditLimits(3, 5), 5),
    ],
)
def test_near_duplicate_removal_matches_brute_force(spark, limits, block_lines):
    rng = random.Random(block_lines)
    originals = ["".join(rng.choices("abc", k=length)) for length in range(3, 43)]
    lines = [
        add_typos(rng.choice(originals), rng.randint(0, 4), rng) for _ in range(480)
    ]
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    assert run_line_dedup(spark, texts, limits=limits, block_lines=block_lines) == list(
        reference_dedup(texts, limits)
    )


def test_finds_all_duplicates_in_skewed_bucket_of_templated_lines(spark):
    rng = random.Random(1)
    order_ids = ["".join(rng.choices("01234", k=rng.randint(6, 9))) for _ in range(240)]
    texts = [
        add_typos(f"Your order no {order_id} has left us", rng.randint(0, 1), rng)
        for order_id in order_ids
    ]
    assert run_line_dedup(spark, texts, block_lines=16) == list(
        reference_dedup(texts, EditLimits())
    )


@pytest.mark.parametrize(
    "places", [[38], range(0, 72, 4)], ids=["in one place", "anywhere"]
)
def test_splits_skewed_bucket_of_lines_differing_by_one_word(spark, places):
    rng = random.Random(0)
    template = (
        "We wish to inform you that the parcel has left our warehouse earlier today"
    )
    insertions = [
        (rng.choice(places), "".join(rng.choices(ascii_lowercase, k=18)))
        for _ in range(3000)
    ]
    variants = [template[:pos] + word + template[pos:] for pos, word in insertions]
    lines_df = spark.createDataFrame(enumerate(variants), ["row", "line"])
    keys_df = lines_df.withColumn("length", F.length("line")).select(
        "row", "length", *segment_keys(EditLimits())
    )
    members_df = materialize(bucket_members(keys_df))
    assert members_df.agg(F.max("size")).first()[0] > 1500
    assert (
        split_skewed_buckets(members_df, lines_df, EditLimits(), crowd=200)
        .filter("size > 200")
        .isEmpty()
    )


def test_exact_and_near_duplicates_are_reported_separately(spark):
    rows = [
        (2, "short\nthe quick brown fax jumps!\nshirt"),
        (1, "the quick brown fox jumps\n\nshort\n\nshort"),
    ]
    result = (
        deduplicate_lines(documents(spark, rows))
        .orderBy("doc_id")
        .select("text", "exact_lines", "near_lines")
    )
    assert result.collect() == [
        ("the quick brown fox jumps\n\nshort\n", [4], []),
        ("shirt", [0], [1]),
    ]


def test_deduplicates_very_long_lines_with_edits_at_both_ends(spark):
    line = LONG_TEXT.replace("\n", " ")[:200_000]
    texts = [line, f"+{line}+", f"-{line}--"]
    assert run_line_dedup(spark, texts) == [line, "", ""]
    assert run_line_dedup(spark, texts, limits=EditLimits(max_edits=2)) == [
        line,
        "",
        f"-{line}--",
    ]


def test_edit_threshold_scales_with_line_length(spark):
    # Synthetic lines, each with one variant at the edit threshold and one just above it.
    rng, texts, expected = random.Random(0), [], []
    for length in (29, 30, 100, 305, 2000):
        line = "".join(rng.choices(ascii_lowercase, k=length))
        edits = length // 10
        above_threshold = line[: -edits - 1] + "#" * (edits + 1)
        texts += [line, "+" * edits + line, above_threshold]
        expected += [line, "", above_threshold]
    assert run_line_dedup(spark, texts) == expected


@pytest.mark.parametrize("limits", [EditLimits(), EditLimits(characters_per_edit=4)])
def test_long_line_dedup_across_blocks_matches_brute_force(spark, monkeypatch, limits):
    monkeypatch.setattr(long_lines, "_SMALLEST_BLOCK", 300)
    monkeypatch.setattr(long_lines, "_LARGEST_BLOCK", 300)
    rng = random.Random(2)
    originals = ["".join(rng.choices("abc", k=length)) for length in range(25, 140, 10)]
    texts = [
        add_typos(line, rng.randint(0, len(line) // 5), rng) for line in originals * 8
    ]
    assert run_line_dedup(spark, texts, limits=limits) == list(
        reference_dedup(texts, limits)
    )


@pytest.mark.parametrize("characters_per_edit", [2, 3, 4, 10, 25])
def test_block_finds_near_duplicates_at_edit_threshold_in_either_order(
    characters_per_edit,
):
    # Synthetic lines, each paired with a variant that has roughly one edit per segment.
    rng, lines, variants = random.Random(4), [], []
    for _ in range(1500):
        length = rng.randint(4 * characters_per_edit, 16 * characters_per_edit)
        line = variant = "".join(rng.choices("abcdefghijklš🙂", k=length))
        edits = length // characters_per_edit
        width = rng.randint(max(length // (edits + 1) - 1, 1), length // (edits + 1))
        segments = rng.sample([*range(edits + 1), rng.randint(0, edits)], edits)
        for segment in sorted(segments, reverse=True):
            pos = segment * width + rng.randrange(width)
            variant = (
                variant[:pos]
                + rng.choice(["", "#", f"#{variant[pos : pos + 1]}"])
                + variant[pos + 1 :]
            )
        lines, variants = [*lines, line], [*variants, variant]
    expected = [
        line != variant
        and within_edits(
            line, variant, min(len(line), len(variant)) // characters_per_edit
        )
        for line, variant in zip(lines, variants, strict=True)
    ]
    assert 300 < sum(expected) < len(lines)
    lines, variants, indices = (
        np.array(lines, object),
        np.array(variants, object),
        np.arange(len(lines)),
    )
    block = LineBlock(lines, characters_per_edit, indices)
    duplicate_mask = np.zeros(len(lines), bool)
    assert (
        block.search(variants, indices + 1, indices, duplicate_mask).tolist()
        == expected
        and not duplicate_mask.any()
    )
    assert (
        not block.search(variants, indices, indices, duplicate_mask).any()
        and duplicate_mask.tolist() == expected
    )
    combined_block = LineBlock(
        np.concatenate([lines, variants]), characters_per_edit, np.tile(indices, 2)
    )
    assert combined_block.own_copies().tolist() == [False] * len(lines) + expected


def test_equal_length_lines_have_bounded_shuffle_and_cell_sizes(spark, monkeypatch):
    monkeypatch.setattr(long_lines, "_SMALLEST_BLOCK", 20_000)
    monkeypatch.setattr(long_lines, "_LARGEST_BLOCK", 20_000)
    monkeypatch.setattr(long_lines, "_BLOCKS_PER_CELL", 2)
    # Synthetic lines, followed by a near-duplicate of each.
    rng = random.Random(5)
    texts = ["".join(rng.choices(ascii_lowercase, k=50)) for _ in range(1200)]
    df = spark.createDataFrame(
        enumerate(texts + [f"#{text[:-1]}" for text in texts]), ["place", "line"]
    )
    lines_df = materialize(
        df.withColumns({"length": F.length("line"), "name": F.xxhash64("line")})
    )
    duplicate_positions = set()
    for cells_df in long_lines.length_cells(lines_df, 10):
        cells_table = cells_df.toArrow()
        cell_sizes = Counter(
            row["cell"] for row in cells_table.to_pylist() if row["line"]
        )
        assert cell_sizes.total() < 2 * 2400 and max(cell_sizes.values()) < 0.6 * 2400
        for batch in long_lines.later_long_lines(cells_table.to_batches(150), 10):
            duplicate_positions.update(batch["place"].to_pylist())
    assert duplicate_positions == set(range(1200, 2400))


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, 150),
    st.integers(0, 8),
    st.sampled_from(["a", "ab", ascii_lowercase]),
    st.integers(0, 99),
)
def test_alignment_fails_when_threshold_is_below_edit_distance(
    length, edits, alphabet, seed
):
    rng = random.Random(seed)
    line = "".join(rng.choices(alphabet, k=length))
    variant = add_typos(line, edits, rng)
    assert not edit_distance.lines_up(line, variant, plain_distance(line, variant) - 1)


def test_single_word_replacement_skips_distance_matrix(monkeypatch):
    monkeypatch.setattr(line_block, "pairs_within_edits", None)
    # Synthetic lines, followed by a near-duplicate of each.
    lines = [
        "".join(random.Random(length).choices(ascii_lowercase, k=length))
        for length in (100, 400, 5000)
    ]
    near_duplicates = [f"{line[:43]}OTHER{line[50:]}" for line in lines]
    assert (
        LineBlock(np.array(lines + near_duplicates, object), 10).own_copies().tolist()
        == [False] * 3 + [True] * 3
    )


@pytest.mark.parametrize("run_length", [1, 3, 100])
@pytest.mark.parametrize("edits", ["ii", "id", "di", "ss"])
def test_finds_near_duplicate_with_one_intact_segment_at_any_offset(
    monkeypatch, run_length, edits
):
    for name, value in {
        "_RUN_SEGMENTS": 1,
        "_LEAST_SEGMENTS": run_length,
        "_LEAST_SHARE": 0,
    }.items():
        monkeypatch.setattr(segment_runs, name, value)
    # Each variant of this synthetic line has exactly one intact segment. `edits` sets the edit type before and after it.
    line = "".join(random.Random(6).choices(ascii_lowercase, k=400))
    segment_starts = [*range(0, 90, 9), *range(90, 400, 10)]
    variants = []
    for intact_start in segment_starts:
        chars = list(line)
        for start in set(segment_starts) - {intact_start}:
            chars[start + 2] = {"i": f"#{line[start + 2]}", "d": "", "s": "#"}[
                edits[start > intact_start]
            ]
        variants.append("".join(chars))
    expected = [
        within_edits(line, variant, min(len(line), len(variant)) // 10)
        for variant in variants
    ]
    duplicate_mask = LineBlock(np.array([line], object), 10).search(
        np.array(variants, object), np.ones(len(variants), int)
    )
    assert duplicate_mask.tolist() == expected and sum(expected) > 20


def test_repetitive_lines_avoid_redundant_index_lookups(monkeypatch):
    lookup_counts = []
    original_lookup = line_block._SegmentIndex._fitting

    def lookup_spy(*args):
        lookup_counts.append(len(args[-1]))
        return original_lookup(*args)

    monkeypatch.setattr(line_block._SegmentIndex, "_fitting", lookup_spy)
    rng = random.Random(7)
    lines = ["".join(rng.choices(ascii_lowercase, k=7)) * 300 for _ in range(200)]
    block = LineBlock(np.array([*lines, lines[0][3:-100]], object), 10)
    assert block.own_copies().tolist() == [False] * 200 + [True]
    assert sum(lookup_counts) < sum(map(len, lines)) / 3


def test_line_is_assigned_to_its_own_cell_once(spark):
    df = spark.createDataFrame(
        enumerate(letter * 40 for letter in ascii_lowercase), ["place", "line"]
    )
    [cells_df] = long_lines.length_cells(
        df.withColumns({"length": F.length("line"), "name": F.xxhash64("line")}), 10
    )
    assert cells_df.count() == len(ascii_lowercase)


@pytest.mark.parametrize(
    ("kind", "ids"),
    [("BIGINT", [-7, 0, 9, 10, None]), ("STRING", ["10", "9", "Z", "é", None])],
)
def test_keeps_first_occurrence_by_doc_id_across_blocks(spark, monkeypatch, kind, ids):
    monkeypatch.setattr(long_lines, "_SMALLEST_BLOCK", 300)
    monkeypatch.setattr(long_lines, "_LARGEST_BLOCK", 300)
    # Each document has a new synthetic line and a near-duplicate of the previous document's new line.
    lines = [
        "".join(random.Random(seed).choices(ascii_lowercase, k=100))
        for seed in range(len(ids) + 1)
    ]
    rows = [
        (doc_id, f"{lines[n + 1]}\n{'#' * n}{lines[n][2:]}")
        for n, doc_id in enumerate(ids)
    ]
    result = deduplicate_lines(
        spark.createDataFrame(rows[::-1], f"doc_id {kind}, text STRING")
    )
    assert {row.doc_id: row.near_lines for row in result.collect()} == {
        ids[0]: [],
        **dict.fromkeys(ids[1:], [1]),
    }


def test_handles_edge_cases(spark):
    expected_changes = {
        (12, "same line\nsame line\nsame line\r\nsame line"): "same line\nsame line\r",
        (None, prose(1)): "",
    }
    result = deduplicate_lines(documents(spark, edge_case_rows())).select(
        "doc_id", "text"
    )
    assert Counter(map(tuple, result.collect())) == Counter(
        (row[0], expected_changes.get(row, row[1])) for row in edge_case_rows()
    )


def test_ignores_conflicting_columns(spark):
    assert_ignores_conflicting_columns(
        deduplicate_lines, documents(spark, [(1, prose(1)), (2, prose(1) + "!\nnew")])
    )


def test_rejects_invalid_edit_limits():
    with pytest.raises(ValueError):
        EditLimits(max_edits=4, characters_per_edit=4)
