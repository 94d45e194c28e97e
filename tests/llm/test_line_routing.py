import random
import zlib
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.llm import line_dedup, line_routing
from fleetlens.llm.line_routing import SegmentRouting
from fleetlens.llm.queries import read_input, texts_without_repeated_lines
from fleetlens.llm.segment_index import EditLimits
from fleetlens.llm.stretch_keys import find_compatible_runs, compute_minimizer_labels
from tests.llm.support import (
    LONG_TEXT,
    assert_ignores_conflicting_columns,
    documents,
    edge_case_rows,
    prose,
)
from tests.llm.test_line_dedup import run_line_dedup, add_typos, reference_dedup
from tests.support import bag

# All lines in this module are synthetic, and their near-duplicates contain intentional edits.
ROUTING = SegmentRouting()


def letters(rng, length):
    return "".join(rng.choices(ascii_lowercase, k=length))


def get_segment_labels(*lines):
    return compute_minimizer_labels(
        pa.array(lines), np.array(list(map(len, lines))), ROUTING.stretches, 10
    )


def get_candidate_groups(*lines):
    labels, line_indices = get_segment_labels(*lines)
    shared, run_starts = find_compatible_runs(np.sort(labels), 10)
    runs = np.split(line_indices[np.argsort(labels)][shared], run_starts[1:])
    return {tuple(np.unique(run)) for run in runs if len(set(run)) > 1}


@settings(deadline=None, max_examples=1500)
@given(
    st.integers(30, 1200),
    st.floats(0, 1),
    st.floats(0, 1),
    st.sampled_from(["both", "moved"]),
)
def test_similar_lines_with_one_intact_segment_are_candidates(
    length, relative_pos, insert_fraction, mode
):
    rng = random.Random(length)
    segment_length = ROUTING.stretches.size(length)
    segment = letters(rng, segment_length)
    prefix_length = int(relative_pos * (length - segment_length))
    # Use the full edit budget to shift the segment: insert on both sides, or insert before it and delete after it.
    prefix_delta = int(insert_fraction * (length // 10))
    suffix_length = length - segment_length - prefix_length
    suffix_delta = (
        length // 10 - prefix_delta
        if mode == "both"
        else -min(prefix_delta, length // 10 - prefix_delta, suffix_length)
    )
    first = (
        "".join(rng.choices("äö🙂", k=prefix_length))
        + segment
        + letters(rng, suffix_length)
    )
    second = (
        letters(rng, prefix_length + prefix_delta)
        + segment
        + letters(rng, suffix_length + suffix_delta)
    )
    assert get_candidate_groups(letters(rng, length), first, second) == {(1, 2)}


def test_shared_substring_with_incompatible_offset_or_line_length_yields_no_candidates():
    rng = random.Random(0)
    substring, first, second, third = (
        letters(rng, length) for length in (150, 150, 150, 250)
    )
    assert (
        get_candidate_groups(substring + first, second + substring, substring + third)
        == set()
    )


def test_long_line_has_fewer_labels_than_segments():
    assert 200 < len(get_segment_labels(letters(random.Random(0), 10_000))[0]) < 1000


def test_line_dedup_on_sample_documents_matches_brute_force(spark, small_dir):
    docs = read_input(spark, small_dir, "documents")
    lines = (
        docs.select("doc_id", F.posexplode(F.split("text", "\n")))
        .filter(F.col("col").rlike(r"\S"))
        .collect()
    )
    first_occurrences = {}
    for doc_id, position, line in sorted(lines):
        first_occurrences.setdefault(line, (doc_id, position))
    # An edit adds or removes at most ten 5-grams, so most pairs can be pruned without computing the edit distance.
    texts = list(first_occurrences)
    lengths = np.array(list(map(len, first_occurrences)))
    ngram_hashes = (
        [zlib.crc32(text[i : i + 5].encode()) % 4096 for i in range(len(text) - 4)]
        for text in texts
    )
    sketches = np.array(
        [
            np.packbits(np.bincount(np.array(hashes, int), minlength=4096) > 0)
            for hashes in ngram_hashes
        ]
    )
    sketches, pairs = sketches.view(np.uint64), []
    for index, text in enumerate(texts):
        thresholds = np.minimum(lengths[:index], len(text)) // 10
        candidates = np.flatnonzero(np.abs(lengths[:index] - len(text)) <= thresholds)
        candidates = candidates[
            np.bitwise_count(sketches[candidates] ^ sketches[index]).sum(axis=1)
            <= 10 * thresholds[candidates]
        ]
        pairs += [
            (text, texts[candidate], int(thresholds[candidate]))
            for candidate in candidates
        ]
    matches_df = spark.createDataFrame(pairs, ["line", "other", "allowed"]).filter(
        "levenshtein(line, other, allowed) >= 0"
    )

    result = texts_without_repeated_lines(spark, small_dir).collect()
    candidates, exact = (
        {(row.doc_id, pos) for row in result for pos in row[column]}
        for column in ("near_lines", "exact_lines")
    )
    assert (
        candidates == {first_occurrences[row.line] for row in matches_df.collect()}
        and len(candidates) > 200
    )
    assert exact == {row[:2] for row in lines} - set(first_occurrences.values())


def test_lines_with_shared_prefix_are_compared_across_blocks(spark):
    rng = random.Random(0)
    prefixes, suffixes = (
        [letters(rng, length) for _ in range(count)]
        for length, count in ((40, 2), (24, 25))
    )
    texts = [
        rng.choice(prefixes) + add_typos(suffix, rng.randint(0, 9), rng)
        for suffix in suffixes * 5
    ]
    expected = list(reference_dedup(texts, EditLimits()))
    assert (
        run_line_dedup(spark, texts, routing=SegmentRouting(block_characters=500))
        == expected
    )
    assert 20 < expected.count("") < 100


def test_large_near_duplicate_cluster_is_resolved_within_blocks(spark, monkeypatch):
    rng = random.Random(1)
    unmatched_counts = []
    original_cross_block = line_dedup.cells_across_blocks
    line = letters(rng, 200)
    texts = [line] + [add_typos(line, 3, rng) for _ in range(2000)]

    def cross_block_spy(unmatched_df, *args):
        unmatched_counts.append(unmatched_df.select("place").distinct().count())
        return original_cross_block(unmatched_df, *args)

    monkeypatch.setattr(line_dedup, "cells_across_blocks", cross_block_spy)
    assert (
        run_line_dedup(spark, texts, routing=SegmentRouting(block_characters=40_000))
        == [line] + [""] * 2000
    )
    assert 0 < sum(unmatched_counts) <= 10


def test_hot_key_is_sent_to_its_shard_once_per_batch():
    rng = random.Random(2)
    line = letters(rng, 100)
    batch = pa.record_batch({"text": [f"{line}{i:04}" for i in range(5000)]})
    [packed_batch] = line_routing._pack_entries(
        [batch], EditLimits(), ROUTING.stretches, shards=100
    )
    shard_entries = b"".join(
        row["entries"] for row in packed_batch.to_pylist() if row["shard"] >= 0
    )
    assert (
        max(Counter(np.frombuffer(shard_entries, np.uint64)[::2] >> 16).values())
        <= line_routing._HOT_KEY_THRESHOLD
    )


def test_near_duplicate_with_edits_in_every_segment_is_missed_only_with_routing(spark):
    line = letters(random.Random(3), 300)
    texts = [line, "".join("#" if i % 15 == 0 else char for i, char in enumerate(line))]
    assert run_line_dedup(spark, texts, routing=ROUTING) == texts
    assert run_line_dedup(spark, texts) == [line, ""]


def test_query_removes_near_duplicates_with_edits_in_every_segment(spark, tmp_path):
    lines = [letters(random.Random(length), length) for length in (30, 99, 300, 2000)]
    near_duplicates = [
        "".join("#" if i % 10 == 9 else char for i, char in enumerate(line))
        for line in lines
    ]
    documents(
        spark, [(1, "\n".join(lines)), (2, "\n".join(near_duplicates))]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    result = texts_without_repeated_lines(spark, str(tmp_path)).orderBy("doc_id")
    assert result.collect() == [
        (1, "\n".join(lines), [], []),
        (2, "", [], [0, 1, 2, 3]),
    ]


def test_routing_does_not_change_results_for_edge_cases_and_very_long_lines(spark):
    line = LONG_TEXT.replace("\n", " ")[:200_000]
    docs = documents(spark, [*edge_case_rows(), (20, line), (21, f"-{line}--")])
    assert bag(
        map(repr, line_dedup.deduplicate_lines(docs, routing=ROUTING).collect())
    ) == bag(map(repr, line_dedup.deduplicate_lines(docs).collect()))


def test_ignores_conflicting_columns(spark):
    docs = documents(spark, [(1, prose(1)), (2, prose(1) + "!\nnew")])
    assert_ignores_conflicting_columns(
        lambda df: line_dedup.deduplicate_lines(df, routing=ROUTING), docs
    )


def test_rejects_invalid_routing_config():
    with pytest.raises(ValueError):
        SegmentRouting(block_characters=0)
