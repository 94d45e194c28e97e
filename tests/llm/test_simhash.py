import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash

from fleetlens.llm.documents import select_documents
from fleetlens.llm.queries import near_copy_groups
from fleetlens.llm.simhash import find_similar_fingerprints, near_duplicates
from tests.llm.support import (
    assert_ignores_conflicting_columns,
    by_id,
    documents,
    edge_case_rows,
    prose,
)


def reference_fingerprint(text, shingle_size=3):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_duplicate_groups(rows, shingle_size=3, max_distance=2):
    fingerprints = [
        (doc_id, reference_fingerprint(text, shingle_size))
        for doc_id, text in sorted(set(rows), key=by_id)
    ]
    component_ids = {}
    for doc_id, start in fingerprints:
        queue = [start]
        for fingerprint in queue:
            if fingerprint not in component_ids:
                component_ids[fingerprint] = doc_id
                queue += [
                    other
                    for _, other in fingerprints
                    if (other ^ fingerprint).bit_count() <= max_distance
                ]
    return sorted(
        (
            (doc_id, fingerprint, component_ids[fingerprint])
            for doc_id, fingerprint in fingerprints
        ),
        key=repr,
    )


def test_sample_document_groups_match_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    ]
    expected = {
        (doc_id, f"{fingerprint:016x}", component_id, doc_id == component_id)
        for doc_id, fingerprint, component_id in reference_duplicate_groups(rows)
    }
    assert set(map(tuple, near_copy_groups(spark, small_dir).collect())) == expected


@pytest.mark.parametrize(("size", "distance"), [(3, 2), (5, 3)])
def test_handles_edge_case_rows_and_transitive_near_duplicates(spark, size, distance):
    chain_rows = [
        (100 + step, " ".join(prose("chain", 900).split()[: 800 + 2 * step]))
        for step in range(40)
    ]
    rows = edge_case_rows() + chain_rows
    result = near_duplicates(documents(spark, rows), size, distance).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result]
    assert sorted(actual, key=repr) == reference_duplicate_groups(rows, size, distance)


@pytest.mark.parametrize(
    ("distance", "crowd"), [(0, 256), (1, 256), (2, 256), (2, 3), (3, 3), (5, 256)]
)
def test_join_returns_exactly_the_pairs_within_hamming_distance(spark, distance, crowd):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(400)
    ]
    values = sorted({rng.choice(centres) ^ mask for mask in flip_masks})
    fingerprints_df = spark.createDataFrame(
        [((value + 2**63) % 2**64 - 2**63,) for value in values], "fingerprint BIGINT"
    )
    edges = find_similar_fingerprints(fingerprints_df, distance, crowd).collect()
    actual = {tuple(sorted(value % 2**64 for value in edge)) for edge in edges}
    assert actual == {
        pair
        for pair in combinations(values, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    }


def test_deduplication_keeps_one_row_per_group(spark):
    duplicate_text, unique_text = prose(1), prose(2)
    docs_df = documents(
        spark,
        [
            (5, duplicate_text),
            (3, duplicate_text, "fr"),
            (3, duplicate_text, "de"),
            (None, duplicate_text),
            (None, unique_text),
        ],
    )
    deduplicated_df = select_documents(docs_df, near_duplicates(docs_df).filter("kept"))
    assert sorted(map(tuple, deduplicated_df.collect()), key=by_id) == [
        (3, duplicate_text, "de", "host"),
        (None, unique_text, "en", "host"),
    ]


def test_ignores_conflicting_columns(spark):
    assert_ignores_conflicting_columns(
        near_duplicates, documents(spark, [(1, prose(1)), (2, prose(1))])
    )
