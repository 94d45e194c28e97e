import math
import random
import struct
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetlens.llm.byte_tokenizer import ByteTokenizer
from fleetlens.llm.hilbert import compute_hilbert_keys, hilbert_index
from fleetlens.llm.packing import assemble_sequences, pack_documents
from fleetlens.llm.queries import (
    BYTE_TOKENIZER,
    packed_pieces,
    read_input,
    vocabulary_file,
)
from tests.llm.support import (
    assert_ignores_conflicting_columns,
    documents,
    edge_case_rows,
    prose,
)


@pytest.fixture(scope="module")
def tokenizer():
    return ByteTokenizer.load(vocabulary_file(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def plain_ids():
    reference_tokenizer = Tokenizer.from_file(str(vocabulary_file(BYTE_TOKENIZER)))
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        0,
    ]


def sort_and_validate_pieces(pieces_df, sequence_length):
    """Return pieces sorted by sequence and offset, asserting that they are contiguous and fit their sequences."""
    rows = pieces_df.orderBy("sequence_id", "offset").collect()
    position = 0
    for row in rows:
        assert (row.sequence_id, row.offset) == divmod(
            position, sequence_length
        ) and 0 < row.length <= sequence_length - row.offset
        position += row.length
    return rows


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions))).T
    indexes = hilbert_index(cells, bits)
    assert sorted(indexes) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(indexes)])).sum(axis=0) == 1).all()


FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\x85",
    "\x1c",
    "\u2003",
    "a",
    "é",
    "'s",
    "7",
    ".",
    "語",
    "<|endoftext|>",
]


@settings(max_examples=1000, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, plain_ids, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(plain_ids, texts)
    )


def test_unicode_pretokenization_matches_reference(tokenizer, plain_ids):
    characters = [
        chr(code_point)
        for code_point in range(0x33500)
        if not 0xD800 <= code_point < 0xE000
    ]
    # An apostrophe attaches to preceding punctuation or symbols, but starts a new token after a letter, digit or space.
    text = "".join(f"{character}'s" for character in characters)
    assert tokenizer.encode(pa.array([text]))[0].tolist() == plain_ids(text)


@pytest.mark.parametrize(
    "run", [" " * 65, " " * 66, "\t \n" * 43, " " * 1_100_000, "ab" * 200_000], ids=len
)
def test_encodes_long_runs_without_split_points(tokenizer, plain_ids, run):
    text = f"x{run}y{run[:200]}"
    assert tokenizer.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteTokenizer.load(vocabulary_file("word_bpe_49k.json"))


def test_packs_every_sample_token_exactly_once(spark, small_dir, plain_ids):
    expected = {
        row.doc_id: plain_ids(row.text)
        for row in read_input(spark, small_dir, "documents").collect()
    }
    packed_counts = Counter()
    for row in sort_and_validate_pieces(packed_pieces(spark, small_dir), 1024):
        ids = expected[row.doc_id]
        assert (row.start, row.doc_tokens) == (packed_counts[row.doc_id], len(ids))
        assert row.ids_crc32 == zlib.crc32(
            struct.pack(f"<{row.length}I", *ids[row.start : row.start + row.length])
        )
        packed_counts[row.doc_id] += row.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}


def test_handles_edge_case_rows(spark, tokenizer, plain_ids):
    actual = []
    for row in sort_and_validate_pieces(
        pack_documents(
            documents(spark, edge_case_rows()), tokenizer, sequence_length=100
        ),
        100,
    ):
        actual += [] if row.start else [[row.doc_id]]
        actual[-1] += row.ids
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, *plain_ids(text)) for doc_id, text in set(edge_case_rows())
    )


def test_similar_documents_are_adjacent_regardless_of_partitioning(spark, tokenizer):
    rng = random.Random(0)
    topics = [prose(topic, words=30).split() for topic in range(6)]
    docs_df = documents(
        spark,
        [
            (doc_id, " ".join(rng.choices(topics[doc_id % 6], k=400)))
            for doc_id in range(120)
        ],
    )
    pieces = sort_and_validate_pieces(pack_documents(docs_df, tokenizer), 1024)
    assert [row.curve_key for row in pieces] == sorted(row.curve_key for row in pieces)
    topic_order = [row.doc_id % 6 for row in pieces if row.start == 0]
    assert np.mean([first == second for first, second in pairwise(topic_order)]) > 0.8
    assert (
        sort_and_validate_pieces(
            pack_documents(docs_df.repartition(7), tokenizer), 1024
        )
        == pieces
    )


@pytest.mark.parametrize(
    ("count", "last"), [(11, [0, 0, 0, 9, 9, 9, 9, 9]), (12, [0, 0, 0, 0])]
)
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, tokenizer, count, last
):
    pieces_df = pack_documents(
        documents(spark, [(doc_id, "") for doc_id in range(count)]),
        tokenizer,
        sequence_length=8,
    )
    sequences = (
        assemble_sequences(pieces_df, sequence_length=8, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert [(row.input_ids, row.doc_ids) for row in sequences] == [
        ([0] * 8, [*range(8)]),
        (last, [*range(8, count)]),
    ]


def test_ignores_conflicting_columns(spark, tokenizer):
    assert_ignores_conflicting_columns(
        lambda df: pack_documents(df, tokenizer), documents(spark, [(1, prose(1))])
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 50_256), min_size=1, max_size=30),
        min_size=1,
        max_size=4,
    )
)
def test_hilbert_keys_match_reference_projection(encoded_docs):
    directions = np.random.default_rng(7).normal(size=(4, 1024))
    cells = []
    for ids in encoded_docs:
        buckets = Counter(token * 0x9E3779B1 % 2**32 // 2**22 for token in ids)
        projection = [
            sum(
                row[bucket] * math.sqrt(count / len(ids))
                for bucket, count in buckets.items()
            )
            for row in directions
        ]
        cells.append(
            [
                int((2**15 - 1) / (1 + math.exp(-1.7 * coordinate)))
                for coordinate in projection
            ]
        )
    keys = compute_hilbert_keys(
        np.concatenate(encoded_docs),
        np.cumsum([0, *map(len, encoded_docs)]),
        dimensions=4,
        seed=7,
    )
    assert keys.tolist() == hilbert_index(np.transpose(cells), 15).tolist()
