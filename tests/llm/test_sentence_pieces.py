from hashlib import sha256

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st

from fleetlens.llm.backtracking import BacktrackingEncoder
from fleetlens.llm.queries import (
    PIECE_MODEL,
    piece_round_trips,
    read_input,
    vocabulary_file,
)
from fleetlens.llm.sentence_pieces import (
    PieceModel,
    decode_pieces,
    encode_and_decode,
    encode_pieces,
)
from tests.llm.support import (
    assert_ignores_conflicting_columns,
    documents,
    edge_case_rows,
    prose,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(vocabulary_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(vocabulary_file(PIECE_MODEL))
    )


@settings(max_examples=1000, deadline=None)
@given(
    st.dictionaries(st.text("abc", min_size=2, max_size=4), st.integers(-5, 0)),
    st.text("abcd", max_size=30),
)
def test_backtracking_matches_bpe_merging(scores, text):
    encoder = BacktrackingEncoder({"a": 0, "b": 0, **scores})
    assert encoder.encode(text) == encoder.merge(text)


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.text(" ▁\n\tthe=-é梦", max_size=80), min_size=1, max_size=4
    )
)
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts), add_end=False).to_pylist() == library.encode(
        texts, num_threads=1
    )


@settings(max_examples=1000, deadline=None)
@given(
    ids=st.lists(
        st.integers(0, 280)
        | st.integers(0, 31999)
        | st.sampled_from([0, 1, 2, 35, 28705]),
        max_size=8,
    )
)
@example(ids=[197, 1, 131, 258])
def test_decode_matches_sentencepiece(model, library, ids):
    assert model.decode(pa.array([[5], ids], pa.list_(pa.int32())))[
        1
    ].as_py() == library.decode(ids)


def test_sample_document_digests_match_sentencepiece(spark, small_dir, library):
    expected = set()
    for row in read_input(spark, small_dir, "documents").collect():
        ids = library.encode(row.text, add_eos=True)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), library.decode(ids))
        )
        expected.add((row.doc_id, len(ids), *digests))
    assert set(map(tuple, piece_round_trips(spark, small_dir).collect())) == expected


def test_handles_edge_case_rows(spark, model, library):
    rows = [
        *edge_case_rows(),
        (50, "ab" * 50_000),
        (51, " " * 50_001),
        (52, "=" * 50_001),
    ]
    result = decode_pieces(
        encode_pieces(documents(spark, rows), model), model
    ).collect()
    assert (
        len(result) == len(rows)
        and encode_and_decode(documents(spark, rows), model).collect() == result
    )
    for row in result:
        assert row.ids == library.encode(row.text or "", add_eos=True)
        assert row.decoded == library.decode(row.ids)


def test_null_ids_decode_to_empty_string(spark, model):
    ids_df = spark.createDataFrame([(None,), ([],), ([None],)], "ids ARRAY<INT>")
    assert [row.decoded for row in decode_pieces(ids_df, model).collect()] == [
        "",
        "",
        "",
    ]


def test_rejects_model_with_unsupported_normalization(tmp_path):
    # Build a test model by enabling the flag that removes extra whitespace.
    flag_prefix = b"identity\x12\x00\x18\x01 "
    patched_bytes = (
        vocabulary_file(PIECE_MODEL)
        .read_bytes()
        .replace(flag_prefix + b"\x00", flag_prefix + b"\x01")
    )
    (tmp_path / "altered.model").write_bytes(patched_bytes)
    with pytest.raises(ValueError, match="no normalisation"):
        PieceModel.load(tmp_path / "altered.model")


def test_ignores_conflicting_columns(spark, model):
    docs_df = documents(spark, [(1, prose(1))])
    assert_ignores_conflicting_columns(
        lambda df: decode_pieces(encode_pieces(df, model), model), docs_df
    )
