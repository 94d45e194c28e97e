"""SentencePiece BPE encoding and decoding that matches the token ids of the ``sentencepiece`` library exactly."""

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import partial
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.backtracking import BacktrackingEncoder
from fleetlens.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    map_slices,
    to_struct_array,
)
from fleetlens.llm.documents import null_to_empty, with_struct_fields
from fleetlens.llm.word_wise import ID_TYPE, encode_by_words

SPACE_MARK = "▁"
# A control token terminates a run of byte tokens, so it is first mapped to a byte that never occurs in UTF-8. Decoding
# escapes each invalid byte as a lone surrogate; SentencePiece expects U+FFFD per invalid byte and drops control tokens.
_CONTROL_BYTE = b"\xff"
_INVALID_BYTES = {**dict.fromkeys(range(0xDC80, 0xDCFF), "\ufffd"), 0xDCFF: ""}
# Maximum number of encoded words cached per task. There is no eviction, since frequent words are seen early.
_WORD_CACHE_SIZE = 400_000


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback and no normalisation other than the dummy prefix and whitespace escaping."""

    encoder: BacktrackingEncoder
    id_bytes: dict[str, bytes]
    byte_ids: np.ndarray
    end_id: int
    surfaces: pa.Array
    starts_with_mark: np.ndarray
    separable: np.ndarray
    known_words: dict[bytes, bytes] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load the vocabulary from a model file. Raises ``ValueError`` for an unsupported model type."""
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        normal_ids = [
            piece_id
            for piece_id in range(len(pieces))
            if not any(check(piece_id) for check in special_checks)
        ]
        vocab = {
            pieces[piece_id].replace(SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        surfaces = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        surfaces |= {
            piece_id: bytes([min(byte, 0xFE)]) for byte, piece_id in enumerate(byte_ids)
        }
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        model = cls(
            encoder=BacktrackingEncoder(
                {
                    piece: processor.get_score(piece_id)
                    for piece, piece_id in vocab.items()
                }
            ),
            id_bytes={
                piece: piece_id.to_bytes(ID_TYPE.itemsize, "little")
                for piece, piece_id in vocab.items()
            },
            byte_ids=np.array(byte_ids, ID_TYPE),
            end_id=processor.eos_id(),
            surfaces=pa.array(
                [
                    surfaces.get(piece_id, _CONTROL_BYTE)
                    for piece_id in range(len(pieces))
                ],
                pa.large_binary(),
            ),
            starts_with_mark=np.array(
                [piece.startswith(SPACE_MARK) for piece in pieces]
            ),
            separable=_separable_bytes(vocab),
        )
        # The probe is altered by any normalisation, needs byte fallback, and tokenises differently with a unigram model.
        probe = "  ﬁ  Ａ\t\U0010ffff " + "".join(list(vocab)[::7])
        if model.encode(pa.array([probe]), add_end=False)[
            0
        ].as_py() != processor.encode(probe):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )
        return model

    def encode(self, texts: pa.Array, add_end: bool) -> pa.Array:
        """Encode each text as a list of token ids."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        ids, offsets = encode_by_words(
            pc.replace_substring(prefixed, SPACE_MARK, " "),
            self._cuts,
            self._encode_words,
        )
        if add_end:
            ids = np.insert(ids, offsets[1:], self.end_id)
            offsets = offsets + np.arange(len(offsets))
        return to_list_array(ids, offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, offsets = flatten_lists(id_lists)
        data, byte_offsets = flatten_bytes(
            self.surfaces.take(ids.fill_null(self.end_id))
        )
        texts = to_binary_array(data, byte_offsets[offsets]).to_pylist()
        for row, text in enumerate(texts):
            stripped = text.lstrip(_CONTROL_BYTE)
            is_prefixed = (
                bool(stripped)
                and self.starts_with_mark[
                    ids[offsets[row] + len(text) - len(stripped)].as_py()
                ]
            )
            texts[row] = _decode_utf8(
                stripped[int(is_prefixed) :].rstrip(_CONTROL_BYTE)
            )
        return pa.array(texts, pa.string())

    def round_trip(self, texts: pa.Array, add_end: bool) -> pa.Array:
        """Return a struct with each text's token ``ids`` and the text ``decoded`` from them."""
        ids = self.encode(texts, add_end)
        return to_struct_array(ids=ids, decoded=self.decode(ids))

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        return self.separable[data[:-1], data[1:]]

    def _encode_words(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False)
        cache = self.known_words
        encoded = np.fromiter(map(cache.get, words), object, len(words))
        misses = np.flatnonzero(~encoded.astype(bool))
        encoded[misses] = np.fromiter(
            map(self._encode_word, words[misses]), object, len(misses)
        )
        cache.update(
            islice(
                zip(words[misses], encoded[misses], strict=True),
                _WORD_CACHE_SIZE - len(cache),
            )
        )
        return pa.array(encoded, pa.large_binary())

    def _encode_word(self, word: bytes) -> bytes:
        tokens = self.encoder.encode(word.decode())
        return b"".join(
            [self.id_bytes.get(token) or self._as_bytes(token) for token in tokens]
        )

    def _as_bytes(self, character: str) -> bytes:
        return self.byte_ids[list(character.encode())].tobytes()


def encode_pieces(
    docs: DataFrame, model: PieceModel, add_end: bool = True
) -> DataFrame:
    """Add an ``ids`` column of token ids to ``docs``. Null or empty text yields only the EOS id, if requested."""
    return docs.withColumn(
        "ids",
        map_slices(
            partial(model.encode, add_end=add_end), "ARRAY<INT>", null_to_empty()
        ),
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. A null or empty list yields an empty string.

    Control ids and null ids are dropped, and a literal ``SPACE_MARK`` in the original text decodes to a space.
    """
    return df.withColumn(
        "decoded", map_slices(model.decode, "STRING", F.coalesce("ids", F.array()))
    )


def encode_and_decode(
    docs: DataFrame, model: PieceModel, add_end: bool = True
) -> DataFrame:
    """Run the equivalent of ``encode_pieces`` followed by ``decode_pieces`` in one Python worker instead of two."""
    result = map_slices(
        partial(model.round_trip, add_end=add_end),
        "ids ARRAY<INT>, decoded STRING",
        null_to_empty(),
    )
    return with_struct_fields(docs, result)


def _separable_bytes(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of safe split points: byte pairs that span a character boundary and occur in no piece."""
    separable = np.ones((256, 256), bool)
    separable[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        separable[pair] = False
    return separable


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_INVALID_BYTES)
