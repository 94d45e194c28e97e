"""Byte-level BPE tokenizer that produces the same ids as the ``tokenizers`` library, several times faster.

``tokenizers`` loads and validates the tokenizer file. ``tiktoken`` then applies the merges, once per distinct word.
"""

import json
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from fleetlens.llm.batches import to_binary_array, sizes_to_offsets, flatten_bytes
from fleetlens.llm.word_wise import ID_TYPE, encode_by_words

# Byte-level pre-tokenization pattern. Long whitespace runs are matched in blocks, which produces the same splits
# without overflowing the regex engine's stack.
_SPLIT_PATTERN = r"(?:'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?:\s{64}(?=\s\s))*\s+(?!\S)|\s+"
# Tokenizer files map visible bytes to their Latin-1 characters and the rest to consecutive code points from U+0100.
_INVISIBLE = [byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()]
_SPELT_BYTES = dict(enumerate(_INVISIBLE, start=256))


@dataclass(frozen=True)
class ByteTokenizer:
    """Byte-level BPE tokenizer that appends ``end_id`` to each document."""

    merger: tiktoken.Encoding
    token_bytes: np.ndarray
    end_id: int

    @classmethod
    def load(cls, path: str | Path, end_id: int = 0) -> "ByteTokenizer":
        """Load a tokenizer file. Raise ``ValueError`` if the resulting ids could differ from ``tokenizers``."""
        tokenizer = Tokenizer.from_file(str(path))
        added_tokens = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        base_vocab = {
            token: token_id
            for token, token_id in tokenizer.get_vocab().items()
            if token not in added_tokens
        }
        if not (
            _splits_plainly(tokenizer)
            and _merges_in_order_of_ids(tokenizer, base_vocab)
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        ranks = {
            token.translate(_SPELT_BYTES).encode("latin-1"): token_id
            for token, token_id in base_vocab.items()
        }
        encoding = tiktoken.Encoding(
            str(path),
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        return cls(
            encoding,
            np.fromiter(
                map(len, encoding.decode_tokens_bytes(range(encoding.n_vocab))),
                np.int32,
            ),
            end_id,
        )

    @property
    def stored_type(self) -> np.dtype:
        """The narrowest dtype (uint16 or uint32) for storing and shuffling token ids."""
        return np.dtype(
            "<u2" if max(len(self.token_bytes) - 1, self.end_id) < 2**16 else "<u4"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return the concatenated token ids and the per-text offsets."""
        ids, offsets = encode_by_words(texts, _before_spaces, self._encode_words)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # Each call costs as much as encoding several words, so batch adjacent words when no token can span them.
        data, offsets = flatten_bytes(words)
        split_points = offsets[1:-1][~_before_spaces(data)[offsets[1:-1] - 1]]
        chunks = (
            data[start:end].tobytes().decode()
            for start, end in pairwise([0, *split_points, len(data)])
        )
        ids = np.concatenate(
            [
                self.merger.encode_to_numpy(chunk, allowed_special="all")
                for chunk in chunks
            ]
        ).view(ID_TYPE)
        return to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), offsets)
        )


def _before_spaces(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points: no token spans a visible character and a following space or newline."""
    # Only printable ASCII and two-byte characters from U+00C0 count as visible. Never split after other characters.
    ends_visible = (data > 0x20) & (data < 0x7F)
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return ends_visible[:-1] & ((data[1:] == ord(" ")) | (data[1:] == ord("\n")))


def _splits_plainly(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = json.loads(tokenizer.to_str())["pre_tokenizer"] or {}
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    whitespace_sensitive = (
        token.lstrip
        or token.rstrip
        or token.single_word
        or {" ", "\n"} & set(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        expected.items() <= pre_tokenizer.items()
        and not tokenizer.normalizer
        and not any(whitespace_sensitive)
    )


def _merges_in_order_of_ids(tokenizer: Tokenizer, vocab: dict[str, int]) -> bool:
    """Check that merges are ordered by token id and that each token's text encodes to a single token.

    When both hold, merging by lowest id is equivalent to applying the merge list.
    """
    merged_ids = [
        vocab["".join(pair)]
        for pair in json.loads(tokenizer.to_str())["model"].get("merges", [])
    ]
    return merged_ids == sorted(set(merged_ids)) and all(
        len(tokenizer.model.tokenize(token)) == 1 for token in vocab
    )
