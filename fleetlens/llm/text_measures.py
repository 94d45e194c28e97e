"""Per-document word, symbol and repetition counts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from fleetlens.llm.batches import (
    sizes_to_offsets,
    flatten_bytes,
    flatten_lists,
    offsets_to_parent_indices,
    map_slices,
    split_words,
    to_struct_array,
)
from fleetlens.llm.documents import WHITESPACE

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8


def text_measures(text: Column) -> Column:
    """Return a struct of exact counts for ``text``, with words split on ASCII whitespace.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words covered by an 8-gram that repeats within the text).
    """
    schema = "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT"
    return map_slices(_compute_measures, schema, text)


def _compute_measures(texts: pa.Array) -> pa.Array:
    words, offsets = split_words(texts)
    return to_struct_array(
        n_words=np.diff(offsets),
        word_chars=pc.utf8_length(texts).to_numpy()
        - _count_characters(texts, WHITESPACE),
        n_symbols=_count_characters(texts, SYMBOLS),
        n_dup_lines=_count_repeated_lines(texts),
        n_repeat_words=np.diff(
            sizes_to_offsets(
                _in_repeated_window(words, offsets_to_parent_indices(offsets))
            )[offsets]
        ),
    )


def _count_characters(texts: pa.Array, ascii_characters: str) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    is_target_byte = np.isin(np.arange(256), list(ascii_characters.encode()))
    return np.diff(np.searchsorted(np.flatnonzero(is_target_byte[data]), offsets))


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines, offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    is_non_blank = pc.binary_length(pc.ascii_trim(lines, WHITESPACE)).to_numpy() > 0
    text_indices = offsets_to_parent_indices(offsets)[is_non_blank]
    codes = _factorize_rows(
        np.column_stack([text_indices, _factorize(lines)[is_non_blank]])
    )
    first_indices = np.unique(codes, return_index=True)[1]
    return np.bincount(np.delete(text_indices, first_indices), minlength=len(texts))


def _in_repeated_window(words: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    is_covered = np.zeros(len(words), bool)
    if len(words) < WINDOW_WORDS:
        return is_covered
    start_text_indices = text_indices[: 1 - WINDOW_WORDS]
    end_text_indices = text_indices[WINDOW_WORDS - 1 :]
    windows = sliding_window_view(_factorize(words), WINDOW_WORDS)
    codes = _factorize_rows(
        np.column_stack([start_text_indices, end_text_indices, windows])
    )
    is_repeated = (np.bincount(codes)[codes] > 1) & (
        start_text_indices == end_text_indices
    )
    for shift in range(WINDOW_WORDS):
        is_covered[shift : shift + len(is_repeated)] |= is_repeated
    return is_covered


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode ``values`` as integer codes, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy()


def _factorize_rows(matrix: np.ndarray) -> np.ndarray:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return _factorize(
        pa.Array.from_buffers(
            row_type, len(matrix), [None, pa.py_buffer(matrix.ravel())]
        )
    )
