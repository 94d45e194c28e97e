"""Tokenize texts word by word, encoding each distinct word only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from fleetlens.llm.batches import to_binary_array, flatten_bytes

ID_TYPE = np.dtype("<i4")


def encode_by_words(
    texts: pa.Array,
    find_boundaries: Callable[[np.ndarray], np.ndarray],
    encode_words: Callable[[pa.Array], pa.Array],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts, and each text's offsets into them.

    ``find_boundaries`` flags each pair of adjacent bytes where a text can be split without changing its tokens.
    ``encode_words`` takes the distinct words and returns the token ids of each as packed ``ID_TYPE`` bytes.
    """
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = find_boundaries(data)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = to_binary_array(data, word_offsets).dictionary_encode()
    id_bytes, id_offsets = flatten_bytes(
        encode_words(words.dictionary).take(words.indices)
    )
    return (
        id_bytes.view(ID_TYPE),
        id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
    )
