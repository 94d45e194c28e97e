"""A compact feature vector of structural text statistics, independent of language and topic."""

import unicodedata
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetlens.llm.batches import (
    sizes_to_offsets,
    to_code_points,
    flatten_lists,
    to_list_array,
    offsets_to_parent_indices,
    map_slices,
    split_words,
)
from fleetlens.llm.documents import WHITESPACE, null_to_empty

# Character classes to count, mapped to their Unicode general category prefixes.
CHARACTER_CLASSES = {
    "capitals": ("Lu", "Lt"),
    "other_letters": ("L", "M"),
    "digits": ("N",),
    "punctuation": ("P",),
    "symbols": ("S",),
    "spaces_and_controls": ("Z", "C"),
}
SIZE_STATISTICS = ("words", "characters_per_word", "words_per_line")
RATIO_STATISTICS = (
    *CHARACTER_CLASSES,
    "repeated_words",
    "repeated_word_pairs",
    "repeated_lines",
    "unfinished_lines",
)
STATISTICS = (*SIZE_STATISTICS, *RATIO_STATISTICS)
SENTENCE_ENDS = ".!?\"'”’…。！？"
# Code points beyond the first two Unicode planes are mostly ideographs, so they are all clipped to the first one.
_MAX_CLASSIFIED_CODE_POINT = 0x20000


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` feature vector to ``docs``, computed over the full text and ordered as in ``STATISTICS``.

    Sizes are scaled with ``ln(1 + size)`` and ratios with a square root, to spread both roughly evenly. Words are
    split on ASCII whitespace, blank lines are ignored, and an item counts as repeated if it occurs earlier in the same
    text. Null or empty text yields all zeros.
    """
    compute_features = partial(
        _compute_statistics, kinds=_build_character_class_table()
    )
    return docs.withColumn(
        "statistics", map_slices(compute_features, "ARRAY<FLOAT>", null_to_empty())
    )


def _build_character_class_table() -> np.ndarray:
    categories = [
        unicodedata.category(chr(code_point))
        for code_point in range(_MAX_CLASSIFIED_CODE_POINT + 1)
    ]
    class_ids = {
        name: list(map(name.startswith, CHARACTER_CLASSES.values())).index(True)
        for name in set(categories)
    }
    return np.array([class_ids[name] for name in categories], np.uint8)


def _compute_statistics(texts: pa.Array, kinds: np.ndarray) -> pa.Array:
    lengths = pc.utf8_length(texts).to_numpy()
    bins = offsets_to_parent_indices(sizes_to_offsets(lengths)) * len(CHARACTER_CLASSES)
    bins += kinds.take(to_code_points("".join(texts.to_pylist())), mode="clip")
    class_counts = np.bincount(
        bins, minlength=len(texts) * len(CHARACTER_CLASSES)
    ).reshape(len(texts), -1)

    words, word_offsets = split_words(texts)
    n_words = np.diff(word_offsets)
    word_text_indices = offsets_to_parent_indices(word_offsets)
    word_codes = _factorize(words)
    same_text = word_text_indices[:-1] == word_text_indices[1:]
    bigram_codes = _factorize(
        pa.array((word_codes[:-1] << 32 | word_codes[1:])[same_text])
    )

    lines, line_offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    lines = pc.ascii_trim(lines, WHITESPACE)
    is_non_blank = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(is_non_blank)
    line_text_indices = offsets_to_parent_indices(line_offsets)[is_non_blank]
    n_lines = np.bincount(line_text_indices, minlength=len(texts))
    ends_sentence = pc.is_in(
        pc.utf8_slice_codeunits(lines, -1), pa.array(list(SENTENCE_ENDS), lines.type)
    )

    sizes = [n_words, _safe_divide(lengths, n_words), _safe_divide(n_words, n_lines)]
    ratios = [
        *_safe_divide(class_counts.T, lengths),
        _duplicate_ratio(word_codes, word_text_indices, len(texts)),
        _duplicate_ratio(bigram_codes, word_text_indices[1:][same_text], len(texts)),
        _duplicate_ratio(_factorize(lines), line_text_indices, len(texts)),
        _safe_divide(
            np.bincount(
                line_text_indices[~ends_sentence.to_numpy(zero_copy_only=False)],
                minlength=len(texts),
            ),
            n_lines,
        ),
    ]
    features = np.column_stack([*np.log1p(sizes), *np.sqrt(ratios)]).astype(np.float32)
    return to_list_array(features.ravel(), np.arange(len(texts) + 1) * len(STATISTICS))


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return numerators / np.maximum(denominators, 1)


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode ``values`` as integer codes below 2**31, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _duplicate_ratio(
    codes: np.ndarray, text_indices: np.ndarray, texts: int
) -> np.ndarray:
    keys = np.sort(text_indices.astype(np.int64) << 32 | codes)
    dup_text_indices = keys[1:][keys[1:] == keys[:-1]] >> 32
    return _safe_divide(
        np.bincount(dup_text_indices, minlength=texts),
        np.bincount(text_indices, minlength=texts),
    )
