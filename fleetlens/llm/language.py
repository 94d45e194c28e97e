"""Language identification with calibrated confidence scores and rejection of unknown languages."""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.batches import map_slices, to_struct_array
from fleetlens.llm.documents import null_to_empty, with_struct_fields
from fleetlens.llm.sampling import SampleBounds, collect_labelled_sample
from fleetlens.llm.subwords import (
    SubwordClassifier,
    SubwordHasher,
    fit_classifier,
    softmax,
)

UNDETERMINED = "und"
SUBWORDS = SubwordHasher(sizes=(1, 2, 3, 4), bits=18)
_CALIBRATION_STRIDE = 5
# Full texts are too easy to expose model uncertainty, so training and calibration also use short passages from each.
# Maps passage length in words to the number of passages per text.
_PASSAGE_COUNTS_BY_LENGTH = {1: 8, 3: 3, 10: 1, 30: 1}


@dataclass(frozen=True)
class Calibration:
    """Temperature scaling that multiplies logits by ``sharpness * n / (n + half_trust)`` for ``n`` n-grams."""

    sharpness: float = 1.0
    half_trust: float = 1.0

    def probabilities(self, logits: np.ndarray, ngram_counts: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities for each row of logits."""
        return softmax(
            logits
            * (self.sharpness * ngram_counts / (ngram_counts + self.half_trust))[
                :, None
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A calibrated language classifier that rejects texts whose top probability is below ``min_score``."""

    classifier: SubwordClassifier
    calibration: Calibration
    min_score: float

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred``, ``score`` and ``rejected`` for each text."""
        strings = texts.to_pylist()
        probabilities = self.calibration.probabilities(*self.classifier.logits(strings))
        has_letter = np.array([any(map(str.isalpha, text)) for text in strings])
        languages = np.where(
            has_letter,
            np.take(self.classifier.labels, probabilities.argmax(axis=1)),
            UNDETERMINED,
        )
        scores = probabilities.max(axis=1) * has_letter
        return to_struct_array(
            lang_pred=languages,
            score=scores,
            rejected=~has_letter | (scores < self.min_score),
        )


def fit_language_model(
    docs: DataFrame, bounds: SampleBounds = SampleBounds(), min_score: float = 0.65
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from a sample limited by ``bounds``, holding out a fifth for calibration.

    With no labelled text, the model only predicts ``und`` and only rejects texts that contain no letters.
    """
    sample = collect_labelled_sample(
        docs, docs.select("doc_id", F.col("lang").alias("label")), bounds
    )
    languages = sorted({language for _, language in sample}) or [UNDETERMINED]
    train_set, holdout_set = [], []
    for language in languages:
        for index, example in enumerate(
            (example for example in sample if example[1] == language), start=1
        ):
            (train_set if index % _CALIBRATION_STRIDE else holdout_set).append(example)
    passages = [
        (passage, language)
        for text, language in train_set
        for passage in _sample_passages(text)
    ]
    classifier = fit_classifier(train_set + passages, languages, SUBWORDS)
    return LanguageModel(classifier, _calibrate(classifier, holdout_set), min_score)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score`` and a ``rejected`` flag to every row of ``docs``.

    Predictions use only the text. Null texts and texts without letters are labelled ``und``, scored 0 and rejected.
    Ties go to the language that sorts first.
    """
    return with_struct_fields(
        docs,
        map_slices(
            model.identify,
            "lang_pred STRING, score DOUBLE, rejected BOOLEAN",
            null_to_empty(),
        ),
    )


def _calibrate(
    classifier: SubwordClassifier, examples: list[tuple[str, str]]
) -> Calibration:
    """Grid-search for the calibration that minimizes cross-entropy on held-out examples."""
    if not examples:
        return Calibration()
    results = [
        classifier.logits([text, *_sample_passages(text)]) for text, _ in examples
    ]
    logits, ngram_counts = (
        np.concatenate(parts) for parts in zip(*results, strict=True)
    )
    label_ids = np.repeat(
        [classifier.labels.index(language) for _, language in examples],
        [len(n) for _, n in results],
    )
    # Smooth the labels as in Platt scaling, so that a perfectly classified sample does not push scores to 1.
    smoothing = 1 / (len(label_ids) + 2)
    targets = np.eye(len(classifier.labels))[label_ids] * (
        1 - smoothing
    ) + smoothing / len(classifier.labels)

    def loss(calibration: Calibration) -> float:
        return -np.sum(
            targets * np.log(calibration.probabilities(logits, ngram_counts) + 1e-300)
        )

    return min(
        (
            Calibration(*params)
            for params in product(np.geomspace(0.02, 5, 25), np.geomspace(1, 256, 9))
        ),
        key=loss,
    )


def _sample_passages(text: str) -> list[str]:
    words = text.split()
    spans = [
        ((2 * step + 1) * len(words) // (2 * n), size)
        for size, n in _PASSAGE_COUNTS_BY_LENGTH.items()
        for step in range(n)
    ]
    return sorted({" ".join(words[start : start + size]) for start, size in spans})
