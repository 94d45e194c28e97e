"""A text classifier that mean-pools hashed character n-gram embeddings and applies a linear softmax layer."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from fleetlens.llm.batches import sizes_to_offsets, to_code_points

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WORD_BOUNDARY = 1
# Number of labels scored per batch, so that memory use does not grow with the number of languages.
_LABEL_BATCH_SIZE = 8


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes the character n-grams of lowercased words, including word boundaries, into ``2 ** bits`` buckets."""

    sizes: tuple[int, ...]
    bits: int

    def buckets(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a bucket matrix (one row per n-gram size, one column per character) and each text's start column.

        Bucket 0 means no n-gram. Words are runs of Unicode letters and marks.
        """
        max_size = max(self.sizes)
        chars = _fold_case(to_code_points(" " + "  ".join(texts) + " " * max_size))
        n_columns = len(chars) - max_size + 1
        hashes = np.zeros(n_columns, np.uint32)
        in_word = chars != _WORD_BOUNDARY
        rows = []
        for size in range(1, max_size + 1):
            hashes = (
                hashes ^ hashes >> 15 ^ chars[size - 1 :][:n_columns]
            ) * _HASH_MULTIPLIER
            if size <= 2:
                is_valid = in_word[:n_columns] | in_word[size - 1 :][:n_columns]
            else:
                is_valid = is_valid & in_word[size - 2 :][:n_columns]
            if size in self.sizes:
                rows.append((hashes >> (32 - self.bits)) * is_valid)
        return (
            np.stack(rows),
            sizes_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)) + 2)[
                :-1
            ],
        )

    def bag(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-gram buckets of ``text`` and their relative frequencies."""
        buckets = self.buckets([text])[0]
        distinct, counts = np.unique(buckets[buckets > 0], return_counts=True)
        return distinct, (counts / max(counts.sum(), 1)).astype(np.float32)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for stochastic gradient descent with a batch size of one.

    An ``emphasis`` above 0 gives label-specific n-grams a higher learning rate. ``biased`` enables the bias term;
    without it, all labels are equally likely for a text that contains only unseen n-grams.
    """

    dimensions: int = 8
    steps: int = 20_000
    learning_rate: float = 0.2
    emphasis: float = 0
    biased: bool = False
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """A fitted model. Pooling and the output layer are both linear, so ``votes`` stores embeddings @ output weights."""

    subwords: SubwordHasher
    labels: tuple
    votes: np.ndarray
    bias: np.ndarray

    def logits(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and n-gram count of each text. For a text with no n-grams, the logits equal the bias."""
        buckets, starts = self.subwords.buckets(texts)
        ngram_counts = np.add.reduceat(np.count_nonzero(buckets, axis=0), starts)
        totals = [
            np.add.reduceat(
                sum(weights.take(row, axis=0) for row in buckets),
                starts,
                dtype=np.float64,
            )
            for weights in np.hsplit(
                self.votes,
                range(_LABEL_BATCH_SIZE, len(self.labels), _LABEL_BATCH_SIZE),
            )
        ]
        return (
            np.hstack(totals) / np.maximum(ngram_counts, 1)[:, None] + self.bias,
            ngram_counts,
        )


def fit_classifier(
    examples: Sequence[tuple[str, object]],
    labels: Sequence,
    hasher: SubwordHasher,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordClassifier:
    """Jointly train the embeddings and output layer on ``(text, label)`` pairs with cross-entropy loss."""
    rng = np.random.default_rng(config.seed)
    bags = [hasher.bag(text) for text, _ in examples]
    targets = np.array([labels.index(label) for _, label in examples], np.int64)
    embeddings = np.zeros((2**hasher.bits, config.dimensions), np.float32)
    output_weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, len(labels))
    ).astype(np.float32)
    bias = np.zeros(len(labels), np.float32)
    bucket_rates = _bucket_learning_rates(
        bags, targets, len(embeddings), config.emphasis
    )
    sample_indices = rng.integers(len(bags), size=config.steps) if bags else []
    for step, index in enumerate(sample_indices):
        learning_rate = config.learning_rate * (1 - step / config.steps)
        buckets, freqs = bags[index]
        vectors = embeddings.take(buckets, axis=0)
        pooled = freqs @ vectors
        error = softmax(pooled @ output_weights + bias)
        error[targets[index]] -= 1
        step_sizes = freqs * bucket_rates[buckets]
        # Clip updates that would overshoot, so short texts of highly discriminative words do not destabilise training.
        embeddings[buckets] = vectors - np.outer(
            step_sizes / max(step_sizes @ freqs, 1),
            learning_rate * output_weights @ error,
        )
        output_weights -= np.outer(
            pooled / max(pooled @ pooled, 1), learning_rate * error
        )
        bias -= config.biased * learning_rate * error
    return SubwordClassifier(hasher, tuple(labels), embeddings @ output_weights, bias)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _bucket_learning_rates(
    bags: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    n_buckets: int,
    emphasis: float,
) -> np.ndarray:
    """Compute per-bucket learning rates that grow with the bucket's highest one-vs-rest document frequency ratio.

    Mean pooling dilutes a rare, discriminative word in a long text. With a uniform learning rate, the model would
    instead overfit to the other words in its training texts.
    """
    doc_freqs = np.zeros((targets.max(initial=0) + 1, n_buckets), np.float32)
    for (buckets, _), target in zip(bags, targets, strict=True):
        doc_freqs[target, buckets] += 1
    totals = doc_freqs.sum(axis=0)
    max_log_ratio = np.zeros(n_buckets, np.float32)
    for label_counts in doc_freqs:
        prior = (label_counts.sum() + 1) / (totals.sum() + 2)
        # Smooth with ten pseudo-documents, split proportionally across labels, to discount chance occurrences.
        np.maximum(
            max_log_ratio,
            np.log(
                (label_counts / prior + 10)
                / ((totals - label_counts) / (1 - prior) + 10)
            ),
            out=max_log_ratio,
        )
    rates = max_log_ratio**emphasis + 1e-4
    effective_rates = [
        freqs**2 @ rates[buckets] for buckets, freqs in bags if len(buckets)
    ]
    return rates / np.float32(np.median(effective_rates or [1]))


def _fold_case(code_points: np.ndarray) -> np.ndarray:
    table = np.full(code_points.max() + 1, _WORD_BOUNDARY, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table[code_points]
