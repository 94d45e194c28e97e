"""Training data for the URL filter when no hosts are labelled: a lexicon and synthetic hosts built from topic words."""

import json
import random
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import cycle
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.urls import ALLOW, BLOCK, label_by_words
from fleetlens.sources.scratch import materialize

# Hostname keywords for each blocked topic.
TOPIC_WORDS = {
    "gambling": "casino casinos poker bet bets betting gambling roulette blackjack slots jackpot bookmaker sportsbook",
    "adult content": "adult porn porno sex xxx erotic nude nudes escort escorts fetish hentai",
    "drug sales": "pills viagra cialis xanax tramadol steroids",
    "advertising and spam": "ads adserver popunder clickbait spam payday backlinks",
    "piracy and malware": "warez keygen torrents malware phishing",
}
UNWANTED_HOST_WORDS = tuple(" ".join(TOPIC_WORDS.values()).split())
# Maximum number of distinct URLs to sample for training.
SAMPLE_URLS = 1000
# Without this rank offset, Zipf's law overestimates the top vocabulary entries, which are mostly single letters.
_RANK_SHIFT = 1000
# Minimum corpus size a lexicon is scaled to, so that its rarest word is still more likely than an unseen one.
_MIN_LEXICON_WORDS = 10**6
_COMMON_WORD_COUNT = 100
_ALLOWED_PER_BLOCKED = 3
# Vocabulary files mark a whole word with either a leading space or an end-of-word suffix.
_WHOLE_WORD = re.compile(r"Ġ([A-Za-z]+)|([a-z]+)</w>")
_HOST = re.compile(r"(?<=://)[^/?#]*")


def read_lexicon(
    vocab_paths: Sequence[Path], extra_words: Sequence[str] = UNWANTED_HOST_WORDS
) -> dict[str, float]:
    """Estimate each whole word's relative frequency from its BPE vocabulary rank. ``extra_words`` rank last."""
    weights: Counter[str] = Counter()
    for path in vocab_paths:
        ranks = json.loads(path.read_text(encoding="utf-8"))["model"]["vocab"]
        words = [
            (match[match.lastindex], ranks[match[0]])
            for match in map(_WHOLE_WORD.fullmatch, ranks)
            if match
        ]
        for word, rank in [*words, *((word, len(ranks)) for word in extra_words)]:
            weights[word.lower()] += 1 / (rank + _RANK_SHIFT)
    total = weights.total()
    return {word: weight / total for word, weight in weights.most_common()}


def blend_with_lexicon(
    word_counts: DataFrame, lexicon: Mapping[str, float]
) -> DataFrame:
    """Blend ``count_words`` output equally with a lexicon, since hostnames use words missing from the page text."""
    counts = materialize(word_counts)
    corpus_size = max(counts.agg(F.sum("count")).first()[0] or 0, _MIN_LEXICON_WORDS)
    lexicon_counts = pa.table(
        {
            "word": list(lexicon),
            "count": [max(round(freq * corpus_size), 1) for freq in lexicon.values()],
        }
    )
    combined = counts.unionByName(
        counts.sparkSession.createDataFrame(lexicon_counts, "word STRING, count BIGINT")
    )
    return combined.groupBy("word").agg(F.sum("count").alias("count"))


def build_topic_examples(
    pages: DataFrame,
    lexicon: Mapping[str, float],
    blocked_words: Sequence[str] = UNWANTED_HOST_WORDS,
    sample_size: int = SAMPLE_URLS,
) -> DataFrame:
    """Build training examples for ``filter_urls`` from a deterministic sample of up to ``sample_size`` distinct URLs.

    The sample is labelled by ``label_by_words``, so the model learns which other words occur in blocked hosts. A sample
    covers few topics, so its allowed URLs also get synthetic hosts of common words, with and without a blocked word.
    """
    urls = pages.select("url").filter(F.col("url").contains("://")).distinct()
    sample = (
        label_by_words(urls, blocked_words)
        .orderBy(F.xxhash64("url"), "url")
        .take(sample_size)
    )
    common_words = [
        word for word in lexicon if len(word) > 3 and word not in blocked_words
    ][:_COMMON_WORD_COUNT]
    # Neutral words that happen to occur in a few blocked hosts, such as "cheap", must also appear in allowed examples.
    blocked_hosts = " ".join(
        _HOST.search(url)[0].lower() for url, verdict in sample if verdict == BLOCK
    )
    common_words += sorted(
        (lexicon.keys() & re.findall("[a-z]+", blocked_hosts))
        - {*blocked_words, *common_words}
    )
    synthetic = _generate_contrastive_examples(
        [url for url, verdict in sample if verdict == ALLOW],
        sample_size,
        common_words,
        blocked_words,
    )
    return pages.sparkSession.createDataFrame(
        [*sample, *synthetic], "url STRING, verdict STRING"
    )


def _generate_contrastive_examples(
    urls: list[str], count: int, common_words: list[str], blocked_words: Sequence[str]
) -> Iterator[tuple[str, str]]:
    """Yield blocked and allowed URLs that differ by only one word, to avoid spurious correlations with the label."""
    rng = random.Random(0)
    for _, url, topic_word in zip(range(count), cycle(urls), cycle(blocked_words)):
        host = _HOST.search(url)
        labels = host[0].split(".")
        filler_words = rng.choices(common_words, k=rng.randint(1, 2))
        label_index = rng.randrange(max(len(labels) - 1, 1))
        separator = rng.choice(["", "", "-"])
        for word in (topic_word, *rng.choices(common_words, k=_ALLOWED_PER_BLOCKED)):
            labels[label_index] = separator.join(
                rng.sample([word, *filler_words], len(filler_words) + 1)
            )
            yield url[: host.start()] + ".".join(labels) + url[host.end() :], (
                BLOCK if word == topic_word else ALLOW
            )
