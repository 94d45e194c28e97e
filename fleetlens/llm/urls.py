"""URL filtering with explicit rules, falling back to a trained classifier when no rule matches.

Word counts and classifier weights stay in DataFrames, so that neither has to fit on one machine.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from fleetlens.llm.batches import map_slices, iter_slices, split_words
from fleetlens.llm.documents import left_join_null_safe, null_to_empty
from fleetlens.operators.rows import skew_join
from fleetlens.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Length of the word prefix used as the lookup key. Longer words are compared in full after the join.
_STEM_LENGTH = 12
_TLD_PATTERN = r"(?<=\.)\p{L}++\z"
_HYPHEN_ADJACENT_PATTERN = r"(?<=-)\p{L}+|(?<!\p{L})\p{L}++(?=-)"
# Pseudocount added to each token in both classes. Add-one smoothing would outweigh the few blocked examples.
_SMOOTHING = 0.01
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """A rule that allows or blocks ``host`` and all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    examples: DataFrame,
    word_counts: DataFrame,
    num_folds: int = 1,
) -> DataFrame:
    """Return every row of ``pages`` with an allow or block ``verdict`` for its ``url``.

    ``host`` spans from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased; ``path`` continues to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The longest matching rule sets the verdict,
    with ties broken by list order, and ``rule`` holds its host and path. If no rule matches, a URL is blocked when its
    ``block_score`` exceeds 0.5. The score is the multinomial naive Bayes probability given its ``host_words`` and the
    words and numbers in its path, with all numbers mapped to one token.

    The classifier is trained on the distinct (host, path) pairs in ``examples``, which has ``url`` and ``verdict``.
    Conflicting labels resolve to block, and examples with neither label are ignored; with no examples, every score is
    0.5. ``word_counts`` is the output of ``count_words``. If ``num_folds`` exceeds 1, hosts are hashed into folds and
    each fold is scored by a model trained on the others, so a host's own label never leaks into its score.
    """
    parsed_pages = _with_host_and_path(pages)
    labelled = _with_host_and_path(
        examples.filter(F.col("verdict").isin(ALLOW, BLOCK))
    ).select("host", "path", "verdict")
    all_addresses = parsed_pages.select("host", "path").unionByName(
        labelled, allowMissingColumns=True
    )
    addresses = materialize(
        all_addresses.groupBy("host", "path").agg(F.max("verdict").alias("label"))
    )
    hosts = segment_hosts(addresses.select("host").distinct(), word_counts)
    path_tokens = F.regexp_extract_all(
        F.regexp_replace(F.lower("path"), r"\p{N}+", "0"), F.lit(r"\p{L}+|0"), 0
    )
    tokens = F.concat(
        _prefix_tokens("host:", F.col("host_words")),
        _prefix_tokens("path:", path_tokens),
    ).alias("tokens")
    address = F.struct("host", "path").alias("address")
    rule = _match_longest_rule(rules).alias("rule")
    fold = F.pmod(F.hash("host"), num_folds).alias("fold")
    tokenized = skew_join(addresses, hosts, ["host"]).select(
        address, fold, rule, "label", "host_words", tokens
    )
    scored = _score_naive_bayes(materialize(tokenized), num_folds)

    predicted_verdict = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("rule.verdict", predicted_verdict).alias("verdict")
    verdicts = scored.select(
        "address",
        F.col("rule.name").alias("rule"),
        verdict,
        "host_words",
        "block_score",
    )
    return left_join_null_safe(parsed_pages, address, verdicts)


def cross_validate(
    examples: DataFrame, word_counts: DataFrame, num_folds: int = 5
) -> DataFrame:
    """Return one row with the block class's ``precision`` and ``recall``, using folds grouped by host."""
    labelled = examples.filter(F.col("verdict").isin(ALLOW, BLOCK)).withColumn(
        "unwanted", F.col("verdict") == BLOCK
    )
    predictions = filter_urls(
        labelled, [], examples, word_counts, num_folds
    ).withColumn("blocked", F.col("verdict") == BLOCK)
    return predictions.selectExpr(
        "avg(IF(blocked, int(unwanted), NULL)) AS precision",
        "avg(IF(unwanted, int(blocked), NULL)) AS recall",
    )


def label_by_words(pages: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    """Label each ``url`` by the keywords in its host, to train ``filter_urls`` when no labelled lists are available.

    The ``verdict`` is block if the host contains one of ``blocked_words`` as a whole word, and allow if it contains
    none. Substring-only matches, such as "freecasino" or "essex", get null and are left to the classifier.
    """
    pattern = "|".join(map(re.escape, blocked_words)) or "(?!)"
    host = F.col("host")
    verdict = F.when(host.rlike(rf"(?<!\p{{L}})(?:{pattern})(?!\p{{L}})"), BLOCK).when(
        ~host.rlike(pattern), ALLOW
    )
    return _with_host_and_path(pages).select("url", verdict.alias("verdict"))


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` (a lowercased sequence of letters) in the ``text`` column.

    Within URLs, only words next to a hyphen count. Otherwise a site that mentions itself would make its name a word.
    """
    chunks = texts.select(null_to_empty()).mapInArrow(
        _count_words_in_batches, "chunk STRING, count BIGINT"
    )
    chunk_counts = chunks.groupBy("chunk").agg(F.sum("count").alias("count"))
    text_words, url_words = (
        F.regexp_extract_all("chunk", F.lit(pattern), 0)
        for pattern in (r"\p{L}+", _HYPHEN_ADJACENT_PATTERN)
    )
    words = F.when(F.col("chunk").rlike(r"\p{L}\.\p{L}"), url_words).otherwise(
        text_words
    )
    return (
        chunk_counts.withColumn("word", F.explode(words))
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def segment_hosts(hosts: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment the letter sequences in each distinct ``host`` into their most likely words, as ``host_words``.

    Each sequence is segmented in full, regardless of its length. The top-level domain is not split.
    """
    counts = materialize(word_counts)
    total = counts.agg(F.sum("count")).first()[0] or 0
    letter_runs = F.regexp_extract_all(
        F.regexp_replace(F.lower("host"), _TLD_PATTERN, ""), F.lit(r"\p{L}+"), 0
    )
    names = hosts.select(
        "host", F.posexplode_outer(letter_runs).alias("position", "name")
    )
    distinct_names = (
        names.select("name")
        .dropna()
        .distinct()
        .withColumn("digest", F.xxhash64("name"))
    )
    stems = distinct_names.withColumn(
        "stems", map_slices(_extract_stems, "ARRAY<STRING>", F.col("name"))
    )
    entries = counts.selectExpr(
        f"left(word, {_STEM_LENGTH}) AS stem", "struct(word, count) AS entry"
    )
    matches = skew_join(
        stems.select("digest", F.explode("stems").alias("stem")), entries, ["stem"]
    )
    lattices = distinct_names.join(
        matches.groupBy("digest").agg(F.collect_list("entry").alias("known")),
        "digest",
        "left",
    )

    @F.arrow_udf("ARRAY<STRING>")
    def segment_names(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        count_maps = (
            {row["word"]: row["count"] for row in rows or []}
            for rows in candidates.to_pylist()
        )
        return pa.array(
            map(likeliest_words, texts.to_pylist(), count_maps, repeat(total)),
            pa.list_(pa.string()),
        )

    segmented = skew_join(
        names,
        lattices.select("name", segment_names("name", "known").alias("words")),
        ["name"],
        "left",
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.when(F.isnotnull("words"), F.struct("position", "words")))
    )
    tld = F.regexp_extract_all(F.lower("host"), F.lit(_TLD_PATTERN), 0)
    return segmented.groupBy("host").agg(
        F.concat(F.flatten(sorted_segments["words"]), tld).alias("host_words")
    )


def likeliest_words(name: str, counts: dict[str, int], total: int) -> list[str]:
    """Segment ``name`` by Viterbi decoding under a unigram model. Unseen words are 10x less likely per letter."""
    word_cost = math.log(total + 2)
    letter_cost = math.log(10)
    word_lengths = sorted({len(word) for word in counts})
    best, unseen_start = [(0.0, 0)], 0
    for end in range(1, len(name) + 1):
        # Unseen words have a constant cost per letter, so their best start position can be tracked incrementally.
        if (
            best[end - 1][0]
            < best[unseen_start][0] + (end - 1 - unseen_start) * letter_cost
        ):
            unseen_start = end - 1
        candidates = [(unseen_start, (end - unseen_start) * letter_cost)]
        suffixes = (
            name[end - length : end] for length in word_lengths if length <= end
        )
        candidates += [
            (end - len(word), -math.log(counts[word]))
            for word in suffixes
            if word in counts
        ]
        best.append(
            min(
                (best[start][0] + word_cost + cost, start) for start, cost in candidates
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(null_to_empty("url"), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return df.withColumns(
        {"host": F.translate(host, _UPPER_CASE, _UPPER_CASE.lower()), "path": path}
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("STRUCT<name: STRING, verdict: STRING>")
    )


def _score_naive_bayes(addresses: DataFrame, num_folds: int) -> DataFrame:
    """Add ``block_score``. Tokens that do not occur in the training data are ignored."""

    def count_labels_by_fold(grouped: GroupedData) -> DataFrame:
        """Count the blocked and allowed rows in the training set of each ``fold``."""
        fold_counts = []
        for fold in range(num_folds):
            is_training = F.col("fold") != fold if num_folds > 1 else F.lit(True)
            label_counts = [
                F.count_if(is_training & (F.col("label") == label)).alias(label)
                for label in (BLOCK, ALLOW)
            ]
            fold_counts.append(F.struct(F.lit(fold).alias("fold"), *label_counts))
        return (
            grouped.agg(F.array(fold_counts).alias("tallies"))
            .select("*", F.inline("tallies"))
            .drop("tallies")
        )

    occurrences = addresses.select(
        "address", "fold", "label", F.explode("tokens").alias("token")
    )
    by_token = occurrences.filter("label IS NOT NULL").groupBy("token")
    counts = materialize(
        count_labels_by_fold(by_token).filter(f"{BLOCK} + {ALLOW} > 0")
    )
    block_count, allow_count = (F.col(label) + _SMOOTHING for label in (BLOCK, ALLOW))
    mass_ratios = dict(
        counts.groupBy("fold").agg(F.sum(block_count) / F.sum(allow_count)).collect()
    )
    prior_odds = {
        row.fold: (row[BLOCK] + 1) / (row[ALLOW] + 1)
        for row in count_labels_by_fold(addresses.groupBy()).collect()
    }
    mass_ratio = F.lit([mass_ratios.get(fold, 1.0) for fold in range(num_folds)])[
        F.col("fold")
    ]
    prior = F.lit([prior_odds[fold] for fold in range(num_folds)])[F.col("fold")]

    # Decimal sums are order-independent, which keeps verdicts near the threshold deterministic.
    weight = (
        F.log(block_count / allow_count / mass_ratio)
        .cast("DECIMAL(8, 6)")
        .alias("weight")
    )
    weighted = skew_join(
        occurrences, counts.select("token", "fold", weight), ["token", "fold"]
    )
    evidence = weighted.groupBy("address").agg(F.sum("weight").alias("evidence"))
    log_odds = F.coalesce(F.col("evidence").cast("double"), F.lit(0.0)) + F.log(prior)
    return addresses.join(evidence, "address", "left").withColumn(
        "block_score", 1 / (1 + F.exp(-log_odds))
    )


def _extract_stems(names: pa.Array) -> pa.Array:
    lengths = range(1, _STEM_LENGTH + 1)
    stems = (
        {name[i : i + length] for i in range(len(name)) for length in lengths}
        for name in names.to_pylist()
    )
    return pa.array(map(list, stems), pa.list_(pa.string()))


def _prefix_tokens(prefix: str, tokens: Column) -> Column:
    return F.transform(tokens, lambda token: F.concat(F.lit(prefix), token))


def _count_words_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_slices(batch.column(0), size=2**23):
            counts = split_words(pc.utf8_lower(texts))[0].value_counts()
            yield pa.record_batch(counts.flatten(), ["chunk", "count"])
