"""Group the spelling variants in a corpus under their preferred forms.

Two words are one edit apart if and only if both consist of the same prefix and suffix with at most one code point in
between. Prefixes are nodes in a trie of all words and suffixes are nodes in a trie of the reversed words, so each edit
key is a pair of integers. The number of words per key is at most the alphabet size plus one, and neighbours are
counted and compared within each key without enumerating word pairs.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.documents import null_to_empty
from fleetlens.llm.trie_nodes import SHARD_WORDS, find_shared_paths
from fleetlens.operators.rows import with_global_row_number, skew_join
from fleetlens.sources.scratch import materialize, materialize_iteration

LATIN_WORD = r"[A-Za-zÀ-ÿ]+"


@dataclass(frozen=True)
class VariantLimits:
    """Thresholds for grouping variants.

    A word needs at least ``min_length`` code points and ``min_count`` occurrences. Its preferred form must be at least
    ``dominance`` times as frequent as the word.
    """

    min_length: int = 5
    min_count: int = 3
    dominance: float = 2

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.dominance <= 1:
            raise ValueError(
                "min_length must be positive, and dominance above 1 so that forms cannot go in a circle"
            )


def word_occurrences(docs: DataFrame, pattern: str = LATIN_WORD) -> DataFrame:
    """Return a ``doc_id``, ``word`` row for every match of ``pattern`` in the ASCII-lowercased text.

    Null or empty text yields no rows. Input rows are not deduplicated.
    """
    words = F.regexp_extract_all(
        F.translate(null_to_empty(), ascii_uppercase, ascii_lowercase),
        F.lit(pattern),
        0,
    )
    return docs.select("doc_id", F.explode(words).alias("word"))


def group_variants(
    occurrences: DataFrame,
    limits: VariantLimits = VariantLimits(),
    shard_size: int = SHARD_WORDS,
) -> DataFrame:
    """Return one row per distinct ``word`` that meets ``limits``. Nulls are ignored, and there is no maximum length.

    - ``n``: the number of occurrences;
    - ``n_near``: the number of neighbours, i.e. words that differ by one inserted, deleted or substituted code point;
    - ``form`` and ``form_n``: the most frequent neighbour (ties broken by code-point order) and its count, or null if
      it does not meet the dominance threshold;
    - ``root``: the last word in the chain of preferred forms, or the word itself if it has no preferred form.
    """
    counts = (
        occurrences.filter(F.length("word") >= limits.min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    # Ids are frequency ranks, so the lowest id is the best candidate for a preferred form.
    words = with_global_row_number(
        materialize(counts.filter(F.col("n") >= limits.min_count)),
        [F.desc("n"), "word"],
        "id",
    )
    candidates = words.selectExpr("id AS best_id", "word AS form", "n AS form_n")
    neighbours = skew_join(
        _aggregate_neighbours(_build_edit_keys(words, shard_size)),
        candidates,
        ["best_id"],
    )
    is_dominant = F.col("form_n") >= limits.dominance * F.col("n")
    form_columns = {
        name: F.when(is_dominant, F.col(name)) for name in ("form", "form_n")
    }
    word_forms = materialize(
        words.join(neighbours, "id", "left").withColumns(form_columns)
    )
    with_roots = word_forms.join(_resolve_roots(word_forms), "word", "left")
    return with_roots.selectExpr(
        "word",
        "form",
        "coalesce(root, word) root",
        "n",
        "zeroifnull(n_near) n_near",
        "form_n",
    )


def _build_edit_keys(words: DataFrame, shard_size: int) -> DataFrame:
    """Return the ``prefix`` and ``suffix`` trie nodes around each ``skipped`` code point and each insertion point.

    Only nodes shared with another word can produce a match. Deleting any character in a run of identical ones gives
    the same word, so ``counts`` is true only for the first, to avoid double counting.
    """
    forward = find_shared_paths(words, shard_size).toDF("id", "forward")
    backward = find_shared_paths(
        words.withColumn("word", F.reverse("word")), shard_size
    ).toDF("id", "backward")
    paths = (
        words.select("id", F.split("word", "").alias("letters"))
        .join(forward, "id")
        .join(backward, "id")
    )
    letters = F.col("letters")

    def build_keys(skipped: bool) -> Column:
        n_remaining = F.size(letters) - int(skipped)
        first = F.greatest(n_remaining - F.size("backward") + 1, F.lit(0))
        last = F.least(F.size("forward") - 1, n_remaining)

        def build_key(pos: Column) -> Column:
            return F.struct(
                F.col("forward")[pos].alias("prefix"),
                F.col("backward")[n_remaining - pos].alias("suffix"),
                F.lit(skipped).alias("skipped"),
                (
                    F.lit(skipped)
                    & ~F.get(letters, pos).eqNullSafe(F.get(letters, pos - 1))
                ).alias("counts"),
            )

        return F.transform(
            F.when(first <= last, F.sequence(first, last)).otherwise(F.array()),
            build_key,
        )

    return paths.select("id", F.inline(F.concat(build_keys(True), build_keys(False))))


def _aggregate_neighbours(edit_keys: DataFrame) -> DataFrame:
    """Return the neighbour count (``n_near``) and lowest neighbour id (``best_id``) for each word with a neighbour."""
    window = Window.partitionBy("prefix", "suffix").orderBy("id")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n_skipped, n_unskipped, n_insertions = (
        F.count_if(F.expr(condition)).over(window)
        for condition in ("skipped", "NOT skipped", "counts")
    )
    n_neighbours = F.when(
        F.col("skipped"), n_skipped - 1 + n_unskipped * F.col("counts").cast("int")
    ).otherwise(n_insertions)
    first_id, second_id = (F.nth_value("id", n).over(window) for n in (1, 2))
    neighbour_id = F.when(F.col("id") == first_id, second_id).otherwise(first_id)
    matches = edit_keys.select(
        "id", n_neighbours.alias("found"), neighbour_id.alias("other")
    ).filter("other IS NOT NULL")
    return matches.groupBy("id").agg(
        F.sum("found").alias("n_near"), F.min("other").alias("best_id")
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a preferred form, using pointer jumping.

    Each iteration doubles the number of hops. Counts strictly increase along a chain, so there are no cycles.
    """
    roots = materialize(
        word_forms.filter("form IS NOT NULL").selectExpr(
            "word", "form AS root", "true AS moved"
        )
    )
    while not roots.filter("moved").isEmpty():
        next_hops = skew_join(
            roots, roots.selectExpr("word AS root", "root AS beyond"), ["root"], "left"
        )
        roots = materialize_iteration(
            roots,
            next_hops.selectExpr(
                "word", "coalesce(beyond, root) root", "beyond IS NOT NULL moved"
            ),
        )
    return roots.drop("moved")
