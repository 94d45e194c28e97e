"""Size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.rows import skew_join
from fleetlens.sources.scratch import materialize


@dataclass(frozen=True)
class SampleBounds:
    """Upper limits on the training data collected to the driver."""

    documents: int = 4000
    characters: int = 8_000_000


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> list[tuple[str, object]]:
    """Collect a deterministic, roughly class-balanced sample of distinct (full text, label) pairs.

    ``labels`` has ``doc_id`` and ``label`` columns. Ids are sampled before any text is read, to avoid shuffling the
    corpus. Rows with a null id, a null label or no letters in their text carry no training signal and are dropped.
    """
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    # A uniform hash scaled by class size approximates the row's rank within its class, without a per-class sort.
    approx_rank = F.shiftrightunsigned(F.xxhash64("doc_id"), 1).cast("double") * F.col(
        "count"
    )
    ranked = skew_join(
        valid_labels, valid_labels.groupBy("label").count(), ["label"]
    ).withColumn("turn", approx_rank)
    # Sample twice the target size, since duplicates and texts without letters are dropped later.
    sampled_ids = ranked.orderBy("turn", "doc_id", "label").limit(2 * bounds.documents)
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_ids), "doc_id")
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    deduplicated = texts.groupBy("text", "label").agg(F.min("turn").alias("turn"))
    candidates = materialize(
        deduplicated.withColumn("name", F.xxhash64("text", "label"))
    )

    remaining_chars = bounds.characters
    selected_hashes = []
    for row_hash, length in (
        candidates.orderBy("turn", "name")
        .select("name", F.length("text"))
        .take(bounds.documents)
    ):
        if length <= remaining_chars:
            remaining_chars -= length
            selected_hashes.append(row_hash)
    selected = candidates.filter(
        f"name IN ({', '.join(map(str, selected_hashes)) or 'NULL'})"
    )
    return [
        (row.text, row.label)
        for row in sorted(selected.collect(), key=lambda row: row.name)
    ]
