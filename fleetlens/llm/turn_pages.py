"""Paginate conversations into bounded lists of turn ids, so that no row or task has to hold a whole conversation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.documents import null_to_empty
from fleetlens.operators.rows import with_row_number_by_key, skew_join
from fleetlens.sources.scratch import materialize, release_materialized

PAGE_TURNS = 2**12


def paginate_turns(
    turns: DataFrame, conv_ids: DataFrame | None = None, page_size: int = PAGE_TURNS
) -> DataFrame:
    """Split each ``conv_id`` into materialized pages of ``page_size`` turns. The last page may be shorter.

    - ``path``: the ``id`` and ``words`` of each turn from offset ``depth``; depth 0 starts with an empty root entry;
    - ``parent_conv_id``: the lowest ``conv_id`` that shares the prefix before this page, or null for a first page;
    - ``goes_on``: whether another page follows.
    """
    if page_size < 2:
        raise ValueError("a page needs room for the root and a turn")
    steps = materialize(_prepare_turns(turns, conv_ids))
    sizes = steps.groupBy("conv_id").agg((F.count("placed") + 1).alias("size"))
    long_ids = materialize(sizes.filter(F.col("size") >= page_size).select("conv_id"))
    short_paths = (
        skew_join(steps, long_ids, ["conv_id"], "left_anti")
        .groupBy("conv_id")
        .agg(_path(F.lit(True)))
    )
    pages = short_paths.selectExpr(
        "*", "0L AS depth", "bigint(NULL) AS parent_conv_id", "false AS goes_on"
    )
    if not long_ids.isEmpty():
        pages = pages.unionByName(
            _paginate_long_conversations(
                skew_join(steps, long_ids, ["conv_id"], "left_semi"), page_size
            )
        )
    pages = materialize(pages)
    release_materialized(steps, long_ids)
    return pages


def _prepare_turns(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Pack each turn's index, hash and word count into ``placed``, adding a null row for each id in ``conv_ids``."""
    role = null_to_empty("role")
    text = null_to_empty()
    digest = F.substring(
        F.unhex(
            F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256)
        ),
        1,
        16,
    )
    step = F.struct(
        digest.alias("id"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    steps = turns.select(
        F.col("conv_id").cast("long"),
        F.struct("turn", step.alias("step")).alias("placed"),
    )
    if conv_ids is not None:
        steps = steps.unionByName(
            conv_ids.select(F.col("conv_id").cast("long")).distinct(),
            allowMissingColumns=True,
        )
    return steps.filter("conv_id IS NOT NULL")


def _path(is_first_page: Column) -> Column:
    steps = F.sort_array(F.collect_list("placed"))["step"]
    return (
        F.when(is_first_page, F.array_prepend(steps, F.expr("struct(X'' id, 0 words)")))
        .otherwise(steps)
        .alias("path")
    )


def _paginate_long_conversations(steps: DataFrame, page_size: int) -> DataFrame:
    """Build pages and match shared prefixes by a running sum of page digests. Windows process only one row per page."""
    numbered = with_row_number_by_key(
        steps.filter("placed IS NOT NULL"), "conv_id", ["placed"], "position"
    )
    by_page = numbered.groupBy(
        "conv_id", (F.col("position") - F.col("position") % page_size).alias("depth")
    )
    pages = materialize(by_page.agg(_path(F.min("position") == 1)))

    conv_window = Window.partitionBy("conv_id").orderBy("depth")
    digests = pages.select(
        "conv_id",
        "depth",
        F.sha2(F.to_json(F.struct("depth", "path.id")), 256).alias("digest"),
    )
    digest_parts = (
        F.conv(F.substring("digest", start, 16), 16, 10).cast("decimal(28)")
        for start in (1, 17)
    )
    prefix_hashes = digests.withColumn(
        "through", F.array(*(F.sum(part).over(conv_window) for part in digest_parts))
    )
    nodes = prefix_hashes.groupBy("through").agg(F.min("conv_id").alias("smallest"))
    links = skew_join(prefix_hashes, nodes, ["through"]).select(
        "conv_id",
        "depth",
        F.lag("smallest").over(conv_window).alias("parent_conv_id"),
        F.lead("depth").over(conv_window).isNotNull().alias("goes_on"),
    )
    return pages.join(links, ["conv_id", "depth"])
