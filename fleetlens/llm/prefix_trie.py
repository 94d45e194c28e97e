"""Build a trie of conversation prefixes to measure how much of a chat corpus only needs to be computed once.

This is a burst trie. Distinct conversations start as suffixes in a single container. A container too large for one
task is burst: the common prefix of its suffixes becomes a head (a chain of trie nodes), and the suffixes are split
into child containers by their next turn. The remaining containers are sorted and swept to produce nodes, then totals
are aggregated bottom-up through the heads. Only 128-bit turn ids are shuffled, never the text.

Very long conversations are paginated, and each continuation page starts in a container under the preceding node.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlens.llm.turn_pages import PAGE_TURNS, paginate_turns
from fleetlens.operators.rows import skew_join
from fleetlens.sources.scratch import materialize, release_materialized

# Initial and maximum container capacity, in turns. Capacity doubles with each level of heads; otherwise snapshots of
# one growing conversation would trigger one burst per snapshot, each removing only a single suffix.
CONTAINER_TURNS, _MOST_TURNS = 2**10, 2**22
# A container is keyed by its parent node and the first turn shared by all its suffixes.
_CONTAINER_KEYS = ["parent_conv_id", "depth", "turn_id"]
_PAGE_KEYS = ["parent_conv_id", "depth", "path"]
_DESCENDANT_COLUMNS = ["branches", "leaves", "saved"]
_TOTALS_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]
_NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*_TOTALS_COLUMNS, "first_ending", "n_words"], pa.int64()),
        "turn_id": pa.binary(),
    }
)
_DIGEST_SCHEMA = pa.schema({"first_ending": pa.int64(), "ends_sha256": pa.string()})
_BATCH_ROWS, _ROWS_AS_OBJECTS = 2**13, 2**8


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one row in ``nodes`` per distinct prefix. A node's members are the conversations with that prefix.

    - ``conv_id`` and ``depth``: the node key, made of its smallest member id and its number of turns;
    - ``parent_conv_id``: the parent's ``conv_id``, or null for the root at depth 0;
    - ``n_convs``, ``n_children`` and ``n_leaves``: the number of members, children and leaves in its subtree;
    - ``turn_id`` and ``n_words``: a digest of its last turn's role and text, and the word count of that text;
    - ``saved_tokens``: the sum of ``(n_convs - 1) * n_words`` over its subtree;
    - ``first_ending``: the smallest id among the members that end at this node, if any.

    ``endings`` maps each ``conv_id`` to the ``first_ending`` of its terminal node.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    capacity: int = CONTAINER_TURNS,
    page_turns: int = PAGE_TURNS,
) -> PrefixTrie:
    """Build the prefix trie from ``turns``, which has the columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn``, nulls first, with ties broken by digest. A null role or text is treated as empty,
    text is never truncated, and a duplicate row counts as an additional turn. Rows with a null ``conv_id`` are ignored.
    ``conv_ids`` may list additional conversations that have no turns. If there are no conversations, there is no root.

    ``capacity`` is the number of turns above which the initial container bursts, and ``page_turns`` is the maximum
    number of a conversation's turns per row. Neither affects the result.
    """
    pages = paginate_turns(turns, conv_ids, page_turns)
    distinct_pages = materialize(
        _deduplicate_pages(_with_descendant_totals(pages, capacity))
    )
    page_hash = F.sha2(F.to_json(F.struct(*_PAGE_KEYS)), 256).alias("whole")
    last_pages = pages.where("NOT goes_on").select(page_hash, "conv_id")
    endings = skew_join(
        last_pages, distinct_pages.select(page_hash, "first_ending"), ["whole"]
    ).drop("whole")
    return PrefixTrie(_build_nodes(distinct_pages, capacity), endings)


def build_node_report(trie: PrefixTrie) -> DataFrame:
    """Return each node's totals and ``ends_sha256``, the digest of the ascending, comma-separated ids that end there.

    Ids are concatenated in chunks of up to 4,096 and hashed incrementally, so any number of them can end at one node.
    """
    ids_csv = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("ARRAY<STRING>"), ","
    ).alias("ids")
    chunks = trie.endings.groupBy(
        "first_ending", F.shiftright("conv_id", 12).alias("run")
    ).agg(ids_csv)
    sorted_chunks = chunks.repartition("first_ending").sortWithinPartitions(
        "first_ending", "run"
    )
    digests = sorted_chunks.mapInArrow(
        lambda batches: _to_record_batches(_compute_digests(batches), _DIGEST_SCHEMA),
        from_arrow_schema(_DIGEST_SCHEMA),
    )
    non_terminal_nodes = trie.nodes.where("first_ending IS NULL").withColumn(
        "ends_sha256", F.sha2(F.lit(""), 256)
    )
    return (
        trie.nodes.join(digests, "first_ending")
        .unionByName(non_terminal_nodes)
        .select(*_TOTALS_COLUMNS, "ends_sha256")
    )


def _deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Merge identical pages under the same node into one suffix, summing the descendant totals of its last turn."""
    descendant_totals = {
        name: F.sum(name) if name in pages.columns else F.lit(0).cast("long")
        for name in _DESCENDANT_COLUMNS
    }
    return pages.groupBy(_PAGE_KEYS).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.min(F.when(~F.col("goes_on"), F.col("conv_id"))).alias("first_ending"),
        *(total.alias(name) for name, total in descendant_totals.items()),
    )


def _with_descendant_totals(pages: DataFrame, capacity: int) -> DataFrame:
    """Add each page's contribution to the ``branches`` of its last node and to the ``leaves`` and ``saved`` below it.

    Continuation pages are first built into separate tries, each attributed to its smallest member. A node's descendant
    totals are then the sum of what is attributed to its members on later pages, which avoids one pass per page.
    """
    continuation_pages = pages.where("depth > 0").withColumn(
        "branches", F.col("goes_on").cast("long")
    )
    if continuation_pages.isEmpty():
        return pages
    nodes = _build_nodes(
        materialize(_deduplicate_pages(continuation_pages)), capacity
    ).select("conv_id", "depth", "n_leaves", "saved_tokens")
    page_totals = (
        pages.where("depth > 0 OR goes_on")
        .select("conv_id", "depth")
        .join(nodes, ["conv_id", "depth"], "left")
    )
    depth_desc_window = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    later_pages_window = depth_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    contributions = page_totals.select(
        "conv_id",
        "depth",
        F.lag("n_leaves")
        .over(depth_desc_window)
        .isNotNull()
        .cast("long")
        .alias("branches"),
        F.sum("n_leaves").over(later_pages_window).alias("leaves"),
        F.sum("saved_tokens").over(later_pages_window).alias("saved"),
    )
    return pages.join(contributions, ["conv_id", "depth"], "left").fillna(
        0, _DESCENDANT_COLUMNS
    )


def _build_nodes(distinct_pages: DataFrame, capacity: int) -> DataFrame:
    """Burst containers of materialized suffixes until they fit, sweep them, and aggregate the heads bottom-up."""
    suffixes = distinct_pages.withColumn("turn_id", F.col("path")[0]["id"])
    head_levels = []
    final_suffixes = []
    burst_results = []
    while not (
        heads := materialize(_find_oversized_containers(suffixes, capacity))
    ).isEmpty():
        burst_result = materialize(_burst(suffixes, heads))
        head_levels.append(heads)
        burst_results.append(burst_result)
        final_suffixes.append(burst_result.where("NOT moved").drop("moved"))
        suffixes = burst_result.where("moved").drop("moved")
        capacity = min(2 * capacity, _MOST_TURNS)

    container_nodes = materialize(
        _swept(reduce(DataFrame.unionByName, [*final_suffixes, suffixes]))
    )
    node_dfs = [container_nodes]
    for heads in reversed(head_levels):
        # Each child of a head is either a container or a head on the next level.
        candidate_children = (
            container_nodes
            if node_dfs[-1] is container_nodes
            else container_nodes.unionByName(node_dfs[-1])
        )
        node_dfs.append(
            materialize(_build_head_nodes(heads, candidate_children.where("is_top")))
        )
    release_materialized(*head_levels, *burst_results)
    return reduce(DataFrame.unionByName, node_dfs).drop("is_top")


def _find_oversized_containers(suffixes: DataFrame, capacity: int) -> DataFrame:
    """Return a head for each container that must burst. ``chain`` is the common prefix of its min and max suffixes."""
    containers = suffixes.groupBy(_CONTAINER_KEYS).agg(
        ((F.sum(F.size("path")) > capacity) & (F.count("*") > 1)).alias("bursts"),
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.min(F.struct("path", "conv_id")).alias("least"),
        F.max("path").alias("greatest"),
    )
    turn_matches = F.zip_with(
        "least.path", "greatest", lambda left, right: left.eqNullSafe(right)
    )
    prefix_length = (F.array_position(turn_matches, False) - 1).cast("int")
    first_ending = F.when(
        F.size("least.path") == prefix_length, F.col("least.conv_id")
    ).alias("first_ending")
    chain = F.slice("least.path", 1, prefix_length).alias("chain")
    return containers.where("bursts").select(
        *_CONTAINER_KEYS, "conv_id", "n_convs", first_ending, chain
    )


def _burst(suffixes: DataFrame, heads: DataFrame) -> DataFrame:
    """Strip each head's chain from its suffixes and flag them as ``moved``. Suffixes left empty are dropped."""
    prefix_lengths = heads.select(
        *_CONTAINER_KEYS, F.col("conv_id").alias("head"), F.size("chain").alias("cut")
    )
    prefix_length = F.zeroifnull("cut")
    remaining = skew_join(suffixes, prefix_lengths, _CONTAINER_KEYS, "left").where(
        F.size("path") > prefix_length
    )
    return remaining.select(
        F.slice("path", prefix_length + 1, F.size("path")).alias("path"),
        "conv_id",
        "n_convs",
        "first_ending",
        *_DESCENDANT_COLUMNS,
        F.coalesce("head", "parent_conv_id").alias("parent_conv_id"),
        (F.col("depth") + prefix_length).alias("depth"),
        F.col("path")[prefix_length]["id"].alias("turn_id"),
        F.isnotnull("head").alias("moved"),
    )


def _build_head_nodes(heads: DataFrame, subtree_roots: DataFrame) -> DataFrame:
    """Build one node per turn in each head's chain, aggregating ``subtree_roots`` for the last node's totals."""
    child_totals = subtree_roots.groupBy(
        F.col("parent_conv_id").alias("conv_id"), F.col("depth").alias("end")
    ).agg(
        F.count("*").alias("branches"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved"),
    )
    joined = heads.withColumn("end", F.col("depth") + F.size("chain")).join(
        child_totals, ["conv_id", "end"]
    )
    chain_turns = joined.select("*", F.posexplode("chain").alias("number", "step"))
    is_top = F.col("number") == 0
    is_last = F.expr("depth + number + 1 = end")
    remaining_words = F.sum("step.words").over(
        Window.partitionBy("conv_id", "end").orderBy(F.desc("number"))
    )
    return chain_turns.select(
        "conv_id",
        F.expr("depth + number AS depth"),
        F.when(is_top, F.col("parent_conv_id"))
        .otherwise(F.col("conv_id"))
        .alias("parent_conv_id"),
        "n_convs",
        F.when(is_last, F.col("branches")).otherwise(1).alias("n_children"),
        "n_leaves",
        (F.col("saved") + (F.col("n_convs") - 1) * remaining_words).alias(
            "saved_tokens"
        ),
        F.when(is_last, F.col("first_ending")).alias("first_ending"),
        F.col("step.words").cast("long").alias("n_words"),
        F.col("step.id").alias("turn_id"),
        is_top.alias("is_top"),
    )


def _swept(suffixes: DataFrame) -> DataFrame:
    flattened = suffixes.select(
        *_CONTAINER_KEYS,
        "conv_id",
        "n_convs",
        "first_ending",
        *_DESCENDANT_COLUMNS,
        "path.id",
        "path.words",
    )
    sorted_suffixes = flattened.repartition(*_CONTAINER_KEYS).sortWithinPartitions(
        *_CONTAINER_KEYS, "id"
    )
    schema = _NODE_SCHEMA.append(pa.field("is_top", pa.bool_()))

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        containers = groupby(_rows(batches), itemgetter(*_CONTAINER_KEYS))
        nodes = (
            node
            for (parent, depth, _), rows in containers
            for node in _sweep_container(parent, depth, rows)
        )
        return _to_record_batches(map(vars, nodes), schema)

    return sorted_suffixes.mapInArrow(sweep_partition, from_arrow_schema(schema))


@dataclass
class _Node:
    depth: int
    turn_id: bytes
    n_words: int
    is_top: bool
    parent_conv_id: int | None
    conv_id: int | None = None
    first_ending: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    children: list["_Node"] = field(default_factory=list)

    def end(self, suffix: dict) -> None:
        """Record the members of the suffix that ends at this node, and its descendant totals from later pages."""
        self.conv_id, self.n_convs, self.first_ending = itemgetter(
            "conv_id", "n_convs", "first_ending"
        )(suffix)
        self.n_children, self.n_leaves, self.saved_tokens = itemgetter(
            *_DESCENDANT_COLUMNS
        )(suffix)

    def close(self) -> list["_Node"]:
        """Aggregate the children's totals, then detach and return the children with their ``parent_conv_id`` set."""
        children, self.children = self.children, []
        own_ids = [] if self.conv_id is None else [self.conv_id]
        self.conv_id = min(own_ids + [child.conv_id for child in children])
        self.n_convs += sum(child.n_convs for child in children)
        self.n_children += len(children)
        self.n_leaves += (
            sum(child.n_leaves for child in children) if self.n_children else 1
        )
        self.saved_tokens += (self.n_convs - 1) * self.n_words + sum(
            child.saved_tokens for child in children
        )
        for child in children:
            child.parent_conv_id = self.conv_id
        return children


def _sweep_container(
    parent_conv_id: int | None, depth: int, suffixes: Iterable[dict]
) -> Iterator[_Node]:
    """Yield a container's nodes from its sorted suffixes. Only the nodes on the current suffix's path stay open."""
    open_nodes: list[_Node] = []

    def close_below(prefix_length: int) -> Iterator[_Node]:
        while len(open_nodes) > prefix_length:
            node = open_nodes.pop()
            yield from node.close()
            open_nodes[-1].children.append(node)

    previous_ids = []
    for suffix in suffixes:
        ids, word_counts = suffix["id"], suffix["words"]
        yield from close_below(len(commonprefix([previous_ids, ids])))
        for i in range(len(open_nodes), len(ids)):
            open_nodes.append(
                _Node(depth + i, ids[i], word_counts[i], i == 0, parent_conv_id)
            )
        open_nodes[-1].end(suffix)
        previous_ids = ids
    yield from close_below(1)
    yield from open_nodes[0].close()
    yield open_nodes[0]


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for first_ending, chunks in groupby(_rows(batches), itemgetter("first_ending")):
        digest = hashlib.sha256(next(chunks)["ids"].encode())
        for chunk in chunks:
            digest.update(b"," + chunk["ids"].encode())
        yield {"first_ending": first_ending, "ends_sha256": digest.hexdigest()}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AS_OBJECTS):
            yield from batch.slice(start, _ROWS_AS_OBJECTS).to_pylist()


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
