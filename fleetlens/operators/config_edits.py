"""Set top-level keys in a DataFrame of YAML files, preserving comments, key order and quoting.

Most files are duplicates, so edits are computed once per *variant*: a distinct pair of text and patch. Each patch is
exploded into one row per key, with that key's location in the file, and each row produces a few splices. A variant's
splices are collected and applied in a single pass, and the result is joined back to its files.
"""

from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.yaml_keys import BYTE_ORDER_MARK, outline, top_level_keys
from fleetlens.operators.rows import skew_join
from fleetlens.sources.scratch import materialize

# Alphanumeric strings that neither YAML 1.1 nor 1.2 parses as a boolean, null or number.
_PLAIN_SCALAR = r"(?i)\A(?!(?:true|false|yes|no|on|off|null|\d+(?:e\d+)?|0[box]\w+)\z)[\p{L}\p{N}]+\z"
# Characters that JSON leaves unescaped but YAML rejects or treats as line breaks.
_UNPRINTABLE = r"[\x7f-\x9f\u2028\u2029\ufffe\uffff]"
# A block scalar up to the end of its header. Captures the text before the chomping indicator, and the indentation.
_BLOCK_HEADER = r"(?s)\A(.*?(?<!\S)[|>])[-+]?([1-9]?)[-+]?"


class _SplicePriority(IntEnum):
    """Sort order for splices that start at the same offset."""

    VALUE, COPY, LINE_END, ITEMS, KEY = range(5)


def with_patched_text(files: DataFrame, text: Column, patch: Column) -> DataFrame:
    """Add ``new_text`` to every row of ``files`` by upserting the keys of the JSON ``patch`` into the YAML ``text``.

    New keys are appended, and a list that only gains items keeps the formatting of its existing ones. Other keys keep
    their values, even if they alias a patched value. The result is null if the text or patch is null, or if either the
    old or new text is not a single mapping with unique keys.
    """
    variant_hash = F.sha2(F.concat(F.sha2(patch, 256), text), 256)
    keyed = materialize(files.withColumn("_variant", variant_hash))
    variants = keyed.filter("_variant IS NOT NULL").select(
        "_variant", text.alias("whole"), patch.alias("patch")
    )
    splices = _settings(variants.distinct()).select(
        "_variant", "mark", "text", _build_splices().alias("splices")
    )
    sorted_splices = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("splices")))
    ).alias("splices")
    patched = (
        splices.groupBy("_variant", "mark", "text")
        .agg(sorted_splices)
        .select("_variant", _apply_splices().alias("new_text"))
    )
    valid = (
        patched.withColumn("keys", top_level_keys(F.col("new_text")))
        .filter("keys IS NOT NULL")
        .drop("keys")
    )
    return skew_join(
        keyed.drop("new_text"), materialize(valid), ["_variant"], "left"
    ).drop("_variant")


def _settings(variants: DataFrame) -> DataFrame:
    """Explode each patch into ``key`` and ``value`` rows, with metadata about the ``old`` value and the file.

    New keys and appended list items (``grows``) go into the ``target`` collection, whose last line ends at ``line_end``.
    """
    raw_text = F.col("whole")
    old = F.col("old")
    target = F.col("target")
    parsed = (
        variants.withColumn(
            "mark", _text_if(raw_text.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK)
        )
        .withColumn("text", F.substr(raw_text, F.length("mark") + 1))
        .withColumns(
            {
                "outline": outline(F.col("text")),
                "patch": F.from_json("patch", "map<string, variant>"),
            }
        )
        .filter("outline IS NOT NULL AND patch IS NOT NULL")
    )
    settings = parsed.select(
        "_variant",
        "mark",
        "text",
        "outline.*",
        F.coalesce(F.regexp_substr("text", F.lit(r"\r\n?|\n")), F.lit("\n")).alias(
            "newline"
        ),
        F.get(
            F.array_except(F.map_keys("patch"), F.map_keys("outline.values")), 0
        ).alias("first_new_key"),
        F.posexplode_outer("patch").alias("place", "key", "value"),
    )
    prefix_items = F.slice(
        F.col("items").cast("array<string>"), 1, F.array_size(old["items"])
    )
    last_char_offset = F.greatest(target["end"] - 1, F.lit(0))
    rest_of_line = F.regexp_extract(
        F.substr("text", last_char_offset + 1), r"\A\V*\R?", 0
    )
    return (
        settings.withColumn("old", F.try_element_at("values", "key"))
        .withColumn("items", F.col("value").try_cast("array<variant>"))
        .withColumn(
            "grows",
            (old["layout"]["is_list"] & (old["items"] == prefix_items)).eqNullSafe(
                True
            ),
        )
        .withColumn(
            "target",
            F.when(old.isNull(), F.col("root")).when(F.col("grows"), old["layout"]),
        )
        .withColumn("line_end", last_char_offset + F.length(rest_of_line))
        .withColumn("inline", _format_inline_yaml(F.col("value")))
        .withColumn("entries", _build_new_entries())
    )


def _build_new_entries() -> Column:
    """Build the entries to append to ``target``: inline entries for flow style, or unindented lines for block style."""
    key = F.col("key")
    items = F.col("items")
    is_block = ~F.col("target.is_flow")
    new_items = F.slice(
        items, F.zeroifnull(F.array_size("old.items")) + 1, F.array_size(items)
    )
    item_prefix = _text_if(is_block, F.when(F.col("grows"), "- ").otherwise("  - "))
    formatted_items = F.transform(
        new_items, lambda item: F.concat(item_prefix, _format_inline_yaml(item))
    )
    return (
        F.when(F.col("grows"), formatted_items)
        .when(
            is_block & (F.array_size(items) > 0),
            F.array_prepend(formatted_items, F.concat(key, F.lit(":"))),
        )
        .otherwise(F.array(F.concat(key, F.lit(": "), "inline")))
    )


def _build_splices() -> Column:
    """Build the splices for one setting. Aliases of the old value are inlined so that their keys keep that value."""
    old_value = F.array_join(F.transform("old.tokens", _format_token), "")
    alias_splices = F.transform(
        "old.aliases",
        lambda alias: _make_splice(
            alias["start"], alias["end"], _SplicePriority.COPY, old_value
        ),
    )
    value_splices = F.when(F.isnull("target"), F.array(_replace_value())).otherwise(
        F.array_compact(F.array(*_append_entries()))
    )
    return F.when(
        F.isnotnull("key"),
        F.concat(value_splices, F.coalesce(alias_splices, F.array())),
    )


def _replace_value() -> Column:
    """Build a splice that replaces the old value, adding a colon if the key has none."""
    start = F.col("old.layout.start")
    end = F.col("old.layout.end")
    key_end = F.col("old.key_end")
    has_leading_space = _slice_text(start - 1, start).isin(" ", "\t") & F.isnull(
        "old.layout.last_end"
    )
    value = F.concat(
        _text_if(~has_leading_space, " "),
        "inline",
        _text_if(_is_line_end(end), F.col("newline")),
    )
    next_line = _text_if(
        ~F.col("root.is_flow"), F.concat("newline", F.repeat(F.lit(" "), "root.indent"))
    )
    bare_key_splice = _make_splice(
        key_end,
        key_end,
        _SplicePriority.VALUE,
        F.concat(next_line, F.lit(": "), "inline"),
    )
    has_colon = F.regexp_replace(_slice_text(key_end, start), "#.*", "").contains(":")
    return F.when(
        has_colon, _make_splice(start, end, _SplicePriority.VALUE, value)
    ).otherwise(bare_key_splice)


def _append_entries() -> list[Column]:
    """Build splices that append entries to ``target`` in its existing style, before comments below its last line."""
    line_end = F.col("line_end")
    is_flow = F.col("target.is_flow")
    block_start = F.col("last_block")
    rank = F.when(F.col("grows"), int(_SplicePriority.ITEMS)).otherwise(
        F.col("place") + int(_SplicePriority.KEY)
    )
    flow_offset = F.coalesce("target.last_end", F.col("target.end") - 1)
    has_previous_entry = F.isnotnull("target.last_end") | (
        ~F.col("grows") & (F.col("key") != F.col("first_new_key"))
    )
    flow_text = F.concat(
        _text_if(has_previous_entry & (F.size("entries") > 0), ", "),
        F.array_join("entries", ", "),
    )
    indent = F.repeat(F.lit(" "), "target.indent")
    lines = F.array_join(
        F.transform("entries", lambda entry: F.concat(indent, entry, "newline")), ""
    )
    needs_newline = ~is_flow & (line_end > 0) & ~_is_line_end(line_end)
    # Use strip chomping on a block scalar at the end of the file, or the added newline would become part of its value.
    header = F.regexp_extract(F.substr("text", block_start + 1), _BLOCK_HEADER, 0)
    chomping_splice = _make_splice(
        block_start,
        block_start + F.length(header),
        _SplicePriority.COPY,
        F.regexp_replace(header, _BLOCK_HEADER, "$1-$2"),
    )
    return [
        F.when(
            is_flow, _make_splice(flow_offset, flow_offset, rank, flow_text)
        ).otherwise(_make_splice(line_end, line_end, rank, lines)),
        F.when(
            needs_newline,
            _make_splice(
                line_end, line_end, _SplicePriority.LINE_END, F.col("newline")
            ),
        ),
        F.when(needs_newline & block_start.isNotNull(), chomping_splice),
    ]


def _make_splice(
    start: Column, end: Column, rank: Column | _SplicePriority, replacement: Column
) -> Column:
    """Build a splice struct that sorts by start offset, with insertions first."""
    rank = rank if isinstance(rank, Column) else F.lit(int(rank))
    fields = F.struct(start, end > start, rank, end, replacement)
    return fields.cast(
        "struct<start: int, deletes: boolean, rank: int, end: int, replacement: string>"
    )


def _apply_splices() -> Column:
    """Apply the sorted splices to the text, skipping any that start inside an already replaced range."""

    def make_state(output: Column, offset: Column) -> Column:
        return F.struct(output, offset).cast("struct<done: string, at: int>")

    def apply_splice(acc: Column, splice: Column) -> Column:
        output = F.concat(
            acc["done"], _slice_text(acc["at"], splice["start"]), splice["replacement"]
        )
        return F.when(splice["start"] < acc["at"], acc).otherwise(
            make_state(output, splice["end"])
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["done"], F.substr("text", acc["at"] + 1))

    return F.aggregate(
        "splices", make_state(F.col("mark"), F.lit(0)), apply_splice, append_remainder
    )


def _format_inline_yaml(value: Column) -> Column:
    """Format a JSON value as single-line YAML, leaving a string unquoted if it is a safe plain scalar."""

    def as_json(element: Column) -> Column:
        return F.coalesce(F.to_json(element), F.lit("null"))

    text = value.cast("string")
    items = value.try_cast("array<variant>")
    flow_sequence = F.concat(
        F.lit("["), F.array_join(F.transform(items, as_json), ", "), F.lit("]")
    )
    is_plain = as_json(value).startswith('"') & text.rlike(_PLAIN_SCALAR)
    return F.when(is_plain, text).otherwise(
        _escape_unprintable(F.coalesce(flow_sequence, as_json(value)))
    )


def _format_token(token: Column) -> Column:
    text = token["text"]
    is_plain = token["is_plain"] & text.rlike(r"(?U)\A[\w.+-]+\z")
    return F.concat_ws(
        "",
        token["mark"],
        F.when(is_plain, text).otherwise(
            _escape_unprintable(F.to_json(text.cast("variant")))
        ),
    )


def _escape_unprintable(json_text: Column) -> Column:
    def escape(text: Column, character: Column) -> Column:
        return F.replace(
            text, character, F.format_string(r"\u%04x", F.ascii(character))
        )

    return F.aggregate(
        F.array_distinct(F.regexp_extract_all(json_text, F.lit(_UNPRINTABLE), 0)),
        json_text,
        escape,
    )


def _slice_text(start: Column, end: Column) -> Column:
    return F.substr("text", start + 1, end - start)


def _is_line_end(offset: Column) -> Column:
    return _slice_text(offset - 1, offset).rlike(r"\v")


def _text_if(condition: Column, text: Column | str) -> Column:
    return F.when(condition, text).otherwise("")
