"""Test data and DataFrame helpers. All texts are synthetic."""

import random

from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\v\f\r\n",
    "a",
    "Two words",
    "  padded   WORDS here \n",
    "no\u00a0break\u2003em space\x85next\x1cfile \u3000 wide",
    "ÉCOLE İstanbul STRASSE straße 日本語 🙂👍🏽 e\u0301",
    "nul\x00inside \ufeff mark \ufffd ▁ marked▁▁space",
    "#$%&|<>* 12 34.5",
    "same line\nsame line\nsame line\r\nsame line",
    "it's  <|endoftext|> <s> </s> <unk> <0x41>   end" + " " * 40,
]


def prose(seed, words=60, per_line=12):
    rng = random.Random(seed)
    alphabet = "abcdefghijklmnopqrstuvwxyzéß"
    vocabulary = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(vocabulary[start : start + per_line])
        for start in range(0, words, per_line)
    )


LONG_TEXT = prose("long", words=200_000, per_line=500)


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded_rows = [(*row, *("en", "host")[len(row) - 2 :]) for row in rows]
    return spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(partitions)


def edge_case_rows():
    """Return rows covering the edge-case texts, a very long text, a duplicate row, a duplicate ID and two null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, LONG_TEXT, prose(1)]))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], prose(2)),
        (None, prose(3)),
        (None, prose(1)),
    ]


def by_id(document):
    return document[0] is None, document[0] or 0


def with_conflicting_columns(df, *output_columns):
    """Add columns whose names conflict with internal columns or the given output columns, plus one that needs quoting."""
    internal_columns = "_work _WORK_ document row key hash line lines position count content tokens others a.b".split()
    return df.withColumns(
        dict.fromkeys([*internal_columns, *output_columns], F.lit("extra"))
    )


def assert_ignores_conflicting_columns(transform, df):
    baseline_df = transform(df)
    added_columns = [name for name in baseline_df.columns if name not in df.columns]
    actual_df = transform(with_conflicting_columns(df, *added_columns))
    assert len(set(actual_df.columns)) == len(actual_df.columns)
    results = [row.asDict() for row in actual_df.collect()]
    assert sorted(
        repr([row.pop(name) for name in baseline_df.columns]) for row in results
    ) == sorted(repr(list(row)) for row in baseline_df.collect())
    assert all(value == "extra" for row in results for value in row.values())
