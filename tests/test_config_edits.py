import json

import pytest
import yaml
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.operators import config_edits
from fleetlens.operators.config_edits import with_patched_text

DEFAULTS = {"run": False, "age": "3d", "ok": ["a", "@x"]}
EDITS = [
    ("", {"run": False, "age": "3d"}, "run: false\nage: 3d\n"),
    ("# note", {"run": False}, "# note\nrun: false\n"),
    (
        "\ufeffa: 'é😀' # why\r\n",
        {"ok": ["@x/*"]},
        "\ufeffa: 'é😀' # why\r\nok:\r\n  - \"@x/*\"\r\n",
    ),
    (
        "run:\nage: ~ # later\nz: 1",
        {"run": False, "age": "3d"},
        "run: false\nage: 3d # later\nz: 1",
    ),
    ("  a: 1\n...\n", {"run": False}, "  a: 1\n  run: false\n...\n"),
    ('{"a": 1, ok: []}', {"age": "3d", "ok": ["@x"]}, '{"a": 1, ok: ["@x"], age: 3d}'),
    (
        "ok: ['a', a,] # both\n",
        {"ok": ["a", "a", "@x"]},
        "ok: ['a', a, \"@x\",] # both\n",
    ),
    (
        "ok:\n- a # ours\n\n# next\nz: 1\n",
        {"ok": ["a", "@x"]},
        'ok:\n- a # ours\n- "@x"\n\n# next\nz: 1\n',
    ),
    (
        'ok: [1, "\\x7f"] # odd\n',
        {"ok": ["1", "\x7f", "@x"]},
        'ok: [1, "\\x7f", "@x"] # odd\n',
    ),
    ("ok:\n    - a", {"ok": ["a", "@x"]}, 'ok:\n    - a\n    - "@x"\n'),
    ("note: |\n  age: 1d\n", {"age": "10"}, 'note: |\n  age: 1d\nage: "10"\n'),
    (
        "# mine\nnote: |\n  text",
        {"run": False},
        "# mine\nnote: |-\n  text\nrun: false\n",
    ),
    (
        "note: >2+ # mine\n  text\n ",
        {"run": False},
        "note: >2+ # mine\n  text\nrun: false\n ",
    ),
    ("# mine\n---\n...\n", {"run": False}, "# mine\n---\nrun: false\n...\n"),
    ("%YAML 1.1\n--- # mine", {"run": False}, "%YAML 1.1\n--- # mine\nrun: false\n"),
    (
        "\ufeff😀:\t😀\t# mine\nrun:\t~\t\n",
        {"run": False},
        "\ufeff😀:\t😀\t# mine\nrun:\tfalse\t\n",
    ),
    ("? run # mine: yes\nz: 1\n", {"run": False}, "? run\n: false # mine: yes\nz: 1\n"),
    (
        "{run, z: } # mine",
        {"run": False, "age": "3d"},
        "{run: false, z: , age: 3d} # mine",
    ),
    (
        "z: &all [a] # mine\nok: *all # too",
        {"ok": ["a", "@x"]},
        'z: &all [a] # mine\nok: ["a", "@x"] # too',
    ),
    (
        "z: &one a\nok:\n- *one # mine\n",
        {"ok": ["a", "@x"]},
        'z: &one a\nok:\n- *one # mine\n- "@x"\n',
    ),
    (
        "z: &one a\nok: [*one] # mine\n",
        {"ok": ["a", "@x"]},
        'z: &one a\nok: [*one, "@x"] # mine\n',
    ),
    (
        "ok: &all\n  - a # mine\nz: *all\n",
        {"ok": ["a", "@x"]},
        'ok: &all\n  - a # mine\n  - "@x"\nz: [a]\n',
    ),
    ("run: &none ~ # mine\nz: *none\n", {"run": False}, "run: false # mine\nz: null\n"),
]
# Multi-key patches whose edits share an offset or are nested.
ADJACENT_EDITS = [
    ("{}", DEFAULTS, '{run: false, age: 3d, ok: ["a", "@x"]}'),
    ("{run}", DEFAULTS, '{run: false, age: 3d, ok: ["a", "@x"]}'),
    ("ok:\n- a", DEFAULTS, 'ok:\n- a\n- "@x"\nrun: false\nage: 3d\n'),
    ("ok: [a]\nage:", DEFAULTS, 'ok: [a, "@x"]\nage: 3d\nrun: false\n'),
    ("ok:\n- |\n  a", DEFAULTS, 'ok:\n- |-\n  a\n- "@x"\nrun: false\nage: 3d\n'),
    ("ok: [a]\nage: |\n  old", DEFAULTS, 'ok: [a, "@x"]\nage: 3d\nrun: false\n'),
    (
        "ok: [a]\nrun: &none\nage: *none\nz: *none\n",
        DEFAULTS,
        'ok: [a, "@x"]\nrun: false\nage: 3d\nz: null\n',
    ),
    (
        "age: &one a\nok: &all [*one]\nz: *all\n",
        DEFAULTS,
        'age: 3d\nok: &all [a, "@x"]\nz: [a]\nrun: false\n',
    ),
]


def apply_patches(spark, cases):
    """Apply all (text, patch) pairs in a single DataFrame and return the patched texts in input order."""
    rows = [
        (idx, text, None if patch is None else json.dumps(patch))
        for idx, (text, patch) in enumerate(cases)
    ]
    files = spark.createDataFrame(rows, "at INT, text STRING, patch STRING")
    return [
        row.new_text
        for row in sorted(
            with_patched_text(files, F.col("text"), F.col("patch")).collect()
        )
    ]


@pytest.mark.parametrize("edits", [EDITS, ADJACENT_EDITS], ids=["apart", "meeting"])
def test_patch_preserves_surrounding_text(spark, edits):
    assert apply_patches(spark, [edit[:2] for edit in edits]) == [
        expected for _, _, expected in edits
    ]


def test_empty_patch_and_empty_input_are_noops(spark):
    assert apply_patches(spark, [("a: 1 # mine", {})]) == ["a: 1 # mine"]
    assert apply_patches(spark, []) == []


def test_deep_nesting_is_valid_and_nested_aliases_are_not_expanded(spark):
    texts = [
        f"deep: {value} # down\n"
        for value in ("[" * 3000 + "]" * 3000, "\n" + "- " * 3000 + "x")
    ]
    texts.append(
        "l0: &l0 [*l0]\n"
        + "".join(f"l{n + 1}: &l{n + 1} [*l{n}, *l{n}, *l{n}]\n" for n in range(60))
    )
    assert apply_patches(spark, [(text, {"run": False}) for text in texts]) == [
        text + "run: false\n" for text in texts
    ]


def test_patch_leaves_other_keys_unchanged(spark):
    texts = [
        "base: &both [a]\nok: *both\n",
        "ok: &both\n- {k: [1, '1', ~]}\n- a, b\nother: [*both]\n",
        "note: |\n  x",
    ]
    patch = {"ok": ["a", "@x"]}
    results = apply_patches(spark, [(text, patch) for text in texts])
    assert list(map(yaml.safe_load, results)) == [
        {**yaml.safe_load(text), **patch} for text in texts
    ]


def test_patched_values_round_trip(spark):
    values = ["No", "null", "007", "0x1F", "é", "", "a: b", '"\\', "\x85\u2028\n\ufffe"]
    values += [None, 3, 1.5, [], {"k": [None]}]
    patches = [{"one": value, "many": [value, value]} for value in values]
    assert (
        list(
            map(
                yaml.safe_load, apply_patches(spark, [("", patch) for patch in patches])
            )
        )
        == patches
    )


def test_duplicate_files_are_patched_once_and_columns_are_preserved(spark, monkeypatch):
    counts, original_fn = [], config_edits._settings
    monkeypatch.setattr(
        config_edits,
        "_settings",
        lambda df: counts.append(df.count()) or original_fn(df),
    )
    files = spark.range(3000).selectExpr(
        "id AS key", "concat('n: ', id % 3, '\n') AS body", "'mine' AS text"
    )
    result = with_patched_text(files, F.col("body"), F.lit('{"run": false}'))
    assert result.columns == ["key", "body", "text", "new_text"] and counts == [3]
    assert (
        result.filter(
            "new_text = concat(body, 'run: false\n') AND text = 'mine'"
        ).count()
        == 3000
    )


words = st.text("ab é😀#:'\"\n-[", max_size=6)
values = st.recursive(
    st.none() | st.booleans() | words,
    lambda inner: st.lists(inner) | st.dictionaries(words, inner),
)


def test_patched_file_parses_as_original_merged_with_patch(spark):
    documents = {}
    patch = {"run": False, "age": "3d", "ok": ["a", "@x/*"]}

    @settings(database=None, deadline=None, derandomize=True, max_examples=500)
    @given(
        document=st.dictionaries(
            st.sampled_from(["run", "age", "ok", "other"]), values
        ),
        flow=st.sampled_from([True, False, None]),
        quoting=st.sampled_from([None, '"', "|"]),
        newline=st.sampled_from(["\n", "\r\n"]),
    )
    def generate_examples(document, flow, quoting, newline):
        text = yaml.safe_dump(
            document, default_flow_style=flow, default_style=quoting, line_break=newline
        )
        unterminated_text = text.removesuffix(newline)
        documents.update(
            {text: document, unterminated_text: yaml.safe_load(unterminated_text)}
        )

    generate_examples()
    results = apply_patches(spark, [(text, patch) for text in documents])
    for (text, document), result in zip(documents.items(), results, strict=True):
        assert yaml.safe_load(result or "") == {**document, **patch}, text
