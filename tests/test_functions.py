import base64
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.functions import blobs, versions
from fleetlens.functions.builds import release_group
from fleetlens.functions.package_json import read_dependencies
from fleetlens.functions.unicode import folded
from fleetlens.policy import CompliancePolicy
from tests.support import git_sha


def evaluate(spark, column_fn, values, value_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {value_type}")
    return dict(
        zip(
            values,
            (result for (result,) in df.select(column_fn(F.col("value"))).collect()),
            strict=True,
        )
    )


def test_semantic_versions(spark):
    expected = {
        "1.2.3": [1, 2, 3],
        " 1.2.3\t\u00a0": [1, 2, 3],
        "1.2.3-rc.1+build.007": [1, 2, 3],
        "1.2.3-0a.0.-": [1, 2, 3],
        f"1.2.{2**53 - 1}": [1, 2, 2**53 - 1],
        "1.2.3-" + "a" * 250: [1, 2, 3],
    }
    invalid = [
        "1.2",
        "1.2.3.4",
        "01.2.3",
        "1.2.3-01",
        "1.2.3-",
        "1.2.3+",
        "1.2.3-a..b",
        "1.2.3 in /web",
        "١.٢.٣",
        "",
    ]
    invalid += [
        None,
        f"1.2.{2**53}",
        f"1.2.{10**30}",
        "1.2.3-" + "a" * 251,
        "1.2.3-" + "a." * 50_000 + "a",
    ]
    expected.update(dict.fromkeys(invalid))
    assert evaluate(spark, versions.semver_numbers, list(expected)) == expected


def test_replaces_only_first_pinned_version_at_any_position(spark):
    old = '"packageManager"\n:\t"yarn@4.1.0+sha.1"'
    new = '"packageManager": "yarn@4.13.0"'
    expected = {old: new, f"😀$1\\ {old}, {old}": f"😀$1\\ {new}, {old}"}
    assert (
        evaluate(
            spark,
            lambda text: versions.replace_pinned_version(text, "4.13.0"),
            list(expected),
        )
        == expected
    )


def test_target_pin_below_minimum_is_rejected():
    with pytest.raises(ValueError, match="below the minimum"):
        CompliancePolicy(minimum_pin="4.10.0", target_pin="4.9.0")


@pytest.mark.parametrize(
    ("platform", "expected"),
    [
        (
            "linux",
            {
                "6.1.21-v8+": "6.1",
                "rolling": "rolling",
                "6": "6",
                "a:x": "a:x",
                None: None,
            },
        ),
        ("Linux", {"6.1.21-v8+": "6.1.21-v8+"}),
    ],
)
def test_only_linux_releases_are_grouped(spark, platform, expected):
    assert (
        evaluate(
            spark,
            lambda release: release_group(F.lit(platform), release),
            list(expected),
        )
        == expected
    )


def test_only_padded_standard_base64_decodes(spark):
    expected = {
        "": b"",
        " \n": b"",
        "QQ==": b"A",
        "QU\r\nI=\n": b"AB",
        "Q U J D": b"ABC",
        "+/+/": b"\xfb\xff\xbf",
    }
    expected.update(
        dict.fromkeys([None, "QQ", "QQ=", "Q===", "====", "QQ==QQ==", "-_-_", "QUJé"])
    )
    assert evaluate(spark, blobs.decoded_bytes, list(expected)) == expected


def test_large_blob_is_decoded_and_hashed_without_truncation(spark):
    data = random.Random(0).randbytes(3_000_000)
    content = base64.encodebytes(data).decode()
    assert evaluate(
        spark, lambda text: blobs.blob_sha(blobs.decoded_bytes(text)), [content]
    )[content] == git_sha(data)


def test_invalid_utf8_is_replaced_per_unicode_standard(spark):
    # Generate random byte strings from the boundary values of UTF-8 byte ranges.
    boundary_bytes = bytes.fromhex(
        "00 41 80 8f 90 9f a0 bf c0 c2 df e0 ed ef f0 f4 f5 ff"
    )
    rng = random.Random(0)
    samples = list(
        {bytes(rng.choices(boundary_bytes, k=rng.randint(1, 6))) for _ in range(3000)}
    )
    expected = {data: data.decode(errors="replace") for data in samples}
    assert evaluate(spark, blobs.as_text, samples, "binary") == expected


def test_normalizes_case_whitespace_and_unicode_form(spark):
    variants = ["Café Deck", " CAFE\u0301 \t\n deck ", "café  deck"]
    assert set(evaluate(spark, folded, variants).values()) == {"café deck"}


@pytest.mark.parametrize(
    "text",
    [
        '{"dependencies": {"a": "1"}} trailing',
        '{"dependencies": {"a": "1",}}',
        "{'dependencies': {'a': '1'}}",
        '\ufeff{"dependencies": {"a": "1"}}',
        '{"dependencies": {"a": "1"}, "size": NaN}',
        '[{"dependencies": {"a": "1"}}]',
        '{"dependencies": "{\\"a\\": \\"1\\"}"}',
        '{"nested": {"dependencies": {"a": "1"}}}',
        pytest.param("[" * 100_000, id="deep"),
        "",
    ],
)
def test_dependencies_are_read_only_from_strict_json_objects(text):
    assert read_dependencies(text) == []


def test_duplicate_json_keys_use_last_value():
    text = """{
        "dependencies": {"x": "0"},
        "dependencies": {"a": "1", "a": "2", "b": 3},
        "devDependencies": {"\\ud800": ""}
    }"""
    expected = [
        ("dependencies", "a", "2"),
        ("dependencies", "b", None),
        ("devDependencies", "\ufffd", ""),
    ]
    assert read_dependencies(text) == expected


@pytest.mark.parametrize(
    ("core", "tail", "found"),
    [('"]"', "}", True), ("1,", "}", False), ("1", "", False)],
)
def test_json_validation_is_independent_of_nesting_depth(core, tail, found):
    nested_json = '[{"k": ' * 20_000 + core + "}]" * 20_000
    text = (
        '{"dependencies": {"a": "1", "b": '
        + nested_json
        + '}, "other": '
        + nested_json
        + tail
    )
    assert (
        read_dependencies(text)
        == [("dependencies", "a", "1"), ("dependencies", "b", None)] * found
    )
