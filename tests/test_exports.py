"""Tests for the export loaders, using synthetic exports that include deliberately malformed records."""

import json

import pytest

from fleetlens.plans.compliance.sync import load_repo_file_export, load_repo_listing
from fleetlens.plans.triage.merges import load_pull_request_export
from fleetlens.sources.tables import Table
from tests.support import at, bag


def test_malformed_lines_are_quarantined_and_valid_records_are_preserved(
    spark, tmp_path
):
    title = ' "Quoted"\t😀\u2028\n'
    item = {
        "id": 2**62,
        "title": title,
        "repository_url": "lamp",
        "user": {"login": "ann", "id": 5},
        "labels": [],
    }
    valid = [
        {**item, "updated_at": "2024-01-02T03:04:05.000006Z"},
        {**item, "updated_at": "2024-01-02T03:04:05Z"},
    ]
    malformed = [
        json.dumps(valid[0])[:-1],
        json.dumps({**valid[0], "number": "x"}),
        '{"id": 1}',
        "[]",
        "null",
        "text",
    ]
    export_path = tmp_path / "items.jsonl"
    export_path.write_text("\n".join([*map(json.dumps, valid), "", *malformed]))

    for _ in range(2):
        items = load_pull_request_export(spark, str(export_path), str(tmp_path / "out"))
    actual = items.select(
        "id", "repo", "title", "user_login", "author_app", "updated_at"
    )
    assert bag(actual) == bag(
        [(2**62, "lamp", title, "ann", None, at("2024-01-02 03:04:05.000006"))]
    )
    assert bag(Table(spark, str(tmp_path / "out/damaged_lines")).read()) == bag(
        (line,) for line in malformed
    )


def test_files_are_deduplicated_and_decoded(spark, tmp_path):
    contents = {"wrapped": "w6\nlB\n", "cut": "w6l", "binary": "Qf8=", "absent": None}
    lines = [
        json.dumps({"repo": "lamp", "path": path, "sha": "1", "content": text})
        for path, text in contents.items()
    ]
    (tmp_path / "files.jsonl").write_text("\n".join([*lines, lines[0], lines[0][:-1]]))
    loaded = load_repo_file_export(spark, str(tmp_path / "files.jsonl")).select(
        "path", "data", "text"
    )
    decoded = [("wrapped", "éA".encode(), "éA"), ("binary", b"A\xff", "A\ufffd")]
    assert bag(loaded) == bag([*decoded, ("cut", None, None), ("absent", None, None)])


def write_pages(directory, *pages):
    for i, page in enumerate(pages):
        (directory / f"page-{i}.json").write_text(
            page if isinstance(page, str) else json.dumps(page, indent=2)
        )
    return str(directory)


def test_listing_pages_are_unioned_and_deduplicated(spark, tmp_path):
    active = {"name": "plugin-module-lamp", "stars": 3}
    archived = {"name": "plugin-module-old", "archived": True}
    wrong_case = {"name": "Plugin-module-x"}
    listing = load_repo_listing(
        spark,
        write_pages(tmp_path, [active, active, archived], [], [active, wrong_case]),
    )
    expected = [
        (active["name"], None, True),
        (archived["name"], True, False),
        (wrong_case["name"], None, False),
    ]
    assert bag(listing.select("repo", "archived", "in_scope")) == bag(expected)


@pytest.mark.parametrize(
    "page",
    [
        '[{"name": "a"}, {"na',
        '[{"name": "a"}',
        "",
        " \n",
        '{"message": "wait"}',
        "[null]",
    ],
)
def test_malformed_page_fails_the_load(spark, tmp_path, page):
    with pytest.raises(
        Exception, match="empty page|unreadable listing page|MALFORMED_RECORD"
    ):
        load_repo_listing(
            spark, write_pages(tmp_path, [{"name": "fine"}], page)
        ).collect()
