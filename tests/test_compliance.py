import json
from collections import defaultdict
from contextlib import suppress
from itertools import groupby

import pytest
import yaml

from fleetlens.operators import repo_files
from fleetlens.plans.compliance import blobs, sync
from fleetlens.policy import CompliancePolicy
from fleetlens.sources.tables import KeyedTable, Table
from fleetlens.streaming.repositories import stream_compliance_status
from tests import plain_compliance as plain
from tests.support import (
    Stop,
    bag,
    frame,
    git_sha,
    read_records,
    repo_file,
    sql_rows,
    inject_commit_failures,
    write_tables,
)

LAMP_REPO = "plugin-module-lamp"
TEMPLATES = [
    ("checks.yaml", "workflow", "name: checks\n", None),
    ("bug.yml", "issue", "né\n", [None, "né"]),
]
OLD_PIN = '{"packageManager": "yarn@4.9.1"}'
COMMIT_MESSAGES = {
    1: "chore: add checks workflow",
    2: "chore: update issue templates",
    3: "chore: remove package-lock.json",
    4: "chore: update yarn config",
}


@pytest.fixture(scope="module")
def repos(dirty_dir):
    return plain.plan_repos(dirty_dir)


@pytest.fixture(scope="module")
def actions(repos):
    return [action for repo in repos for action in repo.actions]


def collect_findings(repos, path, rule):
    """Yield ``(file, finding)`` for each managed repository whose file at ``path`` is flagged by ``rule``."""
    for repo in repos:
        with suppress(plain.Failure):
            if (
                not repo.skipped
                and path in repo.files
                and (finding := rule(repo.files[path]))
            ):
                yield repo.files[path], finding


def write_lamp_tables(data_dir, files: dict):
    rows = [
        repo_file(LAMP_REPO, path, text)
        for path, text in {"manifest.json": "", **files}.items()
    ]
    return write_tables(
        data_dir, repos=[{"repo": LAMP_REPO}], repo_files=rows, file_templates=TEMPLATES
    )


def test_plan_and_errors(spark, dirty_dir, repos, actions, tmp_path):
    assert bag(sync.compliance_plan(spark, dirty_dir, str(tmp_path))) == bag(actions)
    errors = [(repo.name, *repo.failure) for repo in repos if repo.failure]
    assert len({reason for _, _, reason in errors}) == 5
    assert bag(Table(spark, f"{tmp_path}/errors").read()) == bag(errors)
    assert bag(sync.compliance_errors(spark, dirty_dir)) == bag(errors)


def test_scorecard(spark, dirty_dir, repos):
    workflows = {
        row["path"]
        for row in read_records(dirty_dir, "file_templates")
        if row["kind"] == "workflow"
    }
    expected = [
        (
            repo.name,
            repo.skipped
            or (
                "failed" if repo.failure else "drifted" if repo.actions else "compliant"
            ),
            len(repo.actions),
            ".manual-templates" in repo.files,
            bool(workflows - repo.files.keys()),
            "package-lock.json" in repo.files,
        )
        for repo in repos
    ]
    assert bag(sync.compliance_scorecard(spark, dirty_dir)) == bag(expected)


def test_change_sets(spark, dirty_dir, repos, tmp_path):
    change_sets = [
        (
            repo.name,
            step,
            repo.branch,
            COMMIT_MESSAGES[step],
            sorted(action[2:] for action in group),
        )
        for repo in repos
        for step, group in groupby(repo.actions, key=lambda action: action[1])
    ]
    summaries = [
        (*metadata, len(files), *list(zip(*files, strict=True))[:2])
        for *metadata, files in change_sets
    ]
    assert bag(sync.compliance_change_sets(spark, dirty_dir, str(tmp_path))) == bag(
        summaries
    )
    assert bag(Table(spark, str(tmp_path)).read()) == bag(change_sets)


def test_drift_exposure(spark, dirty_dir, actions):
    users_by_repo = defaultdict(set)
    pending = defaultdict(list)
    for user, module in sql_rows(dirty_dir, "module_users"):
        users_by_repo[f"plugin-module-{module}"].add(user)
    for repo, *change, _payload, _sha in actions:
        pending[tuple(change)].append(users_by_repo[repo])
    expected = [
        (*change, len(sets), sum(map(bool, sets)), len(set.union(*sets)))
        for change, sets in pending.items()
    ]
    assert bag(sync.drift_exposure(spark, dirty_dir)) == bag(expected)


def test_applies_plan_idempotently(spark, dirty_dir, actions, tmp_path):
    expected = {
        (file["repo"], file["path"]): (file["sha"], None)
        for file in read_records(dirty_dir, "repo_files")
    }
    for repo, _step, path, action, payload, _sha in actions:
        expected[repo, path] = (
            git_sha(payload.encode()) if action in ("create", "update") else None,
            action,
        )
    expected_rows = [
        (*key, *state) for key, state in expected.items() if state[1] != "delete"
    ]
    for _ in range(2):
        assert bag(sync.compliance_apply(spark, dirty_dir, str(tmp_path))) == bag(
            expected_rows
        )
    changed_df = (
        KeyedTable(spark, str(tmp_path), ["repo", "path"])
        .read()
        .filter("last_action IS NOT NULL")
    )
    assert all(
        git_sha(plain.decode(file.content)) == file.sha for file in changed_df.collect()
    )


def test_blob_store_restores_corrupt_copies(spark, dirty_dir, tmp_path):
    files_by_sha = defaultdict(dict)
    for file in read_records(dirty_dir, "repo_files"):
        files_by_sha[file["sha"]][file["repo"], file["path"]] = plain.decode(
            file["content"]
        )
    summary, contents = [], []
    for sha, files in files_by_sha.items():
        intact = [
            data for data in files.values() if data is not None and git_sha(data) == sha
        ]
        status = (
            "lost"
            if not intact
            else "intact" if len(intact) == len(files) else "restored"
        )
        size, text = (
            (len(intact[0]), intact[0].decode(errors="replace"))
            if intact
            else (None, None)
        )
        summary.append((sha, status, len(files), len(intact), size, text))
        contents += [(*file, sha, intact[0] if intact else None) for file in files]
    assert {row[1] for row in summary} == {"intact", "restored", "lost"}
    for _ in range(2):
        assert bag(blobs.repo_blob_store_load(spark, dirty_dir, str(tmp_path))) == bag(
            summary
        )
    store = blobs.BlobStore(spark, str(tmp_path))
    assert bag(store.files().select("repo", "path", "sha", "data")) == bag(contents)
    assert bag(store.lost.read()) == bag(
        file for *file, data in contents if data is None
    )


def test_policy_and_templates_can_be_overridden(spark, tmp_path):
    data_dir = write_lamp_tables(
        tmp_path,
        {"checks.yaml": "own", "web/package.json": '{"packageManager":"yarn@3.1.0"}'},
    )
    templates_dir = write_tables(
        tmp_path / "others", file_templates=[("idea.yml", "issue", "idea", [])]
    )
    policy = CompliancePolicy(
        package_path="web/package.json", minimum_pin="3.2.0", target_pin="3.8.0"
    )
    plan_df = sync.compliance_plan(
        spark, data_dir, policy=policy, templates_dir=templates_dir
    ).select("path", "payload")
    assert bag(plan_df) == bag(
        [("idea.yml", "idea"), ("web/package.json", '{"packageManager": "yarn@3.8.0"}')]
    )


def test_skips_entire_step_if_any_file_changed_after_planning(
    spark, tmp_path, monkeypatch
):
    original_files = {
        "package-lock.json": "",
        "package.json": OLD_PIN,
        ".yarnrc.yml": "",
    }
    plan_df = sync.compliance_plan(spark, write_lamp_tables(tmp_path, original_files))
    current_files = {
        **original_files,
        ".yarnrc.yml": "# edited\n",
        "checks.yaml": "added meanwhile",
    }
    files_table = KeyedTable(spark, str(tmp_path / "files"), ["repo", "path"])
    current_df = frame(
        spark,
        "repo_files",
        [repo_file(LAMP_REPO, path, text) for path, text in current_files.items()],
    )
    files_table.replace(current_df.selectExpr("*", "string(NULL) AS last_action"))

    inject_commit_failures(monkeypatch, files_table.path)
    with pytest.raises(Stop):
        sync.apply_actions(files_table, plan_df)
    assert bag(files_table.read().drop("last_action")) == bag(current_df)
    sync.apply_actions(files_table, plan_df)
    expected = {
        "checks.yaml": None,
        "bug.yml": "create",
        "package.json": None,
        ".yarnrc.yml": None,
    }
    assert dict(files_table.read().select("path", "last_action").collect()) == expected
