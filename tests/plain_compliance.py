"""The configuration sync for one repository at a time in plain Python, to check the distributed version against."""

import base64
import json
import re
from collections import defaultdict
from dataclasses import dataclass, field

import yaml

from tests.support import read_records

YARN_PIN_PATTERN = re.compile(
    r'"packageManager"\s*:\s*"yarn@([0-9]+\.[0-9]+\.[0-9]+)[^"]*"'
)


class Failure(Exception):
    """Carries the step and the reason."""


def decode(content: str | None) -> bytes | None:
    try:
        return base64.b64decode("".join(content.split()), validate=True)
    except (AttributeError, ValueError):
        return None


def decode_file(file: dict, reason: str) -> str:
    data = decode(file["content"])
    if data is None:
        raise Failure(4, reason)
    return data.decode(errors="replace")


def bump_yarn_pin(file: dict) -> tuple[str, str] | None:
    """The old version and the new text, if the pin is outdated."""
    text = decode_file(file, "undecodable_package")
    if not (match := YARN_PIN_PATTERN.search(text)):
        return None
    numbers = [int(part) for part in match[1].split(".")]
    if ".".join(map(str, numbers)) != match[1] or max(numbers) >= 2**53:
        raise Failure(4, "invalid_pin")
    return (
        (match[1], YARN_PIN_PATTERN.sub('"packageManager": "yarn@4.13.0"', text, 1))
        if [4] < numbers < [4, 10, 0]
        else None
    )


def build_config_patch(file: dict) -> dict:
    text = decode_file(file, "undecodable_config")
    try:
        settings = yaml.load(text, yaml.CSafeLoader)
    except yaml.YAMLError:
        raise Failure(4, "unparsable_yaml") from None
    if settings is None:
        settings = {}
    elif not isinstance(settings, dict) or len(settings) != len(
        yaml.compose(text, yaml.CSafeLoader).value
    ):
        raise Failure(4, "unparsable_yaml")
    defaults = {"enableScripts": False, "npmMinimalAgeGate": "3d"}
    patch = {key: value for key, value in defaults.items() if settings.get(key) is None}
    allowed = settings.get("npmPreapprovedPackages", [])
    if (
        "npmMinimalAgeGate" in patch
        and isinstance(allowed, list)
        and "@plugin/*" not in allowed
    ):
        patch["npmPreapprovedPackages"] = [*allowed, "@plugin/*"]
    return patch


@dataclass
class Repo:
    name: str
    archived: bool | None
    branch: str | None
    files: dict[str, dict]
    actions: list[tuple] = field(default_factory=list)
    failure: tuple | None = None

    @property
    def skipped(self) -> str | None:
        if self.archived:
            return "archived"
        if not self.name.startswith(("plugin-module-", "plugin-surface-")):
            return "other_prefix"
        return None if "manifest.json" in self.files else "no_manifest"

    def workflows(self, templates):
        for template in templates:
            if template["kind"] == "workflow" and template["path"] not in self.files:
                yield template["path"], "create", template["body"]

    def issue_templates(self, templates):
        for template in templates:
            if template["kind"] != "issue" or ".manual-templates" in self.files:
                continue
            accepted = [
                text.encode()
                for text in [template["body"], *(template["also_accepted"] or [])]
                if text
            ]
            if template["path"] not in self.files:
                yield template["path"], "create", template["body"]
            elif (data := decode(self.files[template["path"]]["content"])) is None:
                raise Failure(2, "undecodable_template")
            elif data not in accepted:
                yield template["path"], "update", template["body"]

    def lockfile(self, templates):
        if "package-lock.json" in self.files:
            yield "package-lock.json", "delete", None

    def tooling(self, templates):
        if "package.json" in self.files and (
            raised := bump_yarn_pin(self.files["package.json"])
        ):
            yield "package.json", "update", raised[1]
        if ".yarnrc.yml" in self.files and (
            patch := build_config_patch(self.files[".yarnrc.yml"])
        ):
            yield ".yarnrc.yml", "patch", json.dumps(
                patch, separators=(",", ":"), ensure_ascii=False
            )

    def plan(self, templates) -> None:
        try:
            for step, rule in enumerate(
                [self.workflows, self.issue_templates, self.lockfile, self.tooling],
                start=1,
            ):
                self.actions += [
                    (
                        self.name,
                        step,
                        path,
                        action,
                        payload,
                        self.files.get(path, {}).get("sha"),
                    )
                    for path, action, payload in rule(templates)
                ]
        except Failure as failure:
            self.failure = failure.args


def plan_repos(data_dir: str) -> list[Repo]:
    files = defaultdict(dict)
    templates = read_records(data_dir, "file_templates")
    for file in read_records(data_dir, "repo_files"):
        files[file["repo"]][file["path"]] = file
    listing = {row["repo"]: row for row in read_records(data_dir, "repos")}
    repos = [
        Repo(name, row["archived"], row["default_branch"], files[name])
        for name, row in listing.items()
    ]
    for repo in repos:
        if not repo.skipped:
            repo.plan(templates)
    return repos
