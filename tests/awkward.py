"""Synthetic tables sampled from a few edge-case values, so that ties, boundaries, nulls and near matches are common."""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests.support import at, repo_file, write_tables

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "null",
    "a",
    "A",
    "a ",
    "é",
    "e\u0301",
    "\uffee",
    "😀",
    'q"\\,\t',
]
EDGE_CASE_STRINGS += ["😀" * 64, "x" * 129, "x" * 130]
USERS = [
    None,
    -(2**62),
    -1,
    0,
    1,
    1,
    1,
    1,
    2,
    3,
    4,
    5,
    6,
    7,
    8,
    9,
    2**53 + 1,
    2**53 + 2,
]
APPS = ["main-app"] * 8 + [None, "main-app ", "Main-App"]
BUILDS = [
    None,
    "",
    "old",
    "3.1.0+1-stable-a",
    "3.1.0+2-stable-b",
    "4.0.0-rc1+3-stable-c",
    "7.0.0+4-stable-d",
    "1😀2x3",
]
PLATFORMS = ["linux", "linux", "Linux", "win32", None, "null", "", "p" * 33]
RELEASES = ["6.1.0", "6.1-x", "6.10", "6", "a:b", None, "null"]
MODULE_TYPES = ["CONNECTION"] * 6 + ["SURFACE", None]
MODULE_VERSIONS = [
    "",
    "",
    "",
    None,
    "1.9.0",
    "1.10.0",
    "01.10.0",
    "1.10.0\n",
    "2.0.0-rc",
    "1.0.1234567890",
]
SERIALS = [None, "", "000", "0 ", "s1", "S1", *(f"t{number}" for number in range(200))]
DAYS = [
    "1969-12-31",
    "2023-11-04",
    "2023-12-04",
    "2023-12-31",
    "2024-01-05",
    "2024-01-08",
    "2024-01-22",
    "2024-01-23",
]
DAYS += [
    "2024-01-28",
    "2024-01-29",
    "2024-01-31",
    "2024-02-03",
    "2024-02-05",
    "2024-09-29",
]
OFFSETS = [
    timedelta(minutes=minutes, microseconds=micros)
    for minutes in (0, 0, 90, 150)
    for micros in (-1, 0, 0, 1)
]
TITLES = [
    "Bump a from 1.0.0 to 1.0.1",
    "bump A from 0.1.0 to 0.2.0",
    "Bump b from 1.0.0 to 1.1.0-01",
    "",
    "😀",
]
TITLES += [
    "Bump @PLUGIN/base from 1.0.0 to 1.0.1",
    "Bump a from 1.0.0 to 2.0.0 to 2.0.1\nmore",
    "bump b from 1 to 2",
]
REPOS = [f"plugin-module-{name}" for name in EDGE_CASE_STRINGS] + [
    f"plugin-surface-{n}" for n in range(50)
]
REPOS += ["lib-a", "lib-b", ""]
TEMPLATES = [
    ("checks.yaml", "workflow", "a: 1\n", None),
    ("more.yaml", "workflow", "b", ["c"]),
    ("bug.yml", "issue", "é \n" * 40, [None, "old"]),
    ("idea.yml", "issue", "idea", None),
    ("other.yml", "retired", "x", []),
]
CONFIGS = [
    "",
    "#",
    "enableScripts: true\nnpmMinimalAgeGate: 0",
    "npmPreapprovedPackages: [é, é]\r\n",
]
CONFIGS += ["a: 1\na: 2", "- a"]
CONFIGS += [
    "\ufeffenableScripts:\nnpmPreapprovedPackages:",
    "{npmPreapprovedPackages: ['@plugin/*']}",
    b"a: \xff",
]
PINS = [
    "yarn@4.9.1",
    "yarn@4.0.0+x",
    "yarn@4.10.0-rc",
    "yarn@3.01.0",
    f"yarn@4.0.{2**53}",
    "yarn@1.2.3",
    "npm@4.0.0",
]


def write_edge_case_tables(folder: Path, seed: int) -> str:
    rng = random.Random(seed)
    pick = rng.choice

    def make_time():
        return at(pick(DAYS)) + pick(OFFSETS)

    def or_null(value):
        return value if rng.random() < 0.9 else None

    def make_array(factory):
        return or_null([or_null(factory()) for _ in range(rng.randrange(5))])

    def add_duplicates(rows):
        return rng.sample(
            rows + rows[::5] + rows[:1] * 50, len(rows) + len(rows[::5]) + 50
        )

    def make_system():
        return (
            pick(APPS),
            pick(BUILDS),
            pick(PLATFORMS),
            pick(RELEASES),
            pick(["x64", "x64", None, "a" * 17]),
        )

    def make_module():
        return pick(MODULE_TYPES), pick(EDGE_CASE_STRINGS), pick(MODULE_VERSIONS)

    def make_surface():
        return pick(SERIALS), pick(EDGE_CASE_STRINGS)

    def make_pull_request(pr_id, updated_at):
        author = or_null((pick(["bot[bot]"] * 9 + ["Bot[bot]", None]), or_null("bot")))
        repo_fields = (
            pick(["x/", ""]) + pick(REPOS[:8] + REPOS[-4:]),
            pick(["acme"] * 9 + ["Acme"]),
        )
        status = (
            or_null(pr_id % 9 == 0),
            pr_id % 11 > 0,
            author,
            pick(["open", "open", "closed", "Open"]),
        )
        timestamps = (
            make_time(),
            updated_at,
            pick([None, make_time()]),
            pick([None, make_time()]),
        )
        return (
            pr_id,
            rng.randrange(9),
            pick(TITLES),
            "url",
            *repo_fields,
            *status,
            *timestamps,
        )

    def make_repo_files(repo):
        def make_deps():
            return {
                pick(["left", "Left", "", f"@acme/{pick(REPOS)}"]): pick(["1", "2"])
                for _ in range(3)
            }

        package = {
            "dependencies": make_deps(),
            "devDependencies": make_deps(),
            "packageManager": pick(PINS),
        }
        contents = {
            path: pick([body, body, body + "\n", "old", "", b"\xff"])
            for path, _, body, _ in TEMPLATES
        }
        contents |= {
            "manifest.json": "",
            "package.json": json.dumps(package),
            ".yarnrc.yml": pick(CONFIGS),
        }
        contents |= {
            pick(
                [".manual-templates", "package-lock.json", "web/package-lock.json"]
            ): ""
        }
        for path, content in contents.items():
            if or_null(path):
                *metadata, encoded = repo_file(repo, path, content)
                yield *metadata, pick(
                    [encoded] * 20 + [encoded.replace("\n", "\r\n"), encoded[1:], None]
                )

    pr_updates = sorted({(rng.randrange(300), make_time()) for _ in range(600)})
    history_times = [
        at("2024-01-01") + timedelta(day) + pick(OFFSETS)
        for day in [*range(28)] * 2
        if day % 9
    ]
    return write_tables(
        folder,
        installs=[
            (n, *make_system(), or_null(make_time()), or_null(make_time()))
            for n in [-1, 0, 1, 2, 2**53 + 1, *range(7, 300)]
        ],
        known_modules=[(n, *make_module()) for n in range(-5, 90)],
        module_usage=add_duplicates(
            [
                (pick(USERS), or_null(rng.randrange(-5, 95)), or_null(make_time()))
                for _ in range(900)
            ]
        ),
        surface_usage=add_duplicates(
            [
                (n, pick(USERS), *make_surface(), or_null(make_time()))
                for n in range(-3, 70)
            ]
        ),
        checkins=add_duplicates(
            [
                (
                    n,
                    pick(USERS),
                    or_null(make_time()),
                    make_time(),
                    *make_system(),
                    make_array(make_module),
                    make_array(make_surface),
                )
                for n in range(600)
            ]
        ),
        build_aliases=[
            ("old", "3.1.0-stable"),
            ("", "blank"),
            ("7.0.0+4-stable-d", "v" * 65),
        ],
        module_history=[
            (
                n,
                pick(["1day", "7day", "2day"]),
                pick(EDGE_CASE_STRINGS[1:7]),
                pick([0, 9, 10, 21, 2**31 - 1]),
                pick(history_times),
            )
            for n in range(700)
        ],
        pull_requests=add_duplicates(
            [make_pull_request(*update) for update in pr_updates]
        ),
        repos=add_duplicates(
            [
                (
                    repo,
                    or_null(rng.random() < 0.1),
                    or_null("main"),
                    or_null(make_time()),
                )
                for repo in REPOS[2:]
            ]
        ),
        repo_files=add_duplicates(
            [file for repo in REPOS[:-1] for file in make_repo_files(repo)]
        ),
        file_templates=TEMPLATES,
    )
