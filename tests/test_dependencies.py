import json
from collections import Counter, defaultdict
from contextlib import suppress

import pytest

from fleetlens.operators.dependencies import blast_radius
from fleetlens.plans.compliance import dependencies
from fleetlens.policy import NAMES
from fleetlens.sources.scratch import materialize
from tests import plain_graphs
from tests.plain_compliance import decode
from tests.support import bag, read_records, sql_rows


@pytest.fixture(scope="module")
def declared(dirty_dir):
    entries = set()
    for file in read_records(dirty_dir, "repo_files"):
        if file["path"] == "package.json" and (data := decode(file["content"])):
            with suppress(ValueError):
                manifest = json.loads(data.decode(errors="replace"))
                for section in ("dependencies", "devDependencies"):
                    entries |= {
                        (file["repo"], section, *entry)
                        for entry in manifest.get(section, {}).items()
                    }
    return entries


@pytest.fixture(scope="module")
def needs(declared):
    return {
        (f"@acme/{repo}", package)
        for repo, section, package, _ in declared
        if section == "dependencies"
    }


def test_inventory(spark, dirty_dir, declared):
    by_package = Counter(
        package for _, package in {(repo, package) for repo, _, package, _ in declared}
    )
    by_spec = Counter(
        entry[1:]
        for entry in {(repo, package, spec) for repo, _, package, spec in declared}
    )
    expected = [
        (*entry, by_package[entry[2]], by_spec[entry[2:]]) for entry in declared
    ]
    assert bag(dependencies.dependency_inventory(spark, dirty_dir)) == bag(expected)


def reference_blast_radius(edges, module_users):
    users = defaultdict(set)
    hops_by_package = defaultdict(dict)
    for user, module in module_users:
        users[f"@acme/plugin-module-{module}"].add(user)
    for (dependent, package), distance in plain_graphs.distances(edges).items():
        hops_by_package[package][dependent] = distance
    return [
        (
            package,
            [*hops.values()].count(1),
            len(hops),
            max(hops.values()),
            len({u for repo in hops for u in users[repo]}),
        )
        for package, hops in hops_by_package.items()
    ]


def test_blast_radius(spark, dirty_dir, needs):
    expected = reference_blast_radius(needs, sql_rows(dirty_dir, "module_users"))
    assert bag(dependencies.dependency_blast_radius(spark, dirty_dir)) == bag(expected)


def test_blast_radius_avoids_row_explosion_at_hub_nodes(spark, monkeypatch):
    leaves = [f"@acme/plugin-module-{i}" for i in range(300)]
    edges = {("hub", f"tool-{i}") for i in range(300)} | {
        ("hub", "ring"),
        ("ring", "hub"),
        ("ring", "base"),
    }
    edges |= {
        (leaf, target)
        for i, leaf in enumerate(leaves)
        for target in ("hub", "base", f"tool-{i}")
    }
    module_users = [(i // 3, str(i)) for i in range(200)]
    df_class, row_counts = type(spark.range(0)), []
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: row_counts.append(df.count()) or original_write(df)),
    )
    tables = map(
        spark.createDataFrame,
        [edges, module_users],
        [["source", "target"], ["user_id", "module"]],
    )
    assert bag(blast_radius(*map(materialize, tables), NAMES)) == bag(
        reference_blast_radius(edges, module_users)
    )
    assert max(row_counts) < 2 * len(edges)


def test_rollout_waves(spark, dirty_dir, needs):
    repo_by_package = {
        f"@acme/{row['repo']}": row["repo"] for row in read_records(dirty_dir, "repos")
    }
    internal_edges = {edge for edge in needs if set(edge) <= repo_by_package.keys()}
    waves = plain_graphs.longest_chains(internal_edges)
    out_degrees = Counter(source for source, _ in internal_edges)
    expected = [
        (repo, out_degrees[package], waves.get(package, 0))
        for package, repo in repo_by_package.items()
    ]
    assert bag(dependencies.dependency_rollout_waves(spark, dirty_dir)) == bag(expected)


def test_rank(spark, dirty_dir, needs):
    ranked = dependencies.dependency_rank(spark, dirty_dir).collect()
    assert {row.package: row.score for row in ranked} == pytest.approx(
        plain_graphs.page_rank(needs), rel=1e-8
    )
    assert {row.package: row.dependents for row in ranked if row.dependents} == Counter(
        target for _, target in needs
    )
