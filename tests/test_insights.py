from datetime import date

import pytest

from fleetlens.plans.insights.installs import active_install_flows
from fleetlens.plans.insights.modules import module_change_log
from fleetlens.plans.usage import public
from tests.support import at, bag, checkin, write_tables


def test_install_flows_distinguish_new_from_returning_users_and_reconcile(
    spark, tmp_path
):
    days = {
        1: ["2024-01-01", "2024-01-03"],
        2: ["1970-01-01", "2024-01-01"],
        3: ["2024-01-01", "2024-01-04"],
    }
    checkins = [
        checkin(10 * user + i, user, day)
        for user in days
        for i, day in enumerate(days[user])
    ]
    data_dir = write_tables(
        tmp_path,
        checkins=checkins,
        installs=[{"id": 3, "created_at": at("2023-06-01")}],
    )
    flows = active_install_flows(
        spark, data_dir, first=date(2023, 12, 31), last=date(2024, 1, 5)
    )
    assert [row[2:] for row in sorted(flows.filter("type = '1day'").collect())] == [
        (0, 0, 0, 0, 0),
        (3, 0, 1, 2, 0),
        (3, 3, 0, 0, 0),
        (1, 1, 0, 0, 2),
        (2, 1, 0, 1, 0),
        (1, 1, 0, 0, 1),
    ]


@pytest.fixture
def rare_systems(tmp_path):
    systems = [("1.0.0", "linux", "6.1.2", None)] * 5 + [
        ("1.0.0", "linux", f"5.{minor}", None) for minor in range(5)
    ]
    systems += [("2.0.0", f"os{i}", "1", "x64") for i in range(6)] + [
        ("3.0.0", "mac", "1", "arm")
    ] * 4
    installs = [
        (i, "main-app", *system, None, at("2024-01-30"))
        for i, system in enumerate(systems)
    ]
    return write_tables(tmp_path / "in", installs=installs)


def test_public_release_generalizes_or_suppresses_small_groups(spark, rare_systems):
    assert bag(public.usage_public_release(spark, rare_systems)) == bag(
        [
            (0, "1.0.0", "linux", "null", "6.1", 5),
            (1, "1.0.0", "linux", "null", None, 5),
            (3, "2.0.0", *[None] * 3, 6),
        ]
    )


def test_public_release_aborts_if_any_group_is_below_minimum_size(
    spark, rare_systems, tmp_path, monkeypatch
):
    monkeypatch.setattr(public, "coarsen", lambda counts, *_: counts)
    with pytest.raises(RuntimeError, match="fewer than 5"):
        public.usage_public_release(spark, rare_systems, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_change_log_diffs_against_previous_non_null_module_list(spark, tmp_path):
    lamp_v1 = ("CONNECTION", "lamp", "1")
    lamp_v2 = ("CONNECTION", "lamp", "2")
    fan = ("CONNECTION", "fan", None)
    module_lists = [
        [lamp_v1],
        None,
        [lamp_v1, lamp_v1, ("SURFACE", "pad", "1")],
        [lamp_v2, fan, lamp_v1],
        [],
    ]
    checkins = [
        checkin(i, 1, "2024-01-01", modules=modules)
        for i, modules in enumerate(module_lists)
    ]
    changes = module_change_log(
        spark, write_tables(tmp_path, checkins=checkins[::-1] * 2)
    )
    assert bag(changes.drop("user_id", "seen_at")) == bag(
        [
            (3, "lamp", "version", ["1"], ["1", "2"]),
            (3, "fan", "added", None, []),
            (4, "lamp", "removed", ["1", "2"], None),
            (4, "fan", "removed", [], None),
        ]
    )
