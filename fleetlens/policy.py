"""Deployment-specific configuration. Jobs never read the system clock or hard-code names.

The defaults describe the example organisation ``acme``, whose exports were taken at the end of 2024-01-30.
"""

from dataclasses import dataclass
from datetime import date, datetime

EXPORT_TIME = datetime(2024, 1, 30, 23, 59, 59)
FIRST_CHECKIN_DAY = date(2023, 12, 4)
LAST_CHECKIN_DAY = date(2024, 2, 4)

MODULE_REPO_PREFIX = "plugin-module-"
PLUGIN_REPO_PREFIXES = (MODULE_REPO_PREFIX, "plugin-surface-")


@dataclass(frozen=True)
class UsagePolicy:
    """Rules for counting product usage. Periods look back from midnight at the start of ``as_of``."""

    as_of: date = EXPORT_TIME.date()
    app_name: str = "main-app"
    module_type: str = "CONNECTION"
    # Release lines whose build strings include the release channel.
    stable_prefixes: tuple[str, ...] = ("3.", "4.", "5.", "6.")


@dataclass(frozen=True)
class TriagePolicy:
    """Rules for which dependency updates can be auto-merged without manual review."""

    owner: str = "acme"
    bot_app: str = "bot"
    bot_login: str = "bot[bot]"
    repo_prefixes: tuple[str, ...] = PLUGIN_REPO_PREFIXES
    excluded_packages: tuple[str, ...] = ("@plugin/base",)


@dataclass(frozen=True)
class CompliancePolicy:
    """Configuration shared by managed repositories. Template contents come from the ``file_templates`` table."""

    repo_prefixes: tuple[str, ...] = PLUGIN_REPO_PREFIXES
    manifest_path: str = "manifest.json"
    opt_out_path: str = ".manual-templates"
    lockfile_path: str = "package-lock.json"
    package_path: str = "package.json"
    config_path: str = ".yarnrc.yml"
    # Pinned versions below the minimum are upgraded to the target if they share the minimum's major version.
    minimum_pin: str = "4.10.0"
    target_pin: str = "4.13.0"
    age_gate: str = "3d"
    preapproved_package: str = "@plugin/*"

    def __post_init__(self) -> None:
        if parse_version(self.target_pin) < parse_version(self.minimum_pin):
            raise ValueError(
                f"target pin {self.target_pin} is below the minimum {self.minimum_pin}"
            )


@dataclass(frozen=True)
class EcosystemNames:
    """Naming conventions that map between modules, repositories and packages."""

    module_repo_prefix: str = MODULE_REPO_PREFIX
    package_scope: str = "@acme/"


def parse_version(version: str) -> tuple[int, ...]:
    """Parse a ``major.minor.patch`` string into a tuple of three integers."""
    parts = version.split(".")
    if len(parts) != 3 or not all(part.isdecimal() for part in parts):
        raise ValueError(f"{version!r} is not of the form major.minor.patch")
    return tuple(int(part) for part in parts)


USAGE = UsagePolicy()
AT_LAST_CHECKIN = UsagePolicy(as_of=LAST_CHECKIN_DAY)
TRIAGE = TriagePolicy()
COMPLIANCE = CompliancePolicy()
NAMES = EcosystemNames()
