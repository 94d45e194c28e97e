"""Spark analytics for an application, its plug-ins and their source repositories.

A *user* is one installation of the application, a *module* is a plug-in and a *surface* is a control device.
"""

from fleetlens.policy import CompliancePolicy, EcosystemNames, TriagePolicy, UsagePolicy
from fleetlens.session import build_session
from fleetlens.sources.tables import read_table

__all__ = [
    "CompliancePolicy",
    "EcosystemNames",
    "TriagePolicy",
    "UsagePolicy",
    "build_session",
    "read_table",
]
