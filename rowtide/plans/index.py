"""Plan registry used by the CLI to look up plans by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowtide.plans import (
    batch,
    capture,
    changelog,
    dashboards,
    drills,
    history,
    monitoring,
    replica,
    streams,
    topics,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return the public functions of the plan modules, keyed by name, in pipeline order."""
    pipeline_modules = capture, topics, changelog, batch, streams, replica, history
    return {
        name: member
        for module in (*pipeline_modules, monitoring, drills, dashboards)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
