"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tapemill.plans import (
    feed,
    final_streams,
    models,
    prices,
    quotes,
    reports,
    requests,
    rollups,
    store,
    streams,
    trades,
)

_MODULES = (
    reports,
    requests,
    streams,
    final_streams,
    store,
    feed,
    rollups,
    quotes,
    trades,
    prices,
    models,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_plan_summary(name: str) -> str:
    """Return the first line of a plan's docstring."""
    return inspect.getdoc(PLANS[name]).splitlines()[0]


def get_plan_sql(name: str) -> str | None:
    """Return the reference SQL for a plan with its default parameters, or None if it has none."""
    return getattr(inspect.getmodule(PLANS[name]), f"{name.upper()}_SQL", None)
