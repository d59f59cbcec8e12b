"""Helpers to avoid re-evaluating an expensive expression each time it is referenced."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def with_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return transform(array(value), lambda item: func(item))[0]


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap ``value`` for use in a ``select`` so that later filters on the column are not pushed below it.

    A pushed-down filter inlines its own copy of the expression, which would then be evaluated again.
    """
    return explode(array(value))
