"""URL routes for the six reports, matched against a single path or an entire request log."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    split,
    struct,
    when,
)

# Path template for each report, and the regex patterns for the path parameters.
ROUTES = {
    "trade_count": "/{symbol}/trades/{n}",
    "top_volume": "/trades/hour/{n}",
    "price": "/{symbol}/price",
    "trades_6h": "/transactions/6-hours",
    "volume_6h": "/volume/6-hours",
    "total_12h": "/total/12-hours",
}
PARAMETER_PATTERNS = {"symbol": "[^/]+", "n": "[0-9]{1,9}"}


def match_route(url_path: str) -> tuple[str, dict[str, str | int]] | None:
    """The route and the arguments of one path such as ``/trades/hour/3``, or ``None`` if no report has it."""
    groups = {
        name: f"(?P<{name}>{pattern})" for name, pattern in PARAMETER_PATTERNS.items()
    }
    for route, template in ROUTES.items():
        if match := re.fullmatch(template.format(**groups), url_path):
            return route, {
                name: int(text) if name == "n" else text
                for name, text in match.groupdict().items()
            }
    return None


def filter_requests_by_route(requests: DataFrame, route: str) -> DataFrame:
    """Return the requests that match ``route``, with its path parameters as columns."""
    parameters = [
        value.alias(name) for name, value in _extract_parameters(route).items()
    ]
    return requests.filter(matches_route(route)).select(
        "request_id", "requested_at", *parameters
    )


def resolve_routes(requests: DataFrame) -> DataFrame:
    """Parse each request into ``route``, ``symbol`` and ``n``. Paths with no exact match get the route ``unknown``."""

    def build_route_struct(route: str, parameters: dict[str, Column]) -> Column:
        values = [
            parameters.get(name, lit(None)).alias(name) for name in PARAMETER_PATTERNS
        ]
        return struct(lit(route).alias("route"), *values)

    matches = [
        when(
            matches_route(route), build_route_struct(route, _extract_parameters(route))
        )
        for route in ROUTES
    ]
    return requests.select(
        "request_id",
        inline(array(coalesce(*matches, build_route_struct("unknown", {})))),
    )


def matches_route(route: str) -> Column:
    """Return a predicate that is true when the entire ``url_path`` matches ``route``."""
    return col("url_path").rlike(rf"\A{ROUTES[route].format(**PARAMETER_PATTERNS)}\z")


def _extract_parameters(route: str) -> dict[str, Column]:
    """Return expressions that extract the route's parameters from the segments of a matching path."""
    segments = split("url_path", "/")
    positions = {
        segment.strip("{}"): index
        for index, segment in enumerate(ROUTES[route].split("/"))
    }
    values = {
        name: get(segments, positions[name])
        for name in PARAMETER_PATTERNS
        if name in positions
    }
    return {
        name: value.try_cast("int") if name == "n" else value
        for name, value in values.items()
    }
