"""Format reports as JSON responses for a web service.

A response has at most a few rows per symbol, so this is the only place where results are collected to the driver.
"""

from __future__ import annotations

from datetime import timezone
from email.utils import format_datetime
from typing import NamedTuple

from tapemill.reports.desk import ReportService
from tapemill.reports.routes import match_route

# Client contract: the field-to-column mapping of a price response, and the message for a symbol without quotes.
PRICE_FIELDS = {
    "Cryptocurrency": "symbol",
    "Buy Price": "buy_price",
    "Sell Price": "sell_price",
}
NO_QUOTE_MESSAGE = "No information about {symbol} in the database..."


class Response(NamedTuple):
    """An HTTP status code and a JSON-serializable body."""

    status: int
    body: dict | list[dict]


def handle_request(service: ReportService, url_path: str) -> Response:
    """The answer to one request path, such as ``/trades/hour/3``."""
    if (route_match := match_route(url_path)) is None:
        return Response(404, {"Message": f"No report has the path {url_path}"})
    route, arguments = route_match
    rows = getattr(service, route)(**arguments).toArrow().to_pylist()
    match route:
        case "trade_count":
            return Response(200, rows[0])
        case "top_volume":
            ranked = sorted(rows, key=lambda row: row["rank"])
            return Response(200, {f"top{row.pop('rank')}": row for row in ranked})
        case "price" if rows:
            return Response(
                200, {field: rows[0][column] for field, column in PRICE_FIELDS.items()}
            )
        case "price":
            return Response(404, {"Message": NO_QUOTE_MESSAGE.format(**arguments)})
        case _:
            sorted_rows = sorted(
                rows, key=lambda row: (row.get("symbol", ""), row["hour_start"])
            )
            return Response(200, [_with_http_date(row) for row in sorted_rows])


def _with_http_date(row: dict) -> dict:
    return {
        **row,
        "hour_start": format_datetime(
            row["hour_start"].astimezone(timezone.utc), usegmt=True
        ),
    }
