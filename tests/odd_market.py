"""A small market dataset full of edge cases. All data, including the corrupted payloads, is synthetic.

One hot symbol accounts for a third of the rows, timestamps cluster at minute, hour and day boundaries, and every
nullable column contains nulls. Prices are multiples of 0.25 so that floating-point sums and ties are exact.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta, timezone
from random import Random

from tests.support import at

HOT_SYMBOL = "ZORVIUSD"
SYMBOLS = (
    [HOT_SYMBOL] * 7
    + ["KELMAUSD"] * 4
    + ["DUBXEUSDT"] * 3
    + ["zorviusd", "ZORVIUSD ", "Ｚ", "😀", "", "X" * 290]
)
SIDES = ["Buy"] * 6 + ["Sell"] * 6 + ["buy", " Sell", "", None]
SIZES = [1, 1, 2, 3, 5, 8, 100, 100, 250, 250, 400, 400, 0, -7, 2_000_000_000, None]
EDGE_CASE_NUMBERS = [None, None, math.nan, math.inf, -math.inf, 0.0, -4.0, 1e6]
BOUNDARY_TIMES = [
    at(days=2),
    at(days=1, hours=16),
    at(days=1, hours=22),
    at(days=2, hours=4),
    at(days=-40),
]
BOUNDARY_TIMES += [
    at(days=2, hours=3, minutes=34),
    at(days=2, hours=4, minutes=9),
    at(56, days=2, hours=4, minutes=34),
]

_VALID_TRADE_JSON = '{"symbol": "ZORVIUSD", "side": "Buy", "size": 2, "price": 3, "timestamp": "2025-03-12T01:00:00.000Z"}'
_INSERT_TEMPLATE = '{"table": "trade", "action": "insert", "data": [%s]}'
EDGE_CASE_BODIES = [
    None,
    "",
    "pong",
    '"heartbeat"',
    " 17 ",
    "null",
    "[1, 2]",
    "{}",
    '{"info": "Welcome"}',
    '{"info": {"version": 2}}',
    '{"info": null}',
    '{"table": "trade", "action": "insert"}',
    '{"table": "trade", "action": "insert", "data": null}',
    '{"table": "trade", "action": "insert", "data": "none"}',
    f'{{"table": "trade", "action": "insert", "data": {_VALID_TRADE_JSON}}}',
    f'{{"data": [{_VALID_TRADE_JSON}], "action": "ins\\u0065rt", "table": "trade"}}',
    _INSERT_TEMPLATE % "",
    _INSERT_TEMPLATE % f'null, 5, "text", [], {{}}, {_VALID_TRADE_JSON}',
    _INSERT_TEMPLATE
    % '{"say \\"hi\\" ": "a \\\\", "nested": {"price": [1]}, "tiny": 1e-3, "whole": 2.0}',
    (_INSERT_TEMPLATE % _VALID_TRADE_JSON)[:-1],
    (_INSERT_TEMPLATE % _VALID_TRADE_JSON)[:70],
    (_INSERT_TEMPLATE % _VALID_TRADE_JSON) + " tail",
    (_INSERT_TEMPLATE % _VALID_TRADE_JSON) + (_INSERT_TEMPLATE % _VALID_TRADE_JSON),
    (_INSERT_TEMPLATE % _VALID_TRADE_JSON).replace('"', "'"),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every archived table, keyed by table name."""
    generator = _MarketDataGenerator(seed)
    return {
        "socket_frames": generator.frames(400),
        "topic_messages": generator.records(600),
        "trade_ticks": generator.ticks(3_000),
        "book_deltas": generator.with_copies(generator.deltas(700)),
        "minute_writes": generator.with_copies(generator.rollup_writes(700, 60)),
        "hour_writes": generator.with_copies(generator.rollup_writes(700, 3600)),
        "quote_writes": generator.with_copies(generator.quote_writes(600)),
        "api_requests": generator.requests(400),
        "subscriptions": [
            ("zorvi", "trade", HOT_SYMBOL),
            ("zorvi", "trade", HOT_SYMBOL),
            ("zorvi", "trade", None),
            ("kelma", "trade", HOT_SYMBOL),
            ("kelma", "orderBookL2_25", "KELMAUSD"),
            ("kelma", "liquidation", None),
            ("idle", "trade", "NEVERUSD"),
        ],
        "watchlists": [
            *(
                ("default", symbol)
                for symbol in (
                    HOT_SYMBOL,
                    HOT_SYMBOL,
                    "KELMAUSD",
                    "DUBXEUSD",
                    "😀",
                    "Ｚ",
                )
            ),
            ("alone", "NEVERUSD"),
        ],
        "symbol_aliases": [
            ("zorviusd", "ZORVIUSD "),
            ("ZORVIUSD ", HOT_SYMBOL),
            ("DUBXEUSDT", "DUBXEUSDT"),
            ("", "😀"),
            ("😀", "Ｚ"),
            ("Ｚ", "😀"),
        ],
    }


class _MarketDataGenerator(Random):
    def rarely(self, rare_value, default, probability: float = 0.06):
        return rare_value if self.random() < probability else default

    def ids(self, count: int) -> list[int]:
        return self.sample(range(2**60, 2**60 + 2 * count), count)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.choices(rows, k=30) + [rows[0]] * 30

    def moment(self) -> datetime:
        boundary_ts = self.choice(BOUNDARY_TIMES) + timedelta(
            seconds=self.choice([0, 0, 0, -1e-6, 1e-6, 10, -60, 300, 600])
        )
        return self.rarely(
            boundary_ts,
            at(self.randrange(4) * 10, minutes=self.randrange(40, 330) * 10),
            0.35,
        )

    def price(self, edge_case_rate: float = 0.06) -> float | None:
        return self.rarely(
            self.choice(EDGE_CASE_NUMBERS), self.randrange(380, 420) / 4, edge_case_rate
        )

    def ticks(self, count: int) -> list[tuple]:
        rows = []
        for tick_id in self.ids(count):
            event_ts = self.moment()
            trade_id = self.rarely(
                self.choice([None, 7, 7]), self.randrange(count), 0.3
            )
            symbol = self.rarely(None, self.choice(SYMBOLS))
            side = self.choice(SIDES)
            trade = (
                trade_id,
                symbol,
                side,
                self.choice(SIZES),
                self.price(),
                self.rarely(None, event_ts),
            )
            delay = self.rarely(
                self.choice([-5, 60, 600, 100_000]), self.choice([0, 0.25, 1])
            )
            redelivered = self.choice(rows)[1:-1] if rows else trade
            rows.append(
                (
                    tick_id,
                    *self.rarely(redelivered, trade),
                    event_ts + timedelta(seconds=delay),
                )
            )
        return rows

    def deltas(self, count: int) -> list[tuple]:
        actions = (
            ["insert"] * 5
            + ["update"] * 5
            + ["delete"] * 3
            + ["Insert", "partial", None]
        )
        return [
            (
                delta_id,
                self.rarely(None, self.choice(SYMBOLS)),
                self.choice([None, 1, 1, 1, 1, *range(12)]),
                self.choice(actions),
                self.choice(SIDES),
                self.choice(SIZES),
                self.price(0.3),
                self.rarely(None, self.moment()),
            )
            for delta_id in self.ids(count)
        ]

    def rollup_writes(self, count: int, bucket_seconds: int) -> list[tuple]:
        rows = []
        for write_id in self.ids(count):
            event_ts = self.moment()
            bucket = self.rarely(
                event_ts,
                event_ts - (event_ts - at()) % timedelta(seconds=bucket_seconds),
            )
            totals = self.rarely(
                (20, 100.0), (self.choice(SIZES), self.price(0.03)), 0.3
            )
            rows.append(
                (
                    write_id,
                    self.choice(SYMBOLS),
                    bucket,
                    *totals,
                    at(self.randrange(5), days=3),
                )
            )
        return rows

    def quote_writes(self, count: int) -> list[tuple]:
        return [
            (
                write_id,
                self.choice(SYMBOLS),
                self.moment(),
                *(self.rarely(None, self.price(0.02), 0.4) for _ in range(2)),
                at(self.randrange(3), days=3),
            )
            for write_id in self.ids(count)
        ]

    def requests(self, count: int) -> list[tuple]:
        path_templates = [
            "/{symbol}/trades/{n}",
            "/trades/hour/{n}",
            "/{symbol}/price",
        ] * 6
        path_templates += [
            "/transactions/6-hours",
            "/volume/6-hours",
            "/total/12-hours",
            "/Total/12-hours",
            "/trades/trades/2",
        ]
        numbers = [
            0,
            1,
            2,
            3,
            5,
            25,
            60,
            "007",
            525_600,
            999_999_999,
            1_000_000_000,
            -1,
            1.5,
            "٣",
        ]
        rows = []
        for request_id in self.ids(count):
            path = self.choice(path_templates).format(
                symbol=self.choice([*SYMBOLS, "NEVERUSD"]), n=self.choice(numbers)
            )
            rows.append(
                (
                    request_id,
                    self.moment(),
                    self.rarely(self.choice([None, f"{path}/", f"{path}\n"]), path),
                )
            )
        return rows

    def element(self) -> dict | None:
        event_ts = self.moment().astimezone(
            timezone(timedelta(minutes=self.choice([0, 0, 330, -480])))
        )
        valid_values = {
            "symbol": self.choice(SYMBOLS),
            "id": self.randrange(2**62),
            "side": self.choice(SIDES),
            "size": self.choice(SIZES),
            "price": self.choice([100, self.randrange(380, 420) / 4]),
            "timestamp": event_ts.isoformat(timespec="microseconds").replace(
                "+00:00", "Z"
            ),
            "orderID": f"lq-{self.randrange(25)}",
            "leavesQty": self.randrange(9),
        }
        invalid_values = {
            "id": [2**70, "9"],
            "size": [1.5, 2.0, "7", 2**31, True, [1]],
            "price": ["9.5", "NaN", {}],
            "timestamp": ["nope", "2025-13-45T00:00:00.000Z", "2025", 1741564800],
            "leavesQty": ["5", 0.5],
        }
        fields = {
            name: self.rarely(
                self.choice([None, *invalid_values.get(name, [])]), valid_values[name]
            )
            for name in valid_values
        }
        return self.rarely(
            None,
            {name: value for name, value in fields.items() if self.random() > 0.03},
            0.03,
        )

    def bodies(self, count: int) -> list[str | None]:
        channels = (
            ["trade"] * 8
            + ["orderBookL2_25", "liquidation"] * 3
            + ["instrument", "Instrument", None]
        )
        actions = ["insert"] * 10 + ["update", "partial", "INSERT", None]
        messages = [
            {
                "table": self.choice(channels),
                "action": self.choice(actions),
                "data": [self.element() for _ in range(self.choice([1, 1, 2, 5]))],
            }
            for _ in range(count - 3 * len(EDGE_CASE_BODIES))
        ]
        return [
            json.dumps(message, ensure_ascii=self.random() < 0.5)
            for message in messages
        ] + 3 * EDGE_CASE_BODIES

    def frames(self, count: int) -> list[tuple]:
        tags = ["zorvi", "zorvi", "zorvi", "kelma", "Zorvi", 'a "quoted" \\ 😀']
        bodies_with_ids = zip(self.ids(count), self.bodies(count))
        return [
            (frame_id, self.choice(tags), self.moment(), body)
            for frame_id, body in bodies_with_ids
        ]

    def records(self, count: int) -> list[tuple]:
        tags = ['"zorvi"', '"zorvi"', '"kelma"', '"kelma"', '"stray"', "null"]
        messages = [
            f'{{"tag": {self.choice(tags)}, "data": {body}}}'
            for body in self.bodies(count)
        ]
        messages += [
            f"[{messages[0]}]",
            f"{messages[0]}}}",
            f" {messages[0]}\n",
            *filter(None, EDGE_CASE_BODIES),
        ]
        payloads = [
            None,
            b"",
            b'{"tag": "\xff"}',
            *(message.encode() for message in messages),
        ]
        payloads_with_ids = zip(
            self.ids(len(payloads)), self.ids(len(payloads)), payloads
        )
        return [
            (msg_id, offset % 3 % 2, offset, self.moment(), payload)
            for msg_id, offset, payload in payloads_with_ids
        ]
