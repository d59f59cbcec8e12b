"""Generate an alert whenever a price has moved by a given fraction since the previous alert.

Each alert resets the anchor price for the next, so the rule is sequential, but one day of a high-volume symbol is
too large for a single task. It can still be parallelized because a block of trades depends on earlier blocks only
through its *first* alert, which must be a new high or low within the block:

1. For each new high or low in a block, compute the block's final anchor assuming an alert fires there.
2. Scan these small transition tables in order to resolve each block's actual initial anchor.
3. Generate each block's alerts from its initial anchor.

Steps 1 and 3 reuse the same shuffle, so the trades are shuffled only once.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
    when,
)

from tapemill.columns import TRADE_ORDER
from tapemill.functions.time import DAY, period_index
from tapemill.operators.blocks import BLOCK, ROWS_PER_BLOCK, BlockPartitioner
from tapemill.operators.tasks import register_module_by_value

_GROUP_KEY = ["symbol", "day", BLOCK]
_GROUP_SCHEMA = f"symbol string, day bigint, {BLOCK} bigint"
_OUTCOME_SCHEMA = f"{_GROUP_SCHEMA}, records array<double>, exits array<double>"
_ALERT_SCHEMA = (
    "tick_id bigint, symbol string, event_ts bigint, price double, anchor_price double"
)
_TRADE_SORT_KEYS = [(name, "ascending") for name in TRADE_ORDER]

register_module_by_value(__name__)


def detect_price_moves(
    trades: DataFrame,
    threshold: float = 0.01,
    blocks: BlockPartitioner | None = None,
    max_rows: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return the priced trades whose relative change from the anchor price is at least ``threshold``.

    The anchor resets to the first price of each UTC day. Python workers hold only about ``max_rows`` trades in
    memory at a time, regardless of the size of ``blocks``.
    """
    band = _PriceBand(1 - threshold, 1 + threshold)
    # Each group incurs a Python UDF call, so limit small inputs to one block per core.
    blocks = blocks or BlockPartitioner.fit(
        trades.select(*TRADE_ORDER), trades.sparkSession.sparkContext.defaultParallelism
    )
    blocked = (
        blocks.assign(trades, TRADE_ORDER)
        # Pass timestamps as epoch microseconds, because Arrow timestamps would pick up the session time zone.
        .withColumns(
            {"day": period_index("event_ts", DAY), "event_ts": unix_micros("event_ts")}
        ).select(*_GROUP_KEY, *TRADE_ORDER, "price")
    )
    by_block = (
        _split_blocks(blocked, max_rows)
        if blocks.rows_per_block > max_rows
        else blocked
    ).groupBy(*_GROUP_KEY)
    anchors = (
        by_block.applyInArrow(lambda block: band.outcomes(block), _OUTCOME_SCHEMA)
        .repartition("symbol", "day")
        .sortWithinPartitions(*_GROUP_KEY)
        .mapInArrow(band.chain, f"{_GROUP_SCHEMA}, anchor double")
    )
    alerts = by_block.cogroup(anchors.groupBy(*_GROUP_KEY)).applyInArrow(
        lambda block, anchor_table: band.alerts(
            block, anchor_table["anchor"][0].as_py()
        ),
        _ALERT_SCHEMA,
    )
    direction = when(col("price") >= col("anchor_price") * band.up, "up").otherwise(
        "down"
    )
    return alerts.withColumns(
        {"event_ts": timestamp_micros("event_ts"), "direction": direction}
    )


def _split_blocks(blocked: DataFrame, max_rows: int) -> DataFrame:
    """Split blocks into sub-blocks of at most ``max_rows`` using a spillable sort. Row numbers fit in 31 bits."""
    row_index = (
        row_number().over(Window.partitionBy(*_GROUP_KEY).orderBy(*TRADE_ORDER)) - 1
    )
    sub_block = call_function("div", row_index, lit(max_rows))
    return blocked.withColumn(BLOCK, col(BLOCK) * (2**31 // max_rows + 1) + sub_block)


@dataclass(frozen=True)
class _PriceBand:
    """Implements the three steps for a price band defined by the anchor multipliers ``down`` and ``up``."""

    down: float
    up: float

    def outcomes(self, block: pa.Table) -> pa.Table:
        """Step 1: return a block's new highs and lows as ``records``, and the final anchor for each as ``exits``."""
        prices = block.sort_by(_TRADE_SORT_KEYS)["price"].to_numpy()
        highs = np.maximum.accumulate(prices)
        lows = np.minimum.accumulate(prices)
        is_new_extreme = (highs[1:] > highs[:-1]) | (lows[1:] < lows[:-1])
        # Once the running price range exceeds the band width, every possible anchor has triggered its first alert.
        range_within_band = highs[:-1] * self.down <= lows[:-1] * self.up * (1 + 1e-9)
        candidate_indices = [
            0,
            *(np.flatnonzero(is_new_extreme & range_within_band) + 1).tolist(),
        ]

        last_alert: dict[int, int] = {}
        for index, next_index in reversed(
            self._next_alerts(prices, candidate_indices).items()
        ):
            last_alert[index] = last_alert.get(next_index, next_index)
        final_anchors = prices[
            [last_alert.get(index, index) for index in candidate_indices]
        ]
        group_key = block.select(_GROUP_KEY).slice(0, 1)
        return group_key.append_column(
            "records", [[prices[candidate_indices]]]
        ).append_column("exits", [[final_anchors]])

    def chain(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Step 2: resolve each block's initial ``anchor``, processing one transition table at a time."""
        current_key, anchor = None, 0.0
        for batch in batches:
            keys = zip(batch["symbol"].to_pylist(), batch["day"].to_pylist())
            anchors = []
            for key, candidates, final_anchors in zip(
                keys, batch["records"], batch["exits"]
            ):
                prices = candidates.values.to_numpy()
                if key != current_key:
                    current_key, anchor = key, prices[0]
                anchors.append(anchor)
                breach_indices = np.flatnonzero(
                    (prices <= anchor * self.down) | (prices >= anchor * self.up)
                )
                if len(breach_indices):
                    anchor = final_anchors[breach_indices[0]].as_py()
            yield batch.select(_GROUP_KEY).append_column(
                "anchor", pa.array(anchors, pa.float64())
            )

    def alerts(self, block: pa.Table, anchor: float) -> pa.Table:
        """Step 3: return a block's alerts, given its initial ``anchor``."""
        trades = block.select(["tick_id", "symbol", "event_ts", "price"]).sort_by(
            _TRADE_SORT_KEYS
        )
        prices = np.append(anchor, trades["price"].to_numpy())
        next_alert = self._next_alerts(prices, [0])
        alert_trades = trades.take(
            pa.array([index - 1 for index in next_alert.values()], pa.int64())
        )
        return alert_trades.append_column(
            "anchor_price", pa.array(prices[list(next_alert)])
        )

    def _next_alerts(
        self, prices: np.ndarray, start_indices: list[int]
    ) -> dict[int, int]:
        """Map each anchor's index to the index of the alert that replaces it, in alert order.

        Tracks one anchor from each of the ascending ``start_indices``, visiting only those indices and the alerts.
        A price breaches the bands of the lowest or highest active anchors, which then merge into a single anchor.
        """
        active_anchors: list[tuple[float, int]] = []
        next_alert: dict[int, int] = {}
        index = start_indices[0]
        boundaries = [*start_indices, len(prices)]
        while index < len(prices):
            price = float(prices[index])
            while active_anchors and price >= active_anchors[0][0] * self.up:
                next_alert[active_anchors.pop(0)[1]] = index
            while active_anchors and price <= active_anchors[-1][0] * self.down:
                next_alert[active_anchors.pop()[1]] = index
            bisect.insort(active_anchors, (price, index))
            segment = prices[
                index + 1 : boundaries[bisect.bisect_right(boundaries, index)]
            ]
            index += 1 + _count_leading_in_band(
                segment,
                active_anchors[-1][0] * self.down,
                active_anchors[0][0] * self.up,
            )
        return next_alert


def _count_leading_in_band(
    prices: np.ndarray, lower_bound: float, upper_bound: float
) -> int:
    """Count the leading prices strictly between the bounds, scanning in chunks that double in size."""
    offset, chunk_size = 0, 128
    while offset < len(prices):
        chunk = prices[offset : offset + chunk_size]
        is_breach = (chunk <= lower_bound) | (chunk >= upper_bound)
        if is_breach[first_breach := int(is_breach.argmax())]:
            return offset + first_breach
        offset = offset + chunk_size
        chunk_size = 2 * chunk_size
    return len(prices)
