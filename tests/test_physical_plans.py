"""Tests for physical plan properties that matter at scale but cannot be verified from query results."""

from __future__ import annotations

import re

import pytest

from tapemill.plans.catalog import PLANS
from tests.support import get_physical_plan


def get_operator_names(plan: str) -> list[str]:
    """Return operator names from the root down. For an executed adaptive plan, use only the final plan."""
    tree = plan.split("\n\n")[0].split("== Initial Plan ==")[0]
    return re.findall(r"([A-Z]\w+)[\w ]* \(\d+\)", tree)


def test_archive_scan_uses_column_pruning_and_predicate_pushdown(spark, sample_data):
    plan = get_physical_plan(PLANS["approx_value_quantiles"](spark, sample_data))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<symbol:string,size:int,price:double,event_ts:timestamp>"
    ]
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        "GreaterThan(size,0)" in pushed_filters
        and "LessThan(price,Infinity)" in pushed_filters
    )


@pytest.mark.parametrize(
    "name",
    ["current_price", "trades_6h", "rollup_minute", "minute_candles", "quotes_pivot"],
)
def test_partial_aggregation_precedes_single_shuffle(spark, odd_data, name):
    operators = get_operator_names(get_physical_plan(PLANS[name](spark, odd_data)))
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") + 1].endswith("Aggregate")


def test_top_n_limit_is_applied_before_shuffle(spark, odd_data):
    operators = get_operator_names(
        get_physical_plan(PLANS["largest_trades"](spark, odd_data))
    )
    assert operators[operators.index("Exchange") + 1] == "WindowGroupLimit"


@pytest.mark.parametrize(
    "name",
    ["price_move_alerts", "quote_forward_fill", "time_weighted_spread", "feed_gaps"],
)
def test_block_partitioned_job_reuses_one_scan_for_both_levels(spark, odd_data, name):
    result_df = PLANS[name](spark, odd_data)
    result_df.toArrow()
    assert get_operator_names(get_physical_plan(result_df)).count("Scan") == 1


@pytest.mark.parametrize(
    "name", ["realized_volatility", "max_drawdown", "trade_quote_match"]
)
def test_per_key_windows_process_only_block_summaries(spark, odd_data, name):
    plan = get_physical_plan(PLANS[name](spark, odd_data))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_block" in window for window in windows)


def test_filters_do_not_reparse_json_payload(spark, odd_data):
    conditions = re.findall(
        "Condition : .*", get_physical_plan(PLANS["rollup_minute"](spark, odd_data))
    )
    assert conditions and not any(
        "json" in condition.lower() for condition in conditions
    )
