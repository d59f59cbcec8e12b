"""Compare each plan with its reference SQL on realistic data, edge cases and empty tables."""

from __future__ import annotations

import re

import pytest

from tapemill.plans.catalog import PLANS, get_plan_sql
from tests.support import assert_matches_sql, get_physical_plan

DATA_FIXTURES = ("sample_data", "odd_data", "empty_data")
WITH_SQL = [name for name in PLANS if get_plan_sql(name)]
WITHOUT_SQL = [name for name in PLANS if not get_plan_sql(name)]

# These plans need a wider tolerance because the engines break rounding ties differently.
ROUNDED_TO_CENTS = {
    "top_n_volume",
    "request_top_volume",
    "request_served_answers",
    "served_reports",
}

UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"


@pytest.fixture(scope="module")
def outcomes(request, spark, in_background):
    data_dirs = {folder: request.getfixturevalue(folder) for folder in DATA_FIXTURES}

    def run_plan(name: str, folder: str = "empty_data"):
        result_df = PLANS[name](spark, data_dirs[folder])
        return result_df.toArrow(), result_df

    return in_background(test_plan_equals_its_sql, run_plan) | in_background(
        test_plan_gives_no_rows_for_empty_tables, run_plan
    )


@pytest.mark.parametrize("folder", DATA_FIXTURES)
@pytest.mark.parametrize("name", WITH_SQL)
def test_plan_equals_its_sql(request, outcomes, name, folder):
    arrow_table, result_df = outcomes[folder, name].result()
    tolerance = 0.0101 if name in ROUNDED_TO_CENTS else 1e-12
    assert_matches_sql(
        arrow_table, request.getfixturevalue(folder), get_plan_sql(name), tolerance
    )
    assert not re.search(UNSCALABLE_OPERATORS, get_physical_plan(result_df))


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_plan_gives_no_rows_for_empty_tables(outcomes, name):
    arrow_table, _ = outcomes[(name,)].result()
    assert arrow_table.num_rows == 0
