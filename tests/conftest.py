from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tapemill.session import build_session
from tests.odd_market import generate_edge_case_tables
from tests.support import write_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Allow one retry per task, since tasks can be retried on a cluster.
        "spark.master": "local[8,2]",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use an unusual UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session(8, settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """A realistic data folder. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[tuple]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory, odd_rows) -> str:
    return write_data(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_data(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample_data", "odd_data"])
def data(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def in_background(request, spark):
    """Yield a function that submits ``run_case`` for each selected test case and returns futures keyed by parameters.

    Jobs on small datasets leave most cores idle, so several cases run concurrently.
    """
    pool = ThreadPoolExecutor(4)

    def submit_cases(test_func, run_case):
        cases = [
            item.callspec.params
            for item in request.session.items
            if getattr(item, "function", None) is test_func
        ]
        return {
            tuple(case[name] for name in sorted(case)): pool.submit(run_case, **case)
            for case in cases
        }

    yield submit_cases
    pool.shutdown(cancel_futures=True)
