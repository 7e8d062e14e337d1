from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import SparkSession

from tests.odd_data import generate_edge_case_tables
from tests.runs import (
    JobOutcome,
    recorded_plans,
    run_in_batches,
    run_in_two_parts,
    run_on_odd_rows,
    run_on_sample,
    run_plainly,
    stoppable_writes,
)
from tests.support import write_sources

PARALLEL_JOBS = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        # Query planning and compilation dominate the runtime on inputs this small.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.buffer.pageSize": "1m",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    with stoppable_writes(), recorded_plans():
        yield session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session", autouse=True)
def job_runs(
    request, spark, odd_dir, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the job runs needed by the selected tests to a thread pool. Tests share one run per job and scenario."""
    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    run_keys = dict.fromkeys(
        spec.params["outcome"]
        for spec in callspecs
        if spec and "outcome" in spec.params
    )
    runners = {
        "odd": (run_on_odd_rows, odd_dir),
        "one_batch": (partial(run_in_batches, 1), odd_dir),
        "many_batches": (partial(run_in_batches, 18), odd_dir),
        "two_runs": (run_in_two_parts, odd_dir),
        "sample": (run_on_sample, "sf0.01"),
        "empty": (run_plainly, write_sources(tmp_path_factory.mktemp("empty"))),
    }
    pool = ThreadPoolExecutor(PARALLEL_JOBS)
    futures = {}
    for job, scenario in run_keys:
        runner, data_dir = runners[scenario]
        futures[job, scenario] = pool.submit(
            runner, spark, job, data_dir, str(tmp_path_factory.mktemp(job))
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, job_runs) -> JobOutcome:
    return job_runs[request.param].result()


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Order tests that block on a background job last, so the other tests run while the jobs finish."""
    items.sort(key=lambda item: "outcome" in item.fixturenames)
