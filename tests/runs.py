"""Helpers for running jobs end to end with failure injection, varied batching and plan capture."""

from __future__ import annotations

import inspect
import shutil
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from pathlib import Path
from statistics import median_low
from unittest.mock import patch
from uuid import uuid4

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession

from tests.support import assert_rows_match_spec, physical_plan, sample_dir
from tillhouse.jobs import JOBS
from tillhouse.sources.replay import BATCHES_SETTING
from tillhouse.sources.warehouse import Warehouse
from tillhouse.sources.writes import Write, WriteLog

SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
INJECTED_FAILURE_MESSAGE = "stopped by the test"
STREAMING_JOBS = [
    job
    for job in JOBS
    if job.startswith("stream_") or job == "build_warehouse_from_files"
]

_RECORDING_KEY = "spark.tillhouse.test.recording"
_plans: dict[str, list[str]] = {}
_split_sizes: dict[str, set[str | None]] = {}
_stop_after: dict[str, Callable[[str, Write], bool]] = {}


@dataclass(frozen=True)
class JobOutcome:
    """A job's result rows, in output order, and its warehouse. Sample runs also record the `plans` of every step."""

    job: str
    data_dir: str
    warehouse: Warehouse
    result: DataFrame
    rows: list[Row]
    plans: Sequence[str] = ()
    split_sizes: frozenset[str | None] = frozenset()

    def assert_matches(self, spec: str, ignoring: Sequence[str] = ()) -> None:
        columns = [
            (name, dtype) for name, dtype in self.result.dtypes if name not in ignoring
        ]
        rows = (
            [[row[name] for name, _ in columns] for row in self.rows]
            if ignoring
            else self.rows
        )
        assert_rows_match_spec(columns, rows, spec, self.data_dir)


def parametrize_jobs(
    *jobs: str, on: Sequence[str] = ("odd", "sample")
) -> pytest.MarkDecorator:
    """Parametrize the `outcome` fixture over every combination of job and dataset."""
    runs = [(job, dataset) for job in jobs for dataset in on]
    return pytest.mark.parametrize("outcome", runs, indirect=True, ids="-".join)


def run_plainly(spark: SparkSession, job: str, data_dir: str, out: str) -> JobOutcome:
    """Run a job in an isolated session to avoid temp view collisions between jobs."""
    return _run_job(spark.newSession(), job, data_dir, out)


def run_in_batches(
    batches: int, spark: SparkSession, job: str, data_dir: str, out: str
) -> JobOutcome:
    """Run a streaming job with its input split into `batches` micro-batches."""
    session = spark.newSession()
    session.conf.set(BATCHES_SETTING, str(batches))
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return _run_job(session, job, data_dir, out)


def run_in_two_parts(
    spark: SparkSession, job: str, data_dir: str, out: str
) -> JobOutcome:
    """Run a streaming job on the first half of its input, then resume it with the full input."""
    partial_data_dir = shutil.copytree(data_dir, f"{out}-early")
    for table_name, sequence_col in ("transaction_feed", "arrival_no"), (
        "transaction_csv",
        "file_no",
    ):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        cutoff = median_low(set(table[sequence_col].to_pylist()))
        pq.write_table(
            table.filter(pc.field(sequence_col) <= cutoff),
            f"{partial_data_dir}/{table_name}.parquet",
        )
    run_in_batches(1, spark, job, partial_data_dir, out)
    return run_in_batches(1, spark, job, data_dir, out)


def run_on_sample(spark: SparkSession, job: str, scale: str, out: str) -> JobOutcome:
    """Run on sample data with auto-broadcast disabled to exercise the join strategies used for very large master tables."""
    session = without_broadcasts(spark)
    plans = capture_write_plans(session)
    outcome = _run_job(session, job, sample_dir(scale), out)
    split_sizes = frozenset(_split_sizes.get(session.conf.get(_RECORDING_KEY), ()))
    return replace(
        outcome, plans=[*plans, physical_plan(outcome.result)], split_sizes=split_sizes
    )


def run_on_odd_rows(
    spark: SparkSession, job: str, data_dir: str, out: str
) -> JobOutcome:
    """Run a job. If it writes tables, inject a failure after one write (in the second batch for streams) and rerun it."""
    session = spark.newSession()
    if _accepts_parameter(job, "out"):
        with stopped_after(
            out,
            lambda _, write: write.batch.endswith("-1") or job not in STREAMING_JOBS,
        ):
            _run_job(session, job, data_dir, out)
    return _run_job(session, job, data_dir, out)


def without_broadcasts(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@contextmanager
def stopped_after(out: str, is_last: Callable[[str, Write], bool]) -> Iterator[None]:
    """Inject and expect a failure right after publishing a write under `out` whose path and marker satisfy `is_last`."""
    _stop_after[out] = is_last
    try:
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            yield
    finally:
        del _stop_after[out]


@contextmanager
def stoppable_writes() -> Iterator[None]:
    """Patch `WriteLog.publish` to enable failure injection with `stopped_after`."""
    original_publish = WriteLog.publish

    def publish_and_maybe_fail(write_log: WriteLog, write: Write) -> None:
        original_publish(write_log, write)
        write_dir = write_log.folder(write.number).path
        if any(
            write_dir.startswith(f"{out}/") and is_last(write_dir, write)
            for out, is_last in list(_stop_after.items())
        ):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with patch.object(WriteLog, "publish", publish_and_maybe_fail):
        yield


def capture_write_plans(session: SparkSession) -> list[str]:
    """Return a list that collects the physical plan of each subsequent Parquet write by the session or its streams."""
    session.conf.set(_RECORDING_KEY, recording_id := uuid4().hex)
    return _plans.setdefault(recording_id, [])


@contextmanager
def recorded_plans() -> Iterator[None]:
    """Patch `DataFrameWriter.parquet` to enable `capture_write_plans`."""
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        if recording_id := writer._spark.conf.get(_RECORDING_KEY, None):
            _plans[recording_id].append(physical_plan(writer._df))
            _split_sizes.setdefault(recording_id, set()).add(
                writer._spark.conf.get(SPLIT_SIZE_KEY, None)
            )
        original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield


def _accepts_parameter(job: str, parameter: str) -> bool:
    return parameter in inspect.signature(JOBS[job]).parameters


def _run_job(spark: SparkSession, job: str, data_dir: str, out: str) -> JobOutcome:
    output_args = {"out": out, "database": Path(out).name}
    result = JOBS[job](
        spark,
        data_dir,
        **{
            name: value
            for name, value in output_args.items()
            if _accepts_parameter(job, name)
        },
    )
    return JobOutcome(job, data_dir, Warehouse(spark, out), result, result.collect())
