"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Plain encoding is faster to write for numeric columns and keeps the file size close to the broadcast size.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share one JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> Location:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        path = spark.sparkContext.getCheckpointDir()
    return Location(spark, path)


def new_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path under the shared directory."""
    return shared_folder(spark) / f"{prefix}-{uuid4().hex}"


class ScratchDir(Location):
    """A unique directory for intermediate results, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, new_folder(spark, "scratch").path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._call("delete", True)

    def save(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, truncating its lineage and giving it accurate size statistics."""
        path = (self / uuid4().hex).path
        dictionary_options = {
            f"parquet.enable.dictionary#{name}": "true"
            for name, dtype in df.dtypes
            if dtype == "string"
        }
        df.write.options(**_WRITE_OPTIONS, **dictionary_options).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def save_measured(
        self, df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Save `df` and compute aggregate metrics over it in the same pass."""
        observation = Observation()
        metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        saved_df = self.save(df.observe(observation, *metrics))
        return saved_df, observation.get


def materialize(df: DataFrame) -> DataFrame:
    """Save `df` without cleanup, so that lazily evaluated results can read it after the job function returns."""
    return ScratchDir(df.sparkSession).save(df)
