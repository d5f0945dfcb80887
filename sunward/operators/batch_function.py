"""Build pandas UDFs from user-supplied functions that depend on a side file."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import TypeVar

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import pandas_udf

from sunward.session import ship_package
from sunward.sources.filesystem import FileSystem
from sunward.sources.scratch import new_scratch_path

SideData = TypeVar("SideData")


def make_batch_udf(
    spark: SparkSession,
    batch_fn: Callable[[pd.Series, SideData], pd.Series],
    return_type: str,
    side_file: str,
    load: Callable[[str], SideData],
) -> Callable[[Column | str], Column]:
    """Return a pandas UDF that calls `batch_fn(batch, side_data)` on each Arrow batch.

    Spark distributes a snapshot of the side file to every executor, and each task calls `load` once on its
    local copy. Register the UDF with `spark.udf.register` to call it from SQL.
    """
    ship_package(spark)
    # Spark identifies added files by base name only, so each version needs a unique name.
    file_name = f"{uuid.uuid4().hex}-side-file"
    snapshot_path = f"{new_scratch_path(spark, 'side-file')}/{file_name}"
    FileSystem(spark, snapshot_path).copy_in(side_file, snapshot_path)
    spark.sparkContext.addFile(snapshot_path)

    @pandas_udf(return_type)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        side_data = load(SparkFiles.get(file_name))
        for batch in batches:
            yield batch_fn(batch, side_data)

    return run
