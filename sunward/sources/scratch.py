"""Intermediate data on shared storage, where it survives executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from contextlib import suppress
from pathlib import Path
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from sunward.sources.filesystem import FileSystem


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to the system temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


class ScratchDirectory:
    """A new folder below `spark.checkpoint.dir` that is removed when the `with` block ends."""

    def __init__(self, spark: SparkSession, purpose: str):
        root = _get_checkpoint_root(spark)
        self._spark = spark
        self._files = FileSystem(spark, root)
        self._path = self._files.qualified(
            f"{root}/sunward-{purpose}-{uuid.uuid4().hex}"
        )

    @property
    def path(self) -> str:
        return self._path

    def store(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize `rows` as Parquet and return a DataFrame that reads the result."""
        output_dir = f"{self._path}/{uuid.uuid4().hex}"
        rows.write.parquet(output_dir, compression=compression)
        return self._spark.read.schema(rows.schema).parquet(output_dir)

    def store_apart(self, rows: DataFrame, *partition_columns: str) -> DataFrame:
        """Like `store`, but partition the output by `partition_columns` to allow partition pruning."""
        output_dir = f"{self._path}/{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_columns).parquet(output_dir)
        return self._spark.read.schema(rows.schema).parquet(output_dir)

    def read_all(self, schema: StructType) -> DataFrame:
        """Read everything stored so far in a single scan. All stored data must match `schema`."""
        return self._spark.read.schema(schema).parquet(
            self._path, recursiveFileLookup=True
        )

    def close(self) -> None:
        # Cleanup is best-effort: an error here, e.g. because the JVM has shut down, must not fail a completed job.
        with suppress(Py4JError, OSError):
            self._files.remove_tree(self._path)

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()


def _get_process_scratch_dir(spark: SparkSession, purpose: str) -> ScratchDirectory:
    scratch = ScratchDirectory(spark, purpose)
    atexit.register(scratch.close)
    return scratch


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return the path of a new shared scratch directory that is deleted at process exit."""
    return _get_process_scratch_dir(spark, purpose).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back, to reuse the result or truncate its lineage.

    Unlike a checkpointed RDD, the stored table gives the planner accurate size statistics and supports pruning.
    """
    return _get_process_scratch_dir(rows.sparkSession, "rows").store(rows)


def compute_aggregates(rows: DataFrame, /, **aggregates: Column) -> dict[str, Any]:
    """Compute global aggregates and return their values by name."""
    return (
        rows.agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .first()
        .asDict()
    )


def materialize_with_aggregates(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the given aggregates of the result.

    The aggregates are computed from the stored columns. An `Observation` would avoid that scan, but in
    Spark 4.1 it leaves the session in a state that MLlib's fitted models cannot serialize.
    """
    materialized_df = materialize(rows)
    return materialized_df, compute_aggregates(materialized_df, **aggregates)


class IterationCheckpointer:
    """Checkpoints iterative state. Each checkpoint deletes the previous one; the last is kept until process exit."""

    def __init__(self) -> None:
        self._latest: ScratchDirectory | None = None

    def store(self, state_df: DataFrame) -> DataFrame:
        previous, self._latest = self._latest, _get_process_scratch_dir(
            state_df.sparkSession, "pass"
        )
        checkpointed_df = self._latest.store(state_df)
        if previous:
            previous.close()
            atexit.unregister(previous.close)
        return checkpointed_df
