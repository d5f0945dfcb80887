"""Parquet tables with atomic, idempotent writes.

Each write (a load) goes to the next `load_id=<number>` directory under the table, and is committed only once
Spark has written its `_SUCCESS` marker. Partial writes are therefore never read, and a write whose label is
already committed is skipped. The latest committed load fully describes the table state, so opening a table
never replays its history. Nothing is overwritten, renamed or deleted, so these guarantees also hold on
object stores. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import time
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from sunward.operators.merge import OnDuplicate, merge
from sunward.sources import catalog
from sunward.sources.filesystem import FileSystem
from sunward.sources.scratch import ScratchDirectory

_METADATA_FILE = "_table.json"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class _Table(ABC):
    """Base class for a table stored as a directory of loads and, given a `name`, synced to the Spark catalog.

    Opening a table declares its schema: columns may be appended to the stored schema, and any other
    change raises `SchemaChangeError` before anything is modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        name: str | None = None,
        properties: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._files = FileSystem(spark, path)
        self.path = self._files.qualified(path)
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.name = name
        latest_id = self.newest_load()
        if latest_id:
            catalog.get_appended_columns(
                StructType.fromJson(self._note(latest_id)["schema"]), self.schema
            )
        if name:
            self._declare(latest_id, properties)
            if latest_id:
                self._publish(latest_id)

    @abstractmethod
    def _declare(self, latest_id: int, properties: Mapping[str, str] | None) -> None:
        """Create the catalog table or add new columns to it."""

    @abstractmethod
    def _publish(self, load_id: int) -> None:
        """Publish the latest committed load to the catalog table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current snapshot, which is unaffected by later writes."""

    def newest_load(self) -> int:
        """Return the ID of the latest committed load, or 0 if there is none."""
        return next(
            (
                load_id
                for load_id in range(self._attempts(), 0, -1)
                if self._is_finished(load_id)
            ),
            0,
        )

    def holds(self, label: str | None) -> bool:
        """Return whether a load with this label has been committed."""
        return self.load_of(label) is not None

    def load_of(self, label: str | None) -> int | None:
        """Return the ID of the committed load with this label, or None if there is none."""
        if label is None:
            return None
        if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
            raise ValueError(
                f"The label {label!r} may hold only letters, digits, '_' and '-'."
            )
        return next(
            filter(
                self._is_finished,
                map(int, self._files.names_in(f"{self.path}/_labels/{label}")),
            ),
            None,
        )

    def _folder(self, load_id: int) -> str:
        return f"{self.path}/load_id={load_id}"

    def _attempts(self) -> int:
        """Return the number of loads started. Load IDs are contiguous, so binary search finds the last one."""
        bound = 1
        while self._files.exists(self._folder(bound)):
            bound *= 2
        return bisect_left(
            range(1, bound),
            True,
            bound // 2,
            key=lambda n: not self._files.exists(self._folder(n)),
        )

    def _is_finished(self, load_id: int) -> bool:
        return self._files.exists(f"{self._folder(load_id)}/_SUCCESS")

    def _note(self, load_id: int) -> dict[str, Any]:
        return (
            json.loads(
                self._files.read_file(f"{self._folder(load_id)}/{_METADATA_FILE}")
            )
            if load_id
            else {}
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if paths:
            return self.spark.read.schema(self.schema).parquet(*paths)
        null_columns = [
            lit(None).cast(column.dataType).alias(column.name) for column in self.schema
        ]
        return self.spark.range(0).select(*null_columns).limit(0)

    def _write(
        self,
        df: DataFrame,
        label: str | None,
        part: Column | None = None,
        **metadata: Any,
    ) -> bool:
        """Write `df` as a new load. Return False without writing if `label` is already committed."""
        if self.holds(label):
            return False
        df = df.select(*self.schema.names).to(self.schema)
        writer = df.write
        if part is not None:
            writer = (
                df.withColumn("part", part)
                .hint("rebalance", "part")
                .write.partitionBy("part")
            )
        load_id = self._attempts() + 1
        metadata["schema"] = self.schema.jsonValue()
        self._files.create_file(
            f"{self._folder(load_id)}/{_METADATA_FILE}", json.dumps(metadata).encode()
        )
        if label is not None:
            self._files.create_file(f"{self.path}/_labels/{label}/{load_id}", b"")
        writer.options(**_SUCCESS_MARKER_OPTIONS).mode("append").parquet(
            self._folder(load_id)
        )
        if self.name:
            self._publish(load_id)
        return True


class VersionedTable(_Table):
    """A table whose latest committed load is a full snapshot of its contents."""

    def _declare(self, latest_id: int, properties: Mapping[str, str] | None) -> None:
        catalog.create_or_alter_table(
            self.spark, self.name, self.schema, self._folder(0), properties
        )

    def _publish(self, load_id: int) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {catalog.literal(self._folder(load_id))}"
        )

    def _loads_in_use(self, load_id: int) -> set[int]:
        return {load_id}

    def read(self) -> DataFrame:
        latest_id = self.newest_load()
        return self._scan([self._folder(latest_id)] if latest_id else [])

    def replace(self, df: DataFrame, label: str | None = None) -> bool:
        """Replace the contents with `df`, which may derive from `read()`. Return False if `label` is already committed."""
        return self._write(df, label)

    def update(
        self,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> bool:
        """Apply `transform` to the table. It must change only rows whose key appears in `affected_df`."""
        return self.replace(transform(self.read()), label)

    def merge(
        self,
        source: DataFrame,
        keys: Sequence[str],
        prefer: Sequence[Column] = (),
        on_duplicate: OnDuplicate = OnDuplicate.PICK,
        label: str | None = None,
        store_source: bool = True,
    ) -> bool:
        """Upsert `source` using `operators.merge.merge`. Return False if `label` is already committed.

        The source is materialized first to avoid recomputation; pass `store_source=False` if it is a plain scan.
        """
        if self.holds(label):
            return False
        if not self.newest_load():
            # The target is empty, so insert the source as is unless it must be deduplicated.
            if on_duplicate is OnDuplicate.DEDUPE:
                source = merge(self.read(), source, keys, prefer, on_duplicate)
            return self.replace(source, label)
        with ScratchDirectory(self.spark, "merge") as scratch:
            updates = scratch.store(source) if store_source else source
            return self.update(
                updates,
                lambda target: merge(target, updates, keys, prefer, on_duplicate),
                label,
            )

    def expired_folders(self, retention: timedelta) -> list[str]:
        """Return the directories of loads that the table has not referenced for at least `retention`.

        Their Parquet files may be deleted. The directories must remain so that load IDs stay contiguous.
        """
        cutoff = time.time() - retention.total_seconds()
        committed_ids = filter(self._is_finished, range(1, self._attempts() + 1))
        old_ids = [
            load_id
            for load_id in committed_ids
            if self._files.modified_at(f"{self._folder(load_id)}/_SUCCESS") <= cutoff
        ]
        referenced_ids = self._loads_in_use(max(old_ids, default=0))
        return [
            self._folder(load_id)
            for load_id in old_ids
            if load_id not in referenced_ids
        ]


class PartitionedTable(VersionedTable):
    """A large table whose updates read and rewrite only the affected partitions.

    `part` is the partition expression: a non-null integer derived only from the key, with at most a few thousand
    distinct values. It must not change for the lifetime of the table. In the catalog, `<name>_loads` is
    partitioned by `load_id` and `part`, and `name` is an atomically updated view of the current partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        part: Column,
        name: str | None = None,
    ):
        self._part = part.cast("bigint")
        super().__init__(spark, path, schema, name)

    def _parts(self, load_id: int) -> dict[int, int]:
        """Map each partition as of `load_id` to the ID of the load that contains its rows."""
        names = self._files.names_in(self._folder(load_id))
        written_parts = {
            int(name.removeprefix("part=")): load_id
            for name in names
            if name.startswith("part=")
        }
        return dict(self._note(load_id).get("kept", ())) | written_parts

    def _loads_in_use(self, load_id: int) -> set[int]:
        return set(self._parts(load_id).values())

    def _declare(self, latest_id: int, properties: Mapping[str, str] | None) -> None:
        catalog.create_or_alter_table(
            self.spark,
            f"{self.name}_loads",
            self.schema,
            self.path,
            properties,
            ["load_id", "part"],
        )
        if not latest_id:
            self._publish(latest_id)

    def _publish(self, load_id: int) -> None:
        partitions = [
            {"load_id": part_load_id, "part": part}
            for part, part_load_id in self._parts(load_id).items()
        ]
        catalog.add_partitions(self.spark, f"{self.name}_loads", partitions)
        in_list = (
            ", ".join(
                "'{load_id}/{part}'".format(**partition) for partition in partitions
            )
            or "NULL"
        )
        query = f"SELECT * EXCEPT (load_id, part) FROM {self.name}_loads WHERE concat(load_id, '/', part) IN ({in_list})"
        catalog.publish_view(self.spark, self.name, self.schema.names, query)

    def filled_parts(self) -> set[int]:
        """Return the partitions that are currently non-empty."""
        return set(self._parts(self.newest_load()))

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the partitions that the rows of `df` belong to."""
        return {part for (part,) in df.select(self._part).distinct().collect()}

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Return the current snapshot, optionally limited to `parts`. No other files are listed or opened."""
        return self._read_at(self.newest_load(), parts)

    def read_before(
        self, label: str, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Like `read`, but if `label` is already committed, return the snapshot from just before that load."""
        load_id = self.load_of(label)
        if load_id is None:
            return self.read(parts)
        return self._read_at(
            next(filter(self._is_finished, range(load_id - 1, 0, -1)), 0), parts
        )

    def _read_at(self, load_id: int, parts: Collection[int] | None) -> DataFrame:
        part_loads = self._parts(load_id).items()
        return self._scan(
            [
                f"{self._folder(part_load_id)}/part={n}"
                for n, part_load_id in part_loads
                if parts is None or n in parts
            ]
        )

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        parts: Collection[int] | None = None,
    ) -> bool:
        """Replace the whole table, or only `parts`, with `df`. All rows must belong to the replaced partitions."""
        part_loads = {} if parts is None else self._parts(self.newest_load())
        return self._write(
            df,
            label,
            self._part,
            kept=[pair for pair in part_loads.items() if pair[0] not in parts],
        )

    def update(
        self,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> bool:
        parts = self.parts_of(affected_df)
        return self.replace(transform(self.read(parts)), label, parts)


class AppendTable(_Table):
    """An append-only table consisting of all committed loads. In the catalog, each load is a `load_id` partition."""

    def _unfinished(self, latest_id: int) -> list[int]:
        return self._note(latest_id).get("unfinished", [])

    def _declare(self, latest_id: int, properties: Mapping[str, str] | None) -> None:
        if (
            catalog.create_or_alter_table(
                self.spark, self.name, self.schema, self.path, properties, ["load_id"]
            )
            == "created"
        ):
            self._add_to_catalog(
                set(range(1, latest_id)).difference(self._unfinished(latest_id))
            )

    def _publish(self, load_id: int) -> None:
        self._add_to_catalog([load_id])

    def _add_to_catalog(self, load_ids: Iterable[int]) -> None:
        catalog.add_partitions(
            self.spark, self.name, [{"load_id": load_id} for load_id in load_ids]
        )

    def read(self) -> DataFrame:
        latest_id = self.newest_load()
        if not latest_id:
            return self._scan([])
        is_committed = (col("load_id") <= latest_id) & ~col("load_id").isin(
            self._unfinished(latest_id)
        )
        return self._scan([self.path]).where(is_committed).drop("load_id")

    def read_load(self, label: str) -> DataFrame:
        """Return the rows appended under `label`."""
        load_id = self.load_of(label)
        return self._scan([self._folder(load_id)] if load_id else [])

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        """Append `df`. Return False without evaluating it if `label` is already committed."""
        latest_id = self.newest_load()
        newly_failed_ids = range(latest_id + 1, self._attempts() + 1)
        return self._write(
            df, label, unfinished=[*self._unfinished(latest_id), *newly_failed_ids]
        )
