import os
import shutil
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor, lit, raise_error, when
from pyspark.sql.types import StructType

from sunward.operators.merge import MergeConflictError, OnDuplicate
from sunward.sources import catalog
from sunward.sources.filesystem import FileSystem
from sunward.sources.scratch import IterationCheckpointer, ScratchDirectory
from sunward.sources.tables import AppendTable, PartitionedTable, VersionedTable
from tests.builders import make_df, settings
from tests.comparison import assert_rows

SCHEMA = "key bigint, value string"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame whose write fails in one task after other tasks have written their partitions."""
    value_col = when(col("id") == 7, raise_error(lit("lost on purpose"))).otherwise(
        "new"
    )
    return spark.range(8, numPartitions=4).select(
        col("id").alias("key"), value_col.alias("value")
    )


@pytest.fixture(params=["whole", "partitioned"])
def open_table(request, spark, tmp_path):
    path = str(tmp_path / "a table's folder")
    if request.param == "whole":
        return lambda schema=SCHEMA: VersionedTable(spark, path, schema)
    return lambda schema=SCHEMA: PartitionedTable(
        spark, path, schema, floor(col("key") / 10)
    )


def test_new_table_is_empty_with_declared_schema(open_table):
    assert open_table().read().dtypes == [("key", "bigint"), ("value", "string")]
    assert_rows(open_table().read(), [])


def test_merge_upserts_rows_and_preserves_earlier_snapshots(open_table, rows):
    open_table().merge(rows((1, "a"), (2, "b"), (11, "c")), ["key"])
    snapshot_df = open_table().read()
    open_table().merge(rows((2, None), (21, "d")), ["key"])
    open_table().merge(rows(), ["key"])
    assert_rows(open_table().read(), [(1, "a"), (2, None), (11, "c"), (21, "d")])
    assert_rows(snapshot_df, [(1, "a"), (2, "b"), (11, "c")])


def test_replace_supersedes_all_existing_rows(open_table, rows):
    open_table().replace(rows((1, "a"), (11, "b")))
    open_table().replace(rows((12, "c")))
    assert_rows(open_table().read(), [(12, "c")])


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    open_table, rows, failing_rows
):
    open_table().merge(rows((1, "old")), ["key"])
    with pytest.raises(Exception, match="lost on purpose"):
        open_table().merge(failing_rows, ["key"], label="second", store_source=False)
    assert_rows(open_table().read(), [(1, "old")])
    assert open_table().merge(rows((1, "retried")), ["key"], label="second")
    assert not open_table().merge(failing_rows, ["key"], label="second")
    assert_rows(open_table().read(), [(1, "retried")])


def test_merge_conflict_writes_no_files(open_table, rows, tmp_path):
    open_table().merge(rows((1, "old")), ["key"])
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(MergeConflictError):
        open_table().merge(
            rows((1, "x"), (1, "x")), ["key"], on_duplicate=OnDuplicate.ERROR
        )
    assert set(tmp_path.rglob("*")) == files_before


def test_added_columns_are_null_for_existing_rows(open_table, rows):
    open_table().replace(rows((1, "a")))
    assert_rows(open_table(f"{SCHEMA}, extra int").read(), [(1, "a", None)])


def test_schema_evolution_rejects_dropped_retyped_or_reordered_columns(
    open_table, rows
):
    open_table().replace(rows((1, "a")))
    for schema in ("key bigint", "key int, value string", "value string, key bigint"):
        with pytest.raises(catalog.SchemaChangeError):
            open_table(schema)


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, rows):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, floor(col("key") / 10))
    table.merge(rows((1, "a"), (11, "b")), ["key"], label="first")
    table.merge(rows((11, "c")), ["key"], label="second")
    table.merge(rows((11, "d")), ["key"], label="third")
    active_partitions = {Path(file).parts[-3:-1] for file in table.read().inputFiles()}
    assert active_partitions == {("load_id=1", "part=0"), ("load_id=3", "part=1")}
    assert [Path(folder).name for folder in table.expired_folders(timedelta(0))] == [
        "load_id=2"
    ]


def test_partitioned_merge_is_atomic_for_sql_readers(
    spark, tmp_path, rows, failing_rows
):
    table = PartitionedTable(
        spark, str(tmp_path), SCHEMA, floor(col("key") / 10), "default.parted"
    )
    assert_rows(spark.sql("SELECT * FROM parted"), [])
    table.merge(rows((1, "a"), (11, "b")), ["key"])
    with pytest.raises(Exception, match="lost on purpose"):
        table.merge(failing_rows, ["key"], store_source=False)
    assert_rows(spark.sql("SELECT * FROM parted"), [(1, "a"), (11, "b")])
    table.merge(rows((11, "c"), (21, "d")), ["key"])
    assert_rows(
        spark.newSession().sql("SELECT * FROM parted"), [(1, "a"), (11, "c"), (21, "d")]
    )


@pytest.mark.parametrize("kind", [VersionedTable, AppendTable, PartitionedTable])
def test_opening_table_does_not_scan_load_history(
    spark, tmp_path, rows, monkeypatch, kind
):
    def make_table():
        return kind(
            spark,
            str(tmp_path),
            SCHEMA,
            *([col("key")] if kind is PartitionedTable else []),
        )

    getattr(make_table(), "append" if kind is AppendTable else "replace")(
        rows((1, "a")), "first"
    )
    for load_id in range(2, 201):
        shutil.copytree(tmp_path / "load_id=1", tmp_path / f"load_id={load_id}")
    accessed_paths = []
    for method_name in ("exists", "names_in", "read_file"):
        original_method = getattr(FileSystem, method_name)
        monkeypatch.setattr(
            FileSystem,
            method_name,
            lambda fs, path, wrapped=original_method: accessed_paths.append(path)
            or wrapped(fs, path),
        )
    table = make_table()
    assert table.holds("first") and not table.holds("second")
    assert len(accessed_paths) < 25 and table.path not in accessed_paths
    assert table.read().count() == (200 if kind is AppendTable else 1)
    assert len(accessed_paths) < 50


def test_version_retention_period_starts_when_superseded(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for label, age in {
        "oldest": timedelta(days=5),
        "older": timedelta(days=3),
        "current": timedelta(0),
    }.items():
        table.replace(rows((1, label)), label)
        marker = tmp_path / f"load_id={table.load_of(label)}/_SUCCESS"
        os.utime(marker, (0, marker.stat().st_mtime - age.total_seconds()))
    assert [
        Path(folder).name for folder in table.expired_folders(timedelta(days=1))
    ] == ["load_id=1"]
    assert table.expired_folders(timedelta(days=4)) == []


def test_append_is_atomic_and_idempotent_per_label(spark, tmp_path, rows, failing_rows):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.append(rows((1, "a"), (1, "a")), "first")
    assert not table.append(rows((9, "again")), "first")
    with pytest.raises(Exception, match="lost on purpose"):
        table.append(failing_rows, "second")
    # A write can also fail while moving files to the output directory, leaving orphan files.
    shutil.copy(
        next(tmp_path.glob("load_id=1/*.parquet")),
        tmp_path / "load_id=2/left-behind.parquet",
    )
    snapshot_df = table.read()
    assert table.append(rows((2, "b")), "second")
    assert_rows(table.read(), [(1, "a"), (1, "a"), (2, "b")])
    assert_rows(table.read_load("second"), [(2, "b")])
    assert_rows(snapshot_df, [(1, "a"), (1, "a")])


def test_append_rejects_path_traversal_in_label(spark, tmp_path, rows):
    with pytest.raises(ValueError, match="label"):
        AppendTable(spark, str(tmp_path), SCHEMA).append(rows(), "../elsewhere")


@pytest.mark.parametrize(
    ("kind", "write"), [(VersionedTable, "replace"), (AppendTable, "append")]
)
def test_named_table_is_registered_in_catalog_and_reregistered_after_drop(
    spark, tmp_path, rows, kind, write
):
    table_name = f"default.named_{write}"
    path = str(tmp_path / "it's here")
    getattr(kind(spark, path, SCHEMA, table_name), write)(rows((1, "a")))
    assert_rows(spark.sql(f"SELECT key, value FROM {table_name}"), [(1, "a")])
    kind(spark, path, f"{SCHEMA}, extra int", table_name)
    assert_rows(
        spark.sql(f"SELECT key, value, extra FROM {table_name}"), [(1, "a", None)]
    )
    spark.sql(f"DROP TABLE {table_name}")
    kind(spark, path, SCHEMA, table_name, {"note": "it's \\ kept"})
    assert_rows(spark.sql(f"SELECT key, value FROM {table_name}"), [(1, "a")])
    assert catalog.get_table_properties(spark, table_name)["note"] == "it's \\ kept"


def test_create_or_alter_table_reports_outcome_and_rejects_incompatible_schema(
    spark, tmp_path
):
    def apply_schema(schema):
        return catalog.create_or_alter_table(
            spark, "default.declared", StructType.fromDDL(schema), str(tmp_path)
        )

    outcomes = [
        apply_schema(schema)
        for schema in (SCHEMA, SCHEMA.upper(), f"{SCHEMA}, extra int")
    ]
    assert outcomes == ["created", "unchanged", "widened"]
    with pytest.raises(catalog.SchemaChangeError, match="extra"):
        apply_schema(f"{SCHEMA}, extra string, another int")
    assert spark.table("default.declared").columns == ["key", "value", "extra"]


def test_catalog_identifier_rejects_sql_injection():
    with pytest.raises(ValueError, match="catalog name"):
        catalog.identifier("prod; SELECT 1")


def test_scratch_directory_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, rows, tmp_path
):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}), ScratchDirectory(
            spark, "kept"
        ) as outer_scratch:
            retained_df = outer_scratch.store(rows((1, "a")))
            with ScratchDirectory(spark, "gone") as inner_scratch:
                inner_scratch.store(rows((2, "b")))
            assert [folder.name for folder in tmp_path.iterdir()] == [
                Path(outer_scratch.path).name
            ]
            assert_rows(retained_df, [(1, "a")])


def test_checkpointer_deletes_previous_iteration_after_storing_next(rows):
    checkpointer = IterationCheckpointer()
    first_iteration_df = checkpointer.store(rows((1, "a")))
    files = [
        Path(file.removeprefix("file:")) for file in first_iteration_df.inputFiles()
    ]
    assert_rows(
        checkpointer.store(first_iteration_df.withColumn("key", col("key") + 1)),
        [(2, "a")],
    )
    assert files and not any(file.exists() for file in files)


def test_scratch_directory_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ScratchDirectory(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")
