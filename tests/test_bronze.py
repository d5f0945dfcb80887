import pytest
from pyspark.sql.functions import spark_partition_id

from sunward.jobs.bronze import BRONZE_SCHEMA, ingest_files, read_latest_texts
from sunward.sources.files import list_files
from sunward.sources.raw import SourceError, Sources
from sunward.sources.tables import AppendTable
from tests.builders import make_df, make_raw_df
from tests.comparison import assert_rows

# Synthetic files with names and contents that file readers commonly skip or modify.
FILES = {
    "empty.json": "",
    "_hidden.json": "{}",
    ".also hidden": "{}",
    "deep/er/a b%20c.json": '\ufeff{"city": "Can\u0303on"}\r\n\r\n',
    "deep/not-really.gz": '{"cut": "o',
}


def to_file_rows(files):
    return [(path, len(content.encode()), content) for path, content in files.items()]


def test_ingestion_preserves_bytes_and_loads_only_new_or_changed_files(spark, tmp_path):
    landing_dir = tmp_path / "the landing"
    for path, content in FILES.items():
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_bytes(content.encode())
    bronze = AppendTable(spark, str(tmp_path / "bronze"), BRONZE_SCHEMA)
    ingest_files(bronze, str(landing_dir))
    assert_rows(read_latest_texts(bronze), to_file_rows(FILES))

    changes = {"empty.json": "filled", "new.json": "{}"}
    for path, content in changes.items():
        (landing_dir / path).write_text(content)
    ingest_files(bronze, str(landing_dir))
    assert_rows(read_latest_texts(bronze), to_file_rows(FILES | changes))
    assert bronze.read().count() == len(FILES) + len(changes)


def test_ingestion_skips_file_rewritten_with_same_content(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    bronze = AppendTable(spark, str(tmp_path / "bronze"), BRONZE_SCHEMA)
    for content in ("old", "old", "new", "old"):
        (tmp_path / "landing/home.json").write_text(content)
        ingest_files(bronze, str(tmp_path / "landing"))
    assert bronze.read().count() == 3
    assert_rows(read_latest_texts(bronze), to_file_rows({"home.json": "old"}))


def test_ingests_flat_directory_from_manifest_or_paginated_listing(spark, tmp_path):
    (tmp_path / "landing/homes").mkdir(parents=True)
    uploads = {f"homes/{i}.json": str(i) for i in range(2100)}
    for path, content in uploads.items():
        (tmp_path / "landing" / path).write_text(content)
    bronze = AppendTable(spark, str(tmp_path / "bronze"), BRONZE_SCHEMA)
    ingest_files(
        bronze,
        str(tmp_path / "landing"),
        make_df(spark, "path string", [("homes/7.json",), ("gone.json",)]),
    )
    assert_rows(read_latest_texts(bronze), to_file_rows({"homes/7.json": "7"}))
    ingest_files(bronze, str(tmp_path / "landing"))
    assert_rows(read_latest_texts(bronze), to_file_rows(uploads))


def test_files_in_one_subdirectory_are_distributed_across_partitions(spark, tmp_path):
    (tmp_path / "uploads/homes").mkdir(parents=True)
    paths = [f"uploads/homes/{i}.json" for i in range(200)]
    for path in paths:
        (tmp_path / path).write_text("{}")
    file_rows = (
        list_files(spark, str(tmp_path))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.path for row in file_rows) == sorted(paths)
    assert len({row.task for row in file_rows}) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_ingestion_preserves_binary_content(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/blob").write_bytes(bytes(range(256)))
    bronze = AppendTable(spark, str(tmp_path / "bronze"), BRONZE_SCHEMA)
    ingest_files(bronze, str(tmp_path / "landing"))
    assert bronze.read().first().content == bytes(range(256))


def test_staging_rejects_path_traversal(spark):
    sources = Sources(
        spark,
        "unused",
        {
            "stage_files": make_raw_df(
                spark, "stage_files", [("main/../../outside.json", "{}")]
            )
        },
    )
    with pytest.raises(SourceError, match="leads out of the stage"):
        sources.staged()
