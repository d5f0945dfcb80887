"""Bronze layer: raw files ingested into a table byte for byte."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2

from sunward.functions.time import utc_now
from sunward.operators.ranking import last_per_key
from sunward.sources.files import list_files, read_files
from sunward.sources.tables import AppendTable

BRONZE_SCHEMA = "path string, length bigint, modified_ns bigint, landed_at timestamp_ntz, content binary, sha256 string"

_FINGERPRINT_COLUMNS = ["path", "length", "modified_ns"]


def ingest_files(
    bronze: AppendTable, source_dir: str, manifest: DataFrame | None = None
) -> None:
    """Append new or changed files under `source_dir`, limited to those in `manifest` if given.

    Content is compared with the latest ingested version. Files with the same size and modification time are not read.
    """
    latest_versions = _get_latest_versions(bronze.read().drop("content"))
    modified_files = list_files(bronze.spark, source_dir, manifest).join(
        latest_versions, _FINGERPRINT_COLUMNS, "left_anti"
    )
    files = read_files(modified_files, source_dir).withColumns(
        {"landed_at": utc_now(), "sha256": sha2("content", 256)}
    )
    bronze.append(files.join(latest_versions, ["path", "sha256"], "left_anti"))


def read_latest_texts(bronze: AppendTable) -> DataFrame:
    """Return the latest version of each file as (path, length, content), with the content decoded as UTF-8."""
    return _get_latest_versions(bronze.read()).select(
        "path", "length", col("content").cast("string")
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return last_per_key(versions, ["path"], ["landed_at"])
