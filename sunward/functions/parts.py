"""Partition expressions for a `PartitionedTable`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, floor, lit, pmod, unix_date, xxhash64

IDS_PER_PARTITION = 1 << 15
NUM_BUCKETS = 16
_NUM_ID_PARTITIONS = 512


def id_partition(key: str, ids_per_partition: int = IDS_PER_PARTITION) -> Column:
    """Partition by id range. Ids increase over time, so a batch touches only the latest partitions.

    `ids_per_partition` should cover about one day of ids. Ranges are assigned round-robin to cap the partition count.
    """
    return pmod(
        floor(coalesce(key, lit(-1)) / ids_per_partition), lit(_NUM_ID_PARTITIONS)
    )


def day_partition(time_col: str) -> Column:
    return unix_date(col(time_col).cast("date"))


def bucket(key: str, num_buckets: int = NUM_BUCKETS) -> Column:
    """Hash-partition by key. `num_buckets` should be several times the number of keys in a typical batch."""
    return pmod(xxhash64(key), lit(num_buckets))
