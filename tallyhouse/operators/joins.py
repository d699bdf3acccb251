"""Broadcast join helpers that avoid shuffling a large table when joining it to a small one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length

MAX_BROADCAST_BYTES = 512 * 2**20
_MAX_HEAP_FRACTION = 1 / 6
# Per-row and per-value overhead in a join's hash table, excluding string data.
_ROW_BYTES, _VALUE_BYTES = 96, 12


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``lookup_df`` if ``can_broadcast`` allows it; otherwise let Spark plan the join.

    Spark's auto-broadcast threshold ignores the size of the other side, so it would shuffle all order lines to
    join a few megabytes of products.
    """
    return broadcast(lookup_df) if can_broadcast(lookup_df) else lookup_df


def can_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether broadcasts are enabled and ``lookup_df`` fits safely in every heap. Scans it to estimate size."""
    spark = lookup_df.sparkSession
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    string_sizes = (
        coalesce(octet_length(name), lit(0))
        for name, dtype in lookup_df.dtypes
        if dtype == "string"
    )
    (estimated_bytes,) = lookup_df.agg(
        F.sum(
            sum(string_sizes, lit(_ROW_BYTES + _VALUE_BYTES * len(lookup_df.columns)))
        )
    ).first()
    return (estimated_bytes or 0) <= _get_broadcast_limit(spark)


def _get_broadcast_limit(spark: SparkSession) -> float:
    sc = spark.sparkContext
    is_local = sc.master == "local" or sc.master.startswith("local[")
    roles = ["driver"] if is_local else ["driver", "executor"]
    min_heap_bytes = min(
        _parse_memory_bytes(sc.getConf().get(f"spark.{role}.memory", "1g"))
        for role in roles
    )
    return min(min_heap_bytes * _MAX_HEAP_FRACTION, MAX_BROADCAST_BYTES)


def _parse_memory_bytes(memory: str) -> int:
    """Convert a memory setting such as ``4g`` to bytes. The unit defaults to megabytes."""
    number = memory.strip().lower().rstrip("kmgtb")
    unit = memory.strip().lower().removeprefix(number) or "m"
    return int(number) * 1024 ** "bkmgt".index(unit[0])
