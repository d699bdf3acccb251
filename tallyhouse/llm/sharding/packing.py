"""Assign rows to shards.

Spark computes group sizes, sorts the groups and joins each to its shard. Bin packing itself only needs a histogram of
group sizes, which is small: d distinct sizes sum to more than d^2/2 bytes, so even 100 TB has fewer than 15 million
distinct sizes. The result exactly matches best-fit decreasing over all groups, regardless of the number of executors.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    desc,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from tallyhouse.functions.sql import identifier
from tallyhouse.llm.sharding.best_fit import (
    BinAssignment,
    best_fit_decreasing,
    compute_balanced_capacity,
)
from tallyhouse.llm.support.groups import explode_salts, salt, collect_salt_mask
from tallyhouse.llm.support.staging import stage_compacted
from tallyhouse.llm.support.tasks import prepare_session, text_digest
from tallyhouse.operators.ranking import with_position
from tallyhouse.sources.scratch import staged

RECORD_HEADER_BYTES = 8
_POSITIONS_PER_PAGE = 256


def pack_documents(
    docs: DataFrame, capacity: int | None = None, shards: int | None = None
) -> DataFrame:
    """Build a manifest with ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row of ``docs``.

    Identical texts go to the same shard. Record size is the text's UTF-8 byte length plus a header, with null treated
    as empty. See ``pack_groups`` for ``capacity`` and ``shards``.
    """
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    records = docs.select(
        "doc_id", record_size().alias("size"), checksum, text_digest().alias("key")
    )
    return pack_groups(records, "key", "size", "doc_id", capacity, shards).drop("key")


def record_size() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_HEADER_BYTES


def pack_groups(
    df: DataFrame,
    group_col: str,
    size_col: str,
    order_col: str,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within the shard, overwriting existing columns with those names.

    Both are numbered consecutively from 0. Rows with the same ``group_col`` value, including null, are contiguous
    within one shard and sorted by ``order_col``. Specify exactly one of:

    - ``capacity``: use as few shards of this size as best-fit decreasing allows. A larger group gets its own shard.
    - ``shards``: use this many balanced shards, or fewer if there are too few groups. The capacity is the average shard
      size, and each shard differs from it by less than one group. A group above that average gets its own shard.

    Null or negative sizes count as 0, and the minimum group size is 1. Ties in group size are broken by group key.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    spark = prepare_session(df.sparkSession)
    salted_rows = staged(
        df.select(
            struct(*map(identifier, df.drop("shard", "slot").columns)).alias("row"),
            struct(group_col).alias("key"),
            greatest(col(size_col).cast("long"), lit(0)).alias("size"),
            col(order_col).alias("order"),
            monotonically_increasing_id().alias("serial"),
        )
    ).withColumn("salt", expr(salt("serial")))
    group_size = greatest(F.sum("size"), lit(1)).alias("size")
    groups = stage_compacted(
        salted_rows.groupBy("key").agg(
            group_size, expr(collect_salt_mask("salt")).alias("salts")
        )
    )

    histogram = _size_histogram(groups)
    runs = best_fit_decreasing(
        histogram, capacity or compute_balanced_capacity(histogram, shards), shards
    )
    ranked = with_position(groups, [desc("size"), "key"]).selectExpr(
        "key", "salts", "position - 1 AS rank"
    )
    assigned_groups = ranked.join(
        _explode_runs_by_page(spark, runs),
        expr(f"rank DIV {_POSITIONS_PER_PAGE} = page AND rank BETWEEN first AND last"),
    )
    salted_groups = assigned_groups.selectExpr(
        "key", "rank", "shard", f"{explode_salts('salts')} AS salt"
    )
    assigned_rows = stage_compacted(
        salted_rows.join(salted_groups, ["key", "salt"]).select(
            "row", "shard", "rank", "order", "serial"
        )
    )
    numbered_rows = with_position(
        assigned_rows, ["rank", "order", "serial"], within=["shard"]
    )
    return numbered_rows.selectExpr("row.*", "shard", "position - 1 AS slot")


def _size_histogram(groups: DataFrame) -> np.ndarray:
    size_counts = (
        groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    return np.column_stack([column.to_numpy() for column in size_counts.columns])


def _explode_runs_by_page(
    spark: SparkSession, runs: Iterable[BinAssignment]
) -> DataFrame:
    """Emit each run's shard and rank range once per page it overlaps, so the range join can run as an equi-join."""
    run_lengths, shard_ids = np.fromiter(runs, np.dtype((np.int64, 2))).T
    run_ends = np.cumsum(run_lengths)
    table = pa.table(
        {
            "first": run_ends - run_lengths,
            "last": run_ends - 1,
            "shard": shard_ids.astype(np.int32),
        }
    )
    page_expr = f"explode(sequence(first DIV {_POSITIONS_PER_PAGE}, last DIV {_POSITIONS_PER_PAGE})) AS page"
    return spark.createDataFrame(table).selectExpr("*", page_expr)
