"""Deduplication and ranking that avoid shuffling an entire table or skewed group into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from tallyhouse.functions.sql import columns
from tallyhouse.sources.scratch import materialise


def first_per_key(
    df: DataFrame, keys: Sequence[str], lowest: Sequence[str], also: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key, ordered by the ``lowest`` expressions ascending with nulls last.

    Partial aggregation reduces a hot key to one row per task before the shuffle. ``also`` adds
    extra aggregates over all rows of the key.
    """
    sort_key = ", ".join(
        f"({expression}) IS NULL, {expression}" for expression in lowest
    )
    agg_exprs = [
        f"min_by({name}, _precedence) AS {name}"
        for name in df.columns
        if name not in keys
    ]
    return (
        df.selectExpr("*", f"struct({sort_key}) AS _precedence")
        .groupBy(*keys)
        .agg(*columns(*agg_exprs, *also))
    )


def top(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, rank_column: str
) -> DataFrame:
    """Return the top ``limit`` rows with a leading 1-based rank column. The limit is applied before the window."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias(rank_column), "*")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group with a 1-based rank.

    Up to ``windowGroupLimitThreshold``, Spark limits each group within every task before the shuffle. Above it,
    groups are salted and limited per salt first. Either way, no single task receives an entire skewed group.
    """
    conf = df.sparkSession.conf

    def rank_and_limit(input_df: DataFrame, *partition_by: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return input_df.withColumn(rank_column, row_number).filter(
            f"{rank_column} <= {limit:d}"
        )

    if limit > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(
            xxhash64(*df.columns), lit(int(conf.get("spark.sql.shuffle.partitions")))
        )
        df = rank_and_limit(df, *keys, salt).drop(rank_column)
    return rank_and_limit(df, *keys)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_running`` and ``<name>_total`` for each of ``amounts``, a map from names to expressions.

    The sort key must be unique within each group; null amounts count as zero. Rows are range-partitioned in sort
    order. Each partition is summed locally and offset by the total of the preceding partitions, so the only
    window that spans a whole group processes one row per partition. The partitions are materialised because
    range bounds are sampled, and both sides of the join must use the same bounds.
    """
    repartitioned = df.repartitionByRange(*within, *order_by)
    partitioned = materialise(
        repartitioned.selectExpr(
            "*", _group_key_expr(within), "spark_partition_id() AS _slice"
        )
    )
    sum_exprs = {
        name: f"sum(coalesce({amount}, 0))" for name, amount in amounts.items()
    }
    local_window = Window.partitionBy("_slice", *within).orderBy(*order_by)
    frame_ends = {"here": Window.currentRow, "part": Window.unboundedFollowing}
    local_sums = {
        f"_{name}_{suffix}": expr(sum_expr).over(
            local_window.rowsBetween(Window.unboundedPreceding, end)
        )
        for name, sum_expr in sum_exprs.items()
        for suffix, end in frame_ends.items()
    }
    return (
        partitioned.repartitionById(
            max(partitioned.rdd.getNumPartitions(), 2), "_slice"
        )
        .withColumns(local_sums)
        .join(
            broadcast(_compute_partition_offsets(partitioned, sum_exprs)),
            ["_group", "_slice"],
            "left",
        )
        .selectExpr(
            *df.columns,
            *(
                f"coalesce(_{name}_before, 0) + _{name}_here AS {name}_running"
                for name in amounts
            ),
            *(
                f"coalesce(_{name}_group, _{name}_part) AS {name}_total"
                for name in amounts
            ),
        )
    )


def _group_key_expr(within: Sequence[str]) -> str:
    """Return SQL for a null-safe struct join key. An empty ``within`` puts all rows in one group."""
    return f"struct({', '.join(['true AS _any', *within])}) AS _group"


def _compute_partition_offsets(
    partitioned: DataFrame, sum_exprs: Mapping[str, str]
) -> DataFrame:
    """Compute the sum over preceding partitions and the group total for groups that span multiple partitions.

    Each partition boundary splits at most one group, so the result averages fewer than two rows per partition.
    """
    agg_exprs = ["count(*) OVER (PARTITION BY _group) AS _parts"]
    for name, sum_expr in sum_exprs.items():
        agg_exprs.append(
            f"sum({sum_expr}) OVER (PARTITION BY _group ORDER BY _slice) - {sum_expr} AS _{name}_before"
        )
        agg_exprs.append(f"sum({sum_expr}) OVER (PARTITION BY _group) AS _{name}_group")
    return (
        partitioned.groupBy("_group", "_slice")
        .agg(*columns(*agg_exprs))
        .filter("_parts > 1")
    )


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    few_groups: bool = False,
) -> DataFrame:
    """Add each row's exact 1-based ``position`` and its group's row count as ``population``.

    Set ``few_groups`` when one row per group is small enough to broadcast. This avoids a second shuffle: rows are
    numbered within their sorted partition, then offset to follow the group's rows in preceding partitions.
    """
    if not few_groups:
        running_counts = with_running_totals(df, order_by, {"rows": "1"}, within)
        return running_counts.withColumnsRenamed(
            {"rows_running": "position", "rows_total": "population"}
        )
    sorted_df = df.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    id_exprs = (
        _group_key_expr(within),
        "spark_partition_id() AS _slice",
        "monotonically_increasing_id() AS _row",
    )
    partitioned = materialise(sorted_df.selectExpr("*", *id_exprs))
    offsets = partitioned.groupBy("_group", "_slice").agg(
        *columns(
            "sum(count(*)) OVER (PARTITION BY _group ORDER BY _slice) - max(_row) AS _shift",
            "sum(count(*)) OVER (PARTITION BY _group) AS _population",
        )
    )
    return partitioned.join(
        broadcast(offsets), ["_group", "_slice"], "left"
    ).selectExpr(*df.columns, "_row + _shift AS position", "_population AS population")
