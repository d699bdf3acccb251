"""Incremental merge of late-arriving, corrected and cancelled orders into the stored fact table."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, Row

from tallyhouse.functions.arithmetic import sum_money
from tallyhouse.functions.sql import columns
from tallyhouse.operators import star
from tallyhouse.operators.changes import get_changed_rows
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.star import MONTH_COLUMNS, partition_filter_for_months
from tallyhouse.plans import tables
from tallyhouse.plans.datasets import Datasets
from tallyhouse.sources.scratch import materialise, staged
from tallyhouse.sources.warehouse import Warehouse

ROW_COUNT_COLUMNS = ("rows_before", "inserted", "updated", "deleted", "rows_after")
LINE_COLUMNS = [name for name in star.FACT_COLUMNS if name not in star.ORDER_ATTRIBUTES]


def merge_late_orders(warehouse: Warehouse, source: Datasets) -> DataFrame:
    """Merge the current orders in ``source`` into the stored fact table by inserting, updating and deleting lines.

    Changes are detected with a digest of each order's header and lines, which also catches late, corrected and
    removed lines and corrected products. Only changed orders are compared row by row, and only month partitions
    with changed rows are overwritten, in a single operation. The digests are saved for the next merge along with
    the fact table revision they describe, and are recomputed from the table if its revision differs. The merge is
    therefore idempotent, even after an interrupted run.

    Returns, per month, the row counts before and after, the change counts and the revenue after the merge.
    """
    target = warehouse.read(tables.SALES_FACT)
    headers = source.booked_orders.selectExpr(
        "order_id", *MONTH_COLUMNS, _header_hash_expr()
    )
    digests = staged(
        _compute_order_digests(
            headers.join(_aggregate_line_hashes(source.valued_lines), "order_id")
        )
    )
    order_changes = staged(
        get_changed_rows(_compute_stored_digests(warehouse), digests, "order_id")
    )
    order_ids = broadcast_if_small(order_changes.select("order_id"))
    old_lines = target.filter(
        partition_filter_for_months(_get_affected_months(order_changes, "before"))
    ).join(order_ids, "order_id", "left_semi")
    orders = staged(source.booked_orders.join(order_ids, "order_id", "left_semi"))
    new_lines = star.build_sales_for_orders(
        orders, source.lines.join(order_ids, "order_id", "left_semi"), source.products
    )
    line_changes = staged(get_changed_rows(old_lines, new_lines, "item_id"))
    counts_before = materialise(
        target.groupBy(*MONTH_COLUMNS).agg(*columns("count(*) AS rows_before"))
    )

    if months := _get_affected_months(line_changes, "before", "after"):
        item_ids = broadcast_if_small(line_changes.select("item_id"))
        unchanged = target.filter(partition_filter_for_months(months)).join(
            item_ids, "item_id", "left_anti"
        )
        merged = (
            line_changes.filter("after IS NOT NULL")
            .select("after.*")
            .unionByName(unchanged)
        )
        warehouse.replace_partitions(tables.SALES_FACT, merged, months)
    warehouse.replace(
        replace(tables.ORDER_DIGESTS, properties=_get_digest_properties(warehouse)),
        digests,
    )
    return _report(counts_before, line_changes, warehouse.read(tables.SALES_FACT))


def _get_digest_properties(warehouse: Warehouse) -> dict:
    return {"fact_revision": warehouse.revision(tables.SALES_FACT)}


def _compute_stored_digests(warehouse: Warehouse) -> DataFrame:
    if warehouse.properties(tables.ORDER_DIGESTS) == _get_digest_properties(warehouse):
        return warehouse.read(tables.ORDER_DIGESTS)
    return _compute_order_digests(
        _aggregate_line_hashes(
            warehouse.read(tables.SALES_FACT).selectExpr("*", _header_hash_expr()),
            *MONTH_COLUMNS,
            "header",
        )
    )


def _header_hash_expr() -> str:
    """Return SQL hashing the order attributes. Applied before any shuffle, so only the hash is shuffled."""
    return f"{_null_safe_hash_expr(star.ORDER_ATTRIBUTES)} AS header"


def _aggregate_line_hashes(lines: DataFrame, *header_columns: str) -> DataFrame:
    """XOR each order's line hashes into one, independent of row order. Item IDs are unique, so no lines cancel out."""
    return lines.groupBy("order_id", *header_columns).agg(
        *columns(f"bit_xor({_null_safe_hash_expr(LINE_COLUMNS)}) AS lines")
    )


def _compute_order_digests(orders: DataFrame) -> DataFrame:
    return orders.selectExpr(
        "order_id",
        *MONTH_COLUMNS,
        f"{_null_safe_hash_expr(['header', 'lines'])} AS digest",
    )


def _null_safe_hash_expr(column_names: Iterable[str]) -> str:
    """Return SQL hashing the columns, each paired with a null flag because Spark's hash skips nulls."""
    return f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in column_names)})"


def _get_affected_months(changes: DataFrame, *sides: str) -> list[Row]:
    """Collect the distinct months on the given ``sides`` ('before', 'after') of the changed rows."""
    row_versions = changes.selectExpr(
        f"explode(array({', '.join(sides)})) AS side"
    ).filter("side IS NOT NULL")
    return (
        row_versions.select(*(f"side.{name}" for name in MONTH_COLUMNS))
        .distinct()
        .collect()
    )


def _report(counts_before: DataFrame, changes: DataFrame, fact: DataFrame) -> DataFrame:
    change_flags = changes.selectExpr(
        *(f"coalesce(after, before).{name} AS {name}" for name in MONTH_COLUMNS),
        "IF(before IS NULL, 1, 0) AS inserted",
        "IF(before IS NOT NULL AND after IS NOT NULL, 1, 0) AS updated",
        "IF(after IS NULL, 1, 0) AS deleted",
    )
    totals_after = fact.groupBy(*MONTH_COLUMNS).agg(
        *columns("count(*) AS rows_after", "sum(revenue) AS revenue_after")
    )
    count_exprs = (f"coalesce(sum({name}), 0) AS {name}" for name in ROW_COUNT_COLUMNS)
    return (
        union_by_name([counts_before, change_flags, totals_after])
        .groupBy(*MONTH_COLUMNS)
        .agg(
            *columns(
                *count_exprs,
                f"coalesce({sum_money('revenue_after')}, 0) AS revenue_after",
            )
        )
    )
