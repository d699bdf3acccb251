"""Incremental aggregation of monthly revenue, margin and exact order counts from a stream of order lines."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.functions.arithmetic import sum_money
from tallyhouse.functions.sql import columns, is_in
from tallyhouse.operators import cleaning, star
from tallyhouse.operators.frames import create_local_dataframe, union_by_name
from tallyhouse.operators.star import MONTH_COLUMNS
from tallyhouse.plans import tables
from tallyhouse.plans.datasets import Datasets
from tallyhouse.sources.scratch import materialise, staged
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.current import MergeOnReadTable
from tallyhouse.streaming.feeds import start

TOTALS_SCHEMA = (
    "order_year INT, order_month INT, line_count BIGINT, revenue DECIMAL(28,2), margin DECIMAL(28,2), "
    "order_count BIGINT, last_batch BIGINT"
)
COUNTED_ORDERS_SCHEMA = "id_range BIGINT, order_id STRING, batch BIGINT"

# Numeric order IDs are sequential, so a batch spans few ranges. Non-numeric IDs are hashed into buckets.
ID_RANGE = "coalesce(try_cast(order_id AS BIGINT) DIV 4096, -1 - pmod(hash(order_id), 4096)) AS id_range"
# A batch that spans more ranges than this falls back to a full scan, which gives the same result.
MAX_LISTED_RANGES = 2000


def _deduplicate_counted_orders(counted_df: DataFrame) -> DataFrame:
    return counted_df.groupBy("id_range", "order_id").agg(
        *columns("min(batch) AS batch")
    )


COUNTED_ORDERS = MergeOnReadTable(
    replace(tables.COUNTED_ORDERS, sort_by=("id_range",)),
    "order_id",
    _deduplicate_counted_orders,
)


class BookedOrders:
    """A staged lookup of each booked order's month, sorted by ``ID_RANGE``. Rebuilt only when source files change."""

    def __init__(self, datasets: Datasets):
        self._data = datasets
        self._source_files = None
        self._rows = None

    def current(self) -> DataFrame:
        booked_df = self._data.booked_orders.selectExpr(
            ID_RANGE, "order_id", *MONTH_COLUMNS
        )
        if (source_files := set(booked_df.inputFiles())) != self._source_files:
            self._rows, self._source_files = (
                staged(booked_df.orderBy("id_range", "order_id")),
                source_files,
            )
        return self._rows


def start_monthly_revenue(
    raw_lines_df: DataFrame,
    datasets: Datasets,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that aggregates order lines into monthly totals.

    Lines are valued as in the sales fact table, using the orders, customers and products in ``datasets``.
    """
    if not warehouse.exists(tables.RUNNING_REVENUE):
        # A new totals table must not inherit counted-order state from a previous run.
        COUNTED_ORDERS.reset(
            warehouse,
            create_local_dataframe(warehouse.spark, [], COUNTED_ORDERS_SCHEMA),
        )
    warehouse.create_if_absent(
        tables.RUNNING_REVENUE, StructType.fromDDL(TOTALS_SCHEMA)
    )
    process_batch = partial(add_batch, warehouse, datasets, BookedOrders(datasets))
    return start(
        raw_lines_df, warehouse, tables.RUNNING_REVENUE, process_batch, trigger_interval
    )


def add_batch(
    warehouse: Warehouse,
    datasets: Datasets,
    orders: BookedOrders,
    raw_lines_df: DataFrame,
    batch: int,
) -> None:
    """Add a micro-batch of order lines to the stored totals, unless it has already been applied.

    Each order is counted in the first batch that contains one of its lines. Counted orders are written before the
    totals, and only state from earlier batches is read, so a failure between the two writes is safe to retry.
    Booked and counted orders are both sorted by ID range, and only the ranges in this batch are read.
    """
    totals_df = warehouse.read(tables.RUNNING_REVENUE)
    if not totals_df.filter(f"last_batch >= {batch:d}").isEmpty():
        return
    valued_lines_df = star.valued_lines(
        cleaning.clean_order_lines(raw_lines_df), datasets.products
    )
    batch_orders_df = staged(
        star.aggregate_order_totals(valued_lines_df).selectExpr("*", ID_RANGE)
    )
    id_ranges = [
        id_range
        for (id_range,) in batch_orders_df.select("id_range")
        .distinct()
        .take(MAX_LISTED_RANGES + 1)
    ]
    range_filter = (
        is_in("id_range", id_ranges) if len(id_ranges) <= MAX_LISTED_RANGES else "true"
    )
    counted_df = (
        COUNTED_ORDERS.candidates(warehouse)
        .filter(range_filter)
        .filter(f"batch < {batch:d}")
    )
    delta_df = (
        batch_orders_df.join(
            orders.current().filter(range_filter), ["id_range", "order_id"]
        )
        .join(_deduplicate_counted_orders(counted_df), ["id_range", "order_id"], "left")
        .selectExpr("* EXCEPT (batch)", "IF(batch IS NULL, 1, 0) AS order_count")
        .transform(materialise)
    )
    COUNTED_ORDERS.upsert(
        warehouse,
        delta_df.filter("order_count = 1").selectExpr("*", f"{batch:d}L AS batch"),
    )
    aggs = columns(
        "sum(line_count) AS line_count",
        f"{sum_money('revenue')} AS revenue",
        f"{sum_money('margin')} AS margin",
        "sum(order_count) AS order_count",
        f"{batch:d}L AS last_batch",
    )
    warehouse.replace(
        tables.RUNNING_REVENUE,
        union_by_name([totals_df, delta_df]).groupBy(*MONTH_COLUMNS).agg(*aggs),
    )


def read_monthly_totals(warehouse: Warehouse) -> DataFrame:
    """Return the monthly totals as of the last completed batch."""
    return warehouse.read(tables.RUNNING_REVENUE).drop("last_batch")
