"""Diagnostics for investigating quality gate failures."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal
from tallyhouse.operators import profiling
from tallyhouse.operators.cleaning import COLUMN_FORMATS
from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans.datasets import Snapshot
from tallyhouse.sources import exports

FOREIGN_KEYS = {
    exports.ORDER_ITEMS: ("order_id", "sku"),
    exports.PAYMENTS: ("order_id",),
    exports.STOCK: ("sku",),
    exports.ORDERS: ("customer_id", "seller_id"),
    exports.ASSIGNMENTS: ("customer_id", "seller_id"),
    exports.OPPORTUNITIES: ("customer_id", "seller_id"),
    exports.VISITS: ("customer_id", "seller_id"),
    exports.CALL_OUTCOMES: ("customer_id",),
}
CANDIDATE_KEYS = {
    exports.ORDER_ITEMS: ("order_id", "sku"),
    exports.PAYMENTS: ("payment_id",),
    exports.STOCK: ("snapshot_on", "sku"),
    exports.VISITS: ("visit_id",),
    exports.CALL_OUTCOMES: ("customer_id", "recorded_at"),
}


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable values in each date and numeric column to detect source format changes."""
    snapshot = Snapshot(spark, data_dir)
    return union_by_name(
        profiling.count_unparseable_values(snapshot.raw(export), formats).selectExpr(
            f"{literal(export.name)} AS table_name", "*"
        )
        for export, formats in COLUMN_FORMATS.items()
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan foreign keys per relationship, including references to customers removed by deduplication."""
    snapshot = Snapshot(spark, data_dir)
    child_tables = {
        export.name: snapshot.raw(export).select(*key_columns)
        for export, key_columns in FOREIGN_KEYS.items()
    }
    parent_tables = {
        "order_id": snapshot.orders,
        "sku": snapshot.products,
        "seller_id": snapshot.sellers,
        "customer_id": snapshot.customers,
    }
    return profiling.count_orphan_keys(child_tables, parent_tables)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate candidate keys in the raw tables, distinguishing exact duplicates from conflicting rows."""
    snapshot = Snapshot(spark, data_dir)
    return union_by_name(
        profiling.count_duplicate_keys(snapshot.raw(export), key_columns).selectExpr(
            f"{literal(export.name)} AS table_name", "*"
        )
        for export, key_columns in CANDIDATE_KEYS.items()
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales fact revenue with order totals, breaking down the difference by cause."""
    snapshot = Snapshot(spark, data_dir)
    return profiling.build_revenue_bridge(
        snapshot.orders, snapshot.lines, snapshot.products, snapshot.customer_aliases
    )
