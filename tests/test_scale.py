"""Scalability tests for data too large to broadcast, where one skewed key holds a third of the rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, xxhash64

from tallyhouse.operators import cleaning
from tallyhouse.plans.calls import offers
from tallyhouse.plans.datasets import Snapshot, StagedSnapshot
from tallyhouse.plans.model import features
from tallyhouse.sources import exports
from tests.building import sql_settings
from tests.comparing import get_physical_plan, get_shuffled_columns

# Spark thresholds are scaled down in proportion to the test data.
LARGE_CLUSTER = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
ORDERS, LINES = 90_000, 270_000


def generate_source_rows(spark, source, num_rows: int, column_exprs: dict[str, str]):
    column_exprs = {source.columns[0]: "id"} | column_exprs
    df = spark.range(num_rows, numPartitions=8)
    return df.selectExpr(
        *(
            f"CAST({column_exprs.get(name, 'NULL')} AS STRING) AS {name}"
            for name in source.columns
        )
    )


class SkewedSalesData(Snapshot):
    """One customer has a third of the orders; one order and one SKU each have a third of the order lines."""

    def raw(self, source):
        def skewed_key_expr(salt: int, num_keys: int) -> str:
            return f"IF(pmod(xxhash64(id, {salt}), 3) = 0, 0, id % {num_keys})"

        num_rows, column_exprs = {
            exports.CUSTOMERS: (3000, {"tax_id": "id"}),
            exports.PRODUCTS: (3000, {"unit_cost": "1", "brand": "id % 7"}),
            exports.ORDERS: (
                ORDERS,
                {
                    "customer_id": skewed_key_expr(1, 3000),
                    "status": "'Invoiced'",
                    "seller_id": "xxhash64(id)",
                },
            ),
            exports.ORDER_ITEMS: (
                LINES,
                {
                    "order_id": skewed_key_expr(2, ORDERS),
                    "sku": skewed_key_expr(3, 3000),
                    "gross_value": "hash(id)",
                },
            ),
        }[source]
        return generate_source_rows(self.spark, source, num_rows, column_exprs)


@pytest.fixture
def large_cluster(spark):
    with sql_settings(spark, LARGE_CLUSTER):
        yield


def final_plan(df) -> str:
    return get_physical_plan(df).partition("Initial Plan")[0]


def test_all_three_sales_fact_joins_split_skewed_partitions(spark, large_cluster):
    fact = SkewedSalesData(spark, "").sales_fact
    partition_stats = fact.groupBy(spark_partition_id()).agg(
        count("*").alias("lines"), F.max(xxhash64("*"))
    )
    partition_sizes = [row.lines for row in partition_stats.collect()]
    assert sum(partition_sizes) == LINES and max(partition_sizes) < LINES / 10
    assert final_plan(partition_stats).count("skew=true") == 3


class HotSkuData(Snapshot):
    """Every customer has one order containing SKU 0 and two other SKUs, all of the same brand."""

    def raw(self, source):
        num_rows, column_exprs = {
            exports.CUSTOMERS: (30_000, {"tax_id": "id"}),
            exports.PRODUCTS: (3000, {"brand": "1"}),
            exports.ORDERS: (
                30_000,
                {
                    "customer_id": "id",
                    "status": "'Invoiced'",
                    "ordered_on": "'2025-01-01'",
                },
            ),
            exports.ORDER_ITEMS: (
                90_000,
                {
                    "order_id": "id DIV 3",
                    "sku": "IF(id % 3 = 0, 0, id % 3000)",
                    "quantity": "1",
                },
            ),
            exports.STOCK: (3000, {"sku": "id", "balance": "1"}),
        }[source]
        return generate_source_rows(self.spark, source, num_rows, column_exprs)


def test_offers_for_hot_sku_are_split_across_partitions(
    spark, large_cluster, monkeypatch
):
    monkeypatch.setattr(offers, "Snapshot", HotSkuData)
    rows = (
        offers.suggest_products(spark, "")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sum(row.sku == "0" for row in rows) == 30_000
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 10


@pytest.mark.parametrize(
    "job", [features.customer_features, features.training_set, offers.suggest_products]
)
def test_order_lines_are_scanned_once(spark, sample_dir, monkeypatch, job):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(get_physical_plan(writer._df, "formatted"))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    plans.append(get_physical_plan(job(spark, sample_dir), "formatted"))
    assert "".join(plans).count(f"{exports.ORDER_ITEMS.name}.parquet") == 1


def test_feature_staging_shuffles_order_lines_once_with_pruned_columns(
    spark, awkward_dir, written_plans
):
    StagedSnapshot(spark, awkward_dir)
    line_shuffles = [
        columns for columns in get_shuffled_columns(written_plans) if "sku" in columns
    ]
    assert line_shuffles == [{"order_id", "sku", "quantity", "returned", "gross_value"}]


def test_order_totals_are_preaggregated_before_join(spark, large_cluster):
    order_sales = SkewedSalesData(spark, "").order_sales
    assert re.search(
        r"Exchange hashpartitioning\(order_id.*\n.*HashAggregate.*partial_sum",
        get_physical_plan(order_sales),
    )
    assert order_sales.agg(F.sum("line_count")).first()[0] == LINES


def test_duplicate_ids_are_collected_only_when_selected(spark, sample_dir):
    snapshot = Snapshot(spark, sample_dir)
    assert "collect_list" in get_physical_plan(snapshot.customers)
    for df in (
        snapshot.sales_fact,
        snapshot.customer_dim,
        cleaning.customer_aliases(snapshot.raw(exports.CUSTOMERS)),
    ):
        assert "collect_list" not in get_physical_plan(df)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_physical_plan(features.rhythm_features(spark, sample_dir), "formatted")
    assert "ReadSchema: struct<order_id:string,sku:string>" in plan
    assert "Not(EqualTo(status,Cancelled))" in plan
    assert (
        get_physical_plan(
            offers.stock_availability(spark, sample_dir, "SK-1"), "formatted"
        ).count("EqualTo(sku,SK-1)")
        == 2
    )
