"""Input datasets for jobs, derived lazily from a raw snapshot or read from a warehouse."""

from collections.abc import Collection
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators import cleaning, features, star
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.plans import tables
from tallyhouse.session import apply_runtime_defaults
from tallyhouse.sources import exports
from tallyhouse.sources.exports import Export, Feed
from tallyhouse.sources.scratch import staged
from tallyhouse.sources.warehouse import Table, Warehouse

# Sales fact columns needed to build features and offers.
CUSTOMER_SALES_COLUMNS = "customer_id order_id ordered_on sku brand category quantity returned revenue margin".split()


class Snapshot:
    """Datasets as lazy plans over the raw Parquet tables in ``data_dir``.

    No intermediate results are materialised, so Spark reads and casts only the columns that a job uses.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = apply_runtime_defaults(spark)
        self.data_dir = data_dir

    def raw(self, source: Export | Feed) -> DataFrame:
        return exports.read_snapshot(self.spark, self.data_dir, source)

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.customers(self.raw(exports.CUSTOMERS))

    @cached_property
    def customer_aliases(self) -> DataFrame:
        return cleaning.customer_aliases(self.raw(exports.CUSTOMERS))

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.orders(self.raw(exports.ORDERS))

    @cached_property
    def lines(self) -> DataFrame:
        return cleaning.clean_order_lines(self.raw(exports.ORDER_ITEMS))

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.products(self.raw(exports.PRODUCTS))

    @cached_property
    def sellers(self) -> DataFrame:
        return cleaning.sellers(self.raw(exports.SELLERS))

    @cached_property
    def assignments(self) -> DataFrame:
        return cleaning.assignments(
            self.raw(exports.ASSIGNMENTS), self.raw(exports.SELLERS)
        )

    @cached_property
    def opportunities(self) -> DataFrame:
        return cleaning.opportunities(self.raw(exports.OPPORTUNITIES))

    @cached_property
    def visits(self) -> DataFrame:
        return cleaning.visits(self.raw(exports.VISITS))

    @cached_property
    def payments(self) -> DataFrame:
        return cleaning.payments(self.raw(exports.PAYMENTS))

    @cached_property
    def stock(self) -> DataFrame:
        return cleaning.stock(self.raw(exports.STOCK))

    @cached_property
    def outcomes(self) -> DataFrame:
        return self.raw(exports.CALL_OUTCOMES)

    @cached_property
    def customer_dim(self) -> DataFrame:
        return star.customer_dim(self.customers, self.orders)

    @cached_property
    def product_dim(self) -> DataFrame:
        return star.product_dim(self.products)

    @cached_property
    def seller_dim(self) -> DataFrame:
        return star.build_seller_dim(self.sellers)

    @cached_property
    def booked_orders(self) -> DataFrame:
        return star.booked_orders(self.orders, self.customers)

    @cached_property
    def valued_lines(self) -> DataFrame:
        return star.valued_lines(self.lines, self.products)

    @cached_property
    def sales_fact(self) -> DataFrame:
        return star.sales_fact(self.valued_lines, self.booked_orders)

    @cached_property
    def order_sales(self) -> DataFrame:
        return star.order_sales(self.valued_lines, self.booked_orders)

    def sales_of_customers(self, customers: DataFrame) -> DataFrame:
        """Return the sales fact rows for ``customers``.

        If their orders are small enough at runtime, Spark broadcasts them and avoids shuffling unrelated order lines.
        """
        booked_orders = star.booked_orders(
            self.orders.join(customers, "customer_id", "left_semi"),
            self.customers.join(customers, "customer_id", "left_semi"),
        )
        sales = star.build_sales_for_orders(
            staged(booked_orders), self.lines, self.products, extra=["launched_on"]
        )
        return sales.select(*CUSTOMER_SALES_COLUMNS, "launched_on")

    def launch_dated_sales(self) -> DataFrame:
        """Return the sales fact with each product's ``launched_on``, reusing the existing product join."""
        return star.build_all_sales(
            self.booked_orders, self.lines, self.products, extra=["launched_on"]
        )

    def features(self, cutoff: date, horizon_days: int = 0) -> DataFrame:
        """Build customer features at ``cutoff`` in one scan of the order lines, with labels if ``horizon_days`` is set.

        If the product catalogue can be broadcast, its join is deferred so its columns are neither staged nor shuffled.
        """
        date_filter = col("ordered_on") < cutoff + timedelta(days=horizon_days)
        if star.can_broadcast_products(self.products):
            base_lines = staged(
                self.lines.join(self.booked_orders, "order_id")
                .filter(date_filter)
                .select(*features.BASE_LINE_COLUMNS)
            )
            sales = star.valued_lines(base_lines, self.products)
            mix_features = features.build_product_mix_features_at_cutoffs(
                base_lines, [cutoff], self.products
            )
        else:
            sales = staged(
                self.launch_dated_sales()
                .filter(date_filter)
                .select(*features.SALES_COLUMNS)
            )
            mix_features = None
        return features.build_customer_features(
            sales, self.opportunities, self.visits, cutoff, horizon_days, mix_features
        )


class StagedSnapshot(Snapshot):
    """A snapshot that joins and stages the order lines once, for jobs that need features at multiple cutoffs.

    Any ``cutoffs`` passed to the constructor also share a single shuffle of the order lines by customer.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, cutoffs: Collection[date] = ()
    ):
        super().__init__(spark, data_dir)
        self._sales = staged(
            self.launch_dated_sales().select(*CUSTOMER_SALES_COLUMNS, "launched_on")
        )
        self._mixes = (
            dict.fromkeys(
                cutoffs,
                staged(
                    features.build_product_mix_features_at_cutoffs(self._sales, cutoffs)
                ),
            )
            if cutoffs
            else {}
        )

    def sales_of_customers(self, customers: DataFrame) -> DataFrame:
        return self._sales.join(customers, "customer_id", "left_semi")

    def features(self, cutoff: date, horizon_days: int = 0) -> DataFrame:
        mix_features = self._mixes.get(cutoff)
        return features.build_customer_features(
            self._sales,
            self.opportunities,
            self.visits,
            cutoff,
            horizon_days,
            mix_features,
        )


def _table_property(table: Table) -> property:
    return property(lambda self: self.warehouse.read(table), doc=table.description)


class WarehouseDatasets:
    """The ``Snapshot`` datasets, read from tables written by a refresh. Each access reads the table's latest state."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.warehouse = warehouse

    def raw(self, export: Export) -> DataFrame:
        return self.warehouse.read(tables.define_landed_table(export))

    customers = _table_property(tables.CLEAN_CUSTOMERS)
    orders = _table_property(tables.CLEAN_ORDERS)
    lines = _table_property(tables.CLEAN_ORDER_ITEMS)
    products = _table_property(tables.CLEAN_PRODUCTS)
    sellers = _table_property(tables.CLEAN_SELLERS)
    assignments = _table_property(tables.CLEAN_ASSIGNMENTS)
    opportunities = _table_property(tables.CLEAN_OPPORTUNITIES)
    visits = _table_property(tables.CLEAN_VISITS)
    payments = _table_property(tables.CLEAN_PAYMENTS)
    stock = _table_property(tables.CLEAN_STOCK)
    outcomes = _table_property(tables.CALL_OUTCOMES)
    customer_dim = _table_property(tables.CUSTOMER_DIM)
    product_dim = _table_property(tables.PRODUCT_DIM)
    seller_dim = _table_property(tables.SELLER_DIM)
    sales_fact = _table_property(tables.SALES_FACT)

    @property
    def booked_orders(self) -> DataFrame:
        return star.booked_orders(self.orders, self.customers)

    @property
    def valued_lines(self) -> DataFrame:
        return star.valued_lines(self.lines, self.products)

    def sales_of_customers(self, customers: DataFrame) -> DataFrame:
        return self.sales_fact.select(*CUSTOMER_SALES_COLUMNS).join(
            customers, "customer_id", "left_semi"
        )

    def features(self, cutoff: date, horizon_days: int = 0) -> DataFrame:
        new_products = self.product_dim.filter(features.is_new_product(cutoff))
        return build_features_from_fact(
            self, self.sales_fact, new_products, cutoff, horizon_days
        )


Datasets = Snapshot | WarehouseDatasets


def build_features_from_fact(
    data: Datasets,
    fact: DataFrame,
    new_products: DataFrame,
    cutoff: date,
    horizon_days: int = 0,
) -> DataFrame:
    """Build customer features for ``data`` from the stored sales ``fact`` and the products that are new at ``cutoff``.

    Monthly partitions after the label horizon are pruned.
    """
    pruned_fact = fact.filter(
        star.partition_filter_through(cutoff + timedelta(days=horizon_days - 1))
    )
    sales = pruned_fact.join(
        broadcast_if_small(new_products.select("sku", "launched_on")), "sku", "left"
    )
    return features.build_customer_features(
        sales, data.opportunities, data.visits, cutoff, horizon_days
    )
