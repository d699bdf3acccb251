"""Business view definitions, the jobs that publish them, and top-N reports built on them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from tallyhouse.operators import views
from tallyhouse.operators.ranking import top
from tallyhouse.plans import tables
from tallyhouse.plans.datasets import Snapshot
from tallyhouse.plans.ingest.cleaning import STOCK
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class BusinessView:
    """A view definition: its catalog entry, input tables and a function building SQL from settings and table names.

    ``datasets`` names the cheapest snapshot datasets that give the same query result as the input tables.
    """

    entry: Table
    inputs: tuple[Table, ...]
    datasets: tuple[str, ...]
    query: Callable[..., str]

    def rows(self, data: Snapshot, settings: Settings) -> DataFrame:
        """Run the view's query on a snapshot without writing or publishing anything."""
        query = self.query(settings, *(f"{{{name}}}" for name in self.datasets))
        return data.spark.sql(
            query, **{name: getattr(data, name) for name in self.datasets}
        )

    def publish(self, warehouse: Warehouse, settings: Settings) -> None:
        """Create or replace the view over the warehouse tables."""
        warehouse.replace_view(
            self.entry, self.query(settings, *map(warehouse.qualified, self.inputs))
        )

    def publish_from(
        self, data: Snapshot, settings: Settings, target: Warehouse | None
    ) -> DataFrame:
        """Publish the view and return it as a DataFrame.

        With a ``target``, the view reads that warehouse's tables. Missing inputs are first written from ``data``;
        existing tables are left unchanged. Without one, only the query result is written, and exposed through a
        view in a scratch warehouse.
        """
        warehouse = target or Warehouse.scratch(data.spark)
        if target:
            for table in self.inputs:
                if not target.exists(table):
                    _store_input(table, data, target, settings)
            self.publish(target, settings)
        else:
            backing_table = Table(
                "control",
                f"{self.entry.name}_rows",
                f"The rows of the view {self.entry.name}.",
            )
            warehouse.replace(backing_table, self.rows(data, settings))
            warehouse.replace_view(
                self.entry, f"SELECT * FROM {warehouse.qualified(backing_table)}"
            )
        return warehouse.read(self.entry)


def _store_input(
    table: Table, data: Snapshot, warehouse: Warehouse, settings: Settings
) -> None:
    if table == STOCK.table:
        STOCK.run(data, warehouse, settings.enforce)
    else:
        warehouse.replace(table, getattr(data, table.name))


MONTHLY_REVENUE = BusinessView(
    tables.MONTHLY_REVENUE,
    (tables.SALES_FACT,),
    ("order_sales",),
    lambda settings, sales: views.monthly_revenue(sales, settings.peak_months),
)
BRAND_RANKING = BusinessView(
    tables.BRAND_RANKING,
    (tables.SALES_FACT,),
    ("sales_fact",),
    lambda _, fact: views.brand_ranking(fact),
)
CATEGORY_MARGIN = BusinessView(
    tables.CATEGORY_MARGIN,
    (tables.SALES_FACT,),
    ("sales_fact",),
    lambda _, fact: views.category_margin(fact),
)
CUSTOMERS_AT_RISK = BusinessView(
    tables.CUSTOMERS_AT_RISK,
    (tables.CUSTOMER_DIM,),
    ("customer_dim",),
    lambda settings, customers: views.customers_at_risk(
        customers, settings.silence_days
    ),
)
LAUNCH_EFFECT = BusinessView(
    tables.LAUNCH_EFFECT,
    (tables.SALES_FACT, tables.PRODUCT_DIM),
    ("sales_fact", "product_dim"),
    lambda settings, fact, products: views.launch_effect(
        fact, products, settings.launch_days
    ),
)
STOCKOUT_BY_BRAND = BusinessView(
    tables.STOCKOUT_BY_BRAND,
    (tables.CLEAN_STOCK, tables.PRODUCT_DIM),
    ("stock", "product_dim"),
    lambda _, stock, products: views.stockout_by_brand(stock, products),
)
VIEWS = (
    MONTHLY_REVENUE,
    BRAND_RANKING,
    CATEGORY_MARGIN,
    CUSTOMERS_AT_RISK,
    LAUNCH_EFFECT,
    STOCKOUT_BY_BRAND,
)


def publish_views(warehouse: Warehouse, settings: Settings = DEFAULTS) -> None:
    """Publish all six views over the warehouse tables."""
    for view in VIEWS:
        view.publish(warehouse, settings)


def monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Warehouse | None = None,
) -> DataFrame:
    """Publish revenue, margin, order count and average order value per month, with a peak season flag."""
    return MONTHLY_REVENUE.publish_from(Snapshot(spark, data_dir), settings, target)


def brand_ranking(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Warehouse | None = None,
) -> DataFrame:
    """Publish revenue, margin and share of total revenue per brand."""
    return BRAND_RANKING.publish_from(Snapshot(spark, data_dir), settings, target)


def category_margin(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Warehouse | None = None,
) -> DataFrame:
    """Publish revenue, margin and units sold per product category."""
    return CATEGORY_MARGIN.publish_from(Snapshot(spark, data_dir), settings, target)


def customers_at_risk(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Warehouse | None = None,
) -> DataFrame:
    """Publish lapsed customers with their historical monthly revenue."""
    return CUSTOMERS_AT_RISK.publish_from(Snapshot(spark, data_dir), settings, target)


def launch_effect(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Warehouse | None = None,
) -> DataFrame:
    """Publish the share of each launched product's revenue earned during its launch period."""
    return LAUNCH_EFFECT.publish_from(Snapshot(spark, data_dir), settings, target)


def stockout_by_brand(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Warehouse | None = None,
) -> DataFrame:
    """Publish the stockout rate and mean stock balance per brand."""
    return STOCKOUT_BY_BRAND.publish_from(Snapshot(spark, data_dir), settings, target)


def top_lapsed_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, size: int = 50
) -> DataFrame:
    """Return the top ``size`` lapsed customers by monthly revenue at risk."""
    lapsed_customers = CUSTOMERS_AT_RISK.rows(Snapshot(spark, data_dir), settings).drop(
        "last_order_on", "order_count"
    )
    return top(
        lapsed_customers,
        [desc_nulls_last("monthly_value"), "customer_id"],
        size,
        "loss_rank",
    )


def top_launches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, size: int = 50
) -> DataFrame:
    """Return the top ``size`` products by share of revenue earned during the launch period."""
    launches = LAUNCH_EFFECT.rows(Snapshot(spark, data_dir), settings).drop(
        "launched_on", "later_revenue"
    )
    return top(launches, [desc_nulls_last("launch_weight"), "sku"], size, "weight_rank")
