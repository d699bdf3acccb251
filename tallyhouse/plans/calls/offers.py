"""Jobs for product suggestions and stock availability."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators import suggestions
from tallyhouse.plans.datasets import Snapshot
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.scratch import staged

SUGGESTIONS_PER_CUSTOMER = 5


def build_restock_suggestions(
    sales: DataFrame, settings: Settings, size: int
) -> DataFrame:
    """Suggest products a customer has not reordered for ``silence_days``, scanning the ``sales`` fact rows once."""
    lapse_cutoff = settings.serving_cut - timedelta(days=settings.silence_days)
    return suggestions.get_lapsed_products(
        staged(suggestions.aggregate_purchases(sales)), lapse_cutoff, size
    )


def preferred_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top brand by lifetime revenue."""
    return suggestions.get_preferred_brands(Snapshot(spark, data_dir).sales_fact)


def suggest_products(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    customer_id: str | None = None,
) -> DataFrame:
    """Return restock suggestions with current stock levels, optionally filtered by ``customer_id``."""
    data = Snapshot(spark, data_dir)
    sales = (
        data.sales_fact
        if customer_id is None
        else data.sales_fact.filter(col("customer_id") == customer_id)
    )
    suggested_products = build_restock_suggestions(
        sales, settings, SUGGESTIONS_PER_CUSTOMER
    )
    # Spark can split a skewed SKU partition only if the other side of the join isn't already partitioned by SKU.
    return suggestions.with_stock(
        suggested_products,
        staged(suggestions.get_stock_availability(data.product_dim, data.stock)),
    )


def stock_availability(
    spark: SparkSession, data_dir: str, sku: str | None = None
) -> DataFrame:
    """Return the latest stock level for each product, optionally filtered by ``sku``."""
    data = Snapshot(spark, data_dir)
    return suggestions.get_stock_availability(data.product_dim, data.stock, sku)
