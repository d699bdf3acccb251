"""Product suggestions for sales calls, with stock availability."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from tallyhouse.functions.arithmetic import sum_money
from tallyhouse.functions.sql import columns, literal
from tallyhouse.operators.ranking import first_per_key, top_per_group

LATEST_STOCK_ORDERING = ("-unix_date(snapshot_on)", "balance")


def latest_stock(stock: DataFrame) -> DataFrame:
    """Return the latest stock snapshot per SKU. Same-day ties use the lower balance to avoid overstating stock."""
    snapshots = stock.filter("sku IS NOT NULL").select(
        "sku", "snapshot_on", "balance", "stockout"
    )
    return first_per_key(snapshots, ["sku"], lowest=LATEST_STOCK_ORDERING)


def get_stock_availability(
    product_dim: DataFrame, stock: DataFrame, sku: str | None = None
) -> DataFrame:
    """Return every product, or only ``sku`` if given, with its latest stock snapshot if one exists."""
    products = product_dim if sku is None else product_dim.filter(col("sku") == sku)
    return products.select("sku", "description", "brand", "discontinued").join(
        latest_stock(stock), "sku", "left"
    )


def get_preferred_brands(fact: DataFrame) -> DataFrame:
    """Return each customer's top brand by revenue."""
    brand_revenue = fact.groupBy("customer_id", "brand").agg(
        expr(f"{sum_money('revenue')} AS brand_revenue")
    )
    return first_per_key(
        brand_revenue, ["customer_id"], lowest=["-brand_revenue", "brand"]
    )


def aggregate_purchases(fact: DataFrame) -> DataFrame:
    """Aggregate by customer, brand and SKU. Revenue is net; quantity and last purchase date ignore returned lines."""
    return fact.groupBy("customer_id", "brand", "sku").agg(
        *columns(
            "sum(revenue) AS revenue",
            "sum(quantity) FILTER (WHERE NOT returned) AS past_quantity",
            "max(ordered_on) FILTER (WHERE NOT returned) AS last_bought_on",
        )
    )


def get_lapsed_products(
    purchases: DataFrame, cutoff_date: date, limit: int
) -> DataFrame:
    """Return each customer's top ``limit`` preferred-brand products by quantity, last bought before ``cutoff_date``.

    ``purchases`` is the output of ``aggregate_purchases`` and is read twice.
    """
    lapsed = purchases.filter(f"last_bought_on < {literal(cutoff_date)}")
    preferred = lapsed.join(
        get_preferred_brands(purchases), ["customer_id", "brand"], "left_semi"
    )
    candidates = preferred.select(
        "customer_id", "sku", "past_quantity", "last_bought_on"
    )
    return top_per_group(
        candidates,
        ["customer_id"],
        [desc("past_quantity"), "sku"],
        limit,
        "suggestion_rank",
    )


def with_stock(lapsed: DataFrame, availability: DataFrame) -> DataFrame:
    """Add product details and stock balances from ``get_stock_availability`` to the ``get_lapsed_products`` output."""
    return lapsed.join(availability, "sku").selectExpr(
        "customer_id",
        "suggestion_rank",
        "sku",
        "description",
        "brand",
        "past_quantity",
        "last_bought_on",
        "balance AS stock_balance",
    )
