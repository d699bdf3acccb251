"""Convert raw string exports to typed tables. Customer deduplication is the only step that drops rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr

from tallyhouse.functions import text
from tallyhouse.functions.parsing import (
    INTEGER,
    ISO_DATE,
    LONG_ID,
    MIXED_DATE,
    MONEY,
    PERCENT,
)
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.sources import exports
from tallyhouse.sources.exports import Export

# Source format of each date and numeric column. All other columns remain strings.
COLUMN_FORMATS = {
    exports.PRODUCTS: {
        "list_price": MONEY,
        "unit_cost": MONEY,
        "launched_on": ISO_DATE,
    },
    exports.ORDERS: {"ordered_on": MIXED_DATE, "total_value": MONEY},
    exports.ORDER_ITEMS: {
        "quantity": INTEGER,
        "unit_price": MONEY,
        "discount_pct": PERCENT,
        "gross_value": MONEY,
    },
    exports.PAYMENTS: {
        "instalments": INTEGER,
        "amount": MONEY,
        "fee_pct": PERCENT,
        "net_amount": MONEY,
        "due_on": ISO_DATE,
        "paid_on": ISO_DATE,
    },
    exports.STOCK: {"snapshot_on": ISO_DATE, "balance": INTEGER},
    exports.CUSTOMERS: {"registered_on": MIXED_DATE},
    exports.SELLERS: {
        "hired_on": ISO_DATE,
        "left_on": ISO_DATE,
        "monthly_target": MONEY,
    },
    exports.ASSIGNMENTS: {"started_on": ISO_DATE, "ended_on": ISO_DATE},
    exports.OPPORTUNITIES: {
        "opened_on": ISO_DATE,
        "probability_pct": INTEGER,
        "estimated_value": MONEY,
        "closed_on": ISO_DATE,
        "cycle_days": INTEGER,
    },
    exports.VISITS: {"visited_on": ISO_DATE, "duration_min": INTEGER},
}


def cast_columns(raw_df: DataFrame, export: Export) -> DataFrame:
    """Select the export's columns, parsing dates and numbers according to ``COLUMN_FORMATS``."""
    formats = COLUMN_FORMATS[export]
    return raw_df.selectExpr(
        *(
            f"{formats[name].read(name)} AS {name}" if name in formats else name
            for name in export.columns
        )
    )


def with_lineage(clean_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Add the source row count and the processing timestamp."""
    source_row_count = raw_df.selectExpr("count(*)").scalar()
    return clean_df.withColumns(
        {"source_rows": source_row_count, "processed_at": current_timestamp()}
    )


def _parse_customers(raw_df: DataFrame) -> DataFrame:
    return cast_columns(raw_df, exports.CUSTOMERS).withColumn(
        "tax_id", expr(text.tax_id("tax_id"))
    )


def customers(raw_df: DataFrame) -> DataFrame:
    """Deduplicate customers by tax id, keeping the earliest registration and breaking ties by lowest id.

    Records without a tax id are never merged. ``duplicate_ids`` is the only column that grows with the
    number of duplicates; Spark prunes it unless a downstream query uses it.
    """
    deduplicated = first_per_key(
        _parse_customers(raw_df).selectExpr(
            "*", "IF(tax_id IS NULL, customer_id, NULL) AS unmatched_id"
        ),
        keys=["tax_id", "unmatched_id"],
        lowest=["registered_on", LONG_ID.read("customer_id"), "customer_id"],
        also=["collect_list(customer_id) AS registered_ids"],
    )
    return deduplicated.selectExpr(
        "customer_id",
        "tax_id",
        f"{text.normalize_name('legal_name')} AS legal_name",
        "segment",
        "city",
        "state",
        "district",
        "registered_on",
        "active = 'Y' AS active",
        "sort_array(array_remove(registered_ids, customer_id)) AS duplicate_ids",
    )


def customer_aliases(raw_df: DataFrame) -> DataFrame:
    """Map each ``source_customer_id`` to its canonical ``customer_id``.

    Uses a join rather than exploding ``duplicate_ids``, so it scales to any number of duplicates per customer.
    """
    canonical_ids = customers(raw_df).select("tax_id", "customer_id")
    source_ids = _parse_customers(raw_df).selectExpr(
        "customer_id AS source_customer_id", "tax_id"
    )
    return source_ids.join(canonical_ids, "tax_id", "left").selectExpr(
        "source_customer_id", "coalesce(customer_id, source_customer_id) AS customer_id"
    )


def orders(raw_df: DataFrame) -> DataFrame:
    """Parse order headers, adding a cancellation flag, net value, year and month. Negative totals are valid returns."""
    return cast_columns(raw_df, exports.ORDERS).selectExpr(
        "*",
        "status = 'Cancelled' AS cancelled",
        "IF(status = 'Cancelled', 0, total_value) AS net_value",
        "year(ordered_on) AS order_year",
        "month(ordered_on) AS order_month",
    )


def resolve_customers(clean_orders: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map each order to its canonical customer id; ``resolution`` is 'direct', 'merged' or 'unknown'."""
    return (
        clean_orders.withColumnRenamed("customer_id", "source_customer_id")
        .join(aliases, "source_customer_id", "left")
        .selectExpr(
            "*",
            "CASE WHEN customer_id = source_customer_id THEN 'direct' "
            "WHEN customer_id IS NOT NULL THEN 'merged' ELSE 'unknown' END AS resolution",
        )
    )


def products(raw_df: DataFrame) -> DataFrame:
    """Parse the product catalogue's prices, launch date and active flag."""
    return cast_columns(raw_df, exports.PRODUCTS).withColumn(
        "active", expr("active = 'Y'")
    )


def clean_order_lines(raw_df: DataFrame) -> DataFrame:
    """Parse order lines and flag returns. Needs no joins, so it also works on streaming DataFrames."""
    return cast_columns(raw_df, exports.ORDER_ITEMS).selectExpr(
        "item_id",
        "order_id",
        "sku",
        "quantity",
        "quantity < 0 AS returned",
        "abs(CAST(quantity AS BIGINT)) AS abs_quantity",
        "unit_price",
        "discount_pct",
        "gross_value",
    )


def order_items(raw_df: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Clean order lines, setting ``discontinued`` only where the catalogue explicitly marks the product inactive."""
    lines = clean_order_lines(raw_df)
    discontinued_skus = broadcast_if_small(
        raw_products.filter("active = 'N'").selectExpr("sku", "true AS withdrawn")
    )
    return lines.join(discontinued_skus, "sku", "left").selectExpr(
        *lines.columns, "withdrawn IS NOT NULL AS discontinued"
    )


def sellers(raw_df: DataFrame) -> DataFrame:
    """Parse sellers' employment dates and monthly targets."""
    return cast_columns(raw_df, exports.SELLERS)


def assignments(raw_df: DataFrame, raw_sellers: DataFrame) -> DataFrame:
    """Parse assignments and flag open ones as current, or as orphaned if the seller has left."""
    former_sellers = (
        sellers(raw_sellers)
        .filter("left_on IS NOT NULL")
        .select("seller_id", "left_on")
    )
    return (
        cast_columns(raw_df, exports.ASSIGNMENTS)
        .join(former_sellers, "seller_id", "left")
        .selectExpr(
            *exports.ASSIGNMENTS.columns,
            "ended_on IS NULL AND left_on IS NULL AS is_current",
            "ended_on IS NULL AND left_on IS NOT NULL AS is_orphaned",
        )
    )


def opportunities(raw_df: DataFrame) -> DataFrame:
    """Parse sales opportunities and derive the ``won`` and ``lost`` flags from the stage."""
    return cast_columns(raw_df, exports.OPPORTUNITIES).selectExpr(
        "*", "stage = 'Closed won' AS won", "stage = 'Closed lost' AS lost"
    )


def visits(raw_df: DataFrame) -> DataFrame:
    """Parse customer visit dates and durations."""
    return cast_columns(raw_df, exports.VISITS)


def payments(raw_df: DataFrame) -> DataFrame:
    """Parse payment amounts and dates. The source status is preserved even if it conflicts with the dates."""
    return cast_columns(raw_df, exports.PAYMENTS)


def stock(raw_df: DataFrame) -> DataFrame:
    """Parse stock snapshots. The source's stock-out flag is unreliable, so it is recomputed from the balance."""
    return cast_columns(raw_df, exports.STOCK).selectExpr(
        "snapshot_on", "sku", "balance", "balance = 0 AS stockout"
    )
