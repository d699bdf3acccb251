"""The conformed dimensions and the sales fact table.

Customers, products and orders all grow with the business, so a join side is only broadcast after a size check.
Otherwise Spark uses a shuffle join and splits skewed partitions.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, struct

from tallyhouse.functions.sql import columns, literal, is_in
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import broadcast_if_small, can_broadcast

MONTH_COLUMNS = ("order_year", "order_month")
ORDER_ATTRIBUTES = (
    "customer_id",
    "seller_id",
    "ordered_on",
    *MONTH_COLUMNS,
    "channel",
    "legal_name",
    "segment",
    "city",
)
FACT_COLUMNS = (
    "item_id order_id customer_id seller_id sku ordered_on order_year order_month channel legal_name segment "
    "city category brand scent_family quantity unit_price revenue cost margin returned"
).split()
ORDER_TOTALS = (
    "count(*) AS line_count",
    "sum(revenue) AS revenue",
    "sum(margin) AS margin",
)

# Up to this many lines, the fact table is shuffled a second time, by month, to avoid writing many small files.
MAX_REGROUPED_LINES = 2_000_000
# Maximum fact rows one task can sort by month in memory.
MAX_SORTED_LINES = 1_000_000
# Maximum fact rows one task can aggregate in memory, even if every key is distinct.
MAX_SUMMED_LINES = 2_000_000


def customer_dim(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the customer dimension with a summary of each customer's orders.

    ``days_since_order`` is relative to the latest order in the data, not the run date, so reruns are reproducible.
    """
    order_summary = (
        orders.filter("NOT cancelled")
        .groupBy("customer_id")
        .agg(
            *columns(
                "min(ordered_on) AS first_order_on",
                "max(ordered_on) AS last_order_on",
                "count(*) AS order_count",
                "sum(net_value) AS revenue",
            )
        )
    )
    latest_order_date = orders.selectExpr("max(ordered_on)").scalar()
    return (
        customers.join(order_summary, "customer_id", "left")
        .selectExpr(
            *"customer_id tax_id legal_name segment city state registered_on first_order_on last_order_on".split(),
            "coalesce(order_count, 0) AS order_count",
            "coalesce(revenue, 0) AS revenue",
        )
        .withColumn("days_since_order", datediff(latest_order_date, "last_order_on"))
    )


def product_dim(products: DataFrame) -> DataFrame:
    """Build the product dimension, including products with no sales."""
    return products.selectExpr(
        *"sku description category brand scent_family unit_cost list_price launched_on".split(),
        "NOT active AS discontinued",
    )


def build_seller_dim(sellers: DataFrame) -> DataFrame:
    """Build the seller dimension. A seller is active if ``left_on`` is null."""
    return sellers.selectExpr(
        "seller_id",
        "seller_name",
        "territory",
        "monthly_target",
        "left_on IS NULL AS active",
    )


def build_calendar_dim(
    spark: SparkSession, start: date, end: date, peak_months: Sequence[int]
) -> DataFrame:
    """Build the calendar dimension: one row per day from ``start`` to ``end`` inclusive, with a peak season flag."""
    days = spark.range((end - start).days + 1, numPartitions=1)
    return with_calendar(
        days.selectExpr(
            f"date_add({literal(start)}, CAST(id AS INT)) AS calendar_date"
        ),
        peak_months,
    )


def with_calendar(df: DataFrame, peak_months: Sequence[int]) -> DataFrame:
    """Return ``calendar_date``, its derived attributes (all null for a null date), then the remaining columns."""
    return df.selectExpr(
        "calendar_date",
        "year(calendar_date) AS calendar_year",
        "month(calendar_date) AS calendar_month",
        "date_format(calendar_date, 'MMMM') AS month_name",
        "quarter(calendar_date) AS calendar_quarter",
        "date_format(calendar_date, 'EEEE') AS weekday_name",
        f"{is_in('month(calendar_date)', peak_months)} AS is_peak",
        *df.drop("calendar_date").columns,
    )


def booked_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the orders that count as sales: explicitly not cancelled, and matching a surviving customer record."""
    customer_lookup = customers.select("customer_id", "legal_name", "segment", "city")
    return (
        orders.filter("NOT cancelled")
        .join(customer_lookup, "customer_id")
        .select("order_id", *ORDER_ATTRIBUTES)
    )


def _select_product_lookup(products: DataFrame) -> DataFrame:
    return products.select(
        "sku", "category", "brand", "scent_family", "launched_on", "unit_cost"
    )


def can_broadcast_products(products: DataFrame) -> bool:
    """Return whether ``valued_lines`` can broadcast the product lookup and avoid shuffling the lines."""
    return can_broadcast(_select_product_lookup(products))


def valued_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Inner-join order lines to products and add revenue, cost and margin. Amounts that overflow are null."""
    return lines.join(
        broadcast_if_small(_select_product_lookup(products)), "sku"
    ).selectExpr(
        "*",
        "gross_value AS revenue",
        "try_cast(quantity * unit_cost AS DECIMAL(18,2)) AS cost",
        "try_cast(gross_value - try_cast(quantity * unit_cost AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS margin",
    )


def sales_fact(
    lines: DataFrame, orders: DataFrame, extra: Sequence[str] = ()
) -> DataFrame:
    """Build the sales fact from ``valued_lines`` and ``booked_orders``, with one row per sold or returned line.

    Customers are joined to the orders first, so the much larger lines table is never shuffled by customer.
    """
    return lines.join(orders, "order_id").select(*FACT_COLUMNS, *extra)


def build_sales_for_orders(
    orders: DataFrame, lines: DataFrame, products: DataFrame, extra: Sequence[str] = ()
) -> DataFrame:
    """Build the fact rows for a subset of ``booked_orders``. Other lines are dropped before the product join."""
    return valued_lines(lines.join(orders, "order_id"), products).select(
        *FACT_COLUMNS, *extra
    )


def build_all_sales(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    extra: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Build all ``sales_fact`` rows. Products are joined last if broadcastable, so their columns aren't shuffled.

    ``tasks`` sets the number of partitions for the join of lines to orders. By default, Spark chooses it.
    """

    def repartition(df: DataFrame) -> DataFrame:
        return df.repartition(tasks, "order_id") if tasks else df

    if can_broadcast_products(products):
        return build_sales_for_orders(
            repartition(orders), repartition(lines), products, extra
        )
    return sales_fact(
        repartition(valued_lines(lines, products)), repartition(orders), extra
    )


def _estimate_sort_partitions(lines: DataFrame, line_count: int) -> int | None:
    """Estimate the partition count needed to sort the fact table without spilling, or return None to let Spark choose.

    Returns None if the session already has enough shuffle partitions, or if a sample shows an order too large
    for one task: Spark only splits skewed keys in shuffles it plans itself, not in an explicit repartition.
    """
    num_partitions = -(-line_count // MAX_SORTED_LINES)
    if num_partitions <= int(
        lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return None
    fraction = min(1000 / MAX_SORTED_LINES, 1.0)
    sample_counts = (
        lines.select("order_id")
        .dropna()
        .sample(fraction, seed=0)
        .groupBy("order_id")
        .count()
    )
    return (
        num_partitions
        if sample_counts.filter(f"count > {fraction * MAX_SORTED_LINES}").isEmpty()
        else None
    )


def build_partitioned_sales(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the ``sales_fact`` rows, distributed for a write partitioned by month.

    The order join already distributes a large fact table evenly, so it is written as is, one file per task and month.
    A small one is rebalanced by month, before the product join if that can be broadcast, to keep shuffled rows narrow.
    Order attributes are packed into one struct, which compresses well in the shuffle when repeated.
    """
    if (line_count := lines.count()) > MAX_REGROUPED_LINES:
        return build_all_sales(
            orders, lines, products, tasks=_estimate_sort_partitions(lines, line_count)
        )
    if not can_broadcast_products(products):
        return sales_fact(valued_lines(lines, products), orders).hint(
            "rebalance", *MONTH_COLUMNS
        )
    header = struct(
        "order_id", *(name for name in ORDER_ATTRIBUTES if name not in MONTH_COLUMNS)
    ).alias("header")
    line_columns = "returned quantity unit_price gross_value item_id sku".split()
    sales = lines.join(orders, "order_id").select(*MONTH_COLUMNS, *line_columns, header)
    return valued_lines(
        sales.hint("rebalance", *MONTH_COLUMNS).select("*", "header.*"), products
    ).select(*FACT_COLUMNS)


def read_fact_by_month(fact: DataFrame) -> DataFrame:
    """Read a stored fact table so that each large month gets its own input partitions, without a shuffle.

    Spark packs similarly sized files from any month into one task. Keys rarely repeat within a month in such a
    task, so partial aggregation would barely reduce the data shuffled for monthly totals.
    """
    month_counts = (
        fact.groupBy(*MONTH_COLUMNS)
        .count()
        .filter(f"count > {MAX_SUMMED_LINES // 4}")
        .collect()
    )
    partition_counts = {
        tuple(month): -(-row_count // MAX_SUMMED_LINES)
        for *month, row_count in month_counts
    }
    large_months = (
        fact.filter(partition_filter_for_months([month])).coalesce(n)
        for month, n in partition_counts.items()
    )
    return union_by_name(
        [
            *large_months,
            fact.filter(f"NOT ({partition_filter_for_months(partition_counts)})"),
        ]
    )


def aggregate_order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate the output of ``valued_lines`` by order."""
    return lines.groupBy("order_id").agg(*columns(*ORDER_TOTALS))


def order_sales(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute sales per order from ``valued_lines`` and ``booked_orders``, without building the fact table.

    Lines are pre-aggregated before the shuffle, and consumers can count rows instead of distinct orders.
    """
    return orders.join(aggregate_order_totals(lines), "order_id")


def aggregate_fact_by_order(fact: DataFrame, *attributes: str) -> DataFrame:
    """Derive ``order_sales`` rows from an existing fact table, shuffling only the requested ``ORDER_ATTRIBUTES``."""
    return fact.groupBy("order_id", *attributes).agg(*columns(*ORDER_TOTALS))


def partition_filter_through(end: date) -> str:
    """Return a fact table partition filter for all months up to and including the month of ``end``."""
    return f"order_year < {end.year} OR (order_year = {end.year} AND order_month <= {end.month})"


def partition_filter_for_months(months: Iterable[Sequence[int | None]]) -> str:
    """Return a null-safe fact table partition filter for the given (year, month) pairs."""
    predicates = (
        f"(order_year <=> {literal(year)} AND order_month <=> {literal(month)})"
        for year, month in months
    )
    return " OR ".join(predicates) or "false"
