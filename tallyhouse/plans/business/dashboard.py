"""Sales dashboard metrics and ad hoc queries over named measures."""

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators import measures
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.measures import HEADLINE, Filters, Ranking
from tallyhouse.operators.star import (
    MONTH_COLUMNS,
    build_calendar_dim,
    build_sales_for_orders,
    with_calendar,
)
from tallyhouse.plans.datasets import Snapshot
from tallyhouse.session import run_concurrently
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.scratch import staged

PEAK_SEASON_FILTER = {"order_month": DEFAULTS.peak_months}
FILTER_FLAGS = {
    "order_year": "all_years",
    "segment": "all_segments",
    "city": "all_cities",
}
CHARTS = {
    "top_brands": Ranking("brand", "revenue", size=10),
    "thin_margins": Ranking("category", "margin_pct", descending=False),
    "channels": Ranking("channel", "revenue"),
}
# Fact columns used by the measures, plus the date the month is derived from.
MEASURE_INPUT_COLUMNS = (
    "order_id",
    "customer_id",
    "sku",
    "ordered_on",
    "quantity",
    "revenue",
    "margin",
    "returned",
)


def _get_sales_for_filters(snapshot: Snapshot, filters: Filters | None) -> DataFrame:
    """Return the sales fact, joining orders first when they are filtered so the second shuffle has fewer lines."""
    if any(
        name in measures.ORDER_DIMENSIONS and values is not None
        for name, values in (filters or {}).items()
    ):
        return build_sales_for_orders(
            snapshot.booked_orders, snapshot.lines, snapshot.products
        )
    return snapshot.sales_fact


def dashboard_tiles(
    spark: SparkSession,
    data_dir: str,
    years: Collection[int] | None = (2025,),
    segments: Collection[str] | None = ("Boutique", "Drugstore"),
    cities: Collection[str] | None = None,
) -> DataFrame:
    """Compute all dashboard tiles, filtered by year, segment and city. Pass None to disable a filter."""
    filters = {"order_year": years, "segment": segments, "city": cities}
    return measures.dashboard_tiles(
        _get_sales_for_filters(Snapshot(spark, data_dir), filters), filters
    )


def dashboard_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the headline measures for every combination of the three filters, so filtering needs no scan."""
    return measures.filter_cube(Snapshot(spark, data_dir).order_sales, FILTER_FLAGS)


def measure_query(
    spark: SparkSession,
    data_dir: str,
    measure_names: Sequence[str] = HEADLINE,
    dimensions: Sequence[str] = ("segment", "channel", "category"),
    filters: Filters | None = PEAK_SEASON_FILTER,
) -> DataFrame:
    """Aggregate the named measures by ``dimensions`` after applying ``filters``, which default to the peak season."""
    return measures.summarise(
        _get_sales_for_filters(Snapshot(spark, data_dir), filters),
        measure_names,
        dimensions,
        filters,
    )


def measure_ranking(
    spark: SparkSession, data_dir: str, charts: Mapping[str, Ranking] = CHARTS
) -> DataFrame:
    """Compute the ranking for each of ``charts``, with the headline measures. The fact table is built only once."""
    dimensions = {
        name
        for ranking in charts.values()
        for name in (ranking.dimension, *(ranking.filters or {}))
    }
    fact = Snapshot(spark, data_dir).sales_fact
    sales = staged(
        fact.select(
            *(
                name
                for name in fact.columns
                if name in MEASURE_INPUT_COLUMNS or name in dimensions
            )
        )
    )
    ranked = run_concurrently(
        spark, [partial(measures.rank, sales, ranking) for ranking in charts.values()]
    )
    return union_by_name(
        df.select(lit(chart).alias("chart"), "*")
        for chart, df in zip(charts, ranked, strict=True)
    )


def gross_vs_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly gross sales, returns and net revenue to reconcile gross with net."""
    measure_names = ["gross_sold", "returned_value", "unclassified", "net_revenue"]
    return measure_query(spark, data_dir, measure_names, MONTH_COLUMNS, filters=None)


def approx_brand_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order, customer and SKU counts per brand and month. Only the sketches are shuffled."""
    measure_names = ["line_count", "approx_orders", "approx_customers", "approx_skus"]
    return measure_query(
        spark, data_dir, measure_names, ["brand", *MONTH_COLUMNS], filters=None
    )


def top_customers(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` customers by revenue."""
    snapshot = Snapshot(spark, data_dir)
    return measures.top_customers(snapshot.order_sales, snapshot.customers, limit)


def daily_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute revenue, margin and order count for every date in the calendar range and any other date with sales."""
    calendar = build_calendar_dim(
        spark, settings.calendar_start, settings.serving_cut, settings.peak_months
    )
    return with_calendar(
        measures.daily_sales(Snapshot(spark, data_dir).order_sales, calendar),
        settings.peak_months,
    )
