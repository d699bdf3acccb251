"""Tests for the sales fact table, marts, views and measures, using handwritten sales data."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.operators.cleaning import resolve_customers
from tallyhouse.operators.star import booked_orders, build_calendar_dim, sales_fact
from tallyhouse.plans.business import dashboard, views
from tallyhouse.plans.datasets import Snapshot
from tallyhouse.settings import DEFAULTS
from tallyhouse.sources.warehouse import Warehouse
from tests.building import get_data_file_mtimes, build_raw_tables, write_snapshot
from tests.comparing import collect_sorted_rows


@pytest.fixture
def sold(tmp_path):
    return lambda *sales: write_snapshot(
        tmp_path / "snapshot", build_raw_tables(*sales)
    )


def test_decimal_overflow_returns_null_without_raising(spark, sold):
    max_amount = "9999999999999999.99"
    data_dir = sold(
        {"sku": "A", "quantity": "2", "unit_cost": max_amount},
        {"sku": "B", "quantity": "-1", "gross_value": max_amount},
        {"sku": "C"},
    )
    fact_rows = collect_sorted_rows(
        Snapshot(spark, data_dir).sales_fact, "sku", "cost", "margin"
    )
    assert fact_rows == [("A", None, None), ("B", -4, None), ("C", 4, 6)]


def test_duplicate_customer_orders_are_included_after_alias_resolution(spark, sold):
    snapshot = Snapshot(
        spark,
        sold({"customer_id": "1", "tax_id": "5"}, {"customer_id": "2", "tax_id": "05"}),
    )
    resolved_orders = booked_orders(
        resolve_customers(snapshot.orders, snapshot.customer_aliases),
        snapshot.customers,
    )
    assert collect_sorted_rows(snapshot.sales_fact, "customer_id", "revenue") == [
        ("1", 10)
    ]
    assert collect_sorted_rows(
        sales_fact(snapshot.valued_lines, resolved_orders), "customer_id", "revenue"
    ) == [("1", 10), ("1", 10)]


def test_pre_launch_sales_count_only_toward_total_revenue(spark, sold):
    revenue_by_day = {
        "2025-12-31": "1",
        "2026-01-01": "10",
        "2026-05-01": "100",
        "2026-05-02": "1000",
        None: "10000",
    }
    data_dir = sold(
        *(
            {"launched_on": "2026-01-01", "ordered_on": day, "gross_value": value}
            for day, value in revenue_by_day.items()
        )
    )
    revenues = collect_sorted_rows(
        views.launch_effect(spark, data_dir),
        "launch_revenue",
        "later_revenue",
        "total_revenue",
    )
    assert revenues == [(110, 1000, 11111)]


def test_inactivity_is_relative_to_latest_order_across_all_customers(spark, sold):
    data_dir = sold(
        {"customer_id": "1", "ordered_on": "2025-02-28", "total_value": "30"},
        {"customer_id": "1", "ordered_on": "2025-05-31", "total_value": "60"},
        {"customer_id": "2", "ordered_on": "2025-06-01", "total_value": "5"},
        {"customer_id": "3", "ordered_on": "2025-08-30", "status": "Cancelled"},
    )
    columns = ("customer_id", "days_since_order", "monthly_value")
    assert collect_sorted_rows(views.customers_at_risk(spark, data_dir), *columns) == [
        ("1", 91, 30)
    ]
    lower_threshold_settings = replace(DEFAULTS, silence_days=89)
    assert collect_sorted_rows(
        views.customers_at_risk(spark, data_dir, lower_threshold_settings), *columns
    ) == [("1", 91, 30), ("2", 90, None)]


@pytest.mark.parametrize("view", views.VIEWS, ids=lambda view: view.entry.name)
@pytest.mark.parametrize("with_target", [False, True])
def test_view_job_publishes_view_with_catalog_comments(
    spark, sold, warehouse, monkeypatch, view, with_target
):
    monkeypatch.setattr(Warehouse, "scratch", lambda _: warehouse)
    data_dir = sold({"category": "Soap"})
    view_name = warehouse.qualified(view.entry)
    result = getattr(views, view.entry.name)(
        spark, data_dir, target=warehouse if with_target else None
    )
    assert (
        collect_sorted_rows(spark.table(view_name))
        == collect_sorted_rows(result)
        == collect_sorted_rows(view.rows(Snapshot(spark, data_dir), DEFAULTS))
    )
    assert {
        column.name: column.metadata["comment"]
        for column in spark.table(view_name).schema
    } == view.entry.columns
    catalog_entry = spark.catalog.getTable(view_name)
    assert (catalog_entry.tableType, catalog_entry.description) == (
        "VIEW",
        view.entry.description,
    )


def test_publishing_view_does_not_rewrite_existing_tables(spark, sold, warehouse):
    data_dir = sold({"category": "Soap"})
    views.launch_effect(spark, data_dir, target=warehouse)
    views.stockout_by_brand(spark, data_dir, target=warehouse)
    mtimes_before = get_data_file_mtimes(warehouse)
    views.stockout_by_brand(spark, data_dir, target=warehouse)
    assert collect_sorted_rows(
        views.category_margin(spark, data_dir, target=warehouse)
    ) == [("Soap", 10, 6, Decimal("0.6"), 1)]
    assert get_data_file_mtimes(warehouse) == mtimes_before


def test_calendar_dim_has_one_row_per_day(spark):
    days = collect_sorted_rows(
        build_calendar_dim(spark, date(2024, 2, 28), date(2024, 4, 1), [4])
    )
    assert len(days) == 34
    assert days[1] == (date(2024, 2, 29), 2024, 2, "February", 1, "Thursday", False)
    assert days[-1] == (date(2024, 4, 1), 2024, 4, "April", 2, "Monday", True)


def test_daily_sales_reconcile_with_fact_including_null_and_out_of_range_dates(
    spark, sold
):
    data_dir = sold(
        *(
            {"ordered_on": day}
            for day in ("2024-08-31", "2025-01-01", "2025-01-01", "2026-09-01", None)
        )
    )
    daily_sales_df = dashboard.daily_sales(spark, data_dir)
    assert daily_sales_df.count() == 733
    assert collect_sorted_rows(
        daily_sales_df.filter("order_count > 0"),
        "calendar_date",
        "calendar_year",
        "revenue",
        "margin",
    ) == [
        (date(2024, 8, 31), 2024, 10, 6),
        (date(2025, 1, 1), 2025, 20, 12),
        (date(2026, 9, 1), 2026, 10, 6),
        (None, None, 10, 6),
    ]


def test_measure_query_supports_dimensions_and_filters(spark, sold):
    data_dir = sold(
        {"order_id": "1", "sku": "A", "brand": "O'Hara"},
        {
            "order_id": "1",
            "sku": "B",
            "brand": "O'Hara",
            "quantity": "-1",
            "gross_value": "-4",
        },
        {"order_id": "2", "sku": "C", "brand": "Zed"},
    )
    result = dashboard.measure_query(
        spark,
        data_dir,
        ["avg_ticket", "gross_sold"],
        ["month"],
        {"brand": "O'Hara", "city": None},
    )
    assert collect_sorted_rows(result) == [(date(2026, 1, 1), 6.0, 10)]
    assert collect_sorted_rows(
        dashboard.measure_query(spark, data_dir, ["order_count", "pieces"], [], None)
    ) == [(2, 3)]


@pytest.mark.parametrize(
    ("request_", "message"),
    [
        ((["profit"], [], None), "unknown measure: profit"),
        ((["revenue"], ["planet"], None), "unknown dimension: planet"),
        ((["revenue"], [], {"1=1 OR brand": "x"}), "unknown dimension: 1=1"),
        (([], ["brand"], None), "at least one measure"),
    ],
)
def test_measure_query_rejects_invalid_requests(spark, empty_dir, request_, message):
    with pytest.raises(ValueError, match=message):
        dashboard.measure_query(spark, empty_dir, *request_)


def test_each_dashboard_tile_reconciles_with_unfiltered_fact(spark, awkward_dir):
    (total_revenue,) = (
        Snapshot(spark, awkward_dir).sales_fact.selectExpr("sum(revenue)").first()
    )
    tiles = (
        dashboard.dashboard_tiles(spark, awkward_dir, years=None, segments=None)
        .groupBy("tile")
        .sum("revenue")
    )
    assert dict(collect_sorted_rows(tiles)) == dict.fromkeys(
        ["total", "month", "brand", "category", "channel"], total_revenue
    )
