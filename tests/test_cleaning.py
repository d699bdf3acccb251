"""Tests for the cleaning rules and cleaning job steps. All customers and tax IDs are synthetic."""

from dataclasses import replace
from decimal import Decimal

import pytest

from tallyhouse.errors import QualityGateError
from tallyhouse.operators import cleaning
from tallyhouse.plans import tables
from tallyhouse.plans.ingest.cleaning import clean_orders, clean_stock
from tallyhouse.settings import DEFAULTS
from tallyhouse.sources import exports
from tests.building import raw, write_snapshot
from tests.comparing import collect_sorted_rows

ENFORCING_SETTINGS = replace(DEFAULTS, enforce=True)
VALID_ORDER = {
    "order_id": "1",
    "ordered_on": "05/01/2026",
    "status": "Delivered",
    "total_value": "-5",
}


def make_raw_customers(spark, *records):
    rows = (
        dict(zip(("customer_id", "tax_id", "registered_on"), record, strict=True))
        for record in records
    )
    return raw(spark, exports.CUSTOMERS, *rows)


def test_deduplication_keeps_earliest_registration_then_lowest_numeric_id(spark):
    customers = make_raw_customers(
        spark,
        ("3007", "1", "2021-01-01"),
        ("42", "00.000.000/0000-01", "01/01/2021"),
        ("abc", " 01 ", "2021-01-01"),
        ("1", "1", "soon"),
        ("2", "1", "2021-01-02"),
        ("8", None, "2021-01-01"),
        ("9", "exempt", "2021-01-01"),
    )
    deduplicated_rows = collect_sorted_rows(
        cleaning.customers(customers), "customer_id", "duplicate_ids"
    )
    assert deduplicated_rows == [
        ("42", ["1", "2", "3007", "abc"]),
        ("8", []),
        ("9", []),
    ]
    merged_aliases = dict.fromkeys(["1", "2", "3007", "42", "abc"], "42")
    assert dict(
        collect_sorted_rows(cleaning.customer_aliases(customers))
    ) == merged_aliases | {"8": "8", "9": "9"}


def test_cancellation_requires_exact_status_match(spark):
    statuses = ["Cancelled", "cancelled", None]
    orders = raw(
        spark,
        exports.ORDERS,
        *({"status": status, "total_value": "10"} for status in statuses)
    )
    assert collect_sorted_rows(cleaning.orders(orders), "cancelled", "net_value") == [
        (False, 10),
        (True, 0),
        (None, 10),
    ]


def test_abs_quantity_does_not_overflow_on_int_min(spark):
    lines = cleaning.clean_order_lines(
        raw(spark, exports.ORDER_ITEMS, {"quantity": "-2147483648"})
    )
    assert collect_sorted_rows(lines, "returned", "abs_quantity") == [(True, 2**31)]


def test_open_assignment_of_former_seller_is_orphaned(spark):
    sellers = raw(
        spark,
        exports.SELLERS,
        {"seller_id": "gone", "left_on": "2099-01-01"},
        {"seller_id": "here"},
    )
    assignments = raw(
        spark,
        exports.ASSIGNMENTS,
        *({"seller_id": seller} for seller in ("gone", "here", "unknown"))
    )
    flags = collect_sorted_rows(
        cleaning.assignments(assignments, sellers),
        "seller_id",
        "is_current",
        "is_orphaned",
    )
    assert flags == [
        ("gone", False, True),
        ("here", True, False),
        ("unknown", True, False),
    ]


def test_job_writes_table_with_catalog_comments_and_lineage(spark, tmp_path, warehouse):
    clean_orders(
        spark,
        write_snapshot(tmp_path, {exports.ORDERS: [VALID_ORDER]}),
        ENFORCING_SETTINGS,
        warehouse,
    )
    table_name = warehouse.qualified(tables.CLEAN_ORDERS)
    row = spark.table(table_name).first()
    assert (row.net_value, row.source_rows) == (Decimal(-5), 1) and row.processed_at
    assert (
        spark.catalog.getTable(table_name).description
        == tables.CLEAN_ORDERS.description
    )
    column_comments = {
        column.name: column.description
        for column in spark.catalog.listColumns(table_name)
        if column.description
    }
    assert column_comments == tables.CLEAN_ORDERS.columns


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ({"ordered_on": "soon"}, "1 rows break ordered_on_present"),
        ({"status": None}, "1 rows break cancelled_is_zero"),
        ({"total_value": "1.234,56"}, "total_value.*1.234,56"),
    ],
)
def test_enforced_check_failure_preserves_existing_table(
    spark, tmp_path, warehouse, fault, message
):
    clean_orders(
        spark,
        write_snapshot(tmp_path / "good", {exports.ORDERS: [VALID_ORDER]}),
        ENFORCING_SETTINGS,
        warehouse,
    )
    invalid_data_dir = write_snapshot(
        tmp_path / "bad", {exports.ORDERS: [VALID_ORDER | {"order_id": "2"} | fault]}
    )
    with pytest.raises(QualityGateError, match=message):
        clean_orders(spark, invalid_data_dir, ENFORCING_SETTINGS, warehouse)
    assert collect_sorted_rows(warehouse.read(tables.CLEAN_ORDERS), "order_id") == [
        ("1",)
    ]
    assert collect_sorted_rows(
        clean_orders(spark, invalid_data_dir, DEFAULTS, warehouse), "order_id"
    ) == [("2",)]


def test_null_or_blank_number_is_not_a_parse_error(spark, tmp_path):
    stock_rows = [
        {"sku": "A", "snapshot_on": "soon", "balance": balance}
        for balance in (None, " ", "0")
    ]
    cleaned_df = clean_stock(
        spark, write_snapshot(tmp_path, {exports.STOCK: stock_rows}), ENFORCING_SETTINGS
    )
    assert collect_sorted_rows(cleaned_df, "stockout") == [(True,), (None,), (None,)]
