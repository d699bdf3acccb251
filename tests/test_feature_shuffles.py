"""Tests that features shuffle each order line once and never send all of a skewed customer's lines to one task."""

from datetime import date
from unittest.mock import patch

import pytest

from tallyhouse.operators import features
from tests.comparing import (
    get_physical_plan,
    collect_sorted_rows,
    get_shuffled_columns,
    count_shuffled_rows,
)

CUTOFF_DATE = date(2026, 8, 31)


def make_sales(spark, customer_id_expr: str):
    return spark.range(3000, numPartitions=4).selectExpr(
        f"CAST({customer_id_expr} AS STRING) AS customer_id",
        "CAST(nullif(id % 37, 0) AS STRING) AS sku",
        "CAST(nullif(id % 7, 0) AS STRING) AS brand",
        "CAST(nullif(id % 11, 0) AS STRING) AS category",
        "CAST(nullif(id % 13, 0) - 3 AS DECIMAL(18,2)) AS revenue",
        "IF(id % 97 = 0, DATE'2026-08-01', NULL) AS launched_on",
        "date_add(DATE'2026-08-01', CAST(id % 41 AS INT)) AS ordered_on",
    )


@pytest.mark.parametrize(
    "customer, added_up_first", [("id % 100", 0), ("IF(id % 3 = 0, 0, id % 100)", 1)]
)
def test_only_skewed_customers_are_preaggregated_before_shuffle(
    spark, monkeypatch, customer, added_up_first
):
    sales = make_sales(spark, customer)
    expected = collect_sorted_rows(
        features.build_product_mix_features(sales, CUTOFF_DATE)
    )
    monkeypatch.setattr(features, "LINES_PER_TASK", 200)
    product_mix_df = features.build_product_mix_features(sales, CUTOFF_DATE)
    shuffles = get_shuffled_columns([get_physical_plan(product_mix_df, "formatted")])
    assert sum("sku" in columns for columns in shuffles) == 1
    assert sum("facet" in columns for columns in shuffles) == added_up_first
    assert collect_sorted_rows(product_mix_df) == expected


def test_skew_detection_is_exact_without_shuffling_a_row_per_customer(
    spark, monkeypatch
):
    sales = make_sales(
        spark, "CASE WHEN id < 101 THEN 0 WHEN id < 201 THEN 1 ELSE id END"
    )
    monkeypatch.setattr(features, "LINES_PER_TASK", 100)
    with patch.object(features, "staged", wraps=features.staged) as staged_spy:
        assert (
            features.build_product_mix_features(sales, date(2027, 1, 1)).count() == 2801
        )
    (skewed_customers,) = staged_spy.call_args.args
    assert collect_sorted_rows(skewed_customers) == [("0",)]
    assert count_shuffled_rows(skewed_customers) < 2801 / 2
