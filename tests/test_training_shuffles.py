"""Tests that training computes features once and minimises the number of shuffles and shuffled columns."""

from dataclasses import replace
from unittest.mock import patch

import pytest

from tallyhouse.operators import evaluation, features
from tallyhouse.operators.features import FEATURES
from tallyhouse.plans.model import rules
from tallyhouse.plans.model.features import training_set
from tallyhouse.settings import DEFAULTS, ModelSettings
from tests.building import build_raw_tables, write_snapshot
from tests.comparing import (
    get_physical_plan,
    collect_sorted_rows,
    get_shuffled_columns,
    count_shuffled_rows,
)

FAST_SETTINGS = replace(
    DEFAULTS,
    model=ModelSettings(trees=2, depth=2, min_leaf_rows=5, folds=3, shuffles=2),
)
MINIMAL_LINE_COLUMNS = {"customer_id", "ordered_on", "sku", "gross_value"}


def customers(spark, num_rows: int = 600):
    feature_exprs = (
        f"pmod(xxhash64(id, '{name}'), 100) AS {name}" for name in FEATURES
    )
    df = spark.range(num_rows, numPartitions=2).selectExpr(
        "string(id) AS customer_id", *feature_exprs
    )
    return df.selectExpr("*", "int(recency_days + order_count < 70) AS bought_7d")


@pytest.fixture
def shop_dir(tmp_path):
    sales = (
        {"customer_id": str(number), "ordered_on": "2026-07-01"}
        for number in range(1, 9)
    )
    return write_snapshot(tmp_path / "shop", build_raw_tables(*sales))


@pytest.fixture
def moved_by_customer(monkeypatch):
    """Record the order line columns in each product mix shuffle, lowering the task size to force a shuffle."""
    shuffled_columns, original_mix = [], features._mix

    def spy_mix(lines, cutoffs):
        result = original_mix(lines, cutoffs)
        shuffled_columns.extend(
            get_shuffled_columns([get_physical_plan(result, "formatted")])
        )
        return result

    monkeypatch.setattr(features, "LINES_PER_TASK", 2)
    monkeypatch.setattr(features, "_mix", spy_mix)
    return shuffled_columns


def test_feature_screening_shuffles_order_lines_without_product_attributes(
    spark, shop_dir, moved_by_customer
):
    assert rules.approx_rule_auc(spark, shop_dir).count() == len(FEATURES)
    assert moved_by_customer == [MINIMAL_LINE_COLUMNS]


@pytest.fixture
def moved_after_sorting(monkeypatch):
    """Record the shuffles of customer rows that follow the sort in each `with_position` call."""
    shuffles_per_call = []
    original_with_position = evaluation.with_position

    def spy_with_position(*args, **kwargs):
        result = original_with_position(*args, **kwargs)
        shuffles_per_call.append(
            [
                columns
                for columns in get_shuffled_columns(
                    [get_physical_plan(result, "formatted")]
                )
                if "customer_id" in columns
            ]
        )
        return result

    for module in ("evaluation", "propensity", "scores"):
        monkeypatch.setattr(
            f"tallyhouse.operators.{module}.with_position", spy_with_position
        )
    return shuffles_per_call


def test_feature_screening_counts_only_potentially_skewed_customers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(features, "LINES_PER_TASK", 200)
    sales = ({"customer_id": str(max(number, 300))} for number in range(1, 2300))
    with patch.object(features, "staged", wraps=features.staged) as spy_staged:
        auc_df = rules.approx_rule_auc(
            spark, write_snapshot(tmp_path, build_raw_tables(*sales))
        )
    assert collect_sorted_rows(
        auc_df.filter("feature = 'gap_stddev_days'"), "null_count"
    ) == [(2000,)]
    (skewed_customers,) = spy_staged.call_args.args
    assert (
        collect_sorted_rows(skewed_customers) == [("300",)]
        and count_shuffled_rows(skewed_customers) < 1000
    )
