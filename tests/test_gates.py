"""Tests that quality gates detect violations and raise only when enforcement is enabled."""

from dataclasses import replace
from decimal import Decimal

import pytest

from tallyhouse.errors import QualityGateError
from tallyhouse.operators import checks
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.plans.datasets import Snapshot
from tallyhouse.plans.quality import diagnostics, gates
from tallyhouse.settings import DEFAULTS
from tests.building import build_raw_tables, write_snapshot
from tests.comparing import get_physical_plan, collect_sorted_rows, get_shuffled_columns

ENFORCING_SETTINGS = replace(DEFAULTS, enforce=True, volume_band=(1, 5))
VALID_SALE = {"total_value": "10", "tax_id": "1", "registered_on": "2020-01-01"}


def get_failed_checks(report) -> list[str]:
    return sorted(row[0] for row in report.collect() if not row.passed)


def test_valid_data_passes_unless_control_total_differs(spark, tmp_path):
    data_dir = write_snapshot(tmp_path, build_raw_tables(VALID_SALE, VALID_SALE))
    assert (
        gates.quality_gate(
            spark, data_dir, replace(ENFORCING_SETTINGS, control_total=Decimal(20))
        ).count()
        == 10
    )
    assert gates.constraint_violations(spark, data_dir, ENFORCING_SETTINGS).isEmpty()
    with pytest.raises(
        QualityGateError,
        match="revenue_matches_control, computed=20.00, expected_min=20.01",
    ):
        gates.quality_gate(
            spark, data_dir, replace(ENFORCING_SETTINGS, control_total=Decimal("20.01"))
        )


def test_inconsistent_tables_fail_quality_checks(spark, tmp_path):
    snapshot = Snapshot(
        spark,
        write_snapshot(
            tmp_path,
            build_raw_tables(
                VALID_SALE, VALID_SALE | {"customer_id": "2", "tax_id": "2"}
            ),
        ),
    )
    first_customer_df = snapshot.customers.filter("customer_id = '1'")
    report = checks.run_quality_checks(
        snapshot.sales_fact,
        snapshot.orders.limit(1),
        first_customer_df.union(first_customer_df),
        snapshot.sales_fact.limit(1),
        (1, 5),
    )
    expected = [
        "mart_matches_fact",
        "no_orphan_customers",
        "no_orphan_orders",
        "revenue_reconciles",
        "tax_id_unique",
    ]
    assert get_failed_checks(report) == expected


def test_violations_are_counted_per_constraint(spark, tmp_path):
    data_dir = write_snapshot(
        tmp_path, build_raw_tables(*[VALID_SALE | {"quantity": "0"}] * 2)
    )
    with pytest.raises(
        QualityGateError, match="constraint_name=quantity_positive, count=2"
    ):
        gates.constraint_violations(spark, data_dir, ENFORCING_SETTINGS)


def test_queue_checks_validate_reason_row_count_and_score_range(spark):
    queue = create_local_dataframe(
        spark,
        [("overdue", 0.0), ("lapsed", 1.0), (" ", 1.01), (None, -0.1)],
        "reason STRING, score DOUBLE",
    )
    assert get_failed_checks(checks.run_queue_checks(queue.limit(2), 2)) == []
    assert collect_sorted_rows(checks.run_queue_checks(queue, 5)) == [
        ("reason_present", 2, 0, False),
        ("row_count", 4, 5, False),
        ("score_in_range", 2, 0, False),
    ]


@pytest.mark.parametrize(
    ("metrics", "expected"),
    [
        ((0.8, 0.7, None, 0.6, 2.5), []),
        ((0.74, 0.6, None, 0.7, 2.49), ["beats_rules", "lift"]),
        ((0.99, 0.7, 0.7, 0.7, 9.0), ["no_leak"]),
        ((0.8, None, None, None, None), ["beats_rules", "lift"]),
    ],
)
def test_model_checks_apply_metric_thresholds(spark, metrics, expected):
    schema = "auc DOUBLE, baseline_recency DOUBLE, baseline_value DOUBLE, baseline_delay DOUBLE, lift DOUBLE"
    assert (
        get_failed_checks(
            checks.run_model_checks(
                create_local_dataframe(spark, [metrics], schema), DEFAULTS.thresholds
            )
        )
        == expected
    )


def test_diagnostics_list_every_column_for_empty_input(spark, empty_dir):
    assert [
        row[2:]
        for row in collect_sorted_rows(diagnostics.unreadable_values(spark, empty_dir))
    ] == [(0, 0, 0, None)] * 30
    assert [
        row[2:]
        for row in collect_sorted_rows(diagnostics.orphan_keys(spark, empty_dir))
    ] == [(0, 0, 0, 0)] * 13


def test_orphan_keys_are_counted_without_shuffling_amounts(spark, tmp_path):
    snapshot = Snapshot(spark, write_snapshot(tmp_path, build_raw_tables(VALID_SALE)))
    foreign_keys = [
        ("0", "1"),
        ("0", "1"),
        ("0", "7"),
        ("9", "1"),
        ("9", "1"),
        (None, None),
    ]
    fact_df = create_local_dataframe(
        spark, foreign_keys, "order_id STRING, customer_id STRING"
    )
    fact_df = fact_df.selectExpr("*", "1BD AS revenue", "false AS returned")
    report = checks.run_quality_checks(
        fact_df,
        snapshot.orders.union(snapshot.orders),
        snapshot.customers,
        fact_df,
        (1, 5),
    )
    order_shuffles = [
        columns
        for columns in get_shuffled_columns([get_physical_plan(report, "formatted")])
        if "order_id" in columns
    ]
    assert order_shuffles == [{"order_id", "count"}]
    computed_by_check = dict(collect_sorted_rows(report, "check_name", "computed"))
    assert [
        computed_by_check[name]
        for name in ("fact_volume", "no_orphan_orders", "no_orphan_customers")
    ] == [6, 3, 2]
