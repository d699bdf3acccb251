"""Tests for customer feature edge cases and point-in-time correctness."""

import statistics
from datetime import date

import pytest

from tallyhouse.operators.features import FEATURES
from tallyhouse.plans.datasets import Snapshot, StagedSnapshot
from tallyhouse.sources import exports
from tests import awkward
from tests.building import build_raw_tables, write_snapshot
from tests.comparing import collect_sorted_rows

CUTOFF_DATE = date(2026, 8, 1)


def compute_feature_row(spark, tmp_path, *order_dates: str, horizon_days: int = 7):
    data_dir = write_snapshot(
        tmp_path, build_raw_tables(*({"ordered_on": day} for day in order_dates))
    )
    return Snapshot(spark, data_dir).features(CUTOFF_DATE, horizon_days).first()


@pytest.mark.parametrize(
    ("days", "rhythm"),
    [
        (["2026-07-01"], (None, None, None)),
        (["2026-07-01", "2026-07-01"], (0, None, None)),
        (["2026-07-01", "2026-07-11"], (10, None, 2.1)),
        (["2026-01-01", "2026-01-03"], (2, None, 10)),
        (
            ["2026-07-01", "2026-07-02", "2026-07-02", "2026-07-22"],
            (7, statistics.stdev([1, 20]), 10 / 7),
        ),
    ],
)
def test_order_interval_features(spark, tmp_path, days, rhythm):
    row = compute_feature_row(spark, tmp_path, *days)
    assert (
        row.mean_gap_days,
        row.gap_stddev_days,
        row.relative_delay,
    ) == pytest.approx(rhythm)
    assert (row.open_opps, row.win_rate, row.visits_90d, row.visit_conversion) == (
        0,
        0,
        0,
        0,
    )


@pytest.mark.parametrize(
    ("day", "label"),
    [("2026-08-01", 1), ("2026-08-07", 1), ("2026-08-08", 0), (None, 0)],
)
def test_order_on_or_after_cutoff_affects_only_label(spark, tmp_path, day, label):
    row = compute_feature_row(spark, tmp_path, "2026-07-31", day)
    assert (row.bought_7d, row.order_count, row.recency_days, row.total_value) == (
        label,
        1,
        1,
        10,
    )


def test_horizon_is_configurable_and_customers_without_prior_orders_are_excluded(
    spark, tmp_path
):
    assert (
        compute_feature_row(
            spark, tmp_path / "long", "2026-07-31", "2026-08-30", horizon_days=30
        ).bought_30d
        == 1
    )
    assert compute_feature_row(spark, tmp_path / "new", "2026-08-02") is None


def test_rows_on_or_after_cutoff_do_not_leak_into_features(
    spark, tmp_path, awkward_dir
):
    tables = awkward.build_edge_case_tables()

    def append_future_rows(export, date_column: str | None, *id_columns: str) -> None:
        dates = ["2026-08-01", "2026-08-03", "2027-01-01", None]
        tables[export] += [
            row
            | {name: f"later {row[name]}" for name in id_columns}
            | ({date_column: dates[i % 4]} if date_column else {})
            for i, row in enumerate(tables[export])
        ]

    append_future_rows(exports.ORDERS, "ordered_on", "order_id")
    append_future_rows(exports.ORDER_ITEMS, None, "order_id", "item_id")
    append_future_rows(exports.OPPORTUNITIES, "opened_on", "opportunity_id")
    append_future_rows(exports.VISITS, "visited_on", "visit_id")
    before_df = Snapshot(spark, awkward_dir).features(CUTOFF_DATE)
    after_df = Snapshot(spark, write_snapshot(tmp_path, tables)).features(
        CUTOFF_DATE, horizon_days=7
    )
    assert collect_sorted_rows(
        after_df, "customer_id", *FEATURES
    ) == collect_sorted_rows(before_df, "customer_id", *FEATURES)


def test_staging_sales_does_not_change_features(spark, awkward_dir):
    direct_df, staged_df = (
        snapshot_cls(spark, awkward_dir).features(CUTOFF_DATE, horizon_days=7)
        for snapshot_cls in (Snapshot, StagedSnapshot)
    )
    assert collect_sorted_rows(staged_df) == collect_sorted_rows(direct_df)
