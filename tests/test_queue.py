"""Tests for call queue parameters and for lookups by seller, customer or product."""

from dataclasses import replace

import pytest

from tallyhouse.errors import QualityGateError
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.operators.outcomes import compute_weekly_kpis, with_outcomes
from tallyhouse.operators.queue import get_top_calls_for_seller
from tallyhouse.plans import tables
from tallyhouse.plans.calls import queue
from tallyhouse.plans.datasets import Snapshot
from tallyhouse.settings import DEFAULTS, ModelSettings
from tallyhouse.sources.scratch import materialise
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def calls(spark, awkward_dir):
    return materialise(queue.rule_call_queue(spark, awkward_dir))


def test_queue_limit_applies_globally_after_eligibility_filter(spark, awkward_dir):
    eligible = dict(
        collect_sorted_rows(
            queue.eligible_customers(spark, awkward_dir), "customer_id", "seller"
        )
    )
    score_rows = [(str(number), number // 3 / 100, "hot") for number in range(200)]
    scores = create_local_dataframe(
        spark, score_rows, "customer_id STRING, score DOUBLE, band STRING"
    )
    rules = [("wide_range", "sku_count > 0")]
    calls = queue.rule_call_queue(
        spark, awkward_dir, replace(DEFAULTS, queue_size=7), scores, rules
    )

    ranked = sorted(score_rows, key=lambda row: (-row[1], row[0]))
    top_customers = [customer for customer, *_ in ranked if customer in eligible][:7]
    sellers = [eligible[customer] for customer in top_customers]
    expected = [
        (customer, sellers[: n + 1].count(sellers[n]), "wide_range")
        for n, customer in enumerate(top_customers)
    ]
    assert collect_sorted_rows(calls, "customer_id", "call_order", "reason") == sorted(
        expected
    )


def test_returns_top_calls_for_seller(spark, awkward_dir, calls):
    (seller,) = (
        calls.filter("seller IS NOT NULL AND call_order = 3").select("seller").first()
    )
    first_two = queue.prioritise_one_seller(spark, awkward_dir, seller, 2).collect()
    assert [(row.seller, row.call_order) for row in first_two] == [
        (seller, 1),
        (seller, 2),
    ]
    assert first_two == get_top_calls_for_seller(calls, seller, 2).collect()
    assert (
        get_top_calls_for_seller(calls, None, 2).isEmpty()
        and get_top_calls_for_seller(calls, seller.upper(), 2).isEmpty()
    )
    assert queue.prioritise_one_seller(spark, awkward_dir, None, 2).isEmpty()


def test_queued_customer_profile_includes_queue_reason(spark, awkward_dir, calls):
    call = calls.orderBy("customer_id").first()
    profile = queue.customer_profile(spark, awkward_dir, customer_id=call.customer_id)
    assert collect_sorted_rows(profile, "customer_id", "in_queue", "reason") == [
        (call.customer_id, True, call.reason)
    ]


def test_with_outcomes_filters_by_seller(spark, awkward_dir, calls):
    outcomes = Snapshot(spark, awkward_dir).outcomes
    all_rows = collect_sorted_rows(with_outcomes(calls, outcomes))
    seller = all_rows[0][0]
    assert (
        collect_sorted_rows(with_outcomes(calls, outcomes, seller))
        == [row for row in all_rows if row[0] == seller]
        != all_rows
    )


def test_weekly_kpis_do_not_require_model_metrics(spark, awkward_dir, calls):
    empty_metrics = create_local_dataframe(
        spark, [], "hits BIGINT, lift DOUBLE, base_rate DOUBLE"
    )
    (row,) = compute_weekly_kpis(
        calls,
        empty_metrics,
        Snapshot(spark, awkward_dir).outcomes,
        DEFAULTS.serving_cut,
    ).collect()
    assert (row.contacts, row.hits, row.planned_conversion) == (
        calls.count(),
        None,
        None,
    )


def test_weekly_queue_uses_stored_scores_and_is_not_published_if_undersized(
    spark, awkward_dir, warehouse
):
    settings = replace(
        DEFAULTS, queue_size=15, model=ModelSettings(trees=2, depth=2, min_leaf_rows=2)
    )
    weekly_rows = collect_sorted_rows(
        queue.weekly_call_queue(spark, awkward_dir, settings, warehouse)
    )
    scores = warehouse.read(tables.PROPENSITY_SCORES)
    assert weekly_rows == collect_sorted_rows(
        queue.rule_call_queue(spark, awkward_dir, settings, scores)
    )

    with pytest.raises(QualityGateError, match="check_name=row_count.*expected=5000"):
        queue.weekly_call_queue(
            spark,
            awkward_dir,
            replace(settings, queue_size=5000, enforce=True),
            warehouse,
        )
    assert collect_sorted_rows(warehouse.read(tables.WEEKLY_CALL_QUEUE)) == weekly_rows
