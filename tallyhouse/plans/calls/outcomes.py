"""Jobs that report on weekly call outcomes, using the rule-based queue in place of the model-based one."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import outcomes
from tallyhouse.plans.calls.queue import (
    rule_call_queue,
    build_rule_shortlist,
    build_weekly_shortlist,
)
from tallyhouse.plans.datasets import Snapshot
from tallyhouse.plans.model.rules import compute_rule_lift, compute_heuristic_scores
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.scratch import staged


def latest_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest call outcome for each customer."""
    return outcomes.latest_outcome(Snapshot(spark, data_dir).outcomes)


def outcome_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales conversion among called customers."""
    return outcomes.compute_conversion(Snapshot(spark, data_dir).outcomes)


def queue_with_outcomes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    seller: str | None = None,
) -> DataFrame:
    """Return the call queue with each customer's latest outcome, optionally filtered by ``seller``."""
    queue = rule_call_queue(spark, data_dir, settings)
    return outcomes.with_outcomes(queue, Snapshot(spark, data_dir).outcomes, seller)


def outcome_progress(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise queue progress and call outcomes per seller."""
    data = Snapshot(spark, data_dir)
    return outcomes.summarise_seller_progress(
        build_rule_shortlist(data, settings), data.outcomes
    )


def weekly_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row of management KPIs: queue size, expected value, score quality and outcomes to date."""
    data = Snapshot(spark, data_dir)
    # Stage the sales so both cutoffs share one scan of the order lines. Neither needs the margin.
    order_sales = staged(
        data.order_sales.selectExpr(
            "customer_id", "ordered_on", "revenue", "0 AS margin"
        )
    )
    shortlist = build_weekly_shortlist(
        data, compute_heuristic_scores(order_sales, settings.serving_cut), settings
    )
    lift_metrics = compute_rule_lift(order_sales, ["frequency"], settings)
    return outcomes.compute_weekly_kpis(
        shortlist, lift_metrics, data.outcomes, settings.serving_cut
    )
