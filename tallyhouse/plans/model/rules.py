"""Rule-based baselines for call prioritisation, used to benchmark the model."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import evaluation, scores
from tallyhouse.operators.features import (
    FEATURES,
    get_label_column,
    build_order_features,
)
from tallyhouse.operators.scores import BASELINE_RULES, RULES, HEURISTIC_SCORE
from tallyhouse.plans.datasets import Snapshot
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.scratch import materialise


def compute_heuristic_scores(order_sales: DataFrame, cutoff: date) -> DataFrame:
    """Return each buyer's average order value and a heuristic score based only on order frequency."""
    return build_order_features(order_sales, cutoff).selectExpr(
        "customer_id", f"{HEURISTIC_SCORE} AS score", "avg_ticket"
    )


def compute_rule_lift(
    order_sales: DataFrame, rules: Sequence[str], settings: Settings
) -> DataFrame:
    """Compute lift metrics for the call queue that each rule would select at the training cutoff."""
    label_column = get_label_column(settings.horizon_days)
    scored_df = materialise(
        scores.compute_rule_scores(
            _build_labelled_features(order_sales, settings), rules, label_column
        )
    )
    return evaluation.compute_lift_by_key(
        scored_df, label_column, settings.queue_size, "rule_name", rules
    )


def _build_labelled_features(order_sales: DataFrame, settings: Settings) -> DataFrame:
    return build_order_features(
        order_sales, settings.training_cut, settings.horizon_days
    )


def label_base_rates(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    horizons: Sequence[int] = (7, 30),
) -> DataFrame:
    """Compute the share of customers who buy within each horizon after the training cutoff."""
    return evaluation.compute_base_rates(
        Snapshot(spark, data_dir).order_sales, settings.training_cut, horizons
    )


def rule_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact AUC of the three baseline rules that the model must outperform."""
    label_column = get_label_column(settings.horizon_days)
    scored_df = scores.compute_rule_scores(
        _build_labelled_features(Snapshot(spark, data_dir).order_sales, settings),
        BASELINE_RULES,
        label_column,
    )
    return evaluation.compute_auc_by_key(
        scored_df, label_column, "rule_name", BASELINE_RULES
    ).drop("null_count")


def rule_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the number of buyers in each rule's call queue and the lift over random selection."""
    metrics_df = compute_rule_lift(
        Snapshot(spark, data_dir).order_sales, list(RULES), settings
    )
    return metrics_df.drop("customers", "buyers")


def rule_score_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each buyer's heuristic score with its exact rank and band."""
    scored_df = compute_heuristic_scores(
        Snapshot(spark, data_dir).order_sales, settings.serving_cut
    )
    return scores.with_bands(scored_df.drop("avg_ticket"))


def rule_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the purchase rate for each heuristic score band."""
    scored_df = _build_labelled_features(
        Snapshot(spark, data_dir).order_sales, settings
    ).selectExpr("*", f"{HEURISTIC_SCORE} AS score")
    return evaluation.compute_calibration(
        scored_df, get_label_column(settings.horizon_days)
    )


def queue_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, weeks: int = 52
) -> DataFrame:
    """Backtest the heuristic score against random selection for each of the weeks before the serving cutoff."""
    first_cutoff = settings.serving_cut - timedelta(weeks=weeks)
    return evaluation.backtest_frequency_rule(
        Snapshot(spark, data_dir).order_sales, first_cutoff, weeks, settings.queue_size
    )


def approx_score_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign customers to four value bands using approximate quartiles instead of a full ranking."""
    features_df = build_order_features(
        Snapshot(spark, data_dir).order_sales, settings.serving_cut
    )
    return scores.with_approximate_bands(
        features_df.selectExpr("customer_id", "coalesce(total_value, 0) AS score")
    )


def approx_rule_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Approximate each feature's univariate AUC to find strong baselines and target leakage cheaply."""
    labelled_df = Snapshot(spark, data_dir).features(
        settings.training_cut, settings.horizon_days
    )
    return evaluation.approximate_feature_auc(
        labelled_df, FEATURES, get_label_column(settings.horizon_days)
    )
