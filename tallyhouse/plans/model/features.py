"""Jobs that compute the full customer feature set or individual feature groups."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import features, outcomes
from tallyhouse.plans import tables
from tallyhouse.plans.datasets import Snapshot
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.scratch import staged
from tallyhouse.sources.warehouse import Warehouse, store_table


def customer_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Warehouse | None = None,
) -> DataFrame:
    """Write all twenty features at the serving cutoff to the table used for model scoring."""
    return store_table(
        tables.CUSTOMER_FEATURES,
        Snapshot(spark, data_dir).features(settings.serving_cut),
        target,
    )


def training_set(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Warehouse | None = None,
) -> DataFrame:
    """Write the features at the training cutoff, labelled by whether the customer purchased within the horizon."""
    labelled_df = Snapshot(spark, data_dir).features(
        settings.training_cut, settings.horizon_days
    )
    return store_table(
        tables.define_training_set_table(settings.horizon_days), labelled_df, target
    )


def call_feedback_set(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Write each recorded call as a training example with a sale label and point-in-time features for its week."""
    data = Snapshot(spark, data_dir)
    calls = staged(outcomes.get_weekly_outcomes(data.outcomes))
    sales = data.sales_of_customers(calls.select("customer_id"))
    return store_table(
        tables.CALL_FEEDBACK_SET,
        features.with_point_in_time_features(
            calls, sales, data.opportunities, data.visits
        ),
        target,
    )


def rfm_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute recency, frequency, monetary value and margin at the serving cutoff."""
    order_features = features.build_order_features(
        Snapshot(spark, data_dir).order_sales, settings.serving_cut
    )
    return order_features.select("customer_id", *features.RFM_FEATURES)


def rhythm_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each customer's order cadence, its regularity and how overdue the next order is at the serving cutoff."""
    order_features = features.build_order_features(
        Snapshot(spark, data_dir).order_sales, settings.serving_cut
    )
    return order_features.select("customer_id", *features.CADENCE_FEATURES)


def crm_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute sales funnel and visit features for each past buyer at the serving cutoff."""
    data = Snapshot(spark, data_dir)
    buyers = features.buyers(data.order_sales, settings.serving_cut)
    return features.with_crm_features(
        buyers, data.opportunities, data.visits, settings.serving_cut
    )


def mix_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute assortment breadth, brand concentration and new product adoption at the serving cutoff."""
    sales = (
        Snapshot(spark, data_dir).launch_dated_sales().select(*features.SALES_COLUMNS)
    )
    return features.build_product_mix_features(
        staged(sales.drop("order_id", "margin")), settings.serving_cut
    )
