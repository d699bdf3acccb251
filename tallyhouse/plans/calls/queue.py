"""Jobs that build the call queue from model or rule-based scores, and reports derived from it.

Customers are shortlisted first, so reasons and offers are computed only for queued customers. Their IDs are safe
to broadcast because there are at most ``queue_size`` of them.
"""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from tallyhouse.operators import checks, features, queue, suggestions
from tallyhouse.operators.queue import REASON_RULES, ReasonRules
from tallyhouse.operators.scores import with_bands
from tallyhouse.plans import tables
from tallyhouse.plans.business.views import CUSTOMERS_AT_RISK
from tallyhouse.plans.calls.offers import build_restock_suggestions
from tallyhouse.plans.datasets import Datasets, Snapshot, StagedSnapshot
from tallyhouse.plans.model.rules import compute_heuristic_scores
from tallyhouse.plans.model.training import score_snapshot
from tallyhouse.plans.quality import gates
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.scratch import materialise
from tallyhouse.sources.warehouse import Warehouse


def build_weekly_shortlist(
    data: Datasets, scores: DataFrame, settings: Settings
) -> DataFrame:
    """Select this week's customers with their seller and call order. ``scores`` has one row per past buyer."""
    return queue.build_shortlist(
        queue.with_active_seller(scores, data.assignments, data.sellers),
        settings.queue_size,
    )


class QueuedCustomers:
    """The weekly shortlist for banded scores, optionally filtered by ``only``, and datasets restricted to it."""

    def __init__(
        self,
        data: Datasets,
        scores: DataFrame,
        settings: Settings,
        only: Column | str = "true",
    ):
        self.data, self.settings = data, settings
        self.picked = materialise(
            build_weekly_shortlist(
                data, scores.select("customer_id", "score", "band"), settings
            ).filter(only)
        )
        self._ids = broadcast(self.picked.select("customer_id"))

    def _theirs(self, df: DataFrame) -> DataFrame:
        return df.join(self._ids, "customer_id", "left_semi")

    @cached_property
    def sales(self) -> DataFrame:
        """Sales fact rows for the queued customers, materialised once for both features and offers."""
        return materialise(self.data.sales_of_customers(self._ids))

    def features(self) -> DataFrame:
        """Compute the queued customers' features at the serving cutoff, for snapshots without stored features."""
        opportunities = self._theirs(self.data.opportunities)
        visits = self._theirs(self.data.visits)
        return features.build_customer_features(
            self.sales, opportunities, visits, self.settings.serving_cut
        )

    def call_queue(
        self, customer_features: DataFrame, rules: ReasonRules = REASON_RULES
    ) -> DataFrame:
        suggested_products = materialise(
            build_restock_suggestions(self.sales, self.settings, size=1)
        )
        skus = broadcast(suggested_products.select("sku"))
        products, stock = (
            df.join(skus, "sku", "left_semi")
            for df in (self.data.product_dim, self.data.stock)
        )
        offers = suggestions.with_stock(
            suggested_products, suggestions.get_stock_availability(products, stock)
        )
        customers = self._theirs(self.data.customers)
        return queue.call_queue(
            self.picked, customers, self._theirs(customer_features), offers, rules
        )


def publish_queue(
    data: Datasets, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Rebuild the queue table from stored scores and features. With ``settings.enforce``, failed checks block it.

    The scores' ``as_of`` and ``version`` are saved as table properties, so rescoring doesn't affect a published queue.
    """
    scores = warehouse.read(tables.PROPENSITY_SCORES)
    score_metadata = scores.selectExpr(
        "CAST(as_of AS STRING) AS as_of", "version"
    ).first()
    table = replace(
        tables.WEEKLY_CALL_QUEUE,
        properties=score_metadata.asDict() if score_metadata else {},
    )
    queued = QueuedCustomers(data, scores, settings)

    def audit_queue(written_df: DataFrame) -> None:
        gates.record_gate_report(
            "queue_gate",
            checks.run_queue_checks(written_df, settings.queue_size),
            warehouse,
            settings.enforce,
        )

    calls = queued.call_queue(warehouse.read(tables.CUSTOMER_FEATURES))
    return warehouse.replace(table, calls, audit=audit_queue)


def compute_rule_bands(data: Datasets, settings: Settings) -> DataFrame:
    return with_bands(
        compute_heuristic_scores(data.order_sales, settings.serving_cut).drop(
            "avg_ticket"
        )
    )


def build_rule_shortlist(data: Datasets, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the rule-based shortlist for reports that don't need bands, reasons or offers."""
    return build_weekly_shortlist(
        data, compute_heuristic_scores(data.order_sales, settings.serving_cut), settings
    )


def weekly_call_queue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Warehouse | None = None,
) -> DataFrame:
    """Score all customers with the production model, then build, validate and publish the weekly queue."""
    data = StagedSnapshot(
        spark, data_dir, [settings.training_cut, settings.serving_cut]
    )
    warehouse = target or Warehouse.scratch(spark)
    score_snapshot(data, warehouse, settings)
    return publish_queue(data, warehouse, settings)


def rule_call_queue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    scores: DataFrame | None = None,
    rules: ReasonRules = REASON_RULES,
) -> DataFrame:
    """Build the queue without a model, from heuristic scores or the given ``scores`` (customer_id, score, band)."""
    data = Snapshot(spark, data_dir)
    if scores is None:
        scores = compute_rule_bands(data, settings)
    else:
        scores = scores.join(
            features.buyers(data.order_sales, settings.serving_cut), "customer_id"
        )
    queued = QueuedCustomers(data, scores, settings)
    return queued.call_queue(queued.features(), rules)


def eligible_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return past buyers currently assigned to an active seller, along with that seller."""
    data = Snapshot(spark, data_dir)
    return queue.with_active_seller(
        features.buyers(data.order_sales, settings.serving_cut),
        data.assignments,
        data.sellers,
    )


def call_reasons(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    rules: ReasonRules = REASON_RULES,
) -> DataFrame:
    """Assign each past buyer a call reason from the first matching rule in ``rules``."""
    return queue.assign_call_reasons(
        Snapshot(spark, data_dir).features(settings.serving_cut), rules
    )


def prioritise_seller(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, size: int = 5
) -> DataFrame:
    """Return the top ``size`` calls for each seller."""
    return queue.get_top_calls_per_seller(
        rule_call_queue(spark, data_dir, settings), size
    )


def prioritise_one_seller(
    spark: SparkSession,
    data_dir: str,
    seller: str | None,
    size: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the top ``size`` calls for ``seller`` (exact name match), computing reasons and offers only for them."""
    data = Snapshot(spark, data_dir)
    call_filter = (col("seller") == lit(seller)) & (col("call_order") <= size)
    queued = QueuedCustomers(
        data, compute_rule_bands(data, settings), settings, only=call_filter
    )
    return queue.get_top_calls_for_seller(
        queued.call_queue(queued.features()), seller, size
    )


def customer_profile(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    customer_id: str | None = None,
) -> DataFrame:
    """Build a pre-call profile for each customer, optionally filtered by ``customer_id``."""
    data = Snapshot(spark, data_dir)
    scores = compute_rule_bands(data, settings)
    activity = features.with_crm_features(
        scores.select("customer_id"),
        data.opportunities,
        data.visits,
        settings.serving_cut,
    )
    customer_filter = (
        "true" if customer_id is None else col("customer_id") == customer_id
    )
    reasons = queue.assign_call_reasons(
        QueuedCustomers(data, scores, settings, only=customer_filter).features()
    )
    return queue.build_customer_profile(
        data.customer_dim, scores, activity, reasons, customer_id
    )


def queue_by_seller(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the weekly call queue by seller."""
    return queue.summarise_calls_by_seller(
        build_rule_shortlist(Snapshot(spark, data_dir), settings)
    )


def queue_at_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lapsed customers in the queue with their monthly revenue at risk."""
    data = Snapshot(spark, data_dir)
    shortlist = build_weekly_shortlist(
        data, compute_rule_bands(data, settings), settings
    )
    return queue.get_at_risk_calls(shortlist, CUSTOMERS_AT_RISK.rows(data, settings))
