"""Weekly reports for sellers and management, built from the tables written by the refresh."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal
from tallyhouse.operators import outcomes, queue
from tallyhouse.plans import tables
from tallyhouse.plans.calls.queue import publish_queue
from tallyhouse.plans.datasets import StagedSnapshot
from tallyhouse.plans.model.training import metrics_of, score_snapshot
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.warehouse import Warehouse


def get_call_list(warehouse: Warehouse, seller: str | None = None) -> DataFrame:
    """Return the queue in call order with reason text and latest outcomes, optionally filtered by ``seller``."""
    calls = warehouse.read(tables.WEEKLY_CALL_QUEUE)
    call_outcomes = warehouse.read(tables.CALL_OUTCOMES)
    calls_with_reason_text = calls.selectExpr(
        "*", f"{queue.reason_text_expr('reason')} AS reason_text"
    )
    return outcomes.with_outcomes(
        calls_with_reason_text, call_outcomes, seller
    ).orderBy("seller", "call_order")


def progress(warehouse: Warehouse) -> DataFrame:
    """Return each seller's queue progress, ordered by calls worked descending."""
    calls = warehouse.read(tables.WEEKLY_CALL_QUEUE)
    call_outcomes = warehouse.read(tables.CALL_OUTCOMES)
    return outcomes.summarise_seller_progress(calls, call_outcomes).orderBy(
        ["worked", "seller"], ascending=[False, True]
    )


def sellers(warehouse: Warehouse) -> DataFrame:
    """Return the sellers with calls this week, ordered by call count descending."""
    return queue.summarise_calls_by_seller(
        warehouse.read(tables.WEEKLY_CALL_QUEUE)
    ).orderBy("list_rank")


def at_risk(warehouse: Warehouse) -> DataFrame:
    """Return lapsed customers in the queue, ordered by monthly value descending."""
    at_risk_calls = queue.get_at_risk_calls(
        warehouse.read(tables.WEEKLY_CALL_QUEUE),
        warehouse.read(tables.CUSTOMERS_AT_RISK),
    )
    return at_risk_calls.orderBy(
        ["monthly_value", "customer_id"], ascending=[False, True]
    )


def kpis(warehouse: Warehouse, call_outcomes: DataFrame | None = None) -> DataFrame:
    """Compute weekly KPIs for the stored queue and its model version. ``call_outcomes`` defaults to the stored table."""
    if call_outcomes is None:
        call_outcomes = warehouse.read(tables.CALL_OUTCOMES)
    calls = warehouse.read(tables.WEEKLY_CALL_QUEUE)
    score_metadata = warehouse.properties(tables.WEEKLY_CALL_QUEUE)
    as_of, version = (
        (date.fromisoformat(score_metadata["as_of"]), score_metadata["version"])
        if score_metadata
        else (None, None)
    )
    kpis_df = outcomes.compute_weekly_kpis(
        calls, metrics_of(warehouse, version), call_outcomes, as_of
    )
    return kpis_df.selectExpr("*", f"CAST({literal(version)} AS INT) AS version")


def model_weekly_kpis(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Warehouse | None = None,
) -> DataFrame:
    """Build the model-based queue and compute its ``kpis`` against the snapshot's call outcomes."""
    data = StagedSnapshot(
        spark, data_dir, [settings.training_cut, settings.serving_cut]
    )
    warehouse = target or Warehouse.scratch(spark)
    score_snapshot(data, warehouse, settings)
    publish_queue(data, warehouse, settings)
    return kpis(warehouse, data.outcomes)
