"""Streaming jobs that ingest call outcomes and maintain the latest outcome and seller progress tables."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.sql import is_in
from tallyhouse.operators import outcomes
from tallyhouse.plans import tables
from tallyhouse.plans.calls.store import create_store, load_posts
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.current import MergeOnReadTable
from tallyhouse.streaming.feeds import start

LATEST_OUTCOME = MergeOnReadTable(
    replace(tables.LATEST_OUTCOME, sort_by=("customer_id",)),
    "customer_id",
    outcomes.latest_outcome,
)


def start_call_posts(
    posts_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Validate each incoming request and append it exactly once to the outcomes or quarantine table."""
    create_store(warehouse)
    return start(
        posts_df,
        warehouse,
        tables.CALL_OUTCOMES,
        lambda df, _: load_posts(warehouse, df),
        trigger_interval,
    )


def start_latest_outcome(
    outcomes_df: DataFrame,
    warehouse: Warehouse,
    get_queue: Callable[[], DataFrame | None] = lambda: None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each customer's latest outcome, and update seller progress if a weekly call queue is available.

    ``get_queue`` is called for every micro-batch, so it should return a stored or materialised DataFrame. Outcomes
    are kept for all customers, not just queued ones, so progress for next week's queue is correct from the start.
    """

    def update_progress() -> None:
        if (queue_df := get_queue()) is not None:
            # The queue holds only one week of a team's calls, so its IDs can be collected and pushed down as a filter.
            queued_ids = [
                id_
                for (id_,) in queue_df.selectExpr(
                    "try_cast(customer_id AS BIGINT)"
                ).collect()
            ]
            queued_outcomes_df = LATEST_OUTCOME.candidates(warehouse).filter(
                is_in("customer_id", queued_ids)
            )
            warehouse.replace(
                tables.OUTCOME_PROGRESS,
                outcomes.summarise_seller_progress(queue_df, queued_outcomes_df),
            )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        LATEST_OUTCOME.upsert(warehouse, batch_df)
        update_progress()

    LATEST_OUTCOME.create_if_absent(
        warehouse, outcomes_df, outcomes.LATEST_OUTCOME_ORDERING
    )
    update_progress()
    return start(
        outcomes_df, warehouse, tables.LATEST_OUTCOME, process_batch, trigger_interval
    )
