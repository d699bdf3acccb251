"""Call outcome reporting. Outcomes are append-only, and each customer's latest record takes precedence."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.arithmetic import ratio, rounded_ratio
from tallyhouse.functions.sql import columns, literal
from tallyhouse.operators.frames import combine_summaries
from tallyhouse.operators.ranking import first_per_key

# Valid call outcome statuses.
STATUSES = ("sold", "thinking", "not_interested", "no_answer")
LATEST_OUTCOME_ORDERING = ("-unix_micros(recorded_at)", "status", "note")


def latest_outcome(outcomes: DataFrame) -> DataFrame:
    """Return the latest outcome per customer. Ties are broken by status and note, so arrival order has no effect."""
    records = outcomes.filter("customer_id IS NOT NULL").select(
        "customer_id", "status", "note", "recorded_at"
    )
    return first_per_key(records, ["customer_id"], lowest=LATEST_OUTCOME_ORDERING)


def get_weekly_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the latest outcome and a ``sold`` flag per customer and queue date (``as_of``), if its status is valid."""
    key_cols = ["customer_id", "queue_date"]
    records = outcomes.dropna(subset=key_cols).select(
        *key_cols, "status", "note", "recorded_at"
    )
    valid_outcomes = first_per_key(
        records, key_cols, lowest=LATEST_OUTCOME_ORDERING
    ).filter(col("status").isin(*STATUSES))
    return valid_outcomes.selectExpr(
        "CAST(customer_id AS STRING) AS customer_id",
        "queue_date AS as_of",
        "status",
        "int(status = 'sold') AS sold",
    )


def with_outcomes(
    queue: DataFrame, outcomes: DataFrame, seller: str | None = None
) -> DataFrame:
    """Left join each customer's latest outcome to the queue, optionally filtered to one seller."""
    if seller is not None:
        queue = queue.filter(col("seller") == seller)
    latest_df = latest_outcome(outcomes).selectExpr(
        "CAST(customer_id AS STRING) AS customer_id",
        "status AS outcome_status",
        "note AS outcome_note",
    )
    return queue.join(latest_df, "customer_id", "left").select(
        *queue.columns, "outcome_status", "outcome_note"
    )


def summarise_seller_progress(queue: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count queued and called customers per seller, with a breakdown by outcome status."""
    status_count_exprs = (
        f"count_if(outcome_status = {literal(status)}) AS {status}"
        for status in STATUSES
    )
    return (
        with_outcomes(queue, outcomes)
        .groupBy("seller")
        .agg(
            *columns(
                "count(*) AS in_queue",
                "count(outcome_status) AS worked",
                *status_count_exprs,
            )
        )
    )


def compute_conversion(outcomes: DataFrame) -> DataFrame:
    """Return a single row with the counts of called and converted customers and the conversion rate."""
    return (
        latest_outcome(outcomes)
        .agg(
            *columns(
                "count(*) AS customers_called",
                "count_if(status = 'sold') AS customers_sold",
            )
        )
        .selectExpr(
            "*",
            f"{rounded_ratio('customers_sold', 'customers_called', 4)} AS conversion_rate",
        )
    )


def compute_weekly_kpis(
    queue: DataFrame, model_metrics: DataFrame, outcomes: DataFrame, as_of: date | None
) -> DataFrame:
    """Return exactly one row of management KPIs, even if the inputs are empty.

    ``model_metrics`` has at most one row, with hits, lift and base_rate. The ``calls_`` metrics count every
    recorded outcome; the ``queue_`` metrics count only the latest outcome of queued customers.
    """
    queue_metrics = with_outcomes(queue, outcomes).agg(
        *columns(
            "count(*) AS contacts",
            "count(DISTINCT seller) AS sellers",
            "avg(score) AS mean_score",
            "sum(score * avg_ticket) AS expected_revenue",
            "count(outcome_status) AS queue_worked",
            "count_if(outcome_status = 'sold') AS queue_sold",
        )
    )
    call_metrics = outcomes.agg(
        *columns(
            "count(*) AS calls_recorded", "count_if(status = 'sold') AS calls_sold"
        )
    )
    return combine_summaries(
        queue_metrics, model_metrics.select("hits", "lift", "base_rate"), call_metrics
    ).selectExpr(
        f"CAST({literal(as_of)} AS DATE) AS as_of",
        *"contacts sellers mean_score expected_revenue hits lift base_rate".split(),
        f"{ratio('hits', 'contacts')} AS planned_conversion",
        *"calls_recorded calls_sold queue_worked queue_sold".split(),
    )
