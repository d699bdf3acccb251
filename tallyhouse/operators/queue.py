"""The weekly call queue: customer eligibility, shortlisting, call reasons and product offers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, expr, lit

from tallyhouse.functions.sql import case_when, literal
from tallyhouse.operators.ranking import first_per_key

ReasonRules = Sequence[tuple[str, str]]

# Conditions on the customer features. The first match determines the call reason.
REASON_RULES = (
    ("open_opportunity", "open_opps > 0"),
    ("overdue", "relative_delay >= 1.5"),
    ("lapsed", "orders_90d = 0"),
    ("bought_launch", "bought_launch = 1"),
    ("visited_no_order", "visits_90d > 0 AND visit_conversion = 0"),
)
FALLBACK_REASON = "high_score"
REASON_TEXTS = {
    "open_opportunity": "A deal is still open; ask what it takes to close it.",
    "overdue": "The next order is well overdue for this customer's usual pace.",
    "lapsed": "This customer used to buy but has not ordered for 90 days.",
    "bought_launch": "This customer bought a recent launch; ask how it is selling.",
    "visited_no_order": "This customer was visited lately, but no visit has led to an order.",
    FALLBACK_REASON: "This customer is among the likeliest to order this week.",
}

SUGGESTION_TEXT = """
    CASE WHEN suggested_sku IS NULL THEN 'There is nothing to suggest for restocking.'
    ELSE concat(
        'Offer ', suggested_sku, coalesce(concat(' (', description, ')'), ''), ' again: ',
        coalesce(concat(CAST(stock_balance AS STRING), ' in stock.'), 'no stock balance is on record.')
    ) END
"""


def with_active_seller(
    customers: DataFrame, assignments: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Filter to customers currently assigned to an active seller, and add the latest such assignment."""
    active_assignments = (
        assignments.filter("is_current")
        .join(sellers.selectExpr("seller_id", "seller_name AS seller"), "seller_id")
        .select("customer_id", "assignment_id", "started_on", "seller_id", "seller")
    )
    latest = first_per_key(
        active_assignments,
        ["customer_id"],
        lowest=["-unix_date(started_on)", "assignment_id"],
    )
    return customers.join(latest, "customer_id")


def build_shortlist(eligible: DataFrame, limit: int) -> DataFrame:
    """Select the top ``limit`` eligible customers by score, then rank them per seller as ``call_order``.

    The limit is the team's weekly capacity, so it is applied globally before partitioning by seller.
    """
    return (
        eligible.orderBy(desc_nulls_last("score"), "customer_id")
        .limit(limit)
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY seller ORDER BY score DESC, customer_id) AS call_order",
        )
    )


def assign_call_reasons(
    features: DataFrame, rules: ReasonRules = REASON_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Assign each customer the call reason of the first matching rule, or ``FALLBACK_REASON``."""
    return features.selectExpr(
        "customer_id", *keep, f"{case_when(rules, FALLBACK_REASON)} AS reason"
    )


def reason_text_expr(reason: str) -> str:
    """Return SQL mapping ``reason`` to a seller-facing message. Custom reasons appear verbatim in a generic message."""
    when_clauses = " ".join(
        f"WHEN {literal(code)} THEN {literal(text)}"
        for code, text in REASON_TEXTS.items()
    )
    return f"CASE {reason} {when_clauses} ELSE concat('The reason to call is: ', {reason}, '.') END"


def call_queue(
    shortlist: DataFrame,
    customers: DataFrame,
    features: DataFrame,
    suggestions: DataFrame,
    rules: ReasonRules = REASON_RULES,
) -> DataFrame:
    """Enrich the banded scores from ``build_shortlist`` with customer details, a call reason and the top offer."""
    offers = suggestions.filter("suggestion_rank = 1").selectExpr(
        "customer_id", "sku AS suggested_sku", "description", "stock_balance"
    )
    return (
        shortlist.select("seller", "call_order", "customer_id", "score", "band")
        .join(
            customers.select("customer_id", "legal_name", "city", "state"),
            "customer_id",
        )
        .join(assign_call_reasons(features, rules, keep=["avg_ticket"]), "customer_id")
        .join(offers, "customer_id", "left")
        .selectExpr(
            *"seller call_order customer_id legal_name city state score band avg_ticket reason".split(),
            "suggested_sku",
            "stock_balance",
            f"{SUGGESTION_TEXT} AS suggestion",
        )
    )


def get_top_calls_per_seller(queue: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` calls for each non-null seller."""
    return queue.filter(f"seller IS NOT NULL AND call_order <= {limit:d}").drop(
        "avg_ticket", "stock_balance"
    )


def get_top_calls_for_seller(
    queue: DataFrame, seller: str | None, limit: int
) -> DataFrame:
    """Return one seller's first ``limit`` calls in call order, or no rows if the seller is unknown or null."""
    return (
        get_top_calls_per_seller(queue, limit)
        .filter(col("seller") == lit(seller))
        .orderBy("call_order")
    )


def summarise_calls_by_seller(queue: DataFrame) -> DataFrame:
    """Rank sellers by call count. The unpartitioned window is bounded by the size of the queue."""
    return (
        queue.groupBy("seller")
        .agg(expr("count(*) AS contacts"))
        .selectExpr(
            "*",
            "row_number() OVER (ORDER BY contacts DESC, seller NULLS LAST) AS list_rank",
        )
    )


def get_at_risk_calls(queue: DataFrame, customers_at_risk: DataFrame) -> DataFrame:
    """Return queued customers who have stopped ordering, with their monthly revenue at risk."""
    return (
        queue.select("customer_id", "seller", "call_order", "band")
        .join(customers_at_risk, "customer_id")
        .select(
            *"customer_id seller call_order legal_name city band days_since_order monthly_value".split()
        )
    )


def build_customer_profile(
    customer_dim: DataFrame,
    scores: DataFrame,
    features: DataFrame,
    queue: DataFrame,
    customer_id: str | None = None,
) -> DataFrame:
    """Build the pre-call profile for every customer, or only for ``customer_id`` if given."""
    customer_columns = "customer_id legal_name segment city state days_since_order order_count revenue".split()
    if customer_id is not None:
        customer_dim = customer_dim.filter(col("customer_id") == customer_id)
    return (
        customer_dim.select(*customer_columns)
        .join(scores.select("customer_id", "score", "band"), "customer_id", "left")
        .join(
            features.select("customer_id", "open_opps", "visits_90d"),
            "customer_id",
            "left",
        )
        .join(
            queue.selectExpr("customer_id", "true AS in_queue", "reason"),
            "customer_id",
            "left",
        )
        .fillna(False, ["in_queue"])
    )
