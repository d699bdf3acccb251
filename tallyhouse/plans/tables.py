"""Data dictionary defining every stored table and view and its published descriptions."""

from tallyhouse.operators.features import FEATURES, get_label_column
from tallyhouse.operators.star import FACT_COLUMNS, MONTH_COLUMNS
from tallyhouse.sources.delivery import INGESTION_METADATA_COLUMNS
from tallyhouse.sources.exports import Export
from tallyhouse.sources.warehouse import Table

# Column descriptions shared across tables. Individual tables can override them.
COLUMN_DESCRIPTIONS = {
    "source_rows": "Rows in the raw table when this one was built.",
    "processed_at": "When the row was cleaned.",
    "checked_at": "When the check ran.",
    "item_id": "The order line.",
    "order_id": "The order; count it distinctly to count orders.",
    "customer_id": "The customer, under the id that survived deduplication.",
    "seller_id": "The seller who took the order.",
    "sku": "The product.",
    "description": "The product's name in the catalogue.",
    "category": "The product's category.",
    "brand": "The product's brand.",
    "scent_family": "The product's family of scents.",
    "launched_on": "The day the product went on sale; null if not on record.",
    "legal_name": "The customer's registered name.",
    "segment": "The kind of shop that the customer runs.",
    "city": "The customer's city.",
    "state": "The customer's state.",
    "ordered_on": "The day of the order; null if the source's date was unreadable.",
    "order_year": "The year of the order; null for undated orders.",
    "order_month": "The month of the order, 1 to 12; null for undated orders.",
    "channel": "How the order came in.",
    "is_peak": "Whether shops stock up for a gift season in this month. Compare like months with like.",
    "quantity": "Units on the line; negative for a return.",
    "unit_price": "The price per unit after discount.",
    "returned": "Whether the line is a return. Leave these out to get gross sales.",
    "revenue": "Sales value net of returns, without cancelled orders.",
    "cost": "Units times the product's unit cost.",
    "margin": "Revenue less product cost, before freight and payment fees.",
    "margin_pct": "Margin as a fraction of revenue.",
    "pieces": "Units moved, counting returns as well as sales.",
    "order_count": "Distinct orders, not order lines.",
    "sku_count": "Distinct products.",
    "avg_ticket": "Revenue per order.",
    "last_order_on": "The day of the customer's latest order.",
    "days_since_order": "Days from the customer's latest order to the latest order of anyone, not to today.",
    "recency_days": "Days from the latest order to the cut.",
    "total_value": "Revenue before the cut, net of returns.",
    "total_margin": "Margin before the cut, net of returns.",
    "mean_gap_days": "Days from first to last order, per repeat order; null for a single order.",
    "gap_stddev_days": "Sample deviation of the gaps between order days; null with fewer than three days.",
    "relative_delay": "Recency in multiples of the mean gap, at most 10; null without a gap. Above 1 is overdue.",
    "orders_90d": "Orders in the 90 days before the cut.",
    "open_opps": "Opportunities opened before the cut that are neither won nor lost.",
    "won_opps": "Opportunities opened before the cut that have been won.",
    "win_rate": "The share of opportunities won; 0 without any.",
    "visits_90d": "Visits in the 90 days before the cut.",
    "visit_conversion": "The share of visits that ended in an order; 0 without any.",
    "category_count": "Distinct categories bought.",
    "brand_count": "Distinct brands bought.",
    "top_brand_share": "The share of the customer's revenue that its largest brand has.",
    "bought_launch": "1 if the customer bought a product launched in the 120 days before the cut, else 0.",
    "as_of": "The cut date. Only what happened before it was used.",
    "score": "The probability that the customer buys within the coming week.",
    "band": "The score's quarter among the scored customers: cold, warm, hot or very_hot.",
    "version": "The version of the purchase model.",
    "seller": "The name of the seller who makes the call.",
    "reason_text": "Why to call now, as a sentence for the seller.",
    "status": "The result of the call: sold, thinking, not_interested or no_answer.",
    "note": "What the seller wrote down about the call.",
    "recorded_at": "When the result came in. A customer's latest result is the one that counts.",
    "recorded_by": "The login that sent the result.",
    "post_id": "The request that brought the result; null for imported results.",
    "snapshot_on": "The day of the stock count.",
    "balance": "Units counted.",
    "stockout": "Whether the balance is exactly 0, whatever the source's own flag says.",
}


def _define_table(
    layer: str,
    name: str,
    description: str,
    shared_columns: str = "",
    /,
    **custom_descriptions: str,
) -> Table:
    """Define a table using ``COLUMN_DESCRIPTIONS`` for ``shared_columns``, merged with ``custom_descriptions``."""
    return Table(
        layer,
        name,
        description,
        {column: COLUMN_DESCRIPTIONS[column] for column in shared_columns.split()}
        | custom_descriptions,
    )


def _define_clean_table(
    name: str, description: str, shared_columns: str = "", /, **custom_descriptions: str
) -> Table:
    return _define_table(
        "clean",
        name,
        description,
        f"{shared_columns} source_rows processed_at",
        **custom_descriptions,
    )


def define_landed_table(export: Export) -> Table:
    return Table(
        "landed",
        export.name,
        f"{export.description} Landed as text, unchanged.".strip(),
        INGESTION_METADATA_COLUMNS,
    )


def define_gate_report_table(gate_name: str) -> Table:
    return _define_table(
        "control",
        gate_name,
        "The figures and verdicts of the gate's latest run.",
        "checked_at",
    )


ARRIVAL_MANIFEST = _define_table(
    "control",
    "arrival_manifest",
    "What the latest delivery held of each expected export.",
    "checked_at",
    status="'ok', 'empty' at zero bytes, or 'missing' without a file.",
    size_bytes="The size of all files of the export.",
    data_lines="The lines of all files of the export, less their headers.",
)
REJECTED_POSTS = _define_table(
    "control",
    "rejected_call_posts",
    "Requests to record a call result that failed validation, kept for inspection.",
    "recorded_by",
    body="The request as it was received.",
    errors="The fields that broke their rule, or 'body' if it wasn't one JSON object.",
)

CLEAN_CUSTOMERS = _define_clean_table(
    "clean_customers",
    "One row per business: the oldest of the registrations that share a tax id.",
    "customer_id legal_name",
    tax_id="Digits only, padded with zeros to 14; null if the source had no digits.",
    registered_on="The day of the surviving registration.",
    duplicate_ids="The ids of the business's discarded registrations.",
)
CLEAN_ORDERS = _define_clean_table(
    "clean_orders",
    "Every order header, typed.",
    "ordered_on order_year order_month",
    cancelled="Whether the status is exactly 'Cancelled'; null without a status.",
    net_value="0 for a cancelled order, else its total. Returns can make it negative.",
)
CLEAN_PRODUCTS = _define_clean_table(
    "clean_products",
    "Every product, typed.",
    "launched_on",
    active="Whether the source's flag is exactly 'Y'.",
)
CLEAN_ORDER_ITEMS = _define_clean_table(
    "clean_order_items",
    "Every order line, typed, returns included.",
    "quantity returned unit_price",
    abs_quantity="Units on the line without their sign.",
    discontinued="Whether the catalogue marks the product as no longer active.",
)
CLEAN_SELLERS = _define_clean_table(
    "clean_sellers",
    "Every seller, typed.",
    left_on="The leaving date; null while employed.",
    monthly_target="The revenue expected of the seller per month.",
)
CLEAN_ASSIGNMENTS = _define_clean_table(
    "clean_assignments",
    "Every assignment of a customer to a seller, typed and unrepaired.",
    is_current="Whether the assignment is open and its seller has not left.",
    is_orphaned="Whether the assignment is still open although its seller has left.",
)
CLEAN_OPPORTUNITIES = _define_clean_table(
    "clean_opportunities",
    "Every deal of the sales funnel, typed.",
    won="Whether the stage is 'Closed won'; null without a stage.",
    lost="Whether the stage is 'Closed lost'; null without a stage.",
)
CLEAN_VISITS = _define_clean_table(
    "clean_visits",
    "Every visit to a customer, typed, repeats included.",
    duration_min="The visit's length in minutes.",
)
CLEAN_PAYMENTS = _define_clean_table(
    "clean_payments",
    "Every receivable, typed, repeats included.",
    net_amount="The amount less the payment provider's fee.",
    paid_on="The day of payment; null while unpaid.",
)
CLEAN_STOCK = _define_clean_table(
    "clean_stock",
    "Every weekly stock count, typed, recounts included.",
    "snapshot_on balance stockout",
)

# Dimensions and marts document only ambiguous columns; the fact table and views document every column.
CUSTOMER_DIM = _define_table(
    "business",
    "customer_dim",
    "One row per business, with a summary of its orders.",
    "days_since_order",
    revenue="The net value of all its orders that weren't cancelled.",
)
PRODUCT_DIM = _define_table(
    "business",
    "product_dim",
    "One row per product, sold or not.",
    discontinued="Whether the product is no longer active. Its past sales stay in the fact.",
)
SELLER_DIM = _define_table(
    "business",
    "seller_dim",
    "One row per seller, past or present.",
    active="Whether no leaving date is on record.",
)
CALENDAR_DIM = _define_table(
    "business", "calendar_dim", "One row per day of the trading period.", "is_peak"
)
SALES_FACT = Table(
    "business",
    "sales_fact",
    "One row per order line, without cancelled orders and with returns as negative rows.",
    {column: COLUMN_DESCRIPTIONS[column] for column in FACT_COLUMNS},
    partition_by=MONTH_COLUMNS,
    sort_by=("customer_id",),
)
SELLER_MART = _define_table(
    "business",
    "seller_mart",
    "Results per seller and month.",
    "avg_ticket",
    attainment="Revenue as a fraction of the monthly target; 1 is on target.",
)
PRODUCT_MART = _define_table(
    "business",
    "product_mart",
    "Results per product and month.",
    abc_class="A for the best sellers that make the bulk of all-time revenue, B for the next, C for the tail.",
)
RECEIVABLES_MART = _define_table(
    "business",
    "receivables_mart",
    "Receivables of standing orders per month in which they fall due.",
    received="The amount of the month's titles that has been paid, on time or not.",
    mean_delay_days="The mean delay of the titles that were paid late.",
    fee_cost="What payment providers keep of the month's titles.",
)

MONTHLY_REVENUE = _define_table(
    "business",
    "monthly_revenue",
    "How revenue develops month by month, and whether the season explains it.",
    "order_year order_month is_peak revenue margin margin_pct order_count avg_ticket",
)
BRAND_RANKING = _define_table(
    "business",
    "brand_ranking",
    "Which brands bring the revenue, and at what margin.",
    "brand revenue margin margin_pct sku_count order_count",
    revenue_share="The brand's fraction of all revenue.",
)
CATEGORY_MARGIN = _define_table(
    "business",
    "category_margin",
    "Which categories earn margin and which only move volume.",
    "category revenue margin margin_pct pieces",
)
CUSTOMERS_AT_RISK = _define_table(
    "business",
    "customers_at_risk",
    "Which customers have stopped buying, and what that costs per month.",
    "customer_id legal_name segment city last_order_on days_since_order order_count",
    monthly_value="Revenue per month between the first and the last order; null if both fell on one day.",
)
LAUNCH_EFFECT = _define_table(
    "business",
    "launch_effect",
    "How much of a product's revenue came while it was new.",
    "sku description brand launched_on",
    launch_revenue="Revenue from the launch day to the end of the launch period.",
    later_revenue="Revenue after the launch period.",
    total_revenue="All revenue, including undated sales and sales before the launch.",
    launch_weight="Launch revenue as a fraction of the total.",
)
STOCKOUT_BY_BRAND = _define_table(
    "business",
    "stockout_by_brand",
    "How often each brand's products were sold out.",
    "brand",
    snapshots="Stock counts of the brand's products.",
    stockouts="Counts that found nothing in stock.",
    stockout_rate="Stock-outs as a fraction of the counts, not of days.",
    mean_balance="The mean of the counted balances.",
)
CALL_OUTCOMES = _define_table(
    "business",
    "call_outcomes",
    "What came of each call. People write it, so it is only ever appended to and never rebuilt.",
    "seller status note recorded_at recorded_by post_id",
    customer_id="The customer who was called.",
    queue_date="The week of the queue that led to the call.",
)

CUSTOMER_FEATURES = _define_table(
    "model",
    "customer_features",
    "What was known of each buying customer at the serving cut; the input of scoring.",
    " ".join(["customer_id", *FEATURES, "as_of"]),
)


def define_training_set_table(horizon_days: int) -> Table:
    label_descriptions = {
        get_label_column(
            horizon_days
        ): f"1 if the customer bought in the {horizon_days} days from the cut, else 0."
    }
    description = "The customer features at the training cut, with what happened next."
    return Table(
        "model",
        "training_set",
        description,
        {**CUSTOMER_FEATURES.columns, **label_descriptions},
    )


CALL_FEEDBACK_SET = _define_table(
    "model",
    "call_feedback_set",
    "One row per called customer and week: how the call ended, and what was known before it.",
    " ".join(["customer_id", "as_of", "status", *FEATURES]),
    sold="1 if the latest result of that week's call is a sale, else 0.",
)
METRICS_HISTORY = _define_table(
    "model",
    "propensity_train",
    "One row per training of the purchase model; only ever appended to.",
    "version as_of",
    customers="Rows in the training set.",
    base_rate="The share of them who bought: what calling blindly would achieve.",
    auc="The area under the ROC curve on the holdout.",
    baseline_recency="The holdout AUC of calling the most recent buyers first.",
    baseline_value="The holdout AUC of calling the largest buyers first.",
    baseline_delay="The holdout AUC of calling the most overdue buyers first.",
    hits="Buyers in a queue picked by out-of-fold scores.",
    lift="That queue's purchase rate in multiples of the base rate.",
    top_feature="The feature whose shuffling costs the most AUC.",
    trained_at="When the model was trained.",
)
PROPENSITY_SCORES = _define_table(
    "model",
    "propensity_scores",
    "Each buying customer's score by the production model.",
    "customer_id score band as_of version",
)
HOLDOUT_CALIBRATION = _define_table(
    "model",
    "holdout_calibration",
    "The purchase rate per score band among customers whom the model never saw.",
    "band",
    customers="Holdout customers in the band.",
    buyers="Those of them who bought.",
    purchase_rate="Buyers per customer. It rises with the band if the score works.",
    mean_score="What the model expected that rate to be.",
)
WEEKLY_CALL_QUEUE = _define_table(
    "model",
    "weekly_call_queue",
    "This week's calls: the best-scored customers who have an employed seller.",
    "seller customer_id legal_name city state score band avg_ticket",
    call_order="The place in the seller's list; 1 is the first call.",
    reason="Why to call now.",
    suggested_sku="A product of the preferred brand that the customer hasn't bought lately.",
    stock_balance="That product's latest stock count.",
    suggestion="The offer as a sentence.",
)

# The lookups are table-valued functions; their parameters are documented alongside their columns.
PRIORITISE_SELLER = _define_table(
    "model",
    "prioritise_seller",
    "Whom a seller should call first this week.",
    "reason_text",
    **WEEKLY_CALL_QUEUE.columns,
    wanted="The name of the seller.",
    calls="How many calls to list.",
)
CUSTOMER_PROFILE = _define_table(
    "model",
    "customer_profile",
    "The briefing on one customer before a call.",
    "customer_id legal_name segment city state order_count score band open_opps visits_90d reason_text",
    **CUSTOMER_DIM.columns,
    in_queue="Whether the customer is to be called this week.",
    reason="Why to call now; null outside the queue.",
    wanted="The id of the customer.",
)
STOCK_AVAILABILITY = _define_table(
    "model",
    "stock_availability",
    "The latest known stock of one product.",
    "sku description brand snapshot_on balance stockout",
    **PRODUCT_DIM.columns,
    wanted="The SKU.",
)
SUGGEST_PRODUCTS = _define_table(
    "model",
    "suggest_products",
    "Products of its preferred brand that a customer could restock.",
    "customer_id sku description brand",
    suggestion_rank="The place among the customer's offers; 1 is the most bought product.",
    past_quantity="The units that the customer has bought, not counting returns.",
    last_bought_on="The day on which the customer last bought the product.",
    stock_balance="The product's latest stock count.",
    wanted="The id of the customer.",
)

LATEST_OUTCOME = _define_table(
    "business",
    "latest_outcome",
    "Each customer's latest call result, kept by a stream.",
    "status note recorded_at",
    customer_id=CALL_OUTCOMES.columns["customer_id"],
)
OUTCOME_PROGRESS = _define_table(
    "business",
    "outcome_progress",
    "Each seller's progress through the week's queue, kept by a stream.",
    "seller",
    in_queue="The seller's queued customers.",
    worked="Those whose latest result has a status.",
)
CURRENT_STOCK = _define_table(
    "business",
    "current_stock",
    "Each SKU's latest stock count, kept by a stream.",
    "sku snapshot_on balance stockout",
)
RUNNING_REVENUE = _define_table(
    "business",
    "running_revenue",
    "Monthly totals of the order lines streamed in so far.",
    "order_year order_month revenue margin order_count",
    line_count="Order lines.",
    last_batch="The number of the last batch that these totals contain.",
)
COUNTED_ORDERS = _define_table(
    "control",
    "counted_orders",
    "The orders that the running revenue has counted.",
    batch="The number of the batch that brought the order's first line.",
    id_range="The range of ids that the order belongs to, by which a batch finds it.",
)
ORDER_DIGESTS = _define_table(
    "control",
    "order_digests",
    "A hash of each order's rows in the sales fact, by which a merge finds the orders that changed.",
    "order_id order_year order_month",
    digest="Changes with any value of the order's header or lines.",
)
