"""Source table definitions and a reader for their Parquet snapshots."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import identifier


@dataclass(frozen=True)
class Export:
    """An ERP or CRM table exported with all columns as strings. Its name is prefixed with the source system."""

    name: str
    description: str = ""
    columns: tuple[str, ...] = ()

    @property
    def system(self) -> str:
        return self.name.partition("_")[0]

    @property
    def schema(self) -> str:
        return ", ".join(f"{identifier(column)} STRING" for column in self.columns)


@dataclass(frozen=True)
class Feed:
    """A typed table produced by the sales team's app."""

    name: str
    schema: str


def _define_export(name: str, description: str, columns: str) -> Export:
    return Export(name, description, tuple(columns.split()))


PRODUCTS = _define_export(
    "erp_products",
    "The product catalogue, one row per SKU.",
    "sku description category brand scent_family list_price unit_cost sales_unit active launched_on",
)
ORDERS = _define_export(
    "erp_orders",
    "Order headers, one row per order.",
    "order_id customer_id seller_id ordered_on channel status total_value",
)
ORDER_ITEMS = _define_export(
    "erp_order_items",
    "Order lines; a negative quantity is a return.",
    "item_id order_id sku quantity unit_price discount_pct gross_value",
)
PAYMENTS = _define_export(
    "erp_payments",
    "Receivables with their due and payment dates.",
    "payment_id order_id pay_method instalments amount fee_pct net_amount due_on paid_on payment_status",
)
STOCK = _define_export(
    "erp_stock",
    "Weekly stock counts per SKU.",
    "snapshot_on sku balance stockout_flag",
)
CUSTOMERS = _define_export(
    "crm_customers",
    "Customer registrations; a business can have several.",
    "customer_id tax_id legal_name segment city state district registered_on active",
)
SELLERS = _define_export(
    "crm_sellers",
    "The sales team, past and present.",
    "seller_id seller_name territory state hired_on left_on monthly_target",
)
ASSIGNMENTS = _define_export(
    "crm_assignments",
    "Periods in which a seller looks after a customer.",
    "assignment_id customer_id seller_id started_on ended_on",
)
OPPORTUNITIES = _define_export(
    "crm_opportunities",
    "Deals in the sales funnel, in their current state.",
    "opportunity_id customer_id seller_id origin opened_on stage probability_pct estimated_value closed_on "
    "cycle_days loss_reason",
)
VISITS = _define_export(
    "crm_visits",
    "Sellers' visits to customers.",
    "visit_id customer_id seller_id visited_on outcome duration_min",
)

ERP_EXPORTS = (PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS, STOCK)
CRM_EXPORTS = (CUSTOMERS, SELLERS, ASSIGNMENTS, OPPORTUNITIES, VISITS)
ALL_EXPORTS = ERP_EXPORTS + CRM_EXPORTS

CALL_OUTCOMES = Feed(
    "call_outcomes",
    "customer_id BIGINT, seller STRING, status STRING, note STRING, recorded_at TIMESTAMP, "
    "recorded_by STRING, queue_date DATE",
)
CALL_POSTS = Feed(
    "call_posts",
    "post_id BIGINT, received_at TIMESTAMP, user_email STRING, body STRING",
)


def read_snapshot(
    spark: SparkSession, data_dir: str, source: Export | Feed
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the declared schema, avoiding a schema inference job."""
    return spark.read.schema(source.schema).parquet(f"{data_dir}/{source.name}.parquet")
