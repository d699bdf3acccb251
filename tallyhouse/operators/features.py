"""Twenty point-in-time features per customer, computed as of the start of a cutoff date.

Features use only orders, opportunities and visits dated strictly before the cutoff. Training and scoring share
these functions to prevent training-serving skew. Rows for high-volume customers are partially aggregated before
every shuffle, so no single task holds all of them.
"""

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, date_add, datediff, lit, struct

from tallyhouse.functions.arithmetic import ratio
from tallyhouse.functions.sql import columns, literal
from tallyhouse.operators.frames import unpivot
from tallyhouse.operators.star import aggregate_fact_by_order, valued_lines
from tallyhouse.sources.scratch import staged

RFM_FEATURES = (
    "recency_days",
    "order_count",
    "total_value",
    "avg_ticket",
    "total_margin",
    "margin_pct",
)
CADENCE_FEATURES = ("mean_gap_days", "gap_stddev_days", "relative_delay", "orders_90d")
CRM_FEATURES = ("open_opps", "won_opps", "win_rate", "visits_90d", "visit_conversion")
PRODUCT_MIX_FEATURES = (
    "sku_count",
    "category_count",
    "brand_count",
    "top_brand_share",
    "bought_launch",
)
FEATURES = RFM_FEATURES + CADENCE_FEATURES + CRM_FEATURES + PRODUCT_MIX_FEATURES
SALES_COLUMNS = "customer_id order_id ordered_on sku brand category revenue margin launched_on".split()
# Order line columns needed to derive SALES_COLUMNS by joining the product catalogue.
BASE_LINE_COLUMNS = "customer_id order_id ordered_on sku quantity gross_value".split()

# These windows and the cap are part of the feature definitions; changing them invalidates saved models.
RECENT_ACTIVITY_WINDOW = timedelta(days=90)
NEW_PRODUCT_WINDOW = timedelta(days=120)
MAX_RELATIVE_DELAY = 10

# Number of order lines that one task can aggregate in memory.
LINES_PER_TASK = 500_000
# High enough that a hash bucket without a skewed customer stays well below LINES_PER_TASK.
_BUCKETS_PER_TASK = 8


def get_label_column(horizon_days: int) -> str:
    """Return the name of the label column for a purchase within ``horizon_days`` of the cutoff."""
    return f"bought_{horizon_days:d}d"


def buyers(order_sales: DataFrame, cutoff: date) -> DataFrame:
    """Return the distinct customers with an order before the cutoff. Only these customers have features."""
    return (
        order_sales.filter(f"ordered_on < {literal(cutoff)}")
        .select("customer_id")
        .distinct()
    )


def build_order_features(
    order_sales: DataFrame, cutoff: date, horizon_days: int = 0
) -> DataFrame:
    """Build ``RFM_FEATURES`` and ``CADENCE_FEATURES`` for customers with an order before the cutoff.

    If ``horizon_days`` is set, the label is computed in the same pass. Orders within the horizon are masked first
    to prevent label leakage. The collected set of order dates is bounded by the number of calendar days.
    """
    before_cutoff = f"ordered_on < {literal(cutoff)}"
    masked_orders = order_sales.filter(
        f"ordered_on < {literal(cutoff + timedelta(days=horizon_days))}"
    ).selectExpr(
        "customer_id",
        *(
            f"IF({before_cutoff}, {name}, NULL) AS past_{name}"
            for name in ("ordered_on", "revenue", "margin")
        ),
        f"IF({before_cutoff}, 0, 1) AS in_horizon",
    )
    order_stats = masked_orders.groupBy("customer_id").agg(
        *columns(
            f"datediff({literal(cutoff)}, max(past_ordered_on)) AS recency_days",
            "count(past_ordered_on) AS order_count",
            "CAST(sum(past_revenue) AS DOUBLE) AS total_value",
            "CAST(sum(past_margin) AS DOUBLE) AS total_margin",
            "CAST(datediff(max(past_ordered_on), min(past_ordered_on)) AS BIGINT) AS span_days",
            f"count_if(past_ordered_on >= {literal(cutoff - RECENT_ACTIVITY_WINDOW)}) AS orders_90d",
            "sort_array(collect_set(past_ordered_on)) AS order_days",
            "max(in_horizon) AS bought",
        )
    )
    mean_gap = ratio("span_days", "order_count - 1")
    return order_stats.filter("order_count > 0").selectExpr(
        "customer_id",
        "recency_days",
        "order_count",
        "total_value",
        f"{ratio('total_value', 'order_count')} AS avg_ticket",
        "total_margin",
        f"{ratio('total_margin', 'total_value')} AS margin_pct",
        f"{mean_gap} AS mean_gap_days",
        f"{_gap_stddev_expr('order_days', 'span_days')} AS gap_stddev_days",
        f"IF(span_days > 0, least({ratio('recency_days', mean_gap)}, {MAX_RELATIVE_DELAY}), NULL) AS relative_delay",
        "orders_90d",
        *([f"bought AS {get_label_column(horizon_days)}"] if horizon_days else []),
    )


def _gap_stddev_expr(days: str, span: str) -> str:
    """Return SQL for the sample standard deviation of gaps between sorted dates. Integer sums keep it deterministic."""
    gaps = f"transform({days}, (day, i) -> CAST(datediff(day, {days}[greatest(i - 1, 0)]) AS BIGINT))"
    sum_of_squares = f"aggregate({gaps}, 0L, (total, gap) -> total + gap * gap)"
    n = f"(size({days}) - 1L)"
    return f"IF({n} > 1, sqrt({ratio(f'{n} * {sum_of_squares} - {span} * {span}', f'{n} * ({n} - 1)')}), NULL)"


def with_crm_features(
    customers: DataFrame, opportunities: DataFrame, visits: DataFrame, cutoff: date
) -> DataFrame:
    """Add ``CRM_FEATURES``, defaulting to 0 for customers without opportunities or visits.

    The CRM has no stage history, so opportunities opened before the cutoff are counted at their current stage.
    """
    opportunity_stats = (
        opportunities.filter(f"opened_on < {literal(cutoff)}")
        .groupBy("customer_id")
        .agg(
            *columns(
                "count_if(NOT won AND NOT lost) AS open_opps",
                "count_if(won) AS won_opps",
                "count_if(won) / count(*) AS win_rate",
            )
        )
    )
    visit_stats = (
        visits.filter(f"visited_on < {literal(cutoff)}")
        .groupBy("customer_id")
        .agg(
            *columns(
                f"count_if(visited_on >= {literal(cutoff - RECENT_ACTIVITY_WINDOW)}) AS visits_90d",
                "count_if(outcome = 'Order placed') / count(*) AS visit_conversion",
            )
        )
    )
    return (
        customers.join(opportunity_stats, "customer_id", "left")
        .join(visit_stats, "customer_id", "left")
        .selectExpr(
            *customers.columns,
            *(f"coalesce({name}, 0) AS {name}" for name in CRM_FEATURES),
        )
    )


def is_new_product(cutoff: date) -> str:
    """Return a SQL predicate for ``launched_on`` falling within ``NEW_PRODUCT_WINDOW`` before the cutoff."""
    return f"launched_on >= {literal(cutoff - NEW_PRODUCT_WINDOW)} AND launched_on < {literal(cutoff)}"


def build_product_mix_features(sales: DataFrame, cutoff: date) -> DataFrame:
    """Build ``PRODUCT_MIX_FEATURES`` from materialised fact rows that include the product's ``launched_on``."""
    return build_product_mix_features_at_cutoffs(sales, [cutoff]).drop("as_of")


def build_product_mix_features_at_cutoffs(
    sales: DataFrame, cuts: Collection[date], products: DataFrame | None = None
) -> DataFrame:
    """Build ``PRODUCT_MIX_FEATURES`` for each cutoff in ``cuts`` (``as_of``), at roughly the cost of one cutoff.

    Repeat purchases are rare within an input partition, so unpivoting and aggregating before the shuffle would
    inflate the row count. Lines are instead repartitioned once by customer, with the partition count scaled to the
    input. Only skewed customers, whose lines exceed one task's capacity, are partially aggregated first.

    If a broadcastable ``products`` is given, it is joined after repartitioning and ``sales`` needs only ``BASE_LINE_COLUMNS``.
    """
    cuts = sorted(set(cuts))
    new_product_flags = [
        f"IF(ordered_on < {literal(cutoff)}, IF({is_new_product(cutoff)}, 1, 0), NULL) AS is_new_{index}"
        for index, cutoff in enumerate(cuts)
    ]
    select_exprs = [
        "customer_id",
        "sku",
        "brand",
        "category",
        "revenue",
        *new_product_flags,
    ]
    past_sales = sales.filter(f"ordered_on < {literal(cuts[-1])}")
    lines = past_sales.selectExpr(*select_exprs) if products is None else past_sales

    def aggregate_mix(df: DataFrame) -> DataFrame:
        return _mix(
            (
                df
                if products is None
                else valued_lines(df, products).selectExpr(*select_exprs)
            ),
            cuts,
        )

    num_partitions = -(-lines.count() // LINES_PER_TASK)
    if num_partitions <= 1:
        return aggregate_mix(lines)
    num_partitions = max(
        num_partitions, sales.sparkSession.sparkContext.defaultParallelism
    )
    skewed_customers = staged(
        _find_skewed_customers(lines, num_partitions * _BUCKETS_PER_TASK)
    )
    if skewed_customers.isEmpty():
        return aggregate_mix(lines.repartition(num_partitions, "customer_id"))
    skewed_lines, regular_lines = (
        lines.join(broadcast(skewed_customers), "customer_id", how)
        for how in ("left_semi", "left_anti")
    )
    return aggregate_mix(skewed_lines).union(
        aggregate_mix(regular_lines.repartition(num_partitions, "customer_id"))
    )


def _find_skewed_customers(lines: DataFrame, buckets: int) -> DataFrame:
    """Return the exact set of customers with more than ``LINES_PER_TASK`` lines.

    Counting every customer would shuffle one row per customer and task. Instead, lines are counted per hash bucket
    first, then per customer only within buckets that exceed the threshold.
    """
    exceeds_threshold = f"count > {LINES_PER_TASK}"
    bucketed_lines = lines.selectExpr(
        "customer_id", f"pmod(xxhash64(customer_id), {buckets:d}) AS bucket"
    )
    oversized_buckets = (
        bucketed_lines.groupBy("bucket").count().filter(exceeds_threshold)
    )
    candidates = bucketed_lines.join(
        broadcast(oversized_buckets), "bucket", "left_semi"
    )
    return (
        candidates.groupBy("customer_id")
        .count()
        .filter(exceeds_threshold)
        .select("customer_id")
    )


def _mix(lines: DataFrame, cuts: Sequence[date]) -> DataFrame:
    """Unpivot lines by SKU, brand and category, then aggregate product mix features per customer and cutoff.

    ``is_new_<index>`` is null for items not purchased before the cutoff at that index.
    """
    facets = {
        "sku": ["sku", "NULL"],
        "category": ["category", "NULL"],
        "brand": ["brand", "revenue"],
    }
    agg_exprs, feature_structs = [], []
    for index, cutoff in enumerate(cuts):
        is_new_col, revenue_col = f"is_new_{index}", f"brand_revenue_{index}"
        agg_exprs += [
            f"sum(IF({is_new_col} IS NULL, NULL, revenue)) AS {revenue_col}",
            f"max({is_new_col}) AS {is_new_col}",
        ]
        feature_exprs = (
            *(
                f"count(IF(facet = '{name}' AND value IS NOT NULL, {is_new_col}, NULL)) AS {name}_count"
                for name in facets
            ),
            f"coalesce({ratio(f'max({revenue_col})', f'sum({revenue_col})')}, 0) AS top_brand_share",
            f"max({is_new_col}) AS bought_launch",
            f"{literal(cutoff)} AS as_of",
        )
        feature_structs.append(struct(*columns(*feature_exprs)))
    return (
        unpivot(
            lines,
            facets,
            "facet, value, revenue",
            keep=lines.drop(*facets, "revenue").columns,
        )
        .groupBy("customer_id", "facet", "value")
        .agg(*columns(*agg_exprs))
        .groupBy("customer_id")
        .agg(array(*feature_structs).alias("cuts"))
        .selectExpr("customer_id", "inline(cuts)")
        .filter("bought_launch IS NOT NULL")
    )


def build_customer_features(
    sales: DataFrame,
    opportunities: DataFrame,
    visits: DataFrame,
    cutoff: date,
    horizon_days: int = 0,
    precomputed_mix: DataFrame | None = None,
) -> DataFrame:
    """Build all ``FEATURES`` at the cutoff (``as_of``), plus the training label if ``horizon_days`` is set.

    ``sales`` holds fact rows with ``SALES_COLUMNS``. It is scanned several times, so it should be materialised.
    For several cutoffs, pass the materialised ``build_product_mix_features_at_cutoffs`` output as ``precomputed_mix``.
    """
    order_sales = aggregate_fact_by_order(sales, "customer_id", "ordered_on")
    product_mix = (
        build_product_mix_features(sales, cutoff)
        if precomputed_mix is None
        else precomputed_mix.filter(f"as_of = {literal(cutoff)}").drop("as_of")
    )
    purchase_features = build_order_features(order_sales, cutoff, horizon_days).join(
        product_mix, "customer_id"
    )
    return with_crm_features(
        purchase_features, opportunities, visits, cutoff
    ).selectExpr(
        "customer_id",
        *FEATURES,
        f"{literal(cutoff)} AS as_of",
        *([get_label_column(horizon_days)] if horizon_days else []),
    )


def with_point_in_time_features(
    observations: DataFrame,
    sales: DataFrame,
    opportunities: DataFrame,
    visits: DataFrame,
) -> DataFrame:
    """Add all ``FEATURES`` to distinct (``customer_id``, ``as_of``) pairs, dropping pairs without prior sales.

    Features depend only on date differences, so each pair is treated as a separate customer with its dates shifted
    to a common cutoff. A single ``build_customer_features`` call then covers any number of cutoffs.
    """
    common_cutoff = date(2000, 1, 1)
    composite_key = struct("customer_id", "as_of")
    customer_cutoffs = observations.select("customer_id", "as_of")
    day_offset = datediff(lit(common_cutoff), "as_of")

    def align_to_cutoff(
        df: DataFrame, event_date_col: str, *other_date_cols: str
    ) -> DataFrame:
        history = df.join(customer_cutoffs, "customer_id").filter(
            f"{event_date_col} < as_of"
        )
        shifted_dates = {
            name: date_add(name, day_offset)
            for name in (event_date_col, *other_date_cols)
        }
        return history.withColumns(
            {**shifted_dates, "customer_id": composite_key}
        ).drop("as_of")

    past_sales = staged(
        align_to_cutoff(sales.select(*SALES_COLUMNS), "ordered_on", "launched_on")
    )
    features_df = build_customer_features(
        past_sales,
        align_to_cutoff(opportunities, "opened_on"),
        align_to_cutoff(visits, "visited_on"),
        common_cutoff,
    )
    return observations.join(
        features_df.select("customer_id.*", *FEATURES), ["customer_id", "as_of"]
    )
