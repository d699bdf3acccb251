"""Data quality constraints and gates. Checks return results as data; enforcement is handled separately."""

import logging
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from tallyhouse.errors import QualityGateError
from tallyhouse.functions.sql import columns, literal
from tallyhouse.functions.text import TAX_ID_DIGITS, is_blank
from tallyhouse.operators.frames import combine_summaries, unpivot
from tallyhouse.settings import ModelThresholds

logger = logging.getLogger(__name__)

Constraints = Mapping[str, str]


def enforce_gate(gate_name: str, failures: Sequence[str], enforce: bool) -> None:
    """Raise ``QualityGateError`` for any ``failures`` if ``enforce`` is set; otherwise log them as warnings."""
    if failures and enforce:
        raise QualityGateError(gate_name, failures)
    for failure in failures:
        logger.warning("%s: %s", gate_name, failure)


def collect_failures(report: DataFrame, pass_condition: str = "passed") -> list[str]:
    """Return one message per failed check, listing its column values.

    ``report`` has one row per check. ``pass_condition`` is a boolean column name or a SQL predicate.
    """
    failed_rows = (
        report.filter(f"({pass_condition}) IS NOT TRUE").drop(pass_condition).collect()
    )
    return sorted(
        ", ".join(f"{name}={value}" for name, value in row.asDict().items())
        for row in failed_rows
    )


def find_violations(df: DataFrame, key_col: str, constraints: Constraints) -> DataFrame:
    """Return one row per input row and violated constraint. A null result counts as a violation."""
    violation_exprs = {
        name: [f"({condition}) IS NOT TRUE"] for name, condition in constraints.items()
    }
    invalid_rows = df.filter(" OR ".join(expr for (expr,) in violation_exprs.values()))
    results = unpivot(
        invalid_rows,
        violation_exprs,
        "constraint_name, broken",
        keep=[f"{key_col} AS row_id"],
    )
    return results.filter("broken").drop("broken")


def count_violations(df: DataFrame, constraints: Constraints) -> dict[str, int]:
    """Count violations per constraint in a single pass, omitting constraints with none."""
    count_exprs = (
        f"count_if(({condition}) IS NOT TRUE) AS {name}"
        for name, condition in constraints.items()
    )
    return {
        name: count
        for name, count in df.selectExpr(*count_exprs).first().asDict().items()
        if count
    }


def run_quality_checks(
    fact: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    product_mart: DataFrame,
    row_count_bounds: tuple[int, int],
    control_total: Decimal | None = None,
) -> DataFrame:
    """Run nine checks on the business tables, plus a revenue reconciliation if ``control_total`` is given.

    ``fact`` should be materialised, as its amounts, order ids and customer ids are scanned separately. Only per-key
    counts are shuffled, so hot keys cannot skew the anti joins that find orphans.
    """
    metrics = combine_summaries(
        fact.selectExpr(
            "count(*) AS fact_rows",
            "sum(revenue) AS fact_revenue",
            "count_if(revenue < 0 AND NOT returned) AS negative_sales",
        ),
        _count_orphans(fact, orders, "order_id", "orphan_orders"),
        _count_orphans(fact, customers, "customer_id", "orphan_customers"),
        orders.selectExpr(
            "sum(net_value) AS order_value",
            "count_if(ordered_on IS NULL) AS undated_orders",
        ),
        customers.selectExpr(
            "count(tax_id) - count(DISTINCT tax_id) AS repeated_tax_ids",
            rf"count_if(tax_id NOT RLIKE r'^\d{{{TAX_ID_DIGITS}}}\z') AS malformed_tax_ids",
        ),
        product_mart.selectExpr("sum(revenue) AS mart_revenue"),
    )
    checks = {
        "revenue_reconciles": ("fact_revenue", "order_value", "order_value"),
        "tax_id_unique": ("repeated_tax_ids", 0, 0),
        "order_date_present": ("undated_orders", 0, 0),
        "negative_only_returns": ("negative_sales", 0, 0),
        "fact_volume": ("fact_rows", *row_count_bounds),
        "no_orphan_orders": ("orphan_orders", 0, 0),
        "no_orphan_customers": ("orphan_customers", 0, 0),
        "mart_matches_fact": ("mart_revenue", "fact_revenue", "fact_revenue"),
        "tax_id_format": ("malformed_tax_ids", 0, 0),
    }
    if control_total is not None:
        checks["revenue_matches_control"] = (
            "fact_revenue",
            control_total,
            control_total,
        )
    check_exprs = {
        name: [f"CAST(coalesce({term}, 0) AS DECIMAL(28,2))" for term in terms]
        for name, terms in checks.items()
    }
    return unpivot(
        metrics, check_exprs, "check_name, computed, expected_min, expected_max"
    ).selectExpr("*", "computed BETWEEN expected_min AND expected_max AS passed")


def _count_orphans(
    fact: DataFrame, parent: DataFrame, join_key: str, alias: str
) -> DataFrame:
    return (
        fact.groupBy(join_key)
        .count()
        .join(parent.select(join_key), join_key, "left_anti")
        .selectExpr(f"sum(count) AS {alias}")
    )


def run_queue_checks(queue: DataFrame, expected_size: int) -> DataFrame:
    """Check that the call queue has the expected row count, no blank reasons and no scores outside [0, 1]."""
    metrics = queue.selectExpr(
        "count(*) AS calls",
        f"count_if({is_blank('reason')}) AS unexplained",
        "count_if(score < 0 OR score > 1) AS out_of_range",
    )
    checks = {
        "row_count": ("calls", f"{expected_size:d}L"),
        "reason_present": ("unexplained", "0L"),
        "score_in_range": ("out_of_range", "0L"),
    }
    return unpivot(metrics, checks, "check_name, computed, expected").selectExpr(
        "*", "computed = expected AS passed"
    )


def run_model_checks(metrics: DataFrame, thresholds: ModelThresholds) -> DataFrame:
    """Check one row of model metrics against the baseline, leakage and lift thresholds. Undefined metrics fail."""
    min_auc = f"greatest(baseline_recency, baseline_value, baseline_delay) + {literal(thresholds.margin_over_rules)}"
    leak_auc = literal(float(thresholds.leak_auc))
    min_lift = literal(float(thresholds.min_lift))
    checks = {
        "beats_rules": ("auc", min_auc, f"(auc > {min_auc}) IS TRUE"),
        "no_leak": ("auc", leak_auc, f"(auc < {leak_auc}) IS TRUE"),
        "lift": ("lift", min_lift, f"(lift >= {min_lift}) IS TRUE"),
    }
    return unpivot(metrics, checks, "gate_name, computed, threshold, passed")
