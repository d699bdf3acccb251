"""Data quality and metadata gates. Failed checks are reported, and also raise when ``enforce`` is set."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal
from tallyhouse.operators import checks, marts
from tallyhouse.operators.checks import collect_failures, enforce_gate
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.star import MONTH_COLUMNS
from tallyhouse.plans import tables
from tallyhouse.plans.datasets import Snapshot
from tallyhouse.plans.ingest.cleaning import CLEANING_STEPS
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.catalog import (
    list_catalog_columns,
    compute_description_coverage,
)
from tallyhouse.sources.scratch import materialise, staged
from tallyhouse.sources.warehouse import Warehouse


def check_gate_report(gate_name: str, report_df: DataFrame, enforce: bool) -> DataFrame:
    """Return the gate report, raising if ``enforce`` is set and any check failed."""
    if enforce:
        report_df = materialise(report_df)
        enforce_gate(gate_name, collect_failures(report_df), enforce)
    return report_df


def record_gate_report(
    gate_name: str, report_df: DataFrame, warehouse: Warehouse, enforce: bool
) -> None:
    """Write the gate report before logging or raising its failures, so it is available if the job aborts."""
    stored_df = warehouse.replace(
        tables.define_gate_report_table(gate_name),
        report_df.selectExpr("*", "current_timestamp() AS checked_at"),
    )
    enforce_gate(gate_name, collect_failures(stored_df.drop("checked_at")), enforce)


def quality_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the nine quality checks on the business tables, covering reconciliation, key integrity and row counts."""
    snapshot = Snapshot(spark, data_dir)
    required_columns = [
        "order_id",
        "customer_id",
        "sku",
        *MONTH_COLUMNS,
        "quantity",
        "revenue",
        "margin",
        "returned",
    ]
    fact_df = staged(snapshot.sales_fact.select(*required_columns))
    mart_df = marts.product_mart(fact_df, snapshot.product_dim, settings.abc_cuts)
    report_df = checks.run_quality_checks(
        fact_df,
        snapshot.orders,
        snapshot.customers,
        mart_df,
        settings.volume_band,
        settings.control_total,
    )
    return check_gate_report("quality_gate", report_df, settings.enforce)


def constraint_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return constraint violations in the clean tables, one per row and violated constraint."""
    snapshot = Snapshot(spark, data_dir)
    violations_df = union_by_name(
        checks.find_violations(
            step.rows(snapshot), step.export.columns[0], step.constraints
        ).selectExpr(f"{literal(step.table.name)} AS table_name", "*")
        for step in CLEANING_STEPS
        if step.constraints
    )
    if settings.enforce:
        enforce_gate(
            "constraints",
            collect_failures(
                violations_df.groupBy("table_name", "constraint_name").count(),
                "count = 0",
            ),
            True,
        )
    return violations_df


def build_description_report(
    warehouse: Warehouse, layer: str = "business"
) -> DataFrame:
    """Report description coverage and missing required column descriptions for each catalog object in ``layer``."""
    return compute_description_coverage(
        list_catalog_columns(warehouse.spark, warehouse.schema(layer)),
        [tables.SALES_FACT.name],
    )


def audit_metadata(
    warehouse: Warehouse, layer: str = "business", enforce: bool = False
) -> DataFrame:
    """Audit description coverage per object. Users and query assistants rely on descriptions to choose columns."""
    return check_gate_report(
        "metadata_audit", build_description_report(warehouse, layer), enforce
    ).drop("missing_columns")
