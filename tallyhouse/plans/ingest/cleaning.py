"""The ten cleaning jobs. Each casts a raw export, checks its constraints and overwrites its documented clean table."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.parsing import NumberFormat
from tallyhouse.functions.text import TAX_ID_DIGITS
from tallyhouse.operators import cleaning
from tallyhouse.operators.checks import (
    Constraints,
    collect_failures,
    enforce_gate,
    count_violations,
)
from tallyhouse.operators.profiling import count_unparseable_values
from tallyhouse.plans import tables
from tallyhouse.plans.datasets import Datasets, Snapshot
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources import exports
from tallyhouse.sources.exports import Export
from tallyhouse.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class CleaningStep:
    """A step that builds one clean table. ``clean`` receives the raw ``sources``; the first is the export to clean."""

    table: Table
    clean: Callable[..., DataFrame]
    sources: tuple[Export, ...]
    constraints: Constraints = field(default_factory=dict)

    @property
    def export(self) -> Export:
        return self.sources[0]

    def rows(self, data: Datasets) -> DataFrame:
        return self.clean(*map(data.raw, self.sources))

    def run(self, data: Datasets, warehouse: Warehouse, enforce: bool) -> DataFrame:
        """Overwrite the clean table. With ``enforce``, unparseable numbers or constraint violations leave it as is."""
        raw_df = data.raw(self.export)
        if enforce:
            self._require_readable_numbers(raw_df)

        def check_constraints(written_df: DataFrame) -> None:
            violations = count_violations(written_df, self.constraints)
            enforce_gate(
                self.table.name,
                [f"{count} rows break {name}" for name, count in violations.items()],
                enforce,
            )

        clean_df = cleaning.with_lineage(self.rows(data), raw_df)
        return warehouse.replace(
            self.table, clean_df, audit=check_constraints if self.constraints else None
        )

    def _require_readable_numbers(self, raw_df: DataFrame) -> None:
        formats = cleaning.COLUMN_FORMATS[self.export]
        if number_formats := {
            name: fmt for name, fmt in formats.items() if isinstance(fmt, NumberFormat)
        }:
            unparseable_counts = count_unparseable_values(
                raw_df, number_formats
            ).select("column_name", "unreadable", "first_unreadable")
            enforce_gate(
                self.table.name,
                collect_failures(unparseable_counts, "unreadable = 0"),
                enforce=True,
            )


CUSTOMERS = CleaningStep(
    tables.CLEAN_CUSTOMERS,
    cleaning.customers,
    (exports.CUSTOMERS,),
    {
        "tax_id_length": f"length(tax_id) = {TAX_ID_DIGITS}",
        "registered_on_present": "registered_on IS NOT NULL",
    },
)
ORDERS = CleaningStep(
    tables.CLEAN_ORDERS,
    cleaning.orders,
    (exports.ORDERS,),
    {
        "ordered_on_present": "ordered_on IS NOT NULL",
        "cancelled_is_zero": "NOT cancelled OR net_value = 0",
    },
)
ORDER_ITEMS = CleaningStep(
    tables.CLEAN_ORDER_ITEMS,
    cleaning.order_items,
    (exports.ORDER_ITEMS, exports.PRODUCTS),
    {"quantity_positive": "abs_quantity > 0"},
)
PRODUCTS = CleaningStep(tables.CLEAN_PRODUCTS, cleaning.products, (exports.PRODUCTS,))
SELLERS = CleaningStep(tables.CLEAN_SELLERS, cleaning.sellers, (exports.SELLERS,))
ASSIGNMENTS = CleaningStep(
    tables.CLEAN_ASSIGNMENTS,
    cleaning.assignments,
    (exports.ASSIGNMENTS, exports.SELLERS),
)
OPPORTUNITIES = CleaningStep(
    tables.CLEAN_OPPORTUNITIES, cleaning.opportunities, (exports.OPPORTUNITIES,)
)
VISITS = CleaningStep(tables.CLEAN_VISITS, cleaning.visits, (exports.VISITS,))
PAYMENTS = CleaningStep(tables.CLEAN_PAYMENTS, cleaning.payments, (exports.PAYMENTS,))
STOCK = CleaningStep(tables.CLEAN_STOCK, cleaning.stock, (exports.STOCK,))

CLEANING_STEPS = (
    ORDER_ITEMS,
    ORDERS,
    CUSTOMERS,
    PAYMENTS,
    STOCK,
    VISITS,
    OPPORTUNITIES,
    ASSIGNMENTS,
    PRODUCTS,
    SELLERS,
)


def _run_cleaning_step(
    step: CleaningStep,
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    target: Warehouse | None,
) -> DataFrame:
    clean_df = step.run(
        Snapshot(spark, data_dir), target or Warehouse.scratch(spark), settings.enforce
    )
    return clean_df.drop("processed_at")


def clean_customers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Warehouse | None = None,
) -> DataFrame:
    """Clean and deduplicate customers, keeping the earliest registration for each business."""
    return _run_cleaning_step(CUSTOMERS, spark, data_dir, settings, target)


def clean_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Warehouse | None = None,
) -> DataFrame:
    """Clean order headers and derive the cancellation flag and net value."""
    return _run_cleaning_step(ORDERS, spark, data_dir, settings, target)


def clean_products(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Warehouse | None = None,
) -> DataFrame:
    """Cast the product catalogue to its clean schema."""
    return _run_cleaning_step(PRODUCTS, spark, data_dir, settings, target)


def clean_order_items(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Warehouse | None = None,
) -> DataFrame:
    """Clean order lines and flag returns and discontinued products."""
    return _run_cleaning_step(ORDER_ITEMS, spark, data_dir, settings, target)


def clean_sellers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Warehouse | None = None,
) -> DataFrame:
    """Cast seller records to their clean schema."""
    return _run_cleaning_step(SELLERS, spark, data_dir, settings, target)


def clean_assignments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Warehouse | None = None,
) -> DataFrame:
    """Clean assignments and flag those still open after their seller left the company."""
    return _run_cleaning_step(ASSIGNMENTS, spark, data_dir, settings, target)


def clean_opportunities(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Warehouse | None = None,
) -> DataFrame:
    """Clean sales opportunities and flag won and lost deals."""
    return _run_cleaning_step(OPPORTUNITIES, spark, data_dir, settings, target)


def clean_visits(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Warehouse | None = None,
) -> DataFrame:
    """Cast customer visits to their clean schema."""
    return _run_cleaning_step(VISITS, spark, data_dir, settings, target)


def clean_payments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Warehouse | None = None,
) -> DataFrame:
    """Cast receivables to their clean schema."""
    return _run_cleaning_step(PAYMENTS, spark, data_dir, settings, target)


def clean_stock(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Warehouse | None = None,
) -> DataFrame:
    """Clean stock counts and recompute the stockout flag from the balance."""
    return _run_cleaning_step(STOCK, spark, data_dir, settings, target)


def merged_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order to its canonical customer, so orders from duplicate registrations can be attributed."""
    data = Snapshot(spark, data_dir)
    return cleaning.resolve_customers(data.orders, data.customer_aliases).select(
        "order_id", "source_customer_id", "customer_id", "resolution", "net_value"
    )
