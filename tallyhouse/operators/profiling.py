"""Diagnostics for failed data quality checks: unparseable values, key violations and unreconciled revenue."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.arithmetic import sum_money
from tallyhouse.functions.parsing import DateFormat, NumberFormat
from tallyhouse.functions.sql import columns, case_when, identifier, literal
from tallyhouse.functions.text import is_blank
from tallyhouse.operators.cleaning import resolve_customers
from tallyhouse.operators.frames import create_local_dataframe, union_by_name, unpivot

# Reasons an order's value can differ from its revenue in the fact table. The first match is reported.
BRIDGE_CAUSES = (
    ("cancelled", "cancelled"),
    ("no_status", "cancelled IS NULL"),
    ("merged_customer", "resolution = 'merged'"),
    ("unknown_customer", "resolution = 'unknown'"),
    ("no_items", "unknown_lines IS NULL"),
    ("unknown_product", "unknown_lines > 0"),
    ("value_differs", "order_value != fact_revenue"),
)


def profile_text_table(df: DataFrame) -> DataFrame:
    """Return one row of column, row, null and character counts for comparing copies of an all-string table."""
    column_names = [identifier(name) for name in df.columns]
    return df.selectExpr(
        f"{len(column_names)} AS column_count",
        "count(*) AS row_count",
        " + ".join(f"count_if({name} IS NULL)" for name in column_names)
        + " AS null_cells",
        " + ".join(f"coalesce(sum(length({name})), 0)" for name in column_names)
        + " AS total_chars",
    )


def count_unparseable_values(
    raw: DataFrame, formats: Mapping[str, NumberFormat | DateFormat]
) -> DataFrame:
    """Count missing and unparseable values per column in a single pass."""
    flagged = raw.selectExpr(
        *(f"{is_blank(name)} AS {name}_blank" for name in formats),
        *(
            f"IF(NOT {is_blank(name)} AND ({fmt.read(name)}) IS NULL, {name}, NULL) AS {name}_lost"
            for name, fmt in formats.items()
        ),
    )
    metrics = {
        name: (
            "count(*)",
            f"count_if({name}_blank)",
            f"count({name}_lost)",
            f"min({name}_lost)",
        )
        for name in formats
    }
    return unpivot(
        flagged,
        metrics,
        "column_name, total_rows, missing, unreadable, first_unreadable",
    )


def count_orphan_keys(
    children: Mapping[str, DataFrame], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Count orphaned foreign keys per child table and column.

    ``parents`` maps each child column name to the table it references, whose key column has the same name.
    Rows are pre-aggregated by value, so all relationships are checked in one join without skew.
    """

    def unpivot_foreign_keys(table: str, child: DataFrame) -> DataFrame:
        foreign_keys = {name: [f"CAST({name} AS STRING)"] for name in child.columns}
        return unpivot(
            child,
            foreign_keys,
            "child_column, value",
            keep=[f"{literal(table)} AS child_table"],
        )

    child_keys = union_by_name(
        unpivot_foreign_keys(table, child) for table, child in children.items()
    )
    parent_keys = union_by_name(
        parent.selectExpr(
            f"{literal(key)} AS child_column", f"{key} AS value", "true AS known"
        )
        for key, parent in parents.items()
    )
    relationships = create_local_dataframe(
        child_keys.sparkSession,
        [
            (table, name, 0)
            for table, child in children.items()
            for name in child.columns
        ],
        "child_table STRING, child_column STRING, count BIGINT",
    )
    key_counts = child_keys.groupBy("child_table", "child_column", "value").count()
    joined = key_counts.join(parent_keys, ["child_column", "value"], "left")
    is_orphan = "value IS NOT NULL AND known IS NULL"
    return (
        union_by_name([joined, relationships])
        .groupBy("child_table", "child_column")
        .agg(
            *columns(
                "sum(count) AS total_rows",
                "sum(IF(value IS NULL, count, 0)) AS null_keys",
                f"sum(IF({is_orphan}, count, 0)) AS orphan_rows",
                f"count_if({is_orphan}) AS orphan_values",
            )
        )
    )


def count_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row reporting whether ``key_columns`` form a unique key and how many keys have conflicting rows.

    A key's rows conflict when the min and max of their non-key columns differ, which takes only one aggregation.
    """
    value_struct = (
        f"struct({', '.join(name for name in df.columns if name not in key_columns)})"
    )
    key_stats = df.groupBy(*key_columns).agg(
        *columns(
            " AND ".join(f"{name} IS NOT NULL" for name in key_columns)
            + " AS complete",
            "count(*) AS copies",
            f"min({value_struct}) != max({value_struct}) AS conflicting",
        )
    )
    return key_stats.selectExpr(
        "coalesce(sum(copies), 0) AS total_rows",
        "coalesce(sum(copies) FILTER (WHERE NOT complete), 0) AS null_key_rows",
        "count_if(complete) AS distinct_keys",
        "coalesce(sum(copies - 1) FILTER (WHERE complete), 0) AS surplus_rows",
        "count_if(complete AND conflicting) AS conflicting_keys",
    ).selectExpr("*", "surplus_rows = 0 AS passed")


def build_revenue_bridge(
    orders: DataFrame, lines: DataFrame, products: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Reconcile order totals with fact table revenue, breaking down the difference by ``BRIDGE_CAUSES``."""
    line_totals = (
        lines.join(products.selectExpr("sku", "true AS known"), "sku", "left")
        .groupBy("order_id")
        .agg(
            *columns(
                "count_if(known IS NULL) AS unknown_lines",
                "sum(IF(known, gross_value, NULL)) AS line_value",
            )
        )
    )
    comparison = (
        resolve_customers(orders, aliases)
        .join(line_totals, "order_id", "left")
        .selectExpr(
            "*",
            "coalesce(net_value, 0) AS order_value",
            "IF(NOT cancelled AND resolution = 'direct', coalesce(line_value, 0), 0) AS fact_revenue",
        )
    )
    return comparison.groupBy(
        expr(f"{case_when(BRIDGE_CAUSES, 'reconciled')} AS cause")
    ).agg(
        *columns(
            "count(*) AS order_count",
            f"{sum_money('order_value')} AS order_value",
            f"{sum_money('fact_revenue')} AS fact_revenue",
            f"{sum_money('order_value - fact_revenue')} AS difference",
        )
    )
