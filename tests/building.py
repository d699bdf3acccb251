"""Builders for small test inputs: raw rows, Parquet snapshots and CSV deliveries."""

import csv
from collections.abc import Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.sources import exports
from tallyhouse.sources.exports import (
    ALL_EXPORTS,
    CALL_OUTCOMES,
    CALL_POSTS,
    Export,
    Feed,
)
from tallyhouse.sources.warehouse import Table, Warehouse

Tables = Mapping[Export | Feed, Sequence[dict]]

ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "DATE": pa.date32(),
}


def build_arrow_table(source: Export | Feed, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the source's schema, filling missing columns with nulls."""
    fields = (field.replace("`", "").split() for field in source.schema.split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((name, ARROW_TYPES[sql_type]) for name, sql_type in fields),
    )


def raw(spark: SparkSession, source: Export | Feed, *rows: dict) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(source, rows))


def evaluate_expression(
    spark: SparkSession, expression: str, schema: str, rows: Sequence[Sequence]
) -> list:
    """Evaluate a SQL expression for each row, returning results in input order. The shuffle forces code generation."""
    indexed_df = create_local_dataframe(
        spark,
        [(index, *row) for index, row in enumerate(rows)],
        f"number INT, {schema}",
    )
    return [
        value
        for _, value in sorted(
            indexed_df.repartition(2).selectExpr("number", expression).collect()
        )
    ]


def write_parquet(path: Path, source: Export | Feed, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(source, rows), path)


def write_snapshot(output_dir: Path, tables: Tables) -> str:
    """Write all twelve source tables as Parquet. Tables missing from ``tables`` are written empty."""
    for source in (*ALL_EXPORTS, CALL_OUTCOMES, CALL_POSTS):
        write_parquet(
            output_dir / f"{source.name}.parquet", source, tables.get(source, [])
        )
    return str(output_dir)


def write_csv(path: Path, export: Export, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, export.columns)
        writer.writeheader()
        writer.writerows(rows)


def write_delivery(output_dir: Path, tables: Tables) -> str:
    for source, rows in tables.items():
        if isinstance(source, Export):
            write_csv(output_dir / source.system / f"{source.name}.csv", source, rows)
    return str(output_dir)


def build_raw_tables(*sales: dict) -> dict:
    """Build consistent raw tables with one single-item order per sale. A sale can override any column of any table."""
    defaults = {
        "customer_id": "1",
        "sku": "A",
        "ordered_on": "2026-01-05",
        "status": "Delivered",
    }
    amounts = {"quantity": "1", "gross_value": "10", "unit_cost": "4"}
    records = [
        {"order_id": str(n), "item_id": str(n), **defaults, **amounts, **sale}
        for n, sale in enumerate(sales)
    ]

    def build_rows(export: Export) -> list[dict]:
        rows = {
            sale[export.columns[0]]: {name: sale.get(name) for name in export.columns}
            for sale in reversed(records)
        }
        return list(rows.values())

    return {
        export: build_rows(export)
        for export in (
            exports.CUSTOMERS,
            exports.PRODUCTS,
            exports.ORDERS,
            exports.ORDER_ITEMS,
        )
    }


@contextmanager
def sql_settings(spark: SparkSession, overrides: Mapping[str, str]):
    """Temporarily override the Spark session configuration."""
    previous = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def get_data_file_mtimes(warehouse: Warehouse) -> dict[Path, int]:
    """Return the modification time of every Parquet file in the warehouse."""
    return {
        path: path.stat().st_mtime_ns
        for path in to_local_path(warehouse.root).rglob("*.parquet")
    }


class SimulatedClusterError(RuntimeError):
    """A made-up failure of the cluster."""


@contextmanager
def outage_before_publishing(warehouse: Warehouse, table: Table):
    """Patch ``warehouse.replace`` to fail for ``table`` after its new files are written but before they are published."""

    def fail_audit(_: DataFrame) -> None:
        raise SimulatedClusterError(table.name)

    def patched_replace(target_table: Table, rows: DataFrame, audit=None) -> DataFrame:
        return Warehouse.replace(
            warehouse,
            target_table,
            rows,
            fail_audit if target_table == table else audit,
        )

    with patch.object(warehouse, "replace", patched_replace):
        yield


def clear_catalog(warehouse: Warehouse) -> None:
    """Drop catalog entries but keep the data files, simulating a new session without a persistent metastore."""
    spark = warehouse.spark
    for table in warehouse.contents():
        name = warehouse.qualified(table)
        spark.sql(
            f"DROP {'VIEW' if spark.catalog.getTable(name).tableType == 'VIEW' else 'TABLE'} {name}"
        )
    if spark.catalog.databaseExists(warehouse.schema("model")):
        for (function,) in spark.sql(
            f"SHOW USER FUNCTIONS IN {warehouse.schema('model')}"
        ).collect():
            spark.sql(f"DROP FUNCTION {function}")
