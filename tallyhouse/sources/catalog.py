"""Register external Parquet tables in the Spark catalog and inspect their metadata."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import rounded_ratio
from tallyhouse.functions.sql import columns, identifier, literal, is_in
from tallyhouse.functions.text import is_blank
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.sources.files import Folder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableDefinition:
    """Metadata required to register a table in the catalog.

    ``columns`` maps each name to its type and comment, and ``partitions`` maps each PARTITION clause to its directory.
    ``properties`` holds arbitrary metadata that the writer recorded about the data.
    """

    description: str
    columns: dict[str, str]
    partition_by: list[str]
    location: str
    partitions: dict[str, str]
    properties: dict = field(default_factory=dict)


def build_partition_clause(partition_values: Iterable[tuple[str, int | None]]) -> str:
    return (
        "PARTITION ("
        + ", ".join(
            f"{column} = {literal(value)}" for column, value in partition_values
        )
        + ")"
    )


def folder_to_partition_clause(partition_path: str) -> str:
    """Convert a partition path such as ``year=2026/month=8`` to a PARTITION clause."""
    key_value_pairs = (segment.split("=") for segment in partition_path.split("/"))
    return build_partition_clause(
        (column, None if value == NULL_PARTITION else int(value))
        for column, value in key_value_pairs
    )


def is_shared(spark: SparkSession) -> bool:
    """Return whether the catalog is shared with other applications, for example through a metastore."""
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"


def ensure_schema(
    spark: SparkSession, schema: str, description: str, location: str
) -> None:
    """Create the schema if it does not exist, and verify that it points to ``location``."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} COMMENT {literal(description)} LOCATION {literal(location)}"
    )
    actual_location = unquote(spark.catalog.getDatabase(schema).locationUri)
    if Folder(spark, actual_location).uri() != location:
        raise ValueError(
            f"the schema {schema} belongs to {actual_location}; give this warehouse another name"
        )


def register_table(
    spark: SparkSession, schema: str, table_name: str, definition: TableDefinition
) -> None:
    """Register a staging table, then update or replace the live table to match it.

    If the columns and descriptions are unchanged, readers switch to the new data in a single catalog operation,
    even if the job fails partway through. Only a column or description change briefly drops the live table.
    """
    live_table, staging_table = (
        f"{schema}.{identifier(table_name + suffix)}" for suffix in ("", "__staged")
    )
    columns_ddl = ", ".join(
        f"{identifier(column)} {clause}"
        for column, clause in definition.columns.items()
    )
    partition_keys = ", ".join(map(identifier, definition.partition_by))
    _drop_external_table(spark, staging_table)
    spark.sql(
        f"CREATE TABLE {staging_table} ({columns_ddl}) USING parquet {f'PARTITIONED BY ({partition_keys})' if partition_keys else ''} "
        f"COMMENT {literal(definition.description)} LOCATION {literal(definition.location)}"
    )
    _add_partitions(spark, staging_table, definition.partitions)
    if spark.catalog.tableExists(live_table) and _describe_table(
        spark, live_table
    ) == _describe_table(spark, staging_table):
        if partition_keys:
            _repoint_partitions(spark, live_table, staging_table, definition)
        spark.sql(
            f"ALTER TABLE {live_table} SET LOCATION {literal(definition.location)}"
        )
        _drop_external_table(spark, staging_table)
    else:
        _drop_external_table(spark, live_table)
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {live_table}")


def _describe_table(spark: SparkSession, table_name: str) -> tuple:
    table = spark.catalog.getTable(table_name)
    return (
        table.tableType,
        table.description,
        spark.sql(f"DESCRIBE TABLE {table_name}").collect(),
    )


def _add_partitions(
    spark: SparkSession, table_name: str, partitions: dict[str, str]
) -> None:
    if partitions:
        partition_clauses = (
            f"{clause} LOCATION {literal(path)}" for clause, path in partitions.items()
        )
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_clauses)}")


def _repoint_partitions(
    spark: SparkSession,
    live_table: str,
    staging_table: str,
    definition: TableDefinition,
) -> None:
    """Point the partitions of ``live_table`` at the locations of ``staging_table`` in a single operation.

    Partitions being added or dropped temporarily point to an empty directory.
    SQL can relocate only one partition per statement, so the swap calls the session catalog directly.
    """
    existing_partitions = {
        folder_to_partition_clause(path)
        for (path,) in spark.sql(f"SHOW PARTITIONS {live_table}").collect()
    }
    empty_location = f"{definition.location}/empty"
    stale_partitions = existing_partitions - definition.partitions.keys()
    _add_partitions(
        spark,
        live_table,
        dict.fromkeys(
            definition.partitions.keys() - existing_partitions, empty_location
        ),
    )
    _add_partitions(
        spark, staging_table, dict.fromkeys(stale_partitions, empty_location)
    )
    session_state = spark._jsparkSession.sessionState()
    live_id, staging_id = map(
        session_state.sqlParser().parseTableIdentifier, (live_table, staging_table)
    )
    session_state.catalog().alterPartitions(
        live_id,
        session_state.catalog().listPartitions(
            staging_id, spark._jvm.scala.Option.empty()
        ),
    )
    if stale_partitions:
        spark.sql(f"ALTER TABLE {live_table} DROP {', '.join(stale_partitions)}")


def _drop_external_table(spark: SparkSession, table_name: str) -> None:
    """Drop the table if it exists, raising unless it is external. Dropping a managed table would delete its files."""
    if spark.catalog.tableExists(table_name):
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{table_name} exists and was not published by this warehouse"
            )
        spark.sql(f"DROP TABLE {table_name}")


def list_catalog_columns(spark: SparkSession, schema: str) -> DataFrame:
    """Return one row per column of every table and view in ``schema``, with object and column descriptions."""
    rows = []
    for table_row in (
        spark.sql(f"SHOW TABLES IN {schema}").filter("NOT isTemporary").collect()
    ):
        table_name = f"{schema}.{identifier(table_row.tableName)}"
        table = spark.catalog.getTable(table_name)
        object_type = "view" if table.tableType == "VIEW" else "table"
        rows += [
            (
                table.name,
                object_type,
                table.description,
                column.name,
                column.metadata.get("comment"),
            )
            for column in spark.table(table_name).schema
        ]
    output_schema = "object_name STRING, kind STRING, description STRING, column_name STRING, column_description STRING"
    return create_local_dataframe(spark, rows, output_schema)


def compute_description_coverage(
    catalog_df: DataFrame, full_coverage_tables: Collection[str]
) -> DataFrame:
    """Compute description coverage per object from the output of ``list_catalog_columns``.

    Every object requires a description. Views and ``full_coverage_tables`` also require one on every column.
    """
    described_count_expr = f"count_if(NOT {is_blank('column_description')})"
    requires_full_coverage = (
        f"(kind = 'view' OR {is_in('object_name', full_coverage_tables)})"
    )
    return (
        catalog_df.groupBy("object_name", "kind")
        .agg(
            *columns(
                f"NOT any({is_blank('description')}) AS described",
                "CAST(count(*) AS INT) AS column_count",
                f"CAST({described_count_expr} AS INT) AS described_columns",
                f"{rounded_ratio(described_count_expr, 'count(*)', 2, 5)} AS coverage",
                f"sort_array(collect_list(column_name) FILTER (WHERE {requires_full_coverage} AND {is_blank('column_description')}))"
                " AS missing_columns",
            )
        )
        .selectExpr("*", "described AND size(missing_columns) = 0 AS passed")
    )
