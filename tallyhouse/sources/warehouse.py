"""Documented Parquet tables and views in the Spark catalog, replaced using write-audit-publish.

Each new version is written to a new directory, and the catalog is updated only after the write completes. A failed
job therefore leaves the previous version intact, and concurrent readers are unaffected. This module deletes no
data; ``superseded_folders`` lists unreferenced directories for a retention job.

Each table's definition is also recorded in a journal next to its data, so sessions without a shared metastore can
reopen and share the warehouse. Each table supports only one writer at a time.
"""

import threading
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import identifier, literal
from tallyhouse.session import apply_runtime_defaults, run_concurrently
from tallyhouse.sources import catalog
from tallyhouse.sources.catalog import TableDefinition
from tallyhouse.sources.files import Folder, Journal, escape_glob
from tallyhouse.sources.scratch import new_scratch_path

LAYERS = {
    "control": "Arrival manifests, gate reports and the bookkeeping of the jobs.",
    "landed": "The exports as they were delivered, all text.",
    "clean": "Typed tables with derived flags.",
    "business": "Dimensions, the sales fact, marts, views and call results.",
    "model": "Features, model metrics, scores and the call queue.",
}
FILE_OPTIONS = {"compression": "zstd"}


@dataclass(frozen=True)
class Table:
    """The layer, name, descriptions and storage layout of a table or view.

    Partition columns are integers. Rows in a partition's files are sorted by ``sort_by`` to enable data skipping
    on those columns. ``properties`` are published together with the data of a single write, and ``dealt_out``
    indicates that this data is already distributed across tasks by partition, so rebalancing is skipped.
    """

    layer: str
    name: str
    description: str = ""
    columns: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    properties: Mapping = field(default_factory=dict, compare=False)
    dealt_out: bool = field(default=False, compare=False)

    def comment_on(self, column: str) -> str:
        """Return the column's COMMENT clause, or an empty string if it has no description."""
        return (
            f" COMMENT {literal(self.columns[column])}"
            if column in self.columns
            else ""
        )

    def view_definition(self, columns: Sequence[str], query: str) -> str:
        """Build the DDL that follows the view name in CREATE VIEW."""
        columns_ddl = ", ".join(
            identifier(column) + self.comment_on(column) for column in columns
        )
        return f"({columns_ddl}) COMMENT {literal(self.description)} AS {query}"


class Warehouse:
    """The tables stored under ``root``, registered in the catalog as ``<name>_<layer>.<table>``."""

    def __init__(self, spark: SparkSession, root: str, name: str = "tallyhouse"):
        self.spark = apply_runtime_defaults(spark)
        self.root = Folder(spark, root).uri()
        if escape_glob(self.root) != self.root:
            raise ValueError(
                f"Spark's catalog would take {root} for a pattern; choose a folder without *?[]{{}}"
            )
        self.name = name
        self._shared_catalog = catalog.is_shared(spark)
        self._own_schemas: set[str] = set()
        self._entered: dict[str, dict] = {}
        self._catalog_lock = threading.RLock()

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, name: str = "tallyhouse"
    ) -> "Warehouse":
        """Open a new or existing warehouse and register any objects missing from the catalog."""
        warehouse = cls(spark, root, name)
        warehouse.catch_up()
        return warehouse

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch storage, for jobs with no target warehouse."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), f"scratch_{uuid4().hex[:12]}"
        )

    def schema(self, layer: str) -> str:
        return identifier(f"{self.name}_{layer}")

    def qualified(self, table: Table) -> str:
        return f"{self.schema(table.layer)}.{identifier(table.name)}"

    def folder(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def contents(self) -> list[Table]:
        """List all published tables and views by layer and name."""
        return self._noted("definitions")

    def exists(self, table: Table) -> bool:
        return self.revision(table) > 0

    def revision(self, table: Table) -> int:
        """Return the number of times the table has been published."""
        return self._journal(table).last_number()

    def properties(self, table: Table) -> dict:
        """Return the properties of the table's latest write, or an empty dict if the table doesn't exist."""
        return (self._latest(table) or {}).get("properties", {})

    def catch_up(self) -> None:
        """Sync this session's catalog with the tables, views and functions published by other sessions."""
        for table in sorted(
            self.contents(), key=lambda table: "view" in self._journal(table).latest()
        ):
            self._latest(table)
        for function in self._noted("functions"):
            self.create_schema(function.layer)
            if not (
                self._shared_catalog
                and self.spark.catalog.functionExists(self.qualified(function))
            ):
                self._create_or_replace(
                    "FUNCTION",
                    function,
                    self._journal(function, "functions").latest()["function"],
                )

    def read(self, table: Table) -> DataFrame:
        """Read the table's current data, including writes from other sessions."""
        record = self._latest(table)
        if record is None:
            raise LookupError(
                f"{table.layer}.{table.name} has not been stored in {self.root} yet"
            )
        if "view" in record:
            self.catch_up()
        self.spark.catalog.refreshTable(self.qualified(table))
        df = self.spark.table(self.qualified(table))
        return df.select(*record["columns"]) if table.partition_by else df

    def replace(
        self,
        table: Table,
        df: DataFrame,
        audit: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Replace the table's data and schema, and return the new table.

        ``audit`` is called on the written data before it is published. If it raises, the table is unchanged.
        """
        definition = self._write(table, df)
        if audit:
            audit(self.spark.read.schema(df.schema).parquet(definition.location))
        self._publish(table, definition)
        return self.read(table)

    def replace_all(self, *builds: tuple[Table, Callable[[], DataFrame]]) -> None:
        """Build and replace independent tables concurrently."""

        def build_and_replace(table: Table, build: Callable[[], DataFrame]) -> None:
            self.replace(table, build())

        run_concurrently(
            self.spark,
            [partial(build_and_replace, table, build) for table, build in builds],
        )

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[Sequence]
    ) -> None:
        """Atomically overwrite ``partitions`` with ``df``, leaving all other partitions unchanged."""
        current = self._current(table)
        written = self._write(table, df)
        replaced = {_build_partition_clause(table, values) for values in partitions}
        if unexpected := sorted(written.partitions.keys() - replaced):
            raise ValueError(
                f"rows for {table.name} lie outside the partitions to replace: {unexpected}"
            )
        retained = {
            clause: folder
            for clause, folder in current.partitions.items()
            if clause not in replaced
        }
        self._publish(
            table,
            replace(
                current,
                partitions=retained | written.partitions,
                properties=written.properties,
            ),
        )

    def create_if_absent(self, table: Table, schema: StructType) -> str:
        """Create an empty table if it doesn't exist, and return its location. Existing data is never modified."""
        if self._current(table) is None:
            location = f"{self.folder(table)}/rows"
            Folder(self.spark, location).create()
            columns = _build_column_clauses(table, schema)
            self._publish(
                table,
                TableDefinition(
                    table.description, columns, list(table.partition_by), location, {}
                ),
            )
        return self._current(table).location

    def append(self, table: Table, df: DataFrame) -> None:
        """Append to an unpartitioned table with schema evolution. Columns missing on either side read as null."""
        self.create_if_absent(table, df.schema)
        current = self._current(table)
        stored_types = dict(self.read(table).dtypes)
        if type_conflicts := [
            name for name, dtype in df.dtypes if stored_types.get(name, dtype) != dtype
        ]:
            raise ValueError(f"{table.name} stores other types in {type_conflicts}")
        columns = _build_column_clauses(table, df.schema)
        if new_columns := {
            name: clause for name, clause in columns.items() if name not in stored_types
        }:
            self._publish(
                table, replace(current, columns=current.columns | new_columns)
            )
        df.write.options(**FILE_OPTIONS).mode("append").parquet(current.location)
        self.spark.catalog.refreshTable(self.qualified(table))

    def replace_view(self, view: Table, query: str) -> None:
        """Publish ``query``, which must reference persisted tables, as a view with comments."""
        self._publish(view, view.view_definition(self.spark.sql(query).columns, query))

    def replace_function(
        self, function: Table, parameters: Mapping[str, str], query: str
    ) -> None:
        """Publish ``query`` as a SQL table function. ``parameters`` maps names to types.

        ``function.columns`` holds the descriptions of both the parameters and the result columns.
        """

        def to_ddl(types: Mapping[str, str]) -> str:
            return ", ".join(
                f"{identifier(name)} {dtype}{function.comment_on(name)}"
                for name, dtype in types.items()
            )

        null_args = ", ".join(
            f"CAST(NULL AS {dtype}) AS {identifier(name)}"
            for name, dtype in parameters.items()
        )
        result_df = self.spark.sql(
            f"SELECT answer.* FROM (SELECT {null_args}), LATERAL ({query}) AS answer"
        )
        signature = (
            f"({to_ddl(parameters)}) RETURNS TABLE ({to_ddl(dict(result_df.dtypes))})"
        )
        definition = (
            f"{signature} COMMENT {literal(function.description)} RETURN {query}"
        )
        self._create_or_replace("FUNCTION", function, definition)
        self._journal(function, "functions").append({"function": definition})

    def superseded_folders(self, table: Table) -> list[str]:
        """List unreferenced directories from earlier or failed writes, excluding writes that may be in progress."""
        version = self._journal(table).last_number()
        names = Folder(self.spark, self.folder(table)).names("rows-*")
        candidates = [
            f"{self.folder(table)}/{name}"
            for name in names
            if int(name.split("-")[1]) <= version
        ]
        if not candidates:
            return []
        current = TableDefinition(**self._journal(table).read(version))
        active_paths = [current.location, *current.partitions.values()]
        return [
            folder
            for folder in candidates
            if not any(path.startswith(folder) for path in active_paths)
        ]

    def create_schema(self, layer: str) -> None:
        """Create the layer's schema in the catalog, or verify that the existing one belongs to this warehouse."""
        if layer not in self._own_schemas:
            catalog.ensure_schema(
                self.spark, self.schema(layer), LAYERS[layer], f"{self.root}/{layer}"
            )
            self._own_schemas.add(layer)

    def _journal(self, table: Table, journal_type: str = "definitions") -> Journal:
        return Journal(self.spark, f"{self.folder(table)}/{journal_type}")

    def _noted(self, journal_type: str) -> list[Table]:
        tables = [
            Table(*name.split("/")[:2])
            for name in Folder(self.spark, self.root).names(f"*/*/{journal_type}")
        ]
        return [
            table
            for table in tables
            if self._journal(table, journal_type).last_number()
        ]

    def _latest(self, table: Table) -> dict | None:
        """Return the latest journal record for a table or view, syncing this session's catalog if it is stale."""
        with self._catalog_lock:
            name = self.qualified(table)
            record = self._journal(table).latest()
            if record is not None and record != self._entered.get(name):
                self.create_schema(table.layer)
                if not (self._shared_catalog and self.spark.catalog.tableExists(name)):
                    self._enter(table, record)
                self._entered[name] = record
        return record

    def _current(self, table: Table) -> TableDefinition | None:
        record = self._latest(table)
        return TableDefinition(**record) if record else None

    def _write(self, table: Table, df: DataFrame) -> TableDefinition:
        """Write ``df`` to a new directory named after the next version, and return the unpublished definition."""
        version = self._journal(table).last_number() + 1
        location = f"{self.folder(table)}/rows-{version}-{uuid4().hex[:12]}"
        partitions = {}
        if table.partition_by:
            # Rebalance so that small partitions produce one file and large ones are split across tasks.
            output_df = (
                df if table.dealt_out else df.hint("rebalance", *table.partition_by)
            )
            output_df = output_df.sortWithinPartitions(
                *table.partition_by, *table.sort_by
            )
            output_df.write.options(**FILE_OPTIONS).partitionBy(
                *table.partition_by
            ).parquet(location)
            for name in Folder(self.spark, location).names(
                "/".join(f"{c}=*" for c in table.partition_by)
            ):
                partitions[catalog.folder_to_partition_clause(name)] = (
                    f"{location}/{name}"
                )
        else:
            df.write.options(**FILE_OPTIONS).parquet(location)
        columns = _build_column_clauses(table, df.schema)
        properties = dict(table.properties)
        return TableDefinition(
            table.description,
            columns,
            list(table.partition_by),
            location,
            partitions,
            properties,
        )

    def _publish(self, table: Table, definition: TableDefinition | str) -> None:
        """Register a table or view definition in the catalog and append it to the journal."""
        record = (
            {"view": definition} if isinstance(definition, str) else asdict(definition)
        )
        with self._catalog_lock:
            self._latest(table)
            self._enter(table, record)
            self._entered[self.qualified(table)] = record
            self._journal(table).append(record)

    def _enter(self, table: Table, record: dict) -> None:
        name = self.qualified(table)
        self.create_schema(table.layer)
        if "view" in record:
            self._create_or_replace("VIEW", table, record["view"])
        elif _only_location_changed(
            self._entered.get(name), record
        ) and self.spark.catalog.tableExists(name):
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {literal(record['location'])}"
            )
        else:
            catalog.register_table(
                self.spark,
                self.schema(table.layer),
                table.name,
                TableDefinition(**record),
            )

    def _create_or_replace(
        self, object_type: str, entry: Table, definition: str
    ) -> None:
        self.create_schema(entry.layer)
        self.spark.sql(
            f"CREATE OR REPLACE {object_type} {self.qualified(entry)} {definition}"
        )


def store_table(
    table: Table, df: DataFrame, target: Warehouse | None = None
) -> DataFrame:
    """Replace ``table`` in ``target`` (a scratch warehouse by default) and return the stored data."""
    return (target or Warehouse.scratch(df.sparkSession)).replace(table, df)


def _only_location_changed(old_record: dict | None, new_record: dict) -> bool:
    """Check whether two journal records differ only in location, ignoring properties the catalog doesn't use."""
    ignored_fields = {"location": None, "properties": None}
    records_match = (
        old_record is not None
        and old_record | ignored_fields == new_record | ignored_fields
    )
    return records_match and list(old_record["columns"]) == list(new_record["columns"])


def _build_column_clauses(table: Table, schema: StructType) -> dict[str, str]:
    return {
        column.name: column.dataType.simpleString() + table.comment_on(column.name)
        for column in schema
    }


def _build_partition_clause(table: Table, values: Sequence) -> str:
    return catalog.build_partition_clause(zip(table.partition_by, values, strict=True))
