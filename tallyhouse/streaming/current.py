"""Merge-on-read tables that hold the current row per key, with an upsert cost that scales with the incoming data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.sources.scratch import materialise
from tallyhouse.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table with one row per ``key``, stored as layers of candidate rows that are deduplicated on read.

    ``pick`` deduplicates to one row per key, and its result must not depend on row order or duplicates. This
    ensures that stale, late and replayed rows never override a newer stored row.

    Each upsert writes its deduplicated rows as a new layer. Preceding layers are compacted into it while they are
    at most twice its size, so there are few layers and each row is rewritten O(log n) times.
    """

    table: Table
    key: str
    pick: Callable[[DataFrame], DataFrame]

    @property
    def _layers(self) -> Table:
        name = f"{self.table.name}_layers"
        description = f"The rows among which {self.table.name} is picked."
        return replace(
            self.table,
            layer="control",
            name=name,
            description=description,
            partition_by=("layer",),
        )

    def create_if_absent(
        self, warehouse: Warehouse, df: DataFrame, ordering: Sequence[str]
    ) -> None:
        """If absent, create the layers table for input like ``df`` and a SQL view that deduplicates by ``ordering``."""
        if not warehouse.exists(self.table):
            deduped_df = self.pick(df)
            warehouse.create_if_absent(
                self._layers, deduped_df.withColumn("layer", lit(0)).schema
            )
            order_by = ", ".join(f"{expression} NULLS LAST" for expression in ordering)
            rank_expr = f"row_number() OVER (PARTITION BY {self.key} ORDER BY {order_by}) AS place"
            ranked_sql = (
                f"SELECT *, {rank_expr} FROM {warehouse.qualified(self._layers)}"
            )
            warehouse.replace_view(
                self.table,
                f"SELECT {', '.join(deduped_df.columns)} FROM ({ranked_sql}) WHERE place = 1",
            )

    def reset(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Replace the layers table with an empty one whose schema is derived from ``df``."""
        warehouse.replace(
            self._layers, self.pick(df).limit(0).withColumn("layer", lit(0))
        )

    def candidates(self, warehouse: Warehouse) -> DataFrame:
        """Return the rows of all layers, so callers can filter by key before deduplicating."""
        return warehouse.read(self._layers).drop("layer")

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self.pick(self.candidates(warehouse))

    def upsert(self, warehouse: Warehouse, df: DataFrame) -> None:
        deduped_df = materialise(self.pick(df))
        if not (row_count := deduped_df.count()):
            return
        layer_sizes = list(warehouse.properties(self._layers).get("sizes", []))
        layer_count = len(layer_sizes)
        while layer_sizes and layer_sizes[-1] <= 2 * row_count:
            row_count += layer_sizes.pop()
        target_layer = len(layer_sizes)
        if target_layer < layer_count:
            existing_df = warehouse.read(self._layers).filter(
                col("layer") >= target_layer
            )
            deduped_df = self.pick(existing_df.drop("layer").unionByName(deduped_df))
        warehouse.replace_partitions(
            replace(self._layers, properties={"sizes": [*layer_sizes, row_count]}),
            deduped_df.withColumn("layer", lit(target_layer)),
            [[layer] for layer in range(target_layer, layer_count + 1)],
        )
