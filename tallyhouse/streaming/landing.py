"""Incremental, exactly-once ingestion of export files, avoiding a daily reload of the whole directory."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.sql import literal
from tallyhouse.plans import tables
from tallyhouse.plans.ingest.landing import require_matching_counts
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.exports import Export
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming.feeds import create_checkpointed_writer


def define_streaming_table(export: Export) -> Table:
    """Define the stream's target table, which is separate from the one the nightly refresh replaces."""
    return replace(tables.define_landed_table(export), name=f"{export.name}_stream")


def start_landing(
    delivery: Delivery,
    export: Export,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append new CSV files to the landed table. Spark's file sink hides the files of uncommitted batches."""
    stream_df = delivery.stream(export, files_per_batch)
    table = define_streaming_table(export)
    location = warehouse.create_if_absent(table, stream_df.schema)
    return (
        create_checkpointed_writer(stream_df, warehouse, table, trigger_interval)
        .format("parquet")
        .start(location)
    )


def read_reconciled_rows(
    delivery: Delivery, export: Export, warehouse: Warehouse
) -> DataFrame:
    """Return the landed rows after checking that their count matches the data lines in the source files.

    Call this only once the stream has caught up.
    """
    landed_df = warehouse.read(define_streaming_table(export))
    count_df = landed_df.selectExpr(
        f"{literal(export.name)} AS export_name", "count(*) AS landed_rows"
    )
    require_matching_counts(delivery.manifest([export]), count_df)
    return landed_df
