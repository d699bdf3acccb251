"""Helpers for reading file streams and starting streaming queries that resume from a checkpoint."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.sources.exports import Export, Feed
from tallyhouse.sources.warehouse import Table, Warehouse


def read_feed(
    spark: SparkSession,
    path: str,
    source: Export | Feed,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, using the source's declared schema."""
    reader = spark.readStream.schema(source.schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def create_checkpointed_writer(
    df: DataFrame, warehouse: Warehouse, table: Table, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints in the target table's directory.

    With a ``trigger_interval`` such as '1 minute', the query keeps running. Otherwise it processes the available
    data and stops.
    """
    writer = df.writeStream.option(
        "checkpointLocation", f"{warehouse.folder(table)}/checkpoint"
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def start(
    df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
    return (
        create_checkpointed_writer(df, warehouse, table, trigger_interval)
        .foreachBatch(process_batch)
        .start()
    )
