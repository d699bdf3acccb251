"""Write documents to sharded Parquet files.

Rows are packed without their texts. Each text is then shuffled once to every file that contains its group, and is
only copied to its duplicate rows in the write task. File size is bounded, so a large group is written by many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnull,
    last,
    left,
    lit,
    struct,
)

from tallyhouse.functions.sql import columns
from tallyhouse.llm.sharding.packing import pack_groups, record_size
from tallyhouse.llm.support.groups import salt
from tallyhouse.llm.support.tasks import text_digest
from tallyhouse.operators.ranking import with_running_totals
from tallyhouse.sources.scratch import staged

PART_BYTES = 2**28
_PARTITION_COLUMNS = ("shard", "part")


def write_shards(
    docs: DataFrame,
    path: str,
    capacity: int | None = None,
    shards: int | None = None,
    part_bytes: int = PART_BYTES,
) -> None:
    """Write each row and its ``slot`` as Parquet under ``<path>/shard=<n>/part=<m>``. ``path`` must not exist.

    Shards and slots match ``pack_documents``. Part m contains the rows that start within the m-th ``part_bytes`` range
    of their shard, sorted by slot. Null texts, duplicate rows and extra columns are preserved, except that columns
    named ``shard``, ``part`` or ``slot`` are overwritten. Empty input produces a directory with no shards.
    """
    if part_bytes < 1:
        raise ValueError(f"part_bytes must be positive, not {part_bytes}")
    # Truncate the text rather than drop it, to distinguish null from empty texts, which share a group.
    stripped_row = struct("*").withField("text", left("text", lit(0))).alias("row")
    join_keys = [text_digest().alias("key"), expr(salt("doc_id")).alias("salt")]
    records = docs.drop(*_PARTITION_COLUMNS, "slot").select(
        stripped_row, "doc_id", record_size().alias("size"), *join_keys
    )
    packed = staged(pack_groups(records, "key", "size", "doc_id", capacity, shards))
    part_expr = f"CAST((bytes_running - size) DIV {part_bytes:d} AS INT) AS part"
    with_running_bytes = with_running_totals(
        packed, ["slot"], {"bytes": "size"}, within=["shard"]
    )
    assigned_rows = staged(
        with_running_bytes.selectExpr("row", "key", "salt", "shard", part_expr, "slot")
    )

    filled = _with_texts(
        assigned_rows, docs.select(*join_keys, coalesce("text", lit("")).alias("text"))
    )
    restored = filled.withColumn(
        "row", col("row").withField("text", concat("row.text", "text"))
    )
    restored.select("row.*", *_PARTITION_COLUMNS, "slot").sortWithinPartitions(
        *_PARTITION_COLUMNS, "slot"
    ).write.partitionBy(*_PARTITION_COLUMNS).parquet(path)


def _with_texts(assigned_rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach texts by sorting each just before its group's first row in a file and forward-filling."""
    group_starts = assigned_rows.groupBy("key", *_PARTITION_COLUMNS).agg(
        *columns("min(slot) AS slot", "min_by(salt, slot) AS salt")
    )
    texts_per_file = texts.dropDuplicates(["key", "salt"]).join(
        group_starts, ["key", "salt"]
    )
    file_window = Window.partitionBy(*_PARTITION_COLUMNS).orderBy(
        "slot", isnull("text")
    )
    filled_text = last("text", ignorenulls=True).over(
        file_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        assigned_rows.unionByName(texts_per_file, allowMissingColumns=True)
        .withColumn("text", filled_text)
        .filter("row IS NOT NULL")
    )
