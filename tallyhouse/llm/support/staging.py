"""Staging helpers for the narrow intermediate tables produced by corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.support.tasks import get_shuffle_partitions
from tallyhouse.sources.scratch import staged

_INPUT_BYTES_PER_FILE = 2**24
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each step is staged, unless it is explicitly configured."""
    if was_unset := spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY, None) is None:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF_KEY)


def stage_compacted(df: DataFrame) -> DataFrame:
    """Stage ``df`` like ``staged``, but avoid writing one small file per shuffle partition when its inputs are small.

    The shuffle partition count is sized for the full texts, and each file adds executor and storage overhead. Only
    the final output is repartitioned; upstream keyed operations keep their partitioning. ``df`` must be deterministic:
    a retried task must produce exactly the same rows.
    """
    spark = df.sparkSession
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(scans.apply(i).computeStats().sizeInBytes()))
        for i in range(scans.size())
    )
    num_files = max(
        spark.sparkContext.defaultParallelism, input_bytes // _INPUT_BYTES_PER_FILE
    )
    return staged(
        df.repartition(num_files)
        if 10 * num_files < get_shuffle_partitions(spark)
        else df
    )
