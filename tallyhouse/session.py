"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Performance tuning only; none of these settings affects query results.
RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Strings compress severalfold in Parquet, so base broadcast decisions on the estimated in-memory size.
    "spark.sql.sources.fileCompressionFactor": "5",
    # Prefer a shuffled hash join to a sort-merge join when every build-side partition is at most this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Casting all-string columns costs far more per byte than opening a file, so split small inputs too.
    "spark.sql.files.openCostInBytes": "512k",
    # An all-string Parquet split holds millions of rows. Cap its size so sorts and aggregations fit in task memory.
    "spark.sql.files.maxPartitionBytes": "32m",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session for the jobs. If ``master`` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Above 2,000 partitions Spark tracks only average shuffle block sizes, which would mask data skew.
            "spark.shuffle.accurateBlockSkewedFactor": "5",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            **(config or {}),
        }
    )
    return apply_runtime_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``RUNTIME_DEFAULTS`` without overriding values already set on the session."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs don't leave the cluster idle.

    Results are returned in input order. Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
