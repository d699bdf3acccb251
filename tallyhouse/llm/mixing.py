"""Source mixing to target weights by Poisson resampling.

A source's repetition rate is its target share of the budget divided by its size. Each document's copy count is drawn
from a Poisson distribution with that mean, so every source meets its target in expectation without coordination
between tasks. The copies are then globally shuffled.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tallyhouse.llm.support.staging import stage_compacted
from tallyhouse.llm.support.tasks import (
    make_arrow_udf,
    prepare_session,
    get_shuffle_partitions,
)
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.operators.ranking import with_position
from tallyhouse.sources.scratch import staged

# SQL expression for a document's contribution to its source's size, by unit.
UNITS = {"documents": "1", "bytes": "coalesce(octet_length(text), 0)"}
# Sources with a repetition rate above this are repartitioned across all tasks before being replicated.
COPIES_PER_RUN = 16
# Broadcast threshold for the per-source Poisson tables. Above it, a shuffle join is used and Spark handles source skew.
BROADCAST_BYTES = 2**26


@dataclass(frozen=True)
class MixtureConfig:
    """Target source weights and sampling budget.

    ``weights`` maps sources to relative targets, measured in ``unit``; unlisted sources get zero weight. If omitted,
    each source's weight is its size to the power ``1 / temperature``, which upsamples small sources relative to large
    ones. The budget is ``epochs`` times the input size.
    """

    weights: Mapping[str | None, float] | None = None
    temperature: float = 2.0
    epochs: float = 1.0
    unit: str = "documents"
    seed: int = 0

    def __post_init__(self):
        if not all(
            0 <= value < math.inf
            for value in (self.epochs, *(self.weights or {}).values())
        ):
            raise ValueError("epochs and weights must be finite and not negative")
        if self.temperature <= 0 or self.unit not in UNITS:
            raise ValueError(
                f"temperature must be positive, and unit one of {sorted(UNITS)}"
            )


def compute_repetition_rates(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the ``size``, ``target_share`` and repetition ``rate`` of each ``source`` in ``docs``, including null.

    The weights of missing or zero-size sources are redistributed among the remaining sources.
    """
    spark = prepare_session(docs.sparkSession)
    sizes = docs.groupBy("source").agg(expr(f"sum({UNITS[config.unit]}) AS size"))
    if config.weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", 1 / config.temperature))
    else:
        configured_weights = create_local_dataframe(
            spark, config.weights.items(), "named STRING, weight DOUBLE"
        )
        weighted = sizes.join(configured_weights, expr("source <=> named"), "left")
    weighted = stage_compacted(
        weighted.selectExpr(
            "source", "size", "IF(size > 0, nvl(weight, 0), 0) AS weight"
        )
    )
    total_size, total_weight = weighted.selectExpr(
        "nvl(sum(size), 0)", "sum(weight)"
    ).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (config.epochs * total_size) / greatest("size", lit(1))
    return weighted.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame, config: MixtureConfig = MixtureConfig(), bookkeeping: bool = True
) -> DataFrame:
    """Resample rows to the target mixture and shuffle them globally, preserving all columns.

    ``bookkeeping`` sets ``copy`` (the zero-based copy index) and ``shuffle_key`` (the output's ascending sort key).
    Sampling and ordering use hashes of the seed, ``doc_id`` and ``text``, so task retries produce the same rows.
    Duplicate input rows are sampled and shuffled independently. Rows with a null source form a separate source; rows
    with a null id or text are sampled normally.
    """
    metadata_cols = ["copy", "shuffle_key"] if bookkeeping else []
    rates = compute_repetition_rates(docs, config)
    cdf_tables = stage_compacted(
        rates.select(
            col("source").alias("rated"),
            "rate",
            _poisson_table("rate").alias("poisson"),
        )
    )
    row_bytes_expr = "8 * size(poisson.cumulative) + nvl(octet_length(rated), 0) + 64"
    table_bytes, max_rate = cdf_tables.selectExpr(
        f"nvl(sum({row_bytes_expr}), 0)", "nvl(max(rate), 0)"
    ).first()
    rows = _with_row_identity(docs.drop(*metadata_cols), config.seed)

    def sample_copy_counts(sources: DataFrame) -> DataFrame:
        uniform_expr = "(shiftrightunsigned(identity, 12) + 0.5D) / pow(2, 52)"
        quantile_expr = f"poisson.lowest + size(filter(poisson.cumulative, level -> level < {uniform_expr}))"
        lookup = broadcast(sources) if table_bytes <= BROADCAST_BYTES else sources
        matched = rows.join(lookup, expr("source <=> rated"))
        return matched.selectExpr(
            "row", "identity", f"{quantile_expr} AS copies"
        ).filter("copies > 0")

    runs = sample_copy_counts(
        cdf_tables.filter(f"rate <= {COPIES_PER_RUN}")
    ).selectExpr("row", "identity", "0L AS begin", "copies")
    if max_rate > COPIES_PER_RUN:
        runs = runs.unionByName(
            _distribute_copies(
                sample_copy_counts(cdf_tables.filter(f"rate > {COPIES_PER_RUN}"))
            )
        )
    copies = runs.selectExpr(
        "row", "identity", "explode(sequence(begin, copies - 1)) AS copy"
    )
    keyed = copies.selectExpr(
        "row", "copy", "shiftrightunsigned(xxhash64(identity, copy), 1) AS shuffle_key"
    )
    # The key is uniform, so equal-width range partitions give a total order without a global sort's sampling pass.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    partition_id = expr(
        f"CAST(shiftright(shiftright(shuffle_key, 32) * {num_partitions}, 31) AS INT)"
    )
    return (
        keyed.repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("shuffle_key")
        .select("row.*", *metadata_cols)
    )


def _with_row_identity(docs: DataFrame, seed: int) -> DataFrame:
    """Return each ``row`` with its ``source`` and an ``identity`` hash that differs even between duplicate rows.

    Otherwise, duplicates would be sampled all-or-nothing and sent to the same task. Only rows with a duplicate id
    are numbered.
    """
    identity = xxhash64(lit("mixture"), lit(seed), "doc_id", "text").alias("identity")
    rows = docs.select(
        struct("*").alias("row"),
        "source",
        identity,
        xxhash64("doc_id").alias("id_hash"),
    )
    duplicate_ids = stage_compacted(
        rows.groupBy("id_hash").count().filter("count > 1").select("id_hash")
    )
    if duplicate_ids.isEmpty():
        return rows.drop("id_hash")
    duplicates = staged(
        rows.join(duplicate_ids, "id_hash", "left_semi").withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    numbered = with_position(
        duplicates,
        [expr("xxhash64(CAST(row AS STRING))"), "serial"],
        within=["identity"],
    )
    salted = numbered.selectExpr(
        "row", "source", "xxhash64(identity, position) AS identity"
    )
    return (
        rows.join(duplicate_ids, "id_hash", "left_anti")
        .select(*salted.columns)
        .union(salted)
    )


def _distribute_copies(sampled: DataFrame) -> DataFrame:
    """Split each document's n copies into about sqrt(n) runs of sqrt(n), and repartition the runs across all tasks."""
    run_length_expr = f"greatest({COPIES_PER_RUN}L, ceil(sqrt(copies)))"
    runs = sampled.selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {run_length_expr})) AS begin"
    )
    bounded_runs = runs.selectExpr(
        "row",
        "identity",
        "begin",
        f"least(copies, begin + {run_length_expr}) AS copies",
    )
    return bounded_runs.repartition(
        get_shuffle_partitions(sampled.sparkSession), "identity", "begin"
    )


def poisson_cdf(mean: float) -> tuple[int, np.ndarray]:
    """Return a truncated Poisson CDF as the minimum count and the cumulative probabilities starting at that count.

    The table covers ten standard deviations on either side of the mean; a 52-bit uniform draw cannot fall outside it.
    """
    if mean <= 0:
        return 0, np.ones(1)
    half_width = 10 * math.sqrt(mean) + 10
    counts = np.arange(
        max(0, math.floor(mean - half_width)), math.ceil(mean + half_width)
    )
    log_masses = np.concatenate([[0], np.cumsum(np.log(mean / counts[1:]))])
    cumulative = np.cumsum(np.exp(log_masses - log_masses.max()))
    return int(counts[0]), cumulative / cumulative[-1]


def _poisson_table(rate_col: str) -> Column:
    arrow_type = pa.struct({"lowest": pa.int64(), "cumulative": pa.list_(pa.float64())})

    def poisson_table(means: pa.Array) -> pa.Array:
        return pa.array([poisson_cdf(mean) for mean in means.to_pylist()], arrow_type)

    return make_arrow_udf(
        poisson_table, "STRUCT<lowest: BIGINT, cumulative: ARRAY<DOUBLE>>"
    )(rate_col)
