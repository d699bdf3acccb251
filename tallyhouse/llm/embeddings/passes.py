"""Sorted-neighbourhood similarity search over LSH keys (Charikar, 2002).

In each pass, a vector's key has one bit per random hyperplane. Vectors at a small angle share a long key prefix, and
so sort close together. Each vector is compared with a sliding window of its predecessors:

1. Sort only the ids and keys, and drop rows that have no key within the Hamming tolerance in their window.
2. Assign the remaining candidates their exact ranks, join their vectors, and verify them in blocks of ranks.

Key skew cannot overload a task, and the resulting pairs don't depend on how the table is partitioned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

from tallyhouse.functions.sql import columns
from tallyhouse.llm.embeddings.keys import (
    hamming_distances,
    keys_to_uint64,
    bit_mismatch_probability,
    max_hamming_distance,
    with_lsh_keys,
)
from tallyhouse.llm.embeddings.vectors import l2_normalize
from tallyhouse.llm.support.components import build_spanning_stars
from tallyhouse.llm.support.tasks import get_shuffle_partitions
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.ranking import with_running_totals
from tallyhouse.sources.scratch import staged

WINDOWS_PER_BLOCK = 32
BATCHES_PER_CHUNK = 8
_SORT_KEYS = ("pass", "length", "key", "xxhash64(id, pass)", "id")
PAIRS_SCHEMA = "id BIGINT, other BIGINT, cosine DOUBLE, in_crowd BOOLEAN"


@dataclass(frozen=True)
class ProjectionConfig:
    """Similarity threshold and search parameters for random-projection LSH.

    If ``passes`` is unset, enough passes are run to find a pair exactly at the ``threshold`` with probability
    ``recall``. ``passes_per_job`` limits the number of keys and replicas of each vector in a single shuffle.
    """

    threshold: float = 0.9
    window: int = 128
    recall: float = 0.999
    passes: int | None = None
    passes_per_job: int = 8
    seed: int = 0

    def __post_init__(self):
        if (
            not (0 < self.threshold < 1 and 0 < self.recall < 1)
            or min(self.window, self.passes_per_job) < 1
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and all sizes be positive"
            )

    @property
    def key_confidence(self) -> float:
        """The per-pass probability that the keys of a pair exactly at the threshold are within ``key_tolerance``."""
        return max(self.recall, 0.99)

    @cached_property
    def key_tolerance(self) -> int:
        """The maximum Hamming distance between the keys of a candidate pair."""
        return max_hamming_distance(self.threshold, self.key_confidence)

    def passes_for(self, num_vectors: int) -> int:
        """Return the number of passes to run for ``num_vectors`` vectors.

        A pair is compared in a pass if it shares a key prefix long enough to narrow the vectors down to one window.
        Prefixes shared by more vectors than that are handled by the ``overflow`` module.
        """
        if self.passes or num_vectors <= self.window + 1:
            return self.passes or 1
        recall_per_pass = self.key_confidence * (
            1 - bit_mismatch_probability(self.threshold)
        ) ** math.log2(num_vectors / self.window)
        return math.ceil(math.log(1 - self.recall) / math.log1p(-recall_per_pass))


def find_neighbour_pairs(
    vectors: DataFrame, config: ProjectionConfig, min_cluster_degree: float = math.inf
) -> DataFrame:
    """Return the distinct pairs found in any pass whose ``cosine`` meets the threshold, with ``id < other``.

    ``vectors`` must have a unique ``id`` and a valid ``embedding``, and is scanned several times.

    Pairs between vectors with at least ``min_cluster_degree`` neighbours in one pass are not enumerated. They are
    replaced by one link per vector, flagged ``in_crowd`` and with a null cosine, which preserves connectivity.
    """

    def find_pairs(block: pa.Table) -> pa.Table:
        return _find_pairs_in_block(
            block.sort_by("position"), config, min_cluster_degree
        )

    # Consecutive blocks overlap by one window.
    block_size = config.window * WINDOWS_PER_BLOCK
    block_ids = expr(
        f"explode(sequence(position DIV {block_size}, (position + {config.window}) DIV {block_size}))"
    )
    block_keys = ("pass", "length", "block")
    pair_dfs = []
    for passes in batched(
        range(config.passes_for(vectors.count())), config.passes_per_job
    ):
        candidates = _rank_candidates(
            with_lsh_keys(vectors, passes, config.seed), config
        )
        candidate_vectors = candidates.join(
            vectors.select("id", "embedding"), "id"
        ).withColumn("block", block_ids)
        by_block = candidate_vectors.repartition(
            get_shuffle_partitions(vectors.sparkSession), *block_keys
        ).groupBy(*block_keys)
        pair_dfs.append(
            staged(deduplicate_pairs(by_block.applyInArrow(find_pairs, PAIRS_SCHEMA)))
        )
    return deduplicate_pairs(union_by_name(pair_dfs))


def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Return one row per ``(id, other)`` pair."""
    return pairs.groupBy("id", "other").agg(
        F.max("cosine").alias("cosine"), bool_or("in_crowd").alias("in_crowd")
    )


def _rank_candidates(keys: DataFrame, config: ProjectionConfig) -> DataFrame:
    """Return the rows that may have a close key in their window, with their ``position`` in the global sort order."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_CHUNK):
            yield from _find_candidates_in_chunk(
                pa.Table.from_batches(chunk), config
            ).to_batches()

    sort_columns = columns(*_SORT_KEYS)
    sorted_keys = keys.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    candidates = staged(
        sorted_keys.mapInArrow(
            find_candidates, f"{keys.schema.toNullable().toDDL()}, step BIGINT"
        )
    )
    return with_running_totals(candidates, sort_columns, {"rows": "step"}).selectExpr(
        *keys.columns, "rows_running AS position"
    )


def _find_candidates_in_chunk(chunk: pa.Table, config: ProjectionConfig) -> pa.Table:
    """Filter a chunk of consecutive rows to its candidates, adding ``step``: 1 plus the rows skipped just before each.

    The first and last window of rows are always kept, because their neighbours may be in an adjacent chunk.
    """
    key_words = keys_to_uint64(chunk["key"])
    is_candidate = np.zeros(chunk.num_rows, bool)
    is_candidate[: config.window] = is_candidate[-config.window :] = True
    for lag in range(1, min(config.window + 1, chunk.num_rows)):
        is_close = (
            hamming_distances(key_words[:, lag:], key_words[:, :-lag])
            <= config.key_tolerance
        )
        is_candidate[lag:] |= is_close
        is_candidate[:-lag] |= is_close
    indices = np.flatnonzero(is_candidate)
    return chunk.take(indices).append_column(
        "step", pa.array(np.diff(indices, prepend=-1))
    )


def _find_pairs_in_block(
    block: pa.Table, config: ProjectionConfig, min_cluster_degree: float
) -> pa.Table:
    edges, cosines = _find_similar_neighbours(
        l2_normalize(block["embedding"]), config.window, config.threshold
    )
    # Reapply the candidate filter, because rows at chunk boundaries were kept unconditionally.
    (later, earlier), key_words, positions = (
        edges,
        keys_to_uint64(block["key"]),
        block["position"].to_numpy(),
    )
    is_close = (
        hamming_distances(key_words[:, later], key_words[:, earlier])
        <= config.key_tolerance
    )
    is_candidate = is_close & (positions[later] - positions[earlier] <= config.window)
    return build_pairs_table(
        block["id"].to_numpy(),
        edges[:, is_candidate],
        cosines[is_candidate],
        min_cluster_degree,
    )


def build_pairs_table(
    row_ids: np.ndarray,
    edges: np.ndarray,
    cosines: np.ndarray,
    min_cluster_degree: float,
) -> pa.Table:
    """Build a table of id pairs from the row indices in ``edges``.

    Edges between rows with at least ``min_cluster_degree`` neighbours are replaced by spanning stars.
    """
    in_cluster = (np.bincount(edges.ravel())[edges] >= min_cluster_degree).all(axis=0)
    ids = np.sort(row_ids[edges], axis=0)
    pairs = pa.table(
        {"id": ids[0], "other": ids[1], "cosine": cosines, "in_crowd": in_cluster}
    ).filter(~in_cluster)
    stars = build_spanning_stars(ids[:, in_cluster])
    extra_columns = [
        pa.nulls(stars.num_rows, pa.float64()),
        pa.repeat(True, stars.num_rows),
    ]
    return pa.concat_tables(
        [pairs, pa.table([*stars.columns, *extra_columns], schema=pairs.schema)]
    )


def _find_similar_neighbours(
    unit_vectors: np.ndarray, window: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices (one column per pair) and cosines of similar vectors at most ``window`` rows apart."""
    edges, edge_cosines = [], []
    for start in range(0, len(unit_vectors), window):
        lookback_start = max(start - window, 0)
        cosines = (
            unit_vectors[start : start + window]
            @ unit_vectors[lookback_start : start + window].T
        )
        rows, predecessors = np.nonzero(cosines >= threshold)
        lags = rows + start - (predecessors + lookback_start)
        in_window = (lags > 0) & (lags <= window)
        edges.append(
            [rows[in_window] + start, predecessors[in_window] + lookback_start]
        )
        edge_cosines.append(cosines[rows[in_window], predecessors[in_window]])
    return np.hstack(edges), np.concatenate(edge_cosines)
