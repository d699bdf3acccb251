"""Pair search within runs of equal key prefixes that overflow the sliding window.

The number of passes assumes that a pair is compared whenever its keys share a prefix of ``log2(num_vectors / window)``
bits. When many vectors point in a common direction, a run of rows with the same prefix can exceed the window, even if
none of them are similar. These runs are compared exhaustively, in tiles of bounded size, so the target recall holds
for any distribution of vectors.
"""

import math
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, lit

from tallyhouse.llm.embeddings.keys import (
    hamming_distances,
    keys_to_uint64,
    with_lsh_keys,
)
from tallyhouse.llm.embeddings.passes import (
    PAIRS_SCHEMA,
    ProjectionConfig,
    build_pairs_table,
    deduplicate_pairs,
)
from tallyhouse.llm.embeddings.vectors import l2_normalize
from tallyhouse.llm.support.components import connected_components
from tallyhouse.llm.support.groups import (
    TILE_COLUMNS,
    replicate_to_tiles,
    with_group_aggregates,
)
from tallyhouse.llm.support.staging import stage_compacted
from tallyhouse.llm.support.tasks import get_shuffle_partitions
from tallyhouse.operators.frames import union_by_name

VECTORS_PER_BLOCK = 1024
_CANDIDATES_SCHEMA = (
    "run STRING, tile_row BIGINT, tile_column BIGINT, id BIGINT, probe BOOLEAN"
)


def add_overflow_pairs(
    pairs: DataFrame,
    vectors: DataFrame,
    config: ProjectionConfig,
    min_cluster_degree: float,
) -> DataFrame:
    """Extend the output of ``find_neighbour_pairs`` with the similar pairs in every run that exceeds the window.

    Pairs within a run's largest known dense cluster are skipped: they are already connected, and cluster links are
    counted separately.
    """

    def find_candidates(tile: pa.Table) -> pa.Table:
        return _find_candidates_in_tile(tile, config.key_tolerance)

    def find_pairs(tile: pa.Table) -> pa.Table:
        return _find_pairs_in_tile(tile, config.threshold, min_cluster_degree)

    num_vectors = vectors.count()
    if num_vectors <= config.window + 1:
        return pairs
    clusters = connected_components(pairs.filter("in_crowd")).withColumnRenamed(
        "component", "crowd"
    )
    pair_dfs = [pairs]
    for passes in batched(range(config.passes_for(num_vectors)), config.passes_per_job):
        keys = with_lsh_keys(vectors, passes, config.seed).join(clusters, "id", "left")
        tiled = replicate_to_tiles(
            stage_compacted(_find_oversized_runs(keys, num_vectors, config.window)),
            "run",
            VECTORS_PER_BLOCK,
        )
        candidates = _group_by_tile(tiled.drop("size")).applyInArrow(
            find_candidates, _CANDIDATES_SCHEMA
        )
        candidate_vectors = candidates.join(vectors.select("id", "embedding"), "id")
        pair_dfs.append(
            stage_compacted(
                deduplicate_pairs(
                    _group_by_tile(candidate_vectors).applyInArrow(
                        find_pairs, PAIRS_SCHEMA
                    )
                )
            )
        )
    return deduplicate_pairs(union_by_name(pair_dfs))


def _find_oversized_runs(keys: DataFrame, num_vectors: int, window: int) -> DataFrame:
    """Return the rows of each ``run`` that exceeds the window, with ``probe`` set outside its largest cluster."""
    # Round the prefix length up or down per pass, so that its mean never exceeds what the number of passes assumes.
    mean_bits = math.log2(num_vectors / window)
    prefix_bits = f"int(floor((pass + 1) * {mean_bits}D) - floor(pass * {mean_bits}D))"
    prefix = f"shiftright(bigint(conv(hex(substring(key, 1, 7)), 16, 10)), 56 - {prefix_bits})"
    runs = keys.selectExpr(
        f"concat_ws(' ', pass, length, {prefix}) AS run", "id", "key", "crowd"
    )
    oversized = with_group_aggregates(
        runs,
        ["run"],
        "id",
        having=f"count(*) > {window + 1:d}",
        largest="mode(crowd, true)",
    )
    return oversized.select(
        "run",
        "id",
        "key",
        lit(1).alias("size"),
        expr("nvl(crowd <> largest, true) AS probe"),
    )


def _group_by_tile(df: DataFrame) -> GroupedData:
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), "run", *TILE_COLUMNS
    ).groupBy("run", *TILE_COLUMNS)


def _split_probes_and_members(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    return tile.filter(tile["probe"]), tile.filter(pc.invert(tile["probe"]))


def _find_candidates_in_tile(tile: pa.Table, max_distance: int) -> pa.Table:
    """Return the rows in any probe-member pair of distinct vectors whose keys are within ``max_distance`` bits."""
    probes, members = _split_probes_and_members(tile)
    candidates = tile.slice(0, 0)
    if probes.num_rows and members.num_rows:
        is_close = (
            hamming_distances(
                keys_to_uint64(probes["key"])[:, :, None],
                keys_to_uint64(members["key"])[:, None],
            )
            <= max_distance
        )
        is_close &= probes["id"].to_numpy()[:, None] != members["id"].to_numpy()
        candidates = pa.concat_tables(
            [probes.filter(is_close.any(axis=1)), members.filter(is_close.any(axis=0))]
        )
    return candidates.select(["run", *TILE_COLUMNS, "id", "probe"])


def _find_pairs_in_tile(
    tile: pa.Table, threshold: float, min_cluster_degree: float
) -> pa.Table:
    probes, members = _split_probes_and_members(tile)
    probe_ids = probes["id"].to_numpy()
    member_ids = members["id"].to_numpy()
    cosines = l2_normalize(probes["embedding"]) @ l2_normalize(members["embedding"]).T
    probe_indices, member_indices = np.nonzero(
        (cosines >= threshold) & (probe_ids[:, None] != member_ids)
    )
    edges = np.stack([probe_indices, member_indices + len(probe_ids)])
    return build_pairs_table(
        np.concatenate([probe_ids, member_ids]),
        edges,
        cosines[probe_indices, member_indices],
        min_cluster_degree,
    )
