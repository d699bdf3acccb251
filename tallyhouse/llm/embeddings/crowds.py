"""Exact link counts for dense clusters, where a vector has more neighbours than fit in a window.

Any two vectors within half the threshold angle of a common centroid are guaranteed to be similar. Links inside this
cluster core are therefore derived from its size, and only the outliers are compared with the other vectors, in tiles
of bounded size. Each tile emits counts only, never pairs.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions.sql import columns
from tallyhouse.llm.embeddings.vectors import group_rows_by_dimension, l2_normalize
from tallyhouse.llm.support.groups import (
    TILE_COLUMNS,
    explode_salts,
    salt,
    collect_salt_mask,
    replicate_to_tiles,
    with_group_aggregates,
)
from tallyhouse.llm.support.tasks import make_arrow_udf, get_shuffle_partitions
from tallyhouse.sources.scratch import staged

VECTORS_PER_BLOCK = 2048
_EPSILON = 1e-9


def count_cluster_links(clustered: DataFrame, threshold: float) -> DataFrame:
    """Return partial link counts as rows of ``id`` and ``links``.

    Summing ``links`` per id gives the total copies of all other similar vectors in the same ``component``.
    ``clustered`` must have the columns ``id``, ``component``, ``embedding`` and ``copies``.
    """
    flagged = staged(
        _mark_outliers_as_probes(clustered, math.sqrt((1 + threshold) / 2) + _EPSILON)
    )
    cores = with_group_aggregates(
        flagged.filter("NOT probe"), ["component"], "id", core="sum(copies)"
    )

    def count_links(tile: pa.Table) -> pa.Table:
        return _count_links_in_tile(tile, threshold)

    tile_keys = ("component", *TILE_COLUMNS)
    tiled = replicate_to_tiles(
        flagged.selectExpr("*", "probe AS at_rim", "1 AS size"),
        "component",
        VECTORS_PER_BLOCK,
    )
    by_tile = tiled.repartition(
        get_shuffle_partitions(clustered.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    outlier_links = by_tile.applyInArrow(count_links, "id BIGINT, links BIGINT")
    return cores.selectExpr("id", "core - copies AS links").union(outlier_links)


def _mark_outliers_as_probes(clustered: DataFrame, core_cosine: float) -> DataFrame:
    """Normalize the vectors and set ``probe`` where the cosine to the cluster centroid is at most ``core_cosine``."""
    unit_vector = make_arrow_udf(_normalize_vectors, "ARRAY<DOUBLE>")(
        "embedding"
    ).alias("embedding")
    normalized = staged(
        clustered.select(
            "component", "id", "copies", unit_vector, expr(salt("id")).alias("salt")
        )
    )
    centroids = (
        normalized.selectExpr(
            "component", "salt", "posexplode(embedding) AS (axis, value)"
        )
        .groupBy("component", "axis")
        .agg(*columns("sum(value) AS total", f"{collect_salt_mask('salt')} AS salts"))
        .groupBy("component", "salts")
        .agg(
            *columns(
                "array_sort(collect_list(struct(axis, total))) AS axes",
                "sqrt(sum(total * total)) AS norm",
            )
        )
        .selectExpr(
            "component",
            "axes.total AS centre",
            "norm",
            f"{explode_salts('salts')} AS salt",
        )
    )
    dot_product = expr(
        "aggregate(zip_with(embedding, centre, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    )
    is_outlier = (dot_product <= col("norm") * core_cosine).alias("probe")
    return normalized.join(centroids, ["component", "salt"]).select(
        "component", "id", "embedding", "copies", is_outlier
    )


def _normalize_vectors(vectors: pa.Array) -> pa.Array:
    normalized = {}
    for indices in group_rows_by_dimension(vectors):
        normalized.update(zip(indices.tolist(), l2_normalize(vectors.take(indices))))
    return pa.array(
        [normalized[row] for row in range(len(vectors))], pa.list_(pa.float64())
    )


def _count_links_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Count each probe's links to the tile's members, and each core member's links to the probes (the outliers)."""
    probes = tile.filter(tile["probe"])
    members = tile.filter(pc.invert(tile["probe"]))
    if not probes.num_rows or not members.num_rows:
        return pa.table(dict.fromkeys(["id", "links"], pa.array([], pa.int64())))
    probe_ids = probes["id"].to_numpy()
    member_ids = members["id"].to_numpy()
    is_similar = (
        l2_normalize(probes["embedding"]) @ l2_normalize(members["embedding"]).T
        >= threshold
    )
    is_similar &= probe_ids[:, None] != member_ids
    probe_links = is_similar @ members["copies"].to_numpy()
    core_links = (
        probes["copies"].to_numpy() @ is_similar * ~members["at_rim"].to_numpy()
    )
    return pa.table(
        {
            "id": np.concatenate([probe_ids, member_ids]),
            "links": np.concatenate([probe_links, core_links]),
        }
    )
