"""Connected components over an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions.sql import columns
from tallyhouse.llm.support.groups import with_group_aggregates
from tallyhouse.sources.scratch import staged

LINKS_SCHEMA = "id BIGINT, other BIGINT"
LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``id`` and ``component`` (the minimum reachable id) for every node except each component's minimum.

    ``edges`` has ``id`` and ``other``, is undirected, and may contain duplicates. Large-star and small-star steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond") alternate until the graph is a star forest. Each
    task first reduces its own edges to stars, so once at most ``edges_per_task`` remain, one local reduction finishes
    the job. Each iteration is staged to shared storage, so losing an executor only reruns that executor's tasks.
    """
    stars = staged(_reduce_to_local_stars(edges.select("id", "other"), edges_per_task))
    while stars.count() > edges_per_task:
        if _is_star_forest(stars):
            return stars.withColumnRenamed("other", "component")
        stars = staged(
            _reduce_to_local_stars(
                _small_star(staged(_large_star(stars))), edges_per_task
            )
        )
    return staged(
        _reduce_to_local_stars(stars.coalesce(1), edges_per_task)
    ).withColumnRenamed("other", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(id, other), struct(other AS id, id AS other)))"
    )
    with_min_id = with_group_aggregates(
        symmetric_edges, ["id"], "other", smallest="min(least(id, other))"
    )
    return (
        with_min_id.filter("other > id")
        .selectExpr("other AS id", "smallest AS other")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum. Edges point from larger to smaller ids."""
    with_min_id = with_group_aggregates(edges, ["id"], "other", smallest="min(other)")
    return with_min_id.selectExpr(
        "IF(other = smallest, id, other) AS id", "smallest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has either a single edge, pointing to its star's centre, or only incoming edges."""
    endpoints = edges.selectExpr(
        "inline(array(struct(id, true AS leaf), struct(other AS id, false AS leaf)))"
    )
    return (
        endpoints.groupBy("id")
        .agg(*columns("bool_or(leaf) AND count(*) > 1 AS between"))
        .filter("between")
        .isEmpty()
    )


def _reduce_to_local_stars(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(chunk.shape[1] for chunk in buffer) > edges_per_task:
                yield build_spanning_stars(np.hstack(buffer))
                buffer = []
        if buffer:
            yield build_spanning_stars(np.hstack(buffer))

    return edges.mapInArrow(reduce_partition, LINKS_SCHEMA)


def build_spanning_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its component's minimum id. ``edges`` has one column per edge."""
    ids, node_indices = np.unique(edges, return_inverse=True)
    roots = np.arange(len(ids))
    active_edges = node_indices.reshape(edges.shape)
    while active_edges.size:
        np.minimum.at(roots, active_edges.max(axis=0), active_edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        active_edges = roots[active_edges]
        active_edges = active_edges[:, active_edges[0] != active_edges[1]]
    is_leaf = ids[roots] != ids
    return pa.record_batch({"id": ids[is_leaf], "other": ids[roots][is_leaf]})
