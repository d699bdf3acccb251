"""Candidate verification by exact weighted Jaccard similarity, computed in bounded-size tiles."""

from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from tallyhouse.functions.sql import columns
from tallyhouse.llm.minhash.weights import ShingleWeights
from tallyhouse.llm.support.components import LINKS_SCHEMA
from tallyhouse.llm.support.groups import TILE_COLUMNS, replicate_to_tiles
from tallyhouse.llm.support.hashing import lookup_sorted
from tallyhouse.llm.support.staging import stage_compacted
from tallyhouse.llm.support.tasks import get_shuffle_partitions

SHINGLES_PER_BLOCK = 200_000
# Tile cost is quadratic in the row count, so every text counts as at least this many shingles when sizing blocks.
_MIN_SIZE = 800
# Tolerance for floating-point error in summed weights when a similarity is exactly at the threshold.
_EPSILON = 1e-9


class _WeightedText(NamedTuple):
    component: int
    probe: bool
    hashes: np.ndarray
    weights: np.ndarray


def verify_candidates(
    members: DataFrame, texts: DataFrame, weighter: ShingleWeights, threshold: float
) -> DataFrame:
    """Compare each probe with the members of its ``bucket`` and return edges between the components of similar texts.

    ``members`` must have ``bucket``, ``id``, ``size``, ``probe`` and ``component``; ``texts`` must have ``id``,
    ``text`` and ``shared``. Already connected texts are skipped, so a tile emits fewer edges than it has rows.
    """
    tile_cols = ["bucket", *TILE_COLUMNS]
    members = members.withColumn("size", greatest("size", lit(_MIN_SIZE)))

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(
            _iter_weighted_texts(batches, tile_cols, weighter), key=itemgetter(0)
        ):
            if edges := list(
                _find_spanning_links([text for _, text in rows], threshold)
            ):
                yield pa.record_batch(list(map(list, zip(*edges))), ["id", "other"])

    tiled = replicate_to_tiles(members, "bucket", SHINGLES_PER_BLOCK).join(
        texts.select("id", "text", "shared"), "id"
    )
    by_tile = tiled.repartition(get_shuffle_partitions(texts.sparkSession), *tile_cols)
    return stage_compacted(
        by_tile.sortWithinPartitions(*tile_cols, "id", "probe").mapInArrow(
            verify_partition, LINKS_SCHEMA
        )
    )


def _iter_weighted_texts(
    batches: Iterator[pa.RecordBatch], tile_cols: list[str], weighter: ShingleWeights
) -> Iterator[tuple[list, _WeightedText]]:
    for batch in batches:
        rows = zip(
            *batch.select(["component", "probe", *tile_cols]).to_pydict().values()
        )
        sets = chain.from_iterable(weighter(batch["text"], batch["shared"]))
        for (component, is_probe, *tile_key), weighted_set in zip(rows, sets):
            yield tile_key, _WeightedText(component, is_probe, *weighted_set)


def _find_spanning_links(
    tile: Sequence[_WeightedText], threshold: float
) -> Iterator[tuple[int, int]]:
    members = [text for text in tile if not text.probe]
    probes = [text for text in tile if text.probe]
    if not members:
        return
    components = np.array([text.component for text in members + probes])
    hashes = np.concatenate([text.hashes for text in members])
    weights = np.concatenate([text.weights for text in members])
    member_idx = np.repeat(
        np.arange(len(members)), [len(text.hashes) for text in members]
    )
    masses = np.bincount(member_idx, weights)
    for i, probe in enumerate(probes, len(members)):
        probe_component, member_components = components[i], components[: len(members)]
        if (member_components == probe_component).all():
            continue
        matches, probe_positions = lookup_sorted(probe.hashes, hashes)
        intersections = np.bincount(
            member_idx[matches],
            np.minimum(weights[matches], probe.weights[probe_positions]),
            len(members),
        )
        is_similar = (
            intersections / (masses + probe.weights.sum() - intersections)
            >= threshold - _EPSILON
        )
        matched_components = np.unique(
            member_components[is_similar & (member_components != probe_component)]
        )
        yield from (
            (int(probe_component), other) for other in matched_components.tolist()
        )
        components[np.isin(components, matched_components)] = probe_component


def with_max_match_mass(
    texts: DataFrame, weighter: ShingleWeights, threshold: float
) -> DataFrame:
    """Return each ``id`` with ``reach``, an upper bound on the mass of any similar text in ``texts``.

    The intersection weight of two texts is at most the mass of either one, excluding the shingles unique to it.
    Similarity t requires an intersection weight of t / (1 + t) times the sum of both masses.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for sets in weighter(batch["text"], batch["shared"]):
                chunk_ids, ids = np.split(ids, [len(sets.bounds) - 1])
                doc_ids = np.repeat(chunk_ids, np.diff(sets.bounds))
                yield pa.record_batch(
                    {
                        "shingle": sets.hashes.view(np.int64),
                        "id": doc_ids,
                        "weight": sets.weights,
                    }
                )

    unique_shingle_weights = (
        texts.select("id", "text", "shared")
        .mapInArrow(explode_shingles, "shingle BIGINT, id BIGINT, weight DOUBLE")
        .groupBy("shingle")
        .agg(*columns("min(id) AS id", "min(weight) AS private", "count(*) AS holders"))
        .filter("holders = 1")
        .selectExpr("id", "0D AS mass", "floor(private * 1e6) AS private_millionths")
    )
    by_id = (
        texts.selectExpr("id", "mass", "0L AS private_millionths")
        .unionByName(unique_shingle_weights)
        .groupBy("id")
    )
    max_intersection = F.sum("mass") - F.sum("private_millionths") / 1e6
    return by_id.agg(
        (max_intersection * (1 + 1 / (threshold - 2 * _EPSILON)) - F.sum("mass")).alias(
            "reach"
        )
    )
