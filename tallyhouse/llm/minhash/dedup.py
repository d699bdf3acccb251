"""Near-duplicate detection with weighted MinHash and locality-sensitive hashing (LSH).

Two texts are connected by an edge if they share an LSH bucket and their weighted Jaccard similarity meets the
threshold. Groups are the connected components of that graph. They are computed exactly, without materializing all
pairs in a bucket:

1. Deduplicate identical texts.
2. Compare every bucket member with the bucket's pivots. This connects most near-duplicate clusters.
3. If a bucket still spans multiple components, compare the members outside its largest component with all members,
   in bounded tiles. An exact upper bound first prunes texts with too much unique content to match any other.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.minhash.sampling import compute_band_keys, draw_weighted_samples
from tallyhouse.llm.minhash.verification import verify_candidates, with_max_match_mass
from tallyhouse.llm.minhash.weights import (
    ShingleWeights,
    WeightedSets,
    fit_weights,
    with_shared_counts,
)
from tallyhouse.llm.support.components import connected_components
from tallyhouse.llm.support.groups import with_group_aggregates
from tallyhouse.llm.support.staging import stage_compacted, shuffles_released
from tallyhouse.llm.support.tasks import make_arrow_udf, prepare_session, text_digest

_SECOND_PIVOT_MIN_SIZE = 16
_SKETCH_TYPE = pa.struct(
    {"mass": pa.float64(), "size": pa.int64(), "buckets": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity and candidate generation settings for near-duplicate detection.

    A pair with similarity s becomes a candidate with probability ``1 - (1 - s ** band_rows) ** bands``, by default
    0.9996 at the threshold. ``max_common`` caps each task's document frequency table and does not affect results.

    A run of fewer than ``passage_shingles`` rare shingles (by default, up to ten new words inside a text) is treated
    as an edit and weighted like the surrounding text. This keeps a near-duplicate's similarity to its original
    independent of the number of copies.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    band_rows: int = 5
    max_common: int = 2**18
    seed: int = 0
    passage_shingles: int = 15

    def __post_init__(self):
        sizes = (
            self.shingle_words,
            self.bands,
            self.band_rows,
            self.max_common,
            self.passage_shingles,
        )
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes positive"
            )


def group_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns one row per ``doc_id`` with ``group_id`` (the smallest id in its group) and ``kept`` (true for that id).

    Case and punctuation are ignored, and null text is treated as empty. A text shorter than one shingle only matches
    the same words, and a text with no words only matches exact duplicates. Rows with the same id count as one document,
    represented by the text with the smallest SHA-256. Rows with a null id cannot be identified and are excluded.
    """
    with shuffles_released(prepare_session(docs.sparkSession)):
        return _assign_groups(docs, config)


def _assign_groups(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    rows = docs.selectExpr("CAST(doc_id AS BIGINT) AS id", "text").where(
        "id IS NOT NULL"
    )
    weighter, shared_counts = fit_weights(
        rows, config.shingle_words, config.max_common, config.passage_shingles
    )
    sketches = stage_compacted(
        _compute_sketches(with_shared_counts(rows, shared_counts), weighter, config)
    )
    exact_groups = with_group_aggregates(
        sketches.select("id", "digest"), ["digest"], "id", original="min(id)"
    )
    exact_groups = stage_compacted(exact_groups.drop("digest"))
    distinct_sketches = sketches.join(
        exact_groups.where("id = original"), "id", "left_semi"
    )

    members = stage_compacted(_get_bucket_members(distinct_sketches))
    candidates = sketches.select("id", "digest", "mass").join(
        members, "id", "left_semi"
    )
    texts = rows.join(candidates, "id").where(text_digest() == col("digest"))
    texts = stage_compacted(
        with_shared_counts(
            texts.select("id", "text", "mass").dropDuplicates(["id"]), shared_counts
        )
    )

    pivot_components = connected_components(
        verify_candidates(
            _get_pivot_candidates(members), texts, weighter, config.threshold
        )
    )
    remaining_candidates = _get_remaining_candidates(
        _with_component(members, pivot_components), texts, weighter, config.threshold
    )
    remaining_edges = verify_candidates(
        remaining_candidates, texts, weighter, config.threshold
    )
    components = connected_components(remaining_edges.union(pivot_components))

    grouped = with_group_aggregates(
        _with_component(exact_groups, components),
        ["original"],
        "id",
        group_id="min(component)",
    )
    return grouped.selectExpr("id AS doc_id", "group_id", "id = group_id AS kept")


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one unmodified row per group from ``group_near_duplicates``, plus all rows with a null ``doc_id``."""
    kept_ids = stage_compacted(
        group_near_duplicates(docs, config).where("kept").select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row")).join(
        kept_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(text_digest("row.text"))
    )
    return (
        rows.withColumn("repeat", row_number)
        .where("repeat = 1")
        .select("row.*")
        .union(docs.where("doc_id IS NULL"))
    )


def _compute_sketches(
    docs: DataFrame, weighter: ShingleWeights, config: MinHashConfig
) -> DataFrame:
    """Compute the ``digest``, total weight (``mass``), shingle count (``size``) and LSH ``buckets`` for each ``id``."""

    def build_sketches(sets: WeightedSets) -> pa.Array:
        band_keys = compute_band_keys(
            draw_weighted_samples(sets, config.bands * config.band_rows, config.seed),
            config.bands,
        )
        return pa.array(
            list(zip(sets.masses, np.diff(sets.bounds), band_keys)), _SKETCH_TYPE
        )

    def weighted_minhash(texts: pa.Array, shared_counts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([], _SKETCH_TYPE),
                *map(build_sketches, weighter(texts, shared_counts)),
            ]
        )

    sketch = make_arrow_udf(weighted_minhash, from_arrow_type(_SKETCH_TYPE))(
        "text", "shared"
    )
    sketches = docs.select(
        "id",
        struct(text_digest().alias("digest"), sketch.alias("sketch")).alias("text"),
    )
    return (
        sketches.groupBy("id")
        .agg(F.min("text").alias("text"))
        .select("id", "text.digest", "text.sketch.*")
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets containing multiple texts, with the bucket size as ``population``."""
    members = sketches.selectExpr("id", "mass", "size", "explode(buckets) AS bucket")
    return with_group_aggregates(
        members, ["bucket"], "id", having="count(*) > 1", population="count(*)"
    )


def _get_pivot_candidates(members: DataFrame) -> DataFrame:
    """Group each pivot with the texts in its buckets, marking the pivot as the only probe.

    In a near-duplicate cluster, the text with the lowest mass has the fewest edits, so it is the most likely to match
    the others. Large buckets also get a random pivot in case that text is an outlier.
    """
    min_mass_expr = "min(struct(mass, id)).id"
    random_expr = "min_by(id, xxhash64(id))"
    pivots_expr = f"array_distinct(array({min_mass_expr}, IF(count(*) >= {_SECOND_PIVOT_MIN_SIZE}, {random_expr}, {min_mass_expr})))"
    with_pivots = with_group_aggregates(members, ["bucket"], "id", pivots=pivots_expr)
    candidates = with_pivots.selectExpr(
        "explode(pivots) AS bucket", "id", "size"
    ).distinct()
    return stage_compacted(candidates).selectExpr(
        "*", "id = bucket AS probe", "id AS component"
    )


def _get_remaining_candidates(
    members: DataFrame, texts: DataFrame, weighter: ShingleWeights, threshold: float
) -> DataFrame:
    """Return the candidates left to verify in buckets that span multiple components.

    Two-member buckets are skipped because the pivot pass has already compared them.
    """
    members = stage_compacted(members.where("population > 2"))
    with_component_size = stage_compacted(
        with_group_aggregates(members, ["component"], "id", strength="count(*)")
    )
    largest_expr = "max(struct(strength, component)).component"
    unresolved = with_group_aggregates(
        with_component_size,
        ["bucket"],
        "id",
        having="min(component) < max(component)",
        largest=largest_expr,
    )
    unresolved = stage_compacted(
        unresolved.selectExpr(
            "bucket", "id", "mass", "size", "component", "component <> largest AS probe"
        )
    )
    with_mass_limit = stage_compacted(
        unresolved.join(
            with_max_match_mass(
                texts.join(unresolved, "id", "left_semi"), weighter, threshold
            ),
            "id",
        )
    )
    with_bucket_bounds = with_group_aggregates(
        with_mass_limit,
        ["bucket"],
        "id",
        lightest="min(mass)",
        farthest="max(reach) FILTER (WHERE probe)",
    )
    candidates = with_bucket_bounds.where(
        "reach >= lightest AND (probe OR mass <= farthest)"
    )
    return stage_compacted(
        candidates.select("bucket", "id", "size", "probe", "component")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
