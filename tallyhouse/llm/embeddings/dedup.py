"""Near-duplicate vector grouping: exact deduplication, LSH passes to find links, then connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from tallyhouse.functions.sql import columns
from tallyhouse.llm.embeddings.crowds import count_cluster_links
from tallyhouse.llm.embeddings.overflow import add_overflow_pairs
from tallyhouse.llm.embeddings.passes import ProjectionConfig, find_neighbour_pairs
from tallyhouse.llm.embeddings.vectors import IS_VALID_EMBEDDING
from tallyhouse.llm.support.components import connected_components
from tallyhouse.llm.support.groups import explode_salts, salt, collect_salt_mask
from tallyhouse.llm.support.staging import stage_compacted
from tallyhouse.llm.support.tasks import prepare_session


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: ProjectionConfig = ProjectionConfig()
) -> DataFrame:
    """Group near-duplicate vectors, returning one row per ``vec_id``.

    ``component_id`` is the smallest id in the vector's connected component, and ``kept`` is true for that id only.
    ``n_links`` counts the other vectors found with a cosine similarity of at least the threshold, in double precision.
    In dense clusters, where the sliding window would miss some links, all links are counted.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of different
    dimensions are never linked. Rows that share an id are deduplicated to the smallest vector, and rows with a null id
    are dropped.
    """
    prepare_session(embeddings.sparkSession)
    df = embeddings.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        f"IF({IS_VALID_EMBEDDING}, embedding, NULL) AS embedding",
    )
    df = (
        df.dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    digest = "unhex(sha2(CAST(embedding AS STRING), 256)) AS digest"
    df = stage_compacted(df.selectExpr("*", digest, f"{salt('vec_id')} AS salt"))
    valid = df.dropna(subset="digest")
    aggregates = (
        "min(vec_id) AS id",
        "first(embedding) AS embedding",
        "count(*) AS copies",
    )
    distinct = stage_compacted(
        valid.groupBy("digest").agg(
            *columns(*aggregates, f"{collect_salt_mask('salt')} AS salts")
        )
    )

    linked = _linked(distinct.select("id", "embedding", "copies"), config)
    per_salt = distinct.join(linked, "id", "left").selectExpr(
        "digest",
        f"{explode_salts('salts')} AS salt",
        "copies - 1 + nvl(links, 0) AS n_links",
        "nvl(component, id) AS component_id",
    )
    invalid_results = df.filter("digest IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    valid_results = valid.join(per_salt, ["digest", "salt"]).select(
        *invalid_results.columns
    )
    return valid_results.union(invalid_results).withColumn(
        "kept", expr("vec_id = component_id")
    )


def _linked(vectors: DataFrame, config: ProjectionConfig) -> DataFrame:
    """Return ``component`` and ``links`` for each distinct linked vector, counting all copies of its neighbours."""
    min_cluster_degree = config.window / 4
    window_pairs = find_neighbour_pairs(vectors, config, min_cluster_degree)
    pairs = stage_compacted(
        add_overflow_pairs(window_pairs, vectors, config, min_cluster_degree).drop(
            "cosine"
        )
    )
    symmetric_edges = pairs.selectExpr(
        "in_crowd", "inline(array(struct(id, other), struct(other AS id, id AS other)))"
    )
    nodes = stage_compacted(
        symmetric_edges.groupBy("id")
        .agg(expr(f"bool_or(in_crowd) OR count(*) >= {config.window:d} AS crowded"))
        .join(connected_components(pairs), "id", "left")
        .join(vectors, "id")
        .withColumn("component", coalesce("component", "id"))
    )
    # These joins are only skewed by a vector with many mutually dissimilar neighbours; AQE splits those partitions.
    neighbours = nodes.selectExpr(
        "id AS other", "copies AS links", "crowded AS other_crowded"
    )
    edges = (
        symmetric_edges.filter("NOT in_crowd")
        .join(neighbours, "other")
        .join(nodes.select("id", "crowded"), "id")
    )
    non_cluster_links = edges.filter("NOT (crowded AND other_crowded)").select(
        "id", "links"
    )
    links = non_cluster_links.union(
        count_cluster_links(nodes.filter("crowded"), config.threshold)
    )
    return (
        links.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(nodes.select("id", "component"), "id")
    )
