import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tallyhouse.llm.support.components import LINKS_SCHEMA, connected_components
from tallyhouse.llm.support.groups import (
    TILE_COLUMNS,
    replicate_to_tiles,
    with_group_aggregates,
)
from tallyhouse.llm.support.staging import stage_compacted
from tallyhouse.llm.support.tasks import (
    CHUNK_BYTES,
    aggregate_counters,
    iter_text_chunks,
)
from tallyhouse.llm.support.words import (
    count_hashes_per_text,
    hash_shingles,
    split_words,
)
from tallyhouse.operators.frames import create_local_dataframe
from tests.building import sql_settings
from tests.llm.corpora import reference_connected_components, random_text, word_shingles

TEXTS = st.lists(st.text("abAB1é_ .\n", max_size=30), min_size=1, max_size=8)


@settings(max_examples=200)
@given(TEXTS)
def test_word_spans_match_regex(texts):
    words = split_words(texts)
    for i, text in enumerate(texts):
        word_slice = slice(*words.bounds[i : i + 2])
        spans = (
            np.column_stack([words.starts[word_slice], words.ends[word_slice]])
            - words.origins[i]
        )
        assert spans.tolist() == [
            list(word.span()) for word in re.finditer(r"[^\W_]+", text)
        ]


@settings(max_examples=200)
@given(TEXTS, st.integers(1, 5))
def test_hashes_are_equal_iff_shingles_are_equal(texts, shingle_size):
    hashes, bounds = hash_shingles(texts, shingle_size)
    expected = [word_shingles(text, shingle_size) for text in texts]
    all_shingles = [shingle for shingles in expected for shingle in shingles]
    assert np.diff(bounds).tolist() == list(map(len, expected))
    assert (
        len(set(zip(hashes.tolist(), all_shingles)))
        == len(set(all_shingles))
        == len(set(hashes.tolist()))
    )
    _, counts, distinct_bounds = count_hashes_per_text(hashes, bounds)
    counts_per_text = [
        sorted(text_counts) for text_counts in np.split(counts, distinct_bounds[1:-1])
    ]
    assert counts_per_text == [
        sorted(Counter(shingles).values()) for shingles in expected
    ]


def test_word_hash_is_independent_of_position_in_long_text():
    hashes = split_words([f"Straße {random_text(1, 100_000)} STRAßE"]).hashes
    assert len(hashes) == 100_002 and hashes[0] == hashes[-1]


def test_tokenizes_cjk_text_and_symbols():
    assert len(split_words(["東京タワー tower"]).hashes) == 6
    assert len(split_words(["wait... what?!"], symbols=True).hashes) == 4


def test_chunking_keeps_texts_intact_and_replaces_nulls_and_invalid_utf8():
    texts = ["a" * 1000] * 2000 + ["b" * 2 * CHUNK_BYTES, ""]
    chunks = list(iter_text_chunks(pa.array([*map(str.encode, texts), None, b"\xff"])))
    assert [text for chunk in chunks for text in chunk] == [
        *texts,
        "",
        "\N{REPLACEMENT CHARACTER}",
    ]
    assert sum(map(len, chunks[0])) <= CHUNK_BYTES


def test_counters_are_summed_across_partitions(spark):
    totals = aggregate_counters(
        spark.range(10_000, numPartitions=5),
        lambda batch: [batch["id"].to_numpy() % 1237],
        1300,
    )
    assert (
        totals.tolist()
        == np.bincount(np.arange(10_000) % 1237, minlength=1300).tolist()
    )


def test_group_aggregates_spread_skewed_key_across_partitions(spark):
    df = spark.range(30_000, numPartitions=4).selectExpr(
        "id", "IF(id % 3 = 0, -1, id DIV 3) AS key"
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with sql_settings(
        spark, shuffle_join_conf | {"spark.sql.shuffle.partitions": "32"}
    ):
        result = with_group_aggregates(df, ["key"], "id", members="count(*)")
        rows = result.select(
            "key", "members", spark_partition_id().alias("task")
        ).collect()
    assert Counter(row.members for row in rows) == {10_000: 10_000, 2: 20_000}
    assert max(Counter(row.task for row in rows).values()) < 3000


def test_small_table_is_compacted_regardless_of_shuffle_partition_count(spark):
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "2000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with sql_settings(spark, many_partitions_conf):
        staged_df = stage_compacted(spark.range(3000, numPartitions=1).distinct())
    assert len(staged_df.inputFiles()) <= spark.sparkContext.defaultParallelism
    assert sorted(row.id for row in staged_df.collect()) == list(range(3000))


def test_each_probe_member_pair_appears_in_exactly_one_bounded_tile(spark):
    members = spark.range(300).selectExpr(
        "id % 3 AS key", "id", "1 AS size", "id % 6 < 2 AS probe"
    )
    ids_by_tile = {}
    for row in replicate_to_tiles(members, "key", 10).collect():
        ids_by_tile.setdefault(
            (row.key, *(row[name] for name in TILE_COLUMNS)), ([], [])
        )[row.probe].append(row.id)
    pairs = [
        (probe, member)
        for members, probes in ids_by_tile.values()
        for probe in probes
        for member in members
    ]
    assert sorted(pairs) == [
        (a, b) for a in range(300) for b in range(300) if a % 6 < 2 and a % 3 == b % 3
    ]
    assert (
        max(len(members) + len(probes) for members, probes in ids_by_tile.values()) < 40
    )


@pytest.mark.parametrize("links_per_task", [50, 10_000])
def test_connected_components_match_reference_for_chain_star_and_random_edges(
    spark, links_per_task
):
    rng = random.Random(5)
    nodes = rng.sample(range(-(2**62), 2**62 - 1), 900)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], node) for node in nodes[200:500]),
    ]
    edges += [(rng.choice(nodes[500:]), rng.choice(nodes[500:])) for _ in range(200)]
    actual = connected_components(
        create_local_dataframe(spark, edges * 2, LINKS_SCHEMA).repartition(4),
        links_per_task,
    ).collect()
    expected = [
        (node, root)
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_empty_graph_has_no_components(spark):
    assert connected_components(
        create_local_dataframe(spark, [], LINKS_SCHEMA)
    ).isEmpty()
