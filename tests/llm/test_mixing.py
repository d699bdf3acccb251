import math
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from tallyhouse.llm import mixing
from tallyhouse.llm.mixing import (
    MixtureConfig,
    mix_sources,
    poisson_cdf,
    compute_repetition_rates,
)
from tallyhouse.operators.frames import create_local_dataframe
from tests.building import sql_settings
from tests.comparing import get_physical_plan
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, with_conflicting_columns

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


@pytest.fixture
def corpus(spark):
    source_expr = "CASE WHEN id < 16000 THEN 'web' WHEN id < 19990 THEN 'books' ELSE 'rare' END AS source"
    return spark.range(20_000, numPartitions=4).selectExpr(
        "id AS doc_id", "repeat('x', int(id % 5)) AS text", source_expr
    )


@pytest.mark.parametrize("mean", [1e-9, 0.3, 1, 17.5, 900, 1e7])
def test_poisson_cdf_matches_cumulative_pmf(mean):
    min_count, cdf = poisson_cdf(mean)
    pmf = [
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        for k in range(min_count, min_count + len(cdf))
    ]
    assert cdf == pytest.approx(np.cumsum(pmf), abs=1e-6)


def test_poisson_sampling_meets_source_targets(corpus):
    rows = mix_sources(
        corpus, MixtureConfig({"web": 4, "books": 4, "rare": 2, "absent": 5}, epochs=2)
    ).collect()
    targets = {"web": 16_000, "books": 16_000, "rare": 8000}
    assert Counter(row.source for row in rows) == pytest.approx(targets, rel=0.04)
    counts = Counter(row.doc_id for row in rows)
    expected_copies = [(n, k) for n in sorted(counts) for k in range(counts[n])]
    assert sorted((row.doc_id, row["copy"]) for row in rows) == expected_copies
    unit_rate_pmf = np.bincount([counts[n] for n in range(16_000)])[:4] / 16_000
    assert unit_rate_pmf == pytest.approx(
        [1 / math.e / math.factorial(k) for k in range(4)], abs=0.015
    )


def test_output_order_is_globally_shuffled_and_independent_of_partitioning(corpus):
    rows = mix_sources(corpus).collect()
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert abs(np.corrcoef([row.doc_id for row in rows], range(len(rows)))[0, 1]) < 0.03
    assert mix_sources(corpus.repartition(7)).collect() == rows
    assert mix_sources(corpus, MixtureConfig(seed=1)).take(20) != rows[:20]


@pytest.mark.parametrize("repeated_id", ["-1L", "NULL"])
def test_skewed_duplicates_are_sampled_and_partitioned_independently(
    spark, corpus, repeated_id
):
    docs = corpus.union(
        spark.range(10_000).selectExpr(repeated_id, "'again'", "'echo'")
    )
    config = MixtureConfig({"web": 2, "echo": 1}, epochs=0.5)
    rows = (
        mix_sources(docs, config)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    partition_counts = Counter(row.task for row in rows if row.source == "echo")
    assert list(partition_counts.values()) == pytest.approx([5000 / 8] * 8, rel=0.15)
    assert [
        tuple(row) for row in mix_sources(docs.repartition(5), config).collect()
    ] == [row[:-1] for row in rows]


def test_uses_shuffle_join_only_when_sources_exceed_broadcast_limit(spark, corpus):
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_df = mix_sources(corpus)
        with patch.object(mixing, "BROADCAST_BYTES", 0):
            shuffle_df = mix_sources(corpus)
        assert "BroadcastHashJoin" in get_physical_plan(
            broadcast_df
        ) and "BroadcastHashJoin" not in get_physical_plan(shuffle_df)
        assert broadcast_df.collect() == shuffle_df.collect()


def test_default_weights_are_proportional_to_sqrt_of_source_size(spark):
    docs = create_local_dataframe(
        spark, [(1, "é" * 8, "a"), (2, "four", None), (3, None, "empty")], SCHEMA
    )
    rates = {
        row.source: tuple(row[1:])
        for row in compute_repetition_rates(docs, MixtureConfig(unit="bytes")).collect()
    }
    assert rates == {
        "a": pytest.approx((16, 2 / 3, 5 / 6)),
        None: pytest.approx((4, 1 / 3, 5 / 3)),
        "empty": (0, 0, 0),
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, "x" * 300_000, "a"),
        (2, "x" * 300_000, "a"),
        (3, "unwanted", "b"),
    ]
    docs = with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
    mixed_df = mix_sources(
        docs, MixtureConfig({None: 1, "a": 1}, epochs=12), bookkeeping=False
    )
    assert mixed_df.columns == docs.columns
    counts = Counter(map(tuple, mixed_df.collect()))
    assert set(counts) == {(*row, *CONFLICTING_COLUMN_NAMES) for row in rows[:-1]}
    assert (
        mix_sources(docs, MixtureConfig({"a": 1}, epochs=12))
        .filter("doc_id = 2 AND copy = 0")
        .count()
        == 2
    )
    assert (
        mix_sources(docs, MixtureConfig({})).isEmpty()
        and mix_sources(create_local_dataframe(spark, [], SCHEMA)).isEmpty()
    )


@pytest.mark.parametrize(
    "options",
    [{"weights": {"a": -1}}, {"epochs": math.nan}, {"temperature": 0}, {"unit": "kg"}],
)
def test_rejects_invalid_mixture_config(options):
    with pytest.raises(ValueError):
        MixtureConfig(**options)
