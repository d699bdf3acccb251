import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tallyhouse.llm import jobs
from tallyhouse.llm.sharding.best_fit import (
    best_fit_decreasing,
    compute_balanced_capacity,
)
from tallyhouse.llm.sharding.files import write_shards
from tallyhouse.llm.sharding.packing import pack_documents, pack_groups
from tallyhouse.llm.sharding.tree import BalancedTree
from tallyhouse.llm.tables import read_table
from tallyhouse.operators.frames import create_local_dataframe
from tests.llm.corpora import (
    make_documents,
    random_text,
    make_documents_with_ids,
    with_conflicting_columns,
)

SIZES = st.lists(st.integers(1, 40), min_size=1, max_size=120).map(
    lambda sizes: sorted(sizes, reverse=True)
)


def reference_bin_assignments(sizes: list[int], capacity: int) -> list[int]:
    remaining_capacities, assignments = [], []
    for size in sizes:
        _, bin_index = min(
            (
                (remaining, i)
                for i, remaining in enumerate(remaining_capacities)
                if remaining >= size
            ),
            default=(0, len(remaining_capacities)),
        )
        remaining_capacities += [capacity] * (bin_index == len(remaining_capacities))
        remaining_capacities[bin_index] -= size
        assignments.append(bin_index)
    return assignments


def run_length_bin_assignments(
    sizes: list[int], capacity: int | None, max_bins: int | None = None
) -> list[int]:
    histogram = np.array(list(Counter(sizes).items()))
    runs = best_fit_decreasing(
        histogram, capacity or compute_balanced_capacity(histogram, max_bins), max_bins
    )
    return [run.bin for run in runs for _ in range(run.items)]


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(indices) == list(range(len(indices)))
        for indices in [slots_by_shard, *slots_by_shard.values()]
    )


def test_tree_stays_ordered_and_balanced():
    rng, tree, keys = random.Random(0), BalancedTree(), []
    for i in range(3000):
        tree.add((i // 2, i))
        keys.append((i // 2, i))
        if i % 3 == 0:
            lower_bound = (rng.randrange(i + 2), 0)
            expected = next((key for key in keys if key >= lower_bound), None)
            assert tree.take_at_least(lower_bound) == expected
            keys = [key for key in keys if key != expected]
        assert tree.height <= 1.45 * math.log2(len(keys) + 2)
    assert [tree.take_largest() for _ in keys] == keys[::-1]


@settings(max_examples=300)
@given(SIZES, st.integers(1, 100))
def test_run_length_packing_matches_per_item_reference(sizes, capacity):
    assert run_length_bin_assignments(sizes, capacity) == reference_bin_assignments(
        sizes, capacity
    )


@settings(max_examples=300)
@given(SIZES, st.integers(1, 24))
def test_fixed_bin_count_produces_balanced_loads(sizes, num_bins):
    assignments = run_length_bin_assignments(sizes, None, num_bins)
    loads = np.bincount(assignments, sizes)
    item_counts = np.bincount(assignments)
    assert len(loads) == min(num_bins, len(sizes))
    target_load = compute_balanced_capacity(
        np.array(list(Counter(sizes).items())), num_bins
    )
    assert all(
        abs(load - target_load) <= max(sizes)
        for load, item_count in zip(loads, item_counts)
        if item_count > 1
    )


def test_spark_packing_matches_reference(spark, many_partitions):
    rng = random.Random(1)
    rows = [
        (n, 0 if n % 3 == 0 else rng.randrange(1500), rng.randint(1, 30))
        for n in range(4500)
    ]
    packed = pack_groups(
        create_local_dataframe(spark, rows, "n INT, family INT, bytes INT"),
        "family",
        "bytes",
        "n",
        150,
    ).collect()
    group_sizes = Counter()
    for _, key, size in rows:
        group_sizes[key] += size
    sorted_keys = sorted(group_sizes, key=lambda key: (-group_sizes[key], key))
    expected = dict(
        zip(
            sorted_keys,
            reference_bin_assignments([group_sizes[key] for key in sorted_keys], 150),
        )
    )
    assert sorted(tuple(row[:4]) for row in packed) == [
        (*row, expected[row[1]]) for row in rows
    ]
    assert_contiguous_slots(packed)


def test_sample_manifest_is_accurate_and_balanced(spark, sample_dir):
    rows = (
        jobs.shard_manifest(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    assert len(rows) == 1000 and len({(row.text, row.shard) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert all(row.size == len(row.text.encode()) + 8 for row in rows)
    assert all(row.text_crc32 == zlib.crc32(row.text.encode()) for row in rows)
    shard_sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(shard_sizes) == 24 and shard_sizes.max() / shard_sizes.min() < 1.01
    assert_contiguous_slots(rows)


def test_packing_handles_edge_case_rows(spark):
    docs = make_documents_with_ids(
        spark, [(None, None), (1, ""), (2, "é"), (2, "é"), (3, "x" * 2_000_000)]
    )
    rows = (
        pack_documents(with_conflicting_columns(docs), capacity=20)
        .orderBy("shard", "slot")
        .collect()
    )
    assert [(row.doc_id, row.size, row.shard, row.slot) for row in rows] == [
        (3, 2_000_008, 0, 0),
        (2, 10, 1, 0),
        (2, 10, 1, 1),
        (None, 8, 2, 0),
        (1, 8, 2, 1),
    ]
    assert pack_documents(make_documents(spark, []), shards=24).isEmpty()
    invalid_sizes_df = create_local_dataframe(
        spark,
        [(1, None, None, 7), (2, None, -4, 7)],
        "n INT, key INT, size INT, shard INT",
    )
    assert sorted(
        map(tuple, pack_groups(invalid_sizes_df, "key", "size", "n", 1).collect())
    ) == [
        (1, None, None, 0, 0),
        (2, None, -4, 0, 1),
    ]


def test_files_match_manifest_and_skewed_group_is_split_into_parts(
    spark, tmp_path, many_partitions
):
    texts = [random_text(0 if n % 3 == 0 else n // 4, 20) for n in range(600)]
    docs = make_documents(spark, texts)
    output_dir = tmp_path / "shards"
    write_shards(docs, str(output_dir), capacity=20_000, part_bytes=5000)
    manifest = pack_documents(docs, capacity=20_000).collect()
    written_rows = (
        spark.read.parquet(str(output_dir))
        .select("doc_id", "text", "shard", "slot")
        .collect()
    )
    assert sorted(written_rows) == sorted(
        (row.doc_id, texts[row.doc_id], row.shard, row.slot) for row in manifest
    )
    assert len(list(output_dir.glob("shard=0/part=*"))) > 4
    for part_dir in output_dir.glob("shard=*/part=*"):
        (file,) = part_dir.glob("*.parquet")
        columns = pq.ParquetFile(file).read().to_pydict()
        assert columns["slot"] == list(
            range(columns["slot"][0], columns["slot"][-1] + 1)
        )
        assert sum(len(text.encode()) + 8 for text in columns["text"][:-1]) < 5000


def test_write_preserves_edge_case_rows_and_does_not_overwrite(spark, tmp_path):
    rows = [
        (None, None),
        (1, ""),
        (4, None),
        (2, "é"),
        (2, "é"),
        (None, "é"),
        (3, "x" * 2_000_000),
    ]
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows))
    output_dir = str(tmp_path / "shards")
    write_shards(docs, output_dir, shards=2, part_bytes=15)
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(make_documents(spark, []), output_dir, shards=2)
    written_df = spark.read.parquet(output_dir).drop("shard", "part", "slot")
    assert Counter(written_df.collect()) == Counter(docs.drop("shard").collect())
    write_shards(make_documents(spark, []), str(tmp_path / "none"), shards=2)
    assert not list((tmp_path / "none").glob("shard=*"))


@pytest.mark.parametrize("limits", [{}, {"capacity": 0}, {"capacity": 9, "shards": 2}])
def test_requires_exactly_one_positive_limit(spark, limits):
    with pytest.raises(ValueError):
        pack_documents(make_documents(spark, []), **limits)
