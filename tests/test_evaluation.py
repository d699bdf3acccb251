"""Tests for data splits, AUC, lift and score bands against brute-force reference results."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from tallyhouse.operators import evaluation
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.operators.scores import BANDS, with_approximate_bands, with_bands
from tests.comparing import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def pairwise_auc(scores: list, labels: list) -> float | None:
    """Compute AUC over all positive-negative pairs, imputing null scores with the median."""
    non_null_scores = [score for score in scores if score is not None]
    if not non_null_scores or len(set(labels)) < 2:
        return None
    median = statistics.median(non_null_scores)
    imputed = np.array([median if score is None else score for score in scores])
    is_positive = np.array(labels) == 1
    return float(
        (np.sign(imputed[is_positive, None] - imputed[None, ~is_positive]).mean() + 1)
        / 2
    )


def expected_band(rank: int, population: int) -> str:
    return BANDS[max(math.ceil(4 * (rank - 1) / max(population - 1, 1)), 1) - 1]


def test_auc_matches_pairwise_reference(spark):
    rng = random.Random(5)
    groups = [
        [
            (rng.choice([None, -0.0, 0.0, 1.0, 2.0, rng.random()]), rng.randint(0, 1))
            for _ in range(size)
        ]
        for size in [*range(1, 9)] * 15 + [400]
    ] + [[(None, 0), (None, 1)]]
    rows = [(trial, *row) for trial, group in enumerate(groups) for row in group]
    actual = evaluation.compute_auc(
        create_local_dataframe(spark, rows, "trial INT, score DOUBLE, bought INT"),
        "bought",
        ["trial"],
    )
    expected = [pairwise_auc(*map(list, zip(*group, strict=True))) for group in groups]
    assert [
        auc for _, auc in collect_sorted_rows(actual, "trial", "auc")
    ] == pytest.approx(expected, abs=1e-12)


def test_approximate_auc_is_within_tolerance(spark):
    rng = random.Random(9)
    labels = [int(rng.random() < 0.05) for _ in range(12_000)]
    feature_generators = {
        "smooth": lambda label: rng.gauss(label, 1),
        "narrow": lambda label: 1e6 + rng.gauss(label, 1) * 1e-6,
        "mostly_zero": lambda label: (
            rng.random() if rng.random() < 0.002 + 0.05 * label else 0.0
        ),
        "half_null": lambda label: (
            None if rng.random() < 0.5 - 0.3 * label else float(rng.random() < 0.5)
        ),
        "constant": lambda _: 3.0,
        "absent": lambda _: None,
    }
    feature_values = {
        name: [generate(label) for label in labels]
        for name, generate in feature_generators.items()
    }
    schema = "bought INT, " + ", ".join(f"{name} DOUBLE" for name in feature_values)
    df = create_local_dataframe(
        spark, zip(labels, *feature_values.values(), strict=True), schema
    )
    for name, null_count, auc in collect_sorted_rows(
        evaluation.approximate_feature_auc(df, list(feature_values), "bought")
    ):
        assert null_count == feature_values[name].count(None)
        assert auc == pytest.approx(
            pairwise_auc(feature_values.pop(name), labels), abs=0.01
        )
    assert not feature_values


def test_split_is_stratified_and_deterministic_per_seed(spark):
    rows = [(str(i), int(i % 11 == 0)) for i in range(1003)]

    def run_split(rows: list, seed: int, num_partitions: int) -> list[tuple]:
        df = create_local_dataframe(
            spark, rows, "customer_id STRING, bought INT"
        ).repartition(num_partitions)
        return collect_sorted_rows(
            evaluation.stratified_split(df, "bought", seed, holdout_one_in=4, folds=5)
        )

    baseline = run_split(rows, 42, 3)
    assert baseline == run_split(rows[::-1], 42, 7) != run_split(rows, 43, 3)
    for label in (0, 1):
        stratum = [row for row in baseline if row[1] == label]
        assert abs(sum(row[2] == "holdout" for row in stratum) - len(stratum) / 4) < 1
        fold_sizes = Counter(row[3] for row in stratum)
        assert (
            sorted(fold_sizes) == [0, 1, 2, 3, 4]
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )
    assert (
        abs(
            statistics.correlation(
                [int(row[0]) for row in baseline],
                [row[2] == "holdout" for row in baseline],
            )
        )
        < 0.1
    )


@pytest.mark.parametrize("population", [1, 2, 5, 6, 103])
def test_bands_are_assigned_by_rank(spark, population):
    scores_df = create_local_dataframe(
        spark,
        [(f"{n:03d}", float(n // 10)) for n in range(population)],
        "customer_id STRING, score DOUBLE",
    )
    actual = [
        (rank, band) for _, _, rank, band in collect_sorted_rows(with_bands(scores_df))
    ]
    assert actual == [
        (rank, expected_band(rank, population)) for rank in range(1, population + 1)
    ]


@pytest.mark.parametrize("population", [4, 7, 20_000])
def test_approximate_bands_are_within_rank_tolerance(spark, population):
    rng = random.Random(population)
    scores = sorted(
        rng.choice([0.0, rng.expovariate(1), -rng.random()]) for _ in range(population)
    )
    scores_df = create_local_dataframe(
        spark, [[score] for score in scores], "score DOUBLE"
    ).repartition(8)
    bands = collect_sorted_rows(with_approximate_bands(scores_df).distinct())
    assert [score for score, _ in bands] == sorted(set(scores))
    assert [band for _, band in bands] == sorted(
        (band for _, band in bands), key=BANDS.index
    )
    rank_tolerance = population // 100 + 2
    for score, band in bands:
        min_rank, max_rank = bisect_left(scores, score) + 1 - rank_tolerance, min(
            bisect_right(scores, score) + rank_tolerance, population
        )
        min_band_index, max_band_index = (
            BANDS.index(expected_band(rank, population))
            for rank in (min_rank, max_rank)
        )
        assert min_band_index <= BANDS.index(band) <= max_band_index


def test_lift_sorts_nulls_last_and_breaks_ties_by_id(spark):
    rows = [
        ("a", None, 1),
        ("10", 1.0, 1),
        ("9", 1.0, 0),
        ("b", 2.0, 1),
        ("c", 0.0, 0),
        ("d", 0.0, 0),
    ]
    metrics = evaluation.compute_lift(
        create_local_dataframe(
            spark, rows, "customer_id STRING, score DOUBLE, bought INT"
        ),
        "bought",
        2,
    )
    assert collect_sorted_rows(metrics, "picked", "hits", "base_rate", "lift") == [
        (2, 2, 0.5, 2.0)
    ]


@pytest.mark.parametrize("size", [3, 40])
def test_backtest_matches_week_by_week_reference(spark, size):
    rng = random.Random(size)
    first_cutoff = date(2026, 3, 2)
    orders = [
        (str(rng.randrange(60)), first_cutoff + timedelta(days=rng.randrange(-12, 70)))
        for _ in range(300)
    ]
    expected = []
    for cutoff in (first_cutoff + timedelta(weeks=week) for week in range(8)):
        order_counts = Counter(customer for customer, day in orders if day < cutoff)
        buyers = {
            customer for customer, day in orders if 0 <= (day - cutoff).days < 7
        } & set(order_counts)
        top_customers = sorted(
            order_counts, key=lambda customer: (-order_counts[customer], customer)
        )[:size]
        expected.append(
            (
                cutoff,
                len(order_counts),
                len(buyers),
                len(top_customers),
                len(buyers.intersection(top_customers)),
            )
        )
    actual = evaluation.backtest_frequency_rule(
        create_local_dataframe(spark, orders, "customer_id STRING, ordered_on DATE"),
        first_cutoff,
        8,
        size,
    )
    assert (
        collect_sorted_rows(actual, "as_of", "customers", "buyers", "picked", "hits")
        == expected
    )
