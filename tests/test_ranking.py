"""Tests comparing distributed top-N selection, ranking and running totals with a Python sort."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import count, desc_nulls_last, spark_partition_id

from tallyhouse.operators.frames import create_local_dataframe, combine_summaries
from tallyhouse.operators.ranking import (
    first_per_key,
    with_running_totals,
    top,
    top_per_group,
    with_position,
)
from tests.building import sql_settings
from tests.comparing import get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

_rng = random.Random(3)
ROWS = [
    (
        row_id,
        _rng.choice(["hot", "hot", "hot", "b", "c", None]),
        _rng.choice([None, 5, 5, _rng.randint(-9, 99)]),
    )
    for row_id in range(1500)
]
ROWS_DESCENDING = sorted(ROWS, key=lambda row: (row[2] is None, -(row[2] or 0), row[0]))


@pytest.fixture
def frame(spark):
    return create_local_dataframe(
        spark, ROWS, "id INT, team STRING, amount INT"
    ).repartition(5)


def order():
    return [desc_nulls_last("amount"), "id"]


def group_rows_by_team() -> dict:
    rows_by_team = defaultdict(list)
    for row in ROWS_DESCENDING:
        rows_by_team[row[1]].append(row)
    return rows_by_team


def test_positions_are_exact_across_partitions_and_ties(frame):
    expected = [
        (position, row[0], len(ROWS))
        for position, row in enumerate(ROWS_DESCENDING, start=1)
    ]
    assert (
        collect_sorted_rows(
            with_position(frame, order()), "position", "id", "population"
        )
        == expected
    )


def test_running_totals_reset_per_group_including_null_group(frame):
    expected = []
    for team_rows in group_rows_by_team().values():
        running_totals = list(accumulate(row[2] or 0 for row in team_rows))
        expected += [
            (row[0], running_total, running_totals[-1])
            for row, running_total in zip(team_rows, running_totals, strict=True)
        ]
    totals = with_running_totals(frame, order(), {"amount": "amount"}, within=["team"])
    assert collect_sorted_rows(
        totals, "id", "amount_running", "amount_total"
    ) == sorted(expected)


def test_ranking_distributes_rows_across_partitions(frame):
    partition_sizes = (
        with_position(frame, order())
        .groupBy(spark_partition_id())
        .agg(count("position"))
        .collect()
    )
    assert max(size for _, size in partition_sizes) < len(ROWS) / 4


def test_first_per_key_keeps_entire_row(frame):
    deduplicated = first_per_key(
        frame, ["team"], lowest=["-amount", "id"], also=["count(*) AS members"]
    )
    expected = sorted(
        (*team_rows[0], len(team_rows)) for team_rows in group_rows_by_team().values()
    )
    assert (
        collect_sorted_rows(deduplicated, "id", "team", "amount", "members") == expected
    )


def test_top_ranks_rows_without_full_sort(frame):
    top_df = top(frame, order(), 10, "place")
    assert collect_sorted_rows(top_df) == [
        (rank, *row) for rank, row in enumerate(ROWS_DESCENDING[:10], start=1)
    ]
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)


@pytest.mark.parametrize(
    ("threshold", "sign"), [("1000", "WindowGroupLimit"), ("5", "xxhash64")]
)
def test_top_per_group_limits_skewed_groups_before_final_shuffle(
    spark, frame, threshold, sign
):
    with sql_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        top_df = top_per_group(frame, ["team"], order(), 20, "place")
        expected = [
            (*row, rank)
            for team_rows in group_rows_by_team().values()
            for rank, row in enumerate(team_rows[:20], start=1)
        ]
        assert collect_sorted_rows(top_df) == sorted(expected)
        assert sign in get_physical_plan(top_df)


def test_combine_summaries_returns_row_when_one_summary_is_empty(frame):
    combined = combine_summaries(
        frame.selectExpr("count(*) AS members"), frame.filter("false").select("amount")
    )
    assert collect_sorted_rows(combined) == [(len(ROWS), None)]


@pytest.mark.parametrize("size, within", [(0, ["team"]), (500, []), (500, ["team"])])
def test_positions_with_few_groups_match_window_row_number(
    spark, many_partitions, size, within
):
    df = spark.range(size).selectExpr(
        "id", "nullif(least(id % 9, 2), 0) AS team", "nullif(id % 7, 0) AS points"
    )
    ranked = with_position(
        df, [desc_nulls_last("points"), "id"], within, few_groups=True
    )
    partition_clause = "PARTITION BY team" if within else ""
    row_number_expr = (
        f"row_number() OVER ({partition_clause} ORDER BY points DESC NULLS LAST, id)"
    )
    assert collect_sorted_rows(ranked) == collect_sorted_rows(
        df.selectExpr("*", row_number_expr, f"count(*) OVER ({partition_clause})")
    )
