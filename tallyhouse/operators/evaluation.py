"""Evaluation metrics for purchase propensity. Labels are 0 or 1; a higher ``score`` means more likely to buy."""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, expr

from tallyhouse.functions.arithmetic import ratio
from tallyhouse.functions.sql import columns, literal
from tallyhouse.operators.frames import create_local_dataframe, union_by_name, unpivot
from tallyhouse.operators.ranking import (
    with_running_totals,
    top_per_group,
    with_position,
)
from tallyhouse.operators.scores import with_bands
from tallyhouse.sources.scratch import materialise

BASE_RATE = ratio("buyers", "customers")
LIFT = ratio(ratio("hits", "picked"), BASE_RATE)


def compute_base_rates(
    order_sales: DataFrame, cutoff: date, horizons: Sequence[int]
) -> DataFrame:
    """Compute the repurchase rate of existing buyers per horizon, i.e. the baseline for random targeting."""
    day_offset = f"datediff(ordered_on, {literal(cutoff)})"
    existing_buyers = (
        order_sales.groupBy("customer_id")
        .agg(
            *columns(
                f"min({day_offset}) AS first_order",
                f"min(IF({day_offset} >= 0, {day_offset}, NULL)) AS next_order",
            )
        )
        .filter("first_order < 0")
    )
    horizon_structs = ", ".join(
        f"struct({days:d} AS horizon_days, count(*) AS customers, count_if(next_order < {days:d}) AS buyers)"
        for days in horizons
    )
    return (
        existing_buyers.agg(expr(f"array({horizon_structs}) AS horizons"))
        .selectExpr("inline(horizons)")
        .selectExpr("*", f"{BASE_RATE} AS base_rate")
    )


def stratified_split(
    labelled_df: DataFrame, label_col: str, seed: int, holdout_one_in: int, folds: int
) -> DataFrame:
    """Add ``split_name`` ('train' or 'holdout') and ``fold``, both stratified by label.

    Within each class, customers are ordered by a seeded hash of their id and assigned round-robin, so the result
    is independent of row order and cluster size.
    """
    hash_order = [expr(f"xxhash64({seed:d}L, customer_id)"), "customer_id"]
    return with_position(
        labelled_df, hash_order, within=[label_col], few_groups=True
    ).selectExpr(
        *labelled_df.columns,
        f"IF(position % {holdout_one_in:d} = 0, 'holdout', 'train') AS split_name",
        f"CAST((position - 1) % {folds:d} AS INT) AS fold",
    )


def compute_auc(
    scored_df: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC AUC per group, along with ``positives``, ``negatives`` and ``null_count``.

    To avoid a pairwise join, rows are counted per distinct score, and running totals give the number of negatives
    below and above each score. Null scores are ranked at the median of the non-null scores; the same totals
    determine which side of the median each score falls on.
    """
    score_counts = scored_df.groupBy(*group_cols, "score").agg(
        *columns(
            f"count_if({label_col} = 1) AS buyers",
            f"count_if({label_col} = 0) AS others",
        )
    )
    cumulative_counts = with_running_totals(
        score_counts,
        ["score"],
        {
            "scored_rows": "IF(score IS NULL, 0, buyers + others)",
            "scored_others": "IF(score IS NULL, 0, others)",
            "unscored_buyers": "IF(score IS NULL, buyers, 0)",
            "unscored_others": "IF(score IS NULL, others, 0)",
        },
        group_cols,
    )
    positives = "CAST(buyers AS DECIMAL(18,0))"
    negatives = "CAST(others AS DECIMAL(18,0))"
    net_negatives_below = "(2 * scored_others_running - others - scored_others_total)"
    side_of_median = (
        "CASE WHEN 2 * scored_rows_running <= scored_rows_total THEN -1 "
        "WHEN 2 * (scored_rows_running - buyers - others) >= scored_rows_total THEN 1 ELSE 0 END"
    )
    null_adjustment = f"{side_of_median} * ({positives} * unscored_others_total - {negatives} * unscored_buyers_total)"
    net_concordant_pairs = f"sum({positives} * {net_negatives_below} + {null_adjustment}) FILTER (WHERE score IS NOT NULL)"
    total_pairs = f"sum({positives}) * sum(others)"
    return cumulative_counts.groupBy(*group_cols).agg(
        *columns(
            "coalesce(sum(buyers), 0) AS positives",
            "coalesce(sum(others), 0) AS negatives",
            "coalesce(max(unscored_buyers_total + unscored_others_total), 0) AS null_count",
            f"{ratio(f'{total_pairs} + {net_concordant_pairs}', f'2 * {total_pairs}')} AS auc",
        )
    )


def compute_auc_by_key(
    scored_df: DataFrame, label_col: str, key_col: str, keys: Sequence[str]
) -> DataFrame:
    """Compute AUC for each of ``keys`` in ``key_col``, including keys with no rows."""
    keys_df = create_local_dataframe(
        scored_df.sparkSession, [[key] for key in keys], f"{key_col} STRING"
    )
    return keys_df.join(
        compute_auc(scored_df, label_col, [key_col]), key_col, "left"
    ).fillna(0, ["positives", "negatives", "null_count"])


def approximate_feature_auc(
    labelled_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    num_quantiles: int = 128,
) -> DataFrame:
    """Estimate each feature's univariate AUC to about 1/``num_quantiles`` without sorting or shuffling the rows.

    Values are bucketed by approximate quantiles. Each quantile value gets its own bucket, so a frequent value
    is never tied with its neighbours. Extra quantiles add resolution around the median, where nulls are
    ranked.
    """
    features_df = materialise(
        labelled_df.selectExpr(
            label_col,
            *(f"CAST({name} AS DOUBLE) + 0D AS {name}" for name in feature_cols),
        )
    )
    relative_error = 1 / (20 * num_quantiles)
    probabilities = [i / num_quantiles for i in range(num_quantiles + 1)] + [
        0.5 + i * relative_error for i in range(-4, 5)
    ]
    splits = [
        sorted(
            {
                -math.inf,
                0.0,
                math.inf,
                *edges,
                *(math.nextafter(edge, math.inf) for edge in edges),
            }
        )
        for edges in features_df.approxQuantile(
            list(feature_cols), probabilities, relative_error
        )
    ]
    bucket_cols = [f"{name}_bucket" for name in feature_cols]
    bucketed_df = Bucketizer(
        splitsArray=splits, inputCols=list(feature_cols), outputCols=bucket_cols
    ).transform(features_df)
    scored_df = unpivot(
        bucketed_df,
        {name: [f"{name}_bucket"] for name in feature_cols},
        "feature, score",
        keep=[label_col],
    )
    return compute_auc_by_key(scored_df, label_col, "feature", feature_cols).selectExpr(
        "feature", "null_count", "auc AS approx_auc"
    )


def compute_lift(
    scored_df: DataFrame, label_col: str, top_k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute hits among the ``top_k`` highest-scoring customers per group and the lift over random targeting.

    ``scored_df`` is scanned twice, so it should be read from storage or materialised.
    """
    population_counts = scored_df.groupBy(*group_cols).agg(
        *columns("count(*) AS customers", f"sum({label_col}) AS buyers")
    )
    return _aggregate_lift_metrics(
        [
            population_counts,
            _select_top_scored(scored_df, label_col, top_k, group_cols),
        ],
        group_cols,
    )


def compute_lift_by_key(
    scored_df: DataFrame, label_col: str, top_k: int, key_col: str, keys: Sequence[str]
) -> DataFrame:
    """Compute lift for each of ``keys`` in ``key_col``, including keys with no rows."""
    keys_df = create_local_dataframe(
        scored_df.sparkSession, [[key] for key in keys], f"{key_col} STRING"
    )
    metrics = keys_df.join(
        compute_lift(scored_df, label_col, top_k, [key_col]), key_col, "left"
    )
    return metrics.fillna(0, ["customers", "buyers", "picked", "hits"])


def _select_top_scored(
    scored_df: DataFrame, label_col: str, top_k: int, group_cols: Sequence[str]
) -> DataFrame:
    order_by = [desc_nulls_last("score"), "customer_id"]
    top_df = (
        top_per_group(scored_df, group_cols, order_by, top_k, "pick")
        if group_cols
        else scored_df.orderBy(*order_by).limit(top_k)
    )
    return top_df.selectExpr(*group_cols, "1L AS picked", f"{label_col} AS hits")


def _aggregate_lift_metrics(
    partial_counts: Sequence[DataFrame], group_cols: Sequence[str]
) -> DataFrame:
    sum_exprs = (
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("customers", "buyers", "picked", "hits")
    )
    totals = (
        union_by_name(partial_counts).groupBy(*group_cols).agg(*columns(*sum_exprs))
    )
    return totals.selectExpr("*", f"{BASE_RATE} AS base_rate", f"{LIFT} AS lift")


def compute_calibration(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Compute the purchase rate per score band. It rises from 'cold' to 'very_hot' if the score ranks well."""
    return (
        with_bands(scored_df.select("customer_id", "score", label_col))
        .groupBy("band")
        .agg(
            *columns(
                "count(*) AS customers",
                f"sum({label_col}) AS buyers",
                f"sum({label_col}) / count(*) AS purchase_rate",
                # Clamp the mean: floating-point error on equal scores can put a band below the previous one.
                "least(greatest(avg(score), min(score)), max(score)) AS mean_score",
            )
        )
    )


def backtest_frequency_rule(
    order_sales: DataFrame, first_cutoff: date, num_weeks: int, top_k: int
) -> DataFrame:
    """Backtest the lift of targeting the most frequent buyers at weekly cutoffs, in one pass over the orders.

    A customer's cumulative order count is constant between purchase weeks, so history is stored as intervals
    rather than once per cutoff. Counts never decrease, so intervals below the first cutoff's top-k threshold can
    never be selected and are pruned before exploding to weekly rows.
    """
    week_expr = f"CAST(greatest(floor(datediff(ordered_on, {literal(first_cutoff)}) / 7), -1) AS INT) AS bought_in"
    window = "OVER (PARTITION BY customer_id ORDER BY bought_in)"
    intervals = materialise(
        order_sales.filter(
            f"ordered_on < {literal(first_cutoff + timedelta(weeks=num_weeks))}"
        )
        .groupBy("customer_id", expr(week_expr))
        .count()
        .selectExpr(
            "customer_id",
            "bought_in",
            f"sum(count) {window} AS score",
            f"lead(bought_in) {window} AS next_in",
        )
        .filter(f"bought_in < {num_weeks - 1:d}")
    )

    def explode_weeks(df: DataFrame) -> DataFrame:
        explode_expr = f"explode(sequence(bought_in + 1, coalesce(next_in, {num_weeks - 1:d}))) AS week"
        return df.selectExpr("*", explode_expr).selectExpr(
            "*", "IF(week = next_in, 1, 0) AS bought"
        )

    initial_top_k = (
        intervals.filter("bought_in = -1").orderBy(desc("score")).limit(top_k)
    )
    score_threshold = initial_top_k.selectExpr(
        f"IF(count(*) = {top_k:d}, min(score), 0)"
    ).scalar()
    partial_counts = [
        order_sales.sparkSession.range(num_weeks, numPartitions=1).selectExpr(
            "CAST(id AS INT) AS week"
        ),
        explode_weeks(intervals.groupBy("bought_in", "next_in").count()).selectExpr(
            "week", "count AS customers", "count * bought AS buyers"
        ),
        _select_top_scored(
            explode_weeks(intervals.filter(col("score") >= score_threshold)),
            "bought",
            top_k,
            ["week"],
        ),
    ]
    return _aggregate_lift_metrics(partial_counts, ["week"]).selectExpr(
        f"date_add({literal(first_cutoff)}, 7 * week) AS as_of", "* EXCEPT (week)"
    )
