"""Rule-based call scores, and bucketing of any score into four quartile bands."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import case_when
from tallyhouse.operators.frames import unpivot
from tallyhouse.operators.ranking import with_position
from tallyhouse.sources.scratch import materialise

BANDS = ("cold", "warm", "hot", "very_hot")

# Heuristics a sales manager would use without a model. Higher values mean higher call priority.
RULES = {
    "recency": "-recency_days",
    "value": "total_value",
    "delay": "relative_delay",
    "frequency": "order_count",
}
BASELINE_RULES = ("recency", "value", "delay")

# The frequency rule scaled to 0..1 so that it can substitute for the model's probability.
HEURISTIC_SCORE = "order_count / (order_count + 100)"


def compute_rule_scores(
    features: DataFrame, rules: Sequence[str], label_column: str
) -> DataFrame:
    """Return one row per customer and rule, with the rule's ``score``."""
    score_exprs = {name: [f"CAST({RULES[name]} AS DOUBLE)"] for name in rules}
    return unpivot(
        features, score_exprs, "rule_name, score", keep=["customer_id", label_column]
    )


def with_bands(scored: DataFrame) -> DataFrame:
    """Add each customer's exact ``score_rank`` in ascending score order, and its quartile as ``band``."""
    band_conditions = [
        (band, f"{len(BANDS)} * (position - 1) <= {quartile} * (population - 1)")
        for quartile, band in enumerate(BANDS[:-1], start=1)
    ]
    return with_position(scored, ["score", "customer_id"], few_groups=True).selectExpr(
        *scored.columns,
        "position AS score_rank",
        f"{case_when(band_conditions, BANDS[-1])} AS band",
    )


def with_approximate_bands(scored: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Add a ``band`` from approximate quartiles, without sorting. The relative rank error is at most 1/``accuracy``."""
    scored = materialise(scored)
    percentiles = ", ".join(
        str(quartile / len(BANDS)) for quartile in range(1, len(BANDS))
    )
    quartiles = scored.selectExpr(
        f"percentile_approx(score, array({percentiles}), {accuracy:d})"
    ).scalar()
    band_conditions = [
        (band, f"score <= quartiles[{index}]") for index, band in enumerate(BANDS[:-1])
    ]
    return scored.withColumn("quartiles", quartiles).selectExpr(
        *scored.columns, f"{case_when(band_conditions, BANDS[-1])} AS band"
    )
