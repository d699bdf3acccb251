"""Select documents that resemble a target corpus using importance resampling (DSIR).

Implements Xie et al., "Data Selection for Language Models via Importance Resampling". Two bag-of-n-grams models are
fitted over hashed unigrams and bigrams: a target model on the target documents and a raw model on all documents. A
document's importance weight is its target-to-raw likelihood ratio. Adding Gumbel noise to the log weights and taking
the top k samples k documents without replacement, in proportion to their weights.

The text column is only scanned, never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.llm.support.hashing import (
    GOLDEN_GAMMA,
    hash_to_bucket,
    mix64,
    derive_seeds,
)
from tallyhouse.llm.support.staging import stage_compacted
from tallyhouse.llm.support.tasks import (
    aggregate_counters,
    iter_text_chunks,
    make_text_udf,
)
from tallyhouse.llm.support.words import (
    lengths_to_offsets,
    count_hashes_per_text,
    split_words,
)
from tallyhouse.operators.ranking import with_running_totals, with_position
from tallyhouse.sources.scratch import staged

_START, _REPEAT = derive_seeds(0, 2)
# Sum log ratios in fixed point (integer millionths) so that a text's weight does not depend on batching.
_UNITS_PER_NAT = 1_000_000


@dataclass(frozen=True)
class ResamplingConfig:
    """Configuration for model fitting and document sampling.

    ``keep_share`` is the sample size k as a fraction of the rows. If unset, k is the number of rows whose log weight
    meets the threshold that best separates good from bad labelled rows. The target model is fitted on at most
    ``max_target_docs`` good documents, sampled by id hash, which bounds the size of the broadcast id list. The raw
    model is fitted on all documents.
    """

    keep_share: float | None = None
    buckets: int = 2**16
    max_target_docs: int = 500_000
    seed: int = 0

    def __post_init__(self):
        if self.keep_share is not None and not 0 <= self.keep_share <= 1:
            raise ValueError(
                f"keep_share must lie between 0 and 1, not {self.keep_share}"
            )


def score_quality(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, ``gumbel_key`` and a ``selected`` flag for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality``, where 1 marks a target document. Labels containing a null are ignored.
    If there is no target text, all log weights are 0 and all rows are selected by default. All rows are also selected
    by default if no row of ``docs`` is labelled bad. A null or empty text has log weight 0. The noise is a hash of id
    and text, so duplicate rows are selected or dropped together, and only duplicates can make the sample exceed k.
    """
    scores, _, min_key = _score_and_sample(docs, labels, config)
    return scores.withColumn("selected", col("gumbel_key") >= min_key)


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the rows selected by ``score_quality``, unchanged. Rescoring is cheaper than joining the texts."""
    _, log_weight, min_key = _score_and_sample(docs, labels, config)
    return docs.filter(log_weight + _gumbel_noise(config.seed) >= min_key)


def _score_and_sample(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig
) -> tuple[DataFrame, Column, float]:
    """Return the scores for all rows, the log weight expression, and the minimum Gumbel key in the top k."""
    labels = labels.select("doc_id", "quality").dropna()
    flagged_docs = _with_target_flag(docs, labels.filter("quality = 1"), config)
    target_counts, raw_counts = _count_ngrams(flagged_docs, config.buckets)
    log_weight = _log_weight(
        docs,
        _compute_log_ratios(
            target_counts, raw_counts, target_counts.sum() / max(raw_counts.sum(), 1)
        ),
    )
    held_out = _held_out_log_weight(docs, target_counts, raw_counts).alias("held_out")
    noise = _gumbel_noise(config.seed).alias("noise")
    scores = staged(
        flagged_docs.select(
            "doc_id", "target", log_weight.alias("log_weight"), held_out, noise
        ).selectExpr(
            "doc_id",
            "log_weight",
            "log_weight + noise AS gumbel_key",
            "IF(target = 1, held_out, log_weight) AS unseen",
        )
    )
    if config.keep_share is None:
        k = scores.filter(
            col("unseen")
            >= (
                _fit_threshold(scores, labels) if target_counts.any() else float("-inf")
            )
        ).count()
    else:
        k = F.round(col("population") * config.keep_share)
    ranked = with_position(scores.select("gumbel_key"), [desc("gumbel_key")])
    kth_rows = ranked.filter(col("position") == k).collect()
    return (
        scores.drop("unseen"),
        log_weight,
        kth_rows[0].gumbel_key if kth_rows else float("inf"),
    )


def _fit_threshold(scores: DataFrame, labels: DataFrame) -> float:
    """Find the threshold on ``unseen``, the held-out log weight, that misclassifies the fewest labelled rows.

    Within the optimal interval, prefer 0 (equal likelihood under both models) and fall back to the midpoint.
    """
    labelled = scores.join(labels.distinct(), "doc_id")
    gains = stage_compacted(
        labelled.groupBy("unseen").agg(expr("sum(IF(quality = 1, -1, 1)) AS gain"))
    )
    candidates = with_running_totals(gains, [col("unseen")], {"gained": "gain"}).filter(
        "gained_running > 0"
    )
    lower = candidates.selectExpr(
        "min_by(unseen, struct(-gained_running, unseen))"
    ).first()[0]
    if lower is None:
        return float("-inf")
    upper = (
        gains.filter(col("unseen") > lower)
        .selectExpr("nvl(min(unseen), double('infinity'))")
        .first()[0]
    )
    if lower < 0 <= upper:
        return 0.0
    return (lower + upper) / 2 if math.isfinite(upper) else math.nextafter(lower, upper)


def _with_target_flag(
    docs: DataFrame, targets: DataFrame, config: ResamplingConfig
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a ``target`` flag that is 1 for rows used to fit the target model."""
    target_ids = (
        targets.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id", lit(config.seed)), "doc_id")
    )
    target_flags = broadcast(
        target_ids.limit(config.max_target_docs).withColumn("target", lit(1))
    )
    return (
        docs.select("doc_id", "text")
        .join(target_flags, "doc_id", "left")
        .fillna({"target": 0})
    )


def _count_ngrams(
    flagged_docs: DataFrame, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram counts per hash bucket for the target rows and for all rows."""

    def iter_counter_indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for target_flag in (0, 1):
            for texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["target"], target_flag))
            ):
                yield ngram_buckets(texts, num_buckets)[
                    0
                ].ravel() + target_flag * num_buckets

    other_counts, target_counts = aggregate_counters(
        flagged_docs.drop("doc_id"), iter_counter_indices, 2 * num_buckets
    ).reshape(2, num_buckets)
    return target_counts, other_counts + target_counts


def _compute_log_ratios(
    target_counts: np.ndarray,
    raw_counts: np.ndarray,
    target_fraction: float | np.ndarray,
) -> np.ndarray:
    """Compute the log of the target-to-raw probability ratio for each bucket.

    The target model is smoothed towards the raw model with one pseudo-count per bucket, so n-grams with little
    evidence in the target corpus get a ratio near 1.
    """
    return np.log((target_counts + 1) / (raw_counts * target_fraction + 1))


def ngram_buckets(texts: list[str], num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the unigram and bigram ending at each token, and the per-text token offsets.

    Tokens are words and runs of punctuation. A token equal to the previous one is replaced with a repeat sentinel,
    so that repetition is a single feature rather than a rare bigram for every word in the vocabulary.
    """
    tokens = split_words(texts, symbols=True)
    first_token_indices = tokens.bounds[:-1][np.diff(tokens.bounds) > 0]

    def lag_hashes(hashes: np.ndarray) -> np.ndarray:
        shifted = np.roll(hashes, 1)
        shifted[first_token_indices] = _START
        return shifted

    unigrams = np.where(
        tokens.hashes == lag_hashes(tokens.hashes), _REPEAT, tokens.hashes
    )
    bigrams = mix64(lag_hashes(unigrams) * GOLDEN_GAMMA + unigrams)
    return hash_to_bucket(np.stack([unigrams, bigrams]), num_buckets), tokens.bounds


def _log_weight(docs: DataFrame, log_ratios: np.ndarray) -> Column:
    model = docs.sparkSession.sparkContext.broadcast(
        np.round(log_ratios * _UNITS_PER_NAT).astype(np.int64)
    )

    def log_importance_weight(texts: list[str]) -> np.ndarray:
        buckets, offsets = ngram_buckets(texts, len(model.value))
        return (
            np.diff(lengths_to_offsets(model.value[buckets].sum(axis=0))[offsets])
            / _UNITS_PER_NAT
        )

    return make_text_udf(log_importance_weight, "DOUBLE")("text")


def _held_out_log_weight(
    docs: DataFrame, target_counts: np.ndarray, raw_counts: np.ndarray
) -> Column:
    """Compute each target row's leave-one-out log weight, since the target model favours its training texts."""
    model = docs.sparkSession.sparkContext.broadcast((target_counts, raw_counts))

    def held_out_log_weight(texts: list[str]) -> np.ndarray:
        target_counts, raw_counts = model.value
        buckets, offsets = ngram_buckets(texts, len(raw_counts))
        doc_buckets, doc_counts, bucket_offsets = count_hashes_per_text(
            buckets.T.ravel(), 2 * offsets
        )
        fractions = np.repeat(
            (target_counts.sum() - 2 * np.diff(offsets)) / max(raw_counts.sum(), 1),
            np.diff(bucket_offsets),
        )
        scaled_log_ratios = np.round(
            _compute_log_ratios(
                target_counts[doc_buckets] - doc_counts,
                raw_counts[doc_buckets],
                fractions,
            )
            * _UNITS_PER_NAT
        ).astype(np.int64)
        return (
            np.diff(lengths_to_offsets(doc_counts * scaled_log_ratios)[bucket_offsets])
            / _UNITS_PER_NAT
        )

    return make_text_udf(held_out_log_weight, "DOUBLE")(
        expr("IF(target = 1, text, NULL)")
    )


def _gumbel_noise(seed: int) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(lit("gumbel"), lit(seed), "doc_id", "text"), 12)
        + 0.5
    ) / 2.0**52
    return -log(-log(uniform))
