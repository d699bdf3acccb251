import math
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.quality import (
    ResamplingConfig,
    filter_by_quality,
    ngram_buckets,
    score_quality,
)
from tallyhouse.llm.tables import read_table
from tallyhouse.operators.frames import create_local_dataframe
from tests.llm.corpora import (
    make_documents,
    random_text,
    make_documents_with_ids,
    with_conflicting_columns,
)


def make_quality_labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id BIGINT, quality INT")


def test_weights_match_likelihood_ratio_and_top_k_is_exact(spark):
    texts = [
        f"{random_text(n % 7, 10)} {'buy now!!! ' * (n % 3)}{random_text(n, 5)}"
        for n in range(60)
    ]
    labels = make_quality_labels(spark, [(n, int(n % 3 == 0)) for n in range(30)])
    rows = sorted(
        score_quality(
            make_documents(spark, texts),
            labels,
            ResamplingConfig(keep_share=0.25, buckets=512),
        ).collect()
    )

    features = [ngram_buckets([text], 512)[0].ravel().tolist() for text in texts]
    raw_counts, target_counts = (
        Counter(bucket for doc_buckets in subset for bucket in doc_buckets)
        for subset in (features, features[:30:3])
    )
    scale = target_counts.total() / raw_counts.total()
    expected = [
        sum(
            math.log((target_counts[bucket] + 1) / (raw_counts[bucket] * scale + 1))
            for bucket in doc_buckets
        )
        for doc_buckets in features
    ]
    assert [row.log_weight for row in rows] == pytest.approx(expected, abs=1e-4)
    assert [row.selected for row in sorted(rows, key=lambda row: -row.gumbel_key)] == [
        True
    ] * 15 + [False] * 45


def test_documents_are_sampled_in_proportion_to_weights(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'even', 'odd') AS text"
    )
    labels = make_quality_labels(
        spark, [(n, 1) for n in range(3000) if n % 2 == 0 or n < 1000]
    )
    scores = score_quality(docs, labels, ResamplingConfig(keep_share=0.05)).filter(
        "selected"
    )
    (low_log_weight, low_count), (high_log_weight, high_count) = sorted(
        scores.groupBy("log_weight").count().collect()
    )
    assert low_count + high_count == 2000
    assert high_count / low_count == pytest.approx(
        math.exp(high_log_weight - low_log_weight), rel=0.15
    )


def test_held_out_accuracy(spark, data_root):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    scores = score_quality(
        docs, labels.filter("doc_id % 2 = 0"), ResamplingConfig(max_target_docs=1500)
    )
    held_out = scores.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    selection_rates = dict(
        held_out.selectExpr("quality", "int(selected) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert selection_rates[1] > 0.96 and selection_rates[0] < 0.1


def test_keeps_clean_documents_when_input_is_cleaner_than_labeled_sample(spark):
    # The spam text is synthetic.
    texts = ["$$$ win $$$ " * 50] * 20 + [random_text(n % 5, 100) for n in range(380)]
    docs = make_documents(spark, texts)
    labels = make_quality_labels(spark, [(n, int(n >= 20)) for n in range(10, 50)])
    for input_df in (docs, docs.filter("doc_id >= 20")):
        assert sorted(
            row.doc_id for row in filter_by_quality(input_df, labels).collect()
        ) == list(range(20, 400))


def test_repetitions_of_different_words_share_one_feature():
    buckets, bounds = ngram_buckets(["la la la", "", "no no no"], 2**16)
    assert bounds.tolist() == [0, 3, 3, 6]
    assert (
        np.array_equal(buckets[:, 2], buckets[:, 5]) and buckets[0, 0] != buckets[0, 3]
    )


def test_handles_edge_case_rows(spark):
    clean_text = random_text(1, 50)
    spam_text = "$$$ win $$$ " * 50
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, f"{clean_text} " * 5000),
        (3, None),
        (4, ""),
        (5, spam_text * 500),
        (6, spam_text),
    ]
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows))
    labels = make_quality_labels(
        spark, [(1, 1), (2, 1), (2, 1), (5, 0), (None, 0), (6, None)]
    )
    scores = score_quality(docs, labels).orderBy("doc_id").collect()
    assert [row.log_weight for row in scores if row.doc_id in (3, 4)] == [0, 0]
    filtered_df = filter_by_quality(docs, labels)
    assert filtered_df.columns == docs.columns
    selected_ids = [row.doc_id for row in scores if row.selected]
    assert (
        [row.doc_id for row in filtered_df.orderBy("doc_id").collect()]
        == selected_ids
        == [None, 1, 1, 2, 3, 4]
    )


def test_keeps_all_documents_by_default_without_target_sample(spark):
    docs = make_documents(spark, ["one", "two", None])
    assert filter_by_quality(docs, make_quality_labels(spark, [])).count() == 3
    assert (
        filter_by_quality(docs, make_quality_labels(spark, [(77, 1), (78, 0)])).count()
        == 3
    )
    assert filter_by_quality(
        docs, make_quality_labels(spark, []), ResamplingConfig(keep_share=0)
    ).isEmpty()
    assert score_quality(
        make_documents(spark, []), make_quality_labels(spark, [(1, 1)])
    ).isEmpty()
