from itertools import count

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

from tallyhouse.llm.fingerprints import Fingerprinter
from tallyhouse.llm.support.hashing import hash_to_bucket, mix64, derive_seeds
from tallyhouse.llm.support.words import hash_shingles
from tallyhouse.operators.frames import create_local_dataframe
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
    word_shingles,
)


def estimate_similarities(spark, pairs, fingerprinter=Fingerprinter()) -> np.ndarray:
    pairs_df = create_local_dataframe(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n INT, ours STRING, theirs STRING",
    )
    similarity = fingerprinter.similarity(
        fingerprinter.fingerprint("ours"), fingerprinter.fingerprint("theirs")
    )
    return np.array(
        [
            value
            for _, value in sorted(
                with_conflicting_columns(pairs_df).select("n", similarity).collect()
            )
        ]
    )


def jaccard(left: str, right: str) -> float:
    a = set(word_shingles(left))
    b = set(word_shingles(right))
    return len(a & b) / len(a | b)


def reference_fingerprint(text: str, bins: int) -> bytes:
    """Compute the 8-bit fingerprint, densifying each empty bin one probe at a time."""
    hashes = mix64(hash_shingles([text], 5)[0] ^ derive_seeds(0, 1))
    min_hashes = dict(
        sorted(
            zip(hash_to_bucket(hashes, bins).tolist(), hashes.tolist()), reverse=True
        )
    )
    values = []
    for bin_index in range(bins):
        probes = (
            int(hash_to_bucket(mix64(derive_seeds(1, bins) + attempt), bins)[bin_index])
            for attempt in count(1)
        )
        values.append(
            min_hashes[
                (
                    bin_index
                    if bin_index in min_hashes
                    else next(filter(min_hashes.__contains__, probes))
                )
            ]
        )
    return (
        mix64(np.array(values, np.uint64) ^ derive_seeds(2, bins))
        .astype(np.uint8)
        .tobytes()
    )


def test_densification_matches_reference(spark):
    texts = [
        random_text(n, num_words) for n, num_words in enumerate([1, 6, 20, 60, 2000])
    ]
    rows = (
        make_documents(spark, texts)
        .select("doc_id", Fingerprinter(bins=32, bits=8).fingerprint("text"))
        .collect()
    )
    assert [bytes(fingerprint) for _, fingerprint in sorted(rows)] == [
        reference_fingerprint(text, 32) for text in texts
    ]


@pytest.mark.parametrize("bits, tolerance", [(1, 0.07), (4, 0.045)])
@pytest.mark.parametrize("words", [40, 1000])
def test_jaccard_estimates_are_unbiased_and_within_tolerance(
    spark, bits, tolerance, words
):
    pairs = [
        (
            random_text(n, words),
            replace_random_words(random_text(n, words), n, 1 + n % (words // 12)),
        )
        for n in range(300)
    ]
    errors = estimate_similarities(spark, pairs, Fingerprinter(bits=bits)) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.012 and errors.std() < tolerance


def test_unrelated_short_texts_have_low_similarity(spark):
    assert (
        estimate_similarities(
            spark, [(random_text(n, 3), random_text(-n, 3)) for n in range(1, 500)]
        ).max()
        < 0.1
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 200_000)
    pairs = [
        (None, ""),
        ("A b.", "a B"),
        (long_text, long_text),
        ("!!!", "???"),
        ("", "word"),
    ]
    pairs.append((long_text, f"{long_text} {random_text(2, 200_000)}"))
    assert estimate_similarities(spark, pairs) == pytest.approx(
        [1, 1, 1, 0, 0, 0.5], abs=0.08
    )
    assert len(estimate_similarities(spark, [])) == 0
    fingerprinter = Fingerprinter()
    fingerprint = fingerprinter.fingerprint("text")
    null_similarity = fingerprinter.similarity(fingerprint, lit(None).cast("binary"))
    assert tuple(
        make_documents(spark, ["text"])
        .select(length(fingerprint), null_similarity)
        .first()
    ) == (128, None)


def test_rejects_unsupported_bit_width():
    with pytest.raises(ValueError):
        Fingerprinter(bits=3)
