"""Locality-sensitive hashing (LSH) sort keys: each bit records which side of a random hyperplane a vector lies on.

A hyperplane separates two vectors with probability ``angle / pi``. Similar vectors therefore tend to share a key
prefix, and the Hamming distance between keys rules out most pairs without reading the vectors.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, map_from_arrays, size

from tallyhouse.llm.embeddings.vectors import group_rows_by_dimension, l2_normalize
from tallyhouse.llm.support.tasks import make_arrow_udf

KEY_BITS = 192
_KEY_TYPE = pa.binary(KEY_BITS // 8)


def with_lsh_keys(vectors: DataFrame, passes: Sequence[int], seed: int) -> DataFrame:
    """Return one row per vector and ``pass``, with the vector's ``id``, dimension (``length``) and LSH ``key``."""

    def compute_hyperplane_keys(embeddings: pa.Array) -> pa.Array:
        keys = np.empty((len(embeddings), len(passes), KEY_BITS // 8), np.uint8)
        for indices in group_rows_by_dimension(embeddings):
            unit_vectors = l2_normalize(embeddings.take(indices))
            for i, pass_id in enumerate(passes):
                normals = np.random.default_rng([seed, pass_id]).standard_normal(
                    (unit_vectors.shape[1], KEY_BITS)
                )
                keys[indices, i] = np.packbits(unit_vectors @ normals > 0, axis=1)
        flat_keys = pa.Array.from_buffers(
            _KEY_TYPE,
            len(embeddings) * len(passes),
            [None, pa.py_buffer(keys.tobytes())],
        )
        return pa.ListArray.from_arrays(
            np.arange(len(embeddings) + 1) * len(passes), flat_keys.cast(pa.binary())
        )

    keys = make_arrow_udf(compute_hyperplane_keys, "ARRAY<BINARY>")("embedding")
    keys_by_pass = map_from_arrays(lit(list(passes)), "keys")
    keyed = vectors.select("id", size("embedding").alias("length"), keys.alias("keys"))
    return keyed.select("id", "length", explode(keys_by_pass).alias("pass", "key"))


def bit_mismatch_probability(cosine: float) -> float:
    """Return the probability that a given key bit differs between two vectors with this cosine similarity."""
    return math.acos(cosine) / math.pi


def max_hamming_distance(cosine: float, confidence: float) -> int:
    """Return the ``confidence`` quantile of the Hamming distance between the keys of two vectors at this cosine."""
    p = bit_mismatch_probability(cosine)
    distances = range(KEY_BITS)
    pmf = (math.comb(KEY_BITS, k) * p**k * (1 - p) ** (KEY_BITS - k) for k in distances)
    return sum(cdf < confidence for cdf in accumulate(pmf))


def keys_to_uint64(keys: pa.ChunkedArray) -> np.ndarray:
    """Convert binary keys to a matrix of 64-bit words, with one column per key."""
    packed = keys.cast(_KEY_TYPE).combine_chunks()
    words = np.frombuffer(
        packed.buffers()[1],
        np.uint64,
        len(packed) * KEY_BITS // 64,
        packed.offset * KEY_BITS // 8,
    )
    return np.ascontiguousarray(words.reshape(len(packed), -1).T)


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the Hamming distances between two arrays of keys in the ``keys_to_uint64`` layout."""
    return np.bitwise_count(left ^ right).sum(axis=0, dtype=np.uint8)
