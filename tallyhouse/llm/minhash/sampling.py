"""Improved consistent weighted sampling (ICWS; Ioffe, 2010) and LSH banding.

For each sample, a shingle of weight S has r, c ~ Gamma(2, 1) and beta ~ Uniform(0, 1), all derived from its hash. With
t = floor(ln S / r + beta), the sample is the shingle minimizing a = c / exp(r (t - beta + 1)), together with its t. The
probability that two texts produce the same sample equals their weighted Jaccard similarity.

The variates are built from independent exponentials A, B and C as c = A + B, r = ln(c / A) + C and beta = C / r. This
gives exactly the joint distribution above, with t = 0 and a = A at S = 1. A increases with the shingle's hash, and
lowering the weight never decreases a. So among a text's shingles with weight at most 1 (the majority), only the few
with the smallest hashes need to be evaluated.
"""

import numpy as np

from tallyhouse.llm.minhash.weights import WeightedSets
from tallyhouse.llm.support.hashing import (
    GOLDEN_GAMMA,
    hash_to_exponential,
    mix64,
    derive_seeds,
)
from tallyhouse.llm.support.words import lengths_to_offsets


def draw_variates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Derive the ICWS variates r, c and beta from each hash."""
    rehashed = mix64(hashes)
    unit_weight_a = hash_to_exponential(hashes)
    offset = hash_to_exponential(mix64(rehashed))
    c = unit_weight_a + hash_to_exponential(rehashed)
    r = np.log(c / unit_weight_a) + offset
    return r, c, offset / r


def draw_weighted_samples(
    sets: WeightedSets, num_samples: int, seed: int
) -> np.ndarray:
    """Return one row of ``num_samples`` independent samples per text, each a hash of the selected shingle and its t."""
    sizes = np.diff(sets.bounds)
    text_idx = np.repeat(np.arange(len(sizes)), sizes)
    log_weights = np.log(sets.weights)

    # The minimum a is exponential with rate equal to the text's mass, so it rarely exceeds the value at the cutoff.
    cutoff_fractions = np.minimum(-np.expm1(-(1 + np.log(sizes)) / sets.masses), 0.999)
    cutoffs = (cutoff_fractions * 2.0**64).astype(np.uint64)
    cutoff_log_a = np.log(hash_to_exponential(cutoffs)) - 1e-9
    hash_limits = np.where(sets.weights > 1, np.uint64(2**64 - 1), cutoffs[text_idx])

    def draw_sample(
        hashes: np.ndarray, candidate_idx: np.ndarray, out: np.ndarray
    ) -> np.ndarray:
        """Write the sample with the smallest a for each text to ``out``, and return its ln a."""
        hashes = hashes[candidate_idx]
        candidate_text_idx = text_idx[candidate_idx]
        min_log_a = np.full(len(sizes), np.inf)
        r, c, beta = draw_variates(hashes)
        t = np.floor(log_weights[candidate_idx] / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        np.minimum.at(min_log_a, candidate_text_idx, log_a)
        min_idx = np.flatnonzero(log_a == min_log_a[candidate_text_idx])
        out[candidate_text_idx[min_idx]] = (
            hashes[min_idx] + t[min_idx].astype(np.int64).view(np.uint64) * GOLDEN_GAMMA
        )
        return min_log_a

    samples = np.empty((len(sizes), num_samples), np.uint64)
    permuted = np.empty_like(sets.hashes)
    for sample_column, multiplier in zip(
        samples.T, derive_seeds(seed, num_samples) | 1
    ):
        np.multiply(sets.hashes, multiplier, out=permuted)
        unresolved = np.flatnonzero(
            draw_sample(
                permuted, np.flatnonzero(permuted <= hash_limits), sample_column
            )
            >= cutoff_log_a
        )
        if len(unresolved):
            offsets = lengths_to_offsets(sizes[unresolved])
            fallback_idx = np.repeat(
                sets.bounds[unresolved] - offsets[:-1], sizes[unresolved]
            ) + np.arange(offsets[-1])
            draw_sample(permuted, fallback_idx, sample_column)
    return samples


def compute_band_keys(samples: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one signed LSH key per text and band. Texts share a key if all their samples in that band match."""
    keys = derive_seeds(0, num_bands)
    for row in samples.reshape(len(samples), num_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys ^ row)
    return keys.view(np.int64)
