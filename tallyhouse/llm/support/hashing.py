"""Deterministic hashing and pseudo-random utilities for uint64 arrays, using wraparound arithmetic."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

UINT64_MAX = np.uint64(2**64 - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def derive_seeds(seed: int, count: int) -> np.ndarray:
    """Derive ``count`` uncorrelated 64-bit seeds deterministically from ``seed``."""
    initial_state = mix64(np.array([seed % 2**64], np.uint64))
    return mix64(
        initial_state + np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )


def hash_to_exponential(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to standard exponential variates that increase with the hash and are always positive and finite."""
    return -np.log1p(((hashes >> 12).view(np.int64) + 0.5) * -(2.0**-52))


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes to bucket indices in ``[0, num_buckets)`` using their high bits."""
    return (((hashes >> 32) * num_buckets) >> 32).view(np.int64)


def lookup_sorted(
    sorted_hashes: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``hashes`` found in ``sorted_hashes``, and the position of each one's first match."""
    positions = np.searchsorted(sorted_hashes, hashes)
    in_bounds = np.flatnonzero(positions < len(sorted_hashes))
    matches = in_bounds[sorted_hashes[positions[in_bounds]] == hashes[in_bounds]]
    return matches, positions[matches]


class HashLookup:
    """``lookup_sorted`` over a fixed sorted array. A bitmap prefilter rejects most misses before the binary search."""

    def __init__(self, sorted_hashes: np.ndarray):
        self._known = sorted_hashes
        self._occupied = np.zeros(max(32 * len(sorted_hashes), 2**16), bool)
        self._occupied[hash_to_bucket(sorted_hashes, len(self._occupied))] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.flatnonzero(
            self._occupied[hash_to_bucket(hashes, len(self._occupied))]
        )
        matches, positions = lookup_sorted(self._known, hashes[candidates])
        return candidates[matches], positions
