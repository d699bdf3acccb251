"""Compact fingerprints for estimating the Jaccard similarity of two texts' shingle sets.

One-permutation MinHash hashes each shingle once: the high bits select a bin, and each bin keeps its minimum hash.
Empty bins are filled from non-empty ones by optimal densification (Shrivastava, 2017). Only the lowest bits of each bin
are stored, and the estimate corrects for the resulting random collisions (Li and König, "b-Bit Minwise Hashing").

Fingerprinting is a row-wise column function, so it requires no shuffle.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tallyhouse.llm.support.hashing import (
    UINT64_MAX,
    hash_to_bucket,
    mix64,
    derive_seeds,
)
from tallyhouse.llm.support.tasks import make_arrow_udf, make_text_udf
from tallyhouse.llm.support.words import hash_shingles

MAX_BINS = 1024


@dataclass(frozen=True)
class Fingerprinter:
    """Computes MinHash fingerprints of ``bins * bits / 8`` bytes, comparable only if built with the same parameters."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8)
            or self.bins % 8
            or not 0 < self.bins <= MAX_BINS
        ):
            raise ValueError(
                f"bits must be 1, 2, 4 or 8, and bins a multiple of 8 up to {MAX_BINS}"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the binary fingerprint of the full text.

        Null is treated as an empty text. A text shorter than ``shingle_words`` forms a single shingle, and a text with
        no words is similar only to its exact duplicates.
        """
        probe_order = self._probe_order()

        def one_permutation_minhash(texts: list[str]) -> list[bytes]:
            return self._pack(self._densify(self._bin_minima(texts), probe_order))

        return make_text_udf(one_permutation_minhash, "BINARY")(text)

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints. Return null if either is null."""
        collision_rate = 2.0**-self.bits

        def estimate_jaccard(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
            match_rate = (self._unpack(left_batch) == self._unpack(right_batch)).mean(
                axis=1
            )
            null_mask = pc.or_(left_batch.is_null(), right_batch.is_null()).to_numpy(
                zero_copy_only=False
            )
            return pa.array(
                np.maximum((match_rate - collision_rate) / (1 - collision_rate), 0),
                mask=null_mask,
            )

        return make_arrow_udf(estimate_jaccard, "DOUBLE")(left, right)

    def _bin_minima(self, texts: list[str]) -> np.ndarray:
        """Return one row per text with the minimum hash of each bin, or ``UINT64_MAX`` for an empty bin."""
        hashes, bounds = hash_shingles(texts, self.shingle_words)
        hashes = mix64(hashes ^ derive_seeds(self.seed, 1))
        minima = np.full(len(texts) * self.bins, UINT64_MAX)
        row_starts = np.repeat(np.arange(len(texts)) * self.bins, np.diff(bounds))
        np.minimum.at(minima, row_starts + hash_to_bucket(hashes, self.bins), hashes)
        return minima.reshape(len(texts), self.bins)

    def _probe_order(self) -> np.ndarray:
        """Precompute the probe order for densification.

        Entry ``[donor, bin]`` is ``attempt * bins + donor``, for the first attempt at which ``bin`` probes ``donor``.
        A bin probes itself first, then bins chosen by hashing its index and the attempt number, until it finds a
        non-empty one. The probe sequences are the same for every text, so they are computed once.
        """
        bin_ids = np.arange(self.bins)
        unvisited = np.iinfo(np.int32).max
        order = np.full((self.bins, self.bins), unvisited, np.int32)
        order[bin_ids, bin_ids] = bin_ids
        bin_seeds = derive_seeds(self.seed + 1, self.bins)
        for attempt in count(1):
            donors = hash_to_bucket(mix64(bin_seeds + attempt), self.bins)
            order[donors, bin_ids] = np.minimum(
                order[donors, bin_ids], attempt * self.bins + donors
            )
            if attempt % self.bins == 0 and order.max() < unvisited:
                return order

    def _densify(self, minima: np.ndarray, probe_order: np.ndarray) -> np.ndarray:
        is_filled = minima != UINT64_MAX
        for row in np.flatnonzero(~is_filled.all(axis=1)):
            minima[row] = minima[
                row, probe_order[is_filled[row]].min(axis=0) % self.bins
            ]
        return minima

    def _pack(self, minima: np.ndarray) -> list[bytes]:
        # Rehash with a per-bin seed so that random collisions stay independent when many bins share one donor.
        low_bits = (
            mix64(minima ^ derive_seeds(self.seed + 2, self.bins)) & (2**self.bits - 1)
        ).astype(np.uint8)
        packed = (
            low_bits.reshape(len(minima), -1, len(self._shifts)) << self._shifts
        ).sum(axis=2, dtype=np.uint8)
        return [row.tobytes() for row in packed]

    def _unpack(self, fingerprints: pa.Array) -> np.ndarray:
        num_bytes = self.bins * self.bits // 8
        packed = b"".join(
            fingerprints.fill_null(bytes(num_bytes))
            .cast(pa.binary(num_bytes))
            .to_pylist()
        )
        bin_values = (np.frombuffer(packed, np.uint8)[:, None] >> self._shifts) & (
            2**self.bits - 1
        )
        return bin_values.reshape(len(fingerprints), self.bins)

    @property
    def _shifts(self) -> np.ndarray:
        return np.arange(0, 8, self.bits, dtype=np.uint8)
