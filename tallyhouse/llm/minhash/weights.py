"""TF-IDF weights for word shingles, based on exact corpus-wide document frequencies.

A shingle's weight in a text is ``(1 + ln tf) * (1 + ln(N / df))``, normalized so that a shingle occurring once in the
corpus has weight 1. Document frequencies are looked up in one of two ways, both giving the same weight:

- The most common shingles (fewer than ``max_common``) are stored in a lookup table available to every task.
- The rest are counted in a shuffle, which is then free of hot keys. Each text is joined with the counts of the
  shingles it shares with other texts.

Duplicating a text lowers the weights of its shingles, while those around a changed word stay rare. To keep a few edits
from outweighing a heavily duplicated text, short runs of rarer shingles are assigned the IDF of the surrounding text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhouse.llm.support.hashing import HashLookup, hash_to_bucket
from tallyhouse.llm.support.staging import stage_compacted
from tallyhouse.llm.support.tasks import (
    get_shuffle_partitions,
    aggregate_counters,
    iter_text_chunks,
)
from tallyhouse.llm.support.words import (
    lengths_to_offsets,
    count_hashes_per_text,
    hash_shingles,
)

SHINGLES_PER_SLICE = 2**20
_MIN_SLICES = 64
_COUNTERS_PER_COMMON_SHINGLE = 4
# A run is the segment of a text's sorted shingles, excluding common ones, that falls in one slice of the hash range.
_RUN_DTYPE = np.dtype(
    [("id", "<i8"), ("text_hash", "<i8"), ("start", "<i4"), ("length", "<i4")]
)
_TEXT_HASH = "xxhash64(text) AS text_hash"


@dataclass(frozen=True)
class WeightedSets:
    """Distinct shingles and weights for a batch of texts. Text ``i`` is at ``bounds[i]:bounds[i+1]``, in hash order."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @property
    def masses(self) -> np.ndarray:
        """Total shingle weight of each text."""
        return np.add.reduceat(self.weights, self.bounds[:-1])

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return zip(
            np.split(self.hashes, self.bounds[1:-1]),
            np.split(self.weights, self.bounds[1:-1]),
        )


class ShingleWeights:
    """Converts texts to TF-IDF weighted shingle sets.

    ``documents`` is the corpus size, and ``holders`` gives the document frequencies of the sorted ``common_hashes``.
    A run of fewer than ``passage_shingles`` shingles is treated as an edit, and its IDF is capped at that of the
    surrounding text.
    """

    def __init__(
        self,
        shingle_words: int,
        documents: int,
        common_hashes: np.ndarray,
        holders: np.ndarray,
        passage_shingles: int,
    ):
        self._shingle_words = shingle_words
        self._passage = passage_shingles
        self._documents = max(documents, 1)
        self._common = HashLookup(common_hashes)
        self._common_idfs = self._relative_idfs(holders)

    def __call__(
        self, texts: pa.Array, shared_counts: pa.Array
    ) -> Iterator[WeightedSets]:
        """Yield weighted sets per chunk of texts. ``shared_counts`` is the column added by ``with_shared_counts``."""
        chunk_start = 0
        for chunk in iter_text_chunks(texts):
            sequence, offsets = hash_shingles(chunk, self._shingle_words)
            hashes, term_freqs, bounds = count_hashes_per_text(sequence, offsets)
            idfs = np.ones(len(hashes))
            common_idx, lookup_idx = self._common.find(hashes)
            idfs[common_idx] = self._common_idfs[lookup_idx]
            rare_idx = np.delete(np.arange(len(hashes)), common_idx)
            positions, doc_freqs = _unpack_shared_counts(
                shared_counts.slice(chunk_start, len(chunk)),
                np.searchsorted(rare_idx, bounds[:-1]),
            )
            idfs[rare_idx[positions]] = self._relative_idfs(doc_freqs)
            chunk_start += len(chunk)
            smoothed_idfs = _smooth_edit_weights(
                WeightedSets(hashes, idfs, bounds), sequence, offsets, self._passage
            )
            yield WeightedSets(hashes, (1 + np.log(term_freqs)) * smoothed_idfs, bounds)

    def _relative_idfs(self, holders: np.ndarray) -> np.ndarray:
        return (1 + np.log(self._documents / holders)) / (1 + np.log(self._documents))


def _smooth_edit_weights(
    sets: WeightedSets, sequence: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Return, for each shingle, the largest minimum weight over all windows of ``window_size`` shingles containing it.

    ``sequence[offsets[i]:offsets[i+1]]`` holds the shingles of text ``i`` in document order. A text shorter than
    ``window_size`` is treated as a single window.
    """
    min_weights = np.minimum.reduceat(sets.weights, sets.bounds[:-1])
    smoothed = np.repeat(min_weights, np.diff(sets.bounds))
    needs_smoothing = (
        min_weights < np.maximum.reduceat(sets.weights, sets.bounds[:-1])
    ) & (np.diff(offsets) >= window_size)
    if not needs_smoothing.any():
        return smoothed
    spans = zip(
        sets.bounds[:-1][needs_smoothing],
        sets.bounds[1:][needs_smoothing],
        offsets[:-1][needs_smoothing],
        offsets[1:][needs_smoothing],
    )
    positions = np.concatenate(
        [
            lo + sets.hashes[lo:hi].searchsorted(sequence[start:end])
            for lo, hi, start, end in spans
        ]
    )
    text_idx = np.repeat(
        np.flatnonzero(needs_smoothing), np.diff(offsets)[needs_smoothing]
    )
    window_mins = _rolling_extreme(np.minimum, sets.weights[positions], window_size)
    window_mins[text_idx[: len(window_mins)] != text_idx[window_size - 1 :]] = 0
    np.maximum.at(
        smoothed,
        positions,
        _rolling_extreme(np.maximum, np.pad(window_mins, window_size - 1), window_size),
    )
    return smoothed


def _rolling_extreme(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the rolling minimum or maximum over ``window_size`` consecutive values."""
    covered = 1
    while step := min(covered, window_size - covered):
        values = ufunc(values[:-step], values[step:])
        covered = covered + step
    return values


def fit_weights(
    docs: DataFrame, shingle_words: int, max_common: int, passage_shingles: int = 1
) -> tuple[ShingleWeights, DataFrame]:
    """Compute shingle document frequencies over ``docs``, which must have ``id`` and ``text`` columns.

    Returns the fitted weights and the counts table to pass to ``with_shared_counts``.

    The first scan counts shingles in a fixed number of hash buckets. A shingle can only be common if its bucket count
    is high enough, so the second scan computes exact counts for just those candidates. The third counts the rest.
    """
    texts = docs.select("text")
    num_counters = _COUNTERS_PER_COMMON_SHINGLE * max_common

    def iter_counter_indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield np.full(batch.num_rows, num_counters)
        for chunk in iter_text_chunks(batch["text"]):
            yield hash_to_bucket(hash_shingles(chunk, shingle_words)[0], num_counters)

    counters, (num_docs,) = np.split(
        aggregate_counters(texts, iter_counter_indices, num_counters + 1),
        [num_counters],
    )
    common_threshold = max(counters.sum() / max_common, 1.0)
    hot_bucket_mask = docs.sparkSession.sparkContext.broadcast(
        counters > common_threshold
    )

    def count_common_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidate_hashes = [np.empty(0, np.uint64)]
            for chunk in iter_text_chunks(batch["text"]):
                hashes, offsets = hash_shingles(chunk, shingle_words)
                candidate_idx = np.flatnonzero(
                    hot_bucket_mask.value[hash_to_bucket(hashes, num_counters)]
                )
                candidate_hashes.append(
                    count_hashes_per_text(
                        hashes[candidate_idx], np.searchsorted(candidate_idx, offsets)
                    )[0]
                )
            distinct_hashes, doc_freqs = np.unique(
                np.concatenate(candidate_hashes), return_counts=True
            )
            yield pa.record_batch(
                {"shingle": distinct_hashes.view(np.int64), "holders": doc_freqs}
            )

    by_shingle = texts.mapInArrow(
        count_common_candidates, "shingle BIGINT, holders BIGINT"
    ).groupBy("shingle")
    common_counts = (
        by_shingle.agg(F.sum("holders").alias("holders"))
        .filter(col("holders") > float(common_threshold))
        .toArrow()
    )
    hashes = common_counts["shingle"].to_numpy().view(np.uint64)
    doc_freqs = common_counts["holders"].to_numpy()
    order = np.argsort(hashes)
    num_slices = max(-(-int(counters.sum()) // SHINGLES_PER_SLICE), _MIN_SLICES)
    shared_counts = _count_shared_shingles(
        docs, shingle_words, hashes[order], num_slices
    )
    return (
        ShingleWeights(
            shingle_words, num_docs, hashes[order], doc_freqs[order], passage_shingles
        ),
        shared_counts,
    )


def with_shared_counts(docs: DataFrame, shared_counts: DataFrame) -> DataFrame:
    """Add ``shared`` to the fitted documents: document frequencies of shingles that are neither common nor unique."""
    return (
        docs.selectExpr("*", _TEXT_HASH)
        .join(shared_counts, ["id", "text_hash"], "left")
        .drop("text_hash")
    )


def _count_shared_shingles(
    docs: DataFrame, shingle_words: int, common_hashes: np.ndarray, num_slices: int
) -> DataFrame:
    """Count non-common shingles per hash range slice, shuffling them as one packed row per batch and slice."""
    common_broadcast = docs.sparkSession.sparkContext.broadcast(common_hashes)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        common_lookup = HashLookup(common_broadcast.value)
        return (
            _partition_shingles(batch, shingle_words, common_lookup, num_slices)
            for batch in batches
            if batch.num_rows
        )

    packed = docs.selectExpr("id", _TEXT_HASH, "text").mapInArrow(
        partition_batches, "slice BIGINT, shingles BINARY, runs BINARY"
    )
    by_slice = packed.repartition(
        get_shuffle_partitions(docs.sparkSession), "slice"
    ).groupBy("slice")
    counts = by_slice.applyInArrow(
        _count_slice, "id BIGINT, text_hash BIGINT, start INT, holders BINARY"
    )
    shared_expr = expr("sort_array(collect_set(struct(start, holders))) AS shared")
    return stage_compacted(counts.groupBy("id", "text_hash").agg(shared_expr))


def _partition_shingles(
    batch: pa.RecordBatch,
    shingle_words: int,
    common_lookup: HashLookup,
    num_slices: int,
) -> pa.RecordBatch:
    sets = [
        count_hashes_per_text(*hash_shingles(chunk, shingle_words))
        for chunk in iter_text_chunks(batch["text"])
    ]
    hashes = np.concatenate([chunk_hashes for chunk_hashes, _, _ in sets])
    row_idx = np.repeat(
        np.arange(batch.num_rows),
        np.concatenate([np.diff(bounds) for _, _, bounds in sets]),
    )
    common_idx = common_lookup.find(hashes)[0]
    hashes = np.delete(hashes, common_idx)
    row_idx = np.delete(row_idx, common_idx)
    slice_ids = hash_to_bucket(hashes, num_slices)
    order = np.argsort(slice_ids.astype(np.min_scalar_type(num_slices)), kind="stable")
    run_offsets = np.flatnonzero(
        np.diff((row_idx * num_slices + slice_ids)[order], prepend=-1)
    )
    first_idx = order[run_offsets]
    runs = np.empty(len(run_offsets), _RUN_DTYPE)
    for name in ("id", "text_hash"):
        runs[name] = batch[name].to_numpy()[row_idx[first_idx]]
    runs["start"] = (
        first_idx - lengths_to_offsets(np.bincount(row_idx))[row_idx[first_idx]]
    )
    runs["length"] = np.diff(run_offsets, append=len(order))
    nonempty_slices, run_counts = np.unique(slice_ids[first_idx], return_counts=True)
    packed = _pack_values(hashes[order], np.bincount(slice_ids)[nonempty_slices])
    return pa.record_batch(
        {
            "slice": nonempty_slices,
            "shingles": packed,
            "runs": _pack_values(runs, run_counts),
        }
    )


def _count_slice(rows: pa.Table) -> pa.Table:
    """Return per-shingle document frequencies (``holders``) for each run with at least one shared shingle."""
    hashes = np.frombuffer(b"".join(rows["shingles"].to_pylist()), np.uint64)
    runs = np.frombuffer(b"".join(rows["runs"].to_pylist()), _RUN_DTYPE)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    doc_freqs = counts[inverse]
    lengths = runs["length"]
    has_shared = np.maximum.reduceat(doc_freqs, lengths_to_offsets(lengths)[:-1]) > 1
    run_keys = {name: runs[name][has_shared] for name in ("id", "text_hash", "start")}
    return pa.table(
        run_keys
        | {
            "holders": _pack_values(
                doc_freqs[np.repeat(has_shared, lengths)], lengths[has_shared]
            )
        }
    )


def _pack_values(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive segments of ``values`` with the given ``lengths`` into an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def _unpack_shared_counts(
    shared_counts: pa.Array, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack shingle positions and document frequencies. Positions for text ``i`` start at ``text_offsets[i]``."""
    relative_starts, packed_counts = shared_counts.flatten().flatten()
    doc_freqs = np.frombuffer(
        b"".join(packed_counts.to_numpy(zero_copy_only=False)), np.int64
    )
    lengths = pc.binary_length(packed_counts).to_numpy() // doc_freqs.itemsize
    run_starts = (
        np.repeat(text_offsets, shared_counts.value_lengths().fill_null(0).to_numpy())
        + relative_starts.to_numpy()
    )
    return (
        np.repeat(run_starts - lengths_to_offsets(lengths)[:-1], lengths)
        + np.arange(len(doc_freqs)),
        doc_freqs,
    )
