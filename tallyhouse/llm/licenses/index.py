"""An inverted index from winnowed fingerprints to their offsets in the templates (Schleimer et al., "Winnowing").

Only templates are winnowed; every word n-gram of a document is looked up. This guarantees a hit for any shared passage
of at least ``NGRAM_SIZE + WINNOW_WINDOW_SIZE - 1`` words, and for any shorter template that appears in full.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.support.hashing import HashLookup
from tallyhouse.llm.support.words import TokenizedTexts, hash_ngrams

NGRAM_SIZE = 3
WINNOW_WINDOW_SIZE = 4


class Hit(NamedTuple):
    """A fingerprint match between word ``offset`` of a template and word ``diagonal + offset`` of a text."""

    diagonal: int
    offset: int


def winnow(ngram_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of each sliding window's minimum hash, taking the rightmost on ties."""
    windows = sliding_window_view(ngram_hashes, min(window, len(ngram_hashes)))[:, ::-1]
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows.argmin(axis=1)
    )


class FingerprintIndex:
    """An inverted index built from each template's word hashes. Templates are identified by their input position."""

    def __init__(self, templates: Sequence[np.ndarray]):
        postings = defaultdict(list)
        self.fingerprint_counts = []
        self._gram_sizes = sorted({min(NGRAM_SIZE, len(words)) for words in templates})
        for template_index, words in enumerate(templates):
            ngram_hashes = hash_ngrams(words, min(NGRAM_SIZE, len(words)))
            offsets = winnow(ngram_hashes, WINNOW_WINDOW_SIZE).tolist()
            self.fingerprint_counts.append(len(offsets))
            for offset in offsets:
                postings[int(ngram_hashes[offset])].append((template_index, offset))
        fingerprints = sorted(postings)
        self._lookup = HashLookup(np.array(fingerprints, np.uint64))
        self._postings = [postings[fingerprint] for fingerprint in fingerprints]

    def hits(self, tokenized: TokenizedTexts) -> Iterator[tuple[int, int, list[Hit]]]:
        """Yield the text index, template index and hits (sorted by diagonal) of each pair that shares a fingerprint."""
        hits_by_pair = defaultdict(list)
        for ngram_size in self._gram_sizes:
            positions, fingerprints = self._lookup.find(
                hash_ngrams(tokenized.hashes, ngram_size)
            )
            text_indices = (
                np.searchsorted(tokenized.bounds, positions, side="right") - 1
            )
            local_positions = positions - tokenized.bounds[text_indices]
            for text_index, position, fingerprint in zip(
                text_indices.tolist(), local_positions.tolist(), fingerprints.tolist()
            ):
                for template_index, offset in self._postings[fingerprint]:
                    hits_by_pair[text_index, template_index].append(
                        Hit(position - offset, offset)
                    )
        return (
            (text_index, template_index, sorted(hits))
            for (text_index, template_index), hits in hits_by_pair.items()
        )
