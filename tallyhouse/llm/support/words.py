"""Vectorized tokenization of text batches into arrays of word hashes.

A word is a case-insensitive run of letters, digits and combining marks. In scripts that are written without
spaces, each character is a word.
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from tallyhouse.llm.support.hashing import GOLDEN_GAMMA, mix64

_GAP, _LETTER, _SYMBOL, _IDEOGRAPH = range(4)
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR")
_WINDOW_CHARS = 2**17
_SPACE = re.compile(r"\s|\Z")


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened tokens for a batch of texts. The tokens of text ``i`` are at ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are code point offsets; subtract ``origins[i]`` to get positions within text ``i``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray


def split_words(texts: Sequence[str], symbols: bool = False) -> TokenizedTexts:
    """Tokenize the texts and hash each token. If ``symbols`` is set, each run of punctuation is also a token."""
    windows = _tokenize_in_windows("\n".join(texts) + "\n", symbols)
    hashes, starts, ends = map(np.concatenate, zip(*windows))
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    return TokenizedTexts(
        hashes, starts, ends, np.searchsorted(starts, text_offsets), text_offsets
    )


def _tokenize_in_windows(
    text: str, symbols: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield token hashes, starts and ends in windows that end at whitespace, to keep intermediate arrays small."""
    window_start = 0
    while window_start < len(text):
        window_end = _SPACE.search(text, window_start + _WINDOW_CHARS).end()
        char_classes, char_hashes = _classify_code_points(
            np.frombuffer(text[window_start:window_end].encode("utf-32-le"), np.uint32),
            symbols,
        )
        boundaries = np.flatnonzero(
            (np.diff(char_classes, prepend=np.int8(_GAP)) != 0)
            | (char_classes == _IDEOGRAPH)
        )
        token_indices = np.flatnonzero(char_classes[boundaries])
        starts = boundaries[token_indices]
        ends = boundaries[token_indices + 1]
        yield _polynomial_hashes(
            char_hashes, starts
        ), starts + window_start, ends + window_start
        window_start = window_end


def _classify_code_points(
    code_points: np.ndarray, symbols: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each code point's character class and case-insensitive hash. Separators hash to 0."""
    alphabet = [*range(128), *np.unique(code_points[code_points > 127]).tolist()]
    char_classes = np.zeros(alphabet[-1] + 1, np.int8)
    char_hashes = np.zeros(alphabet[-1] + 1, np.uint64)
    char_classes[alphabet] = [_classify_char(chr(code), symbols) for code in alphabet]
    char_hashes[alphabet] = mix64(
        np.array([_casefold_code(chr(code)) for code in alphabet], np.uint64)
    ) * (char_classes[alphabet] != _GAP)
    code_points = code_points.astype(np.intp)
    return char_classes.take(code_points), char_hashes.take(code_points)


def _classify_char(char: str, symbols: bool) -> int:
    if unicodedata.category(char)[0] not in "LMN":
        return _SYMBOL if symbols and not char.isspace() else _GAP
    return (
        _LETTER
        if char.isascii()
        or not unicodedata.name(char, "").startswith(_UNSPACED_SCRIPTS)
        else _IDEOGRAPH
    )


def _casefold_code(char: str) -> int:
    folded = char.casefold()
    return ord(folded if len(folded) == 1 else char.lower()[0]) + 1


def _polynomial_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute the polynomial hash of each segment between ``starts``, normalized to be independent of its offset."""
    powers = np.full(len(values), GOLDEN_GAMMA, np.uint64).cumprod()
    aligned = (
        np.add.reduceat(values * powers, starts) * powers[len(values) - 1 - starts]
    )
    return mix64(aligned * pow(GOLDEN_GAMMA, -len(values), 2**64))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of every word n-gram, indexed by the position of its first word."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_ngrams]
    return mix64(combined)


def hash_shingles(
    texts: Sequence[str], shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word shingles, including duplicates, and the per-text offsets.

    Every text has at least one shingle: short texts are padded, and texts with no words are hashed verbatim.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    pad_lengths = np.maximum(shingle_size - word_counts, 0)
    pad_values = np.zeros(len(texts), np.uint64)
    for i in np.flatnonzero(word_counts == 0):
        pad_values[i] = xxhash.xxh64_intdigest(texts[i].encode())
    padded = np.insert(
        words.hashes,
        np.repeat(words.bounds[1:], pad_lengths),
        np.repeat(pad_values, pad_lengths),
    )
    cross_text_indices = np.cumsum(word_counts + pad_lengths)[:-1, None] - np.arange(
        1, shingle_size
    )
    return np.delete(
        hash_ngrams(padded, shingle_size), cross_text_indices.ravel()
    ), lengths_to_offsets(word_counts + pad_lengths - shingle_size + 1)


def count_hashes_per_text(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct hashes in ascending order, their counts, and the updated per-text offsets."""
    sorted_hashes = hashes.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        sorted_hashes[start:end].sort()
    is_run_start = np.ones(len(sorted_hashes) + 1, bool)
    is_run_start[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        sorted_hashes[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
