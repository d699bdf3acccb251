"""Incremental application of BPE merges to a word that arrives in chunks.

How far back new input can affect earlier tokens depends only on the merge list (Berglund and van der Merwe,
"Formalizing BPE Tokenization"). Tokens further back than this lookahead are final.
"""

from collections.abc import Mapping, Sequence
from itertools import repeat

import numpy as np

from tallyhouse.llm.support.hashing import HashLookup, mix64
from tallyhouse.llm.support.words import lengths_to_offsets

_NO_MERGE_RANK = 2**30


def compute_lookahead(
    merges: Sequence[tuple[int, int, int]], token_lengths: Mapping[int, int]
) -> int:
    """Return the number of bytes that must follow a token to guarantee that further input cannot change it.

    ``merges`` are (left, right, merged) tokens in priority order. Apply them in that order to a text and to any
    extension of it, and track the boundary of the two tokenizations' common prefix. A merge shifts the boundary only if
    its left and right tokens straddle it, and then by the left token's length. ``max_shift`` maps each token to how far
    the boundary can have shifted while that token directly follows it.
    """
    max_shift, used_tokens = {}, set()
    for left, right, merged in merges:
        if merged in used_tokens:
            raise ValueError(
                f"token {merged} is merged further before it is made, so no lookahead is known to suffice"
            )
        used_tokens.update((left, right))
        max_shift[left] = max(
            max_shift.get(left, 0), token_lengths[left] + max_shift.get(right, 0)
        )
        max_shift[merged] = max(max_shift.get(merged, 0), max_shift[left])
    return max(max_shift.values(), default=0)


class MergeList:
    """BPE merges over token ids. ``inner`` and ``last`` map each byte to its word-internal and word-final token."""

    def __init__(
        self,
        merges: Sequence[tuple[int, int, int]],
        inner: Sequence[int],
        last: Sequence[int],
    ):
        self.ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self.merged = [merged for _, _, merged in merges]
        self.inner, self.last = inner, last
        self.lengths = dict.fromkeys([*inner, *last], 1)
        for left, right, merged in merges:
            self.lengths[merged] = self.lengths.setdefault(
                left, 0
            ) + self.lengths.setdefault(right, 0)
        self.lookahead = compute_lookahead(merges, self.lengths)

    def apply(self, data: bytes, ends_word: bool = True) -> list[int]:
        """Repeatedly merge the highest-priority pair (leftmost on ties) until no merge applies."""
        tokens = [self.inner[byte] for byte in data]
        if ends_word:
            tokens[-1] = self.last[data[-1]]
        get_rank = self.ranks.get
        ranks = [
            *map(get_rank, zip(tokens, tokens[1:]), repeat(_NO_MERGE_RANK)),
            _NO_MERGE_RANK,
        ]
        while (min_rank := min(ranks)) != _NO_MERGE_RANK:
            idx = ranks.index(min_rank)
            tokens[idx] = merged = self.merged[min_rank]
            del tokens[idx + 1], ranks[idx]
            if idx:
                ranks[idx - 1] = get_rank((tokens[idx - 1], merged), _NO_MERGE_RANK)
            if idx + 1 < len(tokens):
                ranks[idx] = get_rank((merged, tokens[idx + 1]), _NO_MERGE_RANK)
        return tokens


class VectorizedMerger:
    """Vectorized ``MergeList.apply`` for a batch of complete words. Each iteration applies one merge per word."""

    def __init__(self, merges: MergeList):
        keys = _hash_pairs(*np.array(list(merges.ranks), np.int64).reshape(-1, 2).T)
        order = np.argsort(keys)
        self._pairs = HashLookup(keys[order])
        self._ranks = np.fromiter(merges.ranks.values(), np.int64)[order]
        self._merged = np.array(merges.merged, np.int32)
        self._inner, self._last = np.array([merges.inner, merges.last], np.int32)

    def apply(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated tokens of all words and the offsets of the word boundaries."""
        sizes = np.fromiter(map(len, words), np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        offsets = lengths_to_offsets(sizes)
        tokens = self._inner[data]
        last_idx = offsets[1:] - 1
        tokens[last_idx] = self._last[data[last_idx]]

        # ``active`` indexes the tokens of unfinished words; ``ranks`` holds the rank of the pair starting at each one.
        active = np.arange(len(tokens))
        ranks = self._ranks_of(tokens, np.roll(tokens, -1))
        ranks[last_idx] = _NO_MERGE_RANK
        removed = np.zeros(len(tokens), bool)
        while len(active):
            active_offsets = lengths_to_offsets(sizes)
            min_ranks, idx = np.divmod(
                np.minimum.reduceat(
                    ranks * len(active) + np.arange(len(active)), active_offsets[:-1]
                ),
                len(active),
            )
            can_merge = min_ranks < _NO_MERGE_RANK
            idx = idx[can_merge]
            tokens[active[idx]], removed[active[idx + 1]], ranks[idx] = (
                self._merged[min_ranks[can_merge]],
                True,
                _NO_MERGE_RANK,
            )
            left_pair_idx = idx[idx > active_offsets[:-1][can_merge]] - 1
            right_pair_idx = idx[idx + 2 < active_offsets[1:][can_merge]]
            ranks[left_pair_idx] = self._ranks_of(
                tokens[active[left_pair_idx]], tokens[active[left_pair_idx + 1]]
            )
            ranks[right_pair_idx] = self._ranks_of(
                tokens[active[right_pair_idx]], tokens[active[right_pair_idx + 2]]
            )
            keep_mask = np.repeat(can_merge, sizes)
            keep_mask[idx + 1] = False
            active = active[keep_mask]
            ranks = ranks[keep_mask]
            sizes = sizes[can_merge] - 1
        return tokens[~removed], lengths_to_offsets(~removed)[offsets]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = np.full(len(left), _NO_MERGE_RANK)
        found, idx = self._pairs.find(_hash_pairs(left, right))
        ranks[found] = self._ranks[idx]
        return ranks


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left.astype(np.uint64) << 32 | right.astype(np.uint64))


class MergeTransducer:
    """Consumes the bytes of successive words and emits each token as soon as a full window confirms it is stable.

    It buffers at most ``window`` bytes, regardless of word length.
    """

    def __init__(self, merges: MergeList):
        self._merges = merges
        self.window = 2 * merges.lookahead + max(merges.lengths.values())
        self.pending = b""

    def feed(self, data: bytes, ends_word: bool) -> list[int]:
        merges, tokens = self._merges, []
        data, offset = self.pending + data, 0
        # Require a byte beyond the window, so the window's last byte cannot be word-final.
        while len(data) - offset > self.window:
            stable_end = offset + self.window - merges.lookahead
            for token in merges.apply(
                data[offset : offset + self.window], ends_word=False
            ):
                if offset + merges.lengths[token] > stable_end:
                    break
                tokens.append(token)
                offset += merges.lengths[token]
        self.pending = b"" if ends_word else data[offset:]
        return tokens + merges.apply(data[offset:]) if ends_word else tokens
