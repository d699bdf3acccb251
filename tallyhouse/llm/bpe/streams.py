"""Incremental BPE encoder and decoder. Chunked input gives the same result as whole input, wherever it is split."""

import codecs
import re
from array import array
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import regex

from tallyhouse.llm.bpe.merges import VectorizedMerger, MergeList, MergeTransducer
from tallyhouse.llm.bpe.vocabulary import Vocabulary, byte_alphabet

CACHED_WORDS = 2**17
_LONGEST_CACHED_WORD = 32
# NFC composition never crosses the start of a character that is neither a mark nor a Hangul vowel or final consonant.
_LAST_STARTER = regex.compile(
    r"(?r)[^\p{M}\p{Hangul_Syllable_Type=V}\p{Hangul_Syllable_Type=T}]"
)
# Two characters of lookahead determine a word boundary. Matching a run of letters, digits or symbols can resume from
# its last four characters.
_SPLIT_LOOKAHEAD, _RUN_CONTEXT = 2, 4


def _pack_ids(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


class _WordCache(dict):
    """Cache of packed token ids for recent complete words. Keys that are already packed ids are returned unchanged."""

    def __init__(self, merges: MergeList):
        super().__init__()
        self._transducer = MergeTransducer(merges)
        self._lockstep = VectorizedMerger(merges)

    def __missing__(self, word: str | bytes) -> bytes:
        if isinstance(word, bytes):
            return word
        packed = _pack_ids(self._transducer.feed(word.encode(), ends_word=True))
        if len(word) <= _LONGEST_CACHED_WORD:
            self._make_room()
            self[word] = packed
        return packed

    def learn(self, words: set[str | bytes]) -> None:
        """Encode and cache all short uncached words in one batch, which is several times faster than one by one."""
        self._make_room()
        uncached = (
            word for word in words if word not in self and isinstance(word, str)
        )
        new_words = [word for word in uncached if len(word) <= _LONGEST_CACHED_WORD]
        tokens, token_offsets = self._lockstep.apply(list(map(str.encode, new_words)))
        packed = tokens.tobytes()
        byte_offsets = (token_offsets * tokens.itemsize).tolist()
        self.update(
            zip(new_words, [packed[start:end] for start, end in pairwise(byte_offsets)])
        )

    def ids(self, words: Iterable[str | bytes]) -> array:
        return array("i", b"".join(map(self.__getitem__, words)))

    def _make_room(self) -> None:
        if len(self) >= CACHED_WORDS:
            self.clear()


class Encoder:
    """Incrementally encodes text as token ids. A ``final`` chunk resets it for the next text.

    Between chunks it buffers a possible special token prefix, one character with its combining marks, a few
    characters of the last word, and the merge transducer's window.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._splitter = vocabulary.splitter
        self._special_ids = vocabulary.specials
        specials_by_length = sorted(vocabulary.specials, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, specials_by_length)) or '(?!)'})"
        )
        self._longest_special = max(map(len, specials_by_length), default=0)
        self._whole_words = _WordCache(vocabulary.merges)
        self._open_word = MergeTransducer(vocabulary.merges)
        self._raw = self._normalised = ""

    @property
    def held_back(self) -> int:
        """The number of buffered characters and bytes not yet emitted as tokens."""
        return len(self._raw) + len(self._normalised) + len(self._open_word.pending)

    def feed(self, text: str, final: bool = False) -> array:
        return self._whole_words.ids(self._settle(text, final))

    def feed_many(self, pieces: Iterable[tuple[str, bool]]) -> list[array]:
        """Encode a batch of chunks. Faster than calling ``feed`` on each, but holds all their words in memory."""
        chunk_segments = [self._settle(text, final) for text, final in pieces]
        self._whole_words.learn(set().union(*chunk_segments))
        return list(map(self._whole_words.ids, chunk_segments))

    def _settle(self, text: str, final: bool) -> list[str | bytes]:
        """Return the segments that later input cannot change.

        Each segment is either a complete word or the packed ids of a special token or partial word.
        """
        segments = []
        *complete_parts, tail = self._specials.split(self._raw + text)
        for plain_text, special_token in zip(complete_parts[::2], complete_parts[1::2]):
            segments += self._settle_plain(plain_text, final=True)
            segments.append(_pack_ids([self._special_ids[special_token]]))
        stable_end = len(tail)
        if not final:
            starter = _LAST_STARTER.search(
                tail, 0, max(len(tail) - self._longest_special, 0)
            )
            stable_end = starter.start() if starter else 0
        self._raw = tail[stable_end:]
        return segments + self._settle_plain(tail[:stable_end], final)

    def _settle_plain(self, text: str, final: bool) -> list[str | bytes]:
        text = self._normalised + self._splitter.normalise(text)
        words = self._splitter.split(text)
        pending_start, pending_word = len(text), ""
        while words and not final:
            start = text.rfind(words[-1], 0, pending_start)
            if start + len(words[-1]) + _SPLIT_LOOKAHEAD <= len(text):
                break
            pending_start, pending_word = start, words.pop()

        if words and self._open_word.pending:
            words[0] = _pack_ids(
                self._open_word.feed(words[0].encode(), ends_word=True)
            )
        if prefix := pending_word[:-_RUN_CONTEXT]:
            words.append(
                _pack_ids(self._open_word.feed(prefix.encode(), ends_word=False))
            )
        self._normalised = text[pending_start + len(prefix) :]
        return words


class Decoder:
    """Incrementally decodes token ids to text. A ``final`` chunk resets it for the next text. Unknown ids are skipped.

    Each token is a byte string, and an incremental UTF-8 decoder emits characters as they become complete. It buffers
    at most three bytes and replaces invalid sequences with U+FFFD.

    If the tokenizer file defines no decoder, the output is the raw token strings joined by spaces. ``readable`` returns
    the decoded text instead, with a space at the end of each word.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        self._spaced = not (readable or vocabulary.decodes_bytes)
        char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}
        self._pieces = np.full(max(vocabulary.spellings) + 1, b"", object)
        for token_id, token in vocabulary.spellings.items():
            if self._spaced or token in vocabulary.specials:
                self._pieces[token_id] = b" " * self._spaced + token.encode()
            else:
                stem = token.removesuffix(vocabulary.word_end) if readable else token
                self._pieces[token_id] = bytes(
                    map(char_to_byte.__getitem__, stem)
                ) + b" " * (stem != token)
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._begun = False

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        data = b"".join(
            self._pieces[ids[(ids >= 0) & (ids < len(self._pieces))]].tolist()
        )
        leading_space = self._spaced and not self._begun
        self._begun = not final and (self._begun or bool(data))
        return self._characters.decode(data[leading_space:], final)
