"""Load a byte-level BPE tokenizer from a Hugging Face ``tokenizers`` JSON file."""

import json
import re
import unicodedata
from dataclasses import dataclass
from pathlib import Path

import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from tallyhouse.llm.bpe.merges import MergeList

# The two pre-tokenization patterns that support streaming: one keeps whitespace, the other drops it.
WORD_WITH_SPACE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}
_SPLIT_BARE = {
    "type": "Split",
    "pattern": {"Regex": BARE_WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_NFC = {"type": "NFC"}
_LOWERCASE = {"type": "Lowercase"}
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_SPECIAL_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_NON_LATIN1_CHAR = regex.compile(r"[^\x00-\xff]")
# Code points up to the end of the Currency Symbols block cover nearly all alphabets and their punctuation.
_FAST_PATH_CHARS = "".join(map(chr, range(0x20D0)))
_NON_FAST_PATH_CHAR = re.compile(f"[^\\x00-{_FAST_PATH_CHARS[-1]}]")
_CHARACTER_CLASS = re.compile(r"\[.*?]|\\p\{\w+}|\\[sS]")


def byte_alphabet() -> list[str]:
    """Return the character representing each byte in a token: itself if printable, else the next from U+0100 on."""
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


class WordSplitter:
    """Normalizes text and splits it into words.

    Unicode versions differ between libraries. Text with a character newer than Unicode 3.2 therefore falls back to
    ``tokenizers``, which is slower but is the reference implementation.
    """

    def __init__(self, pattern: str, use_nfc: bool, lowercase: bool):
        self._compose = use_nfc
        self._lowercase = lowercase
        self._pattern = regex.compile(pattern)
        self._alphabetic_pattern = _compile_fast_pattern(pattern)
        self._defining_split = pre_tokenizers.Split(
            Regex(pattern), "removed", invert=True
        )

    def normalise(self, text: str) -> str:
        needs_fallback = _has_post_unicode_3_2_chars(text)
        if self._compose:
            text = (
                normalizers.NFC().normalize_str(text)
                if needs_fallback
                else unicodedata.normalize("NFC", text)
            )
        if self._lowercase:
            # Lowercasing is per character, so a capital sigma never becomes a final sigma.
            text = (
                normalizers.Lowercase().normalize_str(text)
                if needs_fallback
                else text.replace("Σ", "σ").lower()
            )
        return text

    def split(self, text: str) -> list[str]:
        if _has_post_unicode_3_2_chars(text):
            return [word for word, _ in self._defining_split.pre_tokenize_str(text)]
        return (
            self._pattern
            if _NON_FAST_PATH_CHAR.search(text)
            else self._alphabetic_pattern
        ).findall(text)


def _compile_fast_pattern(pattern: str) -> re.Pattern:
    """Compile ``pattern`` with its character classes expanded, which matches much faster than Unicode properties."""

    def expand_class(class_match: re.Match) -> str:
        return (
            f"[{re.escape(''.join(regex.findall(class_match[0], _FAST_PATH_CHARS)))}]"
        )

    return re.compile(_CHARACTER_CLASS.sub(expand_class, pattern))


def _has_post_unicode_3_2_chars(text: str) -> bool:
    return not text.isascii() and "Cn" in map(
        unicodedata.ucd_3_2_0.category, set(_NON_LATIN1_CHAR.findall(text))
    )


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary and its tokenizer settings.

    ``spellings`` maps each id to its token string as stored in the file. ``decodes_bytes`` is true if the file defines
    a decoder.
    """

    spellings: dict[int, str]
    specials: dict[str, int]
    word_end: str
    merges: MergeList
    splitter: WordSplitter
    decodes_bytes: bool


def load_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer file, which only the driver needs access to. Raise ``ValueError`` for unsupported settings."""
    spec = json.loads(Path(path).read_text("utf-8"))
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    pre_tokenizer_steps = _get_steps(spec["pre_tokenizer"])
    for step in pre_tokenizer_steps:
        step.pop("trim_offsets", None)
    drops_whitespace = pre_tokenizer_steps == [
        _SPLIT_BARE,
        _BYTE_LEVEL | {"use_regex": False},
    ]
    # Collapsing whitespace is a no-op when the pre-tokenizer drops it anyway.
    normalizer_steps = [
        step
        for step in _get_steps(spec["normalizer"])
        if not (drops_whitespace and step == _COLLAPSE_SPACE)
    ]
    support_checks = {
        "model": model["type"] == "BPE" and not any(map(model.get, _MODEL_OPTIONS)),
        "pre_tokenizer": drops_whitespace
        or pre_tokenizer_steps == [_BYTE_LEVEL | {"use_regex": True}],
        "normalizer": normalizer_steps
        in ([], [_NFC], [_LOWERCASE], [_NFC, _LOWERCASE]),
        "decoder": [step["type"] for step in _get_steps(spec["decoder"])]
        in ([], ["ByteLevel"]),
        "added_tokens": not any(
            token[flag] for token in added_tokens for flag in _SPECIAL_TOKEN_OPTIONS
        ),
    }
    if unsupported := [
        component
        for component, is_supported in support_checks.items()
        if not is_supported
    ]:
        raise ValueError(f"{path} has an unsupported {' and '.join(unsupported)}")

    token_to_id = model["vocab"]
    word_end = model["end_of_word_suffix"] or ""
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    return Vocabulary(
        spellings={
            token_id: token
            for token, token_id in (token_to_id | special_tokens).items()
        },
        specials=special_tokens,
        word_end=word_end,
        merges=MergeList(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in merge_pairs
            ],
            inner=[token_to_id[char] for char in byte_alphabet()],
            last=[token_to_id[char + word_end] for char in byte_alphabet()],
        ),
        splitter=WordSplitter(
            BARE_WORD_PATTERN if drops_whitespace else WORD_WITH_SPACE_PATTERN,
            _NFC in normalizer_steps,
            _LOWERCASE in normalizer_steps,
        ),
        decodes_bytes=spec["decoder"] is not None,
    )


def _get_steps(component: dict | None) -> list[dict]:
    """Return the steps of a normalizer, pre-tokenizer or decoder, which may be absent, a single step or a sequence."""
    if component and component["type"] == "Sequence":
        return (
            component.get("normalizers")
            or component.get("pretokenizers")
            or component.get("decoders")
            or []
        )
    return [component] if component else []
