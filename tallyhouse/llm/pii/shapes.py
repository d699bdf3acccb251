"""Format-preserving character substitution."""

import hmac
import re
import string
import unicodedata
from collections.abc import Sequence

# Vowels and consonants of the Latin, Cyrillic and Greek alphabets.
_LETTER_CLASSES = {
    "LATIN": ("aeiou", "bcdfghjklmnprstvwz"),
    "CYRILLIC": ("аеиоуыэюя", "бвгджзклмнпрстфхцчш"),
    "GREEK": ("αεηιουω", "βγδζθκλμνξπρστφχψ"),
}
# Matches a non-ASCII digit, in Python and RE2 syntax respectively.
_OTHER_DIGIT = re.compile(r"[^\D0-9]")
OTHER_DIGIT_HINT = r"[^\P{Nd}0-9]"


class KeyedDice:
    """A deterministic HMAC-based PRNG seeded by a secret and a context. Reproducing its output requires the secret."""

    def __init__(self, secret: bytes, *context: object):
        self._secret = secret
        self._state = repr(context).encode()
        self._pool = 0

    def about(self, *context: object) -> "KeyedDice":
        """Return a new generator with the same secret and the given context."""
        return KeyedDice(self._secret, *context)

    def below(self, bound: int) -> int:
        if self._pool < bound << 32:
            self._state = hmac.digest(self._secret, self._state, "sha256")
            self._pool = int.from_bytes(self._state)
        self._pool, result = divmod(self._pool, bound)
        return result

    def choice(self, options: Sequence):
        return options[self.below(len(options))]


def script_of(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]


def randomize_preserving_format(text: str, rng: KeyedDice) -> str:
    """Replace digits with random digits, and letters with random lowercase letters of the same script.

    Vowels map to vowels and consonants to consonants, so words stay pronounceable. Punctuation is preserved.
    """
    return "".join(
        rng.choice(_get_replacement_chars(char)) if char.isalnum() else char
        for char in text
    )


def _get_replacement_chars(char: str) -> Sequence[str]:
    if char in string.digits:
        return string.digits
    script = script_of(char)
    if script in _LETTER_CLASSES:
        vowels, consonants = _LETTER_CLASSES[script]
        return (
            vowels
            if unicodedata.normalize("NFD", char)[0].lower() in vowels
            else consonants
        )
    block = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    category = unicodedata.category(char)
    return [
        other
        for other in block
        if unicodedata.category(other) == category and script_of(other) == script
    ]


def in_case_of(original: str, text: str) -> str:
    """Apply the capitalisation of ``original`` to ``text`` by position, or throughout if ``original`` is uppercase."""
    if original.isupper():
        return text.upper()
    return "".join(
        char.upper() if original[i : i + 1].isupper() else char
        for i, char in enumerate(text)
    )


def in_layout_of(original: str, replacement: str) -> str:
    """Replace the last alphanumeric characters of ``original`` with ``replacement``, preserving separators."""
    result = list(original)
    remaining = list(replacement)
    for i in reversed(range(len(original))):
        if remaining and original[i].isalnum():
            result[i] = remaining.pop()
    return "".join(result)


def to_ascii_digits(text: str) -> str:
    """Convert non-ASCII digits to ASCII, preserving character offsets."""
    return (
        text
        if text.isascii()
        else _OTHER_DIGIT.sub(lambda digit: str(int(digit[0])), text)
    )


def restore_digit_script(original: str, text: str) -> str:
    """Convert the digits in ``text`` to the script used by the digits in ``original``."""
    if not (digit := _OTHER_DIGIT.search(original)):
        return text
    zero_codepoint = ord(digit[0]) - int(digit[0])
    return text.translate(
        {ord("0") + value: zero_codepoint + value for value in range(10)}
    )
