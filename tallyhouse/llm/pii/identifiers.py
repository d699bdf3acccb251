"""Detection patterns and surrogate generators for structured PII."""

import ipaddress
import string
from collections.abc import Callable
from dataclasses import dataclass

import regex

from tallyhouse.llm.pii.shapes import (
    KeyedDice,
    in_case_of,
    in_layout_of,
    randomize_preserving_format,
)


@dataclass(frozen=True)
class Identifier:
    """Detection and replacement rules for one entity type.

    ``hint`` is a cheap RE2 prefilter that matches every text containing such an entity. ``pattern`` finds mentions,
    and ``value`` normalises a mention, returning None for a false positive. ``invent`` generates a surrogate; its
    ``relaxed`` flag loosens the format once values in the original format are exhausted. ``spell`` formats a
    surrogate to match the original mention.
    """

    hint: str
    pattern: regex.Pattern
    value: Callable[[str], str | None]
    invent: Callable[[str, KeyedDice, bool], str]
    spell: Callable[[str, str], str]


def _extract_digits(mention: str) -> str:
    return "".join(filter(str.isdigit, mention))


def _luhn_check_digit(payload: str) -> str:
    total = sum(
        sum(divmod(int(digit) * (2 - i % 2), 10))
        for i, digit in enumerate(reversed(payload))
    )
    return str(-total % 10)


def _parse_card(mention: str) -> str | None:
    number = _extract_digits(mention)
    return number if _luhn_check_digit(number[:-1]) == number[-1] else None


def _generate_card(number: str, rng: KeyedDice, relaxed: bool) -> str:
    payload = number[0] + randomize_preserving_format(number[1:-1], rng)
    return payload + _luhn_check_digit(payload)


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(char, 36)) for char in account + country + '00')) % 97:02d}"


def _parse_iban(mention: str) -> str | None:
    iban = mention.replace(" ", "")
    return (
        iban
        if len(iban) >= 15 and _iban_check_digits(iban[:2], iban[4:]) == iban[2:4]
        else None
    )


def _generate_iban(iban: str, rng: KeyedDice, relaxed: bool) -> str:
    account = randomize_preserving_format(iban[4:], rng).upper()
    return iban[:2] + _iban_check_digits(iban[:2], account) + account


def _generate_email(address: str, rng: KeyedDice, relaxed: bool) -> str:
    """Generate a surrogate address, mapping each domain consistently and preserving the top-level domain."""
    user, _, domain = address.rpartition("@")
    name, _, tld = domain.rpartition(".")
    return f"{randomize_preserving_format(user + '0' * 6 * relaxed, rng)}@{randomize_preserving_format(name, rng.about('domain', domain))}.{tld}"


def _parse_phone(mention: str) -> str | None:
    """Normalise to the last ten digits without country code or trunk prefix, so that different formats match."""
    national = _extract_digits(
        regex.sub(r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)", "", mention)
    ).lstrip("0")
    return national[-10:] if 7 <= len(national) <= 13 else None


def _generate_phone(number: str, rng: KeyedDice, relaxed: bool) -> str:
    return str(2 + rng.below(8)) + randomize_preserving_format(number[1:], rng)


def _generate_ssn(number: str, rng: KeyedDice, relaxed: bool) -> str:
    if relaxed:
        return randomize_preserving_format(number, rng)
    return f"{1 + rng.below(665):03d}{1 + rng.below(99):02d}{1 + rng.below(9999):04d}"


def _parse_ipv4(mention: str) -> str | None:
    octets = [int(octet) for octet in mention.split(".")]
    return ".".join(map(str, octets)) if max(octets) < 256 else None


def _generate_ipv4(address: str, rng: KeyedDice, relaxed: bool) -> str:
    by_length = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
    return ".".join(
        str(rng.choice(range(256) if relaxed else by_length[len(octet)]))
        for octet in address.split(".")
    )


def _parse_ipv6(mention: str) -> str | None:
    try:
        return ipaddress.IPv6Address(mention).compressed
    except ValueError:
        return None


def _generate_ipv6(address: str, rng: KeyedDice, relaxed: bool) -> str:
    network, *groups = address.split(":")
    widths = [4 if relaxed and group else len(group) for group in groups]
    random_groups = (
        f"{rng.choice(range(16 ** (width - 1), 16**width)):x}" if width else ""
        for width in widths
    )
    return ":".join([network, *random_groups])


def _generate_secret(secret: str, rng: KeyedDice, relaxed: bool) -> str:
    """Generate a surrogate secret, preserving each character's class. Hexadecimal input stays hexadecimal."""
    n_letters = 6 if all(char in string.hexdigits for char in secret) else 26
    char_classes = (
        string.digits,
        string.ascii_lowercase[:n_letters],
        string.ascii_uppercase[:n_letters],
    )
    class_by_char = {
        char: char_class for char_class in char_classes for char in char_class
    }
    return "".join(
        rng.choice(class_by_char.get(char, char)) for char in secret + "0" * 6 * relaxed
    )


def _secret(mention: str) -> str | None:
    return (
        mention
        if len(mention) >= 16
        and any(map(str.isalnum, mention))
        or _extract_digits(mention)
        else None
    )


def _generate_street_address(address: str, rng: KeyedDice, relaxed: bool) -> str:
    """Generate a surrogate address, preserving the street type and avoiding a leading zero in the house number."""
    parts = _STREET_WORD.split(address + " 000000" * relaxed)
    parts[::2] = [randomize_preserving_format(part, rng) for part in parts[::2]]
    return regex.sub(r"\b0", "1", "".join(parts))


def _format_unchanged(mention: str, value: str) -> str:
    return value


_SECRET_NAMES = r"(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)"
_SECRET_PREFIXES = (
    r"(?:AKIA|ASIA|AIza|gh[pousr]_|xox[baprs]-|sk_live_|sk_test_|Bearer )"
)
_ASSIGNMENT = r"""["']?[ \t]*[:=][ \t]*"""
_KEY_CHAR = r"[A-Za-z0-9_+/-]"

# Scripts in which words can adjoin a number or address without a space. Set subtraction requires ``regex.V1``.
_UNSPACED_SCRIPT_CHAR = r"[\p{Han}\p{scx=Hiragana}\p{Katakana}\p{Hangul}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
_WORD, _LETTER, _IN_MAILBOX = (
    f"[{chars}--{_UNSPACED_SCRIPT_CHAR}]" for chars in (r"\w", r"\p{L}", r"[\w.+\-]")
)
_UNSPACED_WORD_CHAR = rf"[\w&&{_UNSPACED_SCRIPT_CHAR}]"
_NOT_IN_NUMBER = f"(?<!{_WORD}|[0-9][.-])"
_NUMBER_ENDS = f"(?!{_WORD}|[.-][0-9])"

# Street types in English, German, French and Spanish, and the prepositions that link them to the street name.
_ENGLISH_STREET = "(?:Street|Avenue|Road|Lane|Boulevard)"
_GERMAN_STREET = "(?:straße|strasse|gasse|allee)"
_FRENCH_STREET = "(?:rue|avenue|boulevard)"
_SPANISH_STREET = "(?:Calle|Avenida)"
_STREET_PREPOSITION = "(?: de la| del| des| de| du)?"
_STREET_WORD = regex.compile(
    rf"(?i)(\b(?:{_FRENCH_STREET}|{_SPANISH_STREET}){_STREET_PREPOSITION}\b|\b{_ENGLISH_STREET}\b|{_GERMAN_STREET}\b)"
)
_PROPER = r"\p{Lu}\p{Ll}{1,30}"
_HOUSE = "(?!(?:19|20)[0-9]{2})[1-9][0-9]{0,3}[A-Za-z]?"

# When mentions overlap, the type listed first takes precedence.
IDENTIFIERS = {
    "email": Identifier(
        "@",
        regex.compile(
            rf"(?:(?<!{_IN_MAILBOX})[.+-]*+\K{_IN_MAILBOX}++|(?<!{_UNSPACED_WORD_CHAR}){_UNSPACED_WORD_CHAR}++)"
            rf"@(?:[\w-]{{1,63}}+\.){{1,16}}(?:{_LETTER}{{2,24}}(?!{_LETTER})|{_UNSPACED_WORD_CHAR}{{2}})",
            regex.V1,
        ),
        str.lower,
        _generate_email,
        in_case_of,
    ),
    "secret": Identifier(
        f"{_SECRET_NAMES}{_ASSIGNMENT}|{_SECRET_PREFIXES}{_KEY_CHAR}{{16}}",
        regex.compile(
            rf"""{_SECRET_NAMES}{_ASSIGNMENT}(?:["']\K[!#-&(-~]{{8,}}+(?=["'])|\K(?={_KEY_CHAR}*[0-9]){_KEY_CHAR}{{8,}})"""
            rf"|\b(?=AKIA|{_SECRET_PREFIXES}{_KEY_CHAR}*[0-9]){_SECRET_PREFIXES}\K{_KEY_CHAR}{{16,}}(?:\.{_KEY_CHAR}{{8,}})*"
        ),
        _secret,
        _generate_secret,
        _format_unchanged,
    ),
    "iban": Identifier(
        "[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        regex.compile(
            rf"(?<!{_WORD})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z]?[0-9][A-Z0-9]{{0,2}})?(?!{_WORD})",
            regex.V1,
        ),
        _parse_iban,
        _generate_iban,
        in_layout_of,
    ),
    "card": Identifier(
        "[0-9]{4}[ -]?[0-9]{4}",
        regex.compile(
            rf"{_NOT_IN_NUMBER}(?:[0-9]{{13,19}}|[0-9]{{4}}([ -])(?:[0-9]{{4}}\1[0-9]{{4}}\1[0-9]{{4}}"
            rf"|[0-9]{{6}}\1[0-9]{{4,5}})){_NUMBER_ENDS}",
            regex.V1,
        ),
        _parse_card,
        _generate_card,
        in_layout_of,
    ),
    "ipv4": Identifier(
        r"[0-9]\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]",
        regex.compile(
            rf"(?<!{_WORD}|[0-9]\.)[0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{3}}(?!{_WORD}|\.[0-9])",
            regex.V1,
        ),
        _parse_ipv4,
        _generate_ipv4,
        _format_unchanged,
    ),
    "ipv6": Identifier(
        "[0-9A-Fa-f]{4}::?[0-9A-Fa-f]",
        regex.compile(
            rf"(?<!{_WORD}|:)(?=[23Ff])[0-9A-Fa-f]{{4}}(?:::?[0-9A-Fa-f]{{1,4}}){{1,7}}(?!:?{_WORD})",
            regex.V1,
        ),
        _parse_ipv6,
        _generate_ipv6,
        in_case_of,
    ),
    "ssn": Identifier(
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        regex.compile(
            rf"{_NOT_IN_NUMBER}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_NUMBER_ENDS}", regex.V1
        ),
        _extract_digits,
        _generate_ssn,
        in_layout_of,
    ),
    "phone": Identifier(
        r"\+[0-9]|[0-9]{3}[ .-][0-9]{4}",
        regex.compile(
            rf"{_NOT_IN_NUMBER}(?:\+?1[ .-]?)?(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])"
            rf"[0-9]{{3}}[ .-][0-9]{{4}}{_NUMBER_ENDS}"
            rf"|(?<!{_WORD})\+[0-9](?:[ .()-]{{0,2}}[0-9]){{7,14}}(?!{_WORD})",
            regex.V1,
        ),
        _parse_phone,
        _generate_phone,
        in_layout_of,
    ),
    "street_address": Identifier(
        f" {_ENGLISH_STREET}|{_GERMAN_STREET} [1-9]| {_FRENCH_STREET} |{_SPANISH_STREET} ",
        regex.compile(
            rf"{_NOT_IN_NUMBER}(?:{_HOUSE}(?: {_PROPER}){{1,3}} {_ENGLISH_STREET}"
            rf"|{_PROPER}{_GERMAN_STREET} {_HOUSE}"
            rf"|{_HOUSE},? {_FRENCH_STREET}{_STREET_PREPOSITION}(?:[ -]{_PROPER}){{1,3}}"
            rf"|{_SPANISH_STREET}{_STREET_PREPOSITION}(?: {_PROPER}){{1,3}},? {_HOUSE}){_NUMBER_ENDS}",
            regex.V1,
        ),
        str.lower,
        _generate_street_address,
        in_case_of,
    ),
}
