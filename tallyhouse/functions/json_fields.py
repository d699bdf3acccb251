"""Strict parsing of external JSON objects, preserving each field's JSON type and exact value.

Spark can return any JSON value as a string, but that conflates strings with numbers and nulls with missing fields, and
loses numeric precision. Values are therefore tagged before parsing: a string gets an ``s`` prefix, and a number or null
becomes an array containing its source text. Tagging never changes whether the input is valid JSON.
"""

from collections.abc import Sequence

from tallyhouse.functions.sql import literal

STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'malformed')"

# Each match starts where the previous one ended and skips whole strings, so nothing inside a string is tagged.
_STRING_TAIL = r"""(?:[^"\\]++|\\.)*+""" + '"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|"{_STRING_TAIL}(?=\s*+:))*+)"({_STRING_TAIL})'
_NEXT_NUMBER_OR_NULL = rf'\G((?:[^"\dn-]++|"{_STRING_TAIL})*+)({_NUMBER}|null)'
_TAGGED_NUMBER = r'^\["(-?)(\d++)\.?(\d*+)[eE]?([+-]?\d*+)"\]\z'
_BIGINT_DIGITS = 19


def tag_json_values(text: str) -> str:
    """Add type tags to the JSON values in ``text``, as the other functions in this module expect."""
    strings_tagged = (
        f"""regexp_replace({text}, {literal(_NEXT_STRING_VALUE)}, '$1"s$2')"""
    )
    return f"""regexp_replace({strings_tagged}, {literal(_NEXT_NUMBER_OR_NULL)}, '$1["$2"]')"""


def parse_object(text: str, fields: Sequence[str]) -> str:
    """Parse the output of ``tag_json_values`` into a struct whose ``content`` holds ``fields``.

    Missing fields are null, and duplicate keys take the last value.
    """
    schema = f"content STRUCT<{', '.join(f'{name}: STRING' for name in fields)}>, malformed STRING"
    return f"""from_json(concat('{{"content":', {text}, '}}'), '{schema}', {STRICT_JSON})"""


def is_single_object(text: str, parsed: str) -> str:
    """Check that ``text`` is exactly one JSON object. ``parsed`` is its ``parse_object`` result.

    Spark's parser ignores anything after the first value. No trailing content is valid both inside an object and
    inside a one-element array, so the text must parse in both wrappers.
    """
    is_single_value = f"json_array_length(concat('[', {text}, ']')) <=> 1"
    return f"({parsed}.malformed IS NULL AND {parsed}.content IS NOT NULL AND {is_single_value})"


def extract_string(field: str) -> str:
    """Return the field's value if it is a JSON string, otherwise null."""
    return f"IF(startswith({field}, 's'), substring({field}, 2), NULL)"


def extract_integer(field: str) -> str:
    """Return the field as a BIGINT if it is a whole number or a string of digits, otherwise null.

    A number is rebuilt from its digits: strip leading and trailing zeros, then append the zeros implied by the decimal
    point and exponent. It is never converted to floating point, so precision loss cannot corrupt an id.
    """
    sign, int_part, frac_part, exponent = (
        f"regexp_extract({field}, {literal(_TAGGED_NUMBER)}, {n})" for n in range(1, 5)
    )
    digits = f"concat({int_part}, {frac_part})"
    exponent_value = f"IF({exponent} = '', 0L, try_cast({exponent} AS INT))"
    num_zeros = f"{exponent_value} + length({int_part}) - length(trim(TRAILING '0' FROM {digits}))"
    expanded = (
        f"concat({sign}, trim(BOTH '0' FROM {digits}), repeat('0', int({num_zeros})))"
    )
    return rf"""try_cast(CASE
        WHEN {field} RLIKE r'^s-?\d++\z' THEN substring({field}, 2)
        WHEN {digits} RLIKE r'^0++\z' THEN '0'
        WHEN {num_zeros} >= 0 AND {num_zeros} < {_BIGINT_DIGITS} THEN {expanded}
    END AS BIGINT)"""
