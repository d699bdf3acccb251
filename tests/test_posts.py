"""Tests for validating and storing call outcomes. All requests, valid and invalid, are synthetic."""

import json
import random
import re
from datetime import UTC, date, datetime
from fractions import Fraction

from tallyhouse.operators.posts import validate_posts
from tallyhouse.plans import tables
from tallyhouse.sources.exports import CALL_OUTCOMES, CALL_POSTS
from tests.building import raw

RECEIVED_AT = datetime(2026, 9, 2, 12, tzinfo=UTC)
VALID_BODY = json.dumps(
    {"customer_id": 7, "seller": "Ana", "status": "sold", "queue_date": "2026-08-31"}
)


def valid_body_with(field: str, value: str) -> str:
    """Return the valid request body with a field appended. A duplicate field overrides the original."""
    return f'{VALID_BODY[:-1]}, "{field}": {value}}}'


def make_raw_posts(spark, bodies: dict):
    return raw(
        spark,
        CALL_POSTS,
        *(
            {"post_id": post_id, "received_at": RECEIVED_AT, "body": body}
            for post_id, body in bodies.items()
        ),
    )


def validate_bodies(spark, bodies) -> dict:
    results = sorted(
        validate_posts(make_raw_posts(spark, dict(enumerate(bodies)))).collect()
    )
    return dict(zip(bodies, results, strict=True))


def test_body_must_be_single_strict_json_object(spark):
    trailing = [
        VALID_BODY + suffix
        for suffix in (
            " x",
            "}",
            "]",
            ",",
            VALID_BODY,
            ', "more": 1',
            ", 2",
            "]}",
            "}]",
        )
    ]
    lenient = [
        VALID_BODY.replace('"', "'"),
        VALID_BODY[:-1] + ",}",
        "/**/" + VALID_BODY,
        "\N{BYTE ORDER MARK}" + VALID_BODY,
    ]
    bad_values = [
        valid_body_with("extra", value)
        for value in ("NaN", "01", '"a\nb"', '"\\q"', "[1,", "+1", "tru")
    ]
    bodies = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        f"[{VALID_BODY}]",
        VALID_BODY[:-1],
        *trailing,
        *lenient,
        *bad_values,
    ]
    assert {
        body: row.errors for body, row in validate_bodies(spark, bodies).items()
    } == {body: ["body"] for body in bodies}


def test_errors_list_each_invalid_field(spark):
    non_strings = ["null", "true", "[]", '{"a": 1}']
    too_large = [str(2**63), f'"{2**63}"', "1e999", "1e19"]
    invalid_values = {
        "customer_id": [
            *non_strings,
            "12.5",
            '"+7"',
            '" 7"',
            '"7\\n"',
            '"7.0"',
            '""',
            *too_large,
        ],
        "seller": [*non_strings, '""', "17"],
        "status": [*non_strings, '"Sold"', '"sold "'],
        "note": [*non_strings, "0", json.dumps("😀" * 501)],
        "queue_date": [
            *non_strings,
            '"2026-02-30"',
            '"31/08/2026"',
            '"2026-8-31"',
            "20260831",
        ],
    }
    expected = {
        valid_body_with(field, value): [field]
        for field, values in invalid_values.items()
        for value in values
    }
    expected["{}"] = ["customer_id", "queue_date", "seller", "status"]
    expected[VALID_BODY.replace("seller", "Seller")] = ["seller"]
    results = validate_bodies(spark, expected)
    assert {body: row.errors for body, row in results.items()} == expected
    decoded = {
        (row.accepted, row.customer_id, row.seller, row.note)
        for row in results.values()
    }
    assert decoded == {(False, None, None, None)}


def test_accepted_fields_are_decoded(spark):
    expected_ids = {
        '"-007"': -7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        "100.0": 100,
        "1e3": 1000,
    }
    results = validate_bodies(
        spark, [valid_body_with("customer_id", value) for value in expected_ids]
    )
    assert [row.customer_id for row in results.values()] == list(expected_ids.values())

    bodies = [
        valid_body_with("note", json.dumps("😀" * 500)),
        f" {VALID_BODY}\n",
        valid_body_with("device", '{"status": "online"}'),
    ]
    long_note, padded, nested = validate_bodies(spark, bodies).values()
    assert long_note.note == "😀" * 500
    assert (padded.note, padded.queue_date, padded.errors, nested.status) == (
        "",
        date(2026, 8, 31),
        [],
        "sold",
    )


def test_body_cannot_override_audit_fields(spark):
    (row,) = validate_bodies(
        spark, [valid_body_with("recorded_by", '"someone else"')]
    ).values()
    assert (row.recorded_by, row.recorded_at.timestamp()) == (
        "local",
        RECEIVED_AT.timestamp(),
    )


def reference_validation_errors(body: str) -> list[str]:
    def reject_constant(constant: str):
        raise ValueError(constant)

    def is_valid_id(value) -> bool:
        is_integer_string = isinstance(value, str) and re.fullmatch("-?[0-9]+", value)
        is_whole_number = type(value) in (int, float) and value % 1 == 0
        return (
            bool(is_integer_string or is_whole_number)
            and -(2**63) <= int(value) < 2**63
        )

    def is_iso_date(value) -> bool:
        try:
            return date.fromisoformat(value).isoformat() == value
        except (TypeError, ValueError):
            return False

    try:
        request = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return ["body"]
    if not isinstance(request, dict):
        return ["body"]
    note = request.get("note", "")
    seller = request.get("seller")
    field_checks = {
        "customer_id": is_valid_id(request.get("customer_id")),
        "note": isinstance(note, str) and len(note) <= 500,
        "queue_date": is_iso_date(request.get("queue_date")),
        "seller": isinstance(seller, str) and seller != "",
        "status": request.get("status")
        in ("sold", "thinking", "not_interested", "no_answer"),
    }
    return [field for field, is_valid in field_checks.items() if not is_valid]


def test_fuzzed_requests_match_reference_validator(spark):
    rng, bodies = random.Random(4), set()
    for _ in range(6000):
        body = list(
            valid_body_with("note", '"é \\u00e9", "device": {"sizes": [1.5e3, null]}')
        )
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(body) + 1)
            body[start : start + rng.randint(0, 2)] = rng.choices(
                "{}[]\",:\\-+.0e9 \t\0\x0cu'/", k=rng.randint(0, 1)
            )
        bodies.add("".join(body))
    assert {
        body: row.errors for body, row in validate_bodies(spark, bodies).items()
    } == {b: reference_validation_errors(b) for b in bodies}


def test_customer_id_is_never_rounded(spark):
    rng = random.Random(5)
    numbers = {
        "9007199254740993e0",
        "1.00000000000000000001e0",
        "0e0",
        "-0.0",
        "922337203685477580.7E+1",
        "1e-400",
    }
    numbers |= {
        f"{rng.choice(['', '-'])}{rng.randrange(10 ** rng.randint(1, 20))}"
        f"{rng.choice(['', '.0', '.50', '.001'])}{rng.choice(['', 'e0', 'E1', 'e+3', 'e-1', 'e18', 'e002'])}"
        for _ in range(1000)
    }
    exact_values = {
        valid_body_with("customer_id", number): Fraction(number) for number in numbers
    }
    expected = {
        body: value if value % 1 == 0 and -(2**63) <= value < 2**63 else None
        for body, value in exact_values.items()
    }
    assert {
        body: row.customer_id for body, row in validate_bodies(spark, expected).items()
    } == expected


def test_pathological_values_invalidate_only_their_field_without_failing_job(spark):
    values = [
        "[" * 900 + "]" * 900,
        "9" * 5000,
        "1e-999999999",
        '{"a": 1, "a": 2}',
        json.dumps("x\n" * 10**6),
    ]
    values.append(json.dumps([1, "a", None] * 50_000))
    expected = {
        valid_body_with(field, value): [field]
        for field in ("customer_id", "note")
        for value in values
    }
    expected |= {valid_body_with("unknown", value): [] for value in values}
    expected |= {
        valid_body_with("note", f'{value}, "note": "ok"'): [] for value in values
    }
    expected |= {
        valid_body_with("note", fragment * 50_000): ["body"]
        for fragment in ("[", '"', '\\"', "1 ")
    }
    assert [row.errors for row in validate_bodies(spark, expected).values()] == list(
        expected.values()
    )
