"""Tests for PII pseudonymisation. All names, addresses, numbers and credentials are synthetic."""

import re
import time

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.pii.names import GIVEN_NAMES, PersonNames
from tallyhouse.llm.pii.shapes import script_of
from tallyhouse.llm.pii.surrogates import find_all_mentions, pseudonymise
from tallyhouse.llm.tables import read_table
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_documents,
    random_text,
    make_documents_with_ids,
    with_conflicting_columns,
)

SECRET = b"for the tests"
NAMES = PersonNames(GIVEN_NAMES, SECRET)
# Each example is (PII kind, preceding text, mention).
EXAMPLES = [
    ("email", "", "Jo.Bloggs-7@mail3.example.com"),
    ("email", "", "иван@пример.рф"),
    ("phone", "", "+1 (555) 555-0134"),
    ("phone", "", "212.555.0188"),
    ("phone", "", "+44 20 7946 0958"),
    ("card", "", "4111111111111111"),
    ("card", "", "5500-0000-0000-0004"),
    ("card", "", "3782 822463 10005"),
    ("iban", "", "DE89 3704 0044 0532 0130 00"),
    ("iban", "", "GB82WEST12345698765432"),
    ("ssn", "", "078-05-1120"),
    ("ipv4", "", "203.0.113.42"),
    ("ipv6", "", "2001:db8::8a2e:370:7334"),
    ("secret", 'token = "', "0123456789abcdef0123456789abcdef01234567"),
    ("secret", "AKIA", "IOSFODNN7EXAMPLE"),
    ("email", "", "用户@例子.中国"),
    ("street_address", "", "221B Upper Quill Street"),
    ("street_address", "", "Federstraße 12a"),
    ("street_address", "", "7, rue de la Plume"),
    ("street_address", "", "Calle del Tintero, 40"),
]


def pseudonymise_texts(spark, texts, secret=SECRET) -> list[str]:
    return [
        row.text
        for row in sorted(pseudonymise(make_documents(spark, texts), secret).collect())
    ]


def shape(text: str) -> str:
    return re.sub(r"[^\W_]", "x", text)


def test_surrogates_are_valid_and_preserve_format_for_each_kind(spark):
    texts = [f'See {prefix}{mention}", and more.' for _, prefix, mention in EXAMPLES]
    rows = sorted(pseudonymise(make_documents(spark, texts), SECRET).collect())
    for (kind, _, mention), text, row in zip(EXAMPLES, texts, rows, strict=True):
        start = text.index(mention)
        end = start + len(mention)
        assert list(map(tuple, row.replacements)) == [(kind, start, end)]
        assert (row.text[:start], row.text[end:], shape(row.text)) == (
            text[:start],
            text[end:],
            shape(text),
        )
        assert mention not in row.text
        assert [match[:3] for match in find_all_mentions([row.text], NAMES)[0]] == [
            (start, end, kind)
        ]


def test_no_false_positives_on_text_resembling_pii():
    texts = [
        "Order 4111111111111112 of 2026-08-31 at 12:30:45, version 1.2.3.4.5, 999.1.1.1, 3.14159265358979",
        "DE00 3704 0044 0532 0130 00 costs 1,234,567.89; the token: expired; user@localhost; std::vector",
        "Anna said that Rome is far. Anna Anna Anna. The Bearer authentication_scheme",
        "In 2008 Wall Street fell; Federstraße is 3 km long; chapter 2.5 Silk Road; سنة ٢٠٢٦ و ٣٤٥ صفحة",
    ]
    assert find_all_mentions(texts, NAMES) == [[], [], [], []]


def test_detects_adjacent_mentions_separately():
    text = "+1 (843) 555-7672 198.51.100.7 4111111111111111 5500000000000004 a.1@b.example.com!! +1 (212) 555-0100 12"
    (matches,) = find_all_mentions([text], NAMES)
    assert [kind for _, _, kind, _ in matches] == [
        "phone",
        "ipv4",
        "card",
        "card",
        "email",
        "phone",
    ]


def test_surrogates_are_consistent_across_documents_and_formats(spark):
    original = "bo@example.org 4111111111111111 212-555-0188 al@example.org"
    first, second = pseudonymise_texts(
        spark, [original, "BO@EXAMPLE.ORG|4111 1111 1111 1111|+1 (212) 555-0188"]
    )
    email, card, phone, other_email = first.split()
    spaced_card = " ".join(re.findall("....", card))
    assert second.split("|") == [
        email.upper(),
        spaced_card,
        f"+1 ({phone[:3]}) {phone[4:]}",
    ]
    assert email != other_email and email.split("@")[1] == other_email.split("@")[1]
    assert (
        pseudonymise_texts(spark, [original])
        == [first]
        != pseudonymise_texts(spark, [original], b"another key")
    )


def test_numeric_surrogates_preserve_script_and_match_across_scripts(spark):
    original = "+44 20 7946 0958, 4111 1111 1111 1111"
    digit_maps = [
        str.maketrans("0123456789", digits)
        for digits in ("٠١٢٣٤٥٦٧٨٩", "०१२३४५६७८९", "０１２３４５６７８９")
    ]
    surrogate, *variants = pseudonymise_texts(
        spark, [original, *map(original.translate, digit_maps)]
    )
    assert "7946 0958" not in surrogate and "4111 1111" not in surrogate
    assert variants == list(map(surrogate.translate, digit_maps))


def test_detects_mentions_in_cjk_text_without_spaces():
    ascii_examples = [
        (kind, mention)
        for kind, prefix, mention in EXAMPLES
        if mention.isascii() and not prefix
    ]
    for kind, mention in ascii_examples:
        for prefix, suffix in [
            ("请联系", "谢谢" * 20),
            ("サーバー", "です。"),
            ("번호는", "입니다"),
        ]:
            (standalone_match,), matches = find_all_mentions(
                [mention, prefix + mention + suffix], NAMES
            )
            assert matches == [
                (len(prefix), len(prefix + mention), kind, standalone_match[3])
            ]


def test_email_containing_name_reuses_name_surrogate(spark):
    texts = [
        "Mary Quill",
        "mary.quill@example.org",
        "Mary_Quill77@example.org",
        "sales.desk@example.org",
    ]
    name, email, numbered_email, role_email = pseudonymise_texts(spark, texts)
    domain = role_email.partition("@")[2]
    assert (
        name != "Mary Quill" and domain != "example.org" and "sales" not in role_email
    )
    assert email == f"{name.lower().replace(' ', '.')}@{domain}"
    assert re.fullmatch(rf"{name.replace(' ', '_')}\d\d@{domain}", numbered_email)


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Mary Quill met Dr. John Quill. Then Mary and QUILL left.",
        "Анна Иванова и Сергей Иванов",
        "Νίκος Παππάς",
    ]
    english, russian, greek = (
        re.findall(r"\w+", text) for text in pseudonymise_texts(spark, texts)
    )
    female_name, surname, _, _, male_name, *_ = english
    assert english == [
        female_name,
        surname,
        "met",
        "Dr",
        male_name,
        surname,
        "Then",
        female_name,
        "and",
        surname.upper(),
        "left",
    ]
    assert (
        russian[1] == russian[4] + "а"
        and russian[4].endswith("ов")
        and greek[1].endswith("άς")
    )
    given_names = [
        name.lower()
        for name in (female_name, male_name, russian[0], russian[3], greek[0])
    ]
    assert [GIVEN_NAMES[name] for name in given_names] == [
        "female",
        "male",
        "female",
        "male",
        "male",
    ]
    assert [
        set(map(script_of, "".join(words))) for words in (english, russian, greek)
    ] == [
        {"LATIN"},
        {"CYRILLIC"},
        {"GREEK"},
    ]
    surrogates = [
        female_name,
        male_name,
        surname,
        russian[0],
        russian[3],
        russian[4],
        *greek,
    ]
    originals = ["Mary", "John", "Quill", "Анна", "Сергей", "Иванов", "Νίκος", "Παππάς"]
    assert all(
        surrogate != original
        for surrogate, original in zip(surrogates, originals, strict=True)
    )


def test_surrogate_does_not_collide_with_standalone_given_name(spark):
    colliding_name = NAMES.successors["mary"].title()
    (text,) = pseudonymise_texts(spark, [f"Mary Quill met {colliding_name}"])
    surrogate, _, _, other_surrogate = text.split()
    assert (
        surrogate == colliding_name != other_surrogate
        and GIVEN_NAMES[other_surrogate.lower()] == "female"
    )


@pytest.mark.parametrize("addresses, in_form", [(3000, 2990), (7000, 2000)])
def test_surrogates_stay_unique_when_format_preserving_values_are_scarce(
    spark, addresses, in_form
):
    texts = [".".join(f"{number:04d}") for number in range(addresses)]
    surrogates = pseudonymise_texts(spark, texts + texts[:1] * 3000)
    assert len(set(surrogates)) == addresses and set(surrogates).isdisjoint(texts)
    assert set(surrogates[addresses:]) == {surrogates[0]}
    assert sum(len(address) == 7 for address in surrogates[:addresses]) > in_form


@pytest.mark.parametrize(
    "piece",
    [
        "a",
        "1",
        "1.",
        "a@",
        "a.",
        "Mr ",
        "Anna ",
        "token=",
        "ghp_",
        "ff:",
        "+1 ",
        "AB12 ",
        "中",
        "٣",
        "Calle ",
    ],
)
def test_repetitive_text_is_scanned_in_linear_time(piece):
    start_time = time.process_time()
    find_all_mentions(
        [
            f"{piece * 50_000} {' '.join(prefix + mention for _, prefix, mention in EXAMPLES)} Mr Quill"
        ],
        NAMES,
    )
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 200_000)
    rows = [
        (None, "a@example.org"),
        (1, None),
        (2, ""),
        (3, f"{long_text} a@example.org"),
        *[(4, "a@example.org")] * 2,
    ]
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows))
    result_df = pseudonymise(docs, SECRET, bookkeeping=False)
    assert result_df.columns == docs.columns
    output_rows = result_df.orderBy("doc_id").collect()
    email = output_rows[0].text
    assert email != "a@example.org" and {tuple(row[2:]) for row in output_rows} == {
        tuple(CONFLICTING_COLUMN_NAMES)
    }
    assert [row.text for row in output_rows] == [
        email,
        None,
        "",
        f"{long_text} {email}",
        email,
        email,
    ]
    assert pseudonymise_texts(spark, []) == []


def test_job_replaces_only_pii_in_sample(spark, sample_dir):
    original_texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|[0-9A-Fa-f]{40}"
    )
    rows = jobs.pseudonymised_documents(spark, sample_dir).collect()
    assert (
        len(rows) == len(original_texts)
        and sum(bool(row.replacements) for row in rows) > 30
    )
    for row in rows:
        assert not any(
            value in row.text
            for value in pii_pattern.findall(original_texts[row.doc_id])
        )
        word_pairs = zip(
            original_texts[row.doc_id].split(), row.text.split(), strict=True
        )
        assert all(old == new or re.search(r"\d", old) for old, new in word_pairs)
