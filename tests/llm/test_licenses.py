import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jobs
from tallyhouse.llm.licenses.alignment import GAP, MATCH, MISMATCH, align
from tallyhouse.llm.licenses.index import winnow
from tallyhouse.llm.licenses.scan import scan_licenses
from tallyhouse.llm.licenses.templates import Template, get_standard_templates
from tallyhouse.llm.tables import read_table
from tests.llm.corpora import (
    make_documents,
    random_text,
    make_documents_with_ids,
    with_conflicting_columns,
)

FULL_TEXTS = {
    template.license: template.text
    for template in get_standard_templates()
    if not template.exact
}
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=25)


def run_license_scan(spark, texts, **options):
    return sorted(scan_licenses(make_documents(spark, texts), **options).collect())


def reference_alignment_score(template, words, min_diagonal, max_diagonal) -> int:
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for i, template_word in enumerate(template):
        for j, word in enumerate(words):
            if min_diagonal <= j - i <= max_diagonal:
                diagonal_score = scores[i, j] + (
                    MATCH if template_word == word else MISMATCH
                )
                scores[i + 1, j + 1] = max(
                    0, diagonal_score, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
                )
    return scores.max()


@settings(max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(-25, 5), st.integers(0, 50))
def test_banded_alignment_matches_full_matrix_reference(
    template, words, min_diagonal, width
):
    score, matched_indices = align(
        np.array(template), np.array(words), min_diagonal, min_diagonal + width
    )
    assert score == reference_alignment_score(
        template, words, min_diagonal, min_diagonal + width
    )
    remaining = iter(template)
    assert matched_indices == sorted(set(matched_indices)) and all(
        words[i] in remaining for i in matched_indices
    )


@settings(max_examples=100)
@given(SEQUENCES, st.integers(1, 6))
def test_winnowing_selects_minimum_hash_in_every_window(hashes, window):
    selected_indices = winnow(np.array(hashes), window).tolist()
    for start in range(max(len(hashes) - window + 1, 1)):
        assert min(hashes[start : start + window]) in [
            hashes[i] for i in selected_indices if start <= i < start + window
        ]


def test_each_standard_template_matches_only_its_own_license(spark):
    templates = get_standard_templates()
    rows = run_license_scan(
        spark,
        [
            f"{random_text(1, 30)}\n{template.text.upper()}\n{random_text(2, 30)}"
            for template in templates
        ],
    )
    assert [
        [(match.license, match.coverage) for match in row.matches] for row in rows
    ] == [[(template.license, 1.0)] for template in templates]


def test_spans_exclude_insertions_and_coverage_excludes_deletions(spark):
    words = FULL_TEXTS["MIT"].split()
    segments = [words[:40], words[40:90], words[100:]]
    text = f"😀 {random_text(1, 500)} {' '.join(segments[0])} {random_text(2, 20)} {' '.join(segments[1] + segments[2])} {random_text(3, 50)}"
    ((match,),) = [row.matches for row in run_license_scan(spark, [text])]
    assert (match.license, match.matched_words) == ("MIT", match.template_words - 10)
    assert match.coverage == match.matched_words / match.template_words
    passages = [" ".join(segments[0]), " ".join(segments[1] + segments[2])]
    assert [text[start:end] for start, end in match.spans] == [
        passage.rstrip(".,") for passage in passages
    ]


def test_short_partial_match_requires_min_coverage(spark):
    prefix = " ".join(FULL_TEXTS["MIT"].split()[:24])
    assert run_license_scan(spark, [prefix])[0].licenses == []
    assert run_license_scan(spark, [prefix], min_coverage=0.1)[0].licenses == ["MIT"]


@pytest.mark.parametrize("length", [25, 55, 67])
def test_reports_long_excerpt_regardless_of_coverage(spark, length):
    words = re.findall(r"\w+", FULL_TEXTS["MIT"])
    excerpts = [
        " ".join(words[start : start + length])
        for start in range(len(words) - length + 1)
    ]
    texts = [
        f"{random_text(1, 30)} {excerpt} {random_text(2, 30)}" for excerpt in excerpts
    ]
    for row, text, excerpt in zip(
        run_license_scan(spark, texts), texts, excerpts, strict=True
    ):
        (match,) = row.matches
        assert (match.license, match.matched_words, match.coverage) == (
            "MIT",
            length,
            length / len(words),
        )
        assert [text[start:end] for start, end in match.spans] == [excerpt]


def test_license_names_require_exact_match(spark):
    texts = [
        "GNU General Public License, version 1",
        "CC BY-NC 3.0",
        "all of the rights reserved",
    ]
    texts += ["All rights", "reserved"]
    assert [row.licenses for row in run_license_scan(spark, texts)] == [[]] * len(texts)


def test_finds_all_occurrences_in_very_long_text(spark):
    text = f"{FULL_TEXTS['ISC']} {random_text(1, 200_000)} {FULL_TEXTS['ISC'] * 2} All rights reserved"
    (row,) = run_license_scan(spark, [text])
    assert [match.license for match in row.matches] == ["ISC"] * 3 + [
        "LicenseRef-All-Rights-Reserved"
    ]
    assert row.matches[-1].spans[0].end == len(text)


def test_supports_custom_templates(spark):
    assert (
        run_license_scan(
            spark,
            [random_text(1, 80)],
            templates=[Template("House", random_text(1, 100))],
        )[0]
        .matches[0]
        .coverage
        == 0.8
    )
    assert run_license_scan(spark, ["MIT License"], templates=[])[0].matches == []
    with pytest.raises(ValueError):
        run_license_scan(spark, [], templates=[Template("Blank", "...")])


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (None, "MIT License"), (3, "GPLv3"), (3, "GPLv3")]
    output_rows = (
        scan_licenses(with_conflicting_columns(make_documents_with_ids(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in output_rows] == [
        ["MIT"],
        [],
        [],
        ["GPL-3.0"],
        ["GPL-3.0"],
    ]
    assert run_license_scan(spark, []) == []


def test_job_detects_license_notices_in_sample(spark, sample_dir):
    joined_df = jobs.license_scan(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    flags = (
        joined_df.selectExpr(
            "size(licenses) > 0", "text RLIKE '(?i)licen[sc]e|rights reserved'"
        )
        .distinct()
        .collect()
    )
    assert sorted(map(tuple, flags)) == [(False, False), (True, True)]
