"""Licence scanning: index lookups find candidate templates and regions, and alignment computes coverage and spans.

The index is shipped to every task, so a scan is a single pass with no shuffle.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.licenses.alignment import MATCH, align
from tallyhouse.llm.licenses.index import FingerprintIndex, Hit
from tallyhouse.llm.licenses.templates import Template, get_standard_templates
from tallyhouse.llm.support.tasks import make_text_udf
from tallyhouse.llm.support.words import TokenizedTexts, split_words

# Limits the data shipped to every task. All SPDX licence texts combined have well under half this many words.
MAX_TEMPLATE_WORDS = 2_000_000
# A candidate region is aligned only if it has at least this fraction of the fingerprints of the shortest valid match.
_MIN_FINGERPRINT_RATIO = 0.2

_MATCHES_SCHEMA = """ARRAY<STRUCT<
    license: STRING, coverage: DOUBLE, matched_words: INT, template_words: INT,
    spans: ARRAY<STRUCT<start: BIGINT, end: BIGINT>>
>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.5,
    band: int = 32,
    min_words: int = 25,
) -> DataFrame:
    """Return ``doc_id``, the distinct ``licenses`` and the ``matches``, in text order, for each row of ``docs``.

    Each match has a ``coverage``, the fraction of template words matched, and the ``spans`` of contiguous matching
    words as zero-based, end-exclusive code point offsets. Matching ignores case, punctuation and line breaks, and
    tolerates insertions and deletions of up to ``band`` words. When matches overlap, the highest-scoring one is kept.
    A null or empty text has no matches.

    A partial match is reported if it reaches either ``min_coverage`` or ``min_words`` matched words.
    """
    scanner = LicenseScanner(
        get_standard_templates() if templates is None else templates,
        min_coverage,
        band,
        min_words,
    )

    def find_license_matches(texts: list[str]) -> list[list[tuple]]:
        return scanner.scan(texts)

    scanned = docs.select(
        "doc_id",
        make_text_udf(find_license_matches, _MATCHES_SCHEMA)("text").alias("matches"),
    )
    return scanned.selectExpr(
        "doc_id", "array_distinct(matches.license) AS licenses", "matches"
    )


class _Alignment(NamedTuple):
    score: int
    coverage: float
    template: int
    positions: list[int]


class LicenseScanner:
    """Matches texts against licence templates. Each task holds a copy of the templates and their index."""

    def __init__(
        self,
        templates: Sequence[Template],
        min_coverage: float,
        band: int,
        min_words: int,
    ):
        self._templates = list(templates)
        self._min_coverage = min_coverage
        self._band = band
        self._min_words = min_words
        self._words = [split_words([template.text]).hashes for template in templates]
        if (
            not all(map(len, self._words))
            or sum(map(len, self._words)) > MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"each template needs a word, and all together at most {MAX_TEMPLATE_WORDS}"
            )
        self._index = FingerprintIndex(self._words)

    def scan(self, texts: list[str]) -> list[list[tuple]]:
        tokenized = split_words(texts)
        alignments_by_text = [[] for _ in texts]
        for i, template_index, hits in self._index.hits(tokenized):
            alignments_by_text[i] += self._alignments(
                template_index,
                hits,
                tokenized.hashes[tokenized.bounds[i] : tokenized.bounds[i + 1]],
            )
        return [
            [
                self._report(a, tokenized, i)
                for a in _drop_overlapping_alignments(alignments)
            ]
            for i, alignments in enumerate(alignments_by_text)
        ]

    def _alignments(
        self, template_index: int, hits: list[Hit], words: np.ndarray
    ) -> Iterator[_Alignment]:
        template_words = self._words[template_index]
        exact = self._templates[template_index].exact
        band = 0 if exact else min(self._band, len(template_words) // 2)
        min_coverage = min(self._min_coverage, self._min_words / len(template_words))
        min_fingerprints = self._index.fingerprint_counts[template_index] * (
            1 if exact else min_coverage * _MIN_FINGERPRINT_RATIO
        )
        for group in _group_hits_by_diagonal(hits, band):
            if len({hit.offset for hit in group}) >= min_fingerprints:
                score, positions = align(
                    template_words,
                    words,
                    group[0].diagonal - band,
                    group[-1].diagonal + band,
                )
                coverage = len(positions) / len(template_words)
                if (
                    score == MATCH * len(template_words)
                    if exact
                    else positions and coverage >= min_coverage
                ):
                    yield _Alignment(score, coverage, template_index, positions)

    def _report(
        self, alignment: _Alignment, tokenized: TokenizedTexts, text_index: int
    ) -> tuple:
        positions = np.array(alignment.positions) + tokenized.bounds[text_index]
        runs = np.split(positions, np.flatnonzero(np.diff(positions) > 1) + 1)
        text_start = tokenized.origins[text_index]
        spans = [
            (
                tokenized.starts[run[0]] - text_start,
                tokenized.ends[run[-1]] - text_start,
            )
            for run in runs
        ]
        license_id = self._templates[alignment.template].license
        template_length = len(self._words[alignment.template])
        return license_id, alignment.coverage, len(positions), template_length, spans


def _group_hits_by_diagonal(hits: list[Hit], band: int) -> Iterator[list[Hit]]:
    """Group consecutive hits at most ``band`` diagonals apart, capping each group's width to handle repetitive text."""
    group = []
    for hit in hits:
        if group and (
            hit.diagonal - group[-1].diagonal > band
            or hit.diagonal - group[0].diagonal > 8 * band
        ):
            yield group
            group = []
        group.append(hit)
    yield group


def _drop_overlapping_alignments(alignments: list[_Alignment]) -> list[_Alignment]:
    """Greedily select non-overlapping alignments by descending score, and return them in text order."""
    covered_positions, selected = set(), []
    for alignment in sorted(
        alignments, key=lambda a: (-a.score, -a.coverage, a.template)
    ):
        span = range(alignment.positions[0], alignment.positions[-1] + 1)
        if covered_positions.isdisjoint(span):
            covered_positions.update(span)
            selected.append(alignment)
    return sorted(selected, key=lambda a: a.positions[0])
