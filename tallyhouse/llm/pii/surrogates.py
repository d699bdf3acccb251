"""Assignment of a unique surrogate to every entity in a corpus.

A surrogate is a keyed function of the entity, so all its mentions are replaced consistently across documents and
formats. Spark checks candidate surrogates against each other and against all real values, and retries entities whose
candidate collides. Only documents containing a mention are staged and shuffled.

Those documents and the mapping from real values to surrogates are staged under ``spark.checkpoint.dir``, which
therefore needs the same protection as the input.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
)

from tallyhouse.functions.sql import columns
from tallyhouse.llm.pii.identifiers import IDENTIFIERS
from tallyhouse.llm.pii.names import GIVEN_NAMES, Mention, PersonNames, generate_surname
from tallyhouse.llm.pii.shapes import (
    OTHER_DIGIT_HINT,
    KeyedDice,
    in_case_of,
    restore_digit_script,
    to_ascii_digits,
)
from tallyhouse.llm.support.groups import explode_salts, salt, collect_salt_mask
from tallyhouse.llm.support.staging import stage_compacted
from tallyhouse.llm.support.tasks import make_arrow_udf, iter_texts, make_text_udf
from tallyhouse.sources.scratch import staged

# Attempt numbers per round. Few entities need a second round; the format is relaxed from _FIRST_RELAXED_ATTEMPT on.
_ATTEMPT_RANGES = (
    range(0, 1),
    range(1, 8),
    range(8, 32),
    range(32, 64),
    range(64, 256),
    range(256, 1024),
)
_FIRST_RELAXED_ATTEMPT = 32

_MENTIONS_SCHEMA = (
    "ARRAY<STRUCT<start: BIGINT, end: BIGINT, kind: STRING, value: STRING>>"
)


def pseudonymise(
    docs: DataFrame,
    secret: bytes,
    given_names: Mapping[str, str] = GIVEN_NAMES,
    bookkeeping: bool = True,
) -> DataFrame:
    """Replace PII in ``text`` with surrogates. ``bookkeeping`` records their kinds and offsets in ``replacements``.

    Detects email addresses, phone numbers, payment cards, IBANs, US social security numbers, IP and street addresses,
    credentials, and names that follow a title or start with one of ``given_names``. Surrogates preserve kind, script,
    case, format, check digit validity and a name's gender. Distinct entities get distinct surrogates that never match
    a real value in the corpus, except for given names, which are few and are therefore permuted among themselves.
    An email address containing its owner's name gets the owner's surrogate name.

    Texts without a mention, including null and empty ones, are unchanged. Other columns and duplicate rows are
    preserved.
    """
    names = PersonNames(given_names, secret)
    extra_cols = ["replacements"] if bookkeeping else []
    scanned = docs.drop(*extra_cols).select(
        struct("*").alias("row"), _mentions_column(names).alias("mentions")
    )
    pii_docs = staged(
        scanned.filter("size(mentions) > 0").withColumn(
            "serial", monotonically_increasing_id()
        )
    )

    mentions = pii_docs.selectExpr(
        "serial", f"{salt('serial')} AS salt", "inline(mentions)"
    )
    entities = mentions.groupBy("kind", "value").agg(
        expr(f"{collect_salt_mask('salt')} AS salts")
    )
    surrogates = assign_surrogates(entities, secret, names)
    salted_surrogates = surrogates.selectExpr(
        "kind", "value", "surrogate", f"{explode_salts('salts')} AS salt"
    )
    edits = (
        mentions.join(salted_surrogates, ["kind", "value", "salt"])
        .groupBy("serial")
        .agg(
            expr(
                "array_sort(collect_list(struct(start, end, kind, surrogate))) AS edits"
            )
        )
    )
    edited = (
        pii_docs.select("serial", "row")
        .join(edits, "serial")
        .select("row", _edited_text_column().alias("new"))
    )
    changed = edited.select(
        col("row").withField("text", col("new.text")).alias("row"), "new.replacements"
    )
    unchanged = scanned.filter("size(mentions) = 0").withColumn("replacements", array())
    return changed.select("row.*", *extra_cols).union(
        unchanged.select("row.*", *extra_cols)
    )


def assign_surrogates(
    entities: DataFrame, secret: bytes, names: PersonNames
) -> DataFrame:
    """Add a ``surrogate`` to each distinct ``kind`` and ``value``. On a collision, the smallest value has priority."""

    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array(
            [_propose_surrogate(*row, secret, names) for row in rows], pa.string()
        )

    candidate_col = make_arrow_udf(generate_candidates, "STRING")(
        "kind", "value", "attempt"
    )
    pending = entities = stage_compacted(entities)
    reserved = entities.filter("kind <> 'given_name'").selectExpr(
        "kind", "value AS surrogate"
    )
    assigned = None
    for attempts in _ATTEMPT_RANGES:
        exploded = pending.withColumn(
            "attempt", explode(sequence(lit(attempts[0]), lit(attempts[-1])))
        )
        candidates = stage_compacted(
            exploded.withColumn("surrogate", candidate_col)
        ).dropna(subset="surrogate")
        accepted = stage_compacted(
            candidates.join(reserved, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "surrogate")
            .agg(
                F.min(
                    struct(
                        "value", "attempt", struct(*entities.columns).alias("entity")
                    )
                ).alias("claim")
            )
            .groupBy("claim.entity")
            .agg(*columns("min_by(surrogate, claim.attempt) AS surrogate"))
            .select("entity.*", "surrogate")
        )
        assigned = accepted if assigned is None else assigned.union(accepted)
        if accepted.count() == pending.count():
            return assigned
        pending = stage_compacted(
            pending.join(accepted, ["kind", "value"], "left_anti")
        )
        reserved = reserved.union(accepted.select("kind", "surrogate"))
    raise RuntimeError(
        f"the corpus uses nearly all values of kind {pending.first().kind}; none are left as surrogates"
    )


def _propose_surrogate(
    kind: str, value: str, attempt: int, secret: bytes, names: PersonNames
) -> str | None:
    if kind == "given_name":
        return names.successors[value]
    rng = KeyedDice(secret, kind, value, attempt)
    relaxed = attempt >= _FIRST_RELAXED_ATTEMPT
    if kind == "surname":
        surname = generate_surname(value, rng, relaxed)
        return None if surname in names.successors else surname
    candidate = IDENTIFIERS[kind].invent(value, rng, relaxed)
    # Name-based addresses are checked for collisions part by part, so reject whole addresses that look like one.
    return (
        None
        if kind == "email" and names.split_address(candidate, 0, len(candidate))
        else candidate
    )


def _mentions_column(names: PersonNames) -> Column:
    def find_mentions(texts: list[str]) -> list[list[Mention]]:
        return find_all_mentions(texts, names)

    # Mark the UDF nondeterministic so Spark doesn't evaluate it twice, for the filter and for the projection.
    return make_text_udf(find_mentions, _MENTIONS_SCHEMA).asNondeterministic()("text")


def find_all_mentions(texts: list[str], names: PersonNames) -> list[list[Mention]]:
    """Return each text's non-overlapping mentions as (start, end, kind, value) tuples."""
    hints = {kind: identifier.hint for kind, identifier in IDENTIFIERS.items()} | {
        "name": names.hint
    }
    prefilter = "|".join([*hints.values(), OTHER_DIGIT_HINT])
    indices = np.flatnonzero(
        pc.match_substring_regex(pa.array(texts, pa.large_string()), prefilter)
    )
    normalised = [to_ascii_digits(texts[index]) for index in indices]
    text_array = pa.array(normalised, pa.large_string())
    results = [[] for _ in texts]
    for kind, hint in hints.items():
        for i in np.flatnonzero(pc.match_substring_regex(text_array, hint)):
            results[indices[i]] += (
                names.find(normalised[i])
                if kind == "name"
                else _find_identifiers(normalised[i], kind, names)
            )
    return [_drop_overlapping_mentions(mentions) for mentions in results]


def _find_identifiers(text: str, kind: str, names: PersonNames) -> Iterator[Mention]:
    identifier = IDENTIFIERS[kind]
    for match in identifier.pattern.finditer(text):
        if kind == "email" and (parts := names.split_address(text, *match.span())):
            yield from parts
        elif value := identifier.value(match[0]):
            yield match.start(), match.end(), kind, value


def _drop_overlapping_mentions(mentions: list[Mention]) -> list[Mention]:
    covered = bytearray(max((end for _, end, _, _ in mentions), default=0))
    non_overlapping = []
    for start, end, kind, value in mentions:
        if 1 not in covered[start:end]:
            covered[start:end] = b"\1" * (end - start)
            non_overlapping.append((start, end, kind, value))
    return sorted(non_overlapping)


def _edited_text_column() -> Column:
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    arrow_type = pa.struct({"text": pa.string(), "replacements": pa.list_(span_type)})

    def apply_edits(texts: pa.Array, edits: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_rewrite_text, iter_texts(texts), edits.to_pylist())), arrow_type
        )

    return_type = "STRUCT<text: STRING, replacements: ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>>"
    return make_arrow_udf(apply_edits, return_type)("row.text", "edits")


def _rewrite_text(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[str, int, int]]]:
    parts, spans, cursor, offset = [], [], 0, 0
    for start, end, kind, surrogate in map(dict.values, edits):
        formatter = IDENTIFIERS[kind].spell if kind in IDENTIFIERS else in_case_of
        replacement = restore_digit_script(
            text[start:end], formatter(text[start:end], surrogate)
        )
        parts += [text[cursor:start], replacement]
        spans.append((kind, start + offset, start + offset + len(replacement)))
        cursor = end
        offset = offset + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
