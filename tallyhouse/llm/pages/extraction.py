"""Main text extraction by removing each site's template.

The first pass hashes every element's subtree, and Spark counts how many of a host's pages contain each one. The second
pass removes the recurring subtrees. Elements marked up as menus, adverts or comments are also removed, because
frequency counts cannot detect boilerplate on a single page or an advert that appears only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    listagg,
    lower,
    lpad,
    regexp_extract,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.functions.sql import columns
from tallyhouse.llm.pages.content import Layout
from tallyhouse.llm.pages.tree import PageParser
from tallyhouse.llm.support.groups import with_group_aggregates
from tallyhouse.llm.support.staging import stage_compacted
from tallyhouse.llm.support.tasks import make_arrow_udf, iter_texts, prepare_session
from tallyhouse.operators.ranking import with_running_totals

BROADCAST_BYTES = 2**26
# Sentinel subtree hash added to every page, so that its count is the host's total page count.
_ALL_PAGES_KEY = 0
_HOSTNAME_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


@dataclass(frozen=True)
class TemplateRules:
    """Template detection thresholds. A subtree must appear on at least ``min_pages`` pages and meet one condition:

    - It appears on at least ``share`` of the host's pages.
    - It is rotating content, such as an advert: most subtrees in its slot recur, together they cover at least
      ``share`` of the pages, and it appears on at least ``rotating_share`` of the pages.
    - Inside an article, it appears on at least ``article_share`` of the pages and on at least ``min_article_pages``.

    Pages with the same main text count once. The thresholds bound a template's size to the number of subtrees on an
    average page divided by ``rotating_share``.
    """

    min_pages: int = 3
    share: float = 0.3
    rotating_share: float = 0.005
    article_share: float = 0.8
    min_article_pages: int = 5


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_chars`` and the number of ``template_blocks`` removed for each row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.
    A null or empty page yields empty text. A page whose URL is null or has no host is cleaned using only its markup.
    """

    def extract_text(
        html_texts: pa.Array, recurring: pa.Array, everywhere: pa.Array
    ) -> pa.Array:
        parser, results = PageParser(), []
        for html_text, *template in zip(
            iter_texts(html_texts), recurring.to_pylist(), everywhere.to_pylist()
        ):
            layout = Layout(parser.parse(html_text))
            template_mask = layout.template_blocks(*map(_unpack_hashes, template))
            results.append((layout.text(without=template_mask), sum(template_mask)))
        return pa.array(
            results, pa.struct({"text": pa.string(), "deleted": pa.int64()})
        )

    pages_with_host = pages.select("page_id", "url", "html", _host_hash().alias("host"))
    pages_with_host = _with_templates(
        pages_with_host, stage_compacted(detect_site_templates(pages, rules))
    )
    result = make_arrow_udf(extract_text, "STRUCT<text: STRING, deleted: BIGINT>")(
        "html", "recurring", "everywhere"
    )
    return pages_with_host.select("page_id", "url", result.alias("main")).selectExpr(
        "page_id",
        "url",
        "main.text",
        "CAST(length(main.text) AS BIGINT) AS n_chars",
        "main.deleted AS template_blocks",
    )


def _with_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Left join each page to its host's template.

    Templates of the largest hosts are broadcast, up to ``BROADCAST_BYTES`` in total. Only pages from smaller hosts
    are shuffled, which keeps hot keys out of the shuffle join.
    """
    ranked = with_running_totals(
        templates, [desc("host_rows"), "host"], {"bytes": "2 * length(recurring) + 64"}
    )
    fits_broadcast = f"bytes_running <= {BROADCAST_BYTES} AS near"
    ranked = stage_compacted(
        ranked.selectExpr("host", "recurring", "everywhere", fits_broadcast)
    )
    joined = pages.join(broadcast(ranked.filter("near")), "host", "left")
    if ranked.filter("NOT near").isEmpty():
        return joined
    unmatched = joined.filter("near IS NULL AND host IS NOT NULL").select(
        *pages.columns
    )
    return joined.filter("near OR host IS NULL").unionByName(
        unmatched.join(ranked.filter("NOT near"), "host", "left")
    )


def detect_site_templates(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return the packed hashes of ``recurring`` and near-universal (``everywhere``) subtrees per hashed ``host``.

    Each is null if there are no such subtrees. ``host_rows`` is the host's page count, including duplicates.
    """
    aggregates = columns(
        "count(DISTINCT page) AS pages", "count(*) AS copies", "min(slot) AS slot"
    )
    counts = stage_compacted(
        _extract_subtrees(pages).groupBy("host", "subtree").agg(*aggregates)
    )
    is_recurring = f"pages >= {rules.min_pages:d}"
    slots = counts.groupBy("host", "slot").agg(
        expr(
            f"IF(2 * count_if({is_recurring}) > count(*), sum(pages) FILTER (WHERE {is_recurring}), 0) AS rotating_pages"
        )
    )
    candidates = counts.filter(f"{is_recurring} OR subtree = {_ALL_PAGES_KEY}")
    candidates = stage_compacted(
        candidates.join(
            stage_compacted(slots.filter("rotating_pages > 0")),
            ["host", "slot"],
            "left",
        )
    )
    with_totals = with_group_aggregates(
        candidates,
        ["host"],
        "subtree",
        host_pages="max(pages)",
        host_rows="max(copies)",
    )
    share = col("pages") / col("host_pages")
    slot_share = col("rotating_pages") / col("host_pages")
    template = with_totals.filter(
        (share >= rules.share)
        | (slot_share >= rules.share) & (share >= rules.rotating_share)
    )
    packed_hash = when(
        col("subtree") != _ALL_PAGES_KEY, unhex(lpad(F.hex("subtree"), 16, "0"))
    )
    sitewide_hash = when(
        (share >= rules.article_share) & (col("pages") >= rules.min_article_pages),
        packed_hash,
    )
    return template.groupBy("host", "host_rows").agg(
        listagg(packed_hash).alias("recurring"),
        listagg(sitewide_hash).alias("everywhere"),
    )


def _unpack_hashes(hashes: bytes | None) -> set[int]:
    return set(np.frombuffer(hashes or b"", ">u8").tolist())


def _host_hash() -> Column:
    """Hash the URL's hostname, ignoring case, user info and port. Return null if there is no hostname."""
    hostname = lower(regexp_extract("url", _HOSTNAME_PATTERN, 1))
    return when(hostname != "", xxhash64(hostname))


def _extract_subtrees(pages: DataFrame) -> DataFrame:
    """Return each distinct ``subtree`` per page, with its ``slot``, ``host`` and main text hash (``page``)."""

    def iter_subtree_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parser = PageParser()
        for batch in batches:
            rows = []
            for host, html_text in zip(
                batch["host"].to_numpy().view(np.uint64).tolist(),
                iter_texts(batch["html"]),
            ):
                page = parser.parse(html_text)
                text_hash = xxhash.xxh3_64_intdigest(Layout(page).text().encode())
                slots = {element.subtree: element.slot for element in page.elements} | {
                    _ALL_PAGES_KEY: 0
                }
                rows += [
                    (host, text_hash, subtree, slot) for subtree, slot in slots.items()
                ]
            table = np.array(rows, np.uint64).view(np.int64).reshape(-1, 4)
            yield pa.record_batch(list(table.T), ["host", "page", "subtree", "slot"])

    prepare_session(pages.sparkSession)
    pages_with_host = pages.select(_host_hash().alias("host"), "html").dropna()
    return pages_with_host.mapInArrow(
        iter_subtree_batches, "host BIGINT, page BIGINT, subtree BIGINT, slot BIGINT"
    )
