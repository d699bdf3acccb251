"""Main content detection for a single page, using its markup and the subtrees repeated across its site."""

from collections.abc import Collection, Iterable
from itertools import accumulate, compress

from tallyhouse.llm.pages.markup import HEADING_TAGS
from tallyhouse.llm.pages.tree import Element, Page

# Outside an article, blocks above this link density are treated as navigation or teaser lists.
_MAX_LINK_DENSITY = 0.7


class Layout:
    """Per-block masks derived from a page's markup: main content (``wanted``) and article blocks (``in_article``)."""

    def __init__(self, page: Page):
        self._page = page
        self._prose = [
            0,
            *accumulate(
                max(len(block.text) - block.linked, 0) for block in page.blocks
            ),
        ]
        is_boilerplate = self._covered(self._furniture())
        articles = self._main_parts("article", is_boilerplate)
        region = articles or self._main_parts("main", is_boilerplate)
        self.in_article = self._covered(articles)
        in_heading = self._covered(self._with_tag(HEADING_TAGS))
        in_region = self._covered([*region, *self._headline_of(region, is_boilerplate)])
        in_page_header = self._covered(self._with_role("header"))
        self.wanted = [
            not is_boilerplate[i]
            and (in_region[i] if region else not in_page_header[i])
            and (
                self.in_article[i]
                or in_heading[i]
                or block.linked <= _MAX_LINK_DENSITY * len(block.text)
            )
            for i, block in enumerate(page.blocks)
        ]

    def template_blocks(
        self, recurring_subtrees: Collection[int], sitewide_subtrees: Collection[int]
    ) -> list[bool]:
        """Return a mask of the blocks that belong to a site template subtree.

        Articles can quote each other, so within an article only subtrees found on nearly every page count, and only
        if most of the article would remain. Otherwise the site's pages are assumed to be versions of the same text.
        """
        in_recurring = self._covered(
            element
            for element in self._page.elements
            if element.subtree in recurring_subtrees
        )
        in_sitewide = self._covered(
            element
            for element in self._page.elements
            if element.subtree in sitewide_subtrees
        )
        flagged_blocks = zip(self._page.blocks, self.wanted, self.in_article)
        article_lengths = [
            len(block.text) if is_content and in_article else 0
            for block, is_content, in_article in flagged_blocks
        ]
        is_mostly_content = 2 * sum(compress(article_lengths, in_sitewide)) < sum(
            article_lengths
        )
        return [
            is_mostly_content and is_sitewide if in_article else is_recurring
            for in_article, is_sitewide, is_recurring in zip(
                self.in_article, in_sitewide, in_recurring
            )
        ]

    def text(self, without: Iterable[bool] | None = None) -> str:
        content_mask = (
            self.wanted
            if without is None
            else (
                is_content and not is_excluded
                for is_content, is_excluded in zip(self.wanted, without)
            )
        )
        return "\n\n".join(
            block.text for block in compress(self._page.blocks, content_mask)
        )

    def _with_role(self, *roles: str) -> list[Element]:
        return [element for element in self._page.elements if element.role in roles]

    def _with_tag(self, tags: Collection[str]) -> list[Element]:
        return [element for element in self._page.elements if element.tag in tags]

    def _covered(self, elements: Iterable[Element]) -> list[bool]:
        """Return a mask of the blocks contained in any of ``elements``."""
        deltas = [0] * (len(self._page.blocks) + 1)
        for element in elements:
            deltas[element.first] += 1
            deltas[element.end] -= 1
        return list(map(bool, accumulate(deltas[:-1])))

    def _furniture(self) -> list[Element]:
        """Return boilerplate elements (menus, ads, comments, etc.), excluding similarly named page wrappers."""
        main_or_h1_ancestors = self._ancestors_of(("main", "h1"))
        article_ancestors = self._ancestors_of(("article",))

        def wraps_content(element: Element) -> bool:
            if element.tag in ("aside", "nav", "footer"):
                return False
            has_most_text = (
                2 * (self._prose[element.end] - self._prose[element.first])
                > self._prose[-1]
            )
            if element in main_or_h1_ancestors:
                return has_most_text or element.tag == "article"
            return (
                has_most_text
                and element in article_ancestors
                and element.role != "comments"
            )

        return [
            element
            for element in self._with_role("furniture", "comments")
            if not wraps_content(element)
        ]

    def _ancestors_of(self, tags: Collection[str]) -> set[Element]:
        ancestors = set()
        for element in self._with_tag(tags):
            while (element := element.parent) and element not in ancestors:
                ancestors.add(element)
        return ancestors

    def _main_parts(self, role: str, is_boilerplate: list[bool]) -> list[Element]:
        """Return the ``role`` element with the most non-link text, plus same-role siblings too long to be teasers.

        Returns an empty list if that element has only a small share of the page's non-link text, unless it is a
        ``main`` tag or contains an ``h1``.
        """
        lengths = (end - start for start, end in zip(self._prose, self._prose[1:]))
        prefix_sums = [
            0,
            *accumulate(
                0 if is_excluded else length
                for length, is_excluded in zip(lengths, is_boilerplate)
            ),
        ]
        scores = {
            element: prefix_sums[element.end] - prefix_sums[element.first]
            for element in reversed(self._with_role(role))
        }
        best = max(scores, key=scores.get, default=None)
        if best is None or not scores[best]:
            return []
        has_title = any(
            best.first <= heading.first < best.end
            for heading in self._with_tag(("h1",))
        )
        if not (has_title or best.tag == "main" or 5 * scores[best] >= prefix_sums[-1]):
            return []
        return [
            candidate
            for candidate, score in scores.items()
            if candidate.parent is best.parent and 3 * score >= scores[best]
        ]

    def _headline_of(
        self, region: list[Element], is_boilerplate: list[bool]
    ) -> list[Element]:
        """If the main region has no ``h1``, return the closest preceding one outside the page header."""
        titles = [
            title
            for title in self._with_tag(("h1",))
            if not is_boilerplate[title.first]
        ]
        in_region = self._covered(region)
        in_page_header = self._covered(self._with_role("header"))
        if not region or any(in_region[title.first] for title in titles):
            return []
        region_start = min(element.first for element in region)
        return [
            title
            for title in titles
            if title.end <= region_start and not in_page_header[title.first]
        ][-1:]
