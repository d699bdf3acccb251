"""Classification of HTML elements by tag, ARIA role and conventional class names."""

import re
from typing import NamedTuple


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


HEADING_TAGS = _words("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = HEADING_TAGS | _words("""
    address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul
""")
VOID_TAGS = _words(
    "area base br col embed hr img input link meta param source track wbr"
)
# Elements whose content is neither markup nor page text, and tags that are implied even when omitted.
RAW_TEXT_TAGS = _words("iframe noembed noframes noscript script style textarea title")
IMPLIED_TAGS = _words("html head body")
# Inline elements whose content isn't body text.
CONTROL_TAGS = _words("audio button canvas datalist object select svg template video")
# Maps a start tag to the open elements it implicitly closes and the elements that limit the search scope.
AUTO_CLOSE_RULES = {
    "li": (_words("li"), _words("ul ol menu")),
    "dt": (_words("dt dd"), _words("dl")),
    "dd": (_words("dt dd"), _words("dl")),
    "td": (_words("td th"), _words("tr table")),
    "th": (_words("td th"), _words("tr table")),
    "tr": (_words("tr"), _words("table")),
    "a": (_words("a"), _words("table")),
}

_BOILERPLATE_TAGS = _words("aside dialog footer form menu nav search")
_BOILERPLATE_ROLES = _words("""
    alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search
""")
_BOILERPLATE_NAMES = _words("""
    ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies footer
    gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget widgets
""")
_COMMENT_NAMES = _words("comment commentlist comments disqus replies reply respond")
# Classes such as "has-sidebar" or "tag-cookies" describe the content and don't indicate boilerplate.
_QUALIFIERS = _words("category has no show tag with without")
_CONTENT_NAME = re.compile(
    r"(?:article|entry|post|story)(?:[-_]*(?:body|content|text))?"
)
_MAIN_NAME = re.compile(r"main|content|main[-_]?content")

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"\w*\d[a-zA-Z]\w*|\d+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class TagSemantics(NamedTuple):
    """``role`` is article, main, header, comments, furniture (boilerplate) or hidden, or empty if unknown.

    ``label`` is the tag with its classes, stripped of generated numbers that vary between pages.
    """

    role: str
    label: str


def classify_tag(tag: str, attribute_text: str) -> TagSemantics:
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(attribute_text)
    }
    classes, ids = (
        _GENERATED_NAME.sub("", attributes.get(name, "")).split()
        for name in ("class", "id")
    )
    return TagSemantics(
        _infer_role(tag, attributes, classes, ids), ".".join([tag, *classes])
    )


def _infer_role(
    tag: str, attributes: dict[str, str], classes: list[str], ids: list[str]
) -> str:
    aria_role = attributes.get("role", "").lower()
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if (
        tag in CONTROL_TAGS
        or is_hidden
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        return "hidden"
    if "main" in (tag, aria_role):
        return "main"
    # Ignore the id of a heading or section, as it is usually derived from the title.
    names = (
        classes
        if tag in HEADING_TAGS or tag == "section" and ids != ["comments"]
        else classes + ids
    )
    split_names = [
        [part.lower() for part in _NAME_PART.findall(name)] for name in names
    ]
    parts = {
        part
        for name in split_names
        if _QUALIFIERS.isdisjoint(name[:-1])
        for part in name
    }
    if not parts.isdisjoint(_COMMENT_NAMES):
        return "comments" if tag in BLOCK_TAGS else ""
    if (
        tag in _BOILERPLATE_TAGS
        or aria_role in _BOILERPLATE_ROLES
        or not parts.isdisjoint(_BOILERPLATE_NAMES)
    ):
        return "furniture"
    if tag == "header" or "header" in parts and tag in BLOCK_TAGS - HEADING_TAGS:
        return "header"
    lower_names = [name.lower() for name in (*names, attributes.get("itemprop", ""))]
    if (
        "article" in (tag, aria_role)
        or tag in ("div", "section")
        and any(map(_CONTENT_NAME.fullmatch, lower_names))
    ):
        return "article"
    return (
        "main"
        if tag in ("div", "section", "td")
        and any(map(_MAIN_NAME.fullmatch, lower_names))
        else ""
    )
