"""Lenient HTML parser that extracts a page's elements, their normalised DOM paths and the text between them."""

import hashlib
import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import takewhile

# Matches comments, non-rendered elements and tags. An unterminated match extends to the end of the page.
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_IMPLICIT_CLOSE_TAGS = frozenset("dd dt li td th tr".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _IMPLICIT_CLOSE_TAGS
    | frozenset(
        "address aside blockquote caption details dialog dl fieldset figcaption figure footer "
        "h1 h2 h3 h4 h5 h6 header hr menu nav ol p pre summary table ul".split()
    )
)

# Tags and class/id/role keywords that indicate boilerplate, followed by keywords that indicate article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())

# Generic words that only describe an element's structure or position, as in `comment-list` or `site-footer`.
_FILLER_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container entry form inner item items left links list "
    "main outer page panel post posts primary reader right section signup site slot stories thread top unit user "
    "wrap wrapper".split()
)

# Words after these qualifiers, as in `has-comments` or `tag-cookies`, do not describe the element itself.
_QUALIFIERS = frozenset("category has no tag with without".split())

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NAMED_BLOCK_TAGS = _BLOCK_TAGS - HEADING_TAGS - {"th", "tr"}

# Ancestor paths longer than this are replaced with a hash.
_MAX_LITERAL_PATH_CHARS = 300


@dataclass(slots=True)
class Element:
    """An HTML element with the features used for content extraction. Only containers are content candidates.

    `path` lists the tag and first class of each ancestor, with digits removed. `clutter` marks definite boilerplate:
    the element is hidden, has a boilerplate tag, or is a block with a class, id or role that matches in full.
    A boilerplate keyword within an otherwise unrelated name only sets `suspect`. `part` is the path of the nearest
    container or named block, including the element itself. `heads` is the element that owns the enclosing header.
    """

    tag: str
    parent: "Element | None"
    path: str
    container: bool = False
    hidden: bool = False
    clutter: bool = False
    suspect: bool = False
    hinted: bool = False
    in_link: bool = False
    in_article: bool = False
    classes: str = ""
    part: str = "/"
    heads: "Element | None" = None
    score: float = 0.0
    linked: int = 0
    merit: float = 0.0
    has_headline: bool = False
    has_heading: bool = False
    has_paragraph: bool = False
    shown: bool = False


@dataclass
class ParsedPage:
    """Elements in document order, and text runs paired with their element. A None run marks a block boundary."""

    elements: list[Element] = field(
        default_factory=lambda: [Element("", None, "/", container=True)]
    )
    runs: list[tuple[Element, str] | None] = field(default_factory=list)


def parse_html(page: str) -> ParsedPage:
    """Parse any string as HTML in linear time. Unmatched end tags are ignored and missing ones are inferred."""
    result, open_tags = ParsedPage(), Counter()
    current, position = result.elements[0], 0

    def close_tag(tag: str) -> Element:
        element = current
        while element.tag != tag:
            open_tags[element.tag] -= 1
            element = element.parent
        open_tags[tag] -= 1
        return element.parent

    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > position:
            result.runs.append((current, html.unescape(page[position : match.start()])))
        position = match.end()
        if not match[3]:
            continue
        tag = match[3].lower()
        if tag in _BLOCK_TAGS:
            result.runs.append(None)
        if tag == "br":
            result.runs.append((current, " "))
        elif match[2]:
            current = close_tag(tag) if open_tags[tag] else current
        elif tag not in _VOID_TAGS and tag not in ("html", "head"):
            if tag in _BLOCK_TAGS and open_tags["p"]:
                current = close_tag("p")
            if tag in _IMPLICIT_CLOSE_TAGS and current.tag == tag:
                current = close_tag(tag)
            if tag in _BLOCK_TAGS or not match[4].endswith(("'/", '"/', " /")):
                current = _build_element(tag, match[4], current)
                open_tags[tag] += 1
                result.elements.append(current)
    result.runs.append((current, html.unescape(page[position:])))
    return result


def _build_element(tag: str, attribute_text: str, parent: Element) -> Element:
    path_segment, classes, keyword_sets, hidden = tag, "", [], False
    if attribute_text and tag != "body":
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        classes = attributes.get("class", "")
        raw_names = (
            f"{classes} {attributes.get('id', '')} {attributes.get('role', '')}".split()
        )
        keyword_sets = (
            [set(_extract_name_keywords(name)) for name in raw_names]
            if tag in _NAMED_BLOCK_TAGS
            else []
        )
        path_segment = (
            f"{tag}.{'-'.join(_NAME_WORD_PATTERN.findall(raw_names[0]))}"
            if raw_names
            else tag
        )
        hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")

    boilerplate_matches = [
        keywords for keywords in keyword_sets if keywords & _BOILERPLATE_WORDS
    ]
    has_article_name = any(
        keywords and keywords <= _ARTICLE_WORDS for keywords in keyword_sets
    )
    has_boilerplate_name = not has_article_name and any(
        keywords - _BOILERPLATE_WORDS <= _FILLER_WORDS
        for keywords in boilerplate_matches
    )
    is_boilerplate = hidden or tag in _BOILERPLATE_TAGS or has_boilerplate_name
    is_header = not hidden and (
        tag == "header" or any("header" in keywords for keywords in boilerplate_matches)
    )
    header_owner = (
        (parent.heads or parent if is_header else None)
        if is_boilerplate
        else parent.heads
    )

    parent_path = parent.path
    if len(parent_path) > _MAX_LITERAL_PATH_CHARS:
        parent_path = (
            f"/#{hashlib.blake2b(parent_path.encode(), digest_size=12).hexdigest()}/"
        )
    path = f"{parent_path}{path_segment}/"
    starts_section = tag in _CONTAINER_TAGS or (
        path_segment != tag and tag in _BLOCK_TAGS and tag not in HEADING_TAGS
    )
    return Element(
        tag,
        parent,
        path,
        container=tag in _CONTAINER_TAGS,
        hidden=hidden or parent.hidden,
        clutter=is_boilerplate,
        suspect=bool(boilerplate_matches),
        hinted=tag in ("article", "main")
        or any(
            keywords & _ARTICLE_WORDS
            for keywords in keyword_sets
            if keywords not in boilerplate_matches
        ),
        in_link=tag == "a" or parent.in_link,
        in_article=tag == "article" or has_article_name or parent.in_article,
        classes=classes,
        part=path if starts_section else parent.part,
        heads=header_owner,
    )


def _extract_name_keywords(name: str) -> list[str]:
    return list(
        takewhile(
            lambda word: word not in _QUALIFIERS,
            map(str.lower, _NAME_WORD_PATTERN.findall(name)),
        )
    )
