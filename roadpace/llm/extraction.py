"""Extract the main text of web pages using per-host voting.

Each page scores its containers and votes for the path of the best one. Pages on a host share a template, so the
winning paths also locate the article where single-page scoring would fail, such as a short article next to a long
list of teasers. The same vote detects template boilerplate inside the article, regardless of how it is named:
sections that are mostly links, or that repeat the same text across many different articles.

The pages are read twice and are never shuffled unless there are too many hosts to broadcast.
"""

import zlib
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from roadpace import workspace
from roadpace.llm.markup import HEADING_TAGS, Element, ParsedPage, parse_html
from roadpace.operators.lookup import LookupTable

# A container inherits this fraction of a nested container's score, which favours the tightest fit around the text.
_SCORE_DECAY = 0.7
_ARTICLE_BONUS = 3.0
_HINT_BONUS = 1.3
_HEADLINE_BONUS = 1.5

# Penalty multipliers for a container that has a suspect name, is inside a form (which may wrap a whole page),
# or is inside other clutter, with or without the page's headline.
_SUSPECT = 0.5
_WITHIN_FORM = 0.3
_HEADED_CLUTTER = 0.1
_WITHIN_CLUTTER = 0.02

# A section is boilerplate if it reaches this link density on most pages, or this ratio of distinct articles to
# distinct section texts.
_LINK_DENSITY_THRESHOLD = 0.7
_BOILERPLATE_REPEAT_RATIO = 4


class Vote(NamedTuple):
    """A page's vote for its main container, or a boilerplate candidate inside it with section and article hashes."""

    path: str
    inside: bool = False
    mostly_links: bool = False
    wording: int | None = None
    article: int | None = None


_VOTES_SCHEMA = "array<struct<path: string, inside: boolean, mostly_links: boolean, wording: long, article: long>>"
_VOTES_ARROW_TYPE = pa.list_(
    pa.struct(
        zip(Vote._fields, [pa.string(), pa.bool_(), pa.bool_(), pa.int64(), pa.int64()])
    )
)


def extract_main_text(
    pages_df: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Extract the main text of each page.

    Expects `page_id`, `url` and `html`; other columns are ignored. Returns one row per input row with `page_id`,
    `url`, `text`, `n_chars` and the container `path` used.

    A path wins if it gets at least `min_votes` and `min_share` of its host's votes; ties are broken by path in
    ascending order. Each page uses the highest-ranked winning path that it contains. Pages with no such path or
    no host fall back to their own best container. Menus, headers, footers, sidebars, notices, adverts, forms and
    comments inside the container are removed, as is boilerplate that meets the same vote thresholds, but an
    article keeps its headline and all its plain paragraphs.

    Whitespace within a block is collapsed to a single space, and blocks are joined by newlines. Null or empty
    HTML gives an empty text. Malformed markup is parsed on a best-effort basis, with no length limit. Duplicate
    rows each vote and are each returned. Empty input gives empty output.
    """

    @arrow_udf(_VOTES_SCHEMA)
    def compute_votes_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            [compute_page_votes(page.as_py() or "") for page in pages],
            _VOTES_ARROW_TYPE,
        )

    @arrow_udf("text string, path string")
    def extract_text_udf(
        pages: pa.Array, winners: pa.Array, boilerplate: pa.Array
    ) -> pa.Array:
        results = [
            extract_page_text(
                page.as_py() or "",
                (winning_paths or "").split(),
                set((boilerplate_paths or "").split()),
            )
            for page, winning_paths, boilerplate_paths in zip(
                pages, winners.to_pylist(), boilerplate.to_pylist()
            )
        ]
        return pa.array(
            results, pa.struct([("text", pa.string()), ("path", pa.string())])
        )

    host = regexp_extract(
        lower("url"),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)",
        1,
    )
    pages_df = pages_df.select(
        "page_id",
        "url",
        col("html").cast("string"),
        nullif(host, lit("")).alias("host"),
    )
    votes_df = pages_df.filter(col("host").isNotNull()).select(
        "host", inline(compute_votes_udf("html"))
    )
    host_lookup = LookupTable.of(
        _aggregate_host_votes(votes_df, min_votes, min_share),
        ["host"],
        "voters",
        workspace.spool,
    )
    joined_df = host_lookup.join(pages_df, ["winners", "furniture"])
    extracted_df = joined_df.select(
        "page_id",
        "url",
        extract_text_udf("html", "winners", "furniture").alias("found"),
    )
    return extracted_df.select(
        "page_id",
        "url",
        "found.text",
        length("found.text").cast("long").alias("n_chars"),
        "found.path",
    )


def _aggregate_host_votes(
    votes_df: DataFrame, min_votes: int, min_share: float
) -> DataFrame:
    """Return each host's voting page count (`voters`), content paths (`winners`) and boilerplate paths (`furniture`).

    Paths are space-separated and sorted by descending vote count.
    """
    is_inside = col("inside")
    vote_count = col("count")
    is_repeated = count_distinct(
        "article"
    ) >= _BOILERPLATE_REPEAT_RATIO * count_distinct("wording")
    counts_df = votes_df.groupBy("host", "path", "inside").agg(
        count("*").alias("count"),
        (is_repeated | (2 * count_if("mostly_links") > count("*"))).alias("fixed"),
    )

    def collect_paths(condition: Column) -> Column:
        return array_join(
            sort_array(collect_list(when(condition, struct(-vote_count, "path"))))[
                "path"
            ],
            " ",
        )

    return (
        counts_df.filter(~is_inside | col("fixed"))
        .withColumn(
            "voters",
            F.sum(when(~is_inside, vote_count)).over(Window.partitionBy("host")),
        )
        .filter(vote_count >= greatest(lit(min_votes), min_share * col("voters")))
        .groupBy("host", "voters")
        .agg(
            collect_paths(~is_inside).alias("winners"),
            collect_paths(is_inside).alias("furniture"),
        )
    )


def compute_page_votes(html: str) -> list[Vote]:
    """Return a vote for the page's best path, then one for each section inside it with less than half of its text.

    A page without text has no votes.
    """
    page = parse_html(html)
    main = _mark_main_content(page, ())
    if main is None:
        return []
    section_runs = defaultdict(list)
    link_chars = Counter()
    for element, text in filter(None, page.runs):
        if element.shown and (compact_text := "".join(text.split())):
            section_runs[element.part].append(compact_text)
            link_chars[element.part] += len(compact_text) * element.in_link
    section_texts = {path: "".join(runs) for path, runs in section_runs.items()}
    article_text = "".join(section_texts.values())
    article_hash = zlib.crc32(article_text.encode())
    return [Vote(main.path)] + [
        Vote(
            path,
            True,
            link_chars[path] >= _LINK_DENSITY_THRESHOLD * len(text),
            zlib.crc32(text.encode()),
            article_hash,
        )
        for path, text in section_texts.items()
        if path != main.path and 2 * len(text) < len(article_text)
    ]


def extract_page_text(
    html: str,
    winning_paths: Sequence[str] = (),
    boilerplate_paths: Collection[str] = (),
) -> tuple[str, str | None]:
    """Return the main text and its path: the first of `winning_paths` on the page, or else the page's own best path."""
    page = parse_html(html)
    main = _mark_main_content(page, winning_paths)
    if main is None:
        return "", None

    def is_content(element: Element) -> bool:
        return element.shown and (
            element.part == main.path
            or element.part not in boilerplate_paths
            or element.tag == "h1"
        )

    is_whole_page = main.path in ("/", "/body/")
    blocks, block, only_links = [], [], True
    for run in [*page.runs, None]:
        if run is None:
            text = " ".join("".join(block).split())
            if text and not (is_whole_page and only_links):
                blocks.append(text)
            block, only_links = [], True
        elif is_content(run[0]):
            block.append(run[1])
            only_links &= run[0].in_link or not run[1].strip(" \t\r\n|·")
    return "\n".join(blocks), main.path


def _mark_main_content(
    page: ParsedPage, winning_paths: Sequence[str]
) -> Element | None:
    """Select the main container and mark its content, and that of matching containers, as `shown`.

    Returns the main container, or None if no container has text. Paths ignore digits, so `col-8` and `col-4` share
    a path. A matching container must therefore also have exactly the same classes.
    """
    containers = _score_containers(page)
    page_paths = {element.path for element in containers}
    path = next((winner for winner in winning_paths if winner in page_paths), None)
    if path is None:
        best = max(containers, key=lambda element: element.merit)
        if not best.merit:
            return None
        path = best.path
    main = max(
        (c for c in containers if c.path == path),
        key=lambda c: (c.has_headline, c.merit),
    )

    allow_sibling_headline = (
        not main.has_headline
        and main.parent is not None
        and main.parent.tag not in ("", "body")
    )
    for element in page.elements:
        parent = element.parent
        header_owner = element.heads
        matches_main = (
            element.container
            and not element.hidden
            and (element.path, element.classes) == (path, main.classes)
        )
        is_excluded = element.clutter or (
            element.suspect and element.linked > element.score
        )
        inherits_shown = parent is not None and parent.shown and not is_excluded
        # Keep only the headings from a header, and an h1 only if it belongs to the article rather than the site.
        keep_heading = (
            element.tag in HEADING_TAGS
            and header_owner is not None
            and header_owner.shown
        )
        keep_heading = keep_heading and (
            element.in_article
            or (element.tag != "h1" and header_owner.tag not in ("", "body"))
        )
        is_sibling = parent is main.parent or (
            element.in_article and header_owner is main.parent
        )
        keep_headline = element.tag == "h1" and allow_sibling_headline and is_sibling
        element.shown = (
            matches_main
            or inherits_shown
            or ((keep_heading or keep_headline) and not element.clutter)
        )
    return main


def _score_containers(page: ParsedPage) -> list[Element]:
    """Set each container's main-content score (`merit`) and return the non-hidden containers in document order.

    Containers inside clutter remain candidates, because templates wrap articles in unexpected elements. With
    single-page scoring they can win only if they have an article marker; the host vote can select them regardless.
    """
    for element, text in filter(None, page.runs):
        if element.in_link:
            element.linked += len(text.strip())
        else:
            element.score += len(text.strip())
    for element in reversed(page.elements[1:]):
        parent = element.parent
        if not element.clutter:
            parent.score += element.score * (_SCORE_DECAY if element.container else 1)
            parent.linked += element.linked
            parent.has_headline |= element.has_headline or element.tag == "h1"
            parent.has_heading |= element.has_heading or element.tag in HEADING_TAGS
            parent.has_paragraph |= element.has_paragraph or element.tag == "p"

    in_form_ids, in_clutter_ids = set(), set()
    for element in page.elements:
        if element.tag == "form" or id(element.parent) in in_form_ids:
            in_form_ids.add(id(element))
        if (element.clutter and element.tag != "form") or id(
            element.parent
        ) in in_clutter_ids:
            in_clutter_ids.add(id(element))
        if element.container:
            element.merit = element.score * _container_weight(
                element, id(element) in in_form_ids, id(element) in in_clutter_ids
            )
    return [
        element for element in page.elements if element.container and not element.hidden
    ]


def _container_weight(container: Element, in_form: bool, in_clutter: bool) -> float:
    weight = (
        _ARTICLE_BONUS
        if container.tag == "article"
        else _HINT_BONUS if container.hinted else 1
    )
    weight *= _HEADLINE_BONUS if container.has_headline else 1
    weight *= _SUSPECT if container.suspect and not container.hinted else 1
    has_article_marker = container.hinted or container.has_headline
    if in_clutter:
        has_article_marker = has_article_marker or (
            container.has_heading and container.has_paragraph and not container.clutter
        )
        return (
            weight
            * has_article_marker
            * (_HEADED_CLUTTER if container.has_headline else _WITHIN_CLUTTER)
        )
    if in_form:
        return (
            weight
            * (has_article_marker or container.has_heading or container.has_paragraph)
            * _WITHIN_FORM
        )
    return weight
