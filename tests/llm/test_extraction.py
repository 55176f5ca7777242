from collections import Counter

import pytest

from roadpace.llm import extraction
from tests.llm.samples import make_df, prose

PAGES_SCHEMA = "page_id long, url string, html string"

# The pages are synthetic test data.
CLUTTERED_HTML = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home</a><li><a href="/a>b">More</a></ul></nav>
<div id="cookieNotice">We use cookies on this site, and this notice is longer than the article itself is.</div>
<main><ARTICLE><header><h1>Fish &amp; chips</h1><p>By someone</header><!-- <p>no</p> -->
<p>One <b>bo</b>ld\n  word,<br>a <a href=x>link</a> &lt;p&gt; &#233;&nbsp;1 < 2<p class="ad-slot">Buy<p>Two
<div class="body"><ul><li>first<li>second</ul></div><form><input value="x">Sign up</form><p hidden>no</p>
<section class="comments">
<article><p>A reader writes far more than the author did, at very great length.</article></section>
</ARTICLE><aside>Teasers</aside></main><footer>&copy; Site</footer></body></html>"""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            CLUTTERED_HTML,
            "Fish & chips\nOne bold word, a link <p> é 1 < 2\nTwo\nfirst\nsecond",
        ),
        ("plain  text", "plain text"),
        (
            "<body><a href=a>Home</a> | <a href=b>News</a><p>Body text<footer>End",
            "Body text",
        ),
        ("<nav>Menu</nav><div class=ad>Buy</div>", ""),
        ("<form><article><p>Wrapped whole</p></article></form>", "Wrapped whole"),
        ("</div><p>kept<script>never closed", "kept"),
        ("<p>cut off <a href='", "cut off"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<a " * 50_000, ""),
        (
            '<div class="post has-comments tag-cookies"><p>Story</p></div><div class="comments">Reply</div>',
            "Story",
        ),
        (
            '<div class="col-8"><h1>Title</h1><p>The story, at its full length</div><div class="col-4">Teaser</div>',
            "Title\nThe story, at its full length",
        ),
        (
            f'<div><h1>Title</h1><div class="entry"><p>{prose(0, 90)}</div></div>',
            f"Title\n{prose(0, 90)}",
        ),
    ],
    ids=range(12),
)
def test_extracts_text_from_single_page(html, text):
    assert extraction.extract_page_text(html)[0] == text


ARTICLE_TEXT = prose(0, 40)
HTML_WITH_HEADING = f"<div><h2>Title</h2><p>{ARTICLE_TEXT}</p></div>"
BOILERPLATE_TEMPLATE = (
    '<nav><a href="/">Home</a></nav><div class="cookie-banner"><p>We use cookies.</p></div>{}'
    f'<div id="comments"><h3>Replies</h3><div class="comment"><p>{prose(1, 300)}</p></div></div><footer>End</footer>'
)


@pytest.mark.parametrize(
    "article",
    [
        f'<article class="post comments-open"><h2>Title</h2><p>{ARTICLE_TEXT}</p></article>',
        f'<div class="content-sidebar-wrap">{HTML_WITH_HEADING}<div class="sidebar"><p>{prose(2, 90)}</div></div>',
        f'<form id="page"><input name="state">{HTML_WITH_HEADING}<button>Send</button></form>',
        f'<div class="widget"><div class="post"><h2>Title</h2><p>{ARTICLE_TEXT}</p></div></div>',
        f'<article><h2><span class="share-price">Title</span></h2><p>{ARTICLE_TEXT}</p></article>',
        f'<article><h2 class="section-header">Title</h2><p>{ARTICLE_TEXT}</p></article>',
        f'<article><div class="section-header"><h2>Title</h2>Share</div><p>{ARTICLE_TEXT}</p></article>',
        f'<article><h2>Title</h2><section id="social-policy"><p>{ARTICLE_TEXT}</p></section></article>',
        f'<article><h2>Title</h2><p>{ARTICLE_TEXT}</p><ul class="social-icons"><li><a href="/a">Follow us</a></ul>'
        '<div class="post-comments"><p>First!</p></div></article>',
        "".join(
            f'<div class="{css_class}">'
            + '<div class="nesting-level">' * 30
            + inner_html
            + "</div>" * 31
            for css_class, inner_html in (
                ("a", HTML_WITH_HEADING),
                ("b", "<div><p>A teaser</p></div>"),
            )
        ),
    ],
    ids=range(10),
)
def test_removes_boilerplate_but_keeps_content_with_misleading_class_or_id(article):
    assert (
        extraction.extract_page_text(BOILERPLATE_TEMPLATE.format(article))[0]
        == f"Title\n{ARTICLE_TEXT}"
    )


def test_multi_template_hosts_match_reference_voting(spark):
    def make_page(page_id: int, template: str) -> str:
        article_html = f'<div class="{template}"><p>{prose(page_id, 80 if page_id % 7 else 5)}</p></div>'
        return BOILERPLATE_TEMPLATE.format(
            f'{article_html}<div class="teasers"><p>{prose(1000 + page_id, 25)}</p></div>'
        )

    templates_by_host = {
        "a": "xxxxxxxxyyyyyy",
        "b": "yyyyyyyyyyyyyz",
        "c": "zzzzzzzxxxxxxx",
    }
    pages = {
        (host, i): make_page(i, template)
        for host, templates in templates_by_host.items()
        for i, template in enumerate(templates)
    }
    expected = {}
    for host in templates_by_host:
        host_pages = {
            i: html for (page_host, i), html in pages.items() if page_host == host
        }
        votes = Counter(
            extraction.extract_page_text(html)[1] for html in host_pages.values()
        )
        consensus_paths = sorted(
            (path for path in votes if votes[path] >= 0.2 * len(host_pages)),
            key=lambda path: (-votes[path], path),
        )
        expected |= {
            f"http://{host}.example/{i}": extraction.extract_page_text(
                html, consensus_paths
            )
            for i, html in host_pages.items()
        }

    rows = [
        (i, f"http://{host}.example/{i}", html) for (host, i), html in pages.items()
    ]
    actual = extraction.extract_main_text(make_df(spark, rows, PAGES_SCHEMA)).collect()
    assert {row.url: (row.text, row.path) for row in actual} == expected
    assert all(
        row.text == prose(row.page_id, 80 if row.page_id % 7 else 5) for row in actual
    )


def test_host_consensus_overrides_incorrect_page_level_extraction(spark):
    def make_page(page_id: int, article_text: str) -> str:
        return f'<body><div class="c{page_id} wide"><p>{article_text}</p></div><div class="x"><p>{prose(0, 30)}</p></div>'

    long_text = prose(1, 50_000)
    rows = [
        (i, f"https://www.news.example/{i}", make_page(i, prose(i, 80)))
        for i in range(6)
    ]
    rows += [
        (6, "HTTP://News.example:80/a?b", make_page(6, "Short.")),
        (7, "https://other.example", make_page(7, "Short.")),
        (8, None, make_page(8, long_text)),
    ]
    rows += [
        (9, "https://news.example/9", None),
        (10, "", ""),
        (11, "https://news.example/11", "<p>Other template 😀"),
        rows[0],
    ]
    actual = extraction.extract_main_text(
        make_df(spark, rows, PAGES_SCHEMA, ["host", "text", "winners"])
    ).collect()

    expected_texts = [
        *(prose(i, 80) for i in range(6)),
        "Short.",
        prose(0, 30),
        long_text,
        "",
        "",
        "Other template 😀",
        prose(0, 80),
    ]
    assert [tuple(row)[:4] for row in actual] == [
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    ]


def make_page_with_unlabelled_boilerplate(article_text: str, page_id: int) -> str:
    """Build an article whose notice, related links and lead paragraph have non-descriptive class names."""
    links = "".join(
        f'<li><a href="/{n}">{prose(100 + page_id + n, 3)}</a>' for n in range(2)
    )
    return (
        f'<article><h1>Title {page_id}</h1><p class="k">Lead {page_id}</p><div class="q"><h3>Read on</h3><ul class="z">{links}'
        f'</ul></div><p>{article_text}</p><p>All rights reserved.</p><p class="w">Please log in.</p></article>'
    )


def test_removes_host_boilerplate_and_keeps_plain_paragraphs(spark):
    article_texts = [*(prose(i, 60) for i in range(8)), "Short."]
    rows = [
        (i, f"https://news.example/{i}", make_page_with_unlabelled_boilerplate(text, i))
        for i, text in enumerate(article_texts)
    ]
    actual = extraction.extract_main_text(
        make_df(spark, rows, PAGES_SCHEMA, ["inside", "furniture"])
    ).collect()
    assert {row.page_id: row.text for row in actual} == {
        i: f"Title {i}\nLead {i}\n{text}\nAll rights reserved."
        for i, text in enumerate(article_texts)
    }


def test_duplicate_page_content_is_not_treated_as_boilerplate(spark):
    html = f'<article><p class="k">Lead</p><p>{prose(0, 60)}</p></article>'
    extracted_df = extraction.extract_main_text(
        make_df(spark, [(i, "http://a.example", html) for i in range(9)], PAGES_SCHEMA)
    )
    assert {row.text for row in extracted_df.collect()} == {f"Lead\n{prose(0, 60)}"}


def test_empty_input_returns_no_rows(spark):
    assert extraction.extract_main_text(make_df(spark, [], PAGES_SCHEMA)).isEmpty()
