"""Tests for main text extraction on synthetic layouts, malformed HTML and the shared dataset."""

import html
import random
import re

import pytest

from barloom.llm import queries
from barloom.llm.main_text import extract_main_text, main_text
from tests.llm.layouts import BODY_LAYOUTS, NAMING_SCHEMES, random_page
from tests.llm.support import table, with_clashing_columns
from tests.support import make_df, collect_rows

FIRST_PARAGRAPH = "The harbour opened in spring, after years of work. Boats came early, and stayed late."
SECOND_PARAGRAPH = "Nobody had expected the crowds. By noon, the quay was full; by night, so were the inns."
BODY = f"<p>{FIRST_PARAGRAPH}</p><h2>Later</h2><ul><li>Nets<li>Ropes</ul><p>{SECOND_PARAGRAPH}</p><p>End</p>"
ARTICLE = "\n".join(
    ["Harbour", FIRST_PARAGRAPH, "Later", "Nets", "Ropes", SECOND_PARAGRAPH, "End"]
)
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>About us, and more.</a></ul>"
READER_COMMENT = (
    "What a fine story, thank you! I went there myself, twice, and liked it."
)

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header>
        <h1>Harbour</h1></header>{BODY}<div class="share-bar">Share this.</div></article>
        <section id="comments">{f"<article><p>{READER_COMMENT * 9}</p></article>" * 5}</section></main>
        <aside><p>{READER_COMMENT}</p></aside><footer>All rights reserved.</footer>""",
    "named containers": f"""<div class="cookieNotice"><p>{READER_COMMENT * 4}</p></div>
        <div class="page has-sidebar"><div class="post">
        <div class="post-header"><h1>Harbour</h1><p>By Ann</p></div><div class="text">{BODY}
        <div class="ad_slot">Buy now.</div></div></div>
        <div id="sidebar2"><p>{READER_COMMENT}</p></div></div>""",
    "nameless containers": f"""<div class=a>{MENU}</div><div class=b><h1>Harbour</h1>{BODY}
        <div class=c>Buy now.</div></div><div class=d>{f"<div><p>{READER_COMMENT}</p></div>" * 20}</div>
        <div class=e>Made by us.</div>""",
    "one large form": f"""<form><div>{MENU}</div><div class="with-nav content-sidebar">
        <h1>Harbour</h1>{BODY}</div><div class="footer"><p>{READER_COMMENT}</p></div></form>""",
    "table": f"""<table><tr><td class=l>{MENU}<td class=m><h1>Harbour</h1>{BODY}
        <tr><td class=b>Made by us.</table>""",
    "bare": f"<title>Site</title>{MENU}<h1>Harbour</h1>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize(
    "furniture",
    [
        f"<section><h2>2 Comments</h2>{f'<div><b>Ann</b><p>{READER_COMMENT}</p></div>' * 2}</section>",
        f"<h3>Reader comments</h3><ol>{f'<li><h3>Ann</h3><p>{READER_COMMENT}</p>' * 2}</ol>",
        f"<section>{f'<article><p>{READER_COMMENT * 9}</p></article>' * 2}</section>",
        f'<section aria-label="Comments"><p>{READER_COMMENT}</p></section>',
        f'<section id="cookie-notice"><h2>Cookie notice</h2><p>{READER_COMMENT}</p></section>',
        f'<div itemprop="comment"><p>{READER_COMMENT}</p></div>',
        *(
            f"<div id={name}><p>{READER_COMMENT}</p></div>"
            for name in ("usercomments", "cookiebar")
        ),
        '<span class="ad">Buy now.</span><ins class="adsbygoogle">Buy more.</ins>',
        "<div><p>Advertisement</p></div>",
        '<p class="sr-only">End of the story.</p>',
    ],
)
def test_removes_boilerplate_inside_article(furniture):
    assert main_text(f"<article><h1>Harbour</h1>{BODY}{furniture}</article>") == ARTICLE


@pytest.mark.parametrize(
    "story",
    [
        f'<article class="post comments-open"><h1>Harbour</h1>{BODY}</article>',
        f'<div class="layout-sidebar"><article><h1>Harbour</h1>{BODY}</article></div>',
        f'<div class="nav-open"><main><h1>Harbour</h1>{BODY}</main></div>',
        f'<form><div class="menu">{MENU}</div><div><h2>Harbour</h2>{BODY}</div></form>',
        f"""<div class="content-sidebar-wrap"><div><h2>Harbour</h2>{BODY}</div>
            <div class="sidebar"><p>{READER_COMMENT}</p></div></div>""",
    ],
)
def test_keeps_article_despite_misleading_container_and_long_comments(story):
    assert (
        main_text(
            f'{story}<div class="comments">{f"<p>{READER_COMMENT}</p>" * 20}</div>'
        )
        == ARTICLE
    )


def test_keeps_content_sections_that_resemble_boilerplate():
    page = f"""<article><h1>Harbour</h1><h2>Comments</h2><p>{FIRST_PARAGRAPH}</p><h2>Later</h2>
        <section id="side-effects"><h2>Side effects</h2><p>{SECOND_PARAGRAPH}</p></section>
        <pre>go() <span class="comment"># now</span></pre><p>Copyright 1920 ran out.</p></article>"""
    assert main_text(page).split("\n") == [
        *[
            "Harbour",
            "Comments",
            FIRST_PARAGRAPH,
            "Later",
            "Side effects",
            SECOND_PARAGRAPH,
        ],
        *["go() # now", "Copyright 1920 ran out."],
    ]


@pytest.mark.parametrize(
    ("label", "heading"),
    [
        ("Anzeige", "3 Kommentare"),
        ("WERBUNG", "Ähnliche Artikel"),
        ("Publicité", "Commentaires (12)"),
        ("Publicité", "Laisser un commentaire :"),
        ("Publicidad", "1 comentario"),
        ("Publicidad", "Artículos relacionados"),
        ("Advertisement", "Comments:"),
    ],
)
def test_removes_multilingual_ad_labels_and_trailing_sections(label, heading):
    article_html = f"<h1>Harbour</h1><p>{FIRST_PARAGRAPH}</p><p>{label}</p><p>{SECOND_PARAGRAPH}</p>"
    page = f"<article>{article_html}<h2>{heading}</h2><p>{READER_COMMENT}</p></article>"
    assert main_text(page).split("\n") == ["Harbour", FIRST_PARAGRAPH, SECOND_PARAGRAPH]


@pytest.mark.parametrize(
    "name", ["kommentare", "commentaires", "comentarios", "werbung"]
)
def test_detects_multilingual_boilerplate_class_names(name):
    page = f'<article><h1>Harbour</h1>{BODY}<div class="{name}"><p>{READER_COMMENT}</p></div></article>'
    assert main_text(page) == ARTICLE


def test_removes_trailing_copyright_line():
    assert main_text(f"<h1>Harbour</h1>{BODY}<hr><p>&copy; 2020 Site.</p>") == ARTICLE


@pytest.mark.parametrize("body", BODY_LAYOUTS)
@pytest.mark.parametrize("naming", NAMING_SCHEMES)
def test_extraction_accuracy_on_random_pages(naming, body):
    rng = random.Random(1)
    pages = [random_page(rng, naming, body) for _ in range(100)]
    exact_matches = sum(
        main_text(page).split("\n") == article for page, article in pages
    )
    assert exact_matches >= (95 if naming == "meaningless" else 100)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a&nbsp;&amp;\n\t<b>b</b>c &lt;i&gt; &#x1F600;&#233;<br>d</p>",
            "a & bc <i> 😀é d",
        ),
        (
            "<P>one<script>x = '</p><p>no'</SCRIPT><!-- <p>no --><p title='>'>two",
            "one\ntwo",
        ),
        (
            "<p><b>open<p>1 < 2, <a href=x>a link</a> in it</div></p>",
            "open\n1 < 2, a link in it",
        ),
        (
            "<p>seen<span hidden>un<span>se</span>en</span><svg><text>no</text></svg>!",
            "seen!",
        ),
        (
            "<div><p>one<i style='display: none'>never closed</p><p>two<!-- nor this",
            "one\ntwo",
        ),
        ("<p hidden>old<p>one<p>two", "one\ntwo"),
        ("<ul><li hidden>old<ul><li>older</ul><li>one<li>two</ul>", "one\ntwo"),
        ("no markup at all", "no markup at all"),
        (
            f"<nav>{MENU}</nav><div class=ad>{READER_COMMENT}</div><article></article>",
            "",
        ),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
)
def test_handles_markup_edge_cases(markup, text):
    assert main_text(markup) == text


def test_handles_large_deeply_nested_and_malformed_pages():
    assert main_text("<p>Line.</p>" * 30_000).count("\n") == 29_999
    assert main_text("<div>" * 20_000 + "deep" + "</span>" * 20_000) == "deep"
    assert (
        main_text("<div>" * 20_000 + "deep" + "<div><h2>Comments</h2></div>" * 20_000)
        == "deep"
    )
    for fragment in ("<", "<a ", "<a b='", "<!--", "<script>", "&"):
        main_text(fragment * 50_000)
    rng = random.Random(0)
    fragments = re.findall(r"<[^>]*>|[^<]+", "".join(LAYOUTS.values()))
    for _ in range(300):
        assert "<" not in main_text("".join(rng.choices(fragments, k=40)))


def test_handles_edge_case_rows(spark):
    schema = "page_id BIGINT, url STRING, html STRING, text STRING"
    rows = [
        (None, None, "<p>😀"),
        (1, "u", None),
        (2, "u", ""),
        *[(3, "u", "<p>twice")] * 2,
    ]
    assert collect_rows(
        extract_main_text(with_clashing_columns(make_df(spark, schema, rows)))
    ) == [
        *[(None, None, "😀", 1), (1, "u", "", 0), (2, "u", "", 0)],
        *[(3, "u", "twice", 5)] * 2,
    ]
    assert extract_main_text(make_df(spark, schema, [])).isEmpty()


def test_page_texts_query_extracts_every_article(spark, large_dir):
    expected = []
    for page_id, url, page in collect_rows(table(large_dir, "pages")):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in fragments))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_rows(queries.page_texts(spark, large_dir)) == expected
