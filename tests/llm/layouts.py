"""Synthetic HTML pages in a variety of layouts, each paired with its expected article text."""

import random
from html import escape

from tests.llm.support import words

# How a site may mark up each part of a page: a semantic element or a descriptive class name.
PAGE_PARTS = {
    "top": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-banner"),
    "story": ("article", "post"),
    "advert": ("aside", "promo"),
    "remarks": ('section id="comments"', "comment-list"),
    "side": ("aside", "sidebar"),
    "bottom": ("footer", "footer"),
}
NAMING_SCHEMES = ("elements", "classes", "meaningless")
BODY_LAYOUTS = ("plain", "inner", "sections", "containers", "wrapped", "breaks")


def random_page(
    rng: random.Random, naming_scheme: str, layout: str
) -> tuple[str, list[str]]:
    """Return a random HTML page and the expected text blocks of its article."""

    def make_text(max_sentences: int) -> str:
        lengths = [rng.randint(3, 14) for _ in range(rng.randint(1, max_sentences))]
        return " ".join(
            " ".join(words(rng, length)) + rng.choice(".,") for length in lengths
        )

    def render_part(name: str, content: str) -> str:
        element, semantic_class = PAGE_PARTS[name]
        css_class = (
            semantic_class if naming_scheme == "classes" else "x" + words(rng, 1)[0]
        )
        start_tag = (
            element if naming_scheme == "elements" else f'div class="{css_class}"'
        )
        return f"<{start_tag}>{content}</{start_tag.split()[0]}>"

    def render_links(count: int) -> str:
        return (
            "<ul>"
            + "".join(f"<li><a href=/>{word}</a>" for word in words(rng, count))
            + "</ul>"
        )

    def render_paragraphs(texts: list[str]) -> str:
        template = {
            "containers": "<div>{}</div>",
            "wrapped": "<div><p>{}</p></div>",
        }.get(layout)
        template = template or ("{}<br><br>" if layout == "breaks" else "<p>{}</p>")
        return "\n".join(template.format(escape(text)) for text in texts)

    title = make_text(1)
    heading = make_text(1)
    items = [make_text(1) for _ in range(rng.choice([0, 3]))]
    first_half, second_half = (
        [make_text(7) for _ in range(rng.randint(1, 5))] for _ in range(2)
    )
    list_html = "<ul>" + "".join(f"<li>{item}</li>" for item in items) + "</ul>"
    halves = (
        render_paragraphs(first_half),
        f"<h2>{heading}</h2>{list_html}{render_paragraphs(second_half)}",
    )
    halves = [
        f"<section>{half}</section>" if layout == "sections" else half
        for half in halves
    ]
    body_html = render_part("advert", make_text(1)).join(halves)
    body_html = f"<div>{body_html}</div>" if layout == "inner" else body_html
    comments = (
        f"<div><b>{author}</b><p>{make_text(4)}</p></div>"
        for author in words(rng, rng.randrange(9))
    )
    page = [
        render_part("top", f"<a href=/>Site</a><p>{make_text(1)}</p>"),
        render_part("menu", render_links(6)),
        render_part("notice", f"<p>{make_text(3)}</p><button>Accept</button>"),
        "<div>",
        render_part("story", f"<h1>{title}</h1>{body_html}"),
        render_part(
            "remarks", f"<h3>Remarks</h3>{''.join(comments)}<form>Name <input></form>"
        ),
        render_part("side", f"<h3>About</h3><p>{make_text(3)}</p>{render_links(4)}"),
        "</div>",
        render_part("bottom", make_text(2)),
    ]
    return "\n".join(page), [title, *first_half, heading, *items, *second_half]
