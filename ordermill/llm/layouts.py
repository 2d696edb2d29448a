"""Generate labelled synthetic pages with common layouts to train the default extractor.

Crawls are unlabelled, so the training data is generated here. The text is a placeholder, since the
model uses only structural features. A section may have a semantic tag, a descriptive class name, or
neither, so that the model also learns to recognise it by text density and position.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from ordermill.llm.dom import LABEL_ATTRIBUTE

# For each page section: its semantic tag, if HTML has one, followed by common class names.
_SECTION_NAMES = {
    "article": (
        "article",
        "post",
        "article-body",
        "entry-content",
        "story",
        "content",
        "post comments-open",
    ),
    "main": ("main", "main", "content", "primary", "main-column"),
    "headline": ("header", "entry-header", "post-title", "headline"),
    "menu": ("nav", "nav", "main-menu", "navbar", "breadcrumbs"),
    "header": ("header", "header", "site-header", "masthead"),
    "footer": ("footer", "footer", "site-footer", "copyright"),
    "sidebar": ("aside", "sidebar", "related-posts", "widget-area"),
    "advert": ("div", "ad", "ad-slot", "sponsored-content", "promo"),
    "notice": ("div", "cookie-notice", "consent", "alert"),
    "share": ("div", "share", "social-links", "post-tags", "entry-meta"),
    "form": ("form", "newsletter", "search", "subscribe"),
    "comments": ("section", "comments", "comment-list", "post-comments", "responses"),
    "comment": ("article", "comment", "comment-body", "reply"),
}


class _PageGenerator:
    """Generate one page in the style of a site that uses semantic tags, class names, both or neither."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.tags, self.names = self.random.choice(
            [(1, 0), (1, 1), (0, 1), (0, 1), (0.5, 0.5), (0, 0), (0, 0)]
        )
        self.verbosity = self.random.choice([8, 30, 60, 60, 150])

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def maybe(self, probability: float, render: Callable[[], str]) -> str:
        return render() if self.chance(probability) else ""

    def some(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(
            render() for _ in range(self.random.randint(min_count, max_count))
        )

    def words(self, min_words: int, max_words: int) -> str:
        return "words " * self.random.randint(min_words, max_words)

    def box(self, section: str, content: str, obvious: bool = False) -> str:
        semantic_tag, *class_names = _SECTION_NAMES[section]
        tag = semantic_tag if section == "form" or self.chance(self.tags) else "div"
        is_ambiguous = tag in ("div", "section") or section == "comment"
        is_named = (
            self.chance(max(self.names, 0.9 * self.tags * is_ambiguous))
            or obvious
            and is_ambiguous
        )
        return f'<{tag} class="{self.random.choice(class_names) if is_named else "x1"}">{content}</{tag}>'

    def wrapped(self, content: str) -> str:
        while self.chance(0.3):
            class_name = self.random.choice(
                ["", "", "row", "container", "page-content", "layout has-sidebar"]
            )
            content = f'<div class="{class_name if self.names else ""}">{content}</div>'
        return content

    def links(self, max_words: int = 2) -> str:
        outer, inner = self.random.choice(
            [("<ul>{}</ul>", "<li>{}</li>"), ("{}", "{} | "), ("{}", "<div>{}</div>")]
        )
        return outer.format(
            self.some(2, 9, lambda: inner.format(f"<a>{self.words(1, max_words)}</a>"))
        )

    def blurb(self, min_words: int, max_words: int) -> str:
        text = self.words(min_words, max_words) + self.maybe(
            0.4, lambda: f"<a>{self.words(1, 4)}</a>"
        )
        return self.random.choice(["{}", "<p>{}</p>"]).format(text)

    def heading(self) -> str:
        return self.maybe(0.6, lambda: f"<h3>{self.words(1, 3)}</h3>")

    def menu(self) -> str:
        return self.box("menu", self.links())

    def header(self) -> str:
        title_template = self.random.choice(
            ["<h1><a>{}</a></h1>", "<h1>{}</h1>", "<a>{}</a>", "<div>{}</div>", "{}"]
        )
        slogan = self.maybe(0.4, lambda: self.blurb(3, 20))
        return self.box(
            "header",
            title_template.format(self.words(1, 3))
            + slogan
            + self.maybe(0.6, self.menu),
        )

    def footer(self) -> str:
        return self.box(
            "footer",
            self.maybe(0.5, self.links) + self.some(1, 2, lambda: self.blurb(3, 30)),
        )

    def advert(self, obvious: bool = False) -> str:
        if self.chance(0.3):
            return self.box("advert", f"<a>{self.words(3, 15)}</a>")
        return self.box("advert", self.blurb(2, 30), obvious)

    def notice(self) -> str:
        return self.box(
            "notice", self.blurb(8, 50) + self.maybe(0.6, lambda: "<button>OK</button>")
        )

    def form(self) -> str:
        return self.box(
            "form",
            self.heading() + self.blurb(1, 25) + self.some(1, 3, lambda: "<input>"),
        )

    def sidebar(self) -> str:
        def render_teaser() -> str:
            return self.box(
                "article",
                f"<h3><a>{self.words(3, 9)}</a></h3><p>{self.words(5, 30)}</p>",
            )

        widgets = [
            lambda: self.links(9),
            lambda: self.blurb(10, 70),
            lambda: self.some(2, 4, render_teaser),
            self.advert,
        ]
        return self.box(
            "sidebar",
            self.some(1, 3, lambda: self.heading() + self.random.choice(widgets)()),
        )

    def comments(self) -> str:
        author_template = self.random.choice(
            ["<div><a>{}</a></div>", "<b>{}</b>", "<h4>{}</h4>", ""]
        )
        reply_link = self.maybe(0.4, lambda: "<a>Reply</a>")
        max_words = self.random.choice([20, 60, 150])

        def render_comment() -> str:
            text = self.some(1, 2, lambda: f"<p>{self.words(3, max_words)}</p>")
            return self.box(
                "comment", author_template.format(self.words(1, 3)) + text + reply_link
            )

        return self.box(
            "comments",
            self.heading()
            + self.some(1, 8, render_comment)
            + self.maybe(0.3, self.form),
        )

    def main_text(self, tag: str, min_words: int, max_words: int) -> str:
        link = self.maybe(0.15, lambda: f"<a>{self.words(1, 3)}</a>{self.words(3, 9)}")
        return (
            f"<{tag} {LABEL_ATTRIBUTE}>{self.words(min_words, max_words)}{link}</{tag}>"
        )

    def passage(self, paragraph_tag: str) -> str:
        def render_row() -> str:
            return f"<tr>{self.some(2, 3, lambda: self.main_text('td', 1, 5))}</tr>"

        extra_content = [
            lambda: self.main_text(self.random.choice(["h2", "h3"]), 1, 9),
            lambda: self.main_text(self.random.choice(["blockquote", "pre"]), 3, 60),
            lambda: f"<blockquote>{self.main_text('p', 3, 60)}</blockquote>",
            lambda: f"<ul>{self.some(1, 5, lambda: self.main_text('li', 1, 25))}</ul>",
            lambda: f"<table>{self.some(1, 3, render_row)}</table>",
            lambda: f"<figure><img>{self.main_text('figcaption', 2, 15)}</figure>",
            lambda: f"<section>{self.main_text('h2', 1, 8)}{self.main_text('p', 5, 90)}</section>",
        ]
        boilerplate = [
            lambda: self.advert(obvious=True),
            lambda: self.box("share", self.heading() + self.links(6)),
            lambda: self.box("sidebar", self.blurb(5, 60), obvious=True),
            lambda: self.box("notice", self.blurb(5, 40), obvious=True),
            lambda: f'<p class="{self.random.choice(_SECTION_NAMES["advert"][1:])}">{self.words(3, 30)}</p>',
            self.form,
        ]
        text = self.main_text(
            paragraph_tag, 1, 3 if self.chance(0.1) else 2 * self.verbosity
        )
        return (
            self.maybe(0.2, self.random.choice(extra_content))
            + text
            + self.maybe(0.1, self.random.choice(boilerplate))
        )

    def article(self) -> str:
        paragraph_tag = "div" if self.chance(0.15) else "p"
        title = self.maybe(
            0.9, lambda: self.main_text("h1" if self.chance(0.85) else "h2", 1, 14)
        )
        if title and self.chance(0.15):
            title = self.box(
                "headline",
                title
                + self.maybe(0.5, lambda: self.box("share", self.blurb(2, 6), True)),
            )
        body = self.some(
            1, self.random.choice([1, 3, 8, 20]), lambda: self.passage(paragraph_tag)
        )
        if self.chance(0.3):
            body = f'<div class="{"entry-content" if self.chance(self.names) else ""}">{body}</div>'
        ending = self.maybe(
            0.1, lambda: self.box("footer", self.blurb(3, 20), True)
        ) + self.maybe(0.15, self.comments)
        if self.chance(0.15):
            return title + self.box("article", body + ending)
        return self.box("article", title + body + ending)

    def page(self) -> str:
        content = (
            self.maybe(0.97, self.article)
            + self.maybe(0.2, self.advert)
            + self.maybe(0.4, self.comments)
        )
        if self.chance(0.5):
            content = self.box(
                "main",
                self.maybe(0.2, self.menu) + content + self.maybe(0.2, self.sidebar),
            )
        columns = [
            self.maybe(0.2, self.sidebar),
            self.wrapped(content),
            self.maybe(0.4, self.sidebar),
        ]
        if self.chance(0.08):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        top = [
            (0.2, self.notice),
            (0.6, self.header),
            (0.7, self.menu),
            (0.4, self.advert),
        ]
        bottom = [(0.2, self.form), (0.9, self.footer), (0.15, self.notice)]
        top, bottom = (
            "".join(self.maybe(*section) for section in sections)
            for sections in (top, bottom)
        )
        misleading_wrapper = self.random.choice(
            ["<form>{}</form>", '<div class="sidebar-right">{}</div>', *["{}"] * 25]
        )
        return self.wrapped(
            top + misleading_wrapper.format(self.wrapped("".join(columns))) + bottom
        )

    def fragment(self) -> str:
        """Generate a minimal page with little or no boilerplate."""
        if self.chance(0.3):
            return f"<body {LABEL_ATTRIBUTE}>{self.words(1, self.verbosity)}"
        text = self.maybe(0.5, lambda: self.main_text("h1", 1, 9)) + self.some(
            1, 5, lambda: self.passage("p")
        )
        return (
            self.maybe(0.3, self.menu)
            + self.wrapped(text)
            + self.maybe(0.3 * self.tags, self.footer)
        )


def generate_example_pages(count: int, seed: int = 0) -> list[str]:
    """Generate pages with main text labelled by ``data-main``. Deterministic for a given ``count`` and ``seed``."""
    generators = (_PageGenerator(seed * count + i) for i in range(count))
    return [
        generator.fragment() if generator.chance(0.08) else generator.page()
        for generator in generators
    ]
