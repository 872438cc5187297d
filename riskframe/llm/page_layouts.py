"""Generate labelled training pages by rendering known paragraphs into random HTML layouts.

The layouts cover common page structures: semantic elements, ``div`` elements with descriptive or generic class
names, tables, and mixtures of these. Adverts, notices and comments are sampled from the same paragraphs as
the article, so a model cannot identify boilerplate from the text alone.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from html import escape

from riskframe.llm.html_blocks import ROLE_KEYWORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "header": "header",
    "article": "article",
    "main": "main",
}
_PLACEHOLDER_TEXT = "Plain words stand in for a page that has no text of its own."


def render_synthetic_page(paragraphs: Sequence[str], seed: int) -> tuple[str, str]:
    """Return a synthetic page's HTML and main text. Each paragraph must be non-empty, with whitespace collapsed."""
    generator = _LayoutGenerator(paragraphs or [_PLACEHOLDER_TEXT], random.Random(seed))
    html = generator.body()
    return html, "\n\n".join(generator.main_text)


class _LayoutGenerator:
    def __init__(self, paragraphs: Sequence[str], rng: random.Random) -> None:
        self.main_text: list[str] = []
        self._paragraphs, self._draw = paragraphs, rng
        self._semantic_share, self._named_share = rng.choice(
            [(1, 1), (1, 0.7), (0.5, 0.8), (0, 1), (0, 0.7), (0, 0)]
        )
        self._uses_tables = not self._semantic_share and self._maybe(0.2)
        self._paragraph_tag = rng.choice(["p", "p", "p", "p", "div"])

    def body(self) -> str:
        before = self._some(0.6, self._header, self._menu) + self._some(
            0.3, self._notice, self._advert, self._sidebar
        )
        content = self._some(0.15, self._menu, self._advert) + self._article()
        content += self._some(
            0.3, self._comments, self._sidebar, self._advert, self._form
        )
        after = self._some(0.3, self._comments, self._sidebar) + self._some(
            0.9, self._footer
        )
        after += self._some(0.2, self._notice)
        page = (
            before
            + (self._box("main", content) if self._maybe(0.4) else content)
            + after
        )
        wrapper = self._draw.choices(
            ["{}", "<div>{}</div>", "<form>{}</form>", self._box("main", "{}")],
            [12, 5, 1, 1],
        )
        return f"<html><body>{wrapper[0].replace('{}', page)}</body></html>"

    def _article(self) -> str:
        head = (
            self._main(self._draw.choice(["h1", "h1", "h1", "h2"]), self._words(1, 12))
            if self._maybe(0.85)
            else ""
        )
        head += self._some(0.2, self._credits)
        html = (
            f"<header>{head}</header>"
            if self._maybe(0.2 * self._semantic_share)
            else head
        )
        parts = [self._paragraph()]
        for _ in range(self._draw.choice([0, 1, 2, 4, 6, 9, 14])):
            inserts = self._some(
                0.06, self._heading, self._list, self._quote, self._table, self._advert
            )
            parts.append(
                inserts
                + self._some(0.015, self._sidebar, self._form, self._notice)
                + self._paragraph()
            )
        if self._maybe(0.15):
            parts = [
                f"<section>{''.join(parts[start : start + 2])}</section>"
                for start in range(0, len(parts), 2)
            ]
        html += (
            self._box("article", "".join(parts), "div")
            if self._maybe(0.25)
            else "".join(parts)
        )
        html += self._some(
            0.08, self._credits, self._menu, self._form, self._footer, self._comments
        )
        return (
            html
            if self._maybe(0.05)
            else self._box(self._draw.choice(["article", "article", "main"]), html)
        )

    def _paragraph(self) -> str:
        text = (
            self._words(1, 6)
            if self._maybe(0.15)
            else self._draw.choice(self._paragraphs)
        )
        return self._main(self._paragraph_tag, text)

    def _heading(self) -> str:
        return self._main("h2", self._words(1, 8))

    def _list(self) -> str:
        return f"<ul>{''.join(self._main('li', self._words(1, 20)) for _ in self._times(2, 5))}</ul>"

    def _quote(self) -> str:
        if self._maybe(0.5):
            return self._main(
                self._draw.choice(["blockquote", "pre"]), self._words(4, 40)
            )
        return f"<blockquote>{self._paragraph()}</blockquote>"

    def _table(self) -> str:
        rows = (
            "".join(self._main(tag, self._words(1, 4)) for _ in range(2))
            for tag in ("th", "td", "td")
        )
        return f"<table><tr>{'<tr>'.join(rows)}</table>"

    def _header(self) -> str:
        site_name = self._other(
            self._draw.choice(["h1", "div", "p"]), 1, 4, linked=self._maybe(0.5)
        )
        return self._box("header", site_name + self._some(0.5, self._blurb, self._menu))

    def _menu(self) -> str:
        return self._box("menu", self._links())

    def _sidebar(self) -> str:
        heading = self._other("h3", 1, 3) * self._maybe(0.7)
        return self._box(
            "sidebar", heading + self._some(0.6, self._links, self._blurb, self._blurb)
        )

    def _advert(self) -> str:
        return self._box("advert", self._blurb())

    def _notice(self) -> str:
        return self._box("notice", self._blurb())

    def _credits(self) -> str:
        return f'<p class="{self._draw.choice(ROLE_KEYWORDS["credits"])}">{self._other("span", 2, 6)}</p>'

    def _form(self) -> str:
        form = f"<form>{self._some(0.5, self._blurb)}{self._other('label', 1, 8)}<input></form>"
        signup_block = self._box(
            "signup", self._draw.choice([form, self._blurb(), self._links()])
        )
        return self._draw.choice([signup_block, form])

    def _footer(self) -> str:
        template = self._draw.choice(["<p>&copy; {}</p>", "&copy; {}", "<p>{}</p>"])
        copyright_notice = template.format(self._other("span", 2, 25))
        return self._box(
            "footer", self._some(0.4, self._links, self._blurb) + copyright_notice
        )

    def _comments(self) -> str:
        def render_comment() -> str:
            html = self._other("p", 3, 120)
            html = (
                self._box(self._draw.choice(["main", "article"]), html)
                if self._maybe(0.1)
                else html
            )
            html = (
                self._other("b", 1, 3, linked=self._maybe(0.4)) * self._maybe(0.7)
                + html
            )
            return (
                self._box("comments", html)
                if self._maybe(0.6)
                else f"<div>{html}</div>"
            )

        heading = self._other("h3", 1, 3) * self._maybe(0.6)
        return self._box(
            "comments", heading + "".join(render_comment() for _ in self._times(1, 5))
        )

    def _links(self) -> str:
        tag = self._draw.choice(["li", "span"])
        separator = (
            ""
            if tag == "li"
            else self._draw.choice([" ", " | ", " &middot; ", " &gt; "])
        )
        links = separator.join(
            self._other(tag, 1, self._draw.choice([1, 9]), linked=True)
            for _ in self._times(2, 6)
        )
        parent_tag = (
            "ul"
            if tag == "li"
            else "td" if self._uses_tables else self._draw.choice(["div", "p"])
        )
        return f"<{parent_tag}>{links}</{parent_tag}>"

    def _blurb(self) -> str:
        return self._other(
            self._draw.choice(["p", "p", "span", "div"]), 3, 60, linked=self._maybe(0.1)
        )

    def _main(self, tag: str, text: str) -> str:
        self.main_text.append(text)
        link_end = self._draw.randrange(min(len(text), 60)) if self._maybe(0.15) else 0
        return f'<{tag}><a href="/">{escape(text[:link_end])}</a>{escape(text[link_end:])}</{tag}>'

    def _other(
        self, tag: str, min_words: int, max_words: int, linked: bool = False
    ) -> str:
        # Prefix a zero-width space so boilerplate is not mistaken for an article block with the same text.
        text = f"&#8203;{escape(self._words(min_words, max_words))}"
        return (
            f'<{tag}><a href="/">{text}</a></{tag}>'
            if linked
            else f"<{tag}>{text}</{tag}>"
        )

    def _box(self, role: str, inner_html: str, tag: str | None = None) -> str:
        if tag is None and role in _SEMANTIC_TAGS and self._maybe(self._semantic_share):
            return f"<{_SEMANTIC_TAGS[role]}>{inner_html}</{_SEMANTIC_TAGS[role]}>"
        css_class = (
            self._draw.choice(ROLE_KEYWORDS[role])
            if self._maybe(self._named_share)
            else "box"
        )
        if self._uses_tables:
            return f'<table><tr><td class="{css_class}">{inner_html}</td></tr></table>'
        return f'<div class="{css_class}">{inner_html}</div>'

    def _words(self, min_words: int, max_words: int) -> str:
        words = self._draw.choice(self._paragraphs).split()
        count = self._draw.randint(min_words, max_words)
        return " ".join(words[:count] if self._maybe(0.5) else words[-count:])

    def _some(self, probability: float, *renderers: Callable[[], str]) -> str:
        return "".join(render() for render in renderers if self._maybe(probability))

    def _maybe(self, probability: float) -> bool:
        return self._draw.random() < probability

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._draw.randint(min_count, max_count))
