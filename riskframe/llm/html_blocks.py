"""Split an HTML page into the leaf blocks of its DOM and extract features for each block.

A block is the text between two block-level tags. Like a browser, the parser tolerates malformed HTML: it closes
unclosed elements and ignores stray end tags. It runs in time linear in the page size, regardless of nesting depth.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# Standard HTML elements by category: block-level, void (no content), raw text (no markup), and no visible body text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table"
    " tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Keywords in tag names, classes, IDs and roles that indicate an element's purpose.
ROLE_KEYWORDS = {
    "comments": "comment comments commentlist discussion replies reply respond responses reviews".split(),
    "advert": "ad ads adsense advert adverts advertisement advertising banner promo sponsor sponsored".split(),
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay popup".split(),
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination skip toolbar".split(),
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget".split(),
    "signup": "login newsletter search share sharing signup social subscribe subscription".split(),
    "footer": "bottom colophon contentinfo copyright foot footer legal".split(),
    "credits": "author byline dateline meta tags".split(),
    "header": "branding header logo masthead topbar".split(),
    "article": "article articlebody entry post prose story".split(),
    "main": "content main primary".split(),
}
CONTENT_ROLES = frozenset({"article", "main"})

# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_ANCESTOR_TAGS = frozenset(
    "article aside blockquote figure footer form header main nav".split()
)
# Ignore content roles under these ancestors, since comments and teasers can also be marked up as articles.
_BOILERPLATE_FEATURES = frozenset({"under=comments", "in=aside", "in=footer", "in=nav"})
_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?|<!--(?:-?>|.*?(?:-->|\Z))|<[!?/][^>]*>?""",
    re.DOTALL,
)
_RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE) for tag in RAW_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Keep at most eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_NAME = re.compile(r"\b(?:has|with|no|is|tag|category)[-_]\S+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element and its inherited state: ancestor features, the innermost purpose, and visibility."""

    tag: str
    container: Element | None
    ancestry: frozenset[str]
    purpose: str | None
    is_hidden: bool


@dataclass(slots=True)
class Block:
    """A leaf block. ``element`` contains its longest text node, and ``holder`` is the enclosing block-level element."""

    text: str
    link_share: float
    element: Element
    holder: Element


def parse_leaf_blocks(html: str | None) -> list[Block]:
    """Return the visible text blocks in document order, with character references decoded and whitespace collapsed."""
    parser, html, pos = _BlockParser(), html or "", 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            parser.text(html[pos : markup.start()])
        pos = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if is_end_tag:
            parser.end(tag)
        elif tag in RAW_TAGS:
            raw_end = (
                markup
                if attributes.endswith("/")
                else _RAW_END_PATTERNS[tag].search(html, pos)
            )
            pos = raw_end.end() if raw_end else len(html)
        elif tag:
            parser.start(tag, attributes)
    parser.text(html[pos:])
    parser.end_block()
    return parser.blocks


def block_features(blocks: list[Block]) -> list[list[str]]:
    """Extract features from each block's ancestors, text, and position relative to the page's main content."""
    prose_lengths = Counter()
    for block in blocks:
        if block.element.purpose is None or block.element.purpose in CONTENT_ROLES:
            prose_lengths[block.holder.container] += len(block.text) * (
                1 - block.link_share
            )
    main_container, max_length = max(
        prose_lengths.items(), key=lambda item: item[1], default=(None, 0)
    )
    main_indices = [
        i for i, block in enumerate(blocks) if block.holder.container is main_container
    ] or [0]
    title_container = next(
        (
            block.holder.container
            for block in reversed(blocks)
            if block.holder.tag == "h1"
        ),
        None,
    )
    has_content_role = any(block.element.purpose in CONTENT_ROLES for block in blocks)

    features = []
    for i, block in enumerate(blocks):
        text = block.text
        purpose = block.element.purpose
        container = block.holder.container
        tag = "h2" if block.holder.tag in ("h3", "h4", "h5", "h6") else block.holder.tag
        relative_position = (
            "before"
            if i < main_indices[0]
            else "after" if i > main_indices[-1] else "within"
        )
        grandparent = container and container.container
        ancestors = (
            block.holder,
            container,
            grandparent,
            grandparent and grandparent.container,
        )
        features.append(
            [
                *block.element.ancestry,
                f"tag={tag},{main_container in ancestors}",
                f"purpose={purpose or has_content_role}",
                f"heading={tag == 'h1'},{purpose}",
                f"length={len(text).bit_length()}",
                f"links={round(4 * block.link_share)}",
                f"sentence={text[-1] in '.!?。'}",
                f"copyright={'©' in text}",
                f"bulk={relative_position},{main_container in ancestors}",
                f"title={title_container in ancestors if title_container else None}",
                f"prose={round(4 * prose_lengths[container] / max(max_length, 1))}",
            ]
        )
    return features


def are_siblings(blocks: list[Block]) -> list[bool]:
    """Return whether each block has the same container as the previous block."""
    containers = [block.holder.container for block in blocks]
    return [
        i > 0 and container is containers[i - 1]
        for i, container in enumerate(containers)
    ]


class _BlockParser:
    """Tracks the stack of open elements and buffers text until a block-level tag ends the block."""

    def __init__(self) -> None:
        root = Element("", None, frozenset(), None, is_hidden=False)
        self.blocks: list[Block] = []
        self._open, self._holders = [root], [root]
        self._n_open: Counter[str] = Counter()
        self._link: Element | None = None
        self._pieces: list[str] = []
        self._longest = (0, root)
        self._n_linked = 0
        self._is_after_break = False

    def text(self, raw_text: str) -> None:
        if self._open[-1].is_hidden:
            return
        self._pieces.append(unescape(_DECIMAL_REFERENCE.sub(r"&#\1", raw_text)))
        if length := len(self._pieces[-1].strip()):
            self._is_after_break = False
            self._n_linked += length if self._link else 0
            if length > self._longest[0]:
                self._longest = length, self._open[-1]

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            # Treat a single <br> as whitespace and two in a row as a paragraph break.
            self.end_block() if self._is_after_break else self._pieces.append(" ")
            self._is_after_break = True
        elif tag in BLOCK_TAGS:
            self.end_block()
            while self._holders[-1].tag == "p" or self._holders[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._holders[-1].tag)
        if tag in VOID_TAGS or (tag in INVISIBLE_TAGS and attributes.endswith("/")):
            return
        parent = self._open[-1]
        purpose, is_hidden = _classify_element(tag, attributes)
        if purpose in CONTENT_ROLES and not parent.ancestry.isdisjoint(
            _BOILERPLATE_FEATURES
        ):
            purpose = None
        ancestry = _extend_ancestry(parent.ancestry, tag, purpose)
        purpose = purpose or parent.purpose
        is_hidden = is_hidden or parent.is_hidden
        self._open.append(Element(tag, self._holders[-1], ancestry, purpose, is_hidden))
        self._n_open[tag] += 1
        if tag in BLOCK_TAGS:
            self._holders.append(self._open[-1])
        elif tag == "a" and "href" in attributes.lower():
            self._link = self._open[-1]

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        elif tag == "a":
            self._link = None
        if self._n_open[tag]:
            self._close(tag)

    def end_block(self) -> None:
        if self._longest[0]:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                Block(
                    text,
                    min(self._n_linked / len(text), 1),
                    self._longest[1],
                    self._holders[-1],
                )
            )
            self._longest, self._n_linked = (0, self._open[0]), 0
        self._pieces.clear()

    def _close(self, tag: str) -> None:
        """Close the innermost ``tag`` element and its open descendants. Formatting tags do not close blocks."""
        while (
            self._open[-1] is not self._holders[-1]
            or tag in BLOCK_TAGS
            or tag in INVISIBLE_TAGS
        ):
            element = self._open.pop()
            self._n_open[element.tag] -= 1
            if element is self._holders[-1]:
                self._holders.pop()
            if element is self._link:
                self._link = None
            if element.tag == tag:
                return


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str | None, bool]:
    """Infer an element's purpose and whether it is hidden from its tag and attributes."""
    attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    if tag in ("html", "body"):
        return None, False
    names = _STATE_NAME.sub(
        "",
        " ".join(attrs.get(name, "") for name in ("class", "id", "role", "itemprop")),
    )
    tokens = {token.lower() for token in _NAME_WORD.findall(f"{tag} {names}")}
    purpose = next(
        (
            purpose
            for purpose, keywords in ROLE_KEYWORDS.items()
            if not tokens.isdisjoint(keywords)
        ),
        None,
    )
    return purpose, tag in INVISIBLE_TAGS or "hidden" in attrs or bool(
        _HIDING_STYLE.search(attrs.get("style", ""))
    )


@lru_cache(maxsize=4096)
def _extend_ancestry(
    ancestry: frozenset[str], tag: str, purpose: str | None
) -> frozenset[str]:
    return ancestry.union(
        [f"in={tag}"] * (tag in _ANCESTOR_TAGS),
        [f"under={purpose}"] * (purpose is not None),
    )
