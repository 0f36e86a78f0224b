"""Parse an HTML page into blocks of visible text."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark meta nobr"
    " picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tags, roles and class or id keywords that identify boilerplate and content sections.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb"
    " breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog"
    " disclaimer discussion disqus foot footer gdpr legal login masthead menu modal nav navbar navigation newsletter"
    " notice pager pagination popup promo recommended related replies reply respond search share sharing side"
    " sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}
_MAIN_KEYWORDS = {"content", "main"}
_IGNORED_CLASS_PATTERN = re.compile(
    r"(^|[-_])(has|no|with|without)[-_]|^(category|tag)-"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ContentHint(IntEnum):
    """A block's content type, inferred from its enclosing elements. `FURNITURE` denotes boilerplate."""

    FURNITURE = -1
    NONE = 0
    MAIN = 1
    ARTICLE = 2


class Block(NamedTuple):
    """Text between two block-level tags, with its total and linked word counts."""

    text: str
    tag: str
    mark: int
    words: int
    linked_words: int


class _Element(NamedTuple):
    tag: str
    block_tag: str
    mark: ContentHint
    is_unseen: bool
    is_in_form: bool


def extract_text_blocks(html: str | None) -> list[Block]:
    """Return the non-empty text blocks in document order, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but the standard library parser may reject them.
    parser.feed((html or "").replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.blocks


def _classify_element(
    tag: str, attributes: dict[str, str | None], parent_hint: ContentHint
) -> ContentHint:
    if tag in ("html", "body"):
        return ContentHint.NONE
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_hint, ContentHint.MAIN)
    attribute_tokens = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    ).split()
    keywords = {
        word.lower()
        for token in attribute_tokens
        if not _IGNORED_CLASS_PATTERN.search(token)
        for word in _WORD_PATTERN.findall(token)
    }
    is_page_header = (
        parent_hint == ContentHint.NONE
        and "header" in keywords | {tag}
        and not keywords & _ARTICLE_KEYWORDS
    )
    if (
        parent_hint == ContentHint.FURNITURE
        or tag in _BOILERPLATE_TAGS
        or keywords & _BOILERPLATE_KEYWORDS
        or is_page_header
    ):
        return ContentHint.FURNITURE
    if tag == "article" or keywords & _ARTICLE_KEYWORDS:
        return ContentHint.ARTICLE
    return (
        max(parent_hint, ContentHint.MAIN) if keywords & _MAIN_KEYWORDS else parent_hint
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_Element("", "body", ContentHint.NONE, False, False)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked: list[str] = []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS
        if is_block and (self._stack[-1].tag == "p" or not self._stack[-1].is_unseen):
            self._close("p")
            self.end_block()
        if self._stack[-1].block_tag in _CLOSED_BY_SIBLING.get(tag, ()):
            self._close(self._stack[-1].block_tag)
        elif tag == "a":
            self._close("a")
        elif tag == "br":
            self._break_line()
        if tag not in _VOID_TAGS:
            self._push(tag, dict(attrs), is_block)

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self._stack[-1].is_unseen:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unseen:
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._open["a"]:
                self._linked.append(data)

    def end_block(self) -> None:
        if self._pieces and (words := "".join(self._pieces).split()):
            element = self._stack[-1]
            linked_word_count = min(len(words), len(" ".join(self._linked).split()))
            hint = ContentHint.FURNITURE if element.is_in_form else element.mark
            self.blocks.append(
                Block(
                    " ".join(words),
                    element.block_tag,
                    hint,
                    len(words),
                    linked_word_count,
                )
            )
        self._pieces, self._linked = [], []

    def _break_line(self) -> None:
        """Treat a single line break as whitespace, and end the block on a second consecutive one."""
        if self._after_break:
            self.end_block()
        self.handle_data(" ")
        self._after_break = True

    def _push(
        self, tag: str, attributes: dict[str, str | None], is_block: bool
    ) -> None:
        parent = self._stack[-1]
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        block_tag, hint = (
            (tag, _classify_element(tag, attributes, parent.mark))
            if is_block
            else (parent.block_tag, parent.mark)
        )
        # Some sites wrap the whole page in a form, so an element with a stronger content hint isn't treated as part of it.
        is_in_form = tag == "form" or (parent.is_in_form and hint <= parent.mark)
        self._stack.append(
            _Element(
                tag,
                block_tag,
                hint,
                parent.is_unseen or is_hidden or tag in _SKIPPED_TAGS,
                is_in_form,
            )
        )
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` element and any unclosed descendants."""
        remaining = self._open[tag] - 1
        while self._open[tag] > max(remaining, 0):
            if (
                self._stack[-1].tag == self._stack[-1].block_tag
                and not self._stack[-1].is_unseen
            ):
                self.end_block()
            self._open[self._stack.pop().tag] -= 1
