"""Parse a web page into a sequence of leaf blocks and extract features for each.

A *leaf block* is the text between two adjacent block-level tags or double line breaks. Content
that a browser never renders as text, such as scripts, styles and hidden elements, is skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio canvas iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags that structure body text. _BLOCK_TAGS adds the page layout tags.
_TEXT_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hr li ol p pre ul".split()
)
_BLOCK_TAGS = _TEXT_TAGS | frozenset(
    "address article aside body center details dialog div fieldset footer form header hgroup "
    "html legend main menu nav section summary table tbody td tfoot th thead tr".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Page regions, with the semantic tags that declare them and the keywords commonly used for them
# in classes, ids and roles. The model learns how reliable each signal is.
REGION_TAGS = {
    "article": ("article",),
    "main": ("main",),
    "menu": ("nav", "menu"),
    "header": ("header",),
    "footer": ("footer", "address"),
    "sidebar": ("aside",),
    "notice": ("dialog",),
    "form": ("form", "fieldset", "button", "label"),
}
REGION_WORDS = {
    "article": "article entry post prose story",
    "main": "body content main text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tabs toc",
    "header": "banner head header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment comments discussion disqus replies reply respond responses",
    "extras": "author byline meta share sharing social tags",
}
_TAG_TO_REGION = {tag: region for region, tags in REGION_TAGS.items() for tag in tags}
_WORD_TO_REGION = {
    word: region for region, words in REGION_WORDS.items() for word in words.split()
}
# Stop words that add no meaning to a name such as "comment-list" or "top-menu".
_FILLER_WORDS = frozenset(
    "area bar block bottom box buttons col container form inner item items left links list outer "
    "page panel primary right row section site slot thread top user wrap wrapper".split()
)
# Words indicating that a name describes an element's state or topic rather than its role.
STATE_WORDS = "category has hide is no show tag with without".split()
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_UNFINISHED_TAG_PATTERN = re.compile("<[A-Za-z/!?]")
_COMMENT_PATTERN = re.compile("<!--(?:-?>|.*?--!?>)", re.DOTALL)
# Truncate numeric character references to eight digits, which is already outside the Unicode
# range. Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_CONTENT_REGIONS = frozenset(("article", "main"))

# CRF link types: a block's position in the layout relative to the previous block.
SAME_BOX, NEARBY_BOX, OTHER_BOX = range(3)
NUM_LINK_TYPES = 3


def _infer_regions(tag: str, names: list[str]) -> tuple[set[str], set[str]]:
    """Return the explicit and the hinted regions for an element's classes, id and roles.

    A name is explicit if its last non-filler word is a region keyword, as in ``comment-list`` and
    ``inline-ad``, whereas ``social-impact`` and ``has-comments`` are ambiguous. Sections and
    headings are often named after their titles, so for those every word must be a keyword.
    """
    explicit, hinted = set(), set()
    for name in names:
        words = [
            w
            for w in map(str.lower, _NAME_WORD_PATTERN.findall(name))
            if w not in _FILLER_WORDS
        ]
        regions = {_WORD_TO_REGION[word] for word in words if word in _WORD_TO_REGION}
        must_match = words if tag == "section" or tag in _HEADING_TAGS else words[-1:]
        is_explicit = set(must_match) <= _WORD_TO_REGION.keys() and set(
            words
        ).isdisjoint(STATE_WORDS)
        # In "post-comments" or "sidebar-content", the more specific region takes precedence.
        (explicit if is_explicit else hinted).update(
            regions - _CONTENT_REGIONS or regions
        )
    return explicit, hinted - _CONTENT_REGIONS


class Element:
    """An open HTML element and the state it inherits from its ancestors.

    ``block`` is the nearest block-level element and ``box`` is the nearest layout container.
    ``regions`` holds the explicit regions of the element and its ancestors, and ``nearest`` is the
    innermost one. ``hint`` is a region that is only hinted at by a name at or inside that level,
    paired with the tag carrying the name.
    """

    __slots__ = (
        "tag parent block box hidden linked regions nearest declared hint".split()
    )

    def __init__(
        self, tag: str, attributes: list[tuple[str, str | None]], parent: Element | None
    ):
        self.tag, self.parent = tag, parent
        if parent is None:
            self.block = self.box = self
            self.hidden = self.linked = False
            self.regions = frozenset()
            self.nearest = "none"
            self.declared = frozenset()
            self.hint = None
            return
        names = []
        self.hidden = parent.hidden or tag in _NON_RENDERED_TAGS
        for name, value in attributes if tag not in ("html", "body") else ():
            if value and name in ("class", "id", "role", "itemprop"):
                names += value.split()
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                self.hidden = True
        explicit, hinted = _infer_regions(tag, names) if names else (set(), set())
        if tag in _CONTENT_REGIONS:
            # <article> and <main> demote names to hints. User comments are the exception, since
            # they are also marked up as articles.
            is_comment = explicit == {"comments"}
            explicit, hinted = (
                (explicit, hinted)
                if is_comment
                else ({tag}, hinted | explicit - _CONTENT_REGIONS)
            )
        elif tag in _TAG_TO_REGION:
            explicit.add(_TAG_TO_REGION[tag])
        explicit = explicit - _CONTENT_REGIONS or explicit
        self.hint = (min(hinted), tag) if hinted else None if explicit else parent.hint
        self.block = self if tag in _BLOCK_TAGS else parent.block
        self.box = self if tag in _BLOCK_TAGS and tag not in _TEXT_TAGS else parent.box
        self.linked = parent.linked or tag == "a"
        self.regions = parent.regions | explicit if explicit else parent.regions
        self.nearest = min(explicit, default=parent.nearest)
        self.declared = (
            parent.declared | {tag} if tag in _TAG_TO_REGION else parent.declared
        )

    def outer_box(self) -> Element:
        return self.box.parent.box if self.box.parent else self.box


class Block(NamedTuple):
    """A leaf block. ``element`` is the innermost element enclosing all of its text."""

    text: str
    element: Element
    link_share: float


class _BlockParser(HTMLParser):
    """A non-recursive block parser that tolerates unclosed, unmatched and deeply nested tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._top = Element("html", [], None)
        self._open = Counter()
        self._chunks: list[str] = []
        self._holder: Element | None = None
        self._linked, self._after_break = 0, False

    def end_block(self) -> None:
        if self._holder:
            text = " ".join("".join(self._chunks).split())
            self.blocks.append(
                Block(text, self._holder, min(1, self._linked / len(text)))
            )
        self._chunks, self._holder, self._linked = [], None, 0

    def _close(self, tag: str) -> None:
        while self._open[tag]:
            closed, self._top = self._top, self._top.parent
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                break

    def parse_comment(self, start: int) -> int:
        """Find the end of a comment as a browser would, also accepting ``<!-->`` and ``--!>``."""
        comment = _COMMENT_PATTERN.match(self.rawdata, start)
        return comment.end() if comment else -1

    def parse_html_declaration(self, start: int) -> int:
        """End any other ``<!`` construct at the next ``>``, even if it is malformed."""
        return self.parse_bogus_comment(start)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._top.hidden:
            self._chunks.append(" ")
            if self._after_break:
                self.end_block()
            self._after_break = True
        elif tag in _BLOCK_TAGS and self._top.hidden == self._top.block.hidden:
            while self._top.block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close(self._top.block.tag)
            if not self._top.hidden:
                self.end_block()
        if tag not in _VOID_TAGS:
            self._top = Element(tag, attrs, self._top)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        was_hidden = self._top.hidden
        self._close(tag)
        if tag in _BLOCK_TAGS and not (was_hidden and self._top.hidden):
            self.end_block()

    def handle_data(self, data: str) -> None:
        current = self._top
        if current.hidden:
            return
        self._chunks.append(data)
        if data and not data.isspace():
            self._holder = current if self._holder in (None, current) else current.block
            self._linked += len(data) * current.linked
            self._after_break = False


def parse_leaf_blocks(html: str | None) -> list[Block]:
    """Return the blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html or ""))
    if not _UNFINISHED_TAG_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks


def _classify_link(first: Element, second: Element) -> int:
    if first.box is second.box and (first.regions, first.hint) == (
        second.regions,
        second.hint,
    ):
        return SAME_BOX
    first_boxes = {first.box, first.outer_box()}
    second_boxes = {second.box, second.outer_box()}
    return NEARBY_BOX if first_boxes & second_boxes else OTHER_BOX


def block_features(blocks: list[Block]) -> Iterator[tuple[list[str], int]]:
    """Yield each block's feature names and its link type relative to the previous block."""
    box_chars, outer_box_chars = Counter(), Counter()
    for text, element, link_density in blocks:
        if element.nearest == "none" or element.nearest in _CONTENT_REGIONS:
            box_chars[element.box] += len(text) * (1 - link_density)
            outer_box_chars[element.outer_box()] += len(text) * (1 - link_density)
    max_chars = max(box_chars.values(), default=0) or 1
    total_chars = box_chars.total() or 1
    content_idx = [
        i for i, block in enumerate(blocks) if block.element.regions <= _CONTENT_REGIONS
    ]
    page_region = min(
        {region for i in content_idx for region in blocks[i].element.regions},
        default="none",
    )
    h1_idx = [i for i, block in enumerate(blocks) if block.element.block.tag == "h1"]
    title_idx = next((i for i in h1_idx if not blocks[i].link_share), None)

    for i, (text, element, link_density) in enumerate(blocks):
        tag, nearest = element.block.tag, element.nearest
        content_region = min(element.regions & _CONTENT_REGIONS, default="none")
        size_bucket = min(len(text).bit_length(), 10)
        link_bucket = int(4 * link_density + 0.5)
        title_relation = "none"
        if title_idx is not None:
            title_relation = f"{(i > title_idx) - (i < title_idx)},{_classify_link(blocks[title_idx].element, element)}"
        # These features mean different things inside and outside a declared article, so they are
        # crossed with the content region.
        base_features = (
            f"tag={tag}",
            f"size={size_bucket}",
            f"links={link_bucket}",
            f"stop={text[-1] in '.!?。'}",
            f"symbols={'©' in text or '|' in text or '·' in text}",
            f"box={int(3 * box_chars[element.box] / max_chars)}",
            f"family={int(3 * outer_box_chars[element.outer_box()] / total_chars)}",
            f"title={title_relation}",
            f"page={page_region}",
            f"nearest={nearest}",
            f"edge={i == 0},{i == len(blocks) - 1}",
        )
        features = [f"{content_region}:{feature}" for feature in base_features]
        features += [f"within={region}" for region in element.regions]
        features += [f"ancestor={ancestor}" for ancestor in element.declared]
        features += [
            f"{content_region}:{nearest}>{tag}",
            f"{content_region}:{tag}:{title_relation}",
            f"links={link_bucket}",
        ]
        if element.hint:
            region, hint_tag = element.hint
            hint_features = (
                region,
                hint_tag,
                f"{region}@{hint_tag}",
                f"{hint_tag}>{tag}",
                *base_features[1:3],
            )
            features += [
                f"{content_region}:hint:{feature}" for feature in hint_features
            ]
        yield features, (
            _classify_link(blocks[i - 1].element, element) if i else OTHER_BOX
        )
