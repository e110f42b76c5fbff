"""Generate labelled pages from unlabelled ones, to train an extractor without manual annotation.

When a page marks up its article with semantic HTML, that markup provides the labels. A model
trained only on such pages would overfit to the markup, so each page's text is also rendered into
synthetic layouts with random boilerplate and with class names that are descriptive, misleading or
missing. The main text of a synthetic page is known by construction.
"""

from __future__ import annotations

from html import escape
from random import Random

from holdbook.llm.dom_blocks import REGION_TAGS, REGION_WORDS, STATE_WORDS, Block

_NEUTRAL_NAMES = "box col container grid inner item panel row wrap".split()
# Suffixes that change the meaning of a class name or id, as in "legal-questions".
_TOPICS = "history impact open questions".split()
_BOILERPLATE_REGIONS = [
    region for region in REGION_WORDS if region not in ("article", "main")
]
_SEMANTIC, _NAMED, _BARE = range(3)


def extract_declared_text(blocks: list[Block]) -> list[str]:
    """Return the text of the non-boilerplate blocks inside an ``article`` or ``main`` element."""
    for tag in ("article", "main"):
        texts = [
            block.text
            for block in blocks
            if tag in block.element.declared
            and block.link_share < 1
            and (
                block.element.regions <= {"article", "main"}
                or block.element.block.tag == "h1"
            )
        ]
        if texts:
            return texts
    return []


class SyntheticLayout:
    """A random page built from ``paragraphs``, with markup in ``html`` and main text in ``main``."""

    def __init__(self, paragraphs: list[str], rng: Random):
        self._random = rng
        self._words = " ".join(paragraphs).split()
        self._style = rng.choice((_SEMANTIC, _NAMED, _BARE))
        self._tabular = self._style != _SEMANTIC and self._chance(0.2)
        self.main: list[str] = []
        if self._style != _BARE or self._chance(0.65):
            body = self._furnished(self._article(paragraphs))
        elif self._chance(0.8):
            body = self._article(paragraphs)
        else:
            body = self._content(rng.choice(("p", "br")), paragraphs[0])
        self.html = f"<html><body>{self._wrapped(body)}</body></html>"

    def _furnished(self, article: str) -> str:
        column = self._region("article", article) + self._some(
            0.4, self._sidebar, self._comments
        )
        if self._chance(0.5):
            column = self._region(
                "main", self._some(0.2, self._menu, self._advert) + column
            )
        columns = [column, self._some(0.5, self._sidebar)]
        self._random.shuffle(columns)
        return (
            self._some(0.55, self._notice, self._header, self._menu, self._advert)
            + self._wrapped("".join(columns))
            + self._some(0.2, self._form, self._advert, self._notice)
            + self._some(0.85, self._footer)
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, probability: float, *builders) -> str:
        fragments = [builder() for builder in builders if self._chance(probability)]
        self._random.shuffle(fragments)
        return "".join(fragments)

    def _several(self, min_count: int, max_count: int, builder) -> list[str]:
        return [builder() for _ in range(self._random.randint(min_count, max_count))]

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                self._words, k=self._random.randint(min_words, max_words)
            )
        )

    def _filler(self, min_words: int, max_words: int) -> str:
        return escape(self._phrase(min_words, max_words)) + "." * (
            max_words > 8 and self._chance(0.8)
        )

    def _passage(self, min_words: int, max_words: int) -> str:
        text = self._filler(min_words, max_words)
        return f"<p>{text}</p>" if self._chance(0.6) else text

    def _anchor(self, max_words: int = 2) -> str:
        return f'<a href="/">{self._filler(1, max_words)}</a>'

    def _loose_name(self, region: str | None = None) -> str:
        """Return an ambiguous name for ``region``, or a misleading boilerplate name by default."""
        word = self._random.choice(
            REGION_WORDS[region or self._random.choice(_BOILERPLATE_REGIONS)].split()
        )
        state = self._random.choice(STATE_WORDS)
        topic = self._random.choice(_TOPICS)
        return self._random.choice((f"{state}-{word}", f"{word}-{topic}"))

    def _wrapped(self, inner: str) -> str:
        if self._style != _BARE and self._chance(0.08):
            return f'<div class="{self._loose_name()}">{inner}</div>'
        return f"<div>{inner}</div>" if self._chance(0.4) else inner

    def _region(self, region: str, inner: str) -> str:
        is_boilerplate = region in _BOILERPLATE_REGIONS
        extra_class = (
            self._loose_name() if not is_boilerplate and self._chance(0.15) else ""
        )
        if self._style == _SEMANTIC and region in REGION_TAGS and self._chance(0.9):
            return f'<{REGION_TAGS[region][0]} class="{extra_class}">{inner}</{REGION_TAGS[region][0]}>'
        is_named = self._style != _BARE and self._chance(0.9)
        class_name = self._random.choice(
            REGION_WORDS[region].split() if is_named else _NEUTRAL_NAMES
        )
        if is_named and is_boilerplate and self._chance(0.08):
            class_name = self._loose_name(region)
        if self._tabular:
            return f'<table><tr><td class="{class_name} {extra_class}">{inner}</td></tr></table>'
        return f'<div class="{class_name} {extra_class}">{inner}</div>'

    def _links(self, max_words: int) -> str:
        anchors = self._several(2, 6, lambda: self._anchor(max_words))
        if self._chance(0.3):
            return self._random.choice((" | ", " ", " &gt; ")).join(anchors)
        return "<ul>" + "".join(f"<li>{anchor}</li>" for anchor in anchors) + "</ul>"

    def _heading(self) -> str:
        level = self._random.randint(2, 4)
        return f"<h{level}>{self._filler(1, 3)}</h{level}>" * self._chance(0.6)

    def _menu(self) -> str:
        return self._region("menu", self._links(2))

    def _header(self) -> str:
        site_name = self._random.choice(
            (f"<h1>{self._anchor()}</h1>", self._passage(1, 6))
        )
        return self._region("header", site_name + self._some(0.5, self._menu))

    def _footer(self) -> str:
        line = "&copy; " * self._chance(0.6) + self._filler(2, 25)
        line = f"<p>{line}</p>" if self._chance(0.5) else line
        return self._region("footer", self._some(0.4, self._menu) + line)

    def _sidebar(self) -> str:
        parts = self._some(0.7, lambda: self._links(8), lambda: self._passage(8, 60))
        return self._region("sidebar", self._heading() + parts)

    def _notice(self) -> str:
        button = f" <button>{self._filler(1, 2)}</button>" * self._chance(0.6)
        return self._region("notice", self._passage(8, 45) + button)

    def _advert(self) -> str:
        return self._region(
            "advert", self._random.choice((self._passage(2, 25), self._anchor(9)))
        )

    def _form(self) -> str:
        fields = f"<label>{self._filler(1, 5)}</label><input><button>{self._filler(1, 2)}</button>"
        return f"<form>{self._some(0.5, lambda: f'<p>{self._filler(4, 20)}</p>')}{fields}</form>"

    def _extras(self) -> str:
        return self._region(
            "extras", self._links(1) if self._chance(0.7) else self._filler(2, 6)
        )

    def _comments(self) -> str:
        tag = self._random.choice(
            ("div", "li", "article" if self._style == _SEMANTIC else "div")
        )
        class_attr = ' class="comment"' * (self._style != _BARE and self._chance(0.6))
        has_author = self._chance(0.6)

        def build_comment() -> str:
            author = f"<b>{self._filler(1, 3)}</b>" * has_author
            return f"<{tag}{class_attr}>{author}<p>{self._filler(3, 80)}</p></{tag}>"

        thread = "".join(self._several(1, 6, build_comment))
        return self._region(
            "comments", self._heading() + thread + self._some(0.3, self._form)
        )

    def _content(self, tag: str, text: str) -> str:
        self.main.append(text)
        words = escape(text).split()
        if len(words) > 5 and self._chance(0.2):
            i = self._random.randrange(len(words) - 2)
            words[i : i + 2] = [f'<a href="/">{words[i]} {words[i + 1]}</a>']
        inner = " ".join(words)
        if tag == "br":
            return f"{inner}<br><br>"
        return (
            f"<ul><li>{inner}</li></ul>" if tag == "li" else f"<{tag}>{inner}</{tag}>"
        )

    def _table(self) -> str:
        def build_row() -> str:
            cells = (self._content("td", self._phrase(1, 4)) for _ in range(2))
            return f"<tr>{''.join(cells)}</tr>"

        return f"<table>{''.join(self._several(1, 3, build_row))}</table>"

    def _article(self, paragraphs: list[str]) -> str:
        title = ""
        if self._chance(0.85):
            title = self._content(
                "h1" if self._chance(0.85) else "h2", self._phrase(1, 12)
            )
        if self._style != _BARE and self._chance(0.25):
            title = self._region("header", title + self._some(0.4, self._extras))
        default_tag = self._random.choice(("p",) * 8 + ("div", "br"))
        parts = []
        has_sections = self._style != _BARE and self._chance(0.2)
        section_tag = self._random.choice(("section", "section", "div"))
        for text in paragraphs:
            section_start = len(parts)
            if self._chance(0.5 if has_sections else 0.1):
                parts.append(
                    self._content(self._random.choice(("h2", "h3")), self._phrase(1, 7))
                )
            alt_tag = self._random.choice(("li", "li", "blockquote", "pre"))
            parts.append(
                self._content(alt_tag if self._chance(0.15) else default_tag, text)
            )
            if has_sections and self._chance(0.5):
                parts.insert(
                    section_start, f'<{section_tag} id="{self._loose_name()}">'
                )
                parts.append(f"</{section_tag}>")
            parts.append(self._some(0.03, self._table))
            if self._style != _BARE:
                boilerplate_builders = (
                    self._advert,
                    self._sidebar,
                    self._notice,
                    self._form,
                )
                parts.append(self._some(0.035, *boilerplate_builders))
        text = "".join(parts)
        text = self._region("main", text) if self._chance(0.3) else text
        trailer = self._some(0.15, self._extras, self._menu)
        if self._style != _BARE:
            trailer += self._some(0.12, self._footer, self._comments)
        return title + self._some(0.15, self._extras) + text + trailer
