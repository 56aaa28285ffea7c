"""Synthetic web pages with known main text, for training the extractor when no labelled pages are available.

Like real pages, they vary in the boilerplate around and inside the article, in nesting depth, and in whether
elements are identified by semantic tags, by class names or not at all. Some names are deliberately misleading:
article elements can carry boilerplate keywords, and boilerplate can have names outside the keyword lists.
"""

import random
from collections.abc import Callable
from string import ascii_lowercase

from mastwatch.llm.dom import ATTRIBUTE_WORDS, AMBIGUOUS_WORDS, NodeFlag


class SyntheticPage:
    """A page generated deterministically from `seed`, exposing its `html` and ground-truth `main_text`."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._tags, self._names = self._random.choice(
            [(1, 0.1), (0.9, 0.9), (0.9, 0.5), (0, 1), (0, 0.9), (0.4, 0.7), (0, 0)]
        )
        self._insets = self._random.choice([0, 0, 0.05, 0.2])
        self._wanted: list[str] = []
        self.html = f"<html><body>{self._body()}</body></html>"
        self.main_text = "\n".join(self._wanted)

    def _often(self, probability: float) -> bool:
        return self._random.random() < probability

    def _words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._random.random())
        return " ".join(
            "".join(self._random.choices(ascii_lowercase, k=5)) for _ in range(count)
        )

    def _several(
        self, factory: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            factory() for _ in range(self._random.randint(min_count, max_count))
        )

    def _box(
        self,
        inner_html: str,
        tag: str = "div",
        flag: NodeFlag | None = None,
        surely: bool = False,
    ) -> str:
        tag = tag if self._often(self._tags) else "div"
        if not flag or not (surely or self._often(self._names)):
            return f"<{tag}>{inner_html}</{tag}>"
        keywords = [self._random.choice(ATTRIBUTE_WORDS[flag].split())]
        if self._often(0.15):
            keywords.append(
                self._random.choice(ATTRIBUTE_WORDS[NodeFlag.CONTENT_WORD].split())
            )
        if not surely and self._often(0.2):
            keywords.append(self._words(1, 1))
        return f'<{tag} {"id" if not surely and self._often(0.3) else "class"}="{"-".join(keywords)}">{inner_html}</{tag}>'

    def _subject(self, probability: float) -> str:
        """With the given probability, return a topic-style id or class containing a word also used by boilerplate."""
        name = f"{self._random.choice(AMBIGUOUS_WORDS)}-{self._words(1, 1)}"
        return (
            f' {self._random.choice(["id", "class"])}="{name}"'
            if self._often(probability)
            else ""
        )

    def _vaguely_named(self, inner_html: str) -> str:
        return f"<div{self._subject(0.7)}>{inner_html}</div>"

    def _inset(self, inner_html: str) -> str:
        flag = NodeFlag.COMMENT_WORD if self._often(0.2) else NodeFlag.FURNITURE_WORD
        keyword = self._random.choice(ATTRIBUTE_WORDS[flag].split())
        tag, attribute = self._random.choice(
            [("span", f"class={keyword}"), ("span", "hidden"), (f"{keyword}-box", "")]
        )
        return f"<{tag} {attribute}>{inner_html}</{tag}>"

    def _wrapped(self, inner_html: str, probability: float = 0.25) -> str:
        while self._often(probability):
            inner_html = f"<div>{inner_html}</div>"
        return inner_html

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a> '

    def _links(self, max_words: int = 3) -> str:
        if self._often(0.3):
            return self._several(
                lambda: self._link(max_words) + self._random.choice(["", "| "]), 2, 8
            )
        return f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}</li>', 1, 10)}</ul>"

    def _blurb(self, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words) + (
            f" {self._link()}" if self._often(0.3) else ""
        )
        return f"<p>{text}</p>" if self._often(0.5) else text

    def _heading(self, probability: float = 0.6) -> str:
        return f"<h3>{self._words(1, 4)}</h3>" if self._often(probability) else ""

    def _menu(self) -> str:
        return self._box(self._links(), "nav", NodeFlag.FURNITURE_WORD)

    def _notice(self, surely: bool = False) -> str:
        button = f"<button>{self._words(1, 2)}</button>" if self._often(0.2) else ""
        return self._box(
            self._blurb(2, 60) + button,
            self._random.choice(["div", "div", "aside"]),
            NodeFlag.FURNITURE_WORD,
            surely,
        )

    def _form(self) -> str:
        return f"<form>{self._heading(0.3)}{self._blurb(1, 30)}<input><button>{self._words(1, 2)}</button></form>"

    def _teaser(self) -> str:
        return self._box(
            f"<h3>{self._link(10)}</h3>{self._blurb(5, 40)}",
            self._random.choice(["div", "article"]),
        )

    def _sidebar(self) -> str:
        factories = [
            lambda: self._links(10),
            lambda: self._blurb(8, 120),
            lambda: self._several(self._teaser, 2, 4),
        ]
        inner_html = self._several(
            lambda: self._wrapped(self._heading() + self._random.choice(factories)()),
            1,
            3,
        )
        return self._box(inner_html, "aside", NodeFlag.FURNITURE_WORD)

    def _comments(self, surely: bool = False) -> str:
        tag = self._random.choice(["div", "div", "article", "li"])
        has_author = self._often(0.7)
        has_keyword = self._often(0.6)

        def build_comment() -> str:
            author = (
                f"<div>{self._link() if self._often(0.4) else self._words(1, 5)}</div>"
                if has_author
                else ""
            )
            text = (
                self._several(lambda: f"<p>{self._words(3, 150)}</p>", 1, 2)
                if self._often(0.8)
                else self._words(3, 150)
            )
            return self._box(
                author + text, tag, NodeFlag.COMMENT_WORD if has_keyword else None
            )

        inner_html = (
            self._heading()
            + self._wrapped(self._several(build_comment, 1, 7))
            + (self._form() if self._often(0.3) else "")
        )
        if has_keyword and self._often(0.3):
            return self._vaguely_named(inner_html)
        return self._box(inner_html, "section", NodeFlag.COMMENT_WORD, surely)

    def _header(self) -> str:
        site_name = self._random.choice(
            [
                "",
                f"<h1>{self._link()}</h1>",
                f"<div>{self._words(1, 8)}</div>",
                self._blurb(2, 15),
            ]
        )
        return self._box(
            site_name + (self._menu() if self._often(0.6) else ""),
            "header",
            NodeFlag.HEADER_WORD,
        )

    def _footer(self) -> str:
        inner_html = self._several(lambda: self._blurb(2, 60), 1, 2) + (
            self._links() if self._often(0.4) else ""
        )
        return self._box(inner_html, "footer", NodeFlag.FURNITURE_WORD)

    def _text(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words)
        link_text = self._words(1, 4) if len(text) > 40 and self._often(0.2) else ""
        self._wanted.append(f"{text} {link_text}".strip())
        inline_boilerplate = (
            self._inset(self._words(1, 40)) if self._often(self._insets) else ""
        )
        return f'<{tag}{self._subject(0.02)}>{text} {inline_boilerplate}<a href="/">{link_text}</a></{tag}>'

    def _table_row(self) -> str:
        return f"<tr>{self._several(lambda: self._text('td', 1, 6), 2, 3)}</tr>"

    def _block(self, paragraph_tag: str, min_words: int) -> str:
        sample = self._random.random()
        if sample < 0.08:
            return self._text("h2", 1, 10) + self._text(paragraph_tag, min_words, 300)
        if sample < 0.12:
            return f"<ul>{self._several(lambda: self._text('li', 1, 30), 2, 6)}</ul>"
        if sample < 0.14:
            return f"<table>{self._several(self._table_row, 1, 4)}</table>"
        if sample < 0.16:
            return f"<blockquote>{self._text('p', 4, 80)}</blockquote>"
        if sample < 0.19:
            return self._text(
                self._random.choice(["pre", "blockquote", "figcaption"]), 2, 80
            )
        return self._text(paragraph_tag, min_words, 300)

    def _interruption(self) -> str:
        links = self._heading(0.4) + self._links(8)
        links = (
            self._box(links, "aside", NodeFlag.FURNITURE_WORD)
            if self._often(0.7)
            else self._vaguely_named(links)
        )
        hidden = f"<div hidden>{self._blurb(2, 120)}</div>"
        inline_boilerplate = self._inset(self._blurb(2, 120))
        notices = [self._notice(surely=True) for _ in range(2)]
        return self._random.choice(
            [*notices, links, self._form(), hidden, inline_boilerplate]
        )

    def _article(self, bare: bool = False) -> str:
        title = (
            self._text(self._random.choice(["h1"] * 7 + ["h2"]), 1, 14)
            if self._often(0.9)
            else ""
        )
        title = (
            self._box(title, "header", NodeFlag.HEADER_WORD)
            if title and self._often(0.15)
            else title
        )
        paragraph_tag = "p" if self._often(0.9) else "div"
        boilerplate_rate = self._random.choice([0, 0, 0.1, 0.3])
        min_words = self._random.choice(
            [1, 8, 20] if self._tags + self._names else [8, 20]
        )

        def build_blocks() -> str:
            max_blocks = self._random.choice([1, 2, 4, 8, 20])
            return self._several(
                lambda: self._block(paragraph_tag, min_words)
                + (self._interruption() if self._often(boilerplate_rate) else ""),
                1,
                max_blocks,
            )

        def build_section() -> str:
            heading = self._text("h2", 1, 6) if self._often(0.7) else ""
            return f"<{section_tag}{self._subject(0.4)}>{heading}{build_blocks()}</{section_tag}>"

        section_tag = self._random.choice(["section", "section", "div"])
        has_sections = self._often(0.3)
        body = build_blocks() if not has_sections or self._often(0.6) else ""
        body += self._several(build_section, 1, 4) if has_sections else ""
        body = (
            self._box(body, "div", NodeFlag.CONTENT_WORD) if self._often(0.3) else body
        )
        tail = (
            self._box(self._links(), "footer", NodeFlag.FURNITURE_WORD)
            if self._often(0.15)
            else ""
        ) + (self._comments(surely=True) if self._often(0.2) else "")
        if bare:
            return title + body
        if self._often(0.08):
            return title + self._box(body + tail, "article", NodeFlag.CONTENT_WORD)
        return self._box(title + body + tail, "article", NodeFlag.CONTENT_WORD)

    def _some(self, *elements: tuple[Callable[[], str], float]) -> str:
        return "".join(
            self._wrapped(factory(), 0.15)
            for factory, probability in elements
            if self._often(probability)
        )

    def _layout_table(self, article: str) -> str:
        def build_row(*cells: str) -> str:
            return f"<tr>{''.join(f'<td>{cell}</td>' for cell in cells if cell)}</tr>"

        content_row = build_row(
            self._some((self._links, 0.8)), article, self._some((self._sidebar, 0.3))
        )
        return f"<table>{build_row(self._some((self._header, 0.5)))}{content_row}{build_row(self._blurb(2, 40))}</table>"

    def _body(self) -> str:
        if self._often(0.06):
            return self._layout_table(self._article(bare=self._often(0.6)))
        article = self._wrapped(self._article()) if self._often(0.97) else ""
        main_column = self._some((self._menu, 0.15), (self._notice, 0.15)) + article
        main_column += self._some(
            (self._notice, 0.15),
            (self._sidebar, 0.15),
            (self._comments, 0.4),
            (self._form, 0.1),
        )
        main_column = (
            self._box(main_column, "main", NodeFlag.CONTENT_WORD)
            if self._often(0.4)
            else main_column
        )
        middle = (
            self._some((self._sidebar, 0.2))
            + main_column
            + self._some((self._sidebar, 0.35))
        )
        middle = (
            self._box(middle, "div", NodeFlag.FURNITURE_WORD)
            if self._often(0.05)
            else self._wrapped(middle)
        )
        top = self._some((lambda: self._inset(self._blurb(2, 60)), 0.1))
        top += self._some(
            (self._notice, 0.25),
            (self._header, 0.6),
            (self._menu, 0.6),
            (self._notice, 0.35),
        )
        return self._wrapped(
            top
            + middle
            + self._some((self._form, 0.1), (self._footer, 0.9), (self._notice, 0.2))
        )
