"""Lenient parsing of HTML block structure, and feature extraction for the resulting DOM nodes."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from enum import IntFlag, auto
from functools import cache, reduce
from html import unescape
from operator import or_

import numpy as np


class NodeFlag(IntFlag):
    """Flags derived from a node's tag and attributes. The `FURNITURE` flags indicate boilerplate."""

    PARAGRAPH = auto()
    TITLE = auto()
    HEADING = auto()
    LIST = auto()
    TABLE = auto()
    QUOTE = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    FURNITURE = auto()
    CONTENT_WORD = auto()
    FURNITURE_WORD = auto()
    COMMENT_WORD = auto()
    HEADER_WORD = auto()
    VAGUE_WORD = auto()
    INSET = auto()


def _build_flag_lookup(names_by_flag: dict[int, str]) -> dict[str, int]:
    return {
        name: int(flag)
        for flag, names in names_by_flag.items()
        for name in names.split()
    }


# Block-level elements, which start a new text block. All other elements are treated as inline.
_BLOCK_TAG_FLAGS = _build_flag_lookup(
    {
        NodeFlag.PARAGRAPH: "p",
        NodeFlag.TITLE: "h1",
        NodeFlag.HEADING: "h2 h3 h4 h5 h6",
        NodeFlag.LIST: "ul ol li dl dt dd",
        NodeFlag.TABLE: "table caption thead tbody tfoot tr td th",
        NodeFlag.QUOTE: "blockquote pre figure figcaption",
        NodeFlag.ARTICLE: "article",
        NodeFlag.MAIN: "main",
        NodeFlag.HEADER: "header",
        NodeFlag.FURNITURE: "nav menu aside footer form fieldset button select dialog",
        0: "div section center address details summary hgroup",
    }
)
# Keywords commonly found in class, id and role attributes, and in custom element names.
ATTRIBUTE_WORDS = {
    NodeFlag.CONTENT_WORD: "article content entry post story main text body prose",
    NodeFlag.FURNITURE_WORD: "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar search "
    "sidebar side aside rail widget complementary related recommended popular trending more teaser tags share sharing "
    "social footer foot bottom contentinfo copyright legal ad ads advert adverts advertisement sponsor sponsored promo "
    "banner cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe signup login byline meta",
    NodeFlag.COMMENT_WORD: "comment comments reply replies respond responses discussion feedback",
    NodeFlag.HEADER_WORD: "header head masthead top topbar logo brand",
    0: "area bar block box col column container inner item left link links list page panel right section site slot "
    "unit wrap wrapper",
}
# Keywords that are just as likely to describe an article's topic, as in "side effects".
AMBIGUOUS_WORDS = (
    "search side rail complementary related recommended popular trending more tags share sharing social foot bottom "
    "legal consent alert meta reply respond responses discussion feedback head top brand"
).split()
_WORD_FLAGS = _build_flag_lookup(ATTRIBUTE_WORDS)
# Raw text elements, whose content is neither parsed as markup nor rendered as page text.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for name in "script style title textarea noscript noembed noframes iframe".split()
}
# Elements that can be nested and whose text is fallback content or part of a graphic.
_NON_RENDERED_TAGS = set("svg template video audio object canvas datalist".split())
# Void elements and document-level wrappers.
_NON_INSET_TAGS = set(
    "area base col embed img input link meta param source track wbr html head body".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLICIT_CLOSE_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""  # a tag with its attributes
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?",  # a comment or a declaration
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CONTENT_FLAGS = (
    NodeFlag.TITLE | NodeFlag.ARTICLE | NodeFlag.MAIN | NodeFlag.CONTENT_WORD
)
_BOILERPLATE_FLAGS = (
    NodeFlag.FURNITURE | NodeFlag.FURNITURE_WORD | NodeFlag.COMMENT_WORD
)
_ROLE_WORD_FLAGS = int(
    NodeFlag.FURNITURE_WORD | NodeFlag.COMMENT_WORD | NodeFlag.HEADER_WORD
)
_HEADING_FLAGS = int(NodeFlag.TITLE | NodeFlag.HEADING)


class DomForest:
    """Block elements and text blocks of multiple pages, stored in document order so each subtree is an index range.

    A text block is a leaf with non-empty `text`. Each page has a root node that is its own `parent`. An inline or
    unknown element that is hidden or has a boilerplate name also becomes a node, called an *inset*. An inset can be
    dropped without splitting the enclosing block, whose `text` excludes its insets.
    """

    def __init__(self, pages: Iterable[str]):
        self.parent = []
        self.end = []
        self.marks = []
        self.depth = []
        self.linked = []
        self.text: list[str] = []
        # Raw fragments of text blocks that contain or are inside an inset. Insets are stored as node indices.
        self.pieces: dict[int, list[str | int]] = {}
        get_flags = cache(_attribute_flags)
        self.roots = [_PageParser(self, get_flags).read(page) for page in pages]

    def add(
        self, parent: int, flags: int, depth: int, text: str = "", link_chars: int = 0
    ) -> int:
        self.parent.append(parent)
        self.marks.append(flags)
        self.depth.append(depth)
        self.text.append(text)
        self.linked.append(link_chars)
        self.end.append(len(self.parent))
        return len(self.parent) - 1

    def blocks(self, keep_mask: list[bool]) -> list[str]:
        """Return each node's text, or "" if dropped. A kept inset's text is inlined into its enclosing block."""
        texts = [text if keep else "" for text, keep in zip(self.text, keep_mask)]

        def pop_inset_text(inset: int) -> str:
            subtree = slice(inset, self.end[inset])
            text, texts[subtree] = " ".join(filter(None, texts[subtree])), [""] * (
                subtree.stop - inset
            )
            return text

        for node in filter(keep_mask.__getitem__, self.pieces):
            texts[node] = "".join(
                piece if isinstance(piece, str) else pop_inset_text(piece)
                for piece in self.pieces[node]
            )
        for node in self.pieces:
            texts[node] = " ".join(texts[node].split())
        return texts

    def features(self) -> np.ndarray:
        """Return one feature row per node: its own, ancestor and descendant flags, subtree densities, position among
        siblings, and position relative to the page's title and its densest paragraph container.
        """
        parent, end, flags, depth, own_link_chars = (
            np.array(values, np.int64)
            for values in (self.parent, self.end, self.marks, self.depth, self.linked)
        )
        num_nodes = len(parent)
        node = np.arange(len(parent))
        roots = np.array(self.roots, np.int64)
        page = np.cumsum(parent == node) - 1
        root = roots[page]
        own_chars = np.array([len(text) for text in self.text], np.int64)
        element = np.where(own_chars > 0, parent, node)

        def has_flag(flag: NodeFlag) -> np.ndarray:
            return (flags & int(flag)) > 0

        def subtree_sum(values: np.ndarray) -> np.ndarray:
            prefix_sums = np.concatenate([[0], np.cumsum(values)])
            return prefix_sums[end] - prefix_sums[node]

        def count_ancestors(mask: np.ndarray) -> np.ndarray:
            """Count each node's ancestors, including the node itself, for which `mask` is true."""
            return np.cumsum(
                mask - np.bincount(end[mask], minlength=num_nodes + 1)[:num_nodes]
            )

        def argmax_per_page(scores: np.ndarray) -> np.ndarray:
            return np.lexsort((-scores, page))[roots][page]

        def position_relative_to(target: np.ndarray) -> list[np.ndarray]:
            contains_target = (node <= target) & (target < end)
            lca_depth = count_ancestors(contains_target) - 1
            return [
                contains_target,
                np.sign(node - target),
                depth[target] - lca_depth,
                depth[element] - lca_depth,
                char_offset - char_offset[target],
            ]

        chars = subtree_sum(own_chars)
        link_chars = subtree_sum(own_link_chars)
        num_blocks = subtree_sum(own_chars > 0)
        char_offset = np.cumsum(own_chars) - own_chars
        link_density = link_chars / np.maximum(chars, 1)
        page_fraction = chars / np.maximum(chars[root], 1)
        is_in_main = count_ancestors(has_flag(NodeFlag.ARTICLE | NodeFlag.MAIN)) > 0
        title = argmax_per_page(
            has_flag(NodeFlag.TITLE) * (2 + is_in_main - link_density)
        )
        # Exclude the title's wrappers: they are often named after other content they hold, as in "with-sidebar".
        boilerplate_depth = count_ancestors(
            has_flag(_BOILERPLATE_FLAGS) & ~((node <= title) & (title < end))
        )
        prose_chars = (own_chars - own_link_chars) * (boilerplate_depth == 0)
        container = np.where(
            has_flag(NodeFlag.PARAGRAPH)[parent], parent[parent], parent
        )
        container_chars = np.bincount(container, prose_chars, num_nodes)
        densest_container = argmax_per_page(container_chars)

        num_siblings = np.bincount(parent, minlength=num_nodes)[parent[element]]
        next_sibling = np.where(
            end[element] < end[parent[element]],
            np.minimum(end[element], num_nodes - 1),
            element,
        )
        prev_sibling = element.copy()
        has_next = next_sibling != element
        prev_sibling[next_sibling[has_next & (own_chars == 0)]] = element[
            has_next & (own_chars == 0)
        ]
        prev_sibling = prev_sibling[element]
        # Group siblings with the same flags and structure, which is typical of comments and teasers.
        signature = parent << 20 | flags << 2 | np.minimum(num_blocks, 3)
        _, signature_idx, signature_counts = np.unique(
            signature, return_inverse=True, return_counts=True
        )
        enclosing = parent[element]
        columns = [
            own_chars > 0,
            *(has_flag(flag)[element] for flag in NodeFlag),
            *(count_ancestors(has_flag(flag)) for flag in ~NodeFlag.PARAGRAPH),
            *(
                subtree_sum(has_flag(flag))[idx] > 0
                for flag in _CONTENT_FLAGS
                for idx in (node, root)
            ),
            boilerplate_depth,
            *(
                values[idx]
                for values in (
                    chars,
                    link_density,
                    page_fraction,
                    num_blocks,
                    chars / np.maximum(num_blocks, 1),
                )
                for idx in (node, enclosing)
            ),
            subtree_sum(prose_chars) / np.maximum(subtree_sum(prose_chars)[root], 1),
            *(
                (subtree_sum(prose_chars) / np.maximum(chars, 1))[idx]
                for idx in (node, enclosing)
            ),
            *(
                subtree_sum(has_flag(NodeFlag.COMMENT_WORD))[idx] > 0
                for idx in (node, enclosing)
            ),
            container_chars[enclosing]
            / np.maximum(container_chars[densest_container], 1),
            depth,
            num_siblings,
            signature_counts[signature_idx][element],
            chars / np.maximum(chars[enclosing], 1),
            (char_offset - char_offset[enclosing]) / np.maximum(chars[enclosing], 1),
            (char_offset - char_offset[root]) / np.maximum(chars[root], 1),
            *(
                values[idx]
                for values in (chars, link_density, has_flag(NodeFlag.PARAGRAPH))
                for idx in (prev_sibling, next_sibling)
            ),
            *position_relative_to(title),
            *position_relative_to(densest_container),
        ]
        return np.array(columns, np.float32).T


@dataclass(slots=True)
class _OpenElement:
    """An open element, with text buffered in `pieces`. `block` is the nearest open tag that isn't a rendered inset."""

    name: str
    node: int
    block: str
    is_inset: bool = False
    is_shown: bool = True
    pieces: list[str | int] = field(default_factory=list)
    linked: int = 0
    # Number of open non-inset elements with the same tag nested in this inset. Their end tags must not close it.
    namesakes: int = 0


class _PageParser:
    """Parses one page and appends its nodes to a `DomForest`."""

    def __init__(self, forest: DomForest, get_flags: Callable[[str, str], int]):
        self._forest = forest
        self._marks_of = get_flags
        self._stack = [_OpenElement("", forest.add(len(forest.parent), 0, 0), "")]
        self._by_name = defaultdict(list, {"": self._stack[:]})
        self._link_depth = 0

    def read(self, page: str) -> int:
        root, position = self._stack[0].node, 0
        while position < len(page):
            tag = _MARKUP_PATTERN.search(page, position)
            current = self._stack[-1]
            if (
                text := page[position : tag.start() if tag else None]
            ) and current.is_shown:
                current.pieces.append(unescape(text))
                current.linked += len(text) if self._link_depth else 0
            if not tag:
                break
            position = tag.end()
            is_end_tag = bool(tag[1])
            name = (tag[2] or "").lower()
            if name in _BLOCK_TAG_FLAGS or name == "hr":
                self._block_tag(name, is_end_tag, tag[3])
            elif name == "br":
                current.pieces.append(" ")
            elif (
                name in _RAW_TEXT_END_PATTERNS
                and not is_end_tag
                and not tag[3].endswith("/")
            ):
                end_match = _RAW_TEXT_END_PATTERNS[name].search(page, position)
                position = end_match.end() if end_match else len(page)
            elif name and name not in _NON_INSET_TAGS:
                self._inline_tag(name, is_end_tag, tag[3])
        self._close("")
        return root

    def _block_tag(self, name: str, is_end_tag: bool, attributes: str) -> None:
        if is_end_tag:
            self._close(name)
        else:
            while (
                block := self._stack[-1].block
            ) == "p" or block in _IMPLICIT_CLOSE_TAGS.get(name, ()):
                self._close(block)
        self._end_text()
        if not is_end_tag and name != "hr":
            self._open(
                name, _BLOCK_TAG_FLAGS[name] | self._marks_of(name, attributes), name
            )

    def _inline_tag(self, name: str, is_end_tag: bool, attributes: str) -> None:
        open_elements = self._by_name[name]
        if is_end_tag and open_elements and open_elements[-1].namesakes:
            open_elements[-1].namesakes -= 1
        elif is_end_tag:
            self._close(name)
        elif not attributes.endswith("/"):
            # Inside <pre>, class names such as "comment" are for syntax highlighting and don't indicate boilerplate.
            flags = 0 if self._by_name["pre"] else self._marks_of(name, attributes)
            if name in _NON_RENDERED_TAGS or flags & _BOILERPLATE_FLAGS.value:
                self._open(
                    name,
                    flags | NodeFlag.INSET.value,
                    name if name in _NON_RENDERED_TAGS else self._stack[-1].block,
                )
            elif open_elements:
                open_elements[-1].namesakes += 1
        if name == "a":
            self._link_depth = (
                len(self._stack)
                if not is_end_tag and "href" in attributes.lower()
                else 0
            )

    def _open(self, name: str, flags: int, block: str) -> None:
        parent = self._stack[-1]
        is_inset = name not in _BLOCK_TAG_FLAGS
        node = self._forest.add(parent.node, flags, len(self._stack))
        if is_inset:
            parent.pieces.append(node)
        self._stack.append(
            _OpenElement(
                name,
                node,
                block,
                is_inset,
                parent.is_shown and name not in _NON_RENDERED_TAGS,
            )
        )
        self._by_name[name].append(self._stack[-1])

    def _close(self, name: str) -> None:
        """Close the innermost open element with this tag name, if any, along with its open descendants."""
        target_count = len(self._by_name[name]) - 1
        while len(self._by_name[name]) > target_count >= 0:
            self._end_text()
            closed = self._by_name[self._stack.pop().name].pop()
            self._forest.end[closed.node] = len(self._forest.parent)
        if self._link_depth > len(self._stack):
            self._link_depth = 0

    def _end_text(self) -> None:
        current = self._stack[-1]
        if not current.pieces:
            return
        text_pieces = [piece for piece in current.pieces if isinstance(piece, str)]
        if text := " ".join("".join(text_pieces).split()):
            node = self._forest.add(
                current.node, 0, len(self._stack), text, min(current.linked, len(text))
            )
            if current.is_inset or len(text_pieces) < len(current.pieces):
                self._forest.pieces[node] = current.pieces
        current.pieces, current.linked = [], 0


def _attribute_flags(tag: str, attributes: str) -> int:
    """Return keyword flags for an element, plus `FURNITURE` if hidden. Ignores heading ids, which repeat the text."""
    flags = _name_flags(tag) if "-" in tag else 0
    for attribute, *values in _ATTRIBUTE_PATTERN.findall(attributes):
        attribute = attribute.lower()
        value = "".join(values)
        if attribute in ("class", "role", "itemprop"):
            for name in value.split():
                flags |= _name_flags(name)
        elif attribute == "id" and not _BLOCK_TAG_FLAGS.get(tag, 0) & _HEADING_FLAGS:
            flags |= _name_flags(
                value, is_id=True, is_anchor=tag in ("section", "span", "a")
            )
        if (
            attribute == "hidden"
            or (attribute, value) == ("aria-hidden", "true")
            or (attribute == "class" and "hidden" in value.split())
            or (attribute == "style" and _HIDDEN_STYLE_PATTERN.search(value))
        ):
            flags |= NodeFlag.FURNITURE.value
    return flags


def _name_flags(name: str, is_id: bool = False, is_anchor: bool = False) -> int:
    """Return keyword flags for `name`, replacing role flags with `VAGUE_WORD` if it may describe a topic instead.

    This applies to ambiguous keywords in an id or alongside unknown words, and to any role keyword alongside
    unknown words in an anchor id, which is often just a title.
    """
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    flags = reduce(or_, (_WORD_FLAGS.get(word, 0) for word in words), 0)
    has_unknown = any(word not in _WORD_FLAGS for word in words)
    is_ambiguous = all(
        word in AMBIGUOUS_WORDS
        for word in words
        if _WORD_FLAGS.get(word, 0) & _ROLE_WORD_FLAGS
    )
    if flags & _ROLE_WORD_FLAGS and (
        (is_ambiguous and (is_id or has_unknown)) or (is_anchor and has_unknown)
    ):
        return flags & ~_ROLE_WORD_FLAGS | NodeFlag.VAGUE_WORD.value
    return flags
