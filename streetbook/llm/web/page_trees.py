"""Parse a web page into a tree of block elements, flattening inline markup into their text."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# These end tags are often misplaced, so they do not close blocks opened inside the element.
_FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strike strong tt u".split()
)
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption".split()
)
LIST_TAGS = frozenset("ul ol dl".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (PROSE_TAGS | LIST_TAGS | _BOILERPLATE_TAGS).union(
    "address article center details div fieldset figure hgroup main section summary".split(),
    "table tbody td tfoot th thead tr".split(),
)
# Open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice popup promo related share sidebar social sponsor "
    "sponsored subscribe widget".split()
)
# Names such as "has-sidebar" are modifiers and do not identify the element's role.
_MODIFIER_PREFIX = re.compile(r"\b(?:has|with|no|tag|category)[-_]")
# Matches words in names like "ad-slot", "ad1" or "cookieBar", but not in opaque ids like "x3ad4".
_NAME_WORD = re.compile(
    r"(?:(?<![A-Za-z0-9])[a-z]+|[A-Z][a-z]+|(?<![A-Z])[A-Z]+)(?=[0-9]?(?![a-z0-9]))"
)
_SERIAL_NUMBER = re.compile(r"[-_][0-9]+|[0-9]{4,}")
# Python's int() rejects thousands of digits, and eight already exceed the Unicode range.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Text in deeper elements is attached to their ancestor at this depth.
_MAX_DEPTH = 100
# Pages repeat element names, so parse results are cached for all but very long ones. Unlike an
# lru_cache-wrapped function, a plain dict can be pickled by value and sent to the executors.
_REMEMBERED_CHARS, _REMEMBERED_NAMES = 500, 4096
_label_cache: dict[tuple[str, str], tuple[str, frozenset[str]]] = {}


class TextBlock(NamedTuple):
    """A text segment with its position in the page and its count of non-link characters."""

    place: int
    text: str
    n_unlinked: int


@dataclass(eq=False)
class Node:
    """A block element, or a run of consecutive paragraphs or list items with the same label.

    ``label`` is the tag plus its first class or its id, with serial numbers removed. ``furniture``
    flags boilerplate, such as a menu or an ad, based on the markup. ``blocks`` holds the node's
    direct text, and ``n_chars`` is the total text length of its subtree.
    """

    tag: str
    label: str
    furniture: bool = False
    blocks: list[TextBlock] = field(default_factory=list)
    children: list[Node] = field(default_factory=list)
    n_chars: int = 0

    def walk(self) -> Iterator[Node]:
        yield self
        for child in self.children:
            yield from child.walk()


def parse_page(html: str) -> Node:
    """Parse ``html`` into a tree, tolerating malformed markup and dropping textless elements."""
    builder = _TreeBuilder()
    builder.feed(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", html))
    builder.close()
    page = _simplify_tree(builder.root)
    _unmark_content_wrappers(page, _count_content_chars(page))
    return page


def hash_label_paths(page: Node) -> list[tuple[Node, int]]:
    """Return each node in breadth-first order with a hash of its label path from the root."""
    paths = [(page, 0)]
    for node, path in paths:
        paths += [
            (child, zlib.crc32(f" {child.label}".encode(), path))
            for child in node.children
        ]
    return paths


def serialize_tree(page: Node) -> bytes:
    """Serialize ``page`` as compressed JSON to reduce shuffle size."""
    return zlib.compress(json.dumps(page, default=vars, ensure_ascii=False).encode(), 1)


def deserialize_tree(serialized: bytes) -> Node:
    """Rebuild a tree from the output of :func:`serialize_tree`."""

    def decode_node(fields: dict) -> Node:
        return Node(
            **fields | {"blocks": [TextBlock(*block) for block in fields["blocks"]]}
        )

    return json.loads(zlib.decompress(serialized), object_hook=decode_node)


@dataclass
class _Element:
    tag: str
    node: Node
    depth: int
    silent: bool = False
    in_link: bool = False
    in_article: bool = False


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def __init__(self) -> None:
        super().__init__()
        self.root = Node("body", "body")
        self._open = [_Element("body", self.root, 0)]
        self._places: dict[str, list[int]] = {}
        self._text: list[str] = []
        self._link_chars = self._n_blocks = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (current := self._open[-1]).node.tag in {
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            }:
                if current.silent and current.tag != current.node.tag:
                    break
                self.handle_endtag(current.node.tag)
        self._places.setdefault(tag, []).append(len(self._open))
        self._open.append(
            self._element(tag, {name: value or "" for name, value in attrs})
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if not self._places.get(tag):
            return
        stack_index = self._places[tag][-1]
        if self._open[stack_index - 1].node is not self._open[-1].node:
            if tag in _FORMATTING_TAGS and not self._open[stack_index].silent:
                return
            self._end_block()
        while len(self._open) > stack_index:
            self._places[self._open.pop().tag].pop()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].silent:
            self._text.append(data)
            self._link_chars += len(data.strip()) if self._open[-1].in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment at the end of the input."""
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        names = " ".join([attributes.get(name, "") for name in ("class", "id", "role")])
        label, hints = _label_cache.get((tag, names)) or _parse_element_names(
            tag, names
        )
        is_boilerplate = bool(hints - {"header"} if parent.in_article else hints)
        is_hidden = "hidden" in attributes or _INVISIBLE_STYLE.search(
            attributes.get("style", "")
        )
        node = parent.node
        is_node = tag in _BLOCK_TAGS and parent.depth < _MAX_DEPTH
        if is_node:
            parent.node.children.append(node := Node(tag, label, is_boilerplate))
        return _Element(
            tag,
            node,
            parent.depth + is_node,
            silent=bool(
                parent.silent
                or tag in _NON_TEXT_TAGS
                or is_hidden
                or is_boilerplate
                and not is_node
            ),
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            in_article=parent.in_article or tag == "article",
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            n_unlinked = max(len(text) - self._link_chars, 0)
            self._open[-1].node.blocks.append(
                TextBlock(self._n_blocks, text, n_unlinked)
            )
            self._n_blocks += 1
        self._text, self._link_chars = [], 0


def _parse_element_names(tag: str, names: str) -> tuple[str, frozenset[str]]:
    """Return an element's label and the boilerplate keywords found in its tag and ``names``."""
    base_names = (name for name in names.split() if not _MODIFIER_PREFIX.search(name))
    words = (word.lower() for name in base_names for word in _NAME_WORD.findall(name))
    hints = _BOILERPLATE_WORDS.intersection(words) | ({tag} & _BOILERPLATE_TAGS)
    result = ".".join([tag, *_SERIAL_NUMBER.sub("", names).split()[:1]]), hints
    if len(_label_cache) >= _REMEMBERED_NAMES:
        _label_cache.clear()
    if len(tag) + len(names) <= _REMEMBERED_CHARS:
        _label_cache[tag, names] = result
    return result


def _simplify_tree(node: Node) -> Node:
    """Drop empty elements and merge runs of matching siblings so long and short articles align."""
    children, node.children = map(_simplify_tree, node.children), []
    node.n_chars = sum(len(block.text) for block in node.blocks)
    for child in children:
        node.n_chars += child.n_chars
        if node.children and _can_extend_run(node.children[-1], child):
            node.children[-1].blocks += child.blocks
            node.children[-1].n_chars += child.n_chars
        elif child.n_chars:
            node.children.append(child)
    return node


def _can_extend_run(run: Node, node: Node) -> bool:
    is_match = (run.label, run.furniture) == (node.label, node.furniture)
    return (
        is_match and node.tag in PROSE_TAGS and not run.children and not node.children
    )


def _unmark_content_wrappers(node: Node, n_outside_chars: int) -> None:
    """Clear the boilerplate flag on wrappers of the title and most text, like a page-wide form."""
    for child in node.children:
        # Genuine headers also contain an <h1>, and genuine comments may use <article>.
        content_tags = {"main", "h1", "article"} - {
            "h1" if child.tag == "header" else "article"
        }
        if child.furniture and any(
            descendant.tag in content_tags for descendant in child.walk()
        ):
            child.furniture = _count_content_chars(child) <= 2 * n_outside_chars
        if not child.furniture:
            _unmark_content_wrappers(child, n_outside_chars)


def _count_content_chars(node: Node) -> int:
    child_counts = (
        _count_content_chars(child) for child in node.children if not child.furniture
    )
    return sum(block.n_unlinked for block in node.blocks) + sum(child_counts)
