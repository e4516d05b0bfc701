"""Induce a site's templates from its pages and use them to extract the main content.

Page trees are merged into one tree of slots using simple tree matching (Yang, 1991). Text that
appears in the same slot on most pages is template text. The content slot is the innermost slot that
contains most of the text that varies between pages.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

from streetbook.llm.web.page_trees import LIST_TAGS, PROSE_TAGS, Node, hash_label_paths

# Generic layout containers: siblings that share one of these labels may hold unrelated content.
_LAYOUT_LABELS = frozenset(["div", "table", "tr", "td"])
# Cap the aligned part of a template, because alignment takes quadratic time. All other nodes are
# matched by label path.
_MAX_SLOTS, _MAX_SIBLING_SLOTS = 500, 100
_TEMPLATE_SIMILARITY_THRESHOLD = 0.5
_ARTICLE_SIMILARITY_THRESHOLD = 0.5
_PAGE_SIMILARITY_THRESHOLD = 0.9
_CONSTANT_TEXT_THRESHOLD = 0.6
_CONTENT_RATIO_THRESHOLD = 0.6
_SENTENCE_CHARS = 40
# Prose may repeat by chance, so it is template text only if found on nearly all of several pages.
_CONSTANT_PROSE_SHARE = 0.9
_MIN_PAGES_FOR_PROSE = 6


@dataclass(eq=False)
class Slot:
    """A template node with its typical text length (``n_chars``) and hashes of its constant texts.

    The root also holds the ``by_path`` slots, each of which matches all nodes with one label path.
    These slots use ``recurring``, the hashes of texts seen on multiple pages, to determine which
    of those nodes holds the content.
    """

    label: str
    children: list[Slot] = field(default_factory=list)
    n_chars: int = 0
    constants: set[int] = field(default_factory=set)
    is_content: bool = False
    by_path: dict[int, Slot] = field(default_factory=dict)
    recurring: set[int] = field(default_factory=set)


Alignment = list[tuple[Slot, Node]]


def match_trees(slot: Slot, node: Node) -> Alignment:
    """Return the maximum matching of same-label nodes that preserves parents and sibling order.

    Ties are broken in favour of the matching whose pairs are closest in text length.
    """
    return _match_subtrees(slot, node)[1]


def _match_subtrees(slot: Slot, node: Node) -> tuple[float, Alignment]:
    if slot.label != node.label:
        return 0, []
    # Each dynamic programming cell holds (cumulative score, backpointer, added pairs).
    row = [(0, None, [])] * (len(node.children) + 1)
    for child_slot in slot.children:
        prev_row, row = row, row[:1]
        for column, child in enumerate(node.children):
            best = (
                row[-1]
                if row[-1][0] >= prev_row[column + 1][0]
                else prev_row[column + 1]
            )
            subtree_score, pairs = _match_subtrees(child_slot, child)
            score = prev_row[column][0] + subtree_score
            row.append((score, prev_row[column], pairs) if score > best[0] else best)
    alignment, cell = [(slot, node)], row[-1]
    while cell:
        _, cell, pairs = cell
        alignment += pairs
    length_ratio = min(slot.n_chars, node.n_chars) / max(slot.n_chars, node.n_chars, 1)
    return row[-1][0] + 1 + length_ratio / (_MAX_SLOTS + 1), alignment


def induce_templates(pages: Iterable[Node]) -> list[Slot]:
    """Build a template for each layout shared by two or more ``pages`` with distinct articles."""
    builders: list[_TemplateBuilder] = []
    for page in _deduplicate_articles(pages):
        alignment = _find_best_alignment([builder.root for builder in builders], page)
        matches = [
            builder
            for builder in builders
            if alignment and builder.root is alignment[0][0]
        ]
        if matches:
            matches[0].add(alignment)
        else:
            builders.append(_TemplateBuilder(page))
    return [builder.template() for builder in builders if builder.n_pages > 1]


def extract_page_text(page: Node, templates: Sequence[Slot]) -> str:
    """Extract the text in the best template's content slot, excluding constants and boilerplate.

    Falls back to single-page extraction if no template matches, the content slot is empty, or the
    page has its ``<article>`` element elsewhere.
    """
    slots = {node: slot for slot, node in _find_best_alignment(templates, page)}
    if slots:
        slots |= _match_slots_by_path(slots[page], page)
    candidates = [node for node, slot in slots.items() if slot.is_content]
    content = next(iter(candidates), None)
    if len(candidates) != 1 or content.tag != "article":
        weights = _ContentWeights(page, slots, Counter())
        content = max(candidates, key=lambda node: weights.get(node, 0), default=None)
        fallback = _find_content_node(page, weights)
        content = (
            content if weights.get(content) and fallback.tag != "article" else fallback
        )
    return " ".join(text for _, text in sorted(_iter_content_blocks(content, slots)))


class _TemplateBuilder:
    """Build a template incrementally as the union of the added pages, tracking their alignments."""

    def __init__(self, page: Node) -> None:
        self.root = Slot(page.label, n_chars=page.n_chars)
        self._n_slots = 1
        self._pages: dict[Node, dict[Node, Slot]] = {}
        self.add([(self.root, page)])

    @property
    def n_pages(self) -> int:
        return len(self._pages)

    def add(self, alignment: Alignment) -> None:
        """Add an aligned page. Unmatched nodes get tree slots, or path slots if the tree is full."""
        page = alignment[0][1]
        slots = {node: slot for slot, node in alignment}
        self._pages[page] = slots
        queue = [page]
        for node in queue:
            siblings, position = slots[node].children, 0
            for child in node.children:
                has_capacity = (
                    self._n_slots < _MAX_SLOTS and len(siblings) < _MAX_SIBLING_SLOTS
                )
                if child not in slots and has_capacity:
                    slots[child] = Slot(child.label, n_chars=child.n_chars)
                    siblings.insert(position, slots[child])
                    self._n_slots += 1
                if child in slots:
                    position = siblings.index(slots[child], position) + 1
                    queue.append(child)
        if len(slots) < _count_nodes(page):
            for node, path in hash_label_paths(page):
                if node not in slots:
                    self.root.by_path.setdefault(path, Slot(node.label))

    def template(self) -> Slot:
        for page, slots in self._pages.items():
            slots |= _match_slots_by_path(self.root, page)
        support = Counter(
            (slot, text_hash)
            for slots in self._pages.values()
            for node, slot in slots.items()
            for text_hash in {_hash_text(text) for _, text, _ in node.blocks}
        )
        path_slots = set(self.root.by_path.values())
        for (slot, text_hash), n_pages in support.items():
            if n_pages > 1 and slot in path_slots:
                slot.recurring.add(text_hash)
            if slot.label in PROSE_TAGS:
                min_support = max(
                    _MIN_PAGES_FOR_PROSE, _CONSTANT_PROSE_SHARE * self.n_pages
                )
            else:
                min_support = max(2, _CONSTANT_TEXT_THRESHOLD * self.n_pages)
            if n_pages >= min_support:
                slot.constants.add(text_hash)

        votes: Counter[Slot] = Counter()
        for page, slots in self._pages.items():
            weights = _ContentWeights(page, slots, support)
            if (content := _find_content_node(page, weights)) in slots and weights[
                content
            ]:
                votes[slots[content]] += weights[content]
        for slot, _ in votes.most_common(1):
            slot.is_content = True
        return self.root


class _ContentWeights(dict):
    """Character count per subtree, excluding links, boilerplate and text seen on other pages."""

    def __init__(self, page: Node, slots: dict[Node, Slot], support: Counter) -> None:
        self._slots, self._support = slots, support
        self._weigh(page)

    def _weigh(self, node: Node) -> int:
        self[node] = 0
        if not node.furniture:
            slot = self._slots.get(node)
            block_weights = (
                b.n_unlinked
                for b in node.blocks
                if not (slot and self._recurs(slot, b.text))
            )
            self[node] = sum(block_weights) + sum(map(self._weigh, node.children))
        return self[node]

    def _recurs(self, slot: Slot, text: str) -> bool:
        is_known = (
            text_hash := _hash_text(text)
        ) in slot.constants or text_hash in slot.recurring
        return is_known or self._support[slot, text_hash] > 1


def _find_content_node(page: Node, weights: _ContentWeights) -> Node:
    """Return the top-weighted titled or dominant article, else the innermost dominant container."""
    articles = [
        node for node, weight in weights.items() if node.tag == "article" and weight
    ]
    titled = [article for article in articles if _has_title(article)]
    dominant = [
        article
        for article in articles
        if weights[article] > _CONTENT_RATIO_THRESHOLD * weights[page]
    ]
    if titled or dominant:
        return max(titled or dominant, key=weights.get)

    node = page
    while node.children:
        best_child = max(node.children, key=weights.get)
        siblings = [
            child
            for child in node.children
            if child is not best_child and weights[child]
        ]
        if weights[best_child] <= _CONTENT_RATIO_THRESHOLD * weights[
            node
        ] or _is_article_fragment(best_child, siblings):
            break
        own_chars = weights[node] - sum(map(weights.get, node.children))
        if node is not page and own_chars >= _SENTENCE_CHARS:
            break
        node = best_child
    return node


def _is_article_fragment(node: Node, siblings: list[Node]) -> bool:
    """Return whether ``node`` is part of an article that continues in its ``siblings``."""
    labels = {sibling.label for sibling in siblings}
    return (
        node.tag in PROSE_TAGS | LIST_TAGS
        or node.label in labels - _LAYOUT_LABELS
        or not labels.isdisjoint(("p", "h2"))
        or (not _has_title(node) and any(map(_has_title, siblings)))
    )


def _has_title(node: Node) -> bool:
    return any(descendant.tag == "h1" for descendant in node.walk())


def _iter_content_blocks(
    node: Node, slots: dict[Node, Slot]
) -> Iterator[tuple[int, str]]:
    constants = slots[node].constants if node in slots else ()
    for position, text, _ in node.blocks:
        if not constants or _hash_text(text) not in constants:
            yield position, text
    for child in node.children:
        if not child.furniture and not _is_menu(child):
            yield from _iter_content_blocks(child, slots)


def _is_menu(node: Node) -> bool:
    n_unlinked = sum(
        block.n_unlinked for descendant in node.walk() for block in descendant.blocks
    )
    return (
        node.tag not in PROSE_TAGS
        and n_unlinked < node.n_chars / 4
        and not _has_title(node)
    )


def _find_best_alignment(templates: Sequence[Slot], page: Node) -> Alignment:
    """Return the largest alignment, or an empty one if it covers too little of the smaller tree."""
    alignment = max(
        (match_trees(root, page) for root in templates), key=len, default=[]
    )
    min_tree_size = min(map(_count_nodes, alignment[0])) if alignment else 0
    return (
        alignment
        if len(alignment) > _TEMPLATE_SIMILARITY_THRESHOLD * min_tree_size
        else []
    )


def _match_slots_by_path(root: Slot, page: Node) -> dict[Node, Slot]:
    """Match nodes to slots by label path.

    Aligned nodes are included, since an element may fit within the slot limits on one page but
    not on the next.
    """
    paths = hash_label_paths(page) if root.by_path else []
    return {node: root.by_path[path] for node, path in paths if path in root.by_path}


def _count_nodes(tree: Slot | Node) -> int:
    return 1 + sum(map(_count_nodes, tree.children))


def _deduplicate_articles(pages: Iterable[Node]) -> Iterator[Node]:
    """Skip pages that duplicate an earlier article, which would make its text look constant."""
    seen_texts: list[set[str]] = []
    for page in pages:
        content = _find_content_node(page, _ContentWeights(page, {}, Counter()))
        # Without an <article> element, all page text is compared, and much of it is template text.
        has_article = content.tag == "article"
        texts = {
            text
            for _, text in _iter_content_blocks(content if has_article else page, {})
        }
        max_overlap = max(
            (sum(map(len, texts & other)) for other in seen_texts), default=0
        )
        threshold = (
            _ARTICLE_SIMILARITY_THRESHOLD if has_article else _PAGE_SIMILARITY_THRESHOLD
        )
        if max_overlap < threshold * sum(map(len, texts)):
            seen_texts.append(texts)
            yield page


def _hash_text(text: str) -> int:
    return zlib.crc32(text.encode())
