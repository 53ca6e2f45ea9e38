"""Parse HTML pages into trees of block elements and align those trees.

A page's *shape* is its tree with text removed and structurally identical siblings collapsed into
one node, so a page with three paragraphs has the same shape as one with thirty.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# HTML block-level elements. Containers are the subset that only group other blocks.
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
    "h1 h2 h3 h4 h5 h6 header hgroup legend li menu nav ol p pre summary tfoot th thead ul".split()
)

# Void elements have no end tag. Ignored elements never contain body text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "button iframe noscript script select style svg template textarea title".split()
)
_TAGS_CLOSED_WITH_BLOCK = frozenset(("select", "span"))

# The open elements that each start tag implicitly closes. Any block also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe widget".split()
)

# As in browsers, elements nested beyond this depth are flattened into siblings.
_MAX_DEPTH = 100


class Node(NamedTuple):
    """An element in a page shape or template."""

    tag: str
    label: str
    is_marked: bool
    is_repeated: bool
    children: tuple["Node", ...]
    pages: int = 1

    @classmethod
    def of(cls, fields: list, num_pages: int = 1) -> "Node":
        """Deserialize a tree from nested JSON lists, scaling page counts by ``num_pages``."""
        *attrs, children, page_count = fields
        return cls(
            *attrs,
            tuple(cls.of(child, num_pages) for child in children),
            page_count * num_pages,
        )

    def walk(self) -> Iterator["Node"]:
        """Yield all nodes in document order (preorder), which also defines their ids."""
        yield self
        for child in self.children:
            yield from child.walk()


class TextBlock(NamedTuple):
    """A run of text, with its node id in the shape and its link text length."""

    node: int
    text: str
    linked: int


@dataclass(eq=False)
class _Element:
    tag: str
    label: str = ""
    is_marked: bool = False
    children: list["_Element"] = field(default_factory=list)
    kinds: list[list["_Element"]] = field(default_factory=list)
    number: int = 0

    def folded(self) -> Node:
        """Return this subtree's shape, storing each group of collapsed children in ``kinds``."""
        if not self.children:
            return Node(self.tag, self.label, self.is_marked, False, ())
        shapes = [child.folded() for child in self.children]
        counts, groups = Counter(shapes), {}
        for index, (child, shape) in enumerate(zip(self.children, shapes)):
            # Two identical unlabeled containers are more likely layout columns than a list.
            keep_separate = (
                shape.tag in ("div", "td") and not shape.label and counts[shape] < 3
            )
            groups.setdefault((shape, index if keep_separate else None), []).append(
                child
            )
        self.kinds = list(groups.values())
        children = tuple(
            shape._replace(is_repeated=len(group) > 1 and shape.tag in CONTAINER_TAGS)
            for (shape, _), group in groups.items()
        )
        return Node(self.tag, self.label, self.is_marked, False, children)


def _assign_node_ids(group: list[_Element], node_ids: Iterator[int]) -> None:
    node_id = next(node_ids)
    for element in group:
        element.number = node_id
    for child_groups in zip(*(element.kinds for element in group)):
        _assign_node_ids(
            [child for children in child_groups for child in children], node_ids
        )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.open = [_Element("body")]
        self.runs: list[tuple[_Element, str, int]] = []
        self._parts: list[str] = []
        self._linked, self._in_link = 0, False
        self._unseen: list[str] = []

    def end_run(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.runs.append((self.open[-1], text, min(self._linked, len(text))))
            self._parts, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen:
            if tag == self._unseen[0]:
                self._unseen.append(tag)
            return
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._parts.append(" ")
            return
        label, is_boilerplate = (
            _classify_element(tag, dict(attrs)) if attrs else ("", False)
        )
        if tag in BLOCK_TAGS:
            self.end_run()
            while self.open[-1].tag == "p" or self.open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.open.pop()
            del self.open[_MAX_DEPTH:]
            self.open.append(_Element(tag, label, is_boilerplate or tag == "form"))
            self.open[-2].children.append(self.open[-1])
        elif tag in _IGNORED_TAGS or (
            tag == "span" and is_boilerplate and self.open[-1].tag != "pre"
        ):
            self._unseen.append(tag)
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen:
            if tag == self._unseen[0]:
                self._unseen.pop()
            elif tag in BLOCK_TAGS and self._unseen[0] in _TAGS_CLOSED_WITH_BLOCK:
                self._unseen.clear()
                self.handle_endtag(tag)
        elif tag == "a":
            self._in_link = False
        elif tag in BLOCK_TAGS:
            self.end_run()
            self._in_link = False
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag == tag:
                    del self.open[depth:]
                    break

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._parts.append(data)
            self._linked += len(data) * self._in_link

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, since the base class can raise on it."""
        return self.parse_bogus_comment(start, report)


def _classify_element(tag: str, attributes: dict[str, str | None]) -> tuple[str, bool]:
    """Return the label (class or container id, without digits) and a boilerplate-or-hidden flag."""
    values = [(attributes.get(name) or "").lower() for name in ("class", "id", "role")]
    attr_words = [re.findall("[a-z]+", value) if value else [] for value in values]
    style = (attributes.get("style") or "").replace(" ", "")
    is_hidden = "hidden" in attributes or "display:none" in style
    # Ignore heading ids, which mirror the heading text and do not indicate its purpose.
    relevant_words = attr_words[::2] if re.fullmatch("h[1-6]", tag) else attr_words
    has_keyword = any(
        not _BOILERPLATE_KEYWORDS.isdisjoint(words) for words in relevant_words
    )
    label = attr_words[0] or (attr_words[1] if tag in CONTAINER_TAGS else [])
    return " ".join(label), is_hidden or has_keyword


def parse_page(html: str) -> tuple[Node, list[TextBlock]]:
    """Parse a page into its shape and whitespace-normalized text blocks in document order."""
    builder = _TreeBuilder()
    # Huge numeric character references are invalid anyway and can exceed Python's int digit limit.
    builder.feed(re.sub(r"&#[0-9]{99,};?", "\ufffd", html))
    builder.close()
    builder.end_run()
    shape = builder.open[0].folded()
    _assign_node_ids(builder.open[:1], count())
    return shape, [
        TextBlock(element.number, text, link_length)
        for element, text, link_length in builder.runs
    ]


class Match(NamedTuple):
    """A tree alignment score, with (left index, right index, match) for each aligned child pair."""

    score: int
    children: tuple[tuple[int, int, "Match"], ...] = ()


def match_trees(left: Node, right: Node) -> Match:
    """Find the best depth- and order-preserving alignment by simple tree matching (Yang, 1991).

    Nodes align only if their tags and boilerplate flags are equal. Equal labels score higher.
    """
    if (left.tag, left.is_marked) != (right.tag, right.is_marked):
        return Match(0)
    # Each DP cell holds the best score for two child prefixes and a linked list of aligned pairs.
    row: list[tuple[int, tuple | None]] = [(0, None)] * (len(right.children) + 1)
    for i, left_child in enumerate(left.children):
        prev_row, row = row, [(0, None)]
        for j, right_child in enumerate(right.children):
            best = row[j] if row[j][0] >= prev_row[j + 1][0] else prev_row[j + 1]
            child_match, (score, prev_path) = (
                match_trees(left_child, right_child),
                prev_row[j],
            )
            if score + child_match.score > best[0]:
                best = score + child_match.score, ((i, j, child_match), prev_path)
            row.append(best)
    (score, path), pairs = row[-1], []
    while path:
        pair, path = path
        pairs.append(pair)
    return Match(score + 1 + 2 * (left.label == right.label), tuple(reversed(pairs)))


def merge_into_template(template: Node, tree: Node, match: Match | None = None) -> Node:
    """Merge ``tree`` into ``template``, summing page counts and inserting unmatched nodes."""
    children, i, j = [], 0, 0
    for template_idx, tree_idx, child_match in (
        match or match_trees(template, tree)
    ).children:
        merged = merge_into_template(
            template.children[template_idx], tree.children[tree_idx], child_match
        )
        children += [
            *template.children[i:template_idx],
            *tree.children[j:tree_idx],
            merged,
        ]
        i, j = template_idx + 1, tree_idx + 1
    children += [*template.children[i:], *tree.children[j:]]
    return template._replace(
        is_repeated=template.is_repeated or tree.is_repeated,
        children=tuple(children),
        pages=template.pages + tree.pages,
    )


def prune_template(template: Node, max_nodes: int) -> Node:
    """Drop the least frequent nodes from ``template`` so that at most ``max_nodes`` remain."""
    # Parents sort before their children: their page count is never lower, and the sort is stable.
    nodes = sorted(template.walk(), key=lambda node: -node.pages)
    if len(nodes) <= max_nodes:
        return template
    retained_ids = set(map(id, nodes[:max_nodes]))

    def prune(node: Node) -> Node:
        children = (
            prune(child) for child in node.children if id(child) in retained_ids
        )
        return node._replace(children=tuple(children))

    return prune(template)


def _hash_unmatched_slot(*path: object) -> int:
    """Return a negative 64-bit hash, which cannot collide with template node ids."""
    return ~(
        int.from_bytes(blake2b(repr(path).encode(), digest_size=8).digest(), "big") >> 1
    )


def assign_slots(shape: Node, template: Node) -> list[int]:
    """Assign each node of ``shape`` a slot: the id of the template node it aligns with.

    An unmatched node gets a negative slot hashed from its parent's slot, its signature (tag, label
    and boilerplate flag) and its position among unmatched siblings with that signature. The slot is
    therefore unique within a page but shared by equivalent nodes on other pages.
    """
    node_ids = {id(node): node_id for node_id, node in enumerate(template.walk())}

    def iter_slots(
        slot: int, template_node: Node | None, shape_node: Node, match: Match
    ) -> Iterator[int]:
        yield slot
        aligned = {
            j: (template_node.children[i], child_match)
            for i, j, child_match in match.children
        }
        counts = Counter()
        for j, child in enumerate(shape_node.children):
            if j in aligned:
                template_child, child_match = aligned[j]
                yield from iter_slots(
                    node_ids[id(template_child)], template_child, child, child_match
                )
            else:
                signature = child.tag, child.label, child.is_marked
                counts[signature] += 1
                yield from iter_slots(
                    _hash_unmatched_slot(slot, signature, counts[signature]),
                    None,
                    child,
                    Match(0),
                )

    return list(iter_slots(0, template, shape, match_trees(template, shape)))
