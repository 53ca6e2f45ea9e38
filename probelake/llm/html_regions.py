"""Identify which of a page's variable slots hold its main content, using per-host statistics."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from probelake.llm.html_trees import CONTAINER_TAGS, BOILERPLATE_TAGS, Node

# Weight of repeated records, such as comments and teasers, relative to body text.
RECORD_WEIGHT = 0.1

# An element marked as boilerplate is treated as a page wrapper if it holds this share of all text.
WRAPPER_SHARE = 0.9

# A div between an article's paragraphs counts as content only if it contains one of these tags.
_ARTICLE_PARTS = frozenset("blockquote figure h1 pre table".split())


class SlotStats(NamedTuple):
    """A host's amount of distinct non-link and link text in a slot, and whether it repeats."""

    plain: int
    linked: int
    is_repeated: bool


def _collect_tags(node: Node) -> set[str]:
    return {n.tag for n in node.walk()}


class _Layout:
    def __init__(self, shape: Node, slot_stats: list[SlotStats]):
        self._slots = {id(node): stats for node, stats in zip(shape.walk(), slot_stats)}
        self._total = sum(map(self.own, shape.walk()))
        self._weights: dict[int, float] = {}
        self._weigh(shape, in_article=False)

    def own(self, node: Node) -> int:
        """Return the node's non-link text length, or 0 if mostly links. Titles count all text."""
        plain_length, link_length, _ = self._slots[id(node)]
        if node.tag == "h1":
            return plain_length + link_length
        return plain_length if 2 * plain_length > link_length else 0

    def weight(self, nodes: Iterable[Node]) -> float:
        return sum(self._weights.get(id(node), 0) for node in nodes)

    def _repeats(self, node: Node) -> bool:
        return node.is_repeated or self._slots[id(node)].is_repeated

    def _is_record(self, node: Node) -> bool:
        return (
            self._repeats(node)
            and node.tag in ("article", "div")
            and len(node.children) > 1
        )

    def _is_furniture(self, node: Node, in_article: bool) -> bool:
        if node.tag in BOILERPLATE_TAGS:
            return not (in_article and node.tag == "header")
        if (
            not node.is_marked
            or "main" in _collect_tags(node)
            or {"h1", "p"} <= _collect_tags(node)
        ):
            return False
        descendant_length = sum(self.own(n) for n in node.walk()) - self.own(node)
        return descendant_length < WRAPPER_SHARE * self._total

    def _weigh(self, node: Node, in_article: bool) -> float:
        """Recursively compute and store the weight of every non-boilerplate node."""
        if self._is_furniture(node, in_article):
            return 0
        child_in_article = in_article or node.tag == "article"
        weight = self.own(node) + sum(
            self._weigh(child, child_in_article) for child in node.children
        )
        self._weights[id(node)] = weight * (
            RECORD_WEIGHT if self._is_record(node) else 1
        )
        return self._weights[id(node)]

    def narrowed(self, region: list[Node]) -> list[Node]:
        """Return the highest-weight group of child containers if it outweighs ungrouped text."""
        groups = defaultdict(list)
        ungrouped_weight = sum(map(self.own, region))
        children = [child for node in region for child in node.children]
        has_title = any(child.tag == "h1" for child in children)
        for child in children:
            is_article_section = has_title and child.tag == "section"
            if (
                child.tag not in CONTAINER_TAGS
                or self._repeats(child)
                or is_article_section
            ):
                ungrouped_weight += self.weight([child])
            else:
                groups[child.tag, child.label or id(child)].append(child)
        best = max(groups.values(), key=self.weight, default=[])
        return (
            best
            if region[0].tag != "article" and self.weight(best) > ungrouped_weight
            else []
        )

    def filled(
        self, region: Iterable[Node], main: Node | None = None
    ) -> Iterator[Node]:
        """Yield the nodes with text in ``region``, skipping non-content blocks if given ``main``."""
        for node in region:
            if id(node) in self._weights:
                if self.own(node):
                    yield node
                children = (
                    self._without_inserts(node.children, main)
                    if main
                    else node.children
                )
                yield from self.filled(children, main)

    def main_node(self, region: list[Node]) -> Node | None:
        """Return the node with the most text, down-weighting text in non-content blocks."""
        non_content = [
            child
            for node in region
            for child in node.children
            if self._is_insert(child)
        ]
        non_content_ids = {id(n) for block in non_content for n in block.walk()}

        def score_node(node: Node) -> float:
            return self.own(node) * (
                RECORD_WEIGHT if id(node) in non_content_ids else 1
            )

        return max(self.filled(region), key=score_node, default=None)

    def _without_inserts(self, siblings: tuple[Node, ...], main: Node) -> list[Node]:
        """Drop non-content siblings unless their tag and label match the one holding ``main``."""
        ancestors = [node for node in siblings if any(n is main for n in node.walk())]
        main_keys = {(node.tag, node.label) for node in ancestors}
        return [
            n
            for n in siblings
            if (n.tag, n.label) in main_keys or not self._is_insert(n)
        ]

    def _is_insert(self, node: Node) -> bool:
        is_standalone_div = node.tag == "div" and not self._repeats(node)
        return self._is_record(node) or (
            is_standalone_div and _collect_tags(node).isdisjoint(_ARTICLE_PARTS)
        )


def find_content_nodes(shape: Node, slot_stats: list[SlotStats]) -> list[int]:
    """Return the ids of the main content nodes, starting with the one that has the most text.

    The search descends from the root into the highest-weight container as long as it outweighs the
    surrounding text. The nearest title is included even if it is outside the final region.
    """
    layout = _Layout(shape, slot_stats)
    regions = [[shape]]
    while subregion := layout.narrowed(regions[-1]):
        regions.append(subregion)
    if (main := layout.main_node(regions[-1])) is None:
        return []
    titles = (
        [node for node in layout.filled(region) if node.tag == "h1"]
        for region in regions[::-1]
    )
    nodes = [main, *layout.filled(regions[-1], main), *next(filter(None, titles), [])]
    node_ids = {id(node): node_id for node_id, node in enumerate(shape.walk())}
    return list(dict.fromkeys(node_ids[id(node)] for node in nodes))
