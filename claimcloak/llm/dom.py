"""Parse a web page into a tree of styled elements and their text blocks.

Elements are identified by their path of tags, classes and ids, so pages built from one template
have the same nodes. Plain paragraphs, headings and list items belong to their enclosing node.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple, Protocol

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
TEXT_TAGS = frozenset(
    "address blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li p pre "
    "summary tbody tfoot th thead".split()
)
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset footer form header main menu nav ol "
    "section table td tr ul".split()
)
BLOCK_TAGS = TEXT_TAGS | CONTAINER_TAGS
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Unnamed containers are distinguished by sibling position, capped at this value.
MAX_SIBLING_POSITIONS = 8

NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class HasParent(Protocol):
    """A node in a list whose first entry is the root, and in which parents precede children."""

    parent: int


@dataclass
class Node:
    """All elements of a page that share a path. Parents precede their children."""

    parent: int
    tag: str
    label: str
    names: tuple[str, ...] = ()
    children: dict[str, int] = field(default_factory=dict)
    chars: int = 0
    link_chars: int = 0
    has_title: bool = False


class Block(NamedTuple):
    """A run of text between block boundaries, and the index of its node."""

    node: int
    text: str


class _OpenElement(NamedTuple):
    tag: str
    node: int
    invisible: bool
    # Stack index of the innermost open block element, and its unnamed child counts by tag.
    block_at: int
    siblings: dict[str, int]


def parse_page(html: str | None) -> tuple[list[Node], list[Block]]:
    """Return a page's nodes and visible text in document order, tolerating malformed HTML."""
    parser = _PageParser()
    parser.feed((html or "").replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.nodes, parser.blocks


def sum_subtrees(nodes: Sequence[HasParent], values: Sequence[float]) -> list[float]:
    """Sum the values of each node and all its descendants."""
    totals = list(values)
    for i in range(len(nodes) - 1, 0, -1):
        totals[nodes[i].parent] += totals[i]
    return totals


def propagate_flags(nodes: Sequence[HasParent], flags: Sequence[bool]) -> list[bool]:
    """Return whether each node or any of its ancestors is flagged."""
    propagated = list(flags)
    for i, node in enumerate(nodes):
        propagated[i] = propagated[i] or propagated[node.parent]
    return propagated


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(parent=0, tag="body", label="body")]
        self.blocks: list[Block] = []
        self._stack = [
            _OpenElement("", node=0, invisible=False, block_at=0, siblings={})
        ]
        self._open_tags = Counter()
        self._pending: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self.end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            tags_to_close = ("p", *IMPLIED_END_TAGS.get(tag, ()))
            while self._stack[self._stack[-1].block_at].tag in tags_to_close:
                self._close_from(self._stack[-1].block_at)

        _, node, invisible, block_index, siblings = self._stack[-1]
        attributes = dict(attrs)
        invisible = invisible or tag in INVISIBLE_TAGS or _is_hidden(attributes)
        if tag in BLOCK_TAGS and not invisible:
            node = self._node_for(tag, attributes, node, siblings)
            self.nodes[node].has_title |= tag == "h1"
        if tag in BLOCK_TAGS or tag in INVISIBLE_TAGS:
            block_index, siblings = len(self._stack), {}
        self._stack.append(_OpenElement(tag, node, invisible, block_index, siblings))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        # An inline element's end tag never closes a block that was opened after that element.
        is_inline = tag not in BLOCK_TAGS and tag not in INVISIBLE_TAGS
        for i in range(
            len(self._stack) - 1, self._stack[-1].block_at if is_inline else 0, -1
        ):
            if self._stack[i].tag == tag:
                if tag in BLOCK_TAGS:
                    self.end_block()
                self._close_from(i)
                return

    def handle_data(self, data: str) -> None:
        innermost = self._stack[-1]
        if not innermost.invisible:
            self._pending.append(data)
            if self._open_tags["a"]:
                self.nodes[innermost.node].link_chars += len(data.strip())

    def end_block(self) -> None:
        """Flush the text buffered since the last block boundary to the innermost open node."""
        if self._pending and (text := " ".join("".join(self._pending).split())):
            node = self._stack[-1].node
            self.blocks.append(Block(node, text))
            self.nodes[node].chars += len(text)
        self._pending.clear()

    def _close_from(self, stack_index: int) -> None:
        while len(self._stack) > stack_index:
            self._open_tags[self._stack.pop().tag] -= 1

    def _node_for(
        self, tag: str, attributes: dict, parent: int, siblings: dict[str, int]
    ) -> int:
        raw_names = " ".join(
            attributes.get(name) or "" for name in ("id", "class", "role")
        )
        names = tuple(
            "-".join(NAME_WORD.findall(name)).lower() for name in raw_names.split()
        )
        if names:
            label = ".".join((tag, *names))
        elif tag in TEXT_TAGS:
            return parent
        else:
            siblings[tag] = min(siblings.get(tag, 0) + 1, MAX_SIBLING_POSITIONS)
            label = f"{tag}[{siblings[tag]}]"
        children = self.nodes[parent].children
        if label not in children:
            children[label] = len(self.nodes)
            self.nodes.append(Node(parent, tag, label, names))
        return children[label]


def _is_hidden(attributes: dict) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or HIDDEN_STYLE.search(attributes.get("style") or "") is not None
    )
