"""Detect boilerplate from a page's own markup.

Entropy can't detect boilerplate that varies between pages, such as reader comments and adverts,
or any boilerplate on a single-page site. Branches flagged here get zero importance.
"""

from collections.abc import Sequence

from claimcloak.llm.dom import Node, sum_subtrees, propagate_flags

BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Words in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share side sidebar "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Within an article, a heading's id may contain any of those words, and a table cell may be a link.
CONTENT_TAGS = frozenset("h1 h2 h3 h4 h5 h6 td tr".split())
# Names with these prefixes are modifiers, such as `has-sidebar`, and don't identify the element.
MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
MAX_LINK_DENSITY = 0.7


def mark_boilerplate(nodes: Sequence[Node]) -> list[bool]:
    """Flag nodes that have boilerplate markup, are mostly links, or are outside the article."""
    subtree_chars = sum_subtrees(nodes, [node.chars for node in nodes])
    title_counts = sum_subtrees(nodes, [node.has_title for node in nodes])
    is_main = [_is_main(node) for node in nodes]
    main_counts = sum_subtrees(nodes, is_main)
    in_article = propagate_flags(nodes, [node.tag == "article" for node in nodes])
    is_content = [
        in_article[i] and node.tag in CONTENT_TAGS for i, node in enumerate(nodes)
    ]

    def has_marker(i: int, node: Node) -> bool:
        wraps_article = main_counts[i] or (
            title_counts[i] and 2 * subtree_chars[i] > subtree_chars[0]
        )
        if wraps_article or is_content[i]:
            return False
        markers = ({node.tag} & BOILERPLATE_TAGS) | (
            _extract_name_words(node) & BOILERPLATE_WORDS
        )
        return bool(
            markers - {"header"} if in_article[i] and title_counts[i] else markers
        )

    marked = propagate_flags(
        nodes, [has_marker(i, node) for i, node in enumerate(nodes)]
    )
    is_boilerplate = [
        marked[i] or (_is_link_list(node) and not is_content[i])
        for i, node in enumerate(nodes)
    ]
    for in_region in (propagate_flags(nodes, is_main), in_article):
        if _contains_article(nodes, is_boilerplate, in_region):
            is_boilerplate = [
                is_boilerplate[i] or not in_region[i] for i in range(len(nodes))
            ]
    return is_boilerplate


def mark_plain_article(nodes: Sequence[Node]) -> list[bool]:
    """Flag `article` nodes and the descendants reached through unnamed elements only."""
    is_plain = [False] * len(nodes)
    for i, node in enumerate(nodes):
        is_plain[i] = node.tag == "article" or (
            is_plain[node.parent] and not node.names
        )
    return is_plain


def _contains_article(
    nodes: Sequence[Node], is_boilerplate: list[bool], in_region: list[bool]
) -> bool:
    """Return whether a region contains the title or most of the non-boilerplate text."""
    content_indices = [i for i in range(len(nodes)) if not is_boilerplate[i]]
    region_nodes = [nodes[i] for i in content_indices if in_region[i]]
    has_most_text = 2 * sum(node.chars for node in region_nodes) > sum(
        nodes[i].chars for i in content_indices
    )
    return has_most_text or any(node.has_title and node.chars for node in region_nodes)


def _is_link_list(node: Node) -> bool:
    is_article = node.tag == "article" or node.has_title
    return not is_article and node.link_chars > MAX_LINK_DENSITY * node.chars


def _is_main(node: Node) -> bool:
    return node.tag == "main" or node.names == ("main",)


def _extract_name_words(node: Node) -> set[str]:
    base_names = (name for name in node.names if not name.startswith(MODIFIER_PREFIXES))
    return {word for name in base_names for word in name.split("-")}
