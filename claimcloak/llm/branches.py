"""Classify the subtrees of a page layout as content or boilerplate by site-level importance."""

from collections.abc import Sequence
from typing import NamedTuple

from claimcloak.llm.dom import sum_subtrees, propagate_flags

# Weight of content, as opposed to presentation, in a subtree's importance.
ATTENUATION = 0.9
# Below this fraction of varying text, a layout's pages are duplicates and reveal no template.
MIN_VARYING_SHARE = 0.1
# Fraction of the varying text that the subtree around the title needs to count as the article.
MIN_ARTICLE_SHARE = 0.5


class SiteNode(NamedTuple):
    """A layout node with statistics aggregated over all pages of its host."""

    parent: int
    furniture: bool
    article: bool
    title: bool
    presentation: float
    content: float
    chars: float


def mark_content_nodes(nodes: Sequence[SiteNode], min_importance: float) -> list[bool]:
    """Return whether to keep the text of each layout node. Parents must precede their children.

    Text is dropped if its subtree or the text itself has low importance, so an important subtree
    is kept even inside an unimportant one. An `article` node's own text skips this threshold.
    """
    own_chars = [0 if node.furniture else node.chars for node in nodes]
    composite = _compute_composite_importance(nodes, own_chars)
    threshold = min_importance * max(composite)
    varying_chars = [
        (
            own_chars[i]
            if node.article or min(composite[i], node.content) >= threshold
            else 0
        )
        for i, node in enumerate(nodes)
    ]
    if sum(varying_chars) < MIN_VARYING_SHARE * sum(own_chars):
        varying_chars = own_chars
    in_title_subtree = _mark_title_subtrees(nodes, varying_chars)
    return [chars > 0 and in_title_subtree[i] for i, chars in enumerate(varying_chars)]


def _compute_composite_importance(
    nodes: Sequence[SiteNode], own_chars: list[float]
) -> list[float]:
    """Score subtrees bottom-up, blending length-weighted content importance with presentation."""
    subtree_chars = sum_subtrees(nodes, own_chars)
    weighted_sums = [
        count * node.content for count, node in zip(own_chars, nodes, strict=True)
    ]
    composite = [0.0] * len(nodes)
    for i, node in reversed(list(enumerate(nodes))):
        composite[i] = weighted_sums[i] / subtree_chars[i] if subtree_chars[i] else 0.0
        if subtree_chars[i] > own_chars[i]:
            composite[i] += (1 - ATTENUATION) * (node.presentation - composite[i])
        if i > 0:
            weighted_sums[node.parent] += subtree_chars[i] * composite[i]
    return composite


def _mark_title_subtrees(
    nodes: Sequence[SiteNode], varying_chars: list[float]
) -> list[bool]:
    """Mark the smallest subtree around each title that contains most of the varying text."""
    subtree_chars = sum_subtrees(nodes, varying_chars)
    roots = set()
    for i, node in enumerate(nodes):
        if node.title and varying_chars[i]:
            root = i
            while subtree_chars[root] < MIN_ARTICLE_SHARE * subtree_chars[0]:
                root = nodes[root].parent
            roots.add(root)
    return propagate_flags(nodes, [i in roots or not roots for i in range(len(nodes))])
