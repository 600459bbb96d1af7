"""Boilerplate removal that scores a page's DOM subtrees against its site's style tree.

Entropy alone is not enough: a single-page site has no variation, and comments and ads vary as much as
articles do. Each node's measured importance is therefore weighted using markup heuristics.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from txn_risk.llm.dom import FLOW_TAGS, HEADING_TAGS, Element, Page

NOISE_THRESHOLD = 0.55
MAIN_CONTENT_WEIGHT = 2.0
OUTSIDE_WEIGHT = 0.25
DOMINANT_SHARE = 0.6
HEADLINE_WEIGHT = 3.0

# Tags, ARIA roles and class or id keywords that identify the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
BOILERPLATE_WORDS = (
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright disqus foot footer gdpr hidden login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply respond share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
)
BOILERPLATE_NAMES = frozenset(
    [
        *BOILERPLATE_WORDS.split(),
        *(f"role={role}" for role in BOILERPLATE_ROLES.split()),
    ]
)


class Node(NamedTuple):
    """Style tree statistics for one DOM path across a site's pages."""

    importance: float
    mean_chars: float
    page_share: float


def prune_to_main_text(
    page: Page, style_tree: Mapping[int, Node], threshold: float = NOISE_THRESHOLD
) -> str:
    """Return the page text, dropping blocks whose importance is below `threshold` times that of the main text."""
    elements = page.elements
    nodes = [
        style_tree.get(element.path) or Node(1.0, element.chars, 0.0)
        for element in elements
    ]
    weights = _markup_weights(elements, nodes)
    importance = [node.importance for node in nodes]

    # A threshold relative to the main text preserves content on sites that serve every article at multiple URLs.
    main_idx = max(
        range(len(nodes)), key=lambda i: weights[i] * importance[i] * elements[i].chars
    )
    cutoff = threshold * importance[main_idx]
    if importance[main_idx] < threshold and nodes[main_idx].page_share > 0.5:
        # The page may contain only the template, so use the site's main text as the baseline.
        cutoff = threshold * max(style_tree.values(), key=math.prod).importance
    keep_mask = [
        weight > 0 and weight * min(value, importance[main_idx]) >= cutoff
        for weight, value in zip(weights, importance)
    ]
    return "\n".join(
        text for element_idx, text in page.blocks if keep_mask[element_idx]
    )


def _markup_weights(elements: list[Element], nodes: list[Node]) -> list[float]:
    boilerplate_mask = _propagate_to_descendants(elements, _find_boilerplate(elements))
    non_link_ratios = _non_link_text_ratios(elements)
    content_scores = [
        (
            0.0
            if is_boilerplate or not element.chars
            else ratio * node.importance * node.mean_chars
        )
        for element, node, ratio, is_boilerplate in zip(
            elements, nodes, non_link_ratios, boilerplate_mask
        )
    ]
    semantic_mask = _find_semantic_content(elements, content_scores, boilerplate_mask)
    best_node = nodes[content_scores.index(max(content_scores))]
    headline_mask = [
        element.tag == "h1"
        and score > 0
        and node.importance >= NOISE_THRESHOLD * best_node.importance
        for element, node, score in zip(elements, nodes, content_scores)
    ]
    content_mask = _propagate_to_descendants(
        elements,
        semantic_mask or _find_dominant_branch(elements, content_scores, headline_mask),
    )
    has_headline = any(
        in_content and element.tag == "h1"
        for element, in_content in zip(elements, content_mask)
    )

    weights = []
    for element, is_boilerplate, in_content, ratio in zip(
        elements, boilerplate_mask, content_mask, non_link_ratios
    ):
        if is_boilerplate:
            weights.append(0.0)
        elif in_content and element.tag in FLOW_TAGS:
            weights.append(
                MAIN_CONTENT_WEIGHT
                * (1.0 if element.tag == "p" or element.tag in HEADING_TAGS else ratio)
            )
        elif in_content or (element.tag == "h1" and not has_headline):
            weights.append(min(1.0, MAIN_CONTENT_WEIGHT * ratio))
        else:
            weights.append(OUTSIDE_WEIGHT * ratio)
    return weights


def _find_boilerplate(elements: list[Element]) -> list[bool]:
    """Flag boilerplate elements, except main content wrappers such as `<div class="with-sidebar">`."""
    char_counts = _sum_subtrees(elements, [element.chars for element in elements])
    main_counts, article_counts, headline_counts = (
        _sum_subtrees(
            elements, [_has_tag_or_role(element, tag) for element in elements]
        )
        for tag in ("main", "article", "h1")
    )
    content_mask = _propagate_to_descendants(
        elements,
        [
            _has_tag_or_role(element, "article") or _has_tag_or_role(element, "main")
            for element in elements
        ],
    )
    mask = []
    for i, element in enumerate(elements):
        is_candidate = (
            element.tag in BOILERPLATE_TAGS
            or not BOILERPLATE_NAMES.isdisjoint(element.names)
        )
        if element.tag == "header" or "header" in element.names:
            is_candidate = (
                is_candidate
                or not content_mask[i]
                or not (headline_counts[i] or HEADING_TAGS.intersection(element.style))
            )
        mask.append(
            is_candidate
            and not (
                main_counts[i]
                or headline_counts[i]
                and (article_counts[i] or 2 * char_counts[i] > char_counts[0])
            )
        )

    if all(
        is_boilerplate
        for element, is_boilerplate in zip(
            elements, _propagate_to_descendants(elements, mask)
        )
        if element.chars
    ):
        boilerplate_counts = _sum_subtrees(elements, mask)
        for i, element in enumerate(elements):
            mask[i] &= not (
                element.tag in ("div", "form")
                and boilerplate_counts[i] > 1
                and 2 * char_counts[i] > char_counts[0]
            )
    return mask


def _find_semantic_content(
    elements: list[Element], content_scores: list[float], boilerplate_mask: list[bool]
) -> list[bool] | None:
    """Flag `article` elements, falling back to `main`, that hold a headline or at least a third of the total score."""
    subtree_scores = _sum_subtrees(elements, content_scores)
    headline_counts = _sum_subtrees(
        elements, [element.tag == "h1" for element in elements]
    )
    for tag in ("article", "main"):
        mask = [
            _has_tag_or_role(element, tag)
            and not boilerplate_mask[i]
            and bool(headline_counts[i] or 3 * subtree_scores[i] >= subtree_scores[0])
            for i, element in enumerate(elements)
        ]
        if any(mask):
            return mask
    return None


def _find_dominant_branch(
    elements: list[Element], content_scores: list[float], headline_mask: list[bool]
) -> list[bool]:
    """Flag the content root by descending while one child dominates the score and no sibling continues its text."""
    headline_counts = _sum_subtrees(elements, headline_mask)
    subtree_scores = [
        score * (HEADLINE_WEIGHT if count else 1)
        for score, count in zip(
            _sum_subtrees(elements, content_scores), headline_counts
        )
    ]
    children = [[] for _ in elements]
    for i, element in enumerate(elements[1:], 1):
        children[element.parent].append(i)
    content_root = 0
    while children[content_root]:
        best_child = max(children[content_root], key=subtree_scores.__getitem__)
        siblings = [
            elements[i]
            for i in children[content_root]
            if subtree_scores[i] > 0 and i != best_child
        ]
        has_continuation = any(
            _is_continuation(sibling, elements[best_child]) for sibling in siblings
        )
        total_score = content_scores[content_root] + sum(
            subtree_scores[i] for i in children[content_root]
        )
        if (
            elements[best_child].tag in FLOW_TAGS - {"tr"}
            or subtree_scores[best_child] <= DOMINANT_SHARE * total_score
            or has_continuation
        ):
            break
        content_root = best_child
    return [i == content_root for i in range(len(elements))]


def _is_continuation(sibling: Element, branch: Element) -> bool:
    """Return whether a sibling continues the text: a paragraph, a subheading or another section of the same type."""
    is_same_type = (sibling.tag, sibling.names) == (branch.tag, branch.names) and (
        sibling.names or sibling.tag == "section"
    )
    return (
        sibling.tag == "p" or sibling.tag in HEADING_TAGS - {"h1"} or bool(is_same_type)
    )


def _non_link_text_ratios(elements: list[Element]) -> list[float]:
    """Return each element's fraction of non-link text, aggregated over all elements with the same DOM path."""
    counts_by_path = {}
    for element in elements:
        chars, link_chars = counts_by_path.get(element.path, (0, 0))
        counts_by_path[element.path] = (
            chars + element.chars,
            link_chars + element.link_chars,
        )
    ratios = {
        path: max(0.0, 1 - link_chars / (chars or 1))
        for path, (chars, link_chars) in counts_by_path.items()
    }
    return [ratios[element.path] for element in elements]


def _has_tag_or_role(element: Element, name: str) -> bool:
    return element.tag == name or (
        bool(element.names) and f"role={name}" in element.names
    )


def _sum_subtrees(elements: list[Element], values: list) -> list:
    """Sum `values` over each element's subtree."""
    sums = list(values)
    for i in range(len(elements) - 1, 0, -1):
        sums[elements[i].parent] += sums[i]
    return sums


def _propagate_to_descendants(elements: list[Element], mask: list[bool]) -> list[bool]:
    """Return a mask of the elements that are flagged or have a flagged ancestor."""
    mask = list(mask)
    for i in range(1, len(elements)):
        mask[i] = mask[i] or mask[elements[i].parent]
    return mask
