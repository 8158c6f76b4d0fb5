"""Prune boilerplate branches from a page layout, using the site-level entropy of each node.

Entropy is a weak signal for hosts with few pages, and cannot detect reader comments or rotating
adverts. So nodes that the markup identifies as boilerplate get zero importance, links are
down-weighted, and an important branch is kept only if it belongs to the page's main content.
"""

import math

import numpy as np

from gatemeter.llm.page_outline import ARTICLE, CONTAINER, FLOW, FURNITURE, MAIN, TITLE

_ATTENUATION = 0.9
_MIN_CONTENT_SHARE = 0.7
_MIN_IMPORTANCE = 0.1


def compute_keep_mask(nodes: list[dict], threshold: float) -> list[bool]:
    """Return whether to keep each node's text. Parents must come before their children."""
    parents, roles, kinds = np.array(
        [(n["parent"], n["role"], n["kind"]) for n in nodes]
    ).T
    indexes = np.arange(len(nodes))
    is_boilerplate = _subtree_mask(parents, roles == FURNITURE)
    lengths = (
        np.array([node["length"] / node["pages"] for node in nodes]) * ~is_boilerplate
    )
    content_scores = np.array([_content_importance(node) for node in nodes])
    weights = lengths * np.maximum(content_scores, _MIN_IMPORTANCE)

    title_index = int(
        np.argmax(weights * (roles == TITLE) * (content_scores >= threshold))
    )
    main_index, common_ancestor = _find_main_content(
        parents, roles, weights, title_index
    )
    on_path = _ancestor_mask(parents, main_index)
    article_index = _find_last_marked(on_path & (roles == ARTICLE))
    body_index = article_index or _find_last_marked(on_path & (roles >= CONTAINER))
    in_body = _subtree_mask(parents, indexes == body_index)
    scope_root = max(common_ancestor, _find_last_marked(on_path & (roles == MAIN)))
    in_scope = (
        in_body
        if article_index
        else _infer_article_mask(parents, roles, kinds, on_path, scope_root, in_body)
    )

    min_score = threshold * content_scores[main_index]
    is_running_text = in_body & np.isin(roles, (FLOW, TITLE)) & (body_index > 0)
    is_pruned = ~(on_path | is_running_text) & (
        _branch_importance(nodes, lengths, content_scores) < min_score
    )
    is_candidate = in_scope | (
        (indexes == title_index) & (title_index > 0) & (TITLE not in roles[in_scope])
    )
    is_content = in_body | (content_scores >= min_score)
    return (
        is_candidate & is_content & ~_subtree_mask(parents, is_pruned | is_boilerplate)
    ).tolist()


def _find_main_content(
    parents: np.ndarray, roles: np.ndarray, weights: np.ndarray, title_index: int
) -> tuple[int, int]:
    """Return the high-weight node nearest the title, and its lowest common ancestor with the title."""
    for landmark in (MAIN, ARTICLE):
        landmark_weights = weights * _subtree_mask(parents, roles == landmark)
        weights = (
            landmark_weights if 4 * landmark_weights.sum() > weights.max() else weights
        )
    common_ancestors = np.arange(len(parents))
    for index in np.flatnonzero(~_ancestor_mask(parents, title_index)):
        common_ancestors[index] = common_ancestors[parents[index]]
    candidates = np.flatnonzero(2 * weights >= weights.max())
    main_index = max(
        candidates,
        key=lambda index: (
            roles[index] != TITLE,
            common_ancestors[index],
            weights[index],
        ),
    )
    return main_index, common_ancestors[main_index]


def _infer_article_mask(
    parents: np.ndarray,
    roles: np.ndarray,
    kinds: np.ndarray,
    on_path: np.ndarray,
    scope_root: int,
    in_body: np.ndarray,
) -> np.ndarray:
    """Infer an untagged article as the subtrees of ``scope_root`` and its siblings of the same kind.

    Outside the body, the article ends at each level with the last sibling of the same kind as the
    branch that leads to the main content.
    """
    last_of_kind = {
        parent_and_kind: index
        for index, parent_and_kind in enumerate(zip(parents, kinds))
    }
    end_indexes = np.full(len(parents), len(parents))
    for index in np.flatnonzero(on_path)[1:]:
        end_indexes[parents[index]] = last_of_kind[parents[index], kinds[index]]
    indexes = np.arange(len(parents))
    is_trailing = (indexes > end_indexes[parents]) & (roles >= CONTAINER) & ~in_body
    is_matching_sibling = (
        (parents == parents[scope_root]) & (kinds == kinds[scope_root]) & (kinds != 0)
    )
    return _subtree_mask(
        parents, is_matching_sibling | (indexes == scope_root)
    ) & ~_subtree_mask(parents, is_trailing)


def _find_last_marked(mask: np.ndarray) -> int:
    """Return the index of the last node in ``mask``, or 0 (the root) if there is none."""
    return int(np.flatnonzero(mask).max(initial=0))


def _ancestor_mask(parents: np.ndarray, index: int) -> np.ndarray:
    """Return a mask of the nodes on the path from the root to ``index``, inclusive."""
    mask = np.zeros(len(parents), bool)
    while index >= 0:
        mask[index], index = True, parents[index]
    return mask


def _subtree_mask(parents: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return a mask of the nodes in ``mask`` and all their descendants."""
    in_subtree = mask.copy()
    for index in range(1, len(parents)):
        in_subtree[index] |= in_subtree[parents[index]]
    return in_subtree


def _content_importance(node: dict) -> float:
    entropy = node["spread"] / math.log(node["pages"]) if node["pages"] > 1 else 0
    return round(1 - entropy, 9) * (1 - node["link_share"] ** 2)


def _branch_importance(
    nodes: list[dict], lengths: np.ndarray, content_scores: np.ndarray
) -> np.ndarray:
    """Score each branch as a weighted average of its content and its root's presentation scores.

    The weight of presentation grows with the root's number of styles, up to a cap.
    """
    weighted_scores = lengths * content_scores
    lengths = lengths.copy()
    importance = np.zeros(len(nodes))
    for index, node in reversed(list(enumerate(nodes))):
        presentation_score = (
            node["variety"] / math.log(node["pages"]) if node["pages"] > 1 else 1
        )
        content_share = max(_ATTENUATION ** node["styles"], _MIN_CONTENT_SHARE)
        subtree_score = weighted_scores[index] / lengths[index] if lengths[index] else 0
        importance[index] = content_share * subtree_score + (1 - content_share) * round(
            presentation_score, 9
        )
        if index:
            weighted_scores[node["parent"]] += weighted_scores[index]
            lengths[node["parent"]] += lengths[index]
    return importance
