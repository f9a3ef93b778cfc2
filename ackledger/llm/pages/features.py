"""Per-node DOM features for the tree model. Every feature is quantized to uint8."""

import numpy as np

from ackledger.llm.pages.dom import ATTRIBUTE_WORDS, TAG_GROUPS, Forest

# Ancestor categories. A node's context features come from its nearest ancestor in each category.
_CONTEXT_TRAITS = {
    "article": ("article",),
    "content": ("article", "main", "content word"),
    "furniture": ("furniture", "hidden", "control"),
    "named furniture": ("furniture word", "comment word"),
    "header": ("header", "header word"),
    "form": ("form",),
    "group": ("box", "article", "main", "furniture", "header", "form", "list", "table"),
    "box": ("box", "article", "main", "furniture", "header", "form"),
}


def text_lengths(forest: Forest) -> np.ndarray:
    lengths = np.zeros(len(forest.parent), np.int64)
    lengths[forest.has("text")] = [len(text.strip()) for text in forest.texts]
    return lengths


def node_features(forest: Forest) -> dict[str, np.ndarray]:
    """Compute trait, subtree density, depth, sibling and ancestor features for all nodes, keyed by feature name."""
    nodes = np.arange(len(forest.parent))
    parent = forest.parent
    page_idx = np.searchsorted(forest.roots, nodes, "right") - 1
    root = forest.roots[page_idx]
    is_child = parent != nodes

    def sum_by_parent(values: np.ndarray) -> np.ndarray:
        return np.bincount(parent, values * is_child, len(nodes))

    def is_within(mask: np.ndarray) -> np.ndarray:
        return mask[forest.nearest(mask)]

    node_chars = text_lengths(forest)
    chars = forest.subtree_sum(node_chars)
    link_chars = forest.subtree_sum(node_chars * is_within(forest.has("link")))
    prose_chars = sum_by_parent(
        (chars - link_chars) * forest.has("paragraph", "title", "heading")
    )
    is_densest = (prose_chars > 0) & (
        prose_chars == np.maximum.reduceat(prose_chars, forest.roots)[page_idx]
    )
    contains = {
        trait: forest.subtree_sum(forest.has(trait)) > 0
        for trait in ("title", "article", "main", "content word")
    }
    page_share = _quantize_ratio(chars, chars[root])
    link_density = _quantize_ratio(link_chars, chars)
    cumulative_titles = np.cumsum(forest.has("title"))
    n_siblings = sum_by_parent(chars > 0)[parent]

    features = {
        f"is {trait}": forest.has(trait)
        for trait in (*TAG_GROUPS, *ATTRIBUTE_WORDS, "hidden", "text")
    }
    features |= {f"holds {trait}": mask for trait, mask in contains.items()}
    features |= {f"page has {trait}": mask[root] for trait, mask in contains.items()}
    features |= {
        "chars": _log_scale(chars),
        "chars per node": _log_scale(chars / (forest.end - nodes)),
        "link share": link_density,
        "page share": page_share,
        "depth": np.minimum(forest.depth, 31),
        "place in page": _quantize_ratio(nodes - root, forest.end[root] - root),
        "after a title": cumulative_titles > cumulative_titles[root],
        "in a title": is_within(forest.has("title")),
        "in running text": is_within(forest.has("paragraph", "heading")),
        "siblings": _log_scale(n_siblings),
        "share among siblings": _quantize_ratio(chars, chars[parent]),
        "siblings' link share": link_density[parent],
        "paragraphs among siblings": _quantize_ratio(
            sum_by_parent(forest.has("paragraph"))[parent], n_siblings
        ),
        "holds densest prose": forest.subtree_sum(is_densest) > 0,
        "in densest prose": is_within(is_densest),
        "beside a title": is_within(sum_by_parent(forest.has("title")) > 0),
    }
    content_ancestor = forest.nearest(forest.has(*_CONTEXT_TRAITS["content"]))
    for name, traits in _CONTEXT_TRAITS.items():
        ancestor = forest.nearest(forest.has(*traits))
        has_ancestor = ancestor != root
        features |= {
            f"in {name}": has_ancestor,
            f"{name} is inside content": (ancestor > content_ancestor)
            & (content_ancestor != root),
            f"{name} lacks title and article": has_ancestor
            & ~(contains["title"] | contains["article"])[ancestor],
            f"{name} lacks title": has_ancestor & ~contains["title"][ancestor],
            f"{name} lacks densest prose": has_ancestor
            & ~features["holds densest prose"][ancestor],
            f"{name}'s page share": page_share[ancestor],
            f"{name}'s link share": link_density[ancestor] * has_ancestor,
        }
    return {name: values.astype(np.uint8) for name, values in features.items()}


def _quantize_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.minimum(31 * numerator / np.maximum(denominator, 1), 31).astype(np.uint8)


def _log_scale(values: np.ndarray) -> np.ndarray:
    return np.minimum(2 * np.log2(1 + values), 31)
