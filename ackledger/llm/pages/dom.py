"""Parse possibly malformed HTML into flat node arrays, in linear time and without recursion."""

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# Groups of tags, and of keywords in class, id and role attributes. The model learns how to weight each group.
TAG_GROUPS = {
    "paragraph": "p pre blockquote",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "figure": "figure figcaption",
    "box": "div section center details summary address fieldset hgroup",
    "article": "article",
    "main": "main",
    "furniture": "nav menu aside footer dialog",
    "header": "header",
    "form": "form",
    "link": "a",
    "control": "button label legend option output",
}
ATTRIBUTE_WORDS = {
    "content word": "article articlebody blog body content entry hentry main post prose story text",
    "furniture word": """
        ad ads adsbygoogle advert advertisement advertising alert aside banner breadcrumb breadcrumbs complementary
        consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr legal login menu modal nav
        navbar navigation newsletter notice outbrain pager pagination popular popup promo rail recommended related
        search share sharing side sidebar signup skip social sponsor sponsored subscribe tags teaser toolbar trending
        widget
    """,
    "comment word": "comment commentlist comments discussion disqus feedback replies reply respond responses",
    "header word": "brand head header logo masthead top topbar",
}

# ``hidden`` marks elements that browsers do not render. Training pages store their labels in ``data-main`` attributes.
TRAITS = (
    *TAG_GROUPS,
    *ATTRIBUTE_WORDS,
    "hidden",
    "text",
    "marked main",
    "marked other",
)
BIT = {trait: 1 << i for i, trait in enumerate(TRAITS)}

_TAG_BITS = {
    tag: BIT[group] for group, tags in TAG_GROUPS.items() for tag in tags.split()
}
_WORD_BITS = {
    word: BIT[group]
    for group, words in ATTRIBUTE_WORDS.items()
    for word in words.split()
}

_BLOCK_TAGS = {
    tag for tag, bit in _TAG_BITS.items() if not bit & (BIT["link"] | BIT["control"])
} | {"hr"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript noframes iframe template select svg".split()
}
# Maps a start tag to (tags it closes, scope boundaries). It implicitly closes the innermost open element in the first
# tuple, unless a scope boundary is open inside that element.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_ATTRIBUTE_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(frozen=True)
class Forest:
    """DOM nodes for a batch of pages, in document order. A node's subtree spans from its index up to its ``end``.

    Each page has a root, which is its own parent. Whitespace-only text nodes are omitted. ``texts`` holds the content
    of the text nodes, and those that render on the same line share an ID in ``blocks``.
    """

    roots: np.ndarray
    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    traits: np.ndarray
    texts: list[str]
    blocks: list[int]

    def has(self, *traits: str) -> np.ndarray:
        return self.traits & sum(BIT[trait] for trait in traits) != 0

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by ``mask``, or its root if there is none."""
        ancestors = np.where(mask, np.arange(len(mask)), self.parent)
        while ((next_ancestors := ancestors[ancestors]) != ancestors).any():
            ancestors = next_ancestors
        return ancestors


def parse_pages(pages: Iterable[str]) -> Forest:
    builder = _ForestBuilder()
    roots = [builder.read(page) for page in pages]
    arrays = (
        np.array(values, np.int64)
        for values in (
            roots,
            builder.parent,
            builder.end,
            builder.depth,
            builder.traits,
        )
    )
    return Forest(*arrays, builder.texts, builder.blocks)


class _ForestBuilder:
    """Appends nodes as tags are parsed, and implicitly closes unclosed elements much as browsers do."""

    def __init__(self) -> None:
        self.parent = []
        self.end = []
        self.depth = []
        self.traits = []
        self.texts = []
        self.blocks = []
        self._block = 0
        # Stack of open elements as (tag, node, depth of the innermost block element at that point).
        self._open: list[tuple[str, int, int]] = []
        self._depths_of: dict[str, list[int]] = defaultdict(list)

    def read(self, page: str) -> int:
        root = self._add(0, len(self.parent))
        self._push("", root, 0)
        pos = 0
        while match := _MARKUP.search(page, pos):
            if match.start() > pos:
                self._text(page[pos : match.start()])
            closing, tag, attributes = match.groups("")
            pos, tag = match.end(), tag.lower()
            if closing:
                self._end_tag(tag)
            elif tag in _SKIPPED_TAG_END_PATTERNS:
                pos = (
                    pos
                    if attributes.endswith("/")
                    else _SKIPPED_TAG_END_PATTERNS[tag].search(page, pos).end()
                )
            elif tag:
                self._start_tag(tag, attributes)
        self._text(page[pos:])
        self._close_to(0)
        return root

    def _add(self, traits: int, parent: int) -> int:
        node = len(self.parent)
        self.parent.append(parent)
        self.end.append(node + 1)
        self.depth.append(len(self._open))
        self.traits.append(traits)
        return node

    def _push(self, tag: str, node: int, block_depth: int) -> None:
        self._depths_of[tag].append(len(self._open))
        self._open.append((tag, node, block_depth))

    def _text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
        if text and not text.isspace():
            self._add(BIT["text"], self._open[-1][1])
            self.texts.append(text)
            self.blocks.append(self._block)
        elif (
            text
            and self.blocks
            and self.blocks[-1] == self._block
            and not self.texts[-1].endswith(" ")
        ):
            self.texts[-1] += " "

    def _start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block and self._open[self._open[-1][2]][0] == "p":
            self._close_to(self._open[-1][2])
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_to(close_depth)
        self._block += is_block or tag == "br"
        if tag not in _VOID_TAGS:
            _, parent, block_depth = self._open[-1]
            node = self._add(
                _TAG_BITS.get(tag, 0)
                | (_attribute_traits(attributes) if attributes else 0),
                parent,
            )
            self._push(tag, node, len(self._open) if is_block else block_depth)

    def _end_tag(self, tag: str) -> None:
        depths = self._depths_of.get(tag)
        if depths and (tag in _BLOCK_TAGS or depths[-1] > self._open[-1][2]):
            self._close_to(depths[-1])
        self._block += tag in ("p", "br")

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths_of.get(tag))),
            default=0,
        )

    def _close_to(self, depth: int) -> None:
        self._block += self._open[-1][2] >= depth
        while len(self._open) > depth:
            tag, node, _ = self._open.pop()
            self._depths_of[tag].pop()
            self.end[node] = len(self.parent)


def _attribute_traits(attributes: str) -> int:
    traits = 0
    for name, raw_value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), raw_value.strip("\"'")
        if name in ("class", "id", "role", "itemprop"):
            for word in _ATTRIBUTE_WORD.findall(value):
                traits |= _WORD_BITS.get(word.lower(), 0)
        elif _is_hiding_attribute(name, value):
            traits |= BIT["hidden"]
        elif name == "data-main":
            traits |= BIT["marked main" if value == "yes" else "marked other"]
    return traits


def _is_hiding_attribute(name: str, value: str) -> bool:
    if name == "style":
        return bool(_HIDDEN_STYLE.search(value))
    return name == "hidden" or (name, value) == ("aria-hidden", "true")
