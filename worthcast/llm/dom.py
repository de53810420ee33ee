"""Parse HTML pages into trees of block elements and text nodes, and compute node features."""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np

# Block elements grouped by role. All other elements are treated as inline and contribute only their text.
TAG_GROUPS = {
    "main": "article main",
    "navigation": "nav menu",
    "aside": "aside dialog",
    "header": "header hgroup",
    "footer": "footer address",
    "form": "form fieldset",
    "heading": "h1 h2 h3 h4 h5 h6",
    "paragraph": "p pre blockquote figcaption caption summary",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr td th",
    "box": "div section center figure details",
}
# Tokens in an element's `class`, `id` or `role`, grouped by the page section they suggest.
TOKEN_GROUPS = {
    "content": "article content entry main post story text body",
    "navigation": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tabs",
    "frame": "header head masthead top topbar footer foot bottom colophon copyright legal contentinfo",
    "aside": "sidebar side aside widget related recommended popular trending rail complementary share social tags",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup login search",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle banner promo sponsor sponsored",
    "comments": "comment comments reply replies discussion responses feedback",
}

_TAG_TO_KIND = {
    tag: kind for kind, tags in enumerate(TAG_GROUPS.values()) for tag in tags.split()
}
_TOKEN_TO_HINT = {
    token: 1 << bit
    for bit, tokens in enumerate(TOKEN_GROUPS.values())
    for token in tokens.split()
}
_ROOT, TEXT = len(TAG_GROUPS), len(TAG_GROUPS) + 1
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": set(_TAG_TO_KIND),
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Matches comments, elements that never contain article text, other tags, and declarations. Any may be truncated.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|noscript|template|textarea|select|button|iframe|svg)(?=[\s>]){_ATTRIBUTES}(?<!/)>"
    r".*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z)|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_HINT_ATTRIBUTES = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Nodes(NamedTuple):
    """The DOM nodes of one or more pages, stored in pre-order. Each page's root is its own parent.

    `end` is the exclusive end index of a node's subtree. Only `TEXT` nodes contain text, and they are always leaves.
    """

    parent: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    hints: np.ndarray
    link_chars: np.ndarray
    texts: list[str]

    @property
    def roots(self) -> np.ndarray:
        """The index of each page's root node."""
        return np.flatnonzero(self.kind == _ROOT)


def parse_pages(pages: Iterable[str]) -> Nodes:
    """Parse one or more HTML pages into nodes, inferring missing end tags and ignoring unmatched ones."""
    nodes: list[list] = []
    for html in pages:
        _add_page(html, nodes)
    *numeric_fields, texts = zip(*nodes)
    return Nodes(*map(np.array, numeric_fields), list(texts))


def _add_page(html: str, nodes: list[list]) -> None:
    stack = [("", len(nodes))]
    open_tags = Counter()
    text_buffer = []
    link_chars = 0
    in_link = False
    nodes.append([len(nodes), 0, _ROOT, 0, 0, ""])

    def close_element() -> str:
        tag, index = stack.pop()
        open_tags[tag] -= 1
        nodes[index][1] = len(nodes)
        return tag

    parts = [*_MARKUP.split(html), None, "", "hr", ""]
    for text, closing_slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            text_buffer.append(text)
            link_chars += in_link * len(text)
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not closing_slash
        elif tag == "br":
            text_buffer.append(" ")
        elif tag in _TAG_TO_KIND or tag == "hr":
            if text_buffer and (
                block_text := " ".join("".join(map(unescape, text_buffer)).split())
            ):
                nodes.append(
                    [
                        stack[-1][1],
                        len(nodes) + 1,
                        TEXT,
                        0,
                        min(link_chars, len(block_text)),
                        block_text,
                    ]
                )
            text_buffer, link_chars = [], 0
            if closing_slash:
                in_link = False
                while open_tags[tag] and close_element() != tag:
                    pass
            elif tag != "hr":
                while tag in _IMPLICITLY_CLOSED_BY.get(stack[-1][0], ()):
                    close_element()
                nodes.append(
                    [
                        stack[-1][1],
                        0,
                        _TAG_TO_KIND[tag],
                        _parse_hint_mask(attributes) if attributes else 0,
                        0,
                        "",
                    ]
                )
                stack.append((tag, len(nodes) - 1))
                open_tags[tag] += 1
    while stack:
        close_element()


def _parse_hint_mask(attributes: str) -> int:
    return sum(
        {
            _TOKEN_TO_HINT.get(token.lower(), 0)
            for token in _TOKEN.findall(" ".join(_HINT_ATTRIBUTES.findall(attributes)))
        }
    )


def subtree_sums(nodes: Nodes, values: np.ndarray) -> np.ndarray:
    """Sum `values` over each node and its descendants."""
    prefix_sums = np.append(0, np.cumsum(values))
    return prefix_sums[nodes.end] - prefix_sums[:-1]


def path_sums(nodes: Nodes, values: np.ndarray) -> np.ndarray:
    """Sum `values` over each node and its ancestors."""
    return np.cumsum(values - np.bincount(nodes.end, values, len(values) + 1)[:-1])


def node_features(nodes: Nodes) -> np.ndarray:
    """Build a (features, nodes) matrix covering density, depth, siblings, tags and attribute tokens."""
    parent = nodes.parent
    index = np.arange(len(nodes.kind))
    is_text = nodes.kind == TEXT
    root = np.maximum.accumulate(np.where(nodes.kind == _ROOT, index, 0))
    lengths = np.fromiter(map(len, nodes.texts), np.int64)
    chars, link_chars, num_texts = (
        subtree_sums(nodes, values) for values in (lengths, nodes.link_chars, is_text)
    )
    link_density = link_chars / (chars + 1)
    page_ratio = chars / (chars[root] + 1)
    offsets = np.cumsum(lengths) - lengths

    is_child = parent != index
    num_siblings = np.bincount(parent, is_child, len(index))[parent]
    max_child_chars = np.zeros_like(chars)
    np.maximum.at(max_child_chars, parent, chars * is_child)
    _, group_ids, group_sizes = np.unique(
        parent * (TEXT + 1) + nodes.kind, return_inverse=True, return_counts=True
    )
    density = [
        chars,
        link_density,
        page_ratio,
        chars / (nodes.end - index),
        chars / (num_texts + 1),
    ]
    structure = [
        path_sums(nodes, np.ones(len(index))),
        (offsets - offsets[root]) / (chars[root] + 1),
        num_texts,
        is_text,
    ]
    sibling_stats = [
        num_siblings,
        group_sizes[group_ids],
        chars / (chars[parent] + 1),
        chars / (max_child_chars[parent] + 1),
    ]
    sibling_stats.append(
        (link_chars[parent] - link_chars) / (chars[parent] - chars + 1)
    )
    ancestor_stats = [
        values[ancestor]
        for ancestor in (parent, parent[parent])
        for values in (link_density, page_ratio)
    ]
    return np.array(
        [
            *density,
            *structure,
            *sibling_stats,
            *ancestor_stats,
            *_markup_features(nodes, root, lengths),
        ],
        np.float32,
    )


def _markup_features(
    nodes: Nodes, root: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Count each tag and token group on the path to each node, and derive combined content and boilerplate features."""
    tags = {name: nodes.kind == kind for kind, name in enumerate(TAG_GROUPS)}
    tokens = {
        name: nodes.hints >> bit & 1 == 1 for bit, name in enumerate(TOKEN_GROUPS)
    }
    is_boilerplate = (
        tags["navigation"]
        | tags["aside"]
        | tags["footer"]
        | tags["form"]
        | (nodes.hints > 1)
    )
    is_content = (tags["main"] | tokens["content"]) & ~is_boilerplate
    # Ancestors of a page's first content node are wrappers, regardless of their tags or attributes.
    content_count = np.cumsum(is_content)
    is_wrapper = (
        subtree_sums(nodes, is_content & (content_count == content_count[root] + 1)) > 0
    )
    boilerplate_depth = path_sums(nodes, is_boilerplate & ~is_wrapper)
    content_depth = path_sums(nodes, is_content)
    clean_chars = subtree_sums(nodes, lengths * (boilerplate_depth == 0))
    content_chars = subtree_sums(nodes, lengths * (content_depth > 0))
    combined = [
        is_wrapper,
        boilerplate_depth,
        content_depth,
        content_chars,
        content_chars[root],
        clean_chars / (clean_chars[root] + 1),
    ]
    return [
        *(path_sums(nodes, flag) for flag in [*tags.values(), *tokens.values()]),
        *combined,
    ]
