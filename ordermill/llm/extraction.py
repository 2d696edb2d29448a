"""Extract the main text of web pages by classifying DOM nodes with boosted trees.

The model estimates the probability that a node contains main text, given that its parent does. Decoding
then finds the most likely labelling of the whole page under two constraints: descendants of a dropped
element are dropped, and a kept element has at least one kept child.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.boosting import BoostingParams, Forest, fit_forest
from ordermill.llm.dom import TEXT, parse_page
from ordermill.llm.layouts import generate_example_pages
from ordermill.llm.tasks import annotate, sanitize_text
from ordermill.llm.words import span_mask, counts_to_offsets

MAX_TRAINING_PAGES = 800
BOOSTING = BoostingParams(trees=40, depth=5, learning_rate=0.4, feature_share=0.5)

_TAG_FEATURES = {
    "text": TEXT,
    "paragraph": "p blockquote pre figure figcaption",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl table tbody thead tr",
    "item": "li dd dt td th",
    "landmark": "article main",
    "header": "header",
    "furniture": "nav aside footer form menu dialog address",
    "root": "body",
}
# Keywords matched against an element's id, class or role.
_NAME_FEATURES = {
    "named_content": "article blog body content entry headline main post primary prose story text title",
    "named_header": "banner brand branding head header logo masthead top topbar",
    "named_furniture": """ad ads adsbygoogle adsense advert advertisement advertising adverts alert aside bottom
        breadcrumb breadcrumbs byline colophon complementary consent contentinfo cookie cookies copyright crumbs
        disclaimer foot footer form gdpr legal links login menu menubar meta modal nav navbar navigation newsletter
        notice notification overlay pager pagination paywall popular popup promo promoted promotion rail recommended
        related search share sharing side sidebar signup social sponsor sponsored subscribe tags teaser toolbar
        trending widget widgets""",
    "named_comments": "comment commentlist comments discussion disqus feedback replies reply respond responses",
    "named_layout": "has layout no with without",
}
_ELEMENT_FEATURES = [*_TAG_FEATURES, *_NAME_FEATURES]


@functools.lru_cache(maxsize=10_000)
def _element_feature_mask(tag: str, names: str) -> int:
    """Return a bitmask of the ``_ELEMENT_FEATURES`` that an element matches."""
    words = {
        word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", names)
    }
    flags = [tag in tags.split() for tags in _TAG_FEATURES.values()]
    flags += [
        not words.isdisjoint(keywords.split()) for keywords in _NAME_FEATURES.values()
    ]
    return sum(flag << bit for bit, flag in enumerate(flags))


def _is_boilerplate(names: str) -> bool:
    return bool(
        _element_feature_mask("span", names)
        >> _ELEMENT_FEATURES.index("named_furniture")
        & 1
    )


class PageNodes:
    """The nodes of a batch of pages, flattened into one sequence for vectorized feature computation."""

    def __init__(self, pages: Iterable[str]):
        trees = [parse_page(page, _is_boilerplate) for page in pages]
        self.nodes = [node for tree in trees for node in tree]
        self.offsets = counts_to_offsets(list(map(len, trees)))
        self.roots = np.repeat(self.offsets[:-1], np.diff(self.offsets))
        positions = [(node.parent, node.end, node.depth) for node in self.nodes]
        counts = [
            (len(node.text), node.link_chars, node.controls) for node in self.nodes
        ]
        parents, ends, self.depths = np.array(positions).T
        self.chars, self._link_chars, self._controls = np.array(counts).T
        feature_masks = np.array(
            [_element_feature_mask(node.tag, node.names) for node in self.nodes]
        )
        self.parents, self.ends = parents + self.roots, ends + self.roots
        self._shows = {
            name: feature_masks >> bit & 1 == 1
            for bit, name in enumerate(_ELEMENT_FEATURES)
        }
        self.is_choice = (self.within(self.chars) > 0) & (self.depths > 0)

    def within(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = counts_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def _under(self, mask: np.ndarray) -> np.ndarray:
        """Extend a node mask to include all descendants."""
        return span_mask(np.flatnonzero(mask), self.ends[mask], len(self.nodes))

    def _of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parents, values * self.is_choice, len(self.nodes))

    def features(self) -> np.ndarray:
        """Return one row per node of element, subtree density, position and sibling features."""
        flags = self._shows
        parents = self.parents
        roots = self.roots

        def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
            return numerator / np.maximum(denominator, 1)

        def sum_preceding(values: np.ndarray, start: np.ndarray) -> np.ndarray:
            prefix_sums = counts_to_offsets(values)
            return prefix_sums[:-1] - prefix_sums[start]

        has_boilerplate_name = (
            flags["named_furniture"] | flags["named_comments"]
        ) & ~flags["named_layout"]
        is_boilerplate = flags["furniture"] | has_boilerplate_name
        is_header = flags["header"] | flags["named_header"]
        # An element containing the page title and most of the text is a wrapper, regardless of its tag or names.
        non_link_chars = self.within(self.chars - self._link_chars)
        is_boilerplate &= (self.within(flags["title"]) == 0) | (
            2 * non_link_chars < non_link_chars[roots]
        )
        outside_boilerplate = ~self._under(is_boilerplate)
        is_content = (flags["landmark"] | flags["named_content"]) & outside_boilerplate
        node_prose = (self.chars - self._link_chars) * outside_boilerplate
        chars = self.within(self.chars)
        prose = self.within(node_prose)
        num_text_nodes = self.within(flags["text"])
        num_titles = self.within(flags["title"])
        num_content_nodes = self.within(is_content)
        num_children = self._of_children(1)
        num_paragraphs = self._of_children(flags["paragraph"])
        direct_prose = self._of_children(
            prose * ((num_text_nodes == 1) | flags["paragraph"])
        )
        max_child_prose, max_direct_prose = np.zeros((2, len(chars)))
        np.maximum.at(max_child_prose, parents, prose * self.is_choice * 1.0)
        np.maximum.at(max_direct_prose, roots, direct_prose)
        is_main_container = (direct_prose == max_direct_prose[roots]) & (
            direct_prose > 0
        )

        element_features = [
            *(flags[name] for name in _ELEMENT_FEATURES if name != "root"),
            is_boilerplate,
            is_header,
            is_content,
        ]
        subtree_features = [
            chars,
            num_text_nodes,
            num_children,
            num_paragraphs,
            num_titles,
            num_content_nodes,
            self.within(self._controls),
            self.within(is_main_container),
            ratio(chars, num_text_nodes),
            ratio(chars, self.ends - np.arange(len(chars))),
            ratio(self.within(self._link_chars), chars),
            ratio(prose, chars),
            ratio(direct_prose, prose),
            ratio(prose, prose[roots]),
        ]
        position_features = [
            self.depths,
            self._under(is_content)[parents],
            sum_preceding(flags["title"], parents),
            sum_preceding(is_main_container, roots),
            num_titles[roots] - num_titles - sum_preceding(flags["title"], roots),
            ratio(sum_preceding(node_prose, roots), prose[roots]),
        ]
        parent_features = [
            flags["root"],
            flags["paragraph"] | flags["title"] | flags["heading"] | flags["list"],
            is_content,
            is_main_container,
            num_children,
            ratio(num_paragraphs, num_children),
            ratio(direct_prose, prose),
            ratio(prose, prose[roots]),
            self._of_children(flags["title"]),
        ]
        sibling_features = [
            ratio(prose, prose[parents]),
            ratio(prose, max_child_prose[parents]),
            num_content_nodes[parents] - num_content_nodes - is_content[parents],
            *(values[parents] for values in parent_features),
        ]
        return np.array(
            [
                *element_features,
                *subtree_features,
                *position_features,
                *sibling_features,
            ],
            np.float32,
        ).T


def decode_tree(
    parents: Sequence[int], candidates: Sequence[int], logits: np.ndarray
) -> list[bool]:
    """Return the most likely consistent keep mask. Parents must precede their children; a root is its own parent.

    ``logits`` are the log odds of keeping each of the ``candidates``, given that its parent is kept.
    Roots are always kept, and all other non-candidate nodes are dropped.
    """
    child_scores = [0.0] * len(parents)
    best_gain = [0.0] * len(parents)
    best_child = [-1] * len(parents)
    has_gain = [False] * len(parents)
    drop_scores = (-np.logaddexp(0, logits)).tolist()
    for node, logit, drop_score in zip(
        reversed(candidates),
        reversed(logits.tolist()),
        reversed(drop_scores),
        strict=True,
    ):
        # If every child has a negative gain, keeping the node still requires keeping the highest-gain child.
        gain, parent = (
            logit + child_scores[node] + min(best_gain[node], 0),
            parents[node],
        )
        has_gain[node] = gain > 0
        child_scores[parent] += drop_score + max(gain, 0)
        if best_child[parent] < 0 or gain >= best_gain[parent]:
            best_gain[parent], best_child[parent] = gain, node

    keep = [parent == node for node, parent in enumerate(parents)]
    for node in candidates:
        parent = parents[node]
        keep[node] = keep[parent] and (
            has_gain[node] or best_child[parent] == node and parents[parent] != parent
        )
    return keep


def extract_page_texts(pages: Iterable[str], forest: Forest) -> list[str]:
    """Return the main text of each page."""
    tree = PageNodes(pages)
    candidates = np.flatnonzero(tree.is_choice)
    keep = decode_tree(
        tree.parents.tolist(),
        candidates.tolist(),
        forest.logits(tree.features()[candidates]),
    )
    texts = [
        node.text if is_kept else ""
        for node, is_kept in zip(tree.nodes, keep, strict=True)
    ]
    return [
        "\n\n".join(filter(None, texts[start:end]))
        for start, end in itertools.pairwise(tree.offsets)
    ]


def _fit_node_classifier(pages: Sequence[str]) -> Forest:
    tree = PageNodes(pages or [""])
    has_main_text = (
        tree.within(tree.chars * np.array([node.is_labelled for node in tree.nodes]))
        > 0
    )
    train_mask = tree.is_choice & (has_main_text | (tree.depths == 0))[tree.parents]
    return fit_forest(
        tree.features()[train_mask],
        has_main_text[train_mask].astype(float),
        settings=BOOSTING,
    )


@functools.cache
def default_extractor() -> Forest:
    """Return a model trained on synthetic pages with common layouts, for use on unlabelled crawls."""
    return _fit_node_classifier(generate_example_pages(MAX_TRAINING_PAGES))


def fit_extractor(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> Forest:
    """Train on up to ``max_pages`` pages whose ``html`` labels main text elements with ``data-main``."""
    sample = (
        pages.select(sanitize_text("html").alias("html"))
        .orderBy(F.xxhash64("html"))
        .take(max_pages)
    )
    return _fit_node_classifier([page.html for page in sample])


def extract_main_text(pages: DataFrame, forest: Forest | None = None) -> DataFrame:
    """Extract the article in ``html`` into ``text``, removing menus, sidebars, notices, adverts, forms and comments.

    Text blocks are joined with a blank line, in document order. Pages without main text, including
    null or empty pages, produce an empty string.
    """
    forest = forest or default_extractor()
    return annotate(
        pages,
        "html",
        "text string",
        lambda chunk: [extract_page_texts(map(bytes.decode, chunk), forest)],
    )
