"""Parse a web page into a tree of block elements and text runs, with features for each node."""

import math
import re
import zlib
from dataclasses import dataclass
from functools import cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# HTML tags, grouped by their role in text extraction.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "script style title noscript template svg iframe object canvas select textarea button".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = frozenset({"p", "pre", "blockquote", *_HEADING_TAGS})
_LANDMARK_TAGS = frozenset(
    "article aside dialog figure footer form header main menu nav section".split()
)
# The open elements that each start tag implicitly closes.
_CELLS, _TERMS = ("td", "th"), ("dt", "dd")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "tr": ("tr", *_CELLS),
    **dict.fromkeys(_CELLS, _CELLS),
    **dict.fromkeys(_TERMS, _TERMS),
}

# Classes such as "has-comments" and "tag-social" describe an element's state or topic rather than its role.
_STATE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(has|no|with|without|tag|category|topic)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_SENTENCE_END_PATTERN = re.compile(r"[.!?。](\s|$)")

# Dense features of a text run. Elements use name features (tag, class and ID tokens), which are hashed into buckets.
FEATURES = (
    "text link_share length short sentences paragraph plain_item linked_item heading title inline in_article in_main "
    "beside_both"
).split()
NAME_HASH_BUCKETS = 1 << 16
# Parent-child edge types, by child: a text run, a plain element, or a named or landmark element.
EDGE_KINDS = ("text", "plain", "named")


@dataclass(slots=True)
class _Node:
    parent: int
    tag: str
    classes: str = ""
    anchor: str = ""
    text: str = ""
    runs: int = 0
    characters: int = 0
    linked: int = 0
    holds_title: bool = False
    holds_main: bool = False


@dataclass(slots=True)
class _OpenElement:
    """An entry on the open element stack. ``block`` is its own tag or, if it is inline, the enclosing block's tag."""

    tag: str
    block: str
    node: int
    unseen: bool = False


class _TreeBuilder(HTMLParser):
    """HTML parser that tolerates missing and unmatched end tags, and merges unnamed inline elements into adjacent text."""

    def __init__(self):
        super().__init__()
        self.nodes = [_Node(0, "html")]
        self._open = [_OpenElement("", "", 0)]
        self._open_tags: dict[str, int] = {}
        self._run: list[str] = []
        self._linked = 0
        self._in_link = False

    def flush(self, separator: str = " ") -> None:
        """End the current text run and start the next with ``separator``: a space at block boundaries, otherwise empty."""
        run = "".join(self._run)
        if num_chars := len(" ".join(run.split())):
            link_chars = min(self._linked, num_chars)
            self.nodes.append(
                _Node(
                    self._open[-1].node,
                    "",
                    text=run,
                    runs=1,
                    characters=num_chars,
                    linked=link_chars,
                )
            )
        self._run, self._linked = [separator if num_chars else separator or run[:1]], 0

    def _close(self) -> str:
        element = self._open[-1]
        if not element.unseen:
            self.flush("" if element.tag in _INLINE_TAGS else " ")
            self._in_link &= element.tag in _INLINE_TAGS and element.tag != "a"
        self._open_tags[self._open.pop().tag] -= 1
        return element.tag

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.flush()
            return
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        classes = " ".join(
            attributes[name]
            for name in ("class", "role", "itemprop")
            if name in attributes
        )
        if tag in _INLINE_TAGS and not (
            is_hidden or classes or self._open_tags.get(tag)
        ):
            self._in_link |= tag == "a" and "href" in attributes
            return
        if tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            while self._open[-1].block in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close()
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1
        if is_hidden or tag in _IGNORED_TAGS or self._open[-1].unseen:
            self._open.append(_OpenElement(tag, tag, self._open[-1].node, unseen=True))
            return
        self.flush("" if tag in _INLINE_TAGS else " ")
        self._in_link |= tag == "a" and "href" in attributes
        effective_tag = "main" if attributes.get("role") == "main" else tag
        landmark_flags = {
            "holds_title": tag == "h1",
            "holds_main": effective_tag == "main",
        }
        self.nodes.append(
            _Node(
                self._open[-1].node,
                effective_tag,
                classes,
                attributes.get("id", ""),
                **landmark_flags,
            )
        )
        self._open.append(
            _OpenElement(
                tag,
                self._open[-1].block if tag in _INLINE_TAGS else tag,
                len(self.nodes) - 1,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags.get(tag):
            while self._close() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in _PARAGRAPH_TAGS and not self._open[-1].unseen:
            self.flush()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._run.append(data)
            self._linked += len(data) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)


class PageTree(NamedTuple):
    """A page's nodes as arrays in document order, parents before children. Node 0 is the root and its own parent.

    ``runs`` and ``characters`` count the text in each node's subtree. ``prose`` counts a run's non-link characters,
    and ``containers`` holds the index of the element that contains the run's paragraph. ``named`` and ``names`` are
    parallel arrays with the node index and hash bucket of each name feature.
    """

    parents: np.ndarray
    containers: np.ndarray
    named: np.ndarray
    names: np.ndarray
    depths: np.ndarray
    edge_kinds: np.ndarray
    runs: np.ndarray
    characters: np.ndarray
    prose: np.ndarray
    articles: np.ndarray
    features: np.ndarray

    def shifted(self, offset: int) -> "PageTree":
        return self._replace(
            parents=self.parents + offset,
            containers=self.containers + offset,
            named=self.named + offset,
        )


def _aggregate_subtrees(nodes: list[_Node]) -> None:
    """Roll up text counts and landmark flags from descendants into each element, in place."""
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        parent.runs += node.runs
        parent.characters += node.characters
        parent.linked += node.linked
        parent.holds_title |= node.holds_title
        parent.holds_main |= node.holds_main


def _element_context(node: _Node, root: _Node, in_content: bool) -> str:
    """Classify an element's position, since the same token means different things on a sidebar and on a wrapper."""
    if node.tag in _INLINE_TAGS:
        return "inline"
    wraps_most_of_page = (
        node.holds_title
        and 2 * node.characters > root.characters
        and node.tag not in ("header", "nav")
    )
    wraps_whole_page = node.runs == root.runs > 1
    return (
        "around"
        if node.holds_main or wraps_most_of_page or wraps_whole_page
        else "inside" if in_content else "outside"
    )


def _hash_name_features(tag: str, classes: str, anchor: str, setting: str) -> list[int]:
    """Hash an element's landmark tag and class and ID tokens, prefixed with its context (``setting``).

    In the "inside" and "outside" contexts, the tokens are also hashed without the prefix.
    """
    name_tokens = [f"<{tag}>"] * (tag in _LANDMARK_TAGS) + _NAME_TOKEN_PATTERN.findall(
        _STATE_CLASS_PATTERN.sub("", classes)
    )
    id_tokens = _NAME_TOKEN_PATTERN.findall(anchor) if tag not in _HEADING_TAGS else []
    prefixed = [f"{setting} {token}" for token in name_tokens] + [
        f"{setting} #{token}" for token in id_tokens
    ]
    indicators = [f"{setting} <{tag}>#"] * bool(id_tokens) + [setting] * (
        setting in ("inline", "around") and bool(prefixed)
    )
    unprefixed = name_tokens + id_tokens if setting in ("inside", "outside") else []
    return sorted(
        {
            zlib.crc32(feature.lower().encode()) % NAME_HASH_BUCKETS
            for feature in unprefixed + prefixed + indicators
        }
    )


def parse_page(html: str | None) -> tuple[PageTree, list[str]]:
    """Parse a full page, even if malformed, and return its tree and each node's text (empty for elements).

    The first run of a block has a leading space. ``None`` is treated as an empty page.
    """
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    builder.flush()
    nodes = builder.nodes
    hash_names_cached = cache(_hash_name_features)
    _aggregate_subtrees(nodes)
    num_nodes = len(nodes)
    has_landmark = any(node.tag in ("article", "main") for node in nodes)
    headline_parents = {node.parent for node in nodes if node.tag == "h1"} - {0}
    depths, blocks, containers, edge_kinds = ([0] * num_nodes for _ in range(4))
    in_article, in_main, in_content = ([False] * num_nodes for _ in range(3))
    features = np.zeros((num_nodes, len(FEATURES)))
    name_nodes = []
    name_buckets = []
    for index, node in enumerate(nodes[1:], 1):
        parent = node.parent
        depths[index] = depths[parent] + 1
        blocks[index] = (
            blocks[parent] if node.text or node.tag in _INLINE_TAGS else index
        )
        in_article[index] = in_article[parent] or node.tag == "article"
        in_main[index] = in_main[parent] or node.tag == "main"
        in_content[index] = (
            in_content[parent]
            or parent in headline_parents
            or nodes[parent].tag in ("article", "main")
        )
        if not node.text:
            buckets = hash_names_cached(
                node.tag,
                node.classes,
                node.anchor,
                _element_context(node, nodes[0], in_content[index]),
            )
            edge_kinds[index] = 2 if buckets else 1
            name_nodes += [index] * len(buckets)
            name_buckets += buckets
            continue
        block = nodes[blocks[index]]
        containers[index] = (
            block.parent if block.tag in _PARAGRAPH_TAGS else blocks[index]
        )
        if block.tag == "h1" and nodes[block.parent].runs == block.runs:
            containers[index] = nodes[block.parent].parent
        # Named inline elements split a paragraph into several runs, so use the whole paragraph's length and link counts.
        stats_node = block if block.tag in _PARAGRAPH_TAGS else node
        features[index] = (
            True,
            stats_node.linked / stats_node.characters,
            math.log1p(min(stats_node.characters, 400) / 40),
            stats_node.characters < 25,
            _SENTENCE_END_PATTERN.search(node.text) is not None,
            block.tag in _PARAGRAPH_TAGS,
            block.tag in _IMPLIED_END_TAGS and not stats_node.linked,
            block.tag in _IMPLIED_END_TAGS
            and stats_node.linked / stats_node.characters,
            block.tag in _HEADING_TAGS,
            block.tag == "h1",
            parent != blocks[index],
            in_article[index],
            in_main[index],
            has_landmark and not (in_article[index] or in_main[index]),
        )
    text_counts = zip(
        *(
            (
                node.runs,
                node.characters,
                bool(node.text) * (node.characters - node.linked),
            )
            for node in nodes
        )
    )
    columns = (
        [node.parent for node in nodes],
        containers,
        name_nodes,
        name_buckets,
        depths,
        edge_kinds,
        *text_counts,
    )
    is_article = np.array([node.tag == "article" for node in nodes])
    return PageTree(
        *(np.array(column, int) for column in columns), is_article, features
    ), [node.text for node in nodes]
