"""Extract the main text of web pages with a tree-structured conditional random field (CRF).

Each node has a binary label: whether a text run is content, or whether an element contains content. A run's unary
potential depends on its length, links and punctuation, and an element's on its tag and class and ID tokens. Pairwise
potentials penalise a child for differing from its parent, so an element's label propagates to its descendants unless
their own evidence outweighs it. Upward and downward sum-product passes give each node's exact marginal.

Inference has two stages. The first CRF's marginals locate the page's core, where likely content prose is densest. The
second CRF adds features for each node's position relative to that core. All weights are initialised to zero and fitted
by maximum likelihood on labelled pages; no token weights are hard-coded.
"""

import pickle
import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from quotemill.llm import adam
from quotemill.llm.batches import slice_texts
from quotemill.llm.html_tree import (
    EDGE_KINDS,
    FEATURES,
    NAME_HASH_BUCKETS,
    PageTree,
    parse_page,
)
from quotemill.llm.page_layouts import generate_page
from quotemill.llm.sampling import bounded_sample
from quotemill.workspace import checkpoint

# Precision of the Gaussian prior on every weight (L2 regularisation strength).
_PRIOR_PRECISION = 0.3
_IMPOSSIBLE_PENALTY = 1e6
# Cap the token length so that text written without spaces is split into word-sized chunks.
_WORD_PATTERN = re.compile(r"\S{1,20}")
# Multiplier and bonus (in characters) for the core score of an element with both a headline and a sentence.
_HEADLINE_FACTOR, _HEADLINE_CHARACTERS = 4, 200


class Forest(NamedTuple):
    """A batch of page trees, concatenated so that message passing is vectorised over each depth level.

    ``levels`` excludes the roots. ``shares`` is each node's fraction of its parent's text.
    """

    nodes: PageTree
    roots: np.ndarray
    levels: list[np.ndarray]
    shares: np.ndarray

    @staticmethod
    def of(trees: Sequence[PageTree]) -> "Forest":
        roots = np.cumsum([0, *(len(tree.parents) for tree in trees)])[:-1]
        nodes = PageTree(
            *map(np.concatenate, zip(*map(PageTree.shifted, trees, roots)))
        )
        levels = np.split(
            np.argsort(nodes.depths, kind="stable"),
            np.cumsum(np.bincount(nodes.depths))[:-1],
        )
        return Forest(
            nodes,
            roots,
            levels[1:],
            nodes.characters / nodes.characters[nodes.parents].clip(1),
        )

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return the index of each node's nearest ancestor-or-self selected by ``mask``, or -1 if there is none."""
        ancestors = np.where(mask, np.arange(len(mask)), -1)
        for level in self.levels:
            ancestors[level] = np.maximum(
                ancestors[level], ancestors[self.nodes.parents[level]]
            )
        return ancestors


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def sum_product(
    forest: Forest,
    potentials: np.ndarray,
    enter_costs: np.ndarray,
    leave_costs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's probabilities of being content, of entering content and of leaving content.

    A node enters content if it is content and its parent is not, and leaves content in the reverse case.
    ``potentials`` are the unary log odds, and ``enter_costs`` and ``leave_costs`` penalise the two transitions.
    Labels are binary, so each message is a single log ratio.
    """
    parents = forest.nodes.parents
    beliefs = potentials.astype(float)
    for level in reversed(forest.levels):
        log_odds = beliefs[level]
        message = np.logaddexp(log_odds, -leave_costs[level]) - np.logaddexp(
            log_odds - enter_costs[level], 0
        )
        np.add.at(beliefs, parents[level], message)
    content_probs = _sigmoid(beliefs)
    enter_probs = np.zeros(len(beliefs))
    leave_probs = np.zeros(len(beliefs))
    for level in forest.levels:
        parent_probs = content_probs[parents[level]]
        enter_probs[level] = (1 - parent_probs) * _sigmoid(
            beliefs[level] - enter_costs[level]
        )
        leave_probs[level] = parent_probs * _sigmoid(
            -beliefs[level] - leave_costs[level]
        )
        content_probs[level] = parent_probs + enter_probs[level] - leave_probs[level]
    return content_probs, enter_probs, leave_probs


def log_potentials(
    forest: Forest, weights: adam.Parameters
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the unary potentials and transition costs for :func:`sum_product` from the given weights.

    Name features and the cost of entering content are scaled by the node's number of text runs, so a comments section
    is classified the same way whether it has three paragraphs or three hundred. The cost of leaving content is scaled by
    the child's share of the parent's text, so a long menu cannot cause a wrapper it shares with the article to be rejected.
    """
    nodes = forest.nodes
    name_scores = (
        np.bincount(nodes.named, weights["names"][nodes.names], len(nodes.parents))
        * nodes.runs
    )
    # A child that contains all of its parent's text must have the same label as the parent.
    only_child_penalty = _IMPOSSIBLE_PENALTY * (nodes.runs == nodes.runs[nodes.parents])
    enter_costs = weights["entering"][nodes.edge_kinds] * nodes.runs
    leave_costs = weights["leaving"][nodes.edge_kinds] * forest.shares
    return (
        nodes.features @ weights["features"] + name_scores,
        enter_costs + only_child_penalty,
        leave_costs + only_child_penalty,
    )


def marginals(
    forest: Forest, weights: adam.Parameters
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return sum_product(forest, *log_potentials(forest, weights))


def loss_gradients(
    forest: Forest, labels: np.ndarray, weights: adam.Parameters
) -> adam.Parameters:
    """Compute the gradients of the negative log likelihood of the node ``labels``."""
    nodes = forest.nodes
    parent_labels = labels[forest.nodes.parents]
    content_errors, enter_errors, leave_errors = np.subtract(
        marginals(forest, weights),
        (labels, labels & ~parent_labels, parent_labels & ~labels),
    )
    return {
        "features": content_errors @ nodes.features,
        "names": np.bincount(
            nodes.names, (content_errors * nodes.runs)[nodes.named], NAME_HASH_BUCKETS
        ),
        "entering": -np.bincount(
            nodes.edge_kinds, enter_errors * nodes.runs, len(EDGE_KINDS)
        ),
        "leaving": -np.bincount(
            nodes.edge_kinds, leave_errors * forest.shares, len(EDGE_KINDS)
        ),
    }


def _add_core_features(forest: Forest, content_probs: np.ndarray) -> Forest:
    """Add features for each node's position relative to the core of its page.

    The core is the element that directly contains the most prose, weighted by ``content_probs``, expanded to its
    nearest ancestor-or-self with a headline. If there is none, an element with its own headline and a sentence can
    outrank one with more prose.
    """
    nodes = forest.nodes
    num_nodes = len(content_probs)
    page_ids = np.cumsum(nodes.depths == 0) - 1
    features_by_name = dict(zip(FEATURES, nodes.features.T))

    def sum_by_container(values: np.ndarray) -> np.ndarray:
        return np.bincount(nodes.containers, values * content_probs, num_nodes)

    def argmax_per_page(scores: np.ndarray) -> np.ndarray:
        return np.lexsort((-scores, page_ids))[forest.roots]

    def subtree_mask(elements: np.ndarray) -> np.ndarray:
        return forest.nearest(np.isin(np.arange(num_nodes), elements)) >= 0

    prose_scores = sum_by_container(nodes.prose * (content_probs > 0.3))
    prose_scores += 0.6 * np.bincount(
        nodes.parents, prose_scores * (nodes.depths > 0), num_nodes
    )
    has_headline = sum_by_container(features_by_name["title"]) > 0.3
    has_headline_and_sentence = has_headline & (
        sum_by_container(
            features_by_name["sentences"] * (1 - features_by_name["title"])
        )
        > 0.2
    )
    top_prose = argmax_per_page(prose_scores)
    fallback_core = argmax_per_page(
        np.where(
            has_headline_and_sentence,
            _HEADLINE_FACTOR * prose_scores + _HEADLINE_CHARACTERS,
            prose_scores,
        )
    )
    headline_ancestor = forest.nearest(has_headline)[top_prose]
    core = np.where(headline_ancestor >= 0, headline_ancestor, fallback_core)
    article = forest.nearest(nodes.articles)[core]
    in_core = subtree_mask(core)
    in_article = subtree_mask(article)
    position_masks = (
        in_core,
        ~in_core,
        subtree_mask(top_prose),
        in_article,
        (article >= 0)[page_ids] & ~in_article,
    )
    features = np.column_stack(
        [nodes.features, *(mask * features_by_name["text"] for mask in position_masks)]
    )
    return forest._replace(nodes=nodes._replace(features=features))


@dataclass(frozen=True)
class ContentModel:
    """Weights of the two CRF stages: ``first``, and ``second``, which also uses the core features."""

    first: adam.Parameters
    second: adam.Parameters

    def content(self, forest: Forest) -> np.ndarray:
        """Return each node's probability of being or containing content."""
        return marginals(
            _add_core_features(forest, marginals(forest, self.first)[0]), self.second
        )[0]

    def main_texts(self, pages: Sequence[str | None]) -> list[str]:
        trees, runs_by_page = zip(*map(parse_page, pages))
        is_content = iter((self.content(Forest.of(trees)) > 0.5).tolist())
        texts = (
            "".join(run if keep else " " for run, keep in zip(runs, is_content) if run)
            for runs in runs_by_page
        )
        return [" ".join(text.split()) for text in texts]

    def main_text(self, html: Column) -> Column:
        """Extract the text runs with a content probability above 0.5, in document order, with a space between blocks.

        Character references are decoded and whitespace is collapsed. Null, empty and textless pages give an empty
        string. There is no limit on page length or depth, and malformed HTML is accepted. Rows are processed
        independently, so duplicate pages give duplicate texts. A run with a probability of exactly 0.5 is excluded.
        """

        def extract_text(pages: pa.Array) -> pa.Array:
            text_chunks = (
                self.main_texts(pages.slice(*bounds).to_pylist())
                for bounds in slice_texts(pages, 1 << 20)
            )
            return pa.array(
                [text for chunk in text_chunks for text in chunk], pa.string()
            )

        return arrow_udf(extract_text, "string")(html)


def synthesise_labelled_pages(pages: DataFrame, max_pages: int = 1200) -> DataFrame:
    """Generate at most ``max_pages`` rows of ``html`` and ``main_text``, for use when no hand-labelled data exists.

    Words from a sample of ``pages`` are inserted into random layouts, so the ground truth does not depend on any of
    the model's features.
    """
    sample = checkpoint(
        bounded_sample(
            pages.select("html").filter("html <> ''"), "html", max_pages
        ).select("html")
    )
    layouts_per_page = max_pages // max(1, sample.distinct().count())

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = []
            for html in (value.as_py() for value in batch["html"]):
                words, rng = _WORD_PATTERN.findall("".join(parse_page(html)[1])) or [
                    "text"
                ], random.Random(html)
                rows += [generate_page(words, rng) for _ in range(layouts_per_page)]
            yield pa.record_batch(
                list(map(pa.array, zip(*rows))), ["html", "main_text"]
            )

    return sample.distinct().mapInArrow(
        generate_batches, "html string, main_text string"
    )


def _label_nodes(tree: PageTree, runs: Sequence[str], main_text: str) -> np.ndarray:
    """Label nodes by aligning text runs with ``main_text``, longest first to avoid false matches on menu items."""
    labels = np.zeros(len(runs), bool)
    unmatched_text = " ".join(main_text.split())
    match_offsets = np.full(len(runs), -1)
    for node in sorted(range(len(runs)), key=lambda node: -len(runs[node])):
        if not (text := " ".join(runs[node].split())):
            break
        # Preserve document order by searching only between the matches of the surrounding runs.
        later_offsets = match_offsets[node:][match_offsets[node:] >= 0]
        offset = unmatched_text.find(
            text,
            match_offsets[:node].max(initial=0),
            later_offsets[0] if len(later_offsets) else len(unmatched_text),
        )
        if offset >= 0:
            labels[node], match_offsets[node] = True, offset
            unmatched_text = (
                unmatched_text[:offset]
                + "\0" * len(text)
                + unmatched_text[offset + len(text) :]
            )
    for node in reversed(range(len(runs))):
        labels[tree.parents[node]] |= labels[node]
    return labels


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialise each page as its tree and node labels, without the text."""
    for batch in batches:
        parsed = (
            (*parse_page(html.as_py()), text.as_py())
            for html, text in zip(batch["html"], batch["main_text"])
        )
        examples = [
            pickle.dumps((*tree, _label_nodes(tree, runs, main_text)))
            for tree, runs, main_text in parsed
        ]
        yield pa.record_batch([pa.array(examples, pa.binary())], ["example"])


def _fit_weights(forest: Forest, labels: np.ndarray, steps: int) -> adam.Parameters:
    sizes = {"features": forest.nodes.features.shape[1], "names": NAME_HASH_BUCKETS}
    sizes |= dict.fromkeys(["entering", "leaving"], len(EDGE_KINDS))

    def compute_gradients(weights: adam.Parameters) -> adam.Parameters:
        gradients = loss_gradients(forest, labels, weights)
        return {
            name: gradients[name] + _PRIOR_PRECISION * weights[name] for name in sizes
        }

    return adam.minimise(
        {name: np.zeros(size) for name, size in sizes.items()},
        compute_gradients,
        steps,
        rate=0.25,
    )


def fit_content_model(
    trees: Sequence[PageTree], labels: np.ndarray, steps: int
) -> ContentModel:
    """Fit both CRF stages to parsed pages and their concatenated node labels."""
    forest = Forest.of(trees)
    first_weights = _fit_weights(forest, labels, steps)
    return ContentModel(
        first_weights,
        _fit_weights(
            _add_core_features(forest, marginals(forest, first_weights)[0]),
            labels,
            steps,
        ),
    )


def train_content_model(
    labelled: DataFrame, max_pages: int = 1200, steps: int = 150
) -> ContentModel:
    """Train a model on at most ``max_pages`` rows of ``html`` and ``main_text``, without truncating long pages.

    Rows containing a null are dropped. If no rows remain, all weights are zero and the model extracts no content.
    """
    sample = bounded_sample(
        labelled.select("html", "main_text").dropna(), "html", max_pages
    ).repartition("html")
    examples = [
        pickle.loads(row[0])
        for row in sorted(
            sample.mapInArrow(_build_training_examples, "example binary").collect()
        )
    ]
    if not examples:
        return fit_content_model([parse_page(None)[0]], np.zeros(1, bool), steps=0)
    trees = [PageTree(*example[:-1]) for example in examples]
    labels = [example[-1] for example in examples]
    return fit_content_model(trees, np.concatenate(labels), steps)
