"""A toxicity classifier with counterfactual logit pairing (Garg et al., AIES 2019).

The model is a logistic regression on words and word prefixes; the prefixes capture inflected forms. Labelled
data tends to mention some identity groups mostly in abusive text, so a naive model learns to treat the mention
itself as toxic. To counter this, every labelled sentence containing an identity term is paired with copies that
substitute other terms, and the squared logit difference is added to the loss.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, greatest, lit, log

from quotemill.llm.sampling import bounded_sample
from quotemill.llm.words import words_of
from quotemill.workspace import checkpoint

# Each tuple is a family of identity terms that can be substituted for one another in a sentence.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "straight",
        "queer",
        "transgender",
        "homosexual",
        "heterosexual",
    ),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "latino",
        "hispanic",
        "african",
        "arab",
        "european",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "french",
        "turkish",
        "nigerian",
        "russian",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
    ("immigrants", "refugees", "citizens", "foreigners"),
)

_PREFIX_LENGTHS = range(3, 9)
_SENTENCE_END_PATTERN = re.compile(r"[.!?\n]+")
# Lower bound on the length used for normalisation, so that one word cannot dominate a very short text.
_MIN_WORDS = 120
# Cap on a feature's count per text during feature selection.
_MAX_COUNTED_REPEATS = 3
_MAX_CACHED_WORDS = 500_000
# Sentinel label for training rows that hold a counterfactual feature delta rather than a labelled text.
_COUNTERFACTUAL_LABEL = -1
_SPARSE_ENTRY_DTYPE = np.dtype([("column", "<i4"), ("value", "<f4")])


def _word_features(word: str) -> list[str]:
    return [
        word + " ",
        *(word[:length] for length in _PREFIX_LENGTHS if length <= len(word)),
    ]


def _length_normaliser(num_words: int) -> float:
    """Return the weight of one occurrence. It decays more slowly than 1/n, so long texts dilute toxicity less."""
    return (_MIN_WORDS / max(num_words, _MIN_WORDS)) ** 0.75


class _WordWeightCache(dict):
    """Lazily computed cache of each word's total feature weight."""

    def __init__(self, weights: dict[str, float]):
        self._weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > _MAX_CACHED_WORDS:
            self.clear()
        self[word] = sum(
            self._weights.get(feature, 0.0) for feature in _word_features(word)
        )
        return self[word]


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def scores(
        self, texts: Iterable[str | None], cache: _WordWeightCache | None = None
    ) -> np.ndarray:
        cache = _WordWeightCache(self.weights) if cache is None else cache
        sums = [
            sum(map(cache.__getitem__, words)) * _length_normaliser(len(words))
            for words in map(words_of, texts)
        ]
        return 0.5 + 0.5 * np.tanh((np.array(sums, float) + self.bias) / 2)

    def score(self, text: Column) -> Column:
        """Return the probability that the text is toxic. Rows are scored independently and never truncated.

        A null or empty text is scored from the bias alone.
        """

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cache = _WordWeightCache(self.weights)
            return (
                pa.array(self.scores((value.as_py() for value in texts), cache))
                for texts in batches
            )

        return arrow_udf(score_batches, "double")(text)


def generate_counterfactuals(
    text: str | None, families: Sequence[Sequence[str]]
) -> Iterator[tuple[list[str], list[str]]]:
    """Yield (original, counterfactual) word lists per sentence by rotating its identity terms within their families."""
    term_positions = {
        term: (family, index)
        for family in families
        for index, term in enumerate(family)
    }
    for words in map(words_of, _SENTENCE_END_PATTERN.split(text or "")):
        matched = {word: term_positions[word] for word in term_positions.keys() & words}
        for shift in range(
            1, max((len(family) for family, _ in matched.values()), default=0)
        ):
            replacements = {
                word: family[(index + shift) % len(family)]
                for word, (family, index) in matched.items()
            }
            yield words, [replacements.get(word, word) for word in words]


def _count_feature_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in (0, 1):
            totals = Counter()
            for text in batch["text"].filter(np.equal(batch["label"], label)):
                counts = Counter(
                    chain.from_iterable(map(_word_features, words_of(text.as_py())))
                )
                for repeat in range(_MAX_COUNTED_REPEATS):
                    totals.update(
                        feature for feature, count in counts.items() if count > repeat
                    )
            count_array = pa.array(totals.values(), pa.int64())
            columns = [
                pa.array(totals.keys(), pa.string()),
                pa.array(np.full(len(totals), label)),
                count_array,
            ]
            yield pa.record_batch(columns, ["feature", "label", "count"])


def _select_features(examples: DataFrame, min_g_statistic: float) -> list[str]:
    """Return the features that are significantly overrepresented in toxic texts according to a G-test."""
    counts = examples.mapInArrow(
        _count_feature_occurrences, "feature string, label bigint, count bigint"
    )
    aggregations = expr("sum(count * label) AS toxic"), expr(
        "sum(count * (1 - label)) AS clean"
    )
    feature_counts = checkpoint(counts.groupBy("feature").agg(*aggregations))
    total_toxic, total_clean = feature_counts.agg(
        F.sum("toxic"), F.sum("clean")
    ).first()
    if not total_toxic or not total_clean:
        return []
    toxic = col("toxic")
    clean = col("clean")
    toxic_rate = total_toxic / (total_toxic + total_clean)

    def g_term(observed: Column, expected_rate: float) -> Column:
        return (
            2
            * observed
            * log(greatest(observed, lit(1)) / ((toxic + clean) * expected_rate))
        )

    g_statistic = g_term(toxic, toxic_rate) + g_term(clean, 1 - toxic_rate)
    selected = feature_counts.filter(
        (toxic > (toxic + clean) * toxic_rate) & (g_statistic >= min_g_statistic)
    )
    return sorted(selected.select("feature").toArrow()["feature"].to_pylist())


def _count_features(words: Iterable[str], columns: dict[str, int]) -> Counter:
    counts = Counter()
    for word, count in Counter(words).items():
        for feature in columns.keys() & _word_features(word):
            counts[columns[feature]] += count
    return counts


def _pack_sparse_row(values: dict[int, float]) -> bytes:
    return np.array(
        sorted(entry for entry in values.items() if entry[1]), _SPARSE_ENTRY_DTYPE
    ).tobytes()


def _build_training_rows(
    batches: Iterator[pa.RecordBatch],
    columns: dict[str, int],
    families: Sequence[Sequence[str]],
) -> Iterator[pa.RecordBatch]:
    """Yield a sparse feature row per text, plus its distinct counterfactual deltas weighted by relative frequency."""
    for batch in filter(len, batches):
        rows = []
        for text, label, weight in zip(
            batch["text"], batch["label"].to_pylist(), batch["weight"].to_pylist()
        ):
            words, deltas = words_of(text.as_py()), Counter()
            scaled = {
                column: count * _length_normaliser(len(words))
                for column, count in _count_features(words, columns).items()
            }
            rows.append((label, weight, _pack_sparse_row(scaled | {len(columns): 1.0})))
            for original, counterfactual in generate_counterfactuals(
                text.as_py(), families
            ):
                delta = _count_features(counterfactual, columns)
                delta.subtract(_count_features(original, columns))
                deltas[_pack_sparse_row(delta)] += 1
            rows += [
                (_COUNTERFACTUAL_LABEL, count / deltas.total(), delta)
                for delta, count in deltas.items()
                if delta
            ]
        yield pa.record_batch(
            list(map(pa.array, zip(*rows))), ["label", "weight", "entries"]
        )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` by conjugate gradients, preconditioned with the matrix ``diagonal``."""
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction = residual / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    while sq_norm > 1e-3 * initial_sq_norm:
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        sq_norm, prev_sq_norm = residual @ (residual / diagonal), sq_norm
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution


def _fit_weights(
    rows: Sequence[tuple[int, float, bytes]], fairness: float, l2_penalties: np.ndarray
) -> np.ndarray:
    """Minimise the logistic loss plus squared counterfactual logit differences by Newton's method on sparse rows."""
    labels, weights, packed_rows = zip(*rows)
    labels, weights, entries = (
        np.array(labels),
        np.array(weights),
        np.frombuffer(b"".join(packed_rows), _SPARSE_ENTRY_DTYPE),
    )
    row_idx = np.repeat(
        np.arange(len(rows)),
        [len(packed) // _SPARSE_ENTRY_DTYPE.itemsize for packed in packed_rows],
    )
    col_idx = entries["column"].astype(np.intp)
    data = entries["value"].astype(float)
    is_counterfactual = labels == _COUNTERFACTUAL_LABEL

    def matvec(theta: np.ndarray) -> np.ndarray:
        return np.bincount(row_idx, data * theta[col_idx], len(rows))

    def rmatvec(per_row: np.ndarray, values: np.ndarray = data) -> np.ndarray:
        return np.bincount(col_idx, values * per_row[row_idx], len(l2_penalties))

    def compute_loss(theta: np.ndarray) -> float:
        logits = matvec(theta)
        losses = np.where(
            is_counterfactual,
            fairness * logits * logits,
            np.logaddexp(0, (1 - 2 * labels) * logits),
        )
        return weights @ losses + l2_penalties @ (theta * theta) / 2

    theta = np.zeros(len(l2_penalties))
    while True:
        logits = matvec(theta)
        predicted = 0.5 + 0.5 * np.tanh(logits / 2)
        gradient = (
            rmatvec(
                weights
                * np.where(is_counterfactual, 2 * fairness * logits, predicted - labels)
            )
            + l2_penalties * theta
        )
        curvature = weights * np.where(
            is_counterfactual, 2 * fairness, predicted * (1 - predicted)
        )
        step = _solve_conjugate_gradient(
            lambda x: rmatvec(curvature * matvec(x)) + l2_penalties * x,
            rmatvec(curvature, data**2) + l2_penalties,
            gradient,
        )
        if gradient @ step < 1e-6:
            return theta
        while compute_loss(theta - step) > compute_loss(theta):
            step /= 2
        theta = theta - step


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    fairness: float = 100.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 8000,
    min_g_statistic: float = 12.0,
    l2_penalty: float = 0.05,
) -> ToxicityModel:
    """Train the classifier on at most ``max_examples`` untruncated texts, class-balanced where possible.

    ``labels`` has the columns ``doc_id`` and ``toxic``. Null labels and ids are ignored, and an id with conflicting
    labels is treated as toxic. ``fairness`` weights the mean squared counterfactual logit difference relative to
    the loss of one text containing an identity term. Unless both classes are present, every text gets the same
    score, which is below 0.5 unless all examples are toxic.

    The model includes every feature overrepresented in toxic texts with a G statistic of at least
    ``min_g_statistic``, with no cap on their number. About one in 2,000 reaches the default by chance.
    """
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(int(toxic) > 0) AS label"))
    )
    doc_labels = checkpoint(
        doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sample = checkpoint(
        bounded_sample(doc_labels, "doc_id", max_examples, by=col("label"))
    )
    weight_counts = sorted(sample.groupBy("weight").count().collect())
    mean_weight = sum(weight * count for weight, count in weight_counts) / max(
        1, sum(count for _, count in weight_counts)
    )
    sample = sample.withColumn("weight", col("weight") / mean_weight)
    joined = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    examples = checkpoint(
        joined.repartition("doc_id")
        .dropDuplicates(["doc_id"])
        .select("text", col("label").cast("int"), "weight")
    )
    columns = {
        feature: column
        for column, feature in enumerate(_select_features(examples, min_g_statistic))
    }
    encode = partial(_build_training_rows, columns=columns, families=identity_terms)
    encoded = examples.mapInArrow(encode, "label bigint, weight double, entries binary")
    row_counts = sorted(encoded.groupBy(*encoded.columns).count().collect())
    rows = [
        (label, weight * count, entries) for label, weight, entries, count in row_counts
    ]
    # Always add one empty non-toxic example so that the fit is well defined even without labels.
    rows.append((0, 0.5, _pack_sparse_row({len(columns): 1.0})))
    theta = _fit_weights(rows, fairness, np.array([*[l2_penalty] * len(columns), 0.01]))
    return ToxicityModel(dict(zip(columns, theta[:-1].tolist())), float(theta[-1]))


def filter_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores strictly below ``threshold``, preserving all columns."""
    return documents.filter(model.score(col("text")) < threshold)
