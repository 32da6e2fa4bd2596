"""Language identification with a byte-level bidirectional recurrent network.

Each text is lowercased and split into byte windows, which run through the network in batches. The network predicts
language probabilities for every byte from its left and right context within the window, and these are mean-pooled
per document. The language filter also checks how well the text's spelling matches the predicted language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, broadcast, ceil, col, count, xxhash64

from quotemill.llm import adam, gru
from quotemill.llm.batches import flatten_to_bytes, ragged_range, slice_texts
from quotemill.llm.sampling import bounded_sample
from quotemill.llm.spelling import Spelling
from quotemill.workspace import checkpoint

UNDETERMINED = "und"
WINDOW_BYTES = 64
_WINDOWS_PER_CALL = 512
_WINDOWS_PER_STEP = 96


def _iter_window_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of byte windows with shape (time, batch), along with each window's source text index."""
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = (
        offsets[text_indices]
        + ragged_range(np.zeros_like(window_counts), window_counts) * WINDOW_BYTES
    )
    for batch_start in range(0, len(text_indices), _WINDOWS_PER_CALL):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_CALL)
        positions = starts[batch] + np.arange(WINDOW_BYTES)[:, None]
        symbols = data.take(positions, mode="clip").astype(np.intp)
        symbols[positions >= offsets[text_indices[batch] + 1]] = gru.PAD
        yield symbols, text_indices[batch]


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    parameters: gru.Parameters
    spelling: Spelling

    def position_probabilities(self, text: str) -> np.ndarray:
        """Return the probability of each of the ``languages`` for every byte of the lowercased text."""
        byte_probs = (
            gru.position_probabilities(self.parameters, symbols).transpose(2, 0, 1)[
                symbols.T != gru.PAD
            ]
            for symbols, _ in _iter_window_batches(pa.array([text]))
        )
        return np.concatenate([np.zeros((0, len(self.languages))), *byte_probs])

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities averaged over its bytes, or zeros if it has no bytes."""
        sums = np.zeros((len(texts), len(self.languages)))
        for start, length in slice_texts(texts, 4 << 20):
            for symbols, text_indices in _iter_window_batches(
                texts.slice(start, length)
            ):
                byte_probs = gru.position_probabilities(self.parameters, symbols)
                byte_probs *= (symbols != gru.PAD)[:, None]
                np.add.at(sums, start + text_indices, byte_probs.sum(axis=0).T)
        return sums / sums.sum(axis=1, keepdims=True).clip(1e-9)

    def _identified(self, texts: pa.Array) -> pa.Array:
        probs = (
            self.probabilities(texts) if self.languages else np.zeros((len(texts), 0))
        )
        # Column 0 represents UNDETERMINED; argmax selects it only when all other columns are zero.
        probs = np.column_stack(
            [np.zeros(len(texts)), probs * _has_letter(texts)[:, None]]
        )
        predicted_langs = pa.array([UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predicted_langs, pa.array(probs.max(axis=1))], ["lang", "score"]
        )

    def familiarity(self, texts: pa.Array, language_indices: np.ndarray) -> np.ndarray:
        """Score how well each full text's spelling matches its given language, from 0 to about 1 (typical)."""
        chunks = (
            slice(start, start + length)
            for start, length in slice_texts(texts, 1 << 18)
        )
        scores = (
            self.spelling.familiarity(
                *flatten_to_bytes(pc.utf8_lower(texts[chunk])), language_indices[chunk]
            )
            for chunk in chunks
        )
        return np.concatenate([np.zeros(0), *scores])

    def identify(self, text: Column) -> Column:
        """Return a struct column with the text's most likely ``lang`` and its probability as ``score``.

        Null texts and texts without letters get ``und`` with score 0, as does every text if the model has no
        languages. Ties go to the language that sorts first. Long texts are not truncated, and each row is scored
        independently.
        """

        def predict_language(texts: pa.Array) -> pa.Array:
            return self._identified(texts)

        return arrow_udf(predict_language, "lang string, score double")(text)


def _sample_windows(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Sample up to ``draws`` windows per text at random offsets. Short texts yield fewer distinct windows."""
    for batch in batches:
        windows = []
        for key, text, num_draws in zip(
            batch["key"].to_pylist(), batch["text"], batch["draws"].to_pylist()
        ):
            data = np.frombuffer(pc.utf8_lower(text).as_buffer(), np.uint8)
            max_start = max(0, len(data) - WINDOW_BYTES)
            rng = np.random.default_rng([seed, key % 2**64])
            positions = rng.integers(
                max_start + 1, size=(min(num_draws, 1 + max_start // 16), 1)
            ) + np.arange(WINDOW_BYTES)
            symbols = np.where(
                positions < len(data),
                data.take(positions, mode="clip"),
                np.uint16(gru.PAD),
            )
            windows.append(symbols.tobytes())
        yield batch.select(["key", "lang"]).append_column(
            "windows", pa.array(windows, pa.binary())
        )


def _collect_training_windows(
    documents: DataFrame, max_documents: int, num_windows: int, seed: int
) -> pa.Table:
    """Collect about ``num_windows`` windows, split evenly across languages and each language's sampled documents."""
    valid_df = documents.filter(col("text").rlike(r"\p{L}"))
    keyed_df = valid_df.select(
        xxhash64("doc_id", "text").alias("key"), col("lang").cast("string"), "text"
    )
    sample_df = checkpoint(
        bounded_sample(
            keyed_df.drop("text"), "key", max_documents, by=col("lang")
        ).distinct()
    )
    windows_per_lang = num_windows / max(1, sample_df.select("lang").distinct().count())
    sample_df = sample_df.select(
        "key",
        "lang",
        ceil(windows_per_lang / count("*").over(Window.partitionBy("lang"))).alias(
            "draws"
        ),
    )
    texts_df = keyed_df.join(broadcast(sample_df), ["key", "lang"])
    windows_df = texts_df.mapInArrow(
        partial(_sample_windows, seed=seed), "key bigint, lang string, windows binary"
    )
    return (
        windows_df.distinct()
        .toArrow()
        .sort_by([("lang", "ascending"), ("key", "ascending")])
    )


def train_language_model(
    documents: DataFrame,
    max_documents: int = 8000,
    hidden_size: int = 12,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train the network on the ``text`` and ``lang`` of at most ``max_documents`` rows, balanced across languages.

    Each step trains on windows sampled at random offsets in those texts. Rows with a null language or no letters
    are excluded. Having more languages than ``max_documents`` is an error. Increase ``hidden_size`` and ``steps``
    when training on more than a few languages.
    """
    sample = _collect_training_windows(
        documents, max_documents, steps * _WINDOWS_PER_STEP, seed
    )
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    data, offsets = flatten_to_bytes(sample["windows"].combine_chunks())
    symbols = data.view(np.uint16).reshape(-1, WINDOW_BYTES).T.astype(np.intp)
    labels = np.repeat(labels, np.diff(offsets) // (2 * WINDOW_BYTES))
    rng = np.random.default_rng(seed)
    spelling = Spelling.learn(symbols, labels)
    parameters = gru.init_parameters(hidden_size, len(languages), rng)
    if not len(sample):
        return LanguageModel((), parameters, spelling)
    sampling_probs = 1 / np.bincount(labels)[labels] / len(languages)
    batches = iter(
        rng.choice(len(labels), (steps, _WINDOWS_PER_STEP), p=sampling_probs)
    )

    def compute_gradients(current_params: gru.Parameters) -> gru.Parameters:
        batch_indices = next(batches)
        # Truncate about half of the windows so that the network also learns to classify short texts.
        lengths = rng.integers(4, 2 * WINDOW_BYTES, len(batch_indices))
        inputs = np.where(
            np.arange(WINDOW_BYTES)[:, None] < lengths,
            symbols[:, batch_indices],
            gru.PAD,
        )
        return gru.loss_and_gradients(current_params, inputs, labels[batch_indices])[1]

    return LanguageModel(
        tuple(languages.tolist()),
        adam.minimise(parameters, compute_gradients, steps, rate=0.04),
        spelling,
    )


def drop_unidentified(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_familiarity: float = 0.65,
) -> DataFrame:
    """Filter to the rows whose ``text`` is in one of the model's languages, preserving all columns.

    A row needs a probability of at least ``min_score`` and a :meth:`LanguageModel.familiarity` of at least
    ``min_familiarity``. Null texts and texts without letters are always dropped. If the model has no languages,
    only those rows are dropped.
    """

    def is_known_language(texts: pa.Array) -> pa.Array:
        probs = model.probabilities(texts)
        is_familiar = model.familiarity(texts, probs.argmax(axis=1)) >= min_familiarity
        return pa.array(
            _has_letter(texts) & (probs.max(axis=1) >= min_score) & is_familiar
        )

    if not model.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    return documents.filter(arrow_udf(is_known_language, "boolean")("text"))
