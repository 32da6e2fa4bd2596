"""Test GRU gradients against finite differences, and language identification on held-out documents."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from quotemill.llm import gru, language, queries
from tests.llm.conftest import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, prose
from tests.support import create_df, collect_sorted_rows

TO_GREEK = str.maketrans("abcdefghiklmnoprstu", "αβψδεφγηικλμνοπρστθ")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = {
        name: value.astype(float)
        for name, value in gru.init_parameters(3, 2, rng).items()
    }
    inputs = np.array([[1, 2], [3, 1], [2, 2], [1, gru.PAD]])
    labels = np.array([0, 1])
    _, gradients = gru.loss_and_gradients(parameters, inputs, labels)
    for name, value in parameters.items():
        delta = rng.normal(size=value.shape) * 1e-6
        loss_plus, loss_minus = (
            gru.loss_and_gradients(
                parameters | {name: value + sign * delta}, inputs, labels
            )[0]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-4
        )


def test_position_probabilities_use_bidirectional_context():
    parameters = gru.init_parameters(4, 2, np.random.default_rng(0))
    middle_probs = gru.position_probabilities(
        parameters, np.array([[1, 9, 1], [2, 2, 2], [3, 3, 9]])
    )[1, 0]
    assert len(set(middle_probs.tolist())) == 3


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, prose(n), "latin") for n in range(40)] + [
        (n, prose(n).translate(TO_GREEK), "greek") for n in range(9)
    ]
    rows += [
        (None, prose(1), "latin"),
        (50, None, "null"),
        (51, "123", "digits"),
        (52, prose(2), None),
    ]
    return language.train_language_model(
        create_df(spark, rows, f"{DOCUMENTS_SCHEMA}, lang string"), steps=40
    )


def test_scores_every_byte_and_mean_pools_over_text(model):
    latin = prose(70, 50)
    greek = prose(71, 500).translate(TO_GREEK)
    position_probs = model.position_probabilities(latin + greek)
    assert model.languages == ("greek", "latin") and len(position_probs) == len(
        (latin + greek).encode()
    )
    assert (
        position_probs[: len(latin), 1].mean() > 0.9
        and position_probs[len(latin) :, 0].mean() > 0.9
    )
    pooled_probs = model.probabilities(pa.array(["x", latin + greek, None]))
    np.testing.assert_allclose(pooled_probs[1], position_probs.mean(axis=0), atol=1e-5)


def test_forward_pass_matches_reference_implementation(model):
    def softsign(x):
        return x / (1 + abs(x))

    def iter_hidden_states(direction, symbols):
        state = np.zeros(12)
        for symbol in symbols:
            input_proj = model.parameters["table"][direction, :, symbol]
            hidden_proj = state @ model.parameters["recurrent"][direction]
            reset, update = (1 + softsign(input_proj[:2] + hidden_proj[:2])) / 2
            yield (
                state := (1 - update) * state
                + update * softsign(input_proj[2] + reset * hidden_proj[2])
            )

    text = prose(5, 20).upper() + prose(6, 10).translate(TO_GREEK)
    expected = []
    for start in range(0, len(data := text.lower().encode()), 64):
        window = [*data[start : start + 64], *[gru.PAD] * 64][:64]
        hidden_states = np.hstack(
            [
                list(iter_hidden_states(0, window)),
                list(iter_hidden_states(1, window[::-1]))[::-1],
            ]
        )
        exp_logits = np.exp(
            hidden_states @ np.vstack(model.parameters["output"])
            + model.parameters["bias"].T
        )
        expected += (exp_logits / exp_logits.sum(axis=1, keepdims=True))[
            : len(data) - start
        ].tolist()
    np.testing.assert_allclose(model.position_probabilities(text), expected, atol=1e-5)
    np.testing.assert_allclose(
        model.probabilities(pa.array([text]))[0], np.mean(expected, axis=0), atol=1e-5
    )


def test_breaks_language_ties_alphabetically(spark, model):
    zeroed_model = replace(
        model, parameters={name: 0 * value for name, value in model.parameters.items()}
    )
    assert tuple(
        spark.range(1).select(zeroed_model.identify(lit("word"))).first()[0]
    ) == ("greek", 0.5)


def test_training_samples_all_segments_of_long_text(spark):
    segments = {"one": ["abc ", "def ", "ghi "], "two": ["jkl ", "mno ", "pqr "]}
    rows = [
        (n, "".join(segment * 5000 for segment in segments[lang]), lang)
        for n, lang in enumerate(segments)
    ]
    model = language.train_language_model(
        create_df(spark, rows, f"{DOCUMENTS_SCHEMA}, lang string"), steps=30
    )
    texts = pa.array(
        [
            segment * 10
            for lang_segments in segments.values()
            for segment in lang_segments
        ]
    )
    assert model.probabilities(texts).round().argmax(axis=1).tolist() == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]


def test_language_count_is_limited_only_by_sample_size(spark):
    documents = create_df(
        spark,
        [(n, prose(n, 5), f"l{n}") for n in range(1001)],
        f"{DOCUMENTS_SCHEMA}, lang string",
    )
    assert len(language.train_language_model(documents, steps=1).languages) == 1001
    with pytest.raises(ValueError, match="1000 classes"):
        language.train_language_model(documents, max_documents=1000)


def test_drops_unseen_languages_and_junk_but_keeps_held_out_documents(
    spark, sample_dir
):
    # The same synthetic sentence in Arabic, Finnish, Chinese and Russian.
    unseen_language_texts = [
        "الطقس اليوم جميل جدا ونحن نريد أن نذهب إلى الحديقة مع الأطفال بعد الغداء.",
        "Tänään on kaunis päivä, ja me haluamme mennä lasten kanssa puistoon lounaan jälkeen.",
        "今天天气很好，我们想在午饭后带孩子们去公园。",
        "Сегодня прекрасная погода, и мы хотим пойти с детьми в парк после обеда.",
    ]
    model = queries.language_model(spark, sample_dir)
    assert language.drop_unidentified(
        create_df(
            spark,
            list(enumerate([*unseen_language_texts, "x" * 500])),
            DOCUMENTS_SCHEMA,
        ),
        model,
    ).isEmpty()
    held_out = spark.read.parquet(f"{sample_dir}/documents.parquet").where(
        "crc32(string(doc_id)) % 3 = 1"
    )
    assert (
        language.drop_unidentified(held_out, model).count() >= 0.99 * held_out.count()
    )


def test_handles_edge_case_documents(model, odd_documents):
    predictions = {
        row[0]: tuple(row[1])
        for row in odd_documents.select("text", model.identify(col("text"))).collect()
    }
    assert predictions[None] == predictions[""] == predictions[" \t\n "] == ("und", 0.0)
    assert predictions[prose(1, 30_000)][0] == "latin" and all(
        0 <= score <= 1 for _, score in predictions.values()
    )
    identified_df = language.drop_unidentified(odd_documents, model)
    assert identified_df.columns == odd_documents.columns and {
        row.doc_id for row in identified_df.collect()
    } == {2**62, 12, 13, 14, None}
    assert (
        language.drop_unidentified(odd_documents, model, min_familiarity=0).count()
        == len(EDGE_CASE_ROWS) - 3
    )


def test_handles_empty_training_set(odd_documents, no_documents):
    model = language.train_language_model(no_documents.withColumn("lang", lit("en")))
    assert set(
        collect_sorted_rows(odd_documents.select(model.identify(col("text"))["lang"]))
    ) == {("und",)}
    assert (
        language.drop_unidentified(odd_documents, model).count()
        == len(EDGE_CASE_ROWS) - 3
    )
    assert language.drop_unidentified(no_documents, model).isEmpty()


def test_held_out_accuracy_with_masked_labels(spark, sample_dir, tmp_path):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    masked_lang = expr("if(crc32(string(doc_id)) % 3 = 1, 'hidden', lang)")
    documents.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = (
        queries.document_languages(spark, str(tmp_path))
        .join(documents, "doc_id")
        .toPandas()
        .query("held_out")
    )
    assert (
        len(predictions) > 300
        and (predictions["lang_pred"] == predictions["lang"]).mean() > 0.98
    )
