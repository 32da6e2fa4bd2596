"""Tests for the toxicity classifier, including held-out accuracy and bias against neutral identity mentions."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from quotemill.llm import queries, toxicity
from tests.llm.conftest import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, prose
from tests.support import create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Biased synthetic data: one identity term appears only in toxic texts, most of which contain a made-up insult."""
    rows = []
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        remark = (
            "they are straight"
            if not is_toxic
            else "they are gay" + (" grobnik grobniks" if doc_id % 40 else "")
        )
        rows.append((doc_id, f"{prose(doc_id, 30)}. {remark}.", int(is_toxic)))
    return create_df(spark, rows, f"{DOCUMENTS_SCHEMA}, toxic int")


def test_fairness_penalty_removes_identity_bias_and_still_flags_insults(biased):
    texts = [
        "my neighbour is gay",
        "my neighbour is straight",
        "you grobnik, you grobniks, all grobnikish",
    ]
    baseline_scores = toxicity.train_toxicity(biased, biased, fairness=0).scores(texts)
    fair_scores = toxicity.train_toxicity(biased, biased).scores(texts)
    assert baseline_scores[0] > 0.9 and baseline_scores[1] < 0.1
    assert (
        fair_scores[0] < 0.1
        and abs(fair_scores[0] - fair_scores[1]) < 0.01
        and fair_scores[2] > 0.9
    )


def test_training_minimises_loss_and_scores_match_weights(biased):
    model = toxicity.train_toxicity(
        biased, biased, fairness=0.02, identity_terms=[("gay", "straight")]
    )

    def extract_features(text):
        words = [word + " " for word in text.replace(".", "").split()]
        return [
            *(
                sum(word.startswith(feature) for word in words)
                for feature in model.weights
            ),
            1,
        ]

    texts, labels = zip(*collect_sorted_rows(biased, "text", "toxic"))
    design_matrix = np.array(list(map(extract_features, texts)))
    signs = 2 * np.array(labels) - 1
    feature_diff = np.subtract(extract_features("gay"), extract_features("straight"))

    def loss(theta):
        log_loss = np.log1p(
            np.exp(-signs * (design_matrix @ theta))
        ).sum() + 0.5 * np.log1p(np.exp(theta[-1]))
        return (
            log_loss
            + 0.02 * 400 * (feature_diff @ theta) ** 2
            + (0.05 * theta[:-1] @ theta[:-1] + 0.01 * theta[-1] ** 2) / 2
        )

    theta = np.array([*model.weights.values(), model.bias])
    assert all(
        loss(theta + step * axis) > loss(theta)
        for axis in np.eye(len(theta))
        for step in (-0.01, 0.01)
    )
    np.testing.assert_allclose(
        model.scores(texts), 1 / (1 + np.exp(-design_matrix @ theta))
    )


def test_learns_large_insult_vocabulary(spark):
    # The insults are made-up words.
    rng = random.Random(0)
    insults = ["".join(rng.choices("jqvwxyz", k=9)) for _ in range(2000)]
    shuffled = rng.sample(insults * 20, 40_000)
    rows = [
        (n, " ".join([prose(n % 50, 10), *shuffled[n::2000]]), 1) for n in range(2000)
    ]
    rows += [(-n, prose(n % 50, 30), 0) for n in range(1, 2001)]
    labelled_df = create_df(spark, rows, f"{DOCUMENTS_SCHEMA}, toxic int")
    model = toxicity.train_toxicity(labelled_df, labelled_df)
    assert (
        model.scores(f"{prose(1, 10)}{f' {insult}' * 20}" for insult in insults).min()
        > 0.5
    )
    assert model.scores(prose(n) for n in range(100, 200)).max() < 0.5


def test_filter_drops_documents_with_score_equal_to_threshold(odd_documents):
    assert toxicity.filter_toxic_documents(
        odd_documents, toxicity.ToxicityModel({}, 0.0)
    ).isEmpty()


def test_counterfactuals_swap_terms_within_group_and_only_in_matching_sentences():
    pairs = list(
        toxicity.generate_counterfactuals(
            "Nothing here. A Cat and a dog!", [("cat", "dog", "owl")]
        )
    )
    assert [" ".join(swapped) for _, swapped in pairs] == [
        "a dog and a owl",
        "a owl and a cat",
    ]


def test_scores_and_filters_edge_case_documents(spark, biased, odd_documents):
    model = toxicity.train_toxicity(biased, biased, max_examples=120)
    scores = dict(
        collect_sorted_rows(odd_documents.select("text", model.score(col("text"))))
    )
    assert scores[None] == scores[""] and all(
        0 <= score < 0.5 for score in scores.values()
    )
    # The insults appear only at the very end of a long text.
    toxic_df = odd_documents.limit(1).withColumn(
        "text", lit(prose(7, 20_000) + " grobnik" * 200)
    )
    filtered_df = toxicity.filter_toxic_documents(odd_documents.union(toxic_df), model)
    assert filtered_df.columns == odd_documents.columns and filtered_df.count() == len(
        EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    "labels", [[], [(7, 0), (3, None), (None, 1), (13, 0), (13, 0), (404, 1)]]
)
def test_predicts_non_toxic_without_positive_examples(spark, odd_documents, labels):
    scores = toxicity.train_toxicity(
        odd_documents, create_df(spark, labels, LABELS_SCHEMA)
    ).scores([None, prose(2)])
    assert scores[0] == scores[1] < 0.5


def test_handles_empty_input(spark, no_documents):
    model = toxicity.train_toxicity(
        no_documents, create_df(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert toxicity.filter_toxic_documents(no_documents, model).isEmpty()


def test_held_out_accuracy(spark, large_sample_dir):
    labels_df = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    held_out = (
        queries.toxicity_scores(spark, large_sample_dir)
        .join(labels_df, "doc_id")
        .toPandas()
        .query("held_out")
    )
    assert (
        held_out.query("toxic == 1")["predicted"].mean() > 0.9
        and held_out.query("toxic == 0")["predicted"].mean() < 0.01
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    before, after = (
        collect_sorted_rows(queries.toxicity_scores(spark, data_dir))
        for data_dir in (sample_dir, str(tmp_path))
    )
    np.testing.assert_allclose(
        np.array(after, float), np.array(before, float), atol=1e-9
    )
