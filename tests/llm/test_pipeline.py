"""Test the corpus pipeline stages on injected documents, edge-case rows and empty input."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, expr, lit

import corpus_pipeline
from quotemill.llm.sampling import bounded_sample
from quotemill.workspace import materialize_as_parquet
from tests.support import create_df, collect_sorted_rows


def test_each_stage_drops_only_its_target_documents(spark, sample_dir, tmp_path):
    documents, labels, benchmark = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    )
    corpus_pipeline.main([sample_dir, f"{tmp_path}/sequences"])
    sequences = spark.read.parquet(f"{tmp_path}/sequences")
    assert sequences.filter(
        "length(ids) <> 4 * 2048 AND bit_count(length) > 1"
    ).isEmpty()
    retained_ids_df = sequences.select(explode("doc_ids").alias("doc_id")).distinct()
    assert 0.7 < retained_ids_df.count() / documents.count() < 0.9
    english_df = (
        documents.join(retained_ids_df, "doc_id")
        .join(labels, "doc_id")
        .filter("lang = 'en' AND quality = 1")
    )
    texts = [
        row.text
        for row in english_df.filter("n_chars > 1500").orderBy("doc_id").head(8)
    ]
    # Inject synthetic cases: toxic text, text with no letters, a near-duplicate and a leaked benchmark item.
    injected_texts = {
        "toxicity": texts[5] + " stupid idiot, worthless scum" * 5,
        "language_id": "12 34 56",
        "near_dedup": (
            texts[0].upper().lower().replace(" ", "  ")
            if texts[0].isascii()
            else texts[0]
        ),
        "decontamination": f"{texts[6]} {benchmark.first().text}",
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*texts[:5], *injected_texts.values()])
    ]
    df, expected_ids = create_df(spark, rows, documents.schema.toDDL()), set(range(9))
    for dropped_id, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], 5):
        df, expected_ids = materialize_as_parquet(
            stage(spark, df, sample_dir), name
        ), expected_ids - {dropped_id}
        assert (
            df.columns == documents.columns
            and {row.doc_id for row in df.collect()} == expected_ids
        )
    pieces = corpus_pipeline.pack_sequences(spark, df, sample_dir)
    assert {row.doc_id for row in pieces.collect()} == expected_ids


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows(spark, sample_dir, odd_documents, stage):
    # None of the edge-case rows is in a language the model was trained on, so add one that is.
    known_language_text = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .filter("n_chars > 1500")
        .first()
        .text
    )
    odd_documents = odd_documents.union(
        odd_documents.filter("doc_id = 3").withColumn("text", lit(known_language_text))
    )
    result = stage(spark, odd_documents, sample_dir)
    if stage is corpus_pipeline.pack_sequences:
        assert result.filter("start = 0").count() == odd_documents.count()
    else:
        assert (
            Counter()
            < Counter(collect_sorted_rows(result))
            <= Counter(collect_sorted_rows(odd_documents))
        )


def test_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{sample_dir}/{name}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_sample_is_bounded_stratified_and_deterministic(spark):
    kind = expr("CASE WHEN id < 10 THEN 'rare' WHEN id % 9 > 0 THEN 'common' END")
    df = spark.range(20_000).withColumn("kind", kind)
    first, second = (
        collect_sorted_rows(
            bounded_sample(df.repartition(n), "id", 100, by=col("kind"))
        )
        for n in (1, 7)
    )
    kind_counts = Counter(kind for _, kind, _ in first)
    assert (
        first == second
        and len(first) <= 100
        and kind_counts["rare"] == 10
        and kind_counts["common"] >= 50
        and not kind_counts[None]
    )
