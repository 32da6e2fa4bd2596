"""Test the command-line interface of the training-data operators."""

from quotemill.llm.__main__ import main


def test_prints_query_result_or_writes_parquet(spark, sample_dir, tmp_path, capsys):
    main(["balanced_shards", "--data", sample_dir])
    assert "slot" in capsys.readouterr().out
    main(
        ["balanced_shards", "--data", sample_dir, "--output", str(tmp_path / "shards")]
    )
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert spark.read.parquet(str(tmp_path / "shards")).count() == documents_df.count()
