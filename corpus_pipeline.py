"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory, which provides the model
training data and the benchmark. All stages except the last filter rows and preserve every input column, regardless
of its name. Texts are evaluated in full, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from quotemill.llm import decontamination, language, packing, queries, simhash, toxicity
from quotemill.llm.tables import read_table
from quotemill.llm.tokens import get_tokenizer_path
from quotemill.session import start_session
from quotemill.workspace import materialize_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.5. Rows are scored independently; null and empty texts are kept."""
    return toxicity.filter_toxic_documents(docs, queries.toxicity_model(spark, sf_dir))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or is in an unknown language. ``lang`` is not modified."""
    return language.drop_unidentified(docs, queries.language_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the lowest ID. Texts without words form a single cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark item. Rows with a null text or ID are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ``ids`` and sequence position. Null text yields only the EOS token."""
    tokenizer_path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    chunks = packing.split_into_pieces(
        docs, tokenizer_path, queries.PACKING_END_ID, queries.SEQUENCE_LENGTH
    )
    packed_chunks = packing.place_pieces(chunks, queries.SEQUENCE_LENGTH)
    return packed_chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark, each as NAME.parquet"
    )
    parser.add_argument("output", help="new folder for the padded sequences")
    parser.add_argument(
        "--pieces",
        action="store_true",
        help="write the placed pieces instead of joining them",
    )
    args = parser.parse_args(argv)
    chunks = run(
        SparkSession.getActiveSession() or start_session("corpus pipeline"), args.data
    )
    (
        chunks
        if args.pieces
        else packing.assemble_sequences(chunks, queries.SEQUENCE_LENGTH)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
