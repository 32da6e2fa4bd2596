"""Queries that run the training-data operators on the tables in a data directory, with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    unhex,
)

from quotemill.llm import (
    centroids,
    conversations,
    decontamination,
    embedding_dedup,
    extraction,
    language,
    multi_index,
    packing,
    sharding,
    simhash,
    token_files,
    toxicity,
    warc,
)
from quotemill.llm.tables import in_fold, read_table
from quotemill.llm.tokens import get_tokenizer_path
from quotemill.workspace import checkpoint, new_scratch_path

SEQUENCE_LENGTH = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 1
SHARDS = 24
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
# (number of folds, index of the fold held out of training)
TOXICITY_FOLD = (5, 0)
LANGUAGE_FOLD = (3, 1)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the held-out fold."""
    labels = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .filter(~in_fold(*TOXICITY_FOLD))
    )
    return toxicity.train_toxicity(read_table(spark, data_dir, "documents"), labels)


def language_model(spark: SparkSession, data_dir: str) -> language.LanguageModel:
    """Train the language identification model on the documents, excluding the held-out fold."""
    return language.train_language_model(
        read_table(spark, data_dir, "documents").filter(~in_fold(*LANGUAGE_FOLD))
    )


def token_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token id files, then read back each document's offset, token count and checksum."""
    folder = new_scratch_path(spark, "token-ids")
    documents = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        documents, folder, get_tokenizer_path("word_bpe_49k.json"), end_id=2
    )
    tokens_df = token_files.read_token_files(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the sequence id and offset of each piece."""
    documents = read_table(spark, data_dir, "documents")
    pieces = packing.split_into_pieces(
        documents,
        get_tokenizer_path(PACKING_TOKENIZER),
        PACKING_END_ID,
        SEQUENCE_LENGTH,
    )
    checksums_df = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.place_pieces(checksums_df, SEQUENCE_LENGTH)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on synthetic pages built from a sample's words."""
    pages = read_table(spark, data_dir, "pages")
    model = extraction.train_content_model(
        checkpoint(extraction.synthesise_labelled_pages(pages))
    )
    extracted_df = pages.select(
        "page_id", "url", model.main_text(col("html")).alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out of training."""
    score = toxicity_model(spark, data_dir).score(col("text"))
    documents = read_table(spark, data_dir, "documents")
    scored_df = documents.select(
        "doc_id", in_fold(*TOXICITY_FOLD).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding, excluding the embedding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return multi_index.build_index(vectors).search(
        vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near duplicates."""
    return simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or edited, and report the match location."""
    return decontamination.flag_contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document and flag those held out of training."""
    prediction = language_model(spark, data_dir).identify(col("text"))
    documents = read_table(spark, data_dir, "documents")
    predictions_df = documents.select(
        "doc_id", in_fold(*LANGUAGE_FOLD).alias("held_out"), prediction.alias("found")
    )
    return predictions_df.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read back the record metadata."""
    folder = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    records = warc.read_archives(spark, folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to shards balanced by byte size, keeping identical texts in the same shard."""
    text = coalesce("text", lit(""))
    sized_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        unhex(sha2(text, 256)).alias("digest"),
    )
    return sharding.assign_shards(sized_df, SHARDS, col("size"), col("digest")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings with cosine similarity of at least 0.93 and mark one to keep per group."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the embeddings into 40 clusters and return each embedding's distance to its centroid."""
    vectors = read_table(spark, data_dir, "embeddings")
    return centroids.cluster_vectors(
        vectors, clusters=40, rounds=5, dimensions=64, scale=256, seed=2
    ).described()


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair every conversation at minimum cost so that user and assistant turns alternate."""
    return conversations.repair_conversations(
        read_table(spark, data_dir, "conversations")
    )
