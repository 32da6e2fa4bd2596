"""Detect benchmark items in training documents, including edited copies, by seeding and then aligning.

1. An item's seeds are its rare word n-grams, including skip-grams so that a few survive dense edits. Rarity is
   measured on the benchmark only: a seed must occur in few items, and its words must be unlikely to co-occur by chance.
   Boilerplate therefore generates no candidates, while an excerpt does, however many documents it has leaked into.
2. Documents are scanned for seeds through a Bloom filter of bounded size, and the hits are joined to the items. A
   single seed hit makes a candidate pair.
3. The passages around the seeds are aligned with the item at word level (Smith and Waterman, 1981). Boilerplate
   words contribute almost nothing to the score.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.llm.batches import slice_texts
from quotemill.llm.words import WordHasher
from quotemill.operators.skew import broadcast_if_small, lookup_join, salted_join
from quotemill.workspace import checkpoint

MATCH, MISMATCH, GAP = 2, -1, -1
# Word offsets of each seed pattern. Patterns of equal length hash alike, so a seed survives a deleted or inserted word.
SHAPES = ((0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 1, 2, 3, 4, 5))
# Maximum combined score of all boilerplate phrases in an item.
_STOCK_POINTS = 4 * MATCH
# Upper bound on a rare seed's probability at any position, multiplied by the benchmark's word count. This keeps the
# random hits per document word from growing with the benchmark.
_MAX_CHANCE = 1e-4
# Vocabulary size limit for word frequencies, and a word count added to the total to smooth small benchmarks.
_COUNTED_WORDS, _ASSUMED_WORDS = 1 << 16, 4096
_ITEMS_PER_ROW = 256
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_MAX_FILTER_BITS = 1 << 28
_GRAMS = "item bigint, shape bigint, place bigint, seed bigint, chance double"
_MATCHES = pa.schema(
    {
        "doc_id": "int64",
        "item_id": "int64",
        "score": "double",
        "first_word": "int64",
        "last_word": "int64",
    }
)


def _hash_ngrams(words: np.ndarray, pattern: Sequence[int]) -> np.ndarray:
    count = max(0, len(words) - pattern[-1])
    hashes = np.zeros(count, np.uint64)
    for offset in pattern:
        hashes *= _MIXER
        hashes += words[offset : offset + count].view(np.uint64)
    return hashes.view(np.int64)


def smith_waterman(
    item: np.ndarray, passage: np.ndarray, match_scores: np.ndarray | float = MATCH
) -> tuple[float, int]:
    """Return the best local alignment score and the alignment's exclusive end position in ``passage``.

    ``match_scores`` is the score for matching each word of the item. With a linear gap penalty, a cell's dependency on
    its left neighbour reduces to a running maximum, so each row is vectorised.
    """
    gap_penalties = -GAP * np.arange(len(passage) + 1.0)
    row = np.zeros(len(passage) + 1)
    best_score = 0
    end = 0
    for word, match_score in zip(item, np.broadcast_to(match_scores, len(item))):
        row[1:] = np.maximum(
            np.maximum(
                row[:-1] + np.where(passage == word, match_score, MISMATCH),
                row[1:] + GAP,
            ),
            0,
        )
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        if row[position := row.argmax()] > best_score:
            best_score = float(row[position])
            end = int(position)
    return best_score, end


def word_match_scores(num_words: int, boilerplate_starts: Sequence[int]) -> np.ndarray:
    """Return the match score of each word in an item, given the start positions of its boilerplate trigrams."""
    scores = np.full(num_words, float(MATCH))
    if len(boilerplate_idx := np.unique(np.add.outer(boilerplate_starts, SHAPES[0]))):
        # Round down to a power of two to keep floating-point sums exact.
        scores[boilerplate_idx] = min(
            MATCH / 4, 2 ** np.floor(np.log2(_STOCK_POINTS / len(boilerplate_idx)))
        )
    return scores


def _extract_item_ngrams(
    batches: Iterator[pa.RecordBatch], shares: dict[int, float], least: float
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        ngrams = []
        for item, words in zip(batch["item"].to_pylist(), batch["words"].to_pylist()):
            word_probs = np.array([shares.get(word, least) for word in words])
            for pattern_id, pattern in enumerate(SHAPES):
                positions = np.arange(
                    len(seeds := _hash_ngrams(np.array(words, np.int64), pattern))
                )
                ngram_probs = word_probs[np.add.outer(positions, pattern)].prod(axis=1)
                ngrams.append(
                    (
                        np.full(len(seeds), item),
                        np.full(len(seeds), pattern_id),
                        positions,
                        seeds,
                        ngram_probs,
                    )
                )
        yield pa.record_batch(
            list(map(np.concatenate, zip(*ngrams))),
            ["item", "shape", "place", "seed", "chance"],
        )


def _build_item_seeds(
    benchmark: DataFrame, hasher: WordHasher, max_items: int
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated items, with their ``words`` and boilerplate positions (``stock``), and their rare seeds."""

    def hash_words(texts: pa.Array) -> pa.Array:
        hashes, offsets = hasher(texts.to_pylist())
        return pa.ListArray.from_arrays(offsets, hashes)

    words = arrow_udf(hash_words, "array<bigint>")("text").alias("words")
    items_df = (
        benchmark.select("item_id", words)
        .groupBy("words")
        .agg(F.min("item_id").cast("long").alias("item_id"))
    )
    items_df = checkpoint(items_df.withColumn("item", monotonically_increasing_id()))
    total_words = _ASSUMED_WORDS + (items_df.agg(F.sum(size("words"))).first()[0] or 0)
    word_counts_df = (
        items_df.select(explode("words").alias("word")).groupBy("word").count()
    )
    word_freqs = {
        word: count / total_words
        for word, count in word_counts_df.orderBy(desc("count"), "word").head(
            _COUNTED_WORDS
        )
    }
    extract_ngrams = partial(
        _extract_item_ngrams,
        shares=word_freqs,
        least=min(word_freqs.values(), default=0.0),
    )
    ngrams_df = checkpoint(items_df.mapInArrow(extract_ngrams, _GRAMS))
    common_df = (
        ngrams_df.groupBy("seed")
        .agg(count_distinct("item").alias("shared"))
        .where(col("shared") > max_items)
    )
    ngrams_df = lookup_join(ngrams_df, checkpoint(common_df), ["seed"], "left")
    boilerplate_df = (
        ngrams_df.where("shape = 0 AND shared IS NOT NULL")
        .groupBy("item")
        .agg(collect_list("place").alias("stock"))
    )
    rare_df = ngrams_df.where(
        col("shared").isNull() & (col("chance") <= _MAX_CHANCE / total_words)
    ).select("item", "seed")
    # Keep each item's rarest n-gram even if it fails the rarity filter, so a verbatim copy is always found.
    rarest_df = ngrams_df.groupBy("item").agg(
        F.min(struct("shared", "chance", "seed"))["seed"]
    )
    return checkpoint(items_df.join(boilerplate_df, "item", "left")), checkpoint(
        rare_df.union(rarest_df).distinct()
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of at most 2^28 bits. More seeds leave more false positives for the join."""
    num_bits = min(_MAX_FILTER_BITS, 1 << (1024 * max(1, seeds.count())).bit_length())
    bit_index = col("seed").bitwiseAND(num_bits - 1)
    bitmasks_df = seeds.groupBy(shiftright(bit_index, 6).alias("lane")).agg(
        expr("bit_or(shiftleft(1L, int(seed & 63)))")
    )
    indices, bitmasks = (column.to_numpy() for column in bitmasks_df.toArrow().columns)
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[indices] = bitmasks
    return bitset


def _scan(
    batches: Iterator[pa.RecordBatch], hasher: WordHasher, bit_filter: Broadcast
) -> Iterator[pa.RecordBatch]:
    bitset = bit_filter.value
    for rows in (
        batch.slice(*span)
        for batch in batches
        for span in slice_texts(batch["text"], 1 << 18)
    ):
        words, offsets = hasher(rows["text"].to_pylist())
        hits = []
        for pattern in SHAPES:
            ngrams = _hash_ngrams(words, pattern)
            hit_idx = np.flatnonzero(
                bitset.take(ngrams >> 6 & len(bitset) - 1) >> (ngrams & 63) & 1
            )
            doc_idx = np.searchsorted(offsets, hit_idx, "right") - 1
            within_doc = hit_idx + pattern[-1] < offsets[doc_idx + 1]
            hits.append(
                (
                    doc_idx[within_doc],
                    (hit_idx - offsets[doc_idx])[within_doc],
                    ngrams[hit_idx[within_doc]],
                )
            )
        doc_idx, positions, seeds = map(np.concatenate, zip(*hits))
        yield pa.record_batch(
            [rows["doc_id"].take(doc_idx), positions, seeds],
            ["doc_id", "place", "seed"],
        )


def _find_candidates(
    documents: DataFrame, hasher: WordHasher, seeds: DataFrame
) -> DataFrame:
    """Return candidate (document, item) pairs, with the positions of the seed hits in ``places``."""
    scan = partial(
        _scan,
        hasher=hasher,
        bit_filter=documents.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(seeds)
        ),
    )
    hits_df = checkpoint(
        documents.mapInArrow(scan, "doc_id bigint, place bigint, seed bigint")
    )
    positions = array_sort(collect_set("place")).alias("places")
    return (
        lookup_join(hits_df, seeds, ["seed"]).groupBy("doc_id", "item").agg(positions)
    )


def _merge_seed_spans(positions: np.ndarray, padding: int) -> Iterator[tuple[int, int]]:
    """Yield the spans within ``padding`` words of the positions, merging any that overlap."""
    for group in np.split(
        positions, np.flatnonzero(np.diff(positions) > 2 * padding) + 1
    ):
        yield max(0, int(group[0]) - padding), int(group[-1]) + padding


def _score_upper_bound(
    item: np.ndarray, passage: np.ndarray, match_scores: np.ndarray | float = MATCH
) -> float:
    """Return an upper bound on the alignment score: every item word in the passage matches, with no penalties."""
    return (match_scores * np.isin(item, passage)).sum()


def _find_best_alignment(
    item: np.ndarray,
    match_scores: np.ndarray,
    words: np.ndarray,
    seed_positions: np.ndarray,
    least: float,
) -> tuple[float, int, int]:
    best = (0, 0, 0)
    for start, stop in _merge_seed_spans(seed_positions, 2 * len(item)):
        if _score_upper_bound(item, words[start:stop], match_scores) < least:
            continue
        score, end = smith_waterman(item, words[start:stop], match_scores)
        if score > best[0] and score >= least:
            _, length = smith_waterman(
                item[::-1], words[start : start + end][::-1], match_scores[::-1]
            )
            best = score, start + end - length, start + end - 1
    return best


def _align_batches(
    batches: Iterator[pa.RecordBatch],
    hasher: WordHasher,
    min_words: int,
    full_words: int,
    min_score: float,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches = []
        for doc_id, text, candidates in zip(
            *batch.select(["doc_id", "text", "candidates"]).columns
        ):
            words, _ = hasher([text.as_py()])
            for candidate in candidates.as_py():
                item = np.array(candidate["words"])
                match_scores = word_match_scores(len(item), candidate["stock"] or [])
                full_score = min(match_scores.sum(), MATCH * full_words)
                threshold = max(
                    min_score * full_score, min(full_score, MATCH * min_words)
                )
                score, first_word, last_word = _find_best_alignment(
                    item, match_scores, words, np.array(candidate["places"]), threshold
                )
                if score:
                    ids = {"doc_id": doc_id.as_py(), "item_id": candidate["item_id"]}
                    matches.append(
                        ids
                        | {
                            "score": min(1.0, score / full_score),
                            "first_word": first_word,
                            "last_word": last_word,
                        }
                    )
        yield pa.RecordBatch.from_pylist(matches, _MATCHES)


def align_with_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    min_score: float = 0.5,
    min_words: int = 10,
    full_words: int = 26,
    max_items: int = 8,
) -> DataFrame:
    """Return the best alignment per candidate pair: ``doc_id``, ``item_id``, ``score``, ``first_word``, ``last_word``.

    The score is 1 for a verbatim copy of the item, or of ``full_words`` of its words, and decreases with each edit. By
    default, 13 consecutive words (the usual contamination criterion) score 0.5. Pairs are dropped if they score below
    ``min_score`` or below what ``min_words`` consecutive words would. A shorter item must therefore match in full,
    since changing one word makes it a different question. A phrase in more than ``max_items`` items is treated as
    boilerplate. Each document's results are independent of the other documents.

    Matching ignores case and punctuation, and texts are scanned in full. Null or empty texts, items with fewer than
    three words and documents with a null id never match. Items with identical words are deduplicated to the lowest
    id, and rows that share a ``doc_id`` are aligned separately. If either input is empty, so is the result.
    """
    documents = documents.select(col("doc_id").cast("long"), "text").where(
        "doc_id IS NOT NULL"
    )
    hasher = WordHasher()
    items_df, seeds_df = _build_item_seeds(benchmark, hasher, max_items)
    # Split a document's candidates across rows to bound the row size when it contains much of the benchmark.
    chunk_id = floor(
        row_number().over(Window.partitionBy("doc_id").orderBy("item")) / _ITEMS_PER_ROW
    )
    candidates_df = checkpoint(
        _find_candidates(documents, hasher, seeds_df).withColumn("part", chunk_id)
    )
    candidates_by_doc_df = (
        salted_join(candidates_df, items_df, ["item"])
        .groupBy("doc_id", "part")
        .agg(
            collect_list(struct("item_id", "words", "stock", "places")).alias(
                "candidates"
            )
        )
    )
    candidate_docs_df = documents.join(
        broadcast_if_small(candidates_df.select("doc_id")), "doc_id", "left_semi"
    )
    align = partial(
        _align_batches,
        hasher=hasher,
        min_words=min_words,
        full_words=full_words,
        min_score=min_score,
    )
    return candidate_docs_df.join(candidates_by_doc_df, "doc_id").mapInArrow(
        align, from_arrow_schema(_MATCHES)
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Return a ``contaminated`` flag, the number of matched ``items`` and the best match for each row of ``documents``.

    ``item_id``, ``score``, ``first_word`` and ``last_word`` describe the highest-scoring alignment, with ties broken
    by lowest item id. A document with no alignment of at least ``min_score`` gets a score of 0 and nulls.
    """
    matches_df = align_with_benchmark(documents, benchmark, min_score=min_score)
    best_match = F.min(
        struct(
            (-col("score")).alias("order"),
            "item_id",
            "score",
            "first_word",
            "last_word",
        )
    )
    best_matches_df = matches_df.groupBy("doc_id").agg(
        best_match.alias("best"), size(collect_set("item_id")).alias("items")
    )
    joined_df = documents.select("doc_id").join(
        broadcast_if_small(best_matches_df), "doc_id", "left"
    )
    return joined_df.select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        coalesce("best.score", lit(0.0)).alias("score"),
        coalesce("items", lit(0)).alias("items"),
        "best.item_id",
        "best.first_word",
        "best.last_word",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Drop documents whose id has an alignment scoring at least ``min_score``, preserving all columns."""
    contaminated_ids_df = (
        align_with_benchmark(documents, benchmark, min_score=min_score)
        .select("doc_id")
        .distinct()
    )
    contaminated_ids_df = broadcast_if_small(contaminated_ids_df.toDF("id"))
    return documents.join(
        contaminated_ids_df,
        documents["doc_id"] == contaminated_ids_df["id"],
        "left_anti",
    )
