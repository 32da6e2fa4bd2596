"""Test Smith-Waterman alignment against the standard recurrence, and contamination detection on injected items."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from quotemill.llm import decontamination, queries
from quotemill.llm.words import WordHasher, words_of
from tests.llm.conftest import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, prose
from tests.support import create_df, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"
HASHER = WordHasher()
SEQUENCE_STRATEGY = st.lists(st.integers(0, 3), max_size=14)


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text("aAb_1 ,\n名ΣİßあË\U0001d400")))
@example([prose(0, 30_000), "x" * 70_000, prose(0, 9)])
def test_hashes_map_one_to_one_to_words(texts):
    words, (hashes, offsets) = list(map(words_of, texts)), HASHER(texts)
    assert np.diff(offsets).tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))


@given(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY)
def test_vectorized_smith_waterman_matches_reference(item, passage):
    score_matrix = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            score_matrix[i + 1, j + 1] = max(
                0,
                score_matrix[i, j] + (2 if a == b else -1),
                score_matrix[i, j + 1] - 1,
                score_matrix[i + 1, j] - 1,
            )
    score, end = decontamination.smith_waterman(np.array(item), np.array(passage))
    assert score == score_matrix.max() == score_matrix[:, end].max()


@given(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    item, passage = np.array(item), np.array(passage)
    assert decontamination.smith_waterman(item, passage)[
        0
    ] <= decontamination._score_upper_bound(item, passage)


def test_boilerplate_match_skips_alignment(monkeypatch):
    monkeypatch.setattr(
        decontamination, "smith_waterman", lambda *_: pytest.fail("aligned")
    )
    item = np.arange(36)
    words = np.r_[100:150, 0:6, 200:280]
    assert decontamination._find_best_alignment(
        item, np.full(36, 2), words, np.arange(50, 54), least=26
    ) == (0, 0, 0)


def test_flags_injected_copies_but_not_boilerplate(spark, as_on_a_cluster):
    boilerplate = "which of the following is true"
    item = f"{boilerplate} {prose('item', 30)}"
    hot_item = prose("hot", 20)
    words = item.split()
    copies = {
        1: item,
        2: item.upper().replace(" ", ", "),
        3: " ".join("other" if i % 5 == 4 else word for i, word in enumerate(words)),
        4: " ".join(word for i, word in enumerate(words) if i % 6),
        5: " ".join([*words[:18], "with some words put in", *words[18:]]),
        8: " ".join(words[20:33]),
        **dict.fromkeys(range(100, 200), hot_item),
    }
    clean = {
        6: " ".join(sorted(words)),
        7: " ".join(words[8:14]),
        **dict.fromkeys(range(200, 300), boilerplate),
    }
    rows = [
        (doc_id, f"{prose(doc_id, 50)} {text} {prose(-doc_id)}")
        for doc_id, text in (copies | clean).items()
    ]
    benchmark = create_df(
        spark,
        [(8, item), (9, item), (10, hot_item), (11, prose("absent"))],
        ITEMS_SCHEMA,
    )
    documents = create_df(spark, rows, DOCUMENTS_SCHEMA)
    results = {
        row.doc_id: row
        for row in decontamination.flag_contamination(documents, benchmark).collect()
    }
    assert {
        doc_id for doc_id, row in results.items() if row.contaminated
    } == copies.keys() and len(results) == len(rows)
    assert tuple(results[1]) == (1, True, 1.0, 1, 8, 50, 85) and tuple(results[6]) == (
        6,
        False,
        0.0,
        0,
        None,
        None,
        None,
    )
    assert (
        results[3].score == pytest.approx((2 * 29 - 7) / 52) and results[8].score == 0.5
    )
    assert (
        decontamination.align_with_benchmark(documents, benchmark)
        .filter("doc_id >= 200")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("kept", "changed", "min_score", "points"),
    [
        (18, (), 0.5, 36),
        (13, (), 0.5, 26),
        (18, (9,), 0.5, 33),
        (16, (4, 7, 10, 13), 0.3, 20),
    ],
)
def test_flags_excerpt_regardless_of_document_frequency(
    spark, as_on_a_cluster, kept, changed, min_score, points
):
    # One document contains the full synthetic item; 100 others contain a verbatim or edited prefix of it.
    item = prose("item", 36)
    words = item.split()
    excerpt = " ".join(
        "other" if i in changed else word for i, word in enumerate(words[:kept])
    )
    texts = {0: item, **dict.fromkeys(range(1, 101), excerpt), 101: " ".join(words[:7])}
    rows = [
        (doc_id, f"{prose(doc_id, 50)} {text} {prose(doc_id + 1000)}")
        for doc_id, text in texts.items()
    ]
    documents = create_df(spark, rows, DOCUMENTS_SCHEMA)
    benchmark = create_df(spark, [(1, item)], ITEMS_SCHEMA)
    contaminated_df = decontamination.flag_contamination(
        documents, benchmark, min_score
    ).filter("contaminated")
    expected = [
        (0, 1.0, 50, 85),
        *((doc_id, points / 52, 50, 49 + kept) for doc_id in range(1, 101)),
    ]
    assert (
        sorted(
            collect_sorted_rows(
                contaminated_df, "doc_id", "score", "first_word", "last_word"
            )
        )
        == expected
    )
    assert collect_sorted_rows(
        decontamination.drop_contaminated(documents, benchmark, min_score), "doc_id"
    ) == [(101,)]


def get_contaminated_rows(spark, texts, items):
    documents = create_df(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)
    benchmark = create_df(spark, list(enumerate(items)), ITEMS_SCHEMA)
    contaminated_df = decontamination.flag_contamination(documents, benchmark).filter(
        "contaminated"
    )
    return collect_sorted_rows(contaminated_df, "doc_id", "item_id", "items")


def test_flags_heavily_edited_copies(spark):
    words = prose("item", 36).split()
    single_seed_copy = [
        word if i < 3 or i % 2 == 0 or i % 8 == 7 else "other"
        for i, word in enumerate(words)
    ]
    every_third_replaced = [word if i % 3 else "other" for i, word in enumerate(words)]
    texts = [
        f"{prose(1)} {' '.join(edited)} {prose(2)}"
        for edited in (single_seed_copy, every_third_replaced)
    ]
    assert get_contaminated_rows(spark, texts, [" ".join(words)]) == [
        (0, 0, 1),
        (1, 0, 1),
    ]


def test_ignores_shared_instructions_and_similar_short_questions(spark):
    instruction = prose("instruction", 15)
    items = [f"{instruction} {prose(n, 2 + n)}" for n in range(50)] + [
        "What is the capital of Australia?"
    ]
    texts = [
        instruction,
        f"{instruction} {prose(30, 3)}",
        "what is the capital of Peru",
    ]
    texts += [items[0], items[30], items[50]]
    assert get_contaminated_rows(
        spark, [f"{prose('before')} {text}" for text in texts], items
    ) == [(3, 0, 1), (4, 30, 1), (5, 50, 1)]


def test_boilerplate_generates_no_candidates(spark):
    boilerplate = "which of the following is true"
    benchmark = create_df(
        spark, [(n, f"{boilerplate} {prose(n, 20)}") for n in range(400)], ITEMS_SCHEMA
    )
    documents = create_df(
        spark,
        [(n, f"{prose(f'd{n}', 20)} {boilerplate} q{n} r{n}") for n in range(2000)],
        DOCUMENTS_SCHEMA,
    )
    _, seeds = decontamination._build_item_seeds(benchmark, HASHER, max_items=8)
    assert decontamination._find_candidates(documents, HASHER, seeds).isEmpty()


def test_breaks_ties_by_lowest_item_id_among_hundreds_of_matches(spark):
    items = [prose(n, 12) for n in range(600)]
    assert get_contaminated_rows(spark, [" ".join(items[:4:-1])], items) == [
        (0, 5, 595)
    ]


def test_recall_against_brute_force_alignment(spark, sample_dir):
    benchmark = spark.read.parquet(f"{sample_dir}/benchmark.parquet")
    rng = random.Random(0)
    items = {
        item_id: words_of(text)
        for item_id, text in collect_sorted_rows(benchmark, "item_id", "text")
    }
    vocabulary, texts = sum(items.values(), []), {}
    for edit_percent in (10, 20, 33):
        for i, words in enumerate([*items.values()] * 2):
            edits = (
                [[], [rng.choice(vocabulary)], [word, rng.choice(vocabulary)]]
                for word in words
            )
            edited = (
                rng.choice(edit) if 100 * rng.random() < edit_percent else [word]
                for word, edit in zip(words, edits)
            )
            texts[1000 * edit_percent + i] = sum(edited, rng.choices(vocabulary, k=20))
    documents = create_df(
        spark,
        [(doc_id, " ".join(words)) for doc_id, words in texts.items()],
        DOCUMENTS_SCHEMA,
    )
    actual = {
        row[:2]: row.score
        for row in decontamination.align_with_benchmark(documents, benchmark).collect()
    }
    expected = {}
    for doc_id, words in texts.items():
        for item_id, item in items.items():
            raw_score = decontamination.smith_waterman(np.array(item), np.array(words))[
                0
            ]
            full_match_score = 2 * min(len(item), 26)
            if raw_score >= max(20, full_match_score / 2):
                expected[doc_id, item_id] = min(1, raw_score / full_match_score)
    assert actual.items() <= expected.items()
    for edit_percent in (10, 20, 33):
        detected = [
            pair in actual for pair in expected if pair[0] // 1000 == edit_percent
        ]
        assert len(detected) > 40 and np.mean(detected) >= 0.97


def test_handles_edge_case_documents_and_items(spark, odd_documents):
    suffix = " ".join(prose(1, 30_000).split()[-25:])
    items = [
        (1, None),
        (2, ""),
        (3, "two words"),
        (None, suffix),
        (5, prose(2)),
        (5, prose(2)),
        (6, prose(5)),
    ]
    benchmark = create_df(spark, items, ITEMS_SCHEMA)
    flagged_df = decontamination.flag_contamination(odd_documents, benchmark)
    assert flagged_df.count() == len(EDGE_CASE_ROWS)
    match_ends = collect_sorted_rows(
        flagged_df.filter("contaminated"), "doc_id", "last_word"
    )
    assert match_ends == [(12, 79), (13, 79), (13, 79), (2**62, 29_999)]
    clean_df = decontamination.drop_contaminated(odd_documents, benchmark)
    assert clean_df.columns == odd_documents.columns
    assert Counter(collect_sorted_rows(clean_df, "doc_id", "text")) == Counter(
        r for r in EDGE_CASE_ROWS if r[0] not in (12, 13, 2**62)
    )


def test_handles_empty_tables(spark, odd_documents, no_documents):
    assert decontamination.flag_contamination(
        no_documents, create_df(spark, [(1, prose(1))], ITEMS_SCHEMA)
    ).isEmpty()
    assert decontamination.drop_contaminated(
        odd_documents, create_df(spark, [], ITEMS_SCHEMA)
    ).count() == len(EDGE_CASE_ROWS)


def test_sample_data_matches_brute_force_substring_search(spark, sample_dir):
    def load_normalised_texts(table, id_column):
        rows = collect_sorted_rows(
            spark.read.parquet(f"{sample_dir}/{table}.parquet"), id_column, "text"
        )
        return {row_id: f" {' '.join(words_of(text))} " for row_id, text in rows}

    items = load_normalised_texts("benchmark", "item_id").values()
    leaked = [
        (doc_id,)
        for doc_id, text in load_normalised_texts("documents", "doc_id").items()
        if any(item in text for item in items)
    ]
    assert (
        leaked
        and collect_sorted_rows(
            queries.benchmark_leaks(spark, sample_dir).filter("contaminated"), "doc_id"
        )
        == leaked
    )
