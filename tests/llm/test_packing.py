"""Test minimum bin slack packing against brute force, and packed sequences against the reference tokenizer."""

import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import packing, queries
from quotemill.llm.tokens import get_tokenizer_path
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.llm.test_token_files import BYTES, plain
from tests.support import create_df

LENGTH_COUNTS_STRATEGY = st.dictionaries(
    st.integers(1, 40), st.integers(1, 5), max_size=4
)


def filled(pattern):
    return sum(length * count for length, count in pattern.items())


@settings(deadline=None)
@given(LENGTH_COUNTS_STRATEGY, st.integers(0, 90))
def test_subset_sum_matches_brute_force(length_counts, capacity):
    subset_sums = (
        filled(dict(zip(length_counts, counts)))
        for counts in product(*(range(n + 1) for n in length_counts.values()))
    )
    solution = packing.solve_subset_sum(length_counts, capacity)
    assert solution <= Counter(length_counts) and filled(solution) == max(
        total for total in subset_sums if total <= capacity
    )


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12)))
def test_plan_covers_histogram_exactly(histogram):
    packed_counts = Counter()
    for pattern, num_windows in packing.plan_windows(histogram, 40):
        assert num_windows > 0 and filled(pattern) <= 40
        packed_counts.update(
            {length: count * num_windows for length, count in pattern.items()}
        )
    assert packed_counts == histogram


def test_plan_packs_tighter_than_first_fit_decreasing():
    assert packing.plan_windows({5: 1, 4: 2, 3: 1, 2: 2}, 10) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]
    with pytest.raises(ValueError):
        packing.plan_windows({11: 1}, 10)


def sequence_lengths(pieces, capacity):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return lengths


def test_packs_each_token_of_edge_case_documents_exactly_once(
    odd_documents, as_on_a_cluster
):
    placed_df = packing.place_pieces(
        packing.split_into_pieces(odd_documents, get_tokenizer_path(BYTES), 1, 128), 128
    )
    pieces = placed_df.collect()
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = np.array([*plain(BYTES)(text), 1], "<u4")
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 128].tobytes())
            for start in range(0, len(ids), 128)
        )
    assert (
        Counter((p.doc_id, p.start, p.doc_tokens, bytes(p.ids)) for p in pieces)
        == expected
    )
    lengths = sequence_lengths(pieces, 128)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(placed_df, 128).collect()
    }
    assert {
        sequence_id: row.length for sequence_id, row in sequences.items()
    } == lengths
    assert all(
        sequences[p.sequence_id].ids[4 * p.offset :].startswith(p.ids) for p in pieces
    )


def test_skips_padding_for_power_of_two_lengths(spark):
    rows = [(0, 0, 1, 2, b"\5\0\0\0" * 2), (1, 0, 2, 3, b"\6\0\0\0" * 3)]
    placed_df = create_df(
        spark,
        rows,
        "sequence_id long, offset long, doc_id long, length long, ids binary",
    )
    sequences = (
        packing.assemble_sequences(placed_df, 8, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [5, 5],
        [6, 6, 6, 9, 9, 9, 9, 9],
    ]


def test_place_pieces_preserves_columns_of_any_name(spark):
    pieces = create_df(
        spark,
        [(1, 0, 3, "a", "b")],
        "doc_id long, start long, length long, _row string, ____row string",
    )
    assert tuple(packing.place_pieces(pieces, 8).first()) == (1, 0, 3, "a", "b", 0, 0)


def test_handles_empty_input(no_documents):
    assert packing.place_pieces(
        packing.split_into_pieces(no_documents, get_tokenizer_path(BYTES), 1, 8), 8
    ).isEmpty()


def test_sample_data_packs_with_little_padding(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    ids_by_doc = {
        row.doc_id: np.array([*plain(BYTES)(row.text), 1], "<u4") for row in documents
    }
    assert all(
        p.ids_crc32 == zlib.crc32(ids_by_doc[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    lengths = sequence_lengths(pieces, 2048)
    assert lengths.total() / (2048 * len(lengths)) > 0.995
