"""Test Elias-Fano coding, and compare encoder output and token files with the reference tokenizer."""

import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from quotemill.llm import files, packing, queries, token_files, tokens
from quotemill.llm.batches import to_binary_array
from quotemill.llm.elias_fano import EliasFano
from quotemill.llm.token_files import TokenFile, read_token_files, write_token_files
from quotemill.llm.tokens import Encoder, get_tokenizer_path
from tests.llm.conftest import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, prose
from tests.support import create_df, collect_sorted_rows

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


@cache
def plain(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@cache
def encoder(name):
    return Encoder(Tokenizer.from_file(get_tokenizer_path(name)).to_str(), 2)


def split(ids, offsets):
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


FRAGMENTS = [
    *" .,\n\t\r'aZs1_$É\xa0\x85\x1c 　̸́İΣ名",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
    ">",
]


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        max_size=5,
    )
)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    actual = split(*encoder(name).encode(pa.array(texts, pa.string())))
    assert actual == [[*plain(name)(text), 2] for text in texts]


def test_encoder_cache_is_bounded_in_bytes(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 20_000)
    for seed in range(12):
        text = f"{prose(0)} {prose(seed).replace(' ', '') * 5}"
        assert split(*encoder(BYTES).encode(pa.array([text]))) == [
            [*plain(BYTES)(text), 2]
        ]
        assert encoder(BYTES)._known.nbytes < 30_000


def test_custom_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a b": 1, "c": 2}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Split("|", "removed")
    assert split(*Encoder(tokenizer.to_str(), 9).encode(pa.array(["a b|c", None]))) == [
        [1, 2, 9],
        [9],
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50)),
    st.integers(1, 40),
    st.data(),
)
def test_elias_fano_round_trips_any_slice(values, repeats, data):
    values = sorted(values * repeats)
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    start = data.draw(st.integers(0, len(values)))
    stop = data.draw(st.integers(start, len(values)))
    assert encoded.select_run(start, stop).tolist() == values[start:stop]


def test_elias_fano_size_is_near_optimal():
    values = np.cumsum(np.random.default_rng(0).integers(1, 2000, 20_000))
    encoded = EliasFano.encode(values)
    assert 8 * len(encoded.to_bytes()) / len(values) < np.log2(1000) + 2.3
    assert [encoded.select(i) for i in (0, 255, 256, 19_999)] == values[
        [0, 255, 256, 19_999]
    ].tolist()
    with pytest.raises(IndexError):
        encoded.select(20_000)


def stored(spark, folder):
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda row: row.start)
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows)]
    )[:-1].tolist()
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_documents_round_trip_in_order(
    spark, odd_documents, as_on_a_cluster, tmp_path, end_id
):
    write_token_files(
        odd_documents, str(tmp_path), get_tokenizer_path(WORDS), end_id, file_tokens=100
    )
    sorted_rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    assert stored(spark, str(tmp_path)) == [
        (doc_id, [*plain(WORDS)(text), end_id]) for doc_id, text in sorted_rows
    ]


def test_handles_empty_input(spark, no_documents, tmp_path):
    write_token_files(no_documents, str(tmp_path), get_tokenizer_path(WORDS), 2)
    assert stored(spark, str(tmp_path)) == []


def test_supports_random_access_and_ignores_partial_files_from_failed_tasks(
    spark, tmp_path
):
    rows = [(doc_id, prose(doc_id, doc_id % 9)) for doc_id in range(1200)]
    write_token_files(
        create_df(spark, rows, DOCUMENTS_SCHEMA),
        f"file://{tmp_path}",
        get_tokenizer_path(WORDS),
        2,
    )
    (tmp_path / "part-0000000-00000-0.ids").write_bytes(b"made-up half of a file")
    assert [doc_id for doc_id, _ in stored(spark, str(tmp_path))] == list(range(1200))
    file_name = files.read_manifest(spark, str(tmp_path)).orderBy("start").first().file
    with files.open_file(str(tmp_path), file_name) as source:
        assert TokenFile(source).read(17, 18)[0].tolist() == [
            *plain(WORDS)(rows[17][1]),
            2,
        ]


def test_special_tokens_match_reference_tokenizer_unless_escaped(spark, tmp_path):
    text = "a  <|endoftext|>\n b<|ENDOFTEXT|>, <|startoftext|> c"
    documents = create_df(spark, [(1, text)], DOCUMENTS_SCHEMA)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    for query, name, end_id in [
        (queries.token_boundaries, WORDS, 2),
        (queries.packed_pieces, BYTES, 1),
    ]:
        ids = np.array([*plain(name)(text), end_id], "<u4")
        assert collect_sorted_rows(query(spark, str(tmp_path)), "ids_crc32") == [
            (zlib.crc32(ids),)
        ]
    (special_id,) = plain(BYTES)("<|endoftext|>")
    escaped = packing.split_into_pieces(
        documents, get_tokenizer_path(BYTES), 1, 2048, special_as_text=True
    ).first()
    assert special_id in ids and special_id not in np.frombuffer(escaped.ids, "<u4")


def test_read_batch_size_is_bounded_by_token_count(spark, tmp_path, monkeypatch):
    documents = create_df(
        spark, [(doc_id, "word " * 99) for doc_id in range(50)], DOCUMENTS_SCHEMA
    )
    write_token_files(documents, str(tmp_path), get_tokenizer_path(WORDS), 2)
    monkeypatch.setattr(token_files, "_IDS_PER_READ", 300)
    manifest = files.read_manifest(spark, str(tmp_path)).toArrow().to_batches()
    batch_sizes = list(map(len, token_files._read(manifest, str(tmp_path))))
    assert (max(batch_sizes), sum(batch_sizes)) == (3, 50)
    with pytest.raises(OverflowError):
        to_binary_array(np.zeros(1, "<u4"), np.array([0, 1 << 29]))


def test_sample_data_matches_reference_tokenizer(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [np.array([*plain(WORDS)(text), 2], "<u4") for text in texts]
    actual = (
        queries.token_boundaries(spark, sample_dir).toPandas().sort_values("doc_id")
    )
    assert actual["ids_crc32"].tolist() == list(map(zlib.crc32, expected))
    assert (actual["start"] + actual["n_tokens"]).tolist() == np.cumsum(
        list(map(len, expected))
    ).tolist()
