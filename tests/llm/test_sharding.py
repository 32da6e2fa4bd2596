"""Test minimax shard partitioning against a brute-force search over all cut points."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, octet_length

from quotemill.llm import queries, sharding
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.support import create_df


def brute_force_min_capacity(end_offsets, num_shards):
    @cache
    def min_capacity(start, remaining_shards):
        if remaining_shards == 1:
            return end_offsets[-1] - start
        return min(
            max(end - start, min_capacity(end, remaining_shards - 1))
            for end in end_offsets
            if end >= start
        )

    return min_capacity(0, num_shards)


@pytest.mark.parametrize("seed", range(5))
def test_cuts_are_optimal_with_small_fan_out(spark, seed):
    rng = random.Random(seed)
    end_offsets = list(accumulate(int(rng.paretovariate(1.1) * 10) for _ in range(150)))
    num_shards = rng.randint(2, 9)
    cuts = sharding.find_minimax_cuts(
        create_df(spark, [(end,) for end in end_offsets], "end bigint"),
        num_shards,
        fan_out=6,
    )
    assert (
        len(cuts) == num_shards - 1
        and set(cuts) <= set(end_offsets)
        and cuts == sorted(cuts)
    )
    assert max(
        b - a for a, b in zip([0, *cuts], [*cuts, end_offsets[-1]])
    ) == brute_force_min_capacity(end_offsets, num_shards)


def group_by_shard(rows, group_column):
    rows_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(rows_by_shard[row.shard])
        rows_by_shard[row.shard].append(row)
        shards_by_group[row[group_column]].add(row.shard)
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_group.values())
    return rows_by_shard


@pytest.mark.parametrize("shards", [1, 3, 24])
def test_handles_edge_case_documents(odd_documents, as_on_a_cluster, shards):
    rows = sharding.assign_shards(
        odd_documents, shards, octet_length("text"), col("text")
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert sorted(group_by_shard(rows, "text")) == list(
        range(min(shards, len({text for _, text in EDGE_CASE_ROWS})))
    )
    assert {row.score for row in rows} == {"extra"}


def test_skewed_group_leaves_other_shards_balanced(spark, as_on_a_cluster):
    df = spark.range(900).selectExpr("id AS doc_id", "if(id % 3 = 0, 5000, id) AS text")
    shards = group_by_shard(
        sharding.assign_shards(df, 7, lit(1), col("text")).collect(), "text"
    )
    assert [len(shards[shard_id]) for shard_id in range(7)] == [300, *[100] * 6]


def test_handles_empty_input(no_documents):
    assert sharding.assign_shards(no_documents, 4, lit(1), col("text")).isEmpty()


def test_sample_data_shards_are_balanced_and_complete(spark, sample_dir):
    shards = group_by_shard(
        queries.balanced_shards(spark, sample_dir).collect(), "text_crc32"
    )
    sizes = [sum(row["size"] for row in shards[shard_id]) for shard_id in range(24)]
    assert max(sizes) < 1.2 * min(sizes)
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    expected = {
        (row.doc_id, len(row.text.encode()) + 8, zlib.crc32(row.text.encode()))
        for row in documents
    }
    assert {
        (row.doc_id, row["size"], row.text_crc32)
        for rows in shards.values()
        for row in rows
    } == expected
