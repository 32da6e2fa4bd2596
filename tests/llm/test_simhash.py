"""Test SimHash fingerprints against a reference implementation, and near-duplicate groups against brute force."""

import random
import re
from collections import Counter

import pytest
import xxhash

from quotemill.llm import queries, simhash
from tests.llm.conftest import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, prose
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(values, is_adjacent):
    components = []
    for value in set(values):
        adjacent = [
            component
            for component in components
            if any(is_adjacent(value, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [frozenset({value}.union(*adjacent))]
    return set(components)


def within_hamming_distance(radius):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= radius


def expected_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    group_ids = {}
    for group in brute_force_components(
        [bits for _, bits in fingerprints], within_hamming_distance(3)
    ):
        non_null_ids = [
            doc_id
            for doc_id, bits in fingerprints
            if bits in group and doc_id is not None
        ]
        group_ids |= dict.fromkeys(group, min(non_null_ids, default=None))
    return [(doc_id, f"{bits:016x}", group_ids[bits]) for doc_id, bits in fingerprints]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "One",
        "one TWO",
        "É\xa0x\x1cy\vz\fw",
        "a b c d",
        "a a a a b",
        prose(0, 70_000),
    ],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("radius", "blocks", "tile_size"),
    [(3, None, 4), (3, 5, 512), (0, None, 16), (6, None, 16)],
)
def test_tiling_preserves_connected_components(spark, radius, blocks, tile_size):
    rng = random.Random(radius)
    values = [0, -1, 7, -(2**63)]
    for _ in range(400):
        base = rng.choice(values) if rng.random() < 0.8 else rng.getrandbits(64)
        flipped = base ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1))
        )
        values.append((flipped + 2**63) % 2**64 - 2**63)
    edges_df = simhash.find_near_duplicate_edges(
        create_df(spark, [(value,) for value in values], "bits bigint"),
        radius,
        blocks,
        tile_size,
    )
    pairs = set(map(frozenset, edges_df.collect()))
    assert brute_force_components(
        values, lambda a, b: frozenset((a, b)) in pairs
    ) == brute_force_components(values, within_hamming_distance(radius))


@pytest.mark.parametrize(("tile_size", "divided"), [(64, False), (16, True)])
def test_skewed_cell_is_distributed_or_split_without_losing_edges(
    spark, as_on_a_cluster, tile_size, divided
):
    # All values share the first block, and each has a near-duplicate that differs from it in all remaining blocks.
    rng = random.Random(0)
    first_block_mask = simhash._block_masks(3, 4)[0]
    values = [rng.getrandbits(63) & ~first_block_mask for _ in range(1000)]
    expected_edges = {
        frozenset((value, value ^ 0b1110 << 4 * rng.randrange(15))) for value in values
    }
    fingerprints = create_df(
        spark, [(value,) for pair in expected_edges for value in pair], "bits bigint"
    )
    tile_pairs = simhash._candidate_tile_pairs(
        simhash._build_tiles(fingerprints, 3, None, tile_size), 3
    )
    workload = tile_pairs.selectExpr(
        "cell", "spark_partition_id() AS task", "size(left) * size(right) AS work"
    ).toPandas()
    work_per_cell = workload.groupby("cell")["work"].sum()
    work_per_task = (
        workload[workload["cell"] == work_per_cell.idxmax()]
        .groupby("task")["work"]
        .sum()
    )
    assert work_per_task.max() < 0.3 * work_per_task.sum() or divided
    assert (work_per_cell.max() < 2000**2 / 100) == divided
    assert (
        set(
            map(
                frozenset,
                simhash.find_near_duplicate_edges(
                    fingerprints, 3, tile_size=tile_size
                ).collect(),
            )
        )
        == expected_edges
    )


def test_handles_edge_case_documents(odd_documents, as_on_a_cluster):
    assert_same_rows(
        collect_sorted_rows(simhash.near_duplicate_groups(odd_documents)),
        expected_groups(EDGE_CASE_ROWS),
    )
    deduplicated_df = simhash.drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [-5, 2**62, 11, 12, 14, 14, None, -(2**62)]
    )


def test_groups_edited_copies_transitively_and_keeps_duplicated_representative_once(
    spark, as_on_a_cluster
):
    words = prose(9, 1500).split()
    rows = [
        (doc_id, " ".join(["edit"] * doc_id + words[2 * doc_id :]))
        for doc_id in range(30)
    ]
    rows += [rows[0], (99, prose(8))]
    documents = create_df(spark, rows, DOCUMENTS_SCHEMA)
    expected = expected_groups(rows)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 3
    assert_same_rows(
        collect_sorted_rows(simhash.near_duplicate_groups(documents)), expected
    )
    assert collect_sorted_rows(
        simhash.drop_near_duplicates(documents), "doc_id"
    ) == sorted({(row[2],) for row in expected})


def test_handles_empty_input(no_documents):
    assert simhash.drop_near_duplicates(no_documents).isEmpty()


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == expected_groups(rows)


def test_block_count_grows_with_corpus_size_to_keep_cells_small():
    corpus_sizes = [1, 10**8, 10**9, 5 * 10**10, 10**12]
    assert [
        simhash.choose_block_count(size // 4096 + 1, radius=3) for size in corpus_sizes
    ] == [4, 4, 5, 5, 6]
