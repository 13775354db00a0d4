import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from playtally.llm import queries
from playtally.llm.simhash import (
    block_masks,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_documents,
)
from tests.support import assert_rows, rows_of, table

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    (30, generate_text(2000, 8)),
    (29, generate_text(2000, 8).replace("an", "AN") + "\tmore"),
]


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def brute_force_clusters(hashes):
    return components(
        hashes, [(a, b) for a in hashes for b in hashes if (a ^ b).bit_count() <= 4]
    )


def brute_force_simhash_dedup(rows):
    hashed_docs = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    clusters = brute_force_clusters({fingerprint for _, fingerprint in hashed_docs})
    for doc_id, fingerprint in hashed_docs:
        members = [
            other_id
            for other_id, other_hash in hashed_docs
            if other_hash in clusters[fingerprint]
        ]
        yield doc_id, fingerprint, min(set(members) - {None}, default=None), len(
            members
        )


@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([1, 10**7, 10**10, 10**12])
)
def test_near_duplicate_fingerprints_share_a_block_at_any_corpus_size(
    flipped_bits, num_fingerprints
):
    difference = sum(1 << bit for bit in flipped_bits)
    assert any(difference & mask == 0 for mask in block_masks(4, num_fingerprints))


def test_tiling_skewed_buckets_preserves_connected_components(spark):
    rng = random.Random(0)
    fingerprints = [0x1234_5678_9ABC_DEF0]
    for _ in range(400):
        flipped_bits = rng.sample(range(0, 63, 2), rng.choice([1, 4, 4, 5]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = set(fingerprints)
    edges_df = find_near_duplicate_edges(
        table(spark, "fingerprint long", zip(fingerprints)), 4, tile_side=8
    )
    assert components(fingerprints, rows_of(edges_df)) == brute_force_clusters(
        fingerprints
    )


def test_edge_case_documents_match_brute_force(spark):
    expected = [
        (doc_id, fingerprint - (fingerprint >> 63 << 64), *cluster_fields)
        for doc_id, fingerprint, *cluster_fields in brute_force_simhash_dedup(ROWS)
    ]
    assert_rows(find_near_duplicates(documents(spark, ROWS)), expected)


def test_dedup_keeps_one_row_per_cluster(spark):
    corpus_df = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        zip([1, 4, None, 5, 6, 6, 7, 9, -8, 2**40, 29]),
    )


def test_empty_corpus_and_invalid_max_distance(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        find_near_duplicates(documents(spark, []), max_distance=64)


def test_report_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = [
        (doc_id, f"{fingerprint:016x}", *cluster_fields)
        for doc_id, fingerprint, *cluster_fields in brute_force_simhash_dedup(
            read_documents(data_dir)
        )
    ]
    assert_rows(queries.simhash_near_dedup(spark, data_dir), expected)
