import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from playtally.llm import neighbours, queries
from playtally.llm.binary_codes import Quantizer, bit_flip_masks, pigeonhole_radii
from playtally.llm.neighbours import VectorIndex
from tests.support import assert_rows, rows_of, table

SCHEMA = "vec_id long, embedding array<float>, code string, serial string, score string"
RESULT_COLUMNS = ["query_id", "rank", "vec_id", "score"]


def embeddings(spark, rows):
    return table(spark, SCHEMA, [(*row, "extra", "extra", "extra") for row in rows])


@given(st.lists(st.integers(0, 8), min_size=1, max_size=8), st.integers(0, 5))
def test_pigeonhole_radii_cover_at_least_one_substring(distances, slack):
    radii = pigeonhole_radii(sum(distances) + slack, len(distances))
    assert any(distance <= radius for distance, radius in zip(distances, radii))


@given(st.integers(0, 9), st.integers(-1, 10))
def test_bit_flip_masks_are_unique_and_exhaustive(width, max_flips):
    expected = [mask for mask in range(1 << width) if mask.bit_count() <= max_flips]
    assert sorted(bit_flip_masks(width, max_flips)) == expected


def test_learned_rotation_reduces_quantization_error():
    rng = np.random.default_rng(0)
    vertices = (
        rng.choice([-1.0, 1.0], (500, 4)) @ np.linalg.qr(rng.normal(size=(4, 4))).Q
    )
    assert (
        np.abs(vertices @ Quantizer.fit(vertices, 64).axes).mean()
        > np.abs(vertices).mean()
    )


def test_search_finds_all_codes_within_hamming_radius_across_split_cells(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 8 * 24 * 60)
    vectors = np.random.default_rng(1).normal(size=(400, 24))
    vectors[::3] = vectors[0]
    index = VectorIndex.build(embeddings(spark, enumerate(vectors.tolist())))
    codes = rows_of(index.rows.select("vec_id", "code"))
    for radius in (1, 7):
        result_df = index.search_within(
            index.rows.filter("vec_id % 2 = 0"), 400, radius
        )
        assert sorted(rows_of(result_df.select("query_id", "vec_id"))) == sorted(
            (query_id, vec_id)
            for query_id, query_code in codes
            for vec_id, code in codes
            if query_id % 2 == 0
            and query_id != vec_id
            and (query_code ^ code).bit_count() <= radius
        )


def test_search_handles_edge_case_vectors_ties_and_too_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [0.0, 1.0, 9.0]),
        (1, [-4.0]),
        (None, [5.0, 5.0]),
        *enumerate(invalid_vectors, 20),
    ]
    index = VectorIndex.build(embeddings(spark, rows))
    result_df = index.search(
        index.rows.filter("vec_id % 20 = 0"), 20, target_recall=0.2
    )
    expected = [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 3, 2.0), (0, 4, 1, -4.0)]
    assert_rows(result_df.select(RESULT_COLUMNS), expected)
    external_queries = index.queries_from(embeddings(spark, [(0, [1.0, 2.0])]))
    assert_rows(
        index.exact_search(external_queries, 1).select(RESULT_COLUMNS), [(0, 1, 0, 5.0)]
    )


def test_empty_index(spark):
    index = VectorIndex.build(embeddings(spark, []))
    assert index.search(index.rows, 20).isEmpty()


def test_recall_against_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    embeddings_table = pq.read_table(f"{data_dir}/embeddings.parquet")
    ids = embeddings_table["vec_id"].to_numpy()
    vectors = np.array(embeddings_table["embedding"].to_pylist())
    results = sorted(rows_of(queries.multi_index_neighbours(spark, data_dir)))
    recalls = []
    for query_idx in np.flatnonzero(ids % 20 == 0):
        exact_scores = dict(zip(ids.tolist(), vectors @ vectors[query_idx]))
        del exact_scores[ids[query_idx]]
        _, ranks, vec_ids, scores = zip(
            *(row for row in results if row[0] == ids[query_idx])
        )
        assert ranks == tuple(range(1, 21)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert np.allclose(
            scores, [exact_scores[vec_id] for vec_id in vec_ids], rtol=0, atol=1e-14
        )
        recalls.append(
            len({*vec_ids} & {*sorted(exact_scores, key=exact_scores.get)[-20:]}) / 20
        )
    assert len(results) == 20 * len(recalls) and np.mean(recalls) >= 0.9
