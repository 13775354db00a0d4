import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from playtally.operators import ordering
from playtally.operators.components import connected_components
from playtally.operators.joins import join_tables, skew_safe_join
from playtally.operators.overlap import compute_category_overlap
from playtally.operators.pagerank import pagerank
from playtally.operators.sampling import physical_row_id, sample_per_group
from playtally.operators.similarity import find_similar_items
from playtally.schemas import LONG, SchemaError, build_schema
from playtally.session import overriding
from tests.support import arrow_table, assert_rows, rows_of, table

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.mark.parametrize(
    "how, match_nulls, expected",
    [
        ("inner", False, [(0, "zero")]),
        ("inner", True, [(0, "zero"), (None, "null")]),
        ("left", False, [(0, "zero"), (1, None), (None, None)]),
        ("left_semi", False, [(0,)]),
        ("left_anti", False, [(1,), (None,)]),
        ("left_anti", True, [(1,)]),
    ],
)
def test_null_join_keys_match_only_when_enabled(spark, how, match_nulls, expected):
    left = table(spark, "k long", [(0,), (1,), (None,)])
    right = table(spark, "k long, name string", [(0, "zero"), (None, "null")])
    assert_rows(
        skew_safe_join(left, right, "k", how, match_nulls=match_nulls), expected
    )


def test_join_suffixes_only_conflicting_columns(spark):
    left = table(spark, "index long, k long, `a.b` string", [(1, 7, "x")])
    right = table(spark, "k long, Index long, extra string", [(7, 2, "y")])
    joined = join_tables(left, right, "k")
    assert joined.columns == ["index_x", "k", "a.b", "Index_y", "extra"]
    assert_rows(joined, [(1, 7, "x", 2, "y")])
    with pytest.raises(SchemaError, match="repeated"):
        join_tables(left.withColumn("index_x", lit(0)), right, "k")


def test_missing_join_key_is_reported_in_error(spark):
    with pytest.raises(SchemaError, match="right table has no column listener_id"):
        join_tables(spark.range(1), spark.range(1), "id", "listener_id")


def test_row_index_is_contiguous_across_range_partitions(spark):
    values = [None] * 40 + [5] * 300 + list(range(400))
    df = table(spark, "v long", zip(values)).repartition(5)
    with overriding(spark, NO_COALESCE_CONF):
        indexed = ordering.with_row_index(df, ["v"])
    assert len(indexed.inputFiles()) > 4
    assert_rows(indexed, enumerate(sorted(values, key=lambda v: (v is None, v))))


@pytest.mark.parametrize("shallow_rows", [0, 1000])
def test_pagination_has_no_gaps_or_overlaps(spark, monkeypatch, shallow_rows):
    monkeypatch.setattr(ordering, "SHALLOW_PAGE_ROWS", shallow_rows)
    df = table(spark, "v long", zip([3, None, 1, 1, 1, 2, None]))
    pages = [
        sorted(rows_of(ordering.page(df, ["v"], number, 3))) for number in (1, 2, 3, 4)
    ]
    assert sum(pages, []) == list(enumerate([1, 1, 1, 2, 3, None, None]))
    assert list(map(len, pages)) == [3, 3, 1, 0]


def test_running_total_accumulates_across_blocks(spark):
    rows = [(group, n // 4, n) for group in ("a", None) for n in range(10)]
    result = ordering.with_running_total(
        table(spark, "g string, block long, n long", rows),
        "sum",
        col("n"),
        ["g"],
        "block",
        ["n"],
    )
    assert_rows(result, [(*row, row[2] * (row[2] + 1) // 2) for row in rows])


def test_connected_components_merge_long_chains_across_chunks(spark):
    chain = [(n, n + 1) for n in range(600)]
    star = [(2000, n) for n in range(1000, 1300)]
    ring = [(3000 + n, 3000 + (n + 1) % 50) for n in range(50)]
    edges = table(spark, "a long, b long", [*chain, *star, *ring, *ring, (-4, -4)])
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 16,
        **NO_COALESCE_CONF,
    }
    with overriding(spark, small_batch_conf):
        result = connected_components(edges, links_per_chunk=32)
    components = [range(601), [*range(1000, 1300), 2000], range(3000, 3050), [-4]]
    assert_rows(
        result,
        [(node, min(nodes), len(nodes)) for nodes in components for node in nodes],
    )


def test_pagerank_matches_power_iteration_when_hubs_are_split(spark):
    weights = np.random.default_rng(1).integers(0, 4, (12, 12))
    weights[[3, 7]], weights[:, 7] = 0, 0
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    scores = np.full(12, 1 / 12)
    for _ in range(3):
        scores = 0.15 / 12 + 0.85 * scores @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )
    graph = spark.range(12).toDF("node"), table(
        spark, "node long, target long, weight long", edges
    )
    assert_rows(pagerank(*graph, 3, edges_per_piece=2), enumerate(scores.tolist()))


def test_overlap_aggregates_across_batches(spark):
    sets = {
        "a": set(range(30)),
        "b": set(range(20, 60, 2)),
        "": {58, 99},
        "alone": {100},
    }
    df = table(
        spark, "m long, c string", [(m, name) for name in sets for m in sets[name]] * 2
    )
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
        if sets[a] & sets[b]
    ]
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_rows(compute_category_overlap(df, "m", "c"), expected)


@pytest.mark.parametrize("min_shared", [1, 2])
@pytest.mark.parametrize("ordinary_items", [0, 4, 30, 1000])
def test_similar_items_are_exact_regardless_of_basket_partitioning(
    spark, monkeypatch, ordinary_items, min_shared
):
    monkeypatch.setattr("playtally.operators.similarity.BASKETS_PER_PART", 20)
    rng = random.Random(5)
    items = [f"{rng.choice('aBéｚ🎸')}{n}" for n in range(90)]
    baskets = [
        rng.sample(items[:45], rng.choice([1, 2, 3, 4, 5, 6, 9])) for _ in range(200)
    ]
    baskets += [items, items[20:], rng.sample(items, 50)]
    baskets_by_item = defaultdict(set)
    for basket_id, basket in enumerate(baskets):
        for item in basket:
            baskets_by_item[item].add(basket_id)
    expected = []
    for item, item_baskets in baskets_by_item.items():
        scored = sorted(
            (
                -len(item_baskets & other_baskets) / len(item_baskets | other_baskets),
                other,
                len(item_baskets & other_baskets),
            )
            for other, other_baskets in baskets_by_item.items()
            if other != item and len(item_baskets & other_baskets) >= min_shared
        )
        expected += [
            (item, n + 1, other, k, -j) for n, (j, other, k) in enumerate(scored[:3])
        ]

    df = table(
        spark,
        "basket long, item string",
        [(b, i) for i in baskets_by_item for b in baskets_by_item[i]] * 2,
    )
    limits = {
        "min_shared": min_shared,
        "ordinary_items": ordinary_items,
        "tile_items": 25,
    }
    assert_rows(find_similar_items(df, ["basket"], "item", 3, **limits), expected)


def test_sampling_is_unbiased_with_duplicates_and_independent_of_partitioning(
    spark, tmp_path
):
    values = [0] * 60 + [1] * 3 + [None] + list(range(2, 38))
    source = arrow_table(
        build_schema(g=LONG, v=LONG), itertools.product(range(600), values)
    )
    pq.write_table(source, tmp_path / "rows.parquet", row_group_size=5050)
    df = spark.read.parquet(str(tmp_path))
    sample = rows_of(sample_per_group(df, "g", 10, physical_row_id()))
    assert Counter(group for group, _, _ in sample) == dict.fromkeys(range(600), 10)
    assert {weight for _, _, weight in sample} == {10.0}
    assert all(n <= values.count(value) for (_, value, _), n in Counter(sample).items())
    counts = Counter(value for _, value, _ in sample)
    for value in (0, 1, None, 2):
        expected = 60 * values.count(value)
        assert abs(counts[value] - expected) < 4 * expected**0.5
    assert_rows(sample_per_group(df.repartition(7), "g", 10, physical_row_id()), sample)
