"""Near-duplicate detection using SimHash with pigeonhole blocking.

Text is split into words on ASCII whitespace, with A-Z lowercased. Each shingle of consecutive words
is joined with spaces and hashed with XXH64. A fingerprint bit is set if it is set in more than half
of the shingle hashes. Text shorter than a shingle is treated as a single shingle. Null text and
text with no words have fingerprint 0, which is matched like any other value.

When fingerprints are split into blocks of bits, two that differ in at most d bits differ in at most
d blocks. Candidates are therefore found by joining distinct fingerprints on their blocks, then
verified by Hamming distance (Manku, Jain and Das Sarma, "Detecting near-duplicates for web
crawling", 2007). Buckets are joined as arrays, and large buckets are tiled, so candidate pairs are
never materialized as rows: each task emits only a spanning forest of the edges it finds.
"""

from collections.abc import Iterator
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from playtally.functions.columns import unique_column_name
from playtally.llm.documents import elementwise_udf, row_key, text_bytes
from playtally.operators.components import connected_components, merge_roots
from playtally.operators.joins import skew_safe_join
from playtally.workspace import materialize

SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Use narrower blocks, and match on more of them, until a text is expected to share a bucket with at
# most this many unrelated texts.
TARGET_BUCKET_SIZE = 256
# Maximum fingerprints per tile side, and maximum values compared per batch.
TILE_SIDE = 8192
VALUES_PER_BATCH = 1 << 18


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of non-null UTF-8 bytes as a signed 64-bit integer."""

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shifted = (
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), 2**15):
            bits = np.unpackbits(hashes[start : start + 2**15].view(np.uint8))
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0]

    return elementwise_udf(pa.int64(), compute_simhash)(text)


def block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return signed bit masks such that fingerprints within `max_distance` match on at least one."""
    for num_blocks in range(max_distance + 1, min(2 * max_distance + 2, 65)):
        if num_fingerprints <= TARGET_BUCKET_SIZE * 2 ** (
            64 * (num_blocks - max_distance) / num_blocks
        ):
            break
    bounds = [1 << (64 * block // num_blocks) for block in range(num_blocks + 1)]
    mask_combinations = combinations(
        (high - low for low, high in pairwise(bounds)), num_blocks - max_distance
    )
    return (
        np.array([sum(masks) for masks in mask_combinations], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _build_spanning_forest(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a spanning forest of the left-right pairs within `max_distance` as a 2 x N edge array."""
    offset = 0 if left is right else len(left)
    nodes = left if left is right else np.concatenate([left, right])
    roots = np.arange(len(nodes))
    rows_per_batch = max(1, VALUES_PER_BATCH // len(right))
    for start in range(0, len(left), rows_per_batch):
        is_match = (
            np.bitwise_count(left[start : start + rows_per_batch, None] ^ right)
            <= max_distance
        )
        rows, columns = np.divmod(np.flatnonzero(is_match), len(right))
        roots = merge_roots(roots, rows + start, columns + offset)
    edges = np.stack([nodes, nodes[roots]])
    return edges[:, edges[0] != edges[1]]


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    *,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `max_distance`.

    `fingerprints` must be a materialized DataFrame of distinct `fingerprint` values.
    """

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.empty((2, 0), np.uint64)]
            for left, right, is_diagonal in zip(*batch.columns):
                left = left.values.to_numpy().view(np.uint64)
                right = (
                    left
                    if is_diagonal.as_py()
                    else right.values.to_numpy().view(np.uint64)
                )
                edges.append(_build_spanning_forest(left, right, max_distance))
            yield pa.record_batch(
                list(np.concatenate(edges, axis=1).view(np.int64)), ["a", "b"]
            )

    masks = [
        lit(mask).cast("long")
        for mask in block_masks(max_distance, fingerprints.count())
    ]
    simhash = col("fingerprint")
    part = col("part")
    # Hash collisions are harmless: colliding buckets are just verified together.
    buckets = array(*(xxhash64(mask, simhash.bitwiseAND(mask)) for mask in masks))
    bucketed = fingerprints.select(simhash, explode(buckets).alias("bucket"))
    large_buckets = (
        bucketed.groupBy("bucket")
        .agg(ceil(count("*") / tile_side).alias("parts"))
        .filter(col("parts") > 1)
    )
    bucket_parts = materialize(
        skew_safe_join(bucketed, materialize(large_buckets), "bucket", "left")
        .fillna({"parts": 1})
        .groupBy("bucket", "parts", pmod(xxhash64(simhash), "parts").alias("part"))
        .agg(collect_list(simhash).alias("values"))
        .filter((size("values") > 1) | (col("parts") > 1))
    )
    tile_columns = sequence(part, col("parts") - 1)
    tile_rows = sequence(lit(0), part)
    left = bucket_parts.select("bucket", part, explode(tile_columns), "values")
    right = bucket_parts.select("bucket", explode(tile_rows), part, "values")
    join_keys = ["bucket", "row", "column"]
    return (
        left.toDF(*join_keys, "left")
        .hint("merge")
        .join(right.toDF(*join_keys, "right"), join_keys)
        .select("left", "right", col("row") == col("column"))
        .mapInArrow(verify_candidates, "a long, b long")
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, tile_side: int
) -> DataFrame:
    """Return each document's `row` key, `fingerprint` and connected component label (`group`)."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "a shingle needs a word, and the distance must be from 0 to 63"
        )
    simhash = fingerprint(text_bytes(), shingle_words).alias("fingerprint")
    doc_hashes = materialize(documents.select(row_key().alias("row"), simhash))
    distinct_hashes = materialize(doc_hashes.select("fingerprint").distinct())
    components = connected_components(
        find_near_duplicate_edges(distinct_hashes, max_distance, tile_side=tile_side)
    )
    component_labels = components.select("node", "group_id").toDF(
        "fingerprint", "group"
    )
    return skew_safe_join(
        doc_hashes, materialize(component_labels), "fingerprint", "left"
    ).withColumn("group", coalesce("group", "fingerprint"))


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for each document.

    A component contains all documents transitively connected by fingerprints within `max_distance`.
    Its id is its smallest `doc_id`, which is null only if all of its ids are null. Duplicate rows
    belong to the same component.
    """
    assignments = _assign_components(
        documents, shingle_words, max_distance, tile_side
    ).select("row.doc_id", "fingerprint", "group")
    components = assignments.groupBy("group").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("component_size")
    )
    return skew_safe_join(assignments, components, "group").drop("group")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, preserving all columns.

    The row with the smallest `doc_id` is kept (nulls last). Hashes of the other columns break ties.
    """
    key_col = unique_column_name("row", documents)
    rank_col = unique_column_name("place", documents)
    min_row_key = F.min(struct(col("row.doc_id").isNull(), "row"))["row"]
    assignments = _assign_components(documents, shingle_words, max_distance, TILE_SIDE)
    canonical_keys = (
        assignments.groupBy("group").agg(min_row_key.alias(key_col)).select(key_col)
    )

    # Spark reduces duplicate rows to one per task before the shuffle. The join reuses that
    # shuffle only if both join keys have exactly the same type, including nullability.
    tiebreaker = xxhash64(to_json(struct(documents.drop("text")["*"])))
    duplicate_rank = row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
    return (
        documents.withColumn(
            key_col, row_key().cast(canonical_keys.schema[key_col].dataType)
        )
        .withColumn(rank_col, duplicate_rank)
        .filter(col(rank_col) == 1)
        .join(canonical_keys, key_col)
        .drop(key_col, rank_col)
    )
