"""Approximate maximum inner product search using multi-index hashing.

Each vector is quantized to a learned binary code, which is split into substrings with one hash
table per substring. By the pigeonhole principle, a code within a given Hamming radius of a query is
within a proportionally smaller radius on at least one substring. Probing those buckets finds all
such codes, and their vectors are then reranked exactly (Norouzi, Punjani and Fleet, "Fast exact
search in Hamming space with multi-index hashing", 2014). Hash tables are partitioned into cells by
substring prefix, and a query is shuffled only to the cells it needs to probe.

Input DataFrames need `vec_id` and `embedding`; other columns are ignored. Rows are dropped if the
id or vector is null, or if the vector is all zeros or contains a null or non-finite value. Shorter
vectors are zero-padded. Rows are not deduplicated, so duplicates can match each other. Ties are
broken by ascending id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    concat,
    desc,
    exists,
    explode,
    forall,
    from_json,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from playtally.functions.columns import pushdown_barrier
from playtally.llm.arrays import sizes_to_bounds, concat_ranges
from playtally.llm.binary_codes import (
    Quantizer,
    Substring,
    bit_flip_masks,
    pigeonhole_radii,
    split_code,
)
from playtally.llm.samples import bounded_sample
from playtally.operators.joins import skew_safe_join
from playtally.operators.ordering import top_per_group
from playtally.schemas import DOUBLE, LONG, build_schema
from playtally.workspace import materialize

INDEX_COLUMNS = ("vec_id", "embedding", "code", "serial")
TRAINING_ROWS = 10_000
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.97
# Target bytes of vector data per task, for each side of the cogroup.
BLOCK_BYTES = 16 << 20

# Takes a hash table index, query codes and row codes; yields candidate row indices per query.
Retriever = Callable[[int, np.ndarray, np.ndarray], Iterable[np.ndarray]]


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    is_nonzero = exists("embedding", lambda value: value != 0)
    return embeddings.select("vec_id", "embedding").filter(
        isnotnull("vec_id") & is_finite & is_nonzero
    )


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padded or truncated to `dim` columns."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), sizes.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _quantize_embedding(quantizer: Quantizer) -> Column:
    @arrow_udf(LONG)
    def quantize(vectors: pa.Array) -> pa.Array:
        return pa.array(
            quantizer.codes(_to_matrix(vectors, len(quantizer.centre))).view(np.int64)
        )

    return quantize("embedding")


def _rank_in_cells(
    queries: DataFrame, rows: DataFrame, retrieve: Retriever, count: int, dim: int
) -> DataFrame:
    """Return the top `count` candidates per query across its (`table`, `prefix`) cells.

    Cells with too many rows or queries are salted into a grid of smaller blocks.
    """

    def rank_block(key: tuple, queries: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("vec_id", "ascending"), ("serial", "ascending")])
        query_codes, row_codes = (
            side["code"].to_numpy().view(np.uint64) for side in (queries, rows)
        )
        query_vectors, row_vectors = (
            _to_matrix(side["embedding"].combine_chunks(), dim)
            for side in (queries, rows)
        )
        row_serials = rows["serial"].to_numpy()
        query_serials = queries["serial"].to_numpy()
        matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for query_idx, candidates in enumerate(
            retrieve(key[0].as_py(), query_codes, row_codes)
        ):
            candidates = candidates[row_serials[candidates] != query_serials[query_idx]]
            scores = np.einsum(
                "ij,j->i", row_vectors[candidates], query_vectors[query_idx]
            )
            min_score = (
                np.partition(scores, -count)[-count] if len(scores) > count else -np.inf
            )
            candidates = candidates[scores >= min_score]
            scores = scores[scores >= min_score]
            top_k = np.lexsort((candidates, -scores))[:count]
            matches.append(
                (np.full(len(top_k), query_idx), candidates[top_k], scores[top_k])
            )
        query_idx, row_idx, score = map(np.concatenate, zip(*matches))
        return pa.table(
            {
                "query": query_serials[query_idx],
                "query_id": queries["vec_id"].take(query_idx),
                "serial": row_serials[row_idx],
                "vec_id": rows["vec_id"].take(row_idx),
                "score": score,
                "distance": np.bitwise_count(
                    query_codes[query_idx] ^ row_codes[row_idx]
                ).astype(np.int64),
            }
        )

    cell_keys = ["table", "prefix"]
    block_keys = ["table", "prefix", "query_part", "row_part"]
    num_parts = ceil(F.count("*") * 8 * dim / BLOCK_BYTES)
    grid_sizes = materialize(
        queries.groupBy(cell_keys)
        .agg(num_parts.alias("query_parts"))
        .join(rows.groupBy(cell_keys).agg(num_parts.alias("row_parts")), cell_keys)
    )

    def group_by_block(df: DataFrame, side: str, other_side: str):
        other_parts = sequence(lit(0), col(f"{other_side}_parts") - 1)
        return (
            skew_safe_join(df, grid_sizes, cell_keys)
            .withColumn(f"{side}_part", pmod(xxhash64("serial"), f"{side}_parts"))
            .withColumn(f"{other_side}_part", explode(other_parts))
            .select([col(name).alias(name) for name in (*block_keys, *INDEX_COLUMNS)])
            .groupBy(block_keys)
        )

    schema = build_schema(
        query=LONG,
        query_id=queries.schema["vec_id"].dataType,
        serial=LONG,
        vec_id=rows.schema["vec_id"].dataType,
        score=DOUBLE,
        distance=LONG,
    )
    blocks = group_by_block(queries, "query", "row").cogroup(
        group_by_block(rows, "row", "query")
    )
    block_matches = blocks.applyInArrow(rank_block, schema)
    return top_per_group(
        block_matches, ["query"], [desc("score"), "vec_id", "serial"], count
    )


@dataclass(frozen=True)
class VectorIndex:
    """A materialized index of valid vectors, with `vec_id`, `embedding`, `code` and `serial`.

    Search methods take `queries` with the same columns: either a subset of `rows` (self-matches
    are excluded) or the output of `queries_from`.
    """

    rows: DataFrame
    size: int
    quantizer: Quantizer

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        *,
        bits: int = 64,
        training_rows: int = TRAINING_ROWS,
    ) -> VectorIndex:
        """Fit a quantizer of up to 64 `bits` on at most `training_rows` rows and encode all rows."""
        if not 1 <= bits <= 64:
            raise ValueError("a code has 1 to 64 bits")
        valid_df = _filter_valid_embeddings(embeddings)
        size, dim = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        sample = bounded_sample(
            valid_df, xxhash64("vec_id", "embedding"), training_rows
        ).toArrow()
        quantizer = Quantizer.fit(
            _to_matrix(sample["embedding"].combine_chunks(), dim or 1), bits
        )
        columns = {
            "code": _quantize_embedding(quantizer),
            "serial": monotonically_increasing_id(),
        }
        return cls(materialize(valid_df.withColumns(columns)), size, quantizer)

    @property
    def _width(self) -> int:
        return len(self.quantizer.centre)

    def queries_from(self, embeddings: DataFrame) -> DataFrame:
        """Build queries from vectors that are not in the index."""
        columns = {
            "code": _quantize_embedding(self.quantizer),
            "serial": -1 - monotonically_increasing_id(),
        }
        return materialize(_filter_valid_embeddings(embeddings).withColumns(columns))

    def exact_search(self, queries: DataFrame, count: int) -> DataFrame:
        """Run a blockwise brute-force version of `search`; intended for small query sets."""
        single_cell = pushdown_barrier(table=lit(0), prefix=lit(0))
        return _rank_in_cells(
            queries.select("*", single_cell),
            self.rows.select("*", single_cell),
            lambda table, query_codes, row_codes: (
                np.arange(len(row_codes)) for _ in query_codes
            ),
            count,
            self._width,
        )

    def search_within(self, queries: DataFrame, count: int, radius: int) -> DataFrame:
        """Like `search`, but rank exactly the rows within Hamming distance `radius` of each query."""
        substrings = split_code(self.quantizer.bits, self.size)
        radii = pigeonhole_radii(radius, len(substrings))
        num_cells = -(-self.size * 8 * self._width // BLOCK_BYTES)
        prefix_bits = min(
            max(num_cells - 1, 0).bit_length(),
            *(substring.width for substring in substrings),
        )

        def probe(
            table: int, query_codes: np.ndarray, row_codes: np.ndarray
        ) -> Iterator[np.ndarray]:
            suffix = Substring(
                substrings[table].shift, substrings[table].width - prefix_bits
            )
            prefix = Substring(suffix.shift + suffix.width, prefix_bits)
            sort_order = np.argsort(suffix.of(row_codes))
            bucket_sizes = np.bincount(
                suffix.of(row_codes), minlength=1 << suffix.width
            )
            bucket_starts = sizes_to_bounds(bucket_sizes)
            masks = bit_flip_masks(suffix.width, radii[table])
            weights = np.bitwise_count(masks).astype(int)
            for code in query_codes:
                prefix_distance = int(
                    np.bitwise_count(prefix.of(row_codes[:1] ^ code)).sum()
                )
                buckets = (
                    suffix.of(code)
                    ^ masks[: weights.searchsorted(radii[table] - prefix_distance + 1)]
                )
                candidates = sort_order[
                    concat_ranges(bucket_starts[buckets], bucket_sizes[buckets])
                ]
                candidates = candidates[
                    np.bitwise_count(row_codes[candidates] ^ code) <= radius
                ]
                # Deduplicate across hash tables: only the first matching table emits a row.
                for previous, previous_radius in zip(substrings[:table], radii):
                    candidates = candidates[
                        np.bitwise_count(previous.of(row_codes[candidates] ^ code))
                        > previous_radius
                    ]
                yield candidates

        def explode_to_cells(df: DataFrame, probe_radii: list[int]) -> DataFrame:
            def build_cell_keys(table: int) -> Column:
                prefix_shift = (
                    substrings[table].shift + substrings[table].width - prefix_bits
                )
                prefix = shiftrightunsigned("code", prefix_shift).bitwiseAND(
                    (1 << prefix_bits) - 1
                )
                masks_json = lit(
                    str(bit_flip_masks(prefix_bits, probe_radii[table]).tolist())
                )
                return transform(
                    from_json(masks_json, "array<long>"),
                    lambda mask: struct(
                        lit(table).alias("table"),
                        prefix.bitwiseXOR(mask).alias("prefix"),
                    ),
                )

            probed_tables = (
                table for table, probe_radius in enumerate(radii) if probe_radius >= 0
            )
            return df.select("*", inline(concat(*map(build_cell_keys, probed_tables))))

        rows = explode_to_cells(self.rows, [0] * len(radii))
        return _rank_in_cells(
            explode_to_cells(queries, radii), rows, probe, count, self._width
        )

    def recall_by_radius(
        self, queries: DataFrame, count: int, sample_size: int = CALIBRATION_QUERIES
    ) -> np.ndarray:
        """Estimate recall at each radius against brute force on at most `sample_size` queries."""
        sampled_queries = materialize(
            bounded_sample(queries, xxhash64("vec_id", "code"), sample_size)
        )
        histogram = np.zeros(self.quantizer.bits + 1)
        for distance, row_count in (
            self.exact_search(sampled_queries, count)
            .groupBy("distance")
            .count()
            .collect()
        ):
            histogram[distance] = row_count
        histogram[-1] += not histogram.any()
        return histogram.cumsum() / histogram.sum()

    def search(
        self,
        queries: DataFrame,
        count: int,
        target_recall: float = TARGET_RECALL,
        sample_size: int = CALIBRATION_QUERIES,
    ) -> DataFrame:
        """Find `count` approximate nearest neighbours per query, or all rows if there are fewer.

        Starts at the smallest radius that meets `target_recall` in `recall_by_radius`, and widens it
        for queries with too few matches. Returns `query_id`, `rank` (1-based), `vec_id`, the inner
        product as `score`, the Hamming `distance`, and the internal row ids `query` and `serial`.
        """
        radius = int(
            self.recall_by_radius(queries, count, sample_size).searchsorted(
                target_recall
            )
        )
        expected_count = least(lit(count), self.size - (col("query") >= 0).cast("long"))
        results, step = [], 4
        while True:
            matches = materialize(self.search_within(queries, count, radius))
            completed = matches.filter(col("rank") == expected_count).select("query")
            queries = materialize(
                skew_safe_join(queries, completed.toDF("serial"), "serial", "left_anti")
            )
            if radius >= self.quantizer.bits or queries.isEmpty():
                return reduce(DataFrame.unionByName, results, matches)
            results.append(skew_safe_join(matches, completed, "query", "left_semi"))
            radius, step = radius + step, 4 * step
