"""Cross-document line deduplication using a sharded minimal perfect hash.

Texts are split on `\\n`. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased;
lines with an empty key are always kept. Keys are counted by their 128-bit hash, once per document.
Each shard of the distinct hashes then gets a perfect hash that indexes a fingerprint array and a
count array, using 12.4 bytes per line. Documents probe those arrays, so the lines themselves are
never shuffled or joined.

Null or empty text counts as one empty line. See `documents` for the other edge cases.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from xxhash import xxh3_128_digest

from playtally.functions.columns import let, unique_column_name
from playtally.llm.arrays import sizes_to_bounds, find_equal_runs
from playtally.llm.documents import (
    join_on_row_key,
    chunked_udf,
    row_key,
    text_bytes,
    valid_utf8_text,
)
from playtally.llm.perfect_hash import PerfectHash
from playtally.operators.joins import skew_safe_join
from playtally.workspace import materialize

LINES_PER_SHARD = 250_000
PROBES_PER_TASK = 1_000_000
BROADCAST_BYTES = 64 << 20

LINE_KEYS_TYPE = pa.list_(
    pa.struct(
        {"route": pa.int64(), "fingerprint": pa.int64(), "lines": pa.list_(pa.int32())}
    )
)
SHARD_SCHEMA = (
    "shard long, total long, level_sizes array<long>, bits binary, fingerprints binary, "
    "counts binary"
)


def _compute_line_keys(texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct line keys as two hash halves and the matching line numbers."""
    digests, line_numbers, key_counts = [], [], []
    for text in texts.to_pylist():
        lines_by_digest = defaultdict(list)
        for line_number, line in enumerate(text.lower().split(b"\n")):
            if key := line.strip():
                lines_by_digest[xxh3_128_digest(key)].append(line_number)
        digests += lines_by_digest
        line_numbers += lines_by_digest.values()
        key_counts.append(len(lines_by_digest))
    hash_halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    keys = pa.StructArray.from_arrays(
        [*hash_halves, pa.array(line_numbers, pa.list_(pa.int32()))],
        fields=list(LINE_KEYS_TYPE.value_type),
    )
    return pa.ListArray.from_arrays(sizes_to_bounds(key_counts), keys)


def _keys_to_hashes(keys: pa.Table | pa.RecordBatch) -> np.ndarray:
    hash_halves = [keys["route"].to_numpy(), keys["fingerprint"].to_numpy()]
    return np.stack(hash_halves, axis=1).view(np.uint64)


def _build_shard(lines: pa.Table) -> pa.Table:
    hashes = _keys_to_hashes(lines)
    counts = lines["count"].to_numpy()
    perfect_hash = PerfectHash.build(hashes)
    slot_order = np.argsort(perfect_hash.slots(hashes))
    shard = {
        "shard": lines["shard"][0].as_py(),
        "total": counts.sum(),
        "level_sizes": perfect_hash.level_sizes,
        "bits": perfect_hash.bits,
        "fingerprints": hashes[slot_order, 1].astype("<u8").tobytes(),
        "counts": np.minimum(counts[slot_order], 2**32 - 1).astype("<u4").tobytes(),
    }
    return pa.Table.from_pylist([shard])


class _Shard:
    """One index shard, deserialized for lookups."""

    def __init__(self, row: dict) -> None:
        self._perfect = PerfectHash(row["level_sizes"], row["bits"])
        self._fingerprints = np.frombuffer(row["fingerprints"], "<u8")
        self._counts = np.frombuffer(row["counts"], "<u4")

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Return the document frequency of each line hash, or 0 if it is not in the shard."""
        slots = self._perfect.slots(hashes)
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == hashes[:, 1])
        return np.where(is_indexed, self._counts[slots], 0)


@dataclass(frozen=True)
class LineIndex:
    """An index of each line's document frequency, materialized with one row per shard."""

    shards: DataFrame
    shard_count: int
    size_in_bytes: int
    unindexed_probes: int

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        *,
        min_count: int = 2,
        lines_per_shard: int = LINES_PER_SHARD,
    ) -> LineIndex:
        """Build the index by counting the documents that contain each line.

        Lines in fewer than `min_count` documents need no slot, since the fingerprint check detects
        their absence. By default this omits lines seen once, which make up most of a corpus.
        """
        keys = documents.select(
            inline(
                chunked_udf(LINE_KEYS_TYPE, lambda: _compute_line_keys)(text_bytes())
            )
        )
        counts = materialize(keys.groupBy("route", "fingerprint").count())
        is_indexed = col("count") >= min_count
        indexed_count, unindexed_probes = counts.agg(
            count_if(is_indexed), F.sum(when(~is_indexed, col("count")))
        ).first()
        shard_count = indexed_count // lines_per_shard + 1
        shards = (
            counts.where(is_indexed)
            .withColumn("shard", pmod("route", lit(shard_count)))
            .groupBy("shard")
            .applyInArrow(_build_shard, SHARD_SCHEMA)
        )
        return cls(
            materialize(shards), shard_count, 13 * indexed_count, unindexed_probes or 0
        )

    def with_frequent_lines(
        self, documents: DataFrame, name: str, min_count: int, broadcast_bytes: int
    ) -> DataFrame:
        """Add column `name` with the zero-based numbers of lines in at least `min_count` documents.

        An index of up to `broadcast_bytes` is broadcast. For a larger index, the line hashes are
        shuffled to its shards. Both strategies give the same result.
        """
        if self.size_in_bytes <= broadcast_bytes:
            return documents.withColumn(name, self._probe_in_place(min_count))
        matches = self._probe_at_shards(documents, min_count).toDF("row", name)
        return join_on_row_key(documents, matches).withColumn(
            name, coalesce(name, array())
        )

    def _probe_in_place(self, min_count: int) -> Column:
        broadcast_shards = self.shards.sparkSession.sparkContext.broadcast(
            self.shards.toArrow().to_pylist()
        )
        shard_count = np.int64(self.shard_count)

        def build_lookup():
            shards = {row["shard"]: _Shard(row) for row in broadcast_shards.value}

            def find_frequent_lines(texts: pa.Array) -> pa.ListArray:
                keys_by_text = _compute_line_keys(texts)
                keys = pa.RecordBatch.from_struct_array(keys_by_text.values)
                hashes = _keys_to_hashes(keys)
                shard_ids = keys["route"].to_numpy() % shard_count
                is_frequent = np.zeros(len(keys), bool)
                shard_order = np.argsort(shard_ids)
                for start, size in zip(*find_equal_runs(shard_ids[shard_order])):
                    key_indices = shard_order[start : start + size]
                    if shard := shards.get(shard_ids[key_indices[0]]):
                        is_frequent[key_indices] = (
                            shard.counts(hashes[key_indices]) >= min_count
                        )
                sizes = keys["lines"].value_lengths().to_numpy() * is_frequent
                return pa.ListArray.from_arrays(
                    sizes_to_bounds(sizes)[keys_by_text.offsets],
                    keys["lines"].filter(is_frequent).flatten(),
                )

            return find_frequent_lines

        return chunked_udf(pa.list_(pa.int32()), build_lookup)(text_bytes())

    def _probe_at_shards(self, documents: DataFrame, min_count: int) -> DataFrame:
        def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
            counts = _Shard(shard.to_pylist()[0]).counts(_keys_to_hashes(probes))
            return (
                probes.select(result_schema.names)
                .filter(counts >= min_count)
                .cast(result_schema)
            )

        # Replicate each shard by its expected probe count to mitigate skew from hot keys.
        expected_probes = col("total") + self.unindexed_probes // self.shard_count
        shards = self.shards.withColumn(
            "copies", ceil(expected_probes / PROBES_PER_TASK)
        )
        replicas = shards.withColumn(
            "copy", explode(sequence(lit(0), col("copies") - 1))
        )
        keys = inline(
            chunked_udf(LINE_KEYS_TYPE, lambda: _compute_line_keys)(text_bytes())
        )
        probes = documents.select(row_key().alias("row"), keys).withColumn(
            "home", pmod("route", lit(self.shard_count))
        )
        probes = (
            skew_safe_join(
                probes, shards.select("shard", "copies").toDF("home", "choices"), "home"
            )
            .withColumn("choice", pmod(xxhash64("row"), "choices"))
            .distinct()
        )
        result_schema = to_arrow_schema(
            probes.select("row", "lines").schema.toNullable()
        )
        return (
            probes.groupBy("home", "choice")
            .cogroup(replicas.groupBy("shard", "copy"))
            .applyInArrow(probe_shard, from_arrow_schema(result_schema))
            .groupBy("row")
            .agg(flatten(collect_list("lines")))
        )


def dedup_lines(
    documents: DataFrame,
    min_documents: int = 10,
    *,
    lines_per_shard: int = LINES_PER_SHARD,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop every line whose key appears in at least `min_documents` documents.

    Adds `n_lines` (before dropping), `n_dropped`, and `kept_text` (the remaining lines joined by
    `\\n`, or empty if none remain). Duplicate rows count as separate documents.
    """
    if min_documents < 1:
        raise ValueError("min_documents starts at 1")
    index = LineIndex.build(
        documents, min_count=min(min_documents, 2), lines_per_shard=lines_per_shard
    )
    dropped_col = unique_column_name("dropped", documents)

    def concat_kept_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), F.size(lines) - 1), dropped_col)
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    lines = split(valid_utf8_text(), "\n")
    output_columns = {
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.size(dropped_col).cast("long"),
        "kept_text": when(
            F.size(dropped_col) > 0, let(lines, concat_kept_lines)
        ).otherwise(valid_utf8_text()),
    }
    annotated = index.with_frequent_lines(
        documents, dropped_col, min_documents, broadcast_bytes
    )
    return annotated.withColumns(output_columns).drop(dropped_col)
