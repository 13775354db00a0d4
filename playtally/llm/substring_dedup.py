"""Exact substring deduplication: remove all long repeated byte strings using suffix arrays.

A *window* is a substring of one document with the minimum match length. A suffix array over the
whole corpus would not fit on one machine, so identical windows are co-located first:

1. Every window has an *anchor*, a content-defined substring (minimizer). Identical windows have
   identical anchors, so windows whose anchor occurs only once are unique and are filtered out.
2. Each remaining anchor is assigned an *owner*, one of the text blocks that contain it. Consecutive
   windows with the same owner form a *passage*. Identical passages are deduplicated and counted.
3. Each owner's passages are suffix-sorted. This makes identical windows adjacent, and adjacent
   windows are compared byte by byte.
4. An owner with too much text is split into parts that are sorted separately. The parts exchange a
   128-bit hash of each distinct window to find windows that are repeated only across parts.

No step truncates or samples the data, and no task holds more than a few megabytes or one document.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_digest, xxh3_128_digest

from playtally.functions.columns import let
from playtally.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    flat,
    iter_chunk_slices,
    concat_ranges,
    runs_from_breaks,
)
from playtally.llm.documents import join_on_row_key, chunked_udf, row_key, text_bytes
from playtally.llm.suffix_array import suffix_arrays
from playtally.operators.joins import skew_safe_join
from playtally.workspace import materialize

MIN_BYTES = 400
# Windows per document block, which is also the maximum per passage.
BLOCK_WINDOWS = 8192
# Bytes of text per suffix array, and per batch of suffix arrays that a task builds together.
PART_BYTES = 128 << 10
SORT_BYTES = 2 << 20

ANCHORS_TYPE = pa.list_(
    pa.struct(
        {
            "anchor": pa.int64(),
            "first": pa.int64(),
            "last": pa.int64(),
            "count": pa.int64(),
        }
    )
)
# A run of repeated windows in a passage.
RUNS_SCHEMA = pa.schema(
    dict.fromkeys(["owner", "passage", "first", "last"], pa.int64())
)
# Each row holds either a run or the distinct windows that a part sends to one `bucket` of its
# owner. A window's offset in `places` is -1 if it is already repeated within the part.
MATCHES_SCHEMA = pa.schema(
    [
        *RUNS_SCHEMA,
        ("bucket", pa.int64()),
        *((name, pa.binary()) for name in ("hashes", "of", "places")),
    ]
)


def _compute_anchors(blocks: pa.Array, window_size: int) -> pa.ListArray:
    """Return each block's window ranges (`first` to `last`) with their anchor hash and `count`.

    The anchor starts at the offset in the window's first half whose next 8 bytes hash lowest.
    """
    data, bounds = flat(blocks)
    text = data.tobytes() + bytes(7)
    num_candidates = max(1, min(window_size // 2, window_size - 7))
    minimizers = np.ndarray(len(data), "<u8", text, strides=(1,)) * HASH_MULTIPLIER
    minimizers &= np.uint64(0xFFFFFFFF << 32)
    minimizers |= np.arange(len(data), dtype=np.uint64)
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    is_run_start = np.ones(len(minimizers), bool)
    np.not_equal(minimizers[1:], minimizers[:-1], out=is_run_start[1:])
    is_run_start[bounds[:-1]] = True
    (firsts,) = is_run_start.nonzero()
    block_idx = bounds.searchsorted(firsts, "right") - 1
    lasts = np.minimum(
        np.append(firsts[1:], len(data)) - 1, bounds[block_idx + 1] - window_size
    )
    firsts, lasts, block_idx = (
        values[firsts <= lasts] for values in (firsts, lasts, block_idx)
    )
    anchor_size = window_size - num_candidates + 1
    offsets = minimizers[firsts].astype(np.uint32).tolist()
    hashes = np.frombuffer(
        b"".join([xxh3_64_digest(text[pos : pos + anchor_size]) for pos in offsets]),
        "<i8",
    )

    # Text with a short period repeats the same anchor, so collapse consecutive duplicates.
    starts, counts = runs_from_breaks(
        (hashes[1:] != hashes[:-1]) | (block_idx[1:] != block_idx[:-1])
    )
    block_idx = block_idx[starts]
    firsts, lasts = (
        firsts[starts] - bounds[block_idx],
        lasts[starts + counts - 1] - bounds[block_idx],
    )
    fields = [hashes[starts], firsts, lasts, counts]
    return pa.ListArray.from_arrays(
        block_idx.searchsorted(np.arange(len(bounds))),
        pa.StructArray.from_arrays(fields, fields=list(ANCHORS_TYPE.value_type)),
    )


def _merge_runs(items: Column, can_merge: Callable[[Column, Column], Column]) -> Column:
    """Return the `head` and `tail` item of each run whose adjacent items satisfy `can_merge`."""

    def find_boundaries(direction: int) -> Column:
        def is_boundary(item: Column, index: Column) -> Column:
            pair = (item, get(items, index + direction))[::direction]
            return ~coalesce(can_merge(*pair), lit(False))

        return F.filter(items, is_boundary)

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda head, tail: struct(head.alias("head"), tail.alias("tail")),
    )


def _extract_passages(documents: DataFrame, window_size: int) -> DataFrame:
    """Return each passage's `owner`, `bytes`, document `row` key and `start` offset."""

    def split_into_blocks(data: Column) -> Column:
        starts = sequence(lit(1), length(data) - window_size + 1, lit(BLOCK_WINDOWS))
        return transform(
            starts, lambda pos: substring(data, pos, BLOCK_WINDOWS + window_size - 1)
        )

    blocks = documents.where(octet_length("text") >= window_size).select(
        row_key().alias("row"), let(text_bytes(), split_into_blocks).alias("blocks")
    )
    blocks = blocks.select("row", posexplode_outer("blocks").alias("block", "bytes"))
    find_anchors = chunked_udf(
        ANCHORS_TYPE,
        lambda: lambda values: _compute_anchors(values, window_size),
        64 << 10,
    )
    anchors = materialize(blocks.select("row", "block", inline(find_anchors("bytes"))))
    owners = (
        anchors.groupBy("anchor")
        .agg(
            F.sum("count").alias("total"),
            F.min(xxhash64("row", "block")).alias("owner"),
        )
        .where(col("total") > 1)
    )
    windows = (
        skew_safe_join(anchors, owners, "anchor")
        .groupBy("row", "block")
        .agg(sort_array(collect_set(struct("first", "last", "owner"))).alias("windows"))
    )
    runs = _merge_runs(
        col("windows"),
        lambda a, b: (a["owner"] == b["owner"]) & (a["last"] + 1 == b["first"]),
    )
    runs = windows.select("row", "block", runs.alias("runs"))
    first = col("head.first").cast("int")
    last = col("tail.last").cast("int")
    return (
        skew_safe_join(blocks, materialize(runs), ["row", "block"], match_nulls=True)
        .select("row", "block", "bytes", inline("runs"))
        .select(
            "row",
            (col("block").cast("long") * BLOCK_WINDOWS + first).alias("start"),
            "head.owner",
            substring("bytes", first + 1, last - first + window_size).alias("bytes"),
        )
        .withColumn("passage", xxhash64("bytes"))
    )


def _find_part_starts(passages: pa.RecordBatch) -> np.ndarray:
    owners = passages["owner"].to_numpy()
    parts = passages["part"].to_numpy()
    return runs_from_breaks((owners[1:] != owners[:-1]) | (parts[1:] != parts[:-1]))[0]


def _rebatch_by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch passages, sorted by part, to about `SORT_BYTES` per batch without splitting a part."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        starts = np.append(_find_part_starts(batch), len(batch))
        *full_chunks, last_chunk = iter_chunk_slices(
            flat(batch["bytes"])[1][starts], SORT_BYTES
        )
        yield from (
            batch[starts[chunk.start] : starts[chunk.stop]] for chunk in full_chunks
        )
        pending = [batch[starts[last_chunk.start] :]]
    yield from pending


def _adjacent_windows_equal(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Return whether the window at each of `offsets` equals the window at the next one."""
    windows = sliding_window_view(data, window_size)
    equal_masks = [np.empty(0, bool)]
    for start in range(0, len(offsets) - 1, 512):
        chunk = windows[offsets[start : start + 513]]
        equal_masks.append((chunk[1:] == chunk[:-1]).all(axis=1))
    return np.concatenate(equal_masks)


def _build_run_columns(
    owners: np.ndarray, passage_ids: np.ndarray, offsets: np.ndarray
) -> dict:
    """Build the `RUNS_SCHEMA` columns from windows sorted by passage and offset."""
    starts, sizes = runs_from_breaks(
        (np.diff(offsets) != 1)
        | (passage_ids[1:] != passage_ids[:-1])
        | (owners[1:] != owners[:-1])
    )
    starts = starts[: len(offsets)]
    sizes = sizes[: len(offsets)]
    columns = (
        owners[starts],
        passage_ids[starts],
        offsets[starts],
        offsets[starts] + sizes - 1,
    )
    return dict(zip(RUNS_SCHEMA.names, columns))


def _build_matches_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    num_rows = len(columns["owner"])
    values = [
        columns.get(field.name, pa.nulls(num_rows, field.type))
        for field in MATCHES_SCHEMA
    ]
    return pa.record_batch(values, MATCHES_SCHEMA)


def _find_matches_in_parts(
    passages: pa.RecordBatch, window_size: int
) -> Iterator[pa.RecordBatch]:
    """Build one suffix array per part and yield the results as `MATCHES_SCHEMA` batches."""
    owners, passage_ids, num_parts, counts = (
        passages[column].to_numpy() for column in ("owner", "passage", "parts", "count")
    )
    data, bounds = flat(passages["bytes"])
    sizes = np.diff(bounds)
    row_by_offset = np.arange(len(sizes), dtype=np.int32).repeat(sizes)
    is_window_start = np.ones(len(data), bool)
    is_window_start[
        concat_ranges(
            bounds[1:] - window_size + 1, np.full(len(sizes), window_size - 1)
        )
    ] = False

    order = suffix_arrays(
        data, np.append(bounds[_find_part_starts(passages)], len(data))
    )
    order = order[is_window_start[order]]
    group_starts, group_sizes = runs_from_breaks(
        ~_adjacent_windows_equal(data, order, window_size)
    )
    is_repeated = is_window_start & (counts > 1)[row_by_offset]
    is_repeated[order[(group_sizes > 1).repeat(group_sizes)]] = True
    (offsets,) = is_repeated.nonzero()
    rows = row_by_offset[offsets]
    yield _build_matches_batch(
        **_build_run_columns(owners[rows], passage_ids[rows], offsets - bounds[rows])
    )

    offsets = np.sort(order[group_starts])
    offsets = offsets[num_parts[row_by_offset[offsets]] > 1]
    if len(offsets):
        text, digests = data.tobytes(), bytearray()
        for pos in memoryview(offsets):
            digests += xxh3_128_digest(text[pos : pos + window_size])
        bucket_hashes, hashes = np.frombuffer(digests, "<i8").reshape(-1, 2).T
        rows = row_by_offset[offsets]
        buckets = bucket_hashes % num_parts[rows]
        bucket_order = np.lexsort((buckets, owners[rows]))
        offsets, rows, buckets, hashes = (
            values[bucket_order] for values in (offsets, rows, buckets, hashes)
        )
        starts, _ = runs_from_breaks(
            (buckets[1:] != buckets[:-1]) | (owners[rows[1:]] != owners[rows[:-1]])
        )
        bucket_bounds = np.append(starts, len(offsets))
        singleton_offsets = np.where(
            is_repeated[offsets], -1, offsets - bounds[rows]
        ).astype("<i2")
        yield _build_matches_batch(
            owner=owners[rows[starts]],
            bucket=buckets[starts],
            hashes=to_binary_array(hashes, bucket_bounds),
            of=to_binary_array(passage_ids[rows], bucket_bounds),
            places=to_binary_array(singleton_offsets, bucket_bounds),
        )


def _find_repeats_across_parts(bucket: pa.Table) -> pa.Table:
    """Return `RUNS_SCHEMA` rows for windows that are unique within a part but occur in another."""
    hashes, passage_ids, offsets = (
        flat(bucket[column].combine_chunks(), dtype)[0]
        for column, dtype in (("hashes", "<i8"), ("of", "<i8"), ("places", "<i2"))
    )
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    (matches,) = ((counts[inverse] > 1) & (offsets >= 0)).nonzero()
    matches = matches[np.lexsort((offsets[matches], passage_ids[matches]))]
    owners = np.full(len(matches), bucket["owner"][0].as_py())
    return pa.table(
        _build_run_columns(
            owners, passage_ids[matches], offsets[matches].astype(np.int64)
        ),
        RUNS_SCHEMA,
    )


def _find_repeated_runs(
    passages: DataFrame, window_size: int, part_bytes: int
) -> DataFrame:
    """Return the runs of repeated windows in all distinct passages as `RUNS_SCHEMA` rows."""

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_part(batches):
            yield from _find_matches_in_parts(batch, window_size)

    distinct_passages = materialize(
        passages.groupBy("owner", "passage", "bytes").count()
    )
    owner_sizes = distinct_passages.groupBy("owner").agg(
        F.sum(length("bytes")).alias("size")
    )
    matches = materialize(
        skew_safe_join(distinct_passages, owner_sizes, "owner")
        .withColumn("parts", ceil(col("size") / part_bytes))
        .withColumn("part", pmod("passage", "parts"))
        .repartition("owner", "part")
        # Batch parts of similar size, since a batch takes as many steps as its largest part.
        .sortWithinPartitions("size", "owner", "part")
        .mapInArrow(find_matches, from_arrow_schema(MATCHES_SCHEMA))
    )
    cross_part_runs = (
        matches.where(col("bucket").isNotNull())
        .groupBy("owner", "bucket")
        .applyInArrow(_find_repeats_across_parts, from_arrow_schema(RUNS_SCHEMA))
    )
    return (
        matches.where(col("bucket").isNull())
        .select(RUNS_SCHEMA.names)
        .union(cross_part_runs)
    )


def find_repeated_spans(
    documents: DataFrame, min_bytes: int = MIN_BYTES, *, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return the `row` key and `removed_spans` of documents with repeats; see `dedup_substrings`."""
    if min_bytes < 1:
        raise ValueError("min_bytes starts at 1")
    passages = materialize(_extract_passages(documents, min_bytes))
    merged_runs = _merge_runs(
        col("runs"), lambda a, b: b["first"] <= a["last"] + min_bytes
    )
    runs = (
        _find_repeated_runs(passages, min_bytes, part_bytes)
        .groupBy("owner", "passage")
        .agg(sort_array(collect_list(struct("first", "last"))).alias("runs"))
        .withColumn("runs", merged_runs)
    )

    def build_span(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), end.alias("end"))

    start = col("start")
    run_span = build_span(
        start + col("head.first"), start + col("tail.last") + min_bytes
    )
    # A document's passages share no windows, so sorting its spans by start also sorts them by end.
    merged_spans = _merge_runs(col("spans"), lambda a, b: b["start"] <= a["end"])
    maximal_spans = transform(
        merged_spans, lambda run: build_span(run["head"]["start"], run["tail"]["end"])
    )
    return materialize(
        skew_safe_join(passages.drop("bytes"), runs, ["owner", "passage"])
        .select("row", "start", inline("runs"))
        .groupBy("row")
        .agg(sort_array(collect_set(run_span)).alias("spans"))
        .select("row", maximal_spans.alias("removed_spans"))
    )


def dedup_substrings(
    documents: DataFrame, min_bytes: int = MIN_BYTES, *, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that occurs more than once in the corpus.

    Text is compared as UTF-8 bytes. All occurrences are removed, including the first, overlapping
    ones and those within a single document, so duplicate rows lose their entire text if it is long
    enough. Matches never cross document boundaries and are computed on the original input, not on
    the text left after removal.

    Adds `removed_spans`, the `start` and `end` of each maximal removed byte range, and
    `kept_bytes`, the concatenated remainder, which may contain partial characters. Text that is
    null or shorter than `min_bytes` has no spans. See `documents` for the other edge cases.
    """
    spans, data = col("removed_spans"), text_bytes()

    def build_gap(start: Column, end: Column) -> Column:
        size = coalesce(end, octet_length("text")) - start
        return struct(
            (start + 1).cast("int").alias("place"), size.cast("int").alias("size")
        )

    def remove_spans(data: Column) -> Column:
        gaps = zip_with(array_prepend(spans["end"], 0), spans["start"], build_gap)
        # Binary/string casts preserve the bytes, and only strings can be joined in linear time.
        segments = transform(
            gaps, lambda gap: substring(data, gap["place"], gap["size"])
        )
        return array_join(segments.cast("array<string>"), "").cast("binary")

    return (
        join_on_row_key(
            documents, find_repeated_spans(documents, min_bytes, part_bytes=part_bytes)
        )
        .withColumn("removed_spans", coalesce(spans, array()))
        .withColumn(
            "kept_bytes",
            when(F.size(spans) > 0, let(data, remove_spans)).otherwise(data),
        )
    )
