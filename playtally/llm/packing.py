"""Pack tokenized documents into training sequences using best-two-fit bin packing.

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then
replaced by the pair of unpacked pieces that best fills the available space, repeating while this
improves utilization (Friesen and Langston, "Analysis of a compound bin packing algorithm", 1991).

Pieces of equal length are interchangeable, so a single global plan is computed from a histogram of
piece lengths. The plan's size depends on the capacity, not the corpus size. Spark then ranks the
pieces within each length and joins them to the plan, so sharding costs no packing efficiency.

Null or empty text yields one piece containing the end id. See `documents` for other edge cases.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    from_json,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from playtally.functions.columns import pushdown_barrier
from playtally.llm.documents import chunked_udf, text_bytes
from playtally.llm.tokenization import TEXT_BATCH_BYTES, token_count, broadcast_encoder
from playtally.workspace import materialize

MAX_SEQUENCE_LENGTH = 4096
SLOT_COLUMNS = (
    "size",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize documents, append `end_id`, and split into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length` and
    `token_ids`. Only a document's last piece can be shorter than `capacity`.
    """
    encoder_factory = broadcast_encoder(documents.sparkSession, tokenizer_file, end_id)
    token_ids = chunked_udf(pa.binary(), encoder_factory, TEXT_BATCH_BYTES)(
        text_bytes()
    )
    pieces = transform(
        sequence(lit(1), octet_length("ids"), lit(4 * capacity)),
        lambda position: substring("ids", position, 4 * capacity),
    )
    return (
        documents.select("doc_id", pushdown_barrier(ids=token_ids))
        .select("doc_id", posexplode(pieces).alias("piece", "token_ids"))
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("long") * capacity).alias("start"),
            token_count("token_ids").alias("length"),
            "token_ids",
        )
    )


def _find_best_length_pair(length_counts: np.ndarray, max_total: int) -> list[int]:
    """Return the available pair with the largest sum up to `max_total`, most balanced on ties."""
    lengths = np.flatnonzero(length_counts[: max_total + 1])
    shorter = lengths[lengths <= max_total // 2][::-1]
    longer = lengths[lengths.searchsorted(max_total - shorter, "right") - 1]
    sums = np.where(
        (longer > shorter) | (length_counts[shorter] > 1), shorter + longer, 0
    )
    return (
        [int(longer[sums.argmax()]), int(shorter[sums.argmax()])] if sums.any() else []
    )


def _fill_sequence(length_counts: np.ndarray) -> list[int]:
    """Select the piece lengths for the next sequence."""
    length_counts, free_space, lengths = (
        length_counts.copy(),
        len(length_counts) - 1,
        [],
    )
    while len(candidates := np.flatnonzero(length_counts[: free_space + 1])):
        length = int(candidates[-1])
        count = min(int(length_counts[length]), free_space // length)
        lengths += [length] * count
        length_counts[length] -= count
        free_space -= length * count
    while free_space and sum(
        pair := _find_best_length_pair(length_counts, free_space + min(lengths))
    ) > (shortest := min(lengths)):
        lengths.remove(shortest)
        lengths += pair
        np.add.at(length_counts, [shortest, *pair], [1, -1, -1])
        free_space -= sum(pair) - shortest
    return lengths


def best_two_fit(length_counts: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Pack a histogram of piece lengths, from 1 up to the capacity `len(length_counts) - 1`.

    Yields each packing pattern (piece count by length) and the number of sequences that use it.
    Each pattern is repeated until it has at least halved the remaining count of one of its lengths,
    so there are at most about capacity * log(capacity) patterns.
    """
    length_counts = length_counts.copy()
    while length_counts.any():
        pattern = Counter(_fill_sequence(length_counts))
        repeats = int(
            min(length_counts[length] // count for length, count in pattern.items())
        )
        for length, count in pattern.items():
            length_counts[length] -= count * repeats
        yield pattern, repeats


def _plan_slots(length_counts: np.ndarray) -> pa.Table:
    """Build a lookup table mapping rank ranges of each piece `size` to sequences and offsets."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, repeats in best_two_fit(length_counts):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += count * repeats
            slots.append(
                (length, first_rank, next_rank[length], count, sequence_id, offset)
            )
            offset += count * length
        sequence_id += repeats
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, 6).T), list(SLOT_COLUMNS)
    )


def _with_rank_per_length(df: DataFrame, length_counts: np.ndarray) -> DataFrame:
    """Add a 0-based `rank` within each `length`.

    A length with n pieces is salted into sqrt(n) window partitions of about sqrt(n) rows each, which
    bounds the sort size. With no hot keys, the window and the join can share one shuffle.
    """
    num_parts = from_json(
        lit(str(np.ceil(np.sqrt(length_counts)).astype(int).tolist())), "array<int>"
    )
    df = df.withColumn("part", pmod("lot", num_parts[col("length").cast("int")]))
    part_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    offsets = df.groupBy("length", "part").count().withColumn("before", part_offset)
    rank_in_part = (
        row_number().over(Window.partitionBy("length", "part").orderBy("lot")) - 1
    )
    return df.join(offsets, ["length", "part"]).withColumn(
        "rank", col("before") + rank_in_part
    )


def pack(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a 0-based `sequence_id` and `offset`, leaving no gaps between pieces.

    Each `length` must be between 1 and `capacity`. Other columns are passed through, so drop
    `token_ids` first if only the assignments are needed. Pieces of equal length, including duplicate
    rows, are assigned distinct positions in hash order.
    """
    spark = pieces.sparkSession
    input_df = pieces.drop("sequence_id", "offset").select(struct("*").alias("given"))
    # The partition id spreads duplicate rows; materializing keeps the salt stable across retries.
    salt = xxhash64("given", spark_partition_id())
    salted_df = materialize(input_df.withColumn("lot", salt), compression="zstd")
    df = salted_df.withColumn("length", col("given.length"))

    length_counts = np.zeros(capacity + 1, np.int64)
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    for length, count in df.groupBy(length_or_zero).count().collect():
        length_counts[length] = count
    if length_counts[0]:
        raise ValueError(
            f"{length_counts[0]} pieces have no length from 1 to {capacity}"
        )

    rank = col("rank")
    in_slot = (rank >= col("first_rank")) & (rank < col("end_rank"))
    slots = broadcast(spark.createDataFrame(_plan_slots(length_counts)))
    rank_in_slot = "(rank - first_rank)"
    assigned_df = _with_rank_per_length(df, length_counts).join(
        slots, (col("length") == col("size")) & in_slot
    )
    return assigned_df.selectExpr(
        "given.*",
        f"first_sequence + {rank_in_slot} DIV per_sequence AS sequence_id",
        f"first_offset + {rank_in_slot} % per_sequence * size AS `offset`",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `token_ids` and per-piece `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
