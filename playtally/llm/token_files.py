"""Write a corpus as a single entropy-coded stream of token ids and read it back in parallel.

Documents are stored in ascending `doc_id` order, with nulls last and ties broken by a hash of the
text. Duplicate rows are preserved. Null or empty text is encoded as just the end-of-document id.
Other columns are not stored. The output directory has the following layout:

    frequencies/           frequency table shared by all blocks: token_id, frequency
    blocks/shard=000000/   one row per block: start, end, doc_ids, lengths, payload

Each payload is a `rans` block of whole documents, covering stream offsets `[start, end)`.
Uncompressed Parquet is used only as a container, so that Spark handles commits, retries, file
splitting and data skipping on any storage backend.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    asc_nulls_last,
    broadcast,
    col,
    format_string,
    inline,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType

from playtally.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    flat,
    iter_chunk_slices,
)
from playtally.llm.documents import text_bytes
from playtally.llm.rans import Codec
from playtally.llm.tokenization import (
    TEXT_BATCH_BYTES,
    TOKEN_ID_DTYPE,
    broadcast_encoder,
)
from playtally.operators.joins import skew_safe_join
from playtally.schemas import INT, LONG, build_schema
from playtally.workspace import discarding_steps, materialize

TOKENS_PER_BLOCK = 1 << 20
# Rows can be megabytes each, so the writer must check the row group size after every row.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _build_uncompressed_blocks(
    documents: DataFrame, tokenizer_path: str, end_id: int, block_tokens: int
) -> DataFrame:
    """Sort and tokenize documents into blocks, each with a `shard` and an `offset` in that shard.

    Blocks are dictionary-encoded: `ids` holds the distinct token ids, `counts` their occurrence
    counts, and `codes` the indices into `ids`.
    """
    load_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path, end_id)

    def iter_blocks(
        batch: pa.RecordBatch, token_ids: pa.Array, offset: int
    ) -> Iterator[dict]:
        for block in iter_chunk_slices(
            flat(token_ids, TOKEN_ID_DTYPE)[1], block_tokens
        ):
            ids, bounds = flat(token_ids[block], TOKEN_ID_DTYPE)
            counts = np.bincount(ids)
            (distinct_ids,) = counts.nonzero()
            codes = (np.cumsum(counts > 0) - 1).astype(
                np.min_scalar_type(len(distinct_ids))
            )[ids]
            yield {
                "shard": batch["shard"][:1],
                "offset": [offset],
                "doc_ids": _to_single_list_array(batch["doc_id"][block]),
                "lengths": _to_single_list_array(np.diff(bounds)),
                "ids": _to_single_list_array(distinct_ids),
                "counts": _to_single_list_array(counts[distinct_ids]),
                "codes": [codes.tobytes()],
            }
            offset += len(ids)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, offset = load_encoder(), 0
        for batch in batches:
            for chunk in iter_chunk_slices(flat(batch["text"])[1], TEXT_BATCH_BYTES):
                token_ids = encode(batch["text"][chunk])
                yield from map(
                    pa.record_batch, iter_blocks(batch[chunk], token_ids, offset)
                )
                offset += len(flat(token_ids, TOKEN_ID_DTYPE)[0])

    long_array_type = ArrayType(LONG)
    schema = build_schema(
        shard=INT,
        offset=LONG,
        doc_ids=ArrayType(documents.select("doc_id").schema[0].dataType),
        lengths=long_array_type,
        ids=long_array_type,
        counts=long_array_type,
        codes=BinaryType(),
    )
    # Also sort by source partition so that a long run of duplicate rows can span several shards.
    return (
        documents.select("doc_id", text_bytes(), xxhash64("text"), spark_partition_id())
        .toDF("doc_id", "text", "text_hash", "origin")
        .orderBy(asc_nulls_last("doc_id"), "text_hash", "origin")
        .select("doc_id", "text", spark_partition_id().alias("shard"))
        .mapInArrow(tokenize, schema)
    )


def _build_global_codec(blocks: DataFrame) -> Codec:
    """Build a codec from exact token counts across all blocks, collecting one row per token id."""
    token_counts = (
        blocks.select(inline(arrays_zip("ids", "counts"))).groupBy("ids").sum("counts")
    )
    ids, totals = (column.to_numpy() for column in token_counts.toArrow().columns)
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals
    return Codec.from_counts(counts)


def _with_global_offsets(blocks: DataFrame) -> DataFrame:
    """Add each block's global `start` and `end` offsets, computed from per-shard token totals."""
    block_size = aggregate(
        "counts", lit(0).cast("long"), lambda total, count: total + count
    )
    shards = (
        blocks.groupBy("shard")
        .agg(F.sum(block_size).alias("size"))
        .toArrow()
        .sort_by("shard")
    )
    shard_offsets = pa.table(
        {
            "shard": shards["shard"],
            "base": sizes_to_bounds(shards["size"].to_numpy())[:-1],
        }
    )
    start = col("base") + col("offset")
    joined = skew_safe_join(
        blocks, broadcast(blocks.sparkSession.createDataFrame(shard_offsets)), "shard"
    )
    return joined.withColumns({"start": start, "end": start + block_size})


@discarding_steps()
def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    block_tokens: int = TOKENS_PER_BLOCK,
) -> None:
    """Tokenize documents using `tokenizer_path`, append `end_id` to each, and write them to `path`.

    The directory must not already contain token files. The frequency table is written last, so the
    output of an interrupted write cannot be read.
    """
    blocks = _build_uncompressed_blocks(documents, tokenizer_path, end_id, block_tokens)
    blocks = materialize(blocks, compression="zstd", **LARGE_ROW_PARQUET_OPTIONS)
    codec = _build_global_codec(blocks)
    metadata_cols = ["shard", "start", "end", "doc_ids", "lengths"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids = batch["ids"][row].values.to_numpy().astype(TOKEN_ID_DTYPE)
                codes = np.frombuffer(
                    batch["codes"][row].as_buffer(), np.min_scalar_type(len(ids))
                )
                payload = pa.array([codec.encode(ids[codes])])
                yield batch.select(metadata_cols)[row : row + 1].append_column(
                    "payload", payload
                )

    blocks_with_offsets = _with_global_offsets(blocks).select(
        *metadata_cols, "ids", "codes"
    )
    schema = build_schema(
        blocks_with_offsets.select(metadata_cols).schema.toNullable(),
        payload=BinaryType(),
    )
    (
        blocks_with_offsets.mapInArrow(encode, schema)
        .withColumn("shard", format_string("%06d", "shard"))
        .sortWithinPartitions("shard", "start")
        .write.options(compression="none", **LARGE_ROW_PARQUET_OPTIONS)
        .partitionBy("shard")
        .parquet(f"{path}/blocks")
    )
    (ids,) = codec.frequencies.nonzero()
    frequency_table = pa.table(
        {"token_id": ids, "frequency": codec.frequencies[ids].astype(np.int64)}
    )
    # An all-null column records the `doc_id` type, which can't be inferred if there are no blocks.
    null_doc_id = lit(None).cast(schema["doc_ids"].dataType.elementType)
    frequencies = documents.sparkSession.createDataFrame(frequency_table).withColumn(
        "doc_id", null_doc_id
    )
    frequencies.coalesce(1).write.parquet(f"{path}/frequencies")


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, end: int = 2**63 - 1
) -> DataFrame:
    """Read the `doc_id`, `start` and `token_ids` of documents that begin in `[start, end)`.

    Blocks and checkpoints outside that range are skipped. A corrupt block fails the job.
    """
    frequency_table = spark.read.parquet(f"{path}/frequencies")
    ids, values = (
        column.to_numpy() for column in frequency_table.drop("doc_id").toArrow().columns
    )
    frequencies = np.zeros(ids.max() + 1, np.int64)
    frequencies[ids] = values

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(frequencies)
        for batch in batches:
            for block_start, doc_ids, lengths, payload in zip(*batch.columns):
                bounds = sizes_to_bounds(lengths.values.to_numpy())
                first, last = (block_start.as_py() + bounds[:-1]).searchsorted(
                    [start, end]
                )
                bounds = bounds[first : last + 1]
                decoded = codec.decode(payload.as_py(), int(bounds[0]), int(bounds[-1]))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values[first:last],
                        "start": block_start.as_py() + bounds[:-1],
                        "token_ids": to_binary_array(decoded, bounds - bounds[0]),
                    }
                )

    doc_id_type = frequency_table.schema["doc_id"].dataType
    block_schema = build_schema(
        start=LONG,
        end=LONG,
        doc_ids=ArrayType(doc_id_type),
        lengths=ArrayType(LONG),
        payload=BinaryType(),
    )
    return (
        spark.read.schema(block_schema)
        .parquet(f"{path}/blocks")
        .filter((col("end") > start) & (col("start") < end))
        .select("start", "doc_ids", "lengths", "payload")
        .mapInArrow(
            decode, build_schema(doc_id=doc_id_type, start=LONG, token_ids=BinaryType())
        )
    )
