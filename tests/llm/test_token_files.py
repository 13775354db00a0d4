import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from playtally.llm import queries
from playtally.llm.rans import Codec, CorruptBlockError
from playtally.llm.token_files import read_token_files, write_token_files
from playtally.session import overriding
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    read_documents,
)
from tests.support import assert_rows, rows_of

IDS = np.random.default_rng(0).zipf(1.3, 60_001) % 70_000
CODEC = Codec.from_counts(np.bincount(IDS))


@pytest.mark.parametrize("count", [0, 1, 512, 513, 1000, 2049, len(IDS)])
def test_blocks_of_any_size_round_trip(count):
    assert CODEC.decode(CODEC.encode(IDS[:count])).tolist() == IDS[:count].tolist()


def test_single_symbol_block_compresses_to_minimal_size():
    codec = Codec.from_counts(np.array([0, 0, 5000]))
    block = codec.encode(np.full(5000, 2))
    assert len(block) < 200 and codec.decode(block).tolist() == [2] * 5000


def test_encoded_size_is_near_entropy_bound():
    entropy_bytes = -np.log2(np.bincount(IDS)[IDS] / len(IDS)).sum() / 8
    assert len(CODEC.encode(IDS)) < 1.03 * entropy_bytes


def test_corruption_is_detected_and_isolated_by_checkpoints():
    # Flip one bit to simulate a corrupt block.
    corrupted = bytearray(CODEC.encode(IDS))
    corrupted[2000] ^= 1
    with pytest.raises(CorruptBlockError):
        CODEC.decode(bytes(corrupted))
    assert (
        CODEC.decode(bytes(corrupted), 50_000, 50_100).tolist()
        == IDS[50_000:50_100].tolist()
    )


def test_rejects_truncated_blocks_mismatched_codecs_and_unknown_ids():
    block = CODEC.encode(IDS)
    for truncated_size in (10, 100, len(block) - 4):
        with pytest.raises(CorruptBlockError):
            CODEC.decode(block[:truncated_size])
    other_codec = Codec.from_counts(np.array([1, 0, 1]))
    with pytest.raises(CorruptBlockError):
        other_codec.decode(block)
    with pytest.raises(ValueError, match="no frequency"):
        other_codec.encode(np.array([1]))


def test_edge_case_documents_round_trip_in_order_across_shards(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    corpus_df = documents(spark, EDGE_CASE_DOCUMENTS)
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_token_files(
            corpus_df, output_dir, queries.BYTE_TOKENIZER, 0, block_tokens=300
        )
    tokenizer = load_reference_tokenizer(queries.BYTE_TOKENIZER)
    tokens_df = read_token_files(spark, output_dir)
    assert_rows(
        tokens_df.drop("start"),
        [
            (
                doc_id,
                np.array([*reference_token_ids(tokenizer, text), 0], "<u4").tobytes(),
            )
            for doc_id, text in EDGE_CASE_DOCUMENTS
        ],
    )
    rows = rows_of(tokens_df.orderBy("start"))
    doc_ids, offsets, token_ids = zip(*rows)
    assert list(doc_ids) == [*sorted(doc_ids[:-2]), None, None]
    assert list(offsets) == [
        sum(map(len, token_ids[:i])) // 4 for i in range(len(token_ids))
    ]

    files = sorted(tmp_path.glob("tokens/blocks/*/*.parquet"))
    block_offsets = [
        row["start"] for file in files for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 1 and block_offsets == sorted(block_offsets)
    assert_rows(read_token_files(spark, output_dir, offsets[2], offsets[7]), rows[2:7])
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(corpus_df.limit(1), output_dir, queries.BYTE_TOKENIZER, 0)


def test_empty_corpus(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), queries.BYTE_TOKENIZER, 0)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_report_matches_reference_tokenizer(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    tokenizer = load_reference_tokenizer(queries.BYTE_TOKENIZER)
    expected, offset = [], 0
    for doc_id, text in sorted(read_documents(data_dir)):
        token_ids = np.array([*reference_token_ids(tokenizer, text), 0], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_rows(queries.rans_token_files(spark, data_dir), expected)
