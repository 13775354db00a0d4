"""Summary queries that run the corpus operators on a dataset's `documents` and `embeddings`.

Text and token ids are reported as checksums so that two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from playtally.llm import bpe, licenses, packing, pii, quality, simhash, token_files
from playtally.llm.line_dedup import dedup_lines
from playtally.llm.neighbours import VectorIndex
from playtally.llm.substring_dedup import dedup_substrings
from playtally.llm.tokenization import token_count
from playtally.sources.dataset import Dataset
from playtally.workspace import scratch_path

# File names relative to TOKENIZER_DIR.
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _load_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Dataset(spark, sf_dir).stored("documents").select("doc_id", "text")


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as comma-separated `label:start:end` entries."""
    return array_join(
        transform(
            spans,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
        ",",
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and report per-document statistics."""
    num_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return dedup_substrings(_load_documents(spark, sf_dir), min_bytes=400).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def checksummed_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces of up to 4,096 tokens and add an `ids_crc32` checksum."""
    pieces = packing.tokenize_and_split(
        documents, WORD_TOKENIZER, end_id=1, capacity=4096
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def best_two_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack pieces into 4,096-token sequences and return each piece's sequence and offset."""
    pieces = checksummed_pieces(_load_documents(spark, sf_dir))
    return packing.pack(pieces.drop("token_ids"), capacity=4096)


def rans_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token files to the shared workspace, read them back, and report counts and checksums."""
    output_dir = scratch_path(spark, "tokens")
    token_files.write_token_files(
        _load_documents(spark, sf_dir), output_dir, BYTE_TOKENIZER, end_id=0
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        token_count("token_ids").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def multi_index_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each `vec_id` divisible by 20."""
    index = VectorIndex.build(Dataset(spark, sf_dir).stored("embeddings"))
    neighbours = index.search(index.rows.filter(col("vec_id") % 20 == 0), count=20)
    return neighbours.select("query_id", "rank", "vec_id", "score")


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and cluster at Hamming distance <= 4."""
    clusters = simhash.find_near_duplicates(
        _load_documents(spark, sf_dir), shingle_words=4, max_distance=4
    )
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the PII detected in each document.

    The per-kind counts and `base_sha256` cover only unobfuscated matches. `spans` also includes
    the `n_disguised` obfuscated matches.
    """
    spans = col("personal_data")
    plain_spans = F.filter(spans, lambda span: ~span["disguised"])

    def count_plain_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return pii.find_personal_data(_load_documents(spark, sf_dir)).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in pii.DETECTORS),
        sha2(_format_spans(plain_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(spans, "kind").alias("spans"),
        (size(spans) - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def perfect_hash_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents and report per-document statistics."""
    return dedup_lines(_load_documents(spark, sf_dir), min_documents=10).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def speculative_bpe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the token count and checksums of a BPE encode/decode round trip per document."""
    return bpe.round_trip(_load_documents(spark, sf_dir), WORD_TOKENIZER).select(
        "doc_id",
        token_count("token_ids").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def quality_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's metrics, failure bits and results under the base and latest policies."""
    evaluated_df = quality.apply_policy(
        quality.write_quality_metrics(_load_documents(spark, sf_dir))
    )
    return evaluated_df.select(
        "doc_id",
        *quality.METRICS[:5],
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "policy_version",
        "failure_bits",
        "failed_rules",
        *quality.METRICS[5:],
    )


def quality_rule_ablations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the documents and words recovered by removing each rule from each policy."""
    return quality.compute_rule_ablations(
        quality.write_quality_metrics(_load_documents(spark, sf_dir))
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's license families, notice spans and minimum confidence scores."""
    documents = _load_documents(spark, sf_dir)
    scanned_df = licenses.scan_licenses(
        documents, licenses.train_license_model(documents)
    )
    return scanned_df.select(
        "doc_id",
        array_join("families", ",").alias("families"),
        size("notices").cast("long").alias("n_notices"),
        _format_spans(col("notices"), "family").alias("spans"),
        array_min("notices.probability").alias("probability"),
        array_min("notices.similarity").alias("template_similarity"),
    )
