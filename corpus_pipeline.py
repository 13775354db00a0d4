"""Pipeline from raw documents to packed training sequences, built on `playtally.llm` operators.

Each stage takes a session, the previous stage's output and the dataset directory. Each result is
persisted before the next stage starts, so losing an executor only recomputes part of one stage.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from playtally.llm.line_dedup import dedup_lines
from playtally.llm.packing import pack
from playtally.llm.pii import redact_personal_data
from playtally.llm.quality import filter_by_policy
from playtally.llm.queries import checksummed_pieces
from playtally.llm.simhash import drop_near_duplicates
from playtally.sources.dataset import Dataset
from playtally.workspace import discarding_steps, new_intermediate_path, store_step


def _updated_text_columns(docs: DataFrame, text: Column) -> dict[str, Column]:
    """Return column updates for a new `text`, including `n_chars` if `docs` has that column."""
    dtypes = dict(docs.dtypes)
    length_update = (
        {"n_chars": length(text).cast(dtypes["n_chars"])} if "n_chars" in dtypes else {}
    )
    return {"text": text, **length_update}


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the latest quality policy, including all empty documents."""
    return filter_by_policy(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents. No document is dropped; null text stays null."""
    nested_docs = docs.select(struct("*").alias("document"), "doc_id", "text")
    updates = _updated_text_columns(
        docs, when(col("text").isNotNull(), col("kept_text"))
    )
    document = col("document")
    for name, value in updates.items():
        document = document.withField(name, value)
    deduplicated = dedup_lines(nested_docs, min_documents=10)
    return deduplicated.select(document.alias("document")).select("document.*")


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace plain or obfuscated PII with placeholders such as `[EMAIL]`."""
    return redact_personal_data(docs).withColumns(
        _updated_text_columns(docs, col("text"))
    )


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all document chunks into 4,096-token sequences, keeping their token ids."""
    packed = pack(checksummed_pieces(docs), capacity=4096)
    return packed.select(*packed.drop("token_ids").columns, "token_ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("pii", personal_data),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all `STAGES` to the dataset's documents, keeping only the final output on disk."""
    docs = Dataset(spark, data_dir).stored("documents")
    previous_path = None
    for _, stage in STAGES:
        output_path = new_intermediate_path(spark)
        with discarding_steps():
            docs = store_step(stage(spark, docs, data_dir), output_path)
        if previous_path:
            previous_path.discard()
        previous_path = output_path
    return docs
