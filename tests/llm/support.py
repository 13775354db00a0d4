"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from playtally.llm.tokenization import read_tokenizer
from tests.support import table

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal and output columns.
CLASHING_COLUMNS = (
    "row _row _key_0 _dropped _place count bytes fingerprint length start part origin shard ids "
    "document token_ids N_Words failure_bits kept_text removed_spans personal_data notices a.b"
).split()


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = "an be cho da él fi go hu ké lo mi nü pa ri so ta".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (None, generate_text(90, 1)),
    (None, None),
    (5, generate_text(120, 2)),
    (5, generate_text(120, 2)),
    (6, generate_text(80, 3)),
    (6, generate_text(80, 4)),
    (7, "Ünï İ ΟΔΟΣ e\u0301 日本語 🎵\u00a0 a\u3000 b\u2028\nx"),
    (9, "It's 12,5. <|endoftext|>\x00 x  \n\n y "),
    (-8, generate_text(30_000, 5)),
    (2**40, "z" * 20_000),
]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a documents DataFrame with extra columns to test for name collisions."""
    extra_columns = (lit("extra").alias(name) for name in CLASHING_COLUMNS)
    return table(spark, "doc_id long, text string", rows).select("*", *extra_columns)


def read_documents(data_dir: str) -> list[Document]:
    docs_table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(docs_table["doc_id"].to_pylist(), docs_table["text"].to_pylist()))


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(name))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids
