"""Tests for the corpus operator CLI. The texts and the email address are synthetic."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from playtally.llm.cli import main
from playtally.llm.queries import BYTE_TOKENIZER
from tests.llm.support import (
    reference_token_ids,
    load_reference_tokenizer,
    generate_text,
)
from tests.support import assert_rows, rows_of, table

FIRST = generate_text(150, 1)
SECOND = generate_text(150, 2)
PASSAGE = generate_text(30, 3)
NOTICE = "Released under the MIT License."
CORPUS = [
    (1, f"{FIRST}.\n{NOTICE}"),
    (2, f"{FIRST}.\n{NOTICE}"),
    (3, f"{SECOND} ({PASSAGE}) or [{PASSAGE}], ann [at] example [dot] org.\n{NOTICE}"),
    (4, None),
]


@pytest.fixture
def command(spark, tmp_path):
    """Provide a helper that runs a command on tables in `tmp_path` and returns the output path."""
    table(spark, "doc_id long, text string", CORPUS).write.parquet(
        str(tmp_path / "corpus")
    )

    def run_command(args, source, output):
        main(
            [
                *args.split(),
                f"--source={tmp_path / source}",
                f"--output={tmp_path / output}",
            ]
        )
        return str(tmp_path / output)

    return run_command


def test_cleaning_commands_can_be_chained(spark, command):
    command("dedup-lines --min-documents 3", "corpus", "lines")
    command("dedup-documents", "lines", "distinct")
    command("dedup-substrings --min-bytes 100", "distinct", "fresh")
    command("redact", "fresh", "redacted")
    cleaned_df = spark.read.parquet(command("filter-quality", "redacted", "good"))
    expected = [(1, f"{FIRST}."), (3, f"{SECOND} () or [], [EMAIL].")]
    assert_rows(cleaned_df.select("doc_id", "text"), expected)


def test_existing_output_is_not_overwritten(spark, tmp_path, command):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        command("redact", "corpus", "corpus")
    assert_rows(spark.read.parquet(str(tmp_path / "corpus")), CORPUS)


def test_ablate_rules_reads_saved_quality_metrics(spark, command):
    command("measure-quality", "corpus", "ledger")
    report_df = spark.read.parquet(command("ablate-rules", "ledger", "report"))
    recovered_df = report_df.filter("policy_version = 1").select("rule", "n_recovered")
    assert_rows(recovered_df, [("too_few_words", 1), ("repeated_phrases", 1)])


def test_scan_licenses_adds_license_families(spark, command):
    scanned_df = spark.read.parquet(command("scan-licenses", "corpus", "scanned"))
    expected = [(doc_id, ["mit"] if text else []) for doc_id, text in CORPUS]
    assert_rows(scanned_df.select("doc_id", "families"), expected)


def test_text_round_trips_through_token_ids_and_token_files(spark, command):
    tokenizer_arg = f"--tokenizer {BYTE_TOKENIZER}"
    eos_token = load_reference_tokenizer(BYTE_TOKENIZER).decode(
        [0], skip_special_tokens=False
    )
    command(f"encode {tokenizer_arg}", "corpus", "ids")
    command(f"write-tokens {tokenizer_arg} --end-id 0", "corpus", "files")
    command("read-tokens", "files", "unpacked")
    for source, suffix in (("ids", ""), ("unpacked", eos_token)):
        decoded_df = spark.read.parquet(
            command(f"decode {tokenizer_arg}", source, f"{source}-text")
        )
        expected = [(doc_id, (text or "") + suffix) for doc_id, text in CORPUS]
        assert_rows(decoded_df.select("doc_id", "text"), expected)


def test_packing_preserves_all_tokens(spark, command):
    args = f"pack --tokenizer {BYTE_TOKENIZER} --end-id 0 --capacity 128"
    rows = rows_of(
        spark.read.parquet(command(args, "corpus", "packed")).select("token_ids")
    )
    sequences = [np.frombuffer(ids, "<u4") for (ids,) in rows]
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    expected = [
        token
        for _, text in CORPUS
        for token in (*reference_token_ids(tokenizer, text), 0)
    ]
    assert sorted(np.concatenate(sequences)) == sorted(expected)
    assert max(map(len, sequences)) <= 128


def test_search_accepts_external_query_vectors(spark, tmp_path, command):
    tables = {
        "vectors": [(1, [1.0, 0.0]), (2, [0.0, 2.0])],
        "queries": [(9, [0.0, 3.0])],
    }
    for name, rows in tables.items():
        vectors_df = table(spark, "vec_id long, embedding array<float>", rows)
        vectors_df.write.parquet(str(tmp_path / name))
    output_path = command(
        f"search --count 1 --queries {tmp_path}/queries", "vectors", "found"
    )
    assert_rows(spark.read.parquet(output_path), [(9, 1, 2, 6.0)])
