"""The command line of the corpus operators: `python -m playtally.llm <command>`.

Every command reads `--source` and writes Parquet to `--output`, which must not exist yet. Those
that clean documents write documents again, so one command's output can be the next one's source.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, make_valid_utf8, when

from playtally.llm import (
    bpe,
    licenses,
    neighbours,
    packing,
    pii,
    quality,
    simhash,
    token_files,
)
from playtally.llm.line_dedup import dedup_lines
from playtally.llm.substring_dedup import MIN_BYTES, dedup_substrings
from playtally.session import build_session
from playtally.workspace import discarding_steps

_POLICIES = {policy.version: policy for policy in quality.POLICIES}


def _measure_quality(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the ledger: each document's measurements and the bits of the rules that it fails."""
    quality.write_quality_metrics(spark.read.parquet(args.source), args.output)


def _ablate_rules(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """From a ledger, report what each policy would gain by giving up each of its rules."""
    return quality.compute_rule_ablations(spark.read.parquet(args.source))


def _filter_quality(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep the documents that pass a quality policy."""
    return quality.filter_by_policy(
        spark.read.parquet(args.source), _POLICIES[args.policy]
    )


def _dedup_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop the lines that many documents share; adds `n_lines` and `n_dropped`."""
    cleaned = dedup_lines(spark.read.parquet(args.source), args.min_documents)
    text = when(isnotnull("text"), col("kept_text"))
    return cleaned.withColumn("text", text).drop("kept_text")


def _dedup_substrings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Remove long repeated strings; adds `removed_spans`. A cut character becomes U+FFFD."""
    cleaned = dedup_substrings(spark.read.parquet(args.source), args.min_bytes)
    text = when(isnotnull("text"), make_valid_utf8(col("kept_bytes").cast("string")))
    return cleaned.withColumn("text", text).drop("kept_bytes")


def _dedup_documents(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    documents = spark.read.parquet(args.source)
    return simhash.drop_near_duplicates(
        documents, args.shingle_words, args.max_distance
    )


def _redact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace personal data, plain or disguised, by marks such as [EMAIL]."""
    return pii.redact_personal_data(spark.read.parquet(args.source))


def _scan_licenses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add each document's licence `notices` and `families`."""
    documents = spark.read.parquet(args.source)
    labelled = spark.read.parquet(args.labelled) if args.labelled else None
    model = licenses.train_license_model(
        documents, labelled, training_rows=args.training_rows
    )
    return licenses.scan_licenses(documents, model)


def _encode(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace each `text` by its BPE `token_ids`."""
    return bpe.encode_documents(spark.read.parquet(args.source), args.tokenizer).drop(
        "text"
    )


def _decode(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace `token_ids` by their `text`."""
    decoded = bpe.decode_documents(spark.read.parquet(args.source), args.tokenizer)
    return decoded.withColumn("text", col("decoded_text")).drop(
        "token_ids", "decoded_text"
    )


def _pack(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    documents = spark.read.parquet(args.source)
    pieces = packing.tokenize_and_split(
        documents, args.tokenizer, args.end_id, args.capacity
    )
    return packing.assemble_sequences(packing.pack(pieces, args.capacity))


def _write_tokens(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tokenize the documents into compressed token files, in the order of their ids."""
    documents = spark.read.parquet(args.source)
    token_files.write_token_files(documents, args.output, args.tokenizer, args.end_id)


def _read_tokens(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Unpack token files into each document's `start` and `token_ids`, checking every block."""
    return token_files.read_token_files(spark, args.source)


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find the embeddings with the largest inner products for each vector in --queries."""
    index = neighbours.VectorIndex.build(spark.read.parquet(args.source))
    queries = index.queries_from(spark.read.parquet(args.queries))
    found = index.search(queries, args.count, args.target_recall)
    return found.select("query_id", "rank", "vec_id", "score")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("playtally.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        action: Callable, *required: str, **defaults: float
    ) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        for option in ("source", "output", *required):
            options.add_argument(f"--{option}", required=True)
        for option, default in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            options.add_argument(
                flag, type=type(default), default=default, help=f"or {default}"
            )
        return options

    for action in (_measure_quality, _ablate_rules, _redact, _read_tokens):
        command(action)
    command(_filter_quality).add_argument(
        "--policy",
        type=int,
        choices=_POLICIES,
        default=max(_POLICIES),
        help="or the newest",
    )
    command(_dedup_lines, min_documents=10)
    command(_dedup_substrings, min_bytes=MIN_BYTES)
    command(
        _dedup_documents,
        shingle_words=simhash.SHINGLE_WORDS,
        max_distance=simhash.MAX_DISTANCE,
    )
    command(_scan_licenses, training_rows=licenses.TRAINING_ROWS).add_argument(
        "--labelled", help="further training paragraphs, as text and family"
    )
    for action in (_encode, _decode):
        command(action, "tokenizer")
    for ending in (
        command(_pack, "tokenizer", capacity=packing.MAX_SEQUENCE_LENGTH),
        command(_write_tokens, "tokenizer"),
    ):
        ending.add_argument(
            "--end-id", type=int, required=True, help="id after each document"
        )
    command(_search, "queries", count=20, target_recall=neighbours.TARGET_RECALL)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _parser().parse_args(argv)
    with discarding_steps():
        result = args.action(build_session(args.master), args)
        if result is not None:
            result.write.parquet(args.output)
