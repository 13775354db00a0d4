"""Rule-based document quality filtering using only built-in Spark functions.

Metrics are computed once per document, and each failed rule sets one bit in `failure_bits`.
A policy is a mask over those bits, so a stored metrics table can be used to evaluate any existing
or new policy and measure each rule's impact without rescanning the text.

Words are runs of characters other than ASCII whitespace. Null or empty text has no words and
fails only `too_few_words`. See `documents` for other edge cases.
"""

import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_or,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from playtally.functions.columns import let
from playtally.llm.documents import valid_utf8_text
from playtally.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 5

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_garbled",
)

# Failure condition per rule. Append only: the order defines the bit positions in stored tables.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 50 * n_lines",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
    "few_letters": "100 * n_letters < 40 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "garbled_characters": "100 * n_garbled > 2 * word_chars",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules; a document that fails any of them is rejected."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """Bitmask of the rules this policy enforces."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate on `failure_bits` that is true for rows passing this policy."""
        return col("failure_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy(1, ("too_few_words", "repeated_phrases"))
MARKUP_POLICY = Policy(
    2, (*BASE_POLICY.rules, "many_symbols", "repeated_lines", "mostly_capitals")
)
PROSE_POLICY = Policy(
    3, (*MARKUP_POLICY.rules, "few_letters", "odd_word_length", "garbled_characters")
)
POLICIES = (BASE_POLICY, MARKUP_POLICY, PROSE_POLICY)


def _filter_adjacent_duplicates(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same `key` as an adjacent element."""

    def keep_duplicates(items: Column) -> Column:
        return F.filter(
            items,
            lambda item, i: (key(item) == key(get(items, i - 1)))
            | (key(item) == key(get(items, i + 1))),
        )

    return let(sorted_items, keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of length `REPEAT_WINDOW`."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def resolve_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    # Sort packed (hash, start) keys so only n-grams with matching hashes need an exact comparison.
    packed_keys = transform(
        sequence(lit(0), size(words) - REPEAT_WINDOW),
        lambda start: shiftleft(xxhash64(*get_ngram(start)), 31) + start,
    )
    candidates = _filter_adjacent_duplicates(
        sort_array(packed_keys), lambda key: shiftright(key, 31)
    )
    sorted_ngrams = sort_array(transform(candidates, resolve_ngram))
    starts = sort_array(
        _filter_adjacent_duplicates(sorted_ngrams, lambda ngram: ngram["words"])[
            "start"
        ]
    )
    return when(
        size(words) > REPEAT_WINDOW, let(starts, count_covered_words)
    ).otherwise(0)


def _compute_metrics(text: Column) -> Column:
    """Compute all `METRICS` for `text` as a struct."""

    def build_metrics(parsed: Column) -> Column:
        words = parsed["words"]
        lines = parsed["lines"]
        special_chars = parsed["unusual"]
        word_chars = length(array_join(words, ""))

        def count_chars(char_class: str) -> Column:
            return length(special_chars) - length(
                regexp_replace(special_chars, f"[{char_class}]+", "")
            )

        metrics = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": count_chars(r"#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_letters": word_chars - count_chars(r"^\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_garbled": count_chars(r"\p{Cc}\uFFFD"),
        }
        return struct(*(metrics[name].cast("long").alias(name) for name in METRICS))

    parsed = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "").alias("unusual"),
    )
    return let(parsed, build_metrics)


def with_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add the `METRICS` columns and a `failure_bits` bitmask covering all `RULES`."""
    # A generator stops Spark from inlining the metric expressions into downstream rules and filters.
    metrics_df = documents.drop(*METRICS).select(
        "*", inline(transform(array(valid_utf8_text()), _compute_metrics))
    )
    failure_flags = (
        expr(RULES[name]).cast("long") * bit for name, bit in RULE_BITS.items()
    )
    return metrics_df.withColumn("failure_bits", reduce(operator.add, failure_flags))


def write_quality_metrics(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return `doc_id`, the `METRICS` and `failure_bits` for every document.

    `path` must not already exist. If omitted, the table is materialized in the shared workspace.
    """
    metrics_df = with_quality_metrics(documents.select("doc_id", "text")).drop("text")
    if path is None:
        return materialize(metrics_df)
    metrics_df.write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def apply_policy(metrics_df: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add the `kept` flag, `policy_version` and comma-separated `failed_rules` to each row."""
    failed_rules = (when(~Policy(0, (name,)).keeps(), name) for name in policy.rules)
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(),
            "policy_version": lit(policy.version),
            "failed_rules": concat_ws(",", *failed_rules),
        }
    )


def filter_by_policy(documents: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Return the documents that pass `policy`, unchanged, in a single scan with no shuffle."""
    metrics_df = with_quality_metrics(
        documents.select(struct("*").alias("document"), "text")
    )
    return metrics_df.filter(policy.keeps()).select("document.*")


def compute_rule_ablations(
    metrics_df: DataFrame, policies: Iterable[Policy] = POLICIES
) -> DataFrame:
    """Compute the effect of removing each `rule` from each `policy_version`.

    Out of `n_documents`, `n_kept` pass the policy and `n_failed` fail the rule. Removing the rule
    would keep `n_recovered` more documents, containing `words_recovered` words. `always_with` and
    `ever_with` are the bitwise AND and OR of the other failure bits across documents that fail the
    rule, or null if none do.
    """
    pattern_counts = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(name).alias("rule"),
            lit(policy.mask).alias("mask"),
            lit(RULE_BITS[name]).alias("bit"),
        )
        for policy in policies
        for name in policy.rules
    ]
    failure_bits = col("failure_bits")
    rule_bit = col("bit")
    policy_failures = failure_bits.bitwiseAND(col("mask"))
    fails_rule = failure_bits.bitwiseAND(rule_bit) != 0

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        pattern_counts.select("*", inline(array(*policy_rules)))
        .groupBy("policy_version", "rule")
        .agg(
            F.sum("documents").alias("n_documents"),
            sum_if("documents", policy_failures == 0).alias("n_kept"),
            sum_if("documents", fails_rule).alias("n_failed"),
            sum_if("documents", policy_failures == rule_bit).alias("n_recovered"),
            sum_if("words", policy_failures == rule_bit).alias("words_recovered"),
            bit_and(when(fails_rule, failure_bits.bitwiseXOR(rule_bit))).alias(
                "always_with"
            ),
            bit_or(when(fails_rule, failure_bits.bitwiseXOR(rule_bit))).alias(
                "ever_with"
            ),
        )
    )
