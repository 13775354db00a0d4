import re
from collections import Counter

from pyspark.sql.functions import avg, col

from playtally.llm import quality, queries
from playtally.llm.quality import BASE_POLICY, RULE_BITS, METRICS, Policy
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_documents,
)
from tests.support import assert_rows, final_plan, rows_of

# Each text is constructed to fail only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(9, 1),
    "repeated_phrases": f"{generate_text(5, 2)} {generate_text(39, 3)} {generate_text(5, 2)}",
    "many_symbols": generate_text(40, 4).replace(" ", "# "),
    "repeated_lines": "".join(
        f"Menu\nMenu\nMenu\nItem{suffix}\n" for suffix in "abcdefgh"
    ),
    "mostly_capitals": generate_text(40, 5).upper(),
    "few_letters": " ".join(map(str, range(100, 140))),
    "odd_word_length": " ".join(
        generate_text(8, seed).replace(" ", "") for seed in range(12)
    ),
    "garbled_characters": generate_text(40, 6).replace("a", "\ufffd"),
}
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *enumerate(LOW_QUALITY_TEXTS.values(), 50),
    (60, f"{generate_text(5, 2)} {generate_text(40, 3)} {generate_text(5, 2)}"),
    (61, "a a a a a a\n \n \na a a a a a"),
]


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.encode().strip()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    fails_base_policy = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    sizes = len(words), len("".join(words))
    return (
        *sizes,
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        fails_base_policy,
    )


def test_metrics_match_reference_on_edge_case_documents(spark):
    metrics_df = quality.with_quality_metrics(documents(spark, ROWS))
    result_df = metrics_df.select("doc_id", *METRICS[:5], ~BASE_POLICY.keeps())
    assert_rows(
        result_df, [(doc_id, *reference_metrics(text)) for doc_id, text in ROWS]
    )


def test_stored_metrics_are_reusable_across_policies(spark, tmp_path):
    metrics_df = quality.write_quality_metrics(
        documents(spark, enumerate(LOW_QUALITY_TEXTS.values())), f"{tmp_path}/l"
    )
    result_df = quality.apply_policy(metrics_df).select(
        "doc_id", "failed_rules", "failure_bits", "kept"
    )
    assert_rows(
        result_df,
        [
            (doc_id, rule, RULE_BITS[rule], False)
            for doc_id, rule in enumerate(LOW_QUALITY_TEXTS)
        ],
    )
    assert (
        quality.apply_policy(metrics_df, BASE_POLICY).filter("kept").count()
        == len(LOW_QUALITY_TEXTS) - 2
    )


def test_ablations_match_leave_one_out_policies(spark):
    metrics_df = quality.write_quality_metrics(documents(spark, ROWS))
    bitmasks = [value for (value,) in rows_of(metrics_df.select("failure_bits"))]

    def count_passing(rules):
        return sum(value & Policy(0, tuple(rules)).mask == 0 for value in bitmasks)

    expected = [
        (
            policy.version,
            rule,
            count_passing(policy.rules),
            len(bitmasks) - count_passing([rule]),
            count_passing({*policy.rules} - {rule}),
        )
        for policy in quality.POLICIES
        for rule in policy.rules
    ]
    columns = "policy_version", "rule", "n_kept", "n_failed", "n_kept + n_recovered"
    assert_rows(
        quality.compute_rule_ablations(metrics_df).selectExpr(*columns), expected
    )


def test_filter_preserves_passing_rows_without_python_udfs_or_shuffle(spark):
    corpus_df = documents(spark, ROWS)
    filtered_df = quality.filter_by_policy(corpus_df)
    assert filtered_df.columns == corpus_df.columns
    expected = [(doc_id, "extra") for doc_id in (None, 5, 5, 6, 6, -8, 60)]
    assert_rows(filtered_df.select("doc_id", "N_Words"), expected)
    assert not re.search("Python|Arrow|Exchange", final_plan(filtered_df))


def test_empty_corpus(spark):
    assert quality.compute_rule_ablations(
        quality.write_quality_metrics(documents(spark, []))
    ).isEmpty()


def test_report_matches_reference_metrics_and_labels(spark, typical):
    report_df = queries.quality_ledger(spark, typical)
    expected = [
        (doc_id, *reference_metrics(text)) for doc_id, text in read_documents(typical)
    ]
    assert_rows(report_df.select(report_df.columns[:7]), expected)
    labelled_df = report_df.join(
        spark.read.parquet(f"{typical}/labels.parquet"), "doc_id"
    )
    by_label = labelled_df.filter("NOT base_failed").groupBy("quality")
    pass_rates = dict(rows_of(by_label.agg(avg(col("kept").cast("int")))))
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
