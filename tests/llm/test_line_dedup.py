from collections import Counter

import numpy as np
import pytest

from playtally.llm import line_dedup, queries
from playtally.llm.line_dedup import dedup_lines
from playtally.llm.perfect_hash import PerfectHash
from playtally.statements import load_statement
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_matches_sql, assert_rows, final_plan

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *(
        (100 + n, f"Menu\n\nline {n}\npair {n // 2}\n trio {n // 3}\r\nMENU\t\n")
        for n in range(40)
    ),
    (200, "Élan\nself\nself\nself"),
    (201, "élan"),
    (202, "Élan\n\u00a0menu"),
    (203, "menu"),
]


def brute_force_line_dedup(rows, min_documents):
    def normalize(line):
        return line.encode().strip().lower()

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_freq = Counter(
        key for _, lines in doc_lines for key in set(map(normalize, lines)) if key
    )
    for doc_id, lines in doc_lines:
        retained_lines = [
            line for line in lines if doc_freq[normalize(line)] < min_documents
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        ), "extra"


@pytest.mark.parametrize("count", [1, 2, 65, 20_000])
def test_hash_is_perfect_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (2 * count, 2), np.uint64)
    perfect_hash = PerfectHash.build(keys[:count])
    assert sorted(perfect_hash.slots(keys[:count])) == list(range(count))
    assert perfect_hash.slots(keys[count:]).max() < count
    assert len(perfect_hash.bits) <= count / 2 + 32


@pytest.mark.parametrize(
    ("least", "broadcast_bytes"), [(1, 10**6), (3, 10**6), (2, -1), (3, -1)]
)
def test_matches_brute_force_with_and_without_broadcast(
    spark, monkeypatch, least, broadcast_bytes
):
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 20)
    result_df = dedup_lines(
        documents(spark, ROWS),
        least,
        lines_per_shard=2,
        broadcast_bytes=broadcast_bytes,
    )
    actual_df = result_df.select(
        "doc_id", "n_lines", "n_dropped", "kept_text", "_dropped"
    )
    assert_rows(actual_df, brute_force_line_dedup(ROWS, least))


@pytest.mark.parametrize("broadcast_bytes", [10**6, -1])
def test_empty_corpus(spark, broadcast_bytes):
    assert dedup_lines(documents(spark, []), broadcast_bytes=broadcast_bytes).isEmpty()


def test_report_matches_sql_without_shuffling_documents(spark, typical):
    report_df = queries.perfect_hash_line_dedup(spark, typical)
    assert_matches_sql(report_df, load_statement("frequent_line_removal"), typical)
    assert "Exchange" not in final_plan(report_df)
