import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import queries
from playtally.llm.arrays import sizes_to_bounds
from playtally.llm.substring_dedup import dedup_substrings
from playtally.llm.suffix_array import suffix_arrays
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_documents,
)
from tests.support import assert_rows


def brute_force_substring_dedup(rows, length):
    """Yield the ID, removed spans and remaining bytes of each document."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        is_duplicate = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                is_duplicate[i : i + length] = True
        bounds = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).reshape(-1, 2)
        spans = [{"start": start, "end": end} for start, end in bounds.tolist()]
        yield doc_id, spans, np.frombuffer(text, np.uint8)[~is_duplicate].tobytes()


def assert_equals_brute_force(spark, rows, length, **options):
    result_df = dedup_substrings(documents(spark, rows), length, **options)
    actual_df = result_df.filter("`a.b` = 'extra' AND bytes = 'extra'")
    assert_rows(
        actual_df.select("doc_id", "removed_spans", "kept_bytes"),
        brute_force_substring_dedup(rows, length),
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.binary(max_size=20) | st.text("ab", max_size=60).map(str.encode), max_size=5
    )
)
def test_suffix_arrays_match_sorted_suffixes(texts):
    bounds = sizes_to_bounds([len(text) for text in texts])
    expected = [
        start + offset
        for start, text in zip(bounds.tolist(), texts)
        for offset in sorted(range(len(text)), key=lambda offset: text[offset:])
    ]
    assert (
        suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), bounds).tolist()
        == expected
    )


def test_edge_case_documents_and_duplicates_at_length_threshold(spark):
    at_threshold, below_threshold, half = (
        "".join(random.Random(size).choices("abcdef", k=size))
        for size in (400, 399, 200)
    )
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (10, f"<{at_threshold}>{below_threshold}"),
        (11, f"{below_threshold}[{at_threshold}]"),
        # These would be duplicates only if a match could cross a document boundary.
        (12, f"1{half}"),
        (13, f"{half[::-1]}2"),
        (14, f"3{half}{half[::-1]}4"),
        (15, f"{generate_text(100, 6)} | {generate_text(100, 6)}"),
        (16, "xy" * 201),
        (17, "é" * 200),
        (18, generate_text(30_000, 5)[8000:17000]),
    ]
    assert_equals_brute_force(spark, rows, 400)


@pytest.mark.parametrize("length", [3, 24])
def test_finds_duplicates_across_splits_of_skewed_key(spark, length):
    rng = random.Random(length)
    base_text = generate_text(25, 7)
    rows = []
    for doc_id in range(300):
        chars = list(base_text)
        for _ in range(3):
            chars[rng.randrange(len(chars))] = rng.choice("QRSTUVWXYZ")
        rows.append((doc_id, "".join(chars)))
    assert_equals_brute_force(spark, rows, length, part_bytes=10 * length)


def test_empty_corpus(spark):
    assert dedup_substrings(documents(spark, [])).isEmpty()


def test_report_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = []
    for doc_id, spans, kept_bytes in brute_force_substring_dedup(
        read_documents(data_dir), 400
    ):
        removed_size = sum(span["end"] - span["start"] for span in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, len(kept_bytes) + removed_size, removed_size, len(spans), digest)
        )
    assert_rows(queries.suffix_array_dedup(spark, data_dir), expected)
