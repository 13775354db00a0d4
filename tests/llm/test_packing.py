import math
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import queries
from playtally.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    read_documents,
)
from tests.support import assert_rows, rows_of, table


def expand_packing_plan(lengths, capacity):
    plan = best_two_fit(np.bincount(lengths, minlength=capacity + 1))
    return [
        sorted(pattern.elements()) for pattern, repeats in plan for _ in range(repeats)
    ]


def reference_packing(lengths, capacity):
    remaining, sequences = sorted(lengths), []
    while remaining:
        sequence = []
        for length in sorted(remaining, reverse=True):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        while True:
            shortest = min(sequence)
            available = capacity - sum(sequence) + shortest
            pairs = [
                pair
                for pair in combinations(remaining, 2)
                if shortest < sum(pair) <= available
            ]
            if not pairs:
                break
            sequence.remove(shortest)
            remaining.append(shortest)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                sequence.append(length)
                remaining.remove(length)
        sequences.append(sorted(sequence))
    return sequences


def expected_pieces(rows, capacity):
    tokenizer = load_reference_tokenizer(queries.WORD_TOKENIZER)
    for doc_id, text in rows:
        token_ids = np.array([*reference_token_ids(tokenizer, text), 1], "<u4")
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def count_gapless_sequences(packed_df, capacity):
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        rows_of(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_swapping_shortest_piece_for_pair_reduces_sequence_count():
    # Greedy packing alone picks 5 + 4 first and needs three sequences.
    assert expand_packing_plan([5, 4, 3, 3, 3, 2], 10) == [[2, 3, 5], [3, 3, 4]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=50))
def test_histogram_plan_matches_reference_packing(lengths):
    assert expand_packing_plan(lengths, 20) == reference_packing(lengths, 20)


def test_packing_preserves_all_pieces_of_edge_case_documents(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, "a " * 255),
        (21, "a " * 256),
        *[(22, "a b")] * 300,
    ]
    packed_df = pack(
        tokenize_and_split(documents(spark, rows), queries.WORD_TOKENIZER, 1, 256), 256
    )
    assert_rows(packed_df.drop("sequence_id", "offset"), expected_pieces(rows, 256))
    sequences = dict(
        rows_of(assemble_sequences(packed_df).select("sequence_id", "token_ids"))
    )
    assert sorted(sequences) == list(range(count_gapless_sequences(packed_df, 256)))
    for sequence_id, offset, token_ids in rows_of(
        packed_df.select("sequence_id", "offset", "token_ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_ids)


def test_empty_corpus(spark):
    assert pack(queries.checksummed_pieces(documents(spark, []))).isEmpty()


def test_rejects_invalid_piece_lengths(spark):
    pieces_df = table(
        spark, "doc_id long, length long", [(1, 0), (2, None), (3, 11), (4, 10)]
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack(pieces_df, 10)


def test_corpus_packing_is_complete_and_near_optimal(spark, typical):
    pieces = list(expected_pieces(read_documents(typical), 4096))
    plan_df = queries.best_two_fit_packing(spark, typical)
    expected = Counter((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)
    assert Counter(rows_of(plan_df.drop("sequence_id", "offset"))) == expected
    min_sequences = math.ceil(sum(piece[3] for piece in pieces) / 4096)
    assert count_gapless_sequences(plan_df, 4096) <= min_sequences + 1
