import hashlib
import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from playtally.llm import queries, tokenization
from playtally.llm.bpe import (
    Decoder,
    Merges,
    SpeculativeEncoder,
    decode_documents,
    encode_documents,
    round_trip,
)
from playtally.llm.tokenization import (
    LibraryEncoder,
    TextEncoder,
    read_tokenizer,
    supports_wordwise_encoding,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    generate_text,
    read_documents,
)
from tests.support import assert_rows

TOKENIZERS = [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER]
FRAGMENTS = [
    *" \n\t\r.,'!1aAsΣİé\u0301\u0085\u00a0\u2003\u3000",
    "the",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)


@cache
def tools(name):
    tokenizer_json = read_tokenizer(name)
    backends = SpeculativeEncoder(tokenizer_json), LibraryEncoder(tokenizer_json)
    encoders = [
        TextEncoder(backend, supports_wordwise_encoding(tokenizer_json))
        for backend in backends
    ]
    return load_reference_tokenizer(name), encoders, Decoder(tokenizer_json)


def as_binary(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=150)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_wordwise_encoding_matches_reference(name, texts):
    reference, encoders, _ = tools(name)
    for encode in encoders:
        expected = [as_binary(reference_token_ids(reference, text)) for text in texts]
        assert encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(49_400, 50_300)))
def test_decoding_arbitrary_ids_matches_reference(name, ids):
    reference, _, decode = tools(name)
    expected = reference.decode(ids, skip_special_tokens=False)
    assert decode(pa.array([as_binary(ids)])).to_pylist() == [expected]


@settings(deadline=None, max_examples=200)
@given(
    st.data(),
    st.lists(st.text("abc?", max_size=14), min_size=1, max_size=8),
    st.booleans(),
)
def test_encoding_with_arbitrary_merges_matches_reference(data, words, shuffle):
    tokens, merges = list("abc"), []
    for _ in range(data.draw(st.integers(0, 12))):
        pair = data.draw(st.tuples(st.sampled_from(tokens), st.sampled_from(tokens)))
        merges = list(dict.fromkeys([*merges, pair]))
        tokens = list(dict.fromkeys([*tokens, "".join(pair)]))
    merges = data.draw(st.permutations(merges)) if shuffle else merges
    reference = Tokenizer(
        models.BPE({token: i for i, token in enumerate(tokens)}, merges)
    )
    ids, token_counts = SpeculativeEncoder(reference.to_str())(words)
    actual = [chunk.tolist() for chunk in np.split(ids, token_counts.cumsum()[:-1])]
    assert actual == [reference_token_ids(reference, word) for word in words]
    assert not supports_wordwise_encoding(reference.to_str())


def test_only_mispredicted_words_fall_back_to_merging(monkeypatch):
    vocabulary = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4}
    model = Merges({"vocab": vocabulary, "merges": ["b c", "a b"]})
    calls = []
    original_merge = model.merge
    monkeypatch.setattr(
        model, "merge", lambda word: calls.append(list(word)) or original_merge(word)
    )
    assert model.encode(["abab", "abc", "bca"])[0].tolist() == [4, 4, 0, 3, 3, 0]
    assert calls == [[0, 1, 2]]


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(tokenization, "CACHE_BYTES", 500)
    reference, (encode, _), _ = tools(queries.WORD_TOKENIZER)
    for text in (generate_text(100, seed) for seed in range(3)):
        assert encode(pa.array([text])).to_pylist() == [
            as_binary(reference_token_ids(reference, text))
        ]


def test_rejects_unsupported_models():
    config = json.loads(Tokenizer(models.BPE()).to_str())
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        SpeculativeEncoder(json.dumps(config))


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "none"])
def test_encode_decode_round_trip(spark, rows):
    encoded_df = encode_documents(documents(spark, rows), queries.BYTE_TOKENIZER)
    decoded_df = decode_documents(encoded_df, queries.BYTE_TOKENIZER)
    expected = [(doc_id, text or "", "extra") for doc_id, text in rows]
    for result_df in (
        decoded_df,
        round_trip(documents(spark, rows), queries.BYTE_TOKENIZER),
    ):
        assert_rows(result_df.select("doc_id", "decoded_text", "ids"), expected)


def test_report_matches_reference(spark, typical):
    reference = load_reference_tokenizer(queries.WORD_TOKENIZER)
    expected = []
    for doc_id, text in read_documents(typical):
        ids = reference_token_ids(reference, text)
        payloads = (
            as_binary(ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows(queries.speculative_bpe(spark, typical), expected)
