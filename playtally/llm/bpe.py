"""Speculative BPE encoding with verification, and BPE decoding.

Greedy longest match proposes tokens for all words in one batch. A token sequence is a word's BPE
encoding if and only if each adjacent pair, encoded alone, yields the same pair (Berglund and
van der Merwe, "Formalizing BPE tokenization", 2023). All pairs are verified together by undoing
their merges, and only words with an incompatible pair fall back to step-by-step merging.

This module implements merging and decoding. Normalization and pre-tokenization use the steps
declared in the tokenizer file, so that they follow the same Unicode tables as the `tokenizers`
library. See `tokenization` for the token id format and `documents` for the edge cases.
"""

import heapq
import json
import re
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer

from playtally.functions.columns import unique_column_name
from playtally.llm.arrays import sizes_to_bounds, flat, concat_ranges
from playtally.llm.documents import chunked_udf, text_bytes
from playtally.llm.tokenization import (
    TEXT_BATCH_BYTES,
    TOKEN_ID_DTYPE,
    read_tokenizer,
    broadcast_encoder,
)

NO_TOKEN = -1
NO_MERGE_RANK = 2**40
UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class Merges:
    """A BPE model built from the `model` section of a tokenizer file.

    Words are passed as one flat array of character ids, with bounds. Tokens are stored in an array
    of the same length, each at the position of its first character, with `NO_TOKEN` elsewhere.
    """

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._left, self._right, self._made = (
            np.array(merges, np.int64).reshape(-1, 3).T
        )
        self._rank_of = {a << 32 | b: rank for rank, (a, b, _) in enumerate(merges)}
        self._pairs = pd.Index(list(self._rank_of), dtype=np.int64)
        self._pair_ranks = np.array([*self._rank_of.values(), NO_MERGE_RANK])
        self._made_at = np.full(max(vocabulary.values()) + 1, NO_TOKEN)
        self._made_at[self._made] = ranks = np.arange(len(merges))

        char_key_to_id = {
            2 * ord(token[0]) + is_last: token_id
            for token, token_id in vocabulary.items()
            for is_last, ending in enumerate(["", suffix])
            if token and token[1:] == ending
        }
        self._characters = pd.Index(list(char_key_to_id), dtype=np.int64)
        self._character_ids = np.array([*char_key_to_id.values(), NO_TOKEN])
        # Pair verification requires each token to be produced by a single merge, before it is used.
        self._can_verify = len(set(self._made)) == len(merges) and bool(
            (
                np.maximum(self._made_at[self._left], self._made_at[self._right])
                < ranks
            ).all()
        )
        if self._can_verify:
            self._grow_trie(set(char_key_to_id.values()), merges, ranks)

    def _grow_trie(
        self, char_ids: set[int], merges: list[tuple], ranks: np.ndarray
    ) -> None:
        """Build a trie of the tokens that encode to themselves; BPE never emits the others."""
        token_chars = {token: (token,) for token in char_ids}
        for (a, b, token), is_compatible in zip(
            merges, self.compatible(self._left, self._right, ranks)
        ):
            if is_compatible and a in token_chars and b in token_chars:
                token_chars[token] = token_chars[a] + token_chars[b]
        edges, node_to_token = {}, {}
        for token, chars in token_chars.items():
            node = NO_TOKEN
            for char_id in chars:
                node = edges.setdefault(node << 32 | char_id, len(edges))
            node_to_token[node] = token
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._token_at_node = np.array(
            [node_to_token.get(node, NO_TOKEN) for node in range(len(edges) + 1)]
        )

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of token pairs whose boundary no merge ranked below `rank_limit` crosses.

        Repeatedly undo the later of the two tokens' merges, keeping the part next to the boundary.
        Each intermediate pair was adjacent until that merge, so it must not merge any earlier.
        """
        is_compatible, pending_pairs = np.ones(len(left), bool), np.arange(len(left))
        while len(pending_pairs):
            merges_early = (
                self._pair_ranks[self._pairs.get_indexer(left << 32 | right)]
                < rank_limit
            )
            is_compatible[pending_pairs[merges_early]] = False
            left_rank, right_rank = self._made_at[left], self._made_at[right]
            (active,) = (
                ~merges_early & (np.maximum(left_rank, right_rank) != NO_TOKEN)
            ).nonzero()
            pending_pairs, left_rank, right_rank = (
                values[active] for values in (pending_pairs, left_rank, right_rank)
            )
            # When ranks tie, the leftmost merge is applied first.
            left_is_later = left_rank > right_rank
            rank_limit = np.where(left_is_later, left_rank, right_rank + 1)
            left = np.where(left_is_later, self._right[left_rank], left[active])
            right = np.where(left_is_later, right[active], self._left[right_rank])
        return is_compatible

    def propose(self, char_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return candidate tokens using greedy longest match."""
        word_end = bounds[1:].repeat(np.diff(bounds))
        longest_match = char_ids.copy()
        match_end = np.arange(1, len(char_ids) + 1)
        starts = np.arange(len(char_ids))
        nodes = NO_TOKEN
        depth = 0
        while len(starts):
            nodes = self._edges.get_indexer(nodes << 32 | char_ids[starts + depth])
            depth += 1
            node_tokens = self._token_at_node[nodes]
            (match_indices,) = (node_tokens != NO_TOKEN).nonzero()
            match_starts = starts[match_indices]
            longest_match[match_starts], match_end[match_starts] = (
                node_tokens[match_indices],
                match_starts + depth,
            )
            can_extend = (nodes != NO_TOKEN) & (starts + depth < word_end[starts])
            starts = starts[can_extend]
            nodes = nodes[can_extend]

        tokens = np.full(len(char_ids), NO_TOKEN)
        positions = bounds[:-1][np.diff(bounds) > 0]
        while len(positions):
            tokens[positions] = longest_match[positions]
            positions = match_end[positions][match_end[positions] < word_end[positions]]
        return tokens

    def failing_words(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the indices of words that contain an incompatible pair of adjacent tokens."""
        (positions,) = (tokens != NO_TOKEN).nonzero()
        word_indices = bounds.searchsorted(positions, "right") - 1
        (pairs,) = (word_indices[1:] == word_indices[:-1]).nonzero()
        return np.unique(
            word_indices[
                pairs[
                    ~self.compatible(
                        tokens[positions[pairs]],
                        tokens[positions[pairs + 1]],
                        NO_MERGE_RANK,
                    )
                ]
            ]
        )

    def merge(self, tokens: list[int]) -> list[int]:
        """Apply BPE merges to one word in place, lowest rank first, breaking ties left to right."""
        get_rank, length = self._rank_of.get, len(tokens)
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))
        heap = sorted(
            (rank, pos)
            for pos, (left, right) in enumerate(pairwise(tokens))
            if (rank := get_rank(left << 32 | right)) is not None
        )
        tokens.append(NO_TOKEN)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(tokens[pos] << 32 | tokens[right_pos := next_pos[pos]]) == rank:
                tokens[pos], tokens[right_pos] = self._made.item(rank), NO_TOKEN
                next_pos[pos] = next_pos[right_pos]
                prev_pos[next_pos[pos]] = pos
                for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                    if (
                        rank := get_rank(tokens[left] << 32 | tokens[right])
                    ) is not None:
                        heapq.heappush(heap, (rank, left))
        tokens.pop()
        return tokens

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty `words` as ids and bounds, dropping out-of-vocabulary characters."""
        bounds = sizes_to_bounds(list(map(len, words)))
        char_keys = 2 * np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        char_keys[bounds[1:] - 1] += 1
        char_ids = self._character_ids[self._characters.get_indexer(char_keys)]
        char_ids, bounds = (
            char_ids[char_ids != NO_TOKEN],
            sizes_to_bounds(char_ids != NO_TOKEN)[bounds],
        )

        tokens = char_ids
        fallback_indices = np.arange(len(words))
        if self._can_verify:
            tokens = self.propose(char_ids, bounds)
            fallback_indices = self.failing_words(tokens, bounds)
        for start, end in zip(
            bounds[fallback_indices].tolist(), bounds[fallback_indices + 1].tolist()
        ):
            tokens[start:end] = self.merge(char_ids[start:end].tolist())
        return tokens[tokens != NO_TOKEN], sizes_to_bounds(tokens != NO_TOKEN)[bounds]


class SpeculativeEncoder:
    """A `WordEncoder` for the BPE tokenizer defined by `tokenizer_json`."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [
            option for option in UNSUPPORTED_MODEL_OPTIONS if model.get(option)
        ]
        unsupported += [
            name
            for name in UNSUPPORTED_ADDED_TOKEN_OPTIONS
            if any(t[name] for t in added_tokens)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"only plain BPE is supported, not {model['type']} with {unsupported}"
            )
        self._merges = Merges(model)
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        config.update(model={"type": "BPE", "vocab": {}, "merges": []}, added_tokens=[])
        self._steps = Tokenizer.from_str(json.dumps(config))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        normalizer = self._steps.normalizer
        pre_tokenizer = self._steps.pre_tokenizer
        normalize = normalizer.normalize_str if normalizer else str
        pre_tokenize = (
            pre_tokenizer.pre_tokenize_str
            if pre_tokenizer
            else lambda text: [(text, None)]
        )
        # Added tokens use negative indices because their ids are appended after the encoded words.
        added_to_index = {
            token: i - len(self._added) for i, token in enumerate(self._added)
        }
        word_to_index = {}
        word_indices = []
        text_bounds = [0]
        for text in texts:
            for segment in self._around_added.split(text):
                if segment in added_to_index:
                    word_indices.append(added_to_index[segment])
                    continue
                for word, _ in pre_tokenize(normalize(segment)):
                    if word:
                        word_indices.append(
                            word_to_index.setdefault(word, len(word_to_index))
                        )
            text_bounds.append(len(word_indices))

        ids, bounds = self._merges.encode(list(word_to_index))
        ids = np.append(ids, list(self._added.values())).astype(TOKEN_ID_DTYPE)
        bounds = np.append(bounds, bounds[-1] + 1 + np.arange(len(added_to_index)))
        word_indices = np.array(word_indices, np.int64)
        starts = bounds[:-1][word_indices]
        sizes = np.diff(bounds)[word_indices]
        return ids[concat_ranges(starts, sizes)], np.diff(
            sizes_to_bounds(sizes)[text_bounds]
        )


def _build_char_to_byte_map() -> dict[str, int]:
    """Build the byte-level alphabet: visible Latin-1 maps to itself, other bytes use U+0100 up."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + offset): byte for offset, byte in enumerate(non_printable)
    }


class Decoder:
    """Decodes binary-packed token ids to text, keeping special tokens and skipping unknown ids.

    If the tokenizer has no decoder, tokens are joined with spaces. With a byte-level decoder, their
    bytes are concatenated and decoded as UTF-8, replacing invalid sequences with U+FFFD.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self._byte_level = config["decoder"] is not None
        if self._byte_level and config["decoder"]["type"] != "ByteLevel":
            raise ValueError(
                f"the decoder {config['decoder']['type']} is not supported"
            )
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        char_to_byte = _build_char_to_byte_map() if self._byte_level else {}
        token_bytes = [None] * (max(id_to_token) + 2)
        for token_id, token in id_to_token.items():
            is_byte_encoded = all(char in char_to_byte for char in token)
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token))
                if is_byte_encoded
                else token.encode()
            )
        self._tokens = pa.array(token_bytes, pa.binary())

    def __call__(self, token_ids: pa.Array) -> pa.StringArray:
        ids, bounds = flat(token_ids, TOKEN_ID_DTYPE)
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        if tokens.null_count:
            is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
            tokens = tokens.drop_null()
            bounds = sizes_to_bounds(is_known)[bounds]
        token_lists = pa.ListArray.from_arrays(bounds, tokens)
        if not self._byte_level:
            return pc.binary_join(token_lists, b" ").cast(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def encode_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `token_ids` by encoding each text with the BPE tokenizer at `tokenizer_path`."""
    get_encoder = broadcast_encoder(
        documents.sparkSession, tokenizer_path, method=SpeculativeEncoder
    )
    encode_udf = chunked_udf(pa.binary(), get_encoder, TEXT_BATCH_BYTES)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every use of the column.
    return documents.withColumn(
        "token_ids", encode_udf.asNondeterministic()(text_bytes())
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `decoded_text` by decoding `token_ids`; null or empty ids decode to an empty string."""
    decoder = Decoder(read_tokenizer(tokenizer_path))
    decode_udf = chunked_udf(pa.string(), lambda: decoder)
    return encoded.withColumn(
        "decoded_text", decode_udf(coalesce("token_ids", lit(b"")))
    )


def round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Fuse `encode_documents` and `decode_documents` to use one Python worker per task, not two."""
    get_encoder = broadcast_encoder(
        documents.sparkSession, tokenizer_path, method=SpeculativeEncoder
    )
    decoder = Decoder(read_tokenizer(tokenizer_path))
    field_names = ["token_ids", "decoded_text"]

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        token_ids = get_encoder()(texts)
        return pa.StructArray.from_arrays([token_ids, decoder(token_ids)], field_names)

    return_type = pa.struct(zip(field_names, [pa.binary(), pa.string()]))
    round_trip_udf = chunked_udf(
        return_type, lambda: encode_and_decode, TEXT_BATCH_BYTES
    ).asNondeterministic()
    struct_col = unique_column_name("pair", documents)
    with_struct = documents.withColumn(struct_col, round_trip_udf(text_bytes()))
    return with_struct.withColumns(
        {name: col(struct_col)[name] for name in field_names}
    ).drop(struct_col)
