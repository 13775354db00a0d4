"""Tokenize text, using a per-worker cache to encode each distinct word once.

Token ids are stored as binary values of little-endian unsigned 32-bit integers. No special tokens
are added, and the tokenizer's truncation and padding are disabled. A special token that appears
literally in the text is encoded as its id.
"""

import json
import os
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import octet_length, shiftright
from tokenizers import Tokenizer

from playtally.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    sizes_to_bounds,
    flat,
    iter_chunk_slices,
    concat_ranges,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
# A worker resets its cache when the cached words and token ids exceed this size.
CACHE_BYTES = 96 << 20
CACHE_SLOT_BITS = 23
TEXT_BATCH_BYTES = 2 << 20
UNCACHED_WORDS_BATCH_SIZE = 128 << 10

# Tokenizer steps that never cross the boundaries from `word_bounds`. The splitting steps also
# split at those boundaries themselves.
WORD_SPLITTING_STEPS = (
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
WORD_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
)

# Maps a list of words to a flat array of token ids and the token count of each word.
WordEncoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON file. A bare file name is resolved against `TOKENIZER_DIR`."""
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_text(encoding="utf-8")


def token_count(token_ids: Column | str) -> Column:
    """Return the number of token ids in each binary value."""
    return shiftright(octet_length(token_ids), 2).cast("long")


def supports_wordwise_encoding(tokenizer_json: str) -> bool:
    """Return whether encoding word by word is known to match encoding the whole text."""
    config = json.loads(tokenizer_json)
    steps = [
        step
        for stage, key in (
            ("normalizer", "normalizers"),
            ("pre_tokenizer", "pretokenizers"),
        )
        if config[stage]
        for step in config[stage].get(key, [config[stage]])
    ]
    return (
        any(step in WORD_SPLITTING_STEPS for step in steps)
        and all(step in WORD_SPLITTING_STEPS + WORD_LOCAL_STEPS for step in steps)
        and not config["model"].get("dropout")
        and not any(
            token["single_word"]
            or token["rstrip"]
            or not _is_one_word(token["content"])
            for token in config["added_tokens"]
        )
    )


def word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Refine UTF-8 `text_offsets` into word offsets, keeping leading whitespace with each word.

    Splits before a space or newline that follows non-whitespace, and before ASCII punctuation
    that follows an ASCII letter or a letter from U+00E0 to U+00F6.
    """

    def in_range(values: np.ndarray, low: str, high: str) -> np.ndarray:
        return values - np.uint8(ord(low)) <= ord(high) - ord(low)

    # Non-ASCII whitespace always has a UTF-8 lead byte of C2, E1, E2 or E3.
    is_non_space = data > ord(" ")
    is_non_space[1:] &= data[:-1] != 0xC2
    is_non_space[2:] &= ~in_range(data[:-2], "\xe1", "\xe3")
    is_letter = in_range(data | 0x20, "a", "z")
    is_letter[1:] |= (data[:-1] == 0xC3) & in_range(data[1:], "\xa0", "\xb6")
    next_bytes = data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter[:-1] & (
        in_range(next_bytes, "!", "/") | in_range(next_bytes, ":", "@")
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_one_word(text: str) -> bool:
    return len(word_bounds(*flat(pa.array([text])))) <= 2


class _BinaryArrayBuilder:
    """Append-only binary array backed by a data buffer and an offsets buffer."""

    def __init__(self) -> None:
        self._content = bytearray()
        self._bounds = bytearray(8)

    def __len__(self) -> int:
        return len(self._bounds) // 8 - 1

    @property
    def nbytes(self) -> int:
        return len(self._content) + len(self._bounds)

    def extend(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self._bounds += (len(self._content) + offsets[1:] * data.itemsize).tobytes()
        self._content += data.tobytes()

    def take(self, places: np.ndarray) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._content)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(places)


class _WordCache:
    """Direct-mapped cache of token ids by word. Words evicted by a collision are re-encoded."""

    def __init__(self) -> None:
        self._entry_at = np.zeros(1 << CACHE_SLOT_BITS, np.int32)
        self._words = _BinaryArrayBuilder()
        self._ids = _BinaryArrayBuilder()
        # Unused slots point to entry 0, a sentinel holding the empty word.
        for builder in (self._words, self._ids):
            builder.extend(np.empty(0, np.uint8), sizes_to_bounds([0]))

    def is_full(self) -> bool:
        return self._words.nbytes + self._ids.nbytes > CACHE_BYTES

    def ids(self, words: pa.BinaryArray, encode: WordEncoder) -> pa.LargeBinaryArray:
        """Return token ids for distinct, non-empty `words`, encoding any cache misses."""
        data, offsets = flat(words)
        byte_positions = concat_ranges(np.zeros(len(words), np.int64), np.diff(offsets))
        byte_hashes = (byte_positions << 8 | data).view(np.uint64) * HASH_MULTIPLIER
        hashes = (
            np.add.reduceat(byte_hashes ^ byte_hashes >> 29, offsets[:-1])
            * HASH_MULTIPLIER
        )
        slots = (hashes >> 64 - CACHE_SLOT_BITS).view(np.int64)
        entries = self._entry_at[slots]

        (miss_indices,) = np.nonzero(pc.not_equal(self._words.take(entries), words))
        uncached_words = words.take(miss_indices)
        for batch_slice in iter_chunk_slices(
            flat(uncached_words)[1], UNCACHED_WORDS_BATCH_SIZE
        ):
            batch = uncached_words[batch_slice]
            ids, token_counts = encode(
                [word.decode(errors="replace") for word in batch.to_pylist()]
            )
            entries[miss_indices[batch_slice]] = len(self._words) + np.arange(
                len(token_counts)
            )
            self._words.extend(*flat(batch))
            self._ids.extend(ids, sizes_to_bounds(token_counts))
        self._entry_at[slots[miss_indices]] = entries[miss_indices]
        return self._ids.take(entries)


class TextEncoder:
    """Encode arrays of text with a `WordEncoder`, caching the token ids of each word.

    If `by_words` is false, each text is treated as one word. `end_id` is appended to every text.
    Texts may be passed as bytes; invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(
        self, encode: WordEncoder, by_words: bool, end_id: int | None = None
    ) -> None:
        self._encode = encode
        self._by_words = by_words
        self._end_id = end_id
        self._cache = None

    def __call__(self, texts: pa.Array) -> pa.BinaryArray:
        if self._cache is None or self._cache.is_full():
            self._cache = _WordCache()
        data, text_offsets = flat(texts)
        word_offsets = (
            word_bounds(data, text_offsets)
            if self._by_words
            else np.unique(text_offsets)
        )
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids_per_word = self._cache.ids(words.dictionary, self._encode).take(
            words.indices
        )
        ids, offsets = flat(ids_per_word, TOKEN_ID_DTYPE)
        offsets = offsets[word_offsets.searchsorted(text_offsets)]
        if self._end_id is not None:
            ids = np.insert(ids, offsets[1:], self._end_id)
            offsets = offsets + np.arange(len(offsets))
        return to_binary_array(ids, offsets)


class LibraryEncoder:
    """A `WordEncoder` backed by the `tokenizers` library.

    The library's per-text overhead equals the cost of several words, so words are concatenated
    wherever `word_bounds` would split them again. Tokens are mapped back to words by offset.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._joins = supports_wordwise_encoding(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Spark allocates only one core to the task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        data, offsets = flat(pa.array(words, pa.string()))
        can_concat = np.isin(offsets, word_bounds(data, offsets[:0])) & self._joins
        can_concat[::64] = False
        split_indices = np.flatnonzero(~can_concat)
        texts = [
            "".join(words[start:end]) for start, end in pairwise(split_indices.tolist())
        ]
        encodings = self._tokenizer.encode_batch(texts, add_special_tokens=False)

        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )
        token_starts = np.array(
            [start for encoding in encodings for start, _ in encoding.offsets], np.int64
        )
        word_starts = sizes_to_bounds(list(map(len, words)))
        token_starts += word_starts[split_indices[:-1]].repeat(
            list(map(len, encodings))
        )
        return ids, np.diff(token_starts.searchsorted(word_starts))


def broadcast_encoder(
    spark: SparkSession,
    tokenizer: str,
    end_id: int | None = None,
    method: Callable[[str], WordEncoder] = LibraryEncoder,
) -> Callable[[], TextEncoder]:
    """Broadcast a `TextEncoder` for the `tokenizer` file and return a getter for tasks to call.

    The broadcast is about the size of that file. Workers reuse broadcast values across tasks, so
    each worker's word cache is reused as well.
    """
    tokenizer_json = read_tokenizer(tokenizer)
    encoder = TextEncoder(
        method(tokenizer_json), supports_wordwise_encoding(tokenizer_json), end_id
    )
    # The encoder is pickled with its code, so executors don't need this package installed.
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(encoder)})

    def get_encoder() -> TextEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = cloudpickle.loads(broadcast.value["pickled"])
        return broadcast.value["encoder"]

    return get_encoder
