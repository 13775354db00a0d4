"""Static interleaved rANS for blocks of token ids.

All blocks share one frequency table and are otherwise independent. Within a block, id `i` belongs
to lane `i % lanes`. Each lane has its own 64-bit state, and all lanes write 32-bit words to one
stream, so each step encodes one id per lane (Duda, "Asymmetric numeral systems", 2013; Giesen,
"Interleaved entropy coders", 2014).

Block layout (little-endian):

    header       "rAN1", frequency table CRC-32, id count, lane count, steps per checkpoint (u32)
    checkpoints  each: stream word offset, CRC-32 of the segment's ids (u32), lane states (u64)
    stream       words (u32)

Decoding can start at any checkpoint. Each segment between checkpoints is verified independently.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from playtally.llm.arrays import sizes_to_bounds
from playtally.llm.tokenization import TOKEN_ID_DTYPE

MAGIC = b"rAN1"
HEADER_FORMAT = "<4sIIII"
# States stay in [STATE_LOWER_BOUND, STATE_LOWER_BOUND << 32).
STATE_LOWER_BOUND = np.uint64(1 << 31)
MAX_LANES = 2048
# Each lane costs 8 bytes per checkpoint. These settings keep that overhead near 1% of a block.
IDS_PER_LANE = 1000
CHECKPOINT_STEPS = 512


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (num_lanes,))]
    )


class Codec:
    """rANS codec with static `frequencies`, indexed by token id and summing to a power of two."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.uint64)
        self._starts = sizes_to_bounds(frequencies).astype(np.uint64)
        self._scale = np.uint64(int(self._starts[-1]).bit_length() - 1)
        self._checksum = zlib.crc32(frequencies.astype("<u4"))
        self._id_of_slot = None

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Codec:
        """Build a codec from per-id counts, giving every observed id a nonzero frequency."""
        total = 1 << max(20, len(counts).bit_length() + 4)
        present = counts > 0
        probabilities = counts / max(1, counts.sum())
        frequencies = (probabilities * (total - present.sum())).astype(
            np.int64
        ) + present
        frequencies[counts.argmax()] += total - frequencies.sum()
        return cls(frequencies)

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode token ids as a single block."""
        ids = ids.astype(TOKEN_ID_DTYPE, copy=False)
        num_lanes = min(len(ids) // IDS_PER_LANE + 1, MAX_LANES)
        ids_by_step = np.resize(ids, (-(-len(ids) // num_lanes), num_lanes))
        frequencies = self.frequencies[ids_by_step]
        starts = self._starts[ids_by_step]
        if not frequencies.all():
            raise ValueError("an id has no frequency")
        checkpoints = np.zeros(
            -(-len(ids_by_step) // CHECKPOINT_STEPS), _checkpoint_dtype(num_lanes)
        )
        renorm_shift = 63 - self._scale
        complements = self._starts[-1] - frequencies

        # rANS is last-in, first-out, so encode in reverse order.
        states = np.full(num_lanes, STATE_LOWER_BOUND)
        stream = [np.empty(0, np.uint64)]
        words_written = 0
        for step in reversed(range(len(ids_by_step))):
            (renorm_lanes,) = (states >> renorm_shift >= frequencies[step]).nonzero()
            stream.append(states[renorm_lanes])
            states[renorm_lanes] = stream[-1] >> 32
            words_written += len(renorm_lanes)
            states += states // frequencies[step] * complements[step] + starts[step]
            if step % CHECKPOINT_STEPS == 0:
                checksum = zlib.crc32(
                    ids[step * num_lanes : (step + CHECKPOINT_STEPS) * num_lanes]
                )
                checkpoints[step // CHECKPOINT_STEPS] = words_written, checksum, states
        checkpoints["word"] = words_written - checkpoints["word"]
        header = struct.pack(
            HEADER_FORMAT, MAGIC, self._checksum, len(ids), num_lanes, CHECKPOINT_STEPS
        )
        return (
            header
            + checkpoints.tobytes()
            + np.concatenate(stream[::-1]).astype("<u4").tobytes()
        )

    def decode(
        self, block: bytes, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Decode the block's ids in `[start, end)`, starting at the nearest preceding checkpoint."""
        try:
            magic, table_checksum, num_ids, num_lanes, interval = struct.unpack_from(
                HEADER_FORMAT, block
            )
            if (magic, table_checksum) != (MAGIC, self._checksum):
                raise ValueError("it does not belong to this frequency table")
            segment_size = num_lanes * interval
            offset = struct.calcsize(HEADER_FORMAT)
            checkpoints = np.frombuffer(
                block, _checkpoint_dtype(num_lanes), -(-num_ids // segment_size), offset
            )
            stream = np.frombuffer(block, "<u4", offset=offset + checkpoints.nbytes)
            end = num_ids if end is None else min(end, num_ids)
            decoded = [np.empty(0, TOKEN_ID_DTYPE)]
            for segment_start in range(start - start % segment_size, end, segment_size):
                size = min(segment_size, num_ids - segment_start)
                ids = self._decode_from(
                    checkpoints[segment_start // segment_size], stream, size
                )
                decoded.append(ids[max(0, start - segment_start) : end - segment_start])
        except (ValueError, ZeroDivisionError, struct.error) as error:
            raise CorruptBlockError(
                f"cannot decode a block of token ids: {error}"
            ) from error
        return np.concatenate(decoded)

    def _decode_from(
        self, checkpoint: np.void, stream: np.ndarray, num_ids: int
    ) -> np.ndarray:
        if self._id_of_slot is None:
            vocab_ids = np.arange(
                len(self.frequencies), dtype=np.min_scalar_type(len(self._starts))
            )
            self._id_of_slot = vocab_ids.repeat(self.frequencies.astype(np.int64))
        states = checkpoint["states"].copy()
        word_offset = int(checkpoint["word"])
        ids_by_step = np.empty(
            (-(-num_ids // len(states)), len(states)), TOKEN_ID_DTYPE
        )
        slot_mask = self._starts[-1] - 1
        for step_ids in ids_by_step:
            slots = states & slot_mask
            step_ids[:] = ids = self._id_of_slot[slots.view(np.int64)].astype(np.intp)
            states = (
                (states >> self._scale) * self.frequencies[ids]
                + slots
                - self._starts[ids]
            )
            (renorm_lanes,) = (states < STATE_LOWER_BOUND).nonzero()
            states[renorm_lanes] = (
                states[renorm_lanes] << 32
                | stream[word_offset : word_offset + len(renorm_lanes)]
            )
            word_offset += len(renorm_lanes)
        ids = ids_by_step.ravel()[:num_ids]
        if zlib.crc32(ids) != checkpoint["checksum"]:
            raise ValueError("its checksum does not match")
        return ids
