"""NumPy and Arrow helpers for ragged arrays: variable-length values stored in one flat array.

`bounds` always holds the offsets that delimit the values, from 0 to the flat array's length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The 64-bit golden ratio, an odd multiplier that mixes the bits of a hash well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert the sizes of consecutive values to bounds (cumulative offsets starting at 0)."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    bounds[1:] = sizes
    return bounds.cumsum()


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    ends = sizes.cumsum()
    indices = (starts - ends + sizes).repeat(sizes)
    indices += np.arange(len(indices))
    return indices


def runs_from_breaks(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return run starts and sizes, where `breaks[i]` is true if a run ends after item `i`."""
    is_boundary = np.ones(len(breaks) + 2, bool)
    is_boundary[1:-1] = breaks
    (bounds,) = is_boundary.nonzero()
    return bounds[:-1], bounds[1:] - bounds[:-1]


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each run of consecutive equal elements in `values`."""
    starts, sizes = runs_from_breaks(values[1:] != values[:-1])
    return starts[: len(values)], sizes[: len(values)]


def flat(values: pa.Array, dtype: np.dtype = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Flatten non-null Arrow string or binary values into a `dtype` array and its bounds."""
    values = values.cast(pa.large_binary())
    dtype = np.dtype(dtype)
    _, offsets, data_buffer = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data.view(dtype), (bounds - bounds[0]) // dtype.itemsize


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from flat data and its bounds; the inverse of `flat`."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def iter_chunk_slices(bounds: np.ndarray, target_size: int) -> Iterator[slice]:
    """Slice values into consecutive chunks of similar total size, near or below `target_size`.

    Values are never split, so a chunk may exceed `target_size` by up to the size of its last value.
    """
    num_chunks = max(1, -(-int(bounds[-1]) // target_size))
    starts, sizes = find_equal_runs(bounds[:-1] * num_chunks // (bounds[-1] + 1))
    return map(slice, starts.tolist(), (starts + sizes).tolist())
