"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a column into slices of about ``max_bytes`` to bound memory usage. Individual values are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    boundaries = [
        *np.flatnonzero(is_run_start((np.cumsum(sizes) - sizes) // max_bytes)).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of consecutive equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def index_in_run(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of consecutive equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(indices * is_run_start(values))


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``np.arange(length)`` for each length in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]), values
    )


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of a list column and the length of each list."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    return pc.list_flatten(column).to_numpy(zero_copy_only=False), lengths


def flatten_binary(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary column, which must not contain nulls."""
    values = column.to_numpy(zero_copy_only=False)
    return np.frombuffer(b"".join(values), np.uint8), lengths_to_offsets(
        pc.binary_length(column).to_numpy()
    )
