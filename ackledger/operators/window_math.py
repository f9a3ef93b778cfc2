"""NumPy and Arrow deduplication routines that run inside tasks, on rows already grouped by Spark.

Each window starts at the first arrival after the previous window ends. This recurrence is the only step
that cannot be expressed with a built-in window frame.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def differs_from_previous(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a mask marking the start of each run of equal, non-null values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = pc.not_equal(values[1:], values[:-1]).to_numpy(
        zero_copy_only=False
    )
    return is_run_start


def last_marked_indices(mask: np.ndarray) -> np.ndarray:
    """Return the index of the nearest marked row at or before each row."""
    return np.maximum.accumulate(np.where(mask, np.arange(len(mask)), 0))


def mark_window_starts(
    is_new_id: np.ndarray, arrival_ms: np.ndarray, window_ms: int
) -> np.ndarray:
    """Return a mask of the arrivals that start a window. Rows must be sorted by id and time."""
    gaps = np.where(
        is_new_id,
        window_ms,
        np.minimum(np.diff(arrival_ms, prepend=arrival_ms[:1]), window_ms),
    )
    # Capping gaps at the window length puts all ids on one monotonic timeline, so one search covers them all.
    timeline = np.cumsum(gaps)
    jump_indices = np.append(
        np.searchsorted(timeline, timeline + window_ms), len(timeline)
    )
    is_start = np.append(gaps == window_ms, True)
    while not is_start[next_starts := jump_indices[is_start]].all():
        is_start[next_starts] = True
        jump_indices = jump_indices[jump_indices]
    return is_start[:-1]


class WindowScanner:
    """Applies `mark_window_starts` to consecutive batches of one sorted partition, in constant memory."""

    def __init__(self, window_ms: int):
        self._window_ms = window_ms
        self._last_id: str | None = None
        self._last_start = 0

    def scan(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of window starts and each row's window start time. The batch must not be empty."""
        req_ids = batch["req_id"]
        is_new_id = np.append(True, differs_from_previous(req_ids))
        is_new_id[1] = req_ids[0].as_py() != self._last_id
        arrival_ms = np.append(self._last_start, batch["arrival_ms"].to_numpy())
        is_start = mark_window_starts(is_new_id, arrival_ms, self._window_ms)
        window_starts = arrival_ms[last_marked_indices(is_start)]
        self._last_id, self._last_start = req_ids[-1].as_py(), window_starts[-1]
        return is_start[1:], window_starts[1:]


def summarize_block(block: pa.Table) -> pa.Table:
    """Reduce one id's candidate intervals within a time block to one interval per distinct chain end.

    An interval selected at ``start_ms`` suppresses the id until ``end_ms``. A window from an earlier block
    overlaps this one by less than the window length, so only the earliest intervals can start a chain. Each
    chain is followed to the end of the block, and chains that converge are merged. The result is itself
    a table of intervals.
    """
    block, starts, ends, next_indices = _sorted_steps(block)
    max_entry_index = np.searchsorted(starts, starts[0] + block["window_ms"][0].as_py())
    tail_indices = np.arange(min(max_entry_index + 1, len(starts)))
    while (has_next := next_indices[tail_indices] < len(starts)).any():
        tail_indices = np.where(has_next, next_indices[tail_indices], tail_indices)
    distinct_indices = np.flatnonzero(np.diff(tail_indices, append=-1))
    return (
        block.select(["hot_no", "window_ms", "start_ms"])
        .take(distinct_indices)
        .append_column("end_ms", pa.array(ends[tail_indices[distinct_indices]]))
    )


def walk_block(block: pa.Table, entry: pa.Table) -> pa.Table:
    """Return the chain of intervals selected in a block, starting from the entry's ``free_ms``.

    In each output row, ``free_ms`` is the time at which the previous suppression ended.
    """
    if entry.num_rows == 0:
        return entry.select(["hot_no", "window_ms", "start_ms", "free_ms"])
    return _traverse_window_chain(block, entry["free_ms"][0].as_py())


def walk_from_start(block: pa.Table) -> pa.Table:
    """Like `walk_block`, for a block that contains an id's entire history."""
    return _traverse_window_chain(block, np.iinfo(np.int64).min)


def _traverse_window_chain(block: pa.Table, entry_ms: int) -> pa.Table:
    block, starts, ends, next_indices = _sorted_steps(block)
    selected_indices = []
    index = np.searchsorted(starts, entry_ms)
    while index < len(starts):
        selected_indices.append(index)
        index = next_indices[index]
    previous_ends = np.append(entry_ms, ends[selected_indices[:-1]])
    return (
        block.select(["hot_no", "window_ms", "start_ms"])
        .take(selected_indices)
        .append_column("free_ms", pa.array(previous_ends))
    )


def _sorted_steps(
    block: pa.Table,
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    block = block.sort_by("start_ms")
    starts = block["start_ms"].to_numpy()
    ends = block["end_ms"].to_numpy()
    return block, starts, ends, np.searchsorted(starts, ends)
