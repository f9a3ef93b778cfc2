import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ackledger.operators import dedup, hot_windows
from ackledger.operators.window_math import WindowScanner
from tests.brute_force import window_starts
from tests.support import collect_multiset, frame

ACK_SCHEMA = "req_id string, arrival_ms long, partition_id long, msg_offset long"
DAY_MS = 86_400_000


def generate_skewed_acks(seed: int) -> list[tuple]:
    """Generate acks for regular IDs and two hot IDs (one dense, one spread over years), with ties and duplicates."""
    rng = random.Random(seed)
    arrivals = [("dense", rng.randrange(0, 4 * DAY_MS, 1000)) for _ in range(9_000)]
    arrivals += [
        ("strewn", rng.randrange(-900, 900) * DAY_MS + rng.randrange(240_000))
        for _ in range(900)
    ]
    arrivals += [
        (f"r{rng.randrange(300)}", rng.randrange(0, 600_000, 20_000))
        for _ in range(1_500)
    ]
    rows = [
        (req_id, arrival_ms, rng.randrange(3), offset)
        for offset, (req_id, arrival_ms) in enumerate(arrivals)
    ]
    return rows + rng.sample(rows, 500)


def get_window_starts_by_id(rows: list[tuple], window_ms: int) -> dict[str, list[int]]:
    arrivals_by_id = {}
    for req_id, arrival_ms, *_ in rows:
        arrivals_by_id.setdefault(req_id, []).append(arrival_ms)
    return {
        req_id: window_starts(arrivals, window_ms)
        for req_id, arrivals in arrivals_by_id.items()
    }


def test_windows_start_at_accepted_ack_and_are_never_extended(spark):
    arrivals_by_id = {
        "one": [0],
        "tie": [0, 0, 119],
        "chain": [0, 100, 130, 240, 260],
        "off": [110, 125],
        "edge": [0, 120],
    }
    rows = [
        (req_id, seconds * 1000, 0, offset)
        for req_id, arrivals in arrivals_by_id.items()
        for offset, seconds in enumerate(arrivals)
    ]
    windows_df = dedup.ack_windows(frame(spark, rows, ACK_SCHEMA))
    seconds_df = windows_df.selectExpr(
        "req_id",
        "accepted_ms div 1000",
        "expired_ms div 1000",
        "duplicates",
        "msg_offset",
    )
    assert sorted(collect_multiset(seconds_df)) == [
        ("chain", 0, 120, 1, 0),
        ("chain", 130, 250, 1, 2),
        ("chain", 260, 380, 0, 4),
        ("edge", 0, 120, 0, 0),
        ("edge", 120, 240, 0, 1),
        ("off", 110, 230, 1, 0),
        ("one", 0, 120, 0, 0),
        ("tie", 0, 120, 2, 0),
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["", "a", "b"]), st.integers(-60, 60)), min_size=1
    ),
    window_ms=st.integers(1, 15),
    batch_rows=st.integers(1, 20),
)
def test_window_scan_is_independent_of_batch_boundaries(rows, window_ms, batch_rows):
    rows.sort()
    table = pa.table(list(zip(*rows)), names=["req_id", "arrival_ms"])
    scanner = WindowScanner(window_ms)
    start_mask = np.concatenate(
        [scanner.scan(batch)[0] for batch in table.to_batches(batch_rows)]
    )
    expected = [
        (req_id, start)
        for req_id, starts in get_window_starts_by_id(rows, window_ms).items()
        for start in starts
    ]
    assert [row for row, is_start in zip(rows, start_mask) if is_start] == expected


def test_labels_match_sequential_reference(spark, either_route):
    rows = generate_skewed_acks(seed=1)
    expected, window_start_by_id = Counter(), {}
    for row in sorted(rows):
        req_id, arrival_ms = row[:2]
        is_accepted = (
            req_id not in window_start_by_id
            or arrival_ms >= window_start_by_id[req_id] + 120_000
        )
        if is_accepted:
            window_start_by_id[req_id] = arrival_ms
        expected[*row, window_start_by_id[req_id], is_accepted] += 1
    acks_df = frame(spark, rows, ACK_SCHEMA)
    assert collect_multiset(dedup.label_acks(acks_df)) == expected
    assert collect_multiset(dedup.accepted_acks(acks_df)) == Counter(
        row[:4] for row in expected if row[-1]
    )


def test_count_windows_with_multiple_lengths_and_block_levels(
    spark, either_route, monkeypatch
):
    monkeypatch.setattr(hot_windows, "BLOCK_STEPS", 600_000)
    rows = [row for row in generate_skewed_acks(seed=2) if row[0] != "strewn"]
    window_lengths = [1, 45_000, 120_000, 30 * DAY_MS]
    ack_counts = Counter(row[0] for row in rows)
    expected = Counter(
        (req_id, ack_counts[req_id], window_ms, len(starts))
        for window_ms in window_lengths
        for req_id, starts in get_window_starts_by_id(rows, window_ms).items()
    )
    assert (
        collect_multiset(
            dedup.count_windows(frame(spark, rows, ACK_SCHEMA), window_lengths)
        )
        == expected
    )


def test_only_one_exact_duplicate_is_accepted(spark, hot_routes):
    acks_df = frame(spark, [("a", 5, 0, 1)] * 100 + [(None, 5, 0, 2)] * 100, ACK_SCHEMA)
    assert collect_multiset(dedup.label_acks(acks_df).select("is_accepted")) == {
        (True,): 1,
        (False,): 99,
    }


def test_window_length_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        dedup.accepted_acks(frame(spark, [], ACK_SCHEMA), 0)
