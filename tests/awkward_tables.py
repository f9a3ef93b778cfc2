"""Small input tables with many ties, boundary values, nulls, duplicates and hot keys.

All data is synthetic, including the malformed payloads.
"""

import json
import random
from pathlib import Path

from ackledger import schemas
from tests.support import at, write_table

HOT_ID = "gateway"
IDS = [
    "",
    " a",
    "a",
    "a ",
    "A",
    "\u00e9",
    "e\u0301",
    "\U0001f512",
    "\uffee",
    "7",
    *[f"r{n}" for n in range(150)],
]
DAY = 86_400

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b'{"req_id":"r1"',
    b"{'req_id':'r2'}",
    b'{"req_id":"r3",}',
    b'{"req_id":"r4","topic":[]}',
    b'{"req_id":"r5","offset":"x"}',
    b'{"req_id":"r6","source_id":"\xff"}',
    b'{"REQ_ID":"r7","source_id":"ghost"}',
    b'{"req_id":"r8","reqId":null}',
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    tables = {
        "raw_acks": (_records(rng), schemas.RAW_ACKS),
        "sync_log": (_log(rng), schemas.SYNC_LOG),
        "machines": (
            [
                (0, 0, "north"),
                (1, None, "north"),
                (2, 1, "south"),
                (3, 9, None),
                (2**40, 1, "south"),
                (99, 1, "idle"),
            ],
            schemas.MACHINES,
        ),
        "committed_offsets": (_make_commits(), schemas.COMMITTED_OFFSETS),
        "terminal_times": (_make_readings(rng), schemas.TERMINAL_TIMES),
        "structure_zones": (
            [
                ("north", None, "America/New_York"),
                ("south", "UTC+05:30", "+05:30"),
                ("east", "", "IST"),
            ],
            schemas.STRUCTURE_ZONES,
        ),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        write_table(output_dir / f"{name}.parquet", rows, schema)


def _random_boundary_time(rng: random.Random) -> float:
    """Return a time on or near a whole minute around one of three midnights, to hit window and day boundaries."""
    day = rng.choice([0, 0, 0, 1, 3])
    return (
        day * DAY
        + rng.randrange(45, 75) * 60
        + rng.choice([0, 0, 0, 0, 0.0004, -0.0004, 0.001, 30])
    )


def _records(rng: random.Random) -> list[tuple]:
    rows = []
    offsets = {0: 0, 1: 2**33, 2: 5, 3: 0}
    for _ in range(700):
        req_id = rng.choice(
            [HOT_ID, rng.choice([*IDS[:18], "unknown", "R1"]), rng.choice(IDS[:71])]
        )
        body = {
            rng.choice(["req_id", "reqId"]): 7 if req_id == "7" else req_id,
            "sourceId": (
                "gw"
                if req_id == HOT_ID
                else rng.choice([None, "", "d1", "D1", "d2", "d3", "l1"])
            ),
            "structure_id": rng.choice([None, "north", "south", "east", "west"]),
            "license_id": (
                rng.choice([None, "l1", "l1", "l1", "l2"]) if req_id != HOT_ID else "gw"
            ),
            "expiryDate": rng.choice(
                [
                    None,
                    "2025-03-08",
                    "2025-03-08",
                    "2025-03-09",
                    "2025-02-30",
                    "2025-3-1",
                ]
            ),
            **rng.choice(
                [
                    {},
                    {},
                    {"topic": "{x}"},
                    {"extra": {"req_id": "inner"}},
                    {"extra": "1"},
                    {"key": "k"},
                ]
            ),
        }
        payload = (
            rng.choice(MALFORMED_PAYLOADS)
            if rng.random() < 0.08
            else json.dumps(body).encode()
        )
        partition = rng.choice([0, 0, 0, 1, 2, 3])
        offsets[partition] += rng.choice([1, 1, 1, 1, 4])
        key = rng.choice([None, b"", b"k\xff", *[b"k%d" % i for i in range(12)]])
        rows += [
            (
                key,
                payload,
                partition,
                offsets[partition],
                at(_random_boundary_time(rng)),
            )
        ] * rng.choice([1] * 8 + [2, 3])
    return rows


def _log(rng: random.Random) -> list[tuple]:
    rows = [(HOT_ID, 4, i % 2, 1, at(3000 + i), at(3100), 0, None) for i in range(25)]
    for sync_id in [*IDS, *rng.choices(IDS, k=50), *[None] * 25]:
        created = _random_boundary_time(rng)
        row = (
            sync_id,
            rng.choice([None, 1, 1, 4, 4, 4]),
            rng.choice([None, 0, 1, 1, 5]),
            rng.choice([None, 1, 1, 1, 2, 3, 2**40, 55]),
            rng.choice([None, *[at(created)] * 12]),
            rng.choice(
                [
                    None,
                    *[
                        at(created + elapsed)
                        for elapsed in (0, 0.0004, 1.5, -1.5, 5, 5, 360_061)
                    ],
                ]
            ),
            rng.choice([None, 0, 0, 0, 1]),
            rng.choice([None, None, "00:00:05"]),
        )
        rows += [row] * rng.choice([1] * 9 + [2])
    return rows


def _make_commits() -> list[tuple]:
    commits = [
        ("ack_sync", 0, 400),
        ("ack_sync", 0, 200),
        ("ack_sync", 1, 2**34),
        ("ack_sync", 2, 1),
        ("ACK_SYNC", 3, 50),
        ("archive", 0, 100),
        ("archive", 9, 3),
    ]
    return [(i, *commit, at(i)) for i, commit in enumerate(commits)]


def _make_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for event_id in range(200):
        seconds = rng.randrange(0, 40) * 1800
        device_time = at(seconds + rng.choice([0, 0.25, 1, 600, 601, -DAY]))
        device_time_str = f"{device_time:%Y-%m-%d %H:%M:%S.%f}"[
            : rng.choice([19, 19, 23, 26, 21])
        ]
        rows.append(
            (
                event_id,
                rng.choice([None, 1, 1, 1, 2, 100 + event_id]),
                rng.choice([None, "2025-02-30 24:00:00", *[device_time_str] * 10]),
                rng.choice([None, "", *[f"{at(seconds):%Y-%m-%d %H:%M:%S}.0"] * 10]),
                rng.choice([None, "UTC", "+05:30", "UTC-05:00", *["UTC+00:00"] * 8]),
                rng.choice(
                    [
                        None,
                        "IST",
                        "+05:30",
                        "UT",
                        "America/New_York",
                        "America/St_Johns",
                    ]
                ),
                rng.choice([None, 0, 1, 2]),
            )
        )
    return rows
