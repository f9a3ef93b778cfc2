"""Decoding and validation tests. All payloads, including the corrupt ones, are synthetic."""

import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, unix_millis

from ackledger.functions.payloads import FIELDS, KNOWN_FIELD_NAMES
from ackledger.functions.plain_payloads import extract_fields, is_plain_payload
from ackledger.operators.decode import decode_acks, rejected_records, validate
from ackledger.reports.topic import profile_payload_fields
from ackledger.schemas import RAW_ACKS
from tests import brute_force
from tests.support import at, frame, collect_tuples

DECODE_CASES = [
    (b'{"req_id":"a","other":1}', "a", None),
    (b'{"reqId":"b"}', "b", None),
    (b'{"req_id":"a","reqId":"b"}', "b", None),
    (b'{"reqId":"b","req_id":"a"}', "a", None),
    (b'{"req_id":123}', "123", None),
    (b'{"req_id":1.50}', "1.50", None),
    (b'{"req_id":1e999}', "1e999", None),
    (b' {"req_id":-0}', "-0", None),
    (b'{"req_id":true}', "true", None),
    (b'{"req_id":""}', "", None),
    (b'{"req_id":"null"}', "null", None),
    (b'{"req_id":" a "}', " a ", None),
    (rb'{"req\u005fid":"\u007b\"x\":1}"}', '{"x":1}', None),
    (b'{"req_id":"a"} x', "a", None),
    (b'{"req_id":"\xef\xbf\xbd"}\xff', "\ufffd", None),
    (b'{"req_id":"a","note":"' + b'x\\"' * 25_000 + b'","topic":"[1]"}', "a", None),
    (b'{"req_id":"a"' + b',"n":1' * 12_000 + b"}", "a", None),
    (b'{"req_id":' + b"7" * 1001 + b"}", "7" * 1001, None),
    (
        b'{"n":[1.5,-' + b"8" * 2000 + b'],"req_id":' + b"7" * 1001 + b"} x",
        "7" * 1001,
        None,
    ),
    (
        b'{"req_id":"a","partition":-2147483648,"offset":"9223372036854775807"}',
        "a",
        None,
    ),
    (b'{"req_id":"a","partition":2147483648,"partition":1}', None, "malformed"),
    (b'{"req_id":"a","timestamp":9223372036854775808}', None, "malformed"),
    (b'{"req_id":"a","shiftTerminalTime":-9223372036854775809}', None, "malformed"),
    (b'{"req_id":"a","reqId":null}', None, "missing_req_id"),
    (b'{"REQ_ID":"a"}', None, "missing_req_id"),
    (b'{"data":{"req_id":"a"}}', None, "missing_req_id"),
    (b"{}", None, "missing_req_id"),
    (b'{"req_id":{"x":1}}', None, "malformed"),
    (b'{"req_id":[],"req_id":"a"}', None, "malformed"),
    (b'{"req_id":"a","offset":1.5}', None, "malformed"),
    (b'{"req_id":"a","shiftTerminalTime":"2025-02-29T00:00:00"}', None, "malformed"),
    (b'{"req_id":"a\xff"}', None, "malformed"),
    (b'{"req_id":"a"', None, "malformed"),
    (b'{"req_id":"a",}', None, "malformed"),
    (b"{'req_id':'a'}", None, "malformed"),
    (b'[{"req_id":"a"}]', None, "malformed"),
    (b'\t"a"', None, "malformed"),
    (b"null", None, "malformed"),
    (b"", None, "malformed"),
    (None, None, "malformed"),
]

VALUES = [
    *[
        '"a"',
        '""',
        '"null"',
        '"{x}"',
        '"[1]"',
        '"1.5"',
        '"a\\"b"',
        '"\\u00e9"',
        '"\u00e9"',
        '"x:\\\\"',
        '"7"',
        '"-3"',
    ],
    *[
        "7",
        "0",
        "-0",
        "1.50",
        "2e3",
        "07",
        "true",
        "null",
        "NaN",
        "{}",
        '{"req_id":"in"}',
        '{"a":{"b":[1]}}',
        "[1]",
    ],
    *[
        '"2024-02-29T10:00:00"',
        '"2025-03-31T23:59:59.1239+05:30"',
        '"2025-04-31T00:00:00Z"',
        '"2025-03-03T10:00Z"',
    ],
]


def records(spark, payloads):
    return frame(
        spark,
        [(None, payload, 0, offset, at(0)) for offset, payload in enumerate(payloads)],
        RAW_ACKS,
    )


def random_payload(rng: random.Random) -> bytes:
    names = rng.choices(
        [
            *KNOWN_FIELD_NAMES,
            "req_id",
            "reqId",
            "shiftTerminalTime",
            "other",
            "off",
            "",
        ],
        k=rng.randrange(4),
    )
    whitespace = rng.choice(["", "", " ", "\n "])
    members = ",".join(
        f'{whitespace}"{name}":{whitespace}{rng.choice(VALUES)}' for name in names
    )
    payload = bytearray(f"{{{members}{whitespace}}}".encode())
    if rng.random() < 0.3:
        pos = rng.randrange(len(payload) + 1)
        payload[pos : pos + rng.randrange(2)] = rng.choice(
            [b"", b",", b'"', b"}", b" ", b"\\", b"\t", b"\xff"]
        )
    return bytes(payload)


def test_validate_returns_req_id_or_reject_reason(spark):
    validated_df = validate(
        records(spark, [payload for payload, *_ in DECODE_CASES])
    ).orderBy("msg_offset")
    assert collect_tuples(validated_df.select("req_id", "reject_reason")) == [
        tuple(expected) for _, *expected in DECODE_CASES
    ]


@pytest.mark.parametrize(
    "fields",
    [[], [name for name in FIELDS if name != "req_id"]],
    ids=["id_only", "all_fields"],
)
def test_decoding_matches_reference_parser_on_random_payloads(spark, fields):
    rng = random.Random(0)
    payloads = [random_payload(rng) for _ in range(8_000)]
    raw_df = records(spark, payloads)
    actual = collect_tuples(
        validate(raw_df, *fields)
        .orderBy("msg_offset")
        .select("reject_reason", "req_id", *fields)
    )
    for payload, (reason, *values) in zip(payloads, actual, strict=True):
        expected = brute_force.decode(payload)
        assert (reason == "malformed") == (expected is None), payload
        if expected is not None:
            assert values == [expected[name] for name in ("req_id", *fields)], payload
    fast_path_count = raw_df.where(
        is_plain_payload(extract_fields(col("payload"), [FIELDS["req_id"]]))
    ).count()
    assert (
        1_000
        < fast_path_count
        < sum(reason != "malformed" for reason, *_ in actual) - 500
    )


def test_broker_metadata_overrides_payload_fields(spark):
    payload = b'{"req_id":"a","key":"body","offset":-1,"shiftTerminalTime":"2025-03-09T02:30:00.1239"}'
    keys = [b"dev-1", None, b"", b"dev\xe2\x82-\xff"]
    raw_df = frame(
        spark, [(key, payload, 2, 7 + i, at(0)) for i, key in enumerate(keys)], RAW_ACKS
    )
    acks_df = decode_acks(raw_df).orderBy("msg_offset")
    expected_keys = [(7, "dev-1"), (8, "body"), (9, ""), (10, "dev\ufffd-\ufffd")]
    assert collect_tuples(acks_df.select("msg_offset", "ack_key")) == expected_keys
    expected_shift_time = datetime(2025, 3, 9, 2, 30, 0, 123_000, tzinfo=UTC)
    fields_df = acks_df.select(
        "partition_id", "topic", "body_timestamp", "shift_terminal_time"
    )
    assert set(collect_tuples(fields_df)) == {(2, None, 0, expected_shift_time)}


def test_epoch_millis_are_decoded_unless_they_overflow(spark):
    max_ms = (2**63 - 1) // 1000
    cases = {
        1_741_000_000_000_000: True,
        max_ms: True,
        -max_ms: True,
        max_ms + 1: False,
        -(2**63): False,
    }
    acks_df = decode_acks(
        records(
            spark,
            [b'{"req_id":"a","shiftTerminalTime":%d}' % epoch_ms for epoch_ms in cases],
        )
    )
    actual = collect_tuples(
        acks_df.orderBy("msg_offset").select(unix_millis("shift_terminal_time"))
    )
    assert actual == [
        (epoch_ms if in_range else None,) for epoch_ms, in_range in cases.items()
    ]


def test_rejected_records_preserve_raw_payload(spark):
    rejected_df = rejected_records(
        validate(records(spark, [b'{"req_id":"a"}', b"\xff\x00"]))
    )
    assert collect_tuples(rejected_df) == [
        (None, b"\xff\x00", 0, 1, at(0), "malformed")
    ]


def test_field_profile_uses_last_value_of_duplicate_key(spark):
    payload = rb'{"req_id":"1","x":1,"x":"true","y\u0041":{"z":1},"e":[],"n":null,"s":"\":"} {"after":1}'
    profile_df = profile_payload_fields(records(spark, [payload])).select(
        "field_name", "json_type"
    )
    expected = {
        "req_id": "string",
        "x": "string",
        "yA": "object",
        "e": "array",
        "n": "null",
        "s": "string",
    }
    assert sorted(collect_tuples(profile_df)) == sorted(expected.items())
