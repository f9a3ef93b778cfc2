"""Naive row-by-row reference implementations of the windowing and payload decoding rules."""

import json
import re
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from ackledger.functions.payloads import (
    FIELDS,
    KNOWN_FIELD_NAMES,
    NUMERIC_FIELD_NAMES,
    TIME_FIELD_NAME,
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def window_starts(times: Iterable[int], window_size: int) -> list[int]:
    starts = []
    for time in sorted(times):
        if not starts or time >= starts[-1] + window_size:
            starts.append(time)
    return starts


def decode(payload: bytes) -> dict | None:
    """Parse a payload into typed fields, or return None if it is malformed."""
    fields = dict.fromkeys(FIELDS)
    try:
        for name, value in _parse_json_members(payload):
            if name in KNOWN_FIELD_NAMES:
                parsed_value = _parse_field_value(name, value)
                fields |= {
                    field: parsed_value
                    for field, aliases in FIELDS.items()
                    if name in aliases
                }
    except ValueError:
        return None
    return fields | {"body_timestamp": fields["body_timestamp"] or 0}


def _parse_json_members(payload: bytes) -> list[tuple]:
    text = payload.decode(errors="surrogateescape").lstrip(" \t\r\n")
    decoder = json.JSONDecoder(
        object_pairs_hook=list, parse_int=str, parse_float=str, parse_constant=int
    )
    members, end = decoder.raw_decode(text)
    if not text[:end].encode().startswith(b"{"):
        raise ValueError("not an object")
    return members


def _parse_field_value(name: str, value: object) -> object:
    if isinstance(value, list):
        raise ValueError("a container")
    if value is None:
        return None
    text = json.dumps(value) if isinstance(value, bool) else value
    integer_match = re.fullmatch(r"-?[0-9]+", text)
    if name == TIME_FIELD_NAME:
        return (
            _EPOCH + timedelta(milliseconds=int(text))
            if integer_match
            else _parse_timestamp(text)
        )
    if name in NUMERIC_FIELD_NAMES and not integer_match:
        raise ValueError("not a whole number")
    return int(text) if name in NUMERIC_FIELD_NAMES else text


def _parse_timestamp(text: str) -> datetime:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?[0-5]\d)?)?)?", text
    ):
        raise ValueError("not ISO-8601")
    instant = datetime.fromisoformat(text)
    instant = instant.replace(
        microsecond=instant.microsecond // 1000 * 1000, tzinfo=instant.tzinfo or UTC
    )
    if abs(instant.utcoffset()) > timedelta(hours=18):
        raise ValueError("no such zone")
    return instant
