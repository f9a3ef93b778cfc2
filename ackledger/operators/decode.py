"""Decode raw broker records into typed acks. Every operator supports both batch and streaming DataFrames."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
    transform,
    unix_millis,
    when,
)

from ackledger.functions import payloads, plain_payloads

MALFORMED = "malformed"
MISSING_REQ_ID = "missing_req_id"

# A record's position in the topic. Rows that match on both columns are copies of the same record.
POSITION_COLUMNS = ("partition_id", "msg_offset")

_BODY_COLUMNS = (
    "source_id",
    "structure_id",
    "license_id",
    "expiry_date",
    "topic",
    "duration",
    "timestamp_type",
    "body_timestamp",
    "shift_terminal_time",
)


def validate(raw: DataFrame, *fields: str) -> DataFrame:
    """Add ``req_id``, ``reject_reason``, ``arrival_ms`` and the named payload fields to every record.

    Exactly one of ``req_id`` and ``reject_reason`` is null. Invalid payloads never fail the job.
    """
    reason = when(col("is_malformed"), MALFORMED).when(
        col("req_id").isNull(), MISSING_REQ_ID
    )
    return raw.select("*", _decode_payload(("req_id", *fields))).select(
        *raw.columns,
        unix_millis("arrival_ts").alias("arrival_ms"),
        "req_id",
        reason.alias("reject_reason"),
        *map(_cast_field, fields),
    )


def valid_records(raw: DataFrame, *fields: str) -> DataFrame:
    """Run `validate` and return only the valid acks."""
    return validate(raw, *fields).where(col("req_id").isNotNull())


def valid_acks(raw: DataFrame, *fields: str) -> DataFrame:
    """Return only the id, arrival time, position and named fields of valid acks, to keep shuffles small."""
    return valid_records(raw, *fields).select(
        "req_id", "arrival_ms", *POSITION_COLUMNS, *fields
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the rows from `validate` to quarantine, with their raw bytes and reject reason."""
    return records.where(col("reject_reason").isNotNull()).select(
        "msg_key", "payload", *POSITION_COLUMNS, "arrival_ts", "reject_reason"
    )


def nullify_valid_raw_columns(records: DataFrame) -> DataFrame:
    """Set the key, payload and ``arrival_ts`` of valid rows to null. After decoding, only rejected rows need them."""
    is_rejected = col("reject_reason").isNotNull()
    return records.withColumns(
        {
            name: when(is_rejected, col(name))
            for name in ("msg_key", "payload", "arrival_ts")
        }
    )


def device_key() -> Column:
    """Decode the record key as UTF-8, replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(col("msg_key").cast("string"))


def decode_ack_envelopes(raw: DataFrame, *fields: str) -> DataFrame:
    """Return each ack with its broker position, timestamp and key. A null key falls back to the payload's key."""
    return valid_records(raw, "key", *fields).select(
        *POSITION_COLUMNS,
        "arrival_ts",
        coalesce(device_key(), "key").alias("ack_key"),
        "req_id",
        *fields,
    )


def decode_acks(raw: DataFrame) -> DataFrame:
    """Return each ack with its envelope and all supported payload fields."""
    return decode_ack_envelopes(raw, *_BODY_COLUMNS)


@cache
def _decode_payload(fields: tuple[str, ...]) -> Column:
    """Build a single-row generator expression that yields ``is_malformed`` and each field as a string.

    Filters are not pushed through a generator, so a payload is parsed once regardless of how its columns are used.
    """
    field_aliases = [payloads.FIELDS[name] for name in fields]

    def build_row(is_malformed: Column, values: list[Column]) -> Column:
        return struct(
            is_malformed.alias("is_malformed"),
            *[value.alias(name) for value, name in zip(values, fields)],
        )

    def decode_members(members: Column) -> Column:
        return build_row(
            members.isNull(),
            [payloads.get_last_field(members, *aliases) for aliases in field_aliases],
        )

    def decode_extracted(extracted: Column) -> Column:
        fast_path = build_row(
            lit(False),
            [
                plain_payloads.get_extracted_field(extracted, i)
                for i in range(len(fields))
            ],
        )
        fallback = payloads.evaluate_once(
            payloads.checked_members("payload"), decode_members
        )
        return when(plain_payloads.is_plain_payload(extracted), fast_path).otherwise(
            fallback
        )

    return inline(
        transform(
            array(plain_payloads.extract_fields(col("payload"), field_aliases)),
            decode_extracted,
        )
    )


def _cast_field(name: str) -> Column:
    if name == "body_timestamp":
        return coalesce(name, lit("0")).try_cast("long").alias(name)
    if name == "shift_terminal_time":
        return payloads.parse_timestamp_field(col(name)).alias(name)
    return col(name)
