"""Parse the JSON object at the start of an ack payload.

Each payload is parsed once into a map from field name to string. The map preserves document order and
duplicate keys, so the last occurrence of a field takes precedence regardless of its alias. It does not
preserve whether a value was quoted or how a floating-point number was formatted. Only the rare payloads
where that matters are parsed a second time.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    map_filter,
    map_values,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    substring,
    substring_index,
    timestamp_millis,
    transform,
    try_element_at,
    unix_millis,
    when,
)

# Supported ack fields, mapped to the JSON key aliases that devices use for each.
FIELDS = {
    "req_id": ("req_id", "reqId"),
    "source_id": ("source_id", "sourceId"),
    "structure_id": ("structure_id", "structureId"),
    "license_id": ("license_id", "licenseId"),
    "expiry_date": ("expiry_date", "expiryDate"),
    "topic": ("topic",),
    "key": ("key",),
    "duration": ("duration",),
    "timestamp_type": ("timestampType",),
    "body_timestamp": ("timestamp",),
    "shift_terminal_time": ("shiftTerminalTime",),
}

# Numeric fields must be 64-bit integers (32-bit for INT32_FIELD_NAME), and the time field must be a timestamp.
# All other known fields are strings.
NUMERIC_FIELD_NAMES = ("partition", "offset", "timestamp")
INT32_FIELD_NAME = "partition"
TIME_FIELD_NAME = "shiftTerminalTime"
STRING_FIELD_NAMES = tuple(
    name
    for names in FIELDS.values()
    for name in names
    if name not in (*NUMERIC_FIELD_NAMES, TIME_FIELD_NAME)
)
KNOWN_FIELD_NAMES = (*STRING_FIELD_NAMES, *NUMERIC_FIELD_NAMES, TIME_FIELD_NAME)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_INTEGER = r"\A-?\d+\z"
_ISO_INSTANT = (
    r"\A\d{4}-\d\d-\d\d"
    r"(?:T((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d+)?)?"
    r"(Z|[+-](?:(?:0\d|1[0-7])(?::?[0-5]\d)?|18(?::?00)?))?)?\z"
)
# Matches the next number that exceeds the JSON parser's length limit, along with the text preceding it.
_OVERLONG_NUMBER = (
    rf'\G((?:"{_STRING_BODY}"|[^"\d-]++|[\d.eE+-]{{1,999}}+(?![\d.eE+-]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,\]}])"
)
# Epoch milliseconds with a larger absolute value overflow a timestamp and are parsed as null.
_MAX_EPOCH_MILLIS = (2**63 - 1) // 1000
_REPLACEMENT_CHAR = "\ufffd"


def decode_payload_utf8(payload: Column) -> Column:
    """Decode the payload as UTF-8, truncating at the first invalid byte.

    Invalid bytes inside the JSON object leave it truncated and therefore malformed; those after it are ignored.
    """
    text = payload.cast("string")
    sanitized = make_valid_utf8(replace(text, lit(_REPLACEMENT_CHAR), lit("???")))
    valid_byte_count = octet_length(substring_index(sanitized, _REPLACEMENT_CHAR, 1))
    return when(is_valid_utf8(text), text).otherwise(
        substring(payload, 1, valid_byte_count).cast("string")
    )


def parse_json_fields(text: Column) -> Column:
    """Strictly parse the leading JSON object into a map of its top-level fields, or return null if there is none."""
    return from_json(text, "map<string,string>", _STRICT_JSON)


def outline(text: Column) -> Column:
    """Reduce valid JSON to its keys and types by emptying string values and truncating numbers to one digit."""
    token_pattern = rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}"|-?(\d)[\d.eE+-]*+'
    return regexp_replace(text, token_pattern, "$1$2$2$3")


def json_type(outline_value: Column) -> Column:
    """Return the JSON type of a field value from a parsed `outline`."""
    return (
        when(outline_value.isNull(), "null")
        .when(outline_value == "", "string")
        .when(outline_value.startswith("{"), "object")
        .when(outline_value.startswith("["), "array")
        .when(outline_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


@cache
def checked_members(payload: str) -> Column:
    """Parse and type-check a payload column's fields, preserving number formatting. Return null if malformed."""
    text = regexp_replace(decode_payload_utf8(col(payload)), _OVERLONG_NUMBER, '$1"$2"')
    nested_fields = map_filter(
        parse_json_fields(outline(text)),
        lambda name, value: _looks_like_container(value)
        & name.isin(*STRING_FIELD_NAMES),
    )
    numbers_quoted = regexp_replace(
        text, rf'"({_STRING_BODY})"|(-?\d[\d.eE+-]*+)', '"$1$2"'
    )

    def validate_fields(fields: Column) -> Column:
        suspect_fields = map_filter(
            fields,
            lambda name, value: _has_invalid_type(name, value)
            | _has_ambiguous_type(name, value),
        )
        has_valid_types = (size(map_filter(fields, _has_invalid_type)) == 0) & (
            size(nested_fields) == 0
        )
        skip_reparse = fields.isNull() | (size(suspect_fields) == 0)
        return when(skip_reparse, fields).when(
            has_valid_types, parse_json_fields(numbers_quoted)
        )

    return evaluate_once(parse_json_fields(text), validate_fields)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often it is referenced."""
    return transform(array(value), func)[0]


def get_last_field(fields: Column, *names: str) -> Column:
    """Return the value of the last field matching any of ``names``, even if that value is null."""
    return try_element_at(
        map_values(map_filter(fields, lambda name, _: name.isin(*names))), lit(-1)
    )


def parse_timestamp_field(value: Column) -> Column:
    """Parse epoch milliseconds or an ISO-8601 string (UTC by default) into a timestamp truncated to milliseconds."""

    def extract_group(group: int, default: str) -> Column:
        return coalesce(
            nullif(regexp_extract(value, _ISO_INSTANT, group), lit("")), lit(default)
        )

    iso_text = concat(
        substring(value, 1, 10),
        lit("T"),
        extract_group(1, "00:00"),
        extract_group(2, ":00"),
        extract_group(3, "Z"),
    )
    epoch_ms = value.try_cast("long")
    valid_epoch_ms = when(
        epoch_ms.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), epoch_ms
    )
    parsed_ms = unix_millis(iso_text.try_cast("timestamp"))
    return timestamp_millis(
        when(value.rlike(_INTEGER), valid_epoch_ms).when(value.isNotNull(), parsed_ms)
    )


def _has_invalid_type(name: Column, value: Column) -> Column:
    in_range = (
        when(name == INT32_FIELD_NAME, value.try_cast("int"))
        .otherwise(value.try_cast("long"))
        .isNotNull()
    )
    is_valid_integer = value.rlike(_INTEGER) & in_range
    is_iso_timestamp = (
        value.rlike(_ISO_INSTANT)
        & substring_index(value, "T", 1).try_cast("date").isNotNull()
    )
    return (
        when(value.isNull(), False)
        .when(name.isin(*NUMERIC_FIELD_NAMES), ~is_valid_integer)
        .when(name == TIME_FIELD_NAME, ~(is_valid_integer | is_iso_timestamp))
        .otherwise(False)
    )


def _has_ambiguous_type(name: Column, value: Column) -> Column:
    """Check whether a string field may actually be an object, an array or a number reformatted by the parser."""
    maybe_reformatted = value.isin("0", '"Infinity"', '"-Infinity"') | (
        value.contains(".") & value.rlike(r"\A-?\d+\.\d+(E-?\d+)?\z")
    )
    return (
        value.isNotNull()
        & (_looks_like_container(value) | maybe_reformatted)
        & name.isin(*STRING_FIELD_NAMES)
    )


def _looks_like_container(value: Column) -> Column:
    return value.isNotNull() & (value.startswith("{") | value.startswith("["))
