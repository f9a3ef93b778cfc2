"""Regex fast path for the payloads that nearly all devices send.

A plain payload is a correctly typed JSON object in printable ASCII, without escapes, in which only unknown
fields contain decimals or one level of nested object. A single regex matches it and extracts the
requested fields, two to three times as fast as a full parse. All other payloads, valid or not, fall back to
`ackledger.functions.payloads`, the source of truth for payload semantics.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import octet_length, regexp_replace, split, substring, when

from ackledger.functions.payloads import (
    KNOWN_FIELD_NAMES,
    NUMERIC_FIELD_NAMES,
    INT32_FIELD_NAME,
    TIME_FIELD_NAME,
)

# Java matches an enumerated character class with a single table lookup, but checks ranges sequentially.
_CHARACTER = (
    "["
    + "".join(re.escape(chr(code)) for code in range(32, 127) if chr(code) not in '"\\')
    + "]"
)
_WHITESPACE = "[ \t\r\n]*"
_INTEGER = r"-?(?:[1-9]\d*|0)"
_SCALAR = f'"{_CHARACTER}*"|{_INTEGER}|null|true|false'
_DAY_OF_ANY_YEAR = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_INSTANT = (
    rf'"\d{{4}}-(?:{_DAY_OF_ANY_YEAR})T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?'
    r'(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d)?"'
)
_SEPARATOR = "\t"


def extract_fields(payload: Column, field_aliases: Sequence[Sequence[str]]) -> Column:
    """Extract the last value for each alias group into an array for `is_plain_payload` and `get_extracted_field`."""
    text = payload.cast("string")
    replacement = "".join(
        f"{_SEPARATOR}${index + 1}" for index in range(len(field_aliases))
    )
    return when(
        text.startswith("{"),
        split(
            regexp_replace(text, _plain_payload_pattern(field_aliases), replacement),
            _SEPARATOR,
        ),
    )


def is_plain_payload(extracted: Column) -> Column:
    return extracted[0] == ""


def get_extracted_field(extracted: Column, index: int) -> Column:
    """Return the string value of the requested field at the zero-based ``index``."""
    token = extracted[index + 1]
    unquoted = substring(token, 2, octet_length(token) - 2)
    return when(token.startswith('"'), unquoted).when(~token.isin("", "null"), token)


def _plain_payload_pattern(field_aliases: Sequence[Sequence[str]]) -> str:
    typed_fields = [*NUMERIC_FIELD_NAMES, TIME_FIELD_NAME]
    decimal_pattern = rf"{_INTEGER}\.\d+"
    flat_object_pattern = _object_pattern(
        _field_pattern(f"{_CHARACTER}*", f"{decimal_pattern}|{_SCALAR}")
    )
    field_patterns = [
        *[
            _field_pattern(_any_name_pattern(names), f"({_value_pattern(names[0])})")
            for names in field_aliases
        ],
        _field_pattern(_other_name_pattern(typed_fields), _SCALAR),
        *[_field_pattern(name, _value_pattern(name)) for name in typed_fields],
        _field_pattern(
            _other_name_pattern(KNOWN_FIELD_NAMES),
            f"{decimal_pattern}|{flat_object_pattern}",
        ),
    ]
    return rf"\A{_object_pattern('|'.join(field_patterns))}{_WHITESPACE}\z"


def _value_pattern(name: str) -> str:
    """Build the regex for a field's value, limiting the digits in numeric and time fields to rule out overflow."""
    bounded_int_pattern = (
        rf"-?(?:[1-9]\d{{0,{8 if name == INT32_FIELD_NAME else 17}}}|0)"
    )
    if name == TIME_FIELD_NAME:
        return f"{bounded_int_pattern}|{_INSTANT}|null"
    return f"{bounded_int_pattern}|null" if name in NUMERIC_FIELD_NAMES else _SCALAR


def _object_pattern(field_pattern: str) -> str:
    return rf'\{{(?:{_WHITESPACE}"(?:{field_pattern})(?:,|(?={_WHITESPACE}\}})))*+(?<!,){_WHITESPACE}\}}'


def _field_pattern(name_pattern: str, value_pattern: str) -> str:
    return f'{name_pattern}":{_WHITESPACE}(?:{value_pattern})'


def _any_name_pattern(names: Sequence[str]) -> str:
    return f"(?:{'|'.join(names)})"


def _other_name_pattern(names: Sequence[str]) -> str:
    return f'(?!{_any_name_pattern(names)}"){_CHARACTER}*'
