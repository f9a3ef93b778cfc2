"""Format-preserving pseudonymization of PII.

Each value is validated and then mapped through a keyed Feistel permutation of all valid values of its PII type. A card
number therefore becomes another valid card number, distinct values never collide, and equal values get the same
pseudonym in every document, regardless of punctuation. No lookup table or shuffle is needed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    format_string,
    instr,
    last_day,
    lit,
    lower,
    make_date,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring,
    to_char,
    transform,
    translate,
    when,
    zip_with,
)

from ackledger.llm.columns import let, int_div, unique_column_name
from ackledger.llm.feistel import (
    RoundFunction,
    keyed_round_function,
    permute_index,
    permute_symbols,
)

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

# Maps each date regex to the format used to parse it.
_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "yyyy-MM-dd",
    r"\d{4}/\d\d/\d\d": "yyyy/MM/dd",
    r"\d\d\.\d\d\.\d{4}": "dd.MM.yyyy",
    r"\d\d/\d\d/\d{4}": "MM/dd/yyyy",
}
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_LABEL = (
    r"""(?:AKIA|ghp_|(?i:password|passwd|secret|token|api_?key) ?[=:] ?["']?)"""
)

# A match must not start or end inside a word or a longer dotted number.
_BEFORE = r"(?<![\p{L}\d])(?<!\d\.)"
_AFTER = r"(?![\p{L}\d]|\.\d)"

# Every PII value contains one of these characters. Most lines contain none and can skip the full regex search.
_PREFILTER_PATTERN = "[0-9@=:_K]"


@dataclass(frozen=True)
class PiiFormat:
    """A PII type: ``pattern`` matches candidates, and ``pseudonym`` returns the replacement, or null if invalid."""

    pattern: str
    pseudonym: Callable[[Column, RoundFunction], Column]


def _extract_alphanumerics(value: Column) -> Column:
    return regexp_replace(value, "[^A-Za-z0-9]", "")


def _restore_punctuation(value: Column, symbols: Column) -> Column:
    """Replace the letters and digits in ``value`` with ``symbols``, preserving punctuation."""
    return _interleave(split(value, "[A-Za-z0-9]"), split(symbols, ""))


def _interleave(separators: Column, tokens: Column) -> Column:
    return array_join(
        zip_with(
            separators, tokens, lambda separator, token: concat_ws("", separator, token)
        ),
        "",
    )


def _prefix_preserving_permuter(
    prefix_pattern: str,
) -> Callable[[Column, RoundFunction], Column]:
    """Return a function that permutes all letters and digits after the prefix matched by ``prefix_pattern``."""

    def permute_suffix(value: Column, scramble: RoundFunction) -> Column:
        suffix = regexp_replace(value, f"^{prefix_pattern}", "")
        prefix = regexp_extract(value, f"^{prefix_pattern}", 0)
        return concat(
            prefix,
            _restore_punctuation(
                suffix, permute_symbols(_extract_alphanumerics(suffix), scramble)
            ),
        )

    return permute_suffix


def _pseudonymize_email(value: Column, scramble: RoundFunction) -> Column:
    """Lowercase and permute an email address, preserving only the top-level domain."""
    tld_pattern = r"\.[^.]+$"
    without_tld = lower(regexp_replace(value, tld_pattern, ""))
    permuted = _restore_punctuation(
        without_tld, permute_symbols(_extract_alphanumerics(without_tld), scramble)
    )
    return concat(permuted, regexp_extract(value, tld_pattern, 0))


def _append_luhn_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    weighted_digits = transform(split(reverse(payload), ""), weight_digit)
    total = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _pseudonymize_card(value: Column, scramble: RoundFunction) -> Column:
    """Permute a card number, preserving the first digit (the card network) and recomputing the Luhn check digit."""
    payload = regexp_replace(_extract_alphanumerics(value), ".$", "")
    permuted = concat(
        substring(payload, 1, 1), permute_symbols(substr(payload, lit(2)), scramble)
    )
    is_valid = _append_luhn_digit(payload) == _extract_alphanumerics(value)
    return when(
        is_valid, _restore_punctuation(value, let(permuted, _append_luhn_digit))
    )


def _pseudonymize_iban(value: Column, scramble: RoundFunction) -> Column:
    """Permute an IBAN, preserving the country code and recomputing the two check digits."""
    country = substring(value, 1, 2)
    account = substr(_extract_alphanumerics(value), lit(5))

    def update_mod97(remainder: Column, symbol: Column) -> Column:
        return (
            remainder * when(symbol <= "9", 10).otherwise(100)
            + conv(symbol, 36, 10).cast("int")
        ) % 97

    def build_iban(bban: Column) -> Column:
        remainder = aggregate(
            split(concat(bban, country, lit("00")), ""), lit(0), update_mod97
        )
        return concat(country, format_string("%02d", 98 - remainder), bban)

    pseudonym = let(permute_symbols(account, scramble), build_iban)
    return when(
        build_iban(account) == _extract_alphanumerics(value),
        _restore_punctuation(value, pseudonym),
    )


def _pseudonymize_ssn(value: Column, scramble: RoundFunction) -> Column:
    """Permute an SSN among the valid numbers: area 1 to 899 except 666, group 1 to 99 and serial 1 to 9999."""
    area, group, serial = (split(value, "-")[part].cast("long") for part in range(3))
    rank = ((area - 1 - (area > 666).cast("int")) * 99 + group - 1) * 9999 + serial - 1

    def format_ssn(new_rank: Column) -> Column:
        area_rank = int_div(new_rank, 99 * 9999) + 1
        parts = (
            area_rank + (area_rank >= 666).cast("int"),
            int_div(new_rank, 9999) % 99 + 1,
            new_rank % 9999 + 1,
        )
        return format_string("%03d-%02d-%04d", *parts)

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid, let(permute_index(rank, 898 * 99 * 9999, scramble), format_ssn)
    )


def _pseudonymize_ip_address(value: Column, scramble: RoundFunction) -> Column:
    def format_ip(permuted: Column) -> Column:
        return format_string(
            "%d.%d.%d.%d",
            *[shiftright(permuted, shift) % 256 for shift in (24, 16, 8, 0)],
        )

    ip_int = aggregate(
        split(value, r"\."),
        lit(0).cast("long"),
        lambda acc, octet: acc * 256 + octet.cast("int"),
    )
    return let(permute_index(ip_int, 2**32, scramble), format_ip)


def _pseudonymize_date(value: Column, scramble: RoundFunction) -> Column:
    """Permute a date among the valid calendar dates from `FIRST_DATE` to `LAST_DATE`."""
    date_format = coalesce(
        *[when(value.rlike(pattern), fmt) for pattern, fmt in _DATE_FORMATS.items()]
    )
    year, month, day = (
        substr(value, instr(date_format, field), lit(len(field))).cast("int")
        for field in ("yyyy", "MM", "dd")
    )
    in_range = year.between(FIRST_DATE.year, LAST_DATE.year) & month.between(1, 12)
    month_start = when(in_range, make_date(year, month, lit(1)))
    epoch = lit(FIRST_DATE.isoformat()).cast("date")
    new_offset = permute_index(
        datediff(month_start, epoch) + day - 1,
        (LAST_DATE - FIRST_DATE).days + 1,
        scramble,
    )
    is_valid = day.between(1, dayofmonth(last_day(month_start)))
    return when(is_valid, to_char(date_add(epoch, new_offset.cast("int")), date_format))


PII_FORMATS = {
    "email": PiiFormat(
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
        _pseudonymize_email,
    ),
    "secret": PiiFormat(
        rf"AKIA[A-Z0-9]{{16}}{_AFTER}|{_SECRET_LABEL}(?=[A-Za-z_+/-]{{0,64}}\d)[\w+/-]{{8,}}",
        _prefix_preserving_permuter(_SECRET_LABEL),
    ),
    "iban": PiiFormat(
        rf"[A-Z]{{2}}\d\d(?:[A-Z\d]{{11,30}}|(?: [A-Z\d]{{4}}){{2,7}}(?: \d{{1,3}})?){_AFTER}",
        _pseudonymize_iban,
    ),
    "card": PiiFormat(
        rf"(?:\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}){_AFTER}",
        _pseudonymize_card,
    ),
    "ssn": PiiFormat(rf"\d{{3}}-\d\d-\d{{4}}{_AFTER}", _pseudonymize_ssn),
    "date": PiiFormat(
        rf"(?:{'|'.join(_DATE_FORMATS)})(?:(?=T\d)|{_AFTER})", _pseudonymize_date
    ),
    "ip": PiiFormat(rf"{_OCTET}(?:\.{_OCTET}){{3}}{_AFTER}", _pseudonymize_ip_address),
    "phone": PiiFormat(
        rf"(?:(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}"
        rf"|\+[1-9](?:[ -]?\d){{7,14}}){_AFTER}",
        _prefix_preserving_permuter(r"\+(?:1|\d{1,3}(?=\D)|\d)"),
    ),
}


def pseudonymize(
    docs_df: DataFrame, key: str, pii_types: Sequence[str] = tuple(PII_FORMATS)
) -> DataFrame:
    """Pseudonymize the given `PII_FORMATS` types in ``text``, and count the replacements in ``n_pseudonyms``.

    Candidates that fail validation and all other text are unchanged. Null and empty texts pass through with a count
    of 0. Rows are processed independently, so duplicates are preserved and empty input gives empty output. Other
    columns are unchanged, except that an existing ``n_pseudonyms`` column is overwritten.

    Anyone with ``key`` can reverse the permutations. The key appears in the query plan, so protect event logs as well.
    """
    if not key or not pii_types:
        raise ValueError("pseudonyms need a key and at least one kind of value")
    result_col = unique_column_name(docs_df, "rewritten")
    result_df = docs_df.withColumn(
        result_col,
        _pseudonymize_text(
            col("text"), key, {name: PII_FORMATS[name] for name in pii_types}
        ),
    )
    text = coalesce(col(result_col)["text"], "text")
    count = coalesce(col(result_col)["count"], lit(0))
    return result_df.withColumns(
        {"text": text, "n_pseudonyms": count.cast("long")}
    ).drop(result_col)


def _pseudonymize_text(text: Column, key: str, formats: dict[str, PiiFormat]) -> Column:
    """Return a struct of the pseudonymized ``text`` and replacement ``count``, or null if nothing can match."""
    candidate_pattern = (
        f"{_BEFORE}(?:{'|'.join(fmt.pattern for fmt in formats.values())})"
    )

    def pseudonymize_value(value: Column) -> Column:
        return coalesce(
            *[
                when(
                    value.rlike(f"^(?:{fmt.pattern})$"),
                    fmt.pseudonym(value, keyed_round_function(key, pii_type)),
                )
                for pii_type, fmt in formats.items()
            ]
        )

    def build_result(new_text: Column, count: Column) -> Column:
        return struct(new_text.alias("text"), count.alias("count"))

    def pseudonymize_line(line: Column) -> Column:
        def replace_matches(matches: Column, pseudonyms: Column) -> Column:
            replacements = zip_with(
                pseudonyms, matches, lambda new, old: coalesce(new, old)
            )
            return build_result(
                _interleave(split(line, candidate_pattern), replacements),
                size(array_compact(pseudonyms)),
            )

        def pseudonymize_matches(matches: Column) -> Column:
            return when(
                size(matches) > 0,
                let(
                    transform(matches, pseudonymize_value),
                    lambda new: replace_matches(matches, new),
                ),
            )

        line_result = when(
            line.rlike(_PREFILTER_PATTERN),
            let(
                regexp_extract_all(line, lit(candidate_pattern), 0),
                pseudonymize_matches,
            ),
        )
        return coalesce(line_result, build_result(line, lit(0)))

    def merge_lines(line_results: Column) -> Column:
        total = aggregate(line_results["count"], lit(0), lambda acc, x: acc + x)
        return build_result(array_join(line_results["text"], "\n"), total)

    return when(
        text.rlike(_PREFILTER_PATTERN),
        let(transform(split(text, "\n"), pseudonymize_line), merge_lines),
    )
