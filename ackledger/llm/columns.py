"""Column expressions that several corpus operators share. All are built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """The runs of characters between ASCII white space. A null text has none."""
    return regexp_extract_all(text_or_empty(text), lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    return size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. A plain column may be inlined into a lambda and computed per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Whole-number division, without a detour through floating point."""
    return call_function("div", dividend, lit(divisor))


def digest(value: Column | str) -> Column:
    """Sixteen bytes that stand for a text or a byte string in joins."""
    return unhex(substring(sha2(value, 256), 1, 32))


def row_fingerprint(rows: DataFrame, names: list[str] | None = None) -> Column:
    """A 128-bit hash of the named columns, or else of all, as a struct of ``high`` and ``low``."""
    values = []
    for name, kind in rows.select(*map(named, names or rows.columns)).dtypes:
        is_hashable = "map<" not in kind and "variant" not in kind
        values += [
            named(name).isNull(),
            named(name) if is_hashable else named(name).cast("string"),
        ]
    return struct(
        xxhash64(lit(1), *values).alias("high"), xxhash64(lit(2), *values).alias("low")
    )


def named(name: str) -> Column:
    """The column of exactly this name, which may hold dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that clashes with none of the caller's."""
    taken = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name.lower() in taken:
        name = f"_{name}"
    return name
