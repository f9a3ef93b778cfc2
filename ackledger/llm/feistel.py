"""Keyed Feistel permutations as column expressions, for integer ranges and for strings (format-preserving)."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    ceil,
    concat_ws,
    conv,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    sqrt,
    substring,
    transform,
    when,
    xxhash64,
)

from ackledger.llm.columns import let, int_div

ROUNDS = 10

# Maps the round number and the half left unchanged in that round to a pseudo-random long.
RoundFunction = Callable[[Column, Column], Column]


def seeded_round_function(*seed: Column | int | str) -> RoundFunction:
    """Build a fast, non-cryptographic round function for random ordering."""
    return lambda round_no, half: xxhash64(*map(lit, seed), round_no, half)


def keyed_round_function(key: str, tweak: str) -> RoundFunction:
    """Build a SHA-256 round function from a secret key. Each tweak selects an independent permutation."""

    def round_fn(round_no: Column, half: Column) -> Column:
        message = concat_ws(
            "|", lit(key), lit(tweak), round_no.cast("string"), half.cast("string")
        )
        return conv(substring(sha2(message, 256), 1, 15), 16, 10).cast("long")

    return round_fn


def permute_index(index: Column, size: Column | int, round_fn: RoundFunction) -> Column:
    """Map ``index`` through a permutation of 0 to ``size`` - 1.

    The Feistel network permutes the smallest near-square grid that covers the range. Out-of-range results are
    re-encrypted until they fall in range (cycle walking). A walk never revisits an out-of-range value, so the number of
    such values is an exact bound on its length. Only about one row in sqrt(size) needs a walk.
    """
    size = lit(size).cast("long")

    def permute_on_grid(height: Column, width: Column) -> Column:
        def apply_round(value: Column, round_no: Column) -> Column:
            shift = pmod(round_fn(round_no, value % width), height)
            return value % width * height + (int_div(value, width) + shift) % height

        def encrypt(value: Column) -> Column:
            return aggregate(_round_numbers(), value, apply_round)

        def cycle_walk(value: Column) -> Column:
            steps = sequence(lit(1), height * width - size)
            return aggregate(
                steps,
                value,
                lambda acc, _: when(acc < size, acc).otherwise(encrypt(acc)),
            )

        return let(
            encrypt(index.cast("long")),
            lambda value: when(value >= size, cycle_walk(value)).otherwise(value),
        )

    return let(
        ceil(sqrt(size)),
        lambda h: let(int_div(size + h - 1, h), lambda w: permute_on_grid(h, w)),
    )


def permute_symbols(symbols: Column, round_fn: RoundFunction) -> Column:
    """Permute ASCII alphanumeric strings, preserving each position's character class: digit, uppercase or lowercase.

    The Feistel halves are the even and odd positions. Each round shifts one half by a function of the other.
    """

    def shift_char(char: Column, shift: Column) -> Column:
        base_code = (
            when(char <= "9", ord("0")).when(char <= "Z", ord("A")).otherwise(ord("a"))
        )
        radix = when(char <= "9", 10).otherwise(26)
        return F.char(
            base_code + (F.ascii(char) - base_code + pmod(shift, radix)) % radix
        )

    def apply_round(state: Column, round_no: Column) -> Column:
        def is_active(pos: Column) -> Column:
            return (pos + round_no) % 2 == 0

        def shift_half(round_hash: Column) -> Column:
            return transform(
                state,
                lambda char, pos: when(
                    is_active(pos), shift_char(char, xxhash64(round_hash, pos))
                ).otherwise(char),
            )

        fixed_half = array_join(
            transform(
                state, lambda char, pos: when(is_active(pos), "_").otherwise(char)
            ),
            "",
        )
        return let(round_fn(round_no, fixed_half), shift_half)

    return array_join(
        aggregate(
            _round_numbers(), regexp_extract_all(symbols, lit("."), 0), apply_round
        ),
        "",
    )


def _round_numbers() -> Column:
    return sequence(lit(1), lit(ROUNDS))
