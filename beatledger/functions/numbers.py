"""Strict number parsing and arithmetic that does not depend on the session's ANSI setting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    raise_error,
    shiftrightunsigned,
    when,
    xxhash64,
)

from beatledger.functions.text import as_column

# Maximum number of digits guaranteed to fit in each integer type.
_SAFE_DIGITS = {"int": 9, "bigint": 18}


def parse_digits(column: str, integer_type: str = "bigint") -> Column:
    """Parse a string of ASCII digits as an integer, returning null for anything else."""
    return _cast_if_matches(
        column, f"[0-9]{{1,{_SAFE_DIGITS[integer_type]}}}", integer_type
    )


def parse_signed(column: str) -> Column:
    """Parse optionally signed ASCII digits as a bigint; return null if invalid or out of range."""
    return _cast_if_matches(column, "[+-]?[0-9]+", "bigint")


def to_wide_decimal(number: Column | str) -> Column:
    """Cast an integer to a 38-digit decimal, for exact sums and products of counts."""
    return as_column(number).cast("decimal(38,0)")


def to_bigint_checked(number: Column) -> Column:
    """Cast a wide decimal to bigint, failing the job on overflow instead of wrapping around."""
    overflow = raise_error(concat(lit("count beyond 64 bits: "), number.cast("string")))
    return coalesce(number.try_cast("bigint"), when(number.isNotNull(), overflow))


def zero_if_null(count: Column | str) -> Column:
    """Return `count`, or 0 if it is null."""
    return coalesce(count, lit(0))


def uniform(key: Column | str, seed: int) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) by hashing `key` and `seed`.

    Unlike `rand`, it is stable across task retries and changes in row order or partitioning.
    """
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(1 << 53)


def _cast_if_matches(column: str, pattern: str, integer_type: str) -> Column:
    matches = rf"{column} RLIKE r'\A{pattern}\z'"
    return expr(f"if({matches}, try_cast({column} AS {integer_type}), NULL)")
