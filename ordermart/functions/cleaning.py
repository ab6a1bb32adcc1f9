"""Column expressions that clean raw text extracts.

Every raw business column arrives as text: padded with spaces, sometimes blank,
sometimes malformed.  These helpers turn such text into typed values with built-in
Spark expressions only, so they run inside whole-stage code generation and never
call back into Python.  Anything that does not follow the expected form becomes
NULL instead of failing the job, so one bad row cannot stop a large build.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Plain decimal text: optional minus, digits, optional point followed by digits.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Whole number text: digits only, no sign and no fraction.
COUNT_PATTERN = r"^[0-9]+\z"
# Day-first timestamp text: day/month/year hour:minute, one- or two-digit fields
# except a four-digit year, and no seconds.
TIMESTAMP_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})\z"

AMOUNT_TYPE = "decimal(10,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Strip leading and trailing spaces (U+0020 only); tabs and blanks stay."""
    return F.trim(_col(c))


def blank_to_null(c: str | Column) -> Column:
    """Trim, then turn the empty string into NULL."""
    return F.nullif(trimmed(c), F.lit(""))


def parse_amount(c: str | Column, type_name: str = AMOUNT_TYPE) -> Column:
    """Parse trimmed plain decimal text into an exact two-place decimal.

    The value is rounded half away from zero.  Malformed text (a decimal comma,
    a currency prefix, exponent notation, a unit suffix) or a value too large for
    the target type gives NULL.
    """
    t = trimmed(c)
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(type_name))


def parse_count(c: str | Column) -> Column:
    """Parse trimmed digits-only text into a non-negative whole number, else NULL."""
    t = trimmed(c)
    return F.when(t.rlike(COUNT_PATTERN), t.try_cast("bigint"))


def timestamp_parts(c: str | Column) -> Column:
    """The five numeric fields of well-formed day-first text as an array, else NULL."""
    t = trimmed(c)
    return F.when(t.rlike(TIMESTAMP_PATTERN), F.split(t, "[/ :]"))


def timestamp_from_parts(parts: str | Column) -> Column:
    """Build a zoneless timestamp from ``timestamp_parts``; impossible dates give NULL.

    ``try_make_timestamp_ntz`` rejects 31 February, an hour of 24 or a minute of
    60, and neither the session time zone nor the datetime parser policy can
    change the result.
    """
    p = _col(parts)

    def field(i: int) -> Column:
        return F.element_at(p, i).cast("int")

    return F.try_make_timestamp_ntz(field(3), field(2), field(1), field(4), field(5), F.lit(0))


def parse_day_first_timestamp(c: str | Column) -> Column:
    """Parse trimmed ``d/M/yyyy H:m`` text into a zoneless timestamp, else NULL.

    A single expression, convenient for one column; ``with_parsed_timestamps``
    parses several columns of a table and splits each text only once.
    """
    return timestamp_from_parts(timestamp_parts(c))


def with_parsed_timestamps(df: DataFrame, cols: Iterable[str], keep: Iterable[str | Column] = ()) -> DataFrame:
    """Select ``keep`` and the named day-first text columns parsed into timestamps.

    The text is split in one projection and assembled in the next.  Each array
    is used five times, so Spark keeps the two projections apart and splits every
    value once instead of once per field.
    """
    cols = list(cols)
    keep = [F.col(k) if isinstance(k, str) else k for k in keep]
    staged = df.select(*keep, *[timestamp_parts(c).alias(c) for c in cols])
    kept = [c for c in staged.columns if c not in cols]
    return staged.select(*kept, *[timestamp_from_parts(c).alias(c) for c in cols])


def is_present(c: str | Column) -> Column:
    """True when the value is neither NULL nor blank after trimming spaces."""
    return F.coalesce(trimmed(c) != F.lit(""), F.lit(False))


def is_bad_amount(c: str | Column) -> Column:
    """True for present text that does not parse as an amount."""
    return is_present(c) & parse_amount(c).isNull()


def is_bad_timestamp(c: str | Column) -> Column:
    """True for present text that does not parse as a day-first timestamp."""
    return is_present(c) & parse_day_first_timestamp(c).isNull()


def is_bad_count(c: str | Column) -> Column:
    """True for present text that does not parse as a whole number."""
    return is_present(c) & parse_count(c).isNull()


def is_blank(c: str | Column) -> Column:
    """True for '' or text made only of spaces; a tab is not blank, NULL is not blank."""
    return F.coalesce(trimmed(c) == F.lit(""), F.lit(False))


def _checked(name: str, parsed: Column, strict: bool) -> Column:
    """``parsed``, or with ``strict`` a failure that names the column where its text is malformed."""
    if not strict:
        return parsed
    message = F.concat(F.lit(f"malformed {name}: "), F.col(name))
    return F.when(is_present(name) & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def blanks_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trim the named columns and turn '' into NULL, in place."""
    return df.withColumns({c: blank_to_null(c) for c in cols})


def parse_decimals(
    df: DataFrame, cols: Iterable[str], precision: int = 10, scale: int = 2, strict: bool = False
) -> DataFrame:
    """Parse the named text columns in place as exact decimals (see ``parse_amount``).

    Malformed text becomes NULL, or with ``strict`` fails the job; so it does in
    the two parsers below.
    """
    return df.withColumns({c: _checked(c, parse_amount(c, f"decimal({precision},{scale})"), strict) for c in cols})


def parse_counts(df: DataFrame, cols: Iterable[str], strict: bool = False) -> DataFrame:
    """Parse the named text columns in place as non-negative whole numbers."""
    return df.withColumns({c: _checked(c, parse_count(c), strict) for c in cols})


def parse_timestamps(df: DataFrame, cols: Iterable[str], strict: bool = False) -> DataFrame:
    """Parse the named day-first text columns in place, keeping every other column."""
    cols = list(cols)
    if strict:
        return df.withColumns({c: _checked(c, parse_day_first_timestamp(c), strict) for c in cols})
    others = [c for c in df.columns if c not in cols]
    parsed = with_parsed_timestamps(df, cols, keep=others)
    return parsed.select(*df.columns)
