"""Column expressions for cleaning, casting and dating warehouse values.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. Casts come in two flavours:

* ``try_*``: the value, or NULL when the text does not convert (used to find
  offending rows and for lenient feed dates);
* ``strict_*``: the value, failing the job with the offending text when a
  non-NULL input does not convert (used where a bad value must stop a load).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed dates: day/month/year (or month/day/year) with a time, or ISO year-month-day
# with a time; one- or two-digit parts, optional seconds.
FEED_DAY_FIRST, FEED_MONTH_FIRST, FEED_ISO = "d/M/yyyy H:m[:s]", "M/d/yyyy H:m[:s]", "yyyy-M-d H:m[:s]"
# Staging dates: the same two forms, the time optional.
DAY_FIRST_PATTERN = "d/M/yyyy[ H:m[:s]]"
ISO_PATTERN = "yyyy-M-d[ H:m[:s]]"

PRICE_TYPE = "decimal(12,4)"
AMOUNT_TYPE = "decimal(14,4)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Trim spaces (not tabs) from both ends; an empty result becomes NULL."""
    return F.nullif(F.trim(col(c)), F.lit(""))


def fail_if_unconverted(raw: Column, converted: Column, what: str) -> Column:
    """``converted``, but fail the job when ``raw`` is present and did not convert."""
    message = F.concat(F.lit(f"malformed {what}: '"), raw, F.lit("'"))
    return F.when(raw.isNotNull() & converted.isNull(), F.raise_error(message)).otherwise(converted)


def try_numeric_id(c: str | Column) -> Column:
    """Numeric text as a bigint, rounded half away from zero ('11', '11.0' and ' 11 ' agree)."""
    return col(c).try_cast("decimal(38,0)").try_cast("bigint")


def strict_numeric_id(c: str | Column, what: str = "customer_id") -> Column:
    return fail_if_unconverted(col(c), try_numeric_id(c), what)


def try_price(c: str | Column) -> Column:
    """Decimal text as decimal(12,4), rounded half-up; NULL when malformed or too large."""
    return col(c).try_cast(PRICE_TYPE)


def strict_price(c: str | Column, what: str = "unit_price") -> Column:
    return fail_if_unconverted(col(c), try_price(c), what)


def try_quantity(c: str | Column) -> Column:
    """Integer text as int; '6.0', '1,5' and overflow give NULL."""
    return col(c).try_cast("int")


def strict_quantity(c: str | Column, what: str = "quantity") -> Column:
    return fail_if_unconverted(col(c), try_quantity(c), what)


def parse_feed_date(c: str | Column, day_first: bool | Column = True) -> Column:
    """Lenient parse of a feed date; anything else, impossible dates included, is NULL.

    ``day_first`` tells how dates with slashes are written; a column decides row by row.
    """
    slashed = F.try_to_timestamp(col(c), F.lit(FEED_DAY_FIRST))
    if day_first is not True:
        slashed = F.when(F.lit(day_first), slashed).otherwise(F.try_to_timestamp(col(c), F.lit(FEED_MONTH_FIRST)))
    return F.coalesce(slashed, F.try_to_timestamp(col(c), F.lit(FEED_ISO)))


def try_staging_date(c: str | Column) -> Column:
    """Cleaned staging date: with '/' it is day-first, otherwise ISO; NULL when it does not parse."""
    v = col(c)
    return F.when(v.contains("/"), F.try_to_timestamp(v, F.lit(DAY_FIRST_PATTERN))).otherwise(
        F.try_to_timestamp(v, F.lit(ISO_PATTERN)))


def strict_staging_date(c: str | Column, what: str = "invoice_date") -> Column:
    return fail_if_unconverted(col(c), try_staging_date(c), what)


def date_key(c: str | Column) -> Column:
    """A date or timestamp as the integer yyyyMMdd (UTC calendar day)."""
    d = F.to_date(col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_label(c: str | Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(col(c), "yyyy-MM")


def month_name(c: str | Column) -> Column:
    """English three-letter month abbreviation, 'Jan'..'Dec'."""
    return F.date_format(col(c), "MMM")


def line_amount(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Exact quantity * unit_price as decimal(14,4)."""
    return (col(quantity) * col(unit_price)).cast(AMOUNT_TYPE)


def is_adjustment(unit_price: str | Column = "unit_price", stock_code: str | Column = "stock_code",
                  codes: tuple[str, ...] = ("B",)) -> Column:
    """Negative price or a bad-debt code. NULL price with another code is unknown (neither fact)."""
    return (col(unit_price) < 0) | col(stock_code).isin(*codes)


def is_sale(unit_price: str | Column = "unit_price", stock_code: str | Column = "stock_code",
            codes: tuple[str, ...] = ("B",)) -> Column:
    """Zero or positive price and not a bad-debt code; a NULL price is never a sale."""
    return (col(unit_price) >= 0) & ~col(stock_code).isin(*codes)


def null_safe_row_hash(*cols: str) -> Column:
    """64-bit hash of a row in which NULL differs from every value, including ''."""
    parts = [F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("n")) for c in cols]
    return F.xxhash64(*parts)
