"""Column expressions that turn raw report text into typed values.

Seller reports arrive as text: money as ``$1,234.56``, percentages as
``0.22%``, ranks as ``>306`` and volumes as ``-``.  Every parser here is a
built-in Spark expression, so it runs inside whole-stage code generation and
never leaves the JVM.  Unparseable text becomes NULL instead of failing the
job (ANSI mode would otherwise raise on a bad cast).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Text layouts of the report dates.
CAMPAIGN_DATE_FORMAT = "MMM d, yyyy"
BUSINESS_DATE_FORMAT = "MM/dd/yyyy"
ORDER_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Money text such as ``$1,234.56`` as ``decimal(18,2)``; NULL if unparseable."""
    return F.regexp_replace(F.trim(_col(c)), r"[$,]", "").try_cast(MONEY)


def money_ok(c: Column | str) -> Column:
    """True when the money text is NULL or parses."""
    c = _col(c)
    return c.isNull() | money(c).isNotNull()


def percent_number(c: Column | str) -> Column:
    """Percent text such as ``0.22%`` as the number 0.22 (not a fraction)."""
    return F.regexp_replace(F.trim(_col(c)), "%", "").try_cast("double")


def int_text(c: Column | str) -> Column:
    """Plain integer text (digits, optional sign) as bigint, else NULL."""
    c = F.trim(_col(c))
    return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("bigint"))


def grouped_int_text(c: Column | str, strip: str = ",") -> Column:
    """Integer text after removing the characters in ``strip`` (``1,000``, ``>2,000``)."""
    return int_text(F.translate(_col(c), strip, ""))


def numerator(c: Column | str) -> Column:
    """The integer before ``/`` in text like ``4/6``."""
    return int_text(F.substring_index(_col(c), "/", 1))


def norm(c: Column | str) -> Column:
    """Lower-case and drop every space, the form campaign names are matched in."""
    return F.replace(F.lower(_col(c)), F.lit(" "), F.lit(""))


def parse_date(c: Column | str, fmt: str) -> Column:
    return F.try_to_date(_col(c), fmt)


def parse_offset_ts(c: Column | str) -> Column:
    """ISO text with a UTC offset as a timestamp (an instant, shown in the session zone)."""
    return F.try_to_timestamp(_col(c), F.lit(ORDER_TS_FORMAT))


def week_start(c: Column | str) -> Column:
    """Monday of the week holding the date."""
    return F.date_trunc("week", _col(c)).cast("date")


def csv_fields(c: Column | str) -> Column:
    """The fields of one CSV record as an array of any length; a doubled quote within quotes means one quote."""
    field = r',(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
    text = lambda x: x.substr(F.lit(2), F.char_length(x))
    unquoted = lambda x: F.when(x.startswith('"'), F.replace(x.substr(F.lit(2), F.char_length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x)
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), _col(c)), F.lit(field), F.lit(0)), lambda x: unquoted(text(x)))
