"""Safe arithmetic: division that yields NULL (or a stated default) on a zero
divisor, and the rounding rules business users expect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num: Column | str, den: Column | str) -> Column:
    """``num * 100 / den`` as double; NULL on a zero divisor."""
    return ratio(_col(num).cast("double") * 100.0, den)


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """``num / den``, 0.0 when the divisor is zero (period records keep 0, not NULL)."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def cents_half_up(c: Column | str) -> Column:
    """Round to cents half up on binary floats: ``floor(x*100 + 0.5) / 100``."""
    return F.floor(_col(c) * 100.0 + 0.5) / 100.0


def as_double(c: Column | str) -> Column:
    return _col(c).cast("double")
