"""Safe ratios: NULL instead of an error for a zero or NULL denominator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as DOUBLE; NULL when ``den`` is zero or NULL (ANSI-safe)."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))
