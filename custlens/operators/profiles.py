"""User profiles: the current version of each user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.operators.dedupe import latest_per_key


def current_profiles(profiles: DataFrame) -> DataFrame:
    """One row per user: the profile version with the latest ``updated_at``."""
    return latest_per_key(
        profiles.select("user_id", "name", "age", "gender", "updated_at"), "user_id", "updated_at"
    )


def gender_code(c: Column | str = "gender") -> Column:
    """'F' or 'M' when the entered gender, trimmed and upper-cased, starts with that letter; else 'U'."""
    g = F.upper(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(g.startswith("F"), "F").when(g.startswith("M"), "M").otherwise("U")


# Age bands for funnel breakdowns: (label, lowest age, highest age), ages in years.
AGE_BANDS = (
    ("under_25", 1, 24),
    ("25_34", 25, 34),
    ("35_44", 35, 44),
    ("45_plus", 45, 119),
)


def age_band(c: Column | str = "age") -> Column:
    """Age band label; 'unknown' for a NULL age or one outside 1..119."""
    age = F.col(c) if isinstance(c, str) else c
    expr = None
    for label, low, high in AGE_BANDS:
        cond = (age >= low) & (age <= high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("unknown")
