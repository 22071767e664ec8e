"""Looking back and ahead in each user's time line, without gathering a user's rows in one task.

Time lines are cut into slices.  Most rows find their neighbour inside their
own slice, in a window over (user, slice).  For the rest, one summary row per
active slice carries the neighbour over from the slices before or after.  When
only neighbours within a slice's width count, rows close to the border of a
slice are shown to the slice beyond it instead, and one pass is enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = timedelta(days=1)


def with_nearest(
    rows: DataFrame,
    name: str,
    value: Column,
    order: Sequence[str],
    after: bool = False,
    key: str = "user_id",
    slice_width: timedelta = DAY,
    within: timedelta | None = None,
) -> DataFrame:
    """Add ``name``: ``value`` of the nearest earlier (or, with ``after``, later) row of the same ``key`` that has one.

    Rows are ordered by ``order``, whose first column is a time and never NULL.
    Rows where ``value`` is NULL are passed over; without any other the result
    is NULL, and with ``within`` also when the nearest is further away than that.
    ``slice_width`` only changes how work is spread, never the result.

    Without ``within``, leave out columns that are not used later: Spark would
    drop them from one of two passes only, and shuffle the rows for each.
    """
    width = F.lit(slice_width // timedelta(microseconds=1))
    at = F.unix_micros(order[0])
    own_slice = F.floor(at / width)
    direction = F.desc if after else F.asc
    earlier = (Window.unboundedPreceding, -1)
    own = Window.partitionBy(key, "_slice").orderBy(*[direction(c) for c in order]).rowsBetween(*earlier)
    if within is not None:
        reach = F.lit(within // timedelta(microseconds=1))
        found = F.when(value.isNotNull(), F.struct(at.alias("at"), value.alias("value")))
        if within > slice_width:
            near = with_nearest(rows, "_found", found, order, after, key, slice_width)
        else:
            first, last = (at - reach, at) if after else (at, at + reach)
            # A row with a value is shown to every slice from which it can be found.
            shown_to = F.when(value.isNotNull(), F.sequence(F.floor(first / width), F.floor(last / width))).otherwise(F.array(own_slice))
            columns = [key, *[c for c in rows.columns if c != key]]
            # Shuffled before the value is computed, so that no column is moved twice.
            shown = rows.where(F.col(key).isNotNull()).select(*columns, F.explode(shown_to).alias("_slice")).repartition(key, "_slice")
            near = shown.withColumn("_found", F.last(found, ignorenulls=True).over(own)).where(F.col("_slice") == own_slice).drop("_slice")
        return near.withColumn(name, F.when(F.abs(F.col("_found.at") - at) <= reach, F.col("_found.value"))).drop("_found")
    # Windows and summaries need the same rows and columns here, so they read one shuffle.
    known = F.col(key).isNotNull() & F.col("_slice").isNotNull()
    rows = rows.withColumn("_slice", own_slice).where(known).repartition(key, "_slice").withColumn("_value", value)
    last = (F.min_by if after else F.max_by)(F.struct(*rows.columns), F.when(F.col("_value").isNotNull(), F.struct(*order)))
    slices = rows.groupBy(key, "_slice").agg(last.alias("_last"))
    others = Window.partitionBy(key).orderBy(direction("_slice")).rowsBetween(*earlier)
    carried = slices.select(key, "_slice", F.last("_last._value", ignorenulls=True).over(others).alias("_carried"))
    near = rows.withColumn("_near", F.last("_value", ignorenulls=True).over(own)).join(carried, [key, "_slice"])
    return near.withColumn(name, F.coalesce("_near", "_carried")).drop("_slice", "_value", "_near", "_carried")
