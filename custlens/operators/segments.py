"""Customer segments and purchase chances learned from the customers themselves."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 100
SETTLED = 0.01

HABITS = ("quiet_days", "payments", "recent_payments", "season_payments", "spend", "known_days")


def log_scaled(rows: DataFrame, measures: Sequence[str]) -> list[Column]:
    """Each measure as log(1 + value), negative values as 0, with mean 0 and variance 1 over all rows."""
    logs = [F.log1p(F.greatest(F.col(m).cast("double"), F.lit(0.0))) for m in measures]
    spread = rows.agg(*[F.struct(F.avg(x), F.stddev_pop(x)) for x in logs]).first()
    return [(x - F.lit(mean)) / F.lit(deviation or 1.0) for x, (mean, deviation) in zip(logs, spread)]


def _nearest(centres: Sequence[Sequence[float]], point: str) -> Column:
    """The place of the nearest centre and the squared distance to it; the first of equally near ones."""
    off = [
        sum(((F.col(point)[i] - F.lit(float(c))) * (F.col(point)[i] - F.lit(float(c))) for i, c in enumerate(centre)), F.lit(0.0))
        for centre in centres
    ]
    return F.array_min(F.array(*[F.struct(d.alias("distance"), F.lit(k).alias("group")) for k, d in enumerate(off)]))


def group_alike(points: DataFrame, measures: int, point: str = "point") -> list[list[float]]:
    """Centres of the groups that ``points`` fall into: k-means from fixed starts.

    There are two starts per measure, low and high, so 2^measures groups: for
    scaled values these are the customer types that fixed thresholds would
    separate, and they then move to where customers are.  A group that becomes
    empty restarts at the point farthest from its centre.  Ends when no centre
    moves any more than ``SETTLED``.  Each round is one grouped aggregate; only
    the centres reach the driver.  With fewer different points than groups,
    some groups stay empty.
    """
    centres = [list(map(float, corner)) for corner in product((-1, 1), repeat=measures)]
    for _ in range(ROUNDS):
        near = points.select(point, _nearest(centres, point).alias("near")).groupBy("near.group").agg(
            *[F.avg(F.col(point)[i]).alias(f"m{i}") for i in range(measures)],
            F.max(F.struct("near.distance", point)).alias("farthest"),
        )
        found = {r.group: r for r in near.collect()}
        outliers = sorted((r.farthest for r in found.values() if r.farthest.distance), reverse=True)
        moved = [
            [found[k][f"m{i}"] for i in range(measures)] if k in found else list(outliers.pop(0)[point]) if outliers else centre
            for k, centre in enumerate(centres)
        ]
        shift = max(abs(a - b) for old, new in zip(centres, moved) for a, b in zip(old, new))
        centres = moved
        if shift <= SETTLED:
            break
    return centres


def learned_segments(customers: DataFrame, measures: Sequence[str], by: str) -> DataFrame:
    """Add ``segment``: customers grouped by what they are like, numbered from 1 by falling mean of ``by``.

    ``customers`` is read many times, so it should be a stored table.
    """
    points = customers.withColumn("_point", F.array(*log_scaled(customers, measures)))
    centres = group_alike(points, len(measures), "_point")
    grouped = points.withColumn("_group", _nearest(centres, "_point")["group"])
    ranks = [r["_group"] for r in grouped.groupBy("_group").agg(F.avg(by).alias("mean")).orderBy(F.desc("mean"), "_group").collect()]
    number = F.array_position(F.array(*[F.lit(g) for g in ranks]).cast("array<int>"), F.col("_group"))
    return grouped.withColumn("segment", number.cast("int")).drop("_point", "_group")


def payment_habits(payments: DataFrame, as_of: str) -> DataFrame:
    """One row per user who paid before ``as_of`` (a date), with what their payments until then show."""
    day = F.lit(as_of).cast("date")
    days = F.datediff(day, F.to_date("pay_time"))
    rows = payments.where(days > 0).select("user_id", days.alias("days"), "amount")
    recent = lambda n: F.log1p(F.count_if(F.col("days") <= n).cast("double"))
    return rows.groupBy("user_id").agg(
        F.log1p(F.min("days").cast("double")).alias("quiet_days"),
        F.log1p(F.count(F.lit(1)).cast("double")).alias("payments"),
        recent(30).alias("recent_payments"),
        recent(90).alias("season_payments"),
        F.log1p(F.greatest(F.coalesce(F.sum("amount"), F.lit(0.0)), F.lit(0.0))).alias("spend"),
        F.log1p(F.max("days").cast("double")).alias("known_days"),
    )


def paid_between(payments: DataFrame, start: str, end: str) -> DataFrame:
    """Users with a payment dated from ``start`` to before ``end``: ``user_id, paid``."""
    dated = payments.where((F.col("pay_time") >= F.lit(start).cast("timestamp")) & (F.col("pay_time") < F.lit(end).cast("timestamp")))
    return dated.select("user_id").distinct().withColumn("paid", F.lit(True))


def purchase_chances(past: DataFrame, habits: DataFrame) -> DataFrame:
    """``user_id, score``: the chance that each user of ``habits`` pays in the coming period.

    A logistic model learns it from ``past``: habits of an earlier moment, with
    ``paid`` for whether a payment followed.  Without any past, or where all
    users did alike, everyone's chance is the share that paid.
    """
    share, users = past.agg(F.avg(F.col("paid").cast("double")), F.count(F.lit(1))).first()
    if not users or share in (0.0, 1.0):
        return habits.select("user_id", F.lit(share or 0.0).alias("score"))
    assembler = VectorAssembler(inputCols=list(HABITS), outputCol="features")
    learner = LogisticRegression(labelCol="label", regParam=1e-3, maxIter=50)
    model = learner.fit(assembler.transform(past.withColumn("label", F.col("paid").cast("double"))))
    scored = model.transform(assembler.transform(habits))
    return scored.select("user_id", vector_to_array("probability")[1].alias("score"))
