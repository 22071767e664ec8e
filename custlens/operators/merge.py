"""Upserts: merge incoming records into a stored table keeping the latest version per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.operators.dedupe import latest_per_key


def merge_latest(
    stored: DataFrame | None,
    incoming: DataFrame,
    key: str,
    order: str,
    versions_col: str | None = None,
) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` by ``key``: a newer ``order`` value replaces, an older one is ignored.

    Rows sharing key and order value are copies.  With ``versions_col`` the
    result also counts the rows taken in per key, and keeps the order values
    behind that count in ``<versions_col>_taken`` with how often each came.  A
    merge that repeats earlier input therefore changes nothing, and the table
    is the same whatever the order of the merges.
    """
    cols = list(incoming.columns)
    if versions_col is None:
        both = incoming if stored is None else stored.select(*cols).unionByName(incoming)
        return latest_per_key(both, key, order)

    taken = f"{versions_col}_taken"
    row = F.struct(*[F.col(c) for c in cols if c != key])
    # Copies within one merge count each time; the same arrival in a later merge is a repeat.
    arrivals = incoming.groupBy(key, F.col(order).alias("_at")).agg(F.any_value(row).alias("_row"), F.count(F.lit(1)).alias("_times"))
    if stored is not None:
        earlier = stored.select(key, F.struct(*[F.col(c) for c in cols if c != key]).alias("_row"), order, F.explode(taken).alias("_at", "_times"))
        earlier = earlier.select(key, "_at", F.when(F.col("_at") == F.col(order), F.col("_row")).alias("_row"), "_times")
        arrivals = arrivals.unionByName(earlier).groupBy(key, "_at").agg(
            F.any_value("_row", F.lit(True)).alias("_row"), F.max("_times").alias("_times")
        )
    merged = arrivals.groupBy(key).agg(
        F.max_by("_row", "_at").alias("_row"),
        F.sum("_times").alias(versions_col),
        F.map_from_entries(F.collect_list(F.struct("_at", "_times"))).alias(taken),
    )
    return merged.select(key, "_row.*", versions_col, taken)
