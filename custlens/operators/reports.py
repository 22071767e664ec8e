"""Report helpers: named views with SQL, and caller logic per user.

``apply_per_user`` streams each user's events, in time order, through caller
logic without ever holding a user's whole history: rows are hash-partitioned
by user, sorted within the partition by (user, time, id) - a sort that spills
to disk - and handed to Python in Arrow batches.  The caller's
:class:`UserFold` sees one user at a time, as NumPy column slices, and may
emit rows at any point.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlens.session import ship_package


def query_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Register each frame as a temporary view under its keyword name and run ``sql`` over them."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def first_document(df: DataFrame, *order_by: str) -> DataFrame:
    """The first row in the given order (an empty frame when there is none)."""
    if not order_by:
        raise ValueError("first_document needs an order")
    return df.orderBy(*order_by).limit(1)


def count_rows(df: DataFrame) -> DataFrame:
    """Row count as a one-row frame."""
    return df.agg(F.count(F.lit(1)).alias("count"))


class UserFold:
    """Caller logic run over one user's time-ordered events.

    ``start`` is called when a user's events begin, ``add`` with consecutive
    chunks of them, ``finish`` after the last chunk.  A chunk is a dict of
    NumPy arrays, one per input column, holding the rows of this user in time
    order.  ``add`` and ``finish`` return the rows to emit, as tuples in the
    output schema's column order (or None).
    """

    def start(self, user_id) -> None:
        raise NotImplementedError

    def add(self, chunk: dict[str, np.ndarray]) -> list[tuple] | None:
        raise NotImplementedError

    def finish(self) -> list[tuple] | None:
        raise NotImplementedError


def apply_per_user(
    events: DataFrame,
    make_fold,
    schema: str | T.StructType,
    user_col: str = "user_id",
    order: Sequence[str] = ("event_time", "event_id"),
    partitions: int | None = None,
    output_batch_rows: int = 10_000,
) -> DataFrame:
    """Run ``make_fold()`` logic over each user's full, time-ordered history; any number of rows per user.

    ``user_col`` must not be NULL.  Emitted rows are gathered into output
    batches of about ``output_batch_rows`` rows before going back to Spark.
    """
    ship_package(events.sparkSession)
    out_schema = T.DataType.fromDDL(schema) if isinstance(schema, str) else schema
    names = out_schema.names
    staged = (
        events.repartition(partitions, user_col) if partitions else events.repartition(user_col)
    ).sortWithinPartitions(user_col, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fold = make_fold()
        pending: list[tuple] = []
        current = None
        started = False

        def emit(rows):
            if rows:
                pending.extend(rows)

        for batch in batches:
            if batch.empty:
                continue
            cols = {c: batch[c].to_numpy() for c in batch.columns}
            users = cols[user_col]
            # Positions where the user changes; each piece between them is one user's.
            cuts = np.concatenate(([0], np.flatnonzero(users[1:] != users[:-1]) + 1, [len(batch)]))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                uid = users[a]
                if not started or uid != current:
                    if started:
                        emit(fold.finish())
                    fold.start(uid)
                    current, started = uid, True
                emit(fold.add({c: v[a:b] for c, v in cols.items()}))
            if len(pending) >= output_batch_rows:
                yield pd.DataFrame.from_records(pending, columns=names)
                pending.clear()
        if started:
            emit(fold.finish())
        if pending:
            yield pd.DataFrame.from_records(pending, columns=names)

    return staged.mapInPandas(run, out_schema)
