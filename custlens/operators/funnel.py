"""Funnels: unordered step counts, conversion rates and the ordered, time-limited funnel.

Ordered funnel semantics
------------------------
Steps ``s1..sn`` (distinct names).  A user's events are ordered by
``(event_time, event_id)``.  A *chain of length k* is k distinct events named
``s1..sk`` in strictly increasing order whose last time minus first time is
within the window (inclusive; ``None`` means no limit).  Unrelated events in
between are ignored; equal times may advance a chain.  A user's *depth* is
the length of their longest chain.

Algorithm
---------
For each event and each k, keep the chain of length k ending at that event
with the *latest start*: extend the last chain of length k-1 seen strictly
before it.  The starts of those chains never decrease along the sequence, so
the last one is the one that starts latest; if it has expired, all have.  This
is a sequence of window functions (``last(ignorenulls)`` over the rows before
the current one) sharing one partitioning and one sort.

A chain never spans more than the window, so with a finite window each user's
time line is cut into buckets (one window long by default) and each event is
also copied, as context, into the buckets a window ahead of it.  Every chain
ending in a bucket then lies inside that bucket's partition, so a very active
user is spread over many (user, bucket) tasks instead of one.  Without a limit
the depth is found by greedy earliest matching: one grouped aggregate and one
join per step.

Two rows of one user with the same ``(event_time, event_id)`` are one event
delivered twice; if such copies disagreed on the step name, they would be
ordered by position rather than treated as simultaneous.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.functions.ratios import ratio

_MICROS = 1_000_000


def _window_micros(window: timedelta | None) -> int | None:
    if window is None:
        return None
    return int(window.total_seconds() * _MICROS)


DAY = timedelta(days=1)


def _check_steps(steps: Sequence[str]) -> list[str]:
    steps = list(steps)
    if not steps:
        raise ValueError("a funnel needs at least one step")
    if len(set(steps)) != len(steps):
        raise ValueError("funnel step names must be distinct")
    return steps


# ---------------------------------------------------------------------------
# Unordered funnel


def step_users(step_events: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct users per step name (and optional group columns)."""
    return (
        step_events.select(*group_cols, "name", "user_id")
        .groupBy(*group_cols, "name")
        .agg(F.count_distinct("user_id").alias("users"))
    )


def conversion_rates(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``dropped``, ``step_rate`` and ``overall_rate`` to per-step user counts.

    ``counts`` has one row per (group, step_index) for every step.  Rates are
    against the previous step and against step 1; step 1's ``dropped`` and
    ``step_rate`` are NULL, as is any rate over zero users.  The window runs
    over one group's handful of steps.
    """
    w = Window.partitionBy(*group_cols).orderBy("step_index")
    prev = F.lag("users").over(w)
    first = F.first("users").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select(
        *group_cols,
        "step_index",
        "name",
        "users",
        (prev - F.col("users")).alias("dropped"),
        ratio(F.col("users"), F.when(prev != 0, prev)).alias("step_rate"),
        ratio(F.col("users"), F.when(first != 0, first)).alias("overall_rate"),
    )


def unordered_funnel(
    step_events: DataFrame, steps: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Users per step without checking order, with drop-off and conversion rates.

    Every step gets a row (0 users when nobody reached it) for every group
    value found on the step events.
    """
    steps = _check_steps(steps)
    counts = step_users(step_events, group_cols)
    users = [F.coalesce(F.sum(F.when(F.col("name") == s, F.col("users"))), F.lit(0)) for s in steps]
    return conversion_rates(_step_rows(counts, steps, users, group_cols), group_cols)


def _step_rows(df: DataFrame, steps: Sequence[str], users: Sequence[Column], group_cols: Sequence[str]) -> DataFrame:
    """One row per group and step from one aggregate per step: ``*group_cols, step_index, name, users``."""
    wide = df.groupBy(*group_cols).agg(*[c.alias(f"_u{k}") for k, c in enumerate(users, start=1)])
    rows = [
        F.struct(F.lit(k).cast("int").alias("step_index"), F.lit(s).alias("name"), F.col(f"_u{k}").alias("users"))
        for k, s in enumerate(steps, start=1)
    ]
    return wide.select(*group_cols, F.inline(F.array(*rows)))


# ---------------------------------------------------------------------------
# Ordered funnel


def _event_struct() -> Column:
    return F.struct(
        F.col("event_time").alias("event_time"),
        F.col("event_id").alias("event_id"),
        F.col("name").alias("name"),
    )


def _staged(step_events: DataFrame, steps: Sequence[str], window_micros: int | None, bucket_micros: int | None = None):
    """Step events keyed for the chain windows: by user, or by (user, time bucket) when the window is finite.

    Buckets are ``bucket_micros`` wide (default: the window).  Each event goes
    to its own bucket and, as context only, to the ``ceil(window / bucket)``
    buckets after it, so every chain ending in a bucket is complete there.
    """
    ev = step_events.select("user_id", "event_id", "event_time", "name").where(F.col("name").isin(list(steps)))
    if window_micros is None:
        return ev.withColumn("_own", F.lit(True)), ["user_id"]
    width = max(bucket_micros or window_micros, 1)
    if width > max(window_micros, 1):
        raise ValueError("the bucket width cannot exceed the window")
    copies = -(-max(window_micros, 1) // width) + 1
    bucket = F.floor(F.unix_micros("event_time") / F.lit(width)).cast("long")
    staged = (
        ev.withColumn("_b", bucket)
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
        .withColumn("_bucket", F.col("_b") + F.col("_copy"))
        .withColumn("_own", F.col("_copy") == 0)
        .drop("_b", "_copy")
    )
    return staged, ["user_id", "_bucket"]


def _add_chains(df: DataFrame, steps: Sequence[str], micros: int | None, parts, suffix: str = "") -> DataFrame:
    before = (
        Window.partitionBy(*parts)
        .orderBy("event_time", "event_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    t_us = F.unix_micros("event_time")
    out = df.withColumn(f"chain{suffix}_1", F.when(F.col("name") == steps[0], F.array(_event_struct())))
    for k in range(2, len(steps) + 1):
        # The last chain of length k-1 strictly before this event: the latest-starting one.
        out = out.withColumn("_prev", F.last(f"chain{suffix}_{k - 1}", ignorenulls=True).over(before))
        prev = F.col("_prev")
        ok = (F.col("name") == steps[k - 1]) & prev.isNotNull()
        if micros is not None:
            ok = ok & (t_us - F.unix_micros(prev.getItem(0).getField("event_time")) <= F.lit(micros))
        out = out.withColumn(f"chain{suffix}_{k}", F.when(ok, F.array_append(prev, _event_struct()))).drop("_prev")
    return out


def _add_starts(df: DataFrame, steps: Sequence[str], micros: int | None, parts, suffix: str = "") -> DataFrame:
    """Depth-only form of :func:`_add_chains`: per event and length k, the latest chain start (epoch micros).

    Starts of the chains ending at successive events never decrease, so the
    latest start among the rows before an event is a running ``max``; no
    chain contents are carried.
    """
    before = (
        Window.partitionBy(*parts)
        .orderBy("event_time", "event_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    t_us = F.unix_micros("event_time")
    out = df.withColumn(f"start{suffix}_1", F.when(F.col("name") == steps[0], t_us))
    for k in range(2, len(steps) + 1):
        out = out.withColumn("_prev", F.max(f"start{suffix}_{k - 1}").over(before))
        ok = (F.col("name") == steps[k - 1]) & F.col("_prev").isNotNull()
        if micros is not None:
            ok = ok & (t_us - F.col("_prev") <= F.lit(micros))
        out = out.withColumn(f"start{suffix}_{k}", F.when(ok, F.col("_prev"))).drop("_prev")
    return out


def _depth_of(prefix: str, n: int) -> Column:
    levels = [F.when(F.col(f"{prefix}_{k}").isNotNull(), F.lit(k)).otherwise(F.lit(0)) for k in range(1, n + 1)]
    return F.greatest(*levels) if n > 1 else levels[0]


def ordered_chains(
    step_events: DataFrame, steps: Sequence[str], window: timedelta | None, bucket: timedelta | None = None
) -> DataFrame:
    """Per event, the latest-starting chain of each length ending at it.

    Returns the columns ``user_id, event_id, event_time, name`` plus
    ``chain_1 .. chain_n`` (arrays of ``struct(event_time, event_id, name)``,
    NULL when no chain of that length ends at the event).  Each input event
    appears exactly once in the result.  ``bucket`` (at most the window) cuts
    time lines finer, to spread a very active user over more tasks.
    """
    steps = _check_steps(steps)
    micros = _window_micros(window)
    staged, parts = _staged(step_events, steps, micros, _window_micros(bucket))
    own = _add_chains(staged, steps, micros, parts).where("_own").drop("_own")
    return own.drop("_bucket") if "_bucket" in own.columns else own


def funnel_depths_for_windows(
    step_events: DataFrame, steps: Sequence[str], windows: Sequence[timedelta], bucket: timedelta | None = None
) -> DataFrame:
    """Per user with a step-1 event, the depth for each finite window: columns ``user_id, depth_0 .. depth_m``.

    All windows share one shuffle and one sort: events are bucketed by the
    widest window, which still holds every chain of a narrower one within two
    buckets, or by the narrower ``bucket``, which spreads a very active user over more tasks.
    """
    steps = _check_steps(steps)
    micros = [_window_micros(w) for w in windows]
    if any(m is None for m in micros):
        raise ValueError("windows must be finite; use funnel_depth_unlimited for no limit")
    staged, parts = _staged(step_events, steps, max(micros), _window_micros(bucket))
    for i, m in enumerate(micros):
        staged = _add_starts(staged, steps, m, parts, suffix=f"{i}")
    own = staged.where("_own")
    n = len(steps)
    aggs = [F.max(_depth_of(f"start{i}", n)).cast("int").alias(f"depth_{i}") for i in range(len(micros))]
    return own.groupBy("user_id").agg(*aggs).where(F.col("depth_0") > 0)


def _row_depth(n: int) -> Column:
    return F.greatest(
        *[F.when(F.col(f"chain_{k}").isNotNull(), F.lit(k)).otherwise(F.lit(0)) for k in range(1, n + 1)]
    ) if n > 1 else F.when(F.col("chain_1").isNotNull(), F.lit(1)).otherwise(F.lit(0))


def _deepest_chain(n: int) -> Column:
    return F.coalesce(*[F.col(f"chain_{k}") for k in range(n, 0, -1)]) if n > 1 else F.col("chain_1")


def funnel_users(
    step_events: DataFrame, steps: Sequence[str], window: timedelta | None, bucket: timedelta | None = None
) -> DataFrame:
    """Per user with a step-1 event: ``depth``, ``converted``, the full and the best partial chain.

    * ``full_chain``: for converted users, the chain with the smallest duration,
      then the earliest last event (its middle events are the latest possible).
    * ``partial_chain``: the chain of length ``depth`` that ends earliest, then
      starts latest; for converted users it is the earliest-ending full chain.
    * ``entry_time``: the user's earliest step-1 event time.
    """
    steps = _check_steps(steps)
    n = len(steps)
    chains = ordered_chains(step_events, steps, window, bucket)
    full = F.col(f"chain_{n}")
    duration = F.unix_micros(full.getItem(n - 1).getField("event_time")) - F.unix_micros(
        full.getItem(0).getField("event_time")
    )
    full_key = F.when(full.isNotNull(), F.struct(duration.alias("d"), "event_time", "event_id"))
    depth = _row_depth(n)
    partial_key = F.when(
        depth > 0, F.struct((-depth).alias("neg_depth"), "event_time", "event_id")
    )
    per_user = chains.groupBy("user_id").agg(
        F.max(depth).alias("depth"),
        F.min_by(full, full_key).alias("full_chain"),
        F.min_by(_deepest_chain(n), partial_key).alias("partial_chain"),
        F.min(F.when(F.col("name") == steps[0], F.col("event_time"))).alias("entry_time"),
    )
    return per_user.where(F.col("depth") > 0).withColumn(
        "converted", F.col("depth") == F.lit(n)
    ).select(
        "user_id",
        F.col("depth").cast("int").alias("depth"),
        "converted",
        "full_chain",
        "partial_chain",
        "entry_time",
    )


def funnel_depth_unlimited(step_events: DataFrame, steps: Sequence[str], slice_width: timedelta = DAY) -> DataFrame:
    """Per user with a step-1 event: depth with no time limit, by greedy earliest matching.

    Taking the earliest possible event at each step is optimal for an
    unlimited window.  It lies either in the slice of the time line where the
    last match was, which is searched event by event, or in a later one, of
    which only the earliest event per step is needed.  So a very active user's
    events are spread over as many tasks as there are slices; ``slice_width``
    never changes the result.
    Columns: ``user_id, depth, converted, entry_time``.
    """
    steps = _check_steps(steps)
    at_slice = lambda time: F.floor(F.unix_micros(time) / F.lit(_window_micros(slice_width)))
    key = F.struct("event_time", "event_id")
    ev = step_events.where(F.col("name").isin(steps)).select("user_id", "name", key.alias("_key"), at_slice("event_time").alias("_slice"))
    firsts = ev.groupBy("user_id", "name", "_slice").agg(F.min("_key").alias("_key"))
    reached = firsts.where(F.col("name") == steps[0]).groupBy("user_id").agg(F.min("_key").alias("_at"))
    result = reached.select("user_id", F.lit(1).alias("depth"), "_at", F.col("_at.event_time").alias("entry_time"))
    for k in range(2, len(steps) + 1):
        last = result.where(F.col("depth") == k - 1).select("user_id", F.col("_at").alias("_prev"), at_slice("_at.event_time").alias("_from"))
        step = F.col("name") == steps[k - 1]
        near = ev.where(step).join(last.withColumnRenamed("_from", "_slice"), ["user_id", "_slice"]).where("_key > _prev")
        far = firsts.where(step).join(last, "user_id").where("_slice > _from")
        nxt = near.select("user_id", "_key").union(far.select("user_id", "_key")).groupBy("user_id").agg(F.min("_key").alias("_next"))
        result = result.join(nxt, "user_id", "left").select(
            "user_id",
            F.when(F.col("_next").isNotNull(), F.lit(k)).otherwise(F.col("depth")).alias("depth"),
            F.coalesce("_next", "_at").alias("_at"),
            "entry_time",
        )
    n = len(steps)
    return result.select(
        "user_id", F.col("depth").cast("int").alias("depth"), (F.col("depth") == n).alias("converted"), "entry_time"
    )


def funnel_depth(
    step_events: DataFrame, steps: Sequence[str], window: timedelta | None, bucket: timedelta | None = None
) -> DataFrame:
    """Per user with a step-1 event: ``depth`` reached in order within the window, ``converted``, ``entry_time``.

    ``entry_time`` is the user's earliest step-1 event.  With a finite window
    only chain starts are carried (no chain contents); see
    :func:`funnel_users` when the chosen chains are needed.
    """
    if window is None:
        return funnel_depth_unlimited(step_events, steps)
    steps = _check_steps(steps)
    micros = _window_micros(window)
    staged, parts = _staged(step_events, steps, micros, _window_micros(bucket))
    own = _add_starts(staged, steps, micros, parts).where("_own")
    n = len(steps)
    per_user = own.groupBy("user_id").agg(
        F.max(_depth_of("start", n)).cast("int").alias("depth"),
        F.min(F.when(F.col("name") == steps[0], F.col("event_time"))).alias("entry_time"),
    )
    return per_user.where(F.col("depth") > 0).select(
        "user_id", "depth", (F.col("depth") == F.lit(n)).alias("converted"), "entry_time"
    )


def funnel_conversions(
    step_events: DataFrame, steps: Sequence[str], window: timedelta | None, bucket: timedelta | None = None
) -> DataFrame:
    """Per converted user: ``converted_at`` and ``conversion_micros`` of their tightest full chain.

    The tightest chain has the smallest duration (ties: the earliest last
    event), as in :func:`funnel_users`, but only chain starts are carried.
    """
    steps = _check_steps(steps)
    micros = _window_micros(window)
    staged, parts = _staged(step_events, steps, micros, _window_micros(bucket))
    n = len(steps)
    own = _add_starts(staged, steps, micros, parts).where(F.col("_own") & F.col(f"start_{n}").isNotNull())
    duration = F.unix_micros("event_time") - F.col(f"start_{n}")
    best = own.groupBy("user_id").agg(
        F.min(F.struct(duration.alias("micros"), F.col("event_time"), F.col("event_id"))).alias("_best")
    )
    return best.select(
        "user_id",
        F.col("_best.event_time").alias("converted_at"),
        F.col("_best.micros").alias("conversion_micros"),
    )


def chain_rows(per_user: DataFrame, chain_col: str) -> DataFrame:
    """One row per (user, step_index) of a chosen chain: name, event_id, event_time."""
    return per_user.where(F.col(chain_col).isNotNull()).select(
        "user_id", F.posexplode(chain_col).alias("_pos", "_ev")
    ).select(
        "user_id",
        (F.col("_pos") + 1).cast("int").alias("step_index"),
        F.col("_ev.name").alias("name"),
        F.col("_ev.event_id").alias("event_id"),
        F.col("_ev.event_time").alias("event_time"),
    )


def depth_counts(depths: DataFrame, steps: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Users with ``depth >= k`` for every step k (and group): columns ``*group_cols, step_index, name, users``."""
    steps = _check_steps(steps)
    return _step_rows(depths, steps, [F.count_if(F.col("depth") >= k) for k in range(1, len(steps) + 1)], group_cols)


def ordered_funnel(
    step_events: DataFrame,
    steps: Sequence[str],
    window: timedelta | None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Users reaching each step in order within the window, with drop-off and rates."""
    counts = depth_counts(funnel_depth(step_events, steps, window), steps, group_cols)
    return conversion_rates(counts, group_cols)


def shortest_conversion(step_events: DataFrame, steps: Sequence[str], window: timedelta | None) -> DataFrame:
    """For converted users, the events of their tightest full chain: one row per (user, step_index)."""
    users = funnel_users(step_events, steps, window)
    return chain_rows(users.where("converted"), "full_chain")


def best_partial_chains(step_events: DataFrame, steps: Sequence[str], window: timedelta | None) -> DataFrame:
    """For users who did not convert, the events of the chain that got closest: one row per (user, step_index)."""
    users = funnel_users(step_events, steps, window)
    return chain_rows(users.where(~F.col("converted")), "partial_chain")
