"""Funnel jobs over the ``user_events`` table (with ``user_profiles`` and ``trades`` where noted).

The project's funnel is register -> view -> pay.  Unordered funnels count users
per step; ordered funnels require the steps in order within a time window
(one day unless stated), see :mod:`custlens.operators.funnel`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.json import json_text
from custlens.functions.times import duckdb_time_sql
from custlens.operators import events as ev
from custlens.operators import funnel as fn
from custlens.operators import retention, rfm
from custlens.operators.profiles import age_band, current_profiles
from custlens.plans.rfm_jobs import AS_OF, GROUP_SQL
from custlens.session import ensure_utc
from custlens.sources.tables import read_table

STEPS = ev.DEFAULT_STEPS
ONE_DAY = timedelta(days=1)
# The six-step purchase funnel, from viewing an item to completed payment.
CHECKOUT_STEPS = ("view", "add_cart", "checkout", "choose_payment", "click_pay", "pay")
# Window lengths compared side by side, in hours; None means no limit.
SWEEP_WINDOW_HOURS = (1, 6, 24, 168, None)
PERIOD = ("2024-02-01 00:00:00", "2024-03-01 00:00:00")


def events_of(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned events: known user and a parseable time (fraction of a second dropped)."""
    ensure_utc(spark)
    return ev.clean_events(read_table(spark, root, "user_events"))


def step_events_of(spark: SparkSession, root: str, steps=STEPS) -> DataFrame:
    return ev.filter_steps(events_of(spark, root), steps)


# --- one event per user and step; cube reports ------------------------------


def first_event_per_step(spark: SparkSession, root: str) -> DataFrame:
    """Each user's earliest event of each funnel step."""
    return ev.first_by_time(step_events_of(spark, root))


def user_cohort_times(spark: SparkSession, root: str) -> DataFrame:
    """Each user's cohort time: their earliest funnel-step event, its day and step name."""
    return ev.cohort_times(step_events_of(spark, root))


def cohort_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    """The cohort funnel report: first event per user and step, counted by step and cohort day.

    Each user's events are restamped to the cohort time (their earliest step
    event), so a user's later steps count on the day they entered.  Ordered by
    name then day, subtotal rows first.
    """
    return ev.cohort_funnel(step_events_of(spark, root))


def event_day_funnel_cube(spark: SparkSession, root: str) -> DataFrame:
    """First event per user and step, counted by step and the event's own day, with subtotals."""
    first = ev.first_by_time(step_events_of(spark, root))
    return ev.order_report(ev.step_day_cube(first, F.col("event_time")), "name", "day")


def arrival_funnel_cube(spark: SparkSession, root: str) -> DataFrame:
    """First-arrived event per user and step, counted by step and event day, with subtotals."""
    first = ev.first_by_arrival(step_events_of(spark, root))
    return ev.order_report(ev.step_day_cube(first, F.col("event_time")), "name", "day")


def cube_counts_leaf(spark: SparkSession, root: str) -> DataFrame:
    """Full cube of event counts over name, day and channel; grouping_id marks subtotals.

    Rows are reduced to leaf counts first, so the cube's eightfold expansion
    applies to distinct (name, day, channel) cells, not to events.
    """
    ensure_utc(spark)
    parsed = ev.parsed_events(read_table(spark, root, "user_events")).where(F.col("event_time").isNotNull())
    leaf = (
        parsed.select(
            "name",
            F.to_date("event_time").alias("day"),
            ev.event_channel().alias("channel"),
        )
        .groupBy("name", "day", "channel")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return ev.cube_counts(leaf, ["name", "day", "channel"], "events").select(
        "name", "day", "channel", "grouping_id", "events"
    )


def step_users_by_day_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users per event name and day.

    Each (name, day) gets one theta sketch.  Sketches merge before the
    shuffle, so no user ids are moved; they are exact up to their 4096 entries
    and about one percent off beyond.
    """
    ensure_utc(spark)
    parsed = ev.parsed_events(read_table(spark, root, "user_events")).where(
        F.col("user_id").isNotNull() & F.col("name").isNotNull() & F.col("event_time").isNotNull()
    )
    users = F.theta_sketch_estimate(F.theta_sketch_agg("user_id"))
    return parsed.groupBy("name", F.to_date("event_time").alias("day")).agg(users.cast("long").alias("users"))


# --- unordered funnels --------------------------------------------------------


def funnel_conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Users reaching each step (order not checked), drop-off and conversion rates."""
    return fn.unordered_funnel(step_events_of(spark, root), STEPS)


def funnel_in_period(spark: SparkSession, root: str) -> DataFrame:
    """Unordered funnel over events in February 2024."""
    return fn.unordered_funnel(ev.filter_period(step_events_of(spark, root), *PERIOD), STEPS)


def funnel_by_event_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Unordered funnel per event channel, read from the events' JSON attributes."""
    steps = step_events_of(spark, root).withColumn("channel", ev.event_channel()).where(F.col("channel").isNotNull())
    return fn.unordered_funnel(steps, STEPS, ["channel"])


def funnel_by_user_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Unordered funnel for users whose profile says they are 30 or older.

    Only who took which step counts, so a very active account joins its
    profile with one row per step.
    """
    profiles = read_table(spark, root, "user_profiles")
    taken = step_events_of(spark, root).select("user_id", "name").distinct()
    kept = ev.filter_user_attributes(taken, profiles, F.col("age") >= 30)
    return fn.unordered_funnel(kept, STEPS)


# --- ordered funnels ------------------------------------------------------------


def funnel_users_of(spark: SparkSession, root: str, steps=STEPS, window=ONE_DAY) -> DataFrame:
    return fn.funnel_users(step_events_of(spark, root, steps), steps, window)


def depth_of(spark: SparkSession, root: str, steps=STEPS, window=ONE_DAY) -> DataFrame:
    """Per user with a register event: depth within the window, converted, entry time."""
    return fn.funnel_depth(step_events_of(spark, root, steps), steps, window)


def ordered_funnel_depth(spark: SparkSession, root: str) -> DataFrame:
    """Per user: steps reached in order within one day, and whether they converted."""
    return depth_of(spark, root).select("user_id", "depth", "converted")


def shortest_conversion_chain(spark: SparkSession, root: str) -> DataFrame:
    """For each converted user, the events of their tightest complete chain."""
    return fn.shortest_conversion(step_events_of(spark, root), STEPS, ONE_DAY)


def best_partial_chain(spark: SparkSession, root: str) -> DataFrame:
    """For users who did not convert, the events of the chain that got closest."""
    return fn.best_partial_chains(step_events_of(spark, root), STEPS, ONE_DAY)


def ordered_funnel_conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Users reaching each step in order within one day, drop-off and rates."""
    return fn.ordered_funnel(step_events_of(spark, root), STEPS, ONE_DAY)


def ordered_funnel_event_filter(spark: SparkSession, root: str) -> DataFrame:
    """The ordered one-day funnel over events made in the app, told by their JSON attributes."""
    in_app = ev.filter_event_attributes(step_events_of(spark, root), lambda props: json_text(props["channel"]) == "app")
    return fn.ordered_funnel(in_app, STEPS, ONE_DAY)


def checkout_funnel_six_steps(spark: SparkSession, root: str) -> DataFrame:
    """The six-step purchase funnel, ordered within one day."""
    return fn.ordered_funnel(step_events_of(spark, root, CHECKOUT_STEPS), CHECKOUT_STEPS, ONE_DAY)


def ordered_funnel_window_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Ordered funnel user counts for several window lengths side by side.

    The finite windows are evaluated together in one shuffle and sort; the
    unlimited window uses greedy earliest matching.
    """
    step_events = step_events_of(spark, root)
    finite = [h for h in SWEEP_WINDOW_HOURS if h is not None]
    depths = fn.funnel_depths_for_windows(step_events, STEPS, [timedelta(hours=h) for h in finite])
    # One aggregate counts every (window, step) cell; then one row per cell.
    cells = [(i, hours, k) for i, hours in enumerate(finite) for k in range(1, len(STEPS) + 1)]
    wide = depths.agg(*[F.count(F.when(F.col(f"depth_{i}") >= k, 1)).alias(f"_c{i}_{k}") for i, _, k in cells])
    rows = F.array(
        *[
            F.struct(
                F.lit(hours).cast("int").alias("window_hours"),
                F.lit(k).cast("int").alias("step_index"),
                F.col(f"_c{i}_{k}").alias("users"),
            )
            for i, hours, k in cells
        ]
    )
    parts = [wide.select(F.inline(rows))]
    if None in SWEEP_WINDOW_HOURS:
        counts = fn.depth_counts(fn.funnel_depth_unlimited(step_events, STEPS), STEPS)
        parts.append(counts.select(F.lit(None).cast("int").alias("window_hours"), "step_index", "users"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ordered_funnel_by_cohort_day(spark: SparkSession, root: str) -> DataFrame:
    """Ordered funnel counts per registration-day cohort (day of the first register event)."""
    users = depth_of(spark, root).withColumn("cohort_day", F.to_date("entry_time"))
    counts = fn.depth_counts(users, STEPS, ["cohort_day"])
    return fn.conversion_rates(counts, ["cohort_day"]).select("cohort_day", "step_index", "users", "overall_rate")


def funnel_drop_off_users(spark: SparkSession, root: str) -> DataFrame:
    """Users who entered the ordered funnel but stopped before paying, with the step they missed."""
    users = depth_of(spark, root).where(~F.col("converted"))
    return users.select(
        "user_id", "depth", F.element_at(F.array(*[F.lit(s) for s in STEPS]), F.col("depth") + 1).alias("next_step")
    )


def converted_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Converted users with their current profile, conversion time and how fast they converted."""
    conversions = fn.funnel_conversions(step_events_of(spark, root), STEPS, ONE_DAY).select(
        "user_id", "converted_at", (F.col("conversion_micros") / 1_000_000).cast("long").alias("conversion_seconds")
    )
    profiles = current_profiles(read_table(spark, root, "user_profiles")).select("user_id", "name", "age", "gender")
    return conversions.join(profiles, "user_id", "left")


def time_to_convert_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of register-to-pay seconds among converted users."""
    durations = fn.funnel_conversions(step_events_of(spark, root), STEPS, ONE_DAY).select(
        (F.col("conversion_micros") / 1_000_000).cast("long").alias("seconds")
    )
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return durations.agg(F.count(F.lit(1)).alias("converted_users"), q.alias("_q")).select(
        "converted_users",
        F.col("_q")[0].cast("double").alias("p50_seconds"),
        F.col("_q")[1].cast("double").alias("p90_seconds"),
        F.col("_q")[2].cast("double").alias("p99_seconds"),
    )


def ordered_funnel_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Ordered funnel counts per age band of the users' current profiles."""
    depths = depth_of(spark, root).select("user_id", "depth")
    profiles = current_profiles(read_table(spark, root, "user_profiles")).select("user_id", "age")
    banded = depths.join(profiles, "user_id", "left").withColumn("age_band", age_band("age"))
    return fn.depth_counts(banded, STEPS, ["age_band"]).select("age_band", "step_index", "users")


def segment_funnel_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Ordered funnel counts per RFM value group ('none' for users without trades)."""
    depths = depth_of(spark, root).select("user_id", "depth")
    trades = rfm.current_trades(read_table(spark, root, "trades")).where(F.col("user_id").isNotNull())
    groups = rfm.rfm_segments(rfm.rfm_metrics(trades, AS_OF)).select("user_id", "group_id", F.lit(True).alias("_has"))
    joined = depths.join(groups, "user_id", "left").select(
        "depth", F.when(F.col("_has").isNull(), F.lit("none")).otherwise(F.col("group_id")).alias("group_id")
    )
    return fn.depth_counts(joined, STEPS, ["group_id"]).select("group_id", "step_index", "users")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for tests.

_CLEAN_SQL = f"""
WITH parsed AS (
  SELECT event_id, name, user_id, {duckdb_time_sql('event_time')} AS t, props, ingest_time FROM user_events
), clean AS (SELECT * FROM parsed WHERE user_id IS NOT NULL AND t IS NOT NULL)"""

_STEP_SQL = _CLEAN_SQL + """,
steps AS (SELECT * FROM clean WHERE name IN ('register', 'view', 'pay'))"""

_FIRST_SQL = _STEP_SQL + """,
firsts AS (
  SELECT * FROM (
    SELECT user_id, name, event_id, t,
      row_number() OVER (PARTITION BY user_id, name ORDER BY t, event_id) AS rn FROM steps
  ) WHERE rn = 1
)"""

FIRST_EVENT_PER_STEP_SQL = _FIRST_SQL + "\nSELECT user_id, name, event_id, t AS event_time FROM firsts"

USER_COHORT_TIMES_SQL = _STEP_SQL + """
SELECT user_id, min(t) AS cohort_time, CAST(min(t) AS DATE) AS cohort_day, arg_min(name, (t, event_id)) AS first_name
FROM steps GROUP BY user_id"""

_CUBE_TAIL = """
SELECT name, day, CAST(grouping(name) * 2 + grouping(day) AS INTEGER) AS grouping_id, count(*) AS users
FROM kept GROUP BY CUBE (name, day)"""

COHORT_FUNNEL_JOB_SQL = _FIRST_SQL + """,
kept AS (
  SELECT name, strftime(date_trunc('day', min(t) OVER (PARTITION BY user_id)), '%Y-%m-%d %H:%M:%S') AS day FROM firsts
)""" + _CUBE_TAIL

EVENT_DAY_FUNNEL_CUBE_SQL = _FIRST_SQL + """,
kept AS (SELECT name, strftime(date_trunc('day', t), '%Y-%m-%d %H:%M:%S') AS day FROM firsts)""" + _CUBE_TAIL

ARRIVAL_FUNNEL_CUBE_SQL = _STEP_SQL + """,
arrived AS (
  SELECT * FROM (
    SELECT name, t, row_number() OVER (PARTITION BY user_id, name ORDER BY ingest_time, event_id) AS rn FROM steps
  ) WHERE rn = 1
),
kept AS (SELECT name, strftime(date_trunc('day', t), '%Y-%m-%d %H:%M:%S') AS day FROM arrived)""" + _CUBE_TAIL

CUBE_COUNTS_LEAF_SQL = f"""
WITH parsed AS (
  SELECT name, CAST({duckdb_time_sql('event_time')} AS DATE) AS day,
    CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' AND json_type(props, '$.channel') = 'VARCHAR'
         THEN json_extract_string(props, '$.channel') END AS channel
  FROM user_events
), leaf AS (SELECT name, day, channel, count(*) AS n FROM parsed WHERE day IS NOT NULL GROUP BY ALL)
SELECT name, day, channel,
  CAST(grouping(name) * 4 + grouping(day) * 2 + grouping(channel) AS INTEGER) AS grouping_id,
  sum(n) AS events
FROM leaf GROUP BY CUBE (name, day, channel)"""

STEP_USERS_BY_DAY_EXACT_SQL = f"""
WITH parsed AS (SELECT name, user_id, CAST({duckdb_time_sql('event_time')} AS DATE) AS day FROM user_events)
SELECT name, day, count(DISTINCT user_id) AS users FROM parsed
WHERE user_id IS NOT NULL AND name IS NOT NULL AND day IS NOT NULL GROUP BY ALL"""

_RATES_TAIL = """
SELECT {g}step_index, name, users,
  lag(users) OVER w - users AS dropped,
  CASE WHEN step_index = 1 OR lag(users) OVER w = 0 THEN NULL ELSE users / lag(users) OVER w END AS step_rate,
  CASE WHEN first_value(users) OVER w = 0 THEN NULL ELSE users / first_value(users) OVER w END AS overall_rate
FROM counts WINDOW w AS ({p}ORDER BY step_index)"""

_STEP_LIST_SQL = "stepl AS (SELECT * FROM (VALUES (1, 'register'), (2, 'view'), (3, 'pay')) s(step_index, name))"

FUNNEL_CONVERSION_RATES_SQL = _STEP_SQL + f""",
{_STEP_LIST_SQL},
counts AS (
  SELECT s.step_index, s.name, count(DISTINCT e.user_id) AS users
  FROM stepl s LEFT JOIN steps e ON e.name = s.name GROUP BY ALL
)""" + _RATES_TAIL.format(g="", p="")

FUNNEL_IN_PERIOD_SQL = _STEP_SQL + f""",
{_STEP_LIST_SQL},
counts AS (
  SELECT s.step_index, s.name, count(DISTINCT e.user_id) AS users
  FROM stepl s LEFT JOIN (SELECT * FROM steps WHERE t >= TIMESTAMP '2024-02-01' AND t < TIMESTAMP '2024-03-01') e
    ON e.name = s.name GROUP BY ALL
)""" + _RATES_TAIL.format(g="", p="")

FUNNEL_BY_EVENT_ATTRIBUTE_SQL = _STEP_SQL + f""",
{_STEP_LIST_SQL},
ch AS (
  SELECT user_id, name, json_extract_string(props, '$.channel') AS channel FROM steps
  WHERE json_valid(props) AND json_type(props) = 'OBJECT' AND json_type(props, '$.channel') = 'VARCHAR'
),
counts AS (
  SELECT c.channel, s.step_index, s.name, count(DISTINCT ch.user_id) AS users
  FROM (SELECT DISTINCT channel FROM ch) c CROSS JOIN stepl s
  LEFT JOIN ch ON ch.channel = c.channel AND ch.name = s.name GROUP BY ALL
)""" + _RATES_TAIL.format(g="channel, ", p="PARTITION BY channel ")

FUNNEL_BY_USER_ATTRIBUTE_SQL = _STEP_SQL + f""",
{_STEP_LIST_SQL},
q AS (SELECT * FROM steps WHERE user_id IN (SELECT user_id FROM user_profiles WHERE age >= 30)),
counts AS (
  SELECT s.step_index, s.name, count(DISTINCT q.user_id) AS users
  FROM stepl s LEFT JOIN q ON q.name = s.name GROUP BY ALL
)""" + _RATES_TAIL.format(g="", p="")


def _after(a: str, b: str) -> str:
    return f"({b}.t > {a}.t OR ({b}.t = {a}.t AND {b}.event_id > {a}.event_id))"


def ordered_depth_sql(window: str | None, kept: str = "TRUE") -> str:
    """Reference depth per user for register -> view -> pay by self-joins, over events for which ``kept`` holds; ``window`` is a DuckDB interval."""
    lim = (lambda a, b: f" AND {b}.t - {a}.t <= INTERVAL {window}") if window else (lambda a, b: "")
    return _STEP_SQL + f""",
chosen AS (SELECT * FROM steps WHERE {kept}),
r AS (SELECT * FROM chosen WHERE name = 'register'),
v AS (SELECT * FROM chosen WHERE name = 'view'),
p AS (SELECT * FROM chosen WHERE name = 'pay'),
d2 AS (SELECT DISTINCT r.user_id FROM r JOIN v ON v.user_id = r.user_id AND {_after('r', 'v')}{lim('r', 'v')}),
d3 AS (SELECT DISTINCT r.user_id FROM r JOIN v ON v.user_id = r.user_id AND {_after('r', 'v')}
       JOIN p ON p.user_id = r.user_id AND {_after('v', 'p')}{lim('r', 'p')}),
depth AS (
  SELECT u.user_id, CAST(CASE WHEN d3.user_id IS NOT NULL THEN 3 WHEN d2.user_id IS NOT NULL THEN 2 ELSE 1 END AS INTEGER) AS depth
  FROM (SELECT DISTINCT user_id FROM r) u
  LEFT JOIN d2 ON d2.user_id = u.user_id LEFT JOIN d3 ON d3.user_id = u.user_id
)"""


ORDERED_FUNNEL_DEPTH_SQL = ordered_depth_sql("1 DAY") + "\nSELECT user_id, depth, depth = 3 AS converted FROM depth"

_DEPTH_RATES_SQL = f""",
{_STEP_LIST_SQL},
counts AS (SELECT s.step_index, s.name, count(d.user_id) AS users FROM stepl s LEFT JOIN depth d ON d.depth >= s.step_index GROUP BY ALL)
""" + _RATES_TAIL.format(g="", p="")

ORDERED_FUNNEL_CONVERSION_RATES_SQL = ordered_depth_sql("1 DAY") + _DEPTH_RATES_SQL

_IN_APP_SQL = """json_valid(props) AND json_type(props) = 'OBJECT' AND json_type(props, '$.channel') = 'VARCHAR'
  AND json_extract_string(props, '$.channel') = 'app'"""

ORDERED_FUNNEL_EVENT_FILTER_SQL = ordered_depth_sql("1 DAY", _IN_APP_SQL) + _DEPTH_RATES_SQL

FUNNEL_DROP_OFF_USERS_SQL = ordered_depth_sql("1 DAY") + """
SELECT user_id, depth, CASE depth WHEN 1 THEN 'view' WHEN 2 THEN 'pay' END AS next_step FROM depth WHERE depth < 3"""

ORDERED_FUNNEL_BY_COHORT_DAY_SQL = ordered_depth_sql("1 DAY") + """,
cohort AS (SELECT user_id, CAST(min(t) AS DATE) AS cohort_day FROM r GROUP BY user_id),
st AS (SELECT * FROM (VALUES (1), (2), (3)) s(step_index)),
c AS (
  SELECT cohort_day, step_index, count(*) FILTER (WHERE depth >= step_index) AS users
  FROM depth JOIN cohort USING (user_id) CROSS JOIN st GROUP BY ALL
)
SELECT cohort_day, step_index, users, users / first_value(users) OVER (PARTITION BY cohort_day ORDER BY step_index) AS overall_rate FROM c"""

ORDERED_FUNNEL_BY_AGE_BAND_SQL = ordered_depth_sql("1 DAY") + """,
prof AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS rn FROM user_profiles) WHERE rn = 1),
b AS (
  SELECT d.depth, CASE WHEN p.age BETWEEN 1 AND 24 THEN 'under_25' WHEN p.age BETWEEN 25 AND 34 THEN '25_34'
    WHEN p.age BETWEEN 35 AND 44 THEN '35_44' WHEN p.age BETWEEN 45 AND 119 THEN '45_plus' ELSE 'unknown' END AS age_band
  FROM depth d LEFT JOIN prof p USING (user_id)
),
st AS (SELECT * FROM (VALUES (1), (2), (3)) s(step_index))
SELECT age_band, step_index, count(*) FILTER (WHERE depth >= step_index) AS users FROM b CROSS JOIN st GROUP BY ALL"""

_FULL_CHAINS_SQL = ordered_depth_sql("1 DAY") + f""",
chains AS (
  SELECT r.user_id, r.event_id AS r_id, r.t AS r_t, v.event_id AS v_id, v.t AS v_t, p.event_id AS p_id, p.t AS p_t,
    row_number() OVER (PARTITION BY r.user_id ORDER BY p.t - r.t, p.t, p.event_id, v.t DESC, v.event_id DESC,
                       r.t DESC, r.event_id DESC) AS rn
  FROM r JOIN v ON v.user_id = r.user_id AND {_after('r', 'v')}
  JOIN p ON p.user_id = r.user_id AND {_after('v', 'p')} AND p.t - r.t <= INTERVAL 1 DAY
),
best AS (SELECT * FROM chains WHERE rn = 1)"""

SHORTEST_CONVERSION_CHAIN_SQL = _FULL_CHAINS_SQL + """
SELECT user_id, 1 AS step_index, 'register' AS name, r_id AS event_id, r_t AS event_time FROM best
UNION ALL SELECT user_id, 2, 'view', v_id, v_t FROM best
UNION ALL SELECT user_id, 3, 'pay', p_id, p_t FROM best"""

CONVERTED_USER_PROFILES_SQL = _FULL_CHAINS_SQL + """,
prof AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS rn FROM user_profiles) WHERE rn = 1)
SELECT b.user_id, b.p_t AS converted_at, CAST(epoch(b.p_t) - epoch(b.r_t) AS BIGINT) AS conversion_seconds,
  prof.name, prof.age, prof.gender
FROM best b LEFT JOIN prof ON prof.user_id = b.user_id"""

BEST_PARTIAL_CHAIN_SQL = ordered_depth_sql("1 DAY") + f""",
pairs AS (
  SELECT r.user_id, r.event_id AS r_id, r.t AS r_t, v.event_id AS v_id, v.t AS v_t,
    row_number() OVER (PARTITION BY r.user_id ORDER BY v.t, v.event_id, r.t DESC, r.event_id DESC) AS rn
  FROM r JOIN v ON v.user_id = r.user_id AND {_after('r', 'v')} AND v.t - r.t <= INTERVAL 1 DAY
  WHERE r.user_id IN (SELECT user_id FROM depth WHERE depth = 2)
),
singles AS (
  SELECT user_id, event_id, t, row_number() OVER (PARTITION BY user_id ORDER BY t, event_id) AS rn
  FROM r WHERE user_id IN (SELECT user_id FROM depth WHERE depth = 1)
)
SELECT user_id, 1 AS step_index, 'register' AS name, r_id AS event_id, r_t AS event_time FROM pairs WHERE rn = 1
UNION ALL SELECT user_id, 2, 'view', v_id, v_t FROM pairs WHERE rn = 1
UNION ALL SELECT user_id, 1, 'register', event_id, t FROM singles WHERE rn = 1"""


def window_sweep_sql() -> str:
    parts = []
    for hours in SWEEP_WINDOW_HOURS:
        win = None if hours is None else f"{hours} HOUR"
        label = "NULL" if hours is None else str(hours)
        body = ordered_depth_sql(win) + f""",
st AS (SELECT * FROM (VALUES (1), (2), (3)) s(step_index))
SELECT CAST({label} AS INTEGER) AS window_hours, step_index, count(*) FILTER (WHERE depth >= step_index) AS users
FROM depth CROSS JOIN st GROUP BY ALL"""
        parts.append(f"SELECT * FROM ({body})")
    return "\nUNION ALL\n".join(parts)


ORDERED_FUNNEL_WINDOW_SWEEP_SQL = window_sweep_sql()


def chain_dp_sql(steps, window: str | None) -> str:
    """Reference depth per user for any step list, by joins: the latest chain start per step event.

    ``s{k}`` holds, for every event of step k, the latest start of a chain of
    length k ending at it (found by joining the previous step's events that
    come strictly earlier).  Written with joins, independent of window frames.
    """
    names = ", ".join(f"'{s}'" for s in steps)
    lim = f" AND b.t - a.st <= INTERVAL {window}" if window else ""
    ctes = [
        f"""st AS (SELECT * FROM clean WHERE name IN ({names}))""",
        f"""s1 AS (SELECT user_id, event_id, t, t AS st FROM st WHERE name = '{steps[0]}')""",
    ]
    for k in range(2, len(steps) + 1):
        ctes.append(
            f"""s{k} AS (
  SELECT b.user_id, b.event_id, b.t, max(a.st) AS st
  FROM st b JOIN s{k - 1} a ON a.user_id = b.user_id AND {_after('a', 'b')}{lim}
  WHERE b.name = '{steps[k - 1]}' GROUP BY b.user_id, b.event_id, b.t
)"""
        )
    depth_cases = " ".join(
        f"WHEN u.user_id IN (SELECT user_id FROM s{k}) THEN {k}" for k in range(len(steps), 1, -1)
    )
    ctes.append(
        f"""dp_depth AS (
  SELECT u.user_id, CAST(CASE {depth_cases} ELSE 1 END AS INTEGER) AS depth
  FROM (SELECT DISTINCT user_id FROM s1) u
)"""
    )
    return _CLEAN_SQL + ",\n" + ",\n".join(ctes)


def _dp_rates_sql(steps, window) -> str:
    values = ", ".join(f"({i}, '{s}')" for i, s in enumerate(steps, start=1))
    return chain_dp_sql(steps, window) + f""",
stepl AS (SELECT * FROM (VALUES {values}) s(step_index, name)),
counts AS (SELECT s.step_index, s.name, count(d.user_id) AS users FROM stepl s LEFT JOIN dp_depth d ON d.depth >= s.step_index GROUP BY ALL)
""" + _RATES_TAIL.format(g="", p="")


CHECKOUT_FUNNEL_SIX_STEPS_SQL = _dp_rates_sql(CHECKOUT_STEPS, "1 DAY")

SEGMENT_FUNNEL_CONVERSION_SQL = ordered_depth_sql("1 DAY") + """,
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingest_time DESC) AS rn FROM trades) WHERE rn = 1),
tp AS (SELECT user_id, """ + duckdb_time_sql("pay_time") + """ AS pay_ts, amount FROM latest WHERE user_id IS NOT NULL),
m AS (
  SELECT user_id, date_diff('day', CAST(max(pay_ts) AS DATE), DATE '2024-04-01') AS r, count(*) AS f,
         sum(CAST(amount AS DECIMAL(38,10))) AS mo FROM tp GROUP BY user_id),
g AS (SELECT user_id, """ + GROUP_SQL.format(r="r", f="f", m="mo") + """ AS group_id FROM m),
b AS (SELECT d.depth, CASE WHEN g.user_id IS NULL THEN 'none' ELSE g.group_id END AS group_id FROM depth d LEFT JOIN g USING (user_id)),
st AS (SELECT * FROM (VALUES (1), (2), (3)) s(step_index))
SELECT group_id, step_index, count(*) FILTER (WHERE depth >= step_index) AS users FROM b CROSS JOIN st GROUP BY ALL"""

TIME_TO_CONVERT_EXACT_SQL = _FULL_CHAINS_SQL + """,
dur AS (SELECT epoch(p_t) - epoch(r_t) AS d FROM best)
SELECT count(*) AS converted_users,
  CAST(list_sort(list(d))[CAST(ceil(0.5 * count(*)) AS BIGINT)] AS DOUBLE) AS p50_seconds,
  CAST(list_sort(list(d))[CAST(ceil(0.9 * count(*)) AS BIGINT)] AS DOUBLE) AS p90_seconds,
  CAST(list_sort(list(d))[CAST(ceil(0.99 * count(*)) AS BIGINT)] AS DOUBLE) AS p99_seconds
FROM dur"""


def funnel_step_latency(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Time between consecutive ordered-funnel steps, to see where users stall.

    Uses each user's chosen chain within one day (the tightest full chain for
    converted users, the best partial chain otherwise).  One row per step
    transition: users making it, mean, approximate median and 90th percentile
    of the seconds it took.
    """
    users = funnel_users_of(spark, root)
    chain = F.when(F.col("converted"), F.col("full_chain")).otherwise(F.col("partial_chain"))
    # Consecutive pairs of the chain's events: (1st, 2nd), (2nd, 3rd), ...
    pairs = F.arrays_zip(F.slice(chain, 1, F.size(chain) - 1), F.slice(chain, 2, F.size(chain)))
    gaps = users.select(F.posexplode(pairs).alias("pos", "pair"))
    seconds = F.unix_seconds(F.col("pair").getField("1").getField("event_time")) - F.unix_seconds(
        F.col("pair").getField("0").getField("event_time")
    )
    per_step = gaps.select(
        (F.col("pos") + 1).cast("int").alias("from_index"),
        F.col("pair").getField("0").getField("name").alias("from_step"),
        F.col("pair").getField("1").getField("name").alias("to_step"),
        seconds.alias("seconds"),
    )
    q = F.percentile_approx("seconds", [0.5, 0.9], accuracy)
    return per_step.groupBy("from_index", "from_step", "to_step").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("seconds").alias("avg_seconds"),
        q.getItem(0).cast("double").alias("p50_seconds"),
        q.getItem(1).cast("double").alias("p90_seconds"),
    )


def user_retention_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Weekly return rate of each registration cohort, the companion of the cohort funnel report.

    Cohort: the UTC week (from Monday) of a user's earliest ``register`` event.
    Any cleaned event counts as activity.  One row per cohort week and week
    offset with at least one active user.
    """
    return retention.weekly_retention(events_of(spark, root))


USER_RETENTION_WEEKS_SQL = _CLEAN_SQL + """,
reg AS (
  SELECT user_id, CAST(date_trunc('week', min(t)) AS DATE) AS cohort_week FROM clean WHERE name = 'register' GROUP BY user_id
), act AS (SELECT DISTINCT user_id, CAST(date_trunc('week', t) AS DATE) AS active_week FROM clean),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM reg GROUP BY cohort_week),
offs AS (
  SELECT r.cohort_week, CAST((a.active_week - r.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_users
  FROM act a JOIN reg r USING (user_id) WHERE a.active_week >= r.cohort_week GROUP BY ALL
)
SELECT o.cohort_week, o.week_offset, s.cohort_users, o.active_users, o.active_users / s.cohort_users AS retention
FROM offs o JOIN sizes s USING (cohort_week)"""
