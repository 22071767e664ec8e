"""The ordered funnel equals a brute-force search over all chains, for random users and windows."""

import datetime as dt
import itertools
from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from custlens.operators import funnel as fn

BASE = dt.datetime(2024, 1, 1)
NAMES = ["A", "B", "C", "D", "X"]
WINDOWS = [timedelta(0), timedelta(hours=1), timedelta(hours=2), timedelta(hours=5), None]


def brute_force(events, steps, window):
    """events: (event_id, name, hour).  Returns depth, full chain ids, partial chain ids."""
    ordered = sorted(events, key=lambda e: (e[2], e[0]))
    limit = float("inf") if window is None else window.total_seconds() / 3600
    chains = {}
    for k in range(1, len(steps) + 1):
        found = []
        for combo in itertools.combinations(ordered, k):
            if [e[1] for e in combo] != list(steps[:k]):
                continue
            if combo[-1][2] - combo[0][2] > limit:
                continue
            found.append(combo)
        if found:
            chains[k] = found
    if not chains:
        return None
    depth = max(chains)
    key = lambda e: (e[2], e[0])
    full = None
    if depth == len(steps):
        best = min(
            chains[depth],
            key=lambda c: (c[-1][2] - c[0][2], key(c[-1]), *[tuple(-x for x in key(e)) for e in reversed(c[1:-1])],
                           tuple(-x for x in key(c[0]))),
        )
        full = [e[0] for e in best]
    best_partial = min(
        chains[depth],
        key=lambda c: (key(c[-1]), tuple(-x for x in key(c[0])), *[tuple(-x for x in key(e)) for e in reversed(c[1:-1])]),
    )
    return depth, full, [e[0] for e in best_partial]


user_events = st.lists(st.tuples(st.sampled_from(NAMES), st.integers(0, 6)), min_size=1, max_size=8)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    users=st.lists(user_events, min_size=1, max_size=6),
    window_index=st.integers(0, len(WINDOWS) - 1),
    four_steps=st.booleans(),
)
def test_matches_brute_force(spark, users, window_index, four_steps):
    steps = ("A", "B", "C", "D") if four_steps else ("A", "B", "C")
    window = WINDOWS[window_index]
    rows, per_user, next_id = [], {}, 1
    for uid, evs in enumerate(users, start=1):
        per_user[uid] = []
        # Ids run against time order for some events, so ties in time are broken by id.
        for name, hour in evs:
            eid = next_id * 7 % 101 + 1000 * uid
            next_id += 1
            rows.append((eid, name, uid, BASE + timedelta(hours=hour)))
            per_user[uid].append((eid, name, hour))
    df = spark.createDataFrame(rows, "event_id BIGINT, name STRING, user_id BIGINT, event_time TIMESTAMP")
    got = {r.user_id: r for r in fn.funnel_users(df, steps, window).collect()}
    depth_only = {r.user_id: r.depth for r in fn.funnel_depth(df, steps, window).collect()}
    conversions = {r.user_id: r for r in fn.funnel_conversions(df, steps, window).collect()}
    for uid, evs in per_user.items():
        want = brute_force(evs, steps, window)
        if want is None:
            assert uid not in got and uid not in depth_only
            continue
        depth, full, partial = want
        r = got[uid]
        assert r.depth == depth and depth_only[uid] == depth
        if full is not None:
            assert [e.event_id for e in r.full_chain] == full
            c = conversions[uid]
            assert c.converted_at == r.full_chain[-1].event_time
            assert c.conversion_micros == (r.full_chain[-1].event_time - r.full_chain[0].event_time) // timedelta(microseconds=1)
        else:
            assert uid not in conversions
            assert [e.event_id for e in r.partial_chain] == partial
