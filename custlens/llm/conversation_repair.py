"""Cheapest repair of conversations whose turns don't alternate, lack text or break off.

A repaired conversation starts with at most one system turn, followed by user
and assistant in turn, the assistant last (or it is empty).  Each turn may be
kept, given another role or deleted, and empty turns may be inserted, at fixed
whole-number costs.

The choices form a lattice with one layer per turn and four nodes per layer:
what the repaired conversation looks like so far.  An auction finds the
cheapest way from every node to the end: a path grows along the cheapest arc
while its last node's price allows for it, and otherwise raises that price and
shrinks.  At the end an arc is on a cheapest path exactly if it is tight, and
following the alphabetically first tight arc gives the same repair every time.

Turns are cut into blocks of bounded length, so a conversation of any length
is spread over many tasks.  Blocks are solved on their own, for each way that
they can begin and end; only short summaries pass from block to block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from custlens.llm.common import materialize
from custlens.session import ship_package

BLOCK_TURNS = 64

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
TRUNCATED = 5

# What the repaired conversation looks like so far: nothing yet, or who spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
NEXT_SPEAKER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
SPEAKERS = {"s": ((START, SYSTEM),), "u": ((START, USER), (SYSTEM, USER), (ASSISTANT, USER)), "a": ((USER, ASSISTANT),)}
# Turns that have to be inserted at the end, and the price of each state there.
CLOSING = {START: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}
END_PRICES = tuple(INSERT * len(CLOSING[s]) for s in STATES)
UNREACHABLE = 1 << 30

# Edits as letters: kept, deleted, given the role user or assistant, inserted as user or assistant.
GIVEN = {USER: "U", ASSISTANT: "A"}
INSERTED = {USER: "u", ASSISTANT: "a"}
EDIT_NAMES = {"K": "keep", "D": "delete", "U": "rerole", "A": "rerole", "u": "insert", "a": "insert"}

SPACES = " \t\n\x0b\x0c\r"


def arcs(turn: str, state: int) -> list[tuple[str, int, int, int]]:
    """The edits possible at ``turn`` in ``state``: name for sorting, cost, layers ahead (0 or 1) and next state.

    A turn is written as its role's initial, in capitals if it is truncated,
    or ``-`` if it has to go.
    """
    speaker = NEXT_SPEAKER[state]
    found = [("Delete", DELETE, 1, state), ("Insert", INSERT, 0, speaker)]
    if turn != "-":
        extra = TRUNCATED if turn.isupper() else 0
        found += [("Keep", KEEP + extra, 1, after) for before, after in SPEAKERS.get(turn.lower(), ()) if before == state]
        found.append(("Rerole", REROLE + extra, 1, speaker))
    return found


def auction(turns: str, end: tuple[int, ...], top: int = ASSISTANT) -> list[list[int]]:
    """The price of every node: the cost of the cheapest way on to the end of ``turns``, whose states cost ``end``.

    Paths start from the last layer first, so they end as soon as they reach a
    layer that has its prices.  States beyond ``top`` are left out.
    """
    prices = [list(end)]
    for turn in reversed(turns):
        ahead = prices[-1]
        here = [min(ahead)] * len(STATES)
        ways = [[a for a in arcs(turn, s) if a[3] <= top] for s in STATES]
        for origin in range(top + 1):
            path = [origin]
            while path:
                node = path[-1]
                price, layers, after = min((cost + (ahead if step else here)[to], -step, to) for _, cost, step, to in ways[node])
                if here[node] < price:
                    here[node] = price
                    if len(path) > 1:
                        path.pop()
                elif layers:
                    path = []
                else:
                    path.append(after)
        prices.append([min(p, UNREACHABLE) for p in here])
    return prices[::-1]


@lru_cache(maxsize=1 << 16)
def crossing_costs(turns: str) -> list[int]:
    """The cost of the cheapest way through a block, for each state before it and each state after it."""
    ends = [tuple(0 if s == end else UNREACHABLE for s in STATES) for end in STATES]
    # Only user and assistant can follow each other again and again, so earlier states are reached without them.
    columns = [auction(turns, ends[s], max(s, SYSTEM) if s < USER else ASSISTANT)[0] for s in STATES]
    columns[START] = [columns[START][START]] + [UNREACHABLE] * 3
    columns[SYSTEM] = columns[SYSTEM][: SYSTEM + 1] + [UNREACHABLE] * 2
    return [columns[after][before] for before in STATES for after in STATES]


@lru_cache(maxsize=1 << 16)
def traces(turns: str, end: tuple[int, ...]) -> list[str]:
    """For each state before a block: the state after it, and the alphabetically first of the cheapest edits."""
    prices, found = auction(turns, end), []
    for state in STATES:
        edits, i = [], 0
        while i < len(turns):
            tight = [a for a in arcs(turns[i], state) if a[1] + prices[i + a[2]][a[3]] == prices[i][state]]
            name, _, step, state = min(tight)
            edits.append({"Keep": "K", "Delete": "D", "Rerole": GIVEN.get(state), "Insert": INSERTED.get(state)}[name])
            i += step
        found.append(f"{state}{''.join(edits)}")
    return found


def map_rows(df: DataFrame, step: Callable[[Iterator[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """Run ``step`` over each partition's rows, one after the other, in bounded memory."""
    ship_package(df.sparkSession)
    target = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = to_arrow_schema(target)
        made = []
        for row in step(row for batch in batches for row in batch.to_pylist()):
            made.append(row)
            if len(made) == 1000:
                yield pa.RecordBatch.from_pylist(made, kinds)
                made = []
        yield pa.RecordBatch.from_pylist(made, kinds)

    return df.mapInArrow(run, target)


def in_order(df: DataFrame, *order: str | Column) -> DataFrame:
    """Each conversation's rows in one partition, in order; they are read as a stream and never held together."""
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def price_blocks(rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        yield {"conv_id": row["conv_id"], "block": row["block"], "turns": row["turns"], "costs": crossing_costs(row["turns"])}


def carry_prices_back(rows: Iterator[dict]) -> Iterator[dict]:
    """From each conversation's last block to its first: what each state after the block costs from there on."""
    conversation, end = object(), END_PRICES
    for row in rows:
        last = row["conv_id"] != conversation
        if last:
            conversation, end = row["conv_id"], END_PRICES
        yield {"conv_id": conversation, "block": row["block"], "turns": row["turns"], "last": last, "end": list(end)}
        costs = row["costs"]
        end = tuple(min(costs[4 * before + after] + end[after] for after in STATES) for before in STATES)


def trace_blocks(rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        least = min(row["end"])
        ways = traces(row["turns"], tuple(p - least for p in row["end"]))
        if row["last"]:
            ways = [way + CLOSING[int(way[0])] for way in ways]
        yield {"conv_id": row["conv_id"], "block": row["block"], "ways": ways}


def carry_states_on(rows: Iterator[dict]) -> Iterator[dict]:
    """From each conversation's first block to its last: pick the edits for the state that the block begins in."""
    conversation, state = object(), START
    for row in rows:
        if row["conv_id"] != conversation:
            conversation, state = row["conv_id"], START
        way = row["ways"][state]
        state = int(way[0])
        yield {"conv_id": conversation, "block": row["block"], "edits": way[1:]}


def ordered_turns(turns: DataFrame) -> DataFrame:
    """All turns in one order over the whole table, numbered by ``place``, stored.

    The order is that of :func:`repair_turns`.  The table is cut into ranges,
    which may fall inside a conversation.
    """
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    # The start of the text keeps the sampled range borders short, and agrees with the order by the whole text.
    keys = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), F.asc("role")]
    rows = turns.select("conv_id", "turn", role, text).repartitionByRange(*keys, F.substring("text", 1, 16))
    rows = rows.sortWithinPartitions(*keys, "text").withColumn("place", F.monotonically_increasing_id())
    return materialize(rows, "ordered_turns")


def turn_faults(rows: DataFrame) -> DataFrame:
    """Each ordered turn's block, letter (see :func:`arcs`) and first fault, without its text, stored."""
    stripped = F.rtrim("text", F.lit(SPACES))
    fault = F.when(stripped == "", "blank").when(~F.right(stripped, F.lit(1)).isin(".", "!", "?"), "truncated")
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*SPEAKERS), initial).otherwise("x")
    firsts = rows.where(stripped != "").groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    marked = rows.select("conv_id", "place", initial.alias("initial"), fault.alias("fault"))
    marked = marked.join(firsts.select("place", F.lit(True).alias("first")), "place", "left")
    again = F.col("first").isNull() & ~F.col("fault").eqNullSafe("blank")
    marked = marked.withColumn("fault", F.when(again, "duplicate").otherwise(F.col("fault")))
    letter = F.when(F.col("fault").isNull(), F.col("initial")).when(F.col("fault") == "truncated", F.upper("initial")).otherwise("-")
    block = F.floor(F.col("place") / BLOCK_TURNS)
    return materialize(marked.select("conv_id", block.alias("block"), "place", letter.alias("letter"), "fault"), "turn_faults")


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, as one row per edit.

    ``turns`` has ``conv_id, turn, role, text``.  A conversation's turns are
    taken by turn (nulls first), then role, then text; null roles and texts
    count as one space.  Rows equal in all of these are repeats.  Blank turns
    and repeats of an earlier turn have to go.

    Returns ``conv_id, block, position, edit`` (keep, rerole, delete or
    insert), ``cost, turn, role, text, old_role, fault``.  By (block,
    position), the rows that are not deletions are the repaired conversation.
    Inserted turns have no text, turn, old role or fault.  Of equally cheap
    repairs, the one whose edits come first alphabetically is taken.  Other
    columns are ignored; an empty table gives an empty table.
    """
    rows = ordered_turns(turns)
    faults = turn_faults(rows)
    letters = F.transform(F.sort_array(F.collect_list(F.struct("place", "letter"))), lambda t: t["letter"])
    blocks = faults.groupBy("conv_id", "block").agg(F.array_join(letters, "").alias("turns"), F.min("place").alias("place"))
    key = "conv_id BIGINT, block BIGINT"
    priced = map_rows(blocks, price_blocks, f"{key}, turns STRING, costs ARRAY<INT>")
    ended = map_rows(in_order(priced, F.desc("block")), carry_prices_back, f"{key}, turns STRING, last BOOLEAN, end ARRAY<INT>")
    traced = map_rows(ended.repartition("conv_id", "block"), trace_blocks, f"{key}, ways ARRAY<STRING>")
    chosen = materialize(map_rows(in_order(traced, "block"), carry_states_on, f"{key}, edits STRING"), "block_edits")

    edits = chosen.join(blocks.select("conv_id", "block", "place"), ["conv_id", "block"]).select(
        "conv_id", "block", "place", "edits", F.posexplode(F.split("edits", "")).alias("position", "letter")
    )
    before = F.length(F.translate(F.substring("edits", F.lit(1), F.col("position")), "ua", ""))
    edits = edits.withColumn("place", F.when(~F.col("letter").isin("u", "a"), F.col("place") + before)).where("letter <> ''")
    given = F.when(F.lower("letter") == "u", "user").when(F.lower("letter") == "a", "assistant")
    names = F.create_map(*[F.lit(x) for pair in EDIT_NAMES.items() for x in pair])
    edits = edits.select("conv_id", "block", "place", "position", names[F.col("letter")].alias("edit"), given.alias("given"))
    none = F.lit(None)
    inserted = edits.where(F.col("edit") == "insert").select(
        "conv_id", "block", "position", "edit", F.lit(INSERT).alias("cost"), none.cast("long").alias("turn"),
        F.col("given").alias("role"), F.lit("").alias("text"), none.cast("string").alias("old_role"), none.cast("string").alias("fault"),
    )
    costs = F.when(F.col("edit") == "delete", DELETE).otherwise(
        F.when(F.col("edit") == "rerole", REROLE).otherwise(KEEP) + F.when(F.col("fault") == "truncated", TRUNCATED).otherwise(0)
    )
    edited = edits.where(F.col("edit") != "insert").join(faults.select("place", "fault"), "place")
    edited = edited.join(rows.drop("conv_id"), "place").select(
        "conv_id", "block", "position", "edit", costs.alias("cost"), "turn",
        F.coalesce("given", "role").alias("role"), "text", F.col("role").alias("old_role"), "fault",
    )
    return edited.union(inserted)


LEGAL_PAIRS = ("su", "ua", "au")


def sum_up(rows: Iterator[dict]) -> Iterator[dict]:
    """One row per conversation from its parts in order; the text is digested as it passes."""
    total, digest = None, None

    def finished() -> dict:
        span = total.pop("high") - total.pop("low") + 1 if total["distinct"] else 0
        total["gaps"] = span - total.pop("distinct")
        return total | {"audit": "".join(total["audit"]), "repaired_sha256": digest.hexdigest()}

    for row in rows:
        if total is None or row["conv_id"] != total["conv_id"]:
            if total:
                yield finished()
            total = {"conv_id": row["conv_id"], "audit": [], "before": None, "low": None, "high": None, "distinct": 0}
            total |= dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
            digest, lines = hashlib.sha256(), 0
        for name in ("blank", "duplicate", "truncated", "cost"):
            total[name] += row[name]
        total["audit"].append(row["audit"])
        for initial in row["initials"]:
            total["illegal"] += total["before"] is not None and total["before"] + initial not in LEGAL_PAIRS
            total["before"] = initial
        if row["distinct"]:
            total["distinct"] += row["distinct"] - (row["low"] == total["high"])
            total["low"] = row["low"] if total["low"] is None else total["low"]
            total["high"] = row["high"]
        if row["lines"] is not None:
            digest.update(("\n" if lines else "").encode() + row["lines"].encode())
            lines += 1
    if total:
        yield finished()


def summarize_repairs(repairs: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, what the repair costs and a digest of the outcome.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``blank``, ``duplicate`` and ``truncated`` the turns with that fault, and
    ``illegal`` the neighbours whose roles can't follow each other.  ``audit``
    has the initial of each edit, ``repaired_sha256`` the digest of the
    repaired turns as lines of ``role:text``.
    """
    own = F.col("edit") != "insert"
    line = F.when(F.col("edit") != "delete", F.concat("role", F.lit(":"), "text"))
    item = F.struct("position", F.upper(F.substring("edit", 1, 1)).alias("edit"), F.when(own, F.substring("old_role", 1, 1)).alias("initial"), line.alias("line"))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    parts = repairs.groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list(item)).alias("items"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("distinct"),
        count("blank"), count("duplicate"), count("truncated"), F.sum("cost").alias("cost"),
    )
    kept = F.filter("items", lambda i: i["line"].isNotNull())
    parts = parts.select(
        "conv_id", "block", "low", "high", "distinct", "blank", "duplicate", "truncated", "cost",
        F.array_join(F.transform("items", lambda i: i["edit"]), "").alias("audit"),
        F.filter(F.transform("items", lambda i: i["initial"]), lambda i: i.isNotNull()).alias("initials"),
        F.when(F.size(kept) > 0, F.array_join(F.transform(kept, lambda i: i["line"]), "\n")).alias("lines"),
    )
    counts = "gaps BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, illegal BIGINT, cost BIGINT"
    return map_rows(in_order(parts, "block"), sum_up, f"conv_id BIGINT, {counts}, audit STRING, repaired_sha256 STRING")
