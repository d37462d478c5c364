"""Repair of damaged conversations by the cheapest edits that restore their turn structure.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn.  Rows may be kept, given another role or deleted, and turns inserted, each at a
whole-number cost.  The cheapest repair is a shortest path over a lattice of (rows read, part
of the structure reached).  An auction finds it: a path grows from the start along the arc that
its last node's price can pay; where none can, the price rises and the path shrinks.  A price
never exceeds what an arc costs plus the price behind it.  So once the path reaches the end, all
cheapest repairs run along arcs where both are equal, and the alphabetically first is read off.

Conversations are dealt out in pieces of a few dozen rows.  One that has several is solved from
piece to piece through the few nodes at their borders, so no task holds a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.llm.texts import NO_ID, sized, stored

# How far the structure has come: nothing yet, a system turn, a user turn, a whole pair.
START, SYSTEM, USER, PAIR = range(4)
DONE = (0, inf, inf, 0)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (PAIR, "u"): USER, (USER, "a"): PAIR}
REROLE, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
BLANK, DUPLICATE, TRUNCATED = "b", "d", "t"
NEIGHBOURS = {"su", "ua", "au"}

PIECE = ["conv_id", "part", "piece"]
PIECE_TYPES = "conv_id long, part int, piece long"
SOLVED = (f"{PIECE_TYPES}, cost long, audit string, blank long, duplicate long, truncated long, illegal long, "
          "changes array<struct<pos: long, before: array<string>, new_role: string, behind: array<string>>>")


def following_turn(state: int) -> tuple[str, int]:
    """The role that a new turn must have, and what the structure reaches with it."""
    return ("assistant", PAIR) if state == USER else ("user", USER)


def arcs(rows: str, faults: str, at: int, state: int, goals: tuple) -> list[tuple[str, float, tuple | None]]:
    """Edits possible at a node, in alphabetical order: (initial, cost, next node).  Row k has the
    role initial ``rows[k]`` and the fault ``faults[k]``; None is the end, behind the last row."""
    after = following_turn(state)[1]
    insert = ("I", INSERT, (at, after))
    if at == len(rows):
        return [("", goals[state], None), insert]
    found = [("D", DELETE, (at + 1, state)), insert]
    if faults[at] not in (BLANK, DUPLICATE):
        extra = UNFINISHED if faults[at] == TRUNCATED else 0
        if (state, rows[at]) in KEPT:
            found.append(("K", extra, (at + 1, KEPT[state, rows[at]])))
        found.append(("R", REROLE + extra, (at + 1, after)))
    return found


@lru_cache(maxsize=20_000)
def cheapest_edits(rows: str, faults: str, entry: int = START, goals: tuple = DONE) -> tuple[float, str, int]:
    """(cost, edit initials, state reached) of the cheapest way from ``entry`` through all rows,
    where ending in a state costs ``goals[state]`` more.  The cost is infinite if there is none."""
    origin = (0, entry)
    price = {None: 0}
    # Deleting all rows and inserting a pair costs this much; dearer means there is no way.
    limit = DELETE * len(rows) + 2 * INSERT + max(g for g in goals if g < inf)
    path = [origin]
    while path[-1] is not None:
        node = path[-1]
        pay, ahead = min(((cost + price.get(to, 0), to) for _, cost, to in arcs(rows, faults, *node, goals)),
                         key=lambda choice: choice[0])
        if price.get(node, 0) == pay:
            path.append(ahead)
        elif node != origin:
            price[node] = pay
            path.pop()
        elif pay > limit:
            return inf, "", entry
        else:
            price[node] = pay

    walk, edits, dead = [origin], [], set()
    while True:
        node = walk[-1]
        fair = [(edit, to) for edit, cost, to in arcs(rows, faults, *node, goals)
                if to not in dead and price.get(node, 0) == cost + price.get(to, 0)]
        if not fair:  # this node lies on no cheapest way
            dead.add(walk.pop())
            edits.pop()
        elif fair[0][1] is None:
            return price.get(origin, 0), "".join(edits), node[1]
        else:
            edits.append(fair[0][0])
            walk.append(fair[0][1])


def changed_rows(rows: str, edits: str, state: int, start: int) -> list[dict]:
    """What the edits do to the rows from position ``start`` on: the roles of turns inserted before
    a row, its new role ("" deletes it, null keeps it) and, at the last row, the roles inserted behind."""
    out, before, at = [], [], 0
    for edit in edits:
        role, after = following_turn(state)
        if edit == "I":
            before.append(role)
            state = after
            continue
        out.append({"pos": start + at, "before": before, "new_role": {"D": "", "R": role}.get(edit), "behind": []})
        state = {"D": state, "R": after}[edit] if edit != "K" else KEPT[state, rows[at]]
        before, at = [], at + 1
    out[-1]["behind"] = before
    return [row for row in out if row["before"] or row["behind"] or row["new_role"] is not None]


def solved(piece: dict, entry: int, goals: tuple) -> tuple[dict, int]:
    """A piece's row of the result, and the state in which it ends."""
    rows, faults = piece["rows"], piece["faults"]
    cost, edits, end = cheapest_edits(rows, faults, entry, goals)
    pairs = [(piece["before"] or "") + rows[:1], *map("".join, zip(rows, rows[1:]))]
    return piece | {
        "cost": int(cost - goals[end]), "audit": edits, "changes": changed_rows(rows, edits, entry, piece["start"]),
        "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
        "illegal": sum(len(pair) == 2 and pair not in NEIGHBOURS for pair in pairs)}, end


def map_records(df: DataFrame, schema: str, work: Callable[[Iterator[dict]], Iterator[dict]]) -> DataFrame:
    """Run the generator ``work`` over the rows of each partition, in their order."""
    types = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = work(row for batch in batches for lo in range(0, batch.num_rows, 1000)
                       for row in batch.slice(lo, 1000).to_pylist())
        while rows := list(islice(results, 1000)):
            yield pa.RecordBatch.from_pylist(rows, schema=types)

    return df.mapInArrow(run, schema)


def solve_whole(pieces: Iterator[dict]) -> Iterator[dict]:
    for piece in pieces:
        yield solved(piece, START, DONE)[0]


def price_pieces(pieces: Iterator[dict]) -> Iterator[dict]:
    """What each piece costs from every state at its start (rows) to every state at its end."""
    for piece in pieces:
        yield piece | {"costs": [
            inf if end < min(entry, USER) else cheapest_edits(
                piece["rows"], piece["faults"], entry, tuple(0 if k == end else inf for k in range(4)))[0]
            for entry in range(4) for end in range(4)]}


def carry_back(pieces: Iterator[dict]) -> Iterator[dict]:
    """From the last piece of each conversation to the first: the cost of all that follows."""
    conversation, goals = None, DONE
    for piece in pieces:
        if piece["conv_id"] != conversation:
            conversation, goals = piece["conv_id"], DONE
        yield piece | {"goals": list(goals)}
        goals = tuple(min(piece["costs"][4 * entry + end] + goals[end] for end in range(4)) for entry in range(4))


def walk_pieces(pieces: Iterator[dict]) -> Iterator[dict]:
    conversation, state = None, START
    for piece in pieces:
        if piece["conv_id"] != conversation:
            conversation, state = piece["conv_id"], START
        row, state = solved(piece, state, tuple(piece["goals"]))
        yield row


def solve_pieces(pieces: DataFrame) -> DataFrame:
    several = stored(pieces.groupBy("conv_id").count().filter("count > 1").select("conv_id"), "conversations-in-pieces")
    found = map_records(pieces.join(sized(several), "conv_id", "left_anti"), SOLVED, solve_whole)
    if several.isEmpty():
        return found
    long = pieces.join(sized(several), "conv_id", "left_semi")
    costs = stored(map_records(long, f"{PIECE_TYPES}, costs array<double>", price_pieces), "conversation-costs")
    backwards = costs.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("part"), F.desc("piece"))
    goals = map_records(backwards, f"{PIECE_TYPES}, goals array<double>", carry_back)
    forwards = long.join(stored(goals, "conversation-goals"), PIECE).repartition("conv_id").sortWithinPartitions(*PIECE)
    return found.union(map_records(forwards, SOLVED, walk_pieces))


@dataclass(frozen=True)
class Repair:
    """``report`` has one row for each conversation; ``turns`` has the repaired turns as conv_id,
    place and nth (which order them), role and text."""
    report: DataFrame
    turns: DataFrame


def repair_conversations(rows: DataFrame, piece_rows: int = 64) -> Repair:
    """Find the faults of each conversation and its cheapest repair.

    ``rows`` has conv_id, turn, role and text; other columns are ignored.  Rows are taken by turn,
    nulls first, and rows of one turn by role and a hash of their text.  A null role or text counts
    as one space; rows without a conv_id form one conversation.  The first fault of a row counts:
    blank (white space only), duplicate (role and text occurred before) or truncated (the text does
    not end in . ! or ?).  Blank and duplicate rows have to go.

    The report has conv_id, gaps (turn numbers left out), blank, duplicate, truncated, illegal
    (neighbours whose roles can't follow each other), cost, and audit: the initials of the edits
    Keep, Rerole, Delete and Insert, in order.
    """
    given = rows.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv_id"),
                        F.col("turn").cast("long"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    order = ["conv_id", "turn", "role", "mark"]
    ordered = (given.withColumn("mark", F.unhex(F.md5("text"))).repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumns({"part": F.spark_partition_id(), "pos": F.monotonically_increasing_id()}))
    ordered = stored(ordered, "conversation-rows")

    same = ["conv_id", "role", "mark"]
    copies = ordered.groupBy(same).agg(F.min("pos").alias("first"), F.count("*").alias("n")).filter("n > 1")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(F.col("pos") > F.col("first"), DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise("-"))
    initial = F.rpad(F.left("role", F.lit(1)), 1, " ")
    coded = ordered.join(sized(stored(copies.drop("n"), "conversation-copies")), same, "left").select(
        "conv_id", "part", "pos", initial.alias("initial"), fault.alias("fault"))
    # A conversation's rows lie side by side, so its share of one part is never more than that part.
    nth = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("pos")) - 1
    pieces = coded.withColumn("piece", F.floor(nth / piece_rows)).groupBy(PIECE).agg(
        F.min("pos").alias("start"), F.sort_array(F.collect_list(F.struct("pos", "initial", "fault"))).alias("row"))
    pieces = pieces.select(*PIECE, "start", F.array_join("row.initial", "").alias("rows"),
                           F.array_join("row.fault", "").alias("faults"))
    before = F.lag(F.right("rows", F.lit(1))).over(Window.partitionBy("conv_id").orderBy("part", "piece"))
    found = stored(solve_pieces(stored(pieces.withColumn("before", before), "conversation-pieces")), "conversation-edits")

    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    audit = F.sort_array(F.collect_list(F.struct("part", "piece", "audit")))["audit"]
    counts = [F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
    report = ordered.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps")).join(
        found.groupBy("conv_id").agg(*counts, F.array_join(audit, "").alias("audit")), "conv_id")

    changes = stored(found.select(F.inline("changes")), "conversation-changes")
    none = F.array().cast("array<struct<role: string, text: string>>")
    before, behind = [F.coalesce(F.transform(roles, lambda role: F.struct(role.alias("role"), F.lit("").alias("text"))), none)
                      for roles in ("before", "behind")]
    own = F.array(F.struct(F.coalesce("new_role", "role").alias("role"), "text"))
    lines = F.concat(before, F.when(F.col("new_role") == "", none).otherwise(own), behind)
    turns = ordered.join(sized(changes), "pos", "left").select(
        "conv_id", F.col("pos").alias("place"), F.posexplode(lines).alias("nth", "turn"))
    given_id = F.nullif(F.col("conv_id"), F.lit(NO_ID)).alias("conv_id")
    return Repair(report.select(given_id, *report.columns[1:]), turns.select(given_id, "place", "nth", "turn.*"))


def digest_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines.  Rows stream past in order, so
    a long conversation takes time but no memory."""
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "nth").select(
        "conv_id", F.concat("role", F.lit(":"), "text").alias("line"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest = None, None
        for batch in batches:
            ids, sums = [], []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                if digest is None or conv_id != conversation:
                    if digest is not None:
                        ids.append(conversation)
                        sums.append(digest.hexdigest())
                    conversation, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sums, pa.string())],
                                             names=["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([conversation], pa.int64()), pa.array([digest.hexdigest()])],
                                             names=["conv_id", "sha256"])

    return ordered.mapInArrow(run, "conv_id long, sha256 string")
