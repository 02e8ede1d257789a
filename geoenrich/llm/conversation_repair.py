"""Repairs the structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by user and
assistant turns in alternation, ending with an assistant turn.  Each turn is kept, given
another role or deleted, and empty turns are inserted.  The least costs from each place of a conversation to its
end follow by dynamic programming (Viterbi's algorithm), backwards over its turns.

A long conversation is cut into pieces that all run at once.  Each starts from a guess of
the costs behind it.  Such costs soon come to differ from the true ones by a constant only,
whatever they started from, and then lead to the same edits.  Passes rerun the pieces for
which this isn't so yet.  The stitched costs then lead each piece to the edits that are least in order of their
initials among the cheapest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoenrich.operators.groups import join_groups
from geoenrich.llm.textbuffers import by_bytes
from geoenrich.sources.workspace import checkpoint

#: What edits cost; a truncated turn that stays costs ``TRUNCATED`` more.
DELETE, INSERT, RENAME, TRUNCATED = 3, 2, 2, 1
#: What came last: 0 nothing, 1 a system turn, 2 a user turn, 3 an assistant turn.  Where a kept turn leads from there:
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: Where the only role that an inserted or renamed turn can take leads.
NEXT = (2, 2, 3, 2)
ROLE = {2: "user", 3: "assistant"}
#: Least costs of ending a conversation after each of these.
END = (0, 2 * INSERT, INSERT, 0)
GUESS = (0, 0, 0, 0)
#: Pairs of initials that may follow each other.
LEGAL = {"su", "ua", "au"}
PIECE = 10_000

Costs = tuple[int, int, int, int]


def mark_faults(turns: DataFrame) -> DataFrame:
    """The turns, stored, with ``fault``: ``blank``, ``duplicate`` (of an earlier role and text), ``truncated`` or null.

    The first that applies counts.  Null roles and texts count as one space.
    """
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    key = F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))
    # Conversation ids are compared as part of the key, so that a null one is an id like others.
    keyed = filled.withColumns({"key": F.concat(F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.lit(":"), key)})
    keyed = checkpoint(keyed.withColumn("row", F.monotonically_increasing_id()))
    groups = keyed.groupBy("key").agg(F.count("*").alias("equal"), F.min(F.struct("turn", "row")).alias("first"))
    marked = join_groups(keyed, checkpoint(groups.where("equal > 1")), ["key"], "equal")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("first.row") != F.col("row"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return checkpoint(marked.select("conv_id", "turn", "role", "text", "key", "row", fault.alias("fault")))


def turn_code() -> Column:
    """A letter per turn: its role's initial (``x`` for others), upper-case if truncated; ``d`` if it must go."""
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)


def cut_pieces(marked: DataFrame, piece: int = PIECE) -> DataFrame:
    """Conversations as pieces of at most ``piece`` consecutive turns, numbered by ``at`` in their order.

    ``open`` pieces may have neighbours in their conversation.  Turns are dealt out by
    range, so a long conversation is spread over tasks.
    """
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "key", "row"]
    dealt = marked.withColumn("code", turn_code()).repartitionByRange(*order).sortWithinPartitions(*order)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 40
        for batch in by_bytes(batches, "text"):
            ids, rows, start = batch.column("conv_id"), [], 0
            codes, roles = "".join(batch.column("code").to_pylist()), batch.column("role")
            initials = "".join(pc.fill_null(roles, " ").to_pandas().str[:1].replace("", " "))
            for end in pc.run_end_encode(ids).run_ends.to_pylist():
                for low in range(start, end, piece):
                    high = min(low + piece, end)
                    rows.append((low, high, low == 0 or high == batch.num_rows or end - start > piece))
                start = end
            cuts = pa.array([r[0] for r in rows] + [batch.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(cuts[:-1]), pa.array(range(at, at + len(rows)), pa.int64()), pa.array([r[2] for r in rows]),
                    pa.array([codes[a:b] for a, b, _ in rows]), pa.array([initials[a:b] for a, b, _ in rows]),
                    pa.ListArray.from_arrays(cuts, roles), pa.ListArray.from_arrays(cuts, batch.column("text")),
                ],
                names=["conv_id", "at", "open", "codes", "initials", "roles", "texts"],
            )
            at += len(rows)

    rest = "at long, open boolean, codes string, initials string, roles array<string>, texts array<string>"
    schema = T.StructType([T.StructField("conv_id", marked.schema["conv_id"].dataType), *T.StructType.fromDDL(rest).fields])
    return dealt.select("conv_id", "role", "text", "code").mapInArrow(cut, schema)


@cache
def costs_before(code: str, after: Costs) -> Costs:
    """Least costs from a turn on, from those after it, for each of what may have come last."""
    best = []
    for last in range(4):
        ways = [DELETE + after[last]]
        if code != "d":
            own = TRUNCATED if code.isupper() else 0
            ways.append(RENAME + own + after[NEXT[last]])
            if (last, code.lower()) in KEPT:
                ways.append(own + after[KEPT[last, code.lower()]])
        best.append(min(ways))
    for _ in range(3):
        best = [min(c, INSERT + best[NEXT[last]]) for last, c in enumerate(best)]
    return tuple(best)


@cache
def relative(costs: Costs) -> Costs:
    """Costs without their common part; equal for costs that differ by a constant only."""
    return tuple(c - min(costs) for c in costs)


def run_back(codes: str, after: Costs) -> Costs:
    for code in reversed(codes):
        after = relative(costs_before(code, after))
    return after


@cache
def edit_turn(code: str, after: Costs, last: int) -> tuple[str, int]:
    """The edits at a turn, insertions before it included, and what came last then.

    Of equally cheap ways the one with the least initials is taken.
    """
    costs, edits = costs_before(code, after), ""
    own = TRUNCATED if code.isupper() else 0
    while True:
        if costs[last] == DELETE + after[last]:
            return edits + "D", last
        if costs[last] == INSERT + costs[NEXT[last]]:
            edits, last = edits + "I", NEXT[last]
            continue
        kept = KEPT.get((last, code.lower())) if code != "d" else None
        if kept is not None and costs[last] == own + after[kept]:
            return edits + "K", kept
        return edits + "R", NEXT[last]


def trace(codes: str, after: Costs, last: int) -> tuple[list[str], int]:
    """The edits at each turn of a piece, and what came last at its end."""
    behind = [after]
    for code in codes[:0:-1]:
        behind.append(relative(costs_before(code, behind[-1])))
    edits = []
    for code in codes:
        step, last = edit_turn(code, behind.pop(), last)
        edits.append(step)
    return edits, last


def settle(pieces: DataFrame, step: int, run: Callable[[pd.Series, str], str], edge: str, guess: str) -> DataFrame:
    """Hand a value along the pieces of each conversation until each has run with what its neighbour gives.

    ``pieces`` has ``conv_id``, ``no`` (1 to ``count``) and what ``run`` reads; added are ``given``
    and ``result``.  With ``step`` 1 values go forwards, with -1 backwards.  All pieces start
    at once: the outermost from ``edge``, the others from ``guess``.  Each pass reruns those that were given
    something else than their neighbour's result.  A task then goes through eight times as many neighbouring pieces as in the pass
    before, so even values that never settle by themselves take few passes.
    """
    outermost = F.col("no") == (1 if step == 1 else F.col("count"))
    schema = T.StructType([*pieces.schema.fields, *T.StructType.fromDDL("given string, result string").fields])

    def rerun(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("no", ascending=step == 1).reset_index(drop=True)
        given, result, value = list(group["given"]), list(group["result"]), group["handed"].iloc[0]
        for i, row in group.iterrows():
            if value != given[i]:
                given[i], result[i] = value, run(row, value)
            value = result[i]
        return group.assign(given=given, result=result)[schema.names]

    start = pieces.withColumns({"given": F.lit(None).cast("string"), "result": F.lit(None).cast("string")})
    start = start.withColumn("handed", F.when(outermost, edge).otherwise(guess))
    width = 1
    while True:
        place = F.floor((F.col("no") - 1) / width)
        done = checkpoint(start.groupBy("conv_id", place).applyInPandas(rerun, schema))
        handed = done.select(F.col("conv_id").alias("of"), (F.col("no") + step).alias("to"), F.col("result").alias("handed"))
        joined = done.join(handed, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("no") == F.col("to")), "left").drop("of", "to")
        start = checkpoint(joined.withColumn("handed", F.when(outermost, edge).otherwise(F.col("handed"))))
        if start.where("handed != given").isEmpty():
            return done
        width *= 8


def as_text(values: Costs) -> str:
    return ",".join(map(str, values))


def as_costs(text: str) -> Costs:
    return tuple(map(int, text.split(",")))


def repair_conversations(marked: DataFrame, piece: int = PIECE) -> DataFrame:
    """The repaired conversations in pieces, from turns with their ``fault`` (see ``mark_faults``).

    Per piece: ``conv_id``, ``at`` (its place), ``open``, ``initials`` of the roles before the repair,
    ``audit`` (the edits' initials: Delete, Insert, Keep, Rename), their ``cost`` and the
    repaired ``turns`` (role and text).  Turns are ordered by ``turn``, nulls first, equal ones by role and content.
    Roles are told apart by their initials; turns of other than system, user and assistant
    are renamed or deleted.  Null conversation ids form one conversation.
    """
    pieces = checkpoint(cut_pieces(marked, piece))
    # Two numbers per thousands of turns of a long conversation are put in order.
    same = Window.partitionBy("conv_id")
    numbers = pieces.where("open").select(
        "conv_id", "at", F.row_number().over(same.orderBy("at")).alias("no"), F.count("*").over(same).cast("int").alias("count")
    )
    links = checkpoint(numbers.join(pieces.where("open").select("at", "codes"), "at"))
    back = settle(links, -1, lambda row, value: as_text(run_back(row["codes"], as_costs(value))), as_text(END), as_text(GUESS))
    behind = checkpoint(back.withColumnRenamed("given", "behind").drop("result"))
    forth = settle(behind, 1, lambda row, value: str(trace(row["codes"], as_costs(row["behind"]), int(value))[1]), "0", "3")
    places = forth.select(F.col("at").alias("of"), "behind", F.col("given").cast("int").alias("last"), (F.col("no") == F.col("count")).alias("ends"))
    placed = pieces.join(places, F.col("at") == F.col("of"), "left").drop("of").fillna({"behind": as_text(END), "last": 0, "ends": True})

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            audits, costs, repaired = [], [], []
            for row in batch.select(["codes", "roles", "texts", "behind", "last", "ends"]).to_pylist():
                last, turns, cost = row["last"], [], 0
                edits, end = trace(row["codes"], as_costs(row["behind"]), last)
                for steps, code, role, text in zip(edits, row["codes"], row["roles"], row["texts"], strict=True):
                    for edit in steps:
                        if edit == "D":
                            cost += DELETE
                            continue
                        last = KEPT[last, code.lower()] if edit == "K" else NEXT[last]
                        turns.append({"role": role if edit == "K" else ROLE[last], "text": "" if edit == "I" else text})
                        cost += {"I": INSERT, "K": 0, "R": RENAME}[edit] + (TRUNCATED if edit != "I" and code.isupper() else 0)
                while row["ends"] and END[end]:
                    end = NEXT[end]
                    edits.append("I")
                    turns.append({"role": ROLE[end], "text": ""})
                    cost += INSERT
                audits.append("".join(edits))
                costs.append(cost)
                repaired.append(turns)
            turn = pa.struct([("role", pa.string()), ("text", pa.string())])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(audits, pa.string()), pa.array(costs, pa.int64()), pa.array(repaired, pa.list_(turn))],
                names=[*kept, "audit", "cost", "turns"],
            )

    kept = ["conv_id", "at", "open", "initials"]
    added = T.StructType.fromDDL("audit string, cost long, turns array<struct<role: string, text: string>>")
    return placed.mapInArrow(edit, T.StructType([*pieces.select(kept).schema.fields, *added.fields]))


def summarize_repairs(pieces: DataFrame) -> DataFrame:
    """Per conversation of ``repair_conversations``: ``illegal``, ``cost``, ``audit`` and ``repaired_sha256``.

    ``illegal`` counts neighbouring turns before the repair whose roles may not follow each
    other.  The digest is that of the lines ``role:text``.  Texts stream through it piece by piece.
    """
    id_type = pieces.schema["conv_id"].dataType
    schema = T.StructType([T.StructField("conv_id", id_type), *T.StructType.fromDDL("illegal long, cost long, audit string, repaired_sha256 string").fields])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, current = [], None

        def written() -> Iterator[pa.RecordBatch]:
            if rows:
                out = [(r["conv_id"], r["illegal"], r["cost"], "".join(r["audits"]), r["digest"].hexdigest()) for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), [ids, pa.int64(), pa.int64(), pa.string(), pa.string()], strict=True)],
                    names=schema.names,
                )
                rows.clear()

        ids = pa.null()
        for batch in batches:
            ids = batch.schema.field("conv_id").type
            for piece in batch.to_pylist():
                if current is None or current["conv_id"] != piece["conv_id"]:
                    if current is not None:
                        rows.append(current)
                    current = {"conv_id": piece["conv_id"], "illegal": 0, "cost": 0, "audits": [], "digest": hashlib.sha256(), "last": "", "break": ""}
                initials = current["last"] + piece["initials"]
                current["illegal"] += sum(a + b not in LEGAL for a, b in zip(initials, initials[1:], strict=False))
                current["last"] = initials[-1:]
                current["cost"] += piece["cost"]
                current["audits"].append(piece["audit"])
                for turn in piece["turns"]:
                    current["digest"].update(f"{current['break']}{turn['role']}:{turn['text']}".encode())
                    current["break"] = "\n"
            yield from written()
        if current is not None:
            rows.append(current)
        yield from written()

    columns = ["conv_id", "initials", "audit", "cost", "turns"]
    # Most conversations are one piece and stay where they are.
    spread = pieces.where("open").repartition("conv_id").sortWithinPartitions("conv_id", "at")
    return pieces.where("not open").select(columns).mapInArrow(merge, schema).unionByName(spread.select(columns).mapInArrow(merge, schema))


def count_faults(marked: DataFrame) -> DataFrame:
    """Per conversation the number of each fault and ``gaps``: turn numbers missing between the first and the last."""
    count = lambda fault: F.count(F.when(F.col("fault") == fault, 1)).alias(fault)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    return marked.groupBy("conv_id").agg(gaps.alias("gaps"), *(count(f) for f in ("blank", "duplicate", "truncated")))


def repair_report(turns: DataFrame, piece: int = PIECE) -> DataFrame:
    """Per conversation its faults before the repair, and the repair's cost, edits and digest.

    Columns: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256``.
    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    """
    marked = mark_faults(turns)
    repairs = summarize_repairs(checkpoint(repair_conversations(marked, piece))).withColumnRenamed("conv_id", "of")
    joined = count_faults(marked).join(repairs, F.col("conv_id").eqNullSafe(F.col("of")))
    return joined.drop("of")
