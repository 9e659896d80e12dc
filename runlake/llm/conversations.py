"""Repair of conversations whose turns were lost, repeated, cut short or given to the wrong speaker.

A repaired conversation is empty or has an optional system turn and then user and assistant turns
in alternation. Turns may be kept, given another role or deleted, and empty turns inserted. The
cheapest repair is found by dynamic programming over the turns and the last speaker. Where several
cost the same, their edits' initials in order, the audit, decide: the least audit wins. For that,
the edits that lie on a cheapest path are ranked by their audits of length 1, then 2, 4, 8 and so on,
each rank made from two of half the length, and the path is read off through the doubled pointers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlake.llm.common import SPACES, checkpointed, shuffle_width

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: What a turn that was cut short adds to its cost unless it is deleted.
CUT_SHORT = 3

#: The last speaker as a state: none yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: Who speaks next in a state when a turn is inserted or given another role.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_FAR = 1 << 60


def _steps(speaker: int, doomed: bool, extra: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edit, cost and next state of all that can be done with a turn in a state."""
    yield DELETE, COST[DELETE], state
    if not doomed:
        if speaker == NEXT[state] or (speaker, state) == (SYSTEM, START):
            yield KEEP, COST[KEEP] + extra, speaker
        yield REROLE, COST[REROLE] + extra, NEXT[state]


def costs_to_go(speakers: list[int], doomed: list[bool], extra: list[int]) -> list[list[int]]:
    """The least cost of repairing the turns from each place on, in each state."""
    table = [[0 if s in ENDS else _FAR for s in range(4)]]
    for turn in [None, *range(len(speakers) - 1, -1, -1)]:
        if turn is not None:
            rest = table[-1]
            table.append([min(c + rest[to] for _, c, to in _steps(speakers[turn], doomed[turn], extra[turn], s)) for s in range(4)])
        row = table[-1]
        for _ in range(2):  # two insertions lead back to the same speaker
            row[:] = [min(row[s], COST[INSERT] + row[NEXT[s]]) for s in range(4)]
    return table[::-1]


def cheapest_repair(speakers: list[int], doomed: list[bool], extra: list[int]) -> tuple[int, list[tuple[str, int, int]]]:
    """The least cost, and the edits of the least audit at that cost: edit, turn and new state."""
    togo, n = costs_to_go(speakers, doomed, extra), len(speakers)
    arcs = []  # the edits on cheapest paths, from a node (turn and state) to the next
    for turn in range(n + 1):
        for state in range(4):
            ways = [(INSERT, COST[INSERT], NEXT[state], turn)]
            if turn < n:
                ways += [(*step, turn + 1) for step in _steps(speakers[turn], doomed[turn], extra[turn], state)]
            left = togo[turn][state]
            arcs += [(4 * turn + state, ord(edit), 4 * then + to) for edit, cost, to, then in ways if cost + togo[then][to] == left]
    if not arcs:
        return togo[0][START], []
    node, edit, target = np.array(arcs).T
    end = len(arcs)  # stands for what follows the last edit and ranks below every edit

    def least(rank: np.ndarray) -> np.ndarray:
        """The edit of least rank that leaves each node."""
        order = np.lexsort((rank[:end], node))
        first = np.append(True, np.diff(node[order]) != 0)
        found = np.full(4 * (n + 1), end)
        found[node[order[first]]] = order[first]
        return found

    # Edits that leave one node differ in their initials, so the first ranks already tell who follows whom.
    rank = np.append(edit, 0)
    hops = [np.append(least(rank)[target], end)]
    while (hops[-1] != end).any():
        rank = np.unique(rank * (end + 256) + rank[hops[-1]], return_inverse=True)[1]
        hops.append(hops[-1][hops[-1]])
    steps = np.arange(1 << len(hops))
    at = np.full(len(steps), least(rank)[START])
    for k, hop in enumerate(hops):
        at = np.where(steps >> k & 1, hop[at], at)
    return togo[0][START], [(chr(edit[k]), int(node[k]) // 4, int(target[k]) % 4) for k in at[at != end]]


def _in_order(rows: DataFrame) -> DataFrame:
    """``rows`` with ``place``, their number from 0 in their conversation."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return rows.withColumn("place", F.row_number().over(order) - 1)


def _placed(turns: DataFrame) -> DataFrame:
    """The turns with their places and what is wrong with each, stored once."""
    spoken = F.regexp_replace("text", SPACES, "")
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return checkpointed(_in_order(rows).withColumns({
        "speaker": F.greatest(F.instr(F.lit("sua"), F.substring("role", 1, 1)), F.lit(0)) * (F.length("role") > 0).cast("int"),
        "blank": spoken == "",
        "cut_short": ~F.substring(spoken, -1, 1).isin(".", "!", "?"),
        "said": F.unhex(F.md5(F.concat("role", F.lit("\0"), "text").cast("binary"))),
    }))


def repair_steps(placed: DataFrame) -> DataFrame:
    """The edits of the cheapest repair of each conversation, from the turns as ``_placed`` gives them.

    A row has the conversation, the number of the edit (``step``), its initial, the ``place`` of the
    turn (null for an insertion) and its new role (null if it keeps its own or is deleted). Each row
    also has the counts of the conversation. The turns of a conversation come in order, and a task
    holds the marks of one at a time, not its texts.
    """
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    names = {USER: "user", ASSISTANT: "assistant"}
    legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

    def solve(conv_id, turns: list[tuple]) -> list[tuple]:
        speakers, doomed, extra, seen, n = [], [], [], set(), dict.fromkeys(counts, 0)
        for speaker, blank, cut_short, said in turns:
            fault = "blank" if blank else "duplicate" if said in seen else "truncated" if cut_short else None
            seen.add(said)
            speakers.append(speaker)
            doomed.append(fault in ("blank", "duplicate"))
            extra.append(CUT_SHORT if fault == "truncated" else 0)
            if fault:
                n[fault] += 1
        n["illegal"] = sum(pair not in legal for pair in zip(speakers, speakers[1:], strict=False))
        n["cost"], path = cheapest_repair(speakers, doomed, extra)
        return [
            (e, None if e == INSERT else turn, names[to] if e in (INSERT, REROLE) else None, conv_id, k, *n.values())
            for k, (e, turn, to) in enumerate(path)
        ]

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["edit", "place", "new_role", "conv_id", "step", *counts]
        frame = lambda rows: pd.DataFrame(rows, columns=columns).astype({"place": "Int32"})
        of, turns = None, []
        for batch in batches:
            done = []
            for conv_id, place, *turn in batch.itertuples(index=False, name=None):
                if place == 0 and turns:
                    done += solve(of, turns)
                    turns = []
                of = conv_id
                turns.append(turn)
            yield frame(done)
        if turns:
            yield frame(solve(of, turns))

    kind = placed.schema["conv_id"].dataType.simpleString()
    marks = placed.select("conv_id", "place", "speaker", "blank", "cut_short", "said")
    ordered = marks.repartition(shuffle_width(placed.sparkSession), "conv_id").sortWithinPartitions("conv_id", "place")
    schema = f"edit string, place int, new_role string, conv_id {kind}, step int, " + ", ".join(f"{c} long" for c in counts)
    return ordered.mapInPandas(repair, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, step, edit, role and text.

    Deleted turns are listed too, with null role and text; inserted ones have an empty text.
    """
    placed = _placed(turns)
    return _with_texts(placed, repair_steps(placed))


def _with_texts(placed: DataFrame, steps: DataFrame) -> DataFrame:
    own = placed.select(F.col("conv_id").alias("_conv_id"), F.col("place").alias("_place"), "role", "text")
    same = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("place") == F.col("_place"))
    stays = F.col("edit") != DELETE
    text = F.when(F.col("edit") == INSERT, F.lit("")).otherwise(F.col("text"))
    return steps.join(own, same, "left").drop("_conv_id", "_place").withColumns(
        {"role": F.when(stays, F.coalesce("new_role", "role")), "text": F.when(stays, text)}
    )


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: what was wrong with it and how it was repaired.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as one space. Turns are
    taken by ``turn``, nulls first, and ties by role and text. ``conversations`` may list ids
    (column conv_id) of conversations that have lost all their turns.

    Columns: ``gaps`` (turn numbers missing between the first and the last); ``blank``, ``duplicate``
    and ``truncated``, turns by their first fault; ``illegal``, neighbouring turns whose speakers may not follow
    each other; ``cost`` and ``audit`` of the repair; ``repaired_sha256`` of the repaired turns as
    lines ``role:text``. The digest is updated turn by turn, so no task holds a conversation's texts.
    """
    placed = _placed(turns)
    kind = placed.schema["conv_id"].dataType.simpleString()
    first, last = F.min("turn"), F.max("turn")
    gaps = placed.groupBy("conv_id").agg(F.coalesce(last - first + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    edits = checkpointed(_with_texts(placed, repair_steps(placed)))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["conv_id", "audit", "repaired_sha256"]
        conv_id, audit, text = None, [], hashlib.sha256()
        for batch in batches:
            done = []
            for r in batch.itertuples(index=False):
                if r.step == 0 and audit:
                    done.append((conv_id, "".join(audit), text.hexdigest()))
                    audit, text = [], hashlib.sha256()
                if r.step == 0:
                    conv_id, lines = r.conv_id, 0
                audit.append(r.edit)
                if r.edit != DELETE:
                    text.update(f"{chr(10) if lines else ''}{r.role}:{r.text}".encode())
                    lines += 1
            yield pd.DataFrame(done, columns=names).astype({"conv_id": batch["conv_id"].dtype})
        if audit:
            yield pd.DataFrame([(conv_id, "".join(audit), text.hexdigest())], columns=names)

    ordered = edits.select("conv_id", "step", "edit", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "step")
    digests = ordered.mapInPandas(digest, f"conv_id {kind}, audit string, repaired_sha256 string")
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    ids = (placed if conversations is None else conversations).select("conv_id").distinct()
    found = ids
    for part in (gaps, edits.where("step = 0").select("conv_id", *counts), digests):
        part = part.withColumnRenamed("conv_id", "_of")
        found = found.join(part, F.col("conv_id").eqNullSafe(F.col("_of")), "left").drop("_of")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", *counts)]
    return found.select(
        "conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
