"""Repair of conversations with broken turns by a Viterbi search that emits edits as soon as they are certain.

Turns pass through four states (nothing said, system turn, user turn, assistant turn).  Each state keeps its cheapest edits as a path in a tree
of back pointers.  Paths that no state needs any more are released by reference counts; once all states share an
ancestor, the edits up to it can't change and are emitted.  So memory holds only the turns still open.

Turns are dealt out in ranges of their order, so a long conversation is spread over many tasks.  For such a conversation every part first
finds its costs between any two states; adding them up along the parts gives the state in which each part begins and ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from trailpulse.llm.components import saved

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = 4
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROLES = {USER: "user", ASSISTANT: "assistant"}
_LAST = r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z"


def _answer(state: int) -> int:
    """The state after a further turn that is not the system's."""
    return ASSISTANT if state == USER else USER


def _row_edits(state: int, initial: str, fault: str | None) -> Iterator[tuple[str, int, int]]:
    """Edits that take one turn in from a state, with their costs and the states they lead to.

    An insertion right before a deletion is left out: right after it, it costs the same and sorts first.
    """
    yield "D", DELETE, state
    if fault in (BLANK, DUPLICATE):
        return
    extra = CUT_OFF if fault == TRUNCATED else 0
    if initial == "s" and state == NOTHING:
        yield "K", extra, SYSTEM
    for before, cost, at in (("", 0, state), ("I", INSERT, _answer(state))):
        new = _answer(at)
        yield (before + "K", cost + extra, new) if initial == ROLES[new][0] else (before + "R", cost + extra + REROLE, new)


def _end_edits(state: int) -> Iterator[tuple[str, int, int]]:
    """Insertions that complete the last pair of turns."""
    missing = {SYSTEM: 2, USER: 1}.get(state, 0)
    yield "I" * missing, INSERT * missing, ASSISTANT if missing else state


class _Node:
    """Edits of one turn, hanging from those of the turn before."""

    __slots__ = ("parent", "children", "alive", "edits", "before", "state", "turn")

    def __init__(self, parent: _Node | None, edits: str, state: int, turn):
        self.parent, self.edits, self.state, self.turn = parent, edits, state, turn
        self.before = parent.state if parent else state
        self.children, self.alive = [], False


class Survivors:
    """The cheapest edits so far for each state, from ``start`` on.

    ``paths`` holds (cost, node), ordered by all edits since the last common ancestor.  No path's edits begin with those of another, as each ends with
    an edit of the same turn, so their extensions keep that order: two extensions compare by their paths' places, and those of one path by
    the new edits.  Equal costs are thus decided by the complete open edits, however long, without reading them again.
    """

    def __init__(self, start: int = NOTHING):
        self.root = _Node(None, "", start, None)
        self.paths = [(0, self.root)]

    def extend(self, edits, turn=None) -> None:
        """Take a turn in; ``edits`` gives what may be done from a state."""
        best: dict[int, tuple] = {}
        for place, (cost, node) in enumerate(self.paths):
            for done, more, state in edits(node.state):
                if state not in best or (cost + more, place, done) < best[state][:3]:
                    best[state] = (cost + more, place, done, node)
        old = [node for _, node in self.paths]
        self.paths = []
        for state, (cost, _, done, parent) in sorted(best.items(), key=lambda b: b[1][1:3]):
            node = _Node(parent, done, state, turn)
            parent.children.append(node)
            node.alive = True
            self.paths.append((cost, node))
        for node in old:
            node.alive = False
            while not node.children and not node.alive and node.parent is not None:
                node.parent.children.remove(node)
                node = node.parent

    def certain(self) -> Iterator[_Node]:
        """Edits that all states share and that were not given out before, in order."""
        while len(self.root.children) == 1 and not self.root.alive:
            node = self.root.children[0]
            yield node
            node.parent, self.root = None, node

    def rest(self) -> list[_Node]:
        """The cheapest edits that were not given out before, in order."""
        node, found = min(self.paths, key=lambda path: path[0])[1], []
        while node is not self.root:
            found.append(node)
            node = node.parent
        return found[::-1]


def _with_faults(turns: DataFrame) -> DataFrame:
    """Turns in their order, dealt out in ranges: ``part, place, conv_id, turn, role, text, fault``."""
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.groupBy("conv_id", "turn", "role", "text").count()
    said = ["conv_id", "said", "second"]
    turns = turns.withColumns({"said": F.xxhash64("role", "text"), "second": F.xxhash64(F.lit("second"), "role", "text"), "at": F.struct(F.col("turn").isNotNull(), "turn")})
    first = turns.groupBy(*[F.col(c).alias(f"f_{c}") for c in said]).agg(F.min("at").alias("first"))
    turns = turns.join(first, F.expr(" and ".join(f"{c} <=> f_{c}" for c in said)))
    turns = turns.select("conv_id", "turn", "role", "text", (F.col("at") != F.col("first")).alias("again"), F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
    last = F.regexp_extract("text", _LAST, 1)
    fault = F.when(last == "", BLANK).when(F.col("again") | (F.col("copy") > 1), DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED)
    order = ["conv_id", "turn", "role", "text", "copy"]
    return turns.withColumn("fault", fault).repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"), "conv_id", "turn", "role", "text", "fault")


def _part_costs(rows: pd.DataFrame) -> pd.DataFrame:
    """Costs of one part of a conversation from each state to each other one, in the order of the edits."""
    rows, found = rows.sort_values("place"), []
    for start in range(STATES):
        own = Survivors(start)
        for initial, fault in zip(rows["initial"], rows["fault"]):
            own.extend(lambda state: _row_edits(state, initial, fault))
            for _ in own.certain():
                pass
        found += [(start, node.state, cost) for cost, node in own.paths]
    return pd.DataFrame([(rows["conv_id"].iloc[0], int(rows["part"].iloc[0]), [list(f) for f in found])], columns=["conv_id", "part", "costs"])


def _part_ends(parts: pd.DataFrame) -> pd.DataFrame:
    """The states in which each part of one conversation begins and ends."""
    parts, own = parts.sort_values("part"), Survivors()
    for costs in parts["costs"]:
        ways = [[(chr(k), int(cost), int(end)) for k, (start, end, cost) in enumerate(costs) if start == state] for state in range(STATES)]
        own.extend(lambda state: ways[state])
    own.extend(_end_edits)
    states = [node.state for node in own.rest()[:-1]]
    last = parts["part"] == parts["part"].max()
    return pd.DataFrame({"conv_id": parts["conv_id"], "part": parts["part"], "begin": [NOTHING, *states[:-1]], "end": states, "last": last})


def _broken_ends(turns: DataFrame) -> DataFrame:
    """``conv_id, part, begin, end, last`` for every part of the conversations that lie in several parts.

    Only the first and the last conversation of a part can go on in another one, so this has at most two rows for each part.
    """
    bounds = turns.groupBy("part").agg(F.min("conv_id").alias("low"), F.max("conv_id").alias("high"))
    ids = bounds.select(F.explode(F.array_distinct(F.array("low", "high"))).alias("conv_id"))
    broken = ids.groupBy("conv_id").count().filter("count > 1").select("conv_id")
    rows = turns.join(F.broadcast(broken), "conv_id").select("conv_id", "part", "place", F.substring("role", 1, 1).alias("initial"), "fault")
    kind = turns.schema["conv_id"].dataType.simpleString()
    costs = rows.groupBy("conv_id", "part").applyInPandas(_part_costs, f"conv_id {kind}, part int, costs array<array<int>>")
    return costs.groupBy("conv_id").applyInPandas(_part_ends, f"conv_id {kind}, part int, begin int, end int, last boolean")


def _edited(node: _Node) -> Iterator[tuple]:
    """Output rows of one turn's edits: the turns put in before it, then the turn itself."""
    state, turn = node.before, node.turn
    for step, edit in enumerate(node.edits, turn["step"]):
        if edit == "I":
            state = _answer(state)
            yield turn["conv_id"], turn["place"], step, edit, None, ROLES[state], "", None, None
        else:
            role = ROLES[node.state] if edit == "R" else turn["role"]
            yield turn["conv_id"], turn["place"], step, edit, turn["turn"], role, turn["text"], turn["role"], turn["fault"]


def _repaired(schema: pa.Schema):
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, last = None, None

        def finish() -> Iterator[tuple]:
            if last["end"] is not None:
                own.paths = [path for path in own.paths if path[1].state == last["end"]]
            if last["end"] is None or last["last"]:
                own.extend(_end_edits, last | {"step": 2})
            for node in own.rest():
                yield from _edited(node)

        for batch in batches:
            rows = []
            for turn in batch.to_pylist():
                if last is None or turn["conv_id"] != last["conv_id"]:
                    rows += finish() if last else ()
                    own = Survivors(turn["begin"] or NOTHING)
                initial, fault = turn["role"][:1], turn["fault"]
                own.extend(lambda state: _row_edits(state, initial, fault), turn | {"step": 0})
                for node in own.certain():
                    rows += _edited(node)
                last = turn
            yield _batch(rows, schema)
        if last:
            yield _batch(list(finish()), schema)

    return repair


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation an optional system turn and then pairs of a user's and an assistant's turn, or nothing.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Roles count by their first character.  Turns come in the order of ``turn`` (null first), then of
    role and text.  A turn's ``fault`` is ``blank`` (white space only), ``duplicate`` (same role and text as an earlier one) or ``truncated`` (last character
    other than white space is not ``.``, ``!`` or ``?``), whichever comes first, or null.  A null role or text counts as empty; turns without a ``conv_id`` are left out.

    Edits: K keeps a turn, R gives it the role user or assistant (costs 3), D deletes it (4; required if blank or duplicate) and I puts in an empty turn
    of the user or assistant (3).  A truncated turn that stays costs 3 more.  Among the cheapest ways the one whose letters sort first is taken.

    Returns a row for each edit: ``conv_id, place, step, edit, turn, role, text, old_role, fault``.  A conversation's edits are in order of ``place`` and ``step``.
    Deleted turns are listed with their own role and text; ``turn``, ``old_role`` and ``fault`` are null for new turns.
    """
    turns = saved(_with_faults(turns.filter("conv_id is not null")))
    rows = turns.join(F.broadcast(_broken_ends(turns)), ["conv_id", "part"], "left").drop("part")
    kind = turns.schema["conv_id"].dataType.simpleString()
    number = turns.schema["turn"].dataType.simpleString()
    schema = f"conv_id {kind}, place long, step int, edit string, turn {number}, role string, text string, old_role string, fault string"
    return rows.mapInArrow(_repaired(to_arrow_schema(turns.sparkSession.createDataFrame([], schema).schema)), schema)


class _Summary:
    """Counts and digests of one conversation, built edit by edit."""

    def __init__(self, conv_id):
        self.conv_id, self.audit, self.text = conv_id, [], hashlib.sha256()
        self.counts = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.illegal = self.cost = self.distinct = self.kept = 0
        self.role = self.low = self.high = None

    def add(self, edit: dict) -> None:
        letter, role = edit["edit"], edit["old_role"]
        self.audit.append(letter)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[letter] + (CUT_OFF if edit["fault"] == TRUNCATED and letter != "D" else 0)
        if letter != "D":
            self.text.update(("\n" * (self.kept > 0) + edit["role"] + ":" + edit["text"]).encode())
            self.kept += 1
        if letter == "I":
            return
        if edit["fault"]:
            self.counts[edit["fault"]] += 1
        self.illegal += self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au")
        self.role = role
        if edit["turn"] is not None:
            self.low = edit["turn"] if self.low is None else self.low
            self.distinct += edit["turn"] != self.high
            self.high = edit["turn"]

    def row(self) -> tuple:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.distinct
        return self.conv_id, gaps, *self.counts.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


def _summed(schema: pa.Schema):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            rows = []
            for edit in batch.to_pylist():
                if own is None or own.conv_id != edit["conv_id"]:
                    rows += [own.row()] if own else []
                    own = _Summary(edit["conv_id"])
                own.add(edit)
            yield _batch(rows, schema)
        if own:
            yield _batch([own.row()], schema)

    return summarise


def repair_summary(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``: its faults, the edits' letters and cost, and a digest of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles can't follow each other (both before the repair), and ``repaired_sha256`` is the
    digest of all ``role:text`` left, joined by line breaks.  Edits are read one after another, so memory doesn't grow with a conversation but for its letters.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.mapInArrow(_summed(to_arrow_schema(edits.sparkSession.createDataFrame([], schema).schema)), schema)
