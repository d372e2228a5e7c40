"""Find faults in conversations and repair each one with the cheapest edits.

A repaired conversation has an optional system turn followed by pairs of a user and an assistant
turn, or no turn at all. Keeping, re-labelling, deleting and inserting turns are the arcs of a lattice
whose nodes say how many turns are dealt with and which role came last; the cheapest repair is its
shortest path. It is found by the auction algorithm: every node has a price, and a path grows along
arcs that the prices make tight, or raises the price of its last node and draws back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.llm.scratch import arrow_map

SPACES = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

# What the last role was: nothing yet, system, user or assistant; and the role that may follow.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: "u", _SYSTEM: "u", _USER: "a", _ASSISTANT: "u"}
_AFTER = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
# Paths start from every so many turns, last ones first, so that each stays short.
_STRIDE = 16


RESULT = pa.schema([(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [
    ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
RESULT_TYPES = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                "repaired array<struct<role:string,text:string>>")


class Lattice:
    """Edits of one conversation. A turn is its role's initial and a fault: ``!`` to delete, ``~`` cut off."""

    def __init__(self, turns: str):
        self.roles, self.faults = turns[::2], turns[1::2]
        self.price = [[0] * 4 for _ in range(len(self.roles) + 1)]
        # Nodes whose price is the cost of the cheapest way to the end.
        self.final = {(len(self.roles), _START), (len(self.roles), _ASSISTANT)}

    def arcs(self, node: tuple[int, int]) -> list[tuple[str, int, tuple[int, int]]]:
        """Edit, cost and next node, in the order of the edits' letters."""
        turn, last = node
        following = _AFTER[_NEXT[last]]
        arcs = [("I", INSERT, (turn, following))]
        if turn < len(self.roles):
            role, fault = self.roles[turn], self.faults[turn]
            arcs.insert(0, ("D", DELETE, (turn + 1, last)))
            if fault != "!":
                more = CUT_OFF if fault == "~" else 0
                if role == _NEXT[last] or (role == "s" and last == _START):
                    arcs.append(("K", more, (turn + 1, _AFTER[role])))
                arcs.append(("R", RELABEL + more, (turn + 1, following)))
        return arcs

    def settle(self, origin: tuple[int, int]) -> int:
        """Raise prices until that of ``origin`` is final, and return it."""
        path = [origin]
        while path[-1] not in self.final:
            turn, last = path[-1]
            cost, node = min((cost + self.price[n[0]][n[1]], n) for _, cost, n in self.arcs(path[-1]))
            if self.price[turn][last] < cost:
                self.price[turn][last] = cost
                if len(path) > 1:
                    path.pop()
            else:
                path.append(node)
        # Every arc of the path is tight, so all of its prices are final.
        self.final.update(path)
        return self.price[origin[0]][origin[1]]

    def cheapest(self) -> tuple[int, str]:
        """The least cost, and the first of the cheapest edit sequences in the order of their letters."""
        for turn in range(len(self.roles) // _STRIDE * _STRIDE, -1, -_STRIDE):
            # No way to the end costs less from here than from the nodes that are already final.
            stop = min(turn + _STRIDE, len(self.roles))
            self.price[turn:stop] = [[min(self.price[stop])] * 4 for _ in range(turn, stop)]
            for last in range(4):
                self.settle((turn, last))
        node, edits = (0, _START), []
        while node[0] < len(self.roles) or node[1] in (_SYSTEM, _USER):
            left = self.settle(node)
            edit, node = next((e, n) for e, cost, n in self.arcs(node) if cost + self.settle(n) == left)
            edits.append(edit)
        return self.settle((0, _START)), "".join(edits)


@lru_cache(1 << 16)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters (Delete, Insert, Keep, Relabel) of the cheapest repair; see :class:`Lattice`."""
    return Lattice(turns).cheapest()


def _repair(rows: list[dict]) -> dict:
    seen, codes, counts = set(), [], {"!": 0, "=": 0, "~": 0}
    for row in rows:
        role, text = row["role"], row["text"].strip(SPACES)
        fault = "!" if not text else "=" if (role, row["text"]) in seen else "~" if text[-1] not in ".!?" else " "
        seen.add((role, row["text"]))
        counts[fault] = counts.get(fault, 0) + 1
        codes.append((role[:1] or "-") + fault.replace("=", "!"))
    cost, edits = cheapest_edits("".join(codes))
    turns, last, left = [], _START, iter(rows)
    for edit in edits:
        row = next(left) if edit != "I" else {"text": ""}
        if edit != "D":
            role = row["role"] if edit == "K" else ROLES[_NEXT[last]]
            last = _AFTER[role[0]]
            turns.append({"role": role, "text": row["text"]})
    roles, numbers = [code[0] for code in codes], {row["turn"] for row in rows} - {None}
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "blank": counts["!"], "duplicate": counts["="], "truncated": counts["~"],
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            "cost": cost, "audit": edits, "repaired": turns}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (conv_id, turn, role, text), with its faults and its repair.

    Turns are ordered by ``turn`` (null first), ties by role and text. ``gaps`` counts missing turn
    numbers between the first and the last. The first fault of a turn counts: ``blank`` without any
    visible character, ``duplicate`` if role and text were seen before, ``truncated`` if the last
    visible character ends no sentence. ``illegal`` counts neighbours whose roles may not follow each
    other. ``repaired`` are the turns (role, text) after the cheapest edits, of total ``cost``;
    ``audit`` has one letter per edit: Keep, Relabel (cost 2), Delete (3, a must for blank and duplicate
    turns) or Insert (2, an empty turn). A truncated turn that stays costs 1. Of equally cheap edits,
    the first in letter order are taken.

    Null roles and texts read as one blank. A null ``conv_id`` is a conversation of its own. An empty
    table gives no rows. One task holds the turns of one conversation, as they do make one record.
    """
    turn = F.struct("turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.RecordBatch.from_pylist([_repair(rows) for rows in batch.column("turns").to_pylist()], RESULT)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *found.columns], ["conv_id", *RESULT.names])

    return arrow_map(grouped, per_batch, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {RESULT_TYPES}")
