"""Link documents whose word shingles overlap, with an R-tree over count vectors.

Shingles are hashed into groups, and the counts per group make each document a point. Two documents
share at most the sum of the smaller count in every group, so a tree of boxes around the points rules
out most pairs; the pairs that are left are verified on the shingles themselves.

Documents that may be linked are first brought together. A document can only have a partner if
enough of its shingles occur elsewhere, and partners share one of their rarest shingles; documents connected in
this way form groups, each searched with a tree of its own. Where a group grows so large that its parts
would be compared over and over, it is searched by rare shingle instead. No link is lost on the way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.llm.components import connected
from caremart.llm.key_counts import answered, count_keys, deal
from caremart.llm.scratch import ensure_importable, stored
from caremart.llm.words import mix, shingle_sets, slices

WIDTH = 5
PERCENT = 75
GROUPS = 64
FAN = 16
CELL_SHINGLES = 2_000_000
# A task holds the texts, shingles and counts of one block at a time.
BLOCK_CHARS = 8_000_000
KEY_BYTES = 4


def _sets(table: pa.Table, width: int) -> list[np.ndarray]:
    return [one for part in slices(iter(table.select(["text"]).to_batches()), "text")
            for one in shingle_sets(part.column("text"), width)]


def _digest(shingles: np.ndarray) -> int:
    """Names a set of shingles; equal sets have equal names."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


class CountTree:
    """R-tree over the count vectors of sorted shingle sets, packed level by level."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.points = np.stack([np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for s in sets])
        # Documents of like size side by side, those within a slab by their most varied group.
        slab = np.empty(len(sets), np.int64)
        slab[np.argsort(self.sizes, kind="stable")] = np.arange(len(sets)) // FAN ** 2
        self.order = np.lexsort((self.points[:, self.points.var(0).argmax()], slab))
        self.levels = [(self.points[self.order], self.sizes[self.order])]
        while len(self.levels[-1][1]) > FAN:
            tops, least = self.levels[-1]
            cuts = np.arange(0, len(least), FAN)
            self.levels.append((np.maximum.reduceat(tops, cuts), np.minimum.reduceat(least, cuts)))

    def near(self, i: int, percent: int = PERCENT) -> np.ndarray:
        """All sets whose bound on the overlap with set ``i`` allows a link."""
        at = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            tops, least = self.levels[depth]
            bound = np.minimum(tops[at], self.points[i]).sum(1)
            at = at[(100 + percent) * bound >= percent * (self.sizes[i] + least[at])]
            if depth:
                at = (at[:, None] * FAN + np.arange(FAN)).ravel()
                at = at[at < len(self.levels[depth - 1][1])]
        return self.order[at]


class Overlaps:
    """Sizes of intersections, with one marked set compared with many others at once."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        self.parts = np.split(numbers.astype(np.int32), np.cumsum(self.sizes)[:-1])
        self.marked = np.zeros(len(numbers) + 1, bool)

    def __call__(self, i: int, others: np.ndarray) -> np.ndarray:
        self.marked[self.parts[i]] = True
        sizes = self.sizes[others]
        # The last number belongs to no set; it gives an empty set at the end a place to begin.
        found = self.marked[np.concatenate([self.parts[j] for j in others] + [[len(self.marked) - 1]])]
        self.marked[self.parts[i]] = False
        return np.where(sizes > 0, np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64), 0)


def link_counts(sets: list[np.ndarray], copies: np.ndarray, across: int = 0, percent: int = PERCENT,
                elsewhere: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each set the first set it is connected with by links, and the copies of all sets linked to it.

    With ``across``, only the first ``across`` sets are compared, and only with the sets after them.
    Sets that share one of their keys in ``elsewhere`` are left to another call.
    """
    root, found = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    tree, overlap = CountTree(sets), Overlaps(sets)
    met = Overlaps(elsewhere) if elsewhere else None
    for i in range(across or len(sets)):
        near = tree.near(i, percent)
        near = near[near >= max(i + 1, across)]
        if not len(near):
            continue
        both = overlap(i, near)
        others = near[100 * both >= percent * (tree.sizes[i] + tree.sizes[near] - both)]
        if met and len(others):
            others = others[met(i, others) == 0]
        found[i] += copies[others].sum()
        found[others] += copies[i]
        joined = np.unique(root[np.append(others, i)])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return root, found


def shingled(docs: DataFrame, width: int, percent: int, block_chars: int) -> DataFrame:
    """(doc_id, n, node, shingles, keys, block) of every document, as a stored table.

    ``node`` names the set of shingles. ``shingles`` and ``keys`` are null for documents that
    cannot have a partner, and for repeats of a set within a block. Two linked sets share at least
    one of their ``keys``.
    """
    ensure_importable(docs.sparkSession)

    def keys_of(table):
        sets = {s.tobytes(): s for s in _sets(table, width)}
        return np.unique(np.concatenate(list(sets.values())), return_counts=True)

    def candidates(table: pa.Table, answers: pa.Table) -> pa.Table:
        sets = _sets(table, width)
        keys, held = np.unique(np.concatenate(sets)), answered(answers)
        nodes, shingles, rare, done = [], [], [], set()
        for one in sets:
            node = _digest(one) if len(one) else None
            nodes.append(node)
            shingles.append(None)
            rare.append(None)
            if node is None or node in done:
                continue
            done.add(node)
            count = held[np.searchsorted(keys, one)]
            # A partner holds at least this many of the document's shingles.
            common = -(-percent * len(one) // 100)
            if (count > 1).sum() >= common:
                first = np.lexsort((one, count))[:len(one) - common + 1]
                shingles[-1] = one.tobytes()
                rare[-1] = one[first[count[first] > 1]].view(np.int64)
        return pa.table({
            "doc_id": table.column("doc_id"), "n": pa.array([len(s) for s in sets], pa.int64()),
            "node": pa.array(nodes, pa.int64()), "shingles": pa.array(shingles, pa.binary()),
            "keys": pa.array(rare, pa.list_(pa.int64())), "block": table.column("block")})

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    dealt, blocks = deal(rows, block_chars)
    answers = count_keys(dealt, blocks, keys_of, KEY_BYTES)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return stored(dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        candidates, f"doc_id {kind}, n long, node long, shingles binary, keys array<long>, block int"), "shingled")


def _cells(nodes: DataFrame, copies: DataFrame, cell_shingles: int) -> DataFrame:
    """(node, block, copies, by_key, cell, parts): where every set that may have a link is to be searched.

    A cell is a group of connected sets. It is cut into parts of ``cell_shingles``, and all pairs of
    parts are searched. A group of more parts than its sets have keys is searched key by key, which
    sends each set less often.
    """
    keyed = nodes.select("node", F.explode("keys").alias("key")).distinct()
    hubs = keyed.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("held")).where("held > 1").drop("held")
    groups = connected(keyed.join(hubs, "key").select("node", "hub"))
    # Of the same set in several blocks, one row is searched.
    grouped = (nodes.select("node", "block", "n", F.size("keys").alias("keys")).join(groups, "node")
               .join(copies, "node", "left").where("home is null or home = block"))
    parts = F.ceil(F.sum("n") / cell_shingles).cast("int").alias("parts")
    sizes = grouped.groupBy("root").agg(parts, F.avg("keys").alias("width"))
    placed = stored(grouped.join(sizes, "root").select(
        "node", "block", "n", F.coalesce("copies", F.lit(1)).alias("copies"), (F.col("parts") > F.col("width")).alias("by_key"),
        F.col("root").alias("cell"), "parts"), "placed")
    spread = placed.where("by_key").drop("cell", "parts").join(
        nodes.select("node", "block", F.explode("keys").alias("cell")), ["node", "block"])
    held = spread.groupBy("cell").agg(parts, F.count("*").alias("held")).where("held > 1").drop("held")
    return placed.where("not by_key").unionByName(spread.join(held, "cell")).drop("n")


def _links(table: DataFrame, copies: DataFrame, percent: int, cell_shingles: int) -> DataFrame:
    """(node, linked, links): a set that ``node`` is connected with, and a share of its links.

    The shares of a node add up to the number of documents whose sets are linked to it; other
    copies of its own set are not among them.
    """
    nodes = table.where("shingles is not null")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    celled = (_cells(nodes, copies, cell_shingles).withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .join(nodes.select("node", "block", "shingles", "keys"), ["node", "block"])
              .select("by_key", "cell", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"),
                      "part", "node", "copies", "shingles", F.when(F.col("by_key"), F.col("keys")).alias("keys")))

    def search(cell: pa.Table) -> pa.Table:
        # Pairs within a part are compared in the part's own cell only.
        cell = cell.sort_by("part")
        left, right, key = (cell.column(c)[0].as_py() for c in ("left", "right", "cell"))
        nodes, copies, part = (cell.column(c).to_numpy() for c in ("node", "copies", "part"))
        across = int((part == left).sum()) if left < right else 0
        if left < right and across in (0, len(nodes)):
            return pa.table({c: pa.array([], pa.int64()) for c in ("node", "linked", "links")})
        sets = [np.frombuffer(s, np.uint64) for s in cell.column("shingles").to_pylist()]
        # Sets that share several keys are compared under the smallest.
        smaller = None
        if cell.column("by_key")[0].as_py():
            smaller = [np.array([k for k in keys if k < key], np.int64) for keys in cell.column("keys").to_pylist()]
        root, links = link_counts(sets, copies, across, percent, smaller)
        some = links > 0
        return pa.table({"node": pa.array(nodes[some]), "linked": pa.array(nodes[root[some]]), "links": pa.array(links[some])})

    return celled.groupBy("by_key", "cell", "left", "right").applyInArrow(search, "node long, linked long, links long")


def similar_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT, block_chars: int = BLOCK_CHARS,
                      cell_shingles: int = CELL_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) of every row of ``docs`` (doc_id, text).

    A document is its set of distinct ``width``-word shingles, A-Z read as a-z; one with fewer words
    is a single shingle, and one without words (or null) has none and no links. Two documents are
    linked if they share at least ``percent`` of all their shingles. ``component_id`` is the smallest doc_id
    that links lead to. Rows without an id belong to components but never name them. ``n_links`` is the
    number of other rows that the row is linked to, copies included.
    """
    table = shingled(docs, width, percent, block_chars)
    copies = table.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min(F.when(F.col("shingles").isNotNull(), F.col("block"))).alias("home")).where("copies > 1")
    links = stored(_links(table, copies, percent, cell_shingles), "found")
    roots = connected(links.select("node", "linked"))
    linked_to = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = roots.join(linked_to, "node", "full").join(copies, "node", "full")
    members = table.select("doc_id", "n", "node").join(known, "node", "left").withColumn("class", F.coalesce("root", "node"))
    first = members.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first"))
    return members.join(first, "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"))
