"""A Merkle tree over a dataset, with a proof for every row.

Rows are hashed inside Spark.  The leaves of each group, in order, become runs of
eight; a run's hash is its parent, until one node is left.  The groups' last nodes
make up the root.  One SHA-256 of 64 hexadecimal digits fills a block of the hash
exactly, so a parent keeps a copy of its hash state before each child.  To check a
changed row, a task takes the copy before it and adds only the changed hash and
the hashes to its right, level by level up to the root.

A task works on whole subtrees of 4,096 leaves; their tops are the leaves of the
next step.  So no task holds a group, and the steps are few: three reach
68 billion rows a group.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from latentspark.session import ensure_checkpoint_dir

FANOUT = 8
STEP_LEVELS = 4
STEP_NODES = FANOUT ** STEP_LEVELS
DIGITS = 64


def row_hash(*columns: str | Column) -> Column:
    """SHA-256 of the values in order, each as its length in bytes, ':' and text; null is '-'."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text),
                                F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


class Subtree:
    """The levels above consecutive nodes of a group that has ``total`` nodes on this level."""

    def __init__(self, digests: list[str], total: int):
        self.levels, self.states = [], []
        level = "".join(digests).encode()
        while total > 1 and len(self.states) < STEP_LEVELS:
            above, before = [], []
            for run in range(0, len(level), FANOUT * DIGITS):
                state = sha256()
                for child in range(run, min(run + FANOUT * DIGITS, len(level)), DIGITS):
                    before.append(state.copy())
                    state.update(level[child:child + DIGITS])
                above.append(state.hexdigest())
            self.levels.append(level)
            self.states.append(before)
            level, total = "".join(above).encode(), -(-total // FANOUT)
        self.top, self.total = level.decode(), total

    def siblings(self, node: int) -> list[bytes]:
        """The hashes to the left and to the right of a leaf's ancestors, from the leaf up."""
        out = []
        for level in self.levels:
            run = node - node % FANOUT
            out += [level[run * DIGITS:node * DIGITS],
                    level[(node + 1) * DIGITS:(run + FANOUT) * DIGITS]]
            node //= FANOUT
        return out

    def fold(self, node: int, digest: bytes, right: list[bytes]) -> bytes:
        """The top if a leaf's hash were ``digest``; ``right`` holds the hashes to the right."""
        for before, rest in zip(self.states, right):
            digest = _resume(before[node], digest + rest)
            node //= FANOUT
        return digest


def _resume(state, rest: bytes) -> bytes:
    state = state.copy()
    state.update(rest)
    return state.hexdigest().encode()


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``place`` in the group, from 0, and the group's ``total``."""
    order = ["lot", "doc_id", "digest", "tie"]
    placed = (rows.withColumn("tie", F.rand(7)).repartitionByRange(*order)
              .sortWithinPartitions(*order).drop("tie")
              .withColumn("row", F.monotonically_increasing_id())
              .withColumn("part", F.shiftright("row", 33)).checkpoint())
    parts = placed.groupBy("lot", "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    lot = Window.partitionBy("lot")
    before = F.sum("size").over(lot.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("lot", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                          F.sum("size").over(lot).alias("total"))
    return (placed.join(starts, ["lot", "part"])
            .withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift"))


def _tops(nodes: DataFrame) -> DataFrame:
    """One node for each subtree of ``nodes``."""

    def build(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        tree = Subtree(group.sort_values("place")["digest"].tolist(), int(group["total"].iloc[0]))
        return pd.DataFrame({"lot": [key[0]], "place": [key[1]], "total": [tree.total],
                             "digest": [tree.top]})

    return (nodes.select("lot", "place", "total", "digest").groupBy("lot", _subtree())
            .applyInPandas(build, "lot string, place long, total long, digest string"))


def _subtree() -> Column:
    return F.floor(F.col("place") / STEP_NODES).alias("subtree")


def _group_paths(tops: DataFrame) -> DataFrame:
    """(lot, place, subroot, root, path) of each group's last node; groups are few."""
    every = tops.agg(F.array_sort(F.collect_list(F.struct("lot", "digest"))).alias("all"))
    paths = every.select(F.sha2(F.array_join("all.digest", ""), 256).alias("root"), "all",
                         F.posexplode("all").alias("at", "own"))

    def digests(keep) -> Column:
        return F.array_join(F.transform(F.filter("all", keep), lambda x: x["digest"]), "")

    return paths.select(
        "own.lot", F.lit(0).cast("long").alias("place"), F.col("own.digest").alias("subroot"), "root",
        F.array(digests(lambda x, i: i < F.col("at")), digests(lambda x, i: i > F.col("at"))).alias("path"))


def _node_paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The paths of ``nodes``, whose subtrees' tops have those of ``above``."""

    def build(group: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        group, top = group.sort_values("place"), top.iloc[0]
        tree = Subtree(group["digest"].tolist(), int(group["total"].iloc[0]))
        path = [[s.decode() for s in tree.siblings(k)] + list(top["path"]) for k in range(len(group))]
        return pd.DataFrame({"lot": group["lot"], "place": group["place"], "subroot": top["subroot"],
                             "root": top["root"], "path": path})

    return (nodes.groupBy("lot", _subtree()).cogroup(above.groupBy("lot", "place"))
            .applyInPandas(build, "lot string, place long, subroot string, root string, path array<string>"))


def _proofs(rows: DataFrame, above: DataFrame) -> DataFrame:

    def build(group: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        group, top = group.sort_values("place"), top.iloc[0]
        tree = Subtree(group["digest"].tolist(), int(group["total"].iloc[0]))
        path = [s.encode() for s in top["path"]]
        upper, states = b"".join(path), [(sha256(left), right) for left, right in zip(path[::2], path[1::2])]
        proofs, folded = [], []
        for k, claimed in enumerate(group["claimed"]):
            siblings = tree.siblings(k)
            proofs.append(sha256(b"".join(siblings) + upper).hexdigest())
            digest = tree.fold(k, claimed.encode(), siblings[1::2])
            for state, right in states:
                digest = _resume(state, digest + right)
            folded.append(digest.decode())
        return pd.DataFrame({"doc_id": group["doc_id"], "leaf": group["digest"], "subroot": top["subroot"],
                             "root": top["root"], "proof_sha256": proofs, "folded_root": folded})

    # Ids travel as text, which keeps a missing one apart from a number.
    return (rows.withColumn("doc_id", F.col("doc_id").cast("string"))
            .groupBy("lot", _subtree()).cogroup(above.groupBy("lot", "place"))
            .applyInPandas(build, "doc_id string, leaf string, subroot string, root string, "
                                  "proof_sha256 string, folded_root string")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def verify_rows(rows: DataFrame) -> DataFrame:
    """Check claimed hashes against the tree over (doc_id, lang, leaf, claimed).

    Leaves are grouped by ``lang`` and go by doc_id, then hash; a missing language
    is a group of its own, the first, and a missing id comes first in its group.
    Returns for every row doc_id, leaf, its group's ``subroot``, the ``root``, the
    SHA-256 of the proof (its ancestors' sibling hashes), the root that ``claimed``
    leads to and whether that is the ``root``.  An empty table gives no rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    lot = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))  # sorts as the language does
    levels = [_numbered(rows.select(F.col("doc_id").cast("long"), lot.alias("lot"),
                                    F.col("leaf").alias("digest"), "claimed"))]
    largest = levels[0].agg(F.max("total")).first()[0] or 0
    while largest > 1 or len(levels) == 1:
        levels.append(_tops(levels[-1]).checkpoint())
        largest = -(-largest // STEP_NODES)
    paths = _group_paths(levels[-1])
    for nodes in reversed(levels[1:-1]):
        paths = _node_paths(nodes, paths)
    return _proofs(levels[0], paths).withColumn("verified", F.col("folded_root") == F.col("root"))
