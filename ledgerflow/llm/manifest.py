"""Merkle trees over a dataset: digests, proofs, and a check of records against them.

Records form one tree for each group, and the groups' roots form a tree on top.
Nodes are labelled by level and place. Digests travel as messages to the label
of the parent, in label order, so a parent finds all its children's digests
together; a sweep in reversed order hands each node's proof down to its children.

The queue that holds the messages is external: Spark sorts and spills them between
tasks. A task takes a bounded block of neighbouring leaves through several levels
with a heap, so few passes are needed, and a group of any size spreads over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from ledgerflow.llm.tables import keep

FANOUT = 3
LEVELS = 7

# A proof is the siblings left and right of a node and its parent's proof; None above the root.
Proof = tuple[str, str, "Proof"] | None


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a record: each value as its UTF-8 length, a colon and the value, or ``-`` if null."""
    texts = [column.cast("string") for column in columns]
    parts = (F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Block:
    """Neighbouring nodes of one level and all nodes above them, up to one that covers them all."""

    def __init__(self, number: int, digests: list[str], nodes: int, levels: int) -> None:
        """``digests`` are in order; ``nodes`` is how many their level has in the whole tree; ``levels`` bounds the block's height."""
        self.runs: dict[tuple[int, int], list[str]] = {}
        self.top, self.height, first = digests[0], 0, number * FANOUT**levels
        while nodes > 1 and self.height < levels:
            nodes, self.height = -(-nodes // FANOUT), self.height + 1
        self.label = (self.height, first // FANOUT**self.height)
        queue = [(1, at // FANOUT, at, digest) for at, digest in enumerate(digests, first)] if self.height else []
        while queue:
            level, place = queue[0][:2]
            run = self.runs[level, place] = []
            while queue and queue[0][:2] == (level, place):
                run.append(heappop(queue)[3])
            self.top = _digest("".join(run))
            if level < self.height:
                heappush(queue, (level + 1, place // FANOUT, place, self.top))

    def proofs(self, above: Proof) -> Iterator[Proof]:
        """The proof of each of the block's nodes, in order, from that of its top."""
        found = []
        queue = [(-self.label[0], -self.label[1], above)]
        while queue:
            level, place, proof = heappop(queue)
            if not level:
                found.append(proof)
                continue
            run = self.runs[-level, -place]
            for i in range(len(run)):
                own = ("".join(run[:i]), "".join(run[i + 1 :]), proof)
                heappush(queue, (level + 1, place * FANOUT - i, own))
        return reversed(found)


def _steps(proof: Proof) -> Iterator[tuple[str, str]]:
    while proof:
        yield proof[:2]
        proof = proof[2]


def _fold(own: str, proof: Proof) -> Iterator[str]:
    """A node's digest and those of all above it, by its siblings."""
    yield own
    for left, right in _steps(proof):
        own = _digest(left + own + right)
        yield own


_NODES = "tree long, nodes long, at long, digest string"
_ABOVE = "tree long, block long, above array<string>"
_CHECKED = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def _block(levels: int) -> Column:
    """Number of the block that a node lies in."""
    return F.floor(F.col("at") / FANOUT**levels)


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Levels of trees, from the given nodes to one node for each tree; each one is ``levels`` above the last."""

    def rise(group: pa.Table) -> pa.Table:
        group = group.sort_by("at")
        tree, block, count = (group.column(name)[0].as_py() for name in ("tree", "block", "nodes"))
        top = Block(block, group.column("digest").to_pylist(), count, levels).top
        return pa.table({"tree": [tree], "nodes": [-(-count // FANOUT**levels)], "at": [block], "digest": [top]})

    found = [nodes]
    while (found[-1].agg(F.max("nodes")).first()[0] or 0) > 1:
        grouped = found[-1].withColumn("block", _block(levels)).groupBy("tree", "block")
        found.append(keep(grouped.applyInArrow(rise, _NODES), "digests"))
    return found


def _with_proofs(nodes: DataFrame, above: DataFrame, levels: int) -> PandasCogroupedOps:
    """Blocks of nodes, each beside the proof of the node that covers it."""
    blocks = nodes.withColumn("block", _block(levels))
    return blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))


def _open(group: pa.Table, above: pa.Table, levels: int) -> tuple[pa.Table, Block, Proof]:
    """The nodes of a block in order, the block, and the proof of its top."""
    group, proof = group.sort_by("at"), None
    steps = above.column("above")[0].as_py()
    for right, left in zip(steps[::-2], steps[-2::-2], strict=True):
        proof = (left, right, proof)
    block, nodes = (group.column(name)[0].as_py() for name in ("block", "nodes"))
    return group, Block(block, group.column("digest").to_pylist(), nodes, levels), proof


def _fall(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """The proof of every node, for the block of the level below that it covers."""

    def fall(group: pa.Table, above: pa.Table) -> pa.Table:
        group, block, proof = _open(group, above, levels)
        rows = [list(chain.from_iterable(_steps(own))) for own in block.proofs(proof)]
        return pa.table({"tree": group.column("tree"), "block": group.column("at"), "above": pa.array(rows, pa.list_(pa.string()))})

    return keep(_with_proofs(nodes, above, levels).applyInArrow(fall, _ABOVE), "proofs")


def _deliver(trees: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Proofs for the blocks of the lowest level, from those of the trees' roots."""
    for nodes in reversed(trees[1:-1]):
        above = _fall(nodes, above, levels)
    return above


def _numbered(rows: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """``rows`` with their places from 0 in the given order, found without bringing them together."""
    spread = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = keep(spread.withColumn("own_place", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("own_place", 33)
    # One row for each task from here on.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).select(
        F.col("part").alias("own_part"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    place = F.col("before") + F.col("own_place").bitwiseAND((1 << 33) - 1)
    return placed.join(F.broadcast(starts), part == F.col("own_part")).select(*rows.columns, place.alias(name))


def check_records(records: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Build the trees over ``records`` and check each record's claim against them.

    ``records`` has ``doc_id``, ``source`` (its group), ``leaf`` (its digest) and
    ``claim`` (the digest of the copy to check). In a group, leaves ascend by
    doc_id, nulls first, then by digest. Every three neighbours have a parent,
    the digest of theirs; the last one may have fewer. Groups ascend by the bytes of
    their names, null first, and a null group is one of its own.

    One row per record: ``doc_id``, ``leaf``, ``subroot`` (its group's root),
    ``root``, ``proof_sha256`` (digest of all siblings from the leaf up),
    ``folded_root`` (the root that the claim and these siblings lead to) and
    ``verified`` (whether that is the root). A task takes up to 3 ** ``levels``
    leaves at a time.
    """
    records = records.select("doc_id", "source", "leaf", "claim")
    ordered = keep(_numbered(keep(records, "leaves"), "row", "source", "doc_id", "leaf"), "numbered-leaves")
    groups = ordered.groupBy("source").agg(F.min("row").alias("begin"), F.count(F.lit(1)).alias("nodes"))
    groups = keep(_numbered(groups, "tree", "source"), "groups").withColumnRenamed("source", "name")
    leaves = keep(
        ordered.join(groups, F.col("source").eqNullSafe(F.col("name"))).select(
            "tree", "nodes", (F.col("row") - F.col("begin")).alias("at"), F.col("leaf").alias("digest"), "doc_id", "claim"
        ),
        "placed-leaves",
    )
    trees = _climb(leaves.select("tree", "nodes", "at", "digest"), levels)
    number = F.lit(0).cast("long")
    subroots = trees[-1].select(
        number.alias("tree"), F.lit(groups.count()).cast("long").alias("nodes"), F.col("tree").alias("at"), "digest"
    )
    top = _climb(subroots, levels)
    root = top[-1].select("tree", number.alias("block"), F.array().cast("array<string>").alias("above"))
    subproofs = _fall(subroots, _deliver(top, root, levels), levels).select(F.col("block").alias("tree"), number.alias("block"), "above")

    def verify(group: pa.Table, above: pa.Table) -> pa.Table:
        group, block, proof = _open(group, above, levels)
        path = list(_fold(block.top, proof))
        nodes, height = group.column("nodes")[0].as_py(), block.height
        while FANOUT**height < nodes:
            height += 1
        checked = []
        for claim, own in zip(group.column("claim").to_pylist(), block.proofs(proof), strict=True):
            siblings = "".join(left + right for left, right in _steps(own))
            *_, folded = _fold(claim, own)
            checked.append((path[height - block.height], path[-1], _digest(siblings), folded, folded == path[-1]))
        names = ("subroot", "root", "proof_sha256", "folded_root", "verified")
        return pa.table(
            {"doc_id": group.column("doc_id"), "leaf": group.column("digest"), **dict(zip(names, map(list, zip(*checked, strict=True)), strict=True))}
        )

    return _with_proofs(leaves, _deliver(trees, subproofs, levels), levels).applyInArrow(verify, _CHECKED)
