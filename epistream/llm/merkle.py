"""Merkle manifest of a dataset, with proofs that fold from kept hash states.

Every record is a leaf. The leaves of a group, such as a language, stand in the order
of their keys; each run of a few consecutive nodes is hashed to their parent, until one
node, the group's root, remains. The groups' roots form the dataset's root alike.

A parent keeps the hash state before each of its child slots. To see what root a
changed record would give, folding resumes the state before its slot, adds the
replacement and the siblings to its right, and goes on with the parent. Siblings to
the left are never hashed again.

The tree is cut into blocks of a few thousand leaves. A task builds one block at a
time, and the blocks' roots are the leaves of the next tier, so no group gathers in one
task, however large. Afterwards the way from each block up to the root is handed down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistream.llm import sha_states as H
from epistream.llm import tables as T

BLOCK_LEAVES = 4096

NODES = ["part", "place", "size", "digest", "replacement", "key"]
BLOCKS = ("part string, block long, size long, root binary, "
          "nodes binary, states binary, replacements binary, keys array<long>")
#: Steps from a node to the root: the state before its slot, the siblings to its right and
#: how many children the parent has. ``siblings`` is the hex text of those on both sides.
PATHS = ("part string, place long, subroot binary, root binary, siblings string, "
         "steps array<struct<state: binary, right: binary, width: int>>")


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 of a record: each value as its length in bytes, a colon and its text, NULL as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


@dataclass(frozen=True)
class Shape:
    """How many children a parent has, and how many levels of parents a block."""

    fan_out: int
    height: int

    @classmethod
    def of(cls, fan_out: int, most_leaves: int) -> Shape:
        height = 1
        while fan_out ** (height + 1) <= most_leaves:
            height += 1
        return cls(fan_out, height)

    @property
    def leaves(self) -> int:
        return self.fan_out**self.height

    def level_sizes(self, leaves: int, size: int) -> list[int]:
        """How many nodes each level of a block has, its root included.

        Only a group that fits one block stops as soon as one node remains.
        """
        sizes = [leaves]
        while len(sizes) <= self.height and (size > self.leaves or sizes[-1] > 1):
            sizes.append(-(-sizes[-1] // self.fan_out))
        return sizes


def _parents(nodes: np.ndarray, fan_out: int) -> tuple[np.ndarray, np.ndarray]:
    """The next level, and its states before each child slot."""
    count = -(-nodes.shape[1] // fan_out)
    state = np.repeat(H.START, count, axis=1)
    states = []
    for slot in range(fan_out):
        states.append(state)
        children = nodes[:, slot::fan_out]
        # Only the last parent can lack a child.
        full = children.shape[1]
        if full:
            state = np.concatenate((H.absorbed(state[:, :full], H.hex_block(children)), state[:, full:]), axis=1)
    return H.finished(state, _widths(nodes.shape[1], fan_out)), np.stack(states)


def _widths(nodes: int, fan_out: int) -> np.ndarray:
    """How many children each parent of so many nodes has."""
    return np.minimum(fan_out, nodes - np.arange(0, nodes, fan_out)).astype(np.uint32)


class Block:
    """A part of the tree: the nodes of its levels and the parents' states."""

    def __init__(self, levels: list[np.ndarray], states: list[np.ndarray], fan_out: int):
        self.levels, self.states, self.fan_out = levels, states, fan_out

    @classmethod
    def of(cls, leaves: np.ndarray, size: int, shape: Shape) -> Block:
        levels, states = [leaves], []
        for _ in shape.level_sizes(leaves.shape[1], size)[1:]:
            above, kept = _parents(levels[-1], shape.fan_out)
            levels.append(above)
            states.append(kept)
        return cls(levels, states, shape.fan_out)

    @classmethod
    def stored(cls, row: dict, shape: Shape) -> Block:
        """The block of a row that ``_blocks`` made."""
        sizes = shape.level_sizes(len(row["keys"]), row["size"])
        nodes, states = (np.frombuffer(row[c], np.uint32) for c in ("nodes", "states"))
        ends, fan_out = np.cumsum([0, *sizes]) * 8, shape.fan_out
        return cls(
            [nodes[a:b].reshape(8, -1) for a, b in zip(ends, ends[1:])],
            [states[fan_out * a:fan_out * b].reshape(fan_out, 8, -1) for a, b in zip(ends[1:] - ends[1], ends[2:] - ends[1])],
            fan_out)

    def folded(self, leaves: np.ndarray) -> np.ndarray:
        """For each leaf, the block's root if only this leaf were replaced by the given one."""
        at, folded = np.arange(leaves.shape[1]), leaves
        for nodes, states in zip(self.levels, self.states):
            count = nodes.shape[1]
            parents, slots = at // self.fan_out, at % self.fan_out
            state = H.absorbed(states[slots, :, parents].T, H.hex_block(folded))
            for step in range(1, self.fan_out):
                has = np.flatnonzero((slots + step < self.fan_out) & (at + step < count))
                if len(has):
                    state[:, has] = H.absorbed(state[:, has], H.hex_block(nodes[:, at[has] + step]))
            folded, at = H.finished(state, _widths(count, self.fan_out)[parents]), parents
        return folded

    def siblings(self) -> list[bytes]:
        """For each leaf, the hex digests of its siblings and those of its parents, left to right."""
        at = np.arange(self.levels[0].shape[1])
        texts, present = [], []
        for nodes in self.levels[:-1]:
            text = np.ascontiguousarray(H.hex_block(nodes).T, ">u4").view("S64").ravel()
            first = at // self.fan_out * self.fan_out
            for slot in range(self.fan_out):
                other = first + slot
                present.append((other != at) & (other < len(text)))
                texts.append(text[np.minimum(other, len(text) - 1)])
            at = at // self.fan_out
        if not texts:
            return [b""] * len(at)
        chosen = np.stack(present, axis=1)
        data = np.stack(texts, axis=1)[chosen].tobytes()
        ends = np.cumsum(chosen.sum(axis=1)) * 64
        return [data[start:end] for start, end in zip(np.concatenate(([0], ends[:-1])).tolist(), ends.tolist())]

    def steps(self, leaf: int) -> list[dict[str, object]]:
        """How to fold from one leaf to the block's root."""
        out = []
        for nodes, states in zip(self.levels, self.states):
            parent, slot = divmod(leaf, self.fan_out)
            end = min(nodes.shape[1], (parent + 1) * self.fan_out)
            out.append({"state": b"".join(H.to_bytes(states[slot, :, parent:parent + 1])),
                        "right": b"".join(H.to_bytes(nodes[:, leaf + 1:end])),
                        "width": end - parent * self.fan_out})
            leaf = parent
        return out


def _blocks(nodes: DataFrame, shape: Shape, purpose: str) -> DataFrame:
    """Build the blocks of one tier and store them."""
    schema = pa.schema([
        ("part", pa.string()), ("block", pa.int64()), ("size", pa.int64()),
        *((c, pa.binary()) for c in ("root", "nodes", "states", "replacements")), ("keys", pa.list_(pa.int64()))])

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        size = rows["size"][0].as_py()
        block = Block.of(H.from_bytes(rows["digest"].to_pylist()), size, shape)
        return pa.Table.from_pylist([{
            "part": rows["part"][0].as_py(), "block": rows["block"][0].as_py(), "size": size,
            "root": H.to_bytes(block.levels[-1])[0],
            "nodes": b"".join(x.tobytes() for x in block.levels),
            "states": b"".join(x.tobytes() for x in block.states),
            "replacements": b"".join(rows["replacement"].to_pylist()), "keys": rows["key"].to_pylist(),
        }], schema=schema)

    cut = nodes.select(*NODES, F.floor(F.col("place") / shape.leaves).alias("block"))
    return T.stored(cut.groupBy("part", "block").applyInArrow(build, BLOCKS), purpose)


def _tiers(nodes: DataFrame, shape: Shape, purpose: str) -> list[DataFrame]:
    """The blocks of a forest, tier by tier, until each group has a single one."""
    tiers = [_blocks(nodes, shape, purpose)]
    while (tiers[-1].agg(F.max("size")).first()[0] or 0) > shape.leaves:
        tiers.append(_blocks(tiers[-1].select(
            "part", F.col("block").alias("place"), F.ceil(F.col("size") / shape.leaves).alias("size"),
            F.col("root").alias("digest"), F.col("root").alias("replacement"), F.col("block").alias("key")),
            shape, purpose))
    return tiers


def _with_path(blocks: DataFrame, paths: DataFrame) -> DataFrame:
    """Each block with the way from its root to the dataset's."""
    above = paths.select("part", F.col("place").alias("block"), "subroot", F.col("root").alias("top"), "siblings", "steps")
    return blocks.join(above, ["part", "block"], "left")


def _handed_down(blocks: DataFrame, paths: DataFrame, shape: Shape) -> DataFrame:
    """The way from every node of the blocks to the dataset's root."""
    schema = pa.schema([
        ("part", pa.string()), ("place", pa.int64()), ("subroot", pa.binary()), ("root", pa.binary()),
        ("siblings", pa.string()), ("steps", pa.list_(pa.struct(
            [("state", pa.binary()), ("right", pa.binary()), ("width", pa.int32())])))])


    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                block = Block.stored(b, shape)
                digests, siblings = H.to_bytes(block.levels[0]), block.siblings()
                yield pa.RecordBatch.from_pylist([{
                    "part": b["part"], "place": b["block"] * shape.leaves + i,
                    # Without a way above, this block holds the groups' roots.
                    "subroot": b["subroot"] or digests[i], "root": b["top"] or b["root"],
                    "siblings": siblings[i].decode() + (b["siblings"] or ""),
                    "steps": block.steps(i) + (b["steps"] or []),
                } for i in range(len(digests))], schema=schema)

    return _with_path(blocks, paths).mapInArrow(run, PATHS)


def _folded_on(digests: np.ndarray, steps: list[dict]) -> np.ndarray:
    """Fold a block's roots, one for each replaced leaf, up to the dataset's root."""
    for step in steps:
        state = H.absorbed(H.from_bytes([step["state"]]), H.hex_block(digests))
        right = H.from_bytes([step["right"]])
        for sibling in range(right.shape[1]):
            state = H.absorbed(state, H.hex_block(right[:, sibling:sibling + 1]))
        digests = H.finished(state, np.uint32(step["width"]))
    return digests


def _placed(records: DataFrame) -> DataFrame:
    """Number the records of each part from 0 in the order of their keys."""
    width = T.shuffle_width(records.sparkSession)
    order = ["part", "key", "digest"]
    ordered = T.stored(
        records.repartitionByRange(width, *order).sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row")),
        "manifest-leaves")
    # One row for each part in each task that holds some of it.
    runs = ordered.groupBy("part", "task").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    part = Window.partitionBy("part")
    runs = runs.select(
        "part", "task", F.sum("rows").over(part).alias("size"),
        (F.sum("rows").over(part.orderBy("task")) - F.col("rows") - F.col("first")).alias("shift"))
    return ordered.join(runs, ["part", "task"]).withColumn("place", F.col("row") + F.col("shift"))


def replaced_roots(records: DataFrame, group: str, key: str, leaf: str = "leaf",
                   replacement: str = "replacement", fan_out: int = 2,
                   block_leaves: int = BLOCK_LEAVES) -> DataFrame:
    """Build the manifest of ``records`` and fold each record's replacement up to the root.

    ``leaf`` and ``replacement`` are digests of a record as it was listed and as it is
    now (see ``record_digest``); a null replacement stands for the leaf itself, and rows
    without a leaf are left out. Groups are ordered by their UTF-8 bytes, null first,
    and records by their whole-number ``key``, null first; those with equal keys by
    their leaves.

    Returns one row for each record: ``key`` under its own name, and as hex text its
    ``leaf``, its group's ``subroot``, the dataset's ``root``, ``proof_sha256`` (of the
    siblings on the way up) and ``folded_root``, which equals ``root`` only if the
    record is unchanged. An empty table gives no rows.
    """
    shape = Shape.of(fan_out, block_leaves)
    listed = records.where(F.col(leaf).isNotNull()).select(
        F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("part"), F.col(key).cast("long").alias("key"),
        F.col(leaf).alias("digest"), F.coalesce(replacement, leaf).alias("replacement"))
    tiers = _tiers(_placed(listed), shape, "manifest-blocks")

    # The groups' roots in order form the top of the tree.
    names = Window.partitionBy("all").orderBy("part")
    tops = T.stored(
        tiers[-1].select("part", "root", F.lit("").alias("all"))
        .withColumns({"place": F.row_number().over(names) - F.lit(1).cast("long"),
                      "size": F.count("*").over(Window.partitionBy("all"))}), "manifest-groups")
    upper = _tiers(tops.select(
        F.col("all").alias("part"), "place", "size", F.col("root").alias("digest"),
        F.col("root").alias("replacement"), F.col("place").alias("key")), shape, "manifest-top")

    paths = records.sparkSession.createDataFrame([], PATHS)
    for blocks in reversed(upper):
        paths = _handed_down(blocks, paths, shape)
    paths = paths.drop("part").join(tops.select("part", "place"), "place").withColumn("place", F.lit(0).cast("long"))
    for blocks in reversed(tiers[1:]):
        paths = _handed_down(blocks, paths, shape)

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                block = Block.stored(b, shape)
                now = np.frombuffer(b["replacements"], ">u4").astype(np.uint32).reshape(-1, 8).T
                above = b["siblings"].encode()
                yield pa.RecordBatch.from_pydict({
                    key: pa.array(b["keys"], pa.int64()),
                    "leaf": [x.hex() for x in H.to_bytes(block.levels[0])],
                    "subroot": [b["subroot"].hex()] * len(b["keys"]), "root": [b["top"].hex()] * len(b["keys"]),
                    "proof_sha256": [hashlib.sha256(x + above).hexdigest() for x in block.siblings()],
                    "folded_root": [x.hex() for x in H.to_bytes(_folded_on(block.folded(now), b["steps"]))]})

    texts = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    return _with_path(tiers[0], T.stored(paths, "manifest-paths")).mapInArrow(
        fold, f"`{key}` long, " + ", ".join(f"{c} string" for c in texts))
