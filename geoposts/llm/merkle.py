"""A hash tree over the rows of a dataset, to prove and check single rows.

Leaves are the digests of rows.  Every eight consecutive nodes become the
digest of their digests, until one node is left.  Each group of rows has a
tree of its own, and the roots of these trees are the leaves of a last one.

Trees are stored in blocks of ``HEIGHT`` levels over 4,096 leaves, and the
roots of blocks are the leaves of the next layer of blocks.  Inside a block,
nodes lie in van Emde Boas order: the upper half of the levels first, then one
subtree after the other below it, each laid out in the same way.  A path from
leaf to root so stays within few stretches of memory, whatever their size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoposts.operators.ranking import materialize

FANOUT = 8
# Levels above the leaves of a block.
HEIGHT = 4
BLOCK_LEAVES = FANOUT**HEIGHT

BLOCK_SCHEMA = "tree string, block bigint, n int, root string, top string, height int, nodes binary"
ROUTE_SCHEMA = "tree string, block bigint, height int, subroot string, before array<string>, after array<string>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(columns: Sequence[Column | str]) -> Column:
    """Digest of a row: each value with its length in bytes before it, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def tree_size(levels: int) -> int:
    return (FANOUT**levels - 1) // (FANOUT - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` at ``depth`` lie in a stored tree of so many levels; the root has depth 0."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    width = FANOUT ** (depth - upper)
    below = levels - upper
    return tree_size(upper) + index // width * tree_size(below) + address(below, depth - upper, index % width)


def level_counts(leaves: int) -> list[int]:
    """Nodes of a block on each level from its leaves up."""
    return [-(-leaves // FANOUT**step) for step in range(HEIGHT + 1)]


def own_height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    return next(step for step, count in enumerate(level_counts(leaves)) if count == 1)


def build_block(leaves: list[str]) -> tuple[list[str], bytes]:
    """First node of each level, leaves first, and all nodes of a block in the order they are stored."""
    nodes = np.zeros((tree_size(HEIGHT + 1), 32), np.uint8)
    firsts, level, used = [], leaves, 0
    for step in range(HEIGHT + 1):
        places = address(HEIGHT + 1, HEIGHT - step, np.arange(len(level)))
        nodes[places] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, 32)
        used = max(used, int(places.max()) + 1)
        firsts.append(level[0])
        level = [digest("".join(level[i : i + FANOUT])) for i in range(0, len(level), FANOUT)]
    return firsts, nodes[:used].tobytes()


class Block:
    """Siblings of a stored block's nodes."""

    def __init__(self, nodes: bytes, leaves: int, height: int):
        held = np.frombuffer(nodes, np.uint8).reshape(-1, 32)
        self._levels = [
            (held[address(HEIGHT + 1, HEIGHT - step, np.arange(count))].tobytes().hex(), count)
            for step, count in enumerate(level_counts(leaves)[:height])
        ]

    def siblings(self, leaf: int) -> Iterator[tuple[str, str]]:
        """For each level from the leaf up, the digests before and after the leaf's ancestor in its run."""
        for text, count in self._levels:
            first = leaf // FANOUT * FANOUT
            last = min(first + FANOUT, count)
            yield text[64 * first : 64 * leaf], text[64 * (leaf + 1) : 64 * last]
            leaf //= FANOUT


@dataclass
class Manifest:
    """Blocks of all trees by layer, those of the tree over their roots, and its root (null without rows)."""

    layers: list[DataFrame]
    root_layers: list[DataFrame]
    subroots: DataFrame
    root: str | None


def number_leaves(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``position``, from 0 in each ``tree`` in the given order.

    Rows are dealt by ranges of tree and order.  A tree that continues in a
    further partition counts on from there, so a tree with most of the rows is
    numbered by many tasks.
    """
    # Ranges come from a first look at the rows, which should not compute their digests again.
    laid = materialize(materialize(rows).repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()))
    in_part = laid.groupBy("part", "tree").agg(F.count(F.lit(1)).alias("n"))
    ends = in_part.groupBy("part").agg(
        F.min("tree").alias("first"), F.max("tree").alias("last"), F.max_by("n", "tree").alias("n_last")
    )
    # One row for each partition.
    so_far = F.sum("n_last").over(Window.partitionBy("last").orderBy("part"))
    by_part = Window.orderBy("part")
    carried = ends.withColumn("so_far", so_far).select(
        "part", "first", F.when(F.lag("last").over(by_part) == F.col("first"), F.lag("so_far").over(by_part)).alias("before")
    )
    within = F.row_number().over(Window.partitionBy("part", "tree").orderBy(*order)) - 1
    before = F.when(F.col("tree") == F.col("first"), F.col("before"))
    return (
        laid.withColumn("position", within.cast("bigint"))
        .join(F.broadcast(carried), "part")
        .withColumn("position", F.col("position") + F.coalesce(before, F.lit(0)))
        .drop("part", "first", "before")
    )


def _build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    leaves = rows.sort_by("position")["digest"].to_pylist()
    firsts, nodes = build_block(leaves)
    height = own_height(len(leaves))
    names = [field.split()[0] for field in BLOCK_SCHEMA.split(", ")]
    values = [key[0].as_py(), key[1].as_py(), len(leaves), firsts[HEIGHT], firsts[height], height, nodes]
    types = [pa.string(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int32(), pa.binary()]
    return pa.table({n: pa.array([v], t) for n, v, t in zip(names, values, types, strict=True)})


def _layers(leaves: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Write the blocks of all trees layer by layer, and give them with ``tree, digest`` of all roots."""
    spark, layers, roots = leaves.sparkSession, [], None
    while True:
        path = f"{folder}/{len(layers)}"
        block = F.floor(F.col("position") / BLOCK_LEAVES).alias("block")
        leaves.select("tree", "position", "digest").groupBy("tree", block).applyInArrow(_build, BLOCK_SCHEMA).write.parquet(path)
        blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
        single = blocks.groupBy("tree").agg(F.count(F.lit(1)).alias("blocks")).where("blocks = 1").select("tree")
        tops = blocks.join(single, "tree").select("tree", F.col("top").alias("digest"))
        roots = tops if roots is None else roots.unionByName(tops)
        leaves = blocks.join(single, "tree", "left_anti").select(
            "tree", F.col("block").alias("position"), F.col("root").alias("digest")
        )
        layers.append(blocks)
        if leaves.isEmpty():
            return layers, roots


def write_manifest(leaves: DataFrame, folder: str) -> Manifest:
    """Hash trees over ``leaves`` with the columns ``tree, position, digest``, stored under ``folder``.

    ``tree`` must not be null.  Trees are ordered by their names, byte by
    byte, under the common root.
    """
    layers, found = _layers(leaves, f"{folder}/trees")
    subroots = materialize(found)
    numbered = number_leaves(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    root_layers, roots = _layers(materialize(numbered), f"{folder}/root")
    root = roots.first()
    return Manifest(layers, root_layers, numbered, root["digest"] if root else None)


def _descend(layers: list[DataFrame], above: DataFrame, to_leaves: bool = False) -> DataFrame:
    """Way to the root from each block of the lowest layer, or from each leaf of these blocks.

    ``above`` has the way on from the root of each tree: ``tree, subroot,
    before, after`` with the siblings on each level.
    """
    routes = None
    for number in reversed(range(len(layers))):
        blocks = layers[number]
        single = blocks.groupBy("tree").agg(F.count(F.lit(1)).alias("blocks"), F.max("height").alias("height"))
        own = single.where("blocks = 1").join(above, "tree").select(
            "tree", F.lit(0).cast("bigint").alias("block"), "height", "subroot", "before", "after"
        )
        routes = own if routes is None else own.unionByName(routes)
        if number or to_leaves:
            held = blocks.select("tree", "block", "n", "nodes").join(routes, ["tree", "block"])
            routes = held.mapInArrow(_spread, ROUTE_SCHEMA)
    return routes


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ways from every leaf of the given blocks; such a leaf is a block of the layer below."""
    lists = pa.list_(pa.string())
    types = [pa.string(), pa.int64(), pa.int32(), pa.string(), lists, lists]
    schema = pa.schema(list(zip(["tree", "block", "height", "subroot", "before", "after"], types, strict=True)))
    for batch in batches:
        for number in range(batch.num_rows):
            row = batch.slice(number, 1).to_pylist()[0]
            block, ways = Block(row["nodes"], row["n"], row["height"]), []
            for leaf in range(row["n"]):
                siblings = list(block.siblings(leaf))
                ways.append(
                    {
                        "tree": row["tree"],
                        "block": row["block"] * BLOCK_LEAVES + leaf,
                        "height": HEIGHT,
                        "subroot": row["subroot"],
                        "before": [before for before, _ in siblings] + row["before"],
                        "after": [after for _, after in siblings] + row["after"],
                    }
                )
            yield pa.RecordBatch.from_pylist(ways, schema)


def _fold(_: tuple[pa.Scalar, ...], claims: pa.Table, blocks: pa.Table) -> pa.Table:
    """Fold the rows of one block with their siblings, up to the common root."""
    found = {"leaf": [], "subroot": [], "proof_sha256": [], "folded_root": []}
    for row in blocks.to_pylist():
        block, first = Block(row["nodes"], row["n"], row["height"]), row["block"] * BLOCK_LEAVES
        rest = "".join(before + after for before, after in zip(row["before"], row["after"], strict=True))
        folded: dict[str, str] = {}
        for number, (position, node) in enumerate(zip(*(claims[c].to_pylist() for c in ("position", "claimed")), strict=True)):
            if position - first >= row["n"]:
                continue
            proof = hashlib.sha256()
            for before, after in block.siblings(position - first):
                proof.update((before + after).encode())
                node = digest(before + node + after)
            proof.update(rest.encode())
            if node not in folded:
                top = node
                for before, after in zip(row["before"], row["after"], strict=True):
                    top = digest(before + top + after)
                folded[node] = top
            for name, value in zip(found, (number, row["subroot"], proof.hexdigest(), folded[node]), strict=True):
                found[name].append(value)
    kept = claims.select(["id", "digest"]).take(pa.array(found.pop("leaf"), pa.int64()))
    for name, values in found.items():
        kept = kept.append_column(name, pa.array(values, pa.string()))
    return kept


def verify_rows(claims: DataFrame, manifest: Manifest) -> DataFrame:
    """Check rows against a manifest: ``id, digest, subroot, proof_sha256, folded_root, verified``.

    ``claims`` has ``id, tree, position, digest`` and ``claimed``, the digest
    that a row has now.  It is folded with the stored siblings up to a root, which equals that
    of the manifest only if the row is unchanged.  ``proof_sha256`` is the
    digest of these siblings, level by level.  Rows at positions that the
    manifest lacks are left out.
    """
    nothing = F.array().cast("array<string>")
    start = claims.sparkSession.range(1).select(
        F.lit("").alias("tree"), F.lit("").alias("subroot"), nothing.alias("before"), nothing.alias("after")
    )
    ways = _descend(manifest.root_layers, start, to_leaves=True).select(F.col("block").alias("position"), "before", "after")
    above = manifest.subroots.join(ways, "position").select("name", F.col("digest").alias("subroot"), "before", "after")
    routes = _descend(manifest.layers, above.withColumnRenamed("name", "tree"))
    blocks = manifest.layers[0].select("tree", "block", "n", "nodes").join(routes, ["tree", "block"])
    placed = claims.select("id", "tree", "position", "digest", "claimed", F.floor(F.col("position") / BLOCK_LEAVES).alias("block"))
    id_type = placed.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, digest string, subroot string, proof_sha256 string, folded_root string"
    folded = placed.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(_fold, schema)
    return folded.withColumn("verified", F.col("folded_root") == F.lit(manifest.root))
