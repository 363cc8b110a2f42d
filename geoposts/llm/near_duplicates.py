"""Group documents whose texts are nearly the same.

A document is a weighted set: its runs of five words, each weighing as often
as it occurs.  DartMinHash throws darts at these weights.  The place and time
of every dart follow from a hash of the element, so equal elements get equal
darts.  Each coordinate of the signature keeps its earliest dart, and two
documents keep the same one with a probability equal to their weighted Jaccard
similarity.  Documents that agree in a band of coordinates are compared in
full, and those alike enough are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoposts.llm.components import connected_components
from geoposts.llm.words import NON_SPACE, mix, segment_sums, slices, split_words, window_hashes
from geoposts.operators.lookups import look_up
from geoposts.operators.ranking import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 6
# Documents that share a bucket get a finer signature.  Pairs that agree in so large a part of it are compared in
# full; this is more than three deviations below the similarity.
FINE_SIZE, ESTIMATED = 600, 0.74
# Rows of a bucket that are joined to trees together, and rows of one that meet as many others at once.
TREE_ROWS, BLOCK_ROWS = 256, 2048
# Pairs compared at once.
_PAIRS = 256
_STEP = np.uint64(0x9E3779B97F4A7C15)


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit cells of all documents' weighted shingles, and each document's first cell.

    An element of weight w has w cells, numbered in its hash.  Words are
    separated by white space, with A-Z in lower case.  A text of one to four
    words has all of them as its only shingle.
    """
    words = split_words(texts, NON_SPACE, lower=True)
    hashes, sizes = words.hashes(), np.diff(words.first)
    owner = words.owner()
    shingles = window_hashes(hashes, SHINGLE_WORDS)
    within = owner[: len(shingles)] == owner[SHINGLE_WORDS - 1 :][: len(shingles)]
    shingles, owner = shingles[within], owner[: len(within)][within]
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    whole = np.zeros(len(short), np.uint64)
    for i in range(SHINGLE_WORDS - 1):
        more = sizes[short] > i
        whole[more] = mix(whole[more] + hashes[words.first[short[more]] + i] + _STEP)
    shingles, owner = np.concatenate([shingles, whole]), np.concatenate([owner, short])
    order = np.lexsort([shingles, owner])
    shingles, owner = shingles[order], owner[order]
    starts = np.ones(len(shingles), bool)
    starts[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(starts)
    occurrence = np.arange(len(shingles)) - np.repeat(first, np.diff(np.append(first, len(shingles))))
    return mix(shingles + occurrence.astype(np.uint64) * _STEP), np.searchsorted(owner, np.arange(len(sizes) + 1))


def dart_signatures(cells: np.ndarray, first: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Time of the earliest dart in each coordinate, a row for each document; infinite where there are no cells.

    Darts hit a cell at random times.  The larger a document, the sooner its
    coordinates have all been hit, so a document's darts are followed only up
    to a time that falls with its weight, and up to twice that time again
    while a coordinate is empty.
    """
    weights = np.diff(first)
    earliest = np.full((len(weights), size), np.inf)
    limit = size * (np.log(size) + 2) / np.maximum(weights, 1)
    todo = np.flatnonzero(weights > 0)
    while len(todo):
        document = np.repeat(todo, weights[todo])
        own = cells[np.arange(len(document)) + np.repeat(first[todo] - np.cumsum(weights[todo]) + weights[todo], weights[todo])]
        time = np.zeros(len(own))
        while len(own):
            own = mix(own + _STEP)
            time = time - np.log(((own >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            going = time < limit[document]
            own, time, document = own[going], time[going], document[going]
            coordinate = (mix(own ^ _STEP) % np.uint64(size)).astype(np.int64)
            np.minimum.at(earliest.reshape(-1), document * size + coordinate, time)
        todo = todo[np.isinf(earliest[todo]).any(axis=1)]
        limit[todo] *= 2
    return earliest


def band_keys(signatures: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One hash for each band of coordinates.

    Times are rounded first: processors may differ in the last digit of a logarithm.
    """
    held = signatures.astype(np.float32).view(np.uint32).astype(np.uint64).reshape(len(signatures), -1, rows)
    keys = np.broadcast_to(np.arange(held.shape[1], dtype=np.uint64), held.shape[:2])
    for i in range(rows):
        keys = mix(keys * _STEP + held[:, :, i])
    return keys


def sketch(signatures: np.ndarray) -> np.ndarray:
    """One byte for each coordinate: enough to estimate a similarity, not to find equals."""
    return (mix(signatures.astype(np.float32).view(np.uint32).astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        cells, first = weighted_shingles(batch.column("text"))
        chosen = np.flatnonzero(np.diff(first) > 0)
        signatures = dart_signatures(cells, first)[chosen]
        keys = band_keys(signatures).view(np.int64)
        bounds = (np.arange(len(chosen) + 1) * BANDS).astype(np.int32)
        batch = batch.take(pa.array(chosen))
        bands = pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.reshape(-1)))
        yield pa.record_batch({"id": batch.column("id"), "copy": batch.column("copy"), "bands": bands})


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of sets, given as lists of distinct cells; 0 for two empty sets."""
    sizes_a, sizes_b = pc.list_value_length(left).to_numpy(), pc.list_value_length(right).to_numpy()
    pairs = np.arange(len(left), dtype=np.int64) << 32
    a = left.flatten().to_numpy().view(np.uint32) + np.repeat(pairs, sizes_a)
    b = right.flatten().to_numpy().view(np.uint32) + np.repeat(pairs, sizes_b)
    common = segment_sums(np.isin(a, b), np.concatenate([[0], np.cumsum(sizes_a)]))
    return common / np.maximum(sizes_a + sizes_b - common, 1)


def _cell_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as lists of cells, with a fine sketch; half of a hash tells the cells of two texts apart."""
    for batch in slices(batches, "text"):
        cells, first = weighted_shingles(batch.column("text"))
        held = pa.array((cells >> np.uint64(32)).astype(np.uint32).view(np.int32))
        sketches = sketch(dart_signatures(cells, first, FINE_SIZE))
        yield pa.record_batch(
            {"id": batch.column("id"), "cells": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), held)}
            | {"sketch": pa.array([row.tobytes() for row in sketches], pa.binary())}
        )


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _PAIRS):
            pairs = batch.slice(at, _PAIRS)
            alike = similarities(pairs.column("cells_a"), pairs.column("cells_b")) >= SIMILARITY
            yield pairs.select(["a", "b"]).filter(pa.array(alike))


def _sketches(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, FINE_SIZE)


def _bands(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, BANDS)


def _strongest_links(bucket: pa.Table) -> pa.Table:
    """Links that join a block's likely pairs into trees, by the most similar signatures first (Prim's algorithm)."""
    sketches = _sketches(bucket["sketch"])
    count = len(sketches)
    best, nearest = np.full(count, -1.0), np.zeros(count, np.int64)
    outside = np.ones(count, bool)
    left, right = [], []
    at = 0
    for _ in range(count - 1):
        outside[at] = False
        share = (sketches == sketches[at]).mean(axis=1)
        closer = share > best
        best[closer], nearest[closer] = share[closer], at
        at = int(np.argmax(np.where(outside, best, -2.0)))
        if best[at] >= ESTIMATED:
            left.append(at)
            right.append(nearest[at])
    return _pairs(bucket["id"], bucket["id"], np.array(left, np.int64), np.array(right, np.int64))


def _pairs(left: pa.ChunkedArray, right: pa.ChunkedArray, a: np.ndarray, b: np.ndarray) -> pa.Table:
    return pa.table({"a": left.take(pa.array(a)), "b": right.take(pa.array(b))})


def _links_between(block: pa.Table) -> pa.Table:
    """Likely pairs of a row that seeks partners and one of another class, in the first band that they share."""
    seeks = block["seeks"].to_numpy()
    seekers, others = block.filter(pa.array(seeks)), block.filter(pa.array(~seeks))
    one, two = _sketches(seekers["sketch"]), _sketches(others["sketch"])
    classes = others["component"].to_numpy()
    if not len(one) or not len(two):
        return _pairs(seekers["id"], others["id"], np.zeros(0, np.int64), np.zeros(0, np.int64))
    own_bands, bands = _bands(seekers["bands"]), _bands(others["bands"])
    number = int(np.flatnonzero((own_bands == block["band"][0].as_py()).all(axis=0))[0])
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, own in enumerate(seekers["component"].to_numpy()):
        found = np.flatnonzero(classes != own)
        found = found[~(bands[found, :number] == own_bands[i, :number]).any(axis=1)]
        found = found[(two[found] == one[i]).mean(axis=1) >= ESTIMATED]
        left.append(np.full(len(found), i))
        right.append(found)
    return _pairs(seekers["id"], others["id"], np.concatenate(left), np.concatenate(right))


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose texts are alike."""
    id_type = sets.schema["id"].dataType.simpleString()
    ordered = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    one, two = (sets.select(F.col("id").alias(x), F.col("cells").alias(f"cells_{x}")) for x in "ab")
    held = ordered.join(one, "a").join(two, "b")
    return materialize(held.select("a", "b", "cells_a", "cells_b").mapInArrow(_alike, f"a {id_type}, b {id_type}"))


def duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class of every document: ``id_col, class_id``, the smallest id of its class.

    A class is connected by pairs of a similarity of 0.8 or more.  Equal texts
    are one node of this graph.  Documents that agree in a band share a
    bucket.  First, each bucket is joined by its strongest links, judged by
    signatures and confirmed on the full sets.  Buckets that still hold
    several classes then compare every signature outside their largest class
    with all of other classes, and likely pairs are confirmed in the same way.
    Signatures meet inside tasks, in blocks of a fixed size, so that only
    likely pairs become rows.

    Null texts and texts without words are classes of their own.  Ids must be
    unique and not null.
    """
    held = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = held.schema["id"].dataType.simpleString()
    signed = materialize(
        held.select("id", "text", F.xxhash64("text").alias("copy")).mapInArrow(
            _signed, f"id {id_type}, copy bigint, bands array<bigint>"
        )
    )
    copies = signed.select("id", "copy", F.col("bands")[0].alias("band"))
    firsts = materialize(copies.groupBy("copy", "band").agg(F.min("id").alias("node"), F.count("*").alias("n")))
    distinct = signed.join(firsts.select(F.col("node").alias("id")), "id", "left_semi")
    buckets = distinct.select("id", F.explode("bands").alias("band"))
    sizes = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(buckets.join(sizes, "band"))
    members = shared.select("id").distinct()
    sets = materialize(
        held.join(members, "id", "left_semi").mapInArrow(_cell_sets, f"id {id_type}, cells array<int>, sketch binary")
    )
    pair_type = f"a {id_type}, b {id_type}"
    sketches = sets.select("id", "sketch")
    # Blocks are dealt anew in each band, so that the trees of a large bucket's blocks meet.
    block = F.pmod(F.xxhash64("id", "band"), F.ceil(F.col("n") / TREE_ROWS)).alias("block")
    blocks = shared.select("id", "band", block).join(sketches, "id").groupBy("band", "block")
    links = _compare(blocks.applyInArrow(_strongest_links, pair_type), sets)
    known = sketches.join(signed.select("id", "bands"), "id")
    joined = connected_components(links)
    between = _unlinked(shared, joined).join(known, "id").groupBy("band", "row", "column")
    links = _compare(between.applyInArrow(_links_between, pair_type), sets)
    # One text may have very many copies, so they do not all go where their text does.
    grouped = firsts.join(_join_classes(joined, links), "node", "left").select(
        "copy", "band", "n", F.coalesce("component", "node").alias("class_id")
    )
    classes = look_up(copies, materialize(grouped), ["copy", "band"], "n", ["id"])
    return (
        held.select("id")
        .join(classes.select("id", "class_id"), "id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))
    )


def _join_classes(joined: DataFrame, links: DataFrame) -> DataFrame:
    """Classes ``node, component`` after further links; many links between two classes count as one."""
    for end in "ab":
        own = joined.select(F.col("node").alias(end), F.col("component").alias("of"))
        links = links.join(own, end, "left").withColumn(end, F.coalesce("of", end)).drop("of")
    merged = connected_components(links.distinct())
    sizes = joined.groupBy("component").agg(F.count("*").alias("n"))
    moved = merged.select(F.col("node").alias("component"), F.col("component").alias("into")).join(sizes, "component", "left")
    found = look_up(joined, materialize(moved.fillna(0, ["n"])), ["component"], "n", ["node"])
    alone = merged.join(joined.select("node"), "node", "left_anti").select("node", "component")
    return found.select("node", F.coalesce("into", "component").alias("component")).unionByName(alone)


def _unlinked(shared: DataFrame, grouped: DataFrame) -> DataFrame:
    """Rows of the buckets that hold several classes, dealt into blocks.

    Each row outside the largest class of its bucket seeks partners among all
    rows of the bucket: seekers lie in the rows of a grid, all in its columns.
    """
    placed = materialize(
        shared.join(grouped.withColumnRenamed("node", "id"), "id", "left").withColumn(
            "component", F.coalesce("component", "id")
        )
    )
    classes = placed.groupBy("band", "component").agg(F.count("*").alias("size"))
    mixed = (
        classes.groupBy("band")
        .agg(F.max(F.struct("size", "component")).alias("largest"), F.count("*").alias("classes"))
        .where("classes > 1")
        .select("band", "largest")
    )
    rows = placed.join(mixed, "band").select(
        "id",
        "band",
        "component",
        (F.col("component") != F.col("largest.component")).alias("outside"),
        F.ceil((F.col("n") - F.col("largest.size")) / BLOCK_ROWS).cast("int").alias("height"),
        F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("width"),
    )
    own_row = F.pmod(F.xxhash64("id"), "height").cast("int")
    own_column = F.pmod(F.xxhash64("id"), "width").cast("int")
    every = {name: F.explode(F.sequence(F.lit(0), F.col(name) - 1)) for name in ("height", "width")}
    seekers = rows.where("outside").select(
        "id", "band", "component", F.lit(True).alias("seeks"), own_row.alias("row"), every["width"].alias("column")
    )
    others = rows.select(
        "id", "band", "component", F.lit(False).alias("seeks"), every["height"].alias("row"), own_column.alias("column")
    )
    return seekers.union(others)
