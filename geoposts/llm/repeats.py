"""Remove long passages that an earlier document already has.

Every run of 50 words is an edge of a De Bruijn graph of word sequences.
Consecutive edges that share their least ten-word hash (their anchor) travel
as one path.  Where all documents continue an anchor in the same way, the path
does not branch: it is one row for each document, and joined and decided as a
whole.  Only the edges of branching anchors are compared one by one.

The fast hashes only bring passages together.  Whether two are equal is decided
by digests of the words themselves, taken at the source coordinates (document
and word position) of each, so an accidental match of hashes removes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoposts.llm.words import Words, mix, segment_sums, slices, split_words, text_buffers, window_hashes

EDGE_WORDS = 50
ANCHOR_WORDS = 10


def anchors(words: Words, size: int = EDGE_WORDS, anchor: int = ANCHOR_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Anchor of the edge that starts at each word, and whether the edge lies within one document."""
    hashes = words.hashes()
    least = mix(window_hashes(hashes, anchor))
    if len(hashes) < size:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    # Least value of a growing number of places, doubled until it spans an edge.
    span, held = size - anchor + 1, 1
    count = len(least) - span + 1
    while 2 * held <= span:
        least = np.minimum(least[:-held], least[held:])
        held *= 2
    least = np.minimum(least[:count], least[span - held : span - held + count])
    owner = words.owner()
    return least, owner[:count] == owner[size - 1 :]


def digests(words: Words, starts: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    """128-bit digests, as two numbers each, of the ``counts`` words from each of ``starts`` on."""
    data, offsets = text_buffers(words.text)
    # A space after each word keeps "ab c" and "a bc" apart.
    number = np.arange(len(words.text))
    spaced = np.full(len(data) + len(number), 0x20, np.uint8)
    spaced[np.arange(len(data)) + np.repeat(number, np.diff(offsets))] = data
    bounds = offsets.astype(np.int64) + np.arange(len(offsets))
    held = memoryview(spaced)
    pairs = zip(bounds[starts].tolist(), bounds[starts + counts].tolist(), strict=True)
    found = b"".join(blake2b(held[start:end], digest_size=16).digest() for start, end in pairs)
    return np.frombuffer(found, np.int64).reshape(-1, 2)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"))
        anchor, whole = anchors(words)
        if not whole.any():
            continue
        owner = words.owner()[: len(anchor)]
        first = whole.copy()
        first[1:] &= ~whole[:-1] | (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
        stop = ~whole
        stop[1:] |= first[1:]
        starts, stops = np.flatnonzero(first), np.append(np.flatnonzero(stop), len(anchor))
        ends = stops[np.searchsorted(stops, starts, side="right")]
        path = digests(words, starts, ends - starts + EDGE_WORDS - 1)
        yield pa.record_batch(
            {
                "anchor": anchor[starts].view(np.int64),
                "path": path[:, 0],
                "path_more": path[:, 1],
                "id": batch.column("id").take(pa.array(owner[starts])),
                "at": (starts - words.first[owner[starts]]).astype(np.int32),
                "n": (ends - starts).astype(np.int32),
            }
        )


def _branching_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        paths = batch.column("paths")
        chosen = pc.is_valid(paths)
        batch, paths = batch.filter(chosen), paths.filter(chosen)
        if not batch.num_rows:
            continue
        words = split_words(batch.column("text"))
        counts = pc.list_value_length(paths).to_numpy()
        held = paths.flatten()
        owner = np.repeat(np.arange(batch.num_rows), counts)
        at, n = held.field("at").to_numpy(), held.field("n").to_numpy()
        inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at, owner = np.repeat(at, n) + inner, np.repeat(owner, n)
        edge = digests(words, words.first[owner] + at, EDGE_WORDS)
        yield pa.record_batch(
            {
                "edge": edge[:, 0],
                "edge_more": edge[:, 1],
                "id": batch.column("id").take(pa.array(owner)),
                "at": at.astype(np.int32),
            }
        )


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Edges that also start in a document with a smaller id: ``id_col, repeats``.

    ``repeats`` lists runs of edges as ``at``, the word at which the first
    starts, and ``n``, their number.  Documents without any are left out, and
    so are repeats within one document.  Words are separated by white space
    and compared as they are.  Ids must be unique and not null; null and empty
    texts have no words.
    """
    held = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = held.schema["id"].dataType.simpleString()
    paths = held.select("id", "text").mapInArrow(_paths, f"anchor bigint, path bigint, path_more bigint, id {id_type}, at int, n int")
    branches = [F.min(half) != F.max(half) for half in ("path", "path_more")]
    met = (
        paths.groupBy("anchor")
        .agg(F.min("id").alias("low"), F.max("id").alias("high"), (branches[0] | branches[1]).alias("branches"))
        .where("low < high")
        .select("anchor", "low", "branches")
    )
    # One list for each document: paths known to repeat, and paths whose edges must be compared.
    shared = (
        paths.join(met, "anchor")
        .where(F.col("branches") | (F.col("id") > F.col("low")))
        .groupBy("id")
        .agg(
            F.collect_list(F.when(F.col("branches"), F.struct("at", "n"))).alias("paths"),
            F.collect_list(F.when(~F.col("branches"), F.struct("at", "n"))).alias("repeats"),
        )
    )
    branching = held.join(shared.select("id", "paths"), "id", "left")
    compared = branching.mapInArrow(_branching_edges, f"edge bigint, edge_more bigint, id {id_type}, at int")
    edge = ["edge", "edge_more"]
    lowest = compared.groupBy(*edge).agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    single = (
        compared.join(lowest, edge)
        .where("id > low")
        .groupBy("id")
        .agg(F.collect_list(F.struct("at", F.lit(1).alias("n"))).alias("repeats"))
    )
    found = shared.where(F.size("repeats") > 0).select("id", "repeats").unionByName(single)
    return found.withColumnRenamed("id", id_col)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the words inside any repeated edge: ``id_col, n_words, n_removed, text``.

    The words that stay are joined by one space.
    """
    held = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = held.schema["id"].dataType.simpleString()
    found = find_repeats(docs, id_col, text_col).withColumnRenamed(id_col, "id")
    lists = found.groupBy("id").agg(F.flatten(F.collect_list("repeats")).alias("repeats"))
    schema = f"id {id_type}, n_words bigint, n_removed bigint, text string"
    return held.join(lists, "id", "left").mapInArrow(_without, schema).withColumnRenamed("id", id_col)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"))
        lists = batch.column("repeats")
        counts = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
        held = lists.flatten()
        base = words.first[np.repeat(np.arange(batch.num_rows), counts)]
        at, n = held.field("at").to_numpy(), held.field("n").to_numpy()
        change = np.bincount(base + at, minlength=len(words.text) + 1)
        change -= np.bincount(base + at + n + EDGE_WORDS - 1, minlength=len(words.text) + 1)
        stays = np.cumsum(change[:-1]) == 0
        kept = segment_sums(stays, words.first)
        bounds = np.concatenate([[0], np.cumsum(kept)]).astype(np.int32)
        lines = pa.ListArray.from_arrays(pa.array(bounds), words.text.filter(pa.array(stays)))
        yield pa.record_batch(
            {
                "id": batch.column("id"),
                "n_words": np.diff(words.first),
                "n_removed": np.diff(words.first) - kept,
                "text": pc.binary_join(lines, " "),
            }
        )
