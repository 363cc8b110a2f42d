"""Find passages of benchmark items in documents.

Wu and Manber's search for many patterns, over words instead of characters.
A window is ten consecutive words of an item.  A table says for each block of
three words how far the search may move on because no window can end sooner.
Only where a window may end are its words hashed and looked up, and the words
themselves then confirm the occurrence.  All documents of a batch move on
together, so each step is one numpy operation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoposts.llm.words import ALPHANUMERIC, Words, mix, segment_sums, slices, split_words, window_hashes
from geoposts.operators.ranking import materialize

WINDOW_WORDS = 10
BLOCK_WORDS = 3
# Text of items that one pass searches for; the tables of a pass go to every task.
ITEM_BYTES = 16_000_000
# Long documents are searched in stretches of this many words at once.
STRETCH = 256
_RESULT = "n_words bigint, spans array<struct<start:int,end:int>>, items array<string>"


@dataclass
class Patterns:
    """Windows of one length: shifts by hashed block, and where the windows lie in the words of all items.

    ``hashes`` is sorted; ``starts`` has the first word of each window, and
    ``items`` its item.  The windows' words are read from ``text``, so a word
    of an item takes few bytes here, however many windows it is in.
    """

    size: int
    shifts: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    text: pa.Array
    ids: pa.Array

    @property
    def block(self) -> int:
        return min(self.size, BLOCK_WORDS)

    def spelled(self, hashed: int) -> list[tuple[pa.Array, set[str]]]:
        """The different windows with this hash, and the items that have each of them."""
        first, last = (int(np.searchsorted(self.hashes, hashed, side)) for side in ("left", "right"))
        found: list[tuple[pa.Array, set[str]]] = []
        for start, item in zip(self.starts[first:last].tolist(), self.items[first:last].tolist(), strict=True):
            window = self.text.slice(start, self.size)
            items = next((known for other, known in found if other.equals(window)), None)
            if items is None:
                found.append((window, items := set()))
            items.add(self.ids[item].as_py())
        return found


def build_patterns(items: list[tuple[str, str | None]], window: int = WINDOW_WORDS) -> list[Patterns]:
    """Search tables of items given as (id, text), one for each length of window."""
    texts = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, lower=True)
    hashes, ids = texts.hashes(), pa.array([item for item, _ in items], pa.string())
    lengths = np.diff(texts.first)
    sizes = np.minimum(lengths, window)
    found = []
    for size in np.unique(sizes[sizes > 0]).tolist():
        own = np.flatnonzero(sizes == size)
        counts = lengths[own] - size + 1
        item = np.repeat(own, counts).astype(np.int32)
        at = np.arange(counts.sum()) + np.repeat(texts.first[:-1][own] - np.cumsum(counts) + counts, counts)
        block = min(size, BLOCK_WORDS)
        most = size - block + 1
        shifts = np.full(1 << max(16, (8 * len(at)).bit_length()), min(most, 255), np.uint8)
        blocks = _slots(window_hashes(hashes, block), len(shifts))
        for before in range(min(most, 255) - 1, -1, -1):
            shifts[blocks[at + size - block - before]] = before
        whole = window_hashes(hashes, size)[at]
        order = np.argsort(whole)
        found.append(Patterns(size, shifts, whole[order], at[order], item[order], texts.text, ids))
    return found


def _slots(hashes: np.ndarray, size: int) -> np.ndarray:
    return (mix(hashes) & np.uint64(size - 1)).astype(np.int64)


def search(words: Words, hashes: np.ndarray, patterns: Patterns) -> Iterator[tuple[int, set[str]]]:
    """First word of each occurrence of a window, and the items that have it."""
    size, block = patterns.size, patterns.block
    lengths = np.diff(words.first)
    ends = np.maximum(lengths - size + 1, 0)
    counts = -(-ends // STRETCH)
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(words.first[:-1], counts) + inner * STRETCH + size - 1
    stop = np.minimum(at + STRETCH, np.repeat(words.first[1:], counts))
    slots = _slots(window_hashes(hashes, block), len(patterns.shifts))
    known: dict[int, list[tuple[pa.Array, set[str]]]] = {}
    while len(at):
        shift = patterns.shifts[slots[at - block + 1]]
        maybe = at[shift == 0] - size + 1
        if len(maybe):
            whole = np.zeros(len(maybe), np.uint64)
            for j in range(size):
                whole = _extend(whole, hashes[maybe + j])
            place = np.minimum(np.searchsorted(patterns.hashes, whole), len(patterns.hashes) - 1)
            for i in np.flatnonzero(patterns.hashes[place] == whole):
                start, hashed = int(maybe[i]), int(whole[i])
                if hashed not in known:
                    known[hashed] = patterns.spelled(whole[i])
                found = words.text.slice(start, size)
                for window, items in known[hashed]:
                    if window.equals(found):
                        yield start, items
        at = at + np.maximum(shift, 1)
        going = at < stop
        at, stop = at[going], stop[going]


def _extend(hashed: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a window with one more word, as ``window_hashes`` has it."""
    return hashed * np.uint64(0x9E3779B97F4A7C15) + word


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where items occur in each document: ``id_col, n_words, spans, items``.

    ``items`` has the columns ``item_id`` and ``text``.  Words are runs of
    digits, letters and characters beyond ASCII, with A-Z in lower case.  An
    item of fewer than ten words is one window, one without words is never
    found.  ``spans`` are the runs of document words inside any occurrence,
    ``items`` the sorted ids of the items with an occurring window.  A null
    text has no words; repeated ids give a row each.

    Items of any number are searched in passes of ``ITEM_BYTES`` of text over
    the same rows, without a shuffle.  A pass is stored before the next one
    begins, so memory does not grow with the number of items.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    found = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    for number, block in enumerate(_item_blocks(items)):
        before = materialize(found) if number else found
        found = before.mapInArrow(_search_pass(build_patterns(block)), f"id {id_type}, text string, {_RESULT}")
    return found.drop("text").withColumnRenamed("id", id_col)


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[str, str | None]]]:
    block, size = [], 0
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text")
    for row in rows.toLocalIterator():
        block.append((row["id"], row["text"]))
        size += len(row["text"] or "")
        if size > ITEM_BYTES:
            yield block
            block, size = [], 0
    yield block


def _search_pass(tables: list[Patterns]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
            hashes = words.hashes()
            edges = np.zeros(len(words.text) + 1, np.int32)
            items = [set(known) for known in batch.column("items").to_pylist()]
            for doc, spans in enumerate(batch.column("spans").to_pylist()):
                for span in spans:
                    edges[words.first[doc] + span["start"]] += 1
                    edges[words.first[doc] + span["end"]] -= 1
            for patterns in tables:
                for start, found in search(words, hashes, patterns):
                    edges[start] += 1
                    edges[start + patterns.size] -= 1
                    items[int(np.searchsorted(words.first, start, side="right")) - 1] |= found
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "text": batch.column("text"),
                    "n_words": np.diff(words.first),
                    "spans": _spans(np.cumsum(edges[:-1]) > 0, words.first),
                    "items": pa.array([sorted(found) for found in items], pa.list_(pa.string())),
                }
            )

    return scan


def _spans(hit: np.ndarray, first: np.ndarray) -> pa.Array:
    """Runs of flagged words in each document, counted from its first word."""
    starts, ends = hit.copy(), hit.copy()
    starts[1:] &= ~hit[:-1]
    ends[:-1] &= ~hit[1:]
    filled = np.diff(first) > 0
    starts[first[:-1][filled]] = hit[first[:-1][filled]]
    ends[first[1:][filled] - 1] = hit[first[1:][filled] - 1]
    base = np.repeat(first[:-1], segment_sums(starts, first))
    runs = pa.StructArray.from_arrays(
        [
            pa.array((np.flatnonzero(starts) - base).astype(np.int32)),
            pa.array((np.flatnonzero(ends) + 1 - base).astype(np.int32)),
        ],
        ["start", "end"],
    )
    offsets = np.concatenate([[0], np.cumsum(segment_sums(starts, first))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), runs)
