"""Token ids in files of fixed-width bit fields, for training jobs that read at random.

A file holds the ids of many documents in a row, each in the fewest bits that
the vocabulary needs, in blocks of a fixed number of ids.  Behind the blocks
follow the offset of each block, each document's id and where its ids end,
and a trailer of fixed size that says where these tables lie.  Any run of ids
is found from the block offsets and unpacked with numpy.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoposts.llm.part_files import read_parts, write_parts
from geoposts.llm.tokenizing import ENCODED_BYTES, encoder, read_tokenizer, vocabulary_size
from geoposts.llm.words import gather, slices

BLOCK_IDS = 1 << 16
# Ids that a reader unpacks at once.
READ_IDS = 1 << 21
_MAGIC = b"PACKIDS1"
# Magic, bits of an id, ids of a block, number of ids, documents and blocks, offset of the tables.
_TRAILER = struct.Struct("<8sIIQQQQ")


def bits_for(vocabulary: int) -> int:
    """Fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` as bit fields, lowest bit first; the last byte is filled with zeros."""
    if bits % 8 == 0:
        return ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, : bits // 8].tobytes()
    fields = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(fields.astype(np.uint8).reshape(-1), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of bit fields written by ``pack``."""
    held = np.frombuffer(data, np.uint8)
    if bits % 8 == 0:
        ids = np.zeros((count, 4), np.uint8)
        ids[:, : bits // 8] = held[: count * bits // 8].reshape(count, -1)
        return ids.view("<u4").reshape(-1)
    fields = np.unpackbits(held, count=count * bits, bitorder="little").reshape(count, bits)
    return (fields.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


class PackedWriter:
    """Writes documents one after another; memory holds one block and two numbers a document."""

    def __init__(self, out: BinaryIO, bits: int):
        self._out, self._bits = out, bits
        self._left = np.zeros(0, np.uint32)
        self._docs: list[np.ndarray] = []
        self._sizes: list[np.ndarray] = []
        self._blocks: list[int] = []
        self._at = 0

    def add(self, docs: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        self._docs.append(docs)
        self._sizes.append(sizes)
        ids = np.concatenate([self._left, ids])
        whole = len(ids) - len(ids) % BLOCK_IDS
        for at in range(0, whole, BLOCK_IDS):
            self._write_block(ids[at : at + BLOCK_IDS])
        self._left = ids[whole:]

    def _write_block(self, ids: np.ndarray) -> None:
        self._blocks.append(self._at)
        data = pack(ids, self._bits)
        self._out.write(data)
        self._at += len(data)

    def finish(self) -> dict[str, int]:
        if len(self._left):
            self._write_block(self._left)
        docs = np.concatenate([np.zeros(0, np.int64), *self._docs])
        ends = np.cumsum(np.concatenate([np.zeros(0, np.int64), *self._sizes]))
        total = int(ends[-1]) if len(ends) else 0
        for table in (self._blocks, docs, ends):
            self._out.write(np.asarray(table, "<i8").tobytes())
        self._out.write(_TRAILER.pack(_MAGIC, self._bits, BLOCK_IDS, total, len(docs), len(self._blocks), self._at))
        return {"n_docs": len(docs), "n_ids": total}


class PackedFile:
    """Random access to one file: ``docs`` and ``ends`` per document, ``read`` for any run of ids."""

    def __init__(self, system: fs.FileSystem, path: str):
        self._file = system.open_input_file(path)
        size = self._file.size()
        trailer = self._file.read_at(_TRAILER.size, size - _TRAILER.size)
        magic, self._bits, self._block, self.n_ids, n_docs, n_blocks, tables = _TRAILER.unpack(trailer)
        if magic != _MAGIC:
            raise ValueError(f"not a file of packed ids: {path}")
        held = np.frombuffer(self._file.read_at(8 * (n_blocks + 2 * n_docs), tables), "<i8")
        self._blocks = np.append(held[:n_blocks], tables)
        self.docs, self.ends = held[n_blocks : n_blocks + n_docs], held[n_blocks + n_docs :]

    def read(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` of the file, from the blocks that hold them."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = start // self._block, (end - 1) // self._block
        at = int(self._blocks[first])
        data = self._file.read_at(int(self._blocks[last + 1]) - at, at)
        # Only a file's last block may be short, so the fields of whole blocks follow each other without a gap.
        count = min((last + 1) * self._block, self.n_ids) - first * self._block
        return unpack(data, self._bits, count)[start - first * self._block : end - first * self._block]

    def document(self, number: int) -> np.ndarray:
        """Ids of the document at this place of the file."""
        return self.read(int(self.ends[number - 1]) if number else 0, int(self.ends[number]))


def write_packed(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int | None = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> list[dict]:
    """Encode every whole text and write the ids to ``folder`` in ascending order of ``id_col``.

    ``end_id`` follows the ids of each document (None: nothing).  A null or
    empty text has no other ids.  Rows that share an id lie in the order of
    their texts.  Rows without an id are an error, since no reader could name
    them.  An empty table gives an empty list of files.
    """
    tokenizer = read_tokenizer(tokenizer_file)
    bits = bits_for(max(vocabulary_size(tokenizer), (end_id or 0) + 1))
    ending = np.array([] if end_id is None else [end_id], np.uint32)

    def write(batches: Iterator[pa.RecordBatch], out: BinaryIO) -> dict[str, int]:
        model, writer = encoder(*tokenizer), PackedWriter(out, bits)
        for batch in slices(batches, "text", ENCODED_BYTES):
            ids, first = model.encode(batch.column("text"))
            # The end id stands behind all others, and each document takes it from there.
            starts = np.stack([first[:-1], np.full(batch.num_rows, len(ids))], axis=1).reshape(-1)
            sizes = np.stack([np.diff(first), np.full(batch.num_rows, len(ending))], axis=1)
            joined = gather(np.concatenate([ids, ending]), starts, sizes.reshape(-1))
            writer.add(batch.column("id").to_numpy(), joined, sizes.sum(axis=1))
        return writer.finish()

    ordered = (
        docs.select(
            F.coalesce(F.col(id_col).cast("bigint"), F.raise_error(F.lit("a document has no id")).cast("bigint")).alias(
                "id"
            ),
            F.col(text_col).alias("text"),
        )
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    return write_parts(ordered, folder, ".ids", write)


def read_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before, over all files; ``ids``
    are little-endian unsigned 32-bit integers.
    """

    def read(system: fs.FileSystem, path: str, entry: dict) -> Iterator[pa.RecordBatch]:
        held = PackedFile(system, path)
        bounds = np.concatenate([[0], held.ends])
        first = 0
        while first < len(held.docs):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + READ_IDS, side="right")) - 1)
            last = min(last, len(held.docs))
            data = held.read(int(bounds[first]), int(bounds[last])).astype("<u4")
            offsets = ((bounds[first : last + 1] - bounds[first]) * 4).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": held.docs[first:last],
                    "start": bounds[first:last] + entry["before"].get("n_ids", 0),
                    "n_tokens": np.diff(bounds[first : last + 1]),
                    "ids": pa.Array.from_buffers(
                        pa.binary(), last - first, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
                    ),
                }
            )
            first = last

    return read_parts(spark, folder, read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
