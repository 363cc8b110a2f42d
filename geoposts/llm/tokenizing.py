"""Encode texts with a public tokenizer file, each distinct piece of text once.

A byte-level BPE splits a text before it merges bytes, and a cut in front of
white space that follows a visible character never changes that split.  Texts
are therefore cut there, and the library encodes only the distinct pieces.
Tokenizers that may join text across white space get whole texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa

from geoposts.llm.words import gather, segment_sums, text_buffers

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# Pieces that a Python worker remembers, and the characters of the longest of them: about 50 MB.  Others are encoded
# again when they return.
REMEMBERED_PIECES, REMEMBERED_CHARACTERS = 200_000, 32

# Bytes of text encoded at once: the more, the fewer pieces are new.
ENCODED_BYTES = 12_000_000
_ENCODED_PIECES = 10_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
# First bytes of two-byte characters none of which is white space.
_LETTER_LEAD = np.zeros(256, bool)
_LETTER_LEAD[0xC3:0xE0] = True
_TRAIL = np.zeros(256, bool)
_TRAIL[0x80:0xC0] = True


def read_tokenizer(path: str) -> tuple[str, bytes]:
    """Kind and content of a tokenizer file, to be sent to the tasks."""
    return Path(path).suffix, Path(path).read_bytes()


def vocabulary_size(tokenizer: tuple[str, bytes]) -> int:
    return encoder(*tokenizer).size


def cut_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pieces of all texts, and the number of each text's first piece."""
    data, offsets = text_buffers(texts)
    cuts = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        before = _VISIBLE[data[:-1]]
        before[1:] |= _TRAIL[data[1:-1]] & _LETTER_LEAD[data[:-2]]
        cuts[1:-1] = _SPACE[data[1:]] & before
    cuts[offsets] = True
    bounds = np.flatnonzero(cuts).astype(np.int32)
    pieces = pa.Array.from_buffers(
        pa.string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]
    )
    return pieces, np.searchsorted(bounds, offsets)


def load_model(kind: str, content: bytes) -> tuple[Callable[[list[str]], list[list[int]]], int, bool]:
    """Encoding function of a tokenizer file, its number of ids, and whether it splits at white space."""
    if kind == ".json":
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(content.decode())
        model.no_truncation()
        model.no_padding()
        held = json.loads(content)
        split = held.get("pre_tokenizer") or {}
        cuts = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]

        def encode(texts: list[str]) -> list[list[int]]:
            return [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]

        return encode, model.get_vocab_size(with_added_tokens=True), cuts and not held.get("normalizer")
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=content)
        return lambda texts: pieces.encode(texts, num_threads=1), pieces.vocab_size(), False
    raise ValueError(f"unknown kind of tokenizer file: {kind}")


@lru_cache(maxsize=2)
def encoder(kind: str, content: bytes) -> PieceEncoder:
    """The encoder of a tokenizer file; a Python worker keeps it for its later tasks."""
    return PieceEncoder(kind, content)


class PieceEncoder:
    """Counts or lists the token ids of texts; special strings inside texts as the library has them.

    It remembers a bounded number of short pieces.
    """

    def __init__(self, kind: str, content: bytes):
        self._encode, self.size, self._cuts = load_model(kind, content)
        self._known: dict[str, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of each piece in the tables that follow, first pieces, ids, starts, lengths."""
        if self._cuts:
            pieces, first = cut_pieces(texts)
        else:
            pieces, first = texts.fill_null(""), np.arange(len(texts) + 1)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        slots = np.fromiter(map(self._known.get, distinct, repeat(-1)), np.int64, len(distinct))
        ids, starts, lengths = self._ids, self._starts, self._lengths
        if (new := np.flatnonzero(slots < 0)).size:
            # Pieces to remember come first.
            new = new[np.argsort([len(distinct[i]) > REMEMBERED_CHARACTERS for i in new], kind="stable")]
            texts_new = [distinct[i] for i in new]
            flat, sizes = self._encode_all(texts_new)
            slots[new] = np.arange(len(starts), len(starts) + len(new))
            starts = np.concatenate([starts, len(ids) + np.cumsum(sizes) - sizes])
            ids, lengths = np.concatenate([ids, flat]), np.concatenate([lengths, sizes])
            kept = sum(len(text) <= REMEMBERED_CHARACTERS for text in texts_new)
            kept = min(kept, REMEMBERED_PIECES - len(self._starts))
            if self._cuts and kept:
                self._known.update(zip(texts_new[:kept], slots[new[:kept]].tolist(), strict=True))
                held, end = len(self._starts) + kept, len(self._ids) + int(sizes[:kept].sum())
                self._ids, self._starts, self._lengths = ids[:end].copy(), starts[:held].copy(), lengths[:held].copy()
        return slots[coded.indices.to_numpy()] if len(coded) else slots, first, ids, starts, lengths

    def _encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and how many each has; few of the library's large results live at once."""
        ids, sizes = [], []
        for at in range(0, len(texts), _ENCODED_PIECES):
            encoded = self._encode(texts[at : at + _ENCODED_PIECES])
            sizes.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes[-1].sum())))
        return np.concatenate(ids), np.concatenate(sizes)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        slots, first, _, _, lengths = self._pieces(texts)
        return segment_sums(lengths[slots], first)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the position of each text's first id."""
        slots, first, ids, starts, lengths = self._pieces(texts)
        sizes = lengths[slots]
        return gather(ids, starts[slots], sizes), np.concatenate([[0], np.cumsum(segment_sums(sizes, first))])
