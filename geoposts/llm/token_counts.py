"""Token counts of whole texts, for budgets and length limits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoposts.llm.tokenizing import ENCODED_BYTES, encoder, read_tokenizer
from geoposts.llm.words import slices


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of each text: ``id_col, n_bytes, n_tokens``.

    Arrow batches are cut to about equal bytes, long texts are cut at white
    space where the tokenizer splits anyway, and only lengths leave the
    Python workers.  A null or empty text has 0 bytes and 0 tokens.  Repeated
    ids give a row each.  Other columns are not read.
    """
    tokenizer = read_tokenizer(tokenizer_file)
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = chosen.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(*tokenizer)
        for batch in slices(batches, "text", ENCODED_BYTES):
            yield pa.record_batch(
                {"id": batch.column("id"), "n_tokens": model.count(batch.column("text")).astype(np.int64)}
                | {"n_bytes": _byte_lengths(batch.column("text"))}
            ).select(["id", "n_bytes", "n_tokens"])

    return chosen.mapInArrow(count, f"id {id_type}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_col)


def _byte_lengths(texts: pa.Array) -> pa.Array:
    return pc.binary_length(texts).fill_null(0).cast(pa.int64())
