"""Group documents whose texts are the same, by merging sorted runs of digests.

Each partition turns its texts into digests, sorts them and merges equal ones
into one entry: the digest, its smallest id and how often it occurs.  The runs
are then merged in rounds.  In a round, groups of ``FAN_IN`` runs exchange
entries so that each of them gets one share of the digests, and merge what
they receive.  After the last round all entries of a digest are one.

A text that a third of all documents have is one entry per run from the start,
so no task ever gets more than a fair share of the digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoposts.operators.ranking import materialize

# Runs that exchange entries in one round.
FAN_IN = 32
# Documents for each run of the last round.
RUN_ROWS = 1_000_000
# Groups with more than this share of all documents reach them by a broadcast; there are at most as many as its inverse.
LARGE_SHARE = 0.001


def single_spaced(text: Column) -> Column:
    """The text with each run of spaces, tabs and line ends as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbours with an equal digest and check; the first of them has the smallest id."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        new = np.ones(rows.num_rows, bool)
        if rows.num_rows > 1:
            differs = [pc.not_equal(rows[c].slice(1), rows[c].slice(0, rows.num_rows - 1)) for c in ("digest", "check")]
            new[1:] = pc.or_(*differs).to_numpy()
        firsts = np.flatnonzero(new)
        at, sums = rows.schema.get_field_index("n"), pa.array(np.add.reduceat(rows["n"].to_numpy(), firsts))
        merged = rows.take(pa.array(firsts)).set_column(at, rows.schema.field(at), sums)
        whole = merged.combine_chunks().to_batches()[0]
        yield whole.slice(0, whole.num_rows - 1)
        held = whole.slice(whole.num_rows - 1)
    if held is not None:
        yield held


def merge_runs(entries: DataFrame, total: int, run_rows: int = RUN_ROWS) -> DataFrame:
    """One entry for each distinct digest, from entries ``digest, check, first_id, n`` in any partitions."""
    order = ["digest", "check", F.asc_nulls_last("first_id")]
    runs = entries.sortWithinPartitions(*order).mapInArrow(merge_sorted, entries.schema)
    rounds = 1
    while FAN_IN**rounds * run_rows < total:
        rounds += 1
    places = FAN_IN**rounds
    share = F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("bigint") % places
    place = F.spark_partition_id().cast("bigint") % places
    for number in range(rounds):
        # A run's number has one digit for each round; an entry moves to the run with its own digit there.
        unit = FAN_IN**number
        digit = F.floor(place / unit) % FAN_IN
        placed = runs.withColumn("place", place + (F.floor(share / unit) % FAN_IN - digit) * unit)
        received = placed.repartition(places, "place").sortWithinPartitions("place", *order)
        runs = received.mapInArrow(merge_sorted, received.schema)
        place = F.col("place")
    return runs.drop("place")


def exact_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run_rows: int = RUN_ROWS
) -> DataFrame:
    """The group of equal texts of every document: ``<id_col>, keep_id, group_size, kept, digest``.

    Texts are equal when they differ only in white space between words, and
    when their SHA-256 digests, lengths and a second hash agree.  A null text
    counts as empty.  ``keep_id`` is the smallest id of the group, and ``kept``
    is true for its row.  Null ids come after all others.  Rows that repeat an
    id count one by one in ``group_size`` and are kept or dropped together.
    An empty table gives no rows; further columns are ignored.
    """
    text = single_spaced(F.col(text_col))
    held = materialize(
        docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
            "id", F.unhex(F.sha2("text", 256)).alias("digest"), F.xxhash64("text", F.octet_length("text")).alias("check")
        )
    )
    total = held.count()
    entries = held.select("digest", "check", F.col("id").alias("first_id"), F.lit(1).cast("bigint").alias("n"))
    groups = materialize(merge_runs(entries, total, run_rows).where("n > 1"))
    keys = ["digest", "check"]
    large = F.broadcast(groups.where(F.col("n") > LARGE_SHARE * total))
    small = groups.where(F.col("n") <= LARGE_SHARE * total)
    found = held.join(large, keys).unionByName(
        held.join(large, keys, "left_anti").join(small, keys, "left"), allowMissingColumns=True
    )
    keep = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("first_id"))
    return found.select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        "digest",
    )
