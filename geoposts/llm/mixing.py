"""Mix sources to target weights by entropy balancing.

Each document gets a rate, how often the mix takes it, as near to once as the
token constraint of its source allows.  Rates lie between 0 and 2 and tilt
exponentially with the document's size.  The tilt of each source solves a
convex dual problem.  Newton steps find it, each one an aggregate over the
table of distinct sizes.  Rates then become whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoposts.operators.ranking import global_rank, materialize

WORD = r"[^\x20\x09-\x0D]+"
# The most often that the mix takes a document.
MOST_COPIES = 2
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
_STEPS = 60
_CLOSE = 1e-7
# Documents of one source and size that are put in order together.
_BUCKET_ROWS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Words that the mix should take from each source: ``source, number, source_size, n_docs, target``.

    ``sizes`` has ``source`` and ``size``.  Sources in the order of their code
    points, null last, get the ``weights`` in turn and divide ``share`` times
    all words by them.  No target exceeds twice its source's size; what is
    above goes to the other sources by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    numbered = global_rank(totals, [F.col("source").asc_nulls_last()], "number")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") - 1).cast("int") % len(weights) + 1)
    sources = materialize(
        numbered.withColumns({"weight": weight, "most": F.col("source_size") * float(MOST_COPIES)})
    )
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = F.col("most") <= level * F.col("weight")
        held, free = sources.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        rising = (total - (held or 0.0)) / free if free else level
        if rising <= level * (1 + 1e-12):
            break
        level = rising
    return sources.withColumn("target", F.least("most", level * F.col("weight"))).drop("weight", "most")


def _rate(tilt: Column, size: Column) -> Column:
    return MOST_COPIES / (1 + (MOST_COPIES - 1) * F.exp(-tilt * size))


def balance(classes: DataFrame, targets: DataFrame) -> DataFrame:
    """Tilt of each source: ``number, tilt``, with which the expected words of a source meet its target.

    ``classes`` has ``number, size, n``, the documents of each size.  All
    sources take their Newton steps together; a step that leaves the interval
    known to hold the solution is replaced by its middle.  A source that must
    be taken twice throughout has an infinite tilt.
    """
    mean = F.col("source_size") / F.col("n_docs")
    state = materialize(
        targets.where("source_size > 0").select(
            "number",
            "target",
            "source_size",
            mean.alias("mean"),
            F.when(F.col("target") >= F.col("source_size") * MOST_COPIES * (1 - 1e-9), F.lit(float("inf")))
            .otherwise(0.0)
            .alias("tilt"),
            F.lit(float("-inf")).alias("low"),
            F.lit(float("inf")).alias("high"),
        )
    )
    for _ in range(_STEPS):
        scaled = F.col("size") / F.col("mean")
        rate = _rate(F.col("tilt"), scaled)
        words = F.col("n") * F.col("size") * rate
        sums = (
            classes.where("size > 0")
            .join(state.where("tilt < double('inf')"), "number")
            .groupBy("number")
            .agg(
                (F.first("target") - F.sum(words)).alias("missing"),
                F.sum(words * scaled * (1 - rate / MOST_COPIES)).alias("slope"),
            )
        )
        low = F.when(F.col("missing") > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("missing") < 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") + F.col("missing") / F.greatest("slope", F.lit(1e-300))
        bounded = (F.col("low") > float("-inf")) & (F.col("high") < float("inf"))
        # Without a bound on one side, a step is at most as long as the way so far, and one.
        reach = F.abs("tilt") + 1
        inside = F.when(bounded, F.when((step > F.col("low")) & (step < F.col("high")), step).otherwise(
            (F.col("low") + F.col("high")) / 2)).otherwise(F.greatest(F.least(step, F.col("tilt") + reach), F.col("tilt") - reach))
        off = F.abs("missing") / F.col("source_size")
        state = materialize(
            state.join(sums, "number", "left")
            .withColumns({"low": low, "high": high})
            .withColumn("off", F.coalesce(off, F.lit(0.0)))
            .withColumn("tilt", F.when(F.col("off") > _CLOSE, inside).otherwise(F.col("tilt")))
            .drop("missing", "slope")
        )
        worst = state.agg(F.max("off")).first()[0]
        state = state.drop("off")
        if worst is None or worst <= _CLOSE:
            break
    # Sums of floating-point numbers differ in their last digits between runs; the result must not.
    return state.select("number", F.round(F.col("tilt") / F.col("mean"), 9).alias("tilt"))


def _whole_copies(classes: pd.DataFrame) -> pd.DataFrame:
    """Copies of all documents of a size, from the longest on; what one size misses the next makes up for."""
    classes = classes.sort_values("size", ascending=False)
    copies, missing = [], 0.0
    for size, n, rate in zip(classes["size"], classes["n"], classes["rate"], strict=True):
        missing += size * n * rate
        wanted = missing / size if size else n * rate
        copies.append(int(np.clip(np.floor(wanted + 0.5), 0, MOST_COPIES * n)))
        missing -= copies[-1] * size
    return classes[["number", "size", "n"]].assign(copies=copies)


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
) -> DataFrame:
    """How often the mix takes each document: ``id_col, size, source_size, target, copies``.

    ``size`` is the number of words (null text: 0).  Copies are 0, 1 or 2; a
    document without words is taken once.  Which documents of equal size and
    source are taken more often follows from a hash of their ids, so every
    run gives the same mix.  Repeated ids give a row each.
    """
    sizes = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        )
    )
    targets = materialize(source_targets(sizes, weights, share))
    same_source = sizes["source"].eqNullSafe(targets["source"])
    placed = materialize(sizes.join(targets, same_source).select("id", "number", "size"))
    classes = materialize(placed.groupBy("number", "size").agg(F.count(F.lit(1)).alias("n")))
    # A source has few distinct sizes: m of them need at least m * (m - 1) / 2 words.
    copies = (
        classes.join(balance(classes, targets), "number", "left")
        .withColumn("rate", _rate(F.coalesce("tilt", F.lit(0.0)), F.col("size")))
        .withColumn("rate", F.when(F.col("size") == 0, 1.0).otherwise(F.col("rate")))
        .groupBy("number")
        .applyInPandas(_whole_copies, "number int, size bigint, n bigint, copies bigint")
    )
    return _deal(placed, materialize(copies)).join(targets, "number").select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies"
    )


def _deal(placed: DataFrame, copies: DataFrame) -> DataFrame:
    """Give the copies of each source and size to its documents, in the order of a hash of their ids.

    The order is taken within buckets of some thousand documents, and the
    sizes of the buckets before are added.
    """
    spread = F.xxhash64("id", F.lit(7))
    buckets = F.ceil(F.col("n") / _BUCKET_ROWS)
    hashed = (
        placed.join(copies, ["number", "size"])
        .withColumn("hash", spread)
        .withColumn("bucket", F.floor((F.shiftrightunsigned("hash", 11) / float(1 << 53)) * buckets))
    )
    key = ["number", "size", "bucket"]
    before = Window.partitionBy("number", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        hashed.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("held"))
        .select(*key, F.coalesce(F.sum("held").over(before), F.lit(0)).alias("earlier"))
    )
    place = F.row_number().over(Window.partitionBy(*key).orderBy("hash", "id")) + F.col("earlier")
    extra = (place <= F.col("copies") % F.col("n")).cast("bigint")
    return hashed.join(earlier, key).withColumn("copies", F.floor(F.col("copies") / F.col("n")) + extra)
