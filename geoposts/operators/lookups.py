"""Look up one answer per key for rows whose keys may be very unequal in size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The most used keys, whose answers go to every task; each other key holds less than this part of all rows.
MOST_USED = 1000


def look_up(rows: DataFrame, answers: DataFrame, keys: Sequence[str], uses: str, spread: Sequence[str]) -> DataFrame:
    """A left join of ``rows`` with ``answers``, which has one row per key.

    ``uses`` is a column of ``answers`` that tells how many rows a key has, at
    least roughly.  The answers of the most used keys are broadcast.  Rows that
    found theirs that way, and rows with a null key, are dealt by the columns
    ``spread`` instead of their key, so no key fills one task.
    """
    names = [c for c in answers.columns if c not in (*keys, uses)]
    answer = F.struct(*names)
    most_used = answers.orderBy(F.desc(uses), *keys).limit(MOST_USED).select(*keys, answer.alias("_known"))
    first = rows.join(F.broadcast(most_used), list(keys), "left")
    done = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys], F.col("_known").isNotNull())
    part = F.when(done, F.pmod(F.xxhash64(*spread), F.lit(MOST_USED)) + 1).otherwise(0).cast("int")
    others = answers.select(*keys, F.lit(0).alias("_part"), answer.alias("_found"))
    joined = first.withColumn("_part", part).join(others, [*keys, "_part"], "left")
    found = joined.withColumn("_answer", F.coalesce("_known", "_found"))
    return found.select(*rows.columns, *[F.col(f"_answer.{name}").alias(name) for name in names])
