"""Language identification with rank-order profiles of character n-grams.

The profile of a language lists its most frequent n-grams of one to three
characters.  A document goes to the language whose profile is the least out of
place: the sum over the document's own most frequent n-grams of the difference
between their ranks there and in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoposts.llm.words import slices

PROFILE_SIZE = 300
UNDETERMINED = "und"
# Profiles are sent to every task: 300 numbers for each language.
MOST_LANGUAGES = 20_000
# Distinct n-grams that a task counts before it passes the counts on.
_COUNTED = 1_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(text: str) -> np.ndarray:
    """Codes of all n-grams of one to three characters; what stands between words counts as one blank."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    points = np.where(_letters()[points], points, 0).astype(np.int64)
    chars = np.concatenate([[0], points, [0]])
    chars = chars[np.concatenate([[True], (chars[1:] != 0) | (chars[:-1] != 0)])]
    pairs = chars[:-1] | chars[1:] << 21
    return np.concatenate([chars[chars > 0], pairs, pairs[:-1] | chars[2:] << 42]) if len(chars) > 2 else chars[:0]


def ranked(codes: np.ndarray, most: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent codes, ties in ascending order."""
    distinct, counts = np.unique(codes, return_counts=True)
    if len(distinct) > most:
        least = np.partition(counts, len(counts) - most)[len(counts) - most]
        distinct, counts = distinct[counts >= least], counts[counts >= least]
    return distinct[np.argsort(-counts, kind="stable")[:most]]


def fit_profiles(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """Profiles of all languages in ``lang_col``, from every row where it and the text are not null.

    Tasks count n-grams before the shuffle; the driver gets 300 rows a language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in slices(batches, "text"):
            texts: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                texts.setdefault(lang, []).append(grams(text))
            for lang, found in texts.items():
                codes, counts = np.unique(np.concatenate(found), return_counts=True)
                if lang in totals:
                    codes, place = np.unique(np.concatenate([totals[lang][0], codes]), return_inverse=True)
                    both = np.concatenate([totals[lang][1], counts])
                    counts = np.bincount(place, both).astype(np.int64)
                totals[lang] = codes, counts
            if sum(len(codes) for codes, _ in totals.values()) > _COUNTED:
                yield from _counted(totals)
                totals = {}
        yield from _counted(totals)

    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    counts = known.mapInArrow(count, "lang string, gram bigint, n bigint")
    best = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= PROFILE_SIZE)
        .orderBy("lang", "place")
        .limit(MOST_LANGUAGES * PROFILE_SIZE + 1)
    ).toArrow()
    if best.num_rows > MOST_LANGUAGES * PROFILE_SIZE:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    profiles: dict[str, list[int]] = {}
    for lang, gram in zip(best["lang"].to_pylist(), best["gram"].to_pylist(), strict=True):
        profiles.setdefault(lang, []).append(gram)
    return {lang: np.array(codes, np.int64) for lang, codes in profiles.items()}


def _counted(totals: dict[str, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for lang, (codes, counts) in totals.items():
        yield pa.record_batch({"lang": pa.array([lang] * len(codes), pa.string()), "gram": codes, "n": counts})


class Profiles:
    """Profiles laid out for lookup: every n-gram of any profile, and its rank in each."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.langs = sorted(profiles)
        self._codes = np.unique(np.concatenate([np.zeros(0, np.int64), *profiles.values()]))
        # The last column is for n-grams of no profile.
        self._ranks = np.full((len(self.langs), len(self._codes) + 1), PROFILE_SIZE, np.int64)
        for i, lang in enumerate(self.langs):
            self._ranks[i, np.searchsorted(self._codes, profiles[lang])] = np.arange(len(profiles[lang]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Nearest language and 1 minus its distance as a share of the largest; ties go to the first name."""
        own = ranked(grams(text)) if text and self.langs else ()
        if not len(own):
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self._codes, own), len(self._codes) - 1)
        at = np.where(self._codes[at] == own, at, len(self._codes))
        ranks = self._ranks[:, at]
        away = np.where(ranks < PROFILE_SIZE, np.abs(ranks - np.arange(len(own))), PROFILE_SIZE).sum(axis=1)
        best = int(np.argmin(away))
        return self.langs[best], 1.0 - float(away[best]) / (PROFILE_SIZE * len(own))


def predict_languages(
    docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Language of each whole text: ``id_col, lang_pred, score``.

    A text that is null or has no letter is ``und`` with score 0.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    lookup = Profiles(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [lookup.predict(text) for text in batch.column("text").to_pylist()]
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "lang_pred": pa.array([lang for lang, _ in found], pa.string()),
                    "score": pa.array([score for _, score in found], pa.float64()),
                }
            )

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(predict, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col)
