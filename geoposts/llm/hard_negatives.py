"""Mine hard negatives: rows of another label that score just below an anchor's positives.

Scores are inner products of whole numbers and must be exact, while matrix
products are fastest in 32-bit floating point, which is exact only up to 2**24.
Each matrix is therefore taken modulo a few small primes.  The products of
these residues stay below that limit, and together they determine the score
(Chinese remainder theorem).  The number of primes follows from the vectors'
lengths.

Anchors are taken in passes of bounded size.  A pass compares them with all
rows twice: first for their positives, then for the negatives between the
limits that these set.  Tasks keep only the best rows of each anchor; a window
over these picks the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoposts.llm.vector_search import scaled_rows
from geoposts.plans.storage import work_path

# Odd primes: products of two residues, summed over SUMMED components, stay below 2**24.
PRIMES = (509, 503, 499, 491, 487, 479, 467, 463)
SUMMED = 250
# Scores of longer vectors might not fit in 64 bits.
LONGEST = 2.0**31
# Numbers held by the anchors of one pass, which go to every task.
ANCHOR_NUMBERS = 1_000_000
# Rows and anchors multiplied at once.
_ROWS, _ANCHORS = 1024, 512

FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


def balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """Values modulo a prime, around zero.

    Rounding may leave a few of them just outside the range, which
    ``primes_for`` allows for.
    """
    return values - prime * np.rint(values * values.dtype.type(1 / prime))


def primes_for(bound: float) -> tuple[int, ...]:
    """So many primes that whole numbers up to ``bound`` in size differ in their residues."""
    product = 1
    for count, prime in enumerate(PRIMES, 1):
        product *= prime
        # A tenth of the range is left for residues outside theirs.
        if 0.45 * product > bound + 1:
            return PRIMES[:count]
    raise ValueError(f"more primes are needed for scores up to {bound}")


def residues(rows: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    return [balanced(np.fmod(rows, prime), prime).astype(np.float32) for prime in primes]


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Inner products of all rows of two matrices, given by their residues."""
    digits = []
    for own, other, prime in zip(left, right, primes, strict=True):
        product = np.zeros((len(own), len(other)), np.float32)
        for at in range(0, own.shape[1], SUMMED):
            product += balanced(own[:, at : at + SUMMED] @ other[:, at : at + SUMMED].T, prime)
        # Mixed radix: each further digit is what the ones before leave, divided by their primes.
        for digit, before in zip(digits, primes, strict=False):
            product = balanced((product - digit) * np.float32(pow(before, -1, prime)), prime)
        digits.append(balanced(product, prime))
    if len(primes) < 3:
        scores = digits[-1]
        for digit, prime in zip(reversed(digits[:-1]), reversed(primes[: len(digits) - 1]), strict=True):
            scores = scores * np.float32(prime) + digit
        return scores
    scores = digits[-1].astype(np.int64)
    for digit, prime in zip(reversed(digits[:-1]), reversed(primes[: len(digits) - 1]), strict=True):
        scores = scores * prime + digit.astype(np.int64)
    return scores


class Vectors:
    """Whole-number vectors of one length with their ids and labels."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, labels: np.ndarray):
        self.ids, self.rows, self.labels = ids, rows, labels
        self.norm = float(np.sqrt((rows**2).sum(axis=1).max(initial=0)))

    def __getitem__(self, chosen: np.ndarray | slice) -> Vectors:
        return Vectors(self.ids[chosen], self.rows[chosen], self.labels[chosen])


def read_vectors(batch: pa.RecordBatch) -> dict[int, Vectors]:
    """Vectors of a batch ``id, label, vector`` by their length; rows without a label or a whole vector are left out."""
    batch = batch.filter(batch.column("label").is_valid())
    labels, found = batch.column("label"), {}
    numbers = pa.array(np.arange(batch.num_rows))
    for size, (places, rows) in scaled_rows(numbers, batch.column("vector")).items():
        short = np.abs(rows).max(axis=1, initial=0) * np.sqrt(size) < LONGEST
        places, rows = places[short], rows[short]
        chosen = labels.take(pa.array(places)).to_numpy(zero_copy_only=False)
        found[size] = Vectors(batch.column("id").take(pa.array(places)).to_numpy(), rows, chosen)
    return found


class BestBetween:
    """The k highest scores of each slot that lie between its limits; ties go to smaller ids."""

    def __init__(self, k: int, low: np.ndarray, high: np.ndarray):
        self._k, self.least, self.high = k, low.astype(np.float64), high.astype(np.float64)
        self.slot = self.ids = self.scores = np.zeros(0, np.int64)

    def add(self, slot: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        slot, ids = np.concatenate([self.slot, slot]), np.concatenate([self.ids, ids])
        scores = np.concatenate([self.scores, scores.astype(np.int64)])
        order = np.lexsort([ids, -scores, slot])
        slot = slot[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        order, slot, full = order[place < self._k], slot[place < self._k], place[place < self._k] == self._k - 1
        self.slot, self.ids, self.scores = slot, ids[order], scores[order]
        self.least[slot[full]] = self.scores[full]


def compare(anchors: Vectors, rows: Vectors, same_label: bool, slots: np.ndarray, best: BestBetween) -> None:
    """Offer all rows with the same label as an anchor, or with another, to the slots ``slots[anchor]`` of it.

    ``slots`` has one row for each anchor; -1 stands for no slot.
    """
    if not len(best.least):
        return
    primes = primes_for(anchors.norm * rows.norm)
    parts = [(at, residues(anchors.rows[at : at + _ANCHORS], primes)) for at in range(0, len(anchors.ids), _ANCHORS)]
    for first in range(0, len(rows.ids), _ROWS):
        block = rows[slice(first, first + _ROWS)]
        held = residues(block.rows, primes)
        for at, own in parts:
            scores = exact_products(own, held, primes)
            near = slots[at : at + _ANCHORS]
            least = np.where(near < 0, np.inf, best.least[near]).min(axis=1, initial=np.inf)
            most = np.where(near < 0, -np.inf, best.high[near]).max(axis=1, initial=-np.inf)
            anchor, row = np.nonzero((scores >= least[:, None]) & (scores <= most[:, None]))
            fits = (anchors.labels[at + anchor] == block.labels[row]) == same_label
            fits &= anchors.ids[at + anchor] != block.ids[row]
            anchor, row = anchor[fits], row[fits]
            reached, offered = near[anchor], scores[anchor, row][:, None]
            pair, column = np.nonzero((reached >= 0) & (offered >= best.least[reached]) & (offered <= best.high[reached]))
            best.add(reached[pair, column], block.ids[row[pair]], offered[pair, 0])


def _scan(rows: DataFrame, anchors: dict[int, Vectors], find: Callable[[Vectors], tuple], same_label: bool) -> DataFrame:
    """Best rows of each task for the slots that ``find`` gives to the anchors of one length."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {size: (own, *find(own)) for size, own in anchors.items()}
        for batch in batches:
            for size, found in read_vectors(batch).items():
                if size in held:
                    own, slots, _, best = held[size]
                    compare(own, found, same_label, slots, best)
        for _, _, names, best in held.values():
            anchor, positive, score = names[:, best.slot]
            yield pa.record_batch(
                {
                    "anchor_id": anchor, "positive_id": positive, "positive_score": score,
                    "vec_id": best.ids, "score": best.scores,
                }
            )

    return rows.mapInArrow(scan, FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Hard negatives for each anchor and positive.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components are turned into ``floor(256 * x)``, and a score is the inner
    product with the anchor.  An anchor's positives are the other rows of its
    label with the highest scores.  Its negatives for one of them are the
    highest rows of other labels from ``least_percent`` to ``most_percent`` of
    the positive's score.  Ties go to the smaller id.

    Rows with a null label, a null vector or a null or non-finite component
    take no part, nor do vectors that may be longer than ``LONGEST`` after scaling, and
    vectors of different size are never compared.  A row never meets rows with
    its own id.  Of anchors with the same id, the one with the smallest label
    and vector counts.  Empty tables give no rows; further columns are ignored.

    Anchors are taken in passes of ``ANCHOR_NUMBERS`` numbers.  The result of
    each pass is written before the next begins, so memory does not grow with
    the number of anchors.
    """
    columns = [
        F.col(id_col).cast("bigint").alias("id"),
        F.col(label_col).cast("bigint").alias("label"),
        F.col(vector_col).alias("vector"),
    ]
    rows = vectors.select(*columns)
    usable = anchors.select(*columns).where("id is not null and label is not null and vector is not null")
    held = usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    total = held.agg(F.sum(F.size("vector").cast("bigint"))).first()[0] or 0
    passes = max(1, -(-total // ANCHOR_NUMBERS))
    folder = work_path(vectors.sparkSession, "hard_negatives")
    for number in range(passes):
        block = held.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow().combine_chunks()
        batches = block.to_batches()
        own = read_vectors(batches[0]) if batches else {}
        _mine(rows, own, positives, negatives, least_percent, most_percent).write.mode("append").parquet(folder)
    return vectors.sparkSession.read.parquet(folder)


def _mine(rows: DataFrame, own: dict[int, Vectors], positives: int, negatives: int, low: int, high: int) -> DataFrame:
    def any_positive(anchors: Vectors) -> tuple[np.ndarray, np.ndarray, BestBetween]:
        size = len(anchors.ids)
        names = np.stack([anchors.ids, anchors.ids, np.zeros(size, np.int64)])
        return np.arange(size)[:, None], names, BestBetween(positives, np.full(size, -np.inf), np.full(size, np.inf))

    near = _ranked(_scan(rows, own, any_positive, same_label=True), positives)
    # At most ``positives`` rows for each anchor of this pass.
    table = near.select("anchor_id", "vec_id", "score").toArrow()
    anchor, positive, score = (table[c].to_numpy() for c in ("anchor_id", "vec_id", "score"))

    def between(anchors: Vectors) -> tuple[np.ndarray, np.ndarray, BestBetween]:
        order = np.argsort(anchors.ids)
        at = np.searchsorted(anchors.ids[order], anchor)
        known = np.flatnonzero((at < len(order)) & (anchors.ids[order[np.minimum(at, len(order) - 1)]] == anchor))
        owner = order[at[known]]
        by_owner = np.argsort(owner, kind="stable")
        known, owner = known[by_owner], owner[by_owner]
        slots = np.full((len(anchors.ids), positives), -1)
        slots[owner, np.arange(len(owner)) - np.searchsorted(owner, owner)] = np.arange(len(owner))
        names = np.stack([anchor[known], positive[known], score[known]])
        # The limits are whole numbers: low * positive <= 100 * negative <= high * positive.
        return slots, names, BestBetween(negatives, -(-low * score[known] // 100), high * score[known] // 100)

    found = _ranked(_scan(rows, own, between, same_label=False), negatives)
    return found.select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
