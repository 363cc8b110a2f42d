"""Score texts with a classifier that needs few or no labelled examples.

Simple heuristics vote on each text: it is bad, it is fine, or nothing.  They
overlap and err.  Expectation maximisation finds from their agreement how
often each is right, and so how likely a text with given votes is bad.  These
likelihoods train a linear scorer over hashed words, word beginnings and traits
of a text, which also knows signs that no heuristic looks for, such as abuse in
a language that the word list does not cover.  Two such models judge form
(tables, symbols, shouting, repetition) and abuse.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoposts.llm.words import ALPHANUMERIC, NON_SPACE, Words, mix, segment_sums, slices, split_words, text_buffers
from geoposts.operators.ranking import materialize

# So many labelled texts and as many others, by a hash of their ids, train the scorers.
TRAINING_TEXTS = 12_000
# Weights of texts that only the heuristics judge, where people have judged others.  The heuristics know only some
# signs of bad texts, so that they find one tells more than that they find none.
FINE_WEIGHT = 0.02
BAD_WEIGHT = 0.1
# Features that tell bad texts from fine ones by so many standard errors enter a scorer.
LEAST_ERRORS = 5.0
# A feature must be in so many training texts.
LEAST_TEXTS = 4
FEATURE_BITS = 22
# Bytes of the word beginnings that are features: inflected forms share them.
STEM_BYTES = (4, 5, 6, 7)
BAD, FINE, NOTHING = 1, 0, -1
TRAITS = ("form", "abuse")
# Words that insult a person or a group.
INSULTS = (
    "bastard clown cretin degenerate despicable dimwit disgusting dumb fool garbage idiot imbecile jerk loser lowlife "
    "moron parasite pathetic pig scum stupid trash vermin worthless"
).split()
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#$%&*+<=>@[\\]^_`{|}~"]] = True
_UPPER = np.zeros(256, bool)
_UPPER[0x41:0x5B] = True
_LETTERS = ALPHANUMERIC.copy()
_LETTERS[0x30:0x3A] = False
_EXCLAIM = np.arange(256) == ord("!")
_STOP = np.isin(np.arange(256), [ord(c) for c in ".,;:?"])


@dataclass
class Measured:
    """What the heuristics and the scorers see of several texts."""

    # Shares from 0 to 1, a column for each name in ``NAMES``.
    shares: np.ndarray
    insults: np.ndarray
    n_words: np.ndarray
    spelled: Words

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the features found, and the text of each; a text's feature may come repeatedly."""
        hashes, owner, beginnings = self.spelled.hashes(), self.spelled.owner(), self.spelled.beginnings()
        sizes = pc.binary_length(self.spelled.text).to_numpy()
        found, owners = [hashes], [owner]
        for size in STEM_BYTES:
            longer = sizes > size
            stem = beginnings[longer] & np.uint64((1 << 8 * size) - 1)
            found.append(mix(stem + np.uint64(size << 58)))
            owners.append(owner[longer])
        # Shares are features, too, one for each tenth and one for none.
        levels = np.where(self.shares > 0, 1 + np.minimum((self.shares * 10).astype(int), 10), 0)
        found.append(mix((np.arange(len(NAMES)) * 16 + levels).astype(np.uint64) + np.uint64(1 << 40)).reshape(-1))
        owners.append(np.repeat(np.arange(len(self.shares)), len(NAMES)))
        return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), np.concatenate(owners)


NAMES = ("symbols", "capitals", "exclaimed", "same_as_last", "repeated", "wordless", "stops")


def measure(texts: pa.Array) -> Measured:
    data, offsets = text_buffers(texts)
    words = split_words(texts, NON_SPACE)
    spelled = split_words(texts, ALPHANUMERIC, lower=True)
    hashes, owner, n_words = words.hashes(), words.owner(), np.diff(words.first)
    size, count = np.maximum(np.diff(offsets), 1), np.maximum(n_words, 1)
    letters = np.maximum(segment_sums(_LETTERS[data], offsets), 1)
    last = np.zeros(len(hashes), bool)
    last[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    distinct = _distinct(hashes, owner)[1]
    named = _distinct(spelled.hashes(), spelled.owner())
    shares = np.stack(
        [
            segment_sums(_SYMBOLS[data], offsets) / size,
            segment_sums(_UPPER[data], offsets) / letters,
            segment_sums(_EXCLAIM[data], offsets) / count,
            segment_sums(last, words.first) / count,
            1 - np.bincount(distinct, minlength=len(n_words)) / count,
            np.maximum(n_words - np.diff(spelled.first), 0) / count,
            segment_sums(_STOP[data], offsets) / count,
        ],
        axis=1,
    )
    shares[n_words == 0] = 0
    insulting = np.isin(named[0], _insults())
    return Measured(shares, np.bincount(named[1][insulting], minlength=len(n_words)), n_words, spelled)


def _distinct(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort([hashes, owner])
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def _insults() -> np.ndarray:
    return np.sort(split_words(pa.array(INSULTS)).hashes())


def votes(seen: Measured) -> dict[str, np.ndarray]:
    """Votes of the heuristics on form and on abuse: a row for each text, a column for each heuristic."""
    share = dict(zip(NAMES, seen.shares.T, strict=True))
    form = [
        _vote(share["symbols"] > 0.03, share["symbols"] == 0),
        _vote(share["capitals"] > 0.4, None),
        _vote(share["exclaimed"] > 0.3, None),
        _vote(share["same_as_last"] > 0.2, None),
        _vote((share["repeated"] > 0.6) & (seen.n_words >= 20), share["repeated"] < 0.45),
        _vote(share["wordless"] > 0.2, None),
        _vote(share["symbols"] + share["exclaimed"] + share["same_as_last"] > 0.15, share["stops"] > 0.03),
    ]
    per_word = seen.insults / np.maximum(seen.n_words, 1)
    abuse = [
        _vote(seen.insults >= 1, seen.insults == 0),
        _vote(seen.insults >= 2, seen.insults == 0),
        _vote(per_word > 0.002, per_word < 0.0005),
    ]
    return {"form": np.stack(form, axis=1), "abuse": np.stack(abuse, axis=1)}


def _vote(bad: np.ndarray, fine: np.ndarray | None) -> np.ndarray:
    return np.where(bad, BAD, NOTHING if fine is None else np.where(fine, FINE, NOTHING)).astype(np.int8)


def estimate_accuracies(
    patterns: np.ndarray, counts: np.ndarray, labelled: bool = False, rounds: int = 100
) -> np.ndarray:
    """How likely a text with each pattern of votes is bad.

    ``patterns`` has a row for each pattern, ``counts`` how many texts have
    it.  Each heuristic has a chance of each vote (silence is one, too) for bad
    and for fine texts.  The first guess: bad is what any heuristic calls so.
    With ``labelled``, the last column has what people said, which stays as it is.
    """
    likely = np.where((patterns == BAD).any(axis=1), 0.9, 0.02)
    said = patterns[:, -1] if labelled else np.full(len(patterns), NOTHING)
    if labelled:
        patterns = patterns[:, :-1]
    cast = patterns[:, :, None] == np.array([BAD, FINE, NOTHING])
    for _ in range(rounds):
        likely = np.where(said == NOTHING, likely, np.where(said == BAD, 0.99, 0.01))
        share = np.clip((counts * likely).sum() / max(counts.sum(), 1), 1e-6, 1 - 1e-6)
        logs = []
        for weight in (counts * likely, counts * (1 - likely)):
            chance = (weight[:, None, None] * cast).sum(axis=0) + 0.5
            logs.append((cast * np.log(chance / chance.sum(axis=1, keepdims=True))).sum(axis=(1, 2)))
        odds = np.log(share / (1 - share)) + logs[0] - logs[1]
        likely = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return np.where(said == NOTHING, likely, np.where(said == BAD, 0.99, 0.01))


@dataclass
class Scorer:
    """A linear model over hashed features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
        """How likely each text is bad, from 0 to 1."""
        place, owner = _chosen(self.features, features, owner)
        sums = np.bincount(owner, self.weights[place], minlength=n_texts)
        return 1 / (1 + np.exp(-np.clip(self.bias + sums, -30, 30)))


def _chosen(chosen: np.ndarray, features: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``chosen`` of each text's features, once each, and their texts."""
    places = np.full(1 << FEATURE_BITS, -1, np.int32)
    places[chosen] = np.arange(len(chosen))
    place = places[features]
    return _distinct(place[place >= 0], owner[place >= 0])


def fit_scorer(
    features: np.ndarray, owner: np.ndarray, likely: np.ndarray, weight: np.ndarray, chosen: np.ndarray, steps: int = 120
) -> Scorer:
    """Logistic regression on uncertain labels, by gradient steps that adapt to each feature."""
    place, owner = _chosen(chosen, features, owner)
    weights, bias = np.zeros(len(chosen)), 0.0
    grown, grown_bias = np.full(len(weights), 1e-8), 1e-8
    for _ in range(steps):
        scores = bias + np.bincount(owner, weights[place], minlength=len(likely))
        off = weight * (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - likely)
        slope = np.bincount(place, off[owner], minlength=len(weights)) + 0.1 * weights
        grown += slope**2
        grown_bias += off.sum() ** 2
        weights -= 0.3 * slope / np.sqrt(grown)
        bias -= 0.3 * off.sum() / np.sqrt(grown_bias)
    return Scorer(chosen, weights, float(bias))


def fit_scorers(
    docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> dict[str, Scorer]:
    """Scorers for form and abuse.

    ``labels``, if given, has ``id_col`` and the columns ``form`` and
    ``abuse``, true where somebody found a text bad, for any part of the texts;
    either may be null.  The votes of all texts are counted by pattern; ``TRAINING_TEXTS`` labelled ones and as many others then
    train the scorers.  However many labels there are, the heuristics so still
    speak for languages and sources without any.  Spark counts the features, and
    only those that tell bad from fine texts are sent to the fit.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    id_type = texts.schema["id"].dataType.simpleString()

    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = votes(measure(batch.column("text")))
            columns = {t: pa.array([row.tobytes() for row in found[t]], pa.binary()) for t in TRAITS}
            yield pa.record_batch({"id": batch.column("id")} | columns)

    given = texts.mapInArrow(cast, f"id {id_type}, form binary, abuse binary")
    if labels is None:
        given = given.withColumns({"labelled": F.lit(False)} | {f"{t}_full": F.lit(True) for t in TRAITS})
    else:
        known = labels.groupBy(F.col(id_col).alias("id")).agg(*(F.max(t).alias(f"label_{t}") for t in TRAITS))
        given = given.join(known, "id", "left").select(
            "id",
            F.coalesce(*(f"label_{t}" for t in TRAITS)).isNotNull().alias("labelled"),
            *(F.col(f"label_{t}").isNotNull().alias(f"{t}_full") for t in TRAITS),
            *(_with_label(t).alias(t) for t in TRAITS),
        )
    given = materialize(given)
    counted = given.groupBy(*TRAITS).count().toPandas()
    if counted.empty:
        return {trait: Scorer(np.zeros(0, np.int32), np.zeros(0), -30.0) for trait in TRAITS}
    labelled, others = (
        given.where(chosen).orderBy(F.xxhash64("id"), "id").limit(TRAINING_TEXTS) for chosen in ("labelled", "not labelled")
    )
    sample = materialize(labelled.unionByName(others))
    likely = {}
    for trait in TRAITS:
        summed = counted.groupby(trait)["count"].sum()
        patterns = np.stack([np.frombuffer(p, np.int8) for p in summed.index])
        found = estimate_accuracies(patterns, summed.to_numpy(), labelled=labels is not None)
        likely[trait] = dict(zip(summed.index, found.tolist(), strict=True))
    described = materialize(_described(texts.join(F.broadcast(sample), "id"), likely))
    chosen = _telling_features(described)
    seen = _with_features(described, np.unique(np.concatenate(list(chosen.values()))))
    held = seen["features"].combine_chunks()
    features = held.flatten().to_numpy()
    owner = np.repeat(np.arange(len(held)), pc.list_value_length(held).to_numpy())
    return {
        t: fit_scorer(features, owner, seen[t].to_numpy(), seen[f"{t}_weight"].to_numpy(), chosen[t]) for t in TRAITS
    }


def _with_label(trait: str) -> Column:
    """The votes on a trait and that of the label, if there is one."""
    label = F.col(f"label_{trait}")
    vote = F.when(label.isNull(), F.lit(b"\xff")).when(label, F.lit(b"\x01")).otherwise(F.lit(b"\x00"))
    return F.concat(trait, vote)


def _described(sample: DataFrame, likely: dict[str, dict[bytes, float]]) -> DataFrame:
    """Likelihoods, their weights and distinct features of each text; where a trait is ``full``, its weight is 1."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            features, owner = _distinct(*measure(batch.column("text")).features())
            first = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            full = {t: batch.column(f"{t}_full").to_numpy(zero_copy_only=False) for t in TRAITS}
            judged = {t: np.array([likely[t][p] for p in batch.column(t).to_pylist()], float) for t in TRAITS}
            weights = {
                f"{t}_weight": np.where(full[t], 1.0, FINE_WEIGHT + (BAD_WEIGHT - FINE_WEIGHT) * judged[t]) for t in TRAITS
            }
            held = pa.ListArray.from_arrays(pa.array(first), pa.array(features))
            yield pa.record_batch(judged | weights | {"features": held})

    schema = "form double, abuse double, form_weight double, abuse_weight double, features array<int>"
    return sample.mapInArrow(describe, schema)


def _telling_features(described: DataFrame) -> dict[str, np.ndarray]:
    """For each trait, the features whose share differs between bad and fine texts by ``LEAST_ERRORS``."""
    sums = [F.count("*").alias("texts")]
    for trait in TRAITS:
        weight = F.col(f"{trait}_weight")
        sums += [F.sum(weight).alias(f"{trait}_all"), F.sum(weight * F.col(trait)).alias(f"{trait}_bad")]
    total = described.agg(*sums).first()
    counts = described.withColumn("feature", F.explode("features")).groupBy("feature").agg(*sums)
    telling = {}
    for trait in TRAITS:
        with_it, bad_with_it = F.col(f"{trait}_all"), F.col(f"{trait}_bad")
        share = with_it / total[f"{trait}_all"]
        bad = max(total[f"{trait}_bad"], 1e-9)
        fine = max(total[f"{trait}_all"] - total[f"{trait}_bad"], 1e-9)
        error = F.sqrt(share * F.greatest(1 - share, F.lit(1e-9)) * (1 / bad + 1 / fine))
        apart = F.abs(bad_with_it / bad - (with_it - bad_with_it) / fine)
        telling[trait] = (apart > LEAST_ERRORS * error) & (F.col("texts") >= LEAST_TEXTS)
    found = counts.select("feature", *(telling[t].alias(t) for t in TRAITS)).where(" or ".join(TRAITS)).toPandas()
    return {t: np.sort(found["feature"][found[t].astype(bool)].to_numpy(np.int32)) for t in TRAITS}


def _with_features(described: DataFrame, chosen: np.ndarray) -> pa.Table:
    """The described texts with only the ``chosen`` of their features."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("features")
            kept = np.isin(held.flatten().to_numpy(), chosen)
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(held).to_numpy())])
            first = np.concatenate([[0], np.cumsum(kept)])[ends].astype(np.int32)
            features = pa.ListArray.from_arrays(pa.array(first), held.flatten().filter(pa.array(kept)))
            yield batch.set_column(batch.schema.get_field_index("features"), "features", features)

    return described.mapInArrow(keep, described.schema).toArrow()


def score_quality(
    docs: DataFrame, scorers: dict[str, Scorer], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Scores of each whole text: ``id_col, bad_form, abuse, rejected``.

    The first two are likelihoods; a text is rejected if either is above one
    half.  A text that is null or has no words has nothing to score: both are
    0, and it is rejected.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            seen = measure(batch.column("text"))
            empty = seen.n_words == 0
            features, owner = seen.features()
            form, abuse = (np.where(empty, 0.0, scorers[t].score(features, owner, len(empty))) for t in TRAITS)
            rejected = empty | (form > 0.5) | (abuse > 0.5)
            yield pa.record_batch({"id": batch.column("id"), "bad_form": form, "abuse": abuse, "rejected": rejected})

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {id_type}, bad_form double, abuse double, rejected boolean"
    return chosen.mapInArrow(score, schema).withColumnRenamed("id", id_col)
