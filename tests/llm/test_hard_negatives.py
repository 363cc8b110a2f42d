"""Exact products by residues, and hard negatives against a plain search over all rows."""

import math
import random

import numpy as np
import pytest

from geoposts.llm import hard_negatives as hn


@pytest.mark.parametrize("size, largest", [(3, 2), (64, 250), (700, 4000), (90, 2**24)])
def test_products_are_exact(size, largest):
    chance = np.random.default_rng(size)
    left, right = (chance.integers(-largest, largest + 1, (n, size)).astype(float) for n in (40, 30))
    left[0] = right[0] = largest
    right[1] = -largest
    bound = math.sqrt((left**2).sum(axis=1).max() * (right**2).sum(axis=1).max())
    primes = hn.primes_for(bound)
    got = hn.exact_products(hn.residues(left, primes), hn.residues(right, primes), primes)
    assert (got.astype(np.int64) == left.astype(np.int64) @ right.astype(np.int64).T).all()


def plain_negatives(rows, anchors):
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    found = []
    for a, label, own in whole:
        if a not in anchors:
            continue
        scored = [(-sum(x * y for x, y in zip(own, v)), i, other) for i, other, v in whole if i != a and len(v) == len(own)]
        scored.sort()
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(-n, i) for n, i, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p]
            found += [(a, positive, rank, i, -p, n) for rank, (n, i) in enumerate(near[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("numbers", [1_000_000, 60])
def test_negatives_match_a_plain_search(spark, monkeypatch, numbers):
    monkeypatch.setattr(hn, "ANCHOR_NUMBERS", numbers)
    chance = random.Random(3)
    rows = [(i, chance.randrange(3), [round(chance.uniform(-0.2, 0.6), 1) for _ in range(6)]) for i in range(300)]
    rows += [(400 + i, 1, rows[i][2]) for i in range(40)]
    rows += [(500, 9, [0.5] * 6), (510, 1, [0.5, 0.25]), (511, 1, [0.5, 0.5]), (512, 2, [0.25, 0.5]), (520, 1, [])]
    odd = [
        (600, None, [0.5] * 6), (610, 1, None), (620, 1, [0.5, None, 0.5, 0.5, 0.5, 0.5]),
        (630, 1, [math.inf] * 6), (640, 2, [math.nan] * 6), (650, 2, [1e300] * 6),
    ]
    schema = "vec_id long, label int, embedding array<double>, id string, vector int"
    df = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], schema).repartition(5)
    got = hn.mine_negatives(df, df.where("vec_id % 10 = 0"))
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, set(range(0, 700, 10)))
    assert hn.mine_negatives(df.limit(0), df.limit(0)).count() == 0
