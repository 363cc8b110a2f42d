"""Hash trees and exact duplicates against plain Python versions, on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoposts.llm import exact_duplicates, merkle


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a tree and the siblings of each leaf, from the leaf up."""
    level, place, siblings = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for leaf, at in enumerate(place):
            run = at // 8 * 8
            siblings[leaf].extend(level[i] for i in range(run, min(run + 8, len(level))) if i != at)
        level = [digest("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
        place = [at // 8 for at in place]
    return level[0], siblings


def test_addresses_fill_a_block_once():
    for levels in (1, 2, 3, 5):
        places = np.concatenate([merkle.address(levels, d, np.arange(8**d)) for d in range(levels)])
        assert sorted(places) == list(range(merkle.tree_size(levels)))
    # The upper two levels come first, then each subtree below them.
    assert merkle.address(4, 2, np.array([0, 1])).tolist() == [9, 18]


def test_row_digest_tells_null_from_empty(spark):
    row = spark.createDataFrame([(7, None, "é:", "")], "a bigint, b string, c string, d string")
    assert row.select(merkle.row_digest(["a", "b", "c", "d"])).first()[0] == digest("1:7-3:é:0:")


@pytest.mark.parametrize("sizes", [{"": 1}, {"": 9, "a": 1, "b": 8}, {"a": 4097, "b": 700, "é": 64}])
def test_every_row_has_the_proof_of_a_plain_tree(spark, scratch, sizes):
    rows = [(i, tree, digest(f"{tree} {i}")) for tree, n in sizes.items() for i in range(n)]
    changed = {(tree, i) for i, tree, _ in rows if i % 3 == 0}
    shuffled = random.Random(1).sample(rows, len(rows))
    df = spark.createDataFrame(shuffled, "id long, tree string, digest string").repartition(5)
    claimed = F.when(F.col("id") % 3 == 0, F.sha2("digest", 256)).otherwise(F.col("digest"))
    leaves = merkle.number_leaves(df.withColumn("claimed", claimed), ["id"])
    manifest = merkle.write_manifest(leaves, f"{scratch}/manifest")
    names = sorted(sizes, key=str.encode)
    trees = {t: plain_tree([digest(f"{t} {i}") for i in range(sizes[t])]) for t in names}
    root, above = plain_tree([trees[t][0] for t in names])
    assert manifest.root == root
    got = merkle.verify_rows(leaves, manifest).collect()
    assert len(got) == len(rows)
    expected = {
        d: (trees[t][0], digest("".join(trees[t][1][i] + above[names.index(t)])), (t, i) not in changed) for i, t, d in rows
    }
    for r in got:
        assert (r.subroot, r.proof_sha256, r.verified) == expected[r.digest]
        assert (r.folded_root == root) == r.verified


def test_no_rows_have_no_root(spark, scratch):
    nothing = spark.createDataFrame([], "id long, tree string, digest string, claimed string")
    leaves = merkle.number_leaves(nothing, ["id"])
    manifest = merkle.write_manifest(leaves, f"{scratch}/manifest")
    assert manifest.root is None
    assert merkle.verify_rows(leaves, manifest).count() == 0


@pytest.fixture()
def small_batches(spark):
    """Few rows reach Python at once, so that groups go on over batches."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "9")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("run_rows", [1_000_000, 20, 1])
def test_equal_texts_form_classes(spark, small_batches, run_rows):
    chance = random.Random(2)
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a\tb ", "a b\x0b", "A b", "a b", "x" * 100_000, "one"]
    rows = [(i, "one" if i % 3 == 0 else chance.choice(texts), "n", i % 2) for i in range(600)]
    rows += [(None, "one", "n", 0), (None, "left alone", "n", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, n int").repartition(7)
    groups: dict[str, list] = {}
    for i, text, *_ in rows:
        held = text or ""
        for c in "\t\n\x0b\x0c\r":
            held = held.replace(c, " ")
        while "  " in held:
            held = held.replace("  ", " ")
        groups.setdefault(held, []).append(i)
    expected = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, digest(text)) for i in ids]
    got = exact_duplicates.exact_classes(docs, run_rows=run_rows).withColumn("digest", F.lower(F.hex("digest")))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))
    assert exact_duplicates.exact_classes(docs.limit(0)).count() == 0
