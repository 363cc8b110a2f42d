"""Work in several passes gives what one pass gives, and search tables stay small."""

import random

import numpy as np
from pyspark.sql import functions as F

from geoposts.llm import decontamination, near_duplicates, quality, vector_search

DOCS = "doc_id long, text string, band string, n int"


def invented(seed: int, n: int) -> str:
    """Words made up for the tests."""
    chance = random.Random(seed)
    return " ".join(f"w{chance.randrange(500)}" for _ in range(n))


def test_benchmarks_of_several_passes(spark, monkeypatch):
    items = [(f"i{i}", invented(i % 30, 40)) for i in range(40)] + [("short", "w1 w2"), ("none", None)]
    docs = [(i, f"{invented(100 + i, 60)} {items[i][1]} {items[-i][1]}", "x", 1) for i in range(30)] + [(99, None, "x", 1)]
    docs, items = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id string, text string")
    whole = sorted(map(repr, decontamination.find_items(docs, items).collect()))
    monkeypatch.setattr(decontamination, "ITEM_BYTES", 3000)
    assert sorted(map(repr, decontamination.find_items(docs, items).collect())) == whole
    assert decontamination.find_items(docs.limit(0), items).count() == 0
    assert all(not r.spans for r in decontamination.find_items(docs, items.limit(0)).collect())


def test_search_tables_take_few_bytes_for_each_byte_of_text():
    text = invented(1, 200_000)
    (held,) = decontamination.build_patterns([("i", text)])
    assert sum(a.nbytes for a in (held.shifts, held.hashes, held.starts, held.items, held.text)) < 12 * len(text)


def test_queries_of_several_passes(spark, monkeypatch):
    chance = np.random.default_rng(1)
    rows = [(i, chance.normal(0, 0.1, 8).tolist(), "x") for i in range(200)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    queries = vectors.where("vec_id % 10 = 0")
    whole = sorted(map(tuple, vector_search.top_products(vectors, queries, k=3).collect()))
    monkeypatch.setattr(vector_search, "QUERY_NUMBERS", 50)
    assert sorted(map(tuple, vector_search.top_products(vectors, queries, k=3).collect())) == whole
    assert len(whole) == 60
    assert vector_search.top_products(vectors.limit(0), queries.limit(0)).count() == 0


def test_copies_of_one_text_are_one_class(spark):
    texts = [invented(0, 80) if i % 3 else invented(i, 80) for i in range(300)]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], DOCS)
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert got == {i: texts.index(text) for i, text in enumerate(texts)}


def test_a_missing_label_leaves_the_other_one(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    labels = held.select("doc_id", (F.col("quality") == 0).alias("form"), F.lit(None).cast("boolean").alias("abuse"))
    scores = quality.score_quality(docs, quality.fit_scorers(docs, labels))
    judged = scores.join(labels, "doc_id").groupBy("form").agg(F.avg(F.col("rejected").cast("int"))).collect()
    shares = dict(map(tuple, judged))
    assert shares[True] > 0.8 and shares[False] < 0.1
