"""Make a training corpus from the table of documents, in five stages.

Bad documents go first, then near-duplicates and documents that hold passages
of a benchmark.  The rest is mixed by source and written as packed token ids.
Each stage reads what the one before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoposts.llm import decontamination, mixing, near_duplicates, quality
from geoposts.llm.queries import pack_and_read, quality_labels, table
from geoposts.plans.storage import work_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scores = quality.score_quality(docs, quality.fit_scorers(docs, quality_labels(spark, sf_dir)))
    return docs.join(scores.where("rejected").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_first_of_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near-duplicates."""
    classes = near_duplicates.duplicate_classes(docs)
    return docs.join(classes.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    found = decontamination.find_items(docs, table(spark, sf_dir, "benchmark"))
    hit = found.where(F.size("spans") > 0).select("doc_id")
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; copies keep their document's id."""
    taken = mixing.mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    repeated = docs.join(taken, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(*docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place and checksum of each document in the files of packed token ids."""
    return pack_and_read(spark, docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_first_of_class),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_by_source),
    ("packed token ids", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes Parquet that the next one reads."""
    docs = table(spark, sf_dir, "documents")
    folder = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
