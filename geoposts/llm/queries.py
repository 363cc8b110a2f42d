"""Corpus jobs over a folder of tables, with the parameters used in production.

Each function takes a session and the folder that holds ``documents``,
``pages``, ``benchmark``, ``labels`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoposts.llm import (
    decontamination,
    exact_duplicates,
    hard_negatives,
    language,
    merkle,
    mixing,
    near_duplicates,
    packed_ids,
    quality,
    repeats,
    token_counts,
    vector_search,
    warc,
)
from geoposts.plans.storage import work_path

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counts = token_counts.count_tokens(table(spark, sf_dir, "documents"), tokenizer_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_document_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as packed token ids, read the files back, and give each document's place and checksum."""
    return pack_and_read(spark, table(spark, sf_dir, "documents"))


def pack_and_read(spark: SparkSession, docs: DataFrame) -> DataFrame:
    folder = work_path(spark, "packed_ids")
    packed_ids.write_packed(docs, folder, tokenizer_file(), end_id=0)
    return packed_ids.read_packed(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages as WARC files and list the captures found in them."""
    folder = work_path(spark, "archives")
    warc.write_captures(table(spark, sf_dir, "pages"), folder)
    captures = warc.assemble_captures(warc.read_records(spark, folder, payloads=False))
    about = F.col("metadata")[0]["fields"]
    return captures.select(
        about["capture"].cast("bigint").alias("page_id"),
        F.col("captured.payload_bytes").alias("payload_bytes"),
        F.col("captured.payload_digest").alias("payload_digest"),
        F.col("captured.record_type").alias("record_type"),
        about["revisited"].cast("bigint").alias("refers_to"),
        F.col("captured.target_uri").alias("target_uri"),
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, by profiles of the labelled documents that are not held out.

    A quarter of the documents, by a checksum of their ids, is held out to
    measure accuracy.
    """
    docs = table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = language.fit_profiles(docs.where(~held_out))
    return language.predict_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and which items these are."""
    found = decontamination.find_items(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest neighbours, by inner product, of every fiftieth vector."""
    vectors = table(spark, sf_dir, "embeddings")
    return vector_search.top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document without the 50-word passages that an earlier document has."""
    kept = repeats.remove_repeats(table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document."""
    mixed = mixing.mix_sources(table(spark, sf_dir, "documents"))
    return mixed.withColumn("taken", F.col("copies") * F.col("size")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near-duplicates that each document belongs to, named by its smallest id."""
    return near_duplicates.duplicate_classes(table(spark, sf_dir, "documents"))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is badly formed or abusive, and whether it should go."""
    docs = table(spark, sf_dir, "documents")
    return quality.score_quality(docs, quality.fit_scorers(docs, quality_labels(spark, sf_dir)))


def quality_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    labels = table(spark, sf_dir, "labels")
    return labels.select("doc_id", (F.col("quality") == 0).alias("form"), (F.col("toxic") == 1).alias("abuse"))


def exact_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents have the same text, and which one of each group stays."""
    classes = exact_duplicates.exact_classes(table(spark, sf_dir, "documents"))
    return classes.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def mined_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh row counts as of the next label."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, sf_dir, "embeddings").withColumn("label", moved)
    return hard_negatives.mine_negatives(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def verified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store hash trees over all documents, one for each language, and check every document against them.

    A third of the documents, by a checksum of their ids, is checked with its
    text in lower case, which must be noticed where the text has capitals.
    """
    docs = table(spark, sf_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    found = F.when(changed, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    rows = docs.select(
        F.col("doc_id").alias("id"),
        # A null language sorts before all others.
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        merkle.row_digest(["doc_id", "source", "lang", "n_chars", "text"]).alias("digest"),
        merkle.row_digest(["doc_id", "source", "lang", "n_chars", found]).alias("claimed"),
    )
    leaves = merkle.number_leaves(rows, ["id", "digest"])
    manifest = merkle.write_manifest(leaves, work_path(spark, "manifest"))
    return merkle.verify_rows(leaves, manifest).select(
        F.col("id").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(manifest.root).alias("root"),
        "proof_sha256",
        "folded_root",
        "verified",
    )
