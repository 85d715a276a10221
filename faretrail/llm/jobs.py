"""One function per job over the text tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm import quality
from faretrail.llm.centroids import clustered
from faretrail.llm.decontamination import benchmark_overlap
from faretrail.llm.frames import limit_batches
from faretrail.llm.html_text import with_main_text
from faretrail.llm.lexical_search import ranked
from faretrail.llm.near_duplicates import near_duplicates
from faretrail.llm.pieces import encoded
from faretrail.llm.repeats import without_repeats
from faretrail.llm.secrets import KINDS, secret_spans, span_list
from faretrail.llm.sharding import in_shards
from faretrail.llm.simhash import simhash_components
from faretrail.llm.toxicity import fitted, scored


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder, in a session whose batches for Python are limited by bytes."""
    limit_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition and tokenizer measures of every document, and whether the quality rules keep it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = quality.judged(quality.measured(docs).drop("text"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *(c for c in found.columns if c not in (*first, "lang")))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the near-duplicate component it is in, and whether it stands for it."""
    return near_duplicates(table(spark, data_dir, "documents"))


def benchmark_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and from which items they are."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return benchmark_overlap(docs, table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def secret_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document; a document's source is their owner, its sources by language the repositories."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    found = secret_spans(docs, F.col("source"), F.concat_ws("/", "source", "lang"), keep_text=False)
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    count = lambda keep: F.size(F.filter("secrets", keep)).cast("long")
    # The condition must have one parameter only: Spark gives a second one each span's place in the array.
    of_kind = lambda k: count(lambda s: s["kind"] == k)
    *counts, opaque = [of_kind(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"),
        opaque, count(lambda s: s["live"]).alias("n_live"))


SHARDS = 24


def shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of equal bytes; equal texts lie side by side."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"))
    return in_shards(docs, SHARDS, F.col("key"), F.col("doc_id"), F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return with_main_text(table(spark, data_dir, "pages")).drop("html")


def piece_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as pieces, its next best segmentations, and whether decoding gives its text again."""
    docs = encoded(table(spark, data_dir, "documents").select("doc_id", "text"), verify=True)
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "cost", "ids", "alternatives", "exact")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document. A fifth of the ids, by a checksum, is held out from learning."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fitted(docs.where(~held_out), table(spark, data_dir, "labels").where(~held_out))
    return scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred before."""
    return without_repeats(table(spark, data_dir, "documents")).drop("kept")


def ranked_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def vector_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding with its cluster and how far it lies from its centroid."""
    return clustered(table(spark, data_dir, "embeddings"))


def simhash_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and the least id of those that similar fingerprints link to it."""
    return simhash_components(table(spark, data_dir, "documents"))
