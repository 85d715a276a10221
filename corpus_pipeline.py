"""From raw documents to the token ids of clean ones, in five stages.

Each stage works on all documents that the stage before it kept, and is written as Parquet before the next
one reads it, so a lost executor costs at most one stage. All but the last return the columns of documents,
further ones included, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm.decontamination import benchmark_overlap
from faretrail.llm.frames import limit_batches, packed, unpacked
from faretrail.llm.near_duplicates import near_duplicates
from faretrail.llm.pieces import encoded
from faretrail.llm.quality import judged, measured
from faretrail.llm.secrets import redacted, secret_spans
from faretrail.session import saved


def _with_only(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that an operator needs, and all others as one."""
    return docs.select(*used, packed([c for c in docs.columns if c not in used]))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that pass the repetition rules and that tokenizers know as prose."""
    used = ["text", "lang"]
    return judged(measured(_with_only(docs, *used))).where("kept").select(unpacked(docs.columns, *used))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group that a similarity of 0.8 or more links: the one with the least id.

    Rows are told apart by a number of their own, as ids may be null or repeated.
    """
    used = ["doc_id", "text"]
    rows = saved(_with_only(docs, *used).withColumn("row", F.monotonically_increasing_id()), "numbered_documents")
    found = near_duplicates(rows, percent=80, id="row").select("row", "component_id")
    ids = rows.select("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row").alias("place"))
    kept = found.join(ids.hint("merge"), "row").groupBy("component_id").agg(F.min("place").alias("place")).select("place.row")
    return rows.join(kept.hint("merge"), "row", "left_semi").select(unpacked(docs.columns, *used))


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents without any passage of the benchmark."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return benchmark_overlap(_with_only(docs, "text"), items).where(F.size("hits") == 0).select(unpacked(docs.columns, "text"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps all documents; secrets that look live are cut from their texts."""
    used = ["text", "source", "lang", "n_chars"]
    found = secret_spans(_with_only(docs, *used), F.col("source"), F.concat_ws("/", "source", "lang"))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted(found).withColumn("n_chars", n_chars).select(unpacked(docs.columns, *used))


def piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as ids of a public vocabulary, with the next best segmentations."""
    return encoded(docs.select("doc_id", "lang", "source", "text")).drop("text")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", decontaminated),
    ("secret scan", without_secrets),
    ("piece ids", piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    limit_batches(spark)
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
