"""One standard spelling for every label that people type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.functions import strip_text


def spellings(labels: DataFrame) -> DataFrame:
    """Every ``label`` of each ``field``, its standard spelling, and how often it is used; nulls are left out.

    Spellings that differ only in case belong together; the most used one is
    the standard, and the smallest of equally used ones. Labels are counted
    before they are compared, so the grouping works on distinct spellings.
    """
    labels = labels.where("label IS NOT NULL").groupBy("field", "label").agg(F.count("*").alias("uses"))
    labels = labels.withColumn("folded", F.lower("label"))
    standard = labels.groupBy("field", "folded").agg(
        F.min(F.struct((-F.col("uses")).alias("rank"), "label")).getField("label").alias("standard")
    )
    return labels.join(standard, ["field", "folded"]).select("field", "label", "standard", "uses")


def categories(products: DataFrame) -> DataFrame:
    """The spellings of product categories."""
    return spellings(products.select(F.lit("category").alias("field"), strip_text("category").alias("label")))


def label_dictionary(trips: DataFrame, products: DataFrame) -> DataFrame:
    """Every spelling of a location, vehicle type or category, its standard one, and how often it is used."""
    used = trips.select(F.inline(F.array(
        F.struct(F.lit("location").alias("field"), F.col("location").alias("label")),
        F.struct(F.lit("vehicle_type").alias("field"), F.col("vehicle_type").alias("label")),
    )))
    return spellings(used).unionByName(categories(products))
