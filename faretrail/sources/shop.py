"""Scans of the shop tables. A missing table is an error: reports must not be published from nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretrail.schemas import CATEGORY_VALUES, ORDER_LINES, PRODUCTS


def load_order_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ORDER_LINES).parquet(path)


def load_products(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PRODUCTS).parquet(path)


def load_category_values(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATEGORY_VALUES).parquet(path)
