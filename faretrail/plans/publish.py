"""Publish the sales tables: summaries as headed CSV for reporting tools, and the dated sales behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.operators.sales import CUBE, TOP_PRODUCTS, category_revenue, dated_sales, sales_cube, top_products
from faretrail.session import saved
from faretrail.sources.feed import load_table
from faretrail.sources.files import sized_files
from faretrail.sources.serving import read_serving_csv, write_serving_csv

CATEGORY_REVENUE_SCHEMA = T.StructType(
    [T.StructField("category", T.StringType()), T.StructField("category_revenue", T.DoubleType())]
)
TOP_PRODUCTS_SCHEMA = T.StructType(
    [T.StructField("product", T.StringType()), T.StructField("total_quantity", T.LongType())]
)
SALES_CUBE_SCHEMA = T.StructType([
    T.StructField("level", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("channel", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("units", T.LongType()),
    T.StructField("orders", T.LongType()),
])

LINE_KEY = ["order_id", "line_no"]
SALES_COLUMNS = (
    "order_id", "line_no", "order_date", "order_time", "channel", "product_id", "product_name", "category",
    "quantity", "unit_price", "amount",
)


def publish_category_revenue(lines: DataFrame, products: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with revenue per category, highest first, ties by category."""
    write_serving_csv(
        category_revenue(lines, products),
        path,
        [F.col("category_revenue").desc(), F.col("category")],
    )


def publish_top_products(lines: DataFrame, products: DataFrame, path: str, k: int = TOP_PRODUCTS) -> None:
    """Replace the table at ``path`` with the ``k`` best-selling names by units, ties by name."""
    write_serving_csv(
        top_products(lines, products, k),
        path,
        [F.col("total_quantity").desc(), F.col("product")],
    )


def read_category_revenue(spark: SparkSession, path: str) -> DataFrame:
    return read_serving_csv(spark, path, CATEGORY_REVENUE_SCHEMA)


def read_top_products(spark: SparkSession, path: str) -> DataFrame:
    return read_serving_csv(spark, path, TOP_PRODUCTS_SCHEMA)


def ingest_sales(lines: DataFrame, products: DataFrame, sales_path: str, quarantine_path: str) -> None:
    """Add exported order lines to the sales table, or the rejected ones to the quarantine; both are divided by date.

    Lines that are there already are left out, so the same export can be run again, also after a run that broke off.
    Of both tables only the dates of the export are read. A line that was rejected and has become valid, say because
    its product was added, goes into the sales table; from then on ``read_quarantine`` no longer gives it.
    """
    judged = saved(dated_sales(lines, products), "judged_lines")
    dates = F.col("order_date").isin([row.order_date for row in judged.select("order_date").distinct().collect()])
    rejected = judged.where("reason IS NOT NULL").select(*lines.columns, "order_date", "reason")
    sold = load_table(lines.sparkSession, sales_path, judged.drop("reason").schema).where(dates).select(*LINE_KEY)
    held = load_table(lines.sparkSession, quarantine_path, rejected.schema).where(dates).select(*LINE_KEY)
    for rows, path, known in (
        (judged.where("reason IS NULL").drop("reason"), sales_path, sold),
        (rejected, quarantine_path, sold.union(held)),
    ):
        new = saved(rows.join(known, LINE_KEY, "left_anti").select(rows.columns), "new_lines")
        sized_files(new, ["order_date"]).write.mode("append").partitionBy("order_date").parquet(path)


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """The sales table in the order of its columns."""
    sales = spark.read.parquet(path)
    return sales.select(*SALES_COLUMNS)


def read_quarantine(spark: SparkSession, path: str, sales_path: str) -> DataFrame:
    """Rejected lines with their reasons, without those that the sales table has by now."""
    return spark.read.parquet(path).join(read_sales(spark, sales_path).select(*LINE_KEY), LINE_KEY, "left_anti")


def publish_sales_cube(sales: DataFrame, products: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with all subtotals of the dated sales; it has a few hundred rows for each day."""
    write_serving_csv(sales_cube(sales, products), path, [F.col(c) for c in ("level", *CUBE)])


def read_sales_cube(spark: SparkSession, path: str) -> DataFrame:
    return read_serving_csv(spark, path, SALES_CUBE_SCHEMA)
