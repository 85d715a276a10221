"""The dated sales table: repeated runs, rejected lines and missing tables."""

from __future__ import annotations

import re

import pytest
from pyspark.errors import AnalysisException

from faretrail import jobs
from faretrail.operators import sales as operators
from faretrail.plans.publish import ingest_sales, publish_sales_cube, read_quarantine, read_sales, read_sales_cube
from faretrail.sources import load_order_lines, load_products


def test_second_run_adds_nothing_and_every_line_is_in_one_table(spark, sf001, tmp_path):
    lines = load_order_lines(spark, f"{sf001}/order_lines.parquet")
    products = load_products(spark, f"{sf001}/products.parquet")
    sales, quarantine = str(tmp_path / "sales"), str(tmp_path / "quarantine")
    ingest_sales(lines.where("order_id % 2 = 0"), products, sales, quarantine)
    ingest_sales(lines, products, sales, quarantine)
    once = read_sales(spark, sales).count(), spark.read.parquet(quarantine).count()
    ingest_sales(lines, products, sales, quarantine)
    assert (read_sales(spark, sales).count(), spark.read.parquet(quarantine).count()) == once
    assert sum(once) == lines.select("order_id", "line_no").distinct().count()
    reasons = {r.reason for r in spark.read.parquet(quarantine).select("reason").distinct().collect()}
    assert reasons == {"unknown_product", "missing_quantity", "missing_price"}


def test_a_line_whose_product_appears_later_moves_to_the_sales_table(spark, tmp_path):
    """The second run reads and writes only the date of its line; the file of the other date is made unreadable."""
    line = "SELECT {0} AS order_id, 1 AS line_no, TIMESTAMP '2025-03-0{0} 10:00:00' AS order_time, 'web' AS channel, {0} AS product_id, 2 AS quantity, 1.5D AS unit_price"
    lines = spark.sql(" UNION ALL ".join(line.format(i) for i in (1, 2)))
    products = spark.sql("SELECT 1 AS product_id, 'Pen' AS product_name, 'Desk' AS category")
    later = products.union(spark.sql("SELECT 2, 'Cup', 'Kitchen'"))
    sales, quarantine = str(tmp_path / "sales"), str(tmp_path / "quarantine")
    ingest_sales(lines, products, sales, quarantine)
    assert [r.order_id for r in read_quarantine(spark, quarantine, sales).collect()] == [2]
    other = next((tmp_path / "sales" / "order_date=2025-03-01").glob("*.parquet"))
    whole = other.read_bytes()
    other.write_bytes(b"unreadable")
    next((tmp_path / "sales" / "order_date=2025-03-01").glob(".*.crc")).unlink()
    ingest_sales(lines.where("order_id = 2"), later, sales, quarantine)
    other.write_bytes(whole)
    assert read_quarantine(spark, quarantine, sales).collect() == []
    assert sorted(r.order_id for r in read_sales(spark, sales).collect()) == [1, 2]
    ingest_sales(lines, products, sales, quarantine)
    assert read_quarantine(spark, quarantine, sales).collect() == [] and read_sales(spark, sales).count() == 2


def test_the_cube_replaces_the_one_before_and_tells_a_missing_category_from_a_subtotal(spark, tmp_path):
    sales = spark.sql("""SELECT DATE'2025-03-01' AS order_date, 'web' AS channel, category, order_id, 2 AS quantity, 1.5D AS amount
                         FROM VALUES ('desk', 1), ('Desk', 1), (NULL, 1), ('Desk', 2) AS t(category, order_id)""")
    products = spark.sql("SELECT category FROM VALUES ('desk'), ('Desk'), ('Desk'), (NULL) AS t(category)")
    path = str(tmp_path / "cube")
    for rows in (sales.limit(1), sales):
        publish_sales_cube(rows, products, path)
    cube = read_sales_cube(spark, path)
    got = {(r.level, r.category): (r.revenue, r.units, r.orders) for r in cube.collect()}
    assert cube.count() == 12 and got["total", None] == (6.0, 8, 2)
    assert got["category", None] == (1.5, 2, 1) and got["category", "Desk"] == (4.5, 6, 2)
    assert next((tmp_path / "cube").glob("*.csv")).read_text().startswith("level,order_date,channel,category,revenue")


def test_the_cube_deals_orders_in_tasks_of_bounded_size(spark, monkeypatch):
    """Made-up lines of 50 orders in one partition: each order is in two categories and counts once in a subtotal."""
    monkeypatch.setattr(operators, "CUBE_LINES", 10)
    sales = spark.sql("""SELECT DATE'2025-03-01' AS order_date, 'web' AS channel, IF(id % 2 = 0, 'Desk', 'Pen') AS category,
                         id DIV 2 AS order_id, 2 AS quantity, 1.5D AS amount FROM range(0, 100, 1, 1)""")
    cube = operators.sales_cube(sales, spark.sql("SELECT category FROM VALUES ('Desk'), ('Pen') AS t(category)"))
    assert re.search(r"hashpartitioning\(order_id#\d+L?, 11\)", cube._jdf.queryExecution().executedPlan().toString())
    got = {(r.level, r.category): (r.revenue, r.units, r.orders) for r in cube.collect()}
    assert got["total", None] == (150.0, 200, 50) and got["category", "Pen"] == (75.0, 100, 50)


def test_missing_shop_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        jobs.publish_category_revenue_job(spark, str(tmp_path))
