"""How a table's parts are dealt over tasks and files; all rows are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from faretrail.sources.files import sized_files


def test_each_task_writes_one_file(spark):
    rows = spark.range(2000).select(F.when(F.col("id") % 2 == 0, F.col("id") % 40).alias("day"), "id")
    dealt = sized_files(rows, ["day"], rows=400).withColumn("task", F.spark_partition_id())
    tasks = dealt.groupBy("task").agg(F.count_distinct(F.coalesce("day", F.lit(-1))).alias("days"), F.count("*").alias("rows"))
    found = tasks.collect()
    assert len(found) == 20 + 3 and all(task.days == 1 for task in found)  # the rows without a day need three files
    assert sum(task.rows for task in found) == dealt.select("id").distinct().count() == 2000


def test_an_empty_table_has_no_files(spark):
    assert sized_files(spark.range(0), ["id"]).collect() == []
