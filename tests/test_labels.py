"""Display labels of the headline record and the revenue bars."""

from __future__ import annotations

from pyspark.sql import functions as F

from faretrail.functions import comma_grouped, dot_grouped, hour_label
from faretrail.functions.labels import NO_HOUR


def test_labels(spark):
    df = spark.createDataFrame(
        [(0, 0.0, None), (999, 2.5, 0), (1234567, 3.5, 7), (-1234, 1234567.5, 23), (12138250, 0.49, 12)],
        "whole long, fraction double, hour int",
    )
    got = df.select(
        dot_grouped("whole").alias("dots"),
        comma_grouped("whole").alias("commas"),
        comma_grouped("fraction").alias("rounded"),
        dot_grouped(F.col("fraction")).alias("truncated"),
        hour_label("hour").alias("hour"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("0", "0", "0", "0", NO_HOUR),
        ("999", "999", "2", "2", "0:00"),
        ("1.234.567", "1,234,567", "4", "3", "7:00"),
        ("-1.234", "-1,234", "1,234,568", "1.234.567", "23:00"),
        ("12.138.250", "12,138,250", "0", "0", "12:00"),
    ]
