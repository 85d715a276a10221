"""Fares learned from past trips, to quote a rider before the ride.

Fares are compared by their logarithms, so a place that is a tenth dearer is so for short and long rides alike. The
usual fare is the median of trips with the same kind of vehicle and about the same distance. Places and hours of the
week that are dearer or cheaper than usual add a surcharge, the median difference of their trips. The fewer trips it
rests on, the closer it stays to none.

Logarithms are rounded to hundredths. A median is thus taken over a few thousand different values with their counts,
however many trips there are, and comes out the same in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.functions import epoch_micros_ntz

WEEK = 168
#: Steps of distance for each doubling.
STEPS = 4
#: Trips that a usual fare needs; kinds of ride with fewer get that of their distance, or that of all trips.
LEAST_TRIPS = 20
#: How many trips without a surcharge each place and hour is taken to have had besides its own.
PRIOR_TRIPS = 500

RIDE = ["vehicle", "distance_step"]
SURCHARGES = ("place", "week_hour")

_HOUR_MICROS = 3_600_000_000


def clock_hour(c: str) -> Column:
    """Hours since 1970 of a zoneless timestamp."""
    return F.floor(epoch_micros_ntz(c) / _HOUR_MICROS)


def _described(trips: DataFrame) -> DataFrame:
    """Trips with what a quote may depend on; unknown values are values of their own."""
    distance = F.when((F.col("distance") > 0) & (F.col("distance") < float("inf")), F.col("distance"))
    return trips.withColumns({
        "vehicle": F.coalesce(F.lower("vehicle_type"), F.lit("")),
        "distance_step": F.coalesce(F.floor(F.log2(distance) * STEPS), F.lit(-1_000_000)),
        "place": F.coalesce(F.lower("location"), F.lit("")),
        "week_hour": F.pmod(clock_hour("timestamp"), F.lit(WEEK)),
    })


def _median(c: str) -> Column:
    return F.percentile(F.round(c, 2), 0.5)


def _with_usual(rides: DataFrame, usual: DataFrame) -> DataFrame:
    """``rides`` with ``usual``, the logarithm of the fare that is usual for the vehicle and distance."""
    kinds = usual.where("vehicle IS NOT NULL").select(*RIDE, F.col("usual").alias("of_kind"))
    steps = usual.where("vehicle IS NULL AND distance_step IS NOT NULL").select("distance_step", F.col("usual").alias("of_step"))
    of_all = usual.where("distance_step IS NULL").select("usual").scalar()
    found = rides.join(kinds, RIDE, "left").join(steps, "distance_step", "left")
    return found.withColumn("usual", F.coalesce("of_kind", "of_step", of_all)).drop("of_kind", "of_step")


def learn_fares(trips: DataFrame, path: str) -> None:
    """Write the usual fares and the surcharges of ``trips`` to tables in the folder ``path``.

    The tables have a row for each kind of ride, place and hour of the week, whatever the number of trips.
    """
    paid = _described(trips.where("fare IS NOT NULL")).withColumn("log_fare", F.log1p(F.greatest("fare", F.lit(0))))
    levels = [[F.col(c) for c in level] for level in (RIDE, RIDE[1:], [])]
    usual = paid.groupingSets(levels, *RIDE).agg(_median("log_fare").alias("usual"), F.count("*").alias("trips"))
    enough = (F.col("trips") >= LEAST_TRIPS) | F.col("distance_step").isNull()
    usual.where(enough & F.col("usual").isNotNull()).write.mode("overwrite").parquet(f"{path}/usual")

    rest = _with_usual(paid, trips.sparkSession.read.parquet(f"{path}/usual"))
    rest = rest.withColumn("more", F.col("log_fare") - F.col("usual"))
    for by in SURCHARGES:
        weight = F.count("*") / (F.count("*") + PRIOR_TRIPS)
        rest.groupBy(by).agg((_median("more") * weight).alias(f"{by}_more")).write.mode("overwrite").parquet(f"{path}/{by}")


def quoted(trips: DataFrame, path: str) -> DataFrame:
    """``trips`` with ``quoted_fare`` by the tables that ``learn_fares`` wrote; no rows where no fare was learned."""
    spark = trips.sparkSession
    rides = _with_usual(_described(trips), spark.read.parquet(f"{path}/usual")).where("usual IS NOT NULL")
    quote = F.col("usual")
    for by in SURCHARGES:
        rides = rides.join(spark.read.parquet(f"{path}/{by}"), by, "left")
        quote += F.coalesce(f"{by}_more", F.lit(0.0))
    return rides.select(*trips.columns, F.greatest(F.expm1(quote), F.lit(0.0)).alias("quoted_fare"))


def quote_fares(trips: DataFrame, path: str) -> DataFrame:
    """Quotes for the last week of the data, learned from the time before it, beside the fares that were paid.

    What was learned stays in the folder ``path``, for ``quoted`` to use on later trips.
    """
    last = trips.agg(F.max(clock_hour("timestamp"))).first()[0] or 0
    tested = clock_hour("timestamp") > last - WEEK
    learn_fares(trips.where(~tested), path)
    return quoted(trips.where(tested), path).select("trip_id", "quoted_fare", F.col("fare").alias("actual_fare"))
