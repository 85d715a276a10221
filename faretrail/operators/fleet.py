"""The fleet at work: time on duty and on rides, moves between locations, and trips that no vehicle accounts for.

Periods are pairs of UTC microseconds, half-open. They are cut at midnight
first, so every later step works on the few periods of one vehicle and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.functions import epoch_micros_ntz
from faretrail.operators.labels import spellings
from faretrail.operators.trips import trip_fields

DAY = 86_400_000_000


def by_day(periods: DataFrame, *columns: str) -> DataFrame:
    """(vehicle_id, start, end) and further ``columns``, cut at UTC midnight, with ``day`` as days since 1970."""
    days = F.sequence(F.floor(F.col("start") / DAY), F.floor((F.col("end") - 1) / DAY))
    return periods.select("vehicle_id", *columns, "start", "end", F.explode(days).alias("day")).select(
        "vehicle_id", *columns, "day",
        F.greatest("start", F.col("day") * DAY).alias("start"),
        F.least("end", (F.col("day") + 1) * DAY).alias("end"),
    )


def merged(periods: DataFrame, *keys: str) -> DataFrame:
    """The union of the periods of each combination of ``keys`` as periods that don't touch."""
    order = Window.partitionBy(*keys).orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = periods.withColumn("opens", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    return (
        opened.withColumn("period", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "period")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("period")
    )


def on_duty(shifts: DataFrame) -> DataFrame:
    """The shifts that have a start and a later end, as periods."""
    return shifts.select(
        "vehicle_id", F.unix_micros("shift_start").alias("start"), F.unix_micros("shift_end").alias("end")
    ).where("vehicle_id IS NOT NULL AND start < end")


def rides_of(trips: DataFrame, trip_vehicles: DataFrame, *columns: str) -> DataFrame:
    """The trips that a vehicle drove, as periods with further ``columns`` of the trips."""
    driven = trip_vehicles.where("vehicle_id IS NOT NULL AND duration_s > 0").distinct()
    end = F.col("start") + F.col("duration_s").cast("long") * 1_000_000
    started = trips.select("trip_id", *columns, epoch_micros_ntz("timestamp").alias("start"))
    return started.join(driven, "trip_id").select("vehicle_id", *columns, "start", end.alias("end"))


def vehicle_utilisation(trips: DataFrame, trip_vehicles: DataFrame, shifts: DataFrame) -> DataFrame:
    """Per vehicle and UTC day with duty time: seconds on duty and on rides, rides begun, and their share.

    Overlapping shifts and shared rides count once, and riding off duty not at all.
    """
    duty = merged(by_day(on_duty(shifts)), "vehicle_id", "day")
    rides = rides_of(trips, trip_vehicles)

    key, shift = ["vehicle_id", "day"], duty.select("vehicle_id", "day", F.col("start").alias("on"), F.col("end").alias("off"))
    shared = F.greatest(F.least("end", "off") - F.greatest("start", "on"), F.lit(0))
    busy = merged(by_day(rides), "vehicle_id", "day").join(shift, key).groupBy(*key).agg(F.sum(shared).alias("busy"))
    begun = rides.withColumn("day", F.floor(F.col("start") / DAY)).join(shift, key).where("start >= on AND start < off")
    return (
        duty.groupBy(*key).agg(F.sum(F.col("end") - F.col("start")).alias("duty"))
        .join(busy, key, "left")
        .join(begun.groupBy(*key).agg(F.count("*").alias("trips")), key, "left")
        .select(
            "vehicle_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
            (F.col("duty") / 1e6).alias("duty_s"), (F.coalesce("busy", F.lit(0)) / 1e6).alias("busy_s"),
            F.coalesce("trips", F.lit(0)).alias("trips"), (F.coalesce("busy", F.lit(0)) / F.col("duty")).alias("utilisation"),
        )
    )


def reconcile_fleet_log(feed: DataFrame, trip_vehicles: DataFrame, shifts: DataFrame) -> DataFrame:
    """Every trip of the feed or the fleet's log that can't be credited to a vehicle on duty, with the first fault found.

    Faults are, in this order: ``not_in_feed``, ``not_logged``, ``no_vehicle``, ``no_duration`` and ``off_duty``.
    Trips without a valid event time are checked too, but for being on duty.
    """
    fed = trip_fields(feed, "fare", "timestamp").select(
        "trip_id", "fare", epoch_micros_ntz("timestamp").alias("at"), F.lit(True).alias("fed"))
    logged = trip_vehicles.distinct().withColumn("logged", F.lit(True))
    duty = merged(by_day(on_duty(shifts)), "vehicle_id", "day").select(
        "vehicle_id", "day", F.col("start").alias("on"), F.col("end").alias("off"))
    # Periods of duty don't overlap, so a trip meets at most one.
    trips = fed.join(logged, "trip_id", "full").withColumn("day", F.floor(F.col("at") / DAY)).alias("trip")
    trips = trips.join(
        duty.alias("duty"),
        F.expr("trip.vehicle_id = duty.vehicle_id AND trip.day = duty.day AND at >= on AND at < off"), "left")
    fault = (
        F.when(F.col("fed").isNull(), "not_in_feed")
        .when(F.col("logged").isNull(), "not_logged")
        .when(F.col("trip.vehicle_id").isNull(), "no_vehicle")
        .when(F.coalesce("duration_s", F.lit(0)) <= 0, "no_duration")
        .when(F.col("at").isNotNull() & F.col("on").isNull(), "off_duty")
    )
    return trips.select("trip_id", fault.alias("fault"), "trip.vehicle_id", "fare").where("fault IS NOT NULL")


def vehicle_moves(trips: DataFrame, trip_vehicles: DataFrame, shifts: DataFrame) -> DataFrame:
    """How often vehicles go from one pickup location to the next, and their mean wait between the two rides.

    A move is a ride and the vehicle's next one within one unbroken stretch of duty. The wait runs from the end of
    all earlier rides, as rides may overlap. Locations get their most used spelling.

    What a ride needs to know of earlier days comes from one row for each day of a vehicle, so rides are only sorted
    within a day, however long the history is. Moves are counted before their locations meet the spellings.
    """
    rides = rides_of(trips, trip_vehicles, "trip_id", "location").withColumn("day", F.floor(F.col("start") / DAY))
    rides = rides.withColumn("ride", F.struct("start", "trip_id", "location"))
    days = Window.partitionBy("vehicle_id").orderBy("day")
    earlier = rides.groupBy("vehicle_id", "day").agg(F.max("ride").alias("last"), F.max("end").alias("free")).select(
        "vehicle_id", "day", F.lag("last").over(days).alias("last"),
        F.max("free").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("free"))
    today = Window.partitionBy("vehicle_id", "day").orderBy("start", "trip_id")
    before = F.max("end").over(today.rowsBetween(Window.unboundedPreceding, -1))
    pairs = rides.select("*", F.lag("ride").over(today).alias("previous"), before.alias("until")).join(
        earlier, ["vehicle_id", "day"]
    ).select("vehicle_id", "day", "start", F.coalesce("previous", "last").alias("previous"),
             F.col("location").alias("to"), F.greatest("until", "free").alias("free"))

    stretches = merged(on_duty(shifts), "vehicle_id").withColumn("began", F.col("start"))
    stretches = by_day(stretches, "began").withColumnsRenamed({"start": "on", "end": "off"})
    moves = pairs.join(stretches, ["vehicle_id", "day"]).where(
        "start >= on AND start < off AND previous.start >= began AND previous.location IS NOT NULL AND to IS NOT NULL")
    wait = F.greatest(F.col("start") - F.col("free"), F.lit(0)) / 1e6
    counted = moves.groupBy(F.col("previous.location").alias("from"), "to").agg(
        F.count("*").alias("moves"), F.sum(wait).alias("wait"))

    places = spellings(trips.select(F.lit("location").alias("field"), F.col("location").alias("label")))
    for end in ("from", "to"):
        counted = counted.join(places.select(F.col("label").alias(end), F.col("standard").alias(f"{end}_location")), end)
    return counted.groupBy("from_location", "to_location").agg(
        F.sum("moves").alias("moves"), (F.sum("wait") / F.sum("moves")).alias("avg_wait_s"))
