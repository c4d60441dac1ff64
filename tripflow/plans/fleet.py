"""Fleet planning: trips under way at once, and the demand expected in the next slot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.plans.trips import TYPED_TRIPS_SQL, plausible, typed_trips
from tripflow.session import use_utc
from tripflow.sources.readers import read_table
from tripflow.streaming.jobs import DEMAND_SLOT_MIN, demand_counts

SLOTS_PER_HOUR = 60 // DEMAND_SLOT_MIN
SLOTS_PER_DAY = 24 * SLOTS_PER_HOUR


def busiest_moments(trips: DataFrame) -> DataFrame:
    """Per day: trips under way at some time of it, the most at once, and the earliest such moment.

    ``trips`` has ``id``, ``pickup_datetime`` and ``trip_duration`` in seconds.
    An id on several rows is one trip, of its greatest duration, then its
    earliest pickup. A trip runs from its pickup until just before its end; one
    that crosses midnight counts from 00:00:00 on the new day.

    Starts and ends are first added up per second, so the running count of a
    day passes over at most 86,400 rows however many trips there are.
    """
    one = trips.groupBy("id").agg(F.min(F.struct(-F.col("trip_duration"), F.col("pickup_datetime").alias("start")))
                                  .alias("t"), F.max("trip_duration").alias("seconds"))
    spans = one.select(F.col("t.start").alias("start"),
                       F.timestamp_add("SECOND", F.col("seconds"), F.col("t.start")).alias("end"))
    last_moment = F.timestamp_add("SECOND", F.lit(-1), F.col("end"))
    days = spans.select("start", "end", F.explode(F.sequence(F.to_date("start"), F.to_date(last_moment))).alias("day"))
    changes = days.select("day", F.explode(F.array(
        F.struct(F.greatest("start", F.col("day").cast("timestamp")).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")),
    )).alias("c")).select("day", "c.at", "c.change").where(F.to_date("at") == F.col("day"))
    per_second = changes.groupBy("day", "at").agg(F.sum("change").alias("change"),
                                                  F.count_if(F.col("change") > 0).alias("started"))
    running = F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    return (
        per_second.withColumn("under_way", running)
        .groupBy("day")
        .agg(F.sum("started").alias("trips"), F.max("under_way").alias("peak"),
             F.min(F.struct(-F.col("under_way"), F.col("at")))["at"].alias("peak_at"))
    )


def fleet_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many cleaned completed trips were on the road at once at each day's busiest moment, and when."""
    use_utc(spark)
    return busiest_moments(plausible(typed_trips(read_table(spark, tables_dir, "trip_records"))))


def next_slot_forecasts(demand: DataFrame) -> DataFrame:
    """Expected requests per cell and slot, next to the requests that then arrived.

    ``demand`` has one row per ``pickup_cell_6`` and ``slot_start`` with
    ``requests``; slots without a row had none. The result covers each slot
    that had requests and the slot after it. Four simple rules stand by: the
    count of the slot before, the means of the last hour and the last day, and
    the mean of the same slot on the last seven days. Each forecast uses the
    rule with the smallest total error in the cell so far, so it rests on earlier
    slots only. The slot after the latest one of the table has no count yet.

    Windows run over the slots of one cell, so they grow with the time covered,
    not with the number of requests.
    """
    slot = F.floor(F.unix_seconds("slot_start") / (60 * DEMAND_SLOT_MIN)).alias("slot")
    known = demand.select("pickup_cell_6", slot, "requests")
    rows = known.unionByName(known.select("pickup_cell_6", (F.col("slot") + 1).alias("slot"),
                                          F.lit(0).cast("bigint").alias("requests")))
    rows = rows.groupBy("pickup_cell_6", "slot").agg(F.sum("requests").alias("requests"))
    rows = rows.withColumns({"day": F.floor(F.col("slot") / SLOTS_PER_DAY), "of_day": F.col("slot") % SLOTS_PER_DAY})

    by_slot = Window.partitionBy("pickup_cell_6").orderBy("slot")
    by_day = Window.partitionBy("pickup_cell_6", "of_day").orderBy("day")

    def mean_before(window, steps: int) -> F.Column:
        return F.coalesce(F.sum("requests").over(window.rangeBetween(-steps, -1)), F.lit(0)) / F.lit(float(steps))

    rules = {"last_day": mean_before(by_slot, SLOTS_PER_DAY), "last_hour": mean_before(by_slot, SLOTS_PER_HOUR),
             "same_slot": mean_before(by_day, 7), "slot_before": mean_before(by_slot, 1)}
    earlier = by_slot.rowsBetween(Window.unboundedPreceding, -1)
    guesses = rows.withColumns(rules)
    past_error = {name: F.coalesce(F.sum(F.abs(F.col(name) - F.col("requests"))).over(earlier), F.lit(0.0))
                  for name in rules}
    ranked = F.array_min(F.array(*[F.struct(past_error[name].alias("error"), F.lit(k).alias("rule"),
                                            F.col(name).alias("forecast")) for k, name in enumerate(rules)]))
    latest = known.agg(F.max("slot").alias("latest"))  # one row
    arrived = F.when(F.col("slot") <= F.col("latest"), F.col("requests"))
    return guesses.withColumn("forecast", ranked["forecast"]).crossJoin(F.broadcast(latest)).select(
        "pickup_cell_6",
        F.timestamp_seconds(F.col("slot") * 60 * DEMAND_SLOT_MIN).alias("slot_start"),
        "forecast",
        arrived.alias("requests"),
        F.abs(F.col("forecast") - arrived).alias("abs_error"),
    )


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-slot request counts expected per coarse pickup cell, with their error once the slot has passed."""
    use_utc(spark)
    return next_slot_forecasts(demand_counts(read_table(spark, tables_dir, "trip_requests")))


# DuckDB statement of the busiest moments: counts the trips under way at every start.
FLEET_PEAK_SQL = f"""
WITH clean AS (
  SELECT id, pickup_datetime AS start, trip_duration AS seconds FROM ({TYPED_TRIPS_SQL})
  WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    AND passenger_count > 0 AND pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL AND dropoff_lon IS NOT NULL
    AND dropoff_lat IS NOT NULL AND trip_duration > 90 AND trip_duration < 7200
), one AS (
  SELECT start, start + to_seconds(seconds) AS stop FROM clean
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seconds DESC, start) = 1
), daily AS (
  SELECT CAST(start AS DATE) AS day, start, stop FROM one
  UNION ALL
  SELECT CAST(stop AS DATE), CAST(CAST(stop AS DATE) AS TIMESTAMP), stop FROM one
  WHERE CAST(stop AS DATE) > CAST(start AS DATE) AND stop > CAST(CAST(stop AS DATE) AS TIMESTAMP)
), moments AS (
  SELECT m.day, m.start AS moment, count(*) AS under_way
  FROM (SELECT DISTINCT day, start FROM daily) m
  JOIN daily d ON d.day = m.day AND d.start <= m.start AND d.stop > m.start
  GROUP BY ALL
)
SELECT day, (SELECT count(*) FROM daily d WHERE d.day = m.day) AS trips, max(under_way) AS peak,
       first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM moments m GROUP BY day
"""
