"""The flow of trips between cells: frequent routes, and where taxis end up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.plans.trips import typed_trips, with_end_cells
from tripflow.session import job_dir, use_utc
from tripflow.sources.readers import read_table
from tripflow.sources.sinks import write_intermediate, write_parquet

ROUTE_LEVEL, FLOW_LEVEL = 12, 14
TOP_ROUTES = 10
# Routes a summary keeps track of. Its counts are off by 3.5 / 65,536 of the rows at most.
TRACKED_ROUTES = 49_152

# Share of steps at which a taxi takes a trip from where it is.
FOLLOW_SHARE = 0.85
# The ranking ends when no cell's importance changes by more than this part of it in a step.
STEADY_CHANGE = 1e-4
STEPS_PER_WRITE = 5


def _between_cells(spark: SparkSession, tables_dir: str, level: int) -> DataFrame:
    """Completed trips that start and end in a known cell: ``pickup_datetime``, ``start`` and ``end``."""
    use_utc(spark)
    trips = with_end_cells(typed_trips(read_table(spark, tables_dir, "trip_records")), [
        ("pickup_lat", "pickup_lon", {"start": level}), ("dropoff_lat", "dropoff_lon", {"end": level})])
    return trips.select("pickup_datetime", "start", "end").where("start IS NOT NULL AND end IS NOT NULL")


# ---------------------------------------------------------------------------
# Frequent routes


def route_summaries(trips: DataFrame) -> DataFrame:
    """One small summary of the most frequent routes per pickup day."""
    route = trips.where("pickup_datetime IS NOT NULL").select(
        F.to_date("pickup_datetime").alias("day"), F.concat_ws(" ", "start", "end").alias("route"))
    return route.groupBy("day").agg(F.expr(f"approx_top_k_accumulate(route, {TRACKED_ROUTES})").alias("summary"))


def top_routes(summaries: DataFrame, top: int = TOP_ROUTES) -> DataFrame:
    """The most frequent routes of each day and of each month, whose summary is made of those of its days."""
    combined = F.expr(f"approx_top_k_combine(summary, {TRACKED_ROUTES})").alias("summary")
    months = summaries.groupBy(F.trunc("day", "month").alias("period_start")).agg(combined)
    periods = summaries.select(F.lit("day").alias("period"), F.col("day").alias("period_start"), "summary").unionByName(
        months.withColumn("period", F.lit("month")))
    listed = periods.select("period", "period_start", F.posexplode(F.expr(f"approx_top_k_estimate(summary, {top})")))
    cells = F.split("col.item", " ")
    return listed.select(
        "period", "period_start", (F.col("pos") + 1).alias("rank"), cells[0].alias(f"pickup_cell_{ROUTE_LEVEL}"),
        cells[1].alias(f"dropoff_cell_{ROUTE_LEVEL}"), F.col("col.count").alias("trips"))


def frequent_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent routes of each day and month, read from stored daily summaries."""
    summaries = route_summaries(_between_cells(spark, tables_dir, ROUTE_LEVEL))
    return top_routes(write_parquet(summaries, job_dir(spark, tables_dir, "route_summaries")))


# ---------------------------------------------------------------------------
# Importance of cells


def flow_importance(trips: DataFrame) -> DataFrame:
    """Share of time that a taxi spends in each cell when it keeps taking trips (``start``, ``end``).

    At each step it takes any trip from its cell, or (at 15% of steps, and always
    where no trip starts) goes to any cell. Trips are counted per pair of cells once;
    the steps then only read these counts. Every few steps the shares are written, which
    keeps the plan short and lets a lost executor start again from there.
    """
    pairs = write_intermediate(trips.groupBy("start", "end").agg(F.count(F.lit(1)).alias("n")), "cell-flow")
    starts = pairs.groupBy(F.col("start").alias("cell")).agg(F.sum("n").alias("pickups"))
    ends = pairs.groupBy(F.col("end").alias("cell")).agg(F.sum("n").alias("dropoffs"))
    cells = write_intermediate(starts.join(ends, "cell", "full").fillna(0), "flow-cells")
    count = cells.count()
    leaving = cells.select(F.col("cell").alias("start"), "pickups")
    shares = write_intermediate(pairs.join(leaving, "start").select(
        "start", F.col("end").alias("cell"), (F.col("n") / F.col("pickups")).alias("share")), "flow-shares")
    ranked = cells.withColumn("importance", F.lit(1.0 / max(count, 1)))
    change = 1.0 if count else 0.0
    while change > STEADY_CHANGE:
        for _ in range(STEPS_PER_WRITE):
            before = ranked.select(F.col("cell").alias("start"), F.col("importance").alias("from"))
            arriving = shares.join(before, "start").groupBy("cell").agg(F.sum(F.col("from") * F.col("share")).alias("in"))
            # whoever does not follow a trip is spread over all cells, so that the shares add up to 1
            spread = arriving.agg(((1 - FOLLOW_SHARE * F.coalesce(F.sum("in"), F.lit(0.0))) / count).alias("spread"))
            moved = FOLLOW_SHARE * F.coalesce("in", F.lit(0.0)) + F.col("spread")
            ranked = ranked.select("cell", "pickups", "dropoffs", F.col("importance").alias("last")).join(
                arriving, "cell", "left").crossJoin(spread).select(  # a single row
                "cell", "pickups", "dropoffs", "last", moved.alias("importance"))
        ranked = write_intermediate(ranked, "importance")
        change = ranked.agg(F.max(F.abs(F.col("importance") / F.col("last") - 1))).first()[0]
    return ranked.select("cell", "pickups", "dropoffs", "importance")


def cell_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-14 cells with their trips and their place in the flow of trips."""
    return flow_importance(_between_cells(spark, tables_dir, FLOW_LEVEL)).withColumnRenamed("cell", f"cell_{FLOW_LEVEL}")
