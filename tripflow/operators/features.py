"""Feature stages: calendar parts, shifted times, time slots, duration units and demand counts."""

from __future__ import annotations

from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.temporal import (
    DURATION_UNITS,
    TIME_PARTS,
    add_minutes,
    check_slot_size,
    duration_in,
    slot_of_hour,
    slot_start,
    time_part,
)
from tripflow.operators.base import Stage, param
from tripflow.operators.lookup import attach, stored_lookup


class TimeFeatures(Stage):
    """Adds calendar parts of a timestamp column in one projection.

    ``parts`` names each output after its part; ``named_parts`` (output name to
    part) sets the names and wins over ``parts``. One of them is required.
    Parts: date, year, month, day_of_month, day_of_week (Sunday = 1), hour,
    minute, second.
    """

    timestamp_col = param("timestamp_col", "timestamp column", TypeConverters.toString)
    parts = param("parts", "ordered [output, part] pairs")

    def __init__(self, timestamp_col: str | None = None, parts: list[str] | None = None,
                 named_parts: dict[str, str] | None = None):
        super().__init__()
        if timestamp_col is not None:
            if named_parts is not None:
                pairs = [[str(k), str(v)] for k, v in named_parts.items()]
            elif parts is not None:
                pairs = [[str(p), str(p)] for p in parts]
            else:
                raise ValueError("TimeFeatures needs parts or named_parts")
            self._set_and_validate(timestamp_col=timestamp_col, parts=pairs)

    def _validate(self) -> None:
        pairs = self.getOrDefault(self.parts)
        if not pairs:
            raise ValueError("TimeFeatures needs at least one part")
        for _, part in pairs:
            if part not in TIME_PARTS:
                raise ValueError(f"unknown time part {part!r}; expected one of {sorted(TIME_PARTS)}")

    def _apply(self, df: DataFrame) -> DataFrame:
        ts = F.col(self.getOrDefault(self.timestamp_col))
        return df.withColumns({name: time_part(ts, part) for name, part in self.getOrDefault(self.parts)})


class AddMinutes(Stage):
    """Shifts a timestamp by signed minutes after dropping fractions of a second."""

    minutes = param("minutes", "signed minutes", TypeConverters.toInt)
    timestamp_col = param("timestamp_col", "timestamp column", TypeConverters.toString)
    output_col = param("output_col", "output column", TypeConverters.toString)

    def __init__(self, minutes: int | None = None, timestamp_col: str = "timestamp",
                 output_col: str = "output_timestamp"):
        super().__init__()
        if minutes is not None:
            if isinstance(minutes, bool) or not isinstance(minutes, int):
                raise ValueError(f"minutes must be an integer, got {minutes!r}")
            self._set_and_validate(minutes=minutes, timestamp_col=timestamp_col, output_col=output_col)

    def _apply(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOrDefault(self.output_col),
                             add_minutes(self.getOrDefault(self.timestamp_col), self.getOrDefault(self.minutes)))


class SlotOfHour(Stage):
    """Zero-based fixed-size slot within the hour (minute div size), as bigint; size in 1-30."""

    size_min = param("size_min", "slot size in minutes", TypeConverters.toInt)
    timestamp_col = param("timestamp_col", "timestamp column", TypeConverters.toString)
    output_col = param("output_col", "output column", TypeConverters.toString)

    def __init__(self, size_min: int | None = None, timestamp_col: str = "timestamp",
                 output_col: str = "slot_of_hour"):
        super().__init__()
        if size_min is not None:
            check_slot_size(size_min)
            self._set_and_validate(size_min=size_min, timestamp_col=timestamp_col, output_col=output_col)

    def _apply(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOrDefault(self.output_col),
                             slot_of_hour(self.getOrDefault(self.timestamp_col), self.getOrDefault(self.size_min)))


class DurationUnits(Stage):
    """Seconds to whole minutes or hours, halves away from zero, as double.

    The output name defaults to the unit's name. Text seconds are read as
    decimal numbers; unreadable text gives NULL.
    """

    unit = param("unit", "minute or hour", TypeConverters.toString)
    seconds_col = param("seconds_col", "column of seconds", TypeConverters.toString)
    output_col = param("output_col", "output column", TypeConverters.toString)

    def __init__(self, unit: str | None = None, seconds_col: str | None = None, output_col: str | None = None):
        super().__init__()
        if unit is not None:
            if unit not in DURATION_UNITS:
                raise ValueError(f"unknown duration unit {unit!r}; expected one of {sorted(DURATION_UNITS)}")
            self._set_and_validate(unit=unit, seconds_col=seconds_col, output_col=output_col or unit)

    def _apply(self, df: DataFrame) -> DataFrame:
        name = self.getOrDefault(self.seconds_col)
        is_text = isinstance(df.schema[name].dataType, T.StringType)
        return df.withColumn(self.getOrDefault(self.output_col),
                             duration_in(df[name], self.getOrDefault(self.unit), is_text=is_text))


def request_counts(df: DataFrame, cells: list[tuple[str, str]], timestamp_col: str, slot_size_min: int) -> DataFrame:
    """Adds, for each ``(cell column, output column)``, the number of rows sharing that cell and the time slot.

    A slot is (date, hour, minute div size) of the timestamp; a row counts
    itself. A count is NULL when its cell or the time is NULL, and such rows
    are counted for nobody. Row count and column order are unchanged; the
    counts come last.

    Plan: every row is stacked once per cell column and all counts come from
    one aggregation, combined on the map side, so a hot cell never lands whole
    in one task. The count table (one row per busy cell and slot, far fewer
    than the rows) is written once and attached back by joins that Spark picks
    by its size in bytes.
    """
    check_slot_size(slot_size_min)
    slot_col = "__slot"
    keyed = df.drop(*[out for _, out in cells if out in df.columns]).withColumn(
        slot_col, slot_start(timestamp_col, slot_size_min))
    stacked = keyed.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("which"), F.col(cell).cast("string").alias("cell"))
                            for i, (cell, _) in enumerate(cells)])).alias("k"),
        slot_col,
    ).where(F.col("k.cell").isNotNull() & F.col(slot_col).isNotNull())
    counts = stacked.groupBy(F.col("k.which").alias("which"), F.col("k.cell").alias("cell"), slot_col).agg(
        F.count(F.lit(1)).alias("n"))
    stored = stored_lookup(counts, "demand-counts")
    out = keyed
    for i, (cell, output) in enumerate(cells):
        part = stored.where(F.col("which") == i).withColumnRenamed("n", output)
        out = attach(out, part, [(cell, "cell"), (slot_col, slot_col)], [output])
    return out.drop(slot_col)


def request_count(df: DataFrame, cell_col: str, timestamp_col: str, slot_size_min: int, output_col: str) -> DataFrame:
    """Adds the number of rows sharing the row's cell and time slot; see ``request_counts``."""
    return request_counts(df, [(cell_col, output_col)], timestamp_col, slot_size_min)


class RequestCount(Stage):
    """Adds the number of rows in the same cell and time slot; see ``request_count``."""

    slot_size_min = param("slot_size_min", "slot size in minutes", TypeConverters.toInt)
    cell_col = param("cell_col", "cell token column", TypeConverters.toString)
    timestamp_col = param("timestamp_col", "timestamp column", TypeConverters.toString)
    output_col = param("output_col", "output column", TypeConverters.toString)

    def __init__(self, slot_size_min: int | None = None, cell_col: str = "cell_token",
                 timestamp_col: str = "timestamp", output_col: str = "request_count"):
        super().__init__()
        if slot_size_min is not None:
            check_slot_size(slot_size_min)
            self._set_and_validate(slot_size_min=slot_size_min, cell_col=cell_col, timestamp_col=timestamp_col,
                                   output_col=output_col)

    def _apply(self, df: DataFrame) -> DataFrame:
        return request_count(df, self.getOrDefault(self.cell_col), self.getOrDefault(self.timestamp_col),
                             self.getOrDefault(self.slot_size_min), self.getOrDefault(self.output_col))


class RequestCounts(Stage):
    """Adds demand counts for several cell columns on one time slot, from one aggregation.

    ``cells`` lists (cell column, output column) pairs; see ``request_counts``.
    """

    cells = param("cells", "[cell column, output column] pairs")
    slot_size_min = param("slot_size_min", "slot size in minutes", TypeConverters.toInt)
    timestamp_col = param("timestamp_col", "timestamp column", TypeConverters.toString)

    def __init__(self, slot_size_min: int | None = None, cells: list[tuple[str, str]] | None = None,
                 timestamp_col: str = "timestamp"):
        super().__init__()
        if slot_size_min is not None:
            check_slot_size(slot_size_min)
            if not cells:
                raise ValueError("RequestCounts needs at least one (cell column, output column) pair")
            self._set_and_validate(slot_size_min=slot_size_min, cells=[[str(c), str(o)] for c, o in cells],
                                   timestamp_col=timestamp_col)

    def _apply(self, df: DataFrame) -> DataFrame:
        return request_counts(df, [tuple(p) for p in self.getOrDefault(self.cells)],
                              self.getOrDefault(self.timestamp_col), self.getOrDefault(self.slot_size_min))
