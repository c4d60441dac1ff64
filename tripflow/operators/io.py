"""Stages with a side effect that pass the table on: file and view sinks, and a preview."""

from __future__ import annotations

from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame

from tripflow.operators.base import Stage, param
from tripflow.sources.sinks import write_parquet


class SaveToParquet(Stage):
    """Writes the table to a Parquet folder, replacing its content, and continues from the written files.

    Returning a read of the files means later steps and actions reuse the
    written rows instead of computing the plan again.
    """

    path = param("path", "output folder", TypeConverters.toString)

    def __init__(self, path: str | None = None):
        super().__init__()
        if path is not None:
            self._set_and_validate(path=path)

    def _apply(self, df: DataFrame) -> DataFrame:
        return write_parquet(df, self.getOrDefault(self.path))


class SaveToView(Stage):
    """Creates or replaces a session view of the table; passes the table on."""

    name = param("name", "view name", TypeConverters.toString)

    def __init__(self, name: str | None = None):
        super().__init__()
        if name is not None:
            self._set_and_validate(name=name)

    def _apply(self, df: DataFrame) -> DataFrame:
        df.createOrReplaceTempView(self.getOrDefault(self.name))
        return df


class DropView(Stage):
    """Drops a session view; the piped table stays usable."""

    name = param("name", "view name", TypeConverters.toString)

    def __init__(self, name: str | None = None):
        super().__init__()
        if name is not None:
            self._set_and_validate(name=name)

    def _apply(self, df: DataFrame) -> DataFrame:
        df.sparkSession.catalog.dropTempView(self.getOrDefault(self.name))
        return df


class ReadView(Stage):
    """Replaces the piped table by a session view, resolved each time the stage runs."""

    name = param("name", "view name", TypeConverters.toString)

    def __init__(self, name: str | None = None):
        super().__init__()
        if name is not None:
            self._set_and_validate(name=name)

    def _apply(self, df: DataFrame) -> DataFrame:
        return df.sparkSession.table(self.getOrDefault(self.name))


class Preview(Stage):
    """Prints the first rows in the middle of a job and passes the table on unchanged."""

    rows = param("rows", "rows to print", TypeConverters.toInt)
    truncate = param("truncate", "shorten long values", TypeConverters.toBoolean)

    def __init__(self, rows: int = 20, truncate: bool = False):
        super().__init__()
        if isinstance(rows, bool) or not isinstance(rows, int) or rows < 0:
            raise ValueError(f"rows must be a non-negative integer, got {rows!r}")
        self._set(rows=rows, truncate=bool(truncate))

    def _apply(self, df: DataFrame) -> DataFrame:
        df.show(self.getOrDefault(self.rows), truncate=self.getOrDefault(self.truncate))
        return df
