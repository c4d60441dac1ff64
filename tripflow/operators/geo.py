"""Stages that tag points with geographic cells and measure cell distances."""

from __future__ import annotations

from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame

from tripflow.functions.geo import _check_level, cell_distance, cell_token
from tripflow.operators.base import Stage, param


class CellToken(Stage):
    """Adds the token of the S2 cell at ``level`` holding each (lat, lon) point; NULL for invalid points."""

    level = param("level", "cell level 0-30", TypeConverters.toInt)
    lat_col = param("lat_col", "latitude column, degrees", TypeConverters.toString)
    lon_col = param("lon_col", "longitude column, degrees", TypeConverters.toString)
    output_col = param("output_col", "output column", TypeConverters.toString)

    def __init__(self, level: int | None = None, lat_col: str = "lat", lon_col: str = "lon",
                 output_col: str = "cell_id"):
        super().__init__()
        if level is not None:
            _check_level(level)
            self._set_and_validate(level=level, lat_col=lat_col, lon_col=lon_col, output_col=output_col)

    def _apply(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.getOrDefault(self.output_col),
            cell_token(self.getOrDefault(self.lat_col), self.getOrDefault(self.lon_col), self.getOrDefault(self.level)),
        )


class CellTokens(Stage):
    """Adds several cell tokens in one projection, so rows pass the cell kernels once.

    ``cells`` lists (level, lat column, lon column, output column) entries.
    """

    cells = param("cells", "[level, lat column, lon column, output column] entries")

    def __init__(self, cells: list[tuple[int, str, str, str]] | None = None):
        super().__init__()
        if cells is not None:
            entries = [[int(_check_level(lv)), str(lat), str(lon), str(out)] for lv, lat, lon, out in cells]
            self._set_and_validate(cells=entries)

    def _apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns({out: cell_token(lat, lon, lv) for lv, lat, lon, out in self.getOrDefault(self.cells)})


class CellDistance(Stage):
    """Adds the great-circle km between the centres of two cells given by tokens (float, rounded)."""

    from_col = param("from_col", "first token column", TypeConverters.toString)
    to_col = param("to_col", "second token column", TypeConverters.toString)
    output_col = param("output_col", "output column", TypeConverters.toString)
    decimals = param("decimals", "decimals to round to, or None for no rounding")

    def __init__(self, from_col: str | None = None, to_col: str | None = None, output_col: str = "distance",
                 decimals: int | None = 2):
        super().__init__()
        self._setDefault(decimals=2)
        if from_col is not None:
            self._set(from_col=from_col, to_col=to_col, output_col=output_col, decimals=decimals)

    def _apply(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.getOrDefault(self.output_col),
            cell_distance(self.getOrDefault(self.from_col), self.getOrDefault(self.to_col),
                          self.getOrDefault(self.decimals)),
        )
