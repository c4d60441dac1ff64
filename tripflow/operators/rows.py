"""Stages that filter, sample, order and de-duplicate rows."""

from __future__ import annotations

from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.base import Stage, param


class DropOutliers(Stage):
    """Keeps rows whose value lies within the given bounds; NULLs are dropped.

    At least one bound is required and the lower may not exceed the upper.
    Bounds are strict unless ``inclusive`` is set.
    """

    column = param("column", "column to test", TypeConverters.toString)
    lower = param("lower", "lower bound or None")
    upper = param("upper", "upper bound or None")
    inclusive = param("inclusive", "whether the bounds themselves are kept", TypeConverters.toBoolean)

    def __init__(self, column: str | None = None, lower: float | None = None, upper: float | None = None,
                 inclusive: bool = False):
        super().__init__()
        self._setDefault(lower=None, upper=None, inclusive=False)
        if column is not None:
            self._set(column=column, lower=lower, upper=upper, inclusive=inclusive)
            self._validate()

    def _validate(self) -> None:
        lo, hi = self.getOrDefault(self.lower), self.getOrDefault(self.upper)
        if lo is None and hi is None:
            raise ValueError("DropOutliers needs a lower or an upper bound")
        if lo is not None and hi is not None and lo > hi:
            raise ValueError(f"lower bound {lo} exceeds upper bound {hi}")

    def _apply(self, df: DataFrame) -> DataFrame:
        c = F.col(self.getOrDefault(self.column))
        lo, hi = self.getOrDefault(self.lower), self.getOrDefault(self.upper)
        closed = self.getOrDefault(self.inclusive)
        cond = c.isNotNull()
        if lo is not None:
            cond = cond & ((c >= lo) if closed else (c > lo))
        if hi is not None:
            cond = cond & ((c <= hi) if closed else (c < hi))
        return df.where(cond)


class DropNulls(Stage):
    """Removes rows with NULL, or NaN in a floating-point column, in any listed column."""

    columns = param("columns", "columns that must be present", TypeConverters.toListString)

    def __init__(self, columns: list[str] | None = None):
        super().__init__()
        if columns is not None:
            self._set_and_validate(columns=list(columns))

    def _validate(self) -> None:
        if not self.getOrDefault(self.columns):
            raise ValueError("DropNulls needs at least one column")

    def _apply(self, df: DataFrame) -> DataFrame:
        return df.dropna(how="any", subset=self.getOrDefault(self.columns))


class FilterRows(Stage):
    """Keeps rows for which a SQL condition is true; NULL counts as false."""

    condition = param("condition", "SQL boolean expression", TypeConverters.toString)

    def __init__(self, condition: str | None = None):
        super().__init__()
        if condition is not None:
            self._set_and_validate(condition=condition)

    def _apply(self, df: DataFrame) -> DataFrame:
        return df.where(F.expr(self.getOrDefault(self.condition)))


class SampleRows(Stage):
    """Seeded random sample of about ``ratio`` of the rows.

    Without replacement each row is kept independently with probability
    ``ratio`` (Bernoulli); with replacement each row appears a Poisson number
    of times. The same seed on the same partitioning repeats the sample. With
    ``key``, a column that tells the rows apart, a hash of it decides, and the
    same rows come back however the table is split into tasks.
    """

    ratio = param("ratio", "expected fraction of rows", TypeConverters.toFloat)
    with_replacement = param("with_replacement", "Poisson sampling", TypeConverters.toBoolean)
    seed = param("seed", "random seed", TypeConverters.toInt)
    key = param("key", "column whose hash decides", TypeConverters.toString)

    def __init__(self, ratio: float | None = None, with_replacement: bool = False, seed: int = 17,
                 key: str | None = None):
        super().__init__()
        self._setDefault(with_replacement=False, seed=17)
        if ratio is not None:
            by_key = {} if key is None else {"key": key}
            self._set_and_validate(ratio=float(ratio), with_replacement=with_replacement, seed=seed, **by_key)

    def _validate(self) -> None:
        r = self.getOrDefault(self.ratio)
        if r < 0 or (r > 1 and not self.getOrDefault(self.with_replacement)):
            raise ValueError(f"sample ratio {r} is out of range")
        if self.isDefined(self.key) and self.getOrDefault(self.with_replacement):
            raise ValueError("a sample by key is without replacement")

    def _apply(self, df: DataFrame) -> DataFrame:
        if self.isDefined(self.key):
            unit = F.shiftrightunsigned(F.xxhash64(F.lit(self.getOrDefault(self.seed)), self.getOrDefault(self.key)), 11)
            return df.where(unit < self.getOrDefault(self.ratio) * float(1 << 53))
        return df.sample(self.getOrDefault(self.with_replacement), self.getOrDefault(self.ratio),
                         self.getOrDefault(self.seed))


class SortRows(Stage):
    """Global order by the given columns, ascending with NULLs first.

    A hash of the whole row is added as the last sort key, so a value shared by
    a large share of the rows still spreads over many range partitions.
    """

    columns = param("columns", "sort keys", TypeConverters.toListString)
    ascending = param("ascending", "ascending order", TypeConverters.toBoolean)

    def __init__(self, columns: list[str] | None = None, ascending: bool = True):
        super().__init__()
        self._setDefault(ascending=True)
        if columns is not None:
            self._set_and_validate(columns=list(columns), ascending=ascending)

    def _apply(self, df: DataFrame) -> DataFrame:
        asc = self.getOrDefault(self.ascending)
        keys = [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last()
                for c in self.getOrDefault(self.columns)]
        spread = F.xxhash64(*[F.col(c) for c in df.columns])
        return df.orderBy(*keys, spread)


class DistinctRows(Stage):
    """Whole-row distinct; NULLs in the same column compare equal."""

    def _apply(self, df: DataFrame) -> DataFrame:
        return df.distinct()


class DedupByKey(Stage):
    """One row per key, whole and unchanged; which row survives is open. Empty keys are rejected."""

    columns = param("columns", "key columns", TypeConverters.toListString)

    def __init__(self, columns: list[str] | None = None):
        super().__init__()
        if columns is not None:
            self._set_and_validate(columns=list(columns))

    def _validate(self) -> None:
        if not self.getOrDefault(self.columns):
            raise ValueError("DedupByKey needs at least one key column; use DistinctRows for whole rows")

    def _apply(self, df: DataFrame) -> DataFrame:
        return df.dropDuplicates(self.getOrDefault(self.columns))
