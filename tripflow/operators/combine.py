"""Stages that combine the piped table with a second table: joins and unions."""

from __future__ import annotations

from pyspark.ml.param import TypeConverters
from pyspark.ml.util import MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.base import Stage, param

# Join kinds and the Spark join type each one runs as.
JOIN_KINDS = {
    "inner": "inner",
    "left": "left",
    "left_outer": "left",
    "right": "right",
    "right_outer": "right",
    "full": "full",
    "outer": "full",
    "full_outer": "full",
    "left_semi": "left_semi",
    "semi": "left_semi",
    "left_anti": "left_anti",
    "anti": "left_anti",
    "cross": "cross",
}


class _SecondInput(Stage):
    """A stage with a second input: a live DataFrame, or a session view read when the stage runs."""

    view = param("view", "session view holding the second input", TypeConverters.toString)

    def __init__(self, other: DataFrame | str | None = None):
        super().__init__()
        self._other: DataFrame | None = None
        if isinstance(other, DataFrame):
            self._other = other
        elif other is not None:
            self._set(view=str(other))

    def _second(self, df: DataFrame) -> DataFrame:
        if self._other is not None:
            return self._other
        if not self.isDefined(self.view):
            raise ValueError(f"{type(self).__name__} has no second input")
        # resolved on every run, so a reused pipeline sees the view as it is now
        return df.sparkSession.table(self.getOrDefault(self.view))

    def write(self) -> MLWriter:
        if self._other is not None:
            raise ValueError(
                f"{type(self).__name__} holds a live DataFrame and cannot be saved; pass a view name instead"
            )
        return super().write()


class Join(_SecondInput):
    """Equi-join of the piped table (left) with a second table on same-named columns.

    Keys appear once and first, NULL keys never match, and repeated keys
    multiply rows. ``cross`` takes no keys. The join algorithm is Spark's
    choice; with adaptive execution a skewed key is split at run time.
    """

    on = param("on", "key columns", TypeConverters.toListString)
    how = param("how", "join kind", TypeConverters.toString)

    def __init__(self, other: DataFrame | str | None = None, on: list[str] | None = None, how: str = "inner"):
        super().__init__(other)
        self._setDefault(on=[], how="inner")
        self._set(how=how)
        if on is not None:
            self._set(on=list(on))
        if other is not None or on is not None:
            # a stage built empty is being loaded; its saved settings come next
            self._validate()

    def _validate(self) -> None:
        how = self.getOrDefault(self.how)
        if how not in JOIN_KINDS:
            raise ValueError(f"unknown join kind {how!r}; expected one of {sorted(JOIN_KINDS)}")
        keys = self.getOrDefault(self.on)
        if JOIN_KINDS[how] == "cross" and keys:
            raise ValueError("a cross join takes no key columns")
        if JOIN_KINDS[how] != "cross" and not keys:
            raise ValueError("an equi-join needs at least one key column")

    def _apply(self, df: DataFrame) -> DataFrame:
        other = self._second(df)
        kind = JOIN_KINDS[self.getOrDefault(self.how)]
        if kind == "cross":
            return df.crossJoin(other)
        return df.join(other, on=self.getOrDefault(self.on), how=kind)


class Union(_SecondInput):
    """Appends the second table by column position, keeping duplicates; names come from the piped table."""

    def _apply(self, df: DataFrame) -> DataFrame:
        return df.union(self._second(df))


class GroupCount(Stage):
    """One row per group with its size; NULL is a group of its own."""

    group_by = param("group_by", "grouping columns", TypeConverters.toListString)
    output_col = param("output_col", "name of the count column", TypeConverters.toString)

    def __init__(self, group_by: list[str] | None = None, output_col: str = "count"):
        super().__init__()
        self._setDefault(output_col="count")
        if group_by is not None:
            self._set_and_validate(group_by=list(group_by), output_col=output_col)

    def _apply(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.getOrDefault(self.group_by)).agg(
            F.count(F.lit(1)).alias(self.getOrDefault(self.output_col))
        )
