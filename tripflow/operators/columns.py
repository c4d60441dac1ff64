"""Stages that pick, drop, rename and type columns."""

from __future__ import annotations

from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripflow.functions.typing import parse_as
from tripflow.operators.base import Stage, param


class SelectColumns(Stage):
    """Keeps the named columns in list order; an unknown name is an error."""

    columns = param("columns", "names to keep, in output order", TypeConverters.toListString)

    def __init__(self, columns: list[str] | None = None):
        super().__init__()
        if columns is not None:
            self._set_and_validate(columns=list(columns))

    def _validate(self) -> None:
        if not self.getOrDefault(self.columns):
            raise ValueError("SelectColumns needs at least one column")

    def _apply(self, df: DataFrame) -> DataFrame:
        wanted = self.getOrDefault(self.columns)
        missing = [c for c in wanted if c not in df.columns]
        if missing:
            raise ValueError(f"columns not in the table: {missing}; table has {df.columns}")
        return df.select(*[df[c] for c in wanted])


class DropColumns(Stage):
    """Removes columns; names that are absent are ignored."""

    columns = param("columns", "names to remove", TypeConverters.toListString)

    def __init__(self, columns: list[str] | None = None):
        super().__init__()
        if columns is not None:
            self._set_and_validate(columns=list(columns))

    def _apply(self, df: DataFrame) -> DataFrame:
        return df.drop(*[c for c in self.getOrDefault(self.columns) if c in df.columns])


class RenameColumns(Stage):
    """Renames columns by an ordered map; later entries act on the result of earlier ones.

    So ``a -> b, b -> c`` ends at ``c``. Names that are absent when their entry
    is reached are ignored. Values and column order are unchanged.
    """

    mapping = param("mapping", "ordered [old, new] pairs")

    def __init__(self, mapping: dict[str, str] | list[tuple[str, str]] | None = None):
        super().__init__()
        if mapping is not None:
            pairs = list(mapping.items()) if isinstance(mapping, dict) else list(mapping)
            self._set_and_validate(mapping=[[str(a), str(b)] for a, b in pairs])

    def _apply(self, df: DataFrame) -> DataFrame:
        names = list(df.columns)
        for old, new in self.getOrDefault(self.mapping):
            names = [new if n == old else n for n in names]
        if names == list(df.columns):
            return df
        return df.toDF(*names)


class CastColumns(Stage):
    """Types columns in place by a name-to-type map; values that do not convert become NULL.

    Types are Spark type names or ``date(PATTERN)`` / ``timestamp(PATTERN)``;
    see ``tripflow.functions.typing.parse_as`` for the text rules. Names that
    are not columns are ignored. All columns change in one projection.
    """

    types = param("types", "ordered [column, type] pairs")

    def __init__(self, types: dict[str, str] | list[tuple[str, str]] | None = None):
        super().__init__()
        if types is not None:
            pairs = list(types.items()) if isinstance(types, dict) else list(types)
            self._set_and_validate(types=[[str(a), str(b)] for a, b in pairs])

    def _apply(self, df: DataFrame) -> DataFrame:
        fields = {f.name: f.dataType for f in df.schema.fields}
        changes = {
            name: parse_as(df[name], spec, source_is_text=isinstance(fields[name], T.StringType))
            for name, spec in self.getOrDefault(self.types)
            if name in fields
        }
        return df.withColumns(changes) if changes else df
