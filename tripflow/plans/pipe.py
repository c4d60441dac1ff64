"""Composing stages: chains and whole-table branches.

A chain applies stages left to right and is itself a stage, so chains nest.
A branch sends the whole table down one of two stage lists; the choice is
made on the driver before any row is read, so it never becomes a per-row
``when``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from tripflow.operators.base import param


def chain(stages: Sequence[Transformer] | None = None) -> PipelineModel:
    """A stage applying ``stages`` left to right; an empty list is the identity."""
    return PipelineModel(list(stages or []))


def has_column(name: str) -> dict:
    """Branch condition: the table has a column named exactly ``name`` (case matters)."""
    return {"has_columns": [name], "mode": "any"}


def has_columns(names: Sequence[str], mode: str = "all") -> dict:
    """Branch condition: the table has all (``mode='all'``) or any of ``names``."""
    if mode not in ("all", "any"):
        raise ValueError(f"mode must be 'all' or 'any', got {mode!r}")
    return {"has_columns": list(names), "mode": mode}


class Branch(Transformer, MLWritable, MLReadable):
    """Runs ``then`` or ``otherwise`` on the whole table.

    ``condition`` is a boolean, a ``has_column`` / ``has_columns`` test on the
    schema, or a function from DataFrame to bool. A missing ``otherwise`` is
    the identity. A condition that is not a boolean, or a function that does
    not return one, is rejected.
    """

    condition = param("condition", "JSON form of a constant or schema condition", TypeConverters.toString)

    def __init__(self, condition: bool | dict | Callable[[DataFrame], bool] | None = None,
                 then: Sequence[Transformer] | None = None, otherwise: Sequence[Transformer] | None = None):
        super().__init__()
        self._func: Callable[[DataFrame], bool] | None = None
        if callable(condition):
            self._func = condition
        elif isinstance(condition, bool):
            self._set(condition=json.dumps({"const": condition}))
        elif isinstance(condition, dict) and "has_columns" in condition:
            self._set(condition=json.dumps(condition))
        elif condition is not None:
            raise ValueError(f"branch condition must be a boolean, a schema test or a function, got {condition!r}")
        self.then = chain(then)
        self.otherwise = chain(otherwise)

    def decide(self, df: DataFrame) -> bool:
        """Which way the table goes; reads the schema only, never rows (unless a function does)."""
        if self._func is not None:
            result = self._func(df)
        else:
            spec = json.loads(self.getOrDefault(self.condition))
            if "const" in spec:
                result = spec["const"]
            else:
                present = [c in df.columns for c in spec["has_columns"]]
                result = all(present) if spec.get("mode", "all") == "all" else any(present)
        if not isinstance(result, bool):
            raise ValueError(f"branch condition gave {result!r}, not a boolean")
        return result

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (self.then if self.decide(dataset) else self.otherwise).transform(dataset)

    def write(self) -> MLWriter:
        if self._func is not None:
            raise ValueError("a Branch on a Python function cannot be saved; use a constant or a schema test")
        return _BranchWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _BranchReader(cls)


class _BranchWriter(MLWriter):
    def __init__(self, instance: Branch):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sc)
        self.instance.then.write().overwrite().save(os.path.join(path, "then"))
        self.instance.otherwise.write().overwrite().save(os.path.join(path, "otherwise"))


class _BranchReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> Branch:
        metadata = DefaultParamsReader.loadMetadata(path, self.sc)
        branch = self.cls()
        DefaultParamsReader.getAndSetParams(branch, metadata)
        branch.then = PipelineModel.load(os.path.join(path, "then"))
        branch.otherwise = PipelineModel.load(os.path.join(path, "otherwise"))
        return branch
