"""Base class for table stages that mix with MLlib estimators and can be saved."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame


class Stage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A configured table-to-table step.

    Subclasses declare their settings as ``Param``s with JSON-friendly values,
    so a list of stages saves and loads as a ``PipelineModel``. Settings are
    validated when the stage is built, before any row is read.
    """

    def _validate(self) -> None:
        """Raise ``ValueError`` for settings that can never work."""

    def _apply(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._apply(dataset)

    def _set_and_validate(self, **kwargs: Any) -> None:
        self._set(**{k: v for k, v in kwargs.items() if v is not None})
        self._validate()


def param(name: str, doc: str, converter=TypeConverters.identity) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=converter)

