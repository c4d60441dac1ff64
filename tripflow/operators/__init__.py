"""Saveable table stages (MLlib ``Transformer``s) for building trip pipelines."""

from tripflow.operators.columns import CastColumns, DropColumns, RenameColumns, SelectColumns
from tripflow.operators.combine import GroupCount, Join, Union
from tripflow.operators.features import (
    AddMinutes,
    DurationUnits,
    RequestCount,
    RequestCounts,
    SlotOfHour,
    TimeFeatures,
)
from tripflow.operators.geo import CellDistance, CellToken, CellTokens
from tripflow.operators.io import DropView, Preview, ReadView, SaveToParquet, SaveToView
from tripflow.operators.rows import (
    DedupByKey,
    DistinctRows,
    DropNulls,
    DropOutliers,
    FilterRows,
    SampleRows,
    SortRows,
)

__all__ = [
    "AddMinutes", "CastColumns", "CellDistance", "CellToken", "CellTokens", "DedupByKey", "DistinctRows",
    "DropColumns", "DropNulls", "DropOutliers", "DropView", "DurationUnits", "FilterRows", "GroupCount", "Join",
    "Preview", "ReadView", "RenameColumns", "RequestCount", "RequestCounts", "SampleRows", "SaveToParquet",
    "SaveToView", "SelectColumns", "SlotOfHour", "SortRows", "TimeFeatures", "Union",
]
