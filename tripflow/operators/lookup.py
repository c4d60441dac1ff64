"""Attaching a derived table to a large one by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.sources.sinks import write_intermediate


def stored_lookup(lookup: DataFrame, name: str) -> DataFrame:
    """``lookup`` computed once, written to the shared folder and read back.

    Its files tell Spark how large it is. A join with it is then a broadcast
    join below ``spark.sql.autoBroadcastJoinThreshold`` bytes, and above it a
    shuffle join whose skewed keys adaptive execution splits.
    """
    return write_intermediate(lookup, name)


def attach(df: DataFrame, lookup: DataFrame, keys: list[tuple[str, str]], columns: list[str]) -> DataFrame:
    """Left-join ``columns`` of ``lookup`` onto ``df`` by ``(df column, lookup column)`` key pairs.

    Keeps every row and the column order of ``df``; the new columns come last.
    The lookup must hold at most one row per key, and be read from files (see
    ``stored_lookup``) for Spark to pick the join by its size.
    """
    side = lookup.select(*[F.col(lk).alias(f"__key{i}") for i, (_, lk) in enumerate(keys)], *columns)
    matches = [df[dk] == side[f"__key{i}"] for i, (dk, _) in enumerate(keys)]
    return df.join(side, matches, "left").select(*[df[c] for c in df.columns], *[side[c] for c in columns])
