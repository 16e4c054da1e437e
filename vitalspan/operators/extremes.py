"""Long-to-wide minima and maxima per key.

Conditional aggregates (`min(when(concept = c, value))`) produce the wide
row in one hash aggregation with a map-side partial step, instead of a
pivot that needs a second pass to find its columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def extreme_columns(concepts: Iterable[str], with_min: Iterable[str] | None = None,
                    concept_col: str = "concept", value_col: str = "value") -> list[Column]:
    """min/max aggregate columns named `<concept>_min`, `<concept>_max`;
    concepts not in `with_min` get only a maximum."""
    concepts = list(concepts)
    mins = set(concepts if with_min is None else with_min)
    cols: list[Column] = []
    for c in concepts:
        v = F.when(F.col(concept_col) == c, F.col(value_col))
        if c in mins:
            cols.append(F.min(v).alias(f"{c}_min"))
        cols.append(F.max(v).alias(f"{c}_max"))
    return cols


def extremes(readings: DataFrame, keys: list[str], concepts: Iterable[str],
             with_min: Iterable[str] | None = None) -> DataFrame:
    """One row per key with at least one reading of the given concepts."""
    concepts = list(concepts)
    return (
        readings.filter(F.col("concept").isin(concepts))
        .groupBy(*keys)
        .agg(*extreme_columns(concepts, with_min))
    )
