"""Filling gaps in per-key time series with zero rows, in one pass.

Each row is paired with the next label of its key (``lead`` over the key's
rows, which are already aggregated per day or period and so few per key);
the labels in between are generated with ``sequence`` and given zeros.  This
needs no separate spine table and no join back, so the aggregated input is
computed once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(df: DataFrame, keys: Sequence[str], label: str, values: Sequence[str],
              labels_between: Callable[[Column, Column], Column]) -> DataFrame:
    """Add zero rows for the labels missing between each key's first and last label.

    ``labels_between(a, b)`` must list the labels from ``a`` to ``b``
    inclusive, in order.  Other columns of ``df`` are copied onto the new rows.
    """
    keys, values = list(keys), list(values)
    following = F.lead(label).over(Window.partitionBy(*keys).orderBy(label))
    with_next = df.withColumn("_next", following)
    span = F.when(F.col("_next").isNull(), F.array(F.col(label))).otherwise(
        F.filter(labels_between(F.col(label), F.col("_next")), lambda d: d < F.col("_next")))
    others = [c for c in df.columns if c not in (*keys, label, *values)]
    expanded = with_next.select(*keys, *others, F.col(label).alias("_own"), *values, F.explode(span).alias(label))
    own = F.col(label) == F.col("_own")
    return expanded.select(*keys, *others, label,
                           *[F.when(own, F.col(v)).otherwise(F.lit(0).cast(df.schema[v].dataType)).alias(v)
                             for v in values])


def fill_gap_days(df: DataFrame, keys: Sequence[str], values: Sequence[str], label: str = "date") -> DataFrame:
    """:func:`fill_gaps` for calendar dates."""
    return fill_gaps(df, keys, label, values, lambda a, b: F.sequence(a, b))


#: Rows are numbered in ranges of so many values of the ordering column.
RANGE_WIDTH = 1 << 20


def number_in_order(df: DataFrame, order: str, name: str) -> DataFrame:
    """Add ``name``: 1, 2, ... by a column of unique integers.

    Each range of values is numbered on its own, from the count of rows in the ranges before it; only
    those counts meet in one task.
    """
    ranged = df.withColumn("_range", F.floor(F.col(order) / RANGE_WIDTH))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_range").orderBy(order))
    return ranged.withColumn(name, own).join(counts, "_range").withColumn(name, F.col(name) + F.col("_before")).drop("_range", "_before")
