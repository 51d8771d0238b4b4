"""Operators over cleaned readings: hourly picks, slices, calendar rollups and family stacking."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailpulse.operators.gaps import fill_gap_days, fill_gaps
from trailpulse.schemas import FeedSpec


def first_reading(cleaned: DataFrame) -> DataFrame:
    """One row per (dev_id, datetime): the lowest-seq row, all columns unchanged."""
    values = [c for c in cleaned.columns if c not in ("dev_id", "datetime", "seq")]
    best = F.min_by(F.struct(*values), F.col("seq"))
    return (cleaned.groupBy("dev_id", "datetime").agg(F.min("seq").alias("seq"), best.alias("_v"))
            .select("dev_id", "datetime", "seq", *[F.col(f"_v.{c}").alias(c) for c in values]))


def time_slice(cleaned: DataFrame, start: dt.datetime | dt.date, days: int) -> DataFrame:
    """Rows with ``start <= datetime <= start + days days`` (both ends included)."""
    if days < 0:
        raise ValueError("days must be non-negative")
    if not isinstance(start, dt.datetime):
        start = dt.datetime.combine(start, dt.time())
    end = start + dt.timedelta(days=days)
    return cleaned.filter(F.col("datetime").between(F.lit(start).cast("timestamp_ntz"),
                                                    F.lit(end).cast("timestamp_ntz")))


_FREQ = re.compile(r"^(\d*)(H|D)$")
CALENDAR_FREQS = ("W", "MS", "M", "QS", "Q", "YS", "Y")


def _period_label(freq: str, ts: Column, origin: Column | None) -> Column:
    """Label of the period holding ``ts``, as a TIMESTAMP_NTZ."""
    day = F.to_date(ts)
    m = _FREQ.match(freq)
    if m:
        n = int(m.group(1) or 1)
        if n < 1:
            raise ValueError(f"frequency multiple must be at least 1: {freq}")
        unit_seconds = 3600 if m.group(2) == "H" else 86400
        if n == 1:
            return F.date_trunc("hour" if m.group(2) == "H" else "day", ts).cast("timestamp_ntz")
        width = n * unit_seconds
        start = origin.cast("timestamp_ntz")
        offset = F.timestamp_diff("SECOND", start, ts)
        return F.timestamp_add("SECOND", F.floor(offset / width) * width, start)
    if freq == "W":
        label = F.next_day(F.date_sub(day, 1), "Sun")
    elif freq == "MS":
        label = F.trunc(day, "month")
    elif freq == "M":
        label = F.last_day(day)
    elif freq == "QS":
        label = F.trunc(day, "quarter")
    elif freq == "Q":
        label = F.last_day(F.add_months(F.trunc(day, "quarter"), 2))
    elif freq == "YS":
        label = F.trunc(day, "year")
    elif freq == "Y":
        label = F.make_date(F.year(day), F.lit(12), F.lit(31))
    else:
        raise ValueError(f"unsupported frequency {freq!r}: use H, D, W, MS, M, QS, Q, YS, Y, nH or nD")
    return label.cast("timestamp_ntz")


def _period_spine(first: Column, last: Column, freq: str) -> Column:
    """All labels from ``first`` to ``last`` inclusive (both already labels)."""
    m = _FREQ.match(freq)
    if m:
        n = int(m.group(1) or 1)
        step = F.make_dt_interval(F.lit(0) if m.group(2) == "H" else F.lit(n),
                                  F.lit(n) if m.group(2) == "H" else F.lit(0))
        return F.sequence(first, last, step)
    first_d, last_d = F.to_date(first), F.to_date(last)
    if freq == "W":
        return F.transform(F.sequence(first_d, last_d, F.expr("INTERVAL 7 DAYS")), lambda d: d.cast("timestamp_ntz"))
    months = {"MS": 1, "M": 1, "QS": 3, "Q": 3, "YS": 12, "Y": 12}[freq]
    unit = {1: "month", 3: "quarter", 12: "year"}[months]
    starts = F.sequence(F.trunc(first_d, unit), F.trunc(last_d, unit), F.make_ym_interval(F.lit(0), F.lit(months)))
    if freq in ("MS", "QS", "YS"):
        return F.transform(starts, lambda d: d.cast("timestamp_ntz"))
    return F.transform(starts, lambda d: F.last_day(F.add_months(d, months - 1)).cast("timestamp_ntz"))


def period_totals(cleaned: DataFrame, freq: str, measures: Sequence[str]) -> DataFrame:
    """Sum of each measure per device and calendar period, every period from a device's first to last.

    Labels follow the usual time-series conventions: hours and days by their
    start, ``W`` (Monday to Sunday) by its Sunday, ``M``/``Q``/``Y`` by the
    last day and ``MS``/``QS``/``YS`` by the first day; ``nH``/``nD`` bins
    count from midnight of the device's first reading date.  Empty or
    all-NULL periods give 0.
    """
    measures = list(measures)
    origin = None
    if _FREQ.match(freq) and int(_FREQ.match(freq).group(1) or 1) > 1:
        firsts = cleaned.groupBy("dev_id").agg(F.min(F.to_date("datetime")).alias("_origin"))
        cleaned = cleaned.join(firsts, "dev_id")
        origin = F.col("_origin")
    labelled = cleaned.withColumn("period", _period_label(freq, F.col("datetime"), origin))
    sums = labelled.groupBy("dev_id", "period").agg(F.max("site").alias("site"),
                                                     *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in measures])
    filled = fill_gaps(sums, ["dev_id"], "period", measures, lambda a, b: _period_spine(a, b, freq))
    return filled.select("dev_id", "period", F.to_date("period").alias("date"),
                         F.date_format("period", "EEEE").alias("day_name"), *measures, "site")


def daily_totals(cleaned: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum of each measure per device and date, gap dates between a device's first and last as 0."""
    measures = list(measures)
    daily = cleaned.groupBy("dev_id", F.to_date("datetime").alias("date")).agg(
        F.max("site").alias("site"),
        *[F.coalesce(F.sum(c), F.lit(0).cast(cleaned.schema[c].dataType)).alias(c) for c in measures])
    filled = fill_gap_days(daily, ["dev_id"], measures)
    return filled.select("dev_id", "site", "date", F.date_format("date", "EEEE").alias("day_name"), *measures)


def stack_families(parts: Sequence[tuple[FeedSpec, DataFrame]], all_measures: Sequence[str],
                   devices: Sequence[DataFrame] | None = None) -> DataFrame:
    """Stack per-family tables; a dev_id present in several families keeps only the last family's rows.

    The device-to-family decision is made on the small table of distinct
    (device, family rank) pairs and applied with a join, so no device's rows
    need to meet in one task.  ``devices`` optionally gives, per part, a
    table of the devices that part holds (cheaper to compute than the part
    itself, e.g. from raw rows); by default they are taken from the parts.
    """
    ranked = []
    for rank, (spec, df) in enumerate(parts):
        cols = {c: (F.col(c) if c in df.columns else F.lit(None).cast(_measure_type(parts, c)))
                for c in all_measures}
        ranked.append(df.select(F.lit(spec.family).alias("family"), F.lit(rank).alias("_rank"),
                                *[c for c in df.columns if c not in all_measures],
                                *[e.alias(c) for c, e in cols.items()]))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), ranked)
    if devices is None:
        present = stacked.select("dev_id", "_rank")
    else:
        present = reduce(DataFrame.unionByName, [d.select("dev_id", F.lit(rank).alias("_rank"))
                                                 for rank, d in enumerate(devices)])
    owner = present.groupBy("dev_id").agg(F.max("_rank").alias("_rank"))
    return stacked.join(owner, ["dev_id", "_rank"], "left_semi").drop("_rank")


def _measure_type(parts, column):
    for spec, _ in parts:
        if column in spec.schema.fieldNames():
            return spec.dtype(column)
    raise KeyError(column)


def stacked_measures(specs: Sequence[FeedSpec]) -> list[str]:
    return [c for spec in specs for c in spec.kept]


def device_value_at(parts: Sequence[tuple[FeedSpec, DataFrame]], dev_id: str, measure: str,
                    at: dt.datetime) -> DataFrame:
    """One row: ``measure`` of device ``dev_id`` at hour ``at`` (lowest seq), as DOUBLE, with an outcome."""
    when = F.lit(at).cast("timestamp_ntz")
    hits = [df.filter((F.col("dev_id") == dev_id) & (F.col("datetime") == when))
            .select("seq", F.col(measure).cast("double").alias("value"))
            for spec, df in parts if measure in spec.kept]
    if hits:
        value = reduce(DataFrame.unionByName, hits).agg(F.min_by("value", "seq").alias("value"))
    else:
        value = parts[0][1].sparkSession.range(1).select(F.lit(None).cast("double").alias("value"))
    # A global aggregate returns exactly one row, also when nothing matched.
    return value.select(
        F.lit(dev_id).alias("dev_id"), F.lit(measure).alias("measure"), when.alias("at"), "value",
        F.when(F.col("value").isNull(), F.lit("no_reading")).otherwise(F.lit("ok")).alias("outcome"))
