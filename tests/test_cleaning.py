"""Cleaning rules on small hand-built inputs, including odd rows."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from trailpulse.operators import cleaning
from trailpulse.schemas import BIDIRECTIONAL, INFRARED, WEATHER

T = dt.datetime


def _raw(spark, spec, rows):
    return spark.createDataFrame(rows, spec.schema)


def _people(seq, dev, when, count, hourly, battery=1.0, site="s1"):
    return (seq, dev, when, count, hourly, battery, site)


def test_fill_is_per_device_and_leading_gaps_stay(spark):
    rows = [_people(1, "a", "2024-01-01 00:00:00", 5, 1), _people(2, "b", "2024-01-01 01:00:00", None, 1),
            _people(3, "b", "2024-01-01 02:00:00", 7, 1), _people(4, "a", "2024-01-01 03:00:00", None, 1)]
    out = cleaning.clean_feed(_raw(spark, INFRARED, rows), INFRARED).orderBy("seq").collect()
    assert [r.peopleCount for r in out] == [5, None, 7, 5]


def test_fill_follows_reading_time_not_upload_order(spark):
    rows = [_people(1, "a", "2024-01-02 00:00:00", None, 1), _people(2, "a", "2024-01-01 00:00:00", 9, 1)]
    out = cleaning.clean_feed(_raw(spark, INFRARED, rows), INFRARED).orderBy("seq").collect()
    assert [r.peopleCount for r in out] == [9, 9]


def test_repeats_differing_only_in_dropped_column_collapse(spark):
    rows = [_people(1, "a", "2024-01-01 00:00:00", 5, 1, battery=1.0),
            _people(2, "a", "2024-01-01 00:00:00", 5, 1, battery=2.0)]
    out = cleaning.clean_feed(_raw(spark, INFRARED, rows), INFRARED).collect()
    assert [r.seq for r in out] == [1]


def test_rows_equal_only_after_clamping_both_stay(spark):
    rows = [_people(1, "a", "2024-01-01 00:00:00", -1, 1), _people(2, "a", "2024-01-01 00:00:00", -2, 1)]
    out = cleaning.clean_feed(_raw(spark, INFRARED, rows), INFRARED).orderBy("seq").collect()
    assert [(r.seq, r.peopleCount) for r in out] == [(1, 0), (2, 0)]


def test_range_clamp_keeps_null(spark):
    values = [-1, 0, 200, 201, None]
    rows = [(i, f"d{i}", "2024-01-01 00:00:00", 1, 1, v, v, v, 1.0, 1, "s") for i, v in enumerate(values)]
    out = cleaning.clean_feed(_raw(spark, BIDIRECTIONAL, rows), BIDIRECTIONAL).orderBy("seq").collect()
    assert [r.nonNegDifCount1 for r in out] == [0, 0, 200, 200, None]


def test_nan_counts_as_missing_in_weather(spark):
    nan = float("nan")
    base = [1.0] * 12
    first = [10.0] + base[1:]
    second = [nan] + base[1:]
    rows = [(1, "w", "2024-01-01 00:00:00", *first, "s"), (2, "w", "2024-01-01 01:00:00", *second, "s")]
    out = cleaning.clean_feed(_raw(spark, WEATHER, rows), WEATHER).orderBy("seq").collect()
    assert [r.airTemperature for r in out] == [10.0, 10.0]


def test_quarantine_reasons(spark):
    texts = ["2024-1-2 3:4:5", "2024-02-30 10:00:00", "", None, "2024-01-24T10:00:00Z", "31/01/2024 10:00",
             "2024-01-24 24:00:00", " 2024-01-24 10:00:00", "2024-001-24 10:00:00"]
    rows = [_people(i, "a", t, 1, 1) for i, t in enumerate(texts)] + [_people(99, None, "2024-01-01 00:00:00", 1, 1)]
    bad = {r.seq: r.reason for r in cleaning.quarantine(_raw(spark, INFRARED, rows), "people_readings").collect()}
    assert bad == {1: "bad_datetime", 2: "bad_datetime", 3: "bad_datetime", 4: "bad_datetime", 5: "bad_datetime",
                   6: "bad_datetime", 7: "bad_datetime", 8: "bad_datetime", 99: "no_device"}
    kept = cleaning.clean_feed(_raw(spark, INFRARED, rows), INFRARED).collect()
    assert [(r.seq, r.datetime) for r in kept] == [(0, T(2024, 1, 2, 3, 4, 5))]


def test_blocked_fill_equals_whole_group_fill(spark):
    """Filling by day blocks with a carried tail equals one fill over each whole device (brute force)."""
    rng = random.Random(7)
    rows = []
    for seq in range(600):
        dev = rng.choice(["a", "b", "c"])
        when = T(2024, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 20))
        value = rng.choice([None, None, None, rng.randrange(100)])
        rows.append((seq, dev, when, value))
    df = spark.createDataFrame(rows, "seq long, dev_id string, datetime timestamp_ntz, v long")
    got = cleaning.fill_forward(df, ["v"], ["dev_id"], ["datetime", "seq"], F.to_date("datetime"))
    got = {r.seq: r.v for r in got.collect()}
    pdf = pd.DataFrame(rows, columns=["seq", "dev_id", "datetime", "v"]).sort_values(["datetime", "seq"])
    pdf["v"] = pdf.groupby("dev_id")["v"].ffill()
    want = {int(s): (None if pd.isna(v) else int(v)) for s, v in zip(pdf.seq, pdf.v)}
    assert got == want
