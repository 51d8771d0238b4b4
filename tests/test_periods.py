"""Period totals label and fill periods exactly as pandas resampling does, for every supported frequency."""

import datetime as dt
import random

import pandas as pd
import pytest

from trailpulse.operators import readings

# Our frequency name -> the pandas alias with the same labelling.
PANDAS_ALIAS = {"H": "h", "D": "D", "W": "W-SUN", "MS": "MS", "M": "ME", "QS": "QS", "Q": "QE", "YS": "YS",
                "Y": "YE", "3H": "3h", "5H": "5h", "2D": "2D", "10D": "10D"}


@pytest.fixture(scope="module")
def readings_rows():
    rng = random.Random(11)
    rows = []
    start = dt.datetime(2023, 11, 27, 5)
    for seq in range(900):
        dev = rng.choice(["a", "b"])
        when = start + dt.timedelta(hours=rng.randrange(0, 24 * 500) if dev == "a" else rng.randrange(0, 24 * 40))
        value = None if rng.random() < 0.1 else rng.randrange(0, 50)
        rows.append((seq, dev, when, value, "s"))
    return rows


@pytest.mark.parametrize("freq", sorted(PANDAS_ALIAS))
def test_period_totals_match_pandas(spark, readings_rows, freq):
    df = spark.createDataFrame(readings_rows, "seq long, dev_id string, datetime timestamp_ntz, v long, site string")
    got = {(r.dev_id, r.period): r.v for r in readings.period_totals(df, freq, ["v"]).collect()}
    pdf = pd.DataFrame(readings_rows, columns=["seq", "dev_id", "datetime", "v", "site"])
    want = {}
    for dev, part in pdf.groupby("dev_id"):
        sums = part.set_index("datetime")["v"].resample(PANDAS_ALIAS[freq]).sum(min_count=0)
        for label, value in sums.items():
            want[(dev, label.to_pydatetime())] = int(value)
    assert got == want


def test_unknown_frequency_is_rejected(spark, readings_rows):
    df = spark.createDataFrame(readings_rows[:5], "seq long, dev_id string, datetime timestamp_ntz, v long, site string")
    with pytest.raises(ValueError):
        readings.period_totals(df, "B", ["v"])
