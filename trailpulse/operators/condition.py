"""Which trails will staff mark red next: a model of trail condition from wear, weather and status history.

One row per trail and calendar day of the record forms the panel:

* ``riders_7d``: riders counted on the trail over the last seven days;
* ``wear``: riders since the trail's last maintenance up to that day;
* ``humidity_7d``, ``wind_7d``, ``temperature_7d``: the park's mean weather over the last seven days;
* ``status_posts_30d``: staff status changes for the trail in the last thirty days;
* label ``red_next_7d``: a status change to red for the trail within the next seven days.

What is not measured, such as the riders of a trail without a sensor, takes
the feature's mean.  A logistic regression is fitted on the earlier part of
the record and evaluated on the later part, which also sets the probability
from which a trail raises an alert.  It is then refitted on all labelled days
and applied to each trail's latest day.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailpulse.session import checkpointed

FEATURES = ("riders_7d", "wear", "humidity_7d", "wind_7d", "temperature_7d", "status_posts_30d")
HORIZON_DAYS = 7
#: From this probability on a trail raises an alert if held-out days cannot tell.
ALERT_PROBABILITY = 0.5


def condition_panel(daily_riders: DataFrame, trail_map: DataFrame, weather_clean: DataFrame,
                    status_posts: DataFrame) -> DataFrame:
    """Features and label per trail and day (windows run per trail, a few hundred days each).

    The panel is stored before its means are taken, so that weather and later fits do not read the raw feeds again.
    """
    weather = (weather_clean.groupBy("site", F.to_date("datetime").alias("date"))
               .agg(F.avg("relativeHumidity").alias("h"), F.avg("windSpeed").alias("w"),
                    F.avg("airTemperature").alias("t")))
    wdays = Window.partitionBy("site").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    weather = weather.select("site", "date", F.avg("h").over(wdays).alias("humidity_7d"),
                             F.avg("w").over(wdays).alias("wind_7d"), F.avg("t").over(wdays).alias("temperature_7d"))

    trails = trail_map.select("trail_id", "site", "name", F.to_date("last_maintenance").alias("_maint"))
    by_trail = Window.partitionBy("trail_id").orderBy(F.unix_date("date"))
    first, last = daily_riders.agg(F.min("date"), F.max("date")).first()
    days = trails.withColumn("date", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))))
    panel = (days.join(daily_riders, ["trail_id", "date"], "left")
             .withColumn("riders_7d", F.sum("riders").over(by_trail.rangeBetween(-6, 0)))
             .withColumn("wear", F.sum(F.when(F.col("date") >= F.col("_maint"), F.col("riders")).otherwise(F.col("riders") * 0))
                         .over(by_trail.rangeBetween(Window.unboundedPreceding, 0)))
             .join(weather, ["site", "date"], "left"))

    posts = status_posts.select("trail_id", F.to_date("posted_at").alias("pdate"),
                                (F.col("status") == "red").alias("is_red"))
    counts = posts.groupBy("trail_id", F.col("pdate").alias("date")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_red").alias("reds"))
    panel = panel.join(counts, ["trail_id", "date"], "left").fillna(0, ["n", "reds"])
    panel = (panel.withColumn("status_posts_30d", F.sum("n").over(by_trail.rangeBetween(-29, 0)))
             .withColumn("red_next_7d", (F.coalesce(F.sum("reds").over(by_trail.rangeBetween(1, HORIZON_DAYS)),
                                                    F.lit(0)) > 0).cast("double")))
    last_day = F.max("date").over(Window.partitionBy("trail_id"))
    panel = checkpointed(panel.withColumn("_labelled", F.col("date") <= F.date_sub(last_day, HORIZON_DAYS)).select(
        "trail_id", "site", "name", "date", *[F.col(c).cast("double").alias(c) for c in FEATURES], "red_next_7d", "_labelled"))
    means = panel.agg(*[F.avg(c).alias(c) for c in FEATURES]).first()
    return panel.fillna({c: means[c] or 0.0 for c in FEATURES})


def _pipeline(train: DataFrame):
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features").fit(assembler.transform(train))
    model = LogisticRegression(featuresCol="features", labelCol="red_next_7d", regParam=0.01).fit(
        scaler.transform(assembler.transform(train)))
    return lambda df: model.transform(scaler.transform(assembler.transform(df)))


def _held_out(panel: DataFrame, train_share: float = 0.8) -> DataFrame | None:
    """The later ``1 - train_share`` of labelled days, scored by a fit on the earlier days; None if either has one label only."""
    labelled = panel.filter("_labelled")
    split = labelled.select(F.percentile_approx(F.unix_date("date"), train_share).alias("d")).first()["d"]
    train = labelled.filter(F.unix_date("date") <= split)
    test = labelled.filter(F.unix_date("date") > split)
    if train.select("red_next_7d").distinct().count() < 2 or test.select("red_next_7d").distinct().count() < 2:
        return None
    return _pipeline(train)(test)


def held_out_auc(panel: DataFrame) -> float | None:
    """Area under ROC on the later labelled days, fitted on the earlier days."""
    scored = _held_out(panel)
    evaluator = BinaryClassificationEvaluator(labelCol="red_next_7d", rawPredictionCol="rawPrediction")
    return None if scored is None else evaluator.evaluate(scored)


def alert_threshold(panel: DataFrame) -> float:
    """The probability that best tells red days from others on held-out days: most hits less false alarms, as shares."""
    scored = _held_out(panel)
    if scored is None:
        return ALERT_PROBABILITY
    percent = F.floor(F.get(vector_to_array("probability"), 1) * 100).alias("percent")
    counts = scored.groupBy(percent).agg(F.sum("red_next_7d").alias("red"), F.count(F.lit(1)).alias("n")).collect()
    reds, others = sum(r.red for r in counts), sum(r.n - r.red for r in counts)
    gain = lambda p: sum(r.red / reds - (r.n - r.red) / others for r in counts if r.percent >= p)
    return max(sorted(r.percent for r in counts), key=gain) / 100


def condition_alerts(panel: DataFrame, threshold: float | None = None) -> DataFrame:
    """Probability that each trail is marked red within a week, at its latest day, and whether to alert.

    ``threshold`` is found on held-out days unless given (see :func:`alert_threshold`).
    """
    threshold = alert_threshold(panel) if threshold is None else threshold
    labelled = panel.filter("_labelled")
    latest = panel.withColumn("_last", F.max("date").over(Window.partitionBy("trail_id"))).filter(
        F.col("date") == F.col("_last"))
    if labelled.select("red_next_7d").distinct().count() < 2:
        rate = labelled.agg(F.avg("red_next_7d")).first()[0] or 0.0
        scored = latest.withColumn("red_probability", F.lit(float(rate)))
    else:
        scored = _pipeline(labelled)(latest).withColumn(
            "red_probability", F.get(vector_to_array("probability"), 1))
    return scored.select("trail_id", "site", "name", F.col("date").alias("as_of_date"), *FEATURES,
                         "red_probability", (F.col("red_probability") >= threshold).alias("alert"))
