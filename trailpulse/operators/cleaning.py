"""Cleaning of raw sensor uploads, and data-quality reports over them.

The cleaning order is part of its meaning: parse the reading time, set aside
rows that cannot be cleaned, forward-fill gaps per device, drop unused
columns, collapse repeats, and only then clamp.  Rows that differ only in a
dropped column therefore collapse, while rows that become equal only through
clamping both stay.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from trailpulse.functions.timeparse import parse_datetime_text
from trailpulse.operators.gaps import number_in_order
from trailpulse.schemas import FeedSpec

# The fill sorts, joins and groups its rows in one task, which takes about 2 KB of memory for each.
FILL_TASK_ROWS = 250_000

QUARANTINE_COLUMNS = ["feed", "seq", "dev_id", "datetime_text", "reason"]


def parse_readings(raw: DataFrame) -> DataFrame:
    """Add ``_ts``, the reading time parsed from ``datetime`` (NULL when invalid)."""
    return raw.withColumn("_ts", parse_datetime_text(F.col("datetime")))


def rejection_reason() -> Column:
    """Why a parsed row cannot be cleaned: ``no_device``, ``bad_datetime``, or NULL when it can."""
    return (F.when(F.col("dev_id").isNull(), F.lit("no_device"))
            .when(F.col("_ts").isNull(), F.lit("bad_datetime")))


def quarantine(raw: DataFrame, feed: str) -> DataFrame:
    """Rows of a raw feed that cannot be cleaned, with the reason and the raw key values."""
    parsed = parse_readings(raw.select("seq", "dev_id", "datetime"))
    return (parsed.withColumn("reason", rejection_reason())
            .filter(F.col("reason").isNotNull())
            .select(F.lit(feed).alias("feed"), "seq", "dev_id", F.col("datetime").alias("datetime_text"), "reason"))


def order_key(df: DataFrame, order: Sequence[str]) -> Column:
    """One orderable number for an ordering by ``order`` (one integer column, or a timestamp then an integer).

    A single fixed-width key lets ``max_by`` aggregate in a hash table with a
    map-side combine, where a struct key would force a sort-based aggregate.
    Timestamp then integer becomes ``micros * 2^64 + (integer + 2^63)`` as
    DECIMAL(38,0), which preserves the order exactly.
    """
    order = list(order)
    if len(order) == 1:
        return F.col(order[0])
    ts, tiebreak = order
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col(ts).cast("timestamp_ntz")).cast("decimal(38,0)")
    shifted = F.col(tiebreak).cast("decimal(38,0)") + F.lit(str(2 ** 63)).cast("decimal(38,0)")
    return (micros * F.lit(str(2 ** 64)).cast("decimal(38,0)") + shifted).cast("decimal(38,0)")


def _last_known(positioned: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per ``keys`` group, the non-NULL value of each column at the highest ``_position`` (a column, so that it is computed once per row)."""
    return positioned.groupBy(*keys).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_position"))).alias(c) for c in columns])


def fill_tasks(raw: DataFrame) -> int | None:
    """Number of tasks for filling ``raw`` with at most about ``FILL_TASK_ROWS`` rows in each; None if Spark's own choice keeps to that.

    Spark merges small shuffle partitions by their compressed size.  Readings compress so well that a task could get millions.
    """
    tasks = -(-raw.count() // FILL_TASK_ROWS)
    return tasks if tasks > raw.sparkSession.sparkContext.defaultParallelism else None


def fill_forward(df: DataFrame, columns: Sequence[str], keys: Sequence[str], order: Sequence[str],
                 block: Column, null_keys: bool = False, initial: DataFrame | None = None,
                 keep_block: bool = False, tasks: int | None = None, tails: DataFrame | None = None) -> DataFrame:
    """Replace each NULL in ``columns`` by the last earlier non-NULL value of its key group.

    "Earlier" follows ``order`` (one integer column, or a timestamp and an
    integer tie-break).  One window over a whole key group would put a busy
    device into a single task, so the group is cut into blocks (``block`` must
    grow with ``order``, e.g. the reading date): each block is filled on its
    own, the last non-NULL value of every block (a hash aggregate, combined
    map-side) is carried forward over the small block table, and the carried
    values fill what is still NULL at the start of each block.  Leading NULLs
    of a group stay.  Set ``null_keys`` when a key may be NULL (NULL keys then
    form a group); otherwise plain equality keeps the join on the fill's own
    partitioning.  ``initial`` (keys and columns) holds values known from
    before the first row of each group, e.g. from history that is not being
    recomputed.  ``keep_block`` keeps the ``_blk`` column, whose partitioning
    a following aggregation can reuse.  ``tasks`` fixes the number of tasks
    that the blocks are dealt to (see :func:`fill_tasks`).  ``tails`` (keys,
    ``_blk`` and columns) gives the last values of every block if they are
    stored already.
    """
    keys, order, columns = list(keys), list(order), list(columns)
    blocked = df.withColumn("_blk", block)
    inside = (Window.partitionBy(*keys, "_blk").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    others = [c for c in blocked.columns if c not in columns]
    dealt = blocked.repartition(tasks, *keys, "_blk") if tasks else blocked
    local = dealt.select(*others, *[F.last(c, ignorenulls=True).over(inside).alias(c) for c in columns])

    stored = tails is not None
    if not stored:
        tails = _last_known(blocked.withColumn("_position", order_key(blocked, order)), [*keys, "_blk"], columns)
    if initial is not None:
        blk_type = tails.schema["_blk"].dataType
        tails = tails.unionByName(initial.select(*keys, F.lit(None).cast(blk_type).alias("_blk"), *columns))
    before = (Window.partitionBy(*keys).orderBy(F.col("_blk").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = tails.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_blk").alias("_key_blk"),
                           *[F.last(c, ignorenulls=True).over(before).alias(f"_carry_{c}") for c in columns])

    if stored:
        # Stored values compress so well that Spark would take millions of them for a small table and broadcast it.
        carried = carried.hint("merge")

    same = (lambda a, b: a.eqNullSafe(b)) if null_keys else (lambda a, b: a == b)
    match = [same(local[k], carried[f"_key_{k}"]) for k in keys] + [local["_blk"] == carried["_key_blk"]]
    joined = local.join(carried, match, "left")
    out = joined.select(*[local[c] for c in others],
                        *[F.coalesce(local[c], carried[f"_carry_{c}"]).alias(c) for c in columns])
    return out if keep_block else out.drop("_blk")


def _is_floating(spec: FeedSpec, column: str) -> bool:
    return isinstance(spec.dtype(column), (DoubleType, FloatType))


def clamp_expressions(spec: FeedSpec) -> dict[str, Column]:
    """Floor and range clamps of a feed; NULL stays NULL (``greatest`` would turn it into 0)."""
    lo, hi = spec.clamp_range
    exprs: dict[str, Column] = {}
    for c in spec.floor_zero:
        exprs[c] = F.when(F.col(c) < 0, F.lit(0).cast(spec.dtype(c))).otherwise(F.col(c))
    for c in spec.clamp:
        exprs[c] = (F.when(F.col(c) < lo, F.lit(lo).cast(spec.dtype(c)))
                    .when(F.col(c) > hi, F.lit(hi).cast(spec.dtype(c))).otherwise(F.col(c)))
    return exprs


def last_values(parsed_valid: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Last non-NULL value of each column per device, by (datetime, seq): the fill carried into later rows."""
    return _last_known(parsed_valid.withColumn("_position", order_key(parsed_valid, ["datetime", "seq"])), ["dev_id"], columns)


def _valid_rows(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    kept = spec.kept
    parsed = parse_readings(raw.select("seq", "dev_id", "datetime", *kept, "site"))
    valid = parsed.filter(F.col("dev_id").isNotNull() & F.col("_ts").isNotNull())
    measures = {c: (F.when(~F.isnan(c), F.col(c)) if _is_floating(spec, c) else F.col(c)) for c in kept}
    return valid.select("seq", "dev_id", F.col("_ts").alias("datetime"),
                        *[e.alias(c) for c, e in measures.items()], "site")


def day_tails(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per device and reading date, the last non-NULL value of each kept measure (what that day carries forward)."""
    valid = _valid_rows(raw, spec)
    positioned = valid.withColumns({"date": F.to_date("datetime"), "_position": order_key(valid, ["datetime", "seq"])})
    return _last_known(positioned, ["dev_id", "date"], spec.kept)


def carry_from_tails(tails: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per device, the last non-NULL value of each column over its day tails (latest day first)."""
    return tails.groupBy("dev_id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.unix_date("date"))).alias(c) for c in columns])


def clean_feed(raw: DataFrame, spec: FeedSpec, before: DataFrame | None = None,
               initial: DataFrame | None = None, tasks: int | None = None, tails: DataFrame | None = None) -> DataFrame:
    """Cleaned rows of one raw feed: ``seq, dev_id, datetime, <kept measures>, site``.

    Rows without a device or with an invalid reading time are left out (see
    :func:`quarantine`).  Per device, ordered by (reading time, seq), each
    NULL measure (NaN counts as NULL) takes the last earlier value; dropped
    columns go; rows equal in device, time, site and every kept measure
    collapse to the lowest seq; then the feed's clamps apply.

    ``before`` optionally holds raw rows that precede every row of ``raw``
    for the same device (earlier reading time): they are not cleaned again
    but supply the values carried into the first gaps, which lets a stream
    recompute only the days a late upload touched.  ``initial`` gives those
    carried values directly (``dev_id`` and the kept measures).  ``tasks``
    is the number of tasks for large feeds (see :func:`fill_tasks`).
    ``tails`` are the :func:`day_tails` of ``raw`` if they are stored already.
    """
    kept = spec.kept
    valid = _valid_rows(raw, spec)
    if before is not None:
        initial = last_values(_valid_rows(before, spec), kept)
    filled = fill_forward(valid, kept, keys=["dev_id"], order=["datetime", "seq"], block=F.to_date("datetime"),
                          initial=initial, keep_block=True, tasks=tasks,
                          tails=None if tails is None else tails.withColumnRenamed("date", "_blk"))
    # The block (reading date) is implied by the time; grouping by it too lets
    # the repeat removal reuse the (device, date) partitioning of the fill.
    deduped = filled.groupBy("dev_id", "_blk", "datetime", "site", *kept).agg(F.min("seq").alias("seq"))
    clamped = deduped.withColumns(clamp_expressions(spec))
    return clamped.select("seq", "dev_id", "datetime", *kept, "site")


def readings_until(raw: DataFrame, until: dt.datetime | DataFrame) -> DataFrame:
    """Raw rows read no later than ``until``: one time, or a table of ``dev_id, until`` that also picks the devices.

    Gaps are filled from earlier readings only, so cleaning these rows gives
    the same result up to that time as cleaning the whole feed.
    """
    parsed = parse_readings(raw)
    if isinstance(until, DataFrame):
        parsed = parsed.join(until, "dev_id").filter(F.col("_ts") <= F.col("until"))
    else:
        parsed = parsed.filter(F.col("_ts") <= F.lit(until).cast("timestamp_ntz"))
    return parsed.select(*raw.columns)


def valid_values(raw: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``dev_id`` or ``site`` among the rows that cleaning keeps."""
    parsed = parse_readings(raw.select("dev_id", "datetime", "site"))
    return parsed.filter(F.col("dev_id").isNotNull() & F.col("_ts").isNotNull()).select(column).distinct()


def null_check(raw: DataFrame, feed: str) -> DataFrame:
    """Per column of a raw feed: rows, missing cells (NULL, or NaN in floating columns) and whether any."""
    fields = raw.schema.fields
    missing = []
    for f in fields:
        cond = F.col(f.name).isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cond = cond | F.isnan(f.name)
        missing.append(F.count_if(cond).alias(f"n{len(missing)}"))
    totals = raw.agg(F.count(F.lit(1)).alias("rows"), *missing)
    pairs = ", ".join(f"'{f.name}', n{i}" for i, f in enumerate(fields))
    return (totals.selectExpr("rows", f"stack({len(fields)}, {pairs}) as (column_name, null_count)")
            .select(F.lit(feed).alias("feed"), "column_name", "rows", "null_count",
                    (F.col("null_count") > 0).alias("has_nulls")))


def distinct_devices(raw: DataFrame, feed: str) -> DataFrame:
    """Distinct non-NULL devices of a raw feed, numbered in order of first appearance (lowest seq)."""
    devices = (raw.filter(F.col("dev_id").isNotNull()).groupBy("dev_id")
               .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("rows")))
    return number_in_order(devices, "first_seq", "position").select(
        F.lit(feed).alias("feed"), "dev_id", "first_seq", F.col("position").cast("int"), "rows")


def feed_inventory(raw: DataFrame, feed: str) -> DataFrame:
    """Per site of a raw feed: rows, distinct devices and the span of parseable reading times."""
    parsed = parse_readings(raw.select("dev_id", "datetime", "site"))
    return (parsed.groupBy("site")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("dev_id").alias("devices"),
                 F.min("_ts").alias("first_at"), F.max("_ts").alias("last_at"))
            .select(F.lit(feed).alias("feed"), "site", "rows", "devices", "first_at", "last_at"))


def first_rows(raw: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the lowest seq, as stored."""
    return raw.orderBy("seq").limit(n)
