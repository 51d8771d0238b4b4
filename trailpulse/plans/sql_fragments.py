"""SQL building blocks shared by the plain-SQL statements of the jobs (used by the tests to check them)."""

from __future__ import annotations

from pyspark.sql.types import DoubleType

from trailpulse.schemas import FeedSpec

DATETIME_REGEX = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"


def q(name: str) -> str:
    return f'"{name}"'


def parse_datetime_sql(col: str) -> str:
    """Strict ``yyyy-M-d H:m:s`` parse in SQL: NULL unless the whole text matches and the date exists."""
    return (f"CASE WHEN regexp_full_match({col}, '{DATETIME_REGEX}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END")


def clean_feed_sql(spec: FeedSpec) -> str:
    """The cleaning of one feed stated with a whole-device window."""
    kept = spec.kept
    inputs = ", ".join(
        f"CASE WHEN isnan({q(c)}) THEN NULL ELSE {q(c)} END AS {q(c)}" if isinstance(spec.dtype(c), DoubleType)
        else q(c) for c in kept)
    fills = ", ".join(f"last_value({q(c)} IGNORE NULLS) OVER w AS {q(c)}" for c in kept)
    cols = ", ".join(q(c) for c in kept)
    lo, hi = spec.clamp_range
    outs = []
    for c in kept:
        if c in spec.floor_zero:
            outs.append(f"CASE WHEN {q(c)} < 0 THEN 0 ELSE {q(c)} END AS {q(c)}")
        elif c in spec.clamp:
            outs.append(f"CASE WHEN {q(c)} < {lo} THEN {lo} WHEN {q(c)} > {hi} THEN {hi} ELSE {q(c)} END AS {q(c)}")
        else:
            outs.append(q(c))
    return f"""
SELECT seq, dev_id, datetime, {", ".join(outs)}, site FROM (
  SELECT min(seq) AS seq, dev_id, datetime, site, {cols}
  FROM (
    SELECT seq, dev_id, ts AS datetime, site, {fills}
    FROM (SELECT seq, dev_id, site, {inputs}, {parse_datetime_sql("datetime")} AS ts FROM {spec.table})
    WHERE dev_id IS NOT NULL AND ts IS NOT NULL
    WINDOW w AS (PARTITION BY dev_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
  GROUP BY dev_id, datetime, site, {cols})"""


def trail_map_sql() -> str:
    return f"""
SELECT trail_id, name, difficulty, trail_type, site,
       CASE WHEN device IN ('NA', '') THEN NULL ELSE device END AS dev_id,
       CASE WHEN counter IN ('NA', '') THEN NULL ELSE counter END AS counter,
       CASE counter WHEN 'nonNegDifCount1' THEN 'count1' WHEN 'nonNegDifCount2' THEN 'count2'
                    WHEN 'nonNegPeopleCount' THEN 'peopleCount' END AS metric,
       CASE counter WHEN 'nonNegDifCount1' THEN 'B' WHEN 'nonNegDifCount2' THEN 'B'
                    WHEN 'nonNegPeopleCount' THEN 'P' END AS fam,
       CASE WHEN last_maintenance <> 'NA' THEN {parse_datetime_sql("last_maintenance")} END AS last_maintenance
FROM trail_sensors"""


def counter_readings_sql(clean_bidir: str, clean_people: str) -> str:
    """First row per (family, device, hour) of both cleaned counter feeds."""
    return f"""
SELECT * FROM (
  SELECT 'B' AS fam, seq, dev_id, datetime, count1, count2, NULL::BIGINT AS peopleCount,
         nonNegDifCount1, nonNegDifCount2, NULL::BIGINT AS nonNegPeopleCount FROM ({clean_bidir})
  UNION ALL
  SELECT 'P', seq, dev_id, datetime, NULL, NULL, peopleCount, NULL, NULL, nonNegPeopleCount FROM ({clean_people}))
QUALIFY row_number() OVER (PARTITION BY fam, dev_id, datetime ORDER BY seq) = 1"""
