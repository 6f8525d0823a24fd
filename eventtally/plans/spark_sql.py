"""The core activity and checkpoint computations as Spark SQL text, for teams that keep jobs as SQL.

Inputs are passed as DataFrame parameters (``spark.sql(text, name=df)``), so no temporary view is
registered and a caller's views are never replaced. The statements use the same scalable formulations as
the DataFrame operators: one conditional aggregation per count, and checkpoints derived from per-day
counts instead of numbering every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventtally.functions.timeparse import STRICT_TIME_PATTERN

# Opens and closes per minute. The key is built once per group from the minute number
# (minutes since 1970-01-01 on the wall clock).
MINUTE_ACTION_COUNTS = r"""
WITH counted AS (
  SELECT CAST(unix_date(CAST(ts AS DATE)) AS BIGINT) * 1440 + hour(ts) * 60 + minute(ts) AS minute, kind
  FROM (
    SELECT CASE WHEN time RLIKE :pattern THEN try_cast(time AS TIMESTAMP_NTZ) END AS ts, lower(action) AS kind
    FROM {activity}
    WHERE lower(action) IN ('open', 'close')
  )
),
grouped AS (
  SELECT minute, count_if(kind = 'open') AS opens, count_if(kind = 'close') AS closes, count(*) AS n
  FROM counted GROUP BY minute
)
SELECT concat(date_format(date_from_unix_date(CAST(floor(minute / 1440) AS INT)), 'yyyyMMdd'),
              lpad(CAST(floor(pmod(minute, 1440) / 60) AS STRING), 2, '0'),
              lpad(CAST(pmod(minute, 60) AS STRING), 2, '0')) AS timestamp,
       opens AS actions_count_open,
       closes AS actions_count_close
FROM grouped
WHERE minute IS NOT NULL OR n = 0
"""

# The checkpoint script's rows: at every multiple r of 30 in a product's date order (nulls last), the
# date of row r and 100 * min(30, n - r + 1).
CTR_CHECKPOINTS = """
WITH per_day AS (
  SELECT product_id, date, count(*) AS rows FROM {clicks} WHERE product_id IS NOT NULL GROUP BY product_id, date
),
running AS (
  SELECT product_id, date, rows,
         sum(rows) OVER (PARTITION BY product_id ORDER BY date ASC NULLS LAST
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS through,
         sum(rows) OVER (PARTITION BY product_id) AS total
  FROM per_day
),
spans AS (
  SELECT product_id, date, total, floor((through - rows) / 30) + 1 AS first_k, floor(through / 30) AS last_k
  FROM running
)
SELECT product_id, date, CAST(100 * least(30, total - k * 30 + 1) AS BIGINT) AS click_through_rate
FROM spans LATERAL VIEW explode(sequence(first_k, last_k)) picked AS k
WHERE last_k >= first_k
"""


def minute_action_counts_sql(spark: SparkSession, activity: DataFrame) -> DataFrame:
    return spark.sql(MINUTE_ACTION_COUNTS, args={"pattern": STRICT_TIME_PATTERN}, activity=activity)


def ctr_checkpoints_sql(spark: SparkSession, clicks: DataFrame) -> DataFrame:
    return spark.sql(CTR_CHECKPOINTS, clicks=clicks)
