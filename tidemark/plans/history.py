"""What users did over time: visits, how many come back, and how regularly they came before.

A user with a large share of all events is folded to one row per stretch of time before any
shuffle by user, so the windows run over few rows however busy a user is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.series import to_day
from tidemark.plans.activity import HORIZON_DAYS, identity_rows, resolve_identity
from tidemark.session import new_run_dir, pin_utc
from tidemark.sources import io
from tidemark.sources.tables import read_table

REGULAR_DAYS = 91


def activity_sessions(activity: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Visits: runs of a user's events that follow each other within the pause.

    Events are first folded into stretches as long as the pause. Those of one stretch always
    belong together, so only the stretches of a user need an order. Copies of an event
    (equal tracking_id) count once.
    """
    pause = pause_minutes * 60 * 1_000_000
    user, _ = resolve_identity(F.col("user_id"), F.col("device_ip"))
    events = (activity.where("activity_datetime is not null")
              .select("tracking_id", user.alias("user"), F.unix_micros("activity_datetime").alias("at"), "page_url")
              .where("user is not null").distinct())
    no_page = F.col("page_url").isNull()
    stretches = events.groupBy("user", F.floor(F.col("at") / pause).alias("stretch")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("events"),
        F.min(F.struct("at", no_page, "page_url"))["page_url"].alias("entry_page"),
        F.min(F.struct(-F.col("at"), no_page, "page_url"))["page_url"].alias("exit_page"))
    order = Window.partitionBy("user").orderBy("stretch")
    opens = F.coalesce(F.col("first") - F.lag("last").over(order) > pause, F.lit(True))
    return (stretches.withColumn("opens", opens.cast("int")).withColumn("visit", F.sum("opens").over(order))
            .groupBy("user", "visit").agg(
                F.timestamp_micros(F.min("first")).alias("session_start"), F.timestamp_micros(F.max("last")).alias("session_end"),
                F.sum("events").alias("events"), F.min_by("entry_page", "first").alias("entry_page"),
                F.max_by("exit_page", "last").alias("exit_page"))
            .drop("visit"))


def retention_cohorts(identities: DataFrame) -> DataFrame:
    """Users of each first-visit month who are active again in later months, with their
    share of the cohort in percent, rounded half up."""
    months = identities.select("user", F.trunc("date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("user"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = (months.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # every user of a cohort is active in its first month
    return (counts.withColumn("cohort_size", F.max("active_users").over(Window.partitionBy("cohort_month")))
            .select("cohort_month", "months_since", "cohort_size", "active_users",
                    F.expr("cast(((20000 * active_users + cohort_size) div (2 * cohort_size)) / 100bd as decimal(5,2))").alias("retention_pct")))


def engagement_history(activity: DataFrame, start, end) -> DataFrame:
    """For each user-day of [start, end): active days in the 91 days before, and the first
    day of the five years up to it. Reads the range and five years before it."""
    s, e = F.lit(to_day(start)), F.lit(to_day(end))
    read = activity.where((F.col("zPartKey") >= F.date_sub(s, HORIZON_DAYS)) & (F.col("zPartKey") < e))
    days = identity_rows(read, day=F.col("zPartKey")).select("date", "user").distinct()
    order = Window.partitionBy("user").orderBy(F.unix_date("date"))
    return (days.withColumn("active_days_91", F.count(F.lit(1)).over(order.rangeBetween(-REGULAR_DAYS, -1)).cast("int"))
            .withColumn("first_day", F.min("date").over(order.rangeBetween(-HORIZON_DAYS, 0)))
            .where(F.col("date") >= s).select("date", "user", "active_days_91", "first_day"))


def activity_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_sessions(read_table(spark, data_dir, "activity"))


def retention_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return retention_cohorts(identity_rows(read_table(spark, data_dir, "activity")))


def engagement_history_job(spark: SparkSession, data_dir: str, start="2024-12-01", end="2025-01-01",
                           table: str | None = None) -> DataFrame:
    """Replace the days of the range in the stored table (a new one by default) and return
    them."""
    table = table or f"{new_run_dir(spark, 'engagement')}/history"
    found = engagement_history(read_table(spark, data_dir, "activity"), start, end)
    return io.replace_days(found, table, "date", to_day(start), to_day(end))


ACTIVITY_SESSIONS_SQL = """
WITH e AS (
    SELECT DISTINCT tracking_id, coalesce(user_id, device_ip) AS u, activity_datetime AS t, page_url
    FROM activity WHERE activity_datetime IS NOT NULL AND coalesce(user_id, device_ip) IS NOT NULL),
o AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
      FROM e WINDOW w AS (PARTITION BY u ORDER BY t, tracking_id)),
v AS (SELECT *, sum(opens) OVER (PARTITION BY u ORDER BY t, tracking_id) AS visit FROM o),
b AS (SELECT *, min(t) OVER (PARTITION BY u, visit) AS a, max(t) OVER (PARTITION BY u, visit) AS z FROM v)
SELECT u AS "user", a AS session_start, z AS session_end, count(*) AS events,
       min(page_url) FILTER (WHERE t = a) AS entry_page, min(page_url) FILTER (WHERE t = z) AS exit_page
FROM b GROUP BY u, visit, a, z
"""

RETENTION_COHORTS_SQL = """
WITH m AS (
    SELECT DISTINCT coalesce(user_id, device_ip) AS u, CAST(date_trunc('month', activity_datetime AT TIME ZONE 'UTC') AS DATE) AS month
    FROM activity WHERE activity_datetime IS NOT NULL AND coalesce(user_id, device_ip) IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY u) AS cohort_month FROM m),
s AS (SELECT cohort_month, count(DISTINCT u) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since, cohort_size, count(*) AS active_users,
       CAST(round(CAST(100 * count(*) AS DECIMAL(18,6)) / cohort_size, 2) AS DECIMAL(5,2)) AS retention_pct
FROM c JOIN s USING (cohort_month) GROUP BY 1, 2, 3
"""

ENGAGEMENT_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT zPartKey AS date, coalesce(user_id, device_ip) AS u FROM activity WHERE coalesce(user_id, device_ip) IS NOT NULL)
SELECT a.date, a.u AS "user", CAST(count(*) FILTER (WHERE b.date BETWEEN a.date - 91 AND a.date - 1) AS INT) AS active_days_91,
       min(b.date) FILTER (WHERE b.date >= a.date - 1825) AS first_day
FROM d a JOIN d b ON a.u = b.u AND b.date <= a.date
WHERE a.date >= DATE '2024-12-01' AND a.date < DATE '2025-01-01' GROUP BY 1, 2
"""
