"""User activity analytics over the bronze activity table.

The pipeline: activity rows -> resolved identities -> user-days (one row per day and
user) -> lifecycle classes (new / resurrected / existing, from the gap to the user's
previous active day) -> daily summary.

Scale notes
-----------
* User-days are aggregated with a partial (map-side) aggregate before any shuffle, so a
  user that owns a tenth of all events contributes at most one row per day per task.
* The lifecycle window is partitioned by user over user-days, so its largest partition is
  bounded by the number of days in the lake (a few thousand rows), not by event volume.
* The summary is a per-day aggregate; the day spine is generated from the parameters and
  the per-day counts it is joined to are bounded by the number of days in range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.expr import calendar_columns, percent_change, utc_date
from tidemark.operators.series import date_spine, to_day
from tidemark.sources import io
from tidemark.sources.tables import read_table

DORMANT_DAYS = 91
HORIZON_DAYS = 1825
SUMMARY_START = "2018-01-01"
SUMMARY_END = "2025-01-01"

USER_DAY_SCHEMA = "date date, user string, anonymous int"
FIRST_VISIT_SCHEMA = "user string, firstdate date, anonymous int"
SUMMARY_COLUMNS = ["date", "year", "month", "day_of_month", "year_month", "quarter", "day_of_week",
                   "total_users", "new_users", "existing_users", "resurrected_users"]


# --------------------------------------------------------------------------- identities

def resolve_identity(user: Column, fallback: Column) -> tuple[Column, Column]:
    """The user id, else the fallback (device address); and a 0/1 anonymous flag.
    The empty string is a valid id."""
    return F.coalesce(user, fallback), user.isNull().cast("int")


def identity_rows(activity: DataFrame, day: Column | None = None, user_col: str = "user_id",
                  fallback_col: str = "device_ip", ts_col: str = "activity_datetime",
                  day_offset: int = 0) -> DataFrame:
    """(date, user, anonymous) per activity row that has a time and an identity."""
    u, fb = F.col(user_col), F.col(fallback_col)
    user, anon = resolve_identity(u, fb)
    d = utc_date(ts_col) if day is None else day
    if day_offset:
        d = F.date_add(d, -day_offset)
    cond = (u.isNotNull() | fb.isNotNull())
    if day is None:
        cond = cond & F.col(ts_col).isNotNull()
    else:
        cond = cond & d.isNotNull()
    return activity.where(cond).select(d.alias("date"), user.alias("user"), anon.alias("anonymous"))


def daily_distinct_users(activity: DataFrame, day_offset: int = 0) -> DataFrame:
    """One row per (date, user) with the maximum anonymous flag; ``day_offset`` dates every
    activity that many days earlier (the reporting variant uses 1)."""
    return user_days_from_identities(identity_rows(activity, day_offset=day_offset))


def user_days_from_identities(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date", "user").agg(F.max("anonymous").cast("int").alias("anonymous"))


# --------------------------------------------------------------------------- lifecycle

def user_lifecycle(user_days: DataFrame, dormant_days: int = DORMANT_DAYS,
                   horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Classify each user-day by the gap to the same user's previous active day:
    new (no earlier day, or a gap over ``horizon_days``), resurrected (gap over
    ``dormant_days`` up to ``horizon_days``), else existing."""
    w = Window.partitionBy("user").orderBy("date")
    gap = F.datediff(F.col("date"), F.lag("date").over(w))
    return (user_days
            .withColumn("gap_days", gap.cast("int"))
            .withColumn("is_new", (F.col("gap_days").isNull() | (F.col("gap_days") > horizon_days)).cast("int"))
            .withColumn("is_resurrected", F.coalesce((F.col("gap_days") > dormant_days)
                                                     & (F.col("gap_days") <= horizon_days),
                                                     F.lit(False)).cast("int"))
            .withColumn("lifecycle", F.when(F.col("is_new") == 1, "new")
                        .when(F.col("is_resurrected") == 1, "resurrected").otherwise("existing"))
            .select("date", "user", "anonymous", "gap_days", "is_new", "is_resurrected", "lifecycle"))


def daily_class_counts(lifecycle: DataFrame) -> DataFrame:
    """Per day: total user-days, new and resurrected counts."""
    return lifecycle.groupBy("date").agg(
        F.count(F.lit(1)).alias("total_users"),
        F.sum("is_new").alias("new_users"),
        F.sum("is_resurrected").alias("resurrected_users"))


def summary_from_counts(spark: SparkSession, counts: DataFrame, start, end) -> DataFrame:
    """Zero-filled daily summary over [start, end) with calendar columns from the spine."""
    spine = date_spine(spark, start, end)
    c = counts.where((F.col("date") >= F.lit(to_day(start))) & (F.col("date") < F.lit(to_day(end))))
    j = spine.join(c, "date", "left")
    total = F.coalesce(F.col("total_users"), F.lit(0)).cast("int")
    new = F.coalesce(F.col("new_users"), F.lit(0)).cast("int")
    res = F.coalesce(F.col("resurrected_users"), F.lit(0)).cast("int")
    cal = calendar_columns("date")
    return j.select(
        "date", *[cal[k].alias(k) for k in ["year", "month", "day_of_month", "year_month", "quarter", "day_of_week"]],
        total.alias("total_users"), new.alias("new_users"), (total - new - res).cast("int").alias("existing_users"),
        res.alias("resurrected_users"))


def daily_user_summary(spark: SparkSession, user_days: DataFrame, start=SUMMARY_START, end=SUMMARY_END,
                       dormant_days: int = DORMANT_DAYS, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Per day of [start, end): total active users split into new, resurrected and existing.
    Classes use the whole user-day history, not only the range."""
    counts = daily_class_counts(user_lifecycle(user_days, dormant_days, horizon_days))
    return summary_from_counts(spark, counts, start, end)


# --------------------------------------------------------------------------- stored tables

#: User-days of one date that one task writes.
WRITER_ROWS = 4_000_000


def write_user_days(user_days: DataFrame, path: str) -> None:
    """Store user-days partitioned by date, replacing only the dates present. A busy day is
    dealt over several writers by user."""
    # one row per day
    writers = user_days.groupBy("date").agg(F.ceil(F.count(F.lit(1)) / F.lit(WRITER_ROWS)).alias("writers"))
    dealt = user_days.join(F.broadcast(writers), "date", "left").withColumn("writer", F.pmod(F.xxhash64("user"), "writers"))
    n = int(user_days.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    io.overwrite_partitions(dealt.repartition(n, "date", "writer").select(*user_days.columns), path, ["date"], clustering="none")


def read_user_days(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(USER_DAY_SCHEMA).parquet(path)


def write_summary(summary: DataFrame, path: str) -> None:
    """Store the summary partitioned by date; only the days present are replaced."""
    io.overwrite_partitions(summary, path, ["date"], clustering="hash")


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    schema = ("year int, month int, day_of_month int, year_month string, quarter int, day_of_week string, "
              "total_users int, new_users int, existing_users int, resurrected_users int, date date")
    return spark.read.schema(schema).parquet(path).select(*SUMMARY_COLUMNS)


def run_daily_user_summary(spark: SparkSession, activity: DataFrame, out_dir: str,
                           start=SUMMARY_START, end=SUMMARY_END) -> DataFrame:
    """The flagship job: store the user-day table, then store the summary of [start, end),
    overwriting only those days, and return the stored summary of the range."""
    ud_path, sum_path = f"{out_dir}/user_days", f"{out_dir}/daily_summary"
    # The user-days are cached for the classification instead of being listed back from
    # one folder per day; a lost cached block is recomputed from the activity scan.
    user_days = daily_distinct_users(activity).persist()
    user_days.count()
    summary = daily_user_summary(spark, user_days, start, end).persist()
    # The two stored tables depend only on the cached user-days: write them as
    # concurrent Spark jobs.
    run_concurrently(lambda: write_user_days(user_days, ud_path), lambda: write_summary(summary, sum_path))
    user_days.unpersist()  # the summary, one row per day, stays cached
    return summary


def run_concurrently(*actions) -> None:
    """Submit independent Spark actions from separate driver threads so their jobs share
    the cluster; the first failure is raised after all have finished."""
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
    for f in futures:
        f.result()


# --------------------------------------------------------------------------- first visits

def first_visits(identities: DataFrame) -> DataFrame:
    """Per user: the earliest active date and the maximum anonymous flag."""
    return identities.groupBy("user").agg(F.min("date").alias("firstdate"),
                                          F.max("anonymous").cast("int").alias("anonymous"))


def merge_first_visits(state: DataFrame, batch_identities: DataFrame) -> DataFrame:
    """Fold a batch into the first-visit state. Idempotent: replaying a batch is a no-op,
    because min and max absorb repeats."""
    return (state.select("user", "firstdate", "anonymous")
            .unionByName(first_visits(batch_identities))
            .groupBy("user").agg(F.min("firstdate").alias("firstdate"),
                                 F.max("anonymous").cast("int").alias("anonymous")))


def upsert_first_visits(spark: SparkSession, table_dir: str, batch_identities: DataFrame) -> DataFrame:
    """Merge a batch into the stored first-visit table as a new committed version."""
    state = io.read_versioned(spark, table_dir, FIRST_VISIT_SCHEMA)
    io.commit_version(spark, merge_first_visits(state, batch_identities), table_dir)
    return io.read_versioned(spark, table_dir, FIRST_VISIT_SCHEMA)


# --------------------------------------------------------------------------- monthly users

def monthly_active_users(identities: DataFrame) -> DataFrame:
    """Distinct users per calendar month, with the percent change from the previous month
    that has a row. The window runs over one row per month only."""
    m = (identities.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
         .agg(F.count_distinct("user").alias("active_users")))
    w = Window.orderBy("year", "month")
    prev = F.lag("active_users").over(w)
    return m.select(
        F.col("year").cast("int"), F.col("month").cast("int"),
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM-yyyy").alias("month_label"),
        F.col("active_users").cast("bigint"),
        percent_change(F.col("active_users"), prev).cast("decimal(12,2)").alias("pct_change"))


def approx_monthly_active_users(identities: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimated users per month, in one pass with no shuffle of distinct users.

    A theta sketch of 2^log_entries hashes is exact below that many users; above, its
    standard error is 1 / sqrt(2^log_entries), 0.8 % by default."""
    # users go in as hashes, because the sketch passes over empty strings
    sketch = F.theta_sketch_agg(F.xxhash64("user"), log_entries)
    return (identities.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.theta_sketch_estimate(sketch).cast("double").alias("approx_users")))


# --------------------------------------------------------------------------- top pages

def top_pages(activity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed page URLs (every row counts), ties by URL."""
    counts = activity.where(F.col("page_url").isNotNull()).groupBy("page_url").agg(F.count(F.lit(1)).alias("views"))
    top = counts.orderBy(F.desc("views"), F.asc("page_url")).limit(k)
    w = Window.orderBy(F.desc("views"), F.asc("page_url"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "page_url", F.col("views").cast("bigint"))


# --------------------------------------------------------------------------- late data

def restate_with_late_activity(spark: SparkSession, user_days_path: str, summary_path: str,
                               late_identities: DataFrame, start=SUMMARY_START, end=SUMMARY_END) -> DataFrame:
    """Merge late activity into the stored user-day table and restate the summary.

    Only users with a new user-day are reclassified, and only over their own history; the
    per-day change in class counts is added to the stored summary and only days whose
    values change are rewritten. Returns the full restated summary.
    """
    stored = read_user_days(spark, user_days_path)
    late_ud = user_days_from_identities(late_identities)
    # Whole partitions of the dates the late rows touch: stored rows plus late rows.
    late_dates = F.broadcast(late_ud.select("date").distinct())  # at most one row per day
    merged_days = user_days_from_identities(
        stored.join(late_dates, "date", "left_semi").unionByName(late_ud))
    new_keys = late_ud.join(stored, ["date", "user"], "left_anti")
    changed_users = new_keys.select("user").distinct()

    old_hist = stored.join(changed_users, "user", "left_semi")
    new_hist = old_hist.unionByName(new_keys.select("date", "user", "anonymous"))

    def signed_counts(hist: DataFrame, sign: int) -> DataFrame:
        lc = user_lifecycle(hist)
        return lc.groupBy("date").agg((F.count(F.lit(1)) * sign).alias("d_total"),
                                      (F.sum("is_new") * sign).alias("d_new"),
                                      (F.sum("is_resurrected") * sign).alias("d_res"))

    delta = (signed_counts(new_hist, 1).unionByName(signed_counts(old_hist, -1))
             .groupBy("date").agg(F.sum("d_total").alias("d_total"), F.sum("d_new").alias("d_new"),
                                  F.sum("d_res").alias("d_res"))
             .where((F.col("d_total") != 0) | (F.col("d_new") != 0) | (F.col("d_res") != 0))
             .where((F.col("date") >= F.lit(to_day(start))) & (F.col("date") < F.lit(to_day(end)))))
    # Materialize the delta before the stored tables it was computed from are rewritten.
    from tidemark.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    delta = delta.checkpoint()
    merged_days = merged_days.checkpoint()

    current = read_summary(spark, summary_path)
    restated = (current.join(delta, "date", "inner")
                .select(*[c for c in SUMMARY_COLUMNS if c not in
                          ("total_users", "new_users", "existing_users", "resurrected_users")],
                        (F.col("total_users") + F.col("d_total")).cast("int").alias("total_users"),
                        (F.col("new_users") + F.col("d_new")).cast("int").alias("new_users"),
                        (F.col("resurrected_users") + F.col("d_res")).cast("int").alias("resurrected_users")))
    restated = restated.select(
        *[c for c in SUMMARY_COLUMNS if c not in ("existing_users", "resurrected_users", "total_users", "new_users")],
        "total_users", "new_users",
        (F.col("total_users") - F.col("new_users") - F.col("resurrected_users")).cast("int").alias("existing_users"),
        "resurrected_users").checkpoint()

    write_user_days(merged_days, user_days_path)
    write_summary(restated, summary_path)
    return read_summary(spark, summary_path)


# --------------------------------------------------------------------------- table jobs

def daily_distinct_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the user-day table partitioned by date and return it."""
    from tidemark.session import new_run_dir
    path = f"{new_run_dir(spark, 'user_days')}/user_days"
    write_user_days(daily_distinct_users(read_table(spark, data_dir, "activity")), path)
    return read_user_days(spark, path).select("date", "user", "anonymous")


def daily_distinct_users_prev_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_distinct_users(read_table(spark, data_dir, "activity"), day_offset=1)


def user_lifecycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_lifecycle(daily_distinct_users(read_table(spark, data_dir, "activity")))


def daily_user_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidemark.session import new_run_dir, pin_utc
    pin_utc(spark)
    return run_daily_user_summary(spark, read_table(spark, data_dir, "activity"),
                                  new_run_dir(spark, "daily_user_summary"))


def first_visit_merge_job(spark: SparkSession, data_dir: str, split_day: str = "2022-01-01") -> DataFrame:
    """Seed the stored first-visit table from rows before ``split_day``, then upsert the
    rest as one batch."""
    from tidemark.session import new_run_dir
    activity = read_table(spark, data_dir, "activity")
    before = F.col("zPartKey") < F.lit(to_day(split_day))
    table_dir = f"{new_run_dir(spark, 'first_visit')}/first_visit"
    io.commit_version(spark, first_visits(identity_rows(activity.where(before))), table_dir)
    return upsert_first_visits(spark, table_dir, identity_rows(activity.where(~before)))


def monthly_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_active_users(identity_rows(read_table(spark, data_dir, "activity")))


def approx_monthly_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_monthly_active_users(identity_rows(read_table(spark, data_dir, "activity")))


def top_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_pages(read_table(spark, data_dir, "activity"))


def late_activity_restatement_job(spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01") -> DataFrame:
    """Build the stored tables from rows loaded before ``cutoff``, then restate them with
    the rows loaded from ``cutoff`` on."""
    from tidemark.session import new_run_dir, pin_utc
    pin_utc(spark)
    activity = read_table(spark, data_dir, "activity")
    early = F.col("zLoadDate") < F.lit(cutoff).cast("timestamp")
    out = new_run_dir(spark, "late_restatement")
    run_daily_user_summary(spark, activity.where(early), out)
    res = restate_with_late_activity(spark, f"{out}/user_days", f"{out}/daily_summary",
                                     identity_rows(activity.where(~early)))
    return res.select("date", "total_users", "new_users", "existing_users", "resurrected_users")


# --------------------------------------------------------------------------- result SQL
# DuckDB statements over the raw tables (registered as views under their own names) that
# state what the jobs above return; the tests compare each job with its statement.

USER_DAYS_SQL = """
SELECT CAST(activity_datetime AT TIME ZONE 'UTC' AS DATE) AS date,
       COALESCE(user_id, device_ip) AS "user",
       CAST(MAX(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS anonymous
FROM activity
WHERE activity_datetime IS NOT NULL AND (user_id IS NOT NULL OR device_ip IS NOT NULL)
GROUP BY 1, 2
"""

USER_DAYS_PREV_DAY_SQL = """
SELECT CAST(CAST(activity_datetime AT TIME ZONE 'UTC' AS DATE) - INTERVAL 1 DAY AS DATE) AS date,
       COALESCE(user_id, device_ip) AS "user",
       CAST(MAX(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS anonymous
FROM activity
WHERE activity_datetime IS NOT NULL AND (user_id IS NOT NULL OR device_ip IS NOT NULL)
GROUP BY 1, 2
"""

def lifecycle_sql(user_days_sql: str) -> str:
    """Lifecycle classes over a user-day statement."""
    return f"""
WITH ud AS ({user_days_sql}),
g AS (SELECT *, CAST(date - LAG(date) OVER (PARTITION BY "user" ORDER BY date) AS INTEGER) AS gap_days FROM ud)
SELECT date, "user", anonymous, gap_days,
       CASE WHEN gap_days IS NULL OR gap_days > 1825 THEN 1 ELSE 0 END AS is_new,
       CASE WHEN gap_days > 91 AND gap_days <= 1825 THEN 1 ELSE 0 END AS is_resurrected,
       CASE WHEN gap_days IS NULL OR gap_days > 1825 THEN 'new'
            WHEN gap_days > 91 THEN 'resurrected' ELSE 'existing' END AS lifecycle
FROM g
"""


USER_LIFECYCLE_SQL = lifecycle_sql(USER_DAYS_SQL)


def summary_sql(lifecycle_sql: str, start: str, end: str) -> str:
    """Zero-filled daily summary of [start, end) over a lifecycle statement."""
    return f"""
WITH lc AS ({lifecycle_sql}),
c AS (SELECT date, COUNT(*) AS t, SUM(is_new) AS n, SUM(is_resurrected) AS r FROM lc GROUP BY date),
spine AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) s(d))
SELECT s.date, CAST(year(s.date) AS INTEGER) AS year, CAST(month(s.date) AS INTEGER) AS month,
       CAST(day(s.date) AS INTEGER) AS day_of_month,
       CAST(year(s.date) AS VARCHAR) || '-' || CAST(month(s.date) AS VARCHAR) AS year_month,
       CAST(quarter(s.date) AS INTEGER) AS quarter, strftime(s.date, '%a') AS day_of_week,
       CAST(COALESCE(c.t, 0) AS INTEGER) AS total_users, CAST(COALESCE(c.n, 0) AS INTEGER) AS new_users,
       CAST(COALESCE(c.t, 0) - COALESCE(c.n, 0) - COALESCE(c.r, 0) AS INTEGER) AS existing_users,
       CAST(COALESCE(c.r, 0) AS INTEGER) AS resurrected_users
FROM spine s LEFT JOIN c ON c.date = s.date
"""


DAILY_USER_SUMMARY_SQL = summary_sql(USER_LIFECYCLE_SQL, SUMMARY_START, SUMMARY_END)

LATE_ACTIVITY_RESTATEMENT_SQL = f"""
SELECT date, total_users, new_users, existing_users, resurrected_users
FROM ({DAILY_USER_SUMMARY_SQL}) s
"""

FIRST_VISIT_SQL = f"""
SELECT "user", MIN(date) AS firstdate, CAST(MAX(anonymous) AS INTEGER) AS anonymous
FROM ({USER_DAYS_SQL}) ud GROUP BY 1
"""

MONTHLY_ACTIVE_USERS_SQL = f"""
WITH m AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
                  CAST(COUNT(DISTINCT "user") AS BIGINT) AS active_users
           FROM ({USER_DAYS_SQL}) ud GROUP BY 1, 2),
p AS (SELECT *, LAG(active_users) OVER (ORDER BY year, month) AS prev FROM m)
SELECT year, month, strftime(make_date(year, month, 1), '%B-%Y') AS month_label, active_users,
       CAST(ROUND(CAST(100 * (active_users - prev) AS DECIMAL(38, 10)) / prev, 2) AS DECIMAL(12, 2)) AS pct_change
FROM p
"""

TOP_PAGES_SQL = """
WITH c AS (SELECT page_url, COUNT(*) AS views FROM activity WHERE page_url IS NOT NULL GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY views DESC, page_url) AS INTEGER) AS rank, page_url, CAST(views AS BIGINT) AS views
FROM c ORDER BY views DESC, page_url LIMIT 10
"""
