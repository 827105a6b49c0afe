"""Reports over the lake tables: action signatures, status reconciliation, brand
favourites, the monthly amount histogram, age bands, type validation, URL rewrites and
table-level counts.

Scale notes
-----------
* Every grouping is a partial (map-side) aggregate followed by one shuffle on its keys;
  per-key collections (action sets, brand counts) are bounded by the distinct values of
  that key, not by its row count, so a hot user cannot blow up a task.
* The known-action list and the label lists are literals in the plan; lookups against
  tables are joins.
* The histogram grid is generated from one aggregated row with ``explode(sequence)``,
  then left-joined to the per-cell counts on (month, band): an equi-join, no range join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.expr import parse_date_any, utc_date
from tidemark.operators.series import band_count, month_starts, to_day
from tidemark.sources import io
from tidemark.sources.tables import read_table, table_path

# Client actions the portal is known to send (exact text).
KNOWN_ACTIONS = ["view", "click", "search", "download", "login", "logout", "enrol", "complete"]
CATEGORIES = ["sunglasses", "watches", "handbags"]


# --------------------------------------------------------------------------- signatures

def action_signatures(activity: DataFrame, day) -> DataFrame:
    """Users of one day grouped by their sorted set of distinct actions."""
    per_user = (activity.where((F.col("zPartKey") == F.lit(to_day(day))) & F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.array_join(F.array_sort(F.collect_set("action")), ",").alias("actions")))
    return per_user.groupBy("actions").agg(F.count(F.lit(1)).alias("user_count"),
                                           F.max("user_id").alias("example_user"))


def signature_matches(signatures: DataFrame, known: Sequence[str] = KNOWN_ACTIONS) -> DataFrame:
    """One row per signature and action, flagged 1 when the action is known."""
    return (signatures.select("actions", F.explode(F.split("actions", ",", -1)).alias("action"),
                              "user_count", "example_user")
            .select("actions", "action", F.col("action").isin(list(known)).cast("int").alias("matched"),
                    "user_count", "example_user"))


def unmatched_signatures(signatures: DataFrame, known: Sequence[str] = KNOWN_ACTIONS) -> DataFrame:
    """Signatures with no known action (the empty signature included)."""
    known_arr = F.array(*[F.lit(k) for k in known])
    any_known = F.exists(F.split("actions", ",", -1), lambda a: F.array_contains(known_arr, a))
    return signatures.where(~any_known).select("actions", "user_count", "example_user")


# --------------------------------------------------------------------------- status

def status_snapshot(status_events: DataFrame, status: str = "completed") -> DataFrame:
    """Per user, each column's own maximum over the user's events with exactly ``status``."""
    return (status_events.where(F.col("status") == F.lit(status)).groupBy("user_id")
            .agg(*[F.max(c).alias(c) for c in ["id", "lo_id", "status", "timestamp", "changed"]]))


def reconcile_keys(left_keys: DataFrame, right_keys: DataFrame, key: str = "user_id") -> DataFrame:
    """Counts, containment both ways and the number of left keys missing on the right,
    from one full outer join of the distinct keys."""
    lk = left_keys.select(key).distinct().withColumn("_l", F.lit(1))
    rk = right_keys.select(key).distinct().withColumn("_r", F.lit(1))
    j = lk.join(rk, key, "full")
    miss_l = F.sum(F.when(F.col("_r").isNull(), 1).otherwise(0))
    miss_r = F.sum(F.when(F.col("_l").isNull(), 1).otherwise(0))
    return j.agg(F.coalesce(F.sum("_l"), F.lit(0)).cast("bigint").alias("status_users"),
                 F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("activity_users"),
                 (F.coalesce(miss_l, F.lit(0)) == 0).alias("status_in_activity"),
                 (F.coalesce(miss_r, F.lit(0)) == 0).alias("activity_in_status"),
                 F.coalesce(miss_l, F.lit(0)).cast("bigint").alias("missing_from_activity"))


def activity_user_keys(activity: DataFrame) -> DataFrame:
    return activity.where(F.col("user_id").isNotNull()).select("user_id")


def missing_key_report(snapshot: DataFrame, activity: DataFrame, export_path: str | None = None) -> DataFrame:
    """Snapshot users never seen in activity, counted by ``changed`` (largest first);
    the unmatched users are exported as CSV when ``export_path`` is given."""
    missing = snapshot.join(activity_user_keys(activity).distinct(), "user_id", "left_anti")
    if export_path is not None:
        io.sink_csv_report(missing, export_path)
    return (missing.groupBy("changed").agg(F.count(F.lit(1)).alias("user_id_count"))
            .orderBy(F.desc("user_id_count"), F.asc_nulls_first("changed")))


# --------------------------------------------------------------------------- favourites

def _brand_counts(purchases: DataFrame, categories: Sequence[str]) -> DataFrame:
    return (purchases.where(F.col("category").isin(list(categories)) & F.col("brand").isNotNull())
            .groupBy("user_id", "category", "brand").agg(F.count(F.lit(1)).alias("n")))


def _favourites(counts: DataFrame, rule: str) -> DataFrame:
    mode = F.min_by("brand", F.struct((-F.col("n")).alias("neg_n"), F.col("brand")))
    agg = counts.groupBy("user_id", "category").agg(
        F.sum("n").alias("purchases"), F.max("brand").alias("top_brand"), mode.alias("mode_brand"))
    if rule == "mode":
        fav = F.col("mode_brand")
    elif rule == "greatest_above_two":
        fav = F.when(F.col("purchases") > 2, F.col("top_brand")).otherwise(F.col("mode_brand"))
    else:
        raise ValueError(f"unknown favourite rule {rule!r}")
    return agg.select("user_id", "category", fav.alias("favourite"), F.col("purchases").cast("bigint"))


def favourite_brand(purchases: DataFrame, category: str = "sunglasses", rule: str = "greatest_above_two") -> DataFrame:
    """Each user's favourite brand in ``category``. ``greatest_above_two``: with over two purchases
    the alphabetically greatest brand, else the most frequent; ``mode``: the most frequent.
    Ties go to the smaller brand."""
    return _favourites(_brand_counts(purchases, [category]), rule).select("user_id", "favourite", "purchases")


def favourite_by_category(purchases: DataFrame, categories: Sequence[str] = CATEGORIES,
                          rule: str = "greatest_above_two") -> DataFrame:
    """One row per user, one favourite-brand column per category (NULL when none)."""
    fav = _favourites(_brand_counts(purchases, categories), rule)
    return fav.groupBy("user_id").pivot("category", list(categories)).agg(F.first("favourite"))


# --------------------------------------------------------------------------- histogram

def monthly_histogram(df: DataFrame, value: str = "amount", ts: str = "sale_date", width: int = 5) -> DataFrame:
    """Row counts per calendar month and fixed-width value band over the full grid of
    months and bands (empty cells included), with a '*' bar per row."""
    rows = df.where(F.col(value).isNotNull()).select(F.col(value).alias("v"), F.to_date(F.col(ts)).alias("d"))
    bounds = rows.agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                      F.min("d").alias("d0"), F.max("d").alias("d1"))
    lo = rows.agg(F.min("v")).scalar()
    grid = (bounds.select("lo", F.explode(month_starts(F.col("d0"), F.col("d1"))).alias("month_start"),
                          band_count(F.col("lo"), F.col("hi"), width).alias("nb"))
            .select("month_start", "lo", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("band")))
    counts = (rows.select(F.trunc("d", "month").alias("month_start"),
                          F.floor((F.col("v") - lo) / F.lit(width)).cast("int").alias("band"))
              .groupBy("month_start", "band").agg(F.count(F.lit(1)).alias("row_count")))
    j = grid.join(counts, ["month_start", "band"], "left")
    n = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    band_lo = (F.col("lo") + F.col("band") * F.lit(width)).cast("decimal(12,2)")
    band_hi = (F.col("lo") + (F.col("band") + 1) * F.lit(width)).cast("decimal(12,2)")
    return j.select("month_start", band_lo.alias("band_lo"), band_hi.alias("band_hi"), n.alias("row_count"),
                    F.repeat(F.lit("*"), n.cast("int")).alias("bar"))


# --------------------------------------------------------------------------- device feed

AGE_BANDS = [(0, 6, "infant"), (6, 18, "minor"), (18, 60, "adult"), (60, None, "senior")]


def bucketize(value: Column, bands=AGE_BANDS, invalid: str = "invalid") -> Column:
    """Label half-open ranges [lo, hi); NULL or out-of-range values get ``invalid``."""
    expr = F.when(value.isNull(), F.lit(invalid))
    for lo, hi, label in bands:
        cond = value >= lo if hi is None else (value >= lo) & (value < hi)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(invalid))


def age_bands(device_feed: DataFrame) -> DataFrame:
    """Entity-1 telemetry rows per labelled age range."""
    return (device_feed.where(F.col("type") == "entity1")
            .groupBy(bucketize(F.col("age")).alias("band")).agg(F.count(F.lit(1)).alias("row_count")))


# --------------------------------------------------------------------------- table counts

COUNT_QUERY = ("SELECT :label AS table_name, count(*) AS row_count, "
               "max(IDENTIFIER(:time_col)) AS latest FROM IDENTIFIER(:table_name)")


def parameterized_table_count(spark: SparkSession, tables: Sequence[tuple[str, str]],
                              labels: Sequence[str] | None = None) -> DataFrame:
    """One statement shape run against each (table or view, time column) named at run
    time; ``labels`` name the tables in the output (default: the names themselves)."""
    names = list(labels) if labels is not None else [t for t, _ in tables]
    parts = [spark.sql(COUNT_QUERY, args={"table_name": t, "time_col": c, "label": lbl})
             for (t, c), lbl in zip(tables, names)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("row_count").cast("bigint"), F.col("latest").cast("timestamp"))


def rows_per_type_sql(spark: SparkSession, parquet_path: str) -> DataFrame:
    """Query a Parquet file straight from SQL, with no table definition."""
    escaped = parquet_path.replace("`", "``")
    return spark.sql(f"SELECT type, count(*) AS row_count FROM parquet.`{escaped}` GROUP BY type")


def day_count_rows(activity: DataFrame, day) -> DataFrame:
    """Rows of one day partition (0 when none); the filter prunes partition folders."""
    d = to_day(day)
    return (activity.where(F.col("zPartKey") == F.lit(d)).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(d).alias("zPartKey"), "row_count"))


# --------------------------------------------------------------------------- validation

def validate_activity(activity: DataFrame) -> DataFrame:
    """Every row with its parsed activity date, a validity flag and the first failing
    rule: no_time, no_identity, bad_date, date_mismatch."""
    text = F.col("activity_date")
    parsed = parse_date_any(text, "yyyy-MM-dd", "dd/MM/yyyy")
    reason = (F.when(F.col("activity_datetime").isNull(), F.lit("no_time"))
              .when(F.col("user_id").isNull() & (F.col("device_ip").isNull() | (F.col("device_ip") == "")),
                    F.lit("no_identity"))
              .when(text.isNotNull() & (text != "") & parsed.isNull(), F.lit("bad_date"))
              .when(parsed.isNotNull() & (parsed != utc_date("activity_datetime")), F.lit("date_mismatch")))
    return activity.select("*", parsed.alias("_parsed"), reason.alias("reason"))


def split_valid(spark: SparkSession, activity: DataFrame, typed_path: str, quarantine_path: str) -> DataFrame:
    """Write rows with a reason to the quarantine folder and valid rows, typed, to the
    typed table; return every row with its flag."""
    checked = validate_activity(activity)
    typed = checked.where(F.col("reason").isNull()).withColumn("activity_date", F.col("_parsed")).drop("_parsed", "reason")
    io.sink_parquet(typed, typed_path, partition_by=["zPartKey"])
    io.sink_parquet(checked.where(F.col("reason").isNotNull()).drop("_parsed"), quarantine_path)
    return checked.select("tracking_id", F.col("_parsed").alias("activity_date"),
                          F.col("reason").isNull().alias("valid"), "reason")


# --------------------------------------------------------------------------- URL rewrites

URL_RULES = [("/catalogue/", "/courses/"), ("?ref=nav", "?ref=menu")]


def rewrite_urls(df: DataFrame, col: str = "page_url", contains: str = "/catalogue/",
                 rules: Sequence[tuple[str, str]] = URL_RULES, locked: Column | None = None) -> DataFrame:
    """Rows whose URL contains ``contains`` with the ordered literal replacements applied;
    locked rows keep their URL and are marked 'locked'."""
    new = F.col(col)
    for old, rep in rules:
        new = F.replace(new, F.lit(old), F.lit(rep))
    is_locked = F.coalesce(locked, F.lit(False)) if locked is not None else F.lit(False)
    return (df.where(F.col(col).contains(contains))
            .select("tracking_id", F.col(col).alias("page_url"),
                    F.when(is_locked, F.col(col)).otherwise(new).alias("new_url"),
                    F.when(is_locked, "locked").otherwise("rewritten").alias("status")))


# --------------------------------------------------------------------------- soft delete

def soft_delete(messages: DataFrame, condition: Column, flag: str = "deleted") -> DataFrame:
    """Mark matching rows instead of removing them (NULL conditions count as false)."""
    return messages.withColumn(flag, F.coalesce(condition, F.lit(False)))


def password_messages(conversations: DataFrame) -> Column:
    return (F.col("role") == "user") & F.col("text").ilike("%password%")


# --------------------------------------------------------------------------- table jobs

def _run(spark, name):
    from tidemark.session import new_run_dir
    return new_run_dir(spark, name)


def action_signatures_job(spark: SparkSession, data_dir: str, day: str = "2024-06-15") -> DataFrame:
    sig = action_signatures(read_table(spark, data_dir, "activity"), day).persist()
    io.sink_csv_report(sig, f"{_run(spark, 'signatures')}/report")
    return sig


def signature_matches_job(spark: SparkSession, data_dir: str, day: str = "2024-06-15") -> DataFrame:
    out = signature_matches(action_signatures(read_table(spark, data_dir, "activity"), day)).persist()
    io.sink_csv_report(out, f"{_run(spark, 'signature_matches')}/report")
    return out


def unmatched_signatures_job(spark: SparkSession, data_dir: str, day: str = "2024-06-15") -> DataFrame:
    out = unmatched_signatures(action_signatures(read_table(spark, data_dir, "activity"), day)).persist()
    io.sink_csv_report(out, f"{_run(spark, 'unmatched_signatures')}/report")
    return out


def status_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_snapshot(read_table(spark, data_dir, "status_events"))


def reconcile_user_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = status_snapshot(read_table(spark, data_dir, "status_events"))
    return reconcile_keys(snap.select("user_id"), activity_user_keys(read_table(spark, data_dir, "activity")))


def missing_key_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = status_snapshot(read_table(spark, data_dir, "status_events"))
    return missing_key_report(snap, read_table(spark, data_dir, "activity"), f"{_run(spark, 'missing_keys')}/users")


def favourite_brand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return favourite_brand(read_table(spark, data_dir, "brand_purchases"), "sunglasses", "greatest_above_two")


def favourite_brand_mode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return favourite_brand(read_table(spark, data_dir, "brand_purchases"), "sunglasses", "mode")


def favourite_brand_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return favourite_by_category(read_table(spark, data_dir, "brand_purchases"))


def monthly_amount_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_histogram(read_table(spark, data_dir, "brand_purchases"), "amount", "sale_date", 5)


def age_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_bands(read_table(spark, data_dir, "device_feed"))


def parameterized_table_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    import uuid
    specs = [("activity", "zLoadDate"), ("captures", "enqueued_time"), ("status_events", "timestamp")]
    suffix = uuid.uuid4().hex[:12]
    views = []
    for t, c in specs:
        view = f"tidemark_{t}_{suffix}"
        read_table(spark, data_dir, t).createOrReplaceTempView(view)
        views.append((view, c))
    return parameterized_table_count(spark, views, labels=[t for t, _ in specs])


def sql_over_parquet_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows_per_type_sql(spark, table_path(data_dir, "activity"))


def one_day_count_job(spark: SparkSession, data_dir: str, day: str = "2024-06-15") -> DataFrame:
    return day_count_rows(read_table(spark, data_dir, "activity"), day)


def validate_activity_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, "validate_activity")
    return split_valid(spark, read_table(spark, data_dir, "activity"), f"{run}/typed", f"{run}/quarantine")


def rewrite_page_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    activity = read_table(spark, data_dir, "activity")
    out = rewrite_urls(activity, locked=F.col("source_application") == "lti-launch")
    out.where(F.col("status") == "locked").write.mode("errorifexists").parquet(f"{_run(spark, 'url_rewrite')}/rejects")
    return out


def soft_delete_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    conv = read_table(spark, data_dir, "conversations")
    flagged = soft_delete(conv, password_messages(conv))
    path = f"{_run(spark, 'soft_delete')}/messages"
    flagged.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    # The report of the run: rows kept and rows marked deleted.
    (stored.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("deleted")).alias("marked"))
     .write.mode("errorifexists").parquet(f"{path}_report"))
    return stored.select("conv_id", "turn", "deleted")


# --------------------------------------------------------------------------- result SQL

_SIG = """
WITH u AS (SELECT user_id, COALESCE(string_agg(DISTINCT action, ',' ORDER BY action), '') AS actions
           FROM activity WHERE zPartKey = DATE '2024-06-15' AND user_id IS NOT NULL GROUP BY user_id)
SELECT actions, COUNT(*) AS user_count, MAX(user_id) AS example_user FROM u GROUP BY actions
"""
ACTION_SIGNATURES_SQL = _SIG
_KNOWN = ", ".join(f"'{k}'" for k in KNOWN_ACTIONS)
SIGNATURE_MATCHES_SQL = f"""
SELECT actions, action, CASE WHEN action IN ({_KNOWN}) THEN 1 ELSE 0 END AS matched, user_count, example_user
FROM (SELECT s.*, unnest(string_split(actions, ',')) AS action FROM ({_SIG}) s) x
"""
UNMATCHED_SIGNATURES_SQL = f"""
SELECT actions, user_count, example_user FROM ({_SIG}) s
WHERE NOT list_has_any(string_split(actions, ','), [{_KNOWN}])
"""
STATUS_SNAPSHOT_SQL = """
SELECT user_id, MAX(id) AS id, MAX(lo_id) AS lo_id, MAX(status) AS status, MAX("timestamp") AS "timestamp",
       MAX(changed) AS changed
FROM status_events WHERE status = 'completed' GROUP BY user_id
"""
RECONCILE_USER_KEYS_SQL = f"""
WITH l AS (SELECT DISTINCT user_id FROM ({STATUS_SNAPSHOT_SQL}) s),
r AS (SELECT DISTINCT user_id FROM activity WHERE user_id IS NOT NULL)
SELECT (SELECT COUNT(*) FROM l) AS status_users, (SELECT COUNT(*) FROM r) AS activity_users,
       NOT EXISTS (SELECT 1 FROM l WHERE user_id NOT IN (SELECT user_id FROM r)) AS status_in_activity,
       NOT EXISTS (SELECT 1 FROM r WHERE user_id NOT IN (SELECT user_id FROM l)) AS activity_in_status,
       (SELECT COUNT(*) FROM l WHERE user_id NOT IN (SELECT user_id FROM r)) AS missing_from_activity
"""
MISSING_KEY_REPORT_SQL = f"""
SELECT changed, COUNT(*) AS user_id_count FROM ({STATUS_SNAPSHOT_SQL}) s
WHERE user_id NOT IN (SELECT user_id FROM activity WHERE user_id IS NOT NULL)
GROUP BY changed
"""


def _fav_sql(categories: Sequence[str], rule: str) -> str:
    cats = ", ".join(f"'{c}'" for c in categories)
    fav = ("CASE WHEN purchases > 2 THEN top_brand ELSE mode_brand END" if rule == "greatest_above_two" else "mode_brand")
    return f"""
WITH c AS (SELECT user_id, category, brand, COUNT(*) AS n FROM brand_purchases
           WHERE category IN ({cats}) AND brand IS NOT NULL GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, category ORDER BY n DESC, brand) AS rk FROM c),
a AS (SELECT user_id, category, SUM(n) AS purchases, MAX(brand) AS top_brand,
             MAX(CASE WHEN rk = 1 THEN brand END) AS mode_brand FROM r GROUP BY user_id, category)
SELECT user_id, category, {fav} AS favourite, CAST(purchases AS BIGINT) AS purchases FROM a
"""


FAVOURITE_BRAND_SQL = f"SELECT user_id, favourite, purchases FROM ({_fav_sql(['sunglasses'], 'greatest_above_two')}) f"
FAVOURITE_BRAND_MODE_SQL = f"SELECT user_id, favourite, purchases FROM ({_fav_sql(['sunglasses'], 'mode')}) f"
FAVOURITE_BRAND_BY_CATEGORY_SQL = f"""
SELECT user_id, MAX(CASE WHEN category = 'sunglasses' THEN favourite END) AS sunglasses,
       MAX(CASE WHEN category = 'watches' THEN favourite END) AS watches,
       MAX(CASE WHEN category = 'handbags' THEN favourite END) AS handbags
FROM ({_fav_sql(CATEGORIES, 'greatest_above_two')}) f GROUP BY user_id
"""
MONTHLY_AMOUNT_HISTOGRAM_SQL = """
WITH r AS (SELECT amount AS v, CAST(sale_date AS DATE) AS d FROM brand_purchases WHERE amount IS NOT NULL),
b AS (SELECT MIN(v) AS lo, MAX(v) AS hi, MIN(d) AS d0, MAX(d) AS d1 FROM r),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', d0), date_trunc('month', d1), INTERVAL 1 MONTH)) AS DATE) AS month_start, lo, hi FROM b),
g AS (SELECT month_start, lo, unnest(generate_series(0, CAST(ceil((hi - lo) / 5) AS BIGINT))) AS band FROM m),
c AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, CAST(floor((v - (SELECT lo FROM b)) / 5) AS BIGINT) AS band,
             COUNT(*) AS n FROM r GROUP BY ALL)
SELECT g.month_start, CAST(g.lo + g.band * 5 AS DECIMAL(12, 2)) AS band_lo, CAST(g.lo + (g.band + 1) * 5 AS DECIMAL(12, 2)) AS band_hi,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS row_count, repeat('*', CAST(COALESCE(c.n, 0) AS BIGINT)) AS bar
FROM g LEFT JOIN c ON c.month_start = g.month_start AND c.band = g.band
"""
AGE_BANDS_SQL = """
SELECT CASE WHEN age IS NULL OR age < 0 THEN 'invalid' WHEN age < 6 THEN 'infant' WHEN age < 18 THEN 'minor'
            WHEN age < 60 THEN 'adult' ELSE 'senior' END AS band, COUNT(*) AS row_count
FROM device_feed WHERE type = 'entity1' GROUP BY 1
"""
PARAMETERIZED_TABLE_COUNT_SQL = """
SELECT 'activity' AS table_name, COUNT(*) AS row_count, MAX(zLoadDate) AS latest FROM activity
UNION ALL SELECT 'captures', COUNT(*), MAX(enqueued_time) FROM captures
UNION ALL SELECT 'status_events', COUNT(*), MAX("timestamp") FROM status_events
"""
SQL_OVER_PARQUET_FILE_SQL = "SELECT type, COUNT(*) AS row_count FROM activity GROUP BY type"
ONE_DAY_COUNT_SQL = "SELECT DATE '2024-06-15' AS zPartKey, COUNT(*) AS row_count FROM activity WHERE zPartKey = DATE '2024-06-15'"
VALIDATE_ACTIVITY_TYPES_SQL = """
WITH p AS (SELECT *, COALESCE(
             CASE WHEN regexp_full_match(activity_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(activity_date, '%Y-%m-%d') AS DATE) END,
             CASE WHEN regexp_full_match(activity_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(activity_date, '%d/%m/%Y') AS DATE) END) AS parsed
           FROM activity),
r AS (SELECT tracking_id, parsed AS activity_date,
             CASE WHEN activity_datetime IS NULL THEN 'no_time'
                  WHEN user_id IS NULL AND (device_ip IS NULL OR device_ip = '') THEN 'no_identity'
                  WHEN activity_date IS NOT NULL AND activity_date <> '' AND parsed IS NULL THEN 'bad_date'
                  WHEN parsed IS NOT NULL AND parsed <> CAST(activity_datetime AT TIME ZONE 'UTC' AS DATE) THEN 'date_mismatch'
             END AS reason FROM p)
SELECT tracking_id, activity_date, reason IS NULL AS valid, reason FROM r
"""
REWRITE_PAGE_URLS_SQL = """
SELECT tracking_id, page_url,
       CASE WHEN COALESCE(source_application = 'lti-launch', false) THEN page_url
            ELSE replace(replace(page_url, '/catalogue/', '/courses/'), '?ref=nav', '?ref=menu') END AS new_url,
       CASE WHEN COALESCE(source_application = 'lti-launch', false) THEN 'locked' ELSE 'rewritten' END AS status
FROM activity WHERE contains(page_url, '/catalogue/')
"""
SOFT_DELETE_MESSAGES_SQL = """
SELECT conv_id, turn, COALESCE(role = 'user' AND text ILIKE '%password%', false) AS deleted FROM conversations
"""


# --------------------------------------------------------------------------- counters

def resample_interpolate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidemark.operators.timeseries import resample_interpolate
    return resample_interpolate(read_table(spark, data_dir, "page_counts"), ["web_id"], "timestamp", "counts", 60)


def resample_chunked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidemark.operators.timeseries import resample_chunked
    return resample_chunked(read_table(spark, data_dir, "page_counts"), ["web_id"], "timestamp", "counts", 60, 300, 180)


def smooth_page_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential smoothing of each page's counter, afresh every day."""
    from tidemark.operators.timeseries import exponential_smoothing, per_series_day
    return per_series_day(read_table(spark, data_dir, "page_counts"), exponential_smoothing(), "smoothed")


def forward_fill_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidemark.operators.timeseries import forward_fill
    return forward_fill(read_table(spark, data_dir, "page_counts"), ["web_id"], "timestamp", "counts", "counts_filled")


def _resample_sql(source: str, keys: str, step_us: int) -> str:
    return f"""
WITH r AS (SELECT {keys}, epoch_us("timestamp") AS t, AVG(CAST(counts AS DOUBLE)) AS v FROM {source}
           WHERE counts IS NOT NULL GROUP BY ALL),
s AS (SELECT *, LEAD(t) OVER (PARTITION BY {keys} ORDER BY t) AS t1, LEAD(v) OVER (PARTITION BY {keys} ORDER BY t) AS v1 FROM r),
g AS (SELECT *, unnest(generate_series(t + ((-t) % {step_us} + {step_us}) % {step_us},
                                       COALESCE((t1 - 1) - (((t1 - 1) % {step_us}) + {step_us}) % {step_us},
                                                t - ((t % {step_us}) + {step_us}) % {step_us}),
                                       {step_us})) AS g FROM s)
SELECT {keys}, g, CASE WHEN g = t THEN v ELSE v + (v1 - v) * (g - t) / (t1 - t) END AS val FROM g
"""


RESAMPLE_INTERPOLATE_SQL = f"""
SELECT web_id, make_timestamp(g) AS "timestamp", val AS counts FROM ({_resample_sql('page_counts', 'web_id', 60_000_000)}) x
"""
RESAMPLE_CHUNKED_SQL = f"""
WITH w AS (SELECT p.*, ws AS w FROM page_counts p,
           unnest(generate_series(epoch_us("timestamp") - (epoch_us("timestamp") % 180000000 + 180000000) % 180000000 - 180000000,
                                  epoch_us("timestamp"), 180000000)) AS u(ws)
           WHERE ws + 300000000 > epoch_us("timestamp"))
SELECT web_id, make_timestamp(g) AS "timestamp", AVG(val) AS counts
FROM ({_resample_sql('w', 'web_id, w', 60_000_000)}) x GROUP BY web_id, g
"""
FORWARD_FILL_COUNTS_SQL = """
WITH m AS (SELECT web_id, "timestamp", MAX(counts) AS m FROM page_counts GROUP BY ALL),
p AS (SELECT web_id, "timestamp", LAST_VALUE(m IGNORE NULLS) OVER (PARTITION BY web_id ORDER BY "timestamp"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM m)
SELECT c.web_id, c."timestamp", c.counts, COALESCE(c.counts, p.prev) AS counts_filled
FROM page_counts c LEFT JOIN p ON p.web_id = c.web_id AND p."timestamp" = c."timestamp"
"""
