"""Library jobs compared with the DuckDB statements kept beside them, on the small dirty
tables (nulls, repeated rows, repeated keys)."""

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb
import pytest

from tidemark.plans import activity, feed_health, history, ingest, logs, migration, reports, sales
from tidemark.streaming import jobs as streams

CASES = {
    "purchase_year_over_year": (sales.year_over_year_job, sales.PURCHASE_YEAR_OVER_YEAR_SQL),
    "stream_gateway_hourly": (streams.stream_gateway_hourly_job, streams.GATEWAY_HOURS_SQL),
    "activity_sessions": (history.activity_sessions_job, history.ACTIVITY_SESSIONS_SQL),
    "retention_cohorts": (history.retention_cohorts_job, history.RETENTION_COHORTS_SQL),
    "engagement_history": (history.engagement_history_job, history.ENGAGEMENT_HISTORY_SQL),
    "capture_gap_report": (feed_health.gap_report_job, feed_health.CAPTURE_GAP_REPORT_SQL),
    "daily_distinct_users_prev_day": (activity.daily_distinct_users_prev_day_job, activity.USER_DAYS_PREV_DAY_SQL),
    "user_lifecycle": (activity.user_lifecycle_job, activity.USER_LIFECYCLE_SQL),
    "monthly_active_users": (activity.monthly_active_users_job, activity.MONTHLY_ACTIVE_USERS_SQL),
    "top_pages": (activity.top_pages_job, activity.TOP_PAGES_SQL),
    "decode_capture_envelope": (ingest.decode_capture_envelope_job, ingest.DECODE_CAPTURE_ENVELOPE_SQL),
    "context_path_extract": (ingest.context_path_extract_job, ingest.CONTEXT_PATH_EXTRACT_SQL),
    "distinct_capture_rows": (ingest.distinct_capture_rows_job, ingest.DISTINCT_CAPTURE_ROWS_SQL),
    "action_signatures": (reports.action_signatures_job, reports.ACTION_SIGNATURES_SQL),
    "status_snapshot": (reports.status_snapshot_job, reports.STATUS_SNAPSHOT_SQL),
    "reconcile_user_keys": (reports.reconcile_user_keys_job, reports.RECONCILE_USER_KEYS_SQL),
    "favourite_brand_by_category": (reports.favourite_brand_by_category_job, reports.FAVOURITE_BRAND_BY_CATEGORY_SQL),
    "monthly_amount_histogram": (reports.monthly_amount_histogram_job, reports.MONTHLY_AMOUNT_HISTOGRAM_SQL),
    "validate_activity_types": (reports.validate_activity_types_job, reports.VALIDATE_ACTIVITY_TYPES_SQL),
    "resample_interpolate": (reports.resample_interpolate_job, reports.RESAMPLE_INTERPOLATE_SQL),
    "resample_chunked": (reports.resample_chunked_job, reports.RESAMPLE_CHUNKED_SQL),
    "forward_fill_counts": (reports.forward_fill_counts_job, reports.FORWARD_FILL_COUNTS_SQL),
    "migrate_opportunities": (migration.migrate_opportunities_job, migration.MIGRATE_OPPORTUNITIES_SQL),
    "migrate_contacts": (migration.migrate_contacts_job, migration.MIGRATE_CONTACTS_SQL),
    "connection_ledger": (logs.connection_ledger_job, logs.CONNECTION_LEDGER_SQL),
    "memory_share_by_process": (logs.memory_share_by_process_job, logs.MEMORY_SHARE_BY_PROCESS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def con(odd):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(odd, "*.parquet")):
        c.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return c


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_its_result_sql(spark, odd, con, name):
    job, sql = CASES[name]
    df = job(spark, odd)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    res = con.execute(sql)
    want = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)
    assert df.columns == [d[0] for d in res.description]
    if name == "decode_capture_envelope":
        fix = lambda rows: [tuple(json.dumps(json.loads(x), sort_keys=True) if i == 2 and x else x
                                  for i, x in enumerate(r)) for r in rows]
        got, want = fix(got), fix(want)
    assert got == want
