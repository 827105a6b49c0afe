import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.plans import activity as act

D0 = dt.date(2020, 1, 1)
SCHEMA = "user_id string, device_ip string, activity_datetime timestamp, zPartKey date, zLoadDate timestamp"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _at(day: dt.date, hour=12):
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc)


def test_gap_boundaries_classify_as_documented(spark):
    # user a: gaps 91 (existing), 92 (resurrected); user b: 1825 (resurrected), 1826 (new)
    days_a = [D0, D0 + dt.timedelta(91), D0 + dt.timedelta(91 + 92)]
    days_b = [D0, D0 + dt.timedelta(1825), D0 + dt.timedelta(1825 + 1826)]
    rows = [("a", None, _at(d), d, None) for d in days_a] + [("b", None, _at(d), d, None) for d in days_b]
    lc = {(r["user"], r["date"]): r for r in act.user_lifecycle(act.daily_distinct_users(_rows(spark, rows))).collect()}
    assert lc[("a", days_a[0])]["lifecycle"] == "new"
    assert lc[("a", days_a[1])]["lifecycle"] == "existing"
    assert lc[("a", days_a[2])]["lifecycle"] == "resurrected"
    assert lc[("b", days_b[1])]["lifecycle"] == "resurrected"
    assert lc[("b", days_b[2])]["lifecycle"] == "new"
    assert all(r["is_resurrected"] in (0, 1) and r["is_new"] in (0, 1) for r in lc.values())


def test_identity_rules_and_idle_days(spark):
    rows = [
        (None, "10.0.0.1", _at(D0), D0, None),       # anonymous visitor by address
        ("", "10.0.0.2", _at(D0), D0, None),         # the empty string is a user id
        (None, None, _at(D0), D0, None),             # no identity: left out
        ("u", None, None, D0, None),                 # no time: left out
        ("u", None, _at(D0, 23), D0, None),
        ("u", None, _at(D0, 1), D0, None),           # repeated user-day
    ]
    ud = {(r["date"], r["user"]): r["anonymous"] for r in act.daily_distinct_users(_rows(spark, rows)).collect()}
    assert ud == {(D0, "10.0.0.1"): 1, (D0, ""): 0, (D0, "u"): 0}
    summary = act.daily_user_summary(spark, act.daily_distinct_users(_rows(spark, rows)), D0, D0 + dt.timedelta(3)).collect()
    assert [r["total_users"] for r in summary] == [3, 0, 0]
    assert summary[0]["new_users"] == 3 and summary[1]["day_of_week"] == "Thu"
    assert summary[0]["year_month"] == "2020-1" and summary[0]["quarter"] == 1


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abcde"), st.integers(0, 4000)), min_size=1, max_size=40))
def test_classes_add_up_and_match_a_brute_force_walk(spark, events):
    rows = [(u, None, _at(D0 + dt.timedelta(d)), D0 + dt.timedelta(d), None) for u, d in events]
    got = {(r["date"], r["user"]): r["lifecycle"] for r in
           act.user_lifecycle(act.daily_distinct_users(_rows(spark, rows))).collect()}
    want = {}
    for u in {u for u, _ in events}:
        days = sorted({d for x, d in events if x == u})
        prev = None
        for d in days:
            gap = None if prev is None else d - prev
            want[(D0 + dt.timedelta(d), u)] = ("new" if gap is None or gap > 1825 else
                                               "resurrected" if gap > 91 else "existing")
            prev = d
    assert got == want


def test_first_visit_merge_is_idempotent_and_equals_full_recompute(spark, scratch):
    rows = [("a", None, _at(D0 + dt.timedelta(i)), D0 + dt.timedelta(i), None) for i in (5, 1, 9)]
    rows += [(None, "ip", _at(D0 + dt.timedelta(3)), D0 + dt.timedelta(3), None)]
    df = _rows(spark, rows)
    early = df.where(F.col("zPartKey") < F.lit(D0 + dt.timedelta(4)))
    late = df.where(F.col("zPartKey") >= F.lit(D0 + dt.timedelta(4)))
    table = f"{scratch}/fv"
    act.upsert_first_visits(spark, table, act.identity_rows(early))
    once = sorted(act.upsert_first_visits(spark, table, act.identity_rows(late)).collect())
    twice = sorted(act.upsert_first_visits(spark, table, act.identity_rows(late)).collect())
    full = sorted(act.first_visits(act.identity_rows(df)).collect())
    assert once == twice == full


def test_late_activity_restatement_equals_full_recompute(spark, scratch):
    load_early, load_late = dt.datetime(2020, 6, 1, tzinfo=dt.timezone.utc), dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    base = [("a", None, _at(D0 + dt.timedelta(d)), D0 + dt.timedelta(d), load_early) for d in (0, 200, 300)]
    base += [("b", None, _at(D0 + dt.timedelta(d)), D0 + dt.timedelta(d), load_early) for d in (10, 20)]
    late = [("a", None, _at(D0 + dt.timedelta(150)), D0 + dt.timedelta(150), load_late),   # splits a's 200-day gap
            ("c", None, _at(D0 + dt.timedelta(20)), D0 + dt.timedelta(20), load_late),
            ("b", None, _at(D0 + dt.timedelta(20)), D0 + dt.timedelta(20), load_late)]    # already known
    start, end = D0, D0 + dt.timedelta(400)
    act.run_daily_user_summary(spark, _rows(spark, base), scratch, start, end)
    got = act.restate_with_late_activity(spark, f"{scratch}/user_days", f"{scratch}/daily_summary",
                                         act.identity_rows(_rows(spark, late)), start, end)
    want = act.daily_user_summary(spark, act.daily_distinct_users(_rows(spark, base + late)), start, end)
    assert sorted(got.collect()) == sorted(want.select(*act.SUMMARY_COLUMNS).collect())


def test_monthly_active_users_compares_with_the_previous_month_present(spark):
    rows = [(u, None, _at(d), d, None) for u, d in
            [("a", dt.date(2020, 1, 5)), ("b", dt.date(2020, 1, 6)), ("a", dt.date(2020, 3, 1)),
             ("a", dt.date(2021, 1, 1)), ("b", dt.date(2021, 1, 2)), ("c", dt.date(2021, 1, 3))]]
    got = act.monthly_active_users(act.identity_rows(_rows(spark, rows))).orderBy("year", "month").collect()
    assert [(r["month_label"], r["active_users"]) for r in got] == [("January-2020", 2), ("March-2020", 1),
                                                                   ("January-2021", 3)]
    assert got[0]["pct_change"] is None and float(got[1]["pct_change"]) == -50.0 and float(got[2]["pct_change"]) == 200.0
    approx = act.approx_monthly_active_users(act.identity_rows(_rows(spark, rows))).orderBy("year", "month").collect()
    assert [r["approx_users"] for r in approx] == [2.0, 1.0, 3.0]


def test_top_pages_ranks_by_views_then_url(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",), (None,)], "page_url string")
    got = [(r["rank"], r["page_url"], r["views"]) for r in act.top_pages(df, 2).collect()]
    assert got == [(1, "a", 2), (2, "b", 2)]


def test_approximate_monthly_users_stay_within_bounds_on_large_months(spark):
    n = {1: 5000, 2: 80, 3: 1500}
    rows = spark.range(0, 5000).selectExpr("id").crossJoin(spark.createDataFrame([(m,) for m in n], "m int")) \
        .where("id < CASE m WHEN 1 THEN 5000 WHEN 2 THEN 80 ELSE 1500 END") \
        .selectExpr("cast(id as string) AS user", "make_date(2024, m, 1) AS date", "0 AS anonymous")
    got = {r["month"]: r["approx_users"] for r in act.approx_monthly_active_users(rows).collect()}
    assert got[2] == 80.0
    assert all(abs(got[m] - n[m]) <= 0.05 * n[m] for m in n)


def test_a_busy_day_is_stored_by_several_writers(spark, scratch, monkeypatch):
    monkeypatch.setattr(act, "WRITER_ROWS", 100)
    users = [(D0, f"u{i}", 0) for i in range(1000)] + [(D0 + dt.timedelta(1), "u1", 1)]
    days = spark.createDataFrame(users, "date date, user string, anonymous int")
    act.write_user_days(days, f"{scratch}/user_days")
    stored = act.read_user_days(spark, f"{scratch}/user_days")
    assert sorted(stored.select(*days.columns).collect()) == sorted(days.collect())
    files = stored.groupBy("date").agg(F.count_distinct("_metadata.file_path").alias("n")).orderBy("date").collect()
    assert files[0]["n"] > 2 and files[1]["n"] == 1
