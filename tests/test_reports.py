import datetime as dt
import decimal

from pyspark.sql import functions as F

from tidemark.plans import reports


def _purchases(spark, rows):
    return spark.createDataFrame([(u, c, b, dt.datetime(2024, 1, 1), None) for u, c, b in rows],
                                 "user_id int, category string, brand string, sale_date timestamp_ntz, amount decimal(10,2)")


def test_favourite_rules(spark):
    rows = [(1, "sunglasses", "A"), (1, "sunglasses", "Z"), (1, "sunglasses", "A"),
            (2, "sunglasses", "B"), (2, "sunglasses", "A"), (3, "watches", "W"), (4, "sunglasses", None)]
    df = _purchases(spark, rows)
    ref = {r["user_id"]: r["favourite"] for r in reports.favourite_brand(df, "sunglasses", "greatest_above_two").collect()}
    mode = {r["user_id"]: r["favourite"] for r in reports.favourite_brand(df, "sunglasses", "mode").collect()}
    assert ref == {1: "Z", 2: "A"} and mode == {1: "A", 2: "A"}
    piv = {r["user_id"]: (r["sunglasses"], r["watches"], r["handbags"])
           for r in reports.favourite_by_category(df).collect()}
    assert piv == {1: ("Z", None, None), 2: ("A", None, None), 3: (None, "W", None)}


def test_histogram_covers_the_full_grid_and_keeps_every_amount(spark):
    amounts = [(dt.datetime(2024, 1, 20), "0.00"), (dt.datetime(2024, 1, 21), "4.99"),
               (dt.datetime(2024, 3, 5), "12.00"), (dt.datetime(2024, 3, 6), None)]
    df = spark.createDataFrame([(1, "c", "b", t, decimal.Decimal(a) if a else None) for t, a in amounts],
                               "user_id int, category string, brand string, sale_date timestamp_ntz, amount decimal(10,2)")
    got = reports.monthly_histogram(df).collect()
    assert len(got) == 3 * 4  # January to March (February empty), bands 0-5, 5-10, 10-15, 15-20
    assert sum(r["row_count"] for r in got) == 3
    jan0 = [r for r in got if r["month_start"] == dt.date(2024, 1, 1) and r["band_lo"] == decimal.Decimal("0.00")][0]
    assert jan0["row_count"] == 2 and jan0["bar"] == "**"


def test_signatures_and_matches(spark):
    day = dt.date(2024, 6, 15)
    rows = [("u1", "view", day), ("u1", "click", day), ("u2", "click", day), ("u2", "view", day),
            ("u3", "Odd", day), ("u4", None, day), ("u5", "view", dt.date(2024, 6, 16)), (None, "view", day)]
    df = spark.createDataFrame(rows, "user_id string, action string, zPartKey date")
    sig = {r["actions"]: (r["user_count"], r["example_user"]) for r in reports.action_signatures(df, day).collect()}
    assert sig == {"click,view": (2, "u2"), "Odd": (1, "u3"), "": (1, "u4")}
    sigs = reports.action_signatures(df, day)
    unmatched = {r["actions"] for r in reports.unmatched_signatures(sigs).collect()}
    assert unmatched == {"Odd", ""}
    m = {(r["actions"], r["action"]): r["matched"] for r in reports.signature_matches(sigs).collect()}
    assert m == {("click,view", "click"): 1, ("click,view", "view"): 1, ("Odd", "Odd"): 0, ("", ""): 0}


def test_reconcile_keys_counts_both_ways(spark):
    left = spark.createDataFrame([("a",), ("b",), ("b",)], "user_id string")
    right = spark.createDataFrame([("b",), ("c",), ("d",)], "user_id string")
    r = reports.reconcile_keys(left, right).collect()[0]
    assert (r["status_users"], r["activity_users"], r["status_in_activity"], r["activity_in_status"],
            r["missing_from_activity"]) == (2, 3, False, False, 1)


def test_validation_reasons_in_order(spark):
    ts = dt.datetime(2024, 6, 15, 23, 59, 59, tzinfo=dt.timezone.utc)
    rows = [("t1", "2024-06-15", ts, "u", None), ("t2", "15/06/2024", ts, "u", None), ("t3", "2024-6-15", ts, "u", None),
            ("t4", "2024-06-14", ts, "u", None), ("t5", "", ts, None, ""), ("t6", None, None, "u", None),
            ("t7", "", ts, "u", None)]
    df = spark.createDataFrame(rows, "tracking_id string, activity_date string, activity_datetime timestamp, "
                                     "user_id string, device_ip string")
    got = {r["tracking_id"]: r["reason"] for r in reports.validate_activity(df).collect()}
    assert got == {"t1": None, "t2": None, "t3": "bad_date", "t4": "date_mismatch", "t5": "no_identity",
                   "t6": "no_time", "t7": None}


def test_url_rewrites_keep_locked_rows(spark):
    df = spark.createDataFrame([("1", "https://x/catalogue/a?ref=nav", "web"), ("2", "https://x/catalogue/b", "lti-launch"),
                                ("3", "https://x/Catalogue/c", "web")], "tracking_id string, page_url string, source_application string")
    got = {r["tracking_id"]: (r["new_url"], r["status"]) for r in
           reports.rewrite_urls(df, locked=F.col("source_application") == "lti-launch").collect()}
    assert got == {"1": ("https://x/courses/a?ref=menu", "rewritten"), "2": ("https://x/catalogue/b", "locked")}


def test_age_bands_keep_invalid_apart(spark):
    df = spark.createDataFrame([("entity1", a) for a in [None, -1, 0, 5, 6, 17, 18, 59, 60, 999]] + [("entity2", 30)],
                               "type string, age int")
    got = {r["band"]: r["row_count"] for r in reports.age_bands(df).collect()}
    assert got == {"invalid": 2, "infant": 2, "minor": 2, "adult": 2, "senior": 2}
