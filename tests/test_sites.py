import datetime as dt
import json

from pyspark.sql import functions as F

from tidemark.plans import sites


def test_permissions_keep_every_grant_path(spark):
    grants = spark.createDataFrame([("R1", "G1", "group", "Read"), ("R1", "u1", "user", "Full Control"),
                                    ("R1", "G1", "group", "Read"), ("R1", "svc-x", "user", "Read")],
                                   "resource string, principal string, principal_type string, permission string")
    members = spark.createDataFrame([("G1", "u1"), ("G1", "u2")], "group string, user string")
    got = {tuple(r) for r in sites.effective_permissions(grants, members, exclude="^svc-").collect()}
    assert got == {("R1", "u1", "Full Control", "Direct"), ("R1", "u1", "Read", "G1"), ("R1", "u2", "Read", "G1")}


def test_descendants_at_any_depth(spark):
    nodes = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 3), (5, None), (6, 5)], "id bigint, parent_id bigint")
    got = sorted(tuple(r) for r in sites.hierarchy_descendants(spark, nodes, 1).collect())
    assert got == [(2, 1, 1), (3, 2, 2), (4, 3, 3)]


def test_feature_ids_come_from_lid_and_strings_keep_spaces(spark):
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "id": None, "properties": {"lid": "7", "name": "Two  Words"}},
        {"type": "Feature", "id": "old", "properties": {"lid": "9", "name": None}}]}
    df = spark.createDataFrame([(json.dumps(doc),)], "doc string")
    out = json.loads(df.select(sites.patch_feature_ids(F.col("doc"))).collect()[0][0])
    assert [f["id"] for f in out["features"]] == ["7", "9"]
    assert out["features"][0]["properties"]["name"] == "Two  Words"


def test_search_numbers_whole_text_lines(spark):
    # made-up documents with licence lines, a CR, and one outside the time range
    docs = spark.createDataFrame([(1, "a\nLicense: MIT\r\nlicence x", "2024-01-02"), (2, "license", "2025-01-01"),
                                  (3, None, "2024-01-02")], "doc_id bigint, text string, modified string") \
        .withColumn("modified", F.col("modified").cast("timestamp"))
    got = [tuple(r) for r in sites.search_text(docs, "licen[cs]e", "2024-01-01", "2024-03-01").orderBy("line_no").collect()]
    assert got == [(1, 2, "License: MIT\r"), (1, 3, "licence x")]


def test_trace_rows_count_only_inside_the_open_window(spark):
    at = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    facts = spark.createDataFrame([(1, at), (2, at - dt.timedelta(hours=5))], "id int, last_execution_time timestamp")
    trace = spark.createDataFrame([("u", at - dt.timedelta(seconds=s)) for s in (0, 1, 1, 1800, 3599, 3600)] + [("U", at - dt.timedelta(seconds=5))],
                                  "login_name string, start_time timestamp")
    rows = sites.trace_window_counts(facts, trace, "u", 3600).collect()
    assert [(r.id, r.trace_rows, r.last_seen.astimezone(dt.timezone.utc)) for r in rows] == [(1, 4, at - dt.timedelta(seconds=1))]


def test_nested_inventory_keeps_one_row_per_page(spark):
    exported = spark.createDataFrame(
        [("https://h.example", [("https://h.example/a", [("n.aspx", "/a/n.aspx", "wide", [("clock", True), ("news", False)])], [("Top", "/a/top", "heading"), ("x", "/x", "link")])])],
        "site_url string, webs array<struct<web_url string, pages array<struct<name string, path string, layout string, web_parts array<struct<title string, is_closed boolean>>>>,"
        "navigation array<struct<title string, url string, node_type string>>>>")
    found = {kind: [tuple(r)[1:] for r in sites.nested_inventory(exported, kind).collect()] for kind in ("pages", "headings", "closed_parts")}
    assert found == {"pages": [("https://h.example/a/n.aspx", "n.aspx", "wide")], "headings": [("https://h.example/a/top", "Top", None)],
                     "closed_parts": [("https://h.example/a/n.aspx", "clock", "n.aspx")]}


def test_running_instances_one_row_per_instance(spark):
    subs = spark.createDataFrame([("u", "L1", "wf1", True), ("u", "L2", "wf2", False)],
                                 "web_url string, list string, workflow string, enabled boolean")
    inst = spark.createDataFrame([("wf1", "a", "Running"), ("wf1", "b", "Running"), ("wf1", "c", "Completed")],
                                 "workflow string, instance_id string, status string")
    got = sorted((r["workflow"], r["running"], r["instance_id"] or "") for r in
                 sites.running_instance_report(subs, inst).collect())
    assert got == [("wf1", 2, "a"), ("wf1", 2, "b"), ("wf2", 0, "")]


def test_sync_overwrites_matched_rows_only(spark):
    target = spark.createDataFrame([("Ann Lee", "old", None), ("Bo Ng", "keep", None)],
                                   "name string, title string, phone string")
    # made-up master entries; one name appears twice with different case
    master = spark.createDataFrame([("ANN LEE", "Lead&nbsp;Dev", ["1", "2"]), ("ann lee", "Dev", ["3"])],
                                   "name string, t string, phones array<string>")
    got = {r["name"]: (r["title"], r["phone"]) for r in
           sites.sync_attributes(target, master, "name", {"title": "t", "phone": "phones"}).collect()}
    assert got == {"Ann Lee": ("Lead Dev", "1;2"), "Bo Ng": ("keep", None)}
