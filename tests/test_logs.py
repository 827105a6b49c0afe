import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans import logs

T0 = dt.datetime(2024, 12, 2, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2024, 12, 3, tzinfo=dt.timezone.utc)

# Made-up collector output: connection-table and process-list lines, with headers and noise.
LINES = [
    ("h1", T0, "netstat", "  Proto  Local Address   Foreign Address   State   PID"),
    ("h1", T0, "netstat", ""),
    ("h1", T0, "netstat", "  TCP    10.0.0.3:5000   192.0.2.1:443   ESTABLISHED   100"),
    ("h1", T0, "netstat", "  TCP    127.0.0.1:49938   127.0.0.1:49939   ESTABLISHED   4"),
    ("h1", T0, "netstat", "  UDP    0.0.0.0:5353   *:*   200"),
    ("h1", T0, "netstat", "  TCP    [::]:1433   [::]:0   LISTENING   300"),
    ("h1", T0, "netstat", "  TCP    [fe80::1]:22   [fe80::2]:5555   ESTABLISHED   300"),
    ("h1", T0, "netstat", "  TCP  garbled\x07 line"),
    ("h1", T0, "tasklist", '"svc.exe","100","Services","0","1,024 K"'),
    ("h1", T0, "tasklist", '"alpha.exe","100","Services","0","2,048 K"'),
    ("h2", T1, "netstat", "  TCP    10.0.0.3:5000   192.0.2.1:443   ESTABLISHED   7"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "host string, captured_at timestamp, source string, line string")


def test_parse_keeps_well_formed_lines_only(spark):
    got = logs.parse_connections(_lines(spark)).collect()
    assert len(got) == 5
    udp = [r for r in got if r["protocol"] == "UDP"][0]
    assert udp["state"] is None and udp["remote_port"] == "*" and udp["pid"] == 200
    v6 = [r for r in got if r["family"] == "IPv6"][0]
    assert v6["local_address"] == "fe80::1" and v6["local_port"] == "22"


def test_enrich_and_filter(spark):
    lines = _lines(spark)
    e = logs.enrich_connections(logs.parse_connections(lines), logs.process_lines(lines))
    named = {(r["host"], r["pid"]): r for r in e.collect()}
    assert named[("h1", 100)]["process_name"] == "alpha.exe"
    assert named[("h2", 7)]["process_name"] == "Unknown"
    assert named[("h1", 4)]["local_host"] == "h1" and named[("h1", 4)]["remote_host"] == "h1"
    kept = logs.filter_connections(e, port="44?", process="ALPHA*").collect()
    assert [(r["host"], r["pid"]) for r in kept] == [("h1", 100)]


def test_ledger_merge_equals_full_fold(spark):
    lines = _lines(spark)
    e = logs.enrich_connections(logs.parse_connections(lines), logs.process_lines(lines))
    full = sorted(logs.fold_ledger(logs.ledger_rows(e)).collect())
    early = e.where(F.col("captured_at") < F.lit(T1))
    merged = sorted(logs.merge_ledger(logs.fold_ledger(logs.ledger_rows(early)), e.where(F.col("captured_at") >= F.lit(T1))).collect())
    assert merged == full
    row = [r for r in full if r["LocalPort"] == "5000"][0]
    assert row["count"] == 2 and row["ComputerName"] == "h1" and row["ProcessName"] == "alpha.exe"


def test_memory_share(spark):
    got = {r["process_name"]: r for r in logs.memory_share(logs.process_lines(_lines(spark))).collect()}
    assert got["alpha.exe"]["mem_kb"] == 2048 and got["alpha.exe"]["mem_mb"] == 2
    assert float(got["svc.exe"]["pct"]) == 33.333
