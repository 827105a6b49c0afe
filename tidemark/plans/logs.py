"""Host-log analysis over collected connection-table and process-list lines: parsing,
enrichment, wildcard filtering, the connection sightings ledger and memory shares.

Every step is a built-in expression or a keyed join/aggregate: lines are split with
``split``/``regexp_extract``, CSV process lines with ``from_csv``, and the process-name
lookup is an equi-join on (host, captured_at, pid) after reducing the process lines to one
row per key. The ledger is an aggregate with ``min_by`` on a total order, so merging a
new batch into the stored ledger equals recomputing it from all sightings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.expr import wildcard_match
from tidemark.sources import io
from tidemark.sources.tables import read_table

LOCAL_NAMES = ["127.0.0.1", "0.0.0.0"]
PROCESS_CSV_SCHEMA = "image STRING, pid STRING, session STRING, session_no STRING, mem STRING"
LEDGER_KEY = ["LocalAddress", "LocalPort", "RemoteAddress", "RemotePort"]
LEDGER_SCHEMA = ("ComputerName string, LocalAddress string, LocalPort string, RemoteAddress string, "
                 "RemotePort string, State string, ProcessName string, Protocol string, count bigint, "
                 "date_added timestamp")


def _endpoint(ep: Column) -> tuple[Column, Column]:
    """Split at the last ':' into address (brackets removed) and port."""
    addr = F.regexp_extract(ep, r"^(.*):[^:]*$", 1)
    port = F.regexp_extract(ep, r":([^:]*)$", 1)
    return F.translate(addr, "[]", ""), port


def parse_connections(lines: DataFrame) -> DataFrame:
    """Connection-table lines to protocol, endpoints, state and pid. TCP lines have five
    tokens, UDP lines four (no state); anything else is skipped, as are lines whose local
    endpoint starts with '[::'."""
    tok = F.split(F.regexp_replace(F.col("line"), r"^\s+", ""), r"\s+", -1)
    n = F.size(tok)
    proto = F.get(tok, 0)
    is_tcp = (proto == "TCP") & (n == 5)
    is_udp = (proto == "UDP") & (n == 4)
    pid_txt = F.when(is_tcp, F.get(tok, 4)).when(is_udp, F.get(tok, 3))
    t = (lines.where(F.col("source") == "netstat")
         .select("host", "captured_at", proto.alias("protocol"), F.get(tok, 1).alias("local"),
                 F.get(tok, 2).alias("remote"), F.when(is_tcp, F.get(tok, 3)).alias("state"),
                 pid_txt.alias("pid_txt"), (is_tcp | is_udp).alias("shape_ok")))
    t = t.where(F.col("shape_ok") & F.col("pid_txt").rlike(r"^[0-9]+$")
                & ~F.col("local").startswith("[::"))
    la, lp = _endpoint(F.col("local"))
    ra, rp = _endpoint(F.col("remote"))
    out = t.select("host", "captured_at", "protocol", la.alias("local_address"), lp.alias("local_port"),
                   ra.alias("remote_address"), rp.alias("remote_port"), "state",
                   F.col("pid_txt").try_cast("int").alias("pid"))
    out = out.where(F.col("pid").isNotNull())
    return out.withColumn("family", F.when(F.col("local_address").contains(":"), "IPv6").otherwise("IPv4"))


def process_lines(lines: DataFrame) -> DataFrame:
    """Process-list CSV lines as (host, captured_at, image, pid text, memory text)."""
    rec = F.from_csv(F.col("line"), PROCESS_CSV_SCHEMA).alias("p")
    return (lines.where(F.col("source") == "tasklist").select("host", "captured_at", rec)
            .select("host", "captured_at", "p.image", "p.pid", "p.mem"))


def enrich_connections(conns: DataFrame, processes: DataFrame) -> DataFrame:
    """Add the process name from the same snapshot's process list (smallest name when a
    pid repeats, 'Unknown' when absent) and host names for local addresses."""
    names = (processes.where(F.col("pid").rlike(r"^[0-9]+$"))
             .select("host", "captured_at", F.col("pid").try_cast("int").alias("pid"), "image")
             .where(F.col("pid").isNotNull())
             .groupBy("host", "captured_at", "pid").agg(F.min("image").alias("process_name")))
    j = conns.join(names, ["host", "captured_at", "pid"], "left")

    def host_of(addr: str) -> Column:
        return F.when(F.col(addr).isin(LOCAL_NAMES), F.col("host")).otherwise(F.col(addr))

    return j.select("host", "captured_at", "protocol", "local_address", "local_port", "remote_address",
                    "remote_port", "state", "pid", F.coalesce("process_name", F.lit("Unknown")).alias("process_name"),
                    host_of("local_address").alias("local_host"), host_of("remote_address").alias("remote_host"))


def filter_connections(enriched: DataFrame, port: str = "443", address: str = "*", state: str = "ESTABLISHED",
                       protocol: str = "TCP", process: str = "*", family: str = "*") -> DataFrame:
    """Keep rows matching every wildcard filter ('*' any run, '?' one character, ignoring
    case, NULL as ''). Port and address match at either end."""
    fam = F.when(F.col("local_address").contains(":"), "IPv6").otherwise("IPv4")
    cond = ((wildcard_match("local_port", port) | wildcard_match("remote_port", port))
            & (wildcard_match("local_address", address) | wildcard_match("remote_address", address))
            & wildcard_match("state", state) & wildcard_match("protocol", protocol)
            & wildcard_match("process_name", process) & wildcard_match(fam, family))
    return enriched.where(cond).select("host", "captured_at", "protocol", "local_address", "local_port",
                                       "remote_address", "remote_port", "state", "pid", "process_name")


def _first_sighting_order() -> Column:
    return F.struct(F.col("date_added"), F.col("ComputerName"), F.col("ProcessName"))


def ledger_rows(enriched: DataFrame) -> DataFrame:
    """Established TCP sightings in ledger shape, one per row (count 1)."""
    return (enriched.where((F.col("protocol") == "TCP") & (F.col("state") == "ESTABLISHED"))
            .select(F.col("host").alias("ComputerName"), F.col("local_address").alias("LocalAddress"),
                    F.col("local_port").alias("LocalPort"), F.col("remote_address").alias("RemoteAddress"),
                    F.col("remote_port").alias("RemotePort"), F.col("state").alias("State"),
                    F.col("process_name").alias("ProcessName"), F.col("protocol").alias("Protocol"),
                    F.lit(1).cast("bigint").alias("count"), F.col("captured_at").alias("date_added")))


def fold_ledger(rows: DataFrame) -> DataFrame:
    """Collapse ledger rows per connection key: counts add up, the first sighting (earliest
    time, then smallest host, then smallest process) keeps its attributes and time."""
    first = F.min_by(F.struct("ComputerName", "State", "ProcessName", "Protocol", "date_added"),
                     _first_sighting_order())
    return (rows.groupBy(*LEDGER_KEY).agg(F.sum("count").alias("count"), first.alias("f"))
            .select(F.col("f.ComputerName"), *LEDGER_KEY, "f.State", "f.ProcessName", "f.Protocol",
                    F.col("count").cast("bigint"), F.col("f.date_added")))


def merge_ledger(state: DataFrame, batch_enriched: DataFrame) -> DataFrame:
    """The stored ledger with a new batch of sightings folded in."""
    return fold_ledger(state.unionByName(ledger_rows(batch_enriched)))


def memory_share(processes: DataFrame) -> DataFrame:
    """Per image name: total memory in KB, whole MB, and percent of the total over all
    images (rows whose memory field does not parse are left out)."""
    kb = F.regexp_replace(F.regexp_extract(F.col("mem"), r"^([0-9][0-9,]*) K$", 1), ",", "").try_cast("bigint")
    mem = processes.select(F.col("image").alias("process_name"), kb.alias("kb")).where(F.col("kb").isNotNull())
    per = mem.groupBy("process_name").agg(F.sum("kb").alias("mem_kb"))
    total = mem.agg(F.sum("kb")).scalar()
    pct = F.round(F.col("mem_kb").cast("decimal(38,0)") * F.lit(100) / total.cast("decimal(38,0)"), 3)
    return per.select("process_name", F.col("mem_kb").cast("bigint"),
                      F.floor(F.col("mem_kb") / 1024).cast("bigint").alias("mem_mb"),
                      pct.cast("decimal(6,3)").alias("pct"))


# --------------------------------------------------------------------------- table jobs

def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "collector_lines")
    return enrich_connections(parse_connections(lines), process_lines(lines))


def parse_connections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_connections(read_table(spark, data_dir, "collector_lines"))


def enrich_connections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir)


def filter_connections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_connections(_enriched(spark, data_dir))


def connection_ledger_job(spark: SparkSession, data_dir: str, split_at: str = "2024-12-15") -> DataFrame:
    """Store the ledger of snapshots before ``split_at``, then merge the later snapshots
    into it as a new version of the stored ledger."""
    from tidemark.session import new_run_dir
    enriched = _enriched(spark, data_dir)
    early = F.col("captured_at") < F.lit(split_at).cast("timestamp")
    table = f"{new_run_dir(spark, 'ledger')}/ledger"
    io.commit_version(spark, fold_ledger(ledger_rows(enriched.where(early))), table)
    state = io.read_versioned(spark, table, LEDGER_SCHEMA)
    io.commit_version(spark, merge_ledger(state, enriched.where(~early)), table)
    return io.read_versioned(spark, table, LEDGER_SCHEMA)


def memory_share_by_process_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return memory_share(process_lines(read_table(spark, data_dir, "collector_lines")))


# --------------------------------------------------------------------------- result SQL

_TOKENS = r"regexp_split_to_array(regexp_replace(line, '^\s+', ''), '\s+')"
PARSE_CONNECTIONS_SQL = rf"""
WITH t AS (SELECT host, captured_at, {_TOKENS} AS tok FROM collector_lines WHERE source = 'netstat'),
s AS (SELECT host, captured_at, tok[1] AS protocol, tok[2] AS l, tok[3] AS r,
             CASE WHEN tok[1] = 'TCP' THEN tok[4] END AS state,
             CASE WHEN tok[1] = 'TCP' THEN tok[5] ELSE tok[4] END AS pid_txt
      FROM t WHERE (tok[1] = 'TCP' AND len(tok) = 5) OR (tok[1] = 'UDP' AND len(tok) = 4))
SELECT host, captured_at, protocol,
       replace(replace(regexp_extract(l, '^(.*):[^:]*$', 1), '[', ''), ']', '') AS local_address,
       regexp_extract(l, ':([^:]*)$', 1) AS local_port,
       replace(replace(regexp_extract(r, '^(.*):[^:]*$', 1), '[', ''), ']', '') AS remote_address,
       regexp_extract(r, ':([^:]*)$', 1) AS remote_port, state, TRY_CAST(pid_txt AS INTEGER) AS pid,
       CASE WHEN contains(replace(replace(regexp_extract(l, '^(.*):[^:]*$', 1), '[', ''), ']', ''), ':') THEN 'IPv6' ELSE 'IPv4' END AS family
FROM s WHERE regexp_full_match(pid_txt, '[0-9]+') AND NOT starts_with(l, '[::') AND TRY_CAST(pid_txt AS INTEGER) IS NOT NULL
"""
_PROCS = r"""
SELECT host, captured_at, TRY_CAST(regexp_extract(line, '^"([^"]*)","([^"]*)"', 2) AS INTEGER) AS pid,
       MIN(regexp_extract(line, '^"([^"]*)"', 1)) AS process_name
FROM collector_lines WHERE source = 'tasklist' AND regexp_matches(line, '^"[^"]*","[0-9]+"')
GROUP BY ALL
"""
ENRICH_CONNECTIONS_SQL = f"""
SELECT c.host, c.captured_at, c.protocol, c.local_address, c.local_port, c.remote_address, c.remote_port, c.state, c.pid,
       COALESCE(p.process_name, 'Unknown') AS process_name,
       CASE WHEN c.local_address IN ('127.0.0.1', '0.0.0.0') THEN c.host ELSE c.local_address END AS local_host,
       CASE WHEN c.remote_address IN ('127.0.0.1', '0.0.0.0') THEN c.host ELSE c.remote_address END AS remote_host
FROM ({PARSE_CONNECTIONS_SQL}) c LEFT JOIN ({_PROCS}) p ON p.host = c.host AND p.captured_at = c.captured_at AND p.pid = c.pid
"""
FILTER_CONNECTIONS_SQL = f"""
SELECT host, captured_at, protocol, local_address, local_port, remote_address, remote_port, state, pid, process_name
FROM ({ENRICH_CONNECTIONS_SQL}) e
WHERE (lower(COALESCE(local_port, '')) = '443' OR lower(COALESCE(remote_port, '')) = '443')
  AND lower(COALESCE(state, '')) = 'established' AND lower(COALESCE(protocol, '')) = 'tcp'
"""
CONNECTION_LEDGER_SQL = f"""
WITH e AS (SELECT * FROM ({ENRICH_CONNECTIONS_SQL}) x WHERE protocol = 'TCP' AND state = 'ESTABLISHED'),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY local_address, local_port, remote_address, remote_port
                                   ORDER BY captured_at, host, process_name) AS rk,
             COUNT(*) OVER (PARTITION BY local_address, local_port, remote_address, remote_port) AS n FROM e)
SELECT host AS ComputerName, local_address AS LocalAddress, local_port AS LocalPort, remote_address AS RemoteAddress,
       remote_port AS RemotePort, state AS State, process_name AS ProcessName, protocol AS Protocol,
       CAST(n AS BIGINT) AS count, captured_at AS date_added
FROM r WHERE rk = 1
"""
MEMORY_SHARE_BY_PROCESS_SQL = r"""
WITH m AS (SELECT regexp_extract(line, '^"([^"]*)"', 1) AS process_name,
                  TRY_CAST(replace(regexp_extract(line, '^"[^"]*","[^"]*","[^"]*","[^"]*","([0-9][0-9,]*) K"', 1), ',', '') AS BIGINT) AS kb
           FROM collector_lines WHERE source = 'tasklist'),
k AS (SELECT * FROM m WHERE kb IS NOT NULL),
p AS (SELECT process_name, SUM(kb) AS mem_kb FROM k GROUP BY 1)
SELECT process_name, CAST(mem_kb AS BIGINT) AS mem_kb, CAST(mem_kb // 1024 AS BIGINT) AS mem_mb,
       CAST(ROUND(CAST(mem_kb AS DECIMAL(38, 6)) * 100 / (SELECT SUM(kb) FROM k), 3) AS DECIMAL(6, 3)) AS pct
FROM p
"""


# --------------------------------------------------------------------------- server counters

# (object name, counter name, metric label, divisor, unit): which collected counters the
# report keeps and how it converts them.
COUNTER_SPECS = [
    ("Buffer Manager", "Page life expectancy", "page_life_expectancy", 1, "s"),
    ("Memory Manager", "Total Server Memory (KB)", "total_server_memory", 1024, "MB"),
    ("Memory Manager", "Target Server Memory (KB)", "target_server_memory", 1024, "MB"),
]
PLE_HEALTHY_ABOVE = 300


def counter_report(spark: SparkSession, counters: DataFrame, specs=COUNTER_SPECS) -> DataFrame:
    """Pick metrics from name/value counters collected across hosts, convert units and
    flag page life expectancy at or below the health threshold. ``counters``: host,
    captured_at, object_name, counter_name, cntr_value."""
    spec = spark.createDataFrame(specs, "object_suffix string, counter_name string, metric string, divisor int, unit string")
    j = counters.join(F.broadcast(spec),  # fixed list of metrics
                      (F.col("object_name").endswith(F.col("object_suffix")))
                      & (F.lower(F.trim(counters["counter_name"])) == F.lower(spec["counter_name"])))
    value = (F.col("cntr_value") / F.col("divisor")).cast("decimal(20,2)")
    status = (F.when(F.col("metric") != "page_life_expectancy", F.lit(None))
              .when(F.col("cntr_value") > PLE_HEALTHY_ABOVE, "ok").otherwise("low"))
    return j.select("host", "captured_at", "metric", value.alias("value"), "unit", status.alias("status"))


def usage_drilldown(pages: DataFrame, allocation_units: DataFrame, partitions: DataFrame, objects: DataFrame,
                    indexes: DataFrame) -> DataFrame:
    """Cached pages attributed to tables and indexes through allocation unit -> partition
    -> object and index, with page counts and MB (8 KB pages), largest first."""
    chain = (pages.join(allocation_units, "allocation_unit_id")
             .join(partitions, allocation_units["container_id"] == partitions["hobt_id"])
             .join(objects, "object_id")
             .join(indexes, ["object_id", "index_id"], "left"))
    return (chain.groupBy("object_name", "index_id", "index_name")
            .agg(F.count(F.lit(1)).alias("pages"))
            .select("object_name", "index_id", "index_name", F.col("pages").cast("bigint"),
                    (F.col("pages") * 8 / 1024).cast("decimal(20,3)").alias("mb"))
            .orderBy(F.desc("pages"), "object_name", "index_id"))
