"""Site and document jobs: effective permissions, tree descendants, JSON feature patching,
line search over documents, workflow and usage reports over exported site records.

Trees are walked by doubling pointers, JSON is rewritten with ``from_json``/``transform``/``to_json``, and text search
explodes whole texts into numbered lines with ``posexplode``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tidemark.session import ensure_checkpoint_dir

DIRECT = "Direct"


def effective_permissions(grants: DataFrame, members: DataFrame, exclude: str | None = None) -> DataFrame:
    """One row per (resource, user, permission, granted_via): direct user grants say
    'Direct', grants to a group reach each member with the group's name. Every permission
    is kept. ``grants``: resource, principal, principal_type ('user' or 'group'),
    permission; ``members``: group, user. ``exclude`` drops principals matching a regex."""
    g = grants if exclude is None else grants.where(~F.col("principal").rlike(exclude))
    direct = (g.where(F.col("principal_type") == "user")
              .select("resource", F.col("principal").alias("user"), "permission", F.lit(DIRECT).alias("granted_via")))
    via_group = (g.where(F.col("principal_type") == "group")
                 .join(members, F.col("principal") == F.col("group"))
                 .select("resource", "user", "permission", F.col("group").alias("granted_via")))
    return direct.unionByName(via_group).distinct()


def hierarchy_descendants(spark: SparkSession, nodes: DataFrame, root: int) -> DataFrame:
    """Every node strictly below ``root`` in an (id, parent_id) tree, with its depth.

    Each node points at an ancestor, at first its parent, and every round takes over the
    pointer found there, which doubles its reach: a chain of 1,000 nodes takes 10 rounds. Nodes
    below another top drop out. A ring that the root isn't part of ends the rounds when
    pointers have gone further than there are nodes."""
    ensure_checkpoint_dir(spark)
    nodes = (nodes.select(F.col("id").cast("bigint"), F.col("parent_id").cast("bigint"))
             .where((F.col("id") != root) & F.col("parent_id").isNotNull()).distinct())
    walk = nodes.withColumn("up", F.col("parent_id")).withColumn("depth", F.lit(1)).checkpoint()
    at_root = F.col("up") == root
    for _ in range(walk.count().bit_length() + 1):
        under_way = walk.where(~at_root)
        if under_way.isEmpty():
            break
        further = walk.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        moved = under_way.join(further, "up").select("id", "parent_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"))
        walk = walk.where(at_root).union(moved).checkpoint()
    return walk.where(at_root).select("id", "parent_id", "depth")


FEATURE_COLLECTION_SCHEMA = StructType([
    StructField("type", StringType()),
    StructField("features", ArrayType(StructType([
        StructField("type", StringType()),
        StructField("id", StringType()),
        StructField("properties", StructType([StructField("lid", StringType()), StructField("name", StringType())])),
    ]))),
])


def patch_feature_ids(doc: Column, schema: StructType = FEATURE_COLLECTION_SCHEMA) -> Column:
    """Each feature's id set from its properties.lid, re-emitted as compact JSON. The
    schema must declare every member to keep: undeclared members are dropped."""
    parsed = F.from_json(doc, schema)
    patched = parsed.withField("features", F.transform(
        parsed["features"], lambda f: f.withField("id", f["properties"]["lid"])))
    return F.to_json(patched, {"ignoreNullFields": "false"})


def numbered_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per line of each whole text (split on '\\n', numbered from 1)."""
    return docs.select(id_col, F.posexplode(F.split(F.col(text_col), "\n", -1)).alias("pos", "line")) \
        .select(id_col, (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def utc_instant(value) -> Column:
    """A date, time or ISO text as an instant; without a zone it is UTC, whatever the session's."""
    moment = dt.datetime.fromisoformat(str(value))
    moment = moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)))


def search_text(docs: DataFrame, pattern: str, modified_after=None, modified_before=None,
                modified_col: str = "modified") -> DataFrame:
    """Lines matching ``pattern`` (regex, ignoring case) in documents modified within
    [modified_after, modified_before)."""
    d = docs
    if modified_after is not None:
        d = d.where(F.col(modified_col) >= utc_instant(modified_after))
    if modified_before is not None:
        d = d.where(F.col(modified_col) < utc_instant(modified_before))
    return numbered_lines(d).where(F.col("line").rlike("(?i)" + pattern))


def running_instance_report(subscriptions: DataFrame, instances: DataFrame) -> DataFrame:
    """For each list's workflow subscription, its running instances: one row per running
    instance carrying the workflow's running count, and one row with count 0 and no
    instance id for a workflow with none. Ids stay rows (no per-workflow array), so a
    workflow with millions of instances is never gathered into one value.
    ``subscriptions``: web_url, list, workflow, enabled; ``instances``: workflow,
    instance_id, status."""
    running = instances.where(F.col("status") == "Running").select("workflow", "instance_id")
    counts = running.groupBy("workflow").agg(F.count(F.lit(1)).alias("running"))
    per_sub = subscriptions.join(counts, "workflow", "left").withColumn(
        "running", F.coalesce(F.col("running"), F.lit(0)).cast("bigint"))
    return (per_sub.join(running, "workflow", "left")
            .select("web_url", "list", "workflow", "enabled", "running", "instance_id"))


def usage_snapshot(sites: DataFrame, as_of) -> DataFrame:
    """A dated row per site with its storage in GB (bytes / 1024^3, rounded half even to
    three places)."""
    gb = F.bround(F.col("bytes") / F.lit(1024 ** 3), 3)
    return sites.select(F.lit(as_of).cast("date").alias("as_of"), "title", "url", gb.alias("size_gb"))


def append_usage_history(snapshot: DataFrame, path: str) -> None:
    """Append a snapshot to the star-delimited history (a folder of CSV parts)."""
    snapshot.write.mode("append").option("sep", "*").option("header", "false").csv(path)


def nested_inventory(sites: DataFrame, kind: str) -> DataFrame:
    """Flatten site exports (site_url, webs of pages with web_parts, and navigation) into
    rows of web_url, item, title and detail: all pages, navigation headings or closed web
    parts. Each page's path starts at the host, so its address is the host's and the path."""
    web = sites.select("site_url", F.explode("webs").alias("w")).select("site_url", "w.*").distinct()
    host = F.regexp_extract("site_url", r"^([a-zA-Z]+://)?[^/]+", 0)
    if kind == "headings":
        node = web.select("web_url", host.alias("host"), F.explode("navigation").alias("n")).where("lower(n.node_type) = 'heading'")
        url = F.when(F.col("n.url").rlike("^[a-zA-Z]+://"), F.col("n.url")).otherwise(F.concat("host", "n.url"))
        return node.select("web_url", url.alias("item"), F.col("n.title").alias("title"), F.lit(None).cast("string").alias("detail"))
    page = web.select("web_url", host.alias("host"), F.explode("pages").alias("p")).withColumn("item", F.concat("host", "p.path"))
    if kind == "pages":
        return page.select("web_url", "item", F.col("p.name").alias("title"), F.col("p.layout").alias("detail"))
    if kind == "closed_parts":
        return (page.select("web_url", "item", "p.name", F.explode("p.web_parts").alias("part")).where("part.is_closed")
                .select("web_url", "item", F.col("part.title").alias("title"), F.col("name").alias("detail")))
    raise ValueError(f"unknown inventory kind {kind!r}")


def sync_attributes(target: DataFrame, master: DataFrame, key: str, mapping: dict[str, str]) -> DataFrame:
    """Overwrite mapped fields of matched target rows from the master list: '&nbsp;' is
    cleaned to a space, array values are joined with ';' (pictures take the first); rows
    without a master match keep their values. Keys match ignoring case; a key repeated in
    the master keeps one deterministic entry (the greatest), so no target row is doubled."""
    vals = F.max(F.struct(*[F.col(src).alias(f"_m_{dst}") for dst, src in mapping.items()])).alias("_v")
    m = (master.groupBy(F.lower(F.col(key)).alias("_mk")).agg(vals)
         .select("_mk", *[F.col(f"_v._m_{dst}").alias(f"_m_{dst}") for dst in mapping]))
    j = target.join(m, F.lower(F.col(key)) == F.col("_mk"), "left")
    matched = F.col("_mk").isNotNull()
    types = dict(m.dtypes)
    out = j
    for dst in mapping:
        v = F.col(f"_m_{dst}")
        if types[f"_m_{dst}"].startswith("array"):
            v = F.get(v, 0) if dst.lower().startswith("picture") else F.array_join(v, ";")
        v = F.regexp_replace(v.cast("string"), "&nbsp;", " ")
        out = out.withColumn(dst, F.when(matched, v).otherwise(F.col(dst)))
    return out.drop("_mk", *[f"_m_{d}" for d in mapping])


def trace_window_counts(statements: DataFrame, trace: DataFrame, login: str, window_seconds: int) -> DataFrame:
    """For each statement, the trace rows of one login in the time just before it.

    ``statements`` has last_execution_time, ``trace`` login_name and start_time. A trace row
    counts if it starts after last_execution_time - window and before last_execution_time.
    Returns the statements with such rows, with login_name, trace_rows and last_seen. Both
    tables are dealt by stretches of time one window long and counted by a sliding range, so
    no pairs are formed and the output has at most one row per statement.
    """
    width = int(window_seconds) * 1_000_000
    facts = statements.select(F.unix_micros("last_execution_time").alias("at"), F.struct(*statements.columns).alias("statement"), F.lit(0).alias("hit"))
    hits = (trace.where((F.col("login_name") == login) & F.col("start_time").isNotNull())
            .groupBy(F.unix_micros("start_time").alias("at")).agg(F.count(F.lit(1)).alias("hit"))
            .select("at", F.lit(None).cast(facts.schema["statement"].dataType).alias("statement"), "hit"))
    own = F.floor(F.col("at") / width)
    dealt = (facts.withColumn("stretch", own)
             .union(hits.withColumn("stretch", F.explode(F.array(own, own + 1)))))
    before = Window.partitionBy("stretch").orderBy("at").rangeBetween(1 - width, -1)
    return (dealt.withColumn("trace_rows", F.sum("hit").over(before))
            .withColumn("last", F.max(F.when(F.col("hit") > 0, F.col("at"))).over(before))
            .where("statement is not null and trace_rows > 0")
            .select("statement.*", F.lit(login).alias("login_name"), "trace_rows", F.timestamp_micros("last").alias("last_seen")))

