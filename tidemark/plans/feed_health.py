"""Health of the capture feed: what came twice, late or unreadable, and what never came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.envelope import decode_envelope
from tidemark.functions.expr import utc_date
from tidemark.session import ensure_checkpoint_dir, pin_utc
from tidemark.sources.tables import read_table

LATE_MS = 24 * 60 * 60 * 1000


def delivery_report(captures: DataFrame) -> DataFrame:
    """Per hub partition and day of arrival: rows, messages, and how many messages were
    unreadable, delivered again under a known uuid, or late by more than a day.

    A uuid is new once, with its earliest message; the other messages that have it are
    redeliveries. So these are counted from two aggregates, and a uuid that is sent
    very often is never gathered.
    """
    ensure_checkpoint_dir(captures.sparkSession)
    key = ["hub_partition", "sequence_number", "enqueued_time"]
    # both aggregates need the decoded messages, and bodies are costly to read twice
    messages = (captures.select(*key, decode_envelope(F.col("body")).alias("e"))
                .groupBy(*key, F.col("e.ok").alias("ok"), F.col("e.uuid").alias("uuid"), F.col("e.injested").alias("injested"))
                .agg(F.count(F.lit(1)).alias("copies")).checkpoint())
    by = ["hub_partition", utc_date("enqueued_time").alias("arrival_date")]
    # division can't overflow, whatever time a message claims
    late = F.unix_micros("enqueued_time") / 1000 - LATE_MS > F.col("injested")
    counts = messages.groupBy(*by).agg(
        F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("ok")).alias("unreadable"),
        F.count("uuid").alias("named"), F.count_if(late).alias("late"))
    new = (messages.where("uuid is not null").groupBy("uuid")
           .agg(F.min(F.struct("enqueued_time", "hub_partition", "sequence_number")).alias("m")).select("m.*")
           .groupBy(*by).agg(F.count(F.lit(1)).alias("new")))
    return (counts.join(new, ["hub_partition", "arrival_date"], "left")
            .select("hub_partition", "arrival_date", "row_count", "messages", "unreadable",
                    (F.col("named") - F.coalesce("new", F.lit(0))).alias("redelivered"), "late"))


def gap_report(captures: DataFrame) -> DataFrame:
    """Runs of message numbers that are missing between a hub partition's first and last.

    Each message marks its own number and the next one. A number with one mark of the two is
    the edge of a gap, and only edges are put in order, so neither long gaps nor the few hub
    partitions matter.
    """
    own = F.struct(F.col("sequence_number").alias("n"), F.col("enqueued_time").alias("at"), F.lit(None).cast("timestamp").alias("before"))
    following = F.struct(F.try_add("sequence_number", F.lit(1)).alias("n"), F.lit(None).cast("timestamp").alias("at"), F.col("enqueued_time").alias("before"))
    edges = (captures.select("hub_partition", F.explode(F.array(own, following)).alias("m")).select("hub_partition", "m.*")
             .where("n is not null").groupBy("hub_partition", "n").agg(F.max("at").alias("at"), F.max("before").alias("before"))
             .where("(at is null) != (before is null)"))
    order = Window.partitionBy("hub_partition").orderBy("n")
    return (edges.withColumn("last_missing", F.lead("n").over(order) - 1).withColumn("after_gap", F.lead("at").over(order))
            .where("at is null and last_missing is not null")
            .select("hub_partition", F.col("n").alias("first_missing"), "last_missing",
                    F.expr("cast(cast(last_missing as decimal(20,0)) - n + 1 as decimal(20,0))").alias("missing"),
                    F.col("before").alias("before_gap"), "after_gap"))


def delivery_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return delivery_report(read_table(spark, data_dir, "captures"))


def gap_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_report(read_table(spark, data_dir, "captures"))


CAPTURE_GAP_REPORT_SQL = """
WITH m AS (SELECT DISTINCT hub_partition, sequence_number AS n, enqueued_time AS t FROM captures),
g AS (SELECT *, lead(n) OVER w AS next, lead(t) OVER w AS next_at FROM m WINDOW w AS (PARTITION BY hub_partition ORDER BY n))
SELECT hub_partition, n + 1 AS first_missing, next - 1 AS last_missing, CAST(next - n - 1 AS DECIMAL(20,0)) AS missing,
       t AS before_gap, next_at AS after_gap
FROM g WHERE next > n + 1
"""
