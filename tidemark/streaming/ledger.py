"""The connection ledger, kept current from a stream of collected log lines.

The process names of a snapshot may arrive before, with or after its connections. Keyed state
holds the lines of each snapshot, so that every part that arrives is matched with all of it.
The sightings are then merged into a stored ledger under their batch id.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidemark.plans import logs
from tidemark.sources import parts

LINE_SCHEMA = "LocalAddress string, LocalPort string, RemoteAddress string, RemotePort string, pid int, image string"
SIGHTING_SCHEMA = f"{logs.LEDGER_SCHEMA}, revision long"
SIGHTING = Row(*(column.split()[0] for column in SIGHTING_SCHEMA.split(",")))
#: How long the lines of a snapshot wait for more of it.
KEEP_DAYS = 7

_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # without new lines there is nothing to do, so a run over what has arrived can end
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Settings for queries with keyed state. A query takes them over when it starts."""
    before = {name: spark.conf.get(name, None) for name in _SETTINGS}
    for name, value in _SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class MatchSnapshot(StatefulProcessor):
    """Name the connections of one snapshot (host, time) from all its lines so far.

    Every time that lines arrive, all sightings of the snapshot come out again with a higher
    revision. Those that came out before have count 0.
    """

    def __init__(self, keep_days: float = KEEP_DAYS):
        self.keep_ms = int(keep_days * 86_400_000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.lines = handle.getListState("lines", LINE_SCHEMA, ttlDurationMs=self.keep_ms)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        host, captured_at = key
        old = [tuple(line) for line in self.lines.get()]
        new = [(r.LocalAddress, r.LocalPort, r.RemoteAddress, r.RemotePort, r.pid, r.image) for r in rows]
        self.lines.appendList(new)
        names: dict[int, str] = {}
        for *_, pid, image in old + new:
            if image is not None and None not in key:
                names[pid] = min(image, names.get(pid, image))
        for number, (*ends, pid, image) in enumerate(old + new):
            if image is None:
                yield SIGHTING(host, *ends, "ESTABLISHED", names.get(pid, "Unknown"), "TCP", int(number >= len(old)), captured_at, len(old) + len(new))

    def close(self) -> None:
        pass


def snapshot_lines(lines: DataFrame) -> DataFrame:
    """Established TCP connections, and process names as rows with an image, by snapshot."""
    connections = logs.parse_connections(lines).where("protocol = 'TCP' and state = 'ESTABLISHED'").select(
        "host", "captured_at", F.col("local_address").alias("LocalAddress"), F.col("local_port").alias("LocalPort"),
        F.col("remote_address").alias("RemoteAddress"), F.col("remote_port").alias("RemotePort"), "pid", F.lit(None).cast("string").alias("image"))
    names = logs.process_lines(lines).where(F.col("pid").rlike("^[0-9]+$") & F.col("image").isNotNull()).select(
        "host", "captured_at", *(F.lit(None).cast("string").alias(c) for c in logs.LEDGER_KEY), F.col("pid").try_cast("int").alias("pid"), "image")
    return connections.union(names).where("pid is not null")


def fold_sightings(rows: DataFrame) -> DataFrame:
    """One row per connection: counts add up, the first snapshot that saw it gives the rest.

    Of that snapshot the latest revision counts, and of that the smallest process name.
    """
    rest = [c for c in rows.columns if c not in (*logs.LEDGER_KEY, "count")]
    order = F.struct("date_added", "ComputerName", (-F.col("revision")).alias("newest"), "ProcessName")
    return (rows.groupBy(*logs.LEDGER_KEY).agg(F.sum("count").alias("count"), F.min_by(F.struct(*rest), order).alias("first"))
            .select(*(F.col(c if c in (*logs.LEDGER_KEY, "count") else f"first.{c}").alias(c) for c in rows.columns)))


def match_snapshots(stream: DataFrame, keep_days: float = KEEP_DAYS) -> DataFrame:
    """Sightings of the snapshots that a stream of lines (host, captured_at, source, line) touches."""
    return snapshot_lines(stream).groupBy("host", "captured_at").transformWithState(
        MatchSnapshot(keep_days), SIGHTING_SCHEMA, "Update", timeMode="ProcessingTime")


def merge_sightings(batch: DataFrame, batch_id: int, ledger_dir: str) -> None:
    parts.merge_batch(batch, batch_id, ledger_dir, fold_sightings)


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The current ledger, from the few parts of its newest version."""
    return parts.read_merged(spark, ledger_dir, SIGHTING_SCHEMA, fold_sightings).drop("revision")
