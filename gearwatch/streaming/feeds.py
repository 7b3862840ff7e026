"""Streams of the rows appended to a versioned table.

A downstream consumer reads a table's commit log as a file stream: each
new commit row names the folders its write produced, and only then are
that write's appended rows read and passed on.  Because the commit row is
written after the data, a consumer never sees a half-written version, and
deletes, updates, merges' matched rows and compactions upstream are
skipped rather than failing the stream or emitting rows again.  The output
goes to a versioned table that records the batch id, so a replayed batch
writes nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gearwatch.operators.changes import LOG_SCHEMA, VersionedTable
from gearwatch.session import ANY_FILE_AGE, checkpoint_query_id


@dataclass
class AppendsFeed:
    """A running feed: its query and the table it writes to."""

    query: StreamingQuery
    sink: VersionedTable

    def process_all(self) -> None:
        self.query.processAllAvailable()

    def stop(self) -> None:
        if self.query.isActive:
            self.query.stop()

    def read(self) -> DataFrame:
        return self.sink.read()


def start_appends_feed(
    table: VersionedTable,
    sink_path: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    name: str | None = None,
    trigger: dict | None = None,
) -> AppendsFeed:
    """Start streaming the rows appended to ``table`` (from its first version) into ``sink_path``."""
    spark = table.spark
    name = name or f"appends_of_{table.name}"
    if not table.exists():
        raise ValueError(f"create {table.name} before streaming its appends")
    sink = VersionedTable(spark, sink_path, f"{table.name}_appends")
    log = spark.readStream.schema(LOG_SCHEMA).option("maxFileAge", ANY_FILE_AGE).json(table.log_glob)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # One row per committed write of the upstream table.
        commits = batch.select("version", "change_paths").collect()
        versions = [r["version"] for r in commits if r["change_paths"]]
        if not versions:
            return
        rows = table.appended_rows(versions)
        out = transform(rows) if transform else rows
        sink.create(out.schema)
        query = f"{name}:{checkpoint_query_id(spark, checkpoint)}"
        sink.append(out, schema_mode="evolve", stream_query=query, stream_batch=batch_id)

    writer = log.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    return AppendsFeed(writer.start(), sink)
