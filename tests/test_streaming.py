import json
import os
import tempfile
import time

from gearwatch.streaming.feeds import start_appends_feed
from gearwatch.operators.changes import VersionedTable
from gearwatch.schemas import GOLD_SCHEMA

ENVELOPE = "partitionKey string, data binary"


def _records(spark, folder, readings):
    rows = []
    for turbine, ts in readings:
        payload = {"ID": turbine, "AN3": 1.0, "TIMESTAMP": ts}
        rows.append((str(turbine), bytearray(json.dumps(payload).encode())))
    # A delivery that is not JSON; made up for the test.
    rows.append(("gw-01-2", bytearray(b"<html>502</html>")))
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("overwrite").parquet(folder)


def _status(spark, folder, rows):
    spark.createDataFrame(rows, "ID int, STATUS string").coalesce(1).write.mode("overwrite").parquet(folder)


def test_appends_feed_skips_deletes_and_updates(spark):
    from pyspark.sql import functions as F

    base = tempfile.mkdtemp(prefix="feed-")
    gold = VersionedTable(spark, f"{base}/gold")
    gold.create(GOLD_SCHEMA)
    row = lambda i, s: tuple([1.0] * 9) + (float(i), None, s)
    feed = start_appends_feed(gold, f"{base}/out", f"{base}/cp")
    try:
        gold.append(spark.createDataFrame([row(1, "a"), row(2, "b")], GOLD_SCHEMA))
        feed.process_all()
        gold.delete(F.col("ID") == 1)
        gold.update({"STATUS": F.lit("z")})
        gold.merge_insert(spark.createDataFrame([row(2, "dup"), row(3, "c")], GOLD_SCHEMA), ["ID"])
        gold.compact()
        feed.process_all()
    finally:
        feed.stop()
    got = sorted((r["ID"], r["STATUS"]) for r in feed.read().collect())
    assert got == [(1.0, "a"), (2.0, "b"), (3.0, "c")]
