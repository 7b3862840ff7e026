"""Brute-force and round-trip checks of jobs that have no SQL statement."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from gearwatch.operators import scoring
from gearwatch.operators.changes import VersionedTable
from gearwatch.operators.refine import label_readings_as_of, to_bronze, to_silver
from gearwatch.plans import readings, training
from gearwatch.schemas import GOLD_SCHEMA
from gearwatch.streaming.feeds import start_appends_feed

ARRIVED = "approximateArrivalTimestamp"


def test_status_as_of_arrival_matches_brute_force(spark, sf_mid):
    records = spark.read.parquet(f"{sf_mid}/turbine_records.parquet")
    silver = to_silver(to_bronze(records, carry=[ARRIVED]), carry=[ARRIVED])
    status = spark.read.parquet(f"{sf_mid}/turbine_status_drop.parquet").select("ID", "STATUS", "file_modified")
    got = Counter(
        (r["ID"], r["TIMESTAMP"], r["AN3"] if r["AN3"] == r["AN3"] else "NaN", r["STATUS"])
        for r in label_readings_as_of(silver, status, ARRIVED, "file_modified").collect()
    )
    rows = status.where("ID IS NOT NULL").collect()
    want = Counter()
    for s in silver.collect():
        an3 = s["AN3"] if s["AN3"] == s["AN3"] else "NaN"
        hits = [r["STATUS"] for r in rows if float(r["ID"]) == s["ID"] and r["file_modified"] <= s[ARRIVED]]
        for status_value in hits or [None]:
            want[(s["ID"], s["TIMESTAMP"], an3, status_value)] += 1
    assert got == want


def test_streamed_forecasts_equal_batch_forecasts(spark, sf_small, tmp_path):
    fitted, _, _ = training.fit_on_split(spark, sf_small, depth=3)
    gold_rows = readings.gold_batch(spark, sf_small)
    batch = Counter(tuple(r) for r in scoring.score_frame(fitted, gold_rows).select("ID", "TIMESTAMP", "prediction").collect())
    gold = VersionedTable(spark, str(tmp_path / "gold"))
    gold.create(GOLD_SCHEMA)
    feed = start_appends_feed(gold, str(tmp_path / "forecasts"), str(tmp_path / "cp"),
                              transform=lambda rows: scoring.score_frame(fitted, rows))
    try:
        half = gold_rows.where(F.col("ID") < 1005)
        gold.append(half)
        feed.process_all()
        gold.append(gold_rows.where(~(F.col("ID") < 1005)))
        feed.process_all()
    finally:
        feed.stop()
    streamed = Counter(tuple(r) for r in feed.read().select("ID", "TIMESTAMP", "prediction").collect())
    assert streamed == batch
