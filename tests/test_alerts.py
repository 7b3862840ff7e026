"""The alerts table against the rule applied to all readings at once."""

import tempfile
from collections import Counter
from datetime import date, datetime, timezone

import pytest

from gearwatch.plans.forecasting import damage_alert_stream, damage_warning_backtest, find_production_model
from gearwatch.plans.readings import distinct_readings
from gearwatch.session import read_input
from gearwatch.streaming import alerts
from gearwatch.streaming.alerts import DamageAlerts, alerts_of, damage_counts


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def expected(spark, sf_mid):
    want = rows(alerts_of(damage_counts(distinct_readings(spark, sf_mid), find_production_model(spark, sf_mid))))
    assert want
    return want


def test_job_equals_the_rule(spark, sf_mid, expected):
    assert rows(damage_alert_stream(spark, sf_mid)) == expected


def test_order_batches_repeats_and_restarts_change_nothing(spark, sf_mid, expected, monkeypatch):
    monkeypatch.setattr(alerts, "SUMMED_EVERY", 3)
    readings, model, base = distinct_readings(spark, sf_mid), find_production_model(spark, sf_mid), tempfile.mkdtemp(prefix="alerts-")
    table = DamageAlerts(spark, f"{base}/alerts")
    assert table.read().count() == 0
    # Dealt out by hash, so every batch has readings of all days, and the last repeats some of the others.
    parts = [f"pmod(hash(ID, TIMESTAMP, AN3), 7) = {k}" for k in range(7)] + ["AN4 > 0"]
    for k, part in enumerate(parts):
        readings.where(part).coalesce(1).write.parquet(f"{base}/in/{k}")
        if k % 3 == 2 or k == len(parts) - 1:
            stream = spark.readStream.schema(readings.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(f"{base}/in")
            table.start(stream, model, {"availableNow": True}).awaitTermination()
    assert rows(table.read()) == expected


def test_outcomes_of_warnings(spark):
    day = lambda n: date(2026, 6, n)
    # Turbine, day, scored readings, readings forecast as damaged.
    counts = [(1.0, day(1), 4, 3), (1.0, day(2), 4, 2), (1.0, day(5), 4, 4), (2.0, day(5), 2, 2), (3.0, day(1), 1, 1), (3.0, day(2), 1, 0),
              (4.0, day(1), 9, 0), (5.0, date(1970, 1, 1), 1, 1), (1.0, day(1), 2, 2)]
    reports = [(1.0, 5), (1.0, 9), (2.0, 5), (6.0, 2), (float("nan"), 1)]
    got = alerts.warning_outcomes(
        spark.createDataFrame(counts, alerts.COUNTS),
        spark.createDataFrame([(i, datetime(2026, 6, d, 12, tzinfo=timezone.utc)) for i, d in reports], "ID double, reported_at timestamp"))
    assert sorted(map(tuple, got.collect())) == [
        (1.0, day(5), 2, 1, day(1), 4, "warned"),
        (2.0, day(5), 0, 0, None, None, "missed"),
        (3.0, None, 2, 1, day(1), None, "unconfirmed"),
        (4.0, None, 1, 0, None, None, "quiet"),
        (6.0, day(2), 0, 0, None, None, "missed"),
    ]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_backtest_covers_alerts_and_reports(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    got = {r.ID: r for r in damage_warning_backtest(spark, folder).collect()}
    reported = {r.ID for r in read_input(spark, folder, "damage_reports").collect() if r.ID == r.ID}
    assert reported == {i for i, r in got.items() if r.reported}
    model = find_production_model(spark, folder)
    days = alerts_of(damage_counts(distinct_readings(spark, folder), model)).collect() if model else []
    early = Counter(r.ID for r in days if r.day.year != 1970 and (got[r.ID].reported is None or r.day < got[r.ID].reported))
    assert {i: r.alert_days for i, r in got.items() if r.alert_days} == early


def test_no_single_task_sums_up_a_batch(spark, sf_mid, tmp_path):
    model = find_production_model(spark, sf_mid)
    channels = ", ".join(f"double(id % 7) as AN{i}" for i in range(3, 11))
    spark.sql(f"select {channels}, double(9) as SPEED, double(id) as ID, timestamp_seconds(1700000000 + id) as TIMESTAMP from range(200)").write.parquet(f"{tmp_path}/in")
    readings = spark.readStream.schema(spark.read.parquet(f"{tmp_path}/in").schema).parquet(f"{tmp_path}/in")
    table = DamageAlerts(spark, f"{tmp_path}/alerts")
    table.start(readings, model, {"availableNow": True}).awaitTermination()
    assert len(list(tmp_path.glob("alerts/counts/batch=0/*.parquet"))) > 1
    assert spark.read.parquet(f"{tmp_path}/alerts/counts").agg({"scored_readings": "sum"}).first()[0] == 200
