"""Scoring with the registry's Production model, against plain walks down its trees."""

import math
from collections import Counter, defaultdict

import pytest

from gearwatch.plans import forecasting, readings, training
from gearwatch.schemas import CHANNELS


def plain_margin(saved, reading):
    """The weighted sum of the leaves a reading reaches; None if a channel is null or NaN."""
    if any(reading[c] is None or math.isnan(reading[c]) for c in CHANNELS):
        return None
    scales, total = {s["channel"]: s["stddev"] for s in saved["scales"]}, 0.0
    for tree in saved["trees"]:
        node = tree["nodes"][0]
        while node["value"] is None:
            node = tree["nodes"][node["left"] if reading[node["feature"]] / scales[node["feature"]] <= node["threshold"] else node["right"]]
        total += tree["weight"] * node["value"]
    return total


def saved_rows(spark, folder):
    return {r["run_id"]: r for r in spark.read.parquet(f"{folder}/saved_models.parquet").collect()}


def test_jobs_score_with_the_production_model(spark, sf_small):
    run = training.production_model(spark, sf_small).first()["run_id"]
    saved = saved_rows(spark, sf_small)[run]
    rows = forecasting.score_column(spark, sf_small).collect()
    assert len(rows) == training.ml_table(spark, sf_small).count()
    for row in rows:
        margin = plain_margin(saved, row)
        assert row["prediction"] == (None if margin is None else float(margin > 0))
        assert row["status_forecast"] == (None if margin is None else saved["labels"][margin > 0])
    key = lambda r, c: (r["ID"], r["TIMESTAMP"], r["AN3"] if r["AN3"] == r["AN3"] else "NaN", r[c])
    in_sql = forecasting.score_sql(spark, sf_small).collect()
    assert Counter(key(r, "status_forecast") for r in in_sql) == Counter(key(r, "prediction") for r in rows)
    assert Counter(key(r, "status_name") for r in in_sql) == Counter(key(r, "status_forecast") for r in rows)


@pytest.mark.parametrize("job", [forecasting.score_column, forecasting.score_gold_readings])
def test_forecasts_mostly_agree_with_the_recorded_status(spark, sf_mid, job):
    known = job(spark, sf_mid).where("STATUS is not null and status_forecast is not null")
    assert known.where("STATUS = status_forecast").count() >= 0.8 * known.count() > 0


def test_scoring_follows_the_registry(spark, sf_small, tmp_path):
    versions = spark.read.parquet(f"{sf_small}/model_versions.parquet")
    versions.where("stage <> 'Production'").write.parquet(str(tmp_path / "model_versions.parquet"))
    for table in ("saved_models", "turbine_ml_drop", "turbine_records", "turbine_status_drop"):
        spark.read.parquet(f"{sf_small}/{table}.parquet").write.parquet(str(tmp_path / f"{table}.parquet"))
    with pytest.raises(LookupError):
        forecasting.score_column(spark, str(tmp_path))
    assert forecasting.turbine_inspection_list(spark, str(tmp_path)).count() == 0


def test_inspection_list_matches_a_plain_count(spark, sf_small):
    saved = saved_rows(spark, sf_small)[training.production_model(spark, sf_small).first()["run_id"]]
    turbines = defaultdict(list)
    for r in readings.distinct_readings(spark, sf_small).collect():
        turbines[r["ID"]].append(plain_margin(saved, r))
    shares = {}
    for turbine, margins in turbines.items():
        known = [m > 0 for m in margins if m is not None]
        shares[turbine] = sum(known) / len(known) if known else None
    rows = forecasting.turbine_inspection_list(spark, sf_small).collect()
    assert len(rows) == len(turbines)
    for r in rows:
        share = shares[r["ID"]]
        assert (r["readings"], r["damaged_share"]) == (len(turbines[r["ID"]]), share)
        assert r["inspection_rank"] == (None if share is None else 1 + sum(s is not None and s > share for s in shares.values()))
