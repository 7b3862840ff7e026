import random
from collections import Counter
from datetime import datetime

import pytest
from gearwatch.operators import registry, scoring
from gearwatch.plans import training
from gearwatch.schemas import CHANNELS

RUNS = "run_id string, status string, tags array<struct<key:string,value:string>>, AUROC double"


def test_best_run_ties_failures_and_tags(spark):
    gbt = [("model", "turbine_gbt")]
    runs = spark.createDataFrame(
        [
            ("b", "FINISHED", gbt, 0.9),
            ("a", "FINISHED", gbt, 0.9),
            ("c", "FAILED", gbt, 0.99),
            ("d", "FINISHED", [("model", "turbine_gbt ")], 0.95),
            ("e", "FINISHED", [], 0.97),
            ("f", "FINISHED", gbt, None),
        ],
        RUNS,
    )
    assert [tuple(r) for r in registry.best_run(runs).collect()] == [("a", 0.9)]
    none = spark.createDataFrame([("c", "RUNNING", gbt, 0.99)], RUNS)
    assert registry.best_run(none).count() == 0


def test_production_model_uses_each_versions_latest_stage(spark):
    rows = [
        (1, "m", 1, "r1", "None"), (2, "m", 1, "r1", "Production"), (3, "m", 2, "r2", "Production"),
        (4, "m", 3, "r3", "Production"), (5, "m", 3, "r3", "Archived"), (6, "x", 9, "r9", "Production"),
        (7, "m", 1, "r1", "Production"),
    ]
    versions = spark.createDataFrame(rows, "seq long, name string, version int, run_id string, stage string")
    got = registry.production_model(versions, "m").first()
    assert (got["version"], got["run_id"], got["since_seq"]) == (2, "r2", 3)
    assert registry.production_model(versions, "none").count() == 0


def test_register_appends_two_rows_and_promotes(spark, tmp_path):
    store = registry.RunStore(spark, str(tmp_path / "store"))
    now = datetime(2026, 6, 1)
    store.seed(
        spark.createDataFrame([], registry.RUNS_SCHEMA),
        spark.createDataFrame([(5, "m", 4, "r", "Production", now)], registry.VERSIONS_SCHEMA),
    )
    run_id = store.log_run({"AUROC": 0.9, "f1": 0.5}, {"model": "turbine_gbt"})
    new = store.register(run_id, "m").orderBy("seq").collect()
    assert [(r["seq"], r["version"], r["stage"]) for r in new] == [(6, 5, "None"), (7, 5, "Production")]
    assert store.production_model("m").first()["version"] == 5
    again = store.log_run({"AUROC": 0.95}, {"model": "turbine_gbt"})
    assert again != run_id and store.runs.read().count() == 2


def _preds(spark, rows):
    return spark.createDataFrame(rows, "label double, prediction double, score double")


def test_sql_function_and_column_agree_with_transform(spark, sf_mid, tmp_path):
    fitted, _, _ = training.fit_on_split(spark, sf_mid, depth=4)
    path = str(tmp_path / "model")
    fitted.write().overwrite().save(path)
    table = training.ml_table(spark, sf_mid)
    framed = scoring.score_frame(fitted, table)
    model = scoring.read_pipeline(spark, fitted, path)
    compiled = scoring.score_column(model, table)
    fn = scoring.register_sql_function(spark, model, "predict_test")
    table.createOrReplaceTempView("ml_rows_test")
    sql = spark.sql(f"SELECT *, {fn}(struct({', '.join(CHANNELS)})) AS f FROM ml_rows_test")
    a = Counter((r["ID"], r["TIMESTAMP"], r["prediction"]) for r in framed.collect())
    b = Counter((r["ID"], r["TIMESTAMP"], r["prediction"]) for r in compiled.collect())
    c = Counter((r["ID"], r["TIMESTAMP"], r["f"]) for r in sql.collect())
    assert a == b == c
    nulls = [r for r in framed.collect() if r["prediction"] is None]
    assert nulls and all(r["status_forecast"] is None for r in nulls)


def test_deep_models_score_alike_everywhere(spark, sf_mid, tmp_path):
    fitted, _, _ = training.fit_on_split(spark, sf_mid, depth=12)
    path = str(tmp_path / "deep")
    fitted.write().overwrite().save(path)
    table = training.ml_table(spark, sf_mid)
    framed = Counter((r["ID"], r["TIMESTAMP"], r["prediction"]) for r in scoring.score_frame(fitted, table).collect())
    model = scoring.read_pipeline(spark, fitted, path)
    column = scoring.score_column(model, table)
    assert framed == Counter((r["ID"], r["TIMESTAMP"], r["prediction"]) for r in column.collect())
    fn = scoring.register_sql_function(spark, model, "predict_deep")
    table.createOrReplaceTempView("ml_rows_deep")
    sql = spark.sql(f"SELECT ID, TIMESTAMP, {fn}(struct({', '.join(CHANNELS)})) AS f FROM ml_rows_deep")
    assert framed == Counter((r["ID"], r["TIMESTAMP"], r["f"]) for r in sql.collect())


def test_depth_tuning_names_one_best_depth(spark, sf_small):
    rows = training.tune_tree_depth(spark, sf_small).collect()
    assert sum(bool(r[-1]) for r in rows) == 1
