"""Forecast damage with the Production model: frames, SQL, gold and streams.

Every job scores with the saved model of the version that the registry marks
as Production at that moment.  None of them trains, registers or promotes one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.operators import comparison, registry, scoring
from gearwatch.operators.changes import VersionedTable
from gearwatch.operators.ranking import global_row_number
from gearwatch.operators.refine import latest_status
from gearwatch.plans import training
from gearwatch.plans.ingest import records_source
from gearwatch.plans.readings import distinct_readings, gold_batch
from gearwatch.schemas import DAMAGED, GOLD_SCHEMA
from gearwatch.session import new_run_dir, read_input
from gearwatch.streaming.alerts import COUNTS, DamageAlerts, damage_counts, warning_outcomes
from gearwatch.streaming.feeds import start_appends_feed
from gearwatch.streaming.ingest import TurbineIngest, record_stream


def find_production_model(spark: SparkSession, sf_dir: str) -> scoring.TreeModel | None:
    """The Production version's saved model, or None if there is no such version or model."""
    chosen = registry.production_model(read_input(spark, sf_dir, "model_versions"), training.MODEL_NAME)
    saved = read_input(spark, sf_dir, "saved_models").join(F.broadcast(chosen.select("run_id")), "run_id").first()
    return saved and scoring.read_saved_row(saved)


def load_production_model(spark: SparkSession, sf_dir: str) -> scoring.TreeModel:
    """The Production version's saved model; an error if there is none to score with."""
    model = find_production_model(spark, sf_dir)
    if model is None:
        raise LookupError(f"no version of {training.MODEL_NAME} in Production has a saved model")
    return model


def score_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every training-table reading with the Production model's label index and status name."""
    return scoring.score_column(load_production_model(spark, sf_dir), training.ml_table(spark, sf_dir))


def score_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The Production model as the SQL function ``predict`` over the training table."""
    model = load_production_model(spark, sf_dir)
    scoring.register_sql_function(spark, model, "predict")
    return spark.sql(
        """
        SELECT *, CASE WHEN status_forecast IS NOT NULL THEN element_at(:names, CAST(status_forecast AS INT) + 1) END AS status_name
        FROM (SELECT *, predict(struct(AN3, AN4, AN5, AN6, AN7, AN8, AN9, AN10)) AS status_forecast FROM {readings})
        """,
        args={"names": F.array(*[F.lit(n) for n in model.labels])}, readings=training.ml_table(spark, sf_dir))


def score_gold_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every gold reading with a forecast, whether or not its turbine has a status."""
    return scoring.score_column(load_production_model(spark, sf_dir), gold_batch(spark, sf_dir))


def forecast_disagreements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold readings whose forecast status differs from their recorded one."""
    scored = score_gold_readings(spark, sf_dir)
    differs = F.col("STATUS").isNotNull() & F.col("status_forecast").isNotNull() & (F.col("STATUS") != F.col("status_forecast"))
    return scored.where(differs).select("ID", "TIMESTAMP", "STATUS", "status_forecast", "prediction")


def score_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score gold rows as they are appended, into a forecasts table, exactly once each."""
    model = load_production_model(spark, sf_dir)
    root = new_run_dir(spark, "score-stream")
    gold = VersionedTable(spark, f"{root}/turbine_gold", "turbine_gold")
    gold.create(GOLD_SCHEMA)
    feed = start_appends_feed(
        gold, f"{root}/turbine_forecasts", f"{root}/checkpoints/forecasts",
        transform=lambda rows: scoring.score_column(model, rows),
    )
    try:
        gold.append(gold_batch(spark, sf_dir))
        feed.process_all()
    finally:
        feed.stop()
    return feed.read()


def damage_alert_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Turbines and days on which most readings are forecast as damaged, kept while silver streams in.

    Late readings can raise, change or withdraw an alert.  Without a Production model there are none.
    """
    model, root = find_production_model(spark, sf_dir), new_run_dir(spark, "damage-alerts")
    alerts = DamageAlerts(spark, f"{root}/alerts")
    if model:
        ingest = TurbineIngest(spark, f"{root}/ingest")
        path, schema = records_source(spark, sf_dir)
        try:
            ingest.start_bronze(record_stream(spark, path, schema=schema))
            ingest.start_silver()
            watch = alerts.start(ingest.silver_stream(), model)
            ingest.drain(("turbine_bronze", "turbine_silver"))
            watch.processAllAvailable()
        finally:
            ingest.stop()
            if alerts.query:
                alerts.query.stop()
    return alerts.read()


def damage_warning_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which reported damage the alerts announced, how many days ahead, and which alerts nobody confirmed.

    Without a Production model no day is watched, so every report is 'missed'.
    """
    model = find_production_model(spark, sf_dir)
    counts = damage_counts(distinct_readings(spark, sf_dir), model) if model else spark.createDataFrame([], COUNTS)
    return warning_outcomes(counts, read_input(spark, sf_dir, "damage_reports").select(F.col("ID").cast("double").alias("ID"), "reported_at"))


def turbine_inspection_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Turbines by the share of their readings forecast as damaged, beside their latest recorded status.

    Equal shares have equal ranks; a turbine without a complete reading has
    none.  Without a Production model there is nothing to rank: no rows.
    """
    model = find_production_model(spark, sf_dir)
    readings = distinct_readings(spark, sf_dir)
    scored = scoring.score_column(model, readings) if model else readings.limit(0).withColumn("status_forecast", F.lit(""))
    turbines = scored.groupBy("ID").agg(
        F.count(F.lit(1)).alias("readings"), F.count("status_forecast").alias("scored_readings"),
        F.count(F.when(F.col("status_forecast") == DAMAGED, 1)).alias("damaged_readings"),
    ).withColumn("damaged_share", F.try_divide("damaged_readings", "scored_readings")).checkpoint()
    # Turbines with one share take the first place that any of them has.
    places = global_row_number(turbines.where("damaged_share is not null").select("damaged_share"), [F.desc("damaged_share")], "place")
    ranks = places.groupBy("damaged_share").agg(F.min("place").cast("long").alias("inspection_rank"))
    return turbines.join(ranks, "damaged_share", "left").join(latest_status(read_input(spark, sf_dir, "turbine_status_drop")), "ID", "left").select(
        "ID", "readings", "scored_readings", "damaged_readings", "damaged_share", "inspection_rank", "STATUS")


def compare_model_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weighted F1 and AUROC of every registered version on the labelled readings of today."""
    return comparison.compare_versions(*[read_input(spark, sf_dir, t) for t in ("model_versions", "saved_models")], training.ml_table(spark, sf_dir))
