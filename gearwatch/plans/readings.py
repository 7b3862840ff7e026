"""Batch jobs over the refined readings: check queries, rejects and status reports.

Each job reads the input tables of a folder and builds one DataFrame plan;
bronze, silver and gold are the same functions the streaming queries use,
applied to the whole record table at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.operators import lookups
from gearwatch.operators.refine import (
    gold_check_columns,
    gold_from_records,
    latest_status,
    payload_rejects,
    repair_rejects,
    status_rows,
    to_bronze,
    to_silver,
    to_silver_with_rescue,
)
from gearwatch.schemas import CHANNELS, SILVER_COLUMNS
from gearwatch.session import ensure_checkpoint_dir, new_run_dir, read_input, spread_small_input


def bronze_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    return to_bronze(spread_small_input(read_input(spark, sf_dir, "turbine_records")))


def silver_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    return to_silver(bronze_batch(spark, sf_dir))


def distinct_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver readings of known turbines, each once, however often it was delivered or sent."""
    return silver_batch(spark, sf_dir).where(~F.isnan("ID")).dropDuplicates(SILVER_COLUMNS)


def gold_training_drop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each reading with its turbine's latest status as a file drop that the classifier can learn from.

    Readings of turbines without a status stay out.  The files have the
    training table's columns, so the drop ingest loads them as they are.
    """
    labelled = distinct_readings(spark, sf_dir).join(latest_status(read_input(spark, sf_dir, "turbine_status_drop")), "ID")
    path = new_run_dir(spark, "training-drop")
    labelled.select("ID", *CHANNELS, "SPEED", "TIMESTAMP", "STATUS").write.parquet(path)
    return spark.read.parquet(path)


def status_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    return status_rows(read_input(spark, sf_dir, "turbine_status_drop"))


def gold_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    return gold_from_records(spread_small_input(read_input(spark, sf_dir, "turbine_records")), status_batch(spark, sf_dir))


def gold_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every labelled reading's turbine, time, first channel, speed and status."""
    return gold_check_columns(gold_batch(spark, sf_dir))


def payload_rejects_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze records silver drops because they carry no numeric turbine ID."""
    return payload_rejects(bronze_batch(spark, sf_dir))


def sort_rejects(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """The readings recovered from rejected records, and the quarantine table of those beyond repair."""
    ensure_checkpoint_dir(spark)
    judged = repair_rejects(payload_rejects(bronze_batch(spark, sf_dir))).checkpoint()
    quarantine = new_run_dir(spark, "quarantine")
    judged.where("not repaired").select("key", "value").write.parquet(quarantine)
    return judged.where("repaired").select(*SILVER_COLUMNS, "id_source"), spark.read.parquet(quarantine)


def recover_rejected_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Readings in payloads that silver drops for a missing, quoted or misspelt turbine ID; the rest is quarantined."""
    return sort_rejects(spark, sf_dir)[0]


def rescue_payload_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver rows with every payload field that did not fit kept as JSON."""
    return to_silver_with_rescue(bronze_batch(spark, sf_dir))


def turbine_reading_count(spark: SparkSession, sf_dir: str, turbine_id: float = 17) -> DataFrame:
    return lookups.reading_count(gold_batch(spark, sf_dir), turbine_id)


def turbine_status_lookup(spark: SparkSession, sf_dir: str, turbine_id: float = 1002) -> DataFrame:
    return lookups.status_lookup(gold_batch(spark, sf_dir), turbine_id)


def missing_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lookups.missing_readings(read_input(spark, sf_dir, "reading_fixes"), gold_batch(spark, sf_dir))


def unknown_status_turbines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lookups.unknown_status_turbines(silver_batch(spark, sf_dir), status_batch(spark, sf_dir))


def conflicting_status_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lookups.conflicting_status_ids(read_input(spark, sf_dir, "turbine_status_drop"))
