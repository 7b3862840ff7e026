"""Damage alerts kept up to date while readings stream in.

Spark's streaming state remembers every reading, so one that comes again, however
late, counts once.  Each micro-batch then adds its new readings' counts per turbine
and day as one batch folder of small rows.  A batch that is replayed after a failure
overwrites its own folder, so nothing counts twice.  Every hundredth batch also writes
the sums so far, so reading the alerts never takes more than a hundred folders.

For long streams, keep the state outside the executors' heap with the setting
``spark.sql.streaming.stateStore.providerClass`` (the RocksDB provider).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gearwatch.functions.dates import utc_date
from gearwatch.operators.scoring import TreeModel, score_column
from gearwatch.schemas import DAMAGED
from gearwatch.session import path_exists

SUMMED_EVERY = 100
FILES_PER_BATCH = 8
COUNTS = "ID double, day date, scored_readings long, damaged_readings long"


def damage_counts(readings: DataFrame, model: TreeModel) -> DataFrame:
    """Per turbine and UTC day, how many readings have a forecast and how many are forecast as damaged."""
    scored = score_column(model, readings.where("TIMESTAMP is not null")).where("status_forecast is not null")
    return scored.groupBy("ID", utc_date(F.col("TIMESTAMP")).alias("day")).agg(
        F.count(F.lit(1)).alias("scored_readings"), F.count(F.when(F.col("status_forecast") == DAMAGED, 1)).alias("damaged_readings"))


def alerts_of(counts: DataFrame) -> DataFrame:
    """The turbines and days on which more than half of the scored readings are forecast as damaged."""
    return _summed(counts).where(2 * F.col("damaged_readings") > F.col("scored_readings"))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("ID", "day").agg(F.sum("scored_readings").alias("scored_readings"), F.sum("damaged_readings").alias("damaged_readings"))


def warning_outcomes(counts: DataFrame, reports: DataFrame) -> DataFrame:
    """Hold the alerts against the crews' first damage report (``ID, reported_at``) of each turbine.

    ``counts`` are those of ``damage_counts``.  Only days before the report can warn;
    without a report all days count.  Days in 1970 come from a reset clock and are left
    out.  A turbine with a report is 'warned' or 'missed', any other 'unconfirmed' or 'quiet'.
    """
    first = reports.where(~F.isnan("ID")).groupBy((F.col("ID") + F.lit(0.0)).alias("ID")).agg(F.min(utc_date(F.col("reported_at"))).alias("reported"))
    days = _summed(counts).where(F.year("day") != 1970).join(first, "ID", "full")
    early = F.col("day").isNotNull() & (F.col("reported").isNull() | (F.col("day") < F.col("reported")))
    alert = early & (2 * F.col("damaged_readings") > F.col("scored_readings"))
    turbines = days.groupBy("ID", "reported").agg(
        F.count_if(early).alias("watched_days"), F.count_if(alert).alias("alert_days"), F.min(F.when(alert, F.col("day"))).alias("first_alert"))
    warned = F.col("alert_days") > 0
    outcome = F.when(F.col("reported").isNotNull(), F.when(warned, "warned").otherwise("missed")).when(warned, "unconfirmed").otherwise("quiet")
    return turbines.select("*", F.datediff("reported", "first_alert").alias("lead_days"), outcome.alias("outcome"))


@dataclass
class DamageAlerts:
    """The alerts table of one stream of readings, below ``root``."""

    spark: SparkSession
    root: str
    query: StreamingQuery | None = field(init=False, default=None)

    def start(self, readings: DataFrame, model: TreeModel, trigger: dict | None = None) -> StreamingQuery:
        """Watch a stream of silver readings; started again, it goes on from its checkpoint."""
        # Adding 0 makes -0.0 and 0.0 one number, as a batch comparison has them.
        alike = readings.where(~F.isnan("ID")).select(
            *[(F.col(f.name) + F.lit(0.0)).alias(f.name) if isinstance(f.dataType, T.DoubleType) else f.name for f in readings.schema.fields])

        def add_batch(batch: DataFrame, batch_id: int) -> None:
            # Summed in many tasks, then dealt out: one task for all groups would hold every group's table at once.
            damage_counts(batch, model).repartition(FILES_PER_BATCH, "ID", "day").write.mode("overwrite").parquet(f"{self.root}/counts/batch={batch_id}")
            if batch_id % SUMMED_EVERY == SUMMED_EVERY - 1:
                _summed(self._counts(before=batch_id)).repartition(FILES_PER_BATCH, "ID", "day").write.mode("overwrite").parquet(f"{self.root}/sums/batch={batch_id}")

        writer = alike.dropDuplicates().writeStream.queryName("damage_alerts").option("checkpointLocation", f"{self.root}/checkpoint")
        self.query = writer.trigger(**(trigger or {"processingTime": "10 seconds"})).foreachBatch(add_batch).start()
        return self.query

    def _batches(self, kind: str) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/{kind}"):
            return self.spark.createDataFrame([], f"{COUNTS}, batch long")
        return self.spark.read.schema(f"{COUNTS}, batch long").parquet(f"{self.root}/{kind}")

    def _counts(self, before: int | None = None) -> DataFrame:
        """The latest sums older than batch ``before`` and the counts since then."""
        sums = self._batches("sums")
        if before is not None:
            sums = sums.where(F.col("batch") < before)
        last = sums.agg(F.max("batch")).first()[0]
        since = self._batches("counts").where(F.col("batch") > F.lit(-1 if last is None else last))
        return sums.where(F.col("batch") == F.lit(last)).union(since).drop("batch")

    def read(self) -> DataFrame:
        """The alerts as they stand."""
        return alerts_of(self._counts())
