"""Run records and a model registry kept as versioned tables.

Training runs, their metric rows, their confusion matrices and the
registry's stage changes are rows in tables, so picking the best run or
the production model is an ordinary query, and the history of both is
readable at any version.  Fitted models are saved with their run.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearwatch.operators.changes import VersionedTable

TAG = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("tags", T.ArrayType(TAG)),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("AUROC", T.DoubleType()),
    ]
)
METRICS_SCHEMA = T.StructType(
    [T.StructField("run_id", T.StringType()), T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType())]
)
CONFUSION_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("true_label", T.DoubleType()),
        T.StructField("predicted_label", T.DoubleType()),
        T.StructField("true_status", T.StringType()),
        T.StructField("predicted_status", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)
VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)
PRODUCTION = "Production"


def best_run(runs: DataFrame, model_tag: str = "turbine_gbt") -> DataFrame:
    """The finished run of a model with the greatest AUROC (ties: smallest run_id)."""
    tagged = F.exists("tags", lambda t: (t["key"] == F.lit("model")) & (t["value"] == F.lit(model_tag)))
    candidates = runs.where((F.col("status") == F.lit("FINISHED")) & tagged)
    return candidates.orderBy(F.desc_nulls_last("AUROC"), F.asc("run_id")).limit(1).select("run_id", "AUROC")


def production_model(versions: DataFrame, name: str = "turbine-damage") -> DataFrame:
    """The highest version of ``name`` whose current stage is Production.

    A version's current stage is that of its row with the greatest ``seq``;
    ``max_by`` finds it per version with map-side partial aggregation.
    """
    current = versions.where(F.col("name") == F.lit(name)).groupBy("name", "version").agg(
        F.max_by("stage", "seq").alias("stage"),
        F.max_by("run_id", "seq").alias("run_id"),
        F.max("seq").alias("since_seq"),
    )
    live = current.where(F.col("stage") == F.lit(PRODUCTION))
    return live.orderBy(F.desc("version")).limit(1).select(
        "name", F.col("version").cast("int").alias("version"), "run_id", F.col("since_seq").cast("long").alias("since_seq")
    )


class RunStore:
    """Runs, metrics, confusion matrices, saved models and registry rows below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.runs = VersionedTable(spark, f"{self.root}/runs", "model_runs")
        self.metrics = VersionedTable(spark, f"{self.root}/run_metrics", "run_metrics")
        self.confusion = VersionedTable(spark, f"{self.root}/run_confusion", "run_confusion")
        self.versions = VersionedTable(spark, f"{self.root}/model_versions", "model_versions")
        for table, schema in (
            (self.runs, RUNS_SCHEMA),
            (self.metrics, METRICS_SCHEMA),
            (self.confusion, CONFUSION_SCHEMA),
            (self.versions, VERSIONS_SCHEMA),
        ):
            table.create(schema)

    def artifact_path(self, run_id: str) -> str:
        return f"{self.root}/artifacts/{run_id}/model"

    def seed(self, runs: DataFrame | None = None, versions: DataFrame | None = None) -> None:
        """Start from existing run and registry rows (each loaded once)."""
        if runs is not None and self.runs.latest_version() == 0:
            self.runs.append(runs.select(*[F.col(f.name).cast(f.dataType) for f in RUNS_SCHEMA.fields]))
        if versions is not None and self.versions.latest_version() == 0:
            self.versions.append(versions.select(*[F.col(f.name).cast(f.dataType) for f in VERSIONS_SCHEMA.fields]))

    def log_run(
        self,
        metrics: dict,
        tags: dict,
        status: str = "FINISHED",
        confusion: DataFrame | None = None,
        model=None,
        max_depth: int | None = None,
        experiment_id: str = "turbine-damage",
        start_time: datetime | None = None,
    ) -> str:
        """Append one run with its metric rows, confusion cells and saved model; return its id."""
        run_id = uuid.uuid4().hex
        now = datetime.now(timezone.utc)
        if model is not None:
            model.write().overwrite().save(self.artifact_path(run_id))
        if confusion is not None:
            self.confusion.append(confusion.select(F.lit(run_id).alias("run_id"), *[c for c in CONFUSION_SCHEMA.names[1:]]))
        metric_rows = [(run_id, k, None if v is None else float(v)) for k, v in metrics.items()]
        self.metrics.append(self.spark.createDataFrame(metric_rows, METRICS_SCHEMA))
        run = (
            run_id, experiment_id, status, self.spark.sparkContext.sparkUser(), start_time or now, now,
            [(k, v) for k, v in tags.items()], max_depth,
            metrics.get("f1"), metrics.get("recall"), metrics.get("precision"), metrics.get("AUROC"),
        )
        self.runs.append(self.spark.createDataFrame([run], RUNS_SCHEMA))
        return run_id

    def run_metrics(self, run_id: str) -> DataFrame:
        return self.metrics.read().where(F.col("run_id") == F.lit(run_id))

    def best_run(self, model_tag: str = "turbine_gbt") -> DataFrame:
        return best_run(self.runs.read(), model_tag)

    def production_model(self, name: str = "turbine-damage") -> DataFrame:
        return production_model(self.versions.read(), name)

    def register(self, run_id: str, name: str = "turbine-damage", stage: str = PRODUCTION) -> DataFrame:
        """Add a new version of ``name`` for ``run_id`` and move it to ``stage``.

        Two rows are appended (stage ``None``, then ``stage``) with ``seq``
        above every existing one; earlier rows are never rewritten.
        """
        current = self.versions.read()
        top = current.agg(
            F.max("seq").alias("seq"), F.max(F.when(F.col("name") == F.lit(name), F.col("version"))).alias("version")
        ).first()
        seq = (top["seq"] or 0) + 1
        version = (top["version"] or 0) + 1
        now = datetime.now(timezone.utc)
        rows = [(seq, name, version, run_id, "None", now), (seq + 1, name, version, run_id, stage, now)]
        new = self.spark.createDataFrame(rows, VERSIONS_SCHEMA)
        self.versions.append(new, operation="REGISTER", params={"name": name, "version": version})
        return self.versions.read().where((F.col("name") == F.lit(name)) & (F.col("version") == F.lit(version)))

    def register_best(self, name: str = "turbine-damage", model_tag: str = "turbine_gbt") -> DataFrame:
        """Register the best finished run as a new Production version of ``name``."""
        best = self.best_run(model_tag).first()
        if best is None:
            return self.spark.createDataFrame([], VERSIONS_SCHEMA)
        return self.register(best["run_id"], name)
