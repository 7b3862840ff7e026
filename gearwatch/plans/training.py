"""Training jobs: features, labels, caps and splits, fitting, tuning and the run registry."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.operators import features as feat
from gearwatch.operators import metrics, model, registry
from gearwatch.schemas import CHANNELS, ML_COLUMNS
from gearwatch.session import new_run_dir, read_input

MODEL_NAME = "turbine-damage"
MODEL_TAG = "turbine_gbt"


def ml_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training table's rows: the labelled drop restricted to its twelve columns."""
    return read_input(spark, sf_dir, "turbine_ml_drop").select(*ML_COLUMNS)


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feat.assemble_features(ml_table(spark, sf_dir))


def scale_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feat.scale_features(assemble_features(spark, sf_dir))


def index_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return metrics.index_labels(ml_table(spark, sf_dir))


def training_cap(spark: SparkSession, sf_dir: str, cap: int | None = 1000) -> DataFrame:
    return feat.training_cap(ml_table(spark, sf_dir), cap)


def split_rows(spark: SparkSession, sf_dir: str, seed: int = 5) -> DataFrame:
    labelled = assemble_features(spark, sf_dir).where(F.col("STATUS").isNotNull())
    return feat.train_test_split(labelled, (0.9, 0.1), seed, key_cols=["ID", "TIMESTAMP", "STATUS", "features"])


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    return split_rows(spark, sf_dir)


def channels_of(df: DataFrame) -> DataFrame:
    """Feature rows back as one column per channel, for the MLlib pipeline."""
    keep = [c for c in df.columns if c != "features"]
    return df.select(*keep, *[F.col("features")[i].alias(c) for i, c in enumerate(CHANNELS)])


def fit_on_split(spark: SparkSession, sf_dir: str, depth: int = 5) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit the classifier on the training split; return it with both splits."""
    rows = channels_of(split_rows(spark, sf_dir))
    train = rows.where(F.col("split") == "train").drop("split")
    test = rows.where(F.col("split") == "test").drop("split")
    return model.fit_classifier(train, depth), train, test


def train_turbine_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predictions of the held-out readings by a model fitted on the training split."""
    fitted, _, test = fit_on_split(spark, sf_dir)
    return model.predict(fitted, test, keep=["ID", "TIMESTAMP", "STATUS"]).drop("margin2")


def tune_tree_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two-fold cross-validated weighted F1 of each tree depth, best marked."""
    rows = channels_of(split_rows(spark, sf_dir))
    train = rows.where(F.col("split") == "train").drop("split")
    _, table = model.tune_depth(train)
    return spark.createDataFrame(table, "max_depth int, avg_weighted_f1 double, is_best boolean")


def evaluate(fitted: PipelineModel, test: DataFrame) -> tuple[dict, DataFrame, DataFrame]:
    """Hold-out metrics (label-1.0 precision, recall, F1; AUROC; weighted F1) and the confusion matrix."""
    names = model.label_names(fitted)
    preds = model.predict(fitted, test)
    labels = test.sparkSession.createDataFrame([(n, i * 1.0) for i, n in enumerate(names)], "STATUS string, label double")
    per_label = {r["label"]: r for r in metrics.label_metrics(preds, labels).collect()}
    one = per_label.get(1.0)
    values = {
        "f1": one["f1"] if one else None,
        "recall": one["recall"] if one else None,
        "precision": one["precision"] if one else None,
        "AUROC": metrics.auroc(preds, "p_label1").first()["auroc"],
        "weighted_f1": metrics.weighted_f1(preds).first()["weighted_f1"],
    }
    return values, metrics.confusion_matrix(preds, labels), preds


def model_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the fitted classifier, load it in a new reader and count scoring disagreements."""
    fitted, _, _ = fit_on_split(spark, sf_dir)
    path = new_run_dir(spark, "model-roundtrip") + "/model"
    fitted.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    rows = channels_of(assemble_features(spark, sf_dir))
    first = model.scoring_model(fitted).transform(rows).select(
        *rows.columns, F.col("prediction").alias("pred_a"), vector_to_array("probability")[1].alias("p_a")
    )
    stages = model.scoring_model(loaded).stages
    stages[0].setOutputCol("va_b")
    stages[1].setInputCol("va_b").setOutputCol("features_b")
    stages[2].setFeaturesCol("features_b").setPredictionCol("pred_b").setProbabilityCol("prob_b").setRawPredictionCol("raw_b")
    both = PipelineModel(stages=stages).transform(first).select(
        "pred_a", "p_a", "pred_b", vector_to_array("prob_b")[1].alias("p_b")
    )
    differ = ~(F.col("pred_a").eqNullSafe(F.col("pred_b")) & F.col("p_a").eqNullSafe(F.col("p_b")))
    return both.agg(
        F.count(F.lit(1)).alias("rows_scored"), F.count(F.when(differ, 1)).alias("disagreements")
    )


def best_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    return registry.best_run(read_input(spark, sf_dir, "model_runs"), MODEL_TAG)


def production_model(spark: SparkSession, sf_dir: str, name: str = MODEL_NAME) -> DataFrame:
    return registry.production_model(read_input(spark, sf_dir, "model_versions"), name)


def seeded_store(spark: SparkSession, sf_dir: str, label: str) -> registry.RunStore:
    """A writable run store holding the given run and registry rows."""
    store = registry.RunStore(spark, new_run_dir(spark, label))
    store.seed(read_input(spark, sf_dir, "model_runs"), read_input(spark, sf_dir, "model_versions"))
    return store


def register_best_model(spark: SparkSession, sf_dir: str, name: str = MODEL_NAME) -> DataFrame:
    """Register the best finished run as a new Production version; return the two new rows."""
    return seeded_store(spark, sf_dir, "register-best").register_best(name, MODEL_TAG)
