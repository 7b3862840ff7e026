"""Applying boosted-tree classifiers: whole frames, column functions and a SQL function.

MLlib scores frames with ``PipelineModel.transform``.  For columns and SQL, a
model of any size is a :class:`TreeModel`, read from a saved pipeline or from a
row of the saved-model table, and its trees are walked as node arrays with
numpy, one Arrow batch at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import StandardScalerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearwatch.operators.features import all_channels_finite
from gearwatch.operators.model import label_names, scoring_model
from gearwatch.schemas import CHANNELS


def score_frame(model: PipelineModel, df: DataFrame, channels: list[str] = CHANNELS) -> DataFrame:
    """``df`` plus ``prediction`` (label index) and ``status_forecast`` (its name).

    Only the channels are used.  Rows with a null or NaN channel are kept
    with null forecasts, and a missing or null STATUS never stops scoring.
    """
    names = label_names(model)
    scorer = scoring_model(model)
    cols = df.columns
    out = scorer.transform(df)
    ok = all_channels_finite(channels)
    pred = F.when(ok, F.col("prediction"))
    return out.select(
        *[df[c] for c in cols],
        pred.alias("prediction"),
        F.when(ok, F.element_at(F.array(*[F.lit(n) for n in names]), F.col("prediction").cast("int") + 1)).alias(
            "status_forecast"
        ),
    )


@dataclass(frozen=True)
class Tree:
    """One tree as arrays over its nodes; the root comes first and a leaf's feature is -1."""

    weight: float
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def values(self, features: np.ndarray) -> np.ndarray:
        """Each row's leaf value; all rows go down one level per step."""
        at = np.zeros(len(features), dtype=np.int64)
        inner = np.flatnonzero(self.feature[at] >= 0)
        while len(inner):
            node = at[inner]
            goes_left = features[inner, self.feature[node]] <= self.threshold[node]
            at[inner] = np.where(goes_left, self.left[node], self.right[node])
            inner = inner[self.feature[at[inner]] >= 0]
        return self.value[at]


@dataclass(frozen=True)
class TreeModel:
    """Boosted trees over the channels, each multiplied by its factor and divided by its divisor first."""

    labels: list[str]
    factors: np.ndarray
    divisors: np.ndarray
    trees: list[Tree]

    def margins(self, channels: np.ndarray) -> np.ndarray:
        """The trees' weighted sum for each row; above 0 speaks for the second label."""
        features = channels * self.factors / self.divisors
        total = np.zeros(len(channels))
        for tree in self.trees:
            total = total + tree.values(features) * tree.weight
        return total


def read_pipeline(spark: SparkSession, model: PipelineModel, path: str) -> TreeModel:
    """The trees of a fitted pipeline saved at ``path``; they are as large as the model, never as the data."""
    stages = spark.read.json(f"{path}/metadata").first()["paramMap"]["stageUids"]
    place, uid = next((i, u) for i, u in enumerate(stages) if u.startswith("GBTClassifier"))
    nodes: dict = {}
    for row in spark.read.parquet(f"{path}/stages/{place}_{uid}/data").select("treeID", "nodeData.*").orderBy("treeID", "id").collect():
        nodes.setdefault(row["treeID"], []).append(row)
    booster = next(s for s in model.stages if isinstance(s, GBTClassificationModel))
    deviations = next(s for s in model.stages if isinstance(s, StandardScalerModel)).std.toArray()
    trees = []
    for number, weight in enumerate(booster.treeWeights):
        tree = nodes[number]
        place_of = {n["id"]: i for i, n in enumerate(tree)}
        inner = [n["leftChild"] >= 0 for n in tree]
        trees.append(Tree(
            float(weight),
            np.array([n["split"]["featureIndex"] if i else -1 for n, i in zip(tree, inner)]),
            np.array([n["split"]["leftCategoriesOrThreshold"][0] if i else 0.0 for n, i in zip(tree, inner)]),
            np.array([place_of.get(n["leftChild"], 0) for n in tree]),
            np.array([place_of.get(n["rightChild"], 0) for n in tree]),
            np.array([n["prediction"] for n in tree])))
    factors = np.array([1.0 / d if d else 0.0 for d in deviations])
    return TreeModel(label_names(model), factors, np.ones(len(factors)), trees)


def read_saved_row(row: Row) -> TreeModel:
    """The model in one row of the saved-model table: labels, scales and trees."""
    scales = {s["channel"]: s["stddev"] for s in row["scales"]}
    # A channel that never varied says nothing: it counts as 0.
    constant = np.array([not scales[c] for c in CHANNELS])
    trees = []
    for tree in row["trees"]:
        nodes = tree["nodes"]
        trees.append(Tree(
            float(tree["weight"]),
            np.array([CHANNELS.index(n["feature"]) if n["value"] is None else -1 for n in nodes]),
            np.array([n["threshold"] if n["value"] is None else 0.0 for n in nodes]),
            np.array([n["left"] if n["value"] is None else 0 for n in nodes]),
            np.array([n["right"] if n["value"] is None else 0 for n in nodes]),
            np.array([0.0 if n["value"] is None else n["value"] for n in nodes])))
    return TreeModel(list(row["labels"]), np.where(constant, 0.0, 1.0),
                     np.array([1.0 if flat else scales[c] for c, flat in zip(CHANNELS, constant)]), trees)


def _complete(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The channels as one array, and which rows have all of them."""
    channels = rows[CHANNELS].to_numpy(dtype="float64", na_value=np.nan)
    return channels, ~np.isnan(channels).any(axis=1)


def forecast_function(model: TreeModel):
    """A column function from a struct of the channels to the label index; null if one is null or NaN."""

    @F.pandas_udf(T.DoubleType())
    def forecast(rows: pd.DataFrame) -> pd.Series:
        channels, complete = _complete(rows)
        return pd.Series((model.margins(channels) > 0).astype("float64")).where(complete, None)

    return forecast


def margins_function(models: list[TreeModel]):
    """A column function from a struct of the channels to every model's margin; null if one is null or NaN."""

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def margins(rows: pd.DataFrame) -> pd.Series:
        channels, complete = _complete(rows)
        found = np.stack([m.margins(channels) for m in models], axis=1)
        return pd.Series([list(m) if whole else None for m, whole in zip(found, complete)], dtype=object)

    return margins


def channel_struct() -> Column:
    """The channels as one struct of doubles, as the column functions take them."""
    return F.struct(*[F.col(c).cast("double").alias(c) for c in CHANNELS])


def score_column(model: TreeModel, df: DataFrame) -> DataFrame:
    """``df`` plus ``prediction`` (label index) and ``status_forecast`` (its name), from the column function."""
    names = F.array(*[F.lit(n) for n in model.labels])
    out = df.withColumn("prediction", forecast_function(model)(channel_struct()))
    # element_at takes a null index into a constant array for a valid one.
    named = F.when(F.col("prediction").isNotNull(), F.element_at(names, F.col("prediction").cast("int") + 1))
    return out.withColumn("status_forecast", named)


def register_sql_function(spark: SparkSession, model: TreeModel, name: str = "predict") -> str:
    """Register ``name(struct(AN3, ..., AN10))`` as a SQL function; return its name."""
    spark.udf.register(name, forecast_function(model))
    return name


def p_label1(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` plus ``prediction`` and ``p_label1`` from MLlib's own scoring."""
    out = scoring_model(model).transform(df)
    return out.select(*[df[c] for c in df.columns], "prediction", vector_to_array("probability")[1].alias("p_label1"))
