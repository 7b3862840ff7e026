"""Toxicity from boosted trees over a few dense features, with calibrated scores.

The lexicon joins a short public list of insults with words and word stems
that are much more frequent in labelled toxic texts than in others, so it
covers languages the list lacks.
"""

from __future__ import annotations

import numpy as np
import regex
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.llm.batches import add_columns
from gearwatch.llm.labelled import held_out, labelled_texts
from gearwatch.session import ensure_checkpoint_dir, read_input

#: Most labelled documents to learn from.
MOST_LABELLED = 20_000
#: Most learnt words and stems; they are sent to every task.
MOST_TERMS = 2_000
THRESHOLD = 0.3
STEM = 5
INSULTS = frozenset("idiot idiots moron morons stupid scum loser losers pathetic worthless trash disgusting clown "
                    "bastard dumb fool filthy ugly imbecile".split())
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted ustedes vosotros".split())
#: Digits and signs that stand in for letters, and those letters.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
TOKENS = regex.compile(r"[\p{L}\p{M}][\p{L}\p{M}\p{N}@$!*'-]*")


def words_of(text: str) -> list[str]:
    """Lower-case words, trailing marks removed."""
    return [w.rstrip("!'*-$@") for w in TOKENS.findall(text.lower())]


def terms_of(text: str) -> list[str]:
    """Distinct words and, marked by a star, the stems of longer words."""
    words = set(words_of(text))
    return sorted(words | {w[:STEM] + "*" for w in words if len(w) > STEM})


def features_of(text: str, lexicon: dict[str, float]) -> list[float]:
    """Densities and counts of lexicon hits, their nearness to the second person, and writing style."""
    words = words_of(text)
    n, size = max(1, len(words)), max(1, len(text))
    listed, weights, near, hidden = 0, [], 0, 0
    people = [i for i, w in enumerate(words) if w in SECOND_PERSON]
    people = np.array(people or [-10**9])
    for i, word in enumerate(words):
        weight = max(lexicon.get(word, 0.0), lexicon.get(word[:STEM] + "*", 0.0) if len(word) > STEM else 0.0)
        if not word.isalpha() and (plain := word.translate(DISGUISE).replace("*", "")) != word:
            hidden += plain in INSULTS or plain in lexicon
        listed += word in INSULTS
        if weight or word in INSULTS:
            weights.append(weight)
            at = np.searchsorted(people, i)
            near += min(abs(int(people[j]) - i) for j in (at - 1, min(at, len(people) - 1))) <= 5
    upper = sum(map(str.isupper, text)) if not text.islower() else 0
    return [listed / n, float(listed), len(weights) / n, float(len(weights)), float(sum(weights)), max(weights, default=0.0),
            near / n, float(near), hidden / n, upper / size, (text.count("!") + text.count("?")) / size, float(np.log1p(n))]


def learn_lexicon(sample: DataFrame, most: int = MOST_TERMS) -> dict[str, float]:
    """Log ratio of document shares for terms clearly tied to toxic texts."""
    terms = add_columns(sample, lambda: lambda texts: [[terms_of(t) for t in texts]], "terms array<string>")
    totals = sample.groupBy("label").count().toPandas().set_index("label")["count"]
    bad, good = int(totals.get(1.0, 0)), int(totals.get(0.0, 0))
    counts = terms.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
    ratio = F.log((F.col("bad") + 0.1) / (bad + 1)) - F.log((F.col("good") + 0.1) / (good + 1))
    chosen = counts.withColumn("weight", ratio).where((F.col("bad") >= 3) & (F.col("weight") > 2)).orderBy(
        F.desc(F.col("weight") * F.sqrt("bad")), "term").limit(most)
    return {r["term"]: float(r["weight"]) for r in chosen.select("term", "weight").collect()}


def with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """Add the feature vector."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    found = add_columns(docs, lambda: lambda texts: [[features_of(t, shared.value) for t in texts]], "features array<double>")
    return found.withColumn("features", array_to_vector("features"))


class ToxicityModel:
    """A lexicon, the trees over its features, and the calibration of their scores."""

    def __init__(self, lexicon, trees, calibration):
        self.lexicon, self.trees, self.calibration = lexicon, trees, calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` without the text, plus score and prediction; without labelled texts every score is 0."""
        if self.trees is None:
            return docs.drop("text").select("*", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
        ready = with_features(docs, self.lexicon).drop("text")
        raw = self.trees.transform(ready).withColumn("margin", vector_to_array("probability")[1])
        fitted = self.calibration.transform(raw)
        return fitted.withColumn("score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score"))).withColumn(
            "predicted", (F.col("score") >= THRESHOLD).cast("int")).drop("features", "rawPrediction", "probability", "prediction", "margin")


def train_toxicity(spark: SparkSession, folder: str, most: int = MOST_LABELLED) -> ToxicityModel:
    """Fit the trees on four fifths of the labelled sample and calibrate them on the rest."""
    ensure_checkpoint_dir(spark)
    sample = labelled_texts(spark, folder, "toxic", most).select("doc_id", "text", "label").checkpoint()
    later = F.crc32(F.concat(F.lit("calibrate"), F.col("doc_id").cast("string"))) % 5 == 0
    if sample.select("label").distinct().count() < 2:
        return ToxicityModel({}, None, None)
    lexicon = learn_lexicon(sample.where(~later))
    rows = with_features(sample, lexicon).withColumn("later", later).drop("text").checkpoint()
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7, labelCol="label").fit(rows.where(~F.col("later")))
    margins = trees.transform(rows.where("later")).select("label", vector_to_array("probability")[1].alias("margin"))
    if margins.isEmpty():
        margins = trees.transform(rows).select("label", vector_to_array("probability")[1].alias("margin"))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(margins)
    return ToxicityModel(lexicon, trees, calibration)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and prediction of every document."""
    docs = read_input(spark, folder, "documents").select("doc_id", held_out().alias("held_out"), "text")
    return train_toxicity(spark, folder).score(docs)
