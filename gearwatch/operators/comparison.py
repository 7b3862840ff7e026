"""Compare registered models with each other, and field readings with training data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.operators.ranking import running_totals
from gearwatch.operators.scoring import channel_struct, margins_function, read_saved_row
from gearwatch.schemas import CHANNELS


def compare_versions(versions: DataFrame, saved: DataFrame, readings: DataFrame) -> DataFrame:
    """Each version's latest run and stage with its saved model's weighted F1 and AUROC on labelled readings.

    One pass scores the readings with all models, as many as the registry
    names.  Margins are counted by value, so ranking never sees the readings.
    Versions without a saved model, or without rows to score, have null metrics.
    """
    current = versions.groupBy("name", "version").agg(F.max_by("run_id", "seq").alias("run_id"), F.max_by("stage", "seq").alias("stage")).checkpoint()
    rows = saved.join(current.select("run_id").distinct(), "run_id").dropDuplicates(["run_id"]).collect()
    if not rows:
        return current.select("*", F.lit(0).cast("long").alias("scored_rows"), *[F.lit(None).cast("double").alias(c) for c in ("weighted_f1", "auroc")])
    margins = margins_function([read_saved_row(r) for r in rows])
    scored = readings.where("STATUS is not null").select("STATUS", F.posexplode(margins(channel_struct())).alias("model", "margin"))
    runs = F.array(*[F.struct(F.lit(r["run_id"]).alias("run_id"), F.array(*[F.lit(n) for n in r["labels"]]).alias("labels")) for r in rows])
    counts = scored.groupBy("model", "STATUS", "margin").agg(F.count(F.lit(1)).alias("n")).select(
        F.get(runs, F.col("model")).alias("run"), "STATUS", "margin", "n").select("run.*", "STATUS", "margin", "n").checkpoint()

    forecast = F.get("labels", F.when(F.col("margin") > 0, 1).otherwise(0))
    cells = counts.groupBy("run_id", "STATUS", forecast.alias("forecast")).agg(F.sum("n").alias("n"))
    # Each count speaks for its true class and for its forecast one.
    sides = cells.select("run_id", F.inline(F.array(
        F.struct(F.col("STATUS").alias("class"), F.col("n").alias("true"), F.lit(0).cast("long").alias("guessed"), F.when(F.col("STATUS") == F.col("forecast"), F.col("n")).otherwise(0).alias("hits")),
        F.struct(F.col("forecast").alias("class"), F.lit(0).cast("long").alias("true"), F.col("n").alias("guessed"), F.lit(0).cast("long").alias("hits")))))
    classes = sides.groupBy("run_id", "class").agg(*[F.sum(c).alias(c) for c in ("true", "guessed", "hits")])
    f1 = classes.groupBy("run_id").agg(
        F.sum("true").alias("scored_rows"),
        (F.sum(F.col("true") * 2 * F.col("hits") / (F.col("true") + F.col("guessed"))) / F.sum("true")).alias("weighted_f1"))

    positive = F.col("STATUS") == F.get("labels", F.lit(1))
    split = counts.groupBy("run_id", "margin").agg(
        F.sum(F.when(positive, F.col("n")).otherwise(0)).alias("positives"), F.sum(F.when(positive, 0).otherwise(F.col("n"))).alias("negatives"))
    ranked = running_totals(split, "run_id", "margin", ["negatives"])
    won = F.col("positives") * (F.col("negatives_upto") - F.col("negatives") / 2)
    auroc = ranked.groupBy("run_id").agg(F.try_divide(F.sum(won), F.sum("positives").cast("double") * F.sum("negatives")).alias("auroc"))
    return current.join(f1, "run_id", "left").join(auroc, "run_id", "left").select(
        "name", "version", "run_id", "stage", F.coalesce("scored_rows", F.lit(0)).alias("scored_rows"), "weighted_f1", "auroc")


def distribution_drift(field: DataFrame, training: DataFrame, channels: list[str] = CHANNELS) -> DataFrame:
    """Per channel, the greatest distance between the two sides' distribution functions.

    Every value counts exactly.  Nulls and NaN are left out; a side without
    values makes the drift null.
    """
    def values(side: DataFrame, name: str) -> DataFrame:
        each = F.explode(F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).cast("double").alias("value")) for c in channels]))
        rows = side.select(each.alias("of")).select("of.*").where(F.col("value").isNotNull() & ~F.isnan("value"))
        return rows.groupBy("channel", "value").agg(F.count(F.lit(1)).alias(name))

    names = ["field_values", "training_values"]
    counts = values(field, names[0]).unionByName(values(training, names[1]), allowMissingColumns=True).groupBy("channel", "value").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    ranked = running_totals(counts, "channel", "value", names).checkpoint()
    totals = ranked.groupBy("channel").agg(*[F.sum(n).alias(f"{n}_total") for n in names])
    share = lambda n: F.try_divide(f"{n}_upto", f"{n}_total")
    drift = ranked.join(F.broadcast(totals), "channel").groupBy("channel").agg(
        *[F.first(f"{n}_total").alias(n) for n in names], F.max(F.abs(share(names[0]) - share(names[1]))).alias("drift"))
    every = field.sparkSession.createDataFrame([(c,) for c in channels], "channel string")
    return every.join(drift, "channel", "left").select("channel", *[F.coalesce(n, F.lit(0)).alias(n) for n in names], "drift")
