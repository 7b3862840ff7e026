"""Labelled documents to learn from, with every fourth or so id held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.session import read_input


def held_out(doc_id="doc_id", folds: int = 4) -> Column:
    """Whether a document belongs to the fold that nothing is learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 2, F.lit(False))


def labelled_texts(spark: SparkSession, folder: str, label: str, most: int) -> DataFrame:
    """At most ``most`` labelled texts outside the held-out fold: doc_id, text, label.

    The sample takes labels in the order of their ids' hashes, so it is the
    same on every run.  Its ids are few enough to send to every task.
    """
    labels = (read_input(spark, folder, "labels").where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return read_input(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(labels), "doc_id")
