"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.llm import fertility, jaccard_join, neighbours, packing, secrets
from gearwatch.session import ensure_checkpoint_dir, new_run_dir, read_input


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the trained classifier rejects."""
    return neighbours.keep_good(docs, neighbours.train_quality(spark, sf_dir))


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality rules reject."""
    return fertility.keep_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, with the smallest id, of each group with a similarity of 0.8 or more over 5-word shingles.

    Rows are told apart by a stored number, since ids may be missing or shared by different texts.
    """
    ensure_checkpoint_dir(spark)
    numbered = docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    groups = jaccard_join.similar_documents(numbered.select(F.col("_row").alias("doc_id"), "text"), width=5, percent=80)
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(numbered.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select(F.col("first._row").alias("_row"))
    return numbered.join(kept, "_row", "left_semi").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts and bring their lengths up to date."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 4,096."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_well_formed),
    ("near duplicates", keep_one_of_each_group),
    ("secret scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents; each stage's table stays in the shared folder."""
    docs, folder = read_input(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
