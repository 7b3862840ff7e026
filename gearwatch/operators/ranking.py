"""Global row numbers without a single-task window.

A window with no partition puts every row in one task.  Here the rows are
sorted by Spark's range-partitioned sort, numbered inside each partition,
and shifted by the row counts of the partitions before them (one number
per partition reaches the driver).  The sorted, numbered rows are
materialized once with ``checkpoint()`` in the session's checkpoint
folder, so the numbering cannot change between the count and the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearwatch.session import ensure_checkpoint_dir

_INDEX_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` plus ``name``: 1, 2, ... in the total ``order`` given."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    numbered = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_id", _INDEX_BITS)
    sizes = sorted((r["p"], r["n"]) for r in numbered.groupBy(part.alias("p")).count().withColumnRenamed("count", "n").collect())
    offsets, run = [], 0
    for p, n in sizes:
        offsets.append((p, run))
        run += n
    # One row per partition.
    offs = spark.createDataFrame(offsets, "p long, offset long")
    within = F.col("_id").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    out = numbered.withColumn("p", part).join(F.broadcast(offs), "p")
    return out.withColumn(name, (F.col("offset") + within + 1).cast("int")).drop("p", "offset", "_id")


def running_totals(df: DataFrame, key: str, order: str, sums: list[str]) -> DataFrame:
    """``df`` plus ``<column>_upto``: totals over the rows of one key up to and including this one.

    Rows of one key must differ in ``order``.  A key of any size is spread over
    value ranges, each totalled by a window of its own; what the ranges before
    it hold is one row per key and range.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(key, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(key, "_range").agg(*[F.sum(c).alias(f"_{c}") for c in sums]).select(
        key, "_range", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in sums])
    within = Window.partitionBy(key, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    found = ranged.select("*", *[F.sum(c).over(within).alias(f"{c}_upto") for c in sums]).join(before, [key, "_range"])
    return found.select(*df.columns, *[(F.col(f"{c}_upto") + F.col(f"_{c}")).alias(f"{c}_upto") for c in sums])


def group_medians(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group the number of values ``n`` and their ``median``: the least that at least half of them don't exceed.

    Approximate percentiles mark a narrow range around the middle.  Exact
    counts tell whether the median lies below, in or above it, and only the
    values there are sorted, so a group of any size is fine.  ``df`` is read
    three times and must hold no null or NaN values.
    """
    middle = df.groupBy(*keys).agg(F.percentile_approx(value, [0.499, 0.501], 5000).alias("_range"), F.count(F.lit(1)).alias("n"))
    part = F.when(F.col(value) < F.col("_range")[0], 0).when(F.col(value) <= F.col("_range")[1], 1).otherwise(2)
    dealt = df.select(*keys, value).join(middle, keys).select(*keys, value, "n", part.alias("_part"))
    sizes = dealt.groupBy(*keys, "n", "_part").agg(F.count(F.lit(1)).alias("_size"))
    upto = sizes.withColumn("_upto", F.sum("_size").over(Window.partitionBy(*keys).orderBy("_part")))
    holding = upto.where("2 * _upto >= n and 2 * (_upto - _size) < n").select(*keys, "_part", (F.col("_upto") - F.col("_size")).alias("_before"))
    inside = dealt.join(holding, [*keys, "_part"]).groupBy(*keys, "n", "_before", value).agg(F.count(F.lit(1)).alias("_size"))
    ranked = inside.withColumn("_upto", F.col("_before") + F.sum("_size").over(Window.partitionBy(*keys).orderBy(value)))
    return ranked.where("2 * _upto >= n").groupBy(*keys, "n").agg(F.min(value).alias("median"))
