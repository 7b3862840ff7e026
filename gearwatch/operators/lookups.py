"""Checks and reports over silver, gold, status and the correction feed."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def reading_count(gold: DataFrame, turbine_id: float) -> DataFrame:
    """One row, ``readings``: gold rows of one turbine (0 when there are none)."""
    return gold.where(F.col("ID") == F.lit(turbine_id)).agg(F.count(F.lit(1)).alias("readings"))


def status_lookup(gold: DataFrame, turbine_id: float) -> DataFrame:
    """``ID`` and ``STATUS`` of every gold row of one turbine."""
    return gold.where(F.col("ID") == F.lit(turbine_id)).select("ID", "STATUS")


def missing_readings(fixes: DataFrame, gold: DataFrame, keys=("ID", "TIMESTAMP")) -> DataFrame:
    """Correction rows naming a reading gold does not have (plain equality).

    The correction feed is small next to gold, so gold is first semi-joined
    against the feed's keys; only the few matching keys meet the feed again.
    """
    keys = list(keys)
    wanted = fixes.select(*keys)
    for k in keys:
        wanted = wanted.where(F.col(k).isNotNull())
    wanted = wanted.distinct()
    present = gold.select(*keys).join(wanted, keys, "left_semi").distinct()
    return fixes.join(present, keys, "left_anti").select(*fixes.columns)


def unknown_status_turbines(silver: DataFrame, status: DataFrame) -> DataFrame:
    """Turbines that send readings but have no status row, with counts and span.

    Readings are aggregated per turbine first (map-side partial aggregation),
    so only one row per turbine reaches the anti-join.
    """
    per_turbine = silver.groupBy("ID").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("TIMESTAMP").alias("first_seen"),
        F.max("TIMESTAMP").alias("last_seen"),
    )
    known = status.where(F.col("ID").isNotNull()).select(F.col("ID").cast("double").alias("ID")).distinct()
    return per_turbine.join(known, "ID", "left_anti")


def conflicting_status_ids(status_drop: DataFrame) -> DataFrame:
    """Turbines with two or more status rows, their files and distinct statuses."""
    grouped = status_drop.where(F.col("ID").isNotNull()).groupBy("ID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file").alias("files"),
        F.array_sort(F.collect_set("STATUS")).alias("statuses"),
    )
    return grouped.where(F.col("rows") >= 2).select(
        F.col("ID").cast("int").alias("ID"),
        "rows",
        "files",
        "statuses",
        (F.size("statuses") > 1).alias("conflicting"),
    )


def database_tables(spark: SparkSession) -> DataFrame:
    """The active database's tables with their columns and row counts, one row each; temporary views are left out."""
    db = spark.catalog.currentDatabase()
    reports = []
    for table in spark.catalog.listTables(db):
        if table.isTemporary:
            continue
        rows = spark.read.table(f"{db}.{table.name}")
        names = F.array(*[F.lit(c) for c in rows.columns])
        reports.append(rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(db).alias("db"), F.lit(table.name.lower()).alias("table_name"), names.alias("column_names"), "row_count"))
    if not reports:
        return spark.createDataFrame([], "db string, table_name string, column_names array<string>, row_count bigint")
    return functools.reduce(DataFrame.union, reports)
