"""Corrections on the gold table: deletes, updates, merges, restores and history.

These jobs follow the life of a labelled table after a bad sender is found:
count a turbine's readings, delete them, look back at an earlier version,
merge the lost readings back, relabel a turbine, and apply a correction
feed.  Gold is a :class:`~gearwatch.operators.changes.VersionedTable`, so
every write is a numbered version that stays readable.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gearwatch.operators.changes import VersionedTable
from gearwatch.operators.refine import gold_from_records, select_gold, status_rows
from gearwatch.schemas import CHANNELS, DAMAGED, GOLD_SCHEMA
from gearwatch.session import new_run_dir, read_input, spread_small_input

# The scenario's first append takes the records that arrived before this instant.
FIRST_APPEND_BEFORE = datetime(2026, 6, 16, tzinfo=timezone.utc)
MERGE_KEYS = ["ID", "TIMESTAMP"]


def gold_batch(spark: SparkSession, sf_dir: str, arrived_before=None, arrived_from=None) -> DataFrame:
    """Gold rows computed in one batch from the record and status tables."""
    records = spread_small_input(read_input(spark, sf_dir, "turbine_records"))
    ts = F.col("approximateArrivalTimestamp")
    if arrived_before is not None:
        records = records.where(ts < F.lit(arrived_before))
    if arrived_from is not None:
        records = records.where(ts >= F.lit(arrived_from))
    status = status_rows(read_input(spark, sf_dir, "turbine_status_drop"))
    return gold_from_records(records, status)


def new_gold_table(spark: SparkSession, label: str) -> VersionedTable:
    table = VersionedTable(spark, new_run_dir(spark, label) + "/turbine_gold", "turbine_gold")
    table.create(GOLD_SCHEMA)
    return table


def run_fix_scenario(
    spark: SparkSession,
    sf_dir: str,
    table: VersionedTable | None = None,
    delete_id: float = 17,
    update_id: float = 1002,
    until: int = 5,
) -> VersionedTable:
    """The correction scenario, one version per write.

    0 create; 1 append the readings that arrived before the split instant;
    2 append the rest; 3 delete one turbine; 4 merge back, insert-only, the
    version-1 rows that version 3 lacks; 5 mark another turbine damaged.
    """
    table = table or new_gold_table(spark, "gold-fix-scenario")
    steps = [
        lambda: table.append(gold_batch(spark, sf_dir, arrived_before=FIRST_APPEND_BEFORE)),
        lambda: table.append(gold_batch(spark, sf_dir, arrived_from=FIRST_APPEND_BEFORE)),
        lambda: table.delete(F.col("ID") == F.lit(delete_id)),
        lambda: table.merge_insert(table.read(1), MERGE_KEYS),
        lambda: table.update({"STATUS": F.lit(DAMAGED)}, F.col("ID") == F.lit(update_id)),
    ]
    for step in steps[:until]:
        step()
    return table


def scenario_summary(table: VersionedTable) -> DataFrame:
    """One row per version: operation, rows after it, and rows it affected."""
    log = table.spark.read.schema("version long, operation string, rows_added long, rows_removed long, "
                                  "rows_inserted long, rows_updated long, rows_deleted long").json(table.log_glob)
    # The commit log holds one row per write, so this window is tiny.
    upto = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    affected = (
        F.when(F.col("operation").isin("APPEND", "MERGE"), F.col("rows_inserted") + F.col("rows_updated"))
        .when(F.col("operation") == "DELETE", F.col("rows_deleted"))
        .when(F.col("operation") == "UPDATE", F.col("rows_updated"))
        .otherwise(F.lit(0))
    )
    return log.select(
        "version",
        "operation",
        F.sum(F.col("rows_added") - F.col("rows_removed")).over(upto).alias("rows"),
        affected.cast("long").alias("affected"),
    )


def gold_fix_scenario(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the correction scenario and report each version."""
    return scenario_summary(run_fix_scenario(spark, sf_dir))


def gold_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold's history after the correction scenario, newest first."""
    return run_fix_scenario(spark, sf_dir).history()


def gold_as_of_version(spark: SparkSession, sf_dir: str, version: int = 1) -> DataFrame:
    """Gold as it was right after write ``version`` of the scenario."""
    return run_fix_scenario(spark, sf_dir).read(version)


def restore_deleted_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Version 4 of the scenario: version-1 rows merged back after the delete."""
    return run_fix_scenario(spark, sf_dir, until=4).read(4)


def _full_gold(spark: SparkSession, sf_dir: str, label: str) -> VersionedTable:
    table = new_gold_table(spark, label)
    table.append(gold_batch(spark, sf_dir))
    return table


def delete_turbine_rows(spark: SparkSession, sf_dir: str, turbine_id: float = 17) -> DataFrame:
    """Gold after deleting one turbine's readings as a new version."""
    table = _full_gold(spark, sf_dir, "gold-delete")
    table.delete(F.col("ID") == F.lit(turbine_id))
    return table.read()


def update_turbine_status(spark: SparkSession, sf_dir: str, turbine_id: float = 1002) -> DataFrame:
    """Gold after marking one turbine's readings damaged as a new version."""
    table = _full_gold(spark, sf_dir, "gold-update")
    table.update({"STATUS": F.lit(DAMAGED)}, F.col("ID") == F.lit(turbine_id))
    return table.read()


def merge_insert_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert-only merge of version 1 into gold after one turbine was deleted."""
    table = run_fix_scenario(spark, sf_dir, until=3)
    table.merge_insert(table.read(1), MERGE_KEYS)
    return table.read()


def merge_insert_null_safe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As :func:`merge_insert_missing`, with nulls matching nulls on the keys."""
    table = run_fix_scenario(spark, sf_dir, until=3)
    table.merge_insert(table.read(1), MERGE_KEYS, null_safe=True)
    return table.read()


def latest_fixes(fixes: DataFrame) -> DataFrame:
    """The one fix that applies per reading: latest ``issued_at``, then ``fix_id``.

    ``max_by`` over a struct aggregates map-side, so a reading with many
    fixes never gathers them in one place.
    """
    value_cols = CHANNELS + ["SPEED", "STATUS", "action", "fix_id", "issued_at"]
    best = fixes.groupBy(*MERGE_KEYS).agg(
        F.max_by(F.struct(*value_cols), F.struct("issued_at", "fix_id")).alias("fix")
    )
    return best.select(*MERGE_KEYS, *[F.col(f"fix.{c}").alias(c) for c in value_cols])


def merge_upsert_fixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the correction feed to gold in one merge and return the result."""
    table = _full_gold(spark, sf_dir, "gold-upsert")
    fixes = latest_fixes(read_input(spark, sf_dir, "reading_fixes"))
    table.merge(fixes, MERGE_KEYS, action_col="action", update_cols=CHANNELS + ["SPEED", "STATUS"])
    return select_gold(table.read())
