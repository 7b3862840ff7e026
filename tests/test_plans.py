"""Plan shapes that matter at scale: pruning, pushdown, broadcast joins, single parse."""

from pyspark.sql import functions as F

from gearwatch.operators.changes import VersionedTable
from gearwatch.plans import exploration, readings
from gearwatch.schemas import GOLD_SCHEMA


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_check_query_prunes_columns_and_broadcasts_status(spark, sf_small):
    plan = _plan(readings.gold_readings(spark, sf_small))
    assert "ReadSchema: struct<data:binary>" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count("from_json(") == 1


def test_versioned_reads_push_filters_into_the_change_scan(spark, sf_small, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "gold"))
    table.create(GOLD_SCHEMA)
    table.append(readings.gold_batch(spark, sf_small))
    table.delete(F.col("ID") == 17)
    plan = _plan(table.read().where(F.col("ID") == 1002).select("ID", "STATUS"))
    assert "EqualTo(ID,1002.0)" in plan
    assert "ReadSchema: struct<ID:double,STATUS:string,_row_version:bigint,_row_id:bigint,_op:string>" in plan
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_missing_readings_never_shuffles_gold(spark, sf_small):
    plan = _plan(readings.missing_readings(spark, sf_small))
    assert "SortMergeJoin" not in plan
    assert "LeftSemi" in plan and "LeftAnti" in plan


def test_aggregates_combine_map_side_before_shuffling(spark, sf_small):
    density = _plan(exploration.sensor_pair_density(spark, sf_small))
    assert "partial_count(1)" in density
    profile = _plan(exploration.profile_numeric_approx(spark, sf_small))
    assert "partial_percentile_approx" in profile and "partial_approx_count_distinct" in profile
    per_turbine = _plan(readings.unknown_status_turbines(spark, sf_small))
    assert per_turbine.index("partial_count(1)") > per_turbine.index("Exchange hashpartitioning(ID")
