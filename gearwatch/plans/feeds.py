"""Downstream feeds of gold's appended rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gearwatch.plans.corrections import new_gold_table, run_fix_scenario
from gearwatch.session import new_run_dir
from gearwatch.streaming.feeds import start_appends_feed


def appends_only_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream gold's appended rows while the correction scenario rewrites gold.

    The feed keeps running through the delete, the merge and the update;
    its result is every appended row exactly once, with its values as
    appended.
    """
    gold = new_gold_table(spark, "appends-feed")
    root = new_run_dir(spark, "appends-feed")
    feed = start_appends_feed(gold, f"{root}/gold_appends", f"{root}/checkpoints/gold_appends")
    try:
        run_fix_scenario(spark, sf_dir, table=gold)
        feed.process_all()
    finally:
        feed.stop()
    return feed.read()
