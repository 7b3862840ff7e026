"""Daily upkeep reports over the record stream: vibration, delays and repeated deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gearwatch.functions.dates import utc_date
from gearwatch.operators.comparison import distribution_drift
from gearwatch.operators.ranking import group_medians, running_totals
from gearwatch.operators.refine import parse_once, to_bronze, to_silver
from gearwatch.plans.readings import distinct_readings
from gearwatch.schemas import CHANNELS, SILVER_SCHEMA
from gearwatch.session import ensure_checkpoint_dir, read_input

RECORD_KEY = ("shardId", "sequenceNumber")
ARRIVAL = "approximateArrivalTimestamp"
LATE_SECONDS = 3600


def turbine_daily_vibration(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and peak of every channel per turbine and UTC day, and the days until the next reported damage.

    Equal readings count once.  Readings without a time or with a NaN turbine are left out.
    """
    readings = distinct_readings(spark, folder).where("TIMESTAMP is not null")
    measures = [F.count(F.lit(1)).alias("readings")]
    for channel in CHANNELS:
        value = F.when(~F.isnan(channel), F.col(channel))
        measures += [F.avg(value).alias(f"{channel}_mean"), F.max(F.abs(value)).alias(f"{channel}_peak")]
    daily = readings.groupBy("ID", utc_date(F.col("TIMESTAMP")).alias("day")).agg(*measures)
    damage = read_input(spark, folder, "damage_reports").groupBy(F.col("ID").cast("double").alias("ID")).agg(
        F.collect_set(utc_date(F.col("reported_at"))).alias("_damage"))
    following = F.array_min(F.filter("_damage", lambda date: date >= F.col("day")))
    return daily.join(damage, "ID", "left").withColumn("days_to_damage", F.datediff(following, "day")).drop("_damage")


def late_readings(spark: SparkSession, folder: str, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per turbine, how many readings arrived late, and the 99th percentile and maximum of their delays in seconds.

    The percentile is exact.  Delays are counted by value; whole seconds are
    ranked first and then only the delays within the second that holds it, so
    a turbine with very many readings needs no large group.
    """
    ensure_checkpoint_dir(spark)
    carried = (*RECORD_KEY, ARRIVAL)
    silver = to_silver(to_bronze(read_input(spark, folder, "turbine_records"), carry=carried), carry=carried)
    timed = silver.where(~F.isnan("ID") & (F.year(utc_date(F.col("TIMESTAMP"))) != 1970)).select(
        "ID", *RECORD_KEY, (F.unix_micros(ARRIVAL) - F.unix_micros("TIMESTAMP")).alias("delay"))
    delays = timed.dropDuplicates(list(RECORD_KEY)).groupBy("ID", "delay").agg(F.count(F.lit(1)).alias("n"))
    delays = delays.withColumn("second", F.floor(F.col("delay") / 1_000_000)).checkpoint()
    totals = delays.groupBy("ID").agg(
        F.sum("n").alias("readings"),
        F.sum(F.when(F.col("delay") >= late_seconds * 1_000_000, F.col("n")).otherwise(0)).alias("late_readings"),
        (F.max("delay") / 1_000_000).alias("delay_max"))
    reached = lambda count: 100 * count >= 99 * F.col("readings")
    seconds = delays.groupBy("ID", "second").agg(F.sum("n").alias("n")).withColumn(
        "upto", F.sum("n").over(Window.partitionBy("ID").orderBy("second")))
    holding = seconds.join(totals, "ID").where(reached(F.col("upto")) & ~reached(F.col("upto") - F.col("n")))
    within = delays.join(holding.select("ID", "second", "readings", (F.col("upto") - F.col("n")).alias("before")), ["ID", "second"])
    ranked = within.withColumn("upto", F.col("before") + F.sum("n").over(Window.partitionBy("ID", "second").orderBy("delay")))
    percentile = ranked.where(reached(F.col("upto"))).groupBy("ID").agg((F.min("delay") / 1_000_000).alias("delay_p99"))
    return totals.join(percentile, "ID").select("ID", "readings", "late_readings", "delay_p99", "delay_max")


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per turbine, records the stream delivered again and payloads the device sent again.

    Records without a turbine count under null, where equal payloads say nothing about re-sending.
    """
    carried = (*RECORD_KEY, ARRIVAL, "data")
    parsed = parse_once(to_bronze(read_input(spark, folder, "turbine_records"), carry=carried), SILVER_SCHEMA, keep=carried)
    turbine = F.col("_payload.ID")
    deliveries = parsed.select(F.when(~F.isnan(turbine), turbine).alias("ID"), F.sha2("data", 256).alias("payload"), *RECORD_KEY, ARRIVAL)
    records = deliveries.groupBy("ID", "payload", *RECORD_KEY).agg(F.count(F.lit(1)).alias("deliveries"), F.min(ARRIVAL).alias("arrival"))
    payloads = records.groupBy("ID", "payload").agg(
        F.sum("deliveries").alias("deliveries"), F.count(F.lit(1)).alias("records"),
        (F.unix_micros(F.max("arrival")) - F.unix_micros(F.min("arrival"))).alias("span"))
    known = F.col("ID").isNotNull()
    return payloads.groupBy("ID").agg(
        F.sum("deliveries").alias("deliveries"), F.sum("records").alias("records"),
        (F.sum("deliveries") - F.sum("records")).alias("repeated_deliveries"),
        (F.sum("records") - F.count(F.lit(1))).alias("resent_records"),
        (F.max(F.when(F.col("records") > 1, F.col("span"))) / 1_000_000).alias("resend_span"),
    ).withColumns({c: F.when(known, F.col(c)) for c in ("resent_records", "resend_span")})


def turbine_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Spells of more than 24 hours without a reading; one that still lasts has no end.

    Two readings of one UTC day are never that far apart, so each day's first
    and last reading suffice and a turbine's window holds one row per day.
    """
    ensure_checkpoint_dir(spark)
    silver = to_silver(to_bronze(read_input(spark, folder, "turbine_records")))
    day = utc_date(F.col("TIMESTAMP"))
    days = silver.where(~F.isnan("ID") & (F.year(day) != 1970)).groupBy("ID", day.alias("day")).agg(
        F.min("TIMESTAMP").alias("first"), F.max("TIMESTAMP").alias("last")).checkpoint()
    latest = days.agg(F.unix_micros(F.max("last"))).first()[0]
    spells = days.select("ID", F.col("last").alias("silent_from"),
                         F.lead("first").over(Window.partitionBy("ID").orderBy("day")).alias("silent_until"))
    end = F.coalesce(F.unix_micros("silent_until"), F.lit(latest))
    return spells.withColumn("hours", (end - F.unix_micros("silent_from")) / 3_600_000_000).where("hours > 24")


def sensor_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each channel's field readings have moved from the training data, from 0 (not at all) to 1."""
    return distribution_drift(distinct_readings(spark, folder), read_input(spark, folder, "turbine_ml_drop"))


def vibration_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """How much stronger each turbine vibrates than the fleet does at the same rotor speed, per channel.

    A value's excess is its size over the fleet's median size in the same
    channel and whole-number speed band.  Turbines are ranked by their median
    excess; it takes no labels and no model, so it also shows damage that the
    classifier never learned.
    """
    ensure_checkpoint_dir(spark)
    readings = distinct_readings(spark, folder).where("SPEED is not null and not isnan(SPEED)")
    # Doubles from 2**53 on are whole and may not fit a long.
    band = F.when(F.abs("SPEED") < 2.0**53, F.floor("SPEED").cast("double")).otherwise(F.col("SPEED"))
    values = readings.select("ID", band.alias("band"), *CHANNELS).unpivot(["ID", "band"], CHANNELS, "channel", "value")
    strengths = values.where("value is not null and not isnan(value)").select("ID", "band", "channel", F.abs("value").alias("strength")).checkpoint()
    usual = group_medians(strengths, ["channel", "band"], "strength").where("median > 0").drop("n")
    excesses = strengths.join(usual, ["channel", "band"]).select("ID", "channel", (F.col("strength") / F.col("median")).alias("excess")).checkpoint()
    turbines = group_medians(excesses, ["ID", "channel"], "excess").select(
        "ID", "channel", F.col("n").alias("channel_values"), F.col("median").alias("excess")).checkpoint()
    places = turbines.groupBy("channel", (-F.col("excess")).alias("below")).agg(F.count(F.lit(1)).alias("n"))
    ranks = running_totals(places, "channel", "below", ["n"]).select(
        "channel", (-F.col("below")).alias("excess"), (F.col("n_upto") - F.col("n") + 1).alias("outlier_rank"))
    return turbines.join(ranks, ["channel", "excess"]).select("ID", "channel", "channel_values", "excess", "outlier_rank")
