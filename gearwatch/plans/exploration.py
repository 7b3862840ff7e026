"""Profiles and sensor distributions of the labelled training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gearwatch.operators import profile
from gearwatch.session import read_input


def ml_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The labelled readings of the training file drop, as one table."""
    return read_input(spark, sf_dir, "turbine_ml_drop")


def profile_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.profile_numeric(ml_rows(spark, sf_dir))


def profile_numeric_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.profile_numeric(ml_rows(spark, sf_dir), exact=False)


def profile_categorical(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.profile_categorical(ml_rows(spark, sf_dir), "STATUS")


def sensor_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.sensor_histograms(ml_rows(spark, sf_dir))


def sensor_pair_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.sensor_pair_density(ml_rows(spark, sf_dir))


def sensor_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.sensor_correlation(ml_rows(spark, sf_dir))
