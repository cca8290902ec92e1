"""Scans of the raw input tables stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSITION_RECORDS = "position_records"
POSITION_RESPONSES = "position_responses"
TRIP_LOG_RAW = "trip_log_raw"
TRIP_PERIODS = "trip_periods"
PILOT_POSITIONS = "pilot_positions"
PILOT_TRIP_LOG = "pilot_trip_log"
LINE_ROUTES = "line_routes"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw input table; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def position_records(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, POSITION_RECORDS)


def position_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, POSITION_RESPONSES)


def trip_log_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, TRIP_LOG_RAW)


def trip_periods(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, TRIP_PERIODS)


def pilot_positions(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, PILOT_POSITIONS)


def pilot_trip_log(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, PILOT_TRIP_LOG)


def line_routes(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, LINE_ROUTES)
