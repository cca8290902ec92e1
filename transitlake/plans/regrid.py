"""Density grid stored by day, rebuilding only the days that new or late rows touch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions import hour_start
from transitlake.operators.joins import broadcast_if_small
from transitlake.operators.positions import density_grid
from transitlake.storage import write_by_date

DAY = "dia"


def grid_by_day(clean: DataFrame) -> DataFrame:
    """Hourly density grid with its partition column ``dia`` (date of ``hora``)."""
    return density_grid(clean).withColumn(DAY, F.to_date("hora"))


def write_grid_days(grid: DataFrame, path: str, replace_all: bool = False) -> None:
    """Write grid rows partitioned by day (a day of cells is bounded by geography); see ``write_by_date``."""
    write_by_date(grid, path, DAY, replace_all=replace_all)


def touched_days(changed: DataFrame) -> DataFrame:
    """Distinct grid days (date of the hour bucket) of newly landed clean rows."""
    return changed.select(F.to_date(hour_start("timestamp")).alias(DAY)).distinct()


def rebuild_days(spark: SparkSession, all_clean: DataFrame, changed: DataFrame, path: str) -> None:
    """Recompute the grid of every day touched by ``changed`` from all rows, and replace those days.

    The touched days, a few rows, are sent to every task (after a check of their size)
    and join the rows by a null-safe semi-join, so the reports aren't shuffled by day and the NULL-hour
    day is handled like any other; untouched day partitions keep their files.
    """
    days = broadcast_if_small(touched_days(changed))
    rows = all_clean.withColumn("_d", F.to_date(hour_start("timestamp")))
    affected = rows.join(days, rows["_d"].eqNullSafe(days[DAY]), "left_semi").drop("_d")
    write_grid_days(grid_by_day(affected), path)


def read_grid(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("hora", "grid_lat", "grid_lon", "pontos", "veiculos_distintos")
