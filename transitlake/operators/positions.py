"""Aggregates over clean position reports.

All of them are hash aggregates with a map-side partial step, so a busy line
or a hot cell is pre-aggregated inside each task before the shuffle.  Exact
distinct counts are planned by Spark as a first shuffle on (group, vehicle)
and a second on the group, which spreads a hot group over many tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import hour_start, snap_to_grid, wall_seconds

GRID_CELL_DEG = 0.01


def with_day(df: DataFrame, ts: str = "timestamp", name: str = "dia") -> DataFrame:
    """Add the calendar date of a report."""
    return df.withColumn(name, F.to_date(F.col(ts)))


def has_vehicle():
    """Report names a vehicle (non-NULL and not empty)."""
    return F.col("veiculo").isNotNull() & (F.col("veiculo") != "")


def active_vehicles(clean: DataFrame) -> DataFrame:
    """Distinct vehicles per day and line; one report makes a vehicle active, NULL keys form groups."""
    return (
        clean.groupBy(F.to_date("timestamp").alias("dia"), F.col("linha"))
        .agg(F.count_distinct("veiculo").alias("veiculos_ativos"))
    )


def grid_keys(clean: DataFrame, cell: float = GRID_CELL_DEG) -> DataFrame:
    """Hour bucket and grid cell of every report (keeps ``veiculo``)."""
    return clean.select(
        hour_start("timestamp").alias("hora"),
        snap_to_grid("lat", cell).alias("grid_lat"),
        snap_to_grid("lon", cell).alias("grid_lon"),
        F.col("veiculo"),
    )


def density_grid(clean: DataFrame, cell: float = GRID_CELL_DEG) -> DataFrame:
    """Reports and distinct vehicles per clock hour and grid cell, over all lines; empty cells are absent."""
    return (
        grid_keys(clean, cell)
        .groupBy("hora", "grid_lat", "grid_lon")
        .agg(F.count(F.lit(1)).alias("pontos"), F.count_distinct("veiculo").alias("veiculos_distintos"))
    )


def heat_points(grid: DataFrame) -> DataFrame:
    """Map points (cell corner and report count), one per grid row; hours are not summed."""
    return grid.select("grid_lat", "grid_lon", "pontos")


def ntz_literal(value: str | _dt.datetime):
    """A TIMESTAMP_NTZ literal from wall-clock text or a naive datetime (no time zone involved)."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def grid_at_hour(grid: DataFrame, hour: str | _dt.datetime) -> DataFrame:
    """Grid rows of one clock hour; the filter is pushed below the aggregate by the optimizer."""
    return grid.where(F.col("hora") == ntz_literal(hour))


def fleet_per_line(clean: DataFrame) -> DataFrame:
    """Distinct vehicles per line over all days."""
    return clean.groupBy("linha").agg(F.count_distinct("veiculo").alias("veiculos"))


def line_hour_speed(clean: DataFrame) -> DataFrame:
    """Mean reported speed per line and hour of day, overall and over moving reports only."""
    speed = F.col("velocidade_kmh")
    return (
        clean.where(F.col("timestamp").isNotNull() & F.col("linha").isNotNull() & speed.isNotNull())
        .groupBy(F.col("linha"), F.hour("timestamp").alias("hora"))
        .agg(
            F.count(F.lit(1)).alias("relatos"),
            F.avg(speed).alias("velocidade_media"),
            F.avg(F.when(speed > 0, speed)).alias("moving_media"),
        )
    )


def vehicle_daily_speed(clean: DataFrame) -> DataFrame:
    """Reports, mean and top speed per vehicle and day."""
    speed = F.col("velocidade_kmh")
    return (
        clean.where(F.col("timestamp").isNotNull() & has_vehicle())
        .groupBy(F.col("veiculo"), F.to_date("timestamp").alias("dia"))
        .agg(
            F.count(F.lit(1)).alias("relatos"),
            F.count(speed).alias("com_velocidade"),
            F.avg(speed).alias("velocidade_media"),
            F.max(speed).alias("velocidade_max"),
            F.count_if(speed == 0).alias("parado"),
        )
    )


def grid_hotspots_topk(grid: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest cells of every hour.

    The rank filter lets Spark insert a per-task group limit before the
    shuffle, so each task ships at most ``k`` rows per hour.  Cells with a
    NULL key rank after every other cell and are dropped after the window; a
    filter on them up front would be pushed into the scan, where it re-runs
    the decoding of time and position for every report.
    """
    keyed = F.col("hora").isNotNull() & F.col("grid_lat").isNotNull() & F.col("grid_lon").isNotNull()
    order = Window.partitionBy("hora").orderBy(
        F.desc("_keyed"), F.desc("pontos"), F.desc("veiculos_distintos"), F.asc("grid_lat"), F.asc("grid_lon")
    )
    return (
        grid.withColumn("_keyed", keyed)
        .withColumn("posicao", F.row_number().over(order))
        .where((F.col("posicao") <= k) & F.col("_keyed"))
        .select("hora", "posicao", "grid_lat", "grid_lon", "pontos", "veiculos_distintos")
    )


def grid_neighbourhood_density(grid: DataFrame, cell: float = GRID_CELL_DEG) -> DataFrame:
    """Reports in each occupied cell plus its eight neighbours, per hour.

    Each cell sends its count to the nine cells around it (itself flagged),
    and one aggregate per target cell sums the contributions; targets that
    received their own flagged row are the occupied cells.  No join and no
    pairwise comparison of cells, and the grid is computed once.

    Cells with a NULL key are never flagged, so every group they reach is
    dropped after the aggregate.  Dropping them with a filter up front would
    be pushed below the grid aggregate into the scan, where it re-evaluates
    the decoding of time and position for every report.
    """
    scale = round(1.0 / cell)
    keyed = F.col("hora").isNotNull() & F.col("grid_lat").isNotNull() & F.col("grid_lon").isNotNull()
    cells = grid.select(
        "hora", "grid_lat", "grid_lon", "pontos", keyed.alias("keyed"),
        F.round(F.col("grid_lat") * scale).cast("long").alias("ci"),
        F.round(F.col("grid_lon") * scale).cast("long").alias("cj"),
    )
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    spread = (
        cells.select("*", F.explode(offsets).alias("di"))
        .select("*", F.explode(offsets).alias("dj"))
        .select(
            "hora", "pontos",
            (F.col("ci") + F.col("di")).alias("ti"),
            (F.col("cj") + F.col("dj")).alias("tj"),
            ((F.col("di") == 0) & (F.col("dj") == 0) & F.col("keyed")).alias("own"),
            "grid_lat", "grid_lon",
        )
    )
    own = F.col("own")
    return (
        spread.groupBy("hora", "ti", "tj")
        .agg(
            F.max(F.when(own, F.col("grid_lat"))).alias("grid_lat"),
            F.max(F.when(own, F.col("grid_lon"))).alias("grid_lon"),
            F.max(F.when(own, F.col("pontos"))).alias("pontos"),
            F.sum("pontos").alias("vizinhanca"),
            F.max(own.cast("int")).alias("_occupied"),
        )
        .where(F.col("_occupied") == 1)
        .select("hora", "grid_lat", "grid_lon", "pontos", "vizinhanca")
    )


def report_lag_seconds(fetched_at: str = "fetched_at", ts: str = "timestamp"):
    """Landing time minus report time in seconds, the report's wall clock read as UTC."""
    return F.unix_timestamp(F.col(fetched_at)) - wall_seconds(ts)


def snapshot_freshness(clean: DataFrame) -> DataFrame:
    """Per snapshot: records, distinct records, parsed reports and their lag against landing time.

    ``clean`` is the clean position table carrying ``snapshot_id``,
    ``record_id`` and ``fetched_at``.
    """
    lag = report_lag_seconds()
    parsed = F.col("timestamp").isNotNull()
    return (
        clean.groupBy("snapshot_id")
        .agg(
            F.min("fetched_at").alias("fetched_at"),
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("record_id").alias("distinct_records"),
            F.count_if(parsed).alias("parsed"),
            F.min(lag).alias("min_lag_s"),
            F.max(lag).alias("max_lag_s"),
            F.count_if(lag > 600).alias("stale"),
            F.count_if(lag < 0).alias("ahead"),
        )
    )


# Lag bands of late reports: (label, lower bound in seconds, inclusive); the
# first band has no lower bound.
LAG_BANDS = (
    ("ahead", None),
    ("0-60s", 0),
    ("60-600s", 60),
    ("10-60min", 600),
    ("1-6h", 3600),
    (">6h", 21600),
)


def late_report_profile(clean: DataFrame) -> DataFrame:
    """Reports per report day and lag band, for choosing lateness limits."""
    lag = report_lag_seconds()
    band = None
    for label, lower in reversed(LAG_BANDS):
        if lower is None:
            band = band.otherwise(F.lit(label))
        elif band is None:
            band = F.when(lag >= lower, F.lit(label))
        else:
            band = band.when(lag >= lower, F.lit(label))
    return (
        clean.where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("dia"), band.alias("band"))
        .agg(F.count(F.lit(1)).alias("reports"))
    )


# Service area used to quarantine implausible fixes, in degrees.
SERVICE_AREA = {"lat": (-20.3, -19.5), "lon": (-44.3, -43.6)}


def quarantine_reason(area: dict = SERVICE_AREA):
    """First reason a clean report is unusable, or ``'usable'``."""
    lat, lon = F.col("lat"), F.col("lon")
    (lat_lo, lat_hi), (lon_lo, lon_hi) = area["lat"], area["lon"]
    return (
        F.when(F.col("timestamp").isNull(), F.lit("no_time"))
        .when(~has_vehicle(), F.lit("no_vehicle"))
        .when(lat.isNull() | lon.isNull(), F.lit("no_position"))
        .when((lat == 0) & (lon == 0), F.lit("no_fix"))
        .when(~lat.between(lat_lo, lat_hi) | ~lon.between(lon_lo, lon_hi), F.lit("out_of_area"))
        .when(F.col("velocidade_kmh").isNull(), F.lit("bad_speed"))
        .otherwise(F.lit("usable"))
    )


def tag_quarantine(clean: DataFrame, area: dict = SERVICE_AREA) -> DataFrame:
    """Clean reports with their quarantine reason (``'usable'`` when none applies)."""
    return clean.withColumn("reason", quarantine_reason(area))


def quarantine_counts(tagged: DataFrame) -> DataFrame:
    """Reports per day and reason, usable ones included."""
    return tagged.groupBy(F.to_date("timestamp").alias("dia"), F.col("reason")).agg(
        F.count(F.lit(1)).alias("linhas")
    )


def latest_vehicle_position(clean: DataFrame) -> DataFrame:
    """Last known report of every vehicle, by (timestamp, snapshot_id, record_id).

    A max over a struct is an ordinary aggregate with a partial step, so even a
    vehicle holding a large share of all rows is reduced inside each task.
    """
    latest = F.max(
        F.struct("timestamp", "snapshot_id", "record_id", "linha", "lat", "lon", "velocidade_kmh")
    ).alias("r")
    return (
        clean.where(F.col("timestamp").isNotNull() & has_vehicle())
        .groupBy("veiculo")
        .agg(latest)
        .select(
            "veiculo", "r.timestamp", "r.linha", "r.lat", "r.lon", "r.velocidade_kmh", "r.snapshot_id"
        )
    )
