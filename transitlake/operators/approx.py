"""Approximate aggregates: mergeable distinct-count sketches, quantiles and sampled previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.operators.positions import GRID_CELL_DEG, grid_keys

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14


def _sketch_input(col: str):
    """Sketch input that keeps '' as a value (the sketch ignores empty strings) and skips NULL."""
    return F.concat(F.lit("v"), F.col(col))


def active_vehicle_sketches(clean: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """HLL sketch of the vehicles of each (dia, linha); sketches merge across days with ``hll_union_agg``."""
    return clean.groupBy(F.to_date("timestamp").alias("dia"), F.col("linha")).agg(
        F.hll_sketch_agg(_sketch_input("veiculo"), lg_k).alias("sketch")
    )


def approx_active_vehicles(clean: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct active vehicles per day and line."""
    return active_vehicle_sketches(clean, lg_k).select(
        "dia", "linha", F.hll_sketch_estimate("sketch").cast("double").alias("veiculos_estimados")
    )


def merge_vehicle_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Estimate distinct vehicles over coarser groups by merging stored sketches (no input reread)."""
    return sketches.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias("veiculos_estimados")
    )


def approx_grid_distinct(clean: DataFrame, cell: float = GRID_CELL_DEG, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact reports and estimated distinct vehicles per hour and grid cell (one shuffle, no distinct rewrite)."""
    return (
        grid_keys(clean, cell)
        .groupBy("hora", "grid_lat", "grid_lon")
        .agg(
            F.count(F.lit(1)).alias("pontos"),
            F.hll_sketch_agg(_sketch_input("veiculo"), lg_k).alias("sketch"),
        )
        .select(
            "hora", "grid_lat", "grid_lon", "pontos",
            F.hll_sketch_estimate("sketch").cast("double").alias("veiculos_estimados"),
        )
    )


def passenger_quantiles(trips: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Trip count and approximate median and 90th percentile of passengers per trip, per line."""
    rows = trips.where(F.col("total_usuarios").isNotNull())
    q = F.percentile_approx("total_usuarios", [0.5, 0.9], accuracy)
    return rows.groupBy("linha").agg(F.count(F.lit(1)).alias("viagens"), q.alias("q")).select(
        "linha", "viagens", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90")
    )


def heavy_hitter_cells(clean: DataFrame, k: int = 20, cell: float = GRID_CELL_DEG) -> DataFrame:
    """The ``k`` grid cells with the most reports over all hours.

    Counts are pre-aggregated per task (the number of occupied cells is bounded
    by geography), then a per-task top-k feeds a final merge of at most ``k``
    rows per task; the counts returned are exact.
    """
    counts = (
        grid_keys(clean, cell)
        .where(F.col("grid_lat").isNotNull() & F.col("grid_lon").isNotNull())
        .groupBy("grid_lat", "grid_lon")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = counts.orderBy(F.desc("n"), "grid_lat", "grid_lon").limit(k)
    return top.select("grid_lat", "grid_lon", F.col("n").cast("double").alias("pontos_estimados"))


def sampled_density_estimate(raw: DataFrame, clean_fn, fraction: float = 0.01, seed: int = 17,
                             cell: float = GRID_CELL_DEG) -> DataFrame:
    """Hourly reports per cell estimated from a Bernoulli sample of the raw feed, scaled by 1 / fraction."""
    sample = raw.sample(withReplacement=False, fraction=fraction, seed=seed)
    return (
        grid_keys(clean_fn(sample), cell)
        .groupBy("hora", "grid_lat", "grid_lon")
        .agg((F.count(F.lit(1)) / F.lit(fraction)).alias("pontos_estimados"), F.count(F.lit(1)).alias("amostra"))
    )
