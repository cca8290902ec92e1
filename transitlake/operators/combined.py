"""Jobs that combine the position feed with the trip log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import normal_line_code, vehicle_number
from transitlake.operators.graph import connected_components


def gps_fleet(clean_pos: DataFrame) -> DataFrame:
    """Distinct (dia, linha, vehicle number) seen on the position feed."""
    return (
        clean_pos.where(F.col("timestamp").isNotNull() & F.col("linha").isNotNull())
        .select(F.to_date("timestamp").alias("dia"), "linha", vehicle_number("veiculo").alias("v"))
        .where(F.col("v").isNotNull())
        .distinct()
    )


def trip_fleet(trips: DataFrame) -> DataFrame:
    """Distinct (dia, linha, vehicle number) that logged trips."""
    return (
        trips.where(F.col("viagem").isNotNull() & F.col("linha").isNotNull() & F.col("veiculo").isNotNull())
        .select(F.to_date("viagem").alias("dia"), "linha", F.col("veiculo").cast("long").alias("v"))
        .distinct()
    )


def gps_trip_fleet_match(clean_pos: DataFrame, clean_trips: DataFrame) -> DataFrame:
    """Per shared day and line: vehicles only on positions, only in trips, and in both.

    The two distinct vehicle sets meet in one full outer join and are counted per
    line; which days both sides share is then told from those few counts.
    """
    g, t = F.col("g").isNotNull(), F.col("t").isNotNull()
    counts = gps_fleet(clean_pos).withColumn("g", F.lit(True)).join(
        trip_fleet(clean_trips).withColumn("t", F.lit(True)), on=["dia", "linha", "v"], how="full_outer"
    ).groupBy("dia", "linha").agg(
        F.count_if(g & ~t).alias("so_gps"), F.count_if(t & ~g).alias("so_viagens"), F.count_if(g & t).alias("ambos"))
    day = Window.partitionBy("dia")
    on_both = (F.sum(F.col("so_gps") + F.col("ambos")).over(day) > 0) & (
        F.sum(F.col("so_viagens") + F.col("ambos")).over(day) > 0)
    return counts.withColumn("shared", on_both).where("shared").drop("shared")


def line_day_summary(clean_pos: DataFrame, trips: DataFrame) -> DataFrame:
    """Trip demand and position-feed activity per (dia, linha), full outer combination."""
    trip_side = (
        trips.where(F.col("viagem").isNotNull() & F.col("linha").isNotNull())
        .groupBy(F.to_date("viagem").alias("dia"), "linha")
        .agg(F.count(F.lit(1)).alias("viagens"), F.sum("total_usuarios").alias("total_usuarios"))
    )
    pos_side = (
        clean_pos.where(F.col("timestamp").isNotNull() & F.col("linha").isNotNull())
        .groupBy(F.to_date("timestamp").alias("dia"), "linha")
        .agg(
            F.count(F.lit(1)).alias("relatos"),
            F.count_distinct("veiculo").alias("veiculos_ativos"),
            F.avg("velocidade_kmh").alias("velocidade_media"),
        )
    )
    return trip_side.join(pos_side, on=["dia", "linha"], how="full_outer").select(
        "dia", "linha", "viagens", "total_usuarios", "relatos", "veiculos_ativos", "velocidade_media"
    )


def passengers_per_vehicle_day(summary: DataFrame) -> DataFrame:
    """Passengers per active GPS vehicle per line and day."""
    return summary.where(
        F.col("total_usuarios").isNotNull() & F.col("veiculos_ativos").isNotNull() & (F.col("veiculos_ativos") > 0)
    ).select(
        "dia", "linha", "total_usuarios", "veiculos_ativos",
        (F.col("total_usuarios") / F.col("veiculos_ativos")).alias("usuarios_por_veiculo"),
    )


def line_code_conflicts(clean_pos: DataFrame, clean_trips: DataFrame) -> DataFrame:
    """Raw spellings of line codes that share a normal form (spaces, case, leading zeros)."""
    pos = clean_pos.where(F.col("linha").isNotNull()).groupBy("linha").agg(F.count(F.lit(1)).alias("p"))
    trp = clean_trips.where(F.col("linha").isNotNull()).groupBy("linha").agg(F.count(F.lit(1)).alias("t"))
    spellings = pos.join(trp, on="linha", how="full_outer").select(
        normal_line_code("linha").alias("forma_normal"),
        "linha",
        F.coalesce("p", F.lit(0)).alias("linhas_posicoes"),
        F.coalesce("t", F.lit(0)).alias("linhas_viagens"),
    )
    spellings_per_form = F.count(F.lit(1)).over(Window.partitionBy("forma_normal"))
    return spellings.withColumn("_n", spellings_per_form).where(F.col("_n") >= 2).drop("_n")


def line_vehicle_links(clean_pos: DataFrame, trips: DataFrame) -> DataFrame:
    """Bipartite edges (linha, vehicle-day) from both feeds; no line pairs are materialised."""
    gps = gps_fleet(clean_pos).select("linha", "dia", "v")
    trip = trip_fleet(trips).select("linha", "dia", "v")
    return gps.unionByName(trip).distinct().select("linha", F.struct("v", "dia").alias("vd"))


def line_components(lines: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components of lines linked through shared vehicle-days, named by their smallest line.

    The lines of a vehicle-day are each linked to the smallest of them, so no pairs are made.
    """
    smallest = edges.groupBy("vd").agg(F.min("linha").alias("b"))
    links = edges.join(smallest, "vd").select(F.col("linha").alias("a"), "b").distinct()
    groups = connected_components(links)
    labels = lines.join(groups, F.col("linha") == F.col("node"), "left").select(
        "linha", F.coalesce("component", "linha").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("tamanho"))
    return labels.join(sizes, "label").select(
        "linha", F.col("label").alias("componente"), "tamanho"
    )


def line_vehicle_components(clean_pos: DataFrame, trips: DataFrame) -> DataFrame:
    """Lines grouped into networks linked by a vehicle serving both on one day."""
    lines = (
        clean_pos.select("linha").unionByName(trips.select("linha"))
        .where(F.col("linha").isNotNull())
        .distinct()
    )
    return line_components(lines, line_vehicle_links(clean_pos, trips))
