"""When vehicles served the stops of their lines, and what follows from it: runs, a check of the trip log, travel times.

A track is what one vehicle reported on one line without a long silence.  Reports are put in order per
vehicle, line and clock hour (see ``tracks``), so neither a busy vehicle nor a busy line lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import clock_minutes, haversine_m, normal_line_code, strict_clock, vehicle_number, wall_seconds
from transitlake.operators.cleaning import decoded_once
from transitlake.operators.joins import broadcast_if_small
from transitlake.operators.positions import has_vehicle
from transitlake.operators.tracks import previous_report, running_count, stored_sequences, with_bucket_key
from transitlake.storage import scratch_table

AT_STOP_M = 100.0
SILENCE_S = 600
MATCH_S = 300
FIRST_DEPARTURE = "07:00"


def known_stops(routes: DataFrame) -> DataFrame:
    """(linha, stops): the stops of each line in order, without those that have a NULL field."""
    complete = F.filter("stops", lambda s: s.stop_id.isNotNull() & s.lat.isNotNull() & s.lon.isNotNull())
    return routes.select("linha", complete.alias("stops"))


def _nearby(stop: Column) -> Column:
    """Whether the report is at the stop; latitudes are compared first, which rules out most stops."""
    close = F.abs(stop.lat - F.col("lat")) <= AT_STOP_M / 100_000
    return close & (haversine_m(F.col("lat"), F.col("lon"), stop.lat, stop.lon) <= AT_STOP_M)


def reported_moments(clean: DataFrame) -> DataFrame:
    """One position per vehicle, line and moment: of several the one with the smallest latitude, then longitude."""
    return (
        decoded_once(clean).where(F.col("linha").isNotNull() & F.col("timestamp").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull() & has_vehicle())
        .groupBy("veiculo", normal_line_code("linha").alias("linha"), "timestamp").agg(F.min(F.struct("lat", "lon")).alias("p"))
        .select("veiculo", "linha", "timestamp", "p.lat", "p.lon")
    )


def stop_visits(clean: DataFrame, routes: DataFrame) -> DataFrame:
    """Every visit of a vehicle to a stop of its line, with its track: successive reports that are all at the stop."""
    at = reported_moments(clean).join(broadcast_if_small(known_stops(routes)), "linha").select(
        F.struct("veiculo", "linha").alias("serie"), "timestamp",
        F.array_distinct(F.transform(F.filter("stops", _nearby), lambda s: s.stop_id)).alias("paradas"))
    linked = previous_report(stored_sequences(with_bucket_key(at), "serie"), "serie", ["timestamp"], ["timestamp", "paradas"])
    silence = wall_seconds("timestamp") - wall_seconds("prev_timestamp")
    linked = linked.withColumn("nova", F.col("prev_timestamp").isNull() | (silence > SILENCE_S))
    tracked = running_count(linked, "serie", ["timestamp"], "nova", "trajeto")
    begins = F.col("nova") | ~F.array_contains("prev_paradas", F.col("parada"))
    served = tracked.withColumn("parada", F.explode("paradas")).select(
        F.struct("serie", "parada").alias("local"), "timestamp", "_bucket", "trajeto", begins.alias("comeca"))
    numbered = running_count(stored_sequences(served, "local"), "local", ["timestamp"], "comeca", "visita")
    return numbered.groupBy("local", "trajeto", "visita").agg(
        F.min("timestamp").alias("chegada"), F.max("timestamp").alias("saida"), F.count("*").alias("relatos")
    ).select("local.serie.veiculo", "local.serie.linha", "local.parada", "chegada", "saida", "relatos", "trajeto")


def line_runs(visits: DataFrame, routes: DataFrame) -> DataFrame:
    """Runs of a vehicle from one end of its line to the other: (veiculo, linha, trajeto, inicio, fim)."""
    ends = known_stops(routes).where(F.size("stops") > 0).select(
        "linha", F.explode(F.array_distinct(F.array(F.get("stops", F.lit(0)).stop_id, F.element_at("stops", -1).stop_id))).alias("parada"))
    order = Window.partitionBy("veiculo", "linha", "trajeto").orderBy("chegada", "saida", "parada")
    at_ends = visits.join(broadcast_if_small(ends), ["linha", "parada"]).withColumns(
        {"de": F.lag("parada").over(order), "inicio": F.lag("saida").over(order)})
    return at_ends.where(F.col("de") != F.col("parada")).select("veiculo", "linha", "trajeto", "inicio", F.col("chegada").alias("fim"))


def _confirmed(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Distinct (veiculo, linha, inicio) of ``rows``, and whether ``others`` has one that starts at nearly the same time."""
    slot = F.floor(wall_seconds("inicio") / MATCH_S)
    near = rows.withColumn("faixa", F.explode(F.array(slot - 1, slot, slot + 1))).join(
        others.select("veiculo", "linha", slot.alias("faixa"), F.col("inicio").alias("outro")).distinct(), ["veiculo", "linha", "faixa"], "left")
    close = F.abs(wall_seconds("inicio") - wall_seconds("outro")) <= MATCH_S
    return near.groupBy("veiculo", "linha", "inicio").agg(F.coalesce(F.max(close), F.lit(False)).alias("confere"))


def trip_audit(runs: DataFrame, trips: DataFrame) -> DataFrame:
    """Logged trips ('viagem') and driven runs ('percurso'), each with whether the other side confirms it.

    Only trips of days on which a run starts are checked.  Vehicles that aren't numbers can't be in the trip log.
    """
    driven = runs.select(vehicle_number("veiculo").alias("veiculo"), "linha", "inicio").where("veiculo is not null").distinct()
    days = runs.select(F.to_date("inicio").alias("dia")).distinct()
    logged = trips.where(F.col("linha").isNotNull() & F.col("viagem").isNotNull() & F.col("veiculo").isNotNull() & strict_clock("saida")).select(
        F.col("veiculo").cast("long").alias("veiculo"), normal_line_code("linha").alias("linha"), F.to_date("viagem").alias("dia"),
        (F.col("viagem") + F.make_dt_interval(mins=clock_minutes("saida"))).alias("inicio"))
    logged = logged.join(broadcast_if_small(days), "dia", "left_semi").drop("dia").distinct()
    return _confirmed(logged, driven).select(F.lit("viagem").alias("tipo"), "*").union(
        _confirmed(driven, logged).select(F.lit("percurso").alias("tipo"), "*"))


def travel_matrix(visits: DataFrame, start: str = FIRST_DEPARTURE) -> DataFrame:
    """Earliest arrival at every stop that a passenger can reach from every other, per day, leaving at ``start``.

    Each round lets everybody who reached a stop earlier than before board what leaves there later, and ride to
    all further stops of the track.  Only improvements go into the next round, which ends when there are none.
    A vehicle matters to a passenger only from the first stop at which they can board it, and visits that end
    before ``start`` matter to nobody.
    """
    dia = F.to_date("chegada")
    moment = F.to_timestamp_ntz(F.concat(F.col("dia").cast("string"), F.lit(f" {start}:00")))
    rides = scratch_table(visits.where(dia == F.to_date("saida")).select(
        dia.alias("dia"), F.struct("veiculo", "linha", "trajeto").alias("carro"), "parada", "chegada", "saida"
    ).where(F.col("saida") >= moment), "rides")
    reached = rides.select("dia", F.col("parada").alias("origem"), "parada", moment.alias("hora")).distinct()
    best = improved = scratch_table(reached, "reached")
    boards, leaves = rides.select("dia", "carro", "parada", "saida"), rides.select("dia", "carro", F.col("parada").alias("destino"), "chegada")
    while not improved.isEmpty():
        boarded = improved.join(boards, ["dia", "parada"]).where("saida >= hora").groupBy("dia", "origem", "carro").agg(F.min("saida").alias("embarque"))
        arrived = boarded.join(leaves, ["dia", "carro"]).where("chegada > embarque").groupBy(
            "dia", "origem", F.col("destino").alias("parada")).agg(F.min("chegada").alias("nova"))
        after = scratch_table(best.join(arrived, ["dia", "origem", "parada"], "full").select(
            "dia", "origem", "parada", F.least("hora", "nova").alias("hora"), (F.col("hora").isNull() | (F.col("nova") < F.col("hora"))).alias("melhor")), "reached")
        best, improved = after.drop("melhor"), after.where("melhor").drop("melhor")
    return best.where("origem <> parada").select("dia", "origem", F.col("parada").alias("destino"), F.col("hora").alias("chegada"))
