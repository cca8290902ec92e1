"""When a vehicle under way will reach the stops ahead, learned from earlier runs.

The time from one stop to another is its mean on the line, times how much slower or faster all lines run at
that hour of that kind of day.  A vehicle's delay so far was found to say little about the rest of its run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions import wall_seconds
from transitlake.operators.joins import broadcast_if_small

SLOT_S = 3600
UNKNOWN_S = 600.0  # time between two stops when nothing at all has been learned


def _slots(first: Column | str, last: Column | str) -> Column:
    return F.explode(F.sequence(F.floor(wall_seconds(first) / SLOT_S), F.floor(wall_seconds(last) / SLOT_S)))


def stop_pairs(visits: DataFrame, runs: DataFrame) -> DataFrame:
    """Every visit of a run with each later one of the run: (veiculo, linha, inicio, origem, momento, destino, chegada).

    Runs and visits meet by the hours that they touch, so a vehicle's long day is not compared with itself.
    """
    track = ["veiculo", "linha", "trajeto"]
    hours = runs.withColumn("hora", _slots("inicio", "fim"))
    meets = F.col("hora") == F.greatest(F.floor(wall_seconds("inicio") / SLOT_S), F.floor(wall_seconds("chegada") / SLOT_S))
    inside = visits.withColumn("hora", _slots("chegada", "saida")).join(hours, [*track, "hora"]).where(
        meets & (F.col("saida") >= F.col("inicio")) & (F.col("chegada") <= F.col("fim")))
    served = inside.groupBy("veiculo", "linha", "inicio").agg(F.collect_list(F.struct("parada", "chegada", "saida")).alias("visitas"))
    ahead = F.filter("visitas", lambda v: v.chegada > F.col("de.saida"))
    return served.select("*", F.explode("visitas").alias("de")).select("veiculo", "linha", "inicio", "de", F.explode(ahead).alias("para")).select(
        "veiculo", "linha", "inicio", F.col("de.parada").alias("origem"), F.col("de.saida").alias("momento"),
        F.col("para.parada").alias("destino"), F.col("para.chegada").alias("chegada"))


def forecast_arrivals(pairs: DataFrame, learn_until: str) -> DataFrame:
    """Forecast the arrivals of runs that start at or after ``learn_until`` from the runs before.

    ``simples`` is the forecast by the plain mean, NULL where the line's learning runs never went from one stop
    to the other.  There ``previsao`` takes the mean of other lines, or else that of all pairs of stops.
    """
    kind = F.greatest(F.weekday("momento"), F.lit(4)).alias("tipo")  # Monday to Friday, Saturday, Sunday
    known = pairs.select("*", (wall_seconds("chegada") - wall_seconds("momento")).alias("s"), kind, F.hour("momento").alias("hora"))
    past, later = known.where(F.col("inicio") < learn_until), known.where(F.col("inicio") >= learn_until)
    stops = ["linha", "origem", "destino"]
    of_line = past.groupBy(*stops).agg(F.avg("s").alias("media"))
    of_all = past.groupBy("origem", "destino").agg(F.avg("s").alias("media_geral"))
    pace = past.join(broadcast_if_small(of_line), stops).groupBy("tipo", "hora").agg((F.sum("s") / F.sum("media")).alias("ritmo"))
    overall = past.agg(F.coalesce(F.avg("s"), F.lit(UNKNOWN_S)).alias("padrao"))
    joined = (later.join(broadcast_if_small(of_line), stops, "left").join(broadcast_if_small(of_all), ["origem", "destino"], "left")
              .join(F.broadcast(pace), ["tipo", "hora"], "left").join(F.broadcast(overall)))  # at most 72 rows, and one
    seconds = F.coalesce("media", "media_geral", "padrao") * F.coalesce("ritmo", F.lit(1.0))
    return joined.select(
        "veiculo", "linha", "origem", "momento", "destino", "chegada",
        (F.col("momento") + F.make_dt_interval(secs=F.greatest(F.round(seconds), F.lit(1.0)))).alias("previsao"),
        (F.col("momento") + F.make_dt_interval(secs=F.col("media"))).alias("simples"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean seconds between forecast and arrival, over the rows that have a plain forecast."""
    def error(name: str) -> Column:
        return F.avg(F.abs(F.unix_micros(F.col(name).cast("timestamp")) - F.unix_micros(F.col("chegada").cast("timestamp"))) / 1e6)

    return forecasts.where(F.col("simples").isNotNull()).agg(
        F.count("*").alias("linhas"), error("previsao").alias("erro_previsao"), error("simples").alias("erro_simples"))
