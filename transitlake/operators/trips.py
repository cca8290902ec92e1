"""Aggregates over clean (or de-duplicated) trips.

Each is one hash aggregate with a map-side partial step; the busiest line is
pre-aggregated inside every task before the shuffle.  Windows only run over
already aggregated rows whose groups are bounded (24 hours of a line-day, the
days of a line, the lines of a month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import clock_minutes, departure_hour, month_start, strict_clock

USERS = "total_usuarios"


def with_trip_keys(trips: DataFrame) -> DataFrame:
    """Add ``dia`` (date of the trip), ``hora_saida`` (strict departure hour) and ``mes`` (month start)."""
    dia = F.to_date("viagem")
    return trips.withColumns(
        {
            "dia": dia,
            "hora_saida": departure_hour(dia, F.col("saida")),
            "mes": month_start("viagem"),
        }
    )


def hourly_demand(clean: DataFrame) -> DataFrame:
    """Passengers per trip date, departure hour and line; the whole trip counts in its departure hour."""
    dia = F.to_date("viagem")
    return clean.groupBy(
        dia.alias("dia"), departure_hour(dia, F.col("saida")).alias("hora_saida"), F.col("linha")
    ).agg(F.sum(USERS).alias(USERS))


def line_totals(clean: DataFrame) -> DataFrame:
    """Passengers per line over the whole log, no date bound; NULL when a line has no value."""
    return clean.groupBy("linha").agg(F.sum(USERS).alias(USERS))


def top_lines(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest lines, ties broken by line text (byte order), NULLs last.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of at
    most ``k`` rows per task; the position is numbered over those ``k`` rows.
    """
    order = [F.desc_nulls_last(USERS), F.asc_nulls_last("linha")]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("posicao"), "linha", USERS
    )


def monthly_volume(clean: DataFrame) -> DataFrame:
    """Trip records and passengers per calendar month of the trip date (not per period file)."""
    return clean.groupBy(month_start("viagem").alias("mes")).agg(
        F.count(F.lit(1)).alias("viagens"), F.sum(USERS).alias(USERS)
    )


def weekday_hour_profile(clean: DataFrame) -> DataFrame:
    """Trips and passengers per weekday (1 Monday to 7 Sunday) and departure hour."""
    dia = F.to_date("viagem")
    return clean.groupBy(
        (F.weekday(dia) + 1).alias("dia_semana"),
        departure_hour(dia, F.col("saida")).alias("hora_saida"),
    ).agg(F.count(F.lit(1)).alias("viagens"), F.sum(USERS).alias(USERS))


def peak_hour_by_line(clean: DataFrame) -> DataFrame:
    """Per line, the departure hour with the most passengers (ties to the lowest hour) and its share."""
    keyed = with_trip_keys(clean).where(
        F.col("linha").isNotNull() & F.col("hora_saida").isNotNull() & F.col(USERS).isNotNull()
    )
    per_hour = keyed.groupBy("linha", "hora_saida").agg(F.sum(USERS).alias("s"))
    per_line = per_hour.groupBy("linha").agg(
        F.max(F.struct(F.col("s"), (-F.col("hora_saida")).alias("neg_hour"))).alias("peak"),
        F.sum("s").alias("usuarios_linha"),
    )
    return per_line.select(
        "linha",
        (-F.col("peak.neg_hour")).alias("hora_pico"),
        F.col("peak.s").alias("usuarios_pico"),
        "usuarios_linha",
        F.when(F.col("usuarios_linha") != 0, F.col("peak.s") / F.col("usuarios_linha")).alias("share"),
    )


def hourly_demand_share(demand: DataFrame) -> DataFrame:
    """Share of each line-day's passengers carried in each departure hour."""
    day = Window.partitionBy("dia", "linha")
    rows = demand.where(
        F.col("dia").isNotNull() & F.col("hora_saida").isNotNull() & F.col("linha").isNotNull()
    )
    day_sum = F.sum(USERS).over(day)
    return rows.select(
        "dia", "hora_saida", "linha", USERS,
        F.when(day_sum != 0, F.col(USERS) / day_sum).alias("share"),
    )


def cumulative_line_demand(clean: DataFrame) -> DataFrame:
    """Running total of passengers per line, day by day."""
    daily = (
        clean.where(F.col("viagem").isNotNull() & F.col("linha").isNotNull())
        .groupBy("linha", F.to_date("viagem").alias("dia"))
        .agg(F.coalesce(F.sum(USERS), F.lit(0)).alias("usuarios_dia"))
    )
    running = Window.partitionBy("linha").orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("acumulado", F.sum("usuarios_dia").over(running))


def monthly_line_rank(clean: DataFrame) -> DataFrame:
    """Dense rank of lines by passengers within each month of trip date."""
    monthly = (
        clean.where(F.col("viagem").isNotNull() & F.col("linha").isNotNull())
        .groupBy(month_start("viagem").alias("mes"), "linha")
        .agg(F.coalesce(F.sum(USERS), F.lit(0)).alias(USERS))
    )
    rank = F.dense_rank().over(Window.partitionBy("mes").orderBy(F.desc(USERS)))
    return monthly.withColumn("posicao", rank.cast("int"))


def demand_rollup(clean: DataFrame) -> DataFrame:
    """Passenger totals by month, line and departure hour with every subtotal and a grand total.

    ``level`` counts the grouping columns kept, so a rolled-up NULL is told
    apart from a NULL key in the data.
    """
    keyed = with_trip_keys(clean)
    rolled = keyed.rollup("mes", "linha", "hora_saida").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("viagens"),
        F.sum(USERS).alias(USERS),
    )
    return rolled.select(
        (F.lit(3) - F.bit_count("gid")).cast("int").alias("level"),
        "mes", "linha", "hora_saida", "viagens", USERS,
    )


def demand_hour_pivot(clean: DataFrame) -> DataFrame:
    """One row per line with 24 columns ``h00``..``h23`` of passengers by departure hour.

    Conditional sums in one aggregate: no pivot value discovery job.
    """
    keyed = with_trip_keys(clean).where(F.col("linha").isNotNull() & F.col("hora_saida").isNotNull())
    return keyed.groupBy("linha").agg(
        *[F.sum(F.when(F.col("hora_saida") == h, F.col(USERS))).alias(f"h{h:02d}") for h in range(24)]
    )


def trip_duration_stats(trips: DataFrame) -> DataFrame:
    """Trip durations in minutes per line from strict departure and arrival clock times."""
    dep, arr = clock_minutes("saida"), clock_minutes("chegada")
    duration = F.pmod(arr - dep, F.lit(1440))
    return trips.groupBy("linha").agg(
        F.count(F.lit(1)).alias("viagens"),
        F.count(duration).alias("com_duracao"),
        F.avg(duration).alias("media_min"),
        F.min(duration).alias("min_min"),
        F.max(duration).alias("max_min"),
    )


def turnstile_mismatch(trips: DataFrame) -> DataFrame:
    """Per line, trips whose turnstile difference disagrees with the reported passengers."""
    diff = F.col("catraca_chegada").cast("long") - F.col("catraca_saida").cast("long")
    checked = trips.where(
        F.col("catraca_saida").isNotNull() & F.col("catraca_chegada").isNotNull() & F.col(USERS).isNotNull()
    ).withColumn("diferenca", diff)
    return checked.groupBy("linha").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("diferenca") != F.col(USERS)).alias("mismatched"),
        (F.count_if(F.col("diferenca") != F.col(USERS)) / F.count(F.lit(1))).alias("mismatch_share"),
        F.sum("diferenca").alias("usuarios_catraca"),
        F.sum(USERS).alias("usuarios_informados"),
    )


def incident_rates_by_company(trips: DataFrame) -> DataFrame:
    """Monthly trips, mechanical failures and unsafe events per operating company."""
    falha = F.col("falha_mecanica") == "S"
    inseguro = F.col("evento_inseguro") == "S"
    n = F.count(F.lit(1))
    return trips.groupBy("empresa_operadora", month_start("viagem").alias("mes")).agg(
        n.alias("viagens"),
        F.count_if(falha).alias("falhas"),
        F.count_if(inseguro).alias("inseguros"),
        (F.count_if(falha) / n).alias("falha_rate"),
        (F.count_if(inseguro) / n).alias("inseguro_rate"),
    )


def closing_lag_profile(trips: DataFrame) -> DataFrame:
    """Trips per closing status and whole days between trip date and closing date."""
    dias = F.datediff(F.to_date("data_fechamento"), F.to_date("viagem"))
    return (
        trips.where(F.col("viagem").isNotNull() & F.col("data_fechamento").isNotNull())
        .groupBy("indicador_fechamento", dias.cast("int").alias("dias"))
        .agg(F.count(F.lit(1)).alias("viagens"))
    )


def day_type_demand(trips: DataFrame) -> DataFrame:
    """Average passengers per trip and trips per day by day type and departure hour."""
    keyed = with_trip_keys(trips).where(
        F.col("viagem").isNotNull() & F.col("tipo_dia").isNotNull() & F.col("hora_saida").isNotNull()
    )
    return (
        keyed.groupBy("tipo_dia", "hora_saida")
        .agg(
            F.count(F.lit(1)).alias("viagens"),
            F.count_distinct("dia").alias("dias"),
            F.avg(USERS).alias("usuarios_medios"),
        )
        .withColumn("viagens_por_dia", F.col("viagens") / F.col("dias"))
    )


def vehicle_day_utilisation(trips: DataFrame) -> DataFrame:
    """Per vehicle and day: trips, distinct lines, passengers, first and last strict departure."""
    strict_dep = F.when(strict_clock("saida"), F.col("saida"))
    return (
        trips.where(F.col("veiculo").isNotNull() & F.col("viagem").isNotNull())
        .groupBy("veiculo", F.to_date("viagem").alias("dia"))
        .agg(
            F.count(F.lit(1)).alias("viagens"),
            F.count_distinct("linha").alias("linhas"),
            F.sum(USERS).alias(USERS),
            F.min(strict_dep).alias("primeira_saida"),
            F.max(strict_dep).alias("ultima_saida"),
        )
    )


def departure_headways(trips: DataFrame) -> DataFrame:
    """Average and longest gap between consecutive departures per line, day and hour.

    Departures are ordered per line with the (line, hour) sequence helper, so
    a line holding a large share of all trips is still split into bounded
    groups; gaps are kept only between departures of the same day.
    """
    from transitlake.operators.tracks import BUCKET, previous_report

    deps = trips.where(
        F.col("linha").isNotNull() & F.col("viagem").isNotNull() & strict_clock("saida")
    ).select(
        "linha",
        F.to_date("viagem").alias("dia"),
        clock_minutes("saida").alias("m"),
    ).withColumn("dep", F.col("dia").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("m")))
    linked = previous_report(deps, "linha", ["dep"], ["dep", "m"]).drop(BUCKET)
    gaps = linked.where(F.to_date("prev_dep") == F.col("dia")).withColumn("gap", F.col("m") - F.col("prev_m"))
    return gaps.groupBy("linha", "dia", (F.col("m") / 60).cast("int").alias("hora_saida")).agg(
        F.count(F.lit(1)).alias("partidas"),
        F.avg("gap").alias("media_gap_min"),
        F.max("gap").cast("int").alias("max_gap_min"),
    )


def empty_trip_share(trips: DataFrame) -> DataFrame:
    """Share of trips with zero passengers per line and departure hour."""
    keyed = with_trip_keys(trips).where(F.col(USERS).isNotNull())
    n = F.count(F.lit(1))
    empty = F.count_if(F.col(USERS) == 0)
    return keyed.groupBy("linha", "hora_saida").agg(
        n.alias("viagens"), empty.alias("vazias"), (empty / n).alias("share")
    )


def trip_period_mismatch(clean: DataFrame, periods: DataFrame, year: int = 2024) -> DataFrame:
    """Trip rows whose date lies outside the months (or the year) their period file should cover.

    The period manifest has one row per published file, so it is broadcast
    when it is small (checked by the caller through ``broadcast_if_small``).
    """
    from transitlake.operators.joins import broadcast_if_small

    manifest = broadcast_if_small(periods.select("period", "months"))
    rows = clean.where(F.col("viagem").isNotNull()).select("period", "viagem")
    joined = rows.join(manifest, on="period", how="left")
    month_ok = F.coalesce(F.array_contains("months", F.month("viagem")), F.lit(False))
    mismatch = ~month_ok | (F.year("viagem") != year)
    return (
        joined.where(mismatch)
        .groupBy("period", month_start("viagem").alias("mes"))
        .agg(F.count(F.lit(1)).alias("linhas"))
    )


def monthly_operations(trips: DataFrame) -> DataFrame:
    """Distance, passengers per kilometre, speed and distance between breakdowns per month and line.

    Each ratio divides the sums over the trips that state what it needs, so gaps in the log don't lower it.
    """
    start, end = clock_minutes("saida"), clock_minutes("chegada")
    minutes = F.when(end > start, end - start).when(end < start, end - start + 1440)
    known = F.col("total_usuarios") >= 0
    km = F.col("extensao").cast("long")
    sums = trips.where(F.col("viagem").isNotNull() & F.col("linha").isNotNull() & (F.col("extensao") > 0)).groupBy(
        month_start("viagem").alias("mes"), "linha"
    ).agg(
        F.count("*").alias("viagens"), (F.sum(km) / 1000).alias("km"), F.sum(F.when(known, F.col("total_usuarios"))).alias("usuarios"),
        (F.sum(F.when(known, km)) / 1000).alias("km_usuarios"), (F.sum(F.when(minutes.isNotNull(), km)) / 1000).alias("km_horas"),
        F.sum(minutes).alias("minutos"), F.count_if(F.col("falha_mecanica") == "S").alias("falhas"))
    return sums.select(
        "mes", "linha", "viagens", "km", "usuarios", (F.col("usuarios") / F.col("km_usuarios")).alias("usuarios_km"),
        (F.col("km_horas") / (F.col("minutos") / 60)).alias("velocidade_kmh"),
        F.when(F.col("falhas") > 0, F.col("km") / F.col("falhas")).alias("km_por_falha"))
