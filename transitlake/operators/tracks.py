"""Per-vehicle track analyses: hops, gaps, sessions, stationary runs, line switches, bunching.

A vehicle (or a line) can hold a large share of all rows, so no window here
is partitioned by the key alone.  Ordered work is done per (key, clock hour),
a group bounded by one hour of reports, and the links between hours go
through a table of one row per active key-hour:

* ``previous_report`` finds each row's predecessor in the key's whole
  sequence: inside the hour by ``lag``, and for the first row of an hour from
  the last row of the key's previous active hour.
* ``running_count`` numbers events (session or run starts) over the key's
  whole sequence: a running count inside the hour plus the total of the
  earlier hours.

Pairs of vehicles (bunching) are found with an equi-join on line, minute and
latitude band, so only reports that are close in time and space meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import EARTH_RADIUS_M, haversine_m, wall_seconds
from transitlake.operators.positions import has_vehicle
from transitlake.storage import ensure_checkpoint_dir

BUCKET = "_bucket"
# Width of the time buckets that split a key's sequence into bounded groups.
BUCKET_SECONDS = 3600


def bucket_of(ts: str = "timestamp", seconds: int = BUCKET_SECONDS):
    """Time bucket number of a TIMESTAMP_NTZ (wall clock read as UTC)."""
    return F.floor(wall_seconds(ts) / seconds)


def with_bucket_key(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add the time-bucket column used by the ordered windows, once."""
    return df if BUCKET in df.columns else df.withColumn(BUCKET, bucket_of(ts))


def stored_sequences(df: DataFrame, key: str) -> DataFrame:
    """Cut lineage of a per-key sequence table with ``checkpoint()`` (partitioning by key and hour kept).

    The ordered helpers read their input in two branches (rows and the
    key-hour link table); the optimizer prunes the branches differently, so
    without a stored copy the raw input would be scanned and decoded twice.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def previous_report(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Add ``prev_<c>`` for each column in ``carry``: the values of the previous row of the same key.

    Rows are ordered by ``order`` (its first column must be the timestamp);
    the first row of a key gets NULLs.  One window per (key, hour) gives each
    row its predecessor inside the hour and the hour's last row; the first
    row of every hour carries that into a small key-hour table, where a
    window over the key links each hour to the previous active one.  That
    table is derived from window outputs, so both branches share one shuffle
    of the rows.  The result keeps the ``_bucket`` column.
    """
    base = with_bucket_key(df, order[0])
    within = Window.partitionBy(key, BUCKET).orderBy(*order)
    whole_day = Window.partitionBy(key, BUCKET)
    payload = [*order, *[c for c in carry if c not in order]]
    lagged = base.withColumns(
        {
            **{f"_lag_{c}": F.lag(c).over(within) for c in carry},
            "_first": F.row_number().over(within) == 1,
            "_day_last": F.max(F.struct(*payload)).over(whole_day),
        }
    )
    day_links = lagged.where(F.col("_first")).select(
        key, BUCKET, F.lag("_day_last").over(Window.partitionBy(key).orderBy(BUCKET)).alias("_prev_last")
    )
    joined = lagged.drop("_day_last").join(day_links, on=[key, BUCKET], how="left")
    prev = {
        f"prev_{c}": F.when(F.col("_first"), F.col(f"_prev_last.{c}")).otherwise(F.col(f"_lag_{c}"))
        for c in carry
    }
    return joined.withColumns(prev).drop("_first", "_prev_last", *[f"_lag_{c}" for c in carry])


def running_count(df: DataFrame, key: str, order: Sequence[str], flag: str, name: str) -> DataFrame:
    """Add ``name`` = number of rows with ``flag`` true up to and including each row, per key.

    The running count is taken per (key, hour) and offset by the flagged rows
    of the key's earlier hours, read from the first row of every hour (window
    outputs, so no second pass over the rows).  The result keeps ``_bucket``.
    """
    base = with_bucket_key(df, order[0])
    within = Window.partitionBy(key, BUCKET).orderBy(*order)
    flagged = F.col(flag).cast("long")
    counted = base.withColumns(
        {
            "_in_day": F.sum(flagged).over(within.rowsBetween(Window.unboundedPreceding, 0)),
            "_day_total": F.sum(flagged).over(Window.partitionBy(key, BUCKET)),
            "_first": F.row_number().over(within) == 1,
        }
    )
    earlier = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.where(F.col("_first")).select(
        key, BUCKET, F.coalesce(F.sum("_day_total").over(earlier), F.lit(0)).alias("_offset")
    )
    return (
        counted.drop("_day_total", "_first")
        .join(offsets, on=[key, BUCKET], how="left")
        .withColumn(name, F.col("_in_day") + F.col("_offset"))
        .drop("_in_day", "_offset")
    )


def usable_fixes(clean: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Reports with time, position and vehicle, not the (0, 0) non-fix; exact repeats counted once."""
    return (
        clean.where(
            F.col("timestamp").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
            & has_vehicle() & ~((F.col("lat") == 0) & (F.col("lon") == 0))
        )
        .select("veiculo", "timestamp", "lat", "lon", *extra, *([BUCKET] if BUCKET in clean.columns else []))
        .distinct()
    )


def vehicle_hops(clean: DataFrame, jump_kmh: float = 150.0, radius: float = EARTH_RADIUS_M) -> DataFrame:
    """Consecutive report pairs per vehicle with distance, elapsed seconds and implied speed.

    ``salto`` flags an implied speed above ``jump_kmh``.
    """
    fixes = stored_sequences(usable_fixes(with_bucket_key(clean)), "veiculo")
    linked = previous_report(fixes, "veiculo", ["timestamp", "lat", "lon"], ["timestamp", "lat", "lon"])
    linked = linked.where(F.col("prev_timestamp").isNotNull()).drop(BUCKET)
    dist = haversine_m("prev_lat", "prev_lon", "lat", "lon", radius)
    secs = wall_seconds("timestamp") - wall_seconds("prev_timestamp")
    speed = F.when(secs != 0, dist / secs * F.lit(3.6))
    return linked.select(
        "veiculo",
        "timestamp",
        "prev_timestamp",
        dist.alias("distancia_m"),
        secs.alias("segundos"),
        speed.alias("velocidade_implicita"),
    ).withColumn("salto", F.col("velocidade_implicita") > F.lit(jump_kmh))


def vehicle_daily_distance(hops: DataFrame) -> DataFrame:
    """Kilometres per vehicle and day over same-day hops that are not impossible jumps."""
    counted = hops.where(
        (F.to_date("timestamp") == F.to_date("prev_timestamp")) & ~F.coalesce(F.col("salto"), F.lit(False))
    )
    return counted.groupBy("veiculo", F.to_date("timestamp").alias("dia")).agg(
        F.count(F.lit(1)).alias("hops"), (F.sum("distancia_m") / 1000.0).alias("km")
    )


def report_gaps(clean: DataFrame, min_gap_s: int = 600) -> DataFrame:
    """Silences longer than ``min_gap_s`` between consecutive distinct report times of a vehicle-day."""
    times = (
        clean.where(F.col("timestamp").isNotNull() & has_vehicle())
        .select("veiculo", bucket_of("timestamp").alias(BUCKET), "timestamp")
        .distinct()
    )
    linked = previous_report(stored_sequences(times, "veiculo"), "veiculo", ["timestamp"], ["timestamp"]).drop(BUCKET)
    gap = wall_seconds("timestamp") - wall_seconds("prev_timestamp")
    same_day = F.to_date("prev_timestamp") == F.to_date("timestamp")
    return linked.where(same_day & (gap > min_gap_s)).select(
        "veiculo", F.to_date("timestamp").alias("dia"), F.col("prev_timestamp").alias("inicio"),
        F.col("timestamp").alias("fim"), (gap / 60.0).alias("minutos"),
    )


def vehicle_sessions(clean: DataFrame, max_silence_s: int = 1800) -> DataFrame:
    """Service sessions per vehicle, split by silences longer than ``max_silence_s``."""
    rows = with_bucket_key(clean.where(F.col("timestamp").isNotNull() & has_vehicle()))
    times = rows.groupBy("veiculo", BUCKET, "timestamp").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("linha").alias("ls")
    )
    linked = previous_report(stored_sequences(times, "veiculo"), "veiculo", ["timestamp"], ["timestamp"])
    gap = wall_seconds("timestamp") - wall_seconds("prev_timestamp")
    starts = linked.withColumn("_start", F.col("prev_timestamp").isNull() | (gap > max_silence_s))
    numbered = running_count(starts, "veiculo", ["timestamp"], "_start", "sessao").drop(BUCKET)
    # One aggregate: each report time is exploded into its lines; its row
    # count is taken from the first element only.
    exploded = numbered.select(
        "veiculo", "sessao", "timestamp", "n", F.posexplode_outer("ls").alias("pos", "linha")
    )
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return exploded.groupBy("veiculo", "sessao").agg(
        F.min("timestamp").alias("inicio"),
        F.max("timestamp").alias("fim"),
        F.sum(F.when(first, F.col("n"))).alias("relatos"),
        F.count_distinct("linha").alias("linhas"),
    ).select("veiculo", F.col("sessao").cast("int").alias("sessao"), "inicio", "fim", "relatos", "linhas")


def stationary_periods(clean: DataFrame, min_duration_s: int = 600) -> DataFrame:
    """Runs of consecutive zero-speed reports of a vehicle lasting at least ``min_duration_s``."""
    rows = with_bucket_key(
        clean.where(F.col("timestamp").isNotNull() & F.col("velocidade_kmh").isNotNull() & has_vehicle())
    )
    times = rows.groupBy("veiculo", BUCKET, "timestamp").agg(F.min("velocidade_kmh").alias("v"))
    linked = previous_report(stored_sequences(times, "veiculo"), "veiculo", ["timestamp"], ["v"])
    stopped = F.col("v") == 0
    flagged = linked.withColumn(
        "_start", stopped & (F.col("prev_v").isNull() | (F.col("prev_v") != 0))
    )
    numbered = running_count(flagged, "veiculo", ["timestamp"], "_start", "_run").drop(BUCKET)
    runs = numbered.where(stopped).groupBy("veiculo", "_run").agg(
        F.min("timestamp").alias("inicio"), F.max("timestamp").alias("fim"), F.count(F.lit(1)).alias("relatos")
    )
    return runs.where(wall_seconds("fim") - wall_seconds("inicio") >= min_duration_s).select(
        "veiculo", "inicio", "fim", "relatos"
    )


def line_switches(clean: DataFrame) -> DataFrame:
    """Vehicles reporting more than one line in a day, with the number of line changes.

    Changes are counted between consecutive reports of the same day, ordered
    by time and then line.
    """
    rows = clean.where(F.col("timestamp").isNotNull() & F.col("linha").isNotNull() & has_vehicle()).select(
        "veiculo", "timestamp", "linha"
    )
    linked = previous_report(
        stored_sequences(with_bucket_key(rows), "veiculo"), "veiculo", ["timestamp", "linha"], ["timestamp", "linha"]
    ).drop(BUCKET)
    changed = (
        (F.to_date("prev_timestamp") == F.to_date("timestamp")) & (F.col("prev_linha") != F.col("linha"))
    )
    return (
        linked.withColumn("_chg", F.coalesce(changed, F.lit(False)).cast("long"))
        .groupBy("veiculo", F.to_date("timestamp").alias("dia"))
        .agg(F.count_distinct("linha").alias("linhas"), F.sum("_chg").alias("trocas"))
        .where(F.col("linhas") >= 2)
    )


def bus_bunching(clean: DataFrame, max_m: float = 200.0, max_s: int = 60,
                 radius: float = EARTH_RADIUS_M) -> DataFrame:
    """Pairs of vehicles of one line reporting within ``max_m`` metres and ``max_s`` seconds.

    Reports are keyed by (line, time bucket of ``max_s`` seconds, latitude
    band at least ``max_m`` wide).  One side is copied to half of the eight
    neighbouring keys, since the other half is reached from the other report of
    a pair, so any close pair shares a key exactly once.  The
    keyed reports are stored once with ``checkpoint()``: both sides read them
    instead of decoding the raw input twice.  Both sides grow with the
    reports, so the join is pinned to a sort-merge join: a low size estimate
    of the stored table must not turn it into a broadcast.
    """
    band_deg = max_m / (radius * 3.141592653589793 / 180.0) * 1.001
    fixes = usable_fixes(clean, extra=["linha"]).where(F.col("linha").isNotNull())
    keyed = fixes.select(
        "linha", "veiculo", "timestamp", "lat", "lon",
        wall_seconds("timestamp").alias("s"),
    ).withColumns(
        {
            "tb": F.floor(F.col("s") / max_s),
            "lb": F.floor(F.col("lat") / band_deg),
        }
    )
    ensure_checkpoint_dir(keyed.sparkSession)
    keyed = keyed.checkpoint(eager=True)
    steps = F.array(*[F.struct(F.lit(dt).alias("dt"), F.lit(dl).alias("dl"))
                      for dt, dl in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))])
    right = (
        keyed.select(
            F.col("linha").alias("r_linha"), F.col("veiculo").alias("r_veiculo"),
            F.col("timestamp").alias("r_timestamp"), F.col("lat").alias("r_lat"),
            F.col("lon").alias("r_lon"), F.col("s").alias("r_s"),
            "tb", "lb", F.explode(steps).alias("step"),
        )
        .withColumns({"r_tb": F.col("tb") + F.col("step.dt"), "r_lb": F.col("lb") + F.col("step.dl"),
                      "same_key": (F.col("step.dt") == 0) & (F.col("step.dl") == 0)})
        .drop("tb", "lb", "step")
        .hint("merge")
    )
    # Two reports of one key meet twice, those of neighbouring keys once and in either order.
    once = (keyed["veiculo"] < right["r_veiculo"]) | (~right["same_key"] & (keyed["veiculo"] > right["r_veiculo"]))
    pairs = keyed.join(
        right,
        (keyed["linha"] == right["r_linha"]) & (keyed["tb"] == right["r_tb"]) & (keyed["lb"] == right["r_lb"]) & once,
        "inner",
    ).where(
        (F.abs(F.col("s") - F.col("r_s")) <= max_s)
        & (haversine_m("lat", "lon", "r_lat", "r_lon", radius) <= max_m)
    )
    return pairs.groupBy(
        "linha",
        F.to_date(F.least("timestamp", "r_timestamp")).alias("dia"),
        F.least("veiculo", "r_veiculo").alias("veiculo_a"),
        F.greatest("veiculo", "r_veiculo").alias("veiculo_b"),
    ).agg(F.count(F.lit(1)).alias("encontros"))


