"""Aggregates kept up to date from a stream, with late data and exact distinct counts.

Streaming aggregations cannot count distinct values exactly, and a watermark
would drop late reports.  Each micro-batch therefore only writes partial rows
(per day and key, with vehicles kept as a key) into its own folder
``partials/batch_id=<n>/dia=<day>``.  Once the available input is taken in, the days
that its batches touched are recomputed from all partials of those days and replace
those day partitions of the result table (dynamic partition overwrite).  A day is
thus recomputed once per run, however many batches its reports came in.

All writes are idempotent: a replayed batch overwrites its own partials folder, and a
numbered record tells up to which batch the result is complete, so a run that stopped
before this record recomputes the same days.  Restarts neither drop nor double-count.
Late reports simply touch an older day, which is then recomputed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from transitlake.operators.cleaning import clean_positions, decoded_once
from transitlake.operators.joins import broadcast_if_small
from transitlake.operators.positions import grid_keys
from transitlake.plans.tables import read_pointer, write_pointer
from transitlake.storage import list_dirs, path_exists, write_by_date

DAY = "dia"


def maintain(stream: DataFrame, partial_fn: Callable[[DataFrame], DataFrame],
             final_fn: Callable[[DataFrame], DataFrame], root: str, checkpoint: str, gather: bool = True) -> None:
    """Run ``stream`` to the end of its available input, keeping ``root/result`` up to date.

    ``partial_fn`` maps a micro-batch to partial rows carrying a ``dia``
    column; ``final_fn`` maps all partial rows of some days to result rows
    carrying ``dia``.  Without ``gather`` partial rows are stored by the tasks
    that made them: reports land nearly in order, so a task has few days.
    """
    partials = f"{root}/partials"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_by_date(partial_fn(batch), f"{partials}/batch_id={batch_id}", DAY, replace_all=True, gather=gather)

    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    spark = stream.sparkSession
    refresh_days(spark, partial_fn(spark.createDataFrame([], stream.schema)).schema, final_fn, root)


def refresh_days(spark: SparkSession, schema: StructType, final_fn: Callable[[DataFrame], DataFrame], root: str) -> None:
    """Recompute the days of ``root/result`` touched by batches that it doesn't hold yet; ``schema`` is that of the partials."""
    partials = f"{root}/partials"
    batches = [int(name.partition("=")[2]) for name in list_dirs(spark, partials) if name.startswith("batch_id=")]
    record = read_pointer(spark, root)
    held = -1 if record is None else int(record["batch_id"])
    if max(batches, default=-1) <= held:
        return
    stored = spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(partials)
    touched = stored.where(F.col("batch_id") > held).select(F.col(DAY).alias("touched")).distinct()
    rows = stored.join(broadcast_if_small(touched), F.col(DAY).eqNullSafe(F.col("touched")), "left_semi")
    write_by_date(final_fn(rows.drop("batch_id")), f"{root}/result", DAY)
    write_pointer(spark, root, {"batch_id": max(batches)})


def read_result(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """Current contents of a maintained aggregate (``dia`` partition column included)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root}/result")


# ---- daily active vehicles per line

def active_partial(batch: DataFrame) -> DataFrame:
    return clean_positions(batch).select(F.to_date("timestamp").alias(DAY), "linha", "veiculo").distinct()


def active_final(rows: DataFrame) -> DataFrame:
    return rows.groupBy(DAY, "linha").agg(F.count_distinct("veiculo").alias("veiculos_ativos"))


def maintain_active_vehicles(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    maintain(stream, active_partial, active_final, root, checkpoint)
    return read_result(spark, root).select(DAY, "linha", "veiculos_ativos")


# ---- hourly density grid

def grid_partial(batch: DataFrame) -> DataFrame:
    """Hour, cell and vehicle of every report, each counting once.

    A vehicle crosses a cell within minutes, so counting its reports here would shuffle most of them a time more than
    the recomputed day does.
    """
    return grid_keys(clean_positions(batch)).withColumns({"n": F.lit(1).cast("long"), DAY: F.to_date("hora")})


def grid_final(rows: DataFrame) -> DataFrame:
    return rows.groupBy(DAY, "hora", "grid_lat", "grid_lon").agg(
        F.sum("n").alias("pontos"), F.count_distinct("veiculo").alias("veiculos_distintos")
    )


def maintain_density_grid(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    maintain(stream, grid_partial, grid_final, root, checkpoint, gather=False)
    return read_result(spark, root).select("hora", "grid_lat", "grid_lon", "pontos", "veiculos_distintos")


# ---- line activity in sliding windows

WINDOW_LENGTH = "15 minutes"
WINDOW_SLIDE = "5 minutes"


def sliding_partial(batch: DataFrame) -> DataFrame:
    """Reports per step of the windows, line and vehicle, under every day on which a window with this step starts.

    All reports of a step fall in the same windows, so these are only told apart when a day is recomputed.
    """
    reports = decoded_once(clean_positions(batch), "timestamp", "linha", "veiculo").where(F.col("timestamp").isNotNull())
    steps = reports.groupBy(F.window("timestamp", WINDOW_SLIDE).start.alias("step"), "linha", "veiculo").agg(
        F.count(F.lit(1)).alias("n"))
    first = F.col("step") + F.expr(f"INTERVAL {WINDOW_SLIDE}") - F.expr(f"INTERVAL {WINDOW_LENGTH}")
    return steps.withColumn(DAY, F.explode(F.array_distinct(F.array(F.to_date("step"), F.to_date(first)))))


def sliding_final(rows: DataFrame) -> DataFrame:
    windows = rows.select(DAY, F.window("step", WINDOW_LENGTH, WINDOW_SLIDE).alias("w"), "linha", "veiculo", "n").where(
        F.to_date("w.start") == F.col(DAY))
    return windows.groupBy(DAY, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "linha").agg(
        F.sum("n").alias("reports"), F.count_distinct("veiculo").alias("veiculos")
    )


def maintain_line_activity(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    maintain(stream, sliding_partial, sliding_final, root, checkpoint)
    return read_result(spark, root).select("window_start", "window_end", "linha", "reports", "veiculos")


# ---- per-vehicle current state

STATE_FIELDS = ("timestamp", "snapshot_id", "record_id", "linha", "lat", "lon", "velocidade_kmh")


def latest_states(clean: DataFrame) -> DataFrame:
    """One row per vehicle: its latest report by (timestamp, snapshot_id, record_id), as a struct."""
    has_vehicle = F.col("veiculo").isNotNull() & (F.col("veiculo") != "")
    return (
        decoded_once(clean).where(F.col("timestamp").isNotNull() & has_vehicle)
        .groupBy("veiculo")
        .agg(F.max(F.struct(*STATE_FIELDS)).alias("s"))
    )


def maintain_vehicle_state(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Upsert each micro-batch into a per-vehicle state table; older or late reports never win.

    The state is a versioned table: batch ``n`` merges its latest reports with
    the committed state into version ``n`` and then commits it.  A batch
    replayed after its commit is skipped, one replayed before its commit
    rewrites its own version from the previous one.
    """
    state_root = f"{root}/state"

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        current = read_pointer(s, state_root)
        if current is not None and int(current["version"]) >= batch_id:
            return
        fresh = latest_states(clean_positions(batch, keep=("snapshot_id", "record_id")))
        if current is not None:
            old = s.read.parquet(current["path"])
            fresh = fresh.unionByName(old).groupBy("veiculo").agg(F.max("s").alias("s"))
        path = f"{state_root}/v={batch_id}"
        fresh.write.mode("overwrite").parquet(path)
        write_pointer(s, state_root, {"version": batch_id, "path": path})

    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_vehicle_state(spark, root)


def read_vehicle_state(spark: SparkSession, root: str) -> DataFrame:
    record = read_pointer(spark, f"{root}/state")
    if record is None or not path_exists(spark, record["path"]):
        raise FileNotFoundError(f"no committed vehicle state under {root}")
    return spark.read.parquet(record["path"]).select(
        "veiculo", "s.timestamp", "s.linha", "s.lat", "s.lon", "s.velocidade_kmh", "s.snapshot_id"
    )
