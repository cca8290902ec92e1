"""Runnable jobs: each takes a session and the folder holding the raw input tables.

A job reads ``<root>/<table>.parquet`` inputs, runs the operators, writes its
table where its purpose is to maintain one (under ``storage.workspace``), and
returns the result as a DataFrame.  Only counts and small fixed tables reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import approx, arrivals, cleaning, combined, models, planning, positions, quality, tracks, trips, visits
from transitlake.plans import refresh as refresh_plan
from transitlake.plans import regrid
from transitlake.sources import inputs, responses
from transitlake.storage import ensure_checkpoint_dir, read_table, scratch_table, workspace, write_table

# Hour shown by the single-hour map view.
MAP_HOUR = "2024-12-10 08:00:00"


def _written(spark: SparkSession, df: DataFrame, root: str, name: str, fmt: str = "parquet",
             partition_by=None) -> DataFrame:
    path = f"{workspace(spark, root)}/{name}"
    write_table(df, path, fmt=fmt, partition_by=partition_by)
    return read_table(spark, path, fmt=fmt, schema=None if fmt == "parquet" else df.schema)


# ---------------------------------------------------------------- inputs --

def raw_positions(spark: SparkSession, root: str) -> DataFrame:
    return inputs.position_records(spark, root)


def raw_trips(spark: SparkSession, root: str) -> DataFrame:
    return inputs.trip_log_raw(spark, root)


def clean_position_frame(spark: SparkSession, root: str, keep=()) -> DataFrame:
    return cleaning.clean_positions(raw_positions(spark, root), keep=keep)


def clean_trip_frame(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_trips(raw_trips(spark, root))


def deduped_trip_frame(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedupe_trips(clean_trip_frame(spark, root))


# -------------------------------------------------------------- cleaning --

def clean_positions(spark: SparkSession, root: str) -> DataFrame:
    """Decode packed position records and store the clean positions table."""
    return _written(spark, clean_position_frame(spark, root), root, "clean_positions")


def clean_trips(spark: SparkSession, root: str) -> DataFrame:
    """Repair trip-log types and store the clean trips table."""
    return _written(spark, clean_trip_frame(spark, root), root, "clean_trips")


def dedupe_trips(spark: SparkSession, root: str) -> DataFrame:
    return deduped_trip_frame(spark, root)


def dedupe_positions(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedupe_positions(raw_positions(spark, root))


# ------------------------------------------------------ position metrics --

def active_vehicles_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active vehicles per day and line, stored."""
    return _written(spark, positions.active_vehicles(clean_position_frame(spark, root)), root,
                    "active_vehicles_daily")


def density_grid_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly density grid, stored."""
    return _written(spark, positions.density_grid(clean_position_frame(spark, root)), root,
                    "density_grid_hourly")


def density_grid_frame(spark: SparkSession, root: str) -> DataFrame:
    return positions.density_grid(clean_position_frame(spark, root))


def heat_points(spark: SparkSession, root: str) -> DataFrame:
    """Map points exported as JSON files for a map layer."""
    return _written(spark, positions.heat_points(density_grid_frame(spark, root)), root, "heat_points", fmt="json")


def grid_at_hour(spark: SparkSession, root: str) -> DataFrame:
    return positions.grid_at_hour(density_grid_frame(spark, root), MAP_HOUR)


def fleet_per_line(spark: SparkSession, root: str) -> DataFrame:
    return positions.fleet_per_line(clean_position_frame(spark, root))


def line_hour_speed(spark: SparkSession, root: str) -> DataFrame:
    return positions.line_hour_speed(clean_position_frame(spark, root))


def vehicle_daily_speed(spark: SparkSession, root: str) -> DataFrame:
    return positions.vehicle_daily_speed(clean_position_frame(spark, root))


def grid_hotspots_topk(spark: SparkSession, root: str) -> DataFrame:
    return positions.grid_hotspots_topk(density_grid_frame(spark, root), k=5)


def grid_neighbourhood_density(spark: SparkSession, root: str) -> DataFrame:
    return positions.grid_neighbourhood_density(density_grid_frame(spark, root))


def snapshot_freshness(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_position_frame(spark, root, keep=("snapshot_id", "record_id", "fetched_at"))
    return positions.snapshot_freshness(clean)


def late_report_profile(spark: SparkSession, root: str) -> DataFrame:
    return positions.late_report_profile(clean_position_frame(spark, root, keep=("fetched_at",)))


def position_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Tag every clean report, store usable and quarantined reports apart, count per day and reason."""
    tagged = positions.tag_quarantine(clean_position_frame(spark, root, keep=("snapshot_id", "record_id")))
    staged = tagged.withColumn("status", F.when(F.col("reason") == "usable", "usable").otherwise("quarantine"))
    stored = _written(spark, staged, root, "position_reports_checked", partition_by=["status"])
    return positions.quarantine_counts(stored)


def latest_vehicle_position(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_position_frame(spark, root, keep=("snapshot_id", "record_id"))
    return positions.latest_vehicle_position(clean)


# ------------------------------------------------------------ track work --

def vehicle_hops(spark: SparkSession, root: str) -> DataFrame:
    return tracks.vehicle_hops(clean_position_frame(spark, root))


def vehicle_daily_distance(spark: SparkSession, root: str) -> DataFrame:
    return tracks.vehicle_daily_distance(tracks.vehicle_hops(clean_position_frame(spark, root)))


def report_gaps(spark: SparkSession, root: str) -> DataFrame:
    return tracks.report_gaps(clean_position_frame(spark, root))


def vehicle_sessions(spark: SparkSession, root: str) -> DataFrame:
    return tracks.vehicle_sessions(clean_position_frame(spark, root))


def stationary_periods(spark: SparkSession, root: str) -> DataFrame:
    return tracks.stationary_periods(clean_position_frame(spark, root))


def line_switches(spark: SparkSession, root: str) -> DataFrame:
    return tracks.line_switches(clean_position_frame(spark, root))


def bus_bunching(spark: SparkSession, root: str) -> DataFrame:
    return tracks.bus_bunching(clean_position_frame(spark, root))


# ---------------------------------------------------------- trip metrics --

def hourly_line_demand(spark: SparkSession, root: str) -> DataFrame:
    """Passengers per trip date, departure hour and line, stored."""
    return _written(spark, trips.hourly_demand(clean_trip_frame(spark, root)), root, "hourly_line_demand")


def line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Passengers per line, stored."""
    return _written(spark, trips.line_totals(clean_trip_frame(spark, root)), root, "line_totals")


def top_lines(spark: SparkSession, root: str) -> DataFrame:
    return trips.top_lines(trips.line_totals(clean_trip_frame(spark, root)), k=10)


def monthly_trip_volume(spark: SparkSession, root: str) -> DataFrame:
    return trips.monthly_volume(clean_trip_frame(spark, root))


def weekday_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    return trips.weekday_hour_profile(clean_trip_frame(spark, root))


def peak_hour_by_line(spark: SparkSession, root: str) -> DataFrame:
    return trips.peak_hour_by_line(clean_trip_frame(spark, root))


def hourly_demand_share(spark: SparkSession, root: str) -> DataFrame:
    return trips.hourly_demand_share(trips.hourly_demand(clean_trip_frame(spark, root)))


def cumulative_line_demand(spark: SparkSession, root: str) -> DataFrame:
    return trips.cumulative_line_demand(clean_trip_frame(spark, root))


def monthly_line_rank(spark: SparkSession, root: str) -> DataFrame:
    return trips.monthly_line_rank(clean_trip_frame(spark, root))


def demand_rollup(spark: SparkSession, root: str) -> DataFrame:
    return trips.demand_rollup(clean_trip_frame(spark, root))


def demand_hour_pivot(spark: SparkSession, root: str) -> DataFrame:
    return trips.demand_hour_pivot(clean_trip_frame(spark, root))


def trip_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    return trips.trip_duration_stats(deduped_trip_frame(spark, root))


def turnstile_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return trips.turnstile_mismatch(deduped_trip_frame(spark, root))


def incident_rates_by_company(spark: SparkSession, root: str) -> DataFrame:
    return trips.incident_rates_by_company(deduped_trip_frame(spark, root))


def closing_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    return trips.closing_lag_profile(deduped_trip_frame(spark, root))


def day_type_demand(spark: SparkSession, root: str) -> DataFrame:
    return trips.day_type_demand(deduped_trip_frame(spark, root))


def vehicle_day_utilisation(spark: SparkSession, root: str) -> DataFrame:
    return trips.vehicle_day_utilisation(deduped_trip_frame(spark, root))


def departure_headways(spark: SparkSession, root: str) -> DataFrame:
    return trips.departure_headways(deduped_trip_frame(spark, root))


def empty_trip_share(spark: SparkSession, root: str) -> DataFrame:
    return trips.empty_trip_share(deduped_trip_frame(spark, root))


def trip_period_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return trips.trip_period_mismatch(clean_trip_frame(spark, root), inputs.trip_periods(spark, root))


def trip_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Store quarantined raw rows with their reason and loadable rows as clean trips; count per period and reason."""
    tagged = quality.quarantine_trips(raw_trips(spark, root))
    stored = _written(spark, tagged.where(F.col("reason").isNotNull()), root, "trip_quarantine")
    loadable = cleaning.clean_trips(tagged.where(F.col("reason").isNull()).drop("reason"))
    _written(spark, loadable, root, "clean_trips")
    return quality.trip_quarantine_counts(stored)


# ------------------------------------------------------------ both feeds --

def gps_trip_fleet_match(spark: SparkSession, root: str) -> DataFrame:
    return combined.gps_trip_fleet_match(clean_position_frame(spark, root), clean_trip_frame(spark, root))


def line_day_summary(spark: SparkSession, root: str) -> DataFrame:
    return combined.line_day_summary(clean_position_frame(spark, root), deduped_trip_frame(spark, root))


def passengers_per_vehicle_day(spark: SparkSession, root: str) -> DataFrame:
    return combined.passengers_per_vehicle_day(line_day_summary(spark, root))


def line_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return combined.line_code_conflicts(clean_position_frame(spark, root), clean_trip_frame(spark, root))


def line_vehicle_components(spark: SparkSession, root: str) -> DataFrame:
    return combined.line_vehicle_components(clean_position_frame(spark, root), deduped_trip_frame(spark, root))


# --------------------------------------------------------------- planning --

def line_ranking(spark: SparkSession, root: str) -> DataFrame:
    """All lines in order of their passengers, stored."""
    return _written(spark, planning.line_ranking(trips.line_totals(clean_trip_frame(spark, root))), root, "line_ranking")


def peak_fleet_requirement(spark: SparkSession, root: str) -> DataFrame:
    return planning.peak_fleet(deduped_trip_frame(spark, root))


def daily_demand_features(spark: SparkSession, root: str) -> DataFrame:
    """Demand of every line and day with past demand as features, stored."""
    return _written(spark, planning.daily_demand_features(deduped_trip_frame(spark, root)), root, "daily_demand_features")


def vehicle_line_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated history of each vehicle's main line, stored."""
    return _written(spark, planning.vehicle_line_history(deduped_trip_frame(spark, root)), root, "vehicle_line_history")


def vehicle_day_track_export(spark: SparkSession, root: str) -> DataFrame:
    """Ordered points of every vehicle and day, exported as JSON files for a map layer."""
    return _written(spark, planning.day_tracks(clean_position_frame(spark, root)), root, "vehicle_day_tracks", fmt="json")


def passenger_density_grid(spark: SparkSession, root: str) -> DataFrame:
    """Passengers per hour and grid cell, stored."""
    clean = clean_position_frame(spark, root, keep=("snapshot_id", "record_id"))
    return _written(spark, planning.passenger_grid(clean, deduped_trip_frame(spark, root)), root, "passenger_density_grid")


def line_corridor_overlap(spark: SparkSession, root: str) -> DataFrame:
    return planning.corridor_overlap(clean_position_frame(spark, root, keep=("snapshot_id", "record_id")))


# ----------------------------------------------------------- pilot fleet --

def pilot_trip_frame(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedupe_trips(cleaning.clean_trips(inputs.pilot_trip_log(spark, root)))


def pilot_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits of the pilot fleet to the stops of its lines with their tracks, stored."""
    clean = cleaning.clean_positions(inputs.pilot_positions(spark, root))
    return _written(spark, visits.stop_visits(clean, inputs.line_routes(spark, root)), root, "stop_visits")


def stop_visits(spark: SparkSession, root: str) -> DataFrame:
    return pilot_visits(spark, root).drop("trajeto")


def trip_audit(spark: SparkSession, root: str) -> DataFrame:
    """Trips and runs with their confirmation; all runs, and what is unconfirmed, are stored."""
    runs = _written(spark, visits.line_runs(pilot_visits(spark, root), inputs.line_routes(spark, root)), root, "line_runs")
    audit = _written(spark, visits.trip_audit(runs, pilot_trip_frame(spark, root)), root, "trip_audit")
    _written(spark, audit.where(~F.col("confere")), root, "trip_audit_unconfirmed")
    return audit


# Runs from this day on are forecast; those before are learned from.
FORECAST_FROM = "2024-12-13"


def arrival_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast arrivals of the latest runs at the stops ahead; the mean errors are stored apart."""
    stored = pilot_visits(spark, root)
    pairs = scratch_table(arrivals.stop_pairs(stored, visits.line_runs(stored, inputs.line_routes(spark, root))), "stop-pairs")
    forecasts = _written(spark, arrivals.forecast_arrivals(pairs, FORECAST_FROM), root, "arrival_forecast")
    _written(spark, arrivals.forecast_errors(forecasts), root, "arrival_forecast_errors")
    return forecasts.drop("simples")


def stop_travel_matrix(spark: SparkSession, root: str) -> DataFrame:
    return visits.travel_matrix(pilot_visits(spark, root))


def vehicle_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Store which vehicle should run which trip; vehicles needed per line and day."""
    return planning.block_totals(_written(spark, planning.vehicle_blocks(pilot_trip_frame(spark, root)), root, "vehicle_blocks"))


def demand_shifts(spark: SparkSession, root: str) -> DataFrame:
    return planning.demand_shifts(pilot_trip_frame(spark, root))


# ---------------------------------------------------------------- quality --

def feed_quality_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Daily measures of the position feed with their usual range, stored; alerts are stored apart too."""
    measures = _written(spark, quality.with_alerts(quality.feed_measures(raw_positions(spark, root))), root, "feed_measures")
    _written(spark, measures.where("alerta"), root, "feed_alerts")
    return measures


def monthly_operations_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly report per line, stored."""
    return _written(spark, trips.monthly_operations(deduped_trip_frame(spark, root)), root, "monthly_operations_report")


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_profile(clean_position_frame(spark, root), "clean_positions").unionByName(
        quality.null_profile(clean_trip_frame(spark, root), "clean_trips")
    )


def schema_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.schema_report(raw_trips(spark, root))


# Tables of each flow in the order in which they are made.
FLOWS = {
    "positions": ("position_records", "clean_positions", "density_grid_hourly", "active_vehicles_daily"),
    "trips": ("trip_log_raw", "clean_trips", "hourly_line_demand", "line_totals"),
}


def layer_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every layer and the change from the layer before.

    Derived layers are the stored tables of the last refresh, whose rows were counted when they were
    committed; a refresh that is missing, stopped or older than its inputs is finished first.
    """
    rows = {r.table_name: r.row_count for r in resume_refresh(spark, root).collect()}
    rows |= {"position_records": raw_positions(spark, root).count(), "trip_log_raw": raw_trips(spark, root).count()}
    counts = [(flow, step, table, rows[table]) for flow, tables in FLOWS.items() for step, table in enumerate(tables, 1)]
    return quality.layer_changes(spark.createDataFrame(counts, "flow string, step int, table_name string, row_count long"))


# ---------------------------------------------------------- approximate --

def approx_active_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_active_vehicles(clean_position_frame(spark, root))


def approx_grid_distinct(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_grid_distinct(clean_position_frame(spark, root))


def passenger_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.passenger_quantiles(deduped_trip_frame(spark, root))


def heavy_hitter_cells(spark: SparkSession, root: str) -> DataFrame:
    return approx.heavy_hitter_cells(clean_position_frame(spark, root), k=20)


def sampled_density_estimate(spark: SparkSession, root: str) -> DataFrame:
    return approx.sampled_density_estimate(raw_positions(spark, root), cleaning.clean_positions)


# --------------------------------------------------------------- sources --

def land_position_responses(spark: SparkSession, root: str) -> DataFrame:
    """Validate feed answers, store rejections with reasons and the landed raw position records."""
    ensure_checkpoint_dir(spark)
    # Bodies are parsed once; both outputs read the checkpointed envelopes.
    checked = responses.parse_envelopes(inputs.position_responses(spark, root)).drop("body").checkpoint(eager=True)
    _written(spark, responses.rejections(checked), root, "response_rejections")
    return _written(spark, responses.land_records(checked), root, "landed_position_records")


def response_rejections(spark: SparkSession, root: str) -> DataFrame:
    return responses.rejections(responses.parse_envelopes(inputs.position_responses(spark, root)))


# ---------------------------------------------------------------- plans --

def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all seven tables under the workspace; one (table_name, row_count) row per table."""
    return refresh_plan.refresh(
        spark, raw_positions(spark, root), raw_trips(spark, root), f"{workspace(spark, root)}/refresh"
    )


def resume_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Finish the last refresh of this input: committed steps are skipped, unfinished ones redone."""
    return refresh_plan.resume(
        spark, raw_positions(spark, root), raw_trips(spark, root), f"{workspace(spark, root)}/refresh"
    )


# ------------------------------------------------------ partition rebuild --

# Landing instant that splits the first build of the day-partitioned grid from the update.
REGRID_CUTOFF_UTC = "2024-12-20 00:00:00"


def regrid_changed_days(spark: SparkSession, root: str) -> DataFrame:
    """Build the day-partitioned grid from rows landed before the cutoff, then rebuild only touched days."""
    # The cutoff is a UTC instant: its wall clock read as UTC gives the epoch seconds.
    cutoff = F.timestamp_seconds(F.unix_timestamp(F.lit(REGRID_CUTOFF_UTC).cast("timestamp_ntz")))
    clean = clean_position_frame(spark, root, keep=("fetched_at",))
    path = f"{workspace(spark, root)}/grid_by_day"
    first = clean.where(F.col("fetched_at") < cutoff).drop("fetched_at")
    regrid.write_grid_days(regrid.grid_by_day(first), path, replace_all=True)
    changed = clean.where(F.col("fetched_at") >= cutoff).drop("fetched_at")
    regrid.rebuild_days(spark, clean.drop("fetched_at"), changed, path)
    return regrid.read_grid(spark, path)


# ----------------------------------------------------------------- models --

def hotspot_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.hotspot_clusters(clean_position_frame(spark, root), k=20)


def stop_detection(spark: SparkSession, root: str) -> DataFrame:
    return models.stop_detection(clean_position_frame(spark, root))


def route_shape_inference(spark: SparkSession, root: str) -> DataFrame:
    return models.route_shapes(clean_position_frame(spark, root))


def trip_track_matching(spark: SparkSession, root: str) -> DataFrame:
    return models.trip_track_matching(clean_position_frame(spark, root), deduped_trip_frame(spark, root))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.demand_forecast(deduped_trip_frame(spark, root))


def travel_time_model(spark: SparkSession, root: str) -> DataFrame:
    return models.fit_travel_time(models.trip_durations(deduped_trip_frame(spark, root)))


def speed_anomaly_detection(spark: SparkSession, root: str) -> DataFrame:
    return models.speed_anomalies(clean_position_frame(spark, root))
