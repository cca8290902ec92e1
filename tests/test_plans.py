"""Plan shapes: cleaning is one projection, scans are pruned, nothing is evaluated in Python."""

from transitlake import jobs
from transitlake.operators import cleaning, trips
from transitlake.sources import inputs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_shuffle(spark, small_root):
    for df in (cleaning.clean_positions(inputs.position_records(spark, small_root)),
               cleaning.clean_trips(inputs.trip_log_raw(spark, small_root))):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "EvalPython" not in plan


def test_line_totals_reads_two_columns(spark, small_root):
    plan = _plan(trips.line_totals(cleaning.clean_trips(inputs.trip_log_raw(spark, small_root))))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema.startswith("struct<linha:string,total_usuarios:string>")


NON_WRITING = [
    "fleet_per_line", "line_hour_speed", "vehicle_daily_speed", "grid_hotspots_topk", "grid_neighbourhood_density",
    "snapshot_freshness", "late_report_profile", "latest_vehicle_position", "vehicle_hops", "report_gaps",
    "vehicle_sessions", "stationary_periods", "line_switches", "bus_bunching", "top_lines", "monthly_trip_volume",
    "peak_hour_by_line", "demand_rollup", "demand_hour_pivot", "departure_headways", "gps_trip_fleet_match",
    "line_day_summary", "null_profile", "schema_report", "approx_active_vehicles", "passenger_quantiles",
]


def test_no_python_evaluation(spark, small_root):
    for name in NON_WRITING:
        plan = _plan(getattr(jobs, name)(spark, small_root))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, name
