"""Index of the DuckDB SQL that states each query's result, keyed by query name.

The SQL lives beside the operators it checks; this module only gathers it so
tests can compare every job with its statement.
"""

from __future__ import annotations

from transitlake.operators import combined_sql as c
from transitlake.operators import planning_sql as n
from transitlake.operators import positions_sql as p
from transitlake.operators import quality_sql as q
from transitlake.operators import trips_sql as t
from transitlake.operators import visits_sql as v
from transitlake.sources import responses_sql as r


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL over the raw tables registered as views."""
    return {
        "clean_positions": p.CLEAN_POSITIONS_ORACLE_SQL,
        "dedupe_positions": p.DEDUPE_POSITIONS_SQL,
        "active_vehicles_daily": p.ACTIVE_VEHICLES_DAILY_SQL,
        "density_grid_hourly": p.DENSITY_GRID_HOURLY_SQL,
        "heat_points": p.HEAT_POINTS_SQL,
        "grid_at_hour": p.GRID_AT_HOUR_SQL,
        "fleet_per_line": p.FLEET_PER_LINE_SQL,
        "line_hour_speed": p.LINE_HOUR_SPEED_SQL,
        "vehicle_daily_speed": p.VEHICLE_DAILY_SPEED_SQL,
        "grid_hotspots_topk": p.GRID_HOTSPOTS_TOPK_SQL,
        "grid_neighbourhood_density": p.GRID_NEIGHBOURHOOD_DENSITY_SQL,
        "snapshot_freshness": p.SNAPSHOT_FRESHNESS_SQL,
        "late_report_profile": p.LATE_REPORT_PROFILE_SQL,
        "position_quarantine": p.POSITION_QUARANTINE_SQL,
        "latest_vehicle_position": p.LATEST_VEHICLE_POSITION_SQL,
        "vehicle_hops": p.VEHICLE_HOPS_SQL,
        "vehicle_daily_distance": p.VEHICLE_DAILY_DISTANCE_SQL,
        "report_gaps": p.REPORT_GAPS_SQL,
        "vehicle_sessions": p.VEHICLE_SESSIONS_SQL,
        "stationary_periods": p.STATIONARY_PERIODS_SQL,
        "line_switches": p.LINE_SWITCHES_SQL,
        "bus_bunching": p.BUS_BUNCHING_SQL,
        "clean_trips": t.CLEAN_TRIPS_ORACLE_SQL,
        "dedupe_trips": t.DEDUPE_TRIPS_SQL,
        "hourly_line_demand": t.HOURLY_LINE_DEMAND_SQL,
        "line_totals": t.LINE_TOTALS_SQL,
        "top_lines": t.TOP_LINES_SQL,
        "monthly_trip_volume": t.MONTHLY_TRIP_VOLUME_SQL,
        "weekday_hour_profile": t.WEEKDAY_HOUR_PROFILE_SQL,
        "peak_hour_by_line": t.PEAK_HOUR_BY_LINE_SQL,
        "hourly_demand_share": t.HOURLY_DEMAND_SHARE_SQL,
        "cumulative_line_demand": t.CUMULATIVE_LINE_DEMAND_SQL,
        "monthly_line_rank": t.MONTHLY_LINE_RANK_SQL,
        "demand_rollup": t.DEMAND_ROLLUP_SQL,
        "demand_hour_pivot": t.DEMAND_HOUR_PIVOT_SQL,
        "trip_duration_stats": t.TRIP_DURATION_STATS_SQL,
        "turnstile_mismatch": t.TURNSTILE_MISMATCH_SQL,
        "incident_rates_by_company": t.INCIDENT_RATES_BY_COMPANY_SQL,
        "closing_lag_profile": t.CLOSING_LAG_PROFILE_SQL,
        "day_type_demand": t.DAY_TYPE_DEMAND_SQL,
        "vehicle_day_utilisation": t.VEHICLE_DAY_UTILISATION_SQL,
        "departure_headways": t.DEPARTURE_HEADWAYS_SQL,
        "empty_trip_share": t.EMPTY_TRIP_SHARE_SQL,
        "trip_period_mismatch": t.TRIP_PERIOD_MISMATCH_SQL,
        "trip_quarantine": t.TRIP_QUARANTINE_SQL,
        "gps_trip_fleet_match": c.GPS_TRIP_FLEET_MATCH_SQL,
        "line_day_summary": c.LINE_DAY_SUMMARY_SQL,
        "passengers_per_vehicle_day": c.PASSENGERS_PER_VEHICLE_DAY_SQL,
        "line_code_conflicts": c.LINE_CODE_CONFLICTS_SQL,
        "line_ranking": n.LINE_RANKING_SQL,
        "peak_fleet_requirement": n.PEAK_FLEET_SQL,
        "daily_demand_features": n.DAILY_DEMAND_FEATURES_SQL,
        "vehicle_line_history": n.VEHICLE_LINE_HISTORY_SQL,
        "vehicle_day_track_export": n.DAY_TRACKS_SQL,
        "passenger_density_grid": n.PASSENGER_GRID_SQL,
        "line_corridor_overlap": n.CORRIDOR_OVERLAP_SQL,
        "vehicle_blocks": n.VEHICLE_BLOCKS_SQL,
        "monthly_operations_report": t.MONTHLY_OPERATIONS_SQL,
        "feed_quality_alerts": q.FEED_QUALITY_ALERTS_SQL,
        "stop_visits": v.STOP_VISITS_SQL,
        "trip_audit": v.TRIP_AUDIT_SQL,
        "stop_travel_matrix": v.STOP_TRAVEL_MATRIX_SQL,
        "layer_reconcile": c.LAYER_RECONCILE_SQL,
        "null_profile": c.NULL_PROFILE_SQL,
        "schema_report": c.SCHEMA_REPORT_SQL,
        "full_refresh": c.FULL_REFRESH_SQL,
        "resume_refresh": c.FULL_REFRESH_SQL,
        "land_position_responses": r.LAND_POSITION_RESPONSES_SQL,
        "response_rejections": r.RESPONSE_REJECTIONS_SQL,
    }
