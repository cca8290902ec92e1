"""Column expressions shared by the jobs (all JVM-side built-ins, no Python UDFs)."""

from transitlake.functions.expressions import (
    EARTH_RADIUS_M,
    clock_minutes,
    departure_hour,
    haversine_m,
    hour_start,
    lenient_int,
    month_start,
    normal_line_code,
    parse_compact_timestamp,
    parse_dmy,
    parse_dmy_hm,
    plain_number,
    snap_to_grid,
    strict_clock,
    vehicle_number,
    wall_seconds,
)

__all__ = [
    "EARTH_RADIUS_M",
    "clock_minutes",
    "departure_hour",
    "haversine_m",
    "hour_start",
    "lenient_int",
    "month_start",
    "normal_line_code",
    "parse_compact_timestamp",
    "parse_dmy",
    "parse_dmy_hm",
    "plain_number",
    "snap_to_grid",
    "strict_clock",
    "vehicle_number",
    "wall_seconds",
]
