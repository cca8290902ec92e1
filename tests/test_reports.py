"""Reports, tracks and planning tables against rows worked out by hand; all rows are made up here."""

import datetime as dt

import pytest

from transitlake.operators import cleaning, positions, tracks

DAY = dt.date(2024, 3, 4)  # a Monday
TRIP = "viagem timestamp_ntz, linha string, saida string, chegada string, veiculo int, total_usuarios int, period string"
REPORT = "linha string, timestamp timestamp_ntz, lat double, lon double, veiculo string, velocidade_kmh double"


def _at(clock, day=DAY):
    hours, minutes = map(int, clock.split(":"))
    return dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=hours, minutes=minutes)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(x is None, x if x is not None else 0) for x in r])


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        (_at("0:00"), "A", "07:00", "07:30", 1, 10, "03"), (_at("0:00"), "A", "07:00", "07:30", 1, 10, "04"), (_at("0:00"), "A", "07:20", "08:00", 2, 5, "03"),
        (_at("0:00"), "A", "07:30", "07:50", 1, None, "03"), (_at("0:00"), "B", "24:10", None, 1, 15, "03"), (_at("0:00", DAY + dt.timedelta(6)), "A", "23:50", "00:10", 1, 0, "03"),
        (None, "B", "08:00", "08:10", None, 2, "03"),
    ]
    return spark.createDataFrame(rows, TRIP)


@pytest.fixture(scope="module")
def reports(spark):
    def report(clock, lat, vehicle="v", line="A", speed=0.0, lon=-43.9):
        return (line, _at(clock), lat, lon, vehicle, speed)

    rows = [report("07:00", -19.90), report("07:00", -19.90), report("07:06", -19.90), report("07:12", -19.90), report("07:13", -19.91, speed=30.0),
            report("07:14", -19.91, line="B", speed=150.0), report("09:00", -19.91, line="B"), report("07:13", -19.911, "w", speed=None), report("23:59", -19.9, "w", line=None),
            ("A", None, -19.9, -43.9, "w", 5.0), ("A", _at("07:13"), 0.0, 0.0, "w", 5.0), ("A", _at("07:13"), -19.91, -43.9, "", 5.0)]
    return spark.createDataFrame(rows, REPORT)


def test_copies_of_trips_and_positions(spark, log):
    assert cleaning.dedupe_trips(log).count() == 6 and "period" not in cleaning.dedupe_trips(log).columns
    raw = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (2, 1, "a"), (1, 2, None)], "snapshot_id long, record_id long, c1 string")
    assert _rows(cleaning.dedupe_positions(raw)) == [(1, 1, "a"), (1, 2, None), (2, 1, "a")]


def test_fleet_and_single_hour(reports):
    assert _rows(positions.fleet_per_line(reports)) == [("A", 3), ("B", 1), (None, 1)]
    assert _rows(positions.grid_at_hour(positions.density_grid(reports), _at("09:00"))) == [(_at("09:00"), -19.91, -43.9, 1, 1)]
    tagged = positions.quarantine_counts(positions.tag_quarantine(reports))
    assert _rows(tagged) == [(DAY, "bad_speed", 1), (DAY, "no_fix", 1), (DAY, "no_vehicle", 1), (DAY, "usable", 8), (None, "no_time", 1)]


def test_hops_gaps_and_sessions(reports):
    own = reports.where("veiculo = 'v'")
    hops = tracks.vehicle_hops(own)
    got = [(r.prev_timestamp, r.timestamp, round(r.distancia_m), r.segundos, r.salto) for r in hops.orderBy("timestamp").collect()]
    assert got == [(_at("07:00"), _at("07:06"), 0, 360, False), (_at("07:06"), _at("07:12"), 0, 360, False), (_at("07:12"), _at("07:13"), 1112, 60, False),
                   (_at("07:13"), _at("07:14"), 0, 60, False), (_at("07:14"), _at("09:00"), 0, 6360, False)]
    assert _rows(tracks.report_gaps(own)) == [("v", DAY, _at("07:14"), _at("09:00"), 106.0)]
    assert _rows(tracks.vehicle_sessions(own)) == [("v", 1, _at("07:00"), _at("07:14"), 6, 2), ("v", 2, _at("09:00"), _at("09:00"), 1, 1)]
    assert _rows(tracks.vehicle_daily_distance(hops)) == [("v", DAY, 5, pytest.approx(1.112, abs=0.001))]


def test_stops_switches_and_bunching(reports):
    assert _rows(tracks.stationary_periods(reports)) == [("v", _at("07:00"), _at("07:12"), 3)]
    assert _rows(tracks.line_switches(reports)) == [("v", DAY, 2, 1)]
    assert _rows(tracks.bus_bunching(reports)) == [("A", DAY, "v", "w", 1)]
