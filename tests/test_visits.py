"""Stop visits, runs, trip checks, forecasts and travel times on a small line; all rows are made up here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transitlake.operators import arrivals, visits

DAY = dt.datetime(2024, 12, 2)
REPORT = "linha string, timestamp timestamp_ntz, lat double, lon double, veiculo string"


def _at(clock, day=DAY):
    hours, minutes = clock.split(":")
    return day + dt.timedelta(hours=int(hours), minutes=int(minutes))


@pytest.fixture(scope="module")
def routes(spark):
    # Stops 1 km apart, from south to north; the last one of the list lacks a coordinate and is no stop.
    stops = [(n, -19.9 + n / 100, -43.9) for n in range(1, 5)] + [(5, None, -43.9)]
    return spark.createDataFrame([("105", stops), ("7", stops[:2])], "linha string, stops array<struct<stop_id: long, lat: double, lon: double>>")


@pytest.fixture(scope="module")
def served(spark, routes):
    def report(clock, place, vehicle="30", line="105"):
        return (line, _at(clock), -19.9 + place / 100, -43.9, vehicle)

    rows = [
        report("06:50", 1), report("06:59", 1), report("07:03", 1.5), report("07:05", 2), report("07:10", 3), report("07:15", 4),
        report("07:24", 4), report("07:30", 3), report("07:35", 2), report("07:44", 1),
        report("07:44", 1), report("07:44", 2.5),  # repeated; of two positions at a time the lower latitude counts
        report("08:00", 4),  # after a silence of 16 minutes: another track, so no run
        report("09:00", 2, "x", " 0105"), report("09:05", 3, "x"), report("09:09", 1, "", "105"), report("09:09", 1, None, "105"),
        report("07:20", 1, "31", "7"), report("07:29", 2, "31", "7"), report("23:58", 1, "40"), report("24:03", 1, "40"),
        ("105", None, -19.89, -43.9, "30"), ("999", _at("07:00"), -19.89, -43.9, "30"),
    ]
    return visits.stop_visits(spark.createDataFrame(rows, REPORT).repartition(3), routes).cache()


def test_visits(served):
    got = sorted((r.veiculo, r.linha, r.parada, r.chegada, r.saida, r.relatos) for r in served.collect())
    assert got == sorted([
        ("30", "105", 1, _at("06:50"), _at("06:59"), 2), ("30", "105", 2, _at("07:05"), _at("07:05"), 1),
        ("30", "105", 3, _at("07:10"), _at("07:10"), 1), ("30", "105", 4, _at("07:15"), _at("07:24"), 2),
        ("30", "105", 3, _at("07:30"), _at("07:30"), 1), ("30", "105", 2, _at("07:35"), _at("07:35"), 1),
        ("30", "105", 1, _at("07:44"), _at("07:44"), 1), ("30", "105", 4, _at("08:00"), _at("08:00"), 1),
        ("x", "105", 2, _at("09:00"), _at("09:00"), 1), ("x", "105", 3, _at("09:05"), _at("09:05"), 1),
        ("31", "7", 1, _at("07:20"), _at("07:20"), 1), ("31", "7", 2, _at("07:29"), _at("07:29"), 1),
        ("40", "105", 1, _at("23:58"), _at("24:03"), 2),
    ])


def test_runs_and_trip_audit(spark, served, routes):
    runs = visits.line_runs(served, routes)
    assert sorted((r.veiculo, r.inicio, r.fim) for r in runs.collect()) == [
        ("30", _at("06:59"), _at("07:15")), ("30", _at("07:24"), _at("07:44")), ("31", _at("07:20"), _at("07:29"))]
    log = [("105", DAY, 30, "07:04"), ("0105", DAY, 30, "07:30"), ("105", DAY, 30, "9:00"), ("105", DAY, None, "07:00"), ("7", DAY, 31, "07:15"),
           ("7", DAY, 31, "07:15"), ("105", DAY + dt.timedelta(1), 30, "07:00")]
    trips = spark.createDataFrame(log, "linha string, viagem timestamp_ntz, veiculo int, saida string")
    assert sorted(map(tuple, visits.trip_audit(runs, trips).collect())) == [
        ("percurso", 30, "105", _at("06:59"), True), ("percurso", 30, "105", _at("07:24"), False), ("percurso", 31, "7", _at("07:20"), True),
        ("viagem", 30, "105", _at("07:04"), True), ("viagem", 30, "105", _at("07:30"), False), ("viagem", 31, "7", _at("07:15"), True)]


def test_travel_times_change_vehicles(served):
    got = {(r.origem, r.destino): r.chegada for r in visits.travel_matrix(served).collect()}
    # From stop 1 the first vehicle has left at 06:59, so the one of line 7 brings passengers to stop 2 for a change.
    assert got == {(1, 2): _at("07:29"), (1, 3): _at("09:05"), (2, 1): _at("07:44"), (2, 3): _at("07:10"), (2, 4): _at("07:15"),
                   (3, 1): _at("07:44"), (3, 2): _at("07:35"), (3, 4): _at("07:15"), (4, 1): _at("07:44"), (4, 2): _at("07:35"), (4, 3): _at("07:30")}


def test_forecasts_follow_the_hour(spark):
    # A ride takes 10 minutes at noon and 20 in the rush hour.
    rows = [("9", "L", _at(clock, DAY + dt.timedelta(day)), 1, _at(clock, DAY + dt.timedelta(day)), 2, _at(clock, DAY + dt.timedelta(day, 60 * minutes)))
            for day in range(5) for clock, minutes in (("12:00", 10), ("18:00", 20))]
    rows.append(("9", "new", _at("12:00", DAY + dt.timedelta(4)), 8, _at("12:00", DAY + dt.timedelta(4)), 9, _at("12:30", DAY + dt.timedelta(4))))
    pairs = spark.createDataFrame(rows, "veiculo string, linha string, inicio timestamp_ntz, origem long, momento timestamp_ntz, destino long, chegada timestamp_ntz")
    found = arrivals.forecast_arrivals(pairs, "2024-12-06")
    assert sorted((r.linha, (r.previsao - r.momento).seconds // 60, r.simples is None) for r in found.collect()) == [
        ("L", 10, False), ("L", 20, False), ("new", 10, True)]
    assert tuple(arrivals.forecast_errors(found).first()) == (2, 0.0, 300.0)
    assert {(r.previsao - r.momento).seconds for r in arrivals.forecast_arrivals(pairs, "2000-01-01").select("previsao", "momento").collect()} == {600}


def test_pairs_of_stops_stay_within_a_run(served, routes):
    pairs = arrivals.stop_pairs(served, visits.line_runs(served, routes)).where(F.col("veiculo") == "30")
    assert sorted((r.inicio, r.origem, r.destino) for r in pairs.collect()) == sorted(
        [(_at("06:59"), a, b) for a in range(1, 5) for b in range(a + 1, 5)] + [(_at("07:24"), a, b) for a in range(1, 5) for b in range(1, a)])
