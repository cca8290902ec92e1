"""Golden rows for decoding positions and repairing trips, and the aggregates over them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transitlake.functions import lenient_int, parse_compact_timestamp, parse_dmy, plain_number, snap_to_grid, vehicle_number
from transitlake.operators import cleaning, positions, trips

POSITION_ROWS = [
    ("105;20240301081500;-19", "950163;-43", "971882;30193;0;636"),
    ("105;20240301081500;-19", "950163;-43", "971882;30193;0;636"),
    ("105;20240301084500;-19", "951000;-43", "972000;30193;0;150"),
    ("105;20240301085959;-19", "959999;-43", "979999;30194;0;151"),
    ("105;20240301090000;-20", "004500;-43", "971882;30194;0;1500"),
    ("205;20240301091000;-19", "92;-43", "94;40001;0;1501"),
    ("205;20240302000000;-19", "950163;-43", "971882;;0;-1"),
    ("205;n/a;-19", "950163;-43", "971882;40001;0;12.7"),
    ("305;20240302101500;-19", None, None),
    ("305;20240302103000", "950163;-43", "971882"),
]

T = dt.datetime


def _raw_positions(spark):
    return spark.createDataFrame(POSITION_ROWS, "c1 string, c2 string, c3 string")


def test_clean_positions_golden_rows(spark):
    got = [tuple(r) for r in cleaning.clean_positions(_raw_positions(spark)).collect()]
    assert got == [
        ("105", T(2024, 3, 1, 8, 15), -19.950163, -43.971882, "30193", 63.6),
        ("105", T(2024, 3, 1, 8, 15), -19.950163, -43.971882, "30193", 63.6),
        ("105", T(2024, 3, 1, 8, 45), -19.951, -43.972, "30193", 150.0),
        ("105", T(2024, 3, 1, 8, 59, 59), -19.959999, -43.979999, "30194", 15.1),
        ("105", T(2024, 3, 1, 9, 0), -20.0045, -43.971882, "30194", 150.0),
        ("205", T(2024, 3, 1, 9, 10), -19.92, -43.94, "40001", None),
        ("205", T(2024, 3, 2, 0, 0), -19.950163, -43.971882, "", None),
        ("205", None, -19.950163, -43.971882, "40001", 12.0),
        ("305", T(2024, 3, 2, 10, 15), -19.0, None, None, None),
        ("305", T(2024, 3, 2, 10, 30), 950163.0, -43.971882, None, None),
    ]


def test_active_vehicles_golden(spark):
    clean = cleaning.clean_positions(_raw_positions(spark))
    got = {(r.dia, r.linha): r.veiculos_ativos for r in positions.active_vehicles(clean).collect()}
    assert got == {
        (dt.date(2024, 3, 1), "105"): 2,
        (dt.date(2024, 3, 1), "205"): 1,
        (dt.date(2024, 3, 2), "205"): 1,
        (dt.date(2024, 3, 2), "305"): 0,
        (None, "205"): 1,
    }


def test_density_grid_golden(spark):
    clean = cleaning.clean_positions(_raw_positions(spark))
    got = sorted(
        (tuple(r) for r in positions.density_grid(clean).collect()),
        key=lambda t: (t[0] is None, t[0] or T(1, 1, 1), t[1], t[2] is None, t[2] or 0),
    )
    assert got == [
        (T(2024, 3, 1, 8), -19.96, -43.98, 4, 2),
        (T(2024, 3, 1, 9), -20.01, -43.98, 1, 1),
        (T(2024, 3, 1, 9), -19.93, -43.94, 1, 1),
        (T(2024, 3, 2, 0), -19.96, -43.98, 1, 1),
        (T(2024, 3, 2, 10), -19.0, None, 1, 0),
        (T(2024, 3, 2, 10), 950163.0, -43.98, 1, 0),
        (None, -19.96, -43.98, 1, 1),
    ]


TRIP_ROWS = [
    ("01/02/2024", "9206", "05:07", "40"),
    ("01/02/2024", "9206", "05:07", "40"),
    ("01/02/2024", "9206", "05:59", " 25 "),
    ("01/02/2024", "9206", "06:00", "12.7"),
    ("01/02/2024", "SC01A", "24:10", "30"),
    ("01/02/2024", "SC01A", None, "1.234"),
    ("31/02/2024", "SC01A", "07:00", "5"),
    ("02/03/2024", "0101", "08:00", "abc"),
    ("02/03/2024", "101", "08:00", "-3"),
    ("02/03/2024", None, "23:59", "36"),
]


def _raw_trips(spark):
    df = spark.createDataFrame(TRIP_ROWS, "a string, b string, c string, d string")
    # Published headers: upper case with a leading space; every other column absent.
    return df.toDF(" VIAGEM", " LINHA", " SAIDA", " TOTAL USUARIOS")


def test_clean_trips_skips_absent_columns(spark):
    clean = cleaning.clean_trips(_raw_trips(spark))
    assert clean.columns == ["viagem", "linha", "saida", "total_usuarios"]
    assert [r.total_usuarios for r in clean.collect()] == [40, 40, 25, 12, 30, 1, 5, None, -3, 36]


def test_hourly_demand_golden(spark):
    clean = cleaning.clean_trips(_raw_trips(spark))
    got = {(r.dia, r.hora_saida, r.linha): r.total_usuarios for r in trips.hourly_demand(clean).collect()}
    d1, d2 = dt.date(2024, 2, 1), dt.date(2024, 3, 2)
    assert got == {
        (d1, 5, "9206"): 105,
        (d1, 6, "9206"): 12,
        (d1, None, "SC01A"): 31,
        (d2, 8, "0101"): None,
        (d2, 8, "101"): -3,
        (d2, 23, None): 36,
        (None, None, "SC01A"): 5,
    }


def test_line_ranking_golden(spark):
    clean = cleaning.clean_trips(_raw_trips(spark))
    ranked = trips.top_lines(trips.line_totals(clean), k=10).collect()
    assert [(r.posicao, r.linha, r.total_usuarios) for r in ranked] == [
        (1, "9206", 117), (2, "SC01A", 36), (3, None, 36), (4, "101", -3), (5, "0101", None),
    ]


def test_lenient_int_cases(spark):
    cases = ["12.7", " 25 ", ".5", "-3", "+7", "1e2", "", "abc", "2147483648", "-2147483648", "1.234", "12,5", ".", None]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r[0] for r in df.select(lenient_int("s")).collect()]
    assert got == [12, 25, 0, -3, 7, None, None, None, None, -2147483648, 1, None, 0, None]


def test_timestamps_are_strict_and_zone_free(spark):
    df = spark.createDataFrame(
        [("20240310023000", "01/02/2024"), ("20240231000000", "31/02/2024"), ("2024-12-01 10:00:00", "1/2/2024")],
        "a string, b string",
    )
    got = [tuple(r) for r in df.select(parse_compact_timestamp("a"), parse_dmy("b")).collect()]
    assert got == [(T(2024, 3, 10, 2, 30), T(2024, 2, 1)), (None, None), (None, None)]


def test_grid_edges_fall_below(spark):
    df = spark.createDataFrame([(-19.92,), (-19.93,), (0.0,), (None,)], "x double")
    assert [r[0] for r in df.select(snap_to_grid(F.col("x"))).collect()] == [-19.93, -19.93, 0.0, None]


def test_require_width(spark):
    import pytest

    with pytest.raises(ValueError, match="2 columns"):
        cleaning.clean_positions(spark.createDataFrame([("a", "b")], "c1 string, c2 string"))


def test_trip_headers_blank_dropped_unknown_kept(spark):
    df = spark.createDataFrame([("01/02/2024", "x", "y", "z")], "a string, b string, c string, d string")
    # A blank header is dropped; an empty header read as _c3 and an unknown name stay as text.
    raw = df.toDF(" VIAGEM", " ", "EXTRA COL", "_c3")
    clean = cleaning.clean_trips(raw)
    assert clean.columns == ["viagem", "EXTRA COL", "_c3"]
    assert [tuple(r) for r in clean.collect()] == [(T(2024, 2, 1), "y", "z")]


def test_loose_times_are_null(spark):
    from transitlake.functions import departure_hour

    df = spark.createDataFrame([("1/2/2024", "5:07"), ("01/02/2024", "05:07:00"), ("01/02/2024", "23:59")], "d string, s string")
    got = [tuple(r) for r in df.select(parse_dmy("d"), departure_hour(parse_dmy("d"), F.col("s"))).collect()]
    assert got == [(None, None), (T(2024, 2, 1), None), (T(2024, 2, 1), 23)]


def test_packed_columns_bound_by_position(spark):
    raw = _raw_positions(spark).toDF("a", "b", "c")
    got = cleaning.clean_positions(raw, packed=None).first()
    assert (got.linha, got.veiculo, got.velocidade_kmh) == ("105", "30193", 63.6)


def test_coordinates_take_plain_numbers_only(spark):
    fractions = ["5d", "5f", "NaN", "5e1", "5 ", "", "0x1", "5L", "5.5", "5"]
    raw = spark.createDataFrame([("105;;-19", f"{f};Infinity", None) for f in fractions], "c1 string, c2 string, c3 string")
    got = cleaning.clean_positions(raw).collect()
    assert [r.lat for r in got] == [None, None, None, -195.0, -19.5, -19.0, None, None, None, -19.5]
    assert all(r.lon is None for r in got)


def test_vehicle_text_must_be_all_digits(spark):
    df = spark.createDataFrame([("30193",), ("30193\n",), (" 7",), ("",), (None,), ("007",)], "v string")
    assert [r[0] for r in df.select(vehicle_number("v")).collect()] == [30193, None, None, None, None, 7]


def test_packed_text_is_split_once_for_a_time(spark, capsys):
    raw = spark.createDataFrame([("105;20241201081500;-19",)], "c1 string")
    raw.select(parse_compact_timestamp(F.get(F.split("c1", ";", -1), 1))).explain("codegen")
    assert capsys.readouterr().out.count(".split(") == 1


def test_times_need_fourteen_digits_of_a_real_instant(spark):
    good = {"20241201081559": dt.datetime(2024, 12, 1, 8, 15, 59), "09991201081559": dt.datetime(999, 12, 1, 8, 15, 59)}
    bad = ["20241201081560", "09991201081560", "20240230000000", "20241201240000", "2024120108150", "202412010815000", " 2024120108150",
           "+2024120108150", "2024120108150.", "2024-12-01 08:15:00", "99999999999999999999", "n/a", "", None]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string").select("t", parse_compact_timestamp("t").alias("ts")).collect()
    assert {r.t: r.ts for r in rows} == good | dict.fromkeys(bad)


def test_numbers_are_plain_decimals(spark):
    good = {"-19.95": -19.95, "1e3": 1000.0, "1E-2": 0.01, " 5 ": 5.0, "5.": 5.0, "-.5": -0.5}
    bad = ["5d", "5f", "0x1p3", "0x1", "NaN", "inf", "-Infinity", "1e", "e", ".", "1.2.3", "", None]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string").select("t", plain_number("t").alias("x")).collect()
    assert {r.t: r.x for r in rows} == good | dict.fromkeys(bad)


@pytest.mark.parametrize("cell", [0.01, 0.0025, 0.00125])
def test_grid_edges_equal_the_rounded_product(spark, cell):
    x = F.col("x")
    points = spark.range(-400_000, 400_000, 7).select((F.col("id") / 10_000).alias("x")).unionByName(
        spark.createDataFrame([(1.5e9,), (-3.7e14,), (1e30,), (float("nan"),), (None,)], "x double"))
    assert points.where(~snap_to_grid("x", cell).eqNullSafe(F.round(F.floor(x / cell) * F.lit(cell), 4))).isEmpty()
