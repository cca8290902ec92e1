"""Approximate aggregates stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from transitlake.operators import approx, cleaning, positions
from transitlake.sources import inputs


def test_approx_distinct_within_five_percent(spark, small_root):
    clean = cleaning.clean_positions(inputs.position_records(spark, small_root))
    exact = positions.active_vehicles(clean)
    est = approx.approx_active_vehicles(clean)
    joined = exact.join(est, exact["dia"].eqNullSafe(est["dia"]) & exact["linha"].eqNullSafe(est["linha"]), "full_outer")
    bad = joined.where(
        F.col("veiculos_ativos").isNull() | F.col("veiculos_estimados").isNull()
        | (F.abs(F.col("veiculos_estimados") - F.col("veiculos_ativos")) > 0.05 * F.col("veiculos_ativos"))
    )
    assert bad.count() == 0


def test_sketches_merge_across_days(spark, small_root):
    clean = cleaning.clean_positions(inputs.position_records(spark, small_root))
    merged = approx.merge_vehicle_sketches(approx.active_vehicle_sketches(clean), "linha")
    exact = positions.fleet_per_line(clean)
    joined = exact.join(merged, exact["linha"].eqNullSafe(merged["linha"]))
    assert joined.count() == exact.count()
    assert joined.where(F.abs(F.col("veiculos_estimados") - F.col("veiculos")) > 0.05 * F.col("veiculos")).count() == 0


def test_passenger_quantiles_close_to_exact(spark, small_root):
    trips = cleaning.dedupe_trips(cleaning.clean_trips(inputs.trip_log_raw(spark, small_root)))
    est = {r.linha: (r.viagens, r.p50, r.p90) for r in approx.passenger_quantiles(trips).collect()}
    values = {}
    for r in trips.where(F.col("total_usuarios").isNotNull()).select("linha", "total_usuarios").collect():
        values.setdefault(r.linha, []).append(r.total_usuarios)
    for line, vs in values.items():
        vs.sort()
        for q, got in ((0.5, est[line][1]), (0.9, est[line][2])):
            exact = next(v for i, v in enumerate(vs) if (i + 1) >= q * len(vs))
            tol = 1 if abs(exact) < 50 else 0.02 * abs(exact)
            assert abs(got - exact) <= tol, (line, q, got, exact)
        assert est[line][0] == len(vs)


def test_heavy_hitters_are_the_top_cells(spark, small_root):
    clean = cleaning.clean_positions(inputs.position_records(spark, small_root))
    got = approx.heavy_hitter_cells(clean, k=20).collect()
    counts = sorted(
        (r.n for r in positions.grid_keys(clean).where(F.col("grid_lat").isNotNull() & F.col("grid_lon").isNotNull())
         .groupBy("grid_lat", "grid_lon").agg(F.count(F.lit(1)).alias("n")).collect()),
        reverse=True,
    )
    assert len(got) == min(20, len(counts))
    twentieth = counts[len(got) - 1]
    assert all(r.pontos_estimados >= 0.98 * twentieth for r in got)
