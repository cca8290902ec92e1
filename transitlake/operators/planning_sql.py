"""DuckDB SQL stating what the planning queries return, used to test the Spark jobs."""

from __future__ import annotations

from transitlake.operators.positions_sql import CLEAN_POSITIONS_SQL
from transitlake.operators.trips_sql import CLEAN_TRIPS_SQL

_CLOCK = "'([01][0-9]|2[0-3]):[0-5][0-9]'"
_FORM = """CASE WHEN ltrim(upper(trim(linha)), '0') = '' AND upper(trim(linha)) <> '' THEN '0'
                ELSE ltrim(upper(trim(linha)), '0') END"""

_TRIPS = f"""WITH clean_trips AS ({CLEAN_TRIPS_SQL}),
dedup AS (SELECT DISTINCT * EXCLUDE (period) FROM clean_trips),
trips AS (SELECT *, CAST(viagem AS DATE) AS dia FROM dedup WHERE linha IS NOT NULL AND viagem IS NOT NULL)
"""

_CELLS = f"""clean_positions AS ({CLEAN_POSITIONS_SQL}),
reports AS (
  SELECT DISTINCT snapshot_id, record_id, {_FORM} AS forma, date_trunc('hour', "timestamp") AS hora,
         round(floor(lat / 0.01) * 0.01, 4) AS grid_lat, round(floor(lon / 0.01) * 0.01, 4) AS grid_lon
  FROM clean_positions WHERE linha IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0))
"""

LINE_RANKING_SQL = _TRIPS + """, totals AS (
  SELECT linha, CAST(sum(total_usuarios) AS BIGINT) AS total_usuarios FROM clean_trips GROUP BY linha)
SELECT CAST(row_number() OVER (ORDER BY total_usuarios DESC NULLS LAST, linha NULLS LAST) AS INTEGER) AS posicao,
       linha, total_usuarios FROM totals
"""

# Counts the running trips anew at every departure of the line-day.
PEAK_FLEET_SQL = _TRIPS + f""", t AS (
  SELECT row_number() OVER () AS id, linha, dia, a, CASE WHEN b < a THEN b + INTERVAL 1 DAY ELSE b END AS b FROM (
    SELECT linha, dia, dia + CAST(saida AS TIME) AS a, dia + CAST(chegada AS TIME) AS b FROM trips
    WHERE regexp_full_match(saida, {_CLOCK}) AND regexp_full_match(chegada, {_CLOCK}) AND saida <> chegada)),
moments AS (SELECT DISTINCT linha, dia, a AS m FROM t),
running AS (SELECT m.linha, m.dia, m.m, count(*) AS n FROM moments m
            JOIN t ON t.linha = m.linha AND t.dia = m.dia AND t.a <= m.m AND m.m < t.b GROUP BY 1, 2, 3),
best AS (SELECT linha, dia, max(n) AS pico FROM running GROUP BY 1, 2)
SELECT linha, dia, (SELECT count(*) FROM t WHERE t.linha = best.linha AND t.dia = best.dia) AS viagens, pico,
       (SELECT min(m) FROM running r WHERE r.linha = best.linha AND r.dia = best.dia AND r.n = best.pico) AS inicio_pico
FROM best
"""

DAILY_DEMAND_FEATURES_SQL = _TRIPS + """, d AS (
  SELECT linha, dia, count(*) AS viagens, coalesce(sum(total_usuarios), 0) AS usuarios
  FROM trips WHERE year(dia) = 2024 GROUP BY 1, 2),
g AS (SELECT l.linha, c.dia, coalesce(viagens, 0) AS viagens, CAST(coalesce(usuarios, 0) AS BIGINT) AS usuarios
      FROM (SELECT DISTINCT linha FROM d) l
      CROSS JOIN (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS dia) c
      LEFT JOIN d ON d.linha = l.linha AND d.dia = c.dia)
SELECT g.linha, g.dia, CAST(isodow(g.dia) AS INTEGER) AS dia_semana, g.viagens, g.usuarios,
       d1.usuarios AS usuarios_1d, d7.usuarios AS usuarios_7d,
       CASE WHEN d7.dia IS NOT NULL THEN avg(g.usuarios) OVER (PARTITION BY g.linha ORDER BY g.dia
         RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) END AS media_7d,
       (d7.usuarios + d14.usuarios + d21.usuarios + d28.usuarios) / 4 AS media_4s
FROM g LEFT JOIN g d1 ON d1.linha = g.linha AND d1.dia = g.dia - 1
LEFT JOIN g d7 ON d7.linha = g.linha AND d7.dia = g.dia - 7
LEFT JOIN g d14 ON d14.linha = g.linha AND d14.dia = g.dia - 14
LEFT JOIN g d21 ON d21.linha = g.linha AND d21.dia = g.dia - 21
LEFT JOIN g d28 ON d28.linha = g.linha AND d28.dia = g.dia - 28
"""

VEHICLE_LINE_HISTORY_SQL = _TRIPS + """, c AS (
  SELECT veiculo, dia, linha, count(*) AS n FROM trips WHERE veiculo IS NOT NULL GROUP BY 1, 2, 3),
m AS (SELECT veiculo, dia, linha FROM c QUALIFY row_number() OVER (PARTITION BY veiculo, dia ORDER BY n DESC, linha) = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY veiculo ORDER BY dia)
              - row_number() OVER (PARTITION BY veiculo, linha ORDER BY dia) AS run FROM m),
p AS (SELECT veiculo, linha, run, min(dia) AS inicio, count(*) AS dias FROM r GROUP BY 1, 2, 3)
SELECT veiculo, linha, inicio, CAST(lead(inicio) OVER (PARTITION BY veiculo ORDER BY inicio) - 1 AS DATE) AS fim, dias FROM p
"""

DAY_TRACKS_SQL = f"""WITH clean_positions AS ({CLEAN_POSITIONS_SQL}),
points AS (SELECT DISTINCT veiculo, CAST("timestamp" AS DATE) AS dia, "timestamp", lat, lon FROM clean_positions
           WHERE "timestamp" IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND veiculo <> '' AND NOT (lat = 0 AND lon = 0))
SELECT veiculo, dia, CAST(row_number() OVER (PARTITION BY veiculo, dia ORDER BY "timestamp", lat, lon) AS INTEGER) AS ordem,
       "timestamp", lat, lon FROM points
"""

PASSENGER_GRID_SQL = _TRIPS + f""", {_CELLS},
carried AS (SELECT dia + to_hours(CAST(substr(saida, 1, 2) AS INTEGER)) AS hora, {_FORM} AS forma, sum(total_usuarios) AS u
            FROM trips WHERE total_usuarios >= 0 AND regexp_full_match(saida, {_CLOCK}) GROUP BY 1, 2),
cells AS (SELECT hora, forma, grid_lat, grid_lon, count(*) AS n FROM reports WHERE hora IS NOT NULL GROUP BY 1, 2, 3, 4),
totals AS (SELECT hora, forma, sum(n) AS total FROM cells GROUP BY 1, 2)
SELECT hora, grid_lat, grid_lon, CAST(sum(u * n / total) AS DOUBLE) AS usuarios, count(*) AS linhas
FROM cells JOIN totals USING (hora, forma) JOIN carried USING (hora, forma) GROUP BY 1, 2, 3
"""

CORRIDOR_OVERLAP_SQL = f"""WITH {_CELLS},
cells AS (SELECT forma, grid_lat, grid_lon, count(*) AS n FROM reports GROUP BY 1, 2, 3),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY forma) AS parte FROM cells)
SELECT a.forma AS linha_a, b.forma AS linha_b, count(*) AS celulas, least(1.0, sum(least(a.parte, b.parte))) AS sobreposicao
FROM shares a JOIN shares b ON a.grid_lat = b.grid_lat AND a.grid_lon = b.grid_lon AND a.forma < b.forma GROUP BY 1, 2
"""

# Vehicles needed at an end of the line are the most departures there, at any time, that no arrival came before.
VEHICLE_BLOCKS_SQL = _TRIPS.replace("trip_log_raw", "pilot_trip_log") + f""", ran AS (
  SELECT linha, dia, pc, date_diff('minute', TIME '00:00', CAST(saida AS TIME)) AS a,
         date_diff('minute', TIME '00:00', CAST(chegada AS TIME)) AS b
  FROM trips WHERE linha IS NOT NULL AND dia IS NOT NULL AND pc IN (1, 2) AND saida <> chegada
    AND regexp_full_match(saida, {_CLOCK}) AND regexp_full_match(chegada, {_CLOCK})
), moves AS (
  SELECT linha, dia, pc AS ponta, a AS minuto, 1 AS falta FROM ran
  UNION ALL SELECT linha, dia, 3 - pc, CASE WHEN b < a THEN b + 1440 ELSE b END, -1 FROM ran
), missing AS (
  SELECT linha, dia, ponta, sum(falta) OVER (PARTITION BY linha, dia, ponta ORDER BY minuto) AS n FROM moves
), needed AS (
  SELECT linha, dia, greatest(0, max(n) FILTER (ponta = 1)) AS inicio_a, greatest(0, max(n) FILTER (ponta = 2)) AS inicio_b
  FROM missing GROUP BY linha, dia
)
SELECT linha, dia, viagens, CAST(inicio_a + inicio_b AS BIGINT) AS veiculos, CAST(inicio_a AS BIGINT) AS inicio_a, CAST(inicio_b AS BIGINT) AS inicio_b
FROM needed JOIN (SELECT linha, dia, count(*) AS viagens FROM ran GROUP BY linha, dia) USING (linha, dia)
"""
