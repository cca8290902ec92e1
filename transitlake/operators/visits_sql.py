"""DuckDB SQL stating what the queries over stop visits return, used to test the Spark jobs."""

from __future__ import annotations

from transitlake.operators.positions_sql import CLEAN_POSITIONS_SQL
from transitlake.operators.trips_sql import CLEAN_TRIPS_SQL

_PILOT_POSITIONS = CLEAN_POSITIONS_SQL.replace("position_records", "pilot_positions")
_PILOT_TRIPS = CLEAN_TRIPS_SQL.replace("trip_log_raw", "pilot_trip_log")


def _normal(code: str) -> str:
    text = f"upper(trim({code}))"
    return f"CASE WHEN {text} <> '' AND ltrim({text}, '0') = '' THEN '0' ELSE ltrim({text}, '0') END"


_VISITS = f"""stops AS (
  SELECT linha, n, s.stop_id, s.lat, s.lon
  FROM (SELECT linha, unnest(stops) AS s, generate_subscripts(stops, 1) AS n FROM line_routes)
  WHERE s.stop_id IS NOT NULL AND s.lat IS NOT NULL AND s.lon IS NOT NULL
), reports AS (
  SELECT veiculo, {_normal('linha')} AS linha, "timestamp" AS t, lat, lon FROM ({_PILOT_POSITIONS})
  WHERE linha IS NOT NULL AND "timestamp" IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND veiculo <> ''
  QUALIFY row_number() OVER (PARTITION BY veiculo, {_normal('linha')}, t ORDER BY lat, lon) = 1
), ordered AS (
  SELECT *, row_number() OVER w AS i, t > lag(t) OVER w + INTERVAL 10 MINUTE AS gap FROM reports WINDOW w AS (PARTITION BY veiculo, linha ORDER BY t)
), tracks AS (
  SELECT *, count_if(coalesce(gap, true)) OVER (PARTITION BY veiculo, linha ORDER BY t) AS trajeto FROM ordered
), served AS (
  SELECT r.*, stop_id, i - row_number() OVER (PARTITION BY veiculo, linha, trajeto, stop_id ORDER BY t) AS visita
  FROM (SELECT DISTINCT k.*, s.stop_id FROM tracks k JOIN stops s USING (linha)
        WHERE 2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians(s.lat - k.lat) / 2), 2)
              + cos(radians(k.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - k.lon) / 2), 2)))) <= 100) r
), visits AS (
  SELECT veiculo, linha, stop_id AS parada, min(t) AS chegada, max(t) AS saida, count(*) AS relatos, trajeto
  FROM served GROUP BY veiculo, linha, trajeto, stop_id, visita
)"""

STOP_VISITS_SQL = f"WITH {_VISITS}\nSELECT * EXCLUDE (trajeto) FROM visits"

TRIP_AUDIT_SQL = f"""WITH {_VISITS}, ends AS (
  SELECT linha, arg_min(stop_id, n) AS a, arg_max(stop_id, n) AS b FROM stops GROUP BY linha
), at_ends AS (
  SELECT v.*, lag(parada) OVER w AS de, lag(saida) OVER w AS inicio
  FROM visits v JOIN ends e ON v.linha = e.linha AND parada IN (a, b)
  WINDOW w AS (PARTITION BY veiculo, v.linha, trajeto ORDER BY chegada, saida, parada)
), runs AS (
  SELECT DISTINCT veiculo, linha, inicio FROM at_ends WHERE de <> parada
), driven AS (
  SELECT CAST(veiculo AS BIGINT) AS veiculo, linha, inicio FROM runs WHERE regexp_full_match(veiculo, '[0-9]+')
), logged AS (
  SELECT DISTINCT CAST(veiculo AS BIGINT) AS veiculo, {_normal('linha')} AS linha, viagem + to_minutes(
         CAST(substr(saida, 1, 2) AS INT) * 60 + CAST(substr(saida, 4, 2) AS INT)) AS inicio
  FROM ({_PILOT_TRIPS})
  WHERE linha IS NOT NULL AND veiculo IS NOT NULL AND regexp_full_match(saida, '([01][0-9]|2[0-3]):[0-5][0-9]')
    AND CAST(viagem AS DATE) IN (SELECT CAST(inicio AS DATE) FROM runs)
)
SELECT 'viagem' AS tipo, *, EXISTS (SELECT 1 FROM driven d WHERE d.veiculo = l.veiculo AND d.linha = l.linha
       AND d.inicio BETWEEN l.inicio - INTERVAL 5 MINUTE AND l.inicio + INTERVAL 5 MINUTE) AS confere FROM logged l
UNION ALL
SELECT 'percurso', *, EXISTS (SELECT 1 FROM logged l WHERE d.veiculo = l.veiculo AND d.linha = l.linha
       AND d.inicio BETWEEN l.inicio - INTERVAL 5 MINUTE AND l.inicio + INTERVAL 5 MINUTE) FROM (SELECT DISTINCT * FROM driven) d
"""

STOP_TRAVEL_MATRIX_SQL = f"""WITH RECURSIVE {_VISITS}, rides AS (
  SELECT CAST(chegada AS DATE) AS dia, veiculo || '/' || linha || '/' || trajeto AS carro, parada, chegada, saida
  FROM visits WHERE CAST(chegada AS DATE) = CAST(saida AS DATE)
), reached AS (
  SELECT DISTINCT dia, parada AS origem, parada, dia + INTERVAL 7 HOUR AS hora FROM rides
  UNION
  SELECT r.dia, r.origem, b.parada, min(b.chegada) FROM reached r
  JOIN rides a ON a.dia = r.dia AND a.parada = r.parada AND a.saida >= r.hora
  JOIN rides b ON b.dia = a.dia AND b.carro = a.carro AND b.chegada > a.saida
  GROUP BY r.dia, r.origem, b.parada
)
SELECT dia, origem, parada AS destino, min(hora) AS chegada FROM reached WHERE origem <> parada GROUP BY dia, origem, parada
"""
