"""DuckDB SQL stating what the position queries return, used to test the Spark jobs.

Each constant is one query over the raw tables registered as views under
their own names (``position_records``).  The SQL restates the rules
independently of the Spark code: integer text is matched by pattern before
its integer part is cast (DuckDB's own cast rounds ``12.7``), timestamps are
matched against a fixed-width pattern before parsing, and lists count from 1.
"""

from __future__ import annotations

# Clean position reports, one row per raw row.
CLEAN_POSITIONS_SQL = r"""
SELECT
  snapshot_id, record_id, fetched_at,
  a[1] AS linha,
  CASE WHEN regexp_full_match(a[2], '[0-9]{14}') THEN try_strptime(a[2], '%Y%m%d%H%M%S') END AS "timestamp",
  TRY_CAST(NULLIF(concat_ws('.', a[3], b[1]), '') AS DOUBLE) AS lat,
  TRY_CAST(NULLIF(concat_ws('.', b[2], c[1]), '') AS DOUBLE) AS lon,
  c[2] AS veiculo,
  CASE WHEN spd BETWEEN 0 AND 150 THEN CAST(spd AS DOUBLE)
       WHEN spd BETWEEN 151 AND 1500 THEN CAST(spd AS DOUBLE) / 10 END AS velocidade_kmh
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(c[4], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*) *')
         THEN TRY_CAST(regexp_extract(c[4], '^ *([+-]?)', 1) || '0' || regexp_extract(c[4], '^ *[+-]?([0-9]*)', 1) AS INTEGER)
    END AS spd
  FROM (
    SELECT *, string_split(c1, ';') AS a, string_split(c2, ';') AS b, string_split(c3, ';') AS c
    FROM position_records
  ) s0
) s1
"""

_WITH_CLEAN = f"WITH clean_positions AS ({CLEAN_POSITIONS_SQL})\n"

CLEAN_POSITIONS_ORACLE_SQL = (
    _WITH_CLEAN + 'SELECT linha, "timestamp", lat, lon, veiculo, velocidade_kmh FROM clean_positions'
)

ACTIVE_VEHICLES_DAILY_SQL = _WITH_CLEAN + """
SELECT CAST("timestamp" AS DATE) AS dia, linha, CAST(count(DISTINCT veiculo) AS BIGINT) AS veiculos_ativos
FROM clean_positions GROUP BY ALL
"""

_GRID = _WITH_CLEAN + """, grid AS (
SELECT date_trunc('hour', "timestamp") AS hora,
       round(floor(lat / CAST(0.01 AS DOUBLE)) * CAST(0.01 AS DOUBLE), 4) AS grid_lat,
       round(floor(lon / CAST(0.01 AS DOUBLE)) * CAST(0.01 AS DOUBLE), 4) AS grid_lon,
       CAST(count(*) AS BIGINT) AS pontos,
       CAST(count(DISTINCT veiculo) AS BIGINT) AS veiculos_distintos
FROM clean_positions GROUP BY 1, 2, 3)
"""

DENSITY_GRID_HOURLY_SQL = _GRID + "SELECT * FROM grid"

HEAT_POINTS_SQL = _GRID + "SELECT grid_lat, grid_lon, pontos FROM grid"

GRID_AT_HOUR_SQL = _GRID + "SELECT * FROM grid WHERE hora = TIMESTAMP '2024-12-10 08:00:00'"

FLEET_PER_LINE_SQL = _WITH_CLEAN + """
SELECT linha, CAST(count(DISTINCT veiculo) AS BIGINT) AS veiculos FROM clean_positions GROUP BY linha
"""

LINE_HOUR_SPEED_SQL = _WITH_CLEAN + """
SELECT linha, CAST(hour("timestamp") AS INTEGER) AS hora, CAST(count(*) AS BIGINT) AS relatos,
       avg(velocidade_kmh) AS velocidade_media,
       avg(velocidade_kmh) FILTER (WHERE velocidade_kmh > 0) AS moving_media
FROM clean_positions
WHERE "timestamp" IS NOT NULL AND linha IS NOT NULL AND velocidade_kmh IS NOT NULL
GROUP BY 1, 2
"""

VEHICLE_DAILY_SPEED_SQL = _WITH_CLEAN + """
SELECT veiculo, CAST("timestamp" AS DATE) AS dia, CAST(count(*) AS BIGINT) AS relatos,
       CAST(count(velocidade_kmh) AS BIGINT) AS com_velocidade, avg(velocidade_kmh) AS velocidade_media,
       max(velocidade_kmh) AS velocidade_max,
       CAST(count(*) FILTER (WHERE velocidade_kmh = 0) AS BIGINT) AS parado
FROM clean_positions
WHERE "timestamp" IS NOT NULL AND veiculo IS NOT NULL AND veiculo <> ''
GROUP BY 1, 2
"""

GRID_HOTSPOTS_TOPK_SQL = _GRID + """
SELECT hora, CAST(posicao AS INTEGER) AS posicao, grid_lat, grid_lon, pontos, veiculos_distintos FROM (
  SELECT *, row_number() OVER (PARTITION BY hora ORDER BY pontos DESC, veiculos_distintos DESC,
                               grid_lat, grid_lon) AS posicao
  FROM grid WHERE hora IS NOT NULL AND grid_lat IS NOT NULL AND grid_lon IS NOT NULL
) WHERE posicao <= 5
"""

GRID_NEIGHBOURHOOD_DENSITY_SQL = _GRID + """, cells AS (
  SELECT *, CAST(round(grid_lat * 100) AS BIGINT) AS i, CAST(round(grid_lon * 100) AS BIGINT) AS j
  FROM grid WHERE hora IS NOT NULL AND grid_lat IS NOT NULL AND grid_lon IS NOT NULL)
SELECT a.hora, a.grid_lat, a.grid_lon, a.pontos, CAST(sum(b.pontos) AS BIGINT) AS vizinhanca
FROM cells a JOIN cells b ON a.hora = b.hora AND abs(a.i - b.i) <= 1 AND abs(a.j - b.j) <= 1
GROUP BY 1, 2, 3, 4
"""

_LAG = 'epoch(fetched_at)::BIGINT - epoch("timestamp")::BIGINT'

SNAPSHOT_FRESHNESS_SQL = _WITH_CLEAN + f"""
SELECT snapshot_id, min(fetched_at) AS fetched_at, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT record_id) AS BIGINT) AS distinct_records,
       CAST(count("timestamp") AS BIGINT) AS parsed,
       min({_LAG}) AS min_lag_s, max({_LAG}) AS max_lag_s,
       CAST(count(*) FILTER (WHERE {_LAG} > 600) AS BIGINT) AS stale,
       CAST(count(*) FILTER (WHERE {_LAG} < 0) AS BIGINT) AS ahead
FROM clean_positions GROUP BY snapshot_id
"""

LATE_REPORT_PROFILE_SQL = _WITH_CLEAN + f"""
SELECT CAST("timestamp" AS DATE) AS dia,
       CASE WHEN {_LAG} < 0 THEN 'ahead' WHEN {_LAG} < 60 THEN '0-60s' WHEN {_LAG} < 600 THEN '60-600s'
            WHEN {_LAG} < 3600 THEN '10-60min' WHEN {_LAG} < 21600 THEN '1-6h' ELSE '>6h' END AS band,
       CAST(count(*) AS BIGINT) AS reports
FROM clean_positions WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

POSITION_QUARANTINE_SQL = _WITH_CLEAN + """
SELECT CAST("timestamp" AS DATE) AS dia,
  CASE WHEN "timestamp" IS NULL THEN 'no_time'
       WHEN veiculo IS NULL OR veiculo = '' THEN 'no_vehicle'
       WHEN lat IS NULL OR lon IS NULL THEN 'no_position'
       WHEN lat = 0 AND lon = 0 THEN 'no_fix'
       WHEN lat NOT BETWEEN -20.3 AND -19.5 OR lon NOT BETWEEN -44.3 AND -43.6 THEN 'out_of_area'
       WHEN velocidade_kmh IS NULL THEN 'bad_speed'
       ELSE 'usable' END AS reason,
  CAST(count(*) AS BIGINT) AS linhas
FROM clean_positions GROUP BY 1, 2
"""

LATEST_VEHICLE_POSITION_SQL = _WITH_CLEAN + """
SELECT veiculo, "timestamp", linha, lat, lon, velocidade_kmh, snapshot_id FROM (
  SELECT *, row_number() OVER (PARTITION BY veiculo ORDER BY "timestamp" DESC, snapshot_id DESC,
                               record_id DESC) AS rn
  FROM clean_positions WHERE "timestamp" IS NOT NULL AND veiculo IS NOT NULL AND veiculo <> ''
) WHERE rn = 1
"""

_USABLE = _WITH_CLEAN + """, usable AS (
  SELECT DISTINCT veiculo, "timestamp", lat, lon FROM clean_positions
  WHERE "timestamp" IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    AND veiculo IS NOT NULL AND veiculo <> '' AND NOT (lat = 0 AND lon = 0)),
hops AS (
  SELECT veiculo, "timestamp", prev_timestamp, distancia_m, segundos,
         CASE WHEN segundos <> 0 THEN distancia_m / segundos * 3.6 END AS velocidade_implicita
  FROM (
    SELECT veiculo, "timestamp", prev_timestamp,
      2 * 6371008.8 * asin(sqrt(least(1.0,
        pow(sin((radians(lat) - radians(plat)) / 2), 2)
        + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2)))) AS distancia_m,
      epoch("timestamp")::BIGINT - epoch(prev_timestamp)::BIGINT AS segundos
    FROM (
      SELECT *, lag("timestamp") OVER w AS prev_timestamp, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
      FROM usable WINDOW w AS (PARTITION BY veiculo ORDER BY "timestamp", lat, lon)
    ) WHERE prev_timestamp IS NOT NULL
  ))
"""

VEHICLE_HOPS_SQL = _USABLE + """
SELECT *, velocidade_implicita > 150 AS salto FROM hops
"""

VEHICLE_DAILY_DISTANCE_SQL = _USABLE + """
SELECT veiculo, CAST("timestamp" AS DATE) AS dia, CAST(count(*) AS BIGINT) AS hops, sum(distancia_m) / 1000 AS km
FROM hops
WHERE CAST("timestamp" AS DATE) = CAST(prev_timestamp AS DATE) AND NOT coalesce(velocidade_implicita > 150, false)
GROUP BY 1, 2
"""

REPORT_GAPS_SQL = _WITH_CLEAN + """
SELECT veiculo, dia, inicio, fim, (epoch(fim)::BIGINT - epoch(inicio)::BIGINT) / 60.0 AS minutos FROM (
  SELECT veiculo, dia, lag(t) OVER (PARTITION BY veiculo, dia ORDER BY t) AS inicio, t AS fim FROM (
    SELECT DISTINCT veiculo, CAST("timestamp" AS DATE) AS dia, "timestamp" AS t FROM clean_positions
    WHERE "timestamp" IS NOT NULL AND veiculo IS NOT NULL AND veiculo <> '')
) WHERE epoch(fim)::BIGINT - epoch(inicio)::BIGINT > 600
"""

VEHICLE_SESSIONS_SQL = _WITH_CLEAN + """, rows_ AS (
  SELECT veiculo, "timestamp" AS t, linha FROM clean_positions
  WHERE "timestamp" IS NOT NULL AND veiculo IS NOT NULL AND veiculo <> ''),
times AS (
  SELECT veiculo, t, CASE WHEN lag(t) OVER w IS NULL OR epoch(t) - epoch(lag(t) OVER w) > 1800 THEN 1 ELSE 0 END AS s
  FROM (SELECT DISTINCT veiculo, t FROM rows_) WINDOW w AS (PARTITION BY veiculo ORDER BY t)),
numbered AS (
  SELECT veiculo, t, sum(s) OVER (PARTITION BY veiculo ORDER BY t ROWS UNBOUNDED PRECEDING) AS sessao FROM times)
SELECT r.veiculo, CAST(n.sessao AS INTEGER) AS sessao, min(r.t) AS inicio, max(r.t) AS fim,
       CAST(count(*) AS BIGINT) AS relatos, CAST(count(DISTINCT r.linha) AS BIGINT) AS linhas
FROM rows_ r JOIN numbered n ON r.veiculo = n.veiculo AND r.t = n.t
GROUP BY 1, 2
"""

STATIONARY_PERIODS_SQL = _WITH_CLEAN + """, times AS (
  SELECT veiculo, "timestamp" AS t, min(velocidade_kmh) AS v FROM clean_positions
  WHERE "timestamp" IS NOT NULL AND velocidade_kmh IS NOT NULL AND veiculo IS NOT NULL AND veiculo <> ''
  GROUP BY 1, 2),
flagged AS (
  SELECT *, CASE WHEN v = 0 AND coalesce(lag(v) OVER w, 1) <> 0 THEN 1 ELSE 0 END AS s
  FROM times WINDOW w AS (PARTITION BY veiculo ORDER BY t)),
runs AS (
  SELECT *, sum(s) OVER (PARTITION BY veiculo ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM flagged)
SELECT veiculo, min(t) AS inicio, max(t) AS fim, CAST(count(*) AS BIGINT) AS relatos
FROM runs WHERE v = 0 GROUP BY veiculo, run
HAVING epoch(max(t)) - epoch(min(t)) >= 600
"""

LINE_SWITCHES_SQL = _WITH_CLEAN + """
SELECT veiculo, dia, CAST(count(DISTINCT linha) AS BIGINT) AS linhas, CAST(sum(chg) AS BIGINT) AS trocas FROM (
  SELECT veiculo, CAST("timestamp" AS DATE) AS dia, linha,
    CASE WHEN lag(linha) OVER (PARTITION BY veiculo, CAST("timestamp" AS DATE) ORDER BY "timestamp", linha) <> linha
         THEN 1 ELSE 0 END AS chg
  FROM clean_positions
  WHERE "timestamp" IS NOT NULL AND linha IS NOT NULL AND veiculo IS NOT NULL AND veiculo <> '')
GROUP BY 1, 2 HAVING count(DISTINCT linha) >= 2
"""

BUS_BUNCHING_SQL = _WITH_CLEAN + """, u AS (
  SELECT DISTINCT linha, veiculo, "timestamp" AS t, lat, lon FROM clean_positions
  WHERE "timestamp" IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND linha IS NOT NULL
    AND veiculo IS NOT NULL AND veiculo <> '' AND NOT (lat = 0 AND lon = 0))
SELECT a.linha, CAST(least(a.t, b.t) AS DATE) AS dia, a.veiculo AS veiculo_a, b.veiculo AS veiculo_b,
       CAST(count(*) AS BIGINT) AS encontros
FROM u a JOIN u b ON a.linha = b.linha AND a.veiculo < b.veiculo
  AND abs(epoch(a.t) - epoch(b.t)) <= 60
WHERE 2 * 6371008.8 * asin(sqrt(least(1.0,
        pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) <= 200
GROUP BY 1, 2, 3, 4
"""

DEDUPE_POSITIONS_SQL = """
SELECT DISTINCT snapshot_id, record_id, fetched_at, c1, c2, c3, c4 FROM position_records
"""
