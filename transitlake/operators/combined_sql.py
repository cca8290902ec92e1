"""DuckDB SQL stating what the two-feed and quality queries return, used to test the Spark jobs."""

from __future__ import annotations

from transitlake.operators.positions_sql import CLEAN_POSITIONS_SQL, DENSITY_GRID_HOURLY_SQL
from transitlake.operators.trips_sql import CLEAN_TRIPS_SQL

_WITH = f"""WITH clean_positions AS ({CLEAN_POSITIONS_SQL}),
clean_trips AS ({CLEAN_TRIPS_SQL}),
dedup AS (SELECT DISTINCT * EXCLUDE (period) FROM clean_trips),
gps AS (SELECT DISTINCT CAST("timestamp" AS DATE) AS dia, linha, CAST(veiculo AS BIGINT) AS v FROM clean_positions
        WHERE "timestamp" IS NOT NULL AND linha IS NOT NULL AND regexp_full_match(veiculo, '[0-9]+')),
trp AS (SELECT DISTINCT CAST(viagem AS DATE) AS dia, linha, CAST(veiculo AS BIGINT) AS v FROM clean_trips
        WHERE viagem IS NOT NULL AND linha IS NOT NULL AND veiculo IS NOT NULL)
"""

GPS_TRIP_FLEET_MATCH_SQL = _WITH + """, days AS (SELECT dia FROM gps INTERSECT SELECT dia FROM trp),
j AS (SELECT coalesce(g.dia, t.dia) AS dia, coalesce(g.linha, t.linha) AS linha,
             g.v IS NOT NULL AS ing, t.v IS NOT NULL AS int_
      FROM gps g FULL OUTER JOIN trp t ON g.dia = t.dia AND g.linha = t.linha AND g.v = t.v)
SELECT dia, linha, CAST(count(*) FILTER (WHERE ing AND NOT int_) AS BIGINT) AS so_gps,
       CAST(count(*) FILTER (WHERE int_ AND NOT ing) AS BIGINT) AS so_viagens,
       CAST(count(*) FILTER (WHERE ing AND int_) AS BIGINT) AS ambos
FROM j WHERE dia IN (SELECT dia FROM days) GROUP BY 1, 2
"""

_SUMMARY = _WITH + """, ts AS (
  SELECT CAST(viagem AS DATE) AS dia, linha, CAST(count(*) AS BIGINT) AS viagens,
         CAST(sum(total_usuarios) AS BIGINT) AS total_usuarios
  FROM dedup WHERE viagem IS NOT NULL AND linha IS NOT NULL GROUP BY 1, 2),
ps AS (
  SELECT CAST("timestamp" AS DATE) AS dia, linha, CAST(count(*) AS BIGINT) AS relatos,
         CAST(count(DISTINCT veiculo) AS BIGINT) AS veiculos_ativos, avg(velocidade_kmh) AS velocidade_media
  FROM clean_positions WHERE "timestamp" IS NOT NULL AND linha IS NOT NULL GROUP BY 1, 2),
summary AS (
  SELECT coalesce(ts.dia, ps.dia) AS dia, coalesce(ts.linha, ps.linha) AS linha, viagens, total_usuarios,
         relatos, veiculos_ativos, velocidade_media
  FROM ts FULL OUTER JOIN ps ON ts.dia = ps.dia AND ts.linha = ps.linha)
"""

LINE_DAY_SUMMARY_SQL = _SUMMARY + "SELECT * FROM summary"

PASSENGERS_PER_VEHICLE_DAY_SQL = _SUMMARY + """
SELECT dia, linha, total_usuarios, veiculos_ativos, total_usuarios / veiculos_ativos AS usuarios_por_veiculo
FROM summary WHERE total_usuarios IS NOT NULL AND veiculos_ativos IS NOT NULL AND veiculos_ativos > 0
"""

LINE_CODE_CONFLICTS_SQL = _WITH + r""", spell AS (
  SELECT linha, sum(p) AS p, sum(t) AS t FROM (
    SELECT linha, 1 AS p, 0 AS t FROM clean_positions WHERE linha IS NOT NULL
    UNION ALL SELECT linha, 0, 1 FROM clean_trips WHERE linha IS NOT NULL) GROUP BY linha),
norm AS (
  SELECT CASE WHEN ltrim(upper(trim(linha)), '0') = '' AND upper(trim(linha)) <> '' THEN '0'
              ELSE ltrim(upper(trim(linha)), '0') END AS forma_normal,
         linha, CAST(p AS BIGINT) AS linhas_posicoes, CAST(t AS BIGINT) AS linhas_viagens FROM spell)
SELECT * FROM norm WHERE forma_normal IN (SELECT forma_normal FROM norm GROUP BY 1 HAVING count(*) >= 2)
"""

LAYER_RECONCILE_SQL = f"""WITH counts AS (
  SELECT 'positions' AS flow, 1 AS step, 'position_records' AS table_name, (SELECT count(*) FROM position_records) AS row_count
  UNION ALL SELECT 'positions', 2, 'clean_positions', (SELECT count(*) FROM position_records)
  UNION ALL SELECT 'positions', 3, 'density_grid_hourly', (SELECT count(*) FROM ({DENSITY_GRID_HOURLY_SQL}))
  UNION ALL SELECT 'positions', 4, 'active_vehicles_daily', (SELECT count(*) FROM (
      SELECT DISTINCT CAST(c."timestamp" AS DATE), c.linha FROM ({CLEAN_POSITIONS_SQL}) c))
  UNION ALL SELECT 'trips', 1, 'trip_log_raw', (SELECT count(*) FROM trip_log_raw)
  UNION ALL SELECT 'trips', 2, 'clean_trips', (SELECT count(*) FROM trip_log_raw)
  UNION ALL SELECT 'trips', 3, 'hourly_line_demand', (SELECT count(*) FROM (
      SELECT DISTINCT CAST(viagem AS DATE) AS dia,
        CASE WHEN viagem IS NOT NULL AND regexp_full_match(saida, '([01][0-9]|2[0-3]):[0-5][0-9]')
             THEN substr(saida, 1, 2) END AS h, linha FROM ({CLEAN_TRIPS_SQL})))
  UNION ALL SELECT 'trips', 4, 'line_totals', (SELECT count(DISTINCT coalesce(linha, chr(0))) FROM trip_log_raw))
SELECT flow, CAST(step AS INTEGER) AS step, table_name, CAST(row_count AS BIGINT) AS row_count,
       CAST(row_count - lag(row_count) OVER (PARTITION BY flow ORDER BY step) AS BIGINT) AS change
FROM counts
"""


_POSITION_COLUMNS = ("linha", "timestamp", "lat", "lon", "veiculo", "velocidade_kmh")
_TRIP_COLUMNS = (
    "viagem", "linha", "sublinha", "pc", "concessionaria", "saida", "veiculo", "chegada", "catraca_saida",
    "catraca_chegada", "ocorrencia", "justificativa", "tipo_dia", "extensao", "falha_mecanica",
    "evento_inseguro", "indicador_fechamento", "data_fechamento", "total_usuarios", "empresa_operadora", "period",
)


def _null_rows(table: str, columns) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(count(*) - count(\"{c}\") AS BIGINT) AS null_count, "
        f"CASE WHEN count(*) > 0 THEN (count(*) - count(\"{c}\")) / count(*) END AS null_share FROM {table}"
        for c in columns
    )


NULL_PROFILE_SQL = (
    f"WITH clean_positions AS ({CLEAN_POSITIONS_SQL}),\nclean_trips AS ({CLEAN_TRIPS_SQL})\n"
    + _null_rows("clean_positions", _POSITION_COLUMNS) + "\nUNION ALL " + _null_rows("clean_trips", _TRIP_COLUMNS)
)

# Every expected column is a column of the raw table, so a column is 'ok'
# where it holds a value in the period and 'missing' where it never does.
SCHEMA_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT period, '{c}' AS column_name, CASE WHEN count({c}) > 0 THEN 'ok' ELSE 'missing' END AS status, "
    f"CAST(count(*) AS BIGINT) AS rows FROM trip_log_raw GROUP BY period"
    for c in _TRIP_COLUMNS[:-1]
)

FULL_REFRESH_SQL = f"""WITH clean_positions AS ({CLEAN_POSITIONS_SQL}),
clean_trips AS ({CLEAN_TRIPS_SQL})
SELECT 'clean_positions' AS table_name, (SELECT count(*) FROM position_records) AS row_count
UNION ALL SELECT 'clean_trips', (SELECT count(*) FROM trip_log_raw)
UNION ALL SELECT 'active_vehicles_daily', (SELECT count(*) FROM (SELECT DISTINCT CAST("timestamp" AS DATE), linha FROM clean_positions))
UNION ALL SELECT 'density_grid_hourly', (SELECT count(*) FROM ({DENSITY_GRID_HOURLY_SQL}))
UNION ALL SELECT 'hourly_line_demand', (SELECT count(*) FROM (
    SELECT DISTINCT CAST(viagem AS DATE),
      CASE WHEN viagem IS NOT NULL AND regexp_full_match(saida, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN substr(saida, 1, 2) END,
      linha FROM clean_trips))
UNION ALL SELECT 'line_totals', (SELECT count(*) FROM (SELECT DISTINCT linha FROM trip_log_raw))
UNION ALL SELECT 'heat_points', (SELECT count(*) FROM ({DENSITY_GRID_HOURLY_SQL}))
"""
