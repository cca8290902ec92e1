"""DuckDB SQL stating what the feed's quality measures return, used to test the Spark job."""

from __future__ import annotations

from transitlake.operators.positions_sql import CLEAN_POSITIONS_SQL

FEED_QUALITY_ALERTS_SQL = f"""WITH clean AS (
  SELECT r.fetched_at, c.* FROM (SELECT *, row_number() OVER () AS i FROM (SELECT DISTINCT ON (snapshot_id, record_id) * FROM position_records ORDER BY snapshot_id, record_id)) r
  POSITIONAL JOIN ({CLEAN_POSITIONS_SQL.replace("position_records", "(SELECT DISTINCT ON (snapshot_id, record_id) * FROM position_records ORDER BY snapshot_id, record_id)")}) c
), days AS (
  SELECT CAST(fetched_at AS DATE) AS dia, count(*) AS n, count_if("timestamp" IS NULL) AS h, count_if(coalesce(veiculo, '') = '') AS v,
         count_if(lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0)) AS p, count_if(velocidade_kmh IS NULL) AS s
  FROM clean GROUP BY 1
), landed AS (
  SELECT CAST(fetched_at AS DATE) AS dia, count(*) AS linhas FROM position_records GROUP BY 1
), measures AS (
  SELECT dia, unnest(['registros', 'repetidos', 'sem_horario', 'sem_veiculo', 'sem_posicao', 'sem_velocidade']) AS medida,
         unnest([CAST(n AS DOUBLE), (linhas - n) / linhas, h / n, v / n, p / n, s / n]) AS valor
  FROM days JOIN landed USING (dia)
), ranges AS (
  SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(valor) OVER w END AS media, CASE WHEN count(*) OVER w = 7 THEN stddev_pop(valor) OVER w END AS desvio
  FROM measures WINDOW w AS (PARTITION BY medida ORDER BY dia ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, coalesce(abs(valor - media) > 3 * desvio AND abs(valor - media) > 1e-9, false) AS alerta FROM ranges
"""
