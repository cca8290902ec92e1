"""DuckDB SQL stating what the trip queries return, used to test the Spark jobs.

Each constant is one query over the raw tables registered as views under
their own names (``trip_log_raw``, ``trip_periods``).  Integer text is
matched by pattern before its integer part is cast, dates are matched against
fixed-width patterns before parsing, and sums are cast to BIGINT.
"""

from __future__ import annotations

_INT_COLUMNS = (
    "sublinha", "pc", "concessionaria", "veiculo", "catraca_saida", "catraca_chegada",
    "tipo_dia", "extensao", "total_usuarios", "empresa_operadora",
)


def _lenient_int(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]*) *') "
        f"THEN TRY_CAST(regexp_extract({col}, '^ *([+-]?)', 1) || '0' || "
        f"regexp_extract({col}, '^ *[+-]?([0-9]*)', 1) AS INTEGER) END AS {col}"
    )


# Clean trips, one row per raw row (period kept).
CLEAN_TRIPS_SQL = f"""
SELECT
  CASE WHEN regexp_full_match(viagem, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(viagem, '%d/%m/%Y') END AS viagem,
  linha, {_lenient_int('sublinha')}, {_lenient_int('pc')}, {_lenient_int('concessionaria')}, saida,
  {_lenient_int('veiculo')}, chegada, {_lenient_int('catraca_saida')}, {_lenient_int('catraca_chegada')},
  ocorrencia, justificativa, {_lenient_int('tipo_dia')}, {_lenient_int('extensao')},
  falha_mecanica, evento_inseguro, indicador_fechamento,
  CASE WHEN regexp_full_match(data_fechamento, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime(data_fechamento, '%d/%m/%Y %H:%M') END AS data_fechamento,
  {_lenient_int('total_usuarios')}, {_lenient_int('empresa_operadora')}, period
FROM trip_log_raw
"""

_HOUR = (
    "CASE WHEN viagem IS NOT NULL AND regexp_full_match(saida, '([01][0-9]|2[0-3]):[0-5][0-9]') "
    "THEN CAST(substr(saida, 1, 2) AS INTEGER) END"
)

_WITH = f"""WITH clean_trips AS ({CLEAN_TRIPS_SQL}),
keyed AS (SELECT *, CAST(viagem AS DATE) AS dia, {_HOUR} AS hora_saida,
                 CAST(date_trunc('month', CAST(viagem AS DATE)) AS DATE) AS mes FROM clean_trips),
dedup AS (SELECT DISTINCT * EXCLUDE (period) FROM clean_trips),
dkeyed AS (SELECT *, CAST(viagem AS DATE) AS dia, {_HOUR} AS hora_saida,
                  CAST(date_trunc('month', CAST(viagem AS DATE)) AS DATE) AS mes FROM dedup)
"""

CLEAN_TRIPS_ORACLE_SQL = _WITH + "SELECT * FROM clean_trips"

DEDUPE_TRIPS_SQL = _WITH + "SELECT * FROM dedup"

HOURLY_LINE_DEMAND_SQL = _WITH + """
SELECT dia, hora_saida, linha, CAST(sum(total_usuarios) AS BIGINT) AS total_usuarios FROM keyed GROUP BY 1, 2, 3
"""

LINE_TOTALS_SQL = _WITH + """
SELECT linha, CAST(sum(total_usuarios) AS BIGINT) AS total_usuarios FROM clean_trips GROUP BY linha
"""

TOP_LINES_SQL = _WITH + """
SELECT CAST(row_number() OVER (ORDER BY total_usuarios DESC NULLS LAST, linha ASC NULLS LAST) AS INTEGER) AS posicao,
       linha, total_usuarios
FROM (SELECT linha, CAST(sum(total_usuarios) AS BIGINT) AS total_usuarios FROM clean_trips GROUP BY linha)
ORDER BY posicao LIMIT 10
"""

MONTHLY_TRIP_VOLUME_SQL = _WITH + """
SELECT mes, CAST(count(*) AS BIGINT) AS viagens, CAST(sum(total_usuarios) AS BIGINT) AS total_usuarios
FROM keyed GROUP BY mes
"""

WEEKDAY_HOUR_PROFILE_SQL = _WITH + """
SELECT CAST(isodow(dia) AS INTEGER) AS dia_semana, hora_saida, CAST(count(*) AS BIGINT) AS viagens,
       CAST(sum(total_usuarios) AS BIGINT) AS total_usuarios
FROM keyed GROUP BY 1, 2
"""

PEAK_HOUR_BY_LINE_SQL = _WITH + """, per_hour AS (
  SELECT linha, hora_saida, CAST(sum(total_usuarios) AS BIGINT) AS s FROM keyed
  WHERE linha IS NOT NULL AND hora_saida IS NOT NULL AND total_usuarios IS NOT NULL GROUP BY 1, 2)
SELECT linha, hora_pico, usuarios_pico, usuarios_linha,
       CASE WHEN usuarios_linha <> 0 THEN usuarios_pico / usuarios_linha END AS share
FROM (
  SELECT linha, hora_saida AS hora_pico, s AS usuarios_pico,
         CAST(sum(s) OVER (PARTITION BY linha) AS BIGINT) AS usuarios_linha,
         row_number() OVER (PARTITION BY linha ORDER BY s DESC, hora_saida) AS rn
  FROM per_hour) WHERE rn = 1
"""

HOURLY_DEMAND_SHARE_SQL = _WITH + """, d AS (
  SELECT dia, hora_saida, linha, CAST(sum(total_usuarios) AS BIGINT) AS total_usuarios FROM keyed
  WHERE dia IS NOT NULL AND hora_saida IS NOT NULL AND linha IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CASE WHEN sum(total_usuarios) OVER (PARTITION BY dia, linha) <> 0
               THEN total_usuarios / sum(total_usuarios) OVER (PARTITION BY dia, linha) END AS share
FROM d
"""

CUMULATIVE_LINE_DEMAND_SQL = _WITH + """
SELECT linha, dia, usuarios_dia,
       CAST(sum(usuarios_dia) OVER (PARTITION BY linha ORDER BY dia ROWS UNBOUNDED PRECEDING) AS BIGINT) AS acumulado
FROM (SELECT linha, dia, CAST(coalesce(sum(total_usuarios), 0) AS BIGINT) AS usuarios_dia FROM keyed
      WHERE viagem IS NOT NULL AND linha IS NOT NULL GROUP BY 1, 2)
"""

MONTHLY_LINE_RANK_SQL = _WITH + """
SELECT mes, linha, total_usuarios,
       CAST(dense_rank() OVER (PARTITION BY mes ORDER BY total_usuarios DESC) AS INTEGER) AS posicao
FROM (SELECT mes, linha, CAST(coalesce(sum(total_usuarios), 0) AS BIGINT) AS total_usuarios FROM keyed
      WHERE viagem IS NOT NULL AND linha IS NOT NULL GROUP BY 1, 2)
"""

DEMAND_ROLLUP_SQL = _WITH + """
SELECT CAST(3 - (grouping(mes) + grouping(linha) + grouping(hora_saida)) AS INTEGER) AS level,
       mes, linha, hora_saida, CAST(count(*) AS BIGINT) AS viagens, CAST(sum(total_usuarios) AS BIGINT) AS total_usuarios
FROM keyed GROUP BY ROLLUP (mes, linha, hora_saida)
"""

DEMAND_HOUR_PIVOT_SQL = _WITH + "SELECT linha, " + ", ".join(
    f"CAST(sum(total_usuarios) FILTER (WHERE hora_saida = {h}) AS BIGINT) AS h{h:02d}" for h in range(24)
) + " FROM keyed WHERE linha IS NOT NULL AND hora_saida IS NOT NULL GROUP BY linha"

_CLOCK = "regexp_full_match({c}, '([01][0-9]|2[0-3]):[0-5][0-9]')"
_MINUTES = "(CAST(substr({c}, 1, 2) AS INTEGER) * 60 + CAST(substr({c}, 4, 2) AS INTEGER))"

TRIP_DURATION_STATS_SQL = _WITH + f""", d AS (
  SELECT linha, CASE WHEN {_CLOCK.format(c='saida')} AND {_CLOCK.format(c='chegada')}
    THEN (({_MINUTES.format(c='chegada')} - {_MINUTES.format(c='saida')}) + 1440) % 1440 END AS dur
  FROM dedup)
SELECT linha, CAST(count(*) AS BIGINT) AS viagens, CAST(count(dur) AS BIGINT) AS com_duracao,
       avg(dur) AS media_min, CAST(min(dur) AS INTEGER) AS min_min, CAST(max(dur) AS INTEGER) AS max_min
FROM d GROUP BY linha
"""

TURNSTILE_MISMATCH_SQL = _WITH + """, c AS (
  SELECT linha, CAST(catraca_chegada AS BIGINT) - CAST(catraca_saida AS BIGINT) AS dif, total_usuarios FROM dedup
  WHERE catraca_saida IS NOT NULL AND catraca_chegada IS NOT NULL AND total_usuarios IS NOT NULL)
SELECT linha, CAST(count(*) AS BIGINT) AS checked, CAST(count(*) FILTER (WHERE dif <> total_usuarios) AS BIGINT) AS mismatched,
       count(*) FILTER (WHERE dif <> total_usuarios) / count(*) AS mismatch_share,
       CAST(sum(dif) AS BIGINT) AS usuarios_catraca, CAST(sum(total_usuarios) AS BIGINT) AS usuarios_informados
FROM c GROUP BY linha
"""

INCIDENT_RATES_BY_COMPANY_SQL = _WITH + """
SELECT empresa_operadora, mes, CAST(count(*) AS BIGINT) AS viagens,
       CAST(count(*) FILTER (WHERE falha_mecanica = 'S') AS BIGINT) AS falhas,
       CAST(count(*) FILTER (WHERE evento_inseguro = 'S') AS BIGINT) AS inseguros,
       count(*) FILTER (WHERE falha_mecanica = 'S') / count(*) AS falha_rate,
       count(*) FILTER (WHERE evento_inseguro = 'S') / count(*) AS inseguro_rate
FROM dkeyed GROUP BY 1, 2
"""

CLOSING_LAG_PROFILE_SQL = _WITH + """
SELECT indicador_fechamento, CAST(date_diff('day', CAST(viagem AS DATE), CAST(data_fechamento AS DATE)) AS INTEGER) AS dias,
       CAST(count(*) AS BIGINT) AS viagens
FROM dedup WHERE viagem IS NOT NULL AND data_fechamento IS NOT NULL GROUP BY 1, 2
"""

DAY_TYPE_DEMAND_SQL = _WITH + """
SELECT tipo_dia, hora_saida, CAST(count(*) AS BIGINT) AS viagens, CAST(count(DISTINCT dia) AS BIGINT) AS dias,
       avg(total_usuarios) AS usuarios_medios, count(*) / count(DISTINCT dia) AS viagens_por_dia
FROM dkeyed WHERE viagem IS NOT NULL AND tipo_dia IS NOT NULL AND hora_saida IS NOT NULL GROUP BY 1, 2
"""

VEHICLE_DAY_UTILISATION_SQL = _WITH + f"""
SELECT veiculo, dia, CAST(count(*) AS BIGINT) AS viagens, CAST(count(DISTINCT linha) AS BIGINT) AS linhas,
       CAST(sum(total_usuarios) AS BIGINT) AS total_usuarios,
       min(saida) FILTER (WHERE {_CLOCK.format(c='saida')}) AS primeira_saida,
       max(saida) FILTER (WHERE {_CLOCK.format(c='saida')}) AS ultima_saida
FROM dkeyed WHERE veiculo IS NOT NULL AND viagem IS NOT NULL GROUP BY 1, 2
"""

DEPARTURE_HEADWAYS_SQL = _WITH + f""", deps AS (
  SELECT linha, dia, {_MINUTES.format(c='saida')} AS m FROM dkeyed
  WHERE linha IS NOT NULL AND viagem IS NOT NULL AND {_CLOCK.format(c='saida')}),
g AS (SELECT *, m - lag(m) OVER (PARTITION BY linha, dia ORDER BY m) AS gap FROM deps)
SELECT linha, dia, CAST(m // 60 AS INTEGER) AS hora_saida, CAST(count(*) AS BIGINT) AS partidas,
       avg(gap) AS media_gap_min, CAST(max(gap) AS INTEGER) AS max_gap_min
FROM g WHERE gap IS NOT NULL GROUP BY 1, 2, 3
"""

EMPTY_TRIP_SHARE_SQL = _WITH + """
SELECT linha, hora_saida, CAST(count(*) AS BIGINT) AS viagens,
       CAST(count(*) FILTER (WHERE total_usuarios = 0) AS BIGINT) AS vazias,
       count(*) FILTER (WHERE total_usuarios = 0) / count(*) AS share
FROM dkeyed WHERE total_usuarios IS NOT NULL GROUP BY 1, 2
"""

TRIP_PERIOD_MISMATCH_SQL = _WITH + """
SELECT k.period, k.mes, CAST(count(*) AS BIGINT) AS linhas
FROM keyed k LEFT JOIN trip_periods p ON k.period = p.period
WHERE k.viagem IS NOT NULL
  AND (NOT coalesce(list_contains(p.months, CAST(month(k.viagem) AS INTEGER)), false) OR year(k.viagem) <> 2024)
GROUP BY 1, 2
"""


_QUARANTINE_CLEAN = CLEAN_TRIPS_SQL.replace(
    "SELECT\n", "SELECT\n  viagem AS raw_viagem, saida AS raw_saida, total_usuarios AS raw_total, veiculo AS raw_veiculo,\n", 1
)

TRIP_QUARANTINE_SQL = f"""WITH c AS ({_QUARANTINE_CLEAN}),
r AS (
  SELECT period, CASE
    WHEN raw_viagem IS NOT NULL AND trim(raw_viagem) <> '' AND viagem IS NULL THEN 'viagem'
    WHEN raw_saida IS NOT NULL AND trim(raw_saida) <> '' AND NOT {_CLOCK.format(c='raw_saida')} THEN 'saida'
    WHEN raw_total IS NOT NULL AND trim(raw_total) <> '' AND total_usuarios IS NULL THEN 'total_usuarios'
    WHEN raw_veiculo IS NOT NULL AND trim(raw_veiculo) <> '' AND veiculo IS NULL THEN 'veiculo' END AS reason
  FROM c)
SELECT period, reason, CAST(count(*) AS BIGINT) AS linhas FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
"""


MONTHLY_OPERATIONS_SQL = _WITH + """, k AS (
  SELECT *, total_usuarios >= 0 AS known, CASE WHEN regexp_full_match(saida, '([01][0-9]|2[0-3]):[0-5][0-9]')
           AND regexp_full_match(chegada, '([01][0-9]|2[0-3]):[0-5][0-9]') AND saida <> chegada
         THEN (date_diff('minute', CAST(saida AS TIME), CAST(chegada AS TIME)) + 1440) % 1440 END AS minutos
  FROM dkeyed WHERE mes IS NOT NULL AND linha IS NOT NULL AND extensao > 0)
SELECT mes, linha, count(*) AS viagens, sum(extensao) / 1000 AS km, CAST(sum(total_usuarios) FILTER (known) AS BIGINT) AS usuarios,
       sum(total_usuarios) FILTER (known) / (sum(extensao) FILTER (known) / 1000) AS usuarios_km,
       (sum(extensao) FILTER (minutos IS NOT NULL) / 1000) / (sum(minutos) / 60) AS velocidade_kmh,
       (sum(extensao) / 1000) / nullif(count(*) FILTER (falha_mecanica = 'S'), 0) AS km_por_falha
FROM k GROUP BY mes, linha
"""
