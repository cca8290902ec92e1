"""DuckDB SQL stating what landing the feed answers returns, used to test the Spark jobs."""

from __future__ import annotations

_CHECKED = """WITH checked AS (
  SELECT *, CASE
    WHEN http_status IS NULL OR http_status <> 200 THEN 'http_status'
    WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'invalid_json'
    WHEN coalesce(json_type(body, '$.success'), '') <> 'BOOLEAN'
         OR CAST(json_extract(body, '$.success') AS VARCHAR) <> 'true' THEN 'success_not_true'
  END AS reason
  FROM position_responses)
"""

RESPONSE_REJECTIONS_SQL = _CHECKED + """
SELECT response_id, fetched_at, http_status, reason FROM checked WHERE reason IS NOT NULL
"""

LAND_POSITION_RESPONSES_SQL = _CHECKED + """
SELECT response_id, fetched_at, r._id AS record_id, r.c1, r.c2, r.c3 FROM (
  SELECT response_id, fetched_at,
         unnest(json_transform(json_extract(body, '$.result.records'),
                '[{"_id": "BIGINT", "c1": "VARCHAR", "c2": "VARCHAR", "c3": "VARCHAR"}]')) AS r
  FROM checked WHERE reason IS NULL)
"""
