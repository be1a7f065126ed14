-- Per asset, the incident most worth a report; later cycles, then window ids, win ties.
WITH i AS (SELECT DISTINCT * FROM incident_log),
p AS (
  SELECT asset_id, window_id, cycle_id,
    coalesce(severity_score, 0) + coalesce(max_temperature_c, 0) / 20 + coalesce(max_abs_current_a, 0) / 10
      - CASE WHEN contains(incident_types, 'low_voltage') AND contains(incident_types, 'high_voltage') THEN 2 ELSE 0 END
      AS priority
  FROM i
)
SELECT asset_id, window_id, cycle_id, priority FROM (
  SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY priority DESC, cycle_id DESC, window_id DESC) AS rn FROM p
) WHERE rn = 1
