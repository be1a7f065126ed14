-- Cycles between each asset's first alert (at or before its first incident) and that incident.
WITH fi AS (
  SELECT asset_id, min(cycle_id) FILTER (WHERE actual_alert) AS first_incident FROM fleet_timeline GROUP BY asset_id
),
per AS (
  SELECT fi.asset_id, fi.first_incident,
    coalesce(CAST(fi.first_incident - min(t.cycle_id) FILTER (WHERE t.predicted_alert AND t.cycle_id <= fi.first_incident) AS DOUBLE), 0.0) AS lead_cycles
  FROM fi JOIN fleet_timeline t ON t.asset_id = fi.asset_id
  WHERE fi.first_incident IS NOT NULL GROUP BY fi.asset_id, fi.first_incident
)
SELECT asset_id, CAST(first_incident AS BIGINT) AS first_incident, lead_cycles FROM per
UNION ALL SELECT 'ALL', NULL, coalesce(avg(lead_cycles), 0.0) FROM per
