-- For each distinct cursor, the last row at or before it, else the asset's first row.
WITH c AS (SELECT DISTINCT asset_id, cursor_cycle FROM replay_cursors),
pick AS (
  SELECT c.asset_id, c.cursor_cycle,
    coalesce(max(t.cycle_id) FILTER (WHERE t.cycle_id <= c.cursor_cycle), min(t.cycle_id)) AS cycle_id
  FROM c JOIN fleet_timeline t ON t.asset_id = c.asset_id GROUP BY c.asset_id, c.cursor_cycle
)
SELECT p.asset_id, p.cursor_cycle, p.cycle_id, t.anomaly_score, t.status, t.health_index_pct
FROM pick p JOIN fleet_timeline t ON t.asset_id = p.asset_id AND t.cycle_id = p.cycle_id
