-- Each distinct cursor's history up to the cursor with breaches at the recovered threshold.
WITH c AS (SELECT DISTINCT asset_id, cursor_cycle FROM replay_cursors),
th AS ({{alert_threshold}})
SELECT c.asset_id, c.cursor_cycle, t.cycle_id, t.anomaly_score, coalesce(t.anomaly_score >= th.threshold, false) AS breach,
  t.actual_alert AS observed
FROM c JOIN fleet_timeline t ON t.asset_id = c.asset_id AND t.cycle_id <= c.cursor_cycle, th
