-- Headline fleet counts at the recovered alert threshold.
WITH th AS ({{alert_threshold}}),
latest AS (SELECT asset_id, arg_max(status, cycle_id) AS s FROM fleet_timeline GROUP BY asset_id),
norm AS (
  SELECT trim(regexp_replace(regexp_replace(coalesce(s, ''), '_', ' ', 'g'), '\s+', ' ', 'g')) AS s FROM latest
)
SELECT (SELECT count(DISTINCT asset_id) FROM fleet_timeline) AS asset_count,
  (SELECT count(*) FROM fleet_timeline) AS cycle_count,
  (SELECT count(*) FROM norm WHERE lower(s) = 'inspect soon') AS queue_count,
  (SELECT count(*) FROM fleet_timeline, th WHERE anomaly_score >= th.threshold) AS flagged_cycles,
  (SELECT count(*) FROM fleet_timeline WHERE actual_alert) AS observed_cycles,
  (SELECT count(*) FROM fleet_timeline, th WHERE anomaly_score >= th.threshold AND actual_alert) AS flagged_observed
