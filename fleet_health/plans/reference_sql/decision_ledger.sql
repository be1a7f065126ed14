-- Fleet pressure at the recovered threshold, with the top asset of the inspection queue.
WITH p AS ({{asset_priority}}), th AS ({{alert_threshold}}), q AS ({{priority_queue}})
SELECT count(*) FILTER (WHERE inspect_cycles > 0) AS assets_with_alerts, CAST(sum(inspect_cycles) AS BIGINT) AS alert_total,
  count(*) FILTER (WHERE max_anomaly_score >= (SELECT threshold FROM th)) AS assets_at_threshold,
  CASE WHEN sum(inspect_cycles) > 0 THEN 'Active queue' ELSE 'Watchlist only' END AS queue_state,
  (SELECT asset_id FROM q WHERE rank = 1) AS top_asset
FROM p
