-- Per asset: predicted alerts, observed incidents and both.
SELECT asset_id, count(*) FILTER (WHERE predicted_alert) AS predicted, count(*) FILTER (WHERE actual_alert) AS observed,
  count(*) FILTER (WHERE predicted_alert AND actual_alert) AS both
FROM fleet_timeline GROUP BY asset_id
