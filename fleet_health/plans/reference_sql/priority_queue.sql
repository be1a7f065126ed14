-- The eight assets with the highest inspection priority.
WITH p AS ({{asset_priority}}),
r AS (
  SELECT *, row_number() OVER (ORDER BY priority_score DESC NULLS LAST, inspect_cycles DESC NULLS LAST,
    max_anomaly_score DESC NULLS LAST, latest_cycle DESC NULLS LAST, asset_id) AS rk
  FROM p
)
SELECT CAST(rk AS INT) AS rank, asset_id, round_even(priority_score * 10, 0) / 10 AS priority_score, inspect_cycles,
  round_even(max_anomaly_score * 1000, 0) / 1000 AS max_anomaly_score, latest_cycle,
  round_even(latest_health_index * 10, 0) / 10 AS latest_health_index
FROM r WHERE rk <= 8
