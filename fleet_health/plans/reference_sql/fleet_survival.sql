-- Kaplan-Meier survival: every row recounts its group's assets from scratch.
WITH labels AS ({{rul_labels}}),
pairs AS (
  SELECT *, degraded AND coalesce(lead(degraded) OVER (PARTITION BY asset_id ORDER BY cycle_id), false) AS fails FROM labels
),
assets AS (
  SELECT asset_id, any_value(failure_cycle) AS cycle_id, bool_or(fails) AS failed,
    (SELECT arg_min(asset_group, c.cycle_id) FROM cycle_stats c WHERE c.asset_id = pairs.asset_id) AS asset_group
  FROM pairs GROUP BY asset_id
),
ends AS (
  SELECT e.asset_group, e.cycle_id, count(*) AS at_risk,
    count(*) FILTER (a.cycle_id = e.cycle_id AND a.failed) AS failed, count(*) FILTER (a.cycle_id = e.cycle_id AND NOT a.failed) AS censored
  FROM (SELECT DISTINCT asset_group, cycle_id FROM assets) e JOIN assets a ON a.asset_group = e.asset_group AND a.cycle_id >= e.cycle_id
  GROUP BY ALL
)
SELECT asset_group, cycle_id, at_risk, failed, censored,
  (SELECT product(1 - b.failed / b.at_risk) FROM ends b WHERE b.asset_group = ends.asset_group AND b.cycle_id <= ends.cycle_id) AS survival
FROM ends
