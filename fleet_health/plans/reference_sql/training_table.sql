-- Cycles joined to their incident counts, with proxies and remaining-life labels.
WITH c AS (SELECT DISTINCT * FROM cycle_stats),
i AS (SELECT DISTINCT * FROM incident_log),
cnt AS (SELECT asset_id, cycle_id, count(*) AS n, max(severity_score) AS s FROM i GROUP BY 1, 2),
p0 AS (
  SELECT c.asset_id, c.cycle_id, coalesce(discharge_capacity_proxy_ah, throughput_ah) AS cap,
    coalesce(internal_resistance_ohm, (voltage_max_v - voltage_min_v) / nullif(current_abs_max_a, 0)) AS r,
    coalesce(cnt.n, 0) AS n, coalesce(cnt.s, 0) AS s
  FROM c LEFT JOIN cnt ON c.asset_id = cnt.asset_id AND c.cycle_id = cnt.cycle_id
),
p AS (SELECT *, coalesce(r, (SELECT median(r) FROM p0)) AS res FROM p0),
nn AS (SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY cycle_id) AS rn FROM p),
bases AS (
  SELECT *, median(CASE WHEN rn <= 5 THEN cap END) OVER (PARTITION BY asset_id) AS cap_base,
    median(CASE WHEN rn <= 5 THEN res END) OVER (PARTITION BY asset_id) AS res_base
  FROM nn
),
d AS (SELECT *, coalesce(cap <= 0.8 * cap_base, false) OR coalesce(res >= 1.5 * res_base, false) AS degraded FROM bases),
nx AS (SELECT *, coalesce(lead(degraded) OVER (PARTITION BY asset_id ORDER BY cycle_id), false) AS nd FROM d),
fc AS (
  SELECT *, coalesce(min(CASE WHEN degraded AND nd THEN cycle_id END) OVER (PARTITION BY asset_id),
                     max(cycle_id) OVER (PARTITION BY asset_id)) AS failure_cycle
  FROM nx
)
SELECT asset_id, cycle_id, cap AS capacity_ah, res AS internal_resistance_ohm,
  CAST(n AS BIGINT) AS incident_window_count, CAST(s AS DOUBLE) AS incident_severity_max, n > 0 AS actual_alert,
  CAST(failure_cycle AS BIGINT) AS failure_cycle, CAST(greatest(failure_cycle - cycle_id, 0) AS BIGINT) AS actual_rul_cycles
FROM fc
