-- Remaining life to the first of two consecutive degraded cycles (else the last cycle).
WITH c AS (SELECT DISTINCT * FROM cycle_stats),
p0 AS (
  SELECT asset_id, cycle_id, coalesce(discharge_capacity_proxy_ah, throughput_ah) AS cap,
    coalesce(internal_resistance_ohm, (voltage_max_v - voltage_min_v) / nullif(current_abs_max_a, 0)) AS r
  FROM c
),
p AS (SELECT asset_id, cycle_id, cap, coalesce(r, (SELECT median(r) FROM p0)) AS res FROM p0),
n AS (SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY cycle_id) AS rn FROM p),
bases AS (
  SELECT *, median(CASE WHEN rn <= 5 THEN cap END) OVER (PARTITION BY asset_id) AS cap_base,
    median(CASE WHEN rn <= 5 THEN res END) OVER (PARTITION BY asset_id) AS res_base
  FROM n
),
d AS (
  SELECT *, coalesce(cap <= 0.8 * cap_base, false) OR coalesce(res >= 1.5 * res_base, false) AS degraded FROM bases
),
nx AS (
  SELECT *, coalesce(lead(degraded) OVER (PARTITION BY asset_id ORDER BY cycle_id), false) AS next_degraded FROM d
),
fc AS (
  SELECT *, coalesce(min(CASE WHEN degraded AND next_degraded THEN cycle_id END) OVER (PARTITION BY asset_id),
                     max(cycle_id) OVER (PARTITION BY asset_id)) AS failure_cycle
  FROM nx
)
SELECT asset_id, cycle_id, degraded, CAST(failure_cycle AS BIGINT) AS failure_cycle,
  CAST(greatest(failure_cycle - cycle_id, 0) AS BIGINT) AS actual_rul_cycles
FROM fc
