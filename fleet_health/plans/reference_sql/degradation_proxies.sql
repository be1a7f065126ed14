-- Capacity and internal resistance per cycle, filled from proxies when not measured.
WITH c AS (SELECT DISTINCT * FROM cycle_stats),
p AS (
  SELECT asset_id, cycle_id, coalesce(discharge_capacity_proxy_ah, throughput_ah) AS capacity_ah,
    coalesce(internal_resistance_ohm, (voltage_max_v - voltage_min_v) / nullif(current_abs_max_a, 0)) AS r
  FROM c
)
SELECT asset_id, cycle_id, capacity_ah, coalesce(r, (SELECT median(r) FROM p)) AS internal_resistance_ohm FROM p
