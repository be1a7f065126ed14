-- One incident window per flagged processed cycle, spanning the whole cycle.
WITH c AS (SELECT DISTINCT * FROM cycle_stats),
f AS ({{cycle_flags}})
SELECT c.dataset_code, c.asset_id, c.cycle_id, c.asset_id || '-' || CAST(c.cycle_id AS VARCHAR) || '-1' AS window_id,
  c.cycle_start_time, c.cycle_start_time AS window_start_time,
  c.cycle_start_time + to_microseconds(CAST(round(c.duration_s * 1000000) AS BIGINT)) AS window_end_time,
  0.0 AS window_start_sample_s, c.duration_s AS window_end_sample_s, c.duration_s, c.sample_count, f.incident_types,
  c.temperature_max_c AS max_temperature_c, c.voltage_min_v AS min_voltage_v, c.current_abs_max_a AS max_abs_current_a,
  round_even((CAST(f.low_voltage AS INT) + CAST(f.high_voltage AS INT) + CAST(f.high_temperature AS INT)
    + CAST(f.high_current AS INT) + least(f.severity_bonus, 3)) * 1000, 0) / 1000 AS severity_score
FROM f JOIN c ON f.asset_id = c.asset_id AND f.cycle_id = c.cycle_id
WHERE f.low_voltage OR f.high_voltage OR f.high_temperature OR f.high_current
