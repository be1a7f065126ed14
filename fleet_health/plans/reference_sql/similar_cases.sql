-- Brute-force k = 3 nearest other incidents in the standardized index space.
WITH v AS ({{incident_vectors}}),
carry AS (SELECT DISTINCT window_id, asset_id, cycle_id FROM incident_log),
med AS (
  SELECT coalesce(median(duration_s), 0) m0, coalesce(median(sample_count), 0) m1, coalesce(median(max_temperature_c), 0) m2,
    coalesce(median(min_voltage_v), 0) m3, coalesce(median(max_abs_current_a), 0) m4, coalesce(median(severity_score), 0) m5,
    coalesce(median(is_low_voltage), 0) m6, coalesce(median(is_high_voltage), 0) m7,
    coalesce(median(is_high_temperature), 0) m8, coalesce(median(is_high_current), 0) m9
  FROM v
),
f AS (
  SELECT window_id, coalesce(duration_s, m0) x0, coalesce(sample_count, m1) x1, coalesce(max_temperature_c, m2) x2,
    coalesce(min_voltage_v, m3) x3, coalesce(max_abs_current_a, m4) x4, coalesce(severity_score, m5) x5,
    coalesce(is_low_voltage, m6) x6, coalesce(is_high_voltage, m7) x7, coalesce(is_high_temperature, m8) x8,
    coalesce(is_high_current, m9) x9
  FROM v, med
),
st AS (
  SELECT avg(x0) a0, coalesce(nullif(stddev_pop(x0), 0), 1) s0, avg(x1) a1, coalesce(nullif(stddev_pop(x1), 0), 1) s1,
    avg(x2) a2, coalesce(nullif(stddev_pop(x2), 0), 1) s2, avg(x3) a3, coalesce(nullif(stddev_pop(x3), 0), 1) s3,
    avg(x4) a4, coalesce(nullif(stddev_pop(x4), 0), 1) s4, avg(x5) a5, coalesce(nullif(stddev_pop(x5), 0), 1) s5,
    avg(x6) a6, coalesce(nullif(stddev_pop(x6), 0), 1) s6, avg(x7) a7, coalesce(nullif(stddev_pop(x7), 0), 1) s7,
    avg(x8) a8, coalesce(nullif(stddev_pop(x8), 0), 1) s8, avg(x9) a9, coalesce(nullif(stddev_pop(x9), 0), 1) s9
  FROM f
),
z AS (
  SELECT window_id, (x0 - a0) / s0 z0, (x1 - a1) / s1 z1, (x2 - a2) / s2 z2, (x3 - a3) / s3 z3, (x4 - a4) / s4 z4,
    (x5 - a5) / s5 z5, (x6 - a6) / s6 z6, (x7 - a7) / s7 z7, (x8 - a8) / s8 z8, (x9 - a9) / s9 z9
  FROM f, st
),
pairs AS (
  SELECT q.window_id AS query_window_id, c.window_id AS case_window_id,
    sqrt((q.z0 - c.z0) ^ 2 + (q.z1 - c.z1) ^ 2 + (q.z2 - c.z2) ^ 2 + (q.z3 - c.z3) ^ 2 + (q.z4 - c.z4) ^ 2
       + (q.z5 - c.z5) ^ 2 + (q.z6 - c.z6) ^ 2 + (q.z7 - c.z7) ^ 2 + (q.z8 - c.z8) ^ 2 + (q.z9 - c.z9) ^ 2) AS distance
  FROM z q JOIN z c ON q.window_id <> c.window_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY query_window_id ORDER BY distance, case_window_id) AS rk FROM pairs)
SELECT r.query_window_id, CAST(r.rk AS INT) AS rank, r.case_window_id, carry.asset_id AS case_asset_id,
  carry.cycle_id AS case_cycle_id, r.distance
FROM r JOIN carry ON carry.window_id = r.case_window_id WHERE r.rk <= 3
