-- Ten-number feature vector of every incident window.
SELECT DISTINCT window_id, CAST(duration_s AS DOUBLE) AS duration_s, CAST(sample_count AS DOUBLE) AS sample_count,
  max_temperature_c, min_voltage_v, max_abs_current_a, severity_score,
  CASE WHEN contains(incident_types, 'low_voltage') THEN 1.0 ELSE 0.0 END AS is_low_voltage,
  CASE WHEN contains(incident_types, 'high_voltage') THEN 1.0 ELSE 0.0 END AS is_high_voltage,
  CASE WHEN contains(incident_types, 'high_temperature') THEN 1.0 ELSE 0.0 END AS is_high_temperature,
  CASE WHEN contains(incident_types, 'high_current') THEN 1.0 ELSE 0.0 END AS is_high_current
FROM incident_log
