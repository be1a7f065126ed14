-- Mean absolute remaining-life error over rows with both values.
SELECT coalesce(avg(abs(actual_rul_cycles - predicted_rul_cycles)), 0.0) AS mae,
  count(*) FILTER (WHERE actual_rul_cycles IS NOT NULL AND predicted_rul_cycles IS NOT NULL) AS rows_used
FROM fleet_timeline
