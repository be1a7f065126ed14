-- One health number per asset: last health, else last capacity over the early peak, else 0.
WITH k AS (
  SELECT *, count(capacity_ah) OVER (PARTITION BY asset_id ORDER BY cycle_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ck
  FROM fleet_timeline
),
a AS (
  SELECT asset_id, arg_max(health_index_pct, cycle_id) FILTER (WHERE health_index_pct IS NOT NULL) AS h,
    arg_max(capacity_ah, cycle_id) FILTER (WHERE capacity_ah IS NOT NULL AND capacity_ah <> 0) AS last_cap,
    max(capacity_ah) FILTER (WHERE capacity_ah IS NOT NULL AND ck <= 10) AS peak
  FROM k GROUP BY asset_id
)
SELECT asset_id, coalesce(round_even(h * 10, 0) / 10,
  round_even(least(greatest(last_cap / nullif(peak, 0), 0), 1) * 100 * 10, 0) / 10, 0.0) AS health_score
FROM a
