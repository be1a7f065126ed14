-- Rule flags of every processed cycle against the median and MAD of the asset's earlier cycles.
WITH c AS (SELECT DISTINCT * FROM cycle_stats),
h AS (
  SELECT *,
    row_number() OVER w AS rn,
    list_filter(list(voltage_min_v) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), lambda v: v IS NOT NULL) AS h_lv,
    list_filter(list(voltage_max_v) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), lambda v: v IS NOT NULL) AS h_hv,
    list_filter(list(temperature_max_c) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), lambda v: v IS NOT NULL) AS h_ht,
    list_filter(list(current_abs_max_a) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), lambda v: v IS NOT NULL) AS h_hc
  FROM c WINDOW w AS (PARTITION BY asset_id ORDER BY cycle_id)
),
b AS (
  SELECT *,
    CASE WHEN len(h_lv) >= 4 THEN list_median(h_lv) END AS b_lv,
    CASE WHEN len(h_hv) >= 4 THEN list_median(h_hv) END AS b_hv,
    CASE WHEN len(h_ht) >= 4 THEN list_median(h_ht) END AS b_ht,
    CASE WHEN len(h_hc) >= 4 THEN list_median(h_hc) END AS b_hc
  FROM h
),
m AS (
  SELECT *,
    CASE WHEN len(h_lv) >= 4 THEN list_median(list_transform(h_lv, lambda v: abs(v - b_lv))) END AS m_lv,
    CASE WHEN len(h_hv) >= 4 THEN list_median(list_transform(h_hv, lambda v: abs(v - b_hv))) END AS m_hv,
    CASE WHEN len(h_ht) >= 4 THEN list_median(list_transform(h_ht, lambda v: abs(v - b_ht))) END AS m_ht,
    CASE WHEN len(h_hc) >= 4 THEN list_median(list_transform(h_hc, lambda v: abs(v - b_hc))) END AS m_hc
  FROM b
),
g AS (
  SELECT *,
    greatest(coalesce(m_lv, 0) * 1.5, 0.05) AS g_lv,
    greatest(coalesce(m_hv, 0) * 1.0, 0.08) AS g_hv,
    greatest(coalesce(m_ht, 0) * 1.25, 1.5) AS g_ht,
    greatest(coalesce(m_hc, 0) * 0.5, 0.2) AS g_hc
  FROM m
),
f AS (
  SELECT *,
    coalesce((b_lv - voltage_min_v) > g_lv, false) OR coalesce(rn <= 4 AND voltage_min_v <= 3.2, false) AS low_voltage,
    coalesce((voltage_max_v - b_hv) > g_hv, false) AS high_voltage,
    coalesce((temperature_max_c - b_ht) > g_ht, false) OR coalesce(rn <= 4 AND temperature_max_c >= 40, false) AS high_temperature,
    coalesce((current_abs_max_a - b_hc) > g_hc, false) AS high_current
  FROM g
)
SELECT asset_id, cycle_id, low_voltage, high_voltage, high_temperature, high_current,
  concat_ws(',', CASE WHEN low_voltage THEN 'low_voltage' END, CASE WHEN high_voltage THEN 'high_voltage' END,
            CASE WHEN high_temperature THEN 'high_temperature' END, CASE WHEN high_current THEN 'high_current' END)
    AS incident_types,
  round_even((
    CASE WHEN low_voltage AND b_lv IS NOT NULL THEN greatest((b_lv - voltage_min_v) / g_lv, 0) ELSE 0 END +
    CASE WHEN high_voltage AND b_hv IS NOT NULL THEN greatest((voltage_max_v - b_hv) / g_hv, 0) ELSE 0 END +
    CASE WHEN high_temperature AND b_ht IS NOT NULL THEN greatest((temperature_max_c - b_ht) / g_ht, 0) ELSE 0 END +
    CASE WHEN high_current AND b_hc IS NOT NULL THEN greatest((current_abs_max_a - b_hc) / g_hc, 0) ELSE 0 END
  ) * 1000, 0) / 1000 AS severity_bonus
FROM f
