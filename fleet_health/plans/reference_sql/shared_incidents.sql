-- Every incident against all cycles and all incidents of its group.
WITH cycles AS (SELECT DISTINCT * FROM cycle_stats),
incidents AS (
  SELECT DISTINCT i.window_id, i.asset_id, c.asset_group, i.window_start_time AS s, i.window_end_time AS e,
    list_filter(list_transform(string_split(lower(i.incident_types), ','), lambda t: trim(t)), lambda t: t <> '') AS types
  FROM incident_log i LEFT JOIN cycles c USING (asset_id, cycle_id)
),
ran AS (SELECT asset_group, asset_id, cycle_start_time AS s, cycle_start_time + to_microseconds(round(duration_s * 1e6)::BIGINT) AS e FROM cycles)
SELECT i.window_id, i.asset_id, i.asset_group,
  (SELECT count(DISTINCT o.asset_id) FROM ran o
   WHERE o.asset_group = i.asset_group AND o.asset_id <> i.asset_id AND o.s <= i.e AND i.s <= o.e) AS running,
  (SELECT count(DISTINCT o.asset_id) FROM incidents o
   WHERE o.asset_group = i.asset_group AND o.asset_id <> i.asset_id AND o.s <= i.e AND i.s <= o.e) AS affected,
  (SELECT count(DISTINCT o.asset_id) FROM incidents o
   WHERE o.asset_group = i.asset_group AND o.asset_id <> i.asset_id AND o.s <= i.e AND i.s <= o.e
     AND list_has_any(o.types, i.types)) AS same_type
FROM incidents i
