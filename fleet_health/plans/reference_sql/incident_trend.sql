-- Cycles and incidents per asset and week; an incident counts once under each type it names.
WITH run AS (
    SELECT DISTINCT asset_id, cycle_id, cycle_start_time FROM cycle_stats
), logged AS (
    SELECT DISTINCT window_id, asset_id, cycle_start_time,
        list_transform(string_split(lower(coalesce(incident_types, '')), ','), lambda t: trim(t)) AS types
    FROM incident_log
), both_tables AS (
    SELECT asset_id, cycle_start_time, 1 AS cycle, 0 AS incident, [] AS types FROM run
    UNION ALL
    SELECT asset_id, cycle_start_time, 0, 1, types FROM logged
)
SELECT asset_id, CAST(date_trunc('week', cycle_start_time) AS DATE) AS week_start,
    sum(cycle)::BIGINT AS cycles,
    sum(incident)::BIGINT AS incidents,
    count(*) FILTER (list_contains(types, 'low_voltage')) AS low_voltage,
    count(*) FILTER (list_contains(types, 'high_voltage')) AS high_voltage,
    count(*) FILTER (list_contains(types, 'high_temperature')) AS high_temperature,
    count(*) FILTER (list_contains(types, 'high_current')) AS high_current
FROM both_tables
GROUP BY ALL
