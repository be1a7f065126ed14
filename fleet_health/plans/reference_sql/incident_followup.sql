-- The earliest note on the asset at or after the end of each incident.
WITH logged AS (
    SELECT DISTINCT window_id, asset_id, window_end_time FROM incident_log
), ranked AS (
    SELECT l.*, n.note_id, n.written_at,
        row_number() OVER (PARTITION BY l.window_id ORDER BY n.written_at, n.note_id) AS place
    FROM logged l
    LEFT JOIN maintenance_notes n ON n.asset_id = l.asset_id AND n.written_at >= l.window_end_time
)
SELECT window_id, asset_id, note_id, written_at,
    date_diff('microsecond', window_end_time, written_at) / 3.6e9 AS hours_to_note
FROM ranked
WHERE place = 1
