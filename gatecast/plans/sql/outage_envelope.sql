SELECT event_id, id_mp, start_validity, end_validity, pct, start_reference, end_reference,
       CASE WHEN has_window THEN min(start_validity) OVER plan END AS min_start,
       CASE WHEN has_window THEN max(end_validity) OVER plan END AS max_end,
       modified
FROM (
    SELECT *, start_reference IS NOT NULL AND end_reference IS NOT NULL AS has_window
    FROM {{point_events}}
)
WINDOW plan AS (PARTITION BY id_series, start_reference, end_reference)
